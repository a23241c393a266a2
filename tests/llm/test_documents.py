"""Document operators against plain Python over small, odd tables."""

import hashlib
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from marquee.llm.bpe import coder
from marquee.llm.chunks import repeated_passages
from marquee.llm.exact_dedup import exact_duplicates
from marquee.llm.jaccard import similar_groups
from marquee.llm.language import identify, learn_profiles
from marquee.llm.lines import PerfectHash, drop_repeated_lines
from marquee.llm.mixing import mix_sources, mixed_documents, source_targets
from marquee.llm.suffix_tree import score_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def rows(frame, *columns):
    return sorted(map(tuple, frame.select(*columns).collect()), key=repr)


def signs(pair: str, doublings: int = 10) -> str:
    """The Thue-Morse word over two letters; it and its mirror image share every polynomial hash modulo 2^64."""
    return "".join(pair[i.bit_count() % 2] for i in range(1 << doublings))


def test_ids_equal_the_tokenizers_library_and_decode_to_the_text(spark, odd_documents, tokenizer):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(tokenizer)
    extra = spark.createDataFrame([("a<|endoftext|> it's 's''ll \n\n x  y z 日本語",), ("ab" * 4000,), ("\x00\r\n'",), (signs("ab"),), (signs("ba"),)], "text string")
    encode, decode, both = coder(spark, tokenizer)
    texts = odd_documents.select("text").union(extra)
    for text, ids, back in texts.select("text", encode("text").alias("ids")).select("text", "ids", decode("ids")).collect():
        assert ids == library.encode(text or "", add_special_tokens=False).ids
        assert back == (text or "")
    assert rows(texts.select(both("text").alias("x")).select("x.*"), "ids", "decoded") == rows(
        texts.select(encode("text").alias("ids")).select("ids", decode("ids").alias("decoded")), "ids", "decoded")


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_exact_duplicates(odd_documents, keep):
    data = [(r.doc_id, r.text or "") for r in odd_documents.collect()]
    groups = defaultdict(list)
    for doc_id, text in data:
        groups[text].append(doc_id)
    pick = {"smallest": min, "largest": max}[keep]
    kept = {text: pick((i for i in ids if i is not None), default=None) for text, ids in groups.items()}
    expected = [(i, kept[t], len(groups[t]), i == kept[t], hashlib.sha256(t.encode()).hexdigest()) for i, t in data]
    found = exact_duplicates(odd_documents, keep)
    assert rows(found, *found.columns) == sorted(expected, key=repr)


def test_targets_stop_at_the_cap_and_share_the_rest(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 100), (None, 500), ("d", 0)], "source string, source_size long")
    targets = {r.source: r.target for r in source_targets(sizes, (5, 2, 1), 1.5, 2.0).collect()}
    assert targets["a"] == 20 and targets["d"] == 0
    assert sum(targets.values()) == pytest.approx(1.5 * 1610)
    assert all(targets[r.source] <= 2 * r.source_size for r in sizes.collect())


def test_mix_repeats_whole_documents_and_reruns_agree(odd_documents):
    taken = mix_sources(odd_documents)
    assert taken.count() == odd_documents.count()
    assert taken.filter("copies > 2 or copies < 0").count() == 0
    mixed = mixed_documents(odd_documents)
    assert mixed.columns == odd_documents.columns
    assert mixed.count() == taken.agg(F.sum("copies")).first()[0]
    assert rows(taken, *taken.columns) == rows(mix_sources(odd_documents), *taken.columns)


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 80), (1, 50)])
def test_similar_groups_match_all_pairs(odd_documents, n, percent):
    sets = {}
    for row in odd_documents.filter("doc_id is not null").collect():
        words = WORD.findall(lower(row.text))
        sets[row.doc_id] = {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()
    group = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    found = similar_groups(odd_documents.filter("doc_id is not null"), n, percent).distinct()
    assert rows(found, "doc_id", "n_shingles", "component_id") == sorted(((i, len(s), group[i]) for i, s in sets.items()), key=repr)
    assert similar_groups(odd_documents, n, percent).count() == odd_documents.count()


def test_language_of_held_out_texts(spark, odd_documents):
    taught = spark.createDataFrame([("the thing that was there and then", "en"), ("der die das und nicht ein auch", "de"), (None, "en")],
                                   "text string, lang string")
    asked = spark.createDataFrame([("that thing there",), ("nicht das und die",), (None,), ("12 !",)], "text string")
    found = identify(asked, learn_profiles(taught)).collect()
    assert [r.lang_pred for r in found] == ["en", "de", "und", "und"]
    assert all(0 <= r.score <= 1 for r in found)
    assert identify(odd_documents, learn_profiles(odd_documents)).count() == odd_documents.count()
    assert {r.lang_pred for r in identify(asked, learn_profiles(taught.limit(0))).collect()} == {"und"}


def test_scores_match_single_word_counts_and_beat_them_on_repeated_text(odd_documents):
    import math
    docs = odd_documents.filter("doc_id is not null").distinct()
    learnt = F.col("doc_id") % 3 > 0
    texts = {r.doc_id: [*WORD.findall(lower(r.text)), None] for r in docs.collect()}
    counts = Counter(t for i, tokens in texts.items() if i % 3 for t in tokens)
    total, flat = sum(counts.values()), sum(counts.values()) + 0.1 * (len(counts) + 1)
    for row in score_texts(docs, learnt).collect():
        tokens = texts[row.doc_id]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), sum(counts[t] > 0 for t in tokens), total)
        assert row.base_score == pytest.approx(sum(math.log10((counts[t] + 0.1) / flat) for t in tokens))
        assert row.score < 0


def test_scores_know_phrases_of_words_that_are_rare_in_the_corpus(spark):
    import random
    draw = random.Random(5)
    words = [f"w{i}" for i in range(2000)]
    phrase = ["copper", "kettle", "whistles", "softly", "tonight"]
    texts = [" ".join(draw.choices(words, k=400) + phrase + draw.choices(words + phrase, k=400)) for _ in range(40)]
    asked = [" ".join(phrase), " ".join(phrase[i] for i in (3, 0, 2, 4, 1))]
    docs = spark.createDataFrame(list(enumerate(texts + asked)), "doc_id long, text string")
    found = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") < 40).filter("doc_id >= 40").collect()}
    assert found[40].base_score == pytest.approx(found[41].base_score)
    assert found[40].score > found[41].score + 8


def test_scores_follow_the_longest_context_that_is_a_state(spark):
    import math
    from functools import cache
    texts = ["a b c d e f", "a b c x", "b c d", "c a b", "d e a b c d", "x", "a b y"] * 12 + ["once a b c", "twice", "twice"]
    learnt = [(*text.split(), None) for text in texts]
    counts = Counter(t[i:i + n] for t in learnt for n in range(1, 6) for i in range(len(t) - n + 1))
    words = {g[0]: n for g, n in counts.items() if len(g) == 1}
    total, once, twice = sum(words.values()), sum(n == 1 for n in words.values()), sum(n == 2 for n in words.values())
    discount = (once + 0.5) / (once + 2 * twice + 1)

    @cache
    def state(context):
        nexts = {g[-1]: n for g, n in counts.items() if g[:-1] == context and n >= 10}
        if not nexts:
            return None
        left, seen = counts[context] - sum(nexts.values()), counts[context] + 20
        rest = max(1 - sum(chance(context[1:], w) for w in nexts), 1e-9)
        back = (left / rest + 20) / seen
        here = {w: (n + 20 * chance(context[1:], w)) / seen for w, n in nexts.items()}
        gain = sum(n * math.log(here[w] / chance(context[1:], w)) for w, n in nexts.items()) + left * math.log(back)
        return (here, back) if gain >= 10 else None

    def chance(context, word):
        if not context:
            return (words[word] - discount) / total if word in words else max(discount * len(words), 0.5) / total
        found = state(context)
        return chance(context[1:], word) if not found else found[0][word] if word in found[0] else found[1] * chance(context[1:], word)

    asked = ["a b c d e f", "a b c x b", "d e a b c d e", "", "never seen a b c never", "f x c a b twice"]
    docs = spark.createDataFrame(list(enumerate(texts + asked)), "doc_id long, text string")
    for row in score_texts(docs, F.col("doc_id") < len(texts)).collect():
        tokens = (*(texts + asked)[row.doc_id].split(), None)
        assert row.score == pytest.approx(sum(math.log10(chance(tokens[max(i - 4, 0):i], w)) for i, w in enumerate(tokens)))


def test_repeated_passage_is_found_in_the_later_document_only(odd_documents):
    found = repeated_passages(odd_documents.filter("doc_id in (3, 6, 9, 10)"))
    (row,) = found.collect()
    assert (row.doc_id, row.first_doc_id) == (10, 9)
    text = odd_documents.filter("doc_id = 10").first().text.encode()[row.start:row.stop].decode()
    assert text in odd_documents.filter("doc_id = 9").first().text


def test_every_repeated_passage_of_fifty_words_is_found_whole(spark):
    import random
    draw = random.Random(8)
    some = lambda n: " ".join("".join(draw.choices("abcdeé", k=draw.randint(2, 9))) for _ in range(n))
    shared = [some(50 + i % 4) for i in range(300)]
    texts = [f"{some(draw.randrange(90))} . {passage} ! {some(draw.randrange(90))}" for passage in shared]
    again = [f"{some(draw.randrange(90))} , {passage} ? {some(draw.randrange(90))}" for passage in shared]
    docs = spark.createDataFrame(list(enumerate(texts + again)), "doc_id long, text string")
    found = {r.doc_id: r for r in repeated_passages(docs).collect()}
    assert sorted(found) == list(range(300, 600))
    for i, (passage, text) in enumerate(zip(shared, again, strict=True)):
        row = found[300 + i]
        assert (text.encode()[row.start:row.stop].decode().strip(), row.words, row.first_doc_id) == (passage, len(passage.split()), i)


def test_common_lines_stay_in_the_largest_document(odd_documents):
    docs = odd_documents.filter("doc_id is not null")
    holders = defaultdict(set)
    key = lambda line: lower(line.strip(" \t\n\x0b\x0c\r"))
    for row in docs.collect():
        for line in (row.text or "").split("\n"):
            holders[key(line)].add(row.doc_id)
    for row in drop_repeated_lines(docs).collect():
        lines = (row.doc.text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < 5 or max(holders[key(x)]) == row.doc.doc_id]
        assert (row.kept_text, row.n_lines, row.n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert drop_repeated_lines(odd_documents).count() == odd_documents.count()


def test_perfect_hash_gives_every_key_a_slot_of_its_own():
    import numpy as np
    keys = np.random.default_rng(1).integers(-2**63, 2**63 - 1, 5000)
    assert sorted(PerfectHash(keys)(keys)) == list(range(5000))


def test_empty_tables(odd_documents, spark, tokenizer):
    none = odd_documents.limit(0)
    encode = coder(spark, tokenizer).encode
    found = [exact_duplicates(none), mix_sources(none), mixed_documents(none), similar_groups(none), repeated_passages(none),
             drop_repeated_lines(none), score_texts(none, F.lit(True)), identify(none, learn_profiles(none)), none.select(encode("text"))]
    assert [frame.count() for frame in found] == [0] * len(found)


def test_passages_equal_a_search_by_brute_force(odd_documents, spark):
    """Runs of 50 words or more that an earlier document holds too lie within the passages found, and those are no others."""
    import random
    import re
    draw = random.Random(3)
    some = lambda n: " ".join(str(draw.randrange(10**6)) for _ in range(n))
    blocks = [some(n) for n in (60, 75, 200)]
    texts = [" ".join(draw.choice([some(draw.randrange(40)), draw.choice(blocks)]) for _ in range(4)) for _ in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = defaultdict(set)
    for row in repeated_passages(docs).collect():
        # Texts may agree within a word at a passage's ends; only whole words count here.
        places = enumerate(re.finditer(r"\S+", texts[row.doc_id]))
        found[row.doc_id].update(i for i, word in places if row.start <= word.start() and word.end() <= row.stop)
    for number, text in enumerate(texts):
        words, repeated = text.split(), set()
        earlier = {tuple(x[i:i + 50]) for x in map(str.split, texts[:number]) for i in range(len(x) - 49)}
        for i in range(len(words) - 49):
            if tuple(words[i:i + 50]) in earlier:
                repeated.update(range(i, i + 50))
        assert repeated <= found[number]
        short = {tuple(x[i:i + 17]) for x in map(str.split, texts[:number]) for i in range(len(x) - 16)}
        assert all(any(tuple(words[j:j + 17]) in short for j in range(max(i - 16, 0), i + 1)) for i in found[number])


def test_words_put_in_before_a_passage_shift_no_chunk_within():
    import numpy as np
    from marquee.llm.chunks import cut_chunks, word_bounds

    def chunks(text):
        raw = np.frombuffer(text.encode(), np.uint8)
        starts, stops = word_bounds(raw, np.array([0, len(raw)]))
        begin, end = cut_chunks(raw, starts, stops, np.array([0, len(starts)]))
        return [text.encode()[starts[a]:stops[b - 1]] for a, b in zip(begin, end, strict=True)]

    text = " ".join(str(i * i) for i in range(400))
    alone, shifted = chunks(text), chunks("some words put in " + text)
    assert len(alone) > 20 and len({len(c.split()) for c in alone}) > 3
    # Windows are cut short at the start of a text, so its first chunks may differ.
    assert alone[-20:] == shifted[-20:]
