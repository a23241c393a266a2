"""What a suffix tree counts and looks up, against plain counting."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marquee.llm import suffix_tree
from marquee.llm.sieve import Sieve
from marquee.llm.suffix_tree import LEAST_SEEN, grow_tree, likely_phrases, phrase_counts, score_texts, word_counts
from marquee.session import ship_package


@pytest.fixture(scope="module")
def texts():
    """Made up for these tests: few frequent words in any order, and some phrases that come back."""
    draw = random.Random(4)
    words = [f"w{i}" for i in range(60)]
    phrase = ["copper", "kettle", "whistles", "softly", "tonight"]
    return [" ".join(draw.choices(words, k=60) + phrase[:draw.randint(2, 5)] + draw.choices(words, k=20)) for _ in range(80)]


def phrase_numbers(texts):
    learnt = [(*text.split(), None) for text in texts]
    return Counter(t[i:i + n] for t in learnt for n in range(1, 6) for i in range(len(t) - n + 1))


def test_rare_phrases_are_dropped_before_whole_phrases_are_exchanged(spark, texts):
    ship_package(spark)
    docs = spark.createDataFrame([(text,) for text in texts], "text string").repartition(4)
    send, expected = spark.sparkContext.broadcast, phrase_numbers(texts)
    often = {n: sum(len(g) == n and seen >= LEAST_SEEN for g, seen in expected.items()) for n in range(1, 6)}
    sieves = [send(Sieve.of(word_counts(docs).filter(F.col("n") >= LEAST_SEEN)))]
    for length in (2, 3):
        likely = likely_phrases(docs, length, sieves[-1], 10_000)
        assert likely.count() == often[length] < sum(len(g) == length for g in expected) / 10
        sieves.append(send(Sieve.of(likely)))
    counted = phrase_counts(docs, *sieves[1:])
    assert Counter((r.length, r.n) for r in counted.collect()) == Counter((len(g), n) for g, n in expected.items() if len(g) > 1 and n >= LEAST_SEEN)
    words = word_counts(docs).withColumn("chance", F.col("n") / 10_000)
    assert grow_tree(words, counted).filter("not word and gain = 0").count() == 0


@pytest.mark.parametrize("sent", [0, 12])
def test_scores_are_the_same_however_few_phrases_each_worker_holds(spark, texts, monkeypatch, sent):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scores = lambda: {r.doc_id: (r.n_tokens, r.n_known, r.base_score, r.score) for r in score_texts(docs, F.col("doc_id") % 9 > 0).collect()}
    whole = scores()
    monkeypatch.setattr(suffix_tree, "SENT", sent)
    found = scores()
    assert sorted(found) == sorted(whole)
    assert all(found[i] == pytest.approx(whole[i]) for i in whole)
