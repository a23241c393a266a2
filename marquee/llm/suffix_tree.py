"""Language-model scores from a probabilistic suffix tree over words.

A state is a context of up to ``DEPTH`` words. Every phrase that occurs
``LEAST_SEEN`` times takes part, however large the corpus. A context is
retained when a divergence test says that the next word depends on it beyond
what the next shorter context tells. Each state's distribution is smoothed with
that of the next shorter one, which also shares out what is left for next words
too rare to count. A text is scored word by word from the longest suffix of its
past that is a state.

The log probability of a text is a sum over its phrases: each adds what it
changes as a context and as a context with its next word. So phrases are looked
up one by one, and no state has to be traced through a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.shared import saved, whole_text
from marquee.llm.sieve import Sieve
from marquee.llm.words import batch_words, mix
from marquee.session import ship_package

#: The token that ends each text, which no word's hash equals but by chance.
END = int(mix(np.array([0xE0F], np.uint64)).view(np.int64)[0])
#: Words and phrases sent to all workers, at most.
SENT = 1 << 21
#: Tokens whose phrases a worker counts at once, about.
STRETCH = 1 << 22
#: Words in the longest context.
DEPTH = 4
#: Occurrences from which a phrase is part of the tree.
LEAST_SEEN = 10
#: Divergence from the shorter context, in nats over all its occurrences, that retains a context.
LEAST_GAIN = 10.0
#: Weight of the shorter context's distribution, in occurrences.
SMOOTHING = 20.0


def word_counts(docs: DataFrame) -> DataFrame:
    """``key, n``: how often each word hash, and the end of a text, occurs in ``docs.text``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [np.full(batch.num_rows, END)]
            parts += [hashes.view(np.int64) for _, _, hashes, _ in batch_words(batch.column(0))]
            words, counts = np.unique(np.concatenate(parts), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(counts, pa.int64())], ["key", "n"])

    return docs.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def turned(keys: np.ndarray, times: int = 1) -> np.ndarray:
    """Keys with their bits turned by 13 places, some times over."""
    return keys << np.uint64(13 * times) | keys >> np.uint64(64 - 13 * times)


def extended(key: str, word: str) -> Column:
    """Key of a phrase and one more token, as ``phrases`` has it."""
    return F.shiftleft(key, 13).bitwiseOR(F.shiftrightunsigned(key, 51)).bitwiseXOR(F.col(word))


def phrases(hashes: np.ndarray, begins: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Keys of the phrases of 1 to ``DEPTH`` + 1 tokens that end at each token, its place in its text, and each text's start.

    A word's key is its hash. Where a text has too few tokens before a place, the key has no meaning.
    """
    tokens = np.insert(hashes.view(np.int64), begins[1:], END).view(np.uint64)
    starts = begins[:-1] + np.arange(len(begins) - 1)
    keys = [tokens]
    for length in range(1, DEPTH + 1):
        longer = keys[-1].copy()
        longer[length:] ^= turned(tokens[:-length], length)
        keys.append(longer)
    return keys, np.arange(len(tokens)) - np.repeat(starts, np.diff(np.append(starts, len(tokens)))), starts


def longer_ends(ends: np.ndarray, place: np.ndarray, length: int) -> np.ndarray:
    """Where phrases of ``length`` tokens end whose two parts of one token less end at places in ``ends``."""
    return ends[1:][(np.diff(ends) == 1) & (place[ends[1:]] >= length - 1)]


def likely_phrases(docs: DataFrame, length: int, parts: Broadcast, tokens: int) -> DataFrame:
    """``key``: the leading bits of the keys of all phrases of ``length`` tokens that occur often enough, and hardly any others.

    Only phrases count whose two parts of one token less pass the sieve
    ``parts``. Workers exchange 32 bits for each phrase, under a number that
    has the bits before them; numbers are as many as ``tokens`` need.
    """
    bits = max((tokens >> 20).bit_length(), 4)

    def packed(held: list[np.ndarray]) -> pa.RecordBatch:
        slots, n = np.unique(np.concatenate(held), return_counts=True)
        cuts = np.searchsorted(slots, np.arange((1 << bits) + 1, dtype=np.uint64) << np.uint64(32))
        numbers = np.flatnonzero(np.diff(cuts))
        lows, n = slots.astype(np.uint32), np.minimum(n, LEAST_SEEN).astype(np.uint8)
        spans = [slice(cuts[i], cuts[i + 1]) for i in numbers]
        return pa.RecordBatch.from_arrays([pa.array(numbers.astype(np.int32)), pa.array([lows[x].tobytes() for x in spans], pa.binary()),
                                           pa.array([n[x].tobytes() for x in spans], pa.binary())], ["number", "slots", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for _, _, hashes, begins in batch_words(batch.column(0)):
                keys, place, _ = phrases(hashes, begins)
                ends = longer_ends(np.flatnonzero(parts.value(keys[length - 2]) & (place >= length - 2)), place, length)
                held.append(keys[length - 1][ends] >> np.uint64(32 - bits))
                size += len(ends)
                if size >= STRETCH:
                    yield packed(held)
                    held, size = [], 0
        if size:
            yield packed(held)

    def often(group: pa.Table) -> pa.Table:
        slots, n = (np.frombuffer(b"".join(group[name].to_pylist()), kind) for name, kind in (("slots", np.uint32), ("n", np.uint8)))
        both = np.sort(slots.astype(np.uint64) << np.uint64(8) | n)
        slots = both >> np.uint64(8)
        first = np.flatnonzero(np.append(True, slots[1:] != slots[:-1]))
        found = slots[first[np.add.reduceat((both & np.uint64(255)).astype(np.int64), first) >= LEAST_SEEN]]
        found |= np.uint64(group["number"][0].as_py() << 32)
        return pa.table({"key": (found << np.uint64(32 - bits)).view(np.int64)})

    return docs.select("text").mapInArrow(count, "number int, slots binary, n binary").groupBy("number").applyInArrow(often, "key long")


def phrase_counts(docs: DataFrame, pairs: Broadcast, triples: Broadcast) -> DataFrame:
    """``context, last, length, n``: all phrases of two tokens or more that occur often enough.

    ``context`` is the key of the phrase without its last token. A phrase can
    only be frequent if all its pairs and triples are, which pass the sieves.
    """
    def counted(length: int, held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        context, last = map(np.concatenate, zip(*held, strict=True))
        keys = turned(context) ^ last
        order = np.argsort(keys)
        keys = keys[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        n = np.diff(np.append(first, len(keys)))
        return pa.RecordBatch.from_arrays([*(pa.array(x[order[first]].view(np.int64)) for x in (context, last)),
                                           pa.array(np.full(len(n), length, np.int32)), pa.array(n, pa.int64())], ["context", "last", "length", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, sizes = {length: [] for length in range(2, DEPTH + 2)}, dict.fromkeys(range(2, DEPTH + 2), 0)
        for batch in batches:
            for _, _, hashes, begins in batch_words(batch.column(0)):
                keys, place, _ = phrases(hashes, begins)
                ends = np.flatnonzero(place > 0)
                ends = ends[pairs.value(keys[1][ends])]
                for length in held:
                    if length > 2:
                        ends = longer_ends(ends, place, length)
                    if length == 3:
                        ends = ends[triples.value(keys[2][ends])]
                    held[length].append((keys[length - 2][ends - 1], keys[0][ends]))
                    sizes[length] += len(ends)
                    if sizes[length] >= STRETCH // 4:
                        yield counted(length, held[length])
                        held[length], sizes[length] = [], 0
        for length, size in sizes.items():
            if size:
                yield counted(length, held[length])

    return docs.select("text").mapInArrow(count, "context long, last long, length int, n long").groupBy(
        "context", "last", "length").agg(F.sum("n").alias("n")).filter(F.col("n") >= LEAST_SEEN)


def grow_tree(words: DataFrame, counted: DataFrame) -> DataFrame:
    """``key, word, n, gain``: what each phrase adds to the log10 probability of a text beyond that of its single words.

    ``words`` has ``key, n, chance``. Contexts are tried from short to long.
    Phrases that add nothing are left out, words are not.
    """
    known = words.filter(F.col("n") >= LEAST_SEEN).withColumn("tail", F.lit(0).cast("long"))
    gains = [words.select("key", F.lit(True).alias("word"), "n", F.lit(0.0).alias("gain"))]
    for length in range(2, DEPTH + 2):
        nexts = counted.filter(F.col("length") == length).select("context", "last", "n").join(
            known.select(F.col("key").alias("context"), F.col("n").alias("seen"), "tail"), "context").select(
            extended("context", "last").alias("key"), "context", extended("tail", "last").alias("suffix"), "n", (F.col("seen") + SMOOTHING).alias("seen")).join(
            known.select(F.col("key").alias("suffix"), F.col("chance").alias("shorter")), "suffix")
        sums = nexts.groupBy("context").agg(
            F.max("seen").alias("seen"), F.sum("n").alias("listed"), F.greatest(1 - F.sum("shorter"), F.lit(1e-9)).alias("rest"),
            F.sum(F.col("n") * F.log(F.col("n") / F.col("shorter") + SMOOTHING)).alias("fit"))
        states = sums.withColumn("left", F.col("seen") - SMOOTHING - F.col("listed")).withColumn(
            "back", (F.col("left") / F.col("rest") + SMOOTHING) / F.col("seen")).filter(
            F.col("fit") - F.col("listed") * F.log("seen") + F.col("left") * F.log("back") >= LEAST_GAIN)
        states = saved(states.select("context", "back"), "suffix_tree")
        chance = F.when(F.col("back").isNull(), F.col("shorter")).otherwise((F.col("n") + SMOOTHING * F.col("shorter")) / F.col("seen"))
        known = saved(nexts.join(states, "context", "left").select(
            "key", "n", chance.alias("chance"), F.coalesce(F.log10(chance / F.col("shorter") / F.col("back")), F.lit(0.0)).alias("gain"),
            F.col("suffix").alias("tail")), "suffix_tree")
        gains += [known.select("key", F.lit(False), "n", "gain"),
                  states.select(F.col("context").alias("key"), F.lit(False), F.lit(0).cast("long").alias("n"), F.log10("back").alias("gain"))]
    return reduce(DataFrame.unionAll, gains).groupBy("key").agg(
        F.max("word").alias("word"), F.sum("n").alias("n"), F.sum("gain").alias("gain")).filter("word or gain != 0")


def least_sent(entries: DataFrame) -> int:
    """Occurrences from which words and phrases are sent to all workers: as few as keep them within ``SENT``."""
    sizes = entries.filter(F.col("n") >= LEAST_SEEN).groupBy("n").agg(F.count("*").alias("size")).toArrow().sort_by([("n", "descending")])
    fits = int(np.searchsorted(np.cumsum(sizes["size"].to_numpy()), SENT, "right"))
    return sizes["n"][fits - 1].as_py() if fits else np.iinfo(np.int64).max


@dataclass
class Sent:
    """The most frequent words and phrases, sorted by key, and sieves of all phrases and of those to be looked up elsewhere.

    The last key is none of theirs. ``begins`` has where the keys with the same leading bits begin.
    """

    keys: np.ndarray
    counts: np.ndarray
    gains: np.ndarray
    begins: np.ndarray
    phrases: Sieve
    others: Sieve

    @classmethod
    def of(cls, top: pa.Table, phrases: Sieve, others: Sieve) -> Sent:
        keys = np.append(top["key"].to_numpy().view(np.uint64), np.uint64(2**64 - 1))
        order, bits = np.argsort(keys), len(keys).bit_length()
        keys, counts, gains = (x[order] for x in (keys, np.append(top["n"].to_numpy(), 0), np.append(top["gain"].to_numpy(), 0.0)))
        begins = np.searchsorted(keys, np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits)).astype(np.int32)
        return cls(keys, counts, gains, begins, phrases, others)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each key stands, and whether it is there at all."""
        at = self.begins[keys >> np.uint64(65 - len(self.begins).bit_length())]
        before = np.flatnonzero(self.keys[at] < keys)
        while len(before):
            at[before] += 1
            before = before[self.keys[at[before]] < keys[before]]
        return at, self.keys[at] == keys


def score_texts(docs: DataFrame, learn_from: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score``, learnt from the rows where ``learn_from`` holds.

    Tokens are a text's words and its end. ``n_known`` counts those that occur
    in the learnt texts. ``base_score`` is the log10 probability under single
    word counts with 0.1 added, ``score`` that of the suffix tree; both count
    all unknown words as one type. A null text is empty: only its end counts.
    Rows that repeat both id and text are one document.

    The most frequent words and phrases, of which there can be only so many,
    are looked up in each worker; all others are joined by a shuffle.
    """
    ship_package(docs.sparkSession)
    send = docs.sparkSession.sparkContext.broadcast
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), whole_text(text).alias("text"), learn_from.alias("learnt"))
    taught = rows.filter("learnt").select("text")
    counts = saved(word_counts(taught), "suffix_tree")
    tokens, types, once, twice = counts.agg(F.sum("n"), F.count("*"), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    tokens, discount = tokens or 0, (once + 0.5) / (once + 2 * twice + 1)
    total = max(tokens, 1)
    sieve = send(Sieve.of(counts.filter(F.col("n") >= LEAST_SEEN)))
    sieves = []
    for length in (2, 3):
        sieve = send(Sieve.of(saved(likely_phrases(taught, length, sieve, tokens), "suffix_tree")))
        sieves.append(sieve)
    counted = saved(phrase_counts(taught, *sieves), "suffix_tree")
    entries = saved(grow_tree(counts.withColumn("chance", (F.col("n") - discount) / total), counted), "suffix_tree")
    least = least_sent(entries)
    top = entries.filter((F.col("n") >= least) | (F.col("key") == END)).select(
        "key", F.when(F.col("word"), F.col("n")).otherwise(0).alias("n"), "gain").toArrow()
    others = entries.filter(~F.col("word") & (F.col("n") < least))
    model = send(Sent.of(top, Sieve.of(counted.select(extended("context", "last").alias("key"))), Sieve.of(others)))
    flat = np.log10(tokens + 0.1 * (types + 1))
    unknown = max(discount * types, 0.5) / total

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent = model.value
        bases = np.log10(sent.counts + 0.1) - flat
        trees = np.log10(np.where(sent.counts > 0, sent.counts - discount, 1) / total) + sent.gains
        for batch in batches:
            for first, last, hashes, begins in batch_words(batch.column("text")):
                keys, place, starts = phrases(hashes, begins)
                at, there = sent.find(keys[0])
                there &= sent.counts[at] > 0
                base, tree = np.where(there, bases[at], 0), np.where(there, trees[at], 0)
                asked = [np.flatnonzero(~there)]
                ends = np.flatnonzero(place > 0)
                for length in range(2, DEPTH + 2):
                    ends = ends[sent.phrases(keys[length - 1][ends])]
                    at, found = sent.find(keys[length - 1][ends])
                    tree[ends[found]] += sent.gains[at[found]]
                    rest = ends[~found]
                    asked.append(rest[sent.others(keys[length - 1][rest])])
                    ends = longer_ends(ends, place, length + 1)
                ids, texts = batch.column("doc_id")[first:last], batch.column("text_key")[first:last]
                whole = [np.zeros(last - first, np.int64), np.zeros(last - first, np.int32), np.diff(np.append(starts, len(place))),
                         np.add.reduceat(there.astype(np.int64), starts), np.add.reduceat(base, starts), np.add.reduceat(tree, starts)]
                yield pa.RecordBatch.from_arrays([ids, texts, *map(pa.array, whole)], NAMES)
                places = np.concatenate(asked)
                own = pa.array(np.searchsorted(starts, places, "right") - 1)
                none = np.zeros(len(places), np.int64)
                kinds = np.repeat(np.array([1, 2], np.int32), [len(asked[0]), len(places) - len(asked[0])])
                wanted = np.concatenate([x[y] for x, y in zip(keys, asked, strict=True)]).view(np.int64)
                yield pa.RecordBatch.from_arrays([ids.take(own), texts.take(own), *map(pa.array, (
                    wanted, kinds, none, none, none.astype(float), none.astype(float)))], NAMES)

    parts = rows.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        score, "doc_id long, text_key long, key long, kind int, n_tokens long, n_known long, base double, tree double")
    joined = parts.join(entries.drop("word"), "key", "left")
    n, word = F.coalesce("n", F.lit(0)), F.col("kind") == 1
    share = F.when(n > 0, (n - discount) / total).otherwise(unknown)
    copies = F.count_if(F.col("kind") == 0)
    gain = F.when(F.col("kind") > 0, F.coalesce("gain", F.lit(0.0))).otherwise(0.0)
    return joined.groupBy("doc_id", "text_key").agg(
        (F.sum("n_tokens") / copies).cast("long").alias("n_tokens"),
        (F.sum(F.col("n_known") + F.when(word & (n > 0), 1).otherwise(0)) / copies).cast("long").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.sum(F.col("base") + F.when(word, F.log10(n + 0.1) - float(flat)).otherwise(0.0)) / copies).alias("base_score"),
        (F.sum(F.col("tree") + gain + F.when(word, F.log10(share)).otherwise(0.0)) / copies).alias("score")).drop("text_key")


NAMES = ["doc_id", "text_key", "key", "kind", "n_tokens", "n_known", "base", "tree"]
