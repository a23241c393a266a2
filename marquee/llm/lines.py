"""Line deduplication with a sharded minimal perfect hash instead of a join of lines.

All distinct lines of the corpus are dealt into shards by hash. A shard's
minimal perfect hash gives each of its lines a slot of its own, without
storing them, in three arrays: a fingerprint, the number of documents that hold
the line, and the document that keeps it. The documents' line hashes then
stream past the shards' arrays and read their slots.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from marquee.llm.shared import frees_memory, lower_ascii, saved, whole_text
from marquee.llm.words import mix
from marquee.session import ship_package

SHARD_LINES = 100_000
#: Parts into which each shard's readers are split, so that a very common line isn't read in one task.
READERS = 16
NO_ID = -(1 << 63)


class PerfectHash:
    """A minimal perfect hash: levels of bit arrays, each with the keys that collided in those before.

    A key's slot is the rank of its bit. Only keys it was built from have one.
    """

    def __init__(self, keys: np.ndarray) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        rank, left = 0, np.unique(keys)
        while len(left):
            place = self._place(left, len(self.levels), 2 * len(left))
            alone = np.bincount(place, minlength=2 * len(left)) == 1
            bits = np.packbits(alone)
            ranks = rank + np.append(0, np.cumsum(np.bitwise_count(bits)))
            self.levels.append((bits, ranks.astype(np.int32)))
            rank, left = int(ranks[-1]), left[~alone[place]]

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys.view(np.uint64) + np.uint64(level)) % np.uint64(size)).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key."""
        slots, left, count = np.zeros(len(keys), np.int64), np.arange(len(keys)), 0
        for level, (bits, ranks) in enumerate(self.levels):
            size = 2 * (int(self.levels[-1][1][-1]) - count)
            place = self._place(keys[left], level, size)
            byte, bit = place >> 3, (7 - (place & 7)).astype(np.uint8)
            there = (bits[byte] >> bit & 1).astype(bool)
            before = np.bitwise_count(bits[byte] >> bit >> np.uint8(1))
            slots[left[there]] = ranks[byte[there]] + before[there]
            left, count = left[~there], int(ranks[-1])
        return slots


@dataclass
class Shard:
    """The arrays of one shard, in the order of its perfect hash."""

    slot: PerfectHash
    prints: np.ndarray
    counts: np.ndarray
    keepers: np.ndarray

    @classmethod
    def of(cls, lines: pd.DataFrame) -> Shard:
        slot = PerfectHash(lines["line"].to_numpy())
        order = np.argsort(slot(lines["line"].to_numpy()))
        return cls(slot, *(lines[c].to_numpy()[order] for c in ("print", "held_by", "keeper")))


def long_lines(docs: DataFrame, least_chars: int) -> DataFrame:
    """``doc_id, text_key, at, line, print``: the place and hashes of each line's key of ``least_chars`` or more.

    A key is the line without white space at its ends and with A-Z lower-cased.
    """
    lines = docs.select("doc_id", "text_key", F.posexplode(F.split("text", "\n")).alias("at", "own"))
    key = F.btrim("own", F.lit(" \t\n\x0b\x0c\r"))
    return lines.select("doc_id", "text_key", "at", key.alias("key")).filter(F.char_length("key") >= least_chars).select(
        "doc_id", "text_key", "at", lower_ascii(F.col("key")).alias("key")).select(
        "doc_id", "text_key", "at", F.xxhash64("key").alias("line"), F.hash("key").alias("print"))


def repeated_lines(docs: DataFrame, least_chars: int, least_docs: int) -> DataFrame:
    """``doc_id, text_key, at``: the lines to drop, by their place in the text."""
    lines = saved(long_lines(docs, least_chars), "lines")
    known = lines.groupBy("line", "print").agg(F.count_distinct("doc_id").alias("held_by"), F.max("doc_id").alias("keeper"))
    known = saved(known, "lines")
    shards = known.count() // SHARD_LINES + 1
    shard = F.pmod(F.xxhash64("line"), F.lit(shards)).alias("shard")

    def build(part: pd.DataFrame) -> pd.DataFrame:
        # Two lines of one hash (never seen) would need two slots: the one with the larger count is then looked up.
        part = part.sort_values("held_by").drop_duplicates("line", keep="last")
        return pd.DataFrame({"shard": part["shard"].iloc[:1], "arrays": [pickle.dumps(Shard.of(part))]})

    index = known.select(shard, "line", "print", "held_by", "keeper").groupBy("shard").applyInPandas(build, "shard long, arrays binary")
    reader = F.pmod(F.xxhash64("doc_id", "at"), F.lit(READERS)).alias("reader")
    probes = lines.select(shard, reader, "doc_id", "text_key", "at", "line", "print", F.lit(None).cast("binary").alias("arrays"))
    everywhere = index.select("shard", F.explode(F.sequence(F.lit(0), F.lit(READERS - 1)).cast("array<long>")).alias("reader"), "arrays")

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            arrays = batch.column("arrays")
            marks = np.flatnonzero(arrays.is_valid().to_numpy(zero_copy_only=False)).tolist()
            for a, b in zip([-1, *marks], [*marks, batch.num_rows], strict=True):
                if a >= 0:
                    held = pickle.loads(arrays[a].as_py())
                part = batch.slice(a + 1, b - a - 1)
                if part.num_rows and held is not None:
                    slot = held.slot(part.column("line").to_numpy())
                    drop = (held.prints[slot] == part.column("print").to_numpy()) & (held.counts[slot] >= least_docs)
                    drop &= held.keepers[slot] != part.column("doc_id").to_numpy()
                    yield part.select(["doc_id", "text_key", "at"]).filter(pa.array(drop))

    # Each reader's rows follow the arrays that they are looked up in.
    return (probes.unionByName(everywhere, allowMissingColumns=True).repartition("shard", "reader")
            .sortWithinPartitions("shard", "reader", F.col("arrays").isNull())
            .mapInArrow(frees_memory(probe), "doc_id long, text_key long, at int"))


@F.arrow_udf(StringType())
def _without(texts: pa.Array, dropped: pa.Array) -> pa.Array:
    kept = []
    for text, places in zip(texts.to_pylist(), dropped.to_pylist(), strict=True):
        gone = set(places or ())
        kept.append(None if text is None else "\n".join(line for at, line in enumerate(text.split("\n")) if at not in gone))
    return pa.array(kept, pa.string())


def drop_repeated_lines(docs: DataFrame, least_chars: int = 40, least_docs: int = 5,
                        doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc, kept_text, n_lines, n_dropped`` for every row; ``doc`` holds the row's own columns.

    Lines end at ``\\n``. A line whose key has at least ``least_chars``
    characters and stands in at least ``least_docs`` documents is dropped from
    all but the one with the largest id. A null or empty text is one empty
    line. Rows that repeat an id count as one document for a line; a null id
    counts as one document with the smallest id.
    """
    ship_package(docs.sparkSession)
    own_id = F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID)).alias("doc_id")
    rows = docs.select(own_id, whole_text(text).alias("text")).select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    dropped = repeated_lines(rows, least_chars, least_docs).groupBy("doc_id", "text_key").agg(F.collect_set("at").alias("dropped"))
    packed = docs.select(F.struct("*").alias("doc"), own_id, F.xxhash64(whole_text(text)).alias("text_key"))
    # Beside its row, the text would be exchanged and sorted twice.
    joined, own_text = packed.join(dropped, ["doc_id", "text_key"], "left"), F.coalesce(F.col("doc")[text], F.lit(""))
    shortened = _without(F.when(F.col("dropped").isNotNull(), own_text), F.col("dropped"))
    return joined.select("doc", F.coalesce(shortened, own_text).alias("kept_text"),
                         (F.regexp_count(own_text, F.lit("\n")) + 1).cast("long").alias("n_lines"),
                         F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))
