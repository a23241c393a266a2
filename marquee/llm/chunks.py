"""Repeated passages, found by content-defined chunks that every long passage holds.

A gear hash rolls over the bytes of a text; its value depends on the last 32
bytes alone. Of every ``WINDOW`` neighbouring words, a chunk begins at the one
that the smallest hash follows, and it ends after ``SHORTEST`` to ``LONGEST``
words, again where the hash is smallest. So words put in before a passage shift
no chunk within it, and each passage of ``PASSAGE`` words holds a chunk that is
cut alike wherever the passage stands. Chunks are compared by digest, and those
that two documents share are extended on both sides as far as the texts agree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.shared import saved, whole_text
from marquee.llm.sieve import Sieve
from marquee.llm.words import mix, pieces, text_buffers
from marquee.session import ship_package

#: Words of the passages that are always found, and of the shortest and longest chunk.
PASSAGE, SHORTEST, LONGEST = 50, 17, 24
#: Neighbouring words of which one begins a chunk: as many as begin a longest chunk within a passage.
WINDOW = PASSAGE - LONGEST + 1
#: Bytes that the gear hash reaches back; the shortest chunk has more.
GEAR_BYTES = 32
_GEAR = (mix(np.arange(1, 257, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_NONE = np.uint32(2**32 - 1)


def slide(values: np.ndarray, best: Callable) -> np.ndarray:
    """``best`` of every ``WINDOW`` values in a row."""
    for step in (1, 2, 4, 8, WINDOW - 16):
        values = best(values[:-step], values[step:])
    return values


def gear_hashes(text: np.ndarray) -> np.ndarray:
    """The gear hash at each byte: the sum of the last 32 bytes' random numbers, each shifted by its distance."""
    hashes, reach = _GEAR[text], 1
    while reach < GEAR_BYTES:
        earlier = hashes[:-reach] << np.uint32(reach)
        hashes = hashes.copy()
        hashes[reach:] += earlier
        reach *= 2
    return hashes


def cut_chunks(text: np.ndarray, starts: np.ndarray, stops: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first word of each chunk of consecutive texts, and the word after its last. At a text's ends, windows are cut short."""
    hashes = gear_hashes(text)
    own = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    fits = np.flatnonzero(firsts[1:][own] - np.arange(len(starts)) >= LONGEST)
    apart = WINDOW - 1
    place = fits + apart * (own[fits] + 1)
    spread = np.full(len(starts) + apart * (len(firsts) + 1), _NONE)
    spread[place] = hashes[starts[fits] + GEAR_BYTES - 1]
    begin = fits[spread[place] == slide(slide(spread, np.minimum), np.maximum)[place - apart]]
    lengths = np.arange(SHORTEST, LONGEST + 1)
    return begin, begin + lengths[np.argmin(hashes[stops[begin[:, None] + lengths - 1] - 1], axis=1)]


def word_bounds(text: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of consecutive texts starts and stops."""
    inner = ~_SPACE[text]
    first, last = inner.copy(), inner.copy()
    first[1:] &= ~inner[:-1]
    last[:-1] &= ~inner[1:]
    filled = begins[1:] > begins[:-1]
    for edge, at in ((first, begins[:-1][filled]), (last, begins[1:][filled] - 1)):
        edge[at] = inner[at]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def text_chunks(batch: pa.RecordBatch) -> Iterator[tuple]:
    """For each piece of a batch: its bytes, word starts and stops, each text's first word and first byte, the first row, and
    of each chunk the row, first word, word after the last and digest."""
    data, offsets = text_buffers(batch.column("text"))
    for first, last in pieces(offsets):
        piece, begins = data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        starts, stops = word_bounds(piece, begins)
        if len(starts) < SHORTEST:
            continue
        firsts = np.searchsorted(starts, begins)
        at, end = cut_chunks(piece, starts, stops, firsts)
        raw = piece.tobytes()
        digests = np.frombuffer(b"".join(hashlib.md5(raw[a:b]).digest() for a, b in zip(
            starts[at].tolist(), stops[end - 1].tolist(), strict=True)), np.int64).reshape(-1, 2)
        yield raw, starts, stops, firsts, begins, first, np.searchsorted(firsts, at, "right") - 1, at, end, digests


def agreeing(a: str, b: str) -> int:
    """Length of the longest common start."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        half = (low + high + 1) // 2
        low, high = (half, high) if a[low:half] == b[low:half] else (low, half - 1)
    return low


def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Widen each chunk as far as the text around it is that of the first document."""
    def begun(text: str) -> int:
        return len(text.encode().split())

    for batch in batches:
        wider = []
        for before, after, first_before, first_after in zip(*(batch.column(x).to_pylist() for x in (
                "before", "after", "first_before", "first_after")), strict=True):
            cut = len(before) - agreeing(before[::-1], first_before[::-1])
            more = after[:agreeing(after, first_after)]
            wider.append((len(before[cut:].encode()), len(more.encode()), begun(before) - begun(before[:cut]), begun(more)))
        left, right, words_left, words_right = np.array(wider, np.int32).reshape(-1, 4).T
        start, stop, word, last_word = (batch.column(x).to_numpy() for x in ("start", "stop", "word", "last_word"))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_key"), batch.column("first_doc_id"),
             *map(pa.array, (start - left, stop + right, word - words_left, last_word + words_right))],
            ["doc_id", "text_key", "first_doc_id", "start", "stop", "word", "last_word"])


def repeated_passages(docs: DataFrame, least_words: int = 20, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, start, stop, words, first_doc_id, text_key``: passages that stand in an earlier document too.

    One row for each stretch, in bytes of the text, that is covered by passages
    which also occur in a document of smaller id; ``first_doc_id`` is the
    smallest id that holds the first of them. The first document keeps its
    passage and isn't listed. Every repeated passage of ``PASSAGE`` words is
    found, and shorter ones where they hold a chunk; short common lines are
    spared. A chunk is extended by the text of the first document that holds it.
    Null and empty texts have no passages, and rows with a null id take no part.
    ``text_key`` is the text's hash, which tells apart rows of one id.
    """
    ship_package(docs.sparkSession)
    rows = docs.filter(F.col(doc_id).isNotNull()).select(F.col(doc_id).cast("long").alias("doc_id"), whole_text(text).alias("text"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for *_, first, own, _, _, digests in text_chunks(batch):
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(own + first)), pa.array(digests[:, 0].copy())], ["doc_id", "key"])

    shared = saved(rows.mapInArrow(digest, "doc_id long, key long").groupBy("key").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first < last").select("key"), "passages")
    sieve = docs.sparkSession.sparkContext.broadcast(Sieve.of(shared))

    def surround(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for raw, starts, stops, firsts, begins, first, own, at, end, digests in text_chunks(batch):
                kept = sieve.value(digests[:, 0].view(np.uint64))
                own, at, end, digests = own[kept], at[kept], end[kept], digests[kept]
                start, stop, base = starts[at], stops[end - 1], begins[own]
                left = np.where(at - WINDOW > firsts[own], starts[np.maximum(at - WINDOW, 0)], base)
                beyond = end - 1 + PASSAGE - SHORTEST
                right = np.where(beyond < firsts[own + 1], stops[np.minimum(beyond, len(stops) - 1)], begins[own + 1])
                cut = lambda a, b: pa.array([raw[x:y].decode() for x, y in zip(a.tolist(), b.tolist(), strict=True)], pa.string())
                rows = pa.array(own + first)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(rows), batch.column("text_key").take(rows), pa.array(digests[:, 0].copy()), pa.array(digests[:, 1].copy()),
                     *(pa.array(x.astype(np.int32)) for x in (start - base, stop - base, at - firsts[own], end - firsts[own])), cut(left, start), cut(stop, right)],
                    ["doc_id", "text_key", "high", "low", "start", "stop", "word", "last_word", "before", "after"])

    # Cut twice rather than saved: the text around the chunks takes much room.
    chunks = rows.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        surround, "doc_id long, text_key long, high long, low long, start int, stop int, word int, last_word int, before string, after string")
    # Saved, so that the join can split the rows of a chunk that very many documents hold.
    seen = saved(chunks.groupBy("high", "low").agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last"),
                                            F.min_by(F.struct("before", "after"), "doc_id").alias("around")).filter("first_doc_id < last").select(
        "high", "low", "first_doc_id", F.col("around.before").alias("first_before"), F.col("around.after").alias("first_after")), "passages")
    again = chunks.join(seen, ["high", "low"]).filter(F.col("doc_id") > F.col("first_doc_id")).drop("high", "low").mapInArrow(
        extend, "doc_id long, text_key long, first_doc_id long, start int, stop int, word int, last_word int")
    order = Window.partitionBy("doc_id", "text_key").orderBy("start", "stop")
    breaks = F.coalesce(F.col("start") > F.max("stop").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True)).cast("int")
    runs = again.withColumn("breaks", breaks).withColumn("run", F.sum("breaks").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy("doc_id", "text_key", "run").agg(
        F.min("start").alias("start"), F.max("stop").alias("stop"), (F.max("last_word") - F.min("word")).alias("words"),
        F.min_by("first_doc_id", F.struct("start", "first_doc_id")).alias("first_doc_id")).filter(F.col("words") >= least_words).select(
        "doc_id", "start", "stop", "words", "first_doc_id", "text_key")
