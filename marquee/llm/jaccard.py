"""Similarity join of documents on the Jaccard index of their word n-grams.

The documents' n-grams form a sparse matrix, one row per distinct n-gram set.
Overlaps are products of blocks of that matrix with each other; sizes bound
which rows can link at all. Three steps keep it far from comparing everything:

1. Rows that may link are found without loss. Two sets of at most ``n``
   n-grams that link differ in at most ``D(n)`` of them. Cut the range of
   n-gram hashes into more than ``D(n)`` parts, and at least one part is equal
   in both. So each set sends a hash of every part, and equal parts meet. Parts
   of fewer than two n-grams say too little and aren't sent; there are enough
   spare parts to make up for them. The few sets in which there are not also
   send the first n-grams of their order, of which linked sets share one.
2. Two sets that link have more than one part in common. So each set can spare
   some parts and still meet the other: it gives up those that most sets share.
   What then still meets, directly or through others, forms a cluster, and each
   set is in one cluster only. Documents that merely quote the same passages
   mostly fall apart here.
3. Within a cluster, blocks of rows are multiplied, two blocks in one task.
   Only links that join two groups leave a task, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import exp, sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.components import connected_components
from marquee.llm.shared import frees_memory, saved
from marquee.llm.words import batch_words, mix
from marquee.session import ship_package

#: N-grams in one block of the matrix, about; a task holds two blocks.
BLOCK_GRAMS = 1_000_000
#: N-grams of small clusters that share a task, about.
TASK_GRAMS = 2_000_000
#: Overlap counts held at once.
OVERLAPS = 1 << 22
#: Bits of the map that marks the documents to read again.
MAP_BITS = 1 << 26


def gram_sets(hashes: np.ndarray, begins: np.ndarray, n: int) -> Iterator[np.ndarray]:
    """Each text's distinct word n-grams as sorted 64-bit hashes; a shorter text is one n-gram."""
    grams = np.zeros(max(len(hashes) - n + 1, 0), np.uint64)
    for i in range(n):
        grams = mix(grams + np.uint64(i + 1)) + hashes[i:i + len(grams)]
    for a, b in zip(begins[:-1], begins[1:], strict=True):
        if b - a >= n:
            found = np.sort(grams[a:b - n + 1])
            yield found[np.concatenate([[True], found[1:] != found[:-1]])]
        else:
            yield mix(np.array([int(hashes[a:b] @ np.arange(3, 3 + b - a, dtype=np.uint64)) ^ int(b - a)], np.uint64)) if b > a else grams[:0]


def set_id(grams: np.ndarray) -> int:
    """One number for a whole set: equal sets share it, others meet with a chance of about 2^-64."""
    return int((mix(grams).sum(dtype=np.uint64) + np.uint64(len(grams))).astype(np.int64))


def may_differ(size: int, other: int, percent: int) -> int:
    """In how many n-grams two sets of these sizes can differ if they link."""
    return (size + other) * (100 - percent) // (100 + percent)


@lru_cache(1 << 16)
def parts_for(size: int, percent: int) -> int:
    """Into how many parts sets are cut when the larger of a pair has ``size`` n-grams, on a coarse scale."""
    differ = may_differ(size, size, percent)
    if not differ:
        return 1
    parts, step = differ + 2, max(1, differ // 16)
    while parts < 1.4 * differ + 3:
        small = parts * exp(-size / parts) * (1 + size / parts)
        if parts - differ > small + 2 * sqrt(small) + 1:
            break
        parts += step
    scale = 1 << max(0, parts.bit_length() - 3)
    return -(-parts // scale) * scale


@lru_cache(1 << 16)
def part_counts(size: int, percent: int) -> dict[int, int]:
    """Every number of parts that a pair with a set of ``size`` may use, and how many are equal at least."""
    largest, n, counts = 100 * size // percent, size, {}
    while n <= largest:
        step = max(1, n // 64)
        for at in (n, min(n + step - 1, largest)):
            parts = parts_for(at, percent)
            counts[parts] = min(counts.get(parts, parts), parts - may_differ(size, min(n + step - 1, largest), percent))
        n += step
    return {parts: equal for parts, equal in counts.items() if parts > 1}


def meeting_keys(grams: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes that sets which link and differ have in common, and the family of each hash.

    A family is one way to cut the set, as ``parts << 32 | spare``. Whatever
    the order of all hashes, two linked sets still share one if each gives up
    the last ``spare`` of a family.
    """
    sums = np.append(np.zeros(1, np.uint64), np.cumsum(mix(grams), dtype=np.uint64))
    keys, families, gap = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], False
    for parts, equal in part_counts(len(grams), percent).items():
        edges = (np.arange(1, parts, dtype=np.uint64) * np.uint64((1 << 64) // parts))
        at = np.concatenate([[0], np.searchsorted(grams, edges), [len(grams)]])
        full = np.flatnonzero(np.diff(at) > 1)
        sent = equal - (parts - len(full))
        gap |= sent <= 0
        keys.append(mix(sums[at[full + 1]] - sums[at[full]] + mix((full + parts * 1_000_003).astype(np.uint64))))
        families.append(np.full(len(full), parts << 32 | max(sent - 1, 0)))
    if gap:
        keys.append(mix(grams[:len(grams) - -(-percent * len(grams) // 100) + 1] ^ np.uint64(0x5DEECE66D)))
        families.append(np.zeros(len(keys[-1]), np.int64))
    return np.concatenate(keys), np.concatenate(families)


def links_within(sets: list[np.ndarray], percent: int, split: int = 0) -> list[tuple[int, int]]:
    """Links that join the given sets into their groups, at most one fewer than there are sets.

    Multiplies the incidence matrix with itself, some rows at a time: columns
    that many rows share as a dense product, the others by their few pairs.
    With ``split``, only links between sets before and from it are looked for.
    """
    count, sizes = len(sets), np.array([len(s) for s in sets])
    grams, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(count), sizes)
    width = np.bincount(column, minlength=len(grams))
    shared = width[column] > 1
    row, column = row[shared], column[shared]
    often = width > max(8, count // 16)
    place = np.cumsum(often) - 1
    dense = np.zeros((count, int(often.sum())), np.float32)
    at = often[column]
    dense[row[at], place[column[at]]] = 1
    order = np.lexsort((row[~at], column[~at]))
    row, column = row[~at][order], column[~at][order]
    starts = np.searchsorted(column, column, "left")
    group = np.arange(count)

    def root(i: int) -> int:
        while group[i] != i:
            group[i] = group[group[i]]
            i = group[i]
        return i

    links, step_rows = [], max(1, OVERLAPS // count)
    for first in range(0, split or count, step_rows):
        last = min(first + step_rows, split or count)
        overlap = dense[first:last] @ dense.T
        mine = np.flatnonzero((row >= first) & (row < last))
        for back in range(1, int(width[~often].max(initial=1))):
            for step in (-back, back):
                other = mine + step
                ok = (other >= 0) & (other < len(row))
                a, b = mine[ok], other[ok]
                same = starts[a] == starts[b]
                np.add.at(overlap, (row[a[same]] - first, row[b[same]]), 1)
        # overlap / union >= percent / 100, in numbers that are exact below 2^53.
        found = (100.0 + percent) * overlap.astype(np.float64) >= percent * (sizes[first:last, None] + sizes)
        found &= np.arange(count) >= split if split else np.arange(count) > np.arange(first, last)[:, None]
        for a, b in np.argwhere(found):
            x, y = root(a + first), root(b)
            if x != y:
                group[max(x, y)] = min(x, y)
                links.append((int(a) + first, int(b)))
    return links


def similar_groups(docs: DataFrame, n: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    Two documents link when their sets of word ``n``-grams share at least
    ``percent`` percent of their union; a component is what links reach, named
    by its smallest id. A text shorter than ``n`` words is one n-gram. A text
    without words, or null, has an empty set and is linked with nothing. Rows
    that repeat an id get a row each; null ids are no smallest id unless a
    component has no other.
    """
    ship_package(docs.sparkSession)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, hashes, begins in batch_words(batch.column(1)):
                found = [(len(grams), set_id(grams) if len(grams) else None) for grams in gram_sets(hashes, begins, n)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:last], *(pa.array([x[i] for x in found], pa.int64()) for i in (0, 1))],
                    ["doc_id", "n_shingles", "node"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for _, _, hashes, begins in batch_words(batch.column(1)):
                nodes, keys, families = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
                for grams in gram_sets(hashes, begins, n):
                    node = set_id(grams)
                    if len(grams) and node not in seen:
                        seen.add(node)
                        found = meeting_keys(grams, percent)
                        keys.append(found[0])
                        families.append(found[1])
                        nodes.append(np.full(len(found[0]), node))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(nodes)), pa.array(np.concatenate(keys).view(np.int64)),
                                                  pa.array(np.concatenate(families))], ["node", "key", "family"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    sets = saved(rows.mapInArrow(frees_memory(describe), "doc_id long, n_shingles long, node long"), "jaccard")
    links = _cluster_links(rows, sets, _clusters(rows.mapInArrow(frees_memory(meet), "node long, key long, family long")), n, percent)
    groups = connected_components(links).select(F.col("node").alias("member"), "root")
    placed = sets.select("doc_id", "n_shingles", "node").join(groups, F.col("node") == F.col("member"), "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "node").alias("node"))
    named = placed.filter("node is not null").groupBy("node").agg(F.min("doc_id").alias("component_id")).withColumnRenamed("node", "name")
    return placed.join(named, F.col("node") == F.col("name"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _clusters(met: DataFrame) -> DataFrame:
    """``node, cluster`` for the sets that share a key, directly or through others, once each has given up what it can spare."""
    same = Window.partitionBy("key")
    marks = {"least": F.min("node"), "greatest": F.max("node"), "holders": F.count("node")}
    shared = (met.select("node", "key", "family", *[mark.over(same).alias(name) for name, mark in marks.items()])
              .filter("least < greatest").groupBy("node", "family", "key").agg(F.max("holders").alias("holders")))
    common = F.row_number().over(Window.partitionBy("node", "family").orderBy(F.desc("holders"), "key"))
    kept = saved(shared.withColumn("common", common).filter(F.col("common") > F.col("family").bitwiseAND((1 << 32) - 1))
                 .select("node", "key"), "jaccard")
    first = kept.groupBy("key").agg(F.min("node").alias("root"), F.max("node").alias("last")).filter("root < last")
    reached = connected_components(kept.join(first.select("key", "root"), "key").select("node", "root"))
    return reached.select("node", F.col("root").alias("cluster")).unionByName(
        reached.select(F.col("root").alias("node"), F.col("root").alias("cluster")).distinct())


def _cluster_links(rows: DataFrame, sets: DataFrame, members: DataFrame, n: int, percent: int) -> DataFrame:
    """``node, root`` for the links found in each cluster of sets that have met."""
    # One document stands for each set; its n-grams are read again only here.
    chosen = saved(sets.groupBy("node").agg(F.min("doc_id").alias("chosen"), F.max("n_shingles").alias("size"))
                   .join(members, "node"), "jaccard")
    weight = F.sum("size").alias("weight")
    weights = chosen.groupBy("cluster").agg(weight)
    tasks = int((chosen.agg(weight).first()[0] or 0) // TASK_GRAMS) + 1
    blocks = F.ceil(F.col("weight") / BLOCK_GRAMS)
    placed = chosen.join(weights, "cluster").select(
        "node", "chosen", "cluster", blocks.alias("blocks"), F.pmod(F.xxhash64("node"), blocks).alias("block"))
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda other: F.struct(
        F.least("block", other).alias("low"), F.greatest("block", other).alias("high")))
    # Small clusters share a task; a large one has a task for each pair of its blocks.
    placed = placed.select("node", "chosen", "cluster", "block", F.explode(pairs).alias("pair"), (F.col("blocks") > 1).alias("large")).select(
        "node", "chosen", "cluster", "block", "pair.low", "pair.high",
        F.when(F.col("large"), F.xxhash64("cluster", "pair")).otherwise(F.pmod(F.xxhash64("cluster"), F.lit(tasks))).alias("task"))

    marked = _bit_map(chosen.select("chosen"))

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot = batch.column("slot").to_numpy()
            batch = batch.filter(pa.array((marked.value[slot >> 6] >> (slot & 63).astype(np.uint64) & np.uint64(1)).astype(bool)))
            for first, last, hashes, begins in batch_words(batch.column("text")):
                found = [*gram_sets(hashes, begins, n)]
                ends = np.cumsum([0, *map(len, found)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([set_id(g) for g in found], pa.int64()),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(found).view(np.int64)))],
                    ["own_node", "grams"])

    def multiply(task: pd.DataFrame) -> pd.DataFrame:
        found = []
        for (_, low, high), part in task.groupby(["cluster", "low", "high"]):
            part = part.drop_duplicates("node").sort_values(["block", "node"])
            nodes = part["node"].to_numpy()
            split = int((part["block"] == low).sum()) if low != high else 0
            if len(nodes) > max(split, 1):
                pairs = links_within([g.view(np.uint64) for g in part["grams"]], percent, split)
                found += [(nodes[a], nodes[b]) for a, b in pairs]
        return pd.DataFrame(np.array(found, np.int64).reshape(-1, 2), columns=["node", "root"])

    read = rows.select("text", _slot("doc_id").alias("slot")).mapInArrow(frees_memory(grams), "own_node long, grams array<long>")
    return placed.join(read, F.col("node") == F.col("own_node")).groupBy("task").applyInPandas(multiply, "node long, root long")


def _slot(doc_id: str) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(MAP_BITS))


def _bit_map(chosen: DataFrame) -> Broadcast:
    """A bit map of fixed size with the slots of the chosen ids set.

    It spares most other documents a second reading; those that share a slot
    are dropped by the join that follows.
    """
    bits = chosen.select(_slot("chosen").alias("slot")).groupBy(F.shiftright("slot", 6).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits"))
    found, table = bits.toPandas(), np.zeros(MAP_BITS >> 6, np.uint64)
    table[found["at"].to_numpy()] = found["bits"].to_numpy(np.int64).view(np.uint64)
    return chosen.sparkSession.sparkContext.broadcast(table)
