"""Hard negatives: rows of another label that an anchor scores just below its positives.

Anchors that are close to each other score any row alike: two scores differ by at
most the anchors' distance times the row's length. So anchors form a minimum
spanning tree. From the scores at a parent, the length of the edge and the rows'
lengths follow bounds for the child, and only rows whose bounds overlap the score
window of one of the child's positives are scored again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.shared import saved
from marquee.session import ship_package

#: Rows and anchors that meet in one task.
SHARD_ROWS = 8192
BLOCK_ANCHORS = 4096
#: Anchors in one spanning tree.
TREE_ANCHORS = 512


def spanning_tree(points: np.ndarray) -> Iterator[tuple[int, int, float]]:
    """``child, parent, distance`` of a minimum spanning tree, parents first. The first point is its own parent."""
    near, parent, waiting = np.full(len(points), np.inf), np.zeros(len(points), int), np.ones(len(points), bool)
    near[0] = 0
    while waiting.any():
        child = int(np.argmin(np.where(waiting, near, np.inf)))
        waiting[child] = False
        yield child, int(parent[child]), float(near[child])
        distance = np.sqrt(((points - points[child]) ** 2).sum(1))
        closer = waiting & (distance < near)
        near[closer], parent[closer] = distance[closer], child


def bounded_scores(anchors: np.ndarray, rows: np.ndarray, low: np.ndarray, high: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``anchor, at, scores``: all rows that an anchor scores from ``low`` to ``high``, and perhaps others, with their exact scores."""
    length = np.sqrt((rows**2).sum(1))
    least, most = np.zeros((2, len(anchors), len(rows)))
    for child, parent, distance in spanning_tree(anchors):
        if child == parent:
            at = np.arange(len(rows))
        else:
            # A little more than the distance, for what the square roots round off.
            slack = distance * length * (1 + 1e-9) + 1e-6
            least[child], most[child] = least[parent] - slack, most[parent] + slack
            at = np.flatnonzero((most[child] >= low[child]) & (least[child] <= high[child]))
        score = rows[at] @ anchors[child]
        least[child, at] = most[child, at] = score
        yield child, at, score


def _meetings(anchors: DataFrame, rows: DataFrame, search: Callable, schema: str) -> DataFrame:
    """``search(anchors, rows)`` over every block of anchors and shard of rows, each pair in a task of its own."""
    shards, blocks = rows.count() // SHARD_ROWS + 1, anchors.count() // BLOCK_ANCHORS + 1
    place = lambda key, parts: F.pmod(F.xxhash64(key, "terms"), F.lit(parts))
    each = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)).cast("array<long>"))
    sent = anchors.withColumns({"block": place("anchor_id", blocks), "shard": each(shards)})
    met = rows.withColumns({"shard": place("vec_id", shards), "block": each(blocks)})
    return sent.groupBy("shard", "block").cogroup(met.groupBy("shard", "block")).applyInPandas(search, schema)


def _matrix(terms: pd.Series) -> np.ndarray:
    return np.stack(terms.to_numpy()).astype(np.float64)


def _by_width(anchors: pd.DataFrame, rows: pd.DataFrame) -> Iterator[tuple[pd.DataFrame, pd.DataFrame]]:
    """Anchors and rows whose vectors are equally long; rows by id."""
    rows = rows.sort_values("vec_id")
    widths = rows["terms"].map(len)
    for width, alike in anchors.groupby(anchors["terms"].map(len)):
        own = rows[widths == width]
        if len(own):
            yield alike, own


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, k: int = 10, low: int = 30, high: int = 90) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id, label, terms``, as from :func:`marquee.llm.topk.quantized`;
    scores are integer inner products, exact below 2^53, higher ones first and
    ties by the smaller id. An anchor's positives are the best ``positives``
    other rows of its label. For each, the best ``k`` rows of another label
    follow whose score lies between ``low`` and ``high`` percent of the
    positive's.

    Rows with a null label take no part. An anchor id that repeats is asked once,
    with the vector that sorts first; other rows that repeat an id count each.
    An id is never its own positive. Vectors of another width aren't compared.
    """
    ship_package(vectors.sparkSession)
    vectors = saved(vectors.filter("label is not null").select("vec_id", F.col("label").cast("long").alias("label"), "terms"), "negatives")
    anchors = vectors.filter(is_anchor).groupBy("vec_id").agg(F.min(F.struct("terms", "label")).alias("own")).select(
        F.col("vec_id").alias("anchor_id"), "own.*")

    def nearest(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = [np.zeros((3, 0), np.int64)]
        for alike, own in _by_width(anchors, rows):
            for label, asked in alike.groupby("label"):
                same = own[own["label"] == label]
                if same.empty:
                    continue
                ids, terms = same["vec_id"].to_numpy(), _matrix(same["terms"])
                for anchor, vector in zip(asked["anchor_id"], asked["terms"], strict=True):
                    score = np.where(ids == anchor, -np.inf, terms @ vector.astype(np.float64))
                    best = np.argsort(-score, kind="stable")[:positives]
                    best = best[score[best] > -np.inf]
                    found.append(np.stack([np.full(len(best), anchor), ids[best], score[best].astype(np.int64)]))
        return pd.DataFrame(np.concatenate(found, 1).T, columns=["anchor_id", "positive_id", "positive_score"])

    rank = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id"))
    pairs = _meetings(anchors, vectors, nearest, "anchor_id long, positive_id long, positive_score long").withColumn(
        "rank", rank).filter(F.col("rank") <= positives).groupBy("anchor_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "positive_id", "positive_score"))).alias("positives"))
    asked = saved(anchors.join(pairs, "anchor_id"), "negatives")

    def mine(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = [np.zeros((6, 0), np.int64)]
        for alike, own in _by_width(anchors, rows):
            ids, labels, terms = own["vec_id"].to_numpy(), own["label"].to_numpy(), _matrix(own["terms"])
            for first in range(0, len(alike), TREE_ANCHORS):
                part = alike.iloc[first:first + TREE_ANCHORS]
                scores = [np.array([p["positive_score"] for p in own]) for own in part["positives"]]
                least, most = (np.array([share * best(own) / 100 for own in scores]) for share, best in ((low, np.min), (high, np.max)))
                for i, at, score in bounded_scores(_matrix(part["terms"]), terms, least, most):
                    anchor, others = part.iloc[i], labels[at] != part["label"].iloc[i]
                    at, score = at[others], score[others].astype(np.int64)
                    for positive in anchor["positives"]:
                        reached = positive["positive_score"]
                        fits = np.flatnonzero((100 * score >= low * reached) & (100 * score <= high * reached))
                        best = fits[np.argsort(-score[fits], kind="stable")[:k]]
                        row = [anchor["anchor_id"], positive["positive_id"], positive["rank"], reached]
                        found.append(np.stack([*(np.full(len(best), x) for x in row), ids[at[best]], score[best]]))
        return pd.DataFrame(np.concatenate(found, 1).T, columns=["anchor_id", "positive_id", "place", "positive_score", "negative_id", "negative_score"])

    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("negative_score"), "negative_id")
    hits = _meetings(asked, vectors, mine, "anchor_id long, positive_id long, place long, positive_score long, negative_id long, negative_score long")
    return hits.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
