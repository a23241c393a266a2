"""Exact top-k search by integer inner product, with MaxScore pruning per shard.

Every component is a term; a candidate stands in a term's posting list when
the component isn't zero there. A shard knows each term's largest and smallest
value, so a query can bound what each term adds. Terms whose bounds together
stay below the score to beat are non-essential: candidates are first scored by
the essential terms alone, then the other terms are probed one by one, largest
bound first, for those that can still compete.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import ship_package

SHARD_ROWS = 8192
QUERY_ROWS = 8192
#: Terms probed between two prunings.
STEP = 4


def quantized(vectors: DataFrame, scale: int = 1024, vec_id: str = "vec_id", embedding: str = "embedding",
              others: tuple[str, ...] = ()) -> DataFrame:
    """``vec_id, terms``: floor(scale * x) per component, and the ``others`` columns.

    Rows without an id, and vectors that are null, empty, or hold null, NaN or
    infinite components, take no part.
    """
    x = F.transform(F.col(embedding), lambda v: v.cast("double"))
    usable = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.filter(F.col(vec_id).isNotNull() & (F.size(embedding) > 0) & usable).select(
        F.col(vec_id).cast("long").alias("vec_id"),
        F.transform(x, lambda v: F.floor(v * scale).cast("long")).alias("terms"), *others)


def max_score(query: np.ndarray, own: np.ndarray, terms: np.ndarray, low: np.ndarray, high: np.ndarray,
              k: int, beat: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``terms`` (one row per term) that may be in the query's top k, and their scores.

    ``own`` marks the query's own rows. ``beat`` is the k-th best score from
    elsewhere; ties with it are kept.
    """
    bound = np.maximum(query * low, query * high)
    order = np.argsort(-bound, kind="stable")
    rest = np.append(np.cumsum(bound[order][::-1])[::-1], 0)
    essential = max(1, int(np.argmax(rest < beat))) if (rest < beat).any() else len(order)
    rows = np.flatnonzero(~own)
    score = (query[order[:essential]] @ terms[order[:essential]])[rows]
    for at in range(essential, len(order), STEP):
        if len(rows) > k:
            competes = score + rest[at] >= beat
            rows, score = rows[competes], score[competes]
        probed = order[at:at + STEP]
        score = score + query[probed] @ terms[np.ix_(probed, rows)]
    return rows, score


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's k best rows, ties to the smaller id.

    Both inputs are tables of ``vec_id, terms`` as from :func:`quantized`. A
    query's own id is never its answer. Rows that repeat an id are candidates
    each; a query id that repeats is asked once, with the vector that sorts
    first. Vectors of another width than the query's aren't compared. Scores
    are exact below 2^53.

    Candidates are cut into shards and queries into blocks of a fixed number
    of rows; each pair of them meets in one task, so no task holds more than
    one shard and one block, and only the k best of each leave it.
    """
    ship_package(vectors.sparkSession)
    queries = queries.groupBy("vec_id").agg(F.min("terms").alias("terms"))
    shards = vectors.count() // SHARD_ROWS + 1
    blocks = queries.count() // QUERY_ROWS + 1
    place = lambda parts: F.pmod(F.xxhash64("vec_id", "terms"), F.lit(parts))
    each = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)).cast("array<long>"))
    rows = vectors.select("vec_id", "terms", place(shards).alias("shard"), each(blocks).alias("block"))
    asked = queries.select("vec_id", "terms", each(shards).alias("shard"), place(blocks).alias("block"))

    def search(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = [np.zeros((3, 0), np.int64)]
        rows = rows.assign(width=rows["terms"].map(len)).sort_values("vec_id")
        for width, alike in asked.groupby(asked["terms"].map(len)):
            shard = rows[rows["width"] == width]
            if shard.empty:
                continue
            ids = shard["vec_id"].to_numpy()
            terms = np.ascontiguousarray(np.stack(shard["terms"].to_numpy()).astype(np.float64).T)
            low, high = terms.min(1), terms.max(1)
            for query_id, query in zip(alike["vec_id"], alike["terms"], strict=True):
                query, own = query.astype(np.float64), ids == query_id
                likely = np.argsort(-np.abs(query))[:width // 4 + 1]
                seed = np.flatnonzero(~own)
                if len(seed) > k:
                    guess = (query[likely] @ terms[likely])[seed]
                    seed = seed[np.argpartition(-guess, k - 1)[:k]]
                beat = (query @ terms[:, seed]).min() if len(seed) >= k else -np.inf
                at, score = max_score(query, own, terms, low, high, k, beat)
                best = np.lexsort((ids[at], -score))[:k]
                found.append(np.stack([np.full(len(best), query_id), ids[at[best]], score[best].astype(np.int64)]))
        return pd.DataFrame(np.concatenate(found, 1).T, columns=["query_id", "vec_id", "score"])

    hits = asked.groupBy("shard", "block").cogroup(rows.groupBy("shard", "block")).applyInPandas(
        search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
