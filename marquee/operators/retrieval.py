"""Candidate retrieval for whole tables of users.

Exact top-k scores every user against every item, in vectorised blocks:
blocks of users meet shards of the catalog, each pair in a task of its own
that holds at most ``max_block_bytes`` of either. Only each user's top k leave
a task and are merged; score pairs are never materialised as rows, and no
vector table passes through the driver.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.vectors import cosine, norm
from marquee.session import materialize, ship_package

DEFAULT_MAX_BLOCK_BYTES = 64 * 1024 * 1024
#: Movies, the first by the hash of their id, from which cells are learnt.
CELL_SAMPLE = 50_000
#: Movies of that sample for each cell.
SAMPLE_PER_CELL = 50
#: Users, likewise, for whom the number of cells to search is found.
PROBE_SAMPLE = 200
MAX_CELLS = 2_000
METRICS = ("cosine", "inner_product", "squared_l2")
TOPK_SCHEMA = "user_id long, movie_id long, score double"


def _top_rows(user_ids, scores, item_ids, k, largest=True):
    """Exact top-k per row of ``scores`` with ties broken by the smaller item id."""
    out_u, out_m, out_s = [], [], []
    n = scores.shape[1]
    for r in range(scores.shape[0]):
        row = scores[r]
        if n > k:
            kth = np.partition(row, n - k)[n - k] if largest else np.partition(row, k - 1)[k - 1]
            idx = np.nonzero(row >= kth)[0] if largest else np.nonzero(row <= kth)[0]
        else:
            idx = np.arange(n)
        key = -row[idx] if largest else row[idx]
        order = np.lexsort((item_ids[idx], key))[:k]
        chosen = idx[order]
        out_u.append(np.full(len(chosen), user_ids[r], dtype=np.int64))
        out_m.append(item_ids[chosen])
        out_s.append(row[chosen])
    if not out_u:
        return pd.DataFrame({"user_id": [], "movie_id": [], "score": []})
    return pd.DataFrame({"user_id": np.concatenate(out_u), "movie_id": np.concatenate(out_m),
                         "score": np.concatenate(out_s)})


def _scorer(k: int, metric: str):
    """Each user's top k among one shard."""
    def run(users: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        if users.empty or items.empty:
            return _top_rows([], np.zeros((0, 0)), None, k)
        ids, uids = items["movie_id"].to_numpy(dtype=np.int64), users["user_id"].to_numpy(dtype=np.int64)
        mat, vectors = _matrix(items["embedding"]), _matrix(users["embedding"])
        unit = _unit(mat)
        chunk = max(1, (1 << 22) // len(ids))
        return pd.concat([_top_rows(uids[i:i + chunk], _scores(vectors[i:i + chunk], mat, unit, metric), ids, k, metric != "squared_l2")
                          for i in range(0, len(uids), chunk)])
    return run


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def _unit(mat: np.ndarray) -> np.ndarray:
    return mat / np.maximum(np.linalg.norm(mat, axis=1, keepdims=True), 1e-300)


def _nearest_cells(unit: np.ndarray, centroids: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` cells nearest to each vector, in any order."""
    def nearest(close: np.ndarray) -> np.ndarray:
        if count == 1:
            return np.argmax(close, axis=1)[:, None]
        return np.argpartition(-close, min(count, close.shape[1]) - 1, axis=1)[:, :count]

    chunk = max(1, (1 << 22) // len(centroids))
    return np.concatenate([nearest(unit[i:i + chunk] @ centroids.T) for i in range(0, len(unit), chunk)])


def _scores(u, mat, unit, metric):
    if metric == "cosine":
        return (u / np.linalg.norm(u, axis=1, keepdims=True)) @ unit.T
    if metric == "inner_product":
        return u @ mat.T
    return (np.sum(u * u, axis=1, keepdims=True) - 2.0 * (u @ mat.T) + np.sum(mat * mat, axis=1)[None, :])


def _kmeans(unit: np.ndarray, cells: int, seed: int, iters: int = 12) -> np.ndarray:
    """Centroids of spherical k-means."""
    cent = unit[np.random.default_rng(seed).choice(len(unit), size=cells, replace=False)]
    for _ in range(iters):
        cell = _nearest_cells(unit, cent, 1)[:, 0]
        order = np.argsort(cell, kind="stable")
        filled, first = np.unique(cell[order], return_index=True)
        cent[filled] = _unit(np.add.reduceat(unit[order], first))
    return cent


def _probes_needed(users: np.ndarray, items: np.ndarray, centroids: np.ndarray, k: int, recall: float) -> int:
    """Cells that users must search, nearest first, to find ``recall`` of their best ``k`` among ``items``."""
    best = np.argsort(-(users @ items.T), axis=1, kind="stable")[:, :k]
    place = np.argsort(np.argsort(-(users @ centroids.T), axis=1), axis=1)
    reached = np.sort(np.take_along_axis(place, _nearest_cells(items, centroids, 1)[:, 0][best], 1).ravel())
    return int(reached[min(math.ceil(recall * len(reached)), len(reached)) - 1]) + 1


def _blocks(vectors: DataFrame, max_bytes: int) -> int:
    """How many blocks of ``max_bytes`` the vectors fill."""
    stats = vectors.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("embedding")).alias("w")).first()
    return max(1, math.ceil(stats["n"] * max(stats["w"] or 0, 1) * 8 / max_bytes))


def _meet(users: DataFrame, items: DataFrame, max_bytes: int, scorer) -> DataFrame:
    """Apply ``scorer`` to every pair of a block of users and a shard of items."""
    shards = _blocks(items, max_bytes)
    blocks = max(_blocks(users, max_bytes), math.ceil(users.sparkSession.sparkContext.defaultParallelism / shards))

    def dealt(df: DataFrame, key: str, own: str, count: int, other: str, others: int) -> DataFrame:
        return df.select(key, "embedding", F.pmod(F.xxhash64(key), F.lit(count)).cast("int").alias(own),
                         F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other)).groupBy("block", "shard")

    return dealt(users, "user_id", "block", blocks, "shard", shards).cogroup(
        dealt(items, "movie_id", "shard", shards, "block", blocks)).applyInPandas(scorer, TOPK_SCHEMA)


def _rank(df: DataFrame, k: int, ascending: bool = False) -> DataFrame:
    score = F.col("score").asc() if ascending else F.col("score").desc()
    w = Window.partitionBy("user_id").orderBy(score, F.col("movie_id").asc())
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k) \
             .select("user_id", F.col("rank").cast("int"), "movie_id", "score")


def scoring_items(items: DataFrame) -> DataFrame:
    """Movies that have a vector; one of all zeros has cosine 0 with every user."""
    return items.select("movie_id", "embedding").where(F.col("embedding").isNotNull())


def top_k_similar(users: DataFrame, items: DataFrame, k: int = 10, metric: str = "cosine",
                  max_block_bytes: int = DEFAULT_MAX_BLOCK_BYTES) -> DataFrame:
    """Exact top-k items per user: (user_id, rank, movie_id, score).

    ``score`` is the cosine, the inner product, or the squared distance
    (ranked ascending), ties by movie id.
    """
    if metric not in METRICS:
        raise ValueError(f"metric must be one of {METRICS}")
    ship_package(users.sparkSession)
    queries = users.select("user_id", "embedding").where(F.col("embedding").isNotNull())
    if metric == "cosine":
        queries = queries.where(norm("embedding") > 0)
    found = _meet(queries, scoring_items(items), max_block_bytes, _scorer(k, metric))
    return _rank(found, k, ascending=(metric == "squared_l2"))


def _first_vectors(df: DataFrame, key: str, count: int) -> np.ndarray:
    """Unit vectors of the first ``count`` rows by the hash of their id."""
    rows = df.orderBy(F.xxhash64(key), key).limit(count).select("embedding").toPandas()
    return _unit(_matrix(rows["embedding"])) if len(rows) else np.zeros((0, 0))


def top_k_similar_approx(users: DataFrame, items: DataFrame, k: int = 10, cells: int | None = None,
                         nprobe: int | None = None, recall: float = 0.95, seed: int = 7,
                         max_block_bytes: int = DEFAULT_MAX_BLOCK_BYTES) -> DataFrame:
    """Approximate top-k by cosine from an index of items by cell.

    Items fall into cells, as many as the root of their number up to
    ``MAX_CELLS``. Users meet only the items of the ``nprobe`` cells nearest to
    them, in a join on the cell. By default, that number is what finds
    ``recall`` of the best ``k`` for a sample of users.

    Cells are learnt from ``CELL_SAMPLE`` movies at most and the number of
    probes from ``PROBE_SAMPLE`` users among them; every movie is indexed. In a
    larger catalog the best movies lie closer, so a sample asks for too many
    cells rather than too few. Returned scores are exact cosines.
    """
    spark = users.sparkSession
    ship_package(spark)
    queries = users.select("user_id", "embedding").where(
        F.col("embedding").isNotNull() & (norm("embedding") > 0))
    movies = scoring_items(items)
    sample, asking = _first_vectors(movies, "movie_id", CELL_SAMPLE), _first_vectors(queries, "user_id", PROBE_SAMPLE)
    if not len(sample) or not len(asking):
        return spark.createDataFrame([], "user_id long, rank int, movie_id long, score double")
    n_cells = min(cells or min(max(1, math.isqrt(movies.count())), MAX_CELLS), len(sample))
    centroids = _kmeans(sample[:SAMPLE_PER_CELL * n_cells], n_cells, seed)
    probes = nprobe or _probes_needed(asking, sample, centroids, k, recall)
    shared = spark.sparkContext.broadcast(centroids)

    def nearest(count: int):
        @F.pandas_udf("array<int>")
        def cells_of(vectors: pd.Series) -> pd.Series:
            return pd.Series(list(_nearest_cells(_unit(_matrix(vectors)), shared.value, count).astype(np.int32)))
        return F.explode(cells_of("embedding")).alias("cell")

    index = materialize(movies.select("movie_id", "embedding", nearest(1)))
    asked = materialize(queries.select("user_id", "embedding", nearest(probes)))
    # A crowded cell is cut into parts, so that no task holds more than two blocks.
    rows = max(1, max_block_bytes // (8 * centroids.shape[1]))
    part = lambda df, name: df.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / rows).cast("int").alias(name))
    sizes = F.broadcast(part(index, "shards").join(part(asked, "blocks"), "cell"))
    each = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    own = lambda key, count: F.pmod(F.xxhash64(key), F.col(count)).cast("int")
    met = asked.join(sizes, "cell").select("cell", "user_id", "embedding", own("user_id", "blocks").alias("block"), each("shards").alias("shard"))
    held = index.join(sizes, "cell").select("cell", "movie_id", "embedding", own("movie_id", "shards").alias("shard"), each("blocks").alias("block"))
    by = ["cell", "block", "shard"]
    return _rank(met.groupBy(*by).cogroup(held.groupBy(*by)).applyInPandas(_scorer(k, "cosine"), TOPK_SCHEMA), k)


def popular_list(popular: DataFrame, k: int = 20):
    """The first k popular rows as one array value (a scalar subquery of at most k items)."""
    top = popular.where(F.col("rank_position") <= k)
    return top.agg(F.sort_array(F.collect_list(F.struct(
        F.col("rank_position").alias("rank"), "movie_id", "score")))).scalar()


def popular_candidates(users: DataFrame, popular: DataFrame, k: int = 20) -> DataFrame:
    """Every user gets the first k popular movies."""
    rows = users.select("user_id", F.explode(popular_list(popular, k)).alias("p"))
    return rows.select("user_id", F.col("p.rank").cast("int").alias("rank"),
                       F.col("p.movie_id").alias("movie_id"), F.col("p.score").alias("score"))


def merge_candidates(primary: DataFrame, popular: DataFrame, k: int = 20) -> DataFrame:
    """Primary list, then the popular list; first occurrence of a movie wins; cut to k."""
    users = primary.select("user_id").distinct()
    fill = popular_candidates(users, popular, k)
    both = (primary.select("user_id", "rank", "movie_id", "score", F.lit(0).alias("src"))
            .unionByName(fill.select("user_id", "rank", "movie_id", "score", F.lit(1).alias("src"))))
    first = (both.groupBy("user_id", "movie_id")
                 .agg(F.min(F.struct("src", "rank", "score")).alias("f")))
    w = Window.partitionBy("user_id").orderBy(F.col("f.src"), F.col("f.rank"))
    ranked = first.withColumn("new_rank", F.row_number().over(w)).where(F.col("new_rank") <= k)
    return ranked.select("user_id", F.col("new_rank").cast("int").alias("rank"), "movie_id",
                         F.col("f.score").alias("score"),
                         F.when(F.col("f.src") == 0, "embedding").otherwise("popular").alias("source"))


def rerank_candidates(candidates: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """Rescore by user-movie cosine where both vectors exist (0 for a zero norm or unequal
    widths), keep the best score per (user, movie), then rank by score, movie id."""
    u = users.select("user_id", F.col("embedding").alias("__u"))
    m = items.select("movie_id", F.col("embedding").alias("__m"))
    joined = candidates.join(u, "user_id", "left").join(m, "movie_id", "left")
    both = F.col("__u").isNotNull() & F.col("__m").isNotNull()
    new_score = F.when(both, F.coalesce(cosine("__u", "__m"), F.lit(0.0))).otherwise(F.col("score"))
    best = joined.groupBy("user_id", "movie_id").agg(F.max(new_score).alias("score"))
    w = Window.partitionBy("user_id").orderBy(F.col("score").desc(), F.col("movie_id").asc())
    return best.select("user_id", F.row_number().over(w).cast("int").alias("rank"), "movie_id", "score")


def sample_user_cohort(vectors: DataFrame, n: int = 120, seed: int = 42) -> DataFrame:
    """The n users with the smallest md5('<seed>:<user_id>'), a seeded uniform sample."""
    key = F.md5(F.concat(F.lit(f"{seed}:"), F.col("user_id").cast("string")))
    return vectors.orderBy(key, "user_id").limit(n).select("user_id", "embedding")


def select_candidates(log_users: DataFrame, vectors: DataFrame, items: DataFrame, popular: DataFrame,
                      k: int = 10, popular_k: int = 20) -> DataFrame:
    """Embedding candidates for users with a usable vector, popular ones for everyone else."""
    with_vec = (vectors.join(log_users, "user_id", "left_semi")
                       .where(F.col("embedding").isNotNull() & (norm("embedding") > 0)))
    similar = top_k_similar(with_vec, items, k)
    emb = (similar.join(items.select("movie_id", "embedding"), "movie_id", "left")
                  .select("user_id", F.lit("embedding").alias("category"), "movie_id", "score", "rank",
                          "embedding"))
    rest = log_users.join(with_vec.select("user_id"), "user_id", "left_anti")
    pop = (popular_candidates(rest, popular, popular_k)
           .select("user_id", F.lit("popular").alias("category"), "movie_id", "score", "rank",
                   F.lit(None).cast("array<double>").alias("embedding")))
    return emb.unionByName(pop)


def candidate_coverage(heldout: DataFrame, vectors: DataFrame, items: DataFrame, popular: DataFrame,
                       k: int = 10, popular_k: int = 20) -> DataFrame:
    """``user_id, category, heldout_count, candidate_count, hit_count, coverage`` for every user of ``heldout``.

    Candidates are those of ``select_candidates``: similar movies for users with
    a usable vector, popular ones for the rest. ``coverage`` is the share of a
    user's distinct held-out movies that are among them.
    """
    users = heldout.select("user_id").distinct()
    found = select_candidates(users, vectors, items, popular, k, popular_k)
    flags = lambda df, held, offered: df.select("user_id", "movie_id", F.lit(held).alias("held"), F.lit(offered).alias("offered"))
    movies = flags(heldout, 1, 0).unionByName(flags(found, 0, 1)).groupBy("user_id", "movie_id").agg(
        F.max("held").alias("held"), F.max("offered").alias("offered"))
    counts = movies.groupBy("user_id").agg(*[F.sum(x).cast("int").alias(name) for x, name in (
        (F.col("held"), "heldout_count"), (F.col("offered"), "candidate_count"), (F.col("held") * F.col("offered"), "hit_count"))])
    similar = vectors.where(F.col("embedding").isNotNull() & (norm("embedding") > 0)).select("user_id", F.lit("embedding").alias("category"))
    return counts.join(similar, "user_id", "left").select(
        "user_id", F.coalesce("category", F.lit("popular")).alias("category"), "heldout_count", "candidate_count", "hit_count",
        (F.col("hit_count") / F.col("heldout_count")).alias("coverage"))
