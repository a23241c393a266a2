"""Dataset profiling: global aggregates, approximate quantiles and seeded samples.

Samples use a hash of each row's key with a seed, never row order, so the
same seed picks the same rows on any partitioning.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PERCENTILE_ACCURACY = 10000
SIGN_MASK = 0x7FFFFFFFFFFFFFFF


def key_unit(seed: int, *keys: str) -> Column:
    """A uniform value in [0, 1) from a seeded 64-bit hash of the key columns."""
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys]).bitwiseAND(F.lit(SIGN_MASK))
    return h.cast("double") / F.lit(float(2 ** 63))


def bernoulli_sample(df: DataFrame, fraction: float, seed: int, keys: list[str]) -> DataFrame:
    """Each row kept independently with probability ``fraction``."""
    return df.where(key_unit(seed, *keys) < F.lit(fraction))


def fixed_size_sample(df: DataFrame, n: int, seed: int, keys: list[str]) -> DataFrame:
    """The ``min(n, N)`` rows with the smallest seeded key hash.

    A row-count aggregate sets a hash threshold that keeps a little more than
    ``n`` rows in expectation; only those reach the final ordered limit, so no
    task ever merges more than about ``n`` rows.
    """
    u = key_unit(seed, *keys)
    total = df.agg(F.count(F.lit(1))).scalar()
    slack = n + 10 * math.sqrt(n) + 1000
    thresholded = (df.withColumn("__u", u)
                     .where(F.col("__u") < F.least(F.lit(1.0), F.lit(slack) / total)))
    return thresholded.orderBy("__u", *keys).limit(n).drop("__u")


def dataset_overview(df: DataFrame, time_col: str = "timestamp", exact: bool = False) -> DataFrame:
    distinct = F.count_distinct if exact else (lambda c: F.approx_count_distinct(c, 0.01))
    return df.agg(F.count(F.lit(1)).alias("total_rows"),
                  F.min(time_col).alias("min_time"), F.max(time_col).alias("max_time"),
                  distinct(F.col("user_id")).cast("long").alias("approx_distinct_users"),
                  distinct(F.col("movie_id")).cast("long").alias("approx_distinct_movies"))


def activity_stats(df: DataFrame, key: str, count_name: str) -> DataFrame:
    """Distribution of rows per ``key``: count, extremes, mean, sample stddev, p50/p90/p99."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("c"))
    q = F.percentile_approx("c", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    agg = per_key.agg(F.count(F.lit(1)).alias(count_name), F.min("c").alias("min_events"),
                      F.max("c").alias("max_events"), F.avg("c").alias("avg_events"),
                      F.stddev_samp("c").alias("std_events"), q.alias("q"))
    return agg.select(count_name, "min_events", "max_events", "avg_events", "std_events",
                      *[F.col("q")[i].cast("double").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def label_stats(df: DataFrame, col: str = "label") -> DataFrame:
    qs = [0.01, 0.10, 0.50, 0.90, 0.99]
    names = ["label_p01", "label_p10", "label_p50", "label_p90", "label_p99"]
    agg = df.agg(F.min(col).alias("label_min"), F.max(col).alias("label_max"),
                 F.avg(col).alias("label_avg"), F.stddev_samp(col).alias("label_std"),
                 F.percentile_approx(col, qs, PERCENTILE_ACCURACY).alias("q"))
    return agg.select("label_min", "label_max", "label_avg", "label_std",
                      *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def label_histogram(df: DataFrame, col: str = "label") -> DataFrame:
    return (df.groupBy(F.col(col).alias("label")).agg(F.count(F.lit(1)).alias("num_rows"))
              .orderBy(F.col("label").asc_nulls_first()))


def similarity_histogram(cosines: DataFrame, fraction: float = 0.02, seed: int = 42,
                         keys: list[str] = ("user_id", "future_event_order")) -> DataFrame:
    sample = bernoulli_sample(cosines, fraction, seed, list(keys)).where(F.col("cosine").isNotNull())
    binned = sample.withColumn("bin", F.floor(F.col("cosine") * 20) / F.lit(20.0))
    return (binned.groupBy("bin")
                  .agg(F.count(F.lit(1)).alias("sample_count"), F.avg("label").alias("avg_label"),
                       F.min("label").alias("min_label"), F.max("label").alias("max_label"),
                       F.avg("cosine").alias("avg_cosine"))
                  .orderBy("bin"))


def vector_width_stats(df: DataFrame, n: int = 100000, seed: int = 42,
                       keys: list[str] = ("user_id", "future_event_order")) -> DataFrame:
    sample = fixed_size_sample(df.select(*keys, "user_embedding", "movie_embedding"), n, seed, list(keys))
    u, m = F.size("user_embedding"), F.size("movie_embedding")
    return sample.agg(
        F.count(F.lit(1)).alias("sampled_rows"),
        F.min(u).cast("int").alias("user_dim_min"), F.max(u).cast("int").alias("user_dim_max"),
        F.percentile_approx(u, 0.5, PERCENTILE_ACCURACY).cast("double").alias("user_dim_p50"),
        F.min(m).cast("int").alias("movie_dim_min"), F.max(m).cast("int").alias("movie_dim_max"),
        F.percentile_approx(m, 0.5, PERCENTILE_ACCURACY).cast("double").alias("movie_dim_p50"))


def similarity_stats(cosines: DataFrame, n: int = 100000, seed: int = 42,
                     keys: list[str] = ("user_id", "future_event_order")) -> DataFrame:
    sample = fixed_size_sample(cosines, n, seed, list(keys))
    qs = [0.01, 0.10, 0.50, 0.90, 0.99]
    names = ["sim_p01", "sim_p10", "sim_p50", "sim_p90", "sim_p99"]
    agg = sample.agg(F.count(F.lit(1)).alias("sampled_rows"), F.min("cosine").alias("sim_min"),
                     F.max("cosine").alias("sim_max"), F.avg("cosine").alias("sim_avg"),
                     F.stddev_samp("cosine").alias("sim_std"),
                     F.percentile_approx("cosine", qs, PERCENTILE_ACCURACY).alias("q"))
    return agg.select("sampled_rows", "sim_min", "sim_max", "sim_avg", "sim_std",
                      *[F.col("q")[i].alias(nm) for i, nm in enumerate(names)])


def time_extremes(df: DataFrame, col: str = "timestamp", k: int = 5) -> DataFrame:
    """The k smallest (ascending) and k largest (descending) values, duplicates kept."""
    times = df.select(F.col(col).alias("timestamp")).where(F.col("timestamp").isNotNull())
    first = times.orderBy(F.col("timestamp").asc()).limit(k)
    last = times.orderBy(F.col("timestamp").desc()).limit(k)
    w_first = Window.orderBy(F.col("timestamp").asc())
    w_last = Window.orderBy(F.col("timestamp").desc())
    return (first.select(F.lit("earliest").alias("which"),
                         F.row_number().over(w_first).cast("int").alias("position"), "timestamp")
            .unionByName(last.select(F.lit("latest").alias("which"),
                                     F.row_number().over(w_last).cast("int").alias("position"),
                                     "timestamp")))
