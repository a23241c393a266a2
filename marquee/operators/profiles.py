"""User vectors from rating history: long-term, short-term, preferred and fused.

The long-term vector is the mean of rated movies' vectors weighted by
``max(rating - anchor, 0) * time_weight``; the short-term vector is the same
over the user's last ``recent_k`` history rows, picked before low ratings or
missing vectors drop out. Both come from one grouped aggregate with one sum
per dimension (see ``marquee.functions.vectors``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.vectors import weighted_mean_from_sums, weighted_sum_aggs
from marquee.operators.vectors import ITEM_WIDTH


def profile_sums(history: DataFrame, items: DataFrame, width: int = ITEM_WIDTH,
                 anchor: float = 3.5, recent_k: int = 10) -> DataFrame:
    """Per history user: weighted sums for both vectors and the row counters.

    ``history`` carries ``b`` (the history length); ``items`` is the clean
    (movie_id, embedding) table.
    """
    joined = history.join(items.select("movie_id", F.col("embedding").alias("__v")), "movie_id", "left")
    has_vec = F.col("__v").isNotNull()
    w_long = F.when(has_vec, F.greatest(F.col("rating") - F.lit(anchor), F.lit(0.0)) * F.col("time_weight")) \
              .otherwise(F.lit(0.0))
    recent = F.col("event_order") > (F.col("b") - F.lit(recent_k))
    prepared = joined.select("user_id", "rating", "b", "__v",
                             w_long.alias("__wl"),
                             F.when(recent, w_long).otherwise(F.lit(0.0)).alias("__ws"),
                             has_vec.alias("__has"))
    return prepared.groupBy("user_id").agg(
        *weighted_sum_aggs("__v", "__wl", width, "l"),
        *weighted_sum_aggs("__v", "__ws", width, "s"),
        F.count_if(F.col("__has") & (F.col("__wl") > 0)).cast("int").alias("num_embedded_bootstrap_interactions"),
        F.count_if(~F.col("__has")).cast("int").alias("num_missing_embedding_movies"),
        F.avg("rating").alias("rating_bias"),
        F.max("b").cast("double").alias("activity_level"))


def user_vectors(history: DataFrame, items: DataFrame, width: int = ITEM_WIDTH,
                 anchor: float = 3.5, recent_k: int = 10) -> DataFrame:
    """Per history user: long- and short-term vectors (null when weights sum to <= 1e-8)."""
    sums = profile_sums(history, items, width, anchor, recent_k)
    return sums.select("user_id",
                       weighted_mean_from_sums("l", width).alias("long_term_embedding"),
                       weighted_mean_from_sums("s", width).alias("short_term_embedding"),
                       "num_embedded_bootstrap_interactions", "num_missing_embedding_movies",
                       "rating_bias", "activity_level")


def long_term_vectors(history: DataFrame, items: DataFrame, width: int = ITEM_WIDTH,
                      anchor: float = 3.5) -> DataFrame:
    return user_vectors(history, items, width, anchor).select("user_id", "long_term_embedding")


def short_term_vectors(history: DataFrame, items: DataFrame, width: int = ITEM_WIDTH,
                       anchor: float = 3.5, recent_k: int = 10) -> DataFrame:
    return user_vectors(history, items, width, anchor, recent_k).select("user_id", "short_term_embedding")


def user_profiles(vectors: DataFrame, width: int = ITEM_WIDTH, version: str = "v0001") -> DataFrame:
    """The stored profile: both vectors as float arrays, counters and the version."""
    return vectors.select(
        "user_id",
        F.col("long_term_embedding").cast("array<float>").alias("long_term_embedding"),
        F.col("short_term_embedding").cast("array<float>").alias("short_term_embedding"),
        F.lit(width).cast("int").alias("embedding_dim"),
        "num_embedded_bootstrap_interactions", "num_missing_embedding_movies",
        "rating_bias", "activity_level", F.lit(version).alias("profile_version"))


def preferred_user_vector(vectors: DataFrame) -> DataFrame:
    """Long-term vector if non-empty, else short-term; users with neither drop."""
    lt, st = F.col("long_term_embedding"), F.col("short_term_embedding")
    use_long = lt.isNotNull() & (F.size(lt) > 0)
    use_short = st.isNotNull() & (F.size(st) > 0)
    picked = vectors.select(
        "user_id",
        F.when(use_long, lt).when(use_short, st).alias("embedding"),
        F.when(use_long, F.lit("long_term")).when(use_short, F.lit("short_term")).alias("source"))
    return picked.where(F.col("embedding").isNotNull())


def fuse_user_vectors(vectors: DataFrame, long_w: float = 0.4, short_w: float = 0.6) -> DataFrame:
    """``long_w * long + short_w * short``; a lone vector is used unscaled."""
    if long_w < 0 or short_w < 0 or (long_w == 0 and short_w == 0):
        raise ValueError("fusion weights must be non-negative and not both zero")
    lt, st = F.col("long_term_embedding"), F.col("short_term_embedding")
    both = lt.isNotNull() & st.isNotNull()
    blended = F.zip_with(lt, st, lambda a, b: F.lit(long_w) * a + F.lit(short_w) * b)
    fused = (F.when(both & (F.size(lt) == F.size(st)), blended)
              .when(lt.isNotNull() & st.isNull(), lt)
              .when(st.isNotNull() & lt.isNull(), st))
    return vectors.select("user_id", fused.alias("user_embedding")).where(F.col("user_embedding").isNotNull())
