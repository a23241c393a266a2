"""Ratings: cleaning, re-rating dedupe and the history / future cut of each user.

A user's timeline is their clean rows ordered by (timestamp, movie_id,
rating). With ``n`` rows, the first ``b = min(max(min_hist, floor(n *
ratio)), n - min_future)`` are history and the rest are held-out future
rows. ``ratio`` is applied in binary double arithmetic.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import WHITESPACE
from marquee.operators.ranking import DEFAULT_ROWS_PER_TASK, positions_within_groups

# A plain decimal number within white space: optional sign, digits with an optional fraction.
PLAIN_DECIMAL = f"^{WHITESPACE}*([+-]?(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+)){WHITESPACE}*$"
TIMELINE_ORDER = ["timestamp", "movie_id", "rating"]


def read_rating(c: Column | str) -> Column:
    """Rating text, trimmed, as a double; anything but a plain decimal is null."""
    text = (F.col(c) if isinstance(c, str) else c).cast("string")
    return F.regexp_extract(text, PLAIN_DECIMAL, 1).try_cast("double")


def typed_ratings(raw: DataFrame) -> DataFrame:
    """Raw rating rows with snake-case names and the rating read as a number."""
    return raw.select(F.col("userId").alias("user_id"), F.col("movieId").alias("movie_id"),
                      read_rating("rating").alias("rating"), F.col("timestamp"))


def null_free(df: DataFrame) -> Column:
    return (F.col("user_id").isNotNull() & F.col("movie_id").isNotNull()
            & F.col("rating").isNotNull() & F.col("timestamp").isNotNull())


def valid_rating(lo: float = 0.5, hi: float = 5.0) -> Column:
    return (F.col("timestamp") > 0) & (F.col("rating") >= lo) & (F.col("rating") <= hi)


def clean_ratings(raw: DataFrame, lo: float = 0.5, hi: float = 5.0,
                  drop_invalid: bool = True) -> DataFrame:
    typed = typed_ratings(raw)
    if not drop_invalid:
        return typed.where(null_free(typed))
    # The filter names the rating once, so its text is read once; a null rating is out of bounds.
    in_bounds = F.forall(F.array("rating"), lambda r: (r >= lo) & (r <= hi))
    return typed.where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull() & (F.col("timestamp") > 0) & in_bounds)


def dedupe_interactions(clean: DataFrame) -> DataFrame:
    """The latest rating per (user, movie): greatest timestamp, then greatest rating.

    A grouped ``max`` over a struct is a two-phase aggregate, so heavy
    re-raters are combined before the shuffle.
    """
    best = clean.groupBy("user_id", "movie_id").agg(F.max(F.struct("timestamp", "rating")).alias("b"))
    return best.select("user_id", "movie_id", F.col("b.rating").alias("rating"),
                       F.col("b.timestamp").alias("timestamp"))


def history_length(n: Column, ratio: float = 0.7, min_hist: int = 3,
                   min_future: int = 1) -> Column:
    cut = F.floor(n.cast("double") * F.lit(float(ratio)))
    return F.least(F.greatest(F.lit(min_hist).cast("long"), cut), n - F.lit(min_future)).cast("int")


def split_timeline(clean: DataFrame, min_n: int = 5, ratio: float = 0.7, min_hist: int = 3,
                   min_future: int = 1, rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """Each kept user's rows with ``ord`` (1-based position), ``n`` and ``b``."""
    ranked = positions_within_groups(clean, ["user_id"], TIMELINE_ORDER, "ord", "n",
                                     rows_per_task=rows_per_task)
    ranked = ranked.withColumns({"ord": F.col("ord").cast("int"), "n": F.col("n").cast("int")})
    with_b = ranked.withColumn("b", history_length(F.col("n"), ratio, min_hist, min_future))
    return with_b.where((F.col("n") >= min_n) & (F.col("b") >= min_hist)
                        & (F.col("b") >= 1) & (F.col("n") - F.col("b") >= min_future))


def history_features(timeline: DataFrame, positive: float = 4.0,
                     half_life_days: float = 180.0) -> DataFrame:
    """History rows with event time, order, positivity, centred rating and recency weight.

    ``days`` counts back from the user's last history event.
    """
    hist = timeline.where(F.col("ord") <= F.col("b"))
    per_user = hist.groupBy("user_id").agg(F.avg("rating").alias("__mean"),
                                           F.max("timestamp").alias("__last"))
    days = (F.col("__last") - F.col("timestamp")).cast("double") / F.lit(86400.0)
    decay = -math.log(2.0) / max(float(half_life_days), 1.0)
    return (hist.join(per_user, "user_id", "inner")
                .select("user_id", "movie_id", "rating", "timestamp",
                        F.timestamp_seconds("timestamp").alias("event_time"),
                        F.col("ord").alias("event_order"),
                        (F.col("rating") >= F.lit(positive)).alias("is_positive"),
                        (F.col("rating") - F.col("__mean")).alias("rating_centered"),
                        F.exp(F.lit(decay) * days).alias("time_weight"),
                        "b"))


HISTORY_COLUMNS = ["user_id", "movie_id", "rating", "timestamp", "event_time", "event_order",
                   "is_positive", "rating_centered", "time_weight"]


def future_events(timeline: DataFrame) -> DataFrame:
    return (timeline.where(F.col("ord") > F.col("b"))
                    .select("user_id", "movie_id", "rating", "timestamp",
                            F.timestamp_seconds("timestamp").alias("event_time"),
                            (F.col("ord") - F.col("b")).cast("int").alias("future_event_order")))


def user_stats(timeline: DataFrame) -> DataFrame:
    """Per kept user: counts, time bounds, history rating mean and spread."""
    is_hist = F.col("ord") <= F.col("b")
    hist_rating = F.when(is_hist, F.col("rating"))
    agg = timeline.groupBy("user_id").agg(
        F.max("n").alias("n"), F.max("b").alias("b"),
        F.min("timestamp").alias("first_timestamp"),
        F.max(F.when(is_hist, F.col("timestamp"))).alias("last_bootstrap_timestamp"),
        F.max("timestamp").alias("last_total_timestamp"),
        F.avg(hist_rating).alias("avg_rating_bootstrap"),
        F.stddev_samp(hist_rating).alias("std_hist"))
    return agg.select(
        "user_id",
        F.col("n").cast("int").alias("num_total_interactions"),
        F.col("b").cast("int").alias("num_bootstrap_interactions"),
        (F.col("n") - F.col("b")).cast("int").alias("num_remaining_interactions"),
        "first_timestamp", "last_bootstrap_timestamp", "last_total_timestamp",
        "avg_rating_bootstrap",
        F.coalesce(F.col("std_hist"), F.lit(0.0)).alias("std_rating_bootstrap"),
        ((F.col("last_total_timestamp") - F.col("first_timestamp")).cast("double")
         / F.lit(86400.0)).alias("activity_span_days"),
        F.log1p(F.col("b").cast("double")).alias("profile_confidence"))
