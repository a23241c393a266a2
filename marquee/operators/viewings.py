"""Viewings: one row for each time a user watched a movie, however often the logs report it.

Clients send watches again, exports copy them and several tables hold them.
Rows of one user, movie and time are copies of one viewing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.times import snapshot_version_time
from marquee.functions.vectors import weighted_mean_from_sums, weighted_sum_aggs

LOG_COLUMNS = {"user_id": "long", "movie_id": "long", "event_time": "timestamp", "watch_duration_seconds": "double",
               "session_id": "string", "created_at": "timestamp"}
VIEWING = ["user_id", "movie_id", "event_time"]
#: Length of the time slices in which past vectors are rebuilt.
SLICE_HOURS = 120


def all_watch_rows(*logs: DataFrame) -> DataFrame:
    """The rows of all logs with ``LOG_COLUMNS``; a column that a log lacks is null."""
    return reduce(DataFrame.unionByName, [log.select(*[
        (F.col(name) if name in log.columns else F.lit(None)).cast(kind).alias(name) for name, kind in LOG_COLUMNS.items()]) for log in logs])


def merge_viewings(rows: DataFrame) -> DataFrame:
    """One row per viewing: its longest duration, smallest session id, first arrival and number of copies."""
    return rows.groupBy(*VIEWING).agg(
        F.max("watch_duration_seconds").alias("watch_duration_seconds"), F.min("session_id").alias("session_id"),
        F.min("created_at").alias("first_created_at"), F.count("*").cast("int").alias("copy_count"))


def rebuild_user_vectors(snapshots: DataFrame, rows: DataFrame, items: DataFrame, width: int = 32,
                         hours: int = 720, k: int = 200, floor: float = 30.0) -> DataFrame:
    """``user_id, version, embedding, source_event_count``: each past vector from what was known at its time.

    A version at time t sees the rows that had arrived by t and were watched at
    most ``hours`` before it. Of the viewings they make up, the ``k`` newest
    count, weighted by their duration, at least ``floor`` seconds. Versions
    without a readable time, or without any watched movie that has a vector,
    are left out.

    Time is cut into slices. What had arrived before a slice is cut to its
    ``k`` newest viewings once for all of the slice's versions, so a version
    only meets those and the rows that arrived within its own slice.
    """
    length = SLICE_HOURS * 3600
    slice_of = lambda time: F.floor(F.unix_seconds(time) / length)
    asked = snapshots.select("user_id", "version", snapshot_version_time("version").alias("known_at")).where(
        "known_at is not null").distinct().withColumn("slice", slice_of(F.col("known_at")))
    window = F.make_dt_interval(hours=F.lit(hours))
    first = slice_of(F.col("created_at"))
    # No slice after the last version is of use, whatever a broken clock wrote.
    last = F.least(slice_of(F.col("event_time") + window), asked.agg(F.max("slice")).scalar())
    near = rows.select(*VIEWING, "watch_duration_seconds", "created_at", F.explode(
        F.when(first <= last, F.sequence(first, last))).alias("slice")).join(
        asked.select("user_id", "slice").distinct(), ["user_id", "slice"], "left_semi")
    early = first < F.col("slice")
    newest = [F.col("event_time").desc(), F.col("movie_id")]
    before = near.where(early).groupBy("slice", *VIEWING).agg(F.max("watch_duration_seconds").alias("watch_duration_seconds")).withColumn(
        "place", F.row_number().over(Window.partitionBy("user_id", "slice").orderBy(*newest))).where(F.col("place") <= k).drop("place")
    within = near.where(~early)
    known = within.unionByName(before, allowMissingColumns=True)
    seen = asked.join(known, ["user_id", "slice"]).where(
        (F.col("created_at").isNull() | (F.col("created_at") <= F.col("known_at"))) & (F.col("event_time") >= F.col("known_at") - window))
    viewings = seen.groupBy("version", *VIEWING).agg(F.max("watch_duration_seconds").alias("seconds")).withColumn(
        "place", F.row_number().over(Window.partitionBy("user_id", "version").orderBy(*newest))).where(F.col("place") <= k)
    found = viewings.join(items.select("movie_id", "embedding"), "movie_id", "left").withColumn(
        "weight", F.when(F.col("embedding").isNotNull(), F.greatest("seconds", F.lit(floor))))
    return found.groupBy("user_id", "version").agg(
        *weighted_sum_aggs("embedding", "weight", width, "e"), F.count("*").cast("int").alias("source_event_count")).where("e_w > 0").select(
        "user_id", "version", weighted_mean_from_sums("e", width, 0.0).alias("embedding"), "source_event_count")
