"""The auth and watch logs as one sequence of events, read on from where the last run stopped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOG_COLUMNS = ["log", "event_id", "user_id", "movie_id", "session_id", "event_type", "event_time",
               "watch_duration_seconds", "metadata_json", "created_at"]


def auth_rows(auth: DataFrame) -> DataFrame:
    return auth.select(F.lit("auth").alias("log"), F.col("auth_event_id").alias("event_id"), "user_id",
                       F.lit(None).cast("long").alias("movie_id"), "session_id", "event_type", "event_time",
                       F.lit(None).cast("double").alias("watch_duration_seconds"), "metadata_json", "created_at")


def watch_rows(watch: DataFrame) -> DataFrame:
    return watch.withColumns({"log": F.lit("watch"), "metadata_json": F.lit(None).cast("string")}).select(LOG_COLUMNS)


def new_log_events(auth: DataFrame, watch: DataFrame, after_auth: int | Column = 0, after_watch: int | Column = 0,
                   limit: int | None = None) -> DataFrame:
    """Events whose id is greater than their log's offset, by log and id.

    With ``limit``, at most that many of each log, the smallest ids first. The
    greatest id returned of each log is the offset of the next read, so runs
    follow on without gaps or repeats. The offset reaches the scan as a filter.
    """
    parts = []
    for rows, offset in ((auth_rows(auth), after_auth), (watch_rows(watch), after_watch)):
        new = rows.where(F.col("event_id") > (offset if isinstance(offset, Column) else F.lit(offset)))
        parts.append(new.orderBy("event_id").limit(limit) if limit is not None else new)
    return parts[0].unionByName(parts[1]).orderBy("log", "event_id")
