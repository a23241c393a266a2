"""Viewing sessions cut at gaps of inactivity, for events that carry no session id.

The stream keeps each user's sessions as state. A late event may extend an old
session or join two of them, so a batch writes the whole list of sessions of each
user that it touched, and readers take the newest list.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from marquee.session import ship_package
from marquee.streaming.tables import read_upserts, write_batch

GAP_MINUTES = 30
_SESSIONS = "array<struct<start: long, last: long, events: int, watched: double>>"
Session = tuple[int, int, int, float]


def watch_sessions(watches: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """One row per session of ``user_id, event_time, watch_duration_seconds`` rows, in batch.

    An event at most ``gap_minutes`` after the one before it continues its
    session. Rows without a time take no part; a null duration adds nothing.
    """
    # Spark's session windows end before the gap is over, ours when it is.
    window = F.session_window("event_time", f"{gap_minutes} minutes 1 microsecond")
    return watches.where("event_time is not null").groupBy("user_id", window).agg(
        F.min("event_time").alias("session_start_time"), F.max("event_time").alias("last_event_time"),
        F.count(F.lit(1)).cast("int").alias("event_count"),
        F.coalesce(F.sum("watch_duration_seconds"), F.lit(0.0)).alias("total_watch_duration_seconds")).drop("session_window")


def joined_sessions(sessions: Iterable[Session], gap: int) -> list[Session]:
    """Sessions in order, those within ``gap`` of each other joined."""
    joined: list[Session] = []
    for start, last, events, watched in sorted(sessions):
        if joined and start - joined[-1][1] <= gap:
            before = joined[-1]
            joined[-1] = before[0], max(before[1], last), before[2] + events, before[3] + watched
        else:
            joined.append((start, last, events, watched))
    return joined


def start_watch_sessions(watches: DataFrame, out_root: str, checkpoint: str, gap_minutes: int = GAP_MINUTES, trigger: dict | None = None):
    """Keep the sessions of a stream of watches in the upsert table ``out_root``. Events count however late they arrive."""
    ship_package(watches.sparkSession)
    gap = gap_minutes * 60_000_000

    def update(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        sessions = [tuple(s) for s in state.get[0]] if state.exists else []
        for part in parts:
            sessions = joined_sessions([*sessions, *((at, at, 1, watched) for at, watched in zip(
                part["at"].tolist(), part["watched"].tolist(), strict=True))], gap)
        state.update((sessions,))
        yield pd.DataFrame({"user_id": [key[0]], "sessions": [[dict(zip(("start", "last", "events", "watched"), s, strict=True)) for s in sessions]]})

    timed = watches.where("event_time is not null and user_id is not null").select(
        "user_id", F.unix_micros("event_time").alias("at"), F.coalesce("watch_duration_seconds", F.lit(0.0)).alias("watched"))
    kept = timed.groupBy("user_id").applyInPandasWithState(
        update, f"user_id long, sessions {_SESSIONS}", f"sessions {_SESSIONS}", "update", GroupStateTimeout.NoTimeout)
    return (kept.writeStream.outputMode("update").option("checkpointLocation", checkpoint).queryName("watch_sessions")
                .trigger(**(trigger or {"availableNow": True})).foreachBatch(lambda batch, number: write_batch(batch, out_root, number)).start())


def read_watch_sessions(spark: SparkSession, out_root: str) -> DataFrame:
    """The current sessions of all users, with the columns of :func:`watch_sessions`."""
    return read_upserts(spark, out_root, ["user_id"]).select("user_id", F.inline("sessions")).select(
        "user_id", F.timestamp_micros("start").alias("session_start_time"), F.timestamp_micros("last").alias("last_event_time"),
        F.col("events").alias("event_count"), F.col("watched").alias("total_watch_duration_seconds"))
