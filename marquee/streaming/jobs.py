"""Structured Streaming jobs over the event logs.

Each ``start_*`` function starts a checkpointed query and returns it; the
matching batch definition lives in ``marquee.operators.events`` and the
streaming form gives the same table on the same events, across restarts.
Triggers default to ``availableNow`` (process what is there, then stop);
pass ``trigger={"processingTime": "2 seconds"}`` for a long-running job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators import events as ev
from marquee.operators.logs import LOG_COLUMNS, auth_rows, watch_rows
from marquee.sources.store import Store
from marquee.streaming.tables import write_batch

AVAILABLE_NOW = {"availableNow": True}


def _writer(df: DataFrame, checkpoint: str, mode: str, trigger: dict | None, name: str):
    return (df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
              .queryName(name).trigger(**(trigger or AVAILABLE_NOW)))


def start_user_state(auth: DataFrame, watch: DataFrame, out_root: str, checkpoint: str,
                     trigger: dict | None = None):
    """Upsert the user table keyed by user_id with the rows each batch changed."""
    state = ev.user_state(auth, watch)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out_root, batch_id)

    return _writer(state, checkpoint, "update", trigger, "user_state").foreachBatch(upsert).start()


def start_session_state(auth: DataFrame, watch: DataFrame, out_root: str, checkpoint: str,
                        trigger: dict | None = None):
    """Upsert the session table keyed by session_id."""
    state = ev.session_state(auth, watch)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out_root, batch_id)

    return _writer(state, checkpoint, "update", trigger, "session_state").foreachBatch(upsert).start()


def start_window_counts(watch: DataFrame, out_root: str, checkpoint: str, minutes: int = 5,
                        short: float = 10.0, watermark: str | None = None, trigger: dict | None = None):
    """Upsert five-minute window counts; late events update their old window.

    Without a watermark every window stays updatable (no lateness cut-off);
    a watermark bounds the state at the price of dropping later events.
    """
    source = watch.withWatermark("event_time", watermark) if watermark else watch
    counts = ev.watch_window_stats(source, minutes, short)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out_root, batch_id)

    return _writer(counts, checkpoint, "update", trigger, "window_counts").foreachBatch(upsert).start()


def start_popular_movies(watch: DataFrame, out_root: str, checkpoint: str, k: int = 50,
                         trigger: dict | None = None):
    """Keep all-time per-movie totals as stream state; replace the top-k table each batch."""
    totals = watch.groupBy("movie_id").agg(F.sum("watch_duration_seconds").alias("score"),
                                           F.count(F.lit(1)).alias("__count"))

    def replace(batch: DataFrame, batch_id: int) -> None:
        order = [F.col("score").desc(), F.col("__count").desc(), F.col("movie_id").asc()]
        top = batch.orderBy(*order).limit(k).select(
            F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank_position"), "movie_id", "score")
        top.write.mode("overwrite").parquet(f"{out_root}/current")

    return _writer(totals, checkpoint, "complete", trigger, "popular_movies").foreachBatch(replace).start()


def export_stamp(store: Store, batch_id: int) -> str:
    """The stamp of the export run for ``batch_id``, fixed at its first attempt."""
    marker = store.join("_batches", str(batch_id))
    if store.exists(marker):
        return store.read_text(marker).strip()
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S")
    existing = set(store.list_dirs(store.join("versions")))
    while stamp in existing:
        stamp = (dt.datetime.strptime(stamp, "%Y%m%d%H%M%S") + dt.timedelta(seconds=1)).strftime("%Y%m%d%H%M%S")
    store.write_text(marker, stamp)
    return stamp


def export_rows(auth: DataFrame, watch: DataFrame) -> DataFrame:
    return auth_rows(auth).unionByName(watch_rows(watch))


def start_export(auth: DataFrame, watch: DataFrame, out_root: str, checkpoint: str, trigger: dict | None = None):
    """Each batch becomes one stamped export version with a part per non-empty log.

    The checkpoint commits the batch (and so advances both logs' offsets)
    only after the version and its manifest are written.
    """
    rows = export_rows(auth, watch)

    def export(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        store = Store(spark, out_root)
        counts = {r["log"]: int(r["n"]) for r in batch.groupBy("log").agg(F.count(F.lit(1)).alias("n")).collect()}
        if not counts:
            return
        stamp = export_stamp(store, batch_id)
        vdir = store.join("versions", stamp)
        for log, n in counts.items():
            (batch.where(F.col("log") == log).write.mode("overwrite").option("compression", "zstd")
                  .parquet(f"{vdir}/{log}_events"))
        store.write_json(f"{vdir}/manifest.json", {"export_version": stamp, "batch_id": batch_id,
                                                   "row_counts": counts})

    return _writer(rows, checkpoint, "append", trigger, "export").foreachBatch(export).start()


def read_exports(spark: SparkSession, out_root: str) -> DataFrame:
    """All exported rows with the version folder they landed in."""
    store = Store(spark, out_root)
    parts = []
    for stamp in store.list_dirs(store.join("versions")):
        for log in ("auth", "watch"):
            path = store.join("versions", stamp, f"{log}_events")
            if store.exists(path):
                parts.append(spark.read.parquet(path).withColumn("export_version", F.lit(stamp)))
    if not parts:
        return spark.createDataFrame([], ", ".join(f"{c} string" for c in LOG_COLUMNS + ["export_version"]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*LOG_COLUMNS, "export_version")


__all__ = ["start_user_state", "start_session_state", "start_window_counts", "start_popular_movies",
           "start_export", "read_exports"]
