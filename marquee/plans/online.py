"""Online jobs over the live logs, exports and snapshots: state tables,
user vectors, as-of samples and candidate lists, each as ``(spark, data_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.times import export_version_time
from marquee.operators import events as ev
from marquee.operators import online as on
from marquee.operators import retrieval as rt
from marquee.operators.co_watching import co_watched
from marquee.operators.logs import new_log_events
from marquee.operators.profiles import fuse_user_vectors, user_vectors
from marquee.operators.ratings import future_events, history_features
from marquee.operators.training import split_by_position as positional_split
from marquee.operators.training import watch_label
from marquee.plans.offline import clean_movie_vectors, timeline
from marquee.session import materialize, new_work_dir
from marquee.sources import versions
from marquee.sources.sinks import write_jsonl, write_parquet_parts, write_splits
from marquee.sources.store import Store
from marquee.sources.tables import read_table

# Fixed evaluation points of the shipped log period.
AFFECTED_CUTOFF = "2026-11-25T00:00:00Z"
HISTORY_AS_OF = "2026-12-01T00:00:00Z"
LAST_PROCESSED_EXPORT = "20261015000000"
VECTOR_WIDTH = 32


def _watch(spark, d):
    return read_table(spark, d, "watch_events")


def _auth(spark, d):
    return read_table(spark, d, "auth_events")


def parse_event_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed auth and watch rows unpacked from raw ingest bodies."""
    parsed = ev.parse_event_batches(read_table(spark, data_dir, "ingest_requests"))
    return parsed.select(*ev.PARSED_COLUMNS)


def decided_events(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = read_table(spark, data_dir, "ingest_requests")
    return ev.validate_events(ev.parse_event_batches(requests), requests)


def validate_events(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """An accept/reject decision, with its reason, for every event and unreadable body.

    Decisions are made once and written under ``out_dir`` or a fresh work folder,
    rejected rows apart from accepted ones.
    """
    decided = decided_events(spark, data_dir).select(
        "request_id", "kind", "position", "user_id", "session_id", "event_type", "reject_reason")
    out = f"{out_dir or new_work_dir(spark, 'validate_events')}/decisions"
    write_parquet_parts(decided.withColumn("rejected", F.col("reject_reason").isNotNull()), out, partition_by=["rejected"])
    return spark.read.schema(decided.schema).parquet(out).select(decided.columns)


def track_user_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: login count, last login, first and last seen."""
    return ev.user_state(_auth(spark, data_dir), _watch(spark, data_dir))


def track_session_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session: owner, status, start, end and watch totals."""
    return ev.session_state(_auth(spark, data_dir), _watch(spark, data_dir))


def watch_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-minute windows of finished watches: total and short-watch counts."""
    return ev.watch_window_stats(_watch(spark, data_dir), 5, 10.0)


def refresh_popular_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty movies with the most all-time watch seconds."""
    return ev.popular_items(_watch(spark, data_dir), 50)


def affected_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with watch events past the last processed offset."""
    watch = _watch(spark, data_dir)
    return ev.affected_users(watch, ev.offset_before(watch, AFFECTED_CUTOFF))


def recent_watch_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's 200 newest watches in the 720 hours before the evaluation time."""
    return ev.recent_history(_watch(spark, data_dir), HISTORY_AS_OF, 720, 200)


def watch_weighted_user_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Online user vectors: watch-time weighted mean of recent movies' vectors."""
    return ev.watch_weighted_vectors(recent_watch_history(spark, data_dir),
                                     clean_movie_vectors(spark, data_dir), VECTOR_WIDTH, 30.0)


def current_user_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's newest usable snapshot vector."""
    return ev.current_user_vectors(read_table(spark, data_dir, "vector_snapshots"), VECTOR_WIDTH)


def read_new_export_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported rows of versions newer than the last processed one."""
    return on.read_new_versions(read_table(spark, data_dir, "watch_exports"), LAST_PROCESSED_EXPORT)


def asof_user_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exported file and user, the newest snapshot vector no newer than the export."""
    return on.asof_user_vectors(read_table(spark, data_dir, "watch_exports"),
                                read_table(spark, data_dir, "vector_snapshots"), 0.8, VECTOR_WIDTH)


def online_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exported file: matched rows, coverage and snapshot versions walked."""
    return on.coverage_report(read_table(spark, data_dir, "watch_exports"),
                              read_table(spark, data_dir, "vector_snapshots"), 0.8, VECTOR_WIDTH)


def online_sample_rows(spark: SparkSession, data_dir: str, exports: DataFrame | None = None) -> DataFrame:
    exports = exports if exports is not None else read_table(spark, data_dir, "watch_exports")
    snaps = read_table(spark, data_dir, "vector_snapshots")
    users = on.asof_user_vectors(exports, snaps, 0.8, VECTOR_WIDTH)
    return on.online_samples(exports, users, clean_movie_vectors(spark, data_dir))


def split_online_rows(samples: DataFrame) -> DataFrame:
    labelled = samples.withColumn("watch_duration_seconds", F.col("label")) \
                      .withColumn("label", watch_label(F.col("label"), 600.0))
    split = positional_split(labelled, ["export_time", "file_name", "event_id"])
    return split.select("export_version", "file_name", "event_id", "user_id", "movie_id",
                        "user_embedding", "movie_embedding", "label", "dataset_split")


def watch_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watch duration mapped to a log-scale label in [0, 1], capped at ten minutes."""
    w = _watch(spark, data_dir)
    return w.select("event_id", "watch_duration_seconds",
                    watch_label(F.col("watch_duration_seconds"), 600.0).alias("label"))


def split_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """70/10/20 split of the watch log by arrival order."""
    w = _watch(spark, data_dir).select("event_id")
    return positional_split(w, ["event_id"]).select("event_id", "dataset_split")


def log_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return (_auth(spark, data_dir).select("user_id")
            .unionByName(_watch(spark, data_dir).select("user_id")).distinct())


def top_k_similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact top-10 movies by cosine for every user with a current vector."""
    return rt.top_k_similar(current_user_vectors(spark, data_dir), clean_movie_vectors(spark, data_dir), 10)


def top_k_similar_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate top-10 movies by cosine through an inverted-file index."""
    return rt.top_k_similar_approx(current_user_vectors(spark, data_dir),
                                   clean_movie_vectors(spark, data_dir), 10)


def popular_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first twenty popular movies for every online user."""
    return rt.popular_candidates(log_users(spark, data_dir), refresh_popular_movies(spark, data_dir), 20)


def merge_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Similarity lists filled with popular movies, cut to twenty."""
    return rt.merge_candidates(top_k_similar_movies(spark, data_dir), refresh_popular_movies(spark, data_dir), 20)


def rerank_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged lists rescored by user-movie cosine and re-ranked."""
    return rt.rerank_candidates(merge_candidates(spark, data_dir), current_user_vectors(spark, data_dir),
                                clean_movie_vectors(spark, data_dir))


def sample_user_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded sample of 120 users that have a vector."""
    return rt.sample_user_cohort(current_user_vectors(spark, data_dir), 120, 42)


def batch_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates for every online user: similar movies with a vector, popular ones without."""
    return rt.select_candidates(log_users(spark, data_dir), current_user_vectors(spark, data_dir),
                                clean_movie_vectors(spark, data_dir), refresh_popular_movies(spark, data_dir),
                                10, 20)


def co_watched_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each movie, the ten others whose viewers overlap most with its own."""
    return co_watched(read_table(spark, data_dir, "watch_events", ["user_id", "movie_id"]), 10)


def candidate_coverage(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per user, the share of held-out movies among the candidates that earlier ratings lead to.

    The mean of each category is written to ``category_means`` in ``out_dir``.
    """
    ratings, items = timeline(spark, data_dir), clean_movie_vectors(spark, data_dir)
    vectors = fuse_user_vectors(user_vectors(history_features(ratings), items, VECTOR_WIDTH)).withColumnRenamed("user_embedding", "embedding")
    covered = materialize(rt.candidate_coverage(future_events(ratings), materialize(vectors), items, refresh_popular_movies(spark, data_dir)))
    means = covered.groupBy("category").agg(F.count("*").alias("users"), F.avg("coverage").alias("mean_coverage"))
    write_jsonl(means, f"{out_dir or new_work_dir(spark, 'candidate_coverage')}/category_means")
    return covered


def publish_online_samples(spark: SparkSession, exports: DataFrame, snapshots: DataFrame, items: DataFrame,
                           root: str, coverage: float = 0.8) -> dict:
    """Online sample job: new export versions only, as-of join, coverage report, publish.

    The registry remembers the last input version, the one with the latest
    time whatever the form of its stamp; export versions whose files found no
    eligible snapshot are recorded as skipped. Without newer versions, nothing
    is published and the latest manifest is returned.
    """

    store = Store(spark, root)
    registry = versions.read_registry(store)
    last = registry.get("last_input_version")
    fresh = on.read_new_versions(exports, last).drop("export_time")
    if registry.get("latest") and fresh.isEmpty():
        return versions.resolve_version(spark, root)
    matches, files = on.asof_matches(fresh, snapshots, coverage, VECTOR_WIDTH)
    samples = on.online_samples(fresh, on.matched_vectors(matches, snapshots, VECTOR_WIDTH), items)
    report = materialize(on.matched_coverage(matches, files, snapshots, VECTOR_WIDTH))
    summary = report.agg(F.max_by("export_version", export_version_time("export_version")).alias("last"),
                         F.sort_array(F.collect_set(F.when(F.size("versions_consulted") == 0,
                                                           F.col("export_version")))).alias("skipped")).first()

    def write(path: str) -> dict:
        counts = write_parquet_parts(samples.drop("export_time"), path)
        write_parquet_parts(report, path.rsplit("/", 1)[0] + "/coverage_report")
        return counts

    return versions.publish(spark, root, write, {
        "kind": "online_samples", "parameters": {"coverage": coverage},
        "inputs": {"after_version": last},
        "last_input_version": summary["last"] or last,
        "skipped_versions": list(summary["skipped"] or [])}, stamp=True)


def build_online_samples(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Whole online sample job; returns the published rows."""
    root = root or new_work_dir(spark, "online_samples")
    manifest = publish_online_samples(spark, read_table(spark, data_dir, "watch_exports"),
                                      read_table(spark, data_dir, "vector_snapshots"),
                                      clean_movie_vectors(spark, data_dir), root)
    return spark.read.parquet(manifest["data_path"]).select(
        "export_version", "file_name", "event_id", "user_id", "movie_id", "user_embedding", "movie_embedding",
        "label")


def split_online_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole online split job: watch-time labels and a positional split, published."""

    samples_root = new_work_dir(spark, "online_samples")
    build_online_samples(spark, data_dir, samples_root)
    source = versions.resolve_version(spark, samples_root)
    samples = spark.read.parquet(source["data_path"]).withColumn(
        "export_time", export_version_time("export_version"))
    out = split_online_rows(samples)
    root = new_work_dir(spark, "online_split")
    manifest = versions.publish(spark, root, lambda path: write_splits(out, path), {
        "kind": "online_split", "inputs": {"samples_root": samples_root, "samples_version": source["version"]},
        "parameters": {"ratios": [0.7, 0.1, 0.2], "cap": 600.0}})
    return spark.read.parquet(manifest["data_path"]).select(
        "export_version", "file_name", "event_id", "user_id", "movie_id", "user_embedding", "movie_embedding",
        "label", "dataset_split")


def read_new_log_events(spark: SparkSession, data_dir: str, processed_until: str = "2026-11-25 00:00:00", limit: int | None = None) -> DataFrame:
    """All auth and watch events past the last ids that had arrived before ``processed_until``."""
    auth, watch = read_table(spark, data_dir, "auth_events"), read_table(spark, data_dir, "watch_events")
    last = [ev.offset_before(log, processed_until) for log in (auth.withColumnRenamed("auth_event_id", "event_id"), watch)]
    return new_log_events(auth, watch, *last, limit=limit)
