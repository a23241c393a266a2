"""Offline jobs: ratings to profiles, samples, labels, splits and reports.

Each function takes ``(spark, data_dir)`` and returns a DataFrame. Jobs
named ``bootstrap_*``, ``build_*`` and ``split_*_dataset`` also write their
tables; the others only build the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.vectors import cosine
from marquee.operators import profiles as prof
from marquee.operators import ratings as rat
from marquee.operators import training as tr
from marquee.operators.rating_model import RatingModel, train_rating_model
from marquee.operators.vectors import ITEM_WIDTH, clean_item_vectors
from marquee.session import materialize, new_work_dir
from marquee.sources import versions
from marquee.sources.sinks import append_table, write_parquet_parts, write_splits
from marquee.sources.tables import read_table, require_columns

PROFILE_VERSION = "v0001"


def raw_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings", ["userId", "movieId", "rating", "timestamp"])


def clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, valid rating rows."""
    return rat.clean_ratings(raw_ratings(spark, data_dir))


def dedupe_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's latest rating of each movie."""
    return rat.dedupe_interactions(clean_ratings(spark, data_dir))


def timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranked timelines of kept users, computed once per call and checkpointed."""
    return materialize(rat.split_timeline(clean_ratings(spark, data_dir)))


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    return rat.history_features(timeline(spark, data_dir))


def rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """History part of each active user's timeline, with recency weights."""
    return history(spark, data_dir).select(*rat.HISTORY_COLUMNS)


def rating_future(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out tail of each active user's timeline."""
    return rat.future_events(timeline(spark, data_dir))


def user_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per active user: counts, time bounds and rating statistics."""
    return rat.user_stats(timeline(spark, data_dir))


def clean_movie_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """One valid unit-length vector per movie."""
    raw = read_table(spark, data_dir, "movie_vectors", ["movieId", "embedding"])
    return clean_item_vectors(raw, ITEM_WIDTH)


def user_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.user_vectors(history(spark, data_dir), clean_movie_vectors(spark, data_dir), ITEM_WIDTH)


def long_term_user_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating- and recency-weighted mean of each history user's movie vectors."""
    return user_vectors(spark, data_dir).select("user_id", "long_term_embedding")


def short_term_user_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same mean over each user's latest ten history ratings."""
    return user_vectors(spark, data_dir).select("user_id", "short_term_embedding")


def preferred_user_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """One usable vector per user, long-term first."""
    return prof.preferred_user_vector(user_vectors(spark, data_dir))


def fuse_user_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """0.4 long-term + 0.6 short-term per user."""
    return prof.fuse_user_vectors(user_vectors(spark, data_dir))


def joined_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out ratings joined to fused user vectors and clean movie vectors."""
    tl = timeline(spark, data_dir)
    future = rat.future_events(tl)
    vectors = prof.user_vectors(rat.history_features(tl), clean_movie_vectors(spark, data_dir), ITEM_WIDTH)
    return tr.offline_samples(future, prof.fuse_user_vectors(vectors), clean_movie_vectors(spark, data_dir),
                              PROFILE_VERSION)


def offline_sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The joined samples, stored for jobs that read them more than once."""
    return materialize(joined_samples(spark, data_dir))


def user_movie_cosines(spark: SparkSession, data_dir: str) -> DataFrame:
    """User-movie cosine of every offline sample, with its label."""
    return tr.user_movie_cosines(offline_sample_rows(spark, data_dir))


def rating_labels_blake2b(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jittered sigmoid labels with BLAKE2b jitter."""
    s = tr.rating_label_blake2b(offline_sample_rows(spark, data_dir))
    return s.select("user_id", "future_event_order", "movie_id", "rating_raw", "label")


def rating_labels_md5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jittered sigmoid labels with MD5 jitter, keeping raw and jittered ratings."""
    s = tr.rating_label_md5(offline_sample_rows(spark, data_dir))
    return s.select("user_id", "future_event_order", "movie_id", "rating_raw", "rating_jittered", "label")


def split_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user 70/10/20 split of held-out ratings by position in the user's timeline."""
    s = tr.split_per_user(rating_future(spark, data_dir))
    return s.select("user_id", "future_event_order", "dataset_split")


def per_user_split_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """(index, result, users, items) of the per-user split: the split index, its rows with labels, and the vectors they lead to."""
    tl = timeline(spark, data_dir)
    items = materialize(clean_movie_vectors(spark, data_dir))
    users = materialize(prof.fuse_user_vectors(prof.user_vectors(rat.history_features(tl), items, ITEM_WIDTH)))
    samples = tr.offline_samples(rat.future_events(tl), users, items, PROFILE_VERSION)
    labelled = materialize(tr.rating_label_md5(samples).select(
        "user_id", "movie_id", "timestamp", "future_event_order", "rating_raw", "rating_jittered", "label"))
    index = materialize(tr.split_per_user(
        labelled.select("user_id", "movie_id", "timestamp", "future_event_order"),
        ["timestamp", "movie_id", "future_event_order"]))
    feats = labelled.select("user_id", "future_event_order", "rating_raw", "rating_jittered", "label")
    attached = tr.attach_features(index.where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull()
                                              & F.col("timestamp").isNotNull()), feats,
                                  ("user_id", "future_event_order"))
    result = attached.select("user_id", "future_event_order", "movie_id", "timestamp",
                             F.col("feat_rating_raw").alias("rating_raw"),
                             F.col("feat_rating_jittered").alias("rating_jittered"),
                             F.col("feat_label").alias("label"), "dataset_split")
    return index, result, users, items


def split_report_of(index: DataFrame, result: DataFrame) -> DataFrame:
    counts = result.agg(*[F.count_if(F.col("dataset_split") == s).alias(f"{s}_rows")
                          for s in ("train", "val", "test")])
    lost = index.agg(F.count(F.lit(1)).alias("__index_rows"))
    both = counts.crossJoin(lost)
    total = F.col("train_rows") + F.col("val_rows") + F.col("test_rows")
    return both.select(F.col("train_rows").cast("long"), F.col("val_rows").cast("long"),
                       F.col("test_rows").cast("long"), total.cast("long").alias("total_rows"),
                       (F.col("__index_rows") - total).cast("long").alias("lost_rows"))


def split_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per split and rows lost when features are attached back to the split index."""
    index, result, _, _ = per_user_split_rows(spark, data_dir)
    return split_report_of(index, result)


def labelled_rating_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled training rows: MD5-jittered label, user-movie cosine and per-user split."""
    labelled = tr.rating_label_md5(joined_samples(spark, data_dir)).withColumn(
        "cosine", cosine("user_embedding", "movie_embedding"))
    # The split reads its rows more than once; they are stored without their vectors.
    narrow = materialize(labelled.select("user_id", "future_event_order", "movie_id", "timestamp", "label", "cosine"))
    split = tr.split_per_user(narrow, ["timestamp", "movie_id", "future_event_order"])
    return split.select("user_id", "future_event_order", "movie_id", "label", "cosine", "dataset_split")


# ---------------------------------------------------------------------------
# Whole jobs: they write their tables and return the written result.
# ---------------------------------------------------------------------------


SAMPLE_COLUMNS = ["user_id", "movie_id", "timestamp", "event_time", "future_event_order", "label",
                  "user_embedding", "movie_embedding", "profile_version"]


def bootstrap_report_of(raw: DataFrame, timeline_df: DataFrame, vectors: DataFrame) -> DataFrame:
    typed = rat.typed_ratings(raw)
    counts = typed.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(~rat.null_free(typed)).alias("rows_dropped_null"),
        F.count_if(rat.null_free(typed) & ~rat.valid_rating()).alias("rows_dropped_invalid"),
        F.count_if(rat.null_free(typed) & rat.valid_rating()).alias("rows_kept"))
    clean = typed.where(rat.null_free(typed) & rat.valid_rating())
    seen = clean.agg(F.count_distinct("user_id")).scalar()
    kept = vectors.agg(F.count(F.lit(1)).alias("k"),
                       F.count_if(F.col("long_term_embedding").isNotNull()).alias("l"),
                       F.count_if(F.col("short_term_embedding").isNotNull()).alias("s"))
    rows = timeline_df.agg(F.count_if(F.col("ord") <= F.col("b")).alias("h"),
                           F.count_if(F.col("ord") > F.col("b")).alias("f"))
    k = kept.select(F.struct("k", "l", "s")).scalar()
    r = rows.select(F.struct("h", "f")).scalar()
    return counts.select(
        F.col("rows_in").cast("long"), F.col("rows_dropped_null").cast("long"),
        F.col("rows_dropped_invalid").cast("long"), F.col("rows_kept").cast("long"),
        seen.cast("long").alias("users_seen"), k.getField("k").cast("long").alias("users_kept"),
        (seen - k.getField("k")).cast("long").alias("users_skipped"),
        k.getField("l").cast("long").alias("users_with_long_term"),
        k.getField("s").cast("long").alias("users_with_short_term"),
        r.getField("h").cast("long").alias("history_rows"),
        r.getField("f").cast("long").alias("future_rows"))


def bootstrap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and users kept and dropped by the bootstrap job, and vectors built."""
    tl = timeline(spark, data_dir)
    vectors = prof.user_vectors(rat.history_features(tl), clean_movie_vectors(spark, data_dir), ITEM_WIDTH)
    return bootstrap_report_of(raw_ratings(spark, data_dir), tl, vectors)


def run_bootstrap(spark: SparkSession, ratings: DataFrame, items: DataFrame, out_dir: str,
                  version: str = PROFILE_VERSION, width: int = ITEM_WIDTH) -> dict:
    """Bootstrap job: history, future, stats, profiles and the report, written under ``out_dir``.

    The timeline is written once as an intermediate table, so the five
    outputs read it back instead of re-ranking the ratings five times; this
    also cuts the lineage for recovery.
    """
    raw = require_columns(ratings, ["userId", "movieId", "rating", "timestamp"], "ratings")
    tl_path = f"{out_dir}/_timeline.parquet"
    write_parquet_parts(rat.split_timeline(rat.clean_ratings(raw)), tl_path, rows_per_file=1_000_000)
    tl = spark.read.parquet(tl_path)
    hist = rat.history_features(tl)
    counts = {"history": write_parquet_parts(hist.select(*rat.HISTORY_COLUMNS), f"{out_dir}/history.parquet"),
              "future": write_parquet_parts(rat.future_events(tl), f"{out_dir}/future.parquet"),
              "user_stats": write_parquet_parts(rat.user_stats(tl), f"{out_dir}/user_stats.parquet")}
    vectors = prof.user_vectors(hist, items, width)
    profiles_path = f"{out_dir}/profiles/profile_version={version}"
    counts["profiles"] = write_parquet_parts(prof.user_profiles(vectors, width, version).drop("profile_version"),
                                             profiles_path)
    report = bootstrap_report_of(raw, tl, spark.read.parquet(profiles_path))
    write_parquet_parts(report, f"{out_dir}/bootstrap_report.parquet")
    return counts


def bootstrap_user_profiles(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole bootstrap job; returns the written profiles table."""
    out = out_dir or new_work_dir(spark, "bootstrap")
    run_bootstrap(spark, raw_ratings(spark, data_dir), clean_movie_vectors(spark, data_dir), out)
    return spark.read.parquet(f"{out}/profiles").select(
        "user_id", "long_term_embedding", "short_term_embedding", "embedding_dim",
        "num_embedded_bootstrap_interactions", "num_missing_embedding_movies", "rating_bias",
        "activity_level", "profile_version")


def publish_offline_samples(spark: SparkSession, future: DataFrame, profiles: DataFrame, items: DataFrame,
                            root: str, version: str = PROFILE_VERSION, table: str | None = None,
                            rows_per_file: int = 50_000, inputs: dict | None = None) -> dict:
    """Offline sample job: fuse profiles, join, publish a new immutable dataset version."""
    require_columns(future, ["user_id", "movie_id", "rating", "timestamp", "event_time", "future_event_order"],
                    "future events")
    require_columns(profiles, ["user_id", "long_term_embedding", "short_term_embedding"], "user profiles")
    require_columns(items, ["movie_id", "embedding"], "item vectors")
    fused = prof.fuse_user_vectors(profiles)
    # Side by side, the equal vectors of a movie's rows take little space in a file.
    samples = tr.offline_samples(future, fused, items, version).select(*SAMPLE_COLUMNS).sortWithinPartitions("movie_id")

    def write(path: str) -> dict:
        return write_parquet_parts(samples, path, rows_per_file)

    manifest = versions.publish(spark, root, write, {
        "kind": "offline_samples", "inputs": {**(inputs or {}), "profile_version": version},
        "parameters": {"long_weight": 0.4, "short_weight": 0.6, "rows_per_file": rows_per_file}})
    if table:
        append_table(spark.read.parquet(manifest["data_path"]), table)
    else:
        spark.read.parquet(manifest["data_path"]).write.mode("append").parquet(f"{root}/samples_table")
    return manifest


def build_offline_samples(spark: SparkSession, data_dir: str, root: str | None = None, table: str | None = None) -> DataFrame:
    """Whole offline sample job; returns the published version's rows.

    The rows are also appended to the samples table: ``table`` in the catalog,
    or else the folder ``samples_table`` under ``root``.
    """
    tl = timeline(spark, data_dir)
    items = clean_movie_vectors(spark, data_dir)
    vectors = prof.user_vectors(rat.history_features(tl), items, ITEM_WIDTH)
    root = root or new_work_dir(spark, "offline_samples")
    manifest = publish_offline_samples(spark, rat.future_events(tl), vectors, items, root, table=table,
                                       inputs={"data_dir": data_dir, "tables": ["ratings", "movie_vectors"]})
    return spark.read.parquet(manifest["data_path"]).select(*SAMPLE_COLUMNS)


def publish_offline_split(spark: SparkSession, samples_root: str, out_root: str,
                          version: str = "latest", ratios=tr.SPLIT_RATIOS) -> dict:
    """Offline split job: latest samples, BLAKE2b labels, global positional split, publish."""
    tr.check_ratios(ratios)
    source = versions.resolve_version(spark, samples_root, version)
    samples = spark.read.parquet(source["data_path"])
    labelled = tr.rating_label_blake2b(samples)
    split = tr.split_by_position(labelled, ["timestamp", "user_id", "future_event_order"], ratios)
    out = split.select("user_id", "future_event_order", "movie_id", "user_embedding", "movie_embedding",
                       "rating_raw", "label", "dataset_split")

    def write(path: str) -> dict:
        return write_splits(out, path)

    return versions.publish(spark, out_root, write, {
        "kind": "offline_split", "inputs": {"samples_root": samples_root, "samples_version": source["version"]},
        "parameters": {"ratios": list(ratios), "label": "blake2b", "k": 5.0, "c": 0.5, "amp": 0.1}})


def split_offline_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole offline split job over a freshly published sample version."""
    samples_root = new_work_dir(spark, "offline_samples")
    build_offline_samples(spark, data_dir, samples_root)
    manifest = publish_offline_split(spark, samples_root, new_work_dir(spark, "offline_split"))
    return spark.read.parquet(manifest["data_path"]).select(
        "user_id", "future_event_order", "movie_id", "user_embedding", "movie_embedding", "rating_raw",
        "label", "dataset_split")


def split_dataset_per_user(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Whole per-user split job: MD5 labels, per-user split, features attached, report, publish."""
    index, narrow, users, items = per_user_split_rows(spark, data_dir)
    result = tr.attach_vectors(materialize(narrow), users, items,
                               ["dataset_split", "user_id", "timestamp", "future_event_order"])
    out_root = out_root or new_work_dir(spark, "per_user_split")
    report_rows = {}

    def write(path: str) -> dict:
        counts = write_splits(result, path)
        report = split_report_of(index, spark.read.parquet(path)).first().asDict()
        report_rows.update(report)
        return counts

    manifest = versions.publish(spark, out_root, write, {
        "kind": "per_user_split", "parameters": {"ratios": list(tr.SPLIT_RATIOS), "label": "md5"}})
    versions.Store(spark, out_root).write_json(f"{out_root}/versions/{manifest['version']}/split_report.json",
                                               report_rows)
    return spark.read.parquet(manifest["data_path"]).select(
        "user_id", "future_event_order", "movie_id", "timestamp", "rating_raw", "rating_jittered", "label",
        "user_embedding", "movie_embedding", "dataset_split")


def predict_heldout_ratings(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Train a rating model on all histories, save it, and predict every held-out rating with the saved model."""
    rows = timeline(spark, data_dir)
    path = model_path or new_work_dir(spark, "rating_model")
    train_rating_model(rat.history_features(rows)).save(path)
    return RatingModel.load(spark, path).predict(rat.future_events(rows)).select(
        "user_id", "future_event_order", "movie_id", "rating", "predicted_rating")
