"""Profiles of a sample dataset: overview, activity, labels, widths, similarity, times."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import profiling as pf
from marquee.operators.training import user_movie_cosines as cosines_of
from marquee.plans.offline import offline_sample_rows
from marquee.session import new_work_dir
from marquee.sources.store import Store

SEED = 42


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, time range and approximate distinct users and movies of the samples."""
    return pf.dataset_overview(offline_sample_rows(spark, data_dir))


def user_activity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of samples per user."""
    return pf.activity_stats(offline_sample_rows(spark, data_dir), "user_id", "num_users")


def movie_activity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of samples per movie."""
    return pf.activity_stats(offline_sample_rows(spark, data_dir), "movie_id", "num_movies")


def label_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label extremes, mean, spread and approximate percentiles."""
    return pf.label_stats(offline_sample_rows(spark, data_dir))


def label_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per distinct label, in label order."""
    return pf.label_histogram(offline_sample_rows(spark, data_dir))


def similarity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine bins of a seeded two-percent sample with label summaries."""
    return pf.similarity_histogram(cosines_of(offline_sample_rows(spark, data_dir)), 0.02, SEED)


def vector_width_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vector widths on a seeded sample of at most 100,000 rows."""
    return pf.vector_width_stats(offline_sample_rows(spark, data_dir), 100000, SEED)


def similarity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine summary on a seeded sample of at most 100,000 rows."""
    return pf.similarity_stats(cosines_of(offline_sample_rows(spark, data_dir)), 100000, SEED)


def time_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five earliest and five latest sample times."""
    return pf.time_extremes(offline_sample_rows(spark, data_dir), "timestamp", 5)


def profile_samples(samples: DataFrame, seed: int = SEED) -> dict:
    """All profile sections of one sample dataset as a JSON-ready dict."""
    cos = cosines_of(samples)

    def rows(df: DataFrame) -> list[dict]:
        return [r.asDict(recursive=True) for r in df.collect()]

    return {
        "overview": rows(pf.dataset_overview(samples))[0],
        "user_activity": rows(pf.activity_stats(samples, "user_id", "num_users"))[0],
        "movie_activity": rows(pf.activity_stats(samples, "movie_id", "num_movies"))[0],
        "label": rows(pf.label_stats(samples))[0],
        "label_histogram": rows(pf.label_histogram(samples)),
        "vector_widths": rows(pf.vector_width_stats(samples, 100000, seed))[0],
        "similarity": rows(pf.similarity_stats(cos, 100000, seed))[0],
        "similarity_histogram": rows(pf.similarity_histogram(cos, 0.02, seed)),
        "time_extremes": rows(pf.time_extremes(samples)),
    }


def profile_dataset(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole profiling job: one JSON profile document, written and returned as a one-row table.

    Every section is a small aggregate result; only those few rows reach the
    driver to be written as JSON.
    """
    samples = offline_sample_rows(spark, data_dir)
    profile = profile_samples(samples)
    profile["profiled_at"] = dt.datetime.now(dt.timezone.utc).isoformat()
    out = out_dir or new_work_dir(spark, "profile")
    text = json.dumps(profile, sort_keys=True, default=str)
    Store(spark, out).write_text(f"{out}/profile.json", text)
    return spark.createDataFrame([(f"{out}/profile.json", text)], "path string, profile string")
