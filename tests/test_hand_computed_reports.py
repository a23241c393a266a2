"""Reports, profiles, samples, candidates and sinks over rows made up so that the results are known by hand."""

import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marquee.operators import profiles, profiling, retrieval, training
from marquee.plans.offline import split_report_of


@pytest.fixture(scope="module")
def samples(spark):
    rows = [(1, 10, 100, 1, 1.0, 0.5), (1, 11, 300, 2, 2.0, -0.02), (1, 10, 200, 3, 2.0, None), (2, 12, None, 1, 5.0, 0.52), (3, 10, 100, 1, 4.0, 0.99)]
    return spark.createDataFrame(rows, "user_id long, movie_id long, timestamp long, future_event_order int, label double, cosine double").withColumns(
        {"user_embedding": F.when(F.col("user_id") == 2, F.array(F.lit(1.0))).otherwise(F.array(F.lit(1.0), F.lit(2.0))),
         "movie_embedding": F.array(*[F.lit(1.0)] * 3)})


def one(df):
    (row,) = df.collect()
    return tuple(row)


def test_dataset_profile(samples):
    assert one(profiling.dataset_overview(samples)) == (5, 100, 300, 3, 3)
    assert one(profiling.activity_stats(samples, "user_id", "users")) == (3, 1, 3, pytest.approx(5 / 3), pytest.approx((4 / 3) ** 0.5), 1, 3, 3)
    assert one(profiling.activity_stats(samples, "movie_id", "movies"))[:3] == (3, 1, 3)
    assert one(profiling.label_stats(samples)) == (1, 5, pytest.approx(2.8), pytest.approx(2.7 ** 0.5), 1, 1, 2, 5, 5)
    assert [tuple(r) for r in profiling.label_histogram(samples).collect()] == [(1, 1), (2, 2), (4, 1), (5, 1)]
    bins = [tuple(r) for r in profiling.similarity_histogram(samples, 1.0).collect()]
    assert bins == [(-0.05, 1, 2, 2, 2, -0.02), (0.5, 2, 3, 1, 5, pytest.approx(0.51)), (0.95, 1, 4, 4, 4, 0.99)]
    assert one(profiling.vector_width_stats(samples)) == (5, 1, 2, 2, 3, 3, 3)
    assert one(profiling.similarity_stats(samples))[:4] == (5, -0.02, 0.99, pytest.approx(1.99 / 4))
    times = [tuple(r) for r in profiling.time_extremes(samples, k=3).orderBy("which", "position").collect()]
    assert times == [("earliest", 1, 100), ("earliest", 2, 100), ("earliest", 3, 200), ("latest", 1, 300), ("latest", 2, 200), ("latest", 3, 100)]


def test_profiles_and_samples(spark):
    vectors = spark.createDataFrame(
        [(1, [1.0, 0.0], [0.0, 1.0]), (2, None, [0.5, 0.5]), (3, None, None), (4, [], [2.0, 0.0])],
        "user_id long, long_term_embedding array<double>, short_term_embedding array<double>").withColumns(
        {"num_embedded_bootstrap_interactions": F.lit(3), "num_missing_embedding_movies": F.lit(1), "rating_bias": F.lit(3.5), "activity_level": F.lit(4.0)})
    assert sorted(map(tuple, profiles.preferred_user_vector(vectors).collect())) == [
        (1, [1, 0], "long_term"), (2, [0.5, 0.5], "short_term"), (4, [2, 0], "short_term")]
    stored = profiles.user_profiles(vectors, 2, "v7").filter("user_id = 1").first()
    assert (stored.long_term_embedding, stored.embedding_dim, stored.rating_bias, stored.profile_version) == ([1, 0], 2, 3.5, "v7")
    future = spark.createDataFrame([(1, 10, 3.5, 86400, 1), (1, 99, 3.0, 86401, 2), (3, 10, 1.0, 5, 1)],
                                   "user_id long, movie_id long, rating double, timestamp long, future_event_order int").withColumn(
        "event_time", F.timestamp_seconds("timestamp"))
    movies = spark.createDataFrame([(10, [0.0, 1.0])], "movie_id long, embedding array<double>")
    (row,) = training.offline_samples(future, profiles.fuse_user_vectors(vectors), movies).collect()
    assert (row.user_id, row.movie_id, row.label, row.future_event_order, row.movie_embedding) == (1, 10, 3.5, 1, [0, 1])
    assert row.user_embedding == pytest.approx([0.4, 0.6])


def test_features_are_attached_once_and_losses_counted(spark):
    index = spark.createDataFrame([(1, 1, "train"), (1, 2, "test"), (2, 1, "val")], "user_id long, future_event_order int, dataset_split string")
    features = spark.createDataFrame([(1, 1, 0.5), (1, 1, 0.25), (2, 1, 0.75), (None, 1, 9.0)], "user_id long, future_event_order int, label double")
    result = training.attach_features(index, features, ("user_id", "future_event_order"))
    assert sorted(map(tuple, result.select("user_id", "dataset_split", "feat_label").collect())) == [(1, "train", 0.25), (2, "val", 0.75)]
    assert one(split_report_of(index, result)) == (1, 1, 0, 2, 1)


def test_candidates_are_merged_and_reranked(spark):
    primary = spark.createDataFrame([(1, 1, 10, 0.9), (1, 2, 11, 0.8)], "user_id long, rank int, movie_id long, score double")
    popular = spark.createDataFrame([(1, 11, 500.0), (2, 12, 400.0), (3, 13, 300.0)], "rank_position int, movie_id long, score double")
    merged = retrieval.merge_candidates(primary, popular, 3)
    assert [tuple(r) for r in merged.orderBy("rank").collect()] == [(1, 1, 10, 0.9, "embedding"), (1, 2, 11, 0.8, "embedding"), (1, 3, 12, 400.0, "popular")]
    users = spark.createDataFrame([(1, [1.0, 0.0])], "user_id long, embedding array<double>")
    movies = spark.createDataFrame([(10, [0.0, 1.0]), (11, [3.0, 4.0])], "movie_id long, embedding array<double>")
    ranked = retrieval.rerank_candidates(merged, users, movies)
    assert [tuple(r) for r in ranked.orderBy("rank").collect()] == [(1, 1, 12, 400.0), (1, 2, 11, pytest.approx(0.6)), (1, 3, 10, 0.0)]
