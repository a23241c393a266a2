"""A rating model of user and movie effects, trained by grouped aggregates.

A rating is estimated as the mean rating, plus what the user adds to it, plus what
the movie adds. Effects are fitted in turn, each to what the other leaves over,
and pulled towards zero where there are few ratings.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import materialize
from marquee.sources.store import Store

LOWEST, HIGHEST = 0.5, 5.0


@dataclass
class RatingModel:
    """``users`` has ``user_id, user_effect``, ``movies`` has ``movie_id, movie_effect``."""

    mean: float
    users: DataFrame
    movies: DataFrame

    def save(self, path: str) -> None:
        """Write the effects as tables under ``path``, and last the file that makes them a whole model."""
        self.users.write.parquet(f"{path}/users")
        self.movies.write.parquet(f"{path}/movies")
        store = Store(self.users.sparkSession, path)
        store.write_json(store.join("model.json"), {"mean": self.mean})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RatingModel:
        store = Store(spark, path)
        mean = store.read_json(store.join("model.json"))["mean"]
        return cls(mean, spark.read.parquet(f"{path}/users"), spark.read.parquet(f"{path}/movies"))

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``predicted_rating`` to rows with ``user_id, movie_id``. Unknown users and movies have no effect."""
        known = lambda name: F.coalesce(name, F.lit(0.0))
        estimate = F.lit(self.mean) + known("user_effect") + known("movie_effect")
        return rows.join(self.users, "user_id", "left").join(self.movies, "movie_id", "left").withColumn(
            "predicted_rating", F.least(F.greatest(estimate, F.lit(LOWEST)), F.lit(HIGHEST))).drop("user_effect", "movie_effect")


def train_rating_model(history: DataFrame, rounds: int = 3, damping: float = 5.0) -> RatingModel:
    """Fit a model to ``user_id, movie_id, rating``. ``damping`` is the number of ratings that count for no effect.

    Every round costs two aggregates. Without any ratings, all estimates are the
    middle of the scale.
    """
    history = materialize(history.select("user_id", "movie_id", F.col("rating").cast("double").alias("rating")))
    mean = history.agg(F.avg("rating")).first()[0]
    mean = (LOWEST + HIGHEST) / 2 if mean is None else mean

    def effect(key: str, name: str, other: DataFrame | None, other_key: str, other_name: str) -> DataFrame:
        left = F.col("rating") - mean
        rows = history
        if other is not None:
            rows, left = history.join(other, other_key), left - F.col(other_name)
        return materialize(rows.groupBy(key).agg((F.sum(left) / (F.count(left) + damping)).alias(name)))

    users = None
    for _ in range(rounds):
        movies = effect("movie_id", "movie_effect", users, "user_id", "user_effect")
        users = effect("user_id", "user_effect", movies, "movie_id", "movie_effect")
    return RatingModel(mean, users, movies)


def _error(estimate: str) -> Column:
    return F.sqrt(F.avg(F.pow(F.col("rating") - F.col(estimate), 2)))


def prediction_report(predicted: DataFrame, history: DataFrame) -> DataFrame:
    """``num_rows, rmse, user_mean_rmse``: the model's error beside that of each user's mean rating."""
    means = history.groupBy("user_id").agg(F.avg("rating").alias("user_mean"))
    return predicted.join(means, "user_id").agg(
        F.count(F.lit(1)).alias("num_rows"), _error("predicted_rating").alias("rmse"), _error("user_mean").alias("user_mean_rmse"))
