"""Movies that share their viewers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import materialize

#: A user's movies that one part of the pairing holds on its left side.
PART_MOVIES = 1000
#: Users who watched the most movies, kept as bits of each movie instead of being paired out.
BUSIEST_USERS = 10


def _top(pairs: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("movie_id").orderBy(F.col("score").desc(), "other_movie_id")
    return pairs.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def _score(shared: str = "shared_viewers") -> Column:
    return F.col(shared) / (F.col("viewers") + F.col("other_viewers") - F.col(shared))


def _by_busiest(viewers: DataFrame, k: int, least_shared: int) -> DataFrame:
    """For each movie, the ``k`` best others when only the busiest users count as shared viewers.

    Movies with the same busiest users form a class. With equally many shared viewers,
    the movies with the fewest viewers score best, so ``k + 1`` of them (a movie may
    meet itself) are enough for each class and number of shared viewers.
    """
    common = viewers.where(F.bit_count("busiest") >= least_shared)
    fewest = lambda *keys: Window.partitionBy(*keys).orderBy("other_viewers", "other_movie_id")
    first = common.select(F.col("busiest").alias("other_busiest"), F.col("movie_id").alias("other_movie_id"), F.col("viewers").alias("other_viewers")) \
                  .withColumn("place", F.row_number().over(fewest("other_busiest"))).where(F.col("place") <= k + 1)
    met = common.select("busiest").distinct().crossJoin(F.broadcast(first)).withColumn(
        "shared_viewers", F.bit_count(F.col("busiest").bitwiseAND(F.col("other_busiest"))).cast("long")).where(F.col("shared_viewers") >= least_shared)
    offered = met.withColumn("place", F.row_number().over(fewest("busiest", "shared_viewers"))).where(F.col("place") <= k + 1)
    return _top(common.join(offered, "busiest").where("movie_id != other_movie_id").select(
        "movie_id", "other_movie_id", "shared_viewers", _score().alias("score")), k)


def co_watched(watches: DataFrame, k: int = 10, least_shared: int = 2, part_movies: int = PART_MOVIES,
               busiest_users: int = BUSIEST_USERS) -> DataFrame:
    """``movie_id, rank, other_movie_id, shared_viewers, score``: for each movie, the ``k`` whose viewers overlap most.

    ``score`` is the share of common viewers among all viewers of either movie;
    ties go to the smaller id. Pairs with fewer than ``least_shared`` common
    viewers don't count. Null users or movies take no part.

    Each user pairs the movies that they watched, and pairs are counted before
    they are shuffled. The movies of users who watched very many are dealt out
    to parts that are paired by different tasks. The few busiest users would make
    most of the pairs; each movie keeps them as bits, which are compared for every
    pair that others make. Pairs that only they share are found by these bits alone.
    """
    pairs = materialize(watches.select("user_id", "movie_id").where("user_id is not null and movie_id is not null").distinct())
    seen = pairs.groupBy("user_id").agg(F.count("*").alias("movies"))
    busiest = [r["user_id"] for r in seen.orderBy(F.col("movies").desc(), "user_id").limit(busiest_users).collect()]
    bit = sum((F.when(F.col("user_id") == user, 1 << i).otherwise(0) for i, user in enumerate(busiest)), F.lit(0)).cast("long")
    viewers = materialize(pairs.groupBy("movie_id").agg(F.count("*").alias("viewers"), F.sum(bit).alias("busiest")).where(F.col("viewers") >= least_shared))
    parts = seen.where(~F.col("user_id").isin(busiest)).select("user_id", F.ceil(F.col("movies") / part_movies).cast("int").alias("parts"))
    watched = pairs.join(viewers.select("movie_id", "busiest"), "movie_id").join(parts, "user_id")
    own = watched.select("user_id", F.pmod(F.xxhash64("movie_id"), "parts").cast("int").alias("part"), "movie_id", "busiest")
    others = watched.select("user_id", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
                            F.col("movie_id").alias("other_movie_id"), F.col("busiest").alias("other_busiest"))
    both_busiest = F.bit_count(F.col("busiest").bitwiseAND(F.col("other_busiest")))
    shared = own.join(others, ["user_id", "part"]).where("movie_id < other_movie_id").groupBy("movie_id", "other_movie_id").agg(
        (F.count("*") + F.max(both_busiest)).alias("shared_viewers")).where(F.col("shared_viewers") >= least_shared)
    counts = viewers.select("movie_id", "viewers")
    scored = shared.join(counts, "movie_id").join(counts.toDF("other_movie_id", "other_viewers"), "other_movie_id").select(
        "movie_id", "other_movie_id", "shared_viewers", _score().alias("score"))
    ends = F.array(F.struct("movie_id", "other_movie_id"), F.struct(F.col("other_movie_id").alias("movie_id"), F.col("movie_id").alias("other_movie_id")))
    both = scored.select(F.inline(ends), "shared_viewers", "score")
    # A pair may come from both sides; the one that counts all its viewers scores higher.
    found = _top(both, k).unionByName(_by_busiest(viewers, k, least_shared)).groupBy("movie_id", "other_movie_id").agg(
        F.max("shared_viewers").alias("shared_viewers"), F.max("score").alias("score"))
    return _top(found, k).select("movie_id", F.col("rank").cast("int"), "other_movie_id", "shared_viewers", "score")
