"""Training sets: samples, labels, splits and split reports."""

from __future__ import annotations

import math

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.hashing import blake2b_unit, md5_unit, pair_key
from marquee.functions.vectors import cosine
from marquee.session import materialize, ship_package
from marquee.operators.ranking import DEFAULT_ROWS_PER_TASK, positions_within_groups

SPLIT_RATIOS = (0.7, 0.1, 0.2)
#: Rows that get their vectors together.
ROWS_PER_PART = 100_000


def offline_samples(future: DataFrame, users: DataFrame, items: DataFrame,
                    version: str = "v0001") -> DataFrame:
    """Held-out ratings joined to fused user vectors and clean item vectors; label = rating.

    User vectors become floats before the join that moves them.
    """
    stored = users.select("user_id", F.col("user_embedding").cast("array<float>").alias("user_embedding"))
    joined = (future.join(stored, "user_id", "inner")
                    .join(items.select("movie_id", F.col("embedding").alias("movie_embedding")),
                          "movie_id", "inner"))
    return joined.select("user_id", "movie_id", "timestamp", "event_time", "future_event_order",
                         F.col("rating").alias("label"),
                         "user_embedding", "movie_embedding", F.lit(version).alias("profile_version"))


def sigmoid_label(r: Column, k: float, c: float) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(-k) * ((r - F.lit(0.5)) / F.lit(4.5) - F.lit(c))))


def jittered_rating(rating: Column, u: Column, amp: float) -> Column:
    """``clip(rating + u * 2 amp - amp, 0.5, 5)``; null stays null (no clamped value)."""
    jittered = rating + u * F.lit(2.0 * amp) - F.lit(amp)
    return F.when(rating.isNotNull(), F.least(F.lit(5.0), F.greatest(F.lit(0.5), jittered)))


def rating_label_blake2b(df: DataFrame, rating_col: str = "label", k: float = 5.0,
                         c: float = 0.5, amp: float = 0.1) -> DataFrame:
    """Adds ``rating_raw`` and a sigmoid ``label`` with BLAKE2b jitter per (user, movie)."""
    ship_package(df.sparkSession)
    u = blake2b_unit(pair_key("user_id", "movie_id"))
    r = jittered_rating(F.col(rating_col), u, amp)
    return df.withColumn("rating_raw", F.col(rating_col)).withColumn("label", sigmoid_label(r, k, c))


def rating_label_md5(df: DataFrame, rating_col: str = "label", k: float = 5.0, c: float = 0.5,
                     amp: float = 0.1) -> DataFrame:
    """Adds ``rating_raw``, ``rating_jittered`` and a sigmoid ``label`` with MD5 jitter."""
    u = md5_unit(pair_key("user_id", "movie_id"))
    return (df.withColumn("rating_raw", F.col(rating_col))
              .withColumn("rating_jittered", jittered_rating(F.col(rating_col), u, amp))
              .withColumn("label", sigmoid_label(F.col("rating_jittered"), k, c)))


def watch_label(duration: Column, cap: float = 600.0) -> Column:
    """``min(1, log1p(min(cap, max(0, x))) / log1p(cap))``; null stays null."""
    x = F.when(duration.isNotNull(), F.least(F.lit(cap), F.greatest(F.lit(0.0), duration)))
    return F.least(F.lit(1.0), F.log1p(x) / F.lit(math.log1p(cap)))


def check_ratios(ratios: tuple[float, float, float]) -> None:
    if len(ratios) != 3 or any(r < 0 for r in ratios) or abs(sum(ratios) - 1.0) > 1e-8:
        raise ValueError(f"split ratios must be three non-negative numbers summing to 1: {ratios}")


def split_name(position0: Column, n: Column, ratios=SPLIT_RATIOS) -> Column:
    """train / val / test by 0-based position of ``n``, cut points in double arithmetic."""
    check_ratios(ratios)
    t = F.floor(n.cast("double") * F.lit(float(ratios[0])))
    v = F.floor(n.cast("double") * F.lit(float(ratios[0]) + float(ratios[1])))
    return F.when(position0 < t, "train").when(position0 < v, "val").otherwise("test")


def split_by_position(df: DataFrame, order: list, ratios=SPLIT_RATIOS,
                      rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """Global-position split over a total order.

    Only the order columns are sorted. They give the first rows of val and test, and
    each row of ``df`` finds its split by comparison with these two, so wide rows stay
    where they lie. ``df`` is read more than once and should be a stored table. If equal
    rows lie on both sides of a cut, or an order is descending, whole rows are ranked.
    """
    check_ratios(ratios)

    def named(rows: DataFrame) -> DataFrame:
        ranked = positions_within_groups(rows, [], order, "__pos", "__n", rows_per_task=rows_per_task)
        return ranked.withColumn("dataset_split", split_name(F.col("__pos") - 1, F.col("__n"), ratios)).drop("__n")

    names = [o if isinstance(o, str) else o[0] for o in order]
    if any(not isinstance(o, str) and o[1] == "desc" for o in order):
        return named(df).drop("__pos")
    row, place = F.struct(*names), lambda s: F.when(F.col("dataset_split") == s, F.col("__pos"))
    cuts = materialize(named(df.select(*names)).agg(
        F.min_by(row, place("val")).alias("__val"), F.min_by(row, place("test")).alias("__test"),
        F.max_by(row, place("train")).alias("__train_end"), F.max_by(row, place("val")).alias("__val_end")))
    if not cuts.where("__train_end = __val or __train_end = __test or __val_end = __test").isEmpty():
        return named(df).drop("__pos")
    split = F.when(row >= F.col("__test"), "test").when(row >= F.col("__val"), "val").otherwise("train")
    return df.crossJoin(F.broadcast(cuts.select("__val", "__test"))).select(*df.columns, split.alias("dataset_split"))


def split_per_user(df: DataFrame, order: list = ("timestamp", "movie_id", "future_event_order"),
                   ratios=SPLIT_RATIOS, rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """Per user, ``p = (seq - 0.5) / n``: train if n = 1 or p < train, val below train + val."""
    check_ratios(ratios)
    ranked = positions_within_groups(df, ["user_id"], list(order), "__seq", "__n",
                                     rows_per_task=rows_per_task)
    p = (F.col("__seq").cast("double") - F.lit(0.5)) / F.col("__n").cast("double")
    train_cut = float(ratios[0])
    val_cut = float(ratios[0]) + float(ratios[1])
    split = (F.when((F.col("__n") == 1) | (p < F.lit(train_cut)), "train")
              .when(p < F.lit(val_cut), "val").otherwise("test"))
    return ranked.withColumn("dataset_split", split).drop("__seq", "__n")


def attach_features(index: DataFrame, features: DataFrame,
                    keys: tuple[str, ...] = ("user_id", "movie_id", "timestamp")) -> DataFrame:
    """One feature row per key, joined back to the narrow split index.

    Duplicate index rows survive; index rows with a null key find nothing.
    The feature row kept per key is the one with the smallest
    ``future_event_order``, so the choice does not depend on file order.
    """
    keys = list(keys)
    feat_cols = [c for c in features.columns if c not in keys]
    one = (features.where(F.col(keys[0]).isNotNull())
                   .groupBy(*keys).agg(F.min(F.struct(*feat_cols)).alias("__f"))
                   .select(*keys, *[F.col(f"__f.{c}").alias(f"feat_{c}") for c in feat_cols]))
    return index.join(one, keys, "inner")


def attach_vectors(rows: DataFrame, users: DataFrame, items: DataFrame, order: list[str],
                   rows_per_part: int = ROWS_PER_PART) -> DataFrame:
    """``rows`` with the ``user_embedding`` of their user, as floats, and the ``movie_embedding`` of their movie.

    ``rows`` is a stored table without vectors. It is cut into parts along ``order``,
    and each part is sent every vector it names once, not once per row. A part's rows
    stay in one task, sorted by ``order``. Rows that lack either vector are dropped.
    """
    ship_package(rows.sparkSession)
    parts = rows.count() // rows_per_part + 1
    cut = materialize(rows.repartitionByRange(parts, *order).withColumn("__part", F.spark_partition_id()))

    def named(key: str, table: DataFrame, vector: str) -> DataFrame:
        return cut.select("__part", key).distinct().join(table.select(key, vector), key).select(
            F.col("__part").alias("part"), F.lit(key).alias("kind"), F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector"))

    vectors = named("user_id", users, "user_embedding").unionByName(named("movie_id", items, "embedding"))
    columns = rows.columns

    def fill(part: pa.Table, sent: pa.Table) -> pa.Table:
        found = []
        for key in ("user_id", "movie_id"):
            own = sent.filter(pc.equal(sent["kind"], key)).combine_chunks()
            at = pc.index_in(part[key], own["id"].combine_chunks())
            found.append(own["vector"].take(at))
        whole = part.select(columns).append_column("user_embedding", found[0]).append_column("movie_embedding", found[1])
        return whole.filter(pc.and_(pc.is_valid(found[0]), pc.is_valid(found[1])))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    filled = cut.repartition(parts, "__part").groupBy("__part").cogroup(vectors.groupBy("part")).applyInArrow(
        fill, f"{fields}, user_embedding array<double>, movie_embedding array<double>")
    return filled.withColumn("user_embedding", F.col("user_embedding").cast("array<float>")).sortWithinPartitions(*order)


def user_movie_cosines(samples: DataFrame) -> DataFrame:
    return samples.select("user_id", "future_event_order", "movie_id", "label",
                          cosine("user_embedding", "movie_embedding").alias("cosine"))
