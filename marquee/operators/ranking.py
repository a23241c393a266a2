"""Positions within groups that stay balanced when one group is huge.

``row_number()`` over ``Window.partitionBy(key)`` sorts each key's rows in one
task, so a key that holds a third of the table makes one task sort a third of the
table. ``positions_within_groups`` first counts each group's rows. Small groups are
ranked by a plain window in one shuffle, with as many tasks as their rows need. Only
the rows of large groups are ranked in another way:

1. Spark samples the full order (group, order columns, and the row itself among
   equals) and cuts it into ranges of about ``rows_per_task`` rows, each sorted by
   a task of its own. Many rows with one timestamp are cut like any others.
2. The ranges are written once. Their sizes, a table of as many rows as there are
   ranges and large groups, give each range its offset within a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import materialize

DEFAULT_ROWS_PER_TASK = 500_000
#: Low bits of Spark's row ids, which count the rows within a partition.
ROW_BITS = 33


def _order_expr(o: str | tuple[str, str]) -> Column:
    name, direction = o if isinstance(o, tuple) else (o, "asc")
    return F.col(name).desc() if direction == "desc" else F.col(name).asc()


def _same(a: list[Column], b: list[Column]) -> Column:
    """All pairs are equal, nulls with nulls."""
    equal = F.lit(True)
    for x, y in zip(a, b, strict=True):
        equal = equal & x.eqNullSafe(y)
    return equal


def positions_within_groups(df: DataFrame, keys: list[str], order: list[str | tuple[str, str]],
                            position_col: str = "ord", count_col: str = "n",
                            rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """Add the 1-based position of each row in its group's order and the group size.

    ``order`` lists column names (ascending, nulls first) or ``(name, "desc")``
    pairs. Without ``keys``, all rows are one group. Null keys are a group, too.
    """
    by = [_order_expr(o) for o in order]
    # At most one in rows_per_task rows names a large group, so their list is small.
    groups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    is_large = F.col("__n") > rows_per_task
    summary = groups.agg(F.sum(F.when(~is_large, F.col("__n"))).alias("small"),
                         F.collect_list(F.when(is_large, F.struct(*groups.columns))).alias("large")).first()
    found = summary["large"]
    # Groups are dealt out unevenly, so a task is meant to get half of what it may take.
    tasks = 2 * (summary["small"] or 0) // rows_per_task + 1
    group = Window.partitionBy(*keys)

    def plain(rows: DataFrame) -> DataFrame:
        # Spark joins small partitions by their compressed size, which says little about narrow rows; a given number stays.
        dealt = rows.repartition(tasks, *keys) if keys and tasks > 1 else rows
        return dealt.withColumns({
            position_col: F.row_number().over(group.orderBy(*by)).cast("long"), count_col: F.count(F.lit(1)).over(group)})

    if not found:
        return plain(df)
    spark = df.sparkSession
    named = [f"__key{i}" for i in range(len(keys))]
    listed = spark.createDataFrame([tuple(r) for r in found], groups.schema).toDF(*named, "__n")
    in_large = _same([F.col(k) for k in keys], [F.col(k) for k in named])
    ranges = sum(r["__n"] for r in found) // rows_per_task + 1
    own = df.join(F.broadcast(listed), in_large).drop(*named).withColumn("__row", F.monotonically_increasing_id())
    full = [*[F.col(k).asc() for k in keys], *by, F.col("__row").asc()]
    at = F.monotonically_increasing_id()
    placed = materialize(own.repartitionByRange(ranges, *full).sortWithinPartitions(*full)
                         .withColumns({"__range": F.shiftright(at, ROW_BITS), "__place": at.bitwiseAND((1 << ROW_BITS) - 1)}).drop("__row"))
    sizes = placed.groupBy(*keys, "__range").agg(F.count(F.lit(1)).alias("__size"), F.min("__place").alias("__first"))
    before = Window.partitionBy(*keys).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*[F.col(k).alias(name) for k, name in zip(keys, named, strict=True)], F.col("__range").alias("__part"), (
        F.coalesce(F.sum("__size").over(before), F.lit(0)) - F.col("__first") + 1).alias("__offset"))
    ranked = placed.join(F.broadcast(offsets), in_large & (F.col("__range") == F.col("__part"))).withColumns(
        {position_col: F.col("__place") + F.col("__offset"), count_col: F.col("__n")}).select(*df.columns, position_col, count_col)
    if not keys:
        return ranked
    return plain(df.join(F.broadcast(listed), in_large, "left_anti")).unionByName(ranked)
