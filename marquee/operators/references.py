"""References between tables: rows that an inner join would silently drop."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Reference(NamedTuple):
    """``source_table.source_column`` names rows of ``target_table`` by their ``target_column``."""

    source_table: str
    source_column: str
    target_table: str
    target_column: str


RELATION = ["source_table", "source_column", "target_table"]


def referenced_ids(tables: Mapping[str, DataFrame], references: list[Reference]) -> DataFrame:
    """``source_table, source_column, target_table, id, rows, known``: how many source rows hold each id, and whether the target has it.

    One aggregate counts the ids of both sides of all references, so an id that
    very many rows hold costs one row per task. Each reference has a row for
    null ids, with 0 ``rows`` where there are none.
    """
    def ids(ref: Reference, table: str, column: str, rows: int) -> DataFrame:
        names = [F.lit(value).alias(name) for name, value in zip(RELATION, ref, strict=False)]
        return tables[table].select(*names, F.col(column).cast("long").alias("id"), F.lit(rows).alias("rows"), F.lit(not rows).alias("known"))

    spark = next(iter(tables.values())).sparkSession
    none = spark.createDataFrame([(*ref[:3], None, 0, False) for ref in references],
                                 "source_table string, source_column string, target_table string, id long, rows int, known boolean")
    sides = [side for ref in references for side in (ids(ref, ref.source_table, ref.source_column, 1), ids(ref, ref.target_table, ref.target_column, 0))]
    return reduce(DataFrame.unionByName, [none, *sides]).groupBy(*RELATION, "id").agg(
        F.sum("rows").alias("rows"), F.max("known").alias("known"))


def orphan_ids(counted: DataFrame) -> DataFrame:
    """The ids of ``referenced_ids`` that source rows hold and the target lacks."""
    return counted.where("id is not null and rows > 0 and not known").select(*RELATION, "id", "rows")


def reference_report(counted: DataFrame) -> DataFrame:
    """One row per reference: its source rows, those without an id or with an unknown one, and target ids that nobody uses."""
    rows, there = F.col("rows"), F.col("id").isNotNull()
    orphan = there & (rows > 0) & ~F.col("known")
    total = lambda which: F.coalesce(F.sum(F.when(which, rows)), F.lit(0)).cast("long")
    return counted.groupBy(*RELATION).agg(
        total(F.lit(True)).alias("row_count"), total(~there).alias("null_count"), total(orphan).alias("orphan_rows"),
        F.count_if(orphan).alias("orphan_ids"), F.count_if(there & (rows == 0)).alias("unused_ids"))
