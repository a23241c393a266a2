"""Positions within groups against a plain window, with groups and runs of equal times far above a task's share."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marquee.operators.ranking import positions_within_groups


@pytest.fixture(scope="module")
def timeline(spark):
    draw = random.Random(3)
    rows = [(draw.choice([None, 1, 1, 1, 1, 2, 3]), 5 if draw.random() < 0.7 else draw.choice([None, 1, 9, 10**9]), i) for i in range(3000)]
    return spark.createDataFrame(rows, "user_id long, timestamp long, row long").repartition(5)


@pytest.mark.parametrize("keys", [["user_id"], []])
@pytest.mark.parametrize("order", [["timestamp", "row"], [("timestamp", "desc"), ("row", "desc")]])
@pytest.mark.parametrize("rows_per_task", [150, 10**6])
def test_positions_equal_a_plain_window(timeline, keys, order, rows_per_task):
    by = [F.col(o).asc() if isinstance(o, str) else F.col(o[0]).desc() for o in order]
    group = Window.partitionBy(*keys)
    expected = timeline.withColumns({"ord": F.row_number().over(group.orderBy(*by)).cast("long"), "n": F.count("*").over(group)})
    found = positions_within_groups(timeline, keys, order, rows_per_task=rows_per_task)
    assert found.columns == expected.columns
    assert sorted(map(repr, found.collect())) == sorted(map(repr, expected.collect()))


def test_one_time_shared_by_most_rows_is_spread_over_tasks(timeline, monkeypatch):
    from marquee.operators import ranking
    sizes = []
    kept = ranking.materialize
    monkeypatch.setattr(ranking, "materialize", lambda df: sizes.append(kept(df)) or sizes[-1])
    positions_within_groups(timeline, [], ["timestamp"], rows_per_task=150)
    largest = max(r["count"] for r in sizes[0].groupBy("__range").count().collect())
    assert largest < 3 * 150


def test_small_groups_are_dealt_to_as_many_tasks_as_their_rows_need(spark):
    rows = spark.range(40_000).select((F.col("id") % 2000).alias("user_id"), F.col("id").alias("row"))
    placed = positions_within_groups(rows, ["user_id"], ["row"], rows_per_task=1000)
    sizes = [r["count"] for r in placed.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 40_000 and max(sizes) <= 1000
