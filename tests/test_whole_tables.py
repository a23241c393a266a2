"""Jobs over tables in parts, replayed batches, repeated runs and rows that joins might lose."""

import pytest
from pyspark.sql import functions as F

from marquee.functions.text import parse_genres
from marquee.operators import ranking
from marquee.plans import offline, online
from marquee.sources.tables import read_table


@pytest.fixture(scope="module")
def in_parts(spark, sf0001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("parts"))
    for name in ("watch_events", "auth_events", "ingest_requests", "movie_vectors", "vector_snapshots"):
        read_table(spark, sf0001, name).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_online_samples_are_published_once(spark, sf0001, tmp_path):
    root, exports = str(tmp_path), read_table(spark, sf0001, "watch_exports")
    rest = read_table(spark, sf0001, "vector_snapshots"), offline.clean_movie_vectors(spark, sf0001), root
    first = online.publish_online_samples(spark, exports, *rest)
    assert online.publish_online_samples(spark, exports, *rest)["version"] == first["version"]
    assert first["last_input_version"] is not None


def test_genres_are_split_before_they_are_cleaned(spark):
    assert spark.range(1).select(parse_genres(F.lit("a<b|c>d"))).first()[0] == ["a<b", "c>d"]


def test_a_large_group_is_ranked_by_several_tasks(spark, monkeypatch):
    rows = spark.createDataFrame([(1, i % 50, i) for i in range(400)] + [(2, None, 1)], "user_id long, t long, i long")
    placed, keep = [], ranking.materialize
    monkeypatch.setattr(ranking, "materialize", lambda df: placed.append(keep(df)) or placed[-1])
    ranked = ranking.positions_within_groups(rows, ["user_id"], ["t", "i"], rows_per_task=100)
    found = [(r.t, r.i) for r in ranked.where("user_id = 1").orderBy("ord").collect()]
    assert found == sorted(found) and len(found) == 400
    sizes = [r["count"] for r in placed[0].groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 400 and max(sizes) <= 200


def test_jobs_do_not_depend_on_the_session_time_zone(spark, sf0001):
    expected = sorted(map(repr, online.parse_event_requests(spark, sf0001).select(F.unix_micros("event_time")).collect()))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    assert sorted(map(repr, online.parse_event_requests(spark, sf0001).select(F.unix_micros("event_time")).collect())) == expected
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
