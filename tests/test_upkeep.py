"""Audits, merged histories, rebuilt vectors, shared viewers and candidate coverage against plain Python."""

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.operators.co_watching import co_watched
from marquee.operators.references import Reference, orphan_ids, reference_report, referenced_ids
from marquee.operators.retrieval import candidate_coverage
from marquee.operators.viewings import all_watch_rows, rebuild_user_vectors
from marquee.plans import offline, online, upkeep
from marquee.sources.tables import read_table


def version_time(version):
    for shape in ("%Y-%m-%d-%H-%M", "%y-%m-%d-%H-%M"):
        try:
            return dt.datetime.strptime(version, shape)
        except ValueError:
            pass
    return None


def rebuilt_by_hand(versions, rows, vectors, k=200):
    """Each version by itself, from all rows of its user."""
    of_user, result = defaultdict(list), {}
    for row in rows:
        of_user[row.user_id].append(row)
    for user, version in versions:
        now = version_time(version)
        if now is None:
            continue
        viewings = {}
        for row in of_user[user]:
            if row.created_at <= now and row.event_time >= now - dt.timedelta(hours=720):
                key = row.event_time, -row.movie_id
                viewings[key] = max(viewings.get(key, 0), row.watch_duration_seconds)
        newest = sorted(viewings, reverse=True)[:k]
        found = [(max(viewings[key], 30.0), vectors[-key[1]]) for key in newest if -key[1] in vectors]
        if found:
            weights, seen = zip(*found, strict=True)
            result[user, version] = np.average(np.array(seen), axis=0, weights=weights), len(newest)
    return result


@pytest.mark.parametrize("k", [200, 3])
def test_rebuilt_vectors_know_only_what_had_arrived(spark, sf0001, k):
    snapshots, items = read_table(spark, sf0001, "vector_snapshots"), offline.clean_movie_vectors(spark, sf0001)
    rows = upkeep.watch_rows(spark, sf0001)
    found = {(r.user_id, r.version): r for r in rebuild_user_vectors(snapshots, rows, items, k=k).collect()}
    expected = rebuilt_by_hand({(r.user_id, r.version) for r in snapshots.collect()}, rows.collect(),
                               {r.movie_id: r.embedding for r in items.collect()}, k)
    assert expected and found.keys() == expected.keys()
    for key, (vector, count) in expected.items():
        assert found[key].source_event_count == count
        assert np.allclose(found[key].embedding, vector)


def test_rebuilt_vectors_are_published_beside_the_snapshots(spark, sf0001, tmp_path):
    first = upkeep.rebuild_snapshot_vectors(spark, sf0001, str(tmp_path))
    assert first.count() > 0
    again = upkeep.rebuild_snapshot_vectors(spark, sf0001, str(tmp_path))
    assert set(first.inputFiles()).isdisjoint(again.inputFiles())


def test_copies_only_change_their_count(spark, sf0001):
    exports = read_table(spark, sf0001, "watch_exports")
    once, twice = (upkeep.merge_viewings(all_watch_rows(*logs)) for logs in ([exports], [exports, exports]))
    assert once.drop("copy_count").exceptAll(twice.drop("copy_count")).isEmpty()
    assert twice.agg(F.sum("copy_count")).first()[0] == 2 * exports.count()


def test_users_with_many_movies_pair_them_in_parts(spark, sf0001):
    watches = read_table(spark, sf0001, "watch_events")
    whole, parts = co_watched(watches), co_watched(watches, part_movies=2)
    assert whole.count() == parts.count() > 0
    assert whole.exceptAll(parts).isEmpty()


def test_shared_viewers_by_hand(spark):
    watches = [(u, 1) for u in (1, 2, 3)] + [(u, 2) for u in (2, 3, 4, 5, 5)] + [(1, 3), (None, 1), (4, None)]
    found = co_watched(spark.createDataFrame(watches, "user_id long, movie_id long")).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 2, 2, 0.4), (2, 1, 1, 2, 0.4)]


@pytest.mark.parametrize("busiest_users", [1, 4, 10])
def test_busiest_users_count_like_all_others(spark, busiest_users):
    watches = [(u, m) for u in range(25) for m in range(60) if (u * 7 + m * 13) % 31 < (24 if u < 4 else 3)]
    seen = defaultdict(set)
    for user, movie in watches:
        seen[movie].add(user)
    expected = []
    for a in seen:
        shared = {b: len(seen[a] & seen[b]) for b in seen if b != a}
        scores = sorted((-n / len(seen[a] | seen[b]), b, n) for b, n in shared.items() if n >= 2)
        expected += [(a, rank, b, n, -score) for rank, (score, b, n) in enumerate(scores[:10], 1)]
    found = co_watched(spark.createDataFrame(watches, "user_id long, movie_id long"), busiest_users=busiest_users)
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_references_of_empty_and_faulty_tables(spark):
    films = spark.createDataFrame([(1,), (2,), (2,), (None,)], "id long")
    notes = spark.createDataFrame([(1,), (7,), (7,), (8,), (None,)], "film long")
    tables = {"films": films, "notes": notes, "empty": notes.limit(0)}
    counted = referenced_ids(tables, [Reference("notes", "film", "films", "id"), Reference("empty", "film", "films", "id")])
    assert {tuple(r) for r in reference_report(counted).collect()} == {
        ("notes", "film", "films", 5, 1, 3, 2, 1), ("empty", "film", "films", 0, 0, 0, 0, 2)}
    assert {(r.id, r.rows) for r in orphan_ids(counted).collect()} == {(7, 2), (8, 1)}


def test_audit_writes_the_unknown_ids(spark, sf0001, tmp_path):
    report = upkeep.audit_movie_references(spark, sf0001, str(tmp_path)).collect()
    written = spark.read.parquet(f"{tmp_path}/orphan_ids")
    assert len(report) == 8
    assert written.count() == sum(r.orphan_ids for r in report) > 0


def test_coverage_by_hand(spark):
    heldout = spark.createDataFrame([(1, m) for m in (1, 2, 3, 4, 4)] + [(2, 5), (3, 6)], "user_id long, movie_id long")
    vectors = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 0.0])], "user_id long, embedding array<double>")
    items = spark.createDataFrame([(2, [1.0, 0.0]), (9, [0.8, 0.6]), (3, [0.0, 1.0])], "movie_id long, embedding array<double>")
    popular = spark.createDataFrame([(1, 5, 9.0)], "rank_position int, movie_id long, score double")
    found = candidate_coverage(heldout, vectors, items, popular, k=2).collect()
    assert sorted(map(tuple, found)) == [(1, "embedding", 4, 2, 1, 0.25), (2, "popular", 1, 1, 1, 1.0), (3, "popular", 1, 1, 0, 0.0)]


def test_coverage_means_are_written(spark, sf0001, tmp_path):
    covered = online.candidate_coverage(spark, sf0001, str(tmp_path))
    assert covered.count() == offline.rating_future(spark, sf0001).select("user_id").distinct().count() > 0
    means = {r.category: r.users for r in spark.read.json(f"{tmp_path}/category_means").collect()}
    assert sum(means.values()) == covered.count()
