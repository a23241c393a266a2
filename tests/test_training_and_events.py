"""Labels, splits, event state, windows, watch-weighted vectors and the as-of walk."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from marquee.operators import events as ev
from marquee.operators import online as on
from marquee.operators import training as tr


def test_watch_label(spark):
    df = spark.createDataFrame([(-5.0,), (0.0,), (600.0,), (7200.0,)], "d double")
    assert [r[0] for r in df.select(tr.watch_label(F.col("d"))).collect()] == [0.0, 0.0, 1.0, 1.0]


def test_split_by_position_sizes(spark):
    for n, want in [(10, (7, 0, 3)), (100, (70, 10, 20)), (1000, (700, 99, 201))]:
        df = spark.range(n).withColumnRenamed("id", "event_id")
        got = tr.split_by_position(df, ["event_id"], rows_per_task=37).groupBy("dataset_split").count()
        counts = {r[0]: r[1] for r in got.collect()}
        assert tuple(counts.get(s, 0) for s in ("train", "val", "test")) == want


def test_split_per_user(spark):
    rows = [(1, 1, 1, 1)] + [(2, t, t, t) for t in range(2)] + [(3, t, t, t) for t in range(10)]
    df = spark.createDataFrame(rows, "user_id long, timestamp long, movie_id long, future_event_order int")
    got = tr.split_per_user(df).groupBy("user_id", "dataset_split").count().collect()
    counts = {(r[0], r[1]): r[2] for r in got}
    assert counts == {(1, "train"): 1, (2, "train"): 1, (2, "val"): 1, (3, "train"): 7, (3, "val"): 1,
                      (3, "test"): 2}


def ts(minute):
    return dt.datetime(2026, 11, 1, 0, minute)


def test_session_state_reopen(spark):
    auth = spark.createDataFrame(
        [(1, 5, "s1", "login", ts(0), ts(0), "{}"), (2, 5, "s1", "logout", ts(2), ts(2), "{}"),
         (3, 5, "s1", "login", ts(3), ts(3), "{}")],
        "auth_event_id long, user_id long, session_id string, event_type string, event_time timestamp, "
        "created_at timestamp, metadata_json string")
    watch = spark.createDataFrame(
        [(10, 5, 7, "s1", "finish", ts(1), 100.0, ts(1))],
        "event_id long, user_id long, movie_id long, session_id string, event_type string, event_time timestamp, "
        "watch_duration_seconds double, created_at timestamp")
    s = ev.session_state(auth, watch).first()
    assert (s["status"], s["session_end_time"], s["session_start_time"], s["event_count"]) == \
        ("active", None, ts(0), 1)


def test_window_counts(spark):
    watch = spark.createDataFrame(
        [(1, 1, 1, "s", "finish", ts(1), 9.9, ts(1)), (2, 1, 1, "s", "finish", ts(2), 10.0, ts(2))],
        "event_id long, user_id long, movie_id long, session_id string, event_type string, event_time timestamp, "
        "watch_duration_seconds double, created_at timestamp")
    r = ev.watch_window_stats(watch).first()
    assert (r["total_count"], r["abnormal_count"], r["window_start_time"]) == (2, 1, ts(0))


def test_watch_weighted_vector(spark):
    hist = spark.createDataFrame([(1, 1, 1, 5.0), (1, 2, 2, 90.0)],
                                 "user_id long, event_id long, movie_id long, watch_duration_seconds double")
    items = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0])], "movie_id long, embedding array<double>")
    r = ev.watch_weighted_vectors(hist, items, width=2).first()
    assert r["embedding"] == [0.25, 0.75] and r["source_event_count"] == 2


def test_asof_coverage_walk(spark):
    # Made-up exports: one file of ten rows; eight users in the newest snapshot, two only in an older one.
    exports = spark.createDataFrame(
        [("20261010000000", "f", i, u, 1, None, "finish", ts(0), 1.0, ts(0)) for i, u in enumerate(range(10))],
        "export_version string, file_name string, event_id long, user_id long, movie_id long, session_id string, "
        "event_type string, event_time timestamp, watch_duration_seconds double, created_at timestamp")
    vec = "[" + ", ".join(["0.5"] * 32) + "]"
    snaps = spark.createDataFrame(
        [(u, "2026-10-09-00-00", None, vec, "x") for u in range(8)]
        + [(u, "2026-10-01-00-00", None, vec, "x") for u in range(10)],
        "user_id long, version string, previous_version string, embedding string, created_at string")
    assert on.asof_user_vectors(exports, snaps, 0.8).count() == 8
    assert on.asof_user_vectors(exports, snaps, 0.9).count() == 10
    rep = on.coverage_report(exports, snaps, 0.8).first()
    assert rep["matched_rows"] == 8 and rep["versions_consulted"] == ["2026-10-09-00-00"]


def test_validate_reasons(spark):
    # Made-up request bodies covering each rejection rule.
    bodies = [
        (1, ts(0), '{"auth_events": [{"user_id": 1, "session_id": "a", "event_type": "login", '
                   '"event_time": "2026-12-01T00:00:00Z"}]}'),
        (2, ts(1), '{"user_events": [{"user_id": 2, "movie_id": 3, "session_id": "a", '
                   '"event_time": "2026-12-01 00:01:00", "watch_duration_seconds": 5}]}'),
        (3, ts(2), '{"auth_events": [{"user_id": 1, "session_id": "b", "event_type": "logout", '
                   '"event_time": "2026-12-01T00:02:00+01:00"}, {"user_id": "9", "session_id": "c", '
                   '"event_type": "LOGIN", "event_time": "2026-12-01T00:02:00Z"}]}'),
        (4, ts(3), '{"user_events": [{"user_id": 1, "movie_id": 3, "session_id": "a", '
                   '"event_time": "2026-12-01T00:03:00Z", "watch_duration_seconds": -1}]}'),
        (5, ts(4), '{"truncated'),
    ]
    req = spark.createDataFrame(bodies, "request_id long, received_at timestamp, body string")
    got = {(r["request_id"], r["position"]): r["reject_reason"]
           for r in ev.validate_events(ev.parse_event_batches(req), req).collect()}
    assert got == {(1, 0): None, (2, 0): "session_owner", (3, 0): "unknown_session", (3, 1): "bad_event_type",
                   (4, 0): "negative_duration", (5, None): "bad_body"}


@pytest.mark.parametrize("rows_per_task", [20, 10**6])
@pytest.mark.parametrize("size", [0, 1, 2, 5, 101])
def test_positional_split_sorts_only_the_order_columns(spark, monkeypatch, rows_per_task, size):
    ranked, keep = [], tr.positions_within_groups
    monkeypatch.setattr(tr, "positions_within_groups", lambda df, *a, **b: ranked.append(df.columns) or keep(df, *a, **b))
    rows = [(None if i < 3 else i // 7, i, [float(i)] * 4) for i in range(size)]
    df = spark.createDataFrame(rows[::-1], "t long, i long, vector array<double>")
    found = {r.i: r.dataset_split for r in tr.split_by_position(df, ["t", "i"], rows_per_task=rows_per_task).collect()}
    train, val = int(size * 0.7), int(size * (0.7 + 0.1))
    assert found == {i: "train" if i < train else "val" if i < val else "test" for i in range(size)}
    assert ranked == [["t", "i"]]


def test_positional_split_divides_equal_rows(spark):
    df = spark.createDataFrame([(1, i) for i in range(10)], "t long, i long")
    counts = {r["dataset_split"]: r["count"] for r in tr.split_by_position(df, ["t"]).groupBy("dataset_split").count().collect()}
    assert counts == {"train": 7, "test": 3}


def test_labelled_samples_are_stored_without_vectors(spark, sf0001, monkeypatch):
    from marquee.plans import offline
    stored, keep = [], offline.materialize
    monkeypatch.setattr(offline, "materialize", lambda df: stored.append(df.columns) or keep(df))
    assert offline.labelled_rating_samples(spark, sf0001).count() > 0
    assert not [c for columns in stored for c in columns if "embedding" in c]


def test_samples_of_a_movie_lie_side_by_side_in_each_file(spark, sf0001, tmp_path):
    from marquee.plans import offline
    offline.build_offline_samples(spark, sf0001, str(tmp_path))
    files = list(tmp_path.glob("versions/*/data/*.parquet"))
    for file in files:
        movies = [r.movie_id for r in spark.read.parquet(str(file)).select("movie_id").collect()]
        assert movies == sorted(movies)
    assert files
