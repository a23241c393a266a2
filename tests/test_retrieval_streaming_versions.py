"""Top-k against brute force, approximate recall, popular fallback, streams and versions."""

import os
import tempfile

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from marquee.operators import retrieval as rt
from marquee.plans import offline, online


def vectors(spark, ids, rng, width=8, name="embedding", key="user_id"):
    pdf = pd.DataFrame({key: ids, name: [list(rng.normal(size=width)) for _ in ids]})
    return spark.createDataFrame(pdf, f"{key} long, {name} array<double>")


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    users = vectors(spark, list(range(40)), rng)
    items = vectors(spark, list(range(300)), rng, key="movie_id")
    got = rt.top_k_similar(users, items, k=10, max_block_bytes=4000)
    u = {r["user_id"]: np.array(r["embedding"]) for r in users.collect()}
    m = {r["movie_id"]: np.array(r["embedding"]) for r in items.collect()}
    for uid, uv in u.items():
        scores = sorted(((-(uv @ mv) / (np.linalg.norm(uv) * np.linalg.norm(mv)), mid) for mid, mv in m.items()))
        want = [mid for _, mid in scores[:10]]
        have = [r["movie_id"] for r in got.where(F.col("user_id") == uid).orderBy("rank").collect()]
        assert have == want


def test_only_the_cell_sample_reaches_the_driver(spark, monkeypatch):
    rng = np.random.default_rng(4)
    users = vectors(spark, list(range(20)), rng)
    items = vectors(spark, list(range(400)), rng, key="movie_id")
    sizes, collect = [], type(items).toPandas
    monkeypatch.setattr(type(items), "toPandas", lambda self: sizes.append(len(out := collect(self))) or out)
    monkeypatch.setattr(rt, "CELL_SAMPLE", 50)
    exact = {(r["user_id"], r["movie_id"]) for r in rt.top_k_similar(users, items, 10, max_block_bytes=4000).collect()}
    assert sizes == []
    every = rt.top_k_similar_approx(users, items, 10, cells=7, nprobe=7, max_block_bytes=4000).collect()
    assert {(r["user_id"], r["movie_id"]) for r in every} == exact
    assert sizes == [50, 20]


def test_zero_vectors_rank_between_positive_and_negative_cosines(spark):
    users = spark.createDataFrame([(1, [1.0, 0.0])], "user_id long, embedding array<double>")
    items = spark.createDataFrame([(5, [-1.0, 0.0]), (6, [0.0, 0.0]), (7, [2.0, 0.0]), (4, [0.0, 0.0])],
                                  "movie_id long, embedding array<double>")
    rows = rt.top_k_similar(users, items, k=10).orderBy("rank").collect()
    assert [(r["movie_id"], r["score"]) for r in rows] == [(7, 1.0), (4, 0.0), (6, 0.0), (5, -1.0)]


def test_approx_recall(spark, sf001):
    users = online.current_user_vectors(spark, sf001)
    items = offline.clean_movie_vectors(spark, sf001)
    exact = rt.top_k_similar(users, items, 10)
    approx = rt.top_k_similar_approx(users, items, 10)
    e = exact.groupBy("user_id").agg(F.collect_set("movie_id").alias("e"))
    a = approx.groupBy("user_id").agg(F.collect_set("movie_id").alias("a"))
    recall = e.join(a, "user_id", "left").select(
        (F.size(F.array_intersect("e", F.coalesce("a", F.array().cast("array<long>")))) / 10).alias("r")
    ).agg(F.avg("r")).first()[0]
    assert recall >= 0.9


def test_vectorless_user_gets_popular(spark, sf001):
    popular = online.refresh_popular_movies(spark, sf001)
    users = spark.createDataFrame([(99999999,)], "user_id long")
    none = spark.createDataFrame([], "user_id long, version string, embedding array<double>")
    got = rt.select_candidates(users, none, offline.clean_movie_vectors(spark, sf001), popular, k=5)
    rows = got.collect()
    assert len(rows) == 20 and {r["category"] for r in rows} == {"popular"}


def split_table(src_dir, name, out_dir, parts):
    table = pq.read_table(f"{src_dir}/{name}.parquet")
    bounds = np.linspace(0, table.num_rows, parts + 1).astype(int)
    for i in range(parts):
        pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]),
                       os.path.join(out_dir, f"{name}-{i:03d}.parquet"))
