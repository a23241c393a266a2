"""Timeline cut, skew-safe positions, recency weights and user vectors."""

import math

from pyspark.sql import Window
from pyspark.sql import functions as F

from marquee.operators import profiles as prof
from marquee.operators import ratings as rat
from marquee.operators.ranking import positions_within_groups


def ratings_for(spark, counts):
    rows = [(u, m, 4.0, 1000 + m) for u, n in counts.items() for m in range(n)]
    return spark.createDataFrame(rows, "user_id long, movie_id long, rating double, timestamp long")


def test_history_cut(spark):
    tl = rat.split_timeline(ratings_for(spark, {1: 4, 2: 5, 3: 10, 4: 90}))
    got = {r["user_id"]: (r["h"], r["f"]) for r in tl.groupBy("user_id").agg(
        F.count_if(F.col("ord") <= F.col("b")).alias("h"), F.count_if(F.col("ord") > F.col("b")).alias("f")).collect()}
    assert got == {2: (3, 2), 3: (7, 3), 4: (62, 28)}


def test_positions_split_hot_groups_like_a_plain_window(spark):
    # A made-up hot user with most rows, ties on the first order column and exact copies.
    rows = [(7, m % 50, float(m % 9) / 2, 1000 + (m // 3)) for m in range(3000)]
    rows += [(8, m, 3.0, 5000) for m in range(7)] + [(9, 1, 2.0, 10)] * 3
    df = spark.createDataFrame(rows, "user_id long, movie_id long, rating double, timestamp long")
    order = ["timestamp", "movie_id", "rating"]
    split = positions_within_groups(df, ["user_id"], order, rows_per_task=97)
    plain = df.withColumn("ord", F.row_number().over(Window.partitionBy("user_id").orderBy(*order)))
    key = ["user_id", "ord", "movie_id", "rating", "timestamp"]
    assert sorted(split.select(*key).collect()) == sorted(plain.select(*key).collect())
    glob = positions_within_groups(df, [], order, rows_per_task=101)
    assert sorted(r["ord"] for r in glob.collect()) == list(range(1, df.count() + 1))


def test_time_weight_half_life(spark):
    day = 86400
    rows = [(1, m, 4.0, 180 * day * (m > 0) + m) for m in range(6)]
    df = spark.createDataFrame(rows, "user_id long, movie_id long, rating double, timestamp long")
    hist = rat.history_features(rat.split_timeline(df))
    first = hist.where(F.col("event_order") == 1).first()
    last_hist = hist.agg(F.max("timestamp")).first()[0]
    days = (last_hist - first["timestamp"]) / day
    assert math.isclose(first["time_weight"], 0.5 ** (days / 180), rel_tol=1e-12)


def test_low_ratings_give_null_vector(spark):
    rows = [(1, m, 3.5, 1000 + m) for m in range(6)]
    df = spark.createDataFrame(rows, "user_id long, movie_id long, rating double, timestamp long")
    items = spark.createDataFrame([(m, [1.0, 0.0]) for m in range(6)], "movie_id long, embedding array<double>")
    vec = prof.user_vectors(rat.history_features(rat.split_timeline(df)), items, width=2)
    row = vec.first()
    assert row["long_term_embedding"] is None and row["short_term_embedding"] is None
    assert prof.fuse_user_vectors(vec).count() == 0


def test_fuse(spark):
    df = spark.createDataFrame([(1, [1.0, 0.0], [0.0, 1.0]), (2, [1.0, 0.0], None), (3, None, None),
                                (4, [1.0], [1.0, 2.0])],
                               "user_id long, long_term_embedding array<double>, short_term_embedding array<double>")
    got = {r["user_id"]: r["user_embedding"] for r in prof.fuse_user_vectors(df).collect()}
    assert got == {1: [0.4, 0.6], 2: [1.0, 0.0]}


def test_clean_ratings_reads_text(spark):
    raw = spark.createDataFrame([(1, 1, "x", 5), (1, 2, "5.5", 5), (1, 3, "4", 0), (1, 4, " 3.5 ", 7),
                                 (1, 5, "3,5", 7), (1, None, "4", 7)],
                                "userId long, movieId long, rating string, timestamp long")
    assert [(r["movie_id"], r["rating"]) for r in rat.clean_ratings(raw).collect()] == [(4, 3.5)]


def test_rating_text_is_read_once_for_the_filter(spark, capsys):
    texts = ["4", " 0.5\u00a0", "5.0", "+3.", ".5", "5.01", "0.49999999999999994", "1e0", "NaN", "4 5", "", None]
    raw = spark.createDataFrame([(i, 1, text, 10) for i, text in enumerate(texts)], "userId long, movieId long, rating string, timestamp long")
    clean = rat.clean_ratings(raw)
    assert sorted((r.user_id, r.rating) for r in clean.collect()) == [(0, 4.0), (1, 0.5), (2, 5.0), (3, 3.0), (4, 0.5)]
    capsys.readouterr()
    clean.explain()
    filters = [line for line in capsys.readouterr().out.splitlines() if "Filter" in line]
    assert sum(line.lower().count("regexp_extract") for line in filters) == 1
