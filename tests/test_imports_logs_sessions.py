"""CSV and vector imports, incremental log reads, gap sessions and the rating model."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.operators.logs import new_log_events
from marquee.operators.rating_model import RatingModel, prediction_report, train_rating_model
from marquee.operators.vectors import USER_DUMP, merge_vector_dumps
from marquee.plans import offline
from marquee.sources.tables import RAW_SCHEMAS, MissingColumnsError, import_csv_tables, read_csv_table, read_table

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("size", T.DoubleType())])


def test_csv_files_bind_columns_by_their_own_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text('id,text,size\n9007199254740993,"two\nlines, ""quoted"" \\ é",1.5\n,,\n', encoding="utf-8")
    (tmp_path / "b.csv").write_text("SIZE,more,Text,ID\nx,1,plain,7.0\n2,1, \x00 ,8.5\n", encoding="utf-8")
    (tmp_path / "notes.txt").write_text("not a table")
    found = sorted(map(tuple, read_csv_table(spark, str(tmp_path), SCHEMA).collect()), key=repr)
    assert found == sorted([(9007199254740993, 'two\nlines, "quoted" \\ é', 1.5), (None, None, None), (7, "plain", None), (None, " \x00 ", 2.0)], key=repr)
    (tmp_path / "c.csv").write_text("id,text\n1,x\n")
    with pytest.raises(MissingColumnsError, match="c.csv is missing columns: size"):
        read_csv_table(spark, str(tmp_path), SCHEMA)


def test_profile_job_starts_from_csv(spark, sf0001, tmp_path):
    names = ["ratings"]
    for name in names:
        read_table(spark, sf0001, name).write.option("header", True).option("escape", '"').csv(f"{tmp_path}/in/{name}.csv")
    import_csv_tables(spark, f"{tmp_path}/in", f"{tmp_path}/out", names)
    assert read_table(spark, f"{tmp_path}/out", "ratings").schema == RAW_SCHEMAS["ratings"]
    rows = lambda folder: sorted(map(tuple, offline.clean_ratings(spark, folder).collect()))
    assert rows(f"{tmp_path}/out") == rows(sf0001)


def test_vector_dumps_of_any_form_merge_to_one_table(spark, sf0001):
    raw = read_table(spark, sf0001, "movie_vectors", ["movieId", "embedding"])
    text = raw.select(F.col("movieId").alias("movieID"), F.to_json("embedding").alias("vector"), F.lit(1).alias("embeddings"))
    rows = lambda df: sorted(map(tuple, df.collect()))
    expected = rows(offline.clean_movie_vectors(spark, sf0001))
    assert rows(merge_vector_dumps([text.filter("movieID % 2 = 0"), raw.filter("movieId % 2 = 1").toDF("movie_id", "movie_embedding")])) == expected
    assert rows(merge_vector_dumps([text, raw, text])) == expected
    users = spark.createDataFrame([(1, "[3, 4]"), (2, "[3,"), (3, None)], "user_id long, long_term_embedding string")
    assert rows(merge_vector_dumps([users], 2, USER_DUMP, "user_id")) == [(1, [0.6, 0.8])]
    with pytest.raises(MissingColumnsError, match="it has movie_id, text"):
        merge_vector_dumps([raw.toDF("movie_id", "text")])


def test_log_reads_follow_on_without_gaps(spark, sf0001):
    auth, watch = read_table(spark, sf0001, "auth_events"), read_table(spark, sf0001, "watch_events")
    offsets, seen = {"auth": 0, "watch": 0}, []
    step = max(auth.count(), watch.count()) // 2 + 1
    while part := new_log_events(auth, watch, offsets["auth"], offsets["watch"], limit=step).collect():
        own = [(r.log, r.event_id) for r in part]
        assert own == sorted(own)
        seen += own
        offsets |= dict(own)
    assert sorted(seen) == sorted([("auth", r[0]) for r in auth.select("auth_event_id").collect()] + [("watch", r[0]) for r in watch.select("event_id").collect()])
    assert new_log_events(auth, watch, offsets["auth"], 0).filter("log = 'auth'").count() == 0


def test_model_learns_both_effects_and_predicts_after_loading(spark, tmp_path):
    draw = random.Random(2)
    truth = lambda u, m: 3 + (u % 5 - 2) * 0.4 + (m % 7 - 3) * 0.3
    rows = [(u, m, truth(u, m)) for u in range(40) for m in range(60) if draw.random() < 0.6]
    table = spark.createDataFrame(rows, "user_id long, movie_id long, rating double").withColumn("held", F.col("movie_id") % 10 == F.col("user_id") % 10)
    history = table.filter("not held")
    train_rating_model(history).save(str(tmp_path / "model"))
    model = RatingModel.load(spark, str(tmp_path / "model"))
    report = prediction_report(model.predict(table.filter("held")), history).first()
    assert report.rmse < 0.4 * report.user_mean_rmse
    strange = spark.createDataFrame([(999, 999)], "user_id long, movie_id long")
    assert model.predict(strange).first().predicted_rating == pytest.approx(model.mean)
    assert math.isclose(train_rating_model(history.limit(0)).predict(strange).first().predicted_rating, 2.75)
