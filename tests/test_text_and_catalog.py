"""Hand-made cases for text cleaning, list parsing, flags and release years."""

from pyspark.sql import functions as F

from marquee.functions.text import clean_text, normalize_flag, parse_genres, parse_list, release_year


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


def test_clean_text(spark):
    assert one(spark, clean_text, "  a <b>x</b>\n y ") == "a x y"
    assert one(spark, clean_text, None) == ""
    assert one(spark, clean_text, "a  b\x00c") == "a b c"
    twice = spark.createDataFrame([("<i>x</i>  <<a>b>",)], "v string").select(
        clean_text(clean_text(F.col("v"))).alias("a"), clean_text(F.col("v")).alias("b")).first()
    assert twice["a"] == twice["b"]


def test_parse_lists(spark):
    assert one(spark, parse_list, "Drama, drama, War") == ["Drama", "War"]
    assert one(spark, parse_list, "[{'name': 'A'}, {'iso_639_1': 'en'}]") == ["A", "en"]
    assert one(spark, parse_list, '{"name": "Solo"}') == ["Solo"]
    assert one(spark, parse_list, '["x", "X", " y "]') == ["x", "y"]
    assert one(spark, parse_list, "a|b,c") == ["a", "b,c"]
    assert one(spark, parse_list, "[broken") == ["[broken"]
    assert one(spark, parse_list, "") == []
    assert one(spark, parse_list, None) == []
    assert one(spark, parse_list, '[{"id": 3}]') == []


def test_genres(spark):
    assert one(spark, parse_genres, "Drama|drama| War ") == ["Drama", "War"]
    assert one(spark, parse_genres, "(no genres listed)") == []


def test_flags(spark):
    for raw, want in [("True", "Yes"), (" yes ", "Yes"), ("1", "Yes"), ("FALSE", "No"), ("0", "No"),
                      ("no", "No"), ("unknown", ""), ("", ""), (None, "")]:
        assert one(spark, normalize_flag, raw) == want, raw


def test_release_year(spark):
    df = spark.createDataFrame([("1995-10-30", "Heat"), ("30/10/1995", "Heat (1995)"), (None, "Heat (1995)"),
                                (None, "No year"), ("", "")], "d string, t string")
    got = [r["y"] for r in df.select(release_year("d", "t").alias("y")).collect()]
    assert got == ["1995", "1995", "1995", "", ""]
