"""Top-k search and URL rules against plain Python."""

import random

import pytest

from marquee.llm.topk import quantized, top_k
from marquee.llm.url_filter import UrlRules, build_cascade, judge_urls, key_hash


def test_top_k_matches_brute_force_with_ties_and_unusable_vectors(spark):
    draw = random.Random(4)
    vectors = {i: [draw.choice([-1.5, -0.25, 0.0, 0.5, 1.0]) for _ in range(6)] for i in range(60)}
    table = [(i, v, "x") for i, v in vectors.items()] + [(60, None, "x"), (61, [0.1, None] * 3, "x"), (62, [float("nan")] * 6, "x"), (None, [1.0] * 6, "x")]
    usable = quantized(spark.createDataFrame(table, "vec_id long, embedding array<float>, score string"))
    found = [tuple(r) for r in top_k(usable, usable.filter("vec_id % 7 = 0"), 5).collect()]
    expected = []
    for query in range(0, 60, 7):
        scores = sorted((-sum(int(1024 * a) * int(1024 * b) for a, b in zip(vectors[query], v, strict=True)), i)
                        for i, v in vectors.items() if i != query)
        expected += [(query, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1)]
    assert sorted(found) == expected
    assert top_k(usable.limit(0), usable.limit(0)).count() == 0
    assert top_k(usable.filter("vec_id < 3"), usable.filter("vec_id = 0"), 5).count() == 2


@pytest.mark.parametrize(("url", "rule", "verdict"), [
    ("https://WWW.Example.org/es/1?q=/en", "example.org/es/", "block"), ("http://example.org/fr", "org/", "allow"),
    ("http://notexample.org/es/", "org/", "allow"), ("http://a.com/de/x", "com/de/", "block"), ("http://a.com/x", None, "allow"),
    ("http://org", None, "allow"), ("no scheme", None, "allow"), (None, None, "allow"), ("", None, "allow")])
def test_longest_rule_decides(spark, url, rule, verdict):
    rules = UrlRules(allow=["org/"], block=["example.org/es/", "com/de/"])
    (row,) = judge_urls(spark.createDataFrame([(url, "own")], "url string, rule string"), rules).collect()
    assert (row.rule, row.verdict) == (rule, verdict)


def test_cascade_is_exact_over_the_whole_universe(spark):
    keys = [f"k{i}" for i in range(20_000)]
    cascade = build_cascade(keys[:300], spark.createDataFrame([(k,) for k in keys], "key string"))
    assert len(cascade.levels) > 1
    assert cascade(key_hash(keys)).tolist() == [True] * 300 + [False] * 19_700
