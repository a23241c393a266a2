"""Hard negatives against plain Python."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from marquee.llm.hard_negatives import bounded_scores, hard_negatives
from marquee.llm.topk import quantized


def test_bounds_lose_no_row_in_the_window_and_spare_others():
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(6, 8)) * 300
    anchors = np.round(np.repeat(centres, 5, 0) + draw.normal(size=(30, 8)))
    rows = np.round(draw.normal(size=(2000, 8)) * 50)
    scores = anchors @ rows.T
    high = np.quantile(scores, 0.999, axis=1)
    low, rescored = high * 0.9, 0
    seen = set()
    for i, at, exact in bounded_scores(anchors, rows, low, high):
        seen.add(i)
        rescored += len(at)
        assert (exact == scores[i, at]).all()
        assert set(np.flatnonzero((scores[i] >= low[i]) & (scores[i] <= high[i]))) <= set(at)
    assert seen == set(range(30))
    assert rescored < 0.5 * scores.size


def test_negatives_equal_brute_force(spark):
    draw = random.Random(6)
    some = lambda: [draw.choice([-1.3, -0.2, 0.0, 0.51, 0.999]) for _ in range(5)]
    table = [(i, some(), draw.choice([0, 1, 1, 1, 2, None])) for i in range(150)]
    table += [(150, None, 1), (151, [None, 1.0, 1.0, 1.0, 1.0], 1), (152, [math.inf] * 5, 1), (153, [1.0] * 4, 0), (160, some(), 7)]
    vectors = quantized(spark.createDataFrame(table, "vec_id long, embedding array<double>, label int"), 256, others=("label",))
    found = [tuple(r) for r in hard_negatives(vectors, F.col("vec_id") % 10 == 0, positives=3, k=4).collect()]
    usable = {i: ([math.floor(256 * x) for x in v], label) for i, v, label in table
              if v and label is not None and len(v) == 5 and all(x is not None and math.isfinite(x) for x in v)}
    expected = []
    for anchor in (i for i in usable if i % 10 == 0):
        own, label = usable[anchor]
        ranked = sorted((-sum(a * b for a, b in zip(own, v, strict=True)), i, other) for i, (v, other) in usable.items() if i != anchor)
        for best, positive in [(-s, i) for s, i, other in ranked if other == label][:3]:
            fits = [(i, -s) for s, i, other in ranked if other != label and 30 * best <= -100 * s <= 90 * best][:4]
            expected += [(anchor, positive, rank, i, best, s) for rank, (i, s) in enumerate(fits, 1)]
    assert len(expected) > 50
    assert sorted(found) == sorted(expected)
    assert hard_negatives(vectors.limit(0), F.lit(True)).count() == 0
