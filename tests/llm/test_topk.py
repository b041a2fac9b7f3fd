"""Exact top-k against scoring every pair."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from tickerframe.llm import topk


def expected(rows, k):
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    for q, a in whole.items():
        if q % 5 == 0:
            scored = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in whole.items() if i != q and len(b) == len(a))
            yield from ((q, rank + 1, i, -s) for rank, (s, i) in enumerate(scored[:k]))


def check(spark, rows, k=5):
    frame = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<float>, stored int")
    got = topk.top_inner_products(frame, F.col("vec_id") % 5 == 0, k).collect()
    assert sorted(map(tuple, got)) == sorted(expected(rows, k))


def test_matches_every_pair(spark, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK_ROWS", 60)
    rng = random.Random(2)
    rows = [(i, [rng.gauss(0, 0.2) for _ in range(8)]) for i in range(400)]
    rows += [(1000 + i, [float(rng.randrange(-1, 2)) for _ in range(8)]) for i in range(150)]
    check(spark, [(i, np.float32(v).tolist()) for i, v in rows])


def test_odd_rows(spark):
    rows = [(0, [1.0, 2.0]), (5, [0.0, 0.0]), (6, None), (7, [None, 1.0]), (8, [math.nan, 1.0]), (9, [math.inf, 1.0]), (None, [1.0, 1.0]), (10, []), (15, [3.0]), (16, [1.0, 2.0]), (17, [1.0, 2.0])]
    check(spark, rows)
    check(spark, [])
