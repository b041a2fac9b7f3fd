"""Groups of near copies against comparing every pair, on made-up texts."""

import random

import numpy as np
import pytest

from tests.llm.test_jaccard import expected, texts
from tickerframe.llm.minhash import band_hashes, group_near_copies


@pytest.mark.parametrize(("percent", "size"), [(80, 4), (90, 2)])
def test_groups_equal_those_of_all_pairs(spark, percent, size):
    rows = texts(random.Random(12))
    got = group_near_copies(spark.createDataFrame(rows, "doc_id long, text string"), percent, size).collect()
    assert sorted(tuple(r)[:3] for r in got) == expected(rows, percent, size)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_close_sets_nearly_always_share_a_band_in_both_collections():
    rng = np.random.default_rng(2)
    missed = 0
    for size in (5, 40, 400):
        both = rng.integers(0, 2**64, (500, size), np.uint64)
        extra = rng.integers(0, 2**64, (500, size // 4), np.uint64)
        sets = [np.concatenate([both, extra], axis=1), both]
        one, two = (band_hashes(s.ravel(), np.arange(len(s) + 1) * s.shape[1], 32, 3) for s in sets)
        same = one == two
        missed += (~(same[:, :16].any(axis=1) & same[:, 16:].any(axis=1))).sum()
    assert missed <= 1


def test_odd_rows(spark):
    long = " ".join(f"w{i % 7001}" for i in range(60_000))
    rows = [(3, "same few words", 1), (3, "same few words", 1), (None, "SAME few\nwords", 1), (4, None, 2), (5, "", 2), (6, long, None), (7, long + " x", None), (8, None, 1)]
    frame = spark.createDataFrame(rows, "doc_id int, text string, component_id int")
    got = sorted(((r.doc_id or 0, r.n_shingles, r.component_id, r.kept) for r in group_near_copies(frame).collect()))
    same = [(0, 1, 3, False), (3, 1, 3, True), (3, 1, 3, True), (4, 0, 4, True), (5, 0, 5, True), (6, 7001, 6, True), (7, 7002, 6, False), (8, 0, 8, True)]
    assert got == same
    assert group_near_copies(frame.where("false")).collect() == []
    with pytest.raises(ValueError):
        group_near_copies(frame, 50)
