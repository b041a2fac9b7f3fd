"""Similarity groups against comparing every pair, on invented texts."""

import random

import numpy as np
import pytest

from tickerframe.llm import jaccard
from tickerframe.llm.components import connected_components


def shingles(text, size):
    for space in "\t\n\x0b\x0c\r":
        text = (text or "").replace(space, " ")
    words = ["".join(c.lower() if c.isascii() else c for c in w) for w in text.split(" ") if w]
    return {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))} if words else set()


def expected(rows, percent, size):
    sets = [shingles(t, size) for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {}
    for (doc_id, _), g in zip(rows, group):
        least[g] = min(least.get(g, doc_id), doc_id)
    return sorted((d, len(s), least[g]) for (d, _), s, g in zip(rows, sets, group))


def texts(rng):
    word = lambda: rng.choice("abcdefghijklmnop") + rng.choice("xyz")
    rows = []
    for size in [1, 2, 4, 6, 9, 12, 15, 20, 22, 25, 30, 60, 150]:
        for _ in range(3):
            base = [word() for _ in range(size)]
            for _ in range(6):
                copy = base[:]
                for _ in range(rng.randrange(1 + size // 15 + 1)):
                    at = rng.randrange(len(copy))
                    copy[at : at + 1] = [word() for _ in range(rng.randrange(3))]
                    copy = copy or [word()]
                rows.append((len(rows) * 3 % 701, rng.choice([" ", "\n"]).join(copy)))
    return rows


@pytest.mark.parametrize(("percent", "size"), [(90, 3), (80, 5)])
def test_matches_every_pair(spark, percent, size):
    rows = texts(random.Random(percent))
    frame = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, part int")
    got = sorted(map(tuple, jaccard.link_similar_documents(frame, percent, size).collect()))
    assert got == expected(rows, percent, size)
    assert len({c for _, _, c in got}) < len(rows) - 30


def test_groups_split_over_tasks_stay_whole(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_BYTES", 16_000)
    rng = random.Random(1)
    base = [f"w{i}" for i in range(150)]
    rows = [(i, " ".join(base[: (at := rng.randrange(150))] + [f"new{i}"] + base[at + 1 :])) for i in range(90)]
    got = jaccard.link_similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), 90, 3).collect()
    assert sorted(map(tuple, got)) == expected(rows, 90, 3)


def test_linked_sets_always_share_an_entry():
    rng = np.random.default_rng(2)
    for percent in (80, 90):
        for size in [5, 9, 10, 17, 18, 19, 20, 21, 30, 45, 100, 400]:
            for _ in range(25):
                a = np.unique(rng.integers(0, 2**63, size).astype(np.uint64))
                gone = rng.integers(0, size * (100 - percent) // 100 + 1)
                room = int((size - gone) * 100 / percent) - size
                b = np.unique(np.concatenate([a[gone:], rng.integers(0, 2**63, rng.integers(0, max(room, 0) + 1)).astype(np.uint64)]))
                if 100 * (size - gone) < percent * len(np.union1d(a, b)):
                    continue
                _, owner, entries = jaccard.set_entries(percent, np.concatenate([a, b]), np.array([0, len(a), len(a) + len(b)]))
                assert set(entries[owner == 0]) & set(entries[owner == 1])


def test_odd_rows(spark):
    rows = [(5, None), (6, ""), (7, "One  two"), (3, "one\ntwo"), (8, "One  two"), (8, "One  two"), (9, "É é"), (10, "é é"), (11, "x " * 60_000), (2, "X " * 9)]
    got = jaccard.link_similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), 90, 3).collect()
    assert sorted(map(tuple, got)) == expected(rows, 90, 3)
    assert jaccard.link_similar_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, 101), (101, 100), (102, 102)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == {**{i: 0 for i in range(1, 61)}, 101: 100}
