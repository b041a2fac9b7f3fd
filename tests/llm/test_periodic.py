"""Periodic runs against trying every period at every position, on made-up texts."""

import random

import pytest

from tickerframe.llm.periodic import find_periodic_runs


def expected(words, least):
    runs = {}
    for period in range(1, len(words) // 2 + 1):
        start = None
        for i in range(len(words) - period + 1):
            if i < len(words) - period and words[i] == words[i + period]:
                start = i if start is None else start
            elif start is not None:
                if i - start >= period and i + period - start >= least:
                    runs.setdefault((start, i + period - start), period)
                start = None
    return sorted((s, n, p) for (s, n), p in runs.items())


def collapsed(words, runs):
    gone = {i for s, n, p in runs for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def looped(rng, letters):
    """Text with loops within loops."""
    words = rng.choices(letters, k=rng.randrange(1, 9))
    for _ in range(rng.randrange(1, 5)):
        a, b = sorted((rng.randrange(len(words) + 1), rng.randrange(len(words) + 1)))
        loop = (words[a:b] * 40)[: rng.randrange(2, 90)]
        words = words[:b] + loop + words[b:] + rng.choices(letters, k=rng.randrange(4))
    return words[:400]


def fibonacci(size):
    one, two = "b", "a"
    while len(two) < size:
        one, two = two, two + one
    return list(two[:size])


@pytest.mark.parametrize("least", [12, 30])
def test_finds_every_run(spark, least):
    rng = random.Random(3)
    texts = [looped(rng, letters) for letters in ("a", "ab", "abc", "abcdefgh") for _ in range(120)]
    texts += [rng.choices("ab", k=rng.randrange(200)) for _ in range(60)] + [fibonacci(500)]
    texts += [(["a", "b"] * k + ["a"]) * 3 for k in range(1, 40)] + [["a"] * k + ["b"] + ["a"] * k + ["b"] for k in range(1, 40)]
    rows = [(i, rng.choice([" ", "\n", "\t "]).join(words)) for i, words in enumerate(texts)]
    got = {r.doc_id: r for r in find_periodic_runs(spark.createDataFrame(rows, "doc_id long, text string"), least).collect()}
    for i, words in enumerate(texts):
        runs = expected(words, least)
        assert [tuple(x) for x in got[i].runs] == runs, " ".join(words)
        assert got[i].collapsed == collapsed(words, runs) and got[i].n_words == len(words)


def test_odd_rows(spark):
    long = "wörd other " * 60_000
    rows = [(1, None, "x"), (2, "", "x"), (3, " \n ", None), (None, "one two", "x"), (4, long, "x"), (5, "same " * 12, "x"), (5, "same " * 12, "x")]
    frame = spark.createDataFrame(rows, "doc_id int, text string, runs string")
    got = sorted(((r.doc_id or 0, r.n_words, r.runs, r.collapsed) for r in find_periodic_runs(frame).collect()), key=str)
    same = (5, 12, [(0, 12, 1)], "same")
    assert got == sorted([(0, 2, [], "one two"), (1, 0, [], ""), (2, 0, [], ""), (3, 0, [], ""), (4, 120_000, [(0, 120_000, 2)], "wörd other"), same, same], key=str)
    assert find_periodic_runs(frame.where("false")).collect() == []
    with pytest.raises(ValueError):
        find_periodic_runs(frame, 5)
