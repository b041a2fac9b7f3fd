"""Passage removal against a direct count of every window, on small invented texts."""

from collections import Counter

import random

from tickerframe.llm.repeats import remove_repeated_passages

SPACES = " \t\n\x0b\x0c\r"


def words(text):
    out = text or ""
    for space in SPACES:
        out = out.replace(space, " ")
    return [w for w in out.split(" ") if w]


def expected(rows, window):
    seen = Counter()
    for _, text in rows:
        ws = words(text)
        seen.update(tuple(ws[i : i + window]) for i in range(len(ws) - window + 1))
    for doc_id, text in rows:
        ws = words(text)
        gone = set()
        for i in range(len(ws) - window + 1):
            if seen[tuple(ws[i : i + window])] > 1:
                gone.update(range(i, i + window))
        yield doc_id, len(ws), len(gone), " ".join(w for i, w in enumerate(ws) if i not in gone), sorted(gone)


def check(spark, rows, window):
    frame = spark.createDataFrame([(d, t, "x") for d, t in rows], "doc_id long, text string, part string")
    got = [
        (r.doc_id, r.n_words, r.n_removed, r.kept_text, [i for s in r.removed for i in range(s.first, s.last + 1)])
        for r in remove_repeated_passages(frame, window).collect()
    ]
    key = lambda r: (r[0] is None, r[0] or 0, r[3])
    assert sorted(got, key=key) == sorted(expected(rows, window), key=key)


def test_matches_a_direct_count(spark):
    rng = random.Random(3)
    pool = [[rng.choice("abcdefgh") + rng.choice("xyzé") for _ in range(rng.randrange(4, 14))] for _ in range(12)]
    rows = []
    for i in range(60):
        text = rng.choice(SPACES).join(sum((rng.choice(pool) for _ in range(rng.randrange(5))), []))
        rows.append((i, rng.choice(["", " ", "\n\n"]) + text + rng.choice(["", "  "])))
    for window in (1, 2, 5, 8):
        check(spark, rows, window)


def test_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(50_000))
    rows = [(1, None), (2, ""), (3, " \n"), (4, "a b c d e f"), (4, "a b c d e f"), (None, "q a b c d e"), (5, long), (6, long + " end"), (7, "a " * 30)]
    check(spark, rows, 5)


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []
