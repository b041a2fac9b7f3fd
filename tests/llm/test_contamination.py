"""Benchmark passages against edit distances to every substring, on invented texts."""

import random
import re

import pyarrow as pa

from tickerframe.llm.contamination import PassageIndex, drop_contaminated, find_benchmark_passages


def fewest_edits(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        last, row[0] = row[0], i
        for j, b in enumerate(text, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (a != b))
    return min(row)


def damaged(rng, text, edits):
    for _ in range(edits):
        at = rng.randrange(len(text))
        text = text[:at] + rng.choice(["", "x", text[at] + "y"]) + text[at + 1 :]
    return text


def test_finds_exactly_what_the_edit_distance_allows():
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("aeiounrst", k=rng.randrange(1, 8)))
    items = [" ".join(word() for _ in range(rng.randrange(8, 30))) for _ in range(12)]
    texts = []
    for _ in range(120):
        middle = damaged(rng, rng.choice(items), rng.randrange(12))
        texts.append(re.sub(" +", " ", " ".join([word() for _ in range(rng.randrange(9))] + [middle] + [word() for _ in range(rng.randrange(9))])))
    index = PassageIndex.of(items, 0.05, 12)
    got = {(text, item): cost for text, item, cost, _ in index.find(pa.array(texts))}
    wanted = {}
    for t, text in enumerate(texts):
        for i, item in enumerate(items):
            if (cost := fewest_edits(item, text)) <= index.budgets[i]:
                wanted[t, i] = cost
    assert got == wanted and len(wanted) > 40


def test_rows(spark):
    passage = "The quick brown fox jumps over the lazy dog near the old river bank."
    bench = spark.createDataFrame([(1, passage, 0), (1, passage, 0), (2, "short", 0), (3, None, 0), (None, "Another long passage that nobody copied.", 0)], "item_id int, text string, doc_id int")
    rows = [(1, "Intro.\n" + passage.upper().replace(" ", " \n "), "a"), (2, passage[:30], "b"), (3, None, "c"), (4, "", "d"), (None, "so: " + passage, "e"), (5, "short", None), (6, "clean " * 40_000, "f")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, item_id string")
    got = find_benchmark_passages(frame, bench).collect()
    assert sorted((r.doc_id or 0, r.item_id, r.edits) for r in got) == [(0, 1, 0), (1, 1, 0)]
    assert sorted(r.doc_id for r in drop_contaminated(frame, bench).collect()) == [2, 3, 4, 5, 6]
    none = bench.where("false")
    assert find_benchmark_passages(frame, none).collect() == [] and drop_contaminated(frame, none).count() == len(rows)
    assert find_benchmark_passages(frame.where("false"), bench).collect() == []


def test_drops_texts_with_a_long_part_of_an_item(spark):
    """A benchmark item made up for the test, of which some lines are missing."""
    rng = random.Random(3)
    lines = [" ".join("".join(rng.choices("aeiounrst", k=6)) for _ in range(9)) for _ in range(5)]
    bench = spark.createDataFrame([(1, "\n".join(lines))], "item_id int, text string")
    rows = [(1, "\n".join(lines[:2])), (2, "before " + lines[3] + " after"), (3, "before " + lines[4][:30] + " after"), (4, lines[2].replace(lines[2][20], "#", 1))]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    assert [r.doc_id for r in drop_contaminated(frame, bench).collect()] == [3]
    assert find_benchmark_passages(frame, bench).collect() == []


def test_short_items_may_have_an_edit(spark):
    """Made-up items of 10, 19, 21 and 23 bytes, each with one byte changed from 20 on."""
    items = [(1, "ten bytes!"), (2, "nineteen bytes long"), (3, "twenty-one bytes long"), (4, "with twenty-three bytes")]
    texts = [(1, "so ten bytes! here"), (2, "has nineteen bytes lung"), (3, "has twenty-one bytes lung"), (4, "xx with twenty-thrue bytes xx")]
    found = find_benchmark_passages(spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id int, text string"))
    assert sorted((r.doc_id, r.item_id, r.edits) for r in found.collect()) == [(1, 1, 0), (3, 3, 1), (4, 4, 1)]
