"""Line removal against edit distances between all lines, on invented texts."""

import random

import numpy as np
import pyarrow as pa

from tickerframe.llm.lines import RANK_BITS, Lines, Passages, drop_repeated_lines, found_by_enough, letter_counts, letter_places, likely_links, similar_letters, within, without_repeats

SPACES = " \t\n\x0b\x0c\r"


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def damaged(rng, line, edits):
    for _ in range(edits):
        at = rng.randrange(len(line) + 1)
        line = line[:at] + rng.choice(["", "q", "zz"[:1] + line[at : at + 1]]) + line[at + 1 :]
    return line


def expected(rows, spacing):
    """Kept lines by row: the first of each class stays."""
    every = [(d is not None, d or 0, t, n, i, line.strip(SPACES)) for i, (d, t) in enumerate(rows) for n, line in enumerate((t or "").split("\n"))]
    every = [x for x in every if x[5]]
    group = list(range(len(every)))
    for i, a in enumerate(every):
        for j in range(i):
            x, y = a[5].encode(), every[j][5].encode()
            edits = min(len(x), len(y)) // spacing
            if x == y or abs(len(x) - len(y)) <= edits and distance(x, y) <= edits:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return every, group


def test_band_equals_the_full_distance():
    rng = random.Random(1)
    for edits in (1, 2, 3):
        for _ in range(1500):
            a = "".join(rng.choices("abc", k=rng.randrange(edits, 20)))
            b = damaged(rng, a, rng.randrange(5))
            a, b = sorted((a.encode(), b.encode()), key=len, reverse=True)
            assert within(letter_places(a), len(a), b, edits) == (distance(a, b) <= edits), (a, b, edits)


def test_letters_never_tell_close_lines_apart():
    rng = random.Random(5)
    for _ in range(800):
        a = "".join(rng.choices("abc", k=rng.randrange(1, 24)))
        b = damaged(rng, a, rng.randrange(8))
        letters = letter_counts([a.encode(), b.encode()])
        assert similar_letters(letters[:1], letters[1:], np.array([distance(a, b)]))[0]


def test_chance_passages_link_no_unrelated_lines(spark):
    """Lines made up for the test: each shares one entry with the next, but only the last two are alike."""
    rng = random.Random(6)
    lines = ["".join(rng.choices(x, k=100)).encode() for x in ("abc", "def", "ghi", "jkl", "mno")]
    rows = [(i, [i, i + 1], x) for i, x in enumerate([*lines, lines[-1][:-1] + b"#"])]
    # More lines have entry 99 than are compared with each other, so all of them are linked.
    rows += [(i, [99], lines[i % 5]) for i in range(10, 50)]
    links = likely_links(spark.createDataFrame(rows, "item long, entries array<long>, content binary").repartition(3), 20).collect()
    groups = {i: i for i, _, _ in rows}
    for a, b in links:
        groups = {i: groups[a] if g == groups[b] else g for i, g in groups.items()}
    assert len({groups[i] for i in range(5)}) == 5 and groups[4] == groups[5]
    assert len({groups[i] for i in range(10, 50)}) == 1 and groups[10] not in {groups[i] for i in range(6)}


def test_passages_are_ranked_by_all_texts(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choices("abcde \n", k=300)) for _ in range(500)]
    frame = spark.createDataFrame([(t,) for t in texts], "text string").repartition(5)
    passages = Passages(frame, 20)
    whole = np.bincount(passages._beginnings(Lines(pa.chunked_array([texts]))), minlength=1 << RANK_BITS)
    counts = passages._counts(frame)
    # Blocks of 200 texts end where a beginning could run on into the next one.
    assert 0 <= whole.sum() - counts.sum() < 20 * 20 and (counts > 0).sum() > 0.99 * (whole > 0).sum()


def test_long_lines_are_looked_up_by_few_passages(spark):
    """Prose made up for the test: a tenth of the passages do, and close lines still have several in common."""
    rng = random.Random(12)
    words = ["".join(rng.choices("aeiounrstlmd", k=rng.randrange(2, 9))) for _ in range(3000)]
    texts = [" ".join(rng.choices(words, k=150)) for _ in range(100)]
    close = ["".join("#" if i % 20 == 19 else c for i, c in enumerate(t)) for t in texts]
    passages = Passages(spark.createDataFrame([(t,) for t in texts], "text string"), 20)
    lines = Lines(pa.chunked_array([texts + close]))
    owner, hashes, _, place = (x[200:] for x in passages.entries(lines, np.arange(200)))
    assert len(hashes) < 0.2 * len(lines.data) and (place >= 0).mean() > 0.5
    for i in range(100):
        both = np.isin(hashes, hashes[owner == i]) & (owner == i + 100)
        assert found_by_enough(owner[both], place[both]).any()


def test_long_lines_of_one_repeated_word(spark):
    """A long line of the same few letters, made up for the test, has few different passages, and edits may spare only those."""
    tail = "-" * 1900
    rng = random.Random(13)
    rows = list(enumerate("".join(rng.choices("abcdefgh", k=90)) + tail for _ in range(12)))
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in got if r.n_removed} == set(range(1, 12))


def test_each_entry_of_a_line_is_kept_once():
    owner, hashes = without_repeats(np.array([1, 0, 1, 1, 0]), np.array([7, 7, 7, 5, 7]))
    assert owner.tolist() == [0, 1, 1] and hashes.tolist() == [7, 5, 7]


def test_keeps_the_first_line_of_each_class(spark):
    rng = random.Random(4)
    pool = ["".join(rng.choices("abcdefé ", k=rng.randrange(3, 40))).strip() or "x" for _ in range(25)]
    rows = []
    for i in range(70):
        chosen = [rng.choice(["", " ", "\t"]) + damaged(rng, rng.choice(pool), rng.choice([0, 0, 1, 2, 3])) for _ in range(rng.randrange(6))]
        rows.append((i, "\n".join(chosen)))
    frame = spark.createDataFrame([(d, t, "p", 1) for d, t in rows], "doc_id long, text string, part string, n_lines int")
    got = {r.doc_id: r for r in drop_repeated_lines(frame, spacing=6).collect()}
    every, group = expected(rows, 6)
    seen, kept = set(), {d: [] for d, _ in rows}
    for (_, doc_id, _, _, _, line), g in zip(every, group):
        if g not in seen:
            seen.add(g)
            kept[doc_id].append(line)
    assert {d: [x.strip(SPACES) for x in r.text.split("\n") if x.strip(SPACES)] for d, r in got.items()} == kept
    assert sum(r.n_removed for r in got.values()) == len(every) - len(seen) and got[0].part == "p"
    assert sum(r.n_lines for r in got.values()) == len(every)


def test_edits_grow_with_the_line(spark):
    """Long lines with words changed or edits spread evenly, made up for the test."""
    rng = random.Random(9)
    lines = [" ".join("".join(rng.choices("aeiounrst", k=rng.randrange(2, 9))) for _ in range(n)) for n in (20, 60, 200, 700)]
    spread = lambda line, every: "".join("#" if i % every == every - 1 else c for i, c in enumerate(line))
    word = lambda line: line[:50] + "other" + line[55:]
    rows = list(enumerate([*lines, *map(word, lines), *(spread(x, 20) for x in lines), *(spread(x, 15) for x in lines)]))
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in got if r.n_removed} == {4, 5, 6, 7, 8, 9, 10, 11}


def test_short_lines_follow_the_same_rule(spark):
    rows = [(1, "a line of thirty bytes or so"), (2, "a line of thirty bytes or se"), (3, "a line of thirty byte or si"), (4, "nineteen bytes long"), (5, "nineteen bytes lung")]
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in got if r.n_removed} == {2}


def test_odd_rows(spark):
    long = "word " * 30_000
    rows = [(3, "same\nother"), (3, "same\nother"), (None, "same"), (4, None), (5, ""), (6, " \n\n"), (7, long), (8, long + "x"), (9, "one\r\ntwo\r\none")]
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    texts = sorted(((r.doc_id or 0, r.text, r.n_removed) for r in got), key=str)
    assert texts == sorted([(3, "other", 1), (3, "", 2), (0, "same", 0), (4, None, 0), (5, "", 0), (6, " \n\n", 0), (7, long, 0), (8, "", 1), (9, "one\r\ntwo\r\n", 1)], key=str)
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id int, text string")).collect() == []
