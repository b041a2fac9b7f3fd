"""Rearranged documents against plain string slicing, and back, on made-up texts."""

import random
import re
from hashlib import sha256

from tickerframe.llm.infill import PieceTable, fill_in_middle, restore_texts


def expected(doc_id, text, rate, spm):
    """The rule for sentinels <P>, <S>, <M> and seed 7, restated with strings."""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = sha256(f"7:{doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(s in text for s in ("<P>", "<S>", "<M>")) or h[2] % 100 >= rate:
        return len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    form = "spm" if h[3] % 100 < spm else "psm"
    output = f"<P>{prefix}<S>{suffix}<M>{middle}" if form == "psm" else f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), form, len(prefix), len(middle), output


def test_matches_string_slicing_and_restores(spark):
    rng = random.Random(6)
    texts = ["".join(rng.choices("aé日😀\n\r <PSM>", k=rng.randrange(60))) for _ in range(400)]
    texts += ["\n", "\n\n\n", "no line feed", "a\nwith <M> inside\n", "x" * 300_000 + "\ny", "", None]
    frame = spark.createDataFrame([(i, t, "own", 5) for i, t in enumerate(texts)], "doc_id int, text string, form string, n int")
    for rate, spm in ((100, 50), (60, 10)):
        made = fill_in_middle(frame, rate, spm)
        got = {r.doc_id: r for r in made.collect()}
        back = {r.doc_id: r.text for r in restore_texts(made).collect()}
        for i, text in enumerate(texts):
            r = got[i]
            assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == expected(i, text or "", rate, spm)
            assert r.output_sha256 == sha256(r.output.encode()).hexdigest() and back[i] == (text or "")
        assert {r.form for r in got.values()} == {"plain", "psm", "spm"}


def test_other_sentinels_null_ids_and_repeated_rows(spark):
    frame = spark.createDataFrame([(None, "a\nb\nc\n"), (1, "a\nb"), (1, "a\nb")], "doc_id long, text string")
    marks = ("<|pre|>", "<|mid|>", "<|suf|>")
    made = fill_in_middle(frame, sentinels=marks)
    assert all(all(m in r.output for m in marks) for r in made.collect())
    restored = restore_texts(made, marks)
    assert sorted((r.doc_id or 0, r.text) for r in restored.collect()) == [(0, "a\nb\nc\n"), (1, "a\nb"), (1, "a\nb")]
    assert "output" not in restored.columns and fill_in_middle(frame.where("false")).collect() == []


def test_cutting_never_copies_and_spans_several_pieces():
    table = PieceTable.of(b"one two three").cut([4, 4, 8])
    assert [bytes(c) for c in table.chunks()] == [b"one ", b"", b"two ", b"three"]
    again = table.arranged([3, 0, 2]).cut([2, 9, 10])
    assert [bytes(c) for c in again.chunks()] == [b"th", b"ree", b"one ", b"", b"t", b"wo "]
    assert len({id(s.buffer) for s in again.spans}) == 1 and again.text() == "threeone two "
