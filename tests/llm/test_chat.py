"""Perspective rotation on small dialogues made up for the test."""

from tickerframe.llm.chat import rotate_perspectives

TURNS = "conv_id long, turn int, role string, text string, part string"


def views(spark, rows, **options):
    frame = spark.createDataFrame([(*r, "x") for r in rows], TURNS)
    return {(r.conv_id, r.participant, r.part): r for r in rotate_perspectives(frame, **options).collect()}


def test_each_participant_is_the_assistant_once(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "Ann Lee", "Hi"), (1, 2, "Bob", "Hey"), (1, 3, "Cy", "Yo"), (1, 4, "Bob", "Bye")]
    got = views(spark, rows)
    assert {k[1] for k in got} == {"Ann Lee", "Bob", "Cy"}
    bob = got[1, "Bob", 0]
    assert bob.text == (
        "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>user name=Ann_Lee\nHi<|im_end|>\n"
        "<|im_start|>assistant\nHey<|im_end|>\n<|im_start|>user name=Cy\nYo<|im_end|>\n<|im_start|>assistant\nBye<|im_end|>\n"
    )
    assert [bob.text[s.start : s.end] for s in bob.spans] == ["Hey<|im_end|>", "Bye<|im_end|>"]


def test_parts_join_to_the_whole(spark):
    rows = [(1, i, "ab"[i % 2], f"t{i}") for i in range(25)]
    whole, pieces = views(spark, rows)[1, "a", 0], views(spark, rows, block_turns=4)
    assert "".join(pieces[1, "a", p].text for p in range(7)) == whole.text
    assert all(p.text[s.start : s.end].endswith("<|im_end|>") for p in pieces.values() for s in p.spans)


def test_odd_rows(spark):
    rows = [(1, 0, "a", None), (1, 0, "a", None), (1, None, None, "x<|im_end|>"), (None, 1, "a", "lost"), (2, 0, "system", "alone")]
    got = views(spark, rows)
    assert set(got) == {(1, who, part) for who in ("a", "unknown") for part in (-1, 0)}
    assert got[1, "a", 0].text == "<|im_start|>assistant\n<|im_end|>\n"
    assert got[1, "a", -1].text == "<|im_start|>user name=unknown\nx<¦im_end¦><|im_end|>\n" and got[1, "a", -1].spans == []
    assert views(spark, []) == {}
