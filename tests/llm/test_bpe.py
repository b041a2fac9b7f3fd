"""The streaming encoder against the tokenizers library and against whole-word merging."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tickerframe.llm.bpe import WordEncoder, encode_texts

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = ["", " ", "Hello  WORLD's 123 é", "a<|endoftext|>b <|start<|startoftext|>", "ΑΣ İ ́a ﬁ 日本", "x\x1cy\x85z", "ab" * 3000, "a" * 5000, "é́ ​"]


@pytest.fixture(scope="module")
def encoder():
    with open(FILE, encoding="utf-8") as file:
        return WordEncoder(file.read())


def test_rows_match_the_library(spark):
    library = Tokenizer.from_file(FILE)
    rng = random.Random(5)
    texts = ODD + ["".join(rng.choice("thetionandeingrslu ,.'\n") for _ in range(2000)) for _ in range(20)]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, None, None), (0, "again", "x"), (0, "again", "x")]
    got = encode_texts(spark.createDataFrame(rows, "doc_id long, text string, ids string")).collect()
    ids = [library.encode(t or "", add_special_tokens=False).ids for _, t, _ in rows]
    wanted = [(d, i, library.decode(i, skip_special_tokens=False)) for (d, _, _), i in zip(rows, ids)]
    key = lambda r: (r[0] is None, r[0] or 0)
    assert sorted([tuple(r) for r in got], key=key) == sorted(wanted, key=key)


def test_every_code_point_splits_words_as_the_library_does(encoder):
    library = Tokenizer.from_file(FILE)
    texts = [f"a{chr(i)}b {chr(i)}" for i in range(0x80, 0x20000) if not 0xD800 <= i < 0xE000 and not 0x3400 <= i < 0x9FFF and not 0xAC00 <= i < 0xD7A3]
    ids = library.encode_batch(texts, add_special_tokens=False)
    assert not [t for t, want in zip(texts, ids) if np.frombuffer(encoder.encode(t), np.int32).tolist() != want.ids]


def test_streaming_never_differs_from_merging_the_whole_word(encoder):
    rng = random.Random(7)
    for _ in range(40):
        symbols = [encoder.inner[ord(c)] for c in rng.choices("inthaeros", k=rng.randrange(300, 2500))]
        assert list(encoder.stream(symbols)) == encoder._merged(symbols[:])


def test_text_is_restored_incrementally(encoder):
    ids = np.frombuffer(encoder.encode("Zürich 日本<|endoftext|> end"), np.int32).tolist()
    assert "".join(encoder.restore(ids)) == "zürich 日本 <|endoftext|>end "


def test_empty_table(spark):
    assert encode_texts(spark.createDataFrame([], "doc_id long, text string")).collect() == []
