"""Packed token files: exact round trips and agreement with the tokenizers library."""

import os
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tickerframe.llm.idfiles import read_token_files, write_token_files
from tickerframe.llm.simple8b import pack, unpack


@settings(deadline=None, max_examples=60)
@given(st.lists(st.tuples(st.integers(0, 2**40), st.integers(1, 300)), max_size=60))
def test_any_ids_come_back(runs):
    ids = np.array([v for value, times in runs for v in [value] * times], np.uint64)
    words, offsets = pack(ids)
    assert np.array_equal(unpack(words, offsets, len(ids)), ids)


def test_small_ids_share_words():
    assert len(pack(np.ones(4096, np.uint64))[0]) == 69


def test_files_hold_the_library_ids_in_order(spark, scratch_dir):
    texts = {7: "The end.", 3: None, 5: "", 11: "naïve <|endoftext|> x\n\n  y", -2: "w " * 9000, 8: "日本 " * 400}
    rows = [(d, t, 1) for d, t in texts.items()] + [(7, "The end.", 2)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, file int").repartition(3)
    write_token_files(frame, f"{scratch_dir}/ids", segment_bytes=2000)
    got = sorted(map(tuple, read_token_files(spark, f"{scratch_dir}/ids").collect()), key=lambda r: r[1])
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    start, wanted = 0, []
    for doc_id, text, _ in sorted(rows, key=lambda r: r[0]):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        wanted.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert got == wanted


def test_empty_table(spark, scratch_dir):
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), f"{scratch_dir}/none")
    assert read_token_files(spark, f"{scratch_dir}/none").collect() == []
