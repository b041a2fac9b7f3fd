"""Remove long word passages that occur more than once in a corpus, in one text or across texts.

Non-overlapping reference blocks of each text are indexed, and every rolling
window of the same length probes that index. Any passage of ``window`` words
holds a whole block of ``(window + 1) // 2`` words, so every repeat has an anchor
on both sides. Anchors are then extended: each full window around one is compared
by hash with all others, and the union of the windows that repeat gives the
maximal repeats. Groups of copies never expand into pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickerframe.llm import exchange
from tickerframe.llm.wordhash import Words, text_bytes, words_of

RESULT = "doc_id long, n_words long, n_removed long, kept_text string, removed array<struct<first:long,last:long>>"


def covered(starts: np.ndarray, size: int, count: int) -> np.ndarray:
    """Positions below ``count`` within [s, s + size) of any start s."""
    room = count + size + 1
    return np.cumsum(np.bincount(starts, minlength=room) - np.bincount(starts + size, minlength=room))[:count] > 0


def _blocks(words: Words, block: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    at, hashes = words.windows(block)
    return at, hashes, (at - np.repeat(words.first[:-1], words.counts)[at]) % block == 0


def _anchored(words: Words, block: int, window: int, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows that hold an anchor."""
    at, hashes = words.windows(window)
    near = covered(np.maximum(anchors - (window - block), 0), window - block + 1, len(words.hashes))
    return at[near[at]], hashes[near[at]]


def _joined(words: Words, bounds: np.ndarray, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space."""
    at = np.flatnonzero(kept)
    text = words.text_of[at]
    gaps = words.end[at[:-1][text[1:] == text[:-1]]]
    data = words.data.copy()
    data[gaps] = 32
    size = len(data) + 1
    inside = np.cumsum(np.bincount(words.start[at], minlength=size) - np.bincount(words.end[at], minlength=size))[:-1] > 0
    inside[gaps] = True
    offsets = np.concatenate([[0], np.cumsum(inside)])[bounds]
    return pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[inside]))


def _kept(table: pa.Table, words: Words, removed: np.ndarray) -> pa.Table:
    _, bounds = text_bytes(table["text"])
    text = words.text_of
    turn = np.concatenate([[True], text[1:] != text[:-1]]) if len(text) else np.zeros(0, bool)
    begins = np.flatnonzero(removed & (turn | ~np.concatenate([[False], removed])[:-1]))
    ends = np.flatnonzero(removed & np.concatenate([turn[1:] | ~removed[1:], [True]])) if len(text) else begins
    spans = pa.StructArray.from_arrays(
        [pa.array(begins - words.first[text[begins]]), pa.array(ends - words.first[text[ends]])], ["first", "last"]
    )
    gone = np.concatenate([[0], np.cumsum(removed)])[words.first]
    return pa.table(
        {
            "doc_id": table["doc_id"].cast(pa.int64()),
            "n_words": pa.array(words.counts, pa.int64()),
            "n_removed": pa.array(np.diff(gone), pa.int64()),
            "kept_text": _joined(words, bounds, ~removed).cast(pa.string()),
            "removed": pa.ListArray.from_arrays(pa.array(np.searchsorted(begins, words.first), pa.int32()), spans),
        }
    )


def remove_repeated_passages(documents: DataFrame, window: int = 35) -> DataFrame:
    """Drop every word covered by a run of ``window`` words that also starts anywhere else.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one row
    per input row: its words, how many were removed, the kept words joined by one space and
    the removed spans in word positions. A null or empty text has no words; texts shorter
    than the window lose nothing; a repeated row counts as another place, so both copies
    lose their long passages; null ids are kept. Windows are compared by 64-bit hashes.
    """
    block = (window + 1) // 2
    parts, count = exchange.into_parts(documents.select("doc_id", "text"))
    buckets = count // 8 + 1

    def send_blocks(table: pa.Table) -> pa.Table:
        _, hashes, aligned = _blocks(words_of(table["text"]), block)
        return exchange.pack(table["part"][0].as_py(), hashes, aligned, buckets, 4)

    def send_windows(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(table) or not len(answers):
            return exchange.pack(0, np.zeros(0, np.uint64), True, buckets, 8)
        words = words_of(table["text"])
        at, hashes, _ = _blocks(words, block)
        anchors = at[exchange.found(answers, hashes, buckets, 4)]
        _, windows = _anchored(words, block, window, anchors)
        return exchange.pack(table["part"][0].as_py(), windows, True, buckets, 8)

    def keep_rest(table: pa.Table, answers: pa.Table) -> pa.Table:
        words = words_of(table["text"])
        at, hashes = words.windows(window)
        starts = at[exchange.found(answers, hashes, buckets, 8)]
        return _kept(table, words, covered(starts, window, len(words.hashes)))

    anchors = exchange.shared_hashes(exchange.by_part(parts, send_blocks, exchange.PACKED))
    repeats = exchange.shared_hashes(exchange.with_answers(parts, anchors, send_windows, exchange.PACKED))
    return exchange.with_answers(parts, repeats, keep_rest, RESULT)
