"""Hashed features of words, for the linear models trained in this package."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tickerframe.llm.wordhash import BYTE_VALUES, Words, prefix_sums, run_hashes, words_of

TABLE_BITS = 18
AFFIX_BYTES = 4


@dataclass
class WordFeatures:
    """Feature numbers of all words end to end, and where each word's begin."""

    words: Words
    ids: np.ndarray
    first: np.ndarray

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """For each row of ``weights``, every word's summed weight."""
        if not len(self.first):
            return np.zeros((len(weights), 0), np.float32)
        return np.stack([np.add.reduceat(row[self.ids], self.first) for row in weights])


def word_features(texts: pa.Array | pa.ChunkedArray) -> WordFeatures:
    """Byte trigrams with word edges, the first and last bytes, and the word itself, lower-cased in ASCII."""
    words = words_of(texts, fold_ascii=True)
    lengths = words.end - words.start
    word = np.repeat(np.arange(len(lengths)), lengths)
    first = np.cumsum(lengths) - lengths
    at = np.arange(len(word)) - first[word] + words.start[word]
    middle = words.data[at].astype(np.uint32)
    left, right = np.roll(middle, 1), np.roll(middle, -1)
    left[first] = right[first + lengths - 1] = 32
    trigrams = (((left << 16 | middle << 8 | right) * np.uint32(2654435761)) >> np.uint32(32 - TABLE_BITS)).astype(np.int32)
    sums = prefix_sums(BYTE_VALUES[words.data])
    ids = np.empty(len(word) + 3 * len(lengths), np.int32)
    ids[np.arange(len(word)) + 3 * word] = trigrams
    ends = np.cumsum(lengths + 3)
    heads = run_hashes(sums, words.start, np.minimum(words.start + AFFIX_BYTES, words.end))
    tails = run_hashes(sums, np.maximum(words.end - AFFIX_BYTES, words.start), words.end)
    for back, (salt, hashes) in enumerate(((0, words.hashes), (1, heads), (2, tails)), 1):
        ids[ends - back] = ((hashes + np.uint64(salt * 0x9E3779B97F4A7C15 % 2**64)) >> np.uint64(64 - TABLE_BITS)).astype(np.int32)
    return WordFeatures(words, ids, ends - lengths - 3)


class Descent:
    """AdaGrad steps on a table of weights."""

    def __init__(self, shape: tuple[int, ...], rate: float):
        self.weights, self.seen, self.rate = np.zeros(shape, np.float32), np.full(shape, 1e-6, np.float32), rate

    def step(self, gradient: np.ndarray) -> None:
        self.seen += gradient * gradient
        self.weights -= self.rate * gradient / np.sqrt(self.seen)


def slices(rows: pa.RecordBatch, max_bytes: int = 2 << 20) -> list[pa.RecordBatch]:
    """Cut a batch so that each piece holds about ``max_bytes`` of text, but one row at least."""
    import pyarrow.compute as pc

    sizes = np.cumsum(pc.fill_null(pc.binary_length(rows["text"]), 0).to_numpy(zero_copy_only=False))
    cuts = [0, *(np.flatnonzero(np.diff(sizes // max_bytes)) + 1).tolist(), len(rows)]
    return [rows.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a]
