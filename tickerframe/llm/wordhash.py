"""Vectorised word splitting and rolling hashes over a whole Arrow column of texts.

A word is a maximal run of bytes other than space, tab, LF, VT, FF and CR. All
hashes are polynomials modulo 2**64 with a final mix, so any run of bytes or
words is hashed from two prefix sums, whatever its length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
SPACES = np.zeros(256, bool)
SPACES[[32, 9, 10, 11, 12, 13]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


_POWERS: dict[int, np.ndarray] = {}


def powers(base: int, count: int) -> np.ndarray:
    """base**0 .. base**(count-1), kept between calls and grown in steps of half a million."""
    if base not in _POWERS or len(_POWERS[base]) < count:
        steps = np.full((int(count) // (1 << 19) + 1) << 19, base, np.uint64)
        steps[0] = 1
        _POWERS[base] = np.multiply.accumulate(steps)
    return _POWERS[base][:count]


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Prefix sums of values weighted by powers of the base, starting with 0."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(BASE, len(values)), out=sums[1:])
    return sums


def run_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each run [start, end) of the values behind ``sums``; equal runs hash alike."""
    return mix((sums[end] - sums[start]) * powers(INVERSE, len(sums))[start])


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and each text's start (plus the total length)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.large_string())
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


@dataclass
class Words:
    """Words of a column of texts: byte spans, hashes, and the first word of each text."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``size`` words that lies within one text."""
        room = np.repeat(self.first[1:], self.counts) - np.arange(len(self.hashes))
        at = np.flatnonzero(room >= size)
        return at, run_hashes(prefix_sums(self.hashes), at, at + size)


def words_of(texts: pa.Array | pa.ChunkedArray, fold_ascii: bool = False) -> Words:
    """Split every text (null: no words) into words; ``fold_ascii`` lower-cases A-Z first."""
    data, bounds = text_bytes(texts)
    if fold_ascii:
        data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    gap = SPACES[data]
    inner = bounds[(bounds > 0) & (bounds < len(data))]
    before = np.concatenate([[True], gap])[:-1] if len(data) else gap
    after = np.concatenate([gap, [True]])[1:] if len(data) else gap
    before[inner] = True
    after[inner - 1] = True
    start = np.flatnonzero(~gap & before)
    end = np.flatnonzero(~gap & after) + 1
    hashes = run_hashes(prefix_sums(BYTE_VALUES[data]), start, end)
    return Words(data, start, end, hashes, np.searchsorted(start, bounds))
