"""Word-aligned packing of token ids: a selector and as many ids as fit, per 64-bit word.

Ids are packed in blocks of ``BLOCK``. Each block starts at a known word, so blocks
are packed and unpacked side by side with array operations. An id too large for
every table entry escapes into a word of its own.
"""

from __future__ import annotations

import numpy as np

BLOCK = 4096
#: How many ids a word holds, by selector; each gets 60 // count bits. The last selector is the escape.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = 60 // COUNTS
PAYLOAD = np.uint64((1 << 60) - 1)


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pack unsigned ids below 2**60; returns the words and each block's first word."""
    ids = np.asarray(ids, np.uint64)
    blocks = -(-len(ids) // BLOCK)
    row = BLOCK + int(COUNTS[0])
    padded = np.zeros((blocks, row), np.uint64)
    full = np.zeros(blocks * BLOCK, np.uint64)
    full[: len(ids)] = ids
    padded[:, :BLOCK] = full.reshape(blocks, BLOCK)
    flat = padded.ravel()
    widest = np.frexp(flat.astype(np.float64))[1].astype(np.uint8)
    selector = np.full(len(flat), len(COUNTS) - 1, np.uint8)
    reach = 1
    for index in range(len(COUNTS) - 2, -1, -1):
        while reach < COUNTS[index]:
            step = min(reach, int(COUNTS[index]) - reach)
            widest[:-step] = np.maximum(widest[:-step], widest[step:])
            reach += step
        selector[widest <= BITS[index]] = index
    sizes = np.minimum(BLOCK, len(ids) - np.arange(blocks) * BLOCK)
    at = np.zeros(blocks, np.int64)
    base = np.arange(blocks) * row
    starts = np.zeros(len(flat), bool)
    while len(base):
        place = base + at
        starts[place] = True
        at = at + COUNTS[selector[place]]
        if (at >= sizes).any():
            more = at < sizes
            base, at, sizes = base[more], at[more], sizes[more]
    place = np.flatnonzero(starts)
    chosen = selector[place]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for index, (count, bits) in enumerate(zip(COUNTS.tolist(), BITS.tolist())):
        rows = np.flatnonzero(chosen == index)
        for k in range(count if len(rows) else 0):
            words[rows] |= flat[place[rows] + k] << np.uint64(k * bits)
    return words, np.searchsorted(place, np.arange(blocks) * row)


def unpack(words: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` ids behind packed words and their blocks' offsets."""
    chosen = (words >> np.uint64(60)).astype(np.int64)
    counts = COUNTS[chosen]
    before = np.cumsum(counts) - counts
    row = BLOCK + int(COUNTS[0])
    block = np.repeat(np.arange(len(offsets)), np.diff(np.append(offsets, len(words))))
    place = before - before[offsets][block] + block * row if len(words) else before
    flat = np.zeros(len(offsets) * row, np.uint64)
    for index, (count, bits) in enumerate(zip(COUNTS.tolist(), BITS.tolist())):
        rows = np.flatnonzero(chosen == index)
        values, mask = words[rows] & PAYLOAD, np.uint64((1 << bits) - 1)
        for k in range(count if len(rows) else 0):
            flat[place[rows] + k] = (values >> np.uint64(k * bits)) & mask
    return flat.reshape(len(offsets), row)[:, :BLOCK].ravel()[:size]
