"""Find every stretch of words that repeats itself with some period, as loops in generated or scraped text do.

Periods of up to four words are found by comparing the text with itself. For longer ones, a synchronising set
selects positions at each scale by hashes of what follows them, so that equal surroundings select
alike. Two selected positions with equal surroundings propose their distance as a period, which is then
extended both ways as far as it holds. No position is selected inside stretches whose period is much
smaller than the scale. Those are known from smaller scales; where two of them with one period
meet, the distances that bring them into step are proposed as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tickerframe.llm.features import slices
from tickerframe.llm.wordhash import Words, mix, prefix_sums, run_hashes, words_of

#: Periods up to this many words are compared directly; the scales start where they end.
DIRECT = 4
RUN = "struct<start:long,length:long,period:long>"
RESULT = f"doc_id long, n_words long, runs array<{RUN}>, collapsed string"


class Sequence:
    """Word hashes of many texts end to end, longest text first, with a value of its own before and after each."""

    def __init__(self, words: Words):
        counts = words.counts
        self.order = np.argsort(-counts, kind="stable")
        self.counts = counts[self.order]
        self.begin = np.cumsum(self.counts + 1) - self.counts
        before = np.cumsum(self.counts) - self.counts
        self.values = mix(np.arange(1, len(words.hashes) + len(counts) + 2, dtype=np.uint64) << np.uint64(32))
        inner = np.arange(len(words.hashes))
        self.word = np.full(len(self.values), -1)
        self.word[inner + np.repeat(self.begin - before, self.counts)] = inner + np.repeat(words.first[self.order] - before, self.counts)
        real = self.word >= 0
        self.values[real] = words.hashes[self.word[real]]
        self.sums = prefix_sums(self.values)

    def within(self, least: int) -> int:
        """Where the texts with ``least`` words or more end."""
        longer = int(np.searchsorted(-self.counts, -least, side="right"))
        return int(self.begin[longer]) if longer < len(self.begin) else len(self.values)

    def same(self, start: np.ndarray, end: np.ndarray, period: np.ndarray) -> np.ndarray:
        """Whether each stretch [start, end) equals the one ``period`` later."""
        return run_hashes(self.sums, start, end) == run_hashes(self.sums, start + period, end + period)

    def extended(self, at: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The longest stretch around each position in which words ``period`` apart are identical: start and end."""
        low, high = at.copy(), at.copy()
        for step in 1 << np.arange(int(self.counts.max(initial=1)).bit_length())[::-1]:
            room = high + period + step < len(self.values)
            more = np.where(room, high + step, high)
            high = np.where(room & self.same(high, more, period), more, high)
            less = np.maximum(low - step, 0)
            low = np.where((low >= step) & self.same(less, low, period), less, low)
        return low, high + period


def _direct(values: np.ndarray, period: int) -> np.ndarray:
    """Runs of one small period: rows of start, end and period."""
    same = np.concatenate([[False], values[:-period] == values[period:], [False]]) if len(values) > period else np.zeros(2, bool)
    edges = np.flatnonzero(same[1:] != same[:-1]).reshape(-1, 2)
    edges = edges[edges[:, 1] - edges[:, 0] >= period]
    return np.column_stack([edges[:, 0], edges[:, 1] + period, np.full(len(edges), period)])


def _synchronised(text: Sequence, scale: int, size: int, runs: np.ndarray) -> np.ndarray:
    """Positions selected by the least hash of ``scale`` words nearby; windows of a small period don't count."""
    at = np.arange(size - scale)
    hashes = run_hashes(text.sums, at, at + scale)
    small = runs[(runs[:, 2] * 3 <= scale) & (runs[:, 1] - runs[:, 0] >= scale) & (runs[:, 1] < size)]
    edges = np.bincount(small[:, 0], minlength=size + 1) - np.bincount(small[:, 1] - scale + 1, minlength=size + 1)
    never = np.uint64(2**64 - 1)
    hashes[np.cumsum(edges)[: len(hashes)] > 0] = never
    least, width = hashes, 1
    while width < scale:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    first, last = hashes[: max(len(hashes) - scale, 0)], hashes[scale:]
    least = np.minimum(least[: len(first)], last)
    return np.flatnonzero(((least == first) | (least == last)) & (least != never))


def _proposed(text: Sequence, scale: int, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of selected positions with the same 2 * ``scale`` words after them: the earlier one and the distance."""
    around = run_hashes(text.sums, chosen, chosen + 2 * scale)
    order = np.argsort(around, kind="stable")
    around, chosen = around[order], chosen[order]
    starts, periods = [], []
    for lag in range(1, 6 * scale):
        distance = chosen[lag:] - chosen[:-lag]
        near = (around[lag:] == around[:-lag]) & (distance < 6 * scale - 1)
        if not near.any():
            break
        near &= distance >= 3 * scale - 1
        starts.append(chosen[:-lag][near])
        periods.append(distance[near])
    return np.concatenate([chosen[:0], *starts]), np.concatenate([chosen[:0], *periods])


def _in_step(text: Sequence, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distances that bring two meeting runs of one much smaller period into step: a position and each distance."""
    runs = runs[runs[:, 1] - runs[:, 0] >= 8 * runs[:, 2]]
    runs = runs[np.lexsort((runs[:, 0], runs[:, 2]))]
    one, two = runs[:-1], runs[1:]
    meet = (one[:, 2] == two[:, 2]) & (one[:, 1] >= two[:, 0]) & (one[:, 0] < two[:, 0])
    one, two = one[meet], two[meet]
    period = one[:, 2]
    pair = np.repeat(np.arange(len(one)), period)
    phase = np.arange(len(pair)) - np.repeat(np.cumsum(period) - period, period)
    there = one[pair, 0] + phase
    alike = text.same(there, there + period[pair], two[pair, 0] - there)
    pair, shift = pair[alike], (two[pair, 0] - there)[alike] % period[pair[alike]]
    most = np.minimum(one[pair, 1] - one[pair, 0], two[pair, 1] - two[pair, 0])
    count = np.maximum((most - shift) // period[pair] + 1, 0)
    turn = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    pair, distance = np.repeat(pair, count), np.repeat(shift, count) + turn * np.repeat(period[pair], count)
    real = distance > DIRECT
    pair, distance = pair[real], distance[real]
    return np.maximum(one[pair, 0], two[pair, 0] - distance), distance


def _runs_at(text: Sequence, at: np.ndarray, period: np.ndarray, least: int) -> np.ndarray:
    """Extend proposals to runs, once for all that lie in the same run."""
    order = np.lexsort((at, period))
    at, period = at[order], period[order]
    fresh = np.ones(len(at), bool)
    fresh[1:] = (period[1:] != period[:-1]) | ~text.same(at[:-1], np.maximum(at[1:], at[:-1]), period[:-1])
    at, period = at[fresh], period[fresh]
    start, end = text.extended(at, period)
    return np.column_stack([start, end, period])[end - start >= np.maximum(2 * period, least)]


def repetitions(text: Sequence, least: int) -> np.ndarray:
    """All maximal runs of ``least`` words and two periods or more: rows of start, end and smallest period."""
    runs = np.concatenate([_direct(text.values, p) for p in range(1, DIRECT + 1)])
    scale = 2
    while len(text.counts) and text.counts[0] >= 2 * (3 * scale - 1):
        size = text.within(2 * (3 * scale - 1))
        chosen = _synchronised(text, scale, size, runs)
        runs = np.concatenate([runs, _runs_at(text, *_proposed(text, scale, chosen[chosen + 2 * scale < size]), least)])
        scale *= 2
    runs = np.concatenate([runs, _runs_at(text, *_in_step(text, runs), least)])
    runs = runs[runs[:, 1] - runs[:, 0] >= least]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    return runs[new]


def _joined(words: Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space."""
    size = len(words.data) + 1
    inside = np.cumsum(np.bincount(words.start[kept], minlength=size) - np.bincount(words.end[kept], minlength=size))[:-1] > 0
    ends = np.concatenate([[0], np.cumsum((words.end - words.start)[kept])])
    every = pa.StringArray.from_buffers(int(kept.sum()), pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(words.data[inside]))
    first = np.concatenate([[0], np.cumsum(kept)])[words.first]
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(first, pa.int32()), every), " ")


def _described(rows: pa.RecordBatch, least: int) -> pa.RecordBatch:
    words = words_of(rows["text"])
    text = Sequence(words)
    runs = repetitions(text, least)
    place = np.searchsorted(text.begin, runs[:, 0], side="right") - 1
    size = len(text.values) + 1
    again = np.cumsum(np.bincount(runs[:, 0] + runs[:, 2], minlength=size) - np.bincount(runs[:, 1], minlength=size))[:-1] > 0
    kept = np.ones(len(words.hashes), bool)
    kept[text.word[again]] = False
    owner = text.order[place] if len(runs) else place
    order = np.lexsort((runs[:, 2], runs[:, 0], owner))
    columns = [runs[:, 0] - text.begin[place] if len(runs) else runs[:, 0], runs[:, 1] - runs[:, 0], runs[:, 2]]
    found = pa.StructArray.from_arrays([pa.array(x[order], pa.int64()) for x in columns], ["start", "length", "period"])
    first = np.searchsorted(owner[order], np.arange(len(rows) + 1))
    return pa.RecordBatch.from_arrays(
        [rows["doc_id"], pa.array(words.counts, pa.int64()), pa.ListArray.from_arrays(pa.array(first, pa.int32()), found), _joined(words, kept)],
        ["doc_id", "n_words", "runs", "collapsed"],
    )


def find_periodic_runs(documents: DataFrame, least_words: int = 12) -> DataFrame:
    """Every run of each text, and the text with each run cut down to its first period.

    A run is a stretch of ``least_words`` words or more in which words one period apart are identical, at
    least two periods long, and no neighbouring word continues it. ``documents`` needs ``doc_id`` and ``text``;
    other columns are ignored. Returns one row per input row: ``doc_id``, ``n_words``, ``runs`` (``start`` as a word
    number, ``length`` and smallest ``period`` in words, by start, then period) and ``collapsed``, the words
    left, joined by one space. A null or empty text has no words and no runs; repeated rows and null ids are
    kept. Words are compared by 64-bit hashes. Each text is handled where it is read: nothing is shuffled.
    """
    if least_words < DIRECT * 3:
        raise ValueError(f"least_words must be {DIRECT * 3} or more")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch)):
            yield _described(part, least_words)

    return documents.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(describe, RESULT)
