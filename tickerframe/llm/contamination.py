"""Find benchmark passages in a corpus, with a few characters changed, by the q-gram lemma.

A passage of n characters with at most e edits still shares n + 1 - q * (e + 1) of its
q-grams with the original, all on diagonals at most e apart. Shared q-grams are
counted in overlapping diagonal bands, and only bands that reach this bound are
aligned, within the band. Texts never leave the task that reads them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tickerframe.llm.features import slices
from tickerframe.llm.wordhash import BYTE_VALUES, INVERSE, SPACES, powers, prefix_sums, text_bytes

FILTER_BITS = 22
#: Benchmark text that one pass over the corpus carries to its tasks.
BLOCK_BYTES = 16 << 20
#: Length and spacing of the pieces by which a part of an item is found.
PIECE, STEP = 48, 12


def normalised(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts with A-Z in lower case and one space for each run of white space, and each text's start."""
    data, bounds = text_bytes(texts)
    data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    gap = SPACES[data]
    keep = np.ones(len(data), bool)
    keep[1:] = ~(gap[1:] & gap[:-1])
    keep[bounds[:-1][bounds[:-1] < len(data)]] = True
    data[gap] = 32
    return data[keep], np.concatenate([[0], np.cumsum(keep)])[bounds]


def gram_hashes(data: np.ndarray, q: int) -> np.ndarray:
    sums = prefix_sums(BYTE_VALUES[data])
    return (sums[q:] - sums[:-q]) * powers(INVERSE, max(len(sums) - q, 0)) if len(data) >= q else np.zeros(0, np.uint64)


@dataclass
class PassageIndex:
    """Benchmark items, or also their pieces, with their edit budgets, and where each of their q-grams occurs."""

    items: list[np.ndarray]
    budgets: np.ndarray
    needed: np.ndarray
    grams: np.ndarray
    first: np.ndarray
    item: np.ndarray
    offset: np.ndarray
    present: np.ndarray
    q: int

    @classmethod
    def of(cls, texts: list[str], max_error: float, q: int, pieces: bool = False) -> PassageIndex:
        data, bounds = normalised(pa.array(texts, pa.large_string()))
        items = [data[a:b] for a, b in zip(bounds, bounds[1:])]
        if pieces:
            items += [x[at : at + PIECE] for x in items for at in range(0, len(x) - PIECE + 1, STEP) if len(x) > PIECE]
        sizes = np.array([len(x) for x in items], int)
        budgets = np.minimum((sizes * max_error).astype(int), sizes // q - 1)
        hashes = [gram_hashes(x, q) for x in items]
        every = np.concatenate([np.zeros(0, np.uint64), *hashes])
        order = np.argsort(every, kind="stable")
        grams, first = np.unique(every[order], return_index=True)
        item = np.repeat(np.arange(len(items)), [len(x) for x in hashes])[order]
        offset = np.concatenate([np.zeros(0, int), *(np.arange(len(x)) for x in hashes)])[order]
        present = np.zeros(1 << FILTER_BITS, bool)
        present[grams >> np.uint64(64 - FILTER_BITS)] = True
        return cls(items, budgets, sizes + 1 - q * (budgets + 1), grams, np.append(first, len(every)), item, offset, present, q)

    def _bands(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Rows of text, item and band whose shared q-grams reach the lemma's bound."""
        hashes = gram_hashes(data, self.q)
        at = np.flatnonzero(self.present[hashes >> np.uint64(64 - FILTER_BITS)])
        gram = np.minimum(np.searchsorted(self.grams, hashes[at]), len(self.grams) - 1)
        text = np.searchsorted(bounds, at, side="right") - 1
        real = (self.grams[gram] == hashes[at]) & (at + self.q <= bounds[text + 1])
        at, gram, text = at[real], gram[real], text[real]
        times = self.first[gram + 1] - self.first[gram]
        place = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + np.repeat(self.first[gram], times)
        item, text = self.item[place], np.repeat(text, times)
        diagonal = np.repeat(at, times) - self.offset[place]
        band = diagonal // (self.budgets[item] + 1)
        found = np.concatenate([np.stack([text, item, b], axis=1) for b in (band, band - 1)])
        bands, counts = np.unique(found, axis=0, return_counts=True)
        return bands[counts >= self.needed[bands[:, 1]]]

    def find(self, texts: pa.Array) -> list[tuple[int, int, int, int]]:
        """Row, item, fewest edits and end of every passage found, one for each row and item."""
        data, bounds = normalised(texts)
        if not len(self.grams) or len(data) < self.q:
            return []
        bands, best = self._bands(data, bounds), {}
        for item in np.unique(bands[:, 1]).tolist():
            texts_, _, band = bands[bands[:, 1] == item].T
            width = self.budgets[item] + 1
            edits, ends = aligned(self.items[item], data, bounds[texts_], bounds[texts_ + 1], band * width, 2 * width)
            for text, cost, end in zip(texts_.tolist(), edits.tolist(), (ends - bounds[texts_]).tolist()):
                if cost <= self.budgets[item]:
                    best[text, item] = min(best.get((text, item), (cost, end)), (cost, end))
        return [(text, item, cost, end) for (text, item), (cost, end) in sorted(best.items())]


def aligned(item: np.ndarray, data: np.ndarray, low: np.ndarray, high: np.ndarray, start: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Fewest edits that turn the item into a piece of each text within ``width`` diagonals from ``start``, and its end.

    Works on many texts at once; ``low`` and ``high`` bound them within ``data``.
    """
    columns = np.arange(width)
    cost = np.zeros((len(start), width), np.int32)
    for row, letter in enumerate(item):
        at = start[:, None] + columns + row
        inside = (at >= low[:, None]) & (at < high[:, None])
        change = cost + (~inside | (data[np.clip(at, 0, len(data) - 1)] != letter))
        change[:, :-1] = np.minimum(change[:, :-1], cost[:, 1:] + 1)
        cost = np.minimum.accumulate(change - columns, axis=1) + columns
    best = cost.argmin(axis=1)
    return cost.min(axis=1), np.clip(start + best + len(item), low, high)


def _indexes(benchmark: DataFrame, max_error: float, q: int, pieces: bool = False) -> Iterator[tuple[list, PassageIndex]]:
    """The benchmark in blocks of bounded size; the pieces of an item are several times as long as the item."""
    rows = benchmark.where("text is not null").select("item_id", "text").distinct()
    blocks = int((rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) * (1 + pieces * PIECE // STEP) // BLOCK_BYTES) + 1
    for block in range(blocks):
        found = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        yield [r.item_id for r in found], PassageIndex.of([r.text for r in found], max_error, q, pieces)


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, max_error: float = 0.05, q: int = 10) -> DataFrame:
    """Every benchmark item that a text holds whole: ``doc_id``, ``item_id``, ``edits`` and ``last``.

    An item counts as found if at most ``max_error`` of its characters differ. Characters are UTF-8 bytes,
    after A-Z are lower-cased and white space is collapsed; ``last`` is where the passage ends in
    such a text. Items under ``q`` characters, null ones included, identify nothing and
    are never found. A null or empty text holds nothing. Repeated rows give repeated results.
    """
    kind = "long" if isinstance(benchmark.schema["item_id"].dataType, IntegralType) else "string"
    benchmark = benchmark.withColumn("item_id", F.col("item_id").cast(kind))
    result = None
    for names, index in _indexes(benchmark, max_error, q):

        def search(batches: Iterator[pa.RecordBatch], names: list = names, index: PassageIndex = index) -> Iterator[pa.RecordBatch]:
            for part in (part for batch in batches for part in slices(batch)):
                ids = part["doc_id"].to_pylist()
                found = [{"doc_id": ids[row], "item_id": names[item], "edits": cost, "last": end} for row, item, cost, end in index.find(part["text"])]
                names_kind = pa.int64() if kind == "long" else pa.string()
                fields = [("doc_id", pa.int64()), ("item_id", names_kind), ("edits", pa.int64()), ("last", pa.int64())]
                yield pa.RecordBatch.from_pylist(found, pa.schema(fields))

        some = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, f"doc_id long, item_id {kind}, edits long, last long")
        result = some if result is None else result.unionByName(some)
    return result


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, max_error: float = 0.05, q: int = 10) -> DataFrame:
    """The documents, columns unchanged, that hold neither a benchmark item nor a long part of one.

    Items count as in ``find_benchmark_passages``. A part is long if it has ``PIECE + STEP`` characters: it then holds
    one of the item's overlapping pieces, which are found with edit budgets of their own. So what is left of an
    item of which some lines were removed before is found as well.
    """
    for _, index in _indexes(benchmark, max_error, q, pieces=True):

        def clean(batches: Iterator[pa.RecordBatch], index: PassageIndex = index) -> Iterator[pa.RecordBatch]:
            for part in (part for batch in batches for part in slices(batch)):
                keep = np.ones(len(part), bool)
                keep[[row for row, *_ in index.find(part["text"])]] = False
                yield part.filter(pa.array(keep))

        documents = documents.mapInArrow(clean, documents.schema)
    return documents
