"""Link documents whose sets of word shingles are nearly equal, exactly and without all pairs.

Two sets can only link if they share a large subset. A light (small) set lists its
own fixed-size subsets: all of it, or all but one shingle. A heavy set would have far too many, so it is cut
by hash into one more slot than two linked sets can differ in; one slot must then be equal, and its content
is looked up in an inverted list. The boundary is where listing subsets costs more than scanning
lists. Only sets that share an entry travel further; they are compared within their group.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerframe.llm import exchange
from tickerframe.llm.components import linked_items
from tickerframe.llm.wordhash import mix, prefix_sums, run_hashes, words_of
from tickerframe.session import materialized

#: What scanning the lists of one slot costs, in listed subsets.
SCAN_COST = 4
#: Shingle hashes of one group that are compared in one task, in bytes.
BLOCK_BYTES = 32 << 20
#: With so many slots, some that two linked sets have in common hold shingles, but for one pair in a billion.
ENOUGH_SLOTS = 54
SETS = "doc_id long, n_shingles long, set_id long, entries array<long>, shingles binary"


@dataclass(frozen=True)
class Plan:
    """How sets of each size are looked up when ``percent`` of the union must be shared."""

    percent: int

    def slots(self, size: int) -> int:
        """One more than the greatest difference of two linked sets, the smaller of which has ``size``."""
        return size * (100 - self.percent) // self.percent + 1

    def subsets(self, size: int) -> int:
        """How many subsets a set of this size lists: itself, and those with one shingle less if one of them can link."""
        return 1 + size * (size * (100 - self.percent) >= 100)

    @property
    def light(self) -> int:
        """The largest size for which subsets are listed."""
        size = 1
        while (size + 1) * (100 - self.percent) < 200 and self.subsets(size + 1) <= SCAN_COST * 2 * self.slots(size + 1):
            size += 1
        return size

    def classes(self, most: int) -> np.ndarray:
        """First size of each size class; linked sets are in one class or in neighbours."""
        first = [1]
        while first[-1] <= most:
            first.append(100 * first[-1] // self.percent + 1)
        return np.array(first)


@lru_cache(maxsize=8)
def _plan(percent: int) -> tuple[Plan, int]:
    return Plan(percent), Plan(percent).light


def shingle_sets(texts: pa.Array | pa.ChunkedArray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts end to end, and where each text's begin."""
    words = words_of(texts, fold_ascii=True)
    at, hashes = words.windows(size)
    text = words.text_of[at]
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    whole = run_hashes(prefix_sums(words.hashes), words.first[short], words.first[short + 1])
    text, hashes = np.concatenate([text, short]), np.concatenate([hashes, whole])
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    return hashes[new], np.searchsorted(text[new], np.arange(len(words.first)))


def _sums(values: np.ndarray, place: np.ndarray, count: int) -> np.ndarray:
    """Exact sums modulo 2**64 of the values at each place."""
    low = np.bincount(place, (values & np.uint64(0xFFFFFFFF)).astype(float), count)
    high = np.bincount(place, (values >> np.uint64(32)).astype(float), count)
    return low.astype(np.uint64) + (high.astype(np.uint64) << np.uint64(32))


def _slot_entries(plan: Plan, shingles: np.ndarray, owner: np.ndarray, sizes: np.ndarray, tag: np.ndarray, depth: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Owner and hash of every slot's content, in the set's own size class and the one below.

    An empty slot says nothing. Sets with few slots are cut anew for each empty one, under its tag.
    """
    first = plan.classes(int(sizes.max(initial=1)))
    own = np.searchsorted(first, sizes, side="right") - 1
    start = np.searchsorted(owner, np.arange(len(sizes) + 1))
    owners, entries = [], []
    salt = mix(np.array([depth + 1], np.uint64))[0]
    values, spread = mix(shingles ^ salt), mix(shingles + salt) >> np.uint64(32)
    for kind in (own, own - 1) if depth == 0 else (tag[:, 1].astype(int),):
        slots = np.where(kind >= 0, (first[np.maximum(kind, 0) + 1] - 1) * (100 - plan.percent) // plan.percent + 1, 0)
        base = np.cumsum(slots) - slots
        used = slots[owner] > 0
        place = base[owner[used]] + ((spread[used] * slots[owner[used]].astype(np.uint64)) >> np.uint64(32)).astype(int)
        total = int(slots.sum())
        sums, filled = _sums(values[used], place, total), np.bincount(place, minlength=total) > 0
        set_of = np.repeat(np.arange(len(sizes)), slots)
        number = np.arange(total) - base[set_of]
        label = mix(mix(kind[set_of].astype(np.uint64) + (tag[set_of, 0] << np.uint64(1))) + number.astype(np.uint64))
        keep = filled | (depth == 3)
        owners.append(set_of[keep])
        entries.append(mix(sums[keep] + label[keep]))
        for row in np.flatnonzero(~keep & (slots[set_of] < ENOUGH_SLOTS)):
            one = set_of[row]
            mine = shingles[start[one] : start[one + 1]]
            below = np.array([[label[row], kind[one]]], np.uint64)
            _, more = _slot_entries(plan, mine, np.zeros(len(mine), int), sizes[one : one + 1], below, depth + 1)
            owners.append(np.full(len(more), one))
            entries.append(more)
    return np.concatenate(owners), np.concatenate(entries)


def set_entries(percent: int, shingles: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each set's identity, and owner and hash of every entry under which it is looked up."""
    plan, light = _plan(percent)
    sizes = np.diff(first)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    values = mix(shingles)
    whole = _sums(values, owner, len(sizes))
    small = (sizes > 0) & (sizes <= light)
    one_less = small[owner] & (sizes[owner] * (100 - percent) >= 100)
    owners = [np.flatnonzero(small), owner[one_less]]
    entries = [mix(whole[small]), mix(whole[owner[one_less]] - values[one_less])]
    heavy = np.flatnonzero(sizes * 100 >= (light + 1) * percent)
    place = np.full(len(sizes), -1)
    place[heavy] = np.arange(len(heavy))
    mine = place[owner] >= 0
    if len(heavy):
        found, slots = _slot_entries(plan, shingles[mine], place[owner[mine]], sizes[heavy], np.zeros((len(heavy), 2), np.uint64))
        owners.append(heavy[found])
        entries.append(slots)
    return mix(whole + sizes.astype(np.uint64)), np.concatenate(owners), np.concatenate(entries)


def closeness(percent: int, contents: list[bytes]) -> Callable[[int, np.ndarray], np.ndarray]:
    """Tells which of some sets share enough of their union with one of them."""
    sets = [np.frombuffer(x, np.uint64) for x in contents]
    sizes = np.array([len(x) for x in sets])
    first = np.concatenate([[0], np.cumsum(sizes)])
    _, shingles = np.unique(np.concatenate(sets), return_inverse=True)
    marked = np.zeros(shingles.max() + 1, bool)

    def close(one: int, others: np.ndarray) -> np.ndarray:
        mine, lengths = shingles[first[one] : first[one + 1]], sizes[others]
        marked[mine] = True
        ends = np.cumsum(lengths)
        place = np.arange(ends[-1]) + np.repeat(first[others] - ends + lengths, lengths)
        both = np.add.reduceat(marked[shingles[place]].astype(np.int64), ends - lengths)
        marked[mine] = False
        return 100 * both >= percent * (lengths + sizes[one] - both)

    return close


def _long(values: np.ndarray) -> np.ndarray:
    return values.view(np.int64)


def link_similar_documents(documents: DataFrame, percent: int = 80, shingle_words: int = 5) -> DataFrame:
    """Group documents by links: sets of word shingles that share ``percent`` of their union or more.

    ``documents`` needs ``doc_id`` and ``text``; A-Z are lower-cased. Returns ``doc_id``, ``n_shingles`` and
    ``component_id``, the least ``doc_id`` that links lead to, one row per input row. A text with fewer
    words than a shingle has one shingle, all of it; a null or wordless text has none and stays alone. Equal
    sets always link, so repeated rows share a component. A null id is ignored by the minimum.
    Shingles and sets are compared by 64-bit hashes.
    """
    parts, count = exchange.into_parts(documents.select(F.col("doc_id").cast("long"), "text"))
    buckets = count // 8 + 1

    def send(table: pa.Table) -> pa.Table:
        shingles, first = shingle_sets(table["text"], shingle_words)
        ids, owner, entries = set_entries(percent, shingles, first)
        _, unique = np.unique(ids, return_index=True)
        return exchange.pack(table["part"][0].as_py(), entries[np.isin(owner, unique)], True, buckets, 8)

    def keep_candidates(table: pa.Table, answers: pa.Table) -> pa.Table:
        shingles, first = shingle_sets(table["text"], shingle_words)
        ids, owner, entries = set_entries(percent, shingles, first)
        _, unique = np.unique(ids, return_index=True)
        shared = exchange.found(answers, entries, buckets, 8) & np.isin(owner, unique)
        order = np.argsort(owner[shared], kind="stable")
        owner, entries = owner[shared][order], _long(entries[shared][order])
        cuts = np.searchsorted(owner, np.arange(len(ids) + 1)).tolist()
        spans = list(zip(cuts, cuts[1:]))
        return pa.table(
            {
                "doc_id": table["doc_id"],
                "n_shingles": pa.array(np.diff(first), pa.int64()),
                "set_id": pa.array(_long(ids), pa.int64()),
                "entries": pa.array([entries[a:b] if b > a else None for a, b in spans], pa.list_(pa.int64())),
                "shingles": pa.array([shingles[first[i] : first[i + 1]].tobytes() if b > a else None for i, (a, b) in enumerate(spans)], pa.binary()),
            }
        )

    shared = exchange.shared_hashes(exchange.by_part(parts, send, exchange.PACKED))
    sets = materialized(exchange.with_answers(parts, shared, keep_candidates, SETS), "shingle-sets")

    candidates = sets.where("entries is not null").select(F.col("set_id").alias("item"), "entries", F.col("shingles").alias("content"))
    found = linked_items(candidates, partial(closeness, percent), BLOCK_BYTES)
    members = sets.select("doc_id", "n_shingles", "set_id").join(found, F.col("set_id") == F.col("node"), "left")
    members = members.select("doc_id", "n_shingles", F.coalesce("component", "set_id").alias("class"))
    classes = members.where("n_shingles > 0").groupBy("class").agg(F.min("doc_id").alias("least"))
    result = members.join(classes, "class", "left")
    own = F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("doc_id"))
    return result.select("doc_id", "n_shingles", own.alias("component_id"))
