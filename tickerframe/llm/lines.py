"""Remove lines that repeat an earlier line of the corpus, up to a share of edits that grows with their length.

A few edits cannot touch every one of a greater number of passages that don't overlap. So each line
is looked up by the rarest of its short passages, just enough of them that its edits must leave one
intact; two close lines then have one in common. Passages are told apart by the line's rough
length and their place in it, too. In a long line, so many passages stay intact that a small share of them, drawn
by their hashes, has several in common with any close line; one in a few hundred thousand pairs at the very
limit of edits is missed by that. Lines with shared passages are compared by a
banded bit-parallel edit distance. Each class of near-equal lines keeps its first line.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerframe.llm import exchange
from tickerframe.llm.components import connected_components, linked_items
from tickerframe.llm.wordhash import BYTE_VALUES, INVERSE, SPACES, mix, powers, prefix_sums, run_hashes, text_bytes
from tickerframe.session import materialized

#: Text of one group of lines that is compared in one task.
BLOCK_BYTES = 16 << 20
#: Longest passage that lines are looked up by.
PASSAGE = 14
#: The hashed counts of the passages' beginnings are added up in this many slices.
COUNT_SLICES = 64
#: Passages are ranked by how often their beginnings occur, in this many hashed counts and these shares of the text.
RANK_BITS = 20
RANK_SHARES = np.array([0.12, 0.16, 0.21, 0.28, 0.4, 0.6])
#: Long lines are looked up by so many passages that this number of them is expected in any close line, and two are needed
#: there. Shorter lines, which would take more than this share of all their passages, are looked up by the rarest.
DRAWN = 16
MOST_DRAWN = 0.2
#: Lines with a common passage are compared by their letters unless there are more than so many.
CROWD = 16
PACKED_LINES = ["entries", "places", "items", "letters", "lengths", "links"]
PLACE = "struct<doc_id:long,copy:long,line:long,row:long>"
FOUND = f"part int, line_id long, place {PLACE}, entries array<long>, content binary"


class Lines:
    """The lines of a column of texts without the white space around them: byte spans and hashes."""

    def __init__(self, texts: pa.ChunkedArray):
        data, bounds = text_bytes(texts)
        self.data, self.bounds = data, bounds
        breaks = np.flatnonzero(data == 10)
        inner = bounds[1:-1] if len(bounds) > 1 else bounds[:0]
        self.row_start = np.unique(np.concatenate([bounds[:1], breaks + 1, inner]))
        self.row_start = self.row_start[self.row_start < len(data)]
        self.row_end = np.append(self.row_start[1:], len(data))[: len(self.row_start)]
        self.start, self.end = self._trimmed()
        full = self.end > self.start
        self.row_start, self.row_end, self.start, self.end = self.row_start[full], self.row_end[full], self.start[full], self.end[full]
        self.text = np.searchsorted(bounds, self.start, side="right") - 1

    def _trimmed(self) -> tuple[np.ndarray, np.ndarray]:
        """Where each row begins and ends without white space: a few bytes are tried one by one, more are looked up."""
        start, end = self.row_start.copy(), self.row_end.copy()
        first = last = np.arange(len(start))
        for _ in range(8):
            first = first[start[first] < end[first]]
            first = first[SPACES[self.data[start[first]]]]
            start[first] += 1
            last = last[start[last] < end[last]]
            last = last[SPACES[self.data[end[last] - 1]]]
            end[last] -= 1
        if len(first) or len(last):
            solid = np.flatnonzero(~SPACES[self.data])
            low, high = np.searchsorted(solid, self.row_start), np.searchsorted(solid, self.row_end)
            full = high > low
            start[full], end[full] = solid[low[full]], solid[high[full] - 1] + 1
            end[~full] = start[~full]
        return start, end

    @cached_property
    def sums(self) -> np.ndarray:
        return prefix_sums(BYTE_VALUES[self.data])

    @cached_property
    def ids(self) -> np.ndarray:
        return run_hashes(self.sums, self.start, self.end) if len(self.start) else np.zeros(0, np.uint64)


class Passages:
    """Looks lines up by rare passages, with one edit allowed for every ``spacing`` bytes of the shorter line.

    Lengths fall into classes, each a quarter wider than the one before; a line is indexed in its own class and
    also searched in the next if a close line may be there. Passages are rare if their beginnings are in all of ``texts``.
    """

    def __init__(self, texts: DataFrame, spacing: int):
        self.spacing = spacing
        self.bounds = np.ceil(spacing * 1.25 ** np.arange(80)).astype(np.int64)
        low = np.maximum(self.bounds * spacing // (spacing + 1), spacing)
        full = -(-low // spacing) * spacing
        self.size = np.minimum(np.minimum(low // (low // spacing + 1), full // (full // spacing + 1)), PASSAGE)
        self.reach = np.append(self.bounds[1:] - 1, self.bounds[-1]) // spacing
        intact = np.minimum(low - self.size * (low // spacing + 1), full - self.size * (full // spacing + 1)) + 1
        share = DRAWN / np.maximum(intact, 1)
        self.drawn = np.where(share <= MOST_DRAWN, share, 0)
        counts = self._counts(texts)
        order = np.argsort(counts, kind="stable")
        self.ranks = np.empty(1 << RANK_BITS, np.uint8)
        self.ranks[order] = np.searchsorted(RANK_SHARES, np.cumsum(counts[order]) / max(counts.sum(), 1))

    def _counts(self, texts: DataFrame) -> np.ndarray:
        """How often each hashed beginning occurs. Each task adds up its own texts, then each slice of the counts is added up."""

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(1 << RANK_BITS, np.int64)
            for batch in batches:
                column = pa.chunked_array([batch.column(0)])
                for at in range(0, len(column), 200):
                    counts += np.bincount(self._beginnings(Lines(column.slice(at, 200))), minlength=1 << RANK_BITS)
            slices = [x.tobytes() for x in np.split(counts, COUNT_SLICES)]
            yield pa.record_batch({"slice": pa.array(range(COUNT_SLICES), pa.int32()), "counts": pa.array(slices, pa.binary())})

        def add(table: pa.Table) -> pa.Table:
            total = np.sum([np.frombuffer(x, np.int64) for x in table["counts"].to_pylist()], axis=0)
            return pa.table({"slice": table["slice"].slice(0, 1), "counts": pa.array([total.tobytes()], pa.binary())})

        schema = "slice int, counts binary"
        tasks = 2 * texts.sparkSession.sparkContext.defaultParallelism
        total = texts.select("text").coalesce(tasks).mapInArrow(count, schema).groupBy("slice").applyInArrow(add, schema)
        found = [np.frombuffer(x["counts"], np.int64) for x in sorted(total.collect())]
        return np.concatenate(found) if found else np.zeros(1 << RANK_BITS, np.int64)

    def _beginnings(self, lines: Lines) -> np.ndarray:
        size = int(self.size.min())
        hashes = (lines.sums[size:] - lines.sums[:-size]) * powers(INVERSE, max(len(lines.sums) - size, 0))
        return (hashes >> np.uint64(64 - RANK_BITS)).astype(np.int64)

    def _drawn(self, lines: Lines, beginnings: np.ndarray, rows: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Index into ``rows`` and start of the passages drawn from long lines, and which lines they suffice for.

        They don't where a line repeats itself, as its edits may then touch all passages but a few different ones.
        """
        share = self.drawn[kind]
        places = np.flatnonzero(beginnings < share.max(initial=0) * (1 << RANK_BITS))
        long = np.flatnonzero(share)
        low = np.searchsorted(places, lines.start[rows[long]])
        count = np.searchsorted(places, lines.end[rows[long]] - self.size[kind[long]] + 1) - low
        owner = np.repeat(long, count)
        at = places[np.arange(len(owner)) + np.repeat(low - np.cumsum(count) + count, count)]
        chosen = beginnings[at] < share[owner] * (1 << RANK_BITS)
        owner, at = owner[chosen], at[chosen]
        every = np.sort(owner << RANK_BITS | beginnings[at])
        different = np.bincount(every[np.diff(every, prepend=-1) > 0] >> RANK_BITS, minlength=len(rows))
        return owner, at, (share > 0) & (different >= 0.75 * share * (lines.end - lines.start)[rows])

    def _rarest(self, lines: Lines, ranks: np.ndarray, rows: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index into ``rows`` and start of each line's passages up to the least rank at which its edits can't touch all."""
        count = np.maximum(lines.end[rows] - lines.start[rows] - size + 1, 0)
        owner = np.repeat(np.arange(len(rows)), count)
        at = np.arange(len(owner)) + np.repeat(lines.start[rows] - np.cumsum(count) + count, count)
        ranks, edits = ranks[at], (lines.end - lines.start)[rows] // self.spacing
        owners, starts = [owner[:0]], [at[:0]]
        for rank in range(len(RANK_SHARES) + 1):
            low = np.flatnonzero(ranks <= rank)
            some, places, total = owner[low], at[low], len(low)
            count = np.bincount(some, minlength=len(rows))
            last = np.cumsum(count)
            after = np.searchsorted(places, places + size[some])
            after = np.append(np.where(after < last[some], after, total), total)
            reached = np.where(count > 0, last - count, total)
            for bit in range(int(edits[some].max(initial=0)).bit_length()):
                reached = np.where(edits >> bit & 1, after[reached], reached)
                after = after[after]
            enough = reached < total
            owners.append(some[enough[some]])
            starts.append(places[enough[some]])
            left = ~enough[owner]
            owner, at, ranks = owner[left], at[left], ranks[left]
        return np.concatenate(owners), np.concatenate(starts)

    def entries(self, lines: Lines, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Line, hash, kind (True: indexed, False: search only) and place of every entry.

        First, every line is indexed whole; then come the passages of the chosen lines. The place is -1 if a close line may
        share no other entry; of those with a place, it shares two with different places.
        """
        owners, hashes, kinds, places = [np.arange(len(lines.ids))], [lines.ids], [np.ones(len(lines.ids), bool)], [np.full(len(lines.ids), -1)]
        length = lines.end - lines.start
        rows = chosen[length[chosen] >= self.spacing]
        beginnings = self._beginnings(lines)
        ranks = self.ranks[beginnings]
        own = np.searchsorted(self.bounds, length[rows], side="right") - 1
        most = np.searchsorted(self.bounds, length[rows] + length[rows] // self.spacing, side="right") - 1
        for some, kind, near in ((rows, own, True), (rows[most > own], most[most > own], False)):
            drawn, start, suffices = self._drawn(lines, beginnings, some, kind)
            rest = np.flatnonzero(~suffices)
            rarest, more = self._rarest(lines, ranks, some[rest], self.size[kind[rest]])
            owner, start = np.concatenate([drawn, rest[rarest]]), np.concatenate([start, more])
            kind, place, several = kind[owner], start - lines.start[some[owner]], suffices[owner]
            content = run_hashes(lines.sums, start, start + self.size[kind])
            reach, width = self.reach[kind], 4 * self.reach[kind]
            low, high = (place if near else np.maximum(place - reach, 0)) // width, (place + reach) // width
            for cell, new in ((low, slice(None)), (high, high > low)):
                label = mix((cell[new] << 8 | kind[new]).astype(np.uint64) + np.uint64(1))
                owners.append(some[owner[new]])
                hashes.append(mix(content[new] + label))
                kinds.append(np.full(len(label), near and cell is low))
                places.append(np.where(several, place, -1)[new])
        return np.concatenate(owners), np.concatenate(hashes), np.concatenate(kinds), np.concatenate(places)


def found_by_enough(owner: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Which of the entries that lines share with others can come from a close line: those without a place, or with two places in a line."""
    drawn = place >= 0
    different = np.unique(owner[drawn] << 32 | place[drawn])
    return ~drawn | (np.bincount(different >> 32, minlength=owner.max(initial=0) + 1)[owner] > 1)


def without_repeats(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's different entries, by line: one that repeats a word has the same entry thousands of times."""
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
    return owner[new], hashes[new]


def letter_places(line: bytes) -> dict[int, int]:
    """For each byte of a line, its positions as bits of one number."""
    letters = np.frombuffer(line, np.uint8)
    return {x: int.from_bytes(np.packbits(letters == x, bitorder="little").tobytes(), "little") for x in set(line)}


def within(places: dict[int, int], length: int, other: bytes, edits: int) -> bool:
    """Whether at most ``edits`` changes turn a line, no shorter than ``other``, into it.

    Keeps the differences between neighbouring cells of one column as bits, for the band around the
    diagonal only: first down the band's lower edge, then along the last row.
    """
    if length - len(other) > edits:
        return False
    width = 2 * edits + 2
    full, edge = (1 << width) - 1, 1 << (width - 1)
    up, down, cost, row = full & ~((1 << (width - edits - 1)) - 1), 0, edits, edge >> 1
    limit = 2 * edits + len(other) - length
    for column, letter in enumerate(other):
        first = column + edits + 1 - width
        match = places.get(letter, 0)
        match = (match >> first if first >= 0 else match << -first) & full
        same = (((match & up) + up) ^ up | match | down) & full
        right, left = (down | ~(same | up)) & full, same & up
        if column < length - edits:
            cost += not same & edge
        else:
            cost += bool(right & row) - bool(left & row)
            row >>= 1
        if cost > limit:
            return False
        up, down = (left | ~(same >> 1 | right)) & full, same >> 1 & right
    return cost <= edits


def close_lines(one: bytes, other: bytes, edits: int) -> bool:
    """Whether at most ``edits`` changes turn one line into the other; what they begin and end with alike is skipped."""
    if abs(len(one) - len(other)) > edits:
        return False
    both = min(len(one), len(other))
    a, b = np.frombuffer(one, np.uint8), np.frombuffer(other, np.uint8)
    changed = np.flatnonzero(a[:both] != b[:both])
    if len(changed) + abs(len(one) - len(other)) <= edits:
        return True
    head = int(changed[0]) if len(changed) else both
    changed = np.flatnonzero(a[len(a) - both + head :][::-1] != b[len(b) - both + head :][::-1])
    tail = int(changed[0]) if len(changed) else both - head
    one, other = sorted((one[head : len(one) - tail], other[head : len(other) - tail]), key=len, reverse=True)
    return len(one) <= edits or within(letter_places(one), len(one), other, edits)


def letter_counts(contents: list[bytes]) -> np.ndarray:
    """How often each line holds each byte, modulo 256; those with the same last five bits count as one."""
    letters = np.frombuffer(b"".join(contents), np.uint8) & 31
    owner = np.repeat(np.arange(len(contents)) * 32, [len(x) for x in contents])
    return np.bincount(owner + letters, minlength=32 * len(contents)).reshape(-1, 32).astype(np.uint8)


def similar_letters(some: np.ndarray, others: np.ndarray, edits: np.ndarray) -> np.ndarray:
    """Whether so few edits can make the letters of lines alike: each takes away one at most and adds one at most."""
    more = some - others
    return np.minimum(more, -more).sum(axis=1, dtype=np.int64) <= 2 * edits


def closeness(spacing: int, contents: list[bytes]) -> Callable[[int, np.ndarray], np.ndarray]:
    """Tells which of some lines are close to one of them: one edit for every ``spacing`` bytes of the shorter."""
    length, letters = np.array([len(x) for x in contents]), letter_counts(contents)

    def close(one: int, others: np.ndarray) -> np.ndarray:
        edits = np.minimum(length[one], length[others]) // spacing
        found = similar_letters(letters[others], letters[one], edits)
        for i in np.flatnonzero(found).tolist():
            found[i] = close_lines(contents[one], contents[others[i]], int(edits[i]))
        return found

    return close


def likely_links(lines: DataFrame, spacing: int, share_bytes: int = 16 << 20) -> DataFrame:
    """Links ``a`` and ``b`` between lines (``item``, ``entries``, ``content``) that share an entry and have similar letters.

    Without the letters, passages shared by chance would chain more and more unrelated lines together as texts grow.
    An entry of more than ``CROWD`` lines links them all. Entries travel packed, and each batch of lines links its own crowds first,
    so that no task receives all lines of a frequent entry.
    """
    total = lines.agg(F.sum(F.size("entries"))).first()[0] or 0
    shares = 12 * total // share_bytes + 1

    def crowds(entry: np.ndarray, item: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For sorted entries: which begin a new one, which are of a crowd, and links of each crowd to its first line."""
        new = np.ones(len(entry), bool)
        new[1:] = entry[1:] != entry[:-1]
        first = np.flatnonzero(new)
        size = np.diff(np.append(first, len(entry)))
        crowd = np.repeat(size > CROWD, size)
        return new, crowd, np.unique(np.column_stack([item, np.repeat(item[first], size)])[crowd & ~new], axis=0)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            item, lists, contents = batch.column(0).to_numpy(), batch.column(1), batch.column(2).to_pylist()
            letters, length = letter_counts(contents), np.array([len(x) for x in contents], np.int64)
            entry, owner = lists.flatten().to_numpy(), np.repeat(np.arange(len(item)), lists.value_lengths().to_numpy())
            order = np.argsort(entry, kind="stable")
            entry, owner = entry[order], owner[order]
            new, crowd, linked = crowds(entry, item[owner])
            entry, owner, crowd = entry[new | ~crowd], owner[new | ~crowd], crowd[new | ~crowd]
            rows = []
            for share in range(shares):
                mine = entry % shares == share
                used, place = np.unique(owner[mine], return_inverse=True)
                place = np.where(crowd[mine], ~place, place).astype(np.int32)
                columns = entry[mine], place, item[used], letters[used], length[used], linked[linked[:, 0] % shares == share]
                rows.append({"share": share} | {name: x.tobytes() for name, x in zip(PACKED_LINES, columns)})
            yield from pa.Table.from_pylist(rows, pa.schema([("share", pa.int32()), *((x, pa.binary()) for x in PACKED_LINES)])).to_batches()

    def link(table: pa.Table) -> pa.Table:
        kinds = np.int64, np.int32, np.int64, np.uint8, np.int64, np.int64
        columns = [[np.frombuffer(x, kind) for x in table[name].to_pylist()] for name, kind in zip(PACKED_LINES, kinds)]
        before = np.cumsum([0, *map(len, columns[2])])
        crowded = np.concatenate(columns[1]) < 0
        owner = np.concatenate([np.where(x < 0, ~x, x) + start for x, start in zip(columns[1], before)])
        entry, _, item, letters, length, linked = map(np.concatenate, columns)
        order = np.argsort(entry, kind="stable")
        entry, owner, crowded = entry[order], owner[order], crowded[order]
        _, crowd, more = crowds(entry, item[owner])
        links, pairs = [linked.reshape(-1, 2), more], []
        entry, owner, crowded = entry[~crowd], owner[~crowd], crowded[~crowd]
        for apart in range(1, CROWD):
            at = np.flatnonzero(entry[apart:] == entry[:-apart])
            one, other, sure = owner[at], owner[at + apart], crowded[at] | crowded[at + apart]
            links.append(np.column_stack([item[one], item[other]])[sure])
            pairs.append(np.unique((np.minimum(one, other) << 32 | np.maximum(one, other))[~sure]))
        pairs = np.unique(np.concatenate(pairs))
        letters = letters.reshape(-1, 32)
        for some in np.array_split(pairs, len(pairs) // 100_000 + 1):
            one, other = some >> 32, some & 0xFFFFFFFF
            near = similar_letters(letters[one], letters[other], np.minimum(length[one], length[other]) // spacing)
            links.append(np.column_stack([item[one], item[other]])[near])
        found = np.concatenate(links)
        return pa.table({"a": found[:, 0], "b": found[:, 1]})

    packed = lines.select("item", "entries", "content").mapInArrow(pack, "share int, " + ", ".join(f"{x} binary" for x in PACKED_LINES))
    return packed.groupBy("share").applyInArrow(link, "a long, b long")


def drop_repeated_lines(documents: DataFrame, spacing: int = 20) -> DataFrame:
    """Drop every line that repeats an earlier one, and add ``n_lines`` and ``n_removed``.

    Lines are equal if at most one byte for every ``spacing`` bytes (5 or more) of the shorter is changed, added
    or missing, so those with fewer bytes only if they are the same. White space around a line doesn't
    count, and lines of nothing else are neither counted nor dropped. Classes join through
    common neighbours. The first line of a class is the one with the least ``doc_id`` (null ids first)
    and position. Other columns stay as they are, but for columns of those two names, which are replaced.
    A null text stays null; a text may end up empty. Of repeated rows, one keeps its lines.
    """
    rest = [c for c in documents.columns if c not in ("doc_id", "text", "n_lines", "n_removed")]
    packed = F.struct(F.lit(0).alias("-"), *[F.col(f"`{c}`") for c in rest]).alias("rest")
    kind = documents.schema["doc_id"].dataType.simpleString()
    copy = F.xxhash64(F.col("doc_id").cast("long"), "text").alias("copy")
    parts, count = exchange.kept_in_place(documents.select(F.col("doc_id").cast("long"), "text", packed, copy, F.monotonically_increasing_id().alias("row")))
    buckets = count // 4 + 1
    passages = Passages(parts, spacing)

    def send_lines(table: pa.Table) -> pa.Table:
        return exchange.pack(table["part"][0].as_py(), Lines(table["text"]).ids, True, buckets, 8)

    def entries(lines: Lines, before: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Equal lines have the same passages, so only the first of them in the first part sends any."""
        first = np.unique(lines.ids, return_index=True)[1]
        return passages.entries(lines, np.sort(first[~exchange.found(before, lines.ids[first], buckets, 8)]))

    def send(table: pa.Table, before: pa.Table) -> pa.Table:
        _, hashes, indexed, _ = entries(Lines(table["text"]), before)
        return exchange.pack(table["part"][0].as_py(), hashes, indexed, buckets, 4)

    def keep_candidates(table: pa.Table, answers: pa.Table) -> pa.Table:
        lines = Lines(table["text"])
        narrow = pc.equal(answers["width"], 4)
        owner, hashes, _, entry_places = entries(lines, answers.filter(pc.invert(narrow)))
        shared = exchange.found(answers.filter(narrow), hashes, buckets, 4)
        shared[shared] = found_by_enough(owner[shared], entry_places[shared])
        whole = int(shared[: len(lines.ids)].sum())
        owner, hashes = owner[shared], hashes[shared].view(np.int64)
        _, first, same = np.unique(lines.ids, return_index=True, return_inverse=True)
        first = first[same]
        near, hashes = without_repeats(owner[whole:], hashes[whole:])
        ids, copies, row = table["doc_id"].to_pylist(), table["copy"].to_numpy(), table["row"].to_numpy()
        within_text = lines.start - lines.bounds[lines.text]
        rank = np.lexsort((row[lines.text], within_text, copies[lines.text], np.array([-(2**63) if i is None else i for i in ids])[lines.text])) if len(lines.ids) else owner
        rank = rank[np.isin(first[rank], first[owner])]
        chosen = rank[np.unique(lines.ids[rank], return_index=True)[1]]
        low, high = np.searchsorted(near, first[chosen]), np.searchsorted(near, first[chosen], side="right")
        data = lines.data.tobytes()
        text = lines.text[chosen]
        columns = [[ids[t] for t in text.tolist()], copies[text], within_text[chosen], row[text]]
        places = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in columns], ["doc_id", "copy", "line", "row"])
        return pa.table(
            {
                "part": pa.array([table["part"][0].as_py()] * len(chosen) if len(chosen) else [], pa.int32()),
                "line_id": pa.array(lines.ids[chosen].view(np.int64), pa.int64()),
                "place": places,
                "entries": pa.array([hashes[a:b] for a, b in zip(low.tolist(), high.tolist())], pa.list_(pa.int64())),
                "content": pa.array([data[a:b] if some else None for a, b, some in zip(lines.start[chosen].tolist(), lines.end[chosen].tolist(), high > low)], pa.binary()),
            }
        )

    def drop(table: pa.Table, kept: pa.Table) -> pa.Table:
        lines = Lines(table["text"])
        keep, left = np.ones(len(lines.ids), bool), {}
        if len(kept):
            known = np.sort(kept["line_id"].to_numpy())
            ids = lines.ids.view(np.int64)
            keep = known[np.minimum(np.searchsorted(known, ids), len(known) - 1)] != ids
            place = kept["place"].combine_chunks()
            left = set(zip(place.field("row").to_pylist(), place.field("line").to_pylist()))
        row = table["row"].to_pylist()
        for i in np.flatnonzero(~keep).tolist() if left else []:
            text = int(lines.text[i])
            keep[i] = (row[text], int(lines.start[i] - lines.bounds[text])) in left
        size = len(lines.data) + 1
        gone = ~keep
        inside = np.cumsum(np.bincount(lines.row_start[gone], minlength=size) - np.bincount(lines.row_end[gone], minlength=size))[:-1] == 0
        offsets = np.concatenate([[0], np.cumsum(inside)])[lines.bounds]
        texts = pa.LargeStringArray.from_buffers(len(table), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(lines.data[inside]))
        texts = pc.if_else(table["text"].combine_chunks().is_null(), None, texts.cast(pa.string()))
        return pa.table(
            {
                "doc_id": table["doc_id"],
                "text": texts,
                "rest": table["rest"],
                "n_lines": pa.array(np.bincount(lines.text, minlength=len(table)), pa.int64()),
                "n_removed": pa.array(np.bincount(lines.text[gone], minlength=len(table)), pa.int64()),
            }
        )

    before = materialized(exchange.hashes_held_before(exchange.by_part(parts, send_lines, exchange.PACKED)), "earlier-lines")
    shared = exchange.shared_hashes(exchange.with_answers(parts, before, send, exchange.PACKED))
    found = materialized(exchange.with_answers(parts, shared.union(before), keep_candidates, FOUND), "shared-lines")
    near = found.where("content is not null").select(F.col("line_id").alias("item"), "entries", "content")
    classes = linked_items(near, partial(closeness, spacing), BLOCK_BYTES, connected_components(likely_links(near, spacing)))
    lines = found.select("part", "line_id", "place").join(classes, F.col("line_id") == F.col("node"), "left")
    lines = lines.withColumn("class", F.coalesce("component", "line_id"))
    first = lines.groupBy("class").agg(F.min("place").alias("place"))
    decided = lines.select("part", "line_id", "class").join(first, "class").select("part", "line_id", "place")
    schema = parts.select("doc_id", "text", "rest").schema.add("n_lines", "long").add("n_removed", "long")
    own = {"doc_id": F.col("doc_id").cast(kind).alias("doc_id"), "text": F.col("text")}
    columns = [own.get(c, F.col(f"rest.`{c}`")) for c in documents.columns if c in own or c in rest]
    return exchange.with_answers(parts, decided, drop, schema).select(*columns, "n_lines", "n_removed")
