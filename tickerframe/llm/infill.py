"""Rearrange documents for fill-in-the-middle training with a piece table.

A document is a list of spans over buffers that never change: its own text and the sentinels. Cutting
splits a span, an arrangement puts spans in another order with sentinels between them, and its inverse
brings the text back. Digests read the spans one after the other; text is copied only once, on output.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame

from tickerframe.llm.features import slices

PLAIN, PSM, SPM = "plain", "psm", "spm"
#: Order of prefix (0), middle (1) and suffix (2) in each form.
ORDERS = {PSM: (0, 2, 1), SPM: (2, 0, 1)}
#: What stands before the prefix, the middle and the suffix.
SENTINELS = ("<P>", "<M>", "<S>")
COLUMNS = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string, output_sha256 string"


@dataclass(frozen=True)
class Span:
    buffer: memoryview
    start: int
    end: int


@dataclass(frozen=True)
class PieceTable:
    """Spans whose bytes, one after the other, are a document."""

    spans: tuple[Span, ...]

    @classmethod
    def of(cls, text: bytes) -> PieceTable:
        return cls((Span(memoryview(text), 0, len(text)),))

    def cut(self, places: Iterable[int]) -> PieceTable:
        """Split spans so that one ends at each place, a byte offset. Places ascend; each adds a span, which may be empty."""
        done, left, passed = [], list(self.spans), 0
        for place in places:
            while passed + left[0].end - left[0].start < place:
                passed += left[0].end - left[0].start
                done.append(left.pop(0))
            span, at = left[0], left[0].start + place - passed
            done.append(Span(span.buffer, span.start, at))
            left[0], passed = Span(span.buffer, at, span.end), place
        return PieceTable((*done, *left))

    def arranged(self, order: Iterable[int]) -> PieceTable:
        return PieceTable(tuple(self.spans[i] for i in order))

    def chunks(self) -> Iterator[memoryview]:
        return (span.buffer[span.start : span.end] for span in self.spans)

    def digest(self) -> str:
        found = sha256()
        for chunk in self.chunks():
            found.update(chunk)
        return found.hexdigest()

    def text(self) -> str:
        return b"".join(self.chunks()).decode()


def _marked(parts: PieceTable, order: tuple[int, ...], sentinels: tuple[bytes, ...]) -> PieceTable:
    """Prefix, middle and suffix in the given order, each after its sentinel."""
    buffer = memoryview(b"".join(sentinels))
    ends = [sum(map(len, sentinels[: i + 1])) for i in range(3)]
    marks = tuple(Span(buffer, end - len(mark), end) for mark, end in zip(sentinels, ends))
    return PieceTable(parts.spans + marks).arranged(i for part in order for i in (part + 3, part))


def _unmarked(output: bytes, order: tuple[int, ...], sentinels: tuple[bytes, ...]) -> PieceTable:
    """The document behind an arranged output: cut at its sentinels, which the text doesn't hold, and put back in order."""
    places, at = [], 0
    for part in order:
        at = output.index(sentinels[part], at)
        places += [at, at := at + len(sentinels[part])]
    parts = PieceTable.of(output).cut(places)
    return parts.arranged(2 * order.index(part) + 2 for part in range(3))


def _line_ends(text: bytes) -> list[int]:
    """Where each line ends, its line feed included; the first entry is the text's start."""
    ends = [0, *(found.end() for found in re.finditer(b"\n", text))]
    return ends if ends[-1] == len(text) else [*ends, len(text)]


def fill_in_middle(
    documents: DataFrame, rate: int = 100, spm_rate: int = 50, seed: int = 7, sentinels: tuple[str, str, str] = SENTINELS
) -> DataFrame:
    """Cut each text into prefix, middle and suffix at line ends and move the middle behind the others.

    Of 100 documents, ``rate`` are rearranged, ``spm_rate`` percent of them with the suffix first (``spm``), the others with
    the prefix first (``psm``); the rest stay ``plain``, as do empty texts and those that hold a sentinel. ``sentinels``
    stand before prefix, middle and suffix. Every choice follows from the SHA-256 of ``seed:doc_id``, so a rerun decides alike.
    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one row per input row: ``doc_id``,
    the number ``n`` of lines, ``form``, the code points of prefix and middle (null if plain), ``output`` and its
    digest. A null text counts as empty, a null id as an empty one; repeated rows give repeated results.
    """
    marks = tuple(s.encode() for s in sentinels)

    def arrange(doc_id: int | None, text: bytes) -> tuple:
        ends = _line_ends(text)
        chance = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
        one, two, whether, which = (int(chance[i : i + 8], 16) for i in range(0, 32, 8))
        if not text or whether % 100 >= rate or any(mark in text for mark in marks):
            table = PieceTable.of(text)
            return doc_id, len(ends) - 1, PLAIN, None, None, table.text(), table.digest()
        form = SPM if which % 100 < spm_rate else PSM
        parts = PieceTable.of(text).cut(sorted((ends[one % len(ends)], ends[two % len(ends)])))
        table = _marked(parts, ORDERS[form], marks)
        prefix, middle, _ = (len(str(chunk, "utf-8")) for chunk in parts.chunks())
        return doc_id, len(ends) - 1, form, prefix, middle, table.text(), table.digest()

    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()]
    names = [column.split()[0] for column in COLUMNS.split(", ")]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch)):
            texts = part["text"].cast(pa.binary()).fill_null(b"").to_pylist()
            found = zip(*map(arrange, part["doc_id"].to_pylist(), texts))
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(found, kinds)], names)

    return documents.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(rows, COLUMNS)


def restore_texts(arranged: DataFrame, sentinels: tuple[str, str, str] = SENTINELS) -> DataFrame:
    """Replace ``output`` by ``text``, the document that it was made from, told from ``output`` and ``form`` alone.

    Other columns stay as they are, but for one named ``text``, which is replaced.
    """
    marks = tuple(s.encode() for s in sentinels)
    rest = [c for c in arranged.columns if c not in ("text", "output")]
    outputs = arranged.select(*[f"`{c}`" for c in rest], "output").withColumnRenamed("output", "text")

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch)):
            pairs = zip(part["form"].to_pylist(), part["text"].cast(pa.binary()).to_pylist())
            texts = [(_unmarked(text, ORDERS[form], marks) if form in ORDERS else PieceTable.of(text)).text() for form, text in pairs]
            yield part.set_column(part.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))

    return outputs.mapInArrow(restore, outputs.schema)
