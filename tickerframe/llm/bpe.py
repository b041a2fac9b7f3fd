"""Byte-pair encoding as a streaming transducer, and the way back from ids to text.

How far right of a token can a character still change that token? Only through a
chain of ever earlier merges, so the merge list itself bounds it. The encoder
computes that bound once, then reads each word through a buffer of fixed size and
emits a token as soon as enough characters follow it. Memory stays constant,
however long a word without white space is.
"""

from __future__ import annotations

import json
import os
from array import array
from bisect import bisect_left, insort
from codecs import getincrementaldecoder
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import accumulate, chain, islice
from pathlib import Path
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Regex, normalizers, pre_tokenizers

WORD_END = "</w>"
#: Spaces that str.split() knows and the tokenizer's pattern doesn't.
SEPARATORS = regex.compile("[\x1c-\x1f]")
#: All libraries tell letters below this one alike.
LAST_LATIN = "\u0250"
WHITE_SPACE = regex.compile(r"\s+")


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte: itself where printable, else the next free one from U+0100."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    free = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(free)) for b in range(256)]


def sufficient_lookahead(merges: list[tuple[str, str]], length: dict[str, int]) -> int:
    """Characters that must follow a token before nothing further right can change it.

    The right part of a merge may be taken by an earlier merge with what follows it, which an
    even earlier one may prevent in turn, and so on. For each merge, in order, this takes the
    longest such chain among the pieces on the right edge of the merge's right part.
    """
    made = {left + right: (rank, right) for rank, (left, right) in reversed(list(enumerate(merges)))}
    takers: dict[str, list[tuple[int, int]]] = defaultdict(list)
    most = 0
    for rank, (left, right) in enumerate(merges):
        reach, piece, before = 0, right, rank
        while True:
            if at := bisect_left(takers[piece], (before, 0)):
                reach = max(reach, takers[piece][at - 1][1])
            if piece not in made or made[piece][1] == piece:
                break
            before, piece = made[piece]
        known = takers[left][-1][1] if takers[left] else 0
        insort(takers[left], (rank, max(known, length[right] + reach)))
        most = max(most, length[right] + reach)
    return most


class Recent(dict):
    """Results by text, computed when first asked for; forgets what the last ``size`` new texts didn't use."""

    def __init__(self, compute: Callable[[str], bytes], size: int):
        self.compute, self.size, self.older = compute, size, {}

    def __missing__(self, text: str) -> bytes:
        if (found := self.older.get(text)) is None:
            found = self.compute(text)
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        if len(text) < 100:
            self[text] = found
        return found


class WordEncoder:
    """Encodes text with a lower-casing byte-pair vocabulary that marks word ends."""

    def __init__(self, tokenizer_json: str, cache_size: int = 120_000):
        spec = json.loads(tokenizer_json)
        vocabulary: dict[str, int] = spec["model"]["vocab"]
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in spec["model"]["merges"]]
        length = {token: len(token.removesuffix(WORD_END)) or len(token) for token in vocabulary}
        self.length = {i: length[token] for token, i in vocabulary.items()}
        self.lookahead = sufficient_lookahead(merges, length)
        self.buffer = 2 * (self.lookahead + max(length.values()))
        self.bits = max(vocabulary.values()).bit_length()
        #: By pair of ids: the merge's rank, then the id that it makes, in one number.
        self.merges: dict[int, int] = {}
        for rank, (left, right) in enumerate(merges):
            pair = vocabulary[left] << self.bits | vocabulary[right]
            self.merges.setdefault(pair, rank << self.bits | vocabulary[left + right])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        pattern = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")["pattern"]["Regex"]
        self.words = regex.compile(pattern)
        self.exact_form = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
        self.exact_words = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
        self.letters = byte_letters()
        self.inner = [vocabulary[letter] for letter in self.letters]
        self.last = [vocabulary[letter + WORD_END] for letter in self.letters]
        self.names = {i: t for t, i in vocabulary.items()} | {i: t for t, i in self.special.items()}
        self.runs, self.known_words = Recent(self._run, cache_size), Recent(self._word, cache_size)

    def _merged(self, symbols: list[int]) -> list[int]:
        """Apply the earliest merge, leftmost first, until none applies."""
        find, bits, never = self.merges.get, self.bits, 1 << 62
        order = [find(a << bits | b, never) for a, b in zip(symbols, symbols[1:])]
        while order and (best := min(order)) < never:
            at = order.index(best)
            made = symbols[at] = best & (1 << bits) - 1
            del order[at], symbols[at + 1]
            if at:
                order[at - 1] = find(symbols[at - 1] << bits | made, never)
            if at < len(order):
                order[at] = find(made << bits | symbols[at + 1], never)
        return symbols

    def stream(self, symbols: Iterable[int]) -> Iterator[int]:
        """Tokens of one word, emitted once stable; holds ``buffer`` symbols at most."""
        symbols, held = iter(symbols), []
        while True:
            held += islice(symbols, self.buffer - len(held))
            tokens = self._merged(held[:])
            if len(held) < self.buffer:
                yield from tokens
                return
            ends = list(accumulate(self.length[t] for t in tokens))
            stable = sum(end <= len(held) - self.lookahead for end in ends)
            yield from tokens[:stable]
            del held[: ends[stable - 1]]

    def _word(self, word: str) -> bytes:
        raw = word.encode()
        symbols = chain(map(self.inner.__getitem__, raw[:-1]), [self.last[raw[-1]]])
        return array("i", self._merged(list(symbols)) if len(raw) < self.buffer else self.stream(symbols)).tobytes()

    def _words_in(self, piece: str) -> list[str]:
        """Lower-cased words. Beyond Latin letters the tokenizers library finds them, since tables of letters differ in the newest."""
        if max(piece, default="") < LAST_LATIN:
            return self.words.findall((piece if piece.isascii() else normalize("NFC", piece)).lower())
        return [word for word, _ in self.exact_words.pre_tokenize_str(self.exact_form.normalize_str(piece))]

    def _run(self, run: str) -> bytes:
        """Ids of a run without white space."""
        if run.isascii() and run.isalpha():
            return self.known_words[run.lower()]
        ids = []
        for piece in self.specials.split(run) if "<" in run else [run]:
            if piece in self.special:
                ids.append(array("i", [self.special[piece]]).tobytes())
                continue
            ids += map(self.known_words.__getitem__, self._words_in(piece))
        return b"".join(ids)

    def encode(self, text: str) -> bytes:
        """The text's ids as packed 32-bit integers."""
        runs = text.split() if not SEPARATORS.search(text) else [c for c in WHITE_SPACE.split(text) if c]
        return b"".join(map(self.runs.__getitem__, runs))

    def decode(self, ids: bytes) -> str:
        """Token names joined by a space, as the vocabulary's own decoder returns them."""
        return " ".join(map(self.names.__getitem__, memoryview(ids).cast("i").tolist()))

    def restore(self, ids: Iterable[int]) -> Iterator[str]:
        """Readable text, piece by piece: bytes wait until they complete a character, word ends become spaces."""
        value, decoder = {letter: b for b, letter in enumerate(self.letters)}, getincrementaldecoder("utf-8")("replace")
        for i in ids:
            name = self.names[i]
            if name in self.special:
                yield decoder.decode(b"", True) + name
                decoder.reset()
                continue
            ended = name.endswith(WORD_END)
            text = decoder.decode(bytes(value[c] for c in name.removesuffix(WORD_END)), ended)
            if ended:
                decoder.reset()
            if text or ended:
                yield text + " " * ended


@lru_cache(maxsize=1)
def encoder_of(tokenizer_json: str) -> WordEncoder:
    """A worker's encoder, kept with its caches from one task to the next."""
    return WordEncoder(tokenizer_json)


def encode_texts(documents: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Encode every text and decode the ids again: ``doc_id``, ``ids`` and ``decoded``.

    ``tokenizer_file`` defaults to ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names;
    the calling process reads it, so executors need no copy. A null or empty text gives no ids
    and an empty string. One row per input row, repeated rows and null ids included.
    """
    spec = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).read_text("utf-8")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(spec)
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = batch.slice(at, 500)
                found = [encoder.encode(text or "") for text in rows["text"].to_pylist()]
                ends = np.cumsum([0, *(len(ids) // 4 for ids in found)])
                ids = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(found))])
                yield pa.RecordBatch.from_arrays(
                    [
                        rows["doc_id"].cast(pa.int64()),
                        pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids),
                        pa.array(map(encoder.decode, found), pa.string()),
                    ],
                    ["doc_id", "ids", "decoded"],
                )

    return documents.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>, decoded string")
