"""Language identification with a linear-chain conditional random field over words.

Every word gets a language from its affixes, byte trigrams and the word itself,
together with learned transitions between neighbours, so a text may switch its
language midway. Forward-backward gives each word's probabilities; a document's
language is the one with the greatest share of its words. The chain restarts on each line.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tickerframe.llm.features import TABLE_BITS, Descent, slices, word_features

UNDETERMINED = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray


def marginals(scores: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of sequences of equal length, and expected transitions summed over them.

    ``scores`` has the shape (steps, sequences, labels).
    """
    step = np.exp(transitions)
    local = np.exp(scores - scores.max(axis=2, keepdims=True))
    forward, backward = np.empty_like(local), np.empty_like(local)
    for t in range(len(local)):
        forward[t] = local[t] * (forward[t - 1] @ step if t else 1)
        forward[t] /= forward[t].sum(axis=1, keepdims=True)
    backward[-1] = 1
    pairs = np.zeros_like(transitions)
    for t in range(len(local) - 2, -1, -1):
        ahead = local[t + 1] * backward[t + 1]
        backward[t] = ahead @ step.T
        total = (forward[t] * backward[t]).sum(axis=1, keepdims=True)
        pairs += step * (forward[t].T @ (ahead / total))
        backward[t] /= backward[t].sum(axis=1, keepdims=True)
    both = forward * backward
    return both / both.sum(axis=2, keepdims=True), pairs


def train(texts: list[str], labels: list[str], steps: int = 150, sequences: int = 256, length: int = 24, seed: int = 1) -> LanguageModel:
    """Fit the field on whole texts of one language each.

    Training sequences are runs of words; a third of them continue in another text midway, which
    teaches the transitions what a switch looks like.
    """
    languages = sorted(set(labels))
    known = word_features(pa.array(texts, pa.large_string()))
    total = len(known.first)
    table, moves = Descent((len(languages), 1 << TABLE_BITS), 0.3), Descent((len(languages),) * 2, 0.1)
    if len(languages) < 2 or total < 2 * length:
        return LanguageModel(languages, table.weights, moves.weights)
    truth = np.repeat([languages.index(x) for x in labels], known.words.counts)
    sizes = np.diff(np.append(known.first, len(known.ids)))
    rng = np.random.default_rng(seed)
    for _ in range(steps):
        starts = rng.integers(0, total - length, (2, sequences))
        turn = np.where(rng.random(sequences) < 1 / 3, rng.integers(1, length, sequences), length)
        word = np.where(np.arange(length)[:, None] < turn, starts[0], starts[1]) + np.arange(length)[:, None]
        flat = word.ravel()
        owner = np.repeat(np.arange(len(flat)), sizes[flat])
        ids = known.ids[np.arange(len(owner)) - np.repeat(np.cumsum(sizes[flat]) - sizes[flat], sizes[flat]) + known.first[flat][owner]]
        scores = np.stack([np.bincount(owner, row[ids], len(flat)) for row in table.weights], axis=1)
        chances, pairs = marginals(scores.reshape(length, sequences, -1), moves.weights.astype(float))
        real = truth[word]
        error = chances - np.eye(len(languages))[real]
        observed = np.zeros_like(pairs)
        np.add.at(observed, (real[:-1], real[1:]), 1)
        error = error.reshape(len(flat), -1) / sequences
        table.step(np.stack([np.bincount(ids, error[owner, k], 1 << TABLE_BITS) for k in range(len(languages))]).astype(np.float32))
        moves.step(((pairs - observed) / sequences).astype(np.float32))
    return LanguageModel(languages, table.weights, moves.weights)


def fit_language_model(documents: DataFrame, usable: Column | None = None, max_documents: int = 1200) -> LanguageModel:
    """Learn from about ``max_documents`` rows with ``text`` and ``lang``, picked by a hash of ``doc_id``.

    The sample is bounded, because a linear model gains nothing from more; ``usable`` can restrict it.
    """
    rows = documents.where("doc_id is not null and text is not null and lang is not null")
    rows = rows if usable is None else rows.where(usable)
    count = max(rows.select("doc_id").count(), 1)
    sample = rows.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(count)) < max_documents)
    found = sorted((r.text, r.lang) for r in sample.select("text", "lang").collect())
    return train([text for text, _ in found], [lang for _, lang in found])


def _line_marginals(model: LanguageModel, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every word's language probabilities, and each text's first word."""
    known = word_features(texts)
    words = known.words
    if not len(words.hashes) or not model.languages:
        return np.zeros((len(words.hashes), len(model.languages))), words.first
    scores = known.sums(model.weights).T.astype(np.float64)
    breaks = np.concatenate([[0], np.cumsum(words.data == 10)])
    fresh = np.concatenate([[True], breaks[words.start[1:]] != breaks[words.start[:-1]]])
    fresh[words.first[:-1][words.counts > 0]] = True
    first = np.flatnonzero(fresh)
    sizes = np.diff(np.append(first, len(scores)))
    order = np.argsort(-sizes, kind="stable")
    first, sizes = first[order], sizes[order]
    local = np.exp(scores - scores.max(axis=1, keepdims=True))
    step, ahead = np.exp(model.transitions.astype(float)), np.ones_like(local)
    going = np.searchsorted(-sizes, -np.arange(1, sizes[0] + 1), side="right")
    for t, count in enumerate(going):
        at = first[:count] + t
        now = local[at] * (local[at - 1] @ step) if t else local[at]
        local[at] = now / now.sum(axis=1, keepdims=True)
    own = np.exp(scores - scores.max(axis=1, keepdims=True))
    for t in range(len(going) - 1, 0, -1):
        at = first[: going[t]] + t
        before = (own[at] * ahead[at]) @ step.T
        ahead[at - 1] = before / before.sum(axis=1, keepdims=True)
    both = local * ahead
    return both / both.sum(axis=1, keepdims=True), words.first


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score``, the share of the text's words in that language, and ``certainty``, from ``text`` alone.

    ``certainty`` is how likely the words' languages are on average, whether they are the same or not.
    Every other column stays as it is, but for columns of those three names, which are replaced. A
    text that is null or has no letter is ``und`` with 0 for both, as is everything if the model knows
    no language. Ties go to the language that comes first by name.
    """
    rows = documents.drop("lang_pred", "score", "certainty")
    schema = StructType([*rows.schema, StructField("lang_pred", StringType()), StructField("score", DoubleType()), StructField("certainty", DoubleType())])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch)):
            chances, first = _line_marginals(model, part["text"])
            known = np.concatenate([chances, chances.max(axis=1, initial=0)[:, None]], axis=1)
            sums = np.concatenate([np.zeros((1, known.shape[1])), np.cumsum(known, axis=0)])
            *shares, sure = (np.diff(sums[first], axis=0) / np.maximum(np.diff(first), 1)[:, None]).T
            shares = np.stack([*shares, np.zeros(len(part))][: max(len(shares), 1)], axis=1)
            told = [bool(model.languages and t and any(map(str.isalpha, t))) for t in part["text"].to_pylist()]
            names = [model.languages[k] if ok else UNDETERMINED for k, ok in zip(shares.argmax(axis=1) if model.languages else told, told)]
            scores = [pa.array(np.where(told, np.clip(x, 0, 1), 0.0), pa.float64()) for x in (shares.max(axis=1, initial=0), sure)]
            columns = [*part.columns, pa.array(names, pa.string()), *scores]
            yield pa.RecordBatch.from_arrays(columns, [*part.schema.names, "lang_pred", "score", "certainty"])

    return rows.mapInArrow(predict, schema)
