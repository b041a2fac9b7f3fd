"""Document quality from its text and from the sites it comes from, by hierarchical empirical Bayes.

A linear classifier rates each text. Grouped sums of those ratings give every host,
and every path below it, a posterior rate: a site with few documents stays near
its parent's rate, a large one speaks for itself. How strongly sites shrink is itself
estimated from how much hosts differ.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerframe.llm.features import TABLE_BITS, Descent, WordFeatures, slices, word_features
from tickerframe.session import materialized


def text_features(texts: pa.Array) -> WordFeatures:
    """Word features in which a word that repeats the one before it is marked as such."""
    known = word_features(texts)
    text, word = known.words.text_of, known.words.hashes
    again = (word[1:] == word[:-1]) & (text[1:] == text[:-1])
    known.ids[np.append(known.first, len(known.ids))[2:][again] - 1] = 0
    return known


@dataclass
class QualityModel:
    weights: np.ndarray
    intercept: float

    def rate(self, texts: pa.Array) -> np.ndarray:
        """Log-odds that each text is good; the intercept for texts without words."""
        known = text_features(texts)
        words = np.concatenate([[0.0], np.cumsum(known.sums(self.weights[None])[0], dtype=np.float64)])
        counts = np.concatenate([[0], np.cumsum(np.diff(np.append(known.first, len(known.ids))))])
        first = known.words.first
        return np.diff(words[first]) / np.maximum(np.diff(counts[first]), 1) + self.intercept


def train(texts: list[str], good: list[int], steps: int = 400, batch: int = 128) -> QualityModel:
    """Logistic regression on the mean of each text's word features."""
    known, truth = text_features(pa.array(texts, pa.large_string())), np.array(good, float)
    table, bias = Descent((1 << TABLE_BITS,), 5.0), Descent((1,), 0.1)
    per_text = np.diff(np.append(known.first, len(known.ids))[known.words.first])
    first = np.concatenate([[0], np.cumsum(per_text)])
    rng = np.random.default_rng(1)
    for _ in range(steps if len(set(good)) == 2 else 0):
        some = rng.integers(0, len(texts), batch)
        owner = np.repeat(np.arange(batch), per_text[some])
        ids = known.ids[np.arange(len(owner)) + np.repeat(first[some] - np.cumsum(per_text[some]) + per_text[some], per_text[some])]
        size = np.maximum(per_text[some], 1)
        logits = np.bincount(owner, table.weights[ids], batch) / size + bias.weights[0]
        error = (1 / (1 + np.exp(-logits)) - truth[some]) / batch
        table.step(np.bincount(ids, (error / size)[owner], 1 << TABLE_BITS).astype(np.float32))
        bias.step(np.array([error.sum()], np.float32))
    return QualityModel(table.weights, float(bias.weights[0]))


def fit_quality_model(documents: DataFrame, labels: DataFrame, max_documents: int = 2000) -> QualityModel:
    """Learn from about ``max_documents`` labelled documents, picked by a hash of ``doc_id``.

    ``labels`` holds ``doc_id`` and ``quality`` (1: good, 0: poor); rows with nulls are left out.
    """
    rated = labels.where("doc_id is not null and quality is not null").select("doc_id", "quality").distinct()
    count = max(rated.count(), 1)
    sample = rated.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(count)) < max_documents)
    texts = documents.where("text is not null").select("doc_id", "text")
    found = sorted((r.text, r.quality) for r in texts.join(F.broadcast(sample), "doc_id").select("text", "quality").collect())
    return train([text for text, _ in found], [quality for _, quality in found])


def score_quality(documents: DataFrame, model: QualityModel, host: Column, path: Column, threshold: float = 0.5) -> DataFrame:
    """Score every document: ``doc_id``, ``host``, ``path``, ``evidence``, ``host_rate``, ``path_rate``, ``score``, ``keep``.

    ``evidence`` is the classifier's probability from the text alone; the two rates are posterior
    means of the document's sites over all their other documents; ``score`` combines them, and ``keep`` tells if it
    reaches ``threshold``. A null host or path is a site of its own. A null text, or one without
    words, is scored by its sites alone and never kept. One row per input row, repeated ones included.
    """

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch)):
            logits = np.clip(model.rate(part["text"]), -30, 30)
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"].cast(pa.int64()), part["host"], part["path"], part["worded"], pa.array(1 / (1 + np.exp(-logits)))],
                ["doc_id", "host", "path", "worded", "evidence"],
            )

    name = lambda site: F.coalesce(site.cast("string"), F.lit(""))
    texts = documents.select(
        "doc_id", "text", name(host).alias("host"), name(path).alias("path"), F.coalesce(F.rlike("text", F.lit(r"\S")), F.lit(False)).alias("worded")
    )
    rated = materialized(
        texts.mapInArrow(rate, "doc_id long, host string, path string, worded boolean, evidence double"), "quality-evidence"
    )
    sums = [F.sum("evidence").alias("total"), F.count("*").alias("n")]
    paths = rated.groupBy("host", "path").agg(*sums)
    hosts = paths.groupBy("host").agg(F.sum("total").alias("host_total"), F.sum("n").alias("host_n"))
    mean = F.col("host_total") / F.col("host_n")
    whole = hosts.agg(
        F.sum("host_total") / F.sum("host_n"), F.coalesce(F.var_samp(mean), F.lit(0.0)), F.avg(1 / F.col("host_n"))
    ).first()
    prior = min(max(whole[0] or 0.5, 1e-6), 1 - 1e-6)
    between = max(whole[1] - prior * (1 - prior) * (whole[2] or 0), 1e-4)
    strength = max(prior * (1 - prior) / between - 1, 1.0)
    rows = rated.join(paths.join(hosts, "host"), ["host", "path"])
    others = lambda total, n, parent: (F.col(total) - F.col("evidence") + strength * parent) / (F.col(n) - 1 + strength)
    odds = lambda p: F.log(p / (1 - p))
    bounded = lambda p: F.least(F.greatest(p, F.lit(1e-9)), F.lit(1 - 1e-9))
    rows = rows.withColumn("host_rate", bounded(others("host_total", "host_n", F.lit(prior))))
    rows = rows.withColumn("path_rate", bounded(others("total", "n", F.col("host_rate"))))
    own = F.when(F.col("worded"), odds(bounded(F.col("evidence"))) - float(np.log(prior / (1 - prior)))).otherwise(0.0)
    rows = rows.withColumn("score", 1 / (1 + F.exp(-(own + odds(F.col("path_rate"))))))
    keep = (F.col("worded") & (F.col("score") >= threshold)).alias("keep")
    return rows.select("doc_id", "host", "path", "evidence", "host_rate", "path_rate", "score", keep)
