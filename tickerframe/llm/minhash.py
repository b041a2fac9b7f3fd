"""Group near copies by MinHash, with table keys made from pairs of a few smaller hashes.

Banding needs hundreds of keys for each document to find nearly all similar pairs. Here two small collections of
bands are computed, and every pair of one band from each is the key of a table: as many keys, from about
the square root of the minima. Two documents meet in a table only if they agree on a band in both collections,
so bands that no other document has form no keys at all. Documents that meet are compared on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerframe.llm.components import connected_components, linked_items
from tickerframe.llm.features import slices
from tickerframe.llm.jaccard import closeness, shingle_sets
from tickerframe.llm.wordhash import mix
from tickerframe.session import materialized

#: Bands in each of the two collections, and minima in a band. At a similarity of 0.8, one linked pair in 50,000 meets in no table.
BANDS, MINIMA = 16, 3
#: Shingle hashes of one group that are compared in one task, in bytes.
BLOCK_BYTES = 32 << 20
SIGNATURES = "doc_id long, text_id long, n_shingles long, set_id long, bands array<long>"


def set_ids(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One hash for each set of distinct shingles, 0 for an empty one."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles))])
    return mix(sums[first[1:]] - sums[first[:-1]])


def band_hashes(shingles: np.ndarray, first: np.ndarray, bands: int, minima: int) -> np.ndarray:
    """For each set that isn't empty, the hash of every band: of its least values under ``minima`` random orders."""
    starts = first[:-1][np.diff(first) > 0]
    factors = mix(np.arange(1, bands * minima + 1, dtype=np.uint64)) | np.uint64(1)
    found = np.empty((len(starts), bands), np.uint64)
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    for band in range(bands):
        total = np.full(len(starts), band + 1, np.uint64)
        for factor in factors[band * minima : (band + 1) * minima]:
            least = np.minimum.reduceat(low * np.uint32(factor >> np.uint64(32) | np.uint64(1)), starts) if len(starts) else starts
            total = mix(total + least.astype(np.uint64))
        found[:, band] = total
    return found


def _signatures(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Each text's set and its bands, the first half of which is one collection."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch)):
            shingles, first = shingle_sets(part["text"], shingle_words)
            sizes = np.diff(first)
            bands = band_hashes(shingles, first, 2 * BANDS, MINIMA).view(np.int64)
            ends = np.concatenate([[0], np.cumsum((sizes > 0) * 2 * BANDS)])
            columns = [pa.array(sizes, pa.int64()), pa.array(set_ids(shingles, first).view(np.int64))]
            bands = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(bands.ravel()))
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], part["text_id"], *columns, bands], ["doc_id", "text_id", "n_shingles", "set_id", "bands"]
            )

    return texts.mapInArrow(sign, SIGNATURES)


def _meetings(sets: DataFrame) -> DataFrame:
    """For each set that meets others, the least set in each of its tables: ``set_id`` and ``entries``."""
    bands = sets.select("set_id", F.posexplode("bands").alias("place", "band"))
    common = bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
    shared = bands.join(common, "band").groupBy("set_id").agg(
        F.collect_list(F.when(F.col("place") < BANDS, F.col("band"))).alias("one"),
        F.collect_list(F.when(F.col("place") >= BANDS, F.col("band"))).alias("two"),
    )
    pairs = shared.select("set_id", F.explode("one").alias("one"), "two").select("set_id", "one", F.explode("two").alias("two"))
    keys = materialized(pairs.select("set_id", F.xxhash64("one", "two").alias("key")), "table-keys")
    least = keys.groupBy("key").agg(F.min("set_id").alias("least"), F.count("*").alias("n")).where("n > 1")
    return keys.join(least, "key").groupBy("set_id").agg(F.collect_set("least").alias("entries"))


def _with_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Replace each text by its set, as ``content``."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch)):
            shingles, first = shingle_sets(part["text"], shingle_words)
            content = pa.array([shingles[a:b].tobytes() for a, b in zip(first, first[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([part["item"], part["entries"], content], ["item", "entries", "content"])

    return texts.select("item", "entries", "text").mapInArrow(compute, "item long, entries array<long>, content binary")


def group_near_copies(documents: DataFrame, percent: int = 80, shingle_words: int = 5) -> DataFrame:
    """Group documents by links: sets of word shingles that share ``percent`` of their union or more.

    ``documents`` needs ``doc_id`` and ``text``; A-Z are lower-cased. Returns ``doc_id``, ``n_shingles``, ``component_id``
    (the least ``doc_id`` that links lead to) and ``kept`` (whether that is the row's own), one row per input row.
    A text with fewer words than a shingle has one shingle, all of it; a null or wordless text has none and
    stays alone. Equal sets always link, so repeated rows share a component, and all of them are kept if
    the first is. A null id is ignored by the minimum and never kept in a group. Sets are compared by
    64-bit hashes. Of pairs at 80 percent, one in 50,000 is missed, of closer ones fewer; in larger groups other
    links usually make up for it. Below 70 percent, more would be missed, so that is refused.
    """
    if percent < 70:
        raise ValueError("percent must be 70 or more")
    texts = documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_id"), "text")
    signed = materialized(_signatures(texts, shingle_words), "signatures")
    sets = signed.where("n_shingles > 0").groupBy("set_id")
    sets = materialized(sets.agg(F.min(F.struct("doc_id", "text_id")).alias("first"), F.any_value("bands").alias("bands")), "distinct-sets")
    meeting = materialized(_meetings(sets).join(sets.select("set_id", "first"), "set_id"), "meetings")

    groups = connected_components(meeting.select(F.col("set_id").alias("a"), F.explode("entries").alias("b")))

    # Near copies are a share of the corpus, so that no side is worth sending to every task.
    wanted = meeting.select(F.col("set_id").alias("item"), "entries", F.col("first.doc_id").alias("own"), F.col("first.text_id").alias("text_id"))
    found = texts.join(wanted.hint("merge"), texts["doc_id"].eqNullSafe(wanted["own"]) & (texts["text_id"] == wanted["text_id"]))
    linked = linked_items(_with_shingles(found, shingle_words), partial(closeness, percent), BLOCK_BYTES, groups)

    members = signed.drop("bands", "text_id").join(linked, F.col("set_id") == F.col("node"), "left")
    members = members.select("doc_id", "n_shingles", F.coalesce("component", "set_id").alias("class"))
    least = members.where("n_shingles > 0").groupBy("class").agg(F.min("doc_id").alias("least"))
    own = F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("doc_id"))
    grouped = members.join(least, "class", "left").select("doc_id", "n_shingles", own.alias("component_id"))
    return grouped.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
