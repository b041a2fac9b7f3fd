"""Find which hashes occur in more than one place of a corpus, without one row for each.

Rows are dealt into parts of a few megabytes of text by a hash of their content.
Each part sends its distinct hashes packed into one binary value per bucket;
each bucket answers with the hashes that occur elsewhere too. A hash crosses the
network once per part however often it repeats there, so a frequent passage
loads no single task, and both parts and buckets keep their size as data grows.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerframe.session import new_work_folder

#: Spark's own limit for the buckets of a table is 100,000.
MOST_BUCKETS = 50_000
REPEATED, INDEXED = np.uint64(1), np.uint64(2)
VALUES = np.uint64(0xFFFFFFFFFFFFFFFC)
PACKED = "part int, bucket int, width int, hashes binary"


def into_parts(texts: DataFrame, part_bytes: int = 2 << 20) -> tuple[DataFrame, int]:
    """Add ``part``, the number of a share of about ``part_bytes`` of text, and return how many there are.

    A row's part depends on its ``doc_id`` and ``text`` only, so a retried task deals alike.
    """
    total = texts.agg(F.sum(F.octet_length("text") + F.lit(16))).first()[0] or 0
    parts = int(total // part_bytes) + 1
    return texts.withColumn("part", F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)).cast("int")), parts


def kept_in_place(texts: DataFrame, part_bytes: int = 2 << 20) -> tuple[DataFrame, int]:
    """Write the rows once as a table bucketed by ``part``, so that each later use reads them in place and shuffles only its answers.

    Parts are stretches of rows as they are read, with about ``part_bytes`` of text on average, so no text is shuffled here either.
    Also returns about how many there are. The files lie in a new folder under the shared checkpoint folder. The catalog
    needs the table's name only until it is opened.
    """
    spark = texts.sparkSession
    rows, total = texts.agg(F.count("*"), F.sum(F.octet_length("text") + F.lit(16))).first()
    count = int((total or 0) // part_bytes) + 1
    stretch = F.floor(F.monotonically_increasing_id() % (1 << 33) / (rows // count + 1))
    # Two stretches with the same hash are one larger part.
    parts = texts.withColumn("part", F.pmod(F.xxhash64(F.spark_partition_id(), stretch), F.lit((1 << 31) - 1)).cast("int"))
    buckets = min(count // 4 + 1, MOST_BUCKETS)
    name = f"parts_{uuid.uuid4().hex}"
    files = parts.write.format("parquet").option("compression", "zstd").option("path", new_work_folder(spark, "parts"))
    files.bucketBy(buckets, "part").saveAsTable(name)
    kept = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return kept, count


def bucket_keys(hashes: np.ndarray, buckets: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each hash's bucket and its sort key, which keeps ``width`` bytes of it within the bucket."""
    bucket = ((hashes >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    return bucket, hashes if width == 8 else (bucket << np.uint64(32)) | (hashes & np.uint64(0xFFFFFFFF))


def pack(part: int, hashes: np.ndarray, indexed: np.ndarray | bool, buckets: int, width: int) -> pa.Table:
    """One row per bucket with the part's distinct hashes in it, marked if repeated or indexed."""
    _, keys = bucket_keys(hashes, buckets, width)
    keys = (keys & VALUES) | np.where(indexed, INDEXED, np.uint64(0))
    keys.sort()
    values = keys & VALUES
    first = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(keys) else np.zeros(0, int)
    counts = np.diff(np.append(first, len(keys)))
    last = keys[first + counts - 1] if len(keys) else keys
    keys = last | np.where(counts > 1, REPEATED, np.uint64(0))
    return _rows(part, keys, buckets, width)


def _rows(part: int, keys: np.ndarray, buckets: int, width: int) -> pa.Table:
    if width == 8:
        owner = ((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    else:
        owner = keys >> np.uint64(32)
    cuts = np.flatnonzero(np.diff(owner.astype(np.int64))) + 1
    edges = [0, *cuts.tolist(), len(keys)] if len(keys) else [0]
    packed = keys if width == 8 else keys.astype(np.uint32)
    return pa.table(
        {
            "part": pa.array([part] * (len(edges) - 1), pa.int32()),
            "bucket": pa.array([int(owner[a]) for a in edges[:-1]], pa.int32()),
            "width": pa.array([width] * (len(edges) - 1), pa.int32()),
            "hashes": pa.array([packed[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary()),
        }
    )


def _answer(table: pa.Table) -> pa.Table:
    """For each part, its hashes that are indexed somewhere and occur at least twice in all parts."""
    width = table["width"][0].as_py()
    packed = [np.frombuffer(x.as_py(), np.uint64 if width == 8 else np.uint32) for x in table["hashes"]]
    every = np.concatenate(packed).astype(np.uint64)
    order = np.argsort(every & VALUES, kind="stable")
    flags = every[order]
    values = flags & VALUES
    first = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
    counts = np.diff(np.append(first, len(values)))
    marks = np.bitwise_or.reduceat(flags, first)
    shared = ((counts > 1) | (marks & REPEATED > 0)) & (marks & INDEXED > 0)
    keep = np.empty(len(every), bool)
    keep[order] = np.repeat(shared, counts)
    ends = np.cumsum([len(x) for x in packed])
    kept = [x[keep[end - len(x) : end]].tobytes() for x, end in zip(packed, ends)]
    answer = table.set_column(3, "hashes", pa.array(kept, pa.binary()))
    return answer.filter(pa.array([len(x) > 0 for x in kept], pa.bool_()))


def shared_hashes(packed: DataFrame) -> DataFrame:
    """Answer packed rows: for each part and bucket, the hashes that occur elsewhere too."""
    return packed.groupBy("bucket").applyInArrow(_answer, PACKED)


def _held_before(table: pa.Table) -> pa.Table:
    table = table.sort_by("part")
    packed = [np.frombuffer(x.as_py(), np.uint64) for x in table["hashes"]]
    keep = np.ones(sum(map(len, packed)), bool)
    keep[np.unique(np.concatenate(packed) & VALUES, return_index=True)[1]] = False
    ends = np.cumsum([len(x) for x in packed])
    kept = [x[keep[end - len(x) : end]].tobytes() for x, end in zip(packed, ends)]
    return table.set_column(3, "hashes", pa.array(kept, pa.binary())).filter(pa.array([len(x) > 0 for x in kept], pa.bool_()))


def hashes_held_before(packed: DataFrame) -> DataFrame:
    """Answer packed rows of width 8: for each part and bucket, the hashes that a part of lower number has too."""
    return packed.groupBy("bucket").applyInArrow(_held_before, PACKED)


def found(answers: pa.Table, hashes: np.ndarray, buckets: int, width: int) -> np.ndarray:
    """Which of a part's hashes its answers name."""
    named = [
        np.frombuffer(packed.as_py(), np.uint64 if width == 8 else np.uint32).astype(np.uint64)
        | (np.uint64(0) if width == 8 else np.uint64(bucket.as_py() << 32))
        for bucket, packed in zip(answers["bucket"], answers["hashes"])
    ]
    if not named or not len(hashes):
        return np.zeros(len(hashes), bool)
    known = np.sort(np.concatenate(named) & VALUES)
    _, keys = bucket_keys(hashes, buckets, width)
    keys = keys & VALUES
    # Most hashes are told apart by a few of their bits, so only the rest are looked up.
    low = np.zeros(1 << 20, bool)
    low[known >> np.uint64(2) & np.uint64(len(low) - 1)] = True
    held = low[keys >> np.uint64(2) & np.uint64(len(low) - 1)]
    some = keys[held]
    held[held] = known[np.minimum(np.searchsorted(known, some), len(known) - 1)] == some
    return held


def by_part(parts: DataFrame, work: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """Run ``work`` on the rows of each part."""
    return parts.groupBy("part").applyInArrow(work, schema)


def with_answers(
    parts: DataFrame, answers: DataFrame, work: Callable[[pa.Table, pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Run ``work`` on the rows of each part together with the answers sent back to it."""
    return parts.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(work, schema)
