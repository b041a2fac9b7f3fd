"""Write a corpus as packed token ids, in document order, and read it back.

A folder of such files is a Parquet table with one row per segment of a few
megabytes of text: its documents and their lengths, the packed words, and the first
word of each block. Segments are numbered in document order, so a reader can seek to any
document and unpack a segment without its neighbours.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerframe.llm.bpe import byte_letters
from tickerframe.llm.simple8b import pack, unpack

#: The byte-level vocabulary's split pattern.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SEGMENT = "file int, segment int, doc_ids array<long>, lengths array<long>, n_ids long, words binary, offsets array<int>"
INDEX = "file int, segment int, place int, doc_id long, n_tokens long, ids_crc32 long"


def byte_encoding(tokenizer_json: str) -> tiktoken.Encoding:
    """An encoder with the ids of a byte-level vocabulary file, whose ids follow its merge order."""
    spec = json.loads(tokenizer_json)
    value = {letter: b for b, letter in enumerate(byte_letters())}
    ranks = {bytes(value[c] for c in token): i for token, i in spec["model"]["vocab"].items()}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    return tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


def _segments(rows: pa.RecordBatch, segment_bytes: int) -> Iterator[pa.RecordBatch]:
    size, first = 0, 0
    for at, length in enumerate(pc.binary_length(rows["text"]).to_pylist()):
        size += (length or 0) + 8
        if size >= segment_bytes:
            yield rows.slice(first, at + 1 - first)
            size, first = 0, at + 1
    if first < len(rows):
        yield rows.slice(first)


def write_token_files(
    documents: DataFrame, path: str, tokenizer_file: str | None = None, end_id: int = 2, segment_bytes: int = 4 << 20
) -> None:
    """Encode every text, end it with ``end_id`` and write all ids to ``path`` by ascending ``doc_id``.

    ``tokenizer_file`` defaults to ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names. A
    null or empty text has the end id only. Null ids come first; rows that share an id are all
    written, in a fixed order of their texts. ``path`` must not exist.
    """
    spec = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).read_text("utf-8")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, number = byte_encoding(spec), 0
        for rows in (part for batch in batches for part in _segments(batch, segment_bytes)):
            ids = []
            for text in rows["text"]:
                ids += [encoding.encode_to_numpy(text.as_py() or "", allowed_special="all"), np.array([end_id], np.uint32)]
            every = np.concatenate(ids)
            words, offsets = pack(every)
            segment = {
                "file": rows["file"][0].as_py(),
                "segment": number,
                "doc_ids": rows["doc_id"].to_pylist(),
                "lengths": [len(x) + 1 for x in ids[::2]],
                "n_ids": len(every),
                "words": words.tobytes(),
                "offsets": offsets.tolist(),
            }
            number += 1
            kinds = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.binary(), pa.list_(pa.int32())]
            yield pa.RecordBatch.from_pylist([segment], pa.schema(list(zip(segment, kinds))))

    order = [F.col("doc_id").asc_nulls_first(), F.col("tie")]
    rows = documents.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("tie"))
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.select("doc_id", "text", F.spark_partition_id().alias("file")).mapInArrow(encode, SEGMENT).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Unpack the files: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``.

    The checksum covers a document's ids, end id included, as little-endian 32-bit integers.
    """

    def checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words, offsets = np.frombuffer(row["words"], np.uint64), np.array(row["offsets"], np.int64)
                raw = memoryview(unpack(words, offsets, row["n_ids"]).astype("<u4").tobytes())
                ends = np.cumsum([0, *row["lengths"]]).tolist()
                count = len(row["doc_ids"])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["file"]] * count, pa.int32()),
                        pa.array([row["segment"]] * count, pa.int32()),
                        pa.array(range(count), pa.int32()),
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(row["lengths"], pa.int64()),
                        pa.array([zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(ends, ends[1:])], pa.int64()),
                    ],
                    ["file", "segment", "place", "doc_id", "n_tokens", "ids_crc32"],
                )

    segments = spark.read.schema(SEGMENT).parquet(path)
    before = lambda *order: Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    files = segments.groupBy("file").agg(F.sum("n_ids").alias("n_ids"))
    files = files.select("file", F.coalesce(F.sum("n_ids").over(before("file")), F.lit(0)).alias("file_start"))
    in_file = before("segment", "place").partitionBy("file")
    documents = segments.mapInArrow(checked, INDEX).withColumn("in_file", F.coalesce(F.sum("n_tokens").over(in_file), F.lit(0)))
    start = (F.col("file_start") + F.col("in_file")).alias("start")
    return documents.join(files, "file").select("doc_id", start, "n_tokens", "ids_crc32")
