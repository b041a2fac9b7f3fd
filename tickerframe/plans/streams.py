"""Streaming queries over a folder of input tables.

``quote_lines`` is read as a stream (its Parquet file, or the files in its folder, are the arriving data);
each query runs its stream until everything available is processed, with its
checkpoint and output in ``work_dir``, and returns the resulting table. Called
again with the same folder it goes on where it stopped; without one it starts in a
fresh folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerframe.session import new_work_folder
from tickerframe.sources.tables import read_table
from tickerframe.streaming import quotes as streams


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    # Spark streams from folders only, but a pattern may match a single file as well.
    return streams.read_quote_line_stream(spark, f"{folder.rstrip('/')}/[q]uote_lines.parquet", glob="*")


def streaming_quote_ingest(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Keep the per-ticker store current as quote lines arrive; returns the store once caught up."""
    work = work_dir or new_work_folder(spark, "stream-ingest")
    query = streams.start_quote_ingest(
        _lines(spark, folder), read_table(spark, folder, "fetch_runs"), f"{work}/tables", f"{work}/checkpoint"
    )
    query.awaitTermination()
    return streams.read_streamed_store(spark, f"{work}/tables")


def streaming_latest_quotes(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """A board of each ticker's latest landed quote, maintained from the stream."""
    work = work_dir or new_work_folder(spark, "stream-board")
    query = streams.start_latest_quotes(
        _lines(spark, folder), read_table(spark, folder, "fetch_runs"), f"{work}/board", f"{work}/checkpoint"
    )
    query.awaitTermination()
    return spark.read.parquet(f"{work}/board")


def streaming_bad_line_quarantine(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Quarantined lines of the stream, each (file_path, line_no) once."""
    work = work_dir or new_work_folder(spark, "stream-quarantine")
    query = streams.start_bad_line_quarantine(_lines(spark, folder), f"{work}/quarantine", f"{work}/checkpoint")
    query.awaitTermination()
    return spark.read.schema("file_path string, line_no int, line string, reason string").parquet(f"{work}/quarantine")


def late_file_alerts(spark: SparkSession, folder: str, lag: str = "1 day", work_dir: str | None = None) -> DataFrame:
    """Requested symbols whose file had not landed ``lag`` after their run started, raised from the stream."""
    work = work_dir or new_work_folder(spark, "stream-alerts")
    asked = read_table(spark, folder, "fetch_runs"), read_table(spark, folder, "ticker_lists")
    streams.start_late_file_alerts(_lines(spark, folder), *asked, f"{work}/tables", f"{work}/checkpoint", lag).awaitTermination()
    return streams.read_late_file_alerts(spark, *asked, f"{work}/tables", lag)
