"""The input tables and how to open them.

``quote_lines``  one row per text line of a quote file (``file_path``, ``landed_at``,
                 ``line_no``, ``value``); ``landing/run-<id>/<SYMBOL>`` files come from
                 fetch runs, ``store/<SYMBOL>`` files from an earlier ingest.
``fetch_runs``   one row per fetch run: its ticker list, month-first range bounds,
                 start time and output folder.
``ticker_lists`` one row per raw line of a ticker list file.
``studies``      requested analyses: ``correlation`` or ``svm`` over an ordered
                 array of tickers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = ("quote_lines", "fetch_runs", "ticker_lists", "studies")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Open one table, stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class QuoteTables:
    quote_lines: DataFrame
    fetch_runs: DataFrame
    ticker_lists: DataFrame
    studies: DataFrame


def load_tables(spark: SparkSession, folder: str) -> QuoteTables:
    """Open the four tables of a folder lazily; nothing is read until an action."""
    return QuoteTables(*(read_table(spark, folder, name) for name in TABLE_NAMES))
