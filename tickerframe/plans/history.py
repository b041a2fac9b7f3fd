"""Queries on versions, missing days and splits of quotes over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerframe.operators import history as ops
from tickerframe.sources.tables import load_tables, read_table


def quote_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each landed ticker-day, with the period it was the latest known."""
    return ops.quote_version_history(read_table(spark, folder, "quote_lines"))


def refetch_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Date ranges that runs asked for and no file quotes, per symbol."""
    t = load_tables(spark, folder)
    return ops.refetch_plan(t.quote_lines, t.fetch_runs, t.ticker_lists)


def split_events(spark: SparkSession, folder: str, min_jump: float = 0.01) -> DataFrame:
    """Stored ticker-days where close / adjusted close jumps."""
    return ops.split_events(read_table(spark, folder, "quote_lines"), min_jump)


def point_in_time_studies(spark: SparkSession, folder: str) -> DataFrame:
    """Every correlation study on the quotes known when it was requested, and what restatements changed since."""
    return ops.point_in_time_studies(*_studied(spark, folder))


def _studied(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    t = load_tables(spark, folder)
    return t.quote_lines, t.studies
