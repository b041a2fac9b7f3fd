"""Data-quality and freshness report queries over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerframe.operators import quality as ops
from tickerframe.sources.tables import load_tables, read_table


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "quote_lines")


def landed_file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return ops.landed_file_inventory(_lines(spark, folder))


def ohlc_violations(spark: SparkSession, folder: str) -> DataFrame:
    return ops.ohlc_violations(_lines(spark, folder))


def quote_restatements(spark: SparkSession, folder: str) -> DataFrame:
    return ops.quote_restatements(_lines(spark, folder))


def stale_store_files(spark: SparkSession, folder: str, max_days: int = 30) -> DataFrame:
    return ops.stale_store_files(_lines(spark, folder), max_days)


def store_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return ops.store_catalog(_lines(spark, folder))


def late_files(spark: SparkSession, folder: str, lag_seconds: int = 86400) -> DataFrame:
    t = load_tables(spark, folder)
    return ops.late_files(t.quote_lines, t.fetch_runs, lag_seconds)


def study_validation(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return ops.study_validation(t.quote_lines, t.studies)


def approx_landed_days(spark: SparkSession, folder: str) -> DataFrame:
    return ops.approx_landed_days(_lines(spark, folder))


def change_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return ops.change_quantiles_approx(_lines(spark, folder))
