"""Queries over quote files: scanning, parsing, typed projections and line checks.

Every function takes ``(spark, folder)``, where ``folder`` holds the input
tables, plus optional parameters, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerframe.functions.dates import DEFAULT_END, DEFAULT_START
from tickerframe.operators import correlation as corr_ops
from tickerframe.operators import ingest as ingest_ops
from tickerframe.operators import series as series_ops
from tickerframe.plans.defaults import first_list_name, first_study_tickers
from tickerframe.plans.jobs import write_quarantine
from tickerframe.session import new_work_folder
from tickerframe.sources import quote_files
from tickerframe.sources.tables import load_tables, read_table


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "quote_lines")


def scan_quote_directory(spark: SparkSession, folder: str, dir: str = "store") -> DataFrame:
    """Raw lines of every file under ``dir`` with their ticker, headers dropped."""
    return quote_files.scan_quote_directory(_lines(spark, folder), dir)


def scan_single_series(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """One file's (date, close) series; by default the first svm study's target's stored file."""
    t = load_tables(spark, folder)
    if path is None:
        path = "store/" + first_study_tickers(t.studies, "svm")[0]
    return quote_files.scan_single_series(t.quote_lines, path)


def parse_quote_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid quote line as a typed row."""
    return quote_files.parse_quote_lines(_lines(spark, folder))


def quarantine_bad_lines(spark: SparkSession, folder: str, quarantine_dir: str | None = None) -> DataFrame:
    """Write every distinct non-header line that fails to parse, with its first reason, to a side table; read it back."""
    return write_quarantine(_lines(spark, folder), quarantine_dir or new_work_folder(spark, "quarantine"))


def close_by_date(spark: SparkSession, folder: str) -> DataFrame:
    return series_ops.close_by_date(_lines(spark, folder))


def close_volume_by_date(spark: SparkSession, folder: str) -> DataFrame:
    return series_ops.close_volume_by_date(_lines(spark, folder))


def close_by_epoch_day(spark: SparkSession, folder: str) -> DataFrame:
    return series_ops.close_by_epoch_day(_lines(spark, folder))


def change_by_epoch_day(spark: SparkSession, folder: str) -> DataFrame:
    return series_ops.change_by_epoch_day(_lines(spark, folder))


def epoch_days(spark: SparkSession, folder: str) -> DataFrame:
    return series_ops.epoch_days(_lines(spark, folder))


def match_ticker(spark: SparkSession, folder: str, pattern: str = ".L") -> DataFrame:
    """Stored closes of every ticker containing ``pattern``."""
    return series_ops.match_ticker(_lines(spark, folder), pattern)


def ticker_series(spark: SparkSession, folder: str, pattern: str | None = None, value: str = "close") -> DataFrame:
    """A pattern's stored values as a bare series; by default the first svm study's target."""
    t = load_tables(spark, folder)
    if pattern is None:
        pattern = first_study_tickers(t.studies, "svm")[0]
    return series_ops.ticker_series(t.quote_lines, pattern, value)


def quotes_in_range(spark: SparkSession, folder: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    return series_ops.quotes_in_range(_lines(spark, folder), start, end)


def select_universe(spark: SparkSession, folder: str, list_name: str | None = None) -> DataFrame:
    """Stored quotes of the symbols a ticker list names; by default the first list by name."""
    t = load_tables(spark, folder)
    if list_name is None:
        list_name = first_list_name(t.ticker_lists)
    return series_ops.select_universe(t.quote_lines, t.ticker_lists, list_name)


def shift_back(spark: SparkSession, folder: str) -> DataFrame:
    return series_ops.shift_back(_lines(spark, folder))


def direction_label(spark: SparkSession, folder: str) -> DataFrame:
    return series_ops.direction_label(_lines(spark, folder))


def close_change(spark: SparkSession, folder: str) -> DataFrame:
    return series_ops.close_change(_lines(spark, folder))


def stored_change_audit(spark: SparkSession, folder: str) -> DataFrame:
    return series_ops.stored_change_audit(_lines(spark, folder))


def clean_ticker_lists(spark: SparkSession, folder: str) -> DataFrame:
    return corr_ops.clean_ticker_lists(read_table(spark, folder, "ticker_lists"))


def normalize_run_dates(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_ops.normalize_run_dates(read_table(spark, folder, "fetch_runs"))
