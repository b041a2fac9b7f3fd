"""Ingest queries over a folder of input tables: store rebuilds, merges, diffs and run reports.

Queries whose job has durable steps (partitioned store writes, quarantine,
commit records) run those steps in ``work_dir`` and return what they wrote, read
back. Called again with the same folder, they go on from what it holds; without
one they start in a fresh folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerframe.functions.dates import DEFAULT_END, DEFAULT_START
from tickerframe.operators import ingest as ops
from tickerframe.plans import jobs
from tickerframe.plans.defaults import latest_usable_run
from tickerframe.session import new_work_folder
from tickerframe.sources.tables import load_tables

# Runs started after this instant are "new" when ingest_new_runs is given no ``since``.
DEFAULT_SINCE = "2022-01-01T00:00:00Z"


def ingest_landed_quotes(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Rebuild the store from all landed runs, write it with its side tables, and read it back."""
    t = load_tables(spark, folder)
    out = work_dir or new_work_folder(spark, "ingest")
    return jobs.run_ingest(spark, t.quote_lines, t.fetch_runs, t.ticker_lists, out)


def ingest_new_runs(spark: SparkSession, folder: str, since: str = DEFAULT_SINCE,
                    work_dir: str | None = None) -> DataFrame:
    """Apply only runs started after ``since`` to the current store, rewriting only affected tickers."""
    t = load_tables(spark, folder)
    out = work_dir or new_work_folder(spark, "upsert")
    return jobs.run_upsert(spark, t.quote_lines, t.fetch_runs, out, since)


def ingest_run(spark: SparkSession, folder: str, dir: str | None = None, list_name: str | None = None,
               start: str | None = None, end: str | None = None, work_dir: str | None = None) -> DataFrame:
    """One landing folder, a list and a range in; 8-field quotes per ticker out, also as files.

    Without arguments it replays the latest fetch run with usable bounds.
    """
    t = load_tables(spark, folder)
    if dir is None or list_name is None:
        run = latest_usable_run(t.fetch_runs)
        dir, list_name = dir or run["out_dir"], list_name or run["list_name"]
        start, end = start or run["start_text"], end or run["end_text"]
    return jobs.run_ingest_run(t.quote_lines, t.ticker_lists, dir, list_name,
                               work_dir or new_work_folder(spark, "ingest-run"), start or DEFAULT_START, end or DEFAULT_END)


def quote_history_merge(spark: SparkSession, folder: str, history_dir: str | None = None) -> DataFrame:
    """Merge the best quote of each ticker and day into a history table, and read it back."""
    t = load_tables(spark, folder)
    return jobs.run_history_merge(t.quote_lines, t.fetch_runs, history_dir or new_work_folder(spark, "history"))


def history_gaps(spark: SparkSession, folder: str, max_days: int = 4) -> DataFrame:
    t = load_tables(spark, folder)
    return ops.history_gaps(t.quote_lines, t.fetch_runs, max_days)


def store_upsert_diff(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return ops.store_upsert_diff(t.quote_lines, t.fetch_runs)


def missing_tickers(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return ops.missing_tickers(t.fetch_runs, t.ticker_lists, t.quote_lines)


def run_report(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return ops.run_report(t.fetch_runs, t.ticker_lists, t.quote_lines)


def write_ticker_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the rebuilt store as one CSV file per ticker and return the files' lines, read back."""
    t = load_tables(spark, folder)
    out = new_work_folder(spark, "ticker-files")
    jobs.write_ticker_files(jobs.write_ticker_files_frame(t.quote_lines, t.fetch_runs), out)
    return jobs.read_ticker_files(spark, out)


def refresh_and_correlate(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the store, then recompute every correlation study on it."""
    t = load_tables(spark, folder)
    return jobs.refresh_and_correlate_frame(ops.rebuild_store(t.quote_lines, t.fetch_runs), t.studies)


def refresh_and_backtest(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Write the rebuilt store, then rerun every svm study's backtest on it (resumable)."""
    t = load_tables(spark, folder)
    out = work_dir or new_work_folder(spark, "refresh-backtest")
    return jobs.run_refresh_and_backtest(spark, t.quote_lines, t.fetch_runs, t.studies, out)


def period_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly and monthly price bars of every ticker's merged history."""
    t = load_tables(spark, folder)
    return ops.period_bars(t.quote_lines, t.fetch_runs)
