"""Backtest queries over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerframe.operators import backtest as ops
from tickerframe.plans import jobs
from tickerframe.plans.defaults import first_study_tickers
from tickerframe.session import new_work_folder
from tickerframe.sources.tables import load_tables


def _tables(spark: SparkSession, folder: str):
    t = load_tables(spark, folder)
    return t.quote_lines, t.studies


def align_features(spark: SparkSession, folder: str) -> DataFrame:
    return ops.align_features(*_tables(spark, folder))


def holdout_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    return ops.holdout_cutoff(*_tables(spark, folder))


def training_set(spark: SparkSession, folder: str) -> DataFrame:
    return ops.training_set(*_tables(spark, folder))


def holdout_set(spark: SparkSession, folder: str) -> DataFrame:
    return ops.holdout_set(*_tables(spark, folder))


def split_by_date(spark: SparkSession, folder: str) -> DataFrame:
    return ops.split_by_date(*_tables(spark, folder))


def svm_train(spark: SparkSession, folder: str) -> DataFrame:
    return ops.svm_train(*_tables(spark, folder))


def svm_predict(spark: SparkSession, folder: str) -> DataFrame:
    return ops.svm_predict(*_tables(spark, folder))


def daily_pnl(spark: SparkSession, folder: str) -> DataFrame:
    return ops.daily_pnl(*_tables(spark, folder))


def total_pnl(spark: SparkSession, folder: str) -> DataFrame:
    return ops.total_pnl(*_tables(spark, folder))


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    return ops.roc_auc(*_tables(spark, folder))


def roc_auc_margin(spark: SparkSession, folder: str) -> DataFrame:
    return ops.roc_auc_margin(*_tables(spark, folder))


def svm_backtest_studies(spark: SparkSession, folder: str) -> DataFrame:
    """Every svm study's backtest; each holdout day's decision and profit is logged to a decisions table."""
    return ops.svm_backtest_studies(*_tables(spark, folder), decisions_dir=new_work_folder(spark, "decisions"))


def linear_svc_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """The study backtest with a converging solver on standardised features."""
    return ops.svm_backtest_studies(*_tables(spark, folder), solver="linear_svc")


def svm_backtest_next_day(spark: SparkSession, folder: str) -> DataFrame:
    """The study backtest with the usual change sign and no look-ahead (next trading day)."""
    return ops.next_day_backtest(*_tables(spark, folder))


def feature_search_backtest(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Each svm study's target backtested with the stored tickers whose moves best precede its own."""
    return ops.feature_search_backtest(*_tables(spark, folder), k)


def walk_forward_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Each svm study retrained every 30 days of its history, out-of-sample results stitched."""
    return ops.walk_forward(*_tables(spark, folder))


def target_sweep_backtest(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return ops.target_sweep_backtest(t.quote_lines, t.ticker_lists)


def svm_backtest_job(spark: SparkSession, folder: str, dir: str = "store", tickers: list[str] | None = None,
                     work_dir: str | None = None) -> DataFrame:
    """The backtest entry point; by default the store and the first svm study's tickers.

    Logs each holdout day's decision and profit (``decisions``) and the result with its AUC (``result``).
    """
    t = load_tables(spark, folder)
    if tickers is None:
        tickers = first_study_tickers(t.studies, "svm")
    return jobs.run_svm_backtest(t.quote_lines, dir, tickers, work_dir or new_work_folder(spark, "backtest"))


def next_day_signals(spark: SparkSession, folder: str, history_dir: str | None = None) -> DataFrame:
    """Each svm study's signal for its target's next trading day; signals are kept in a history at ``history_dir``."""
    return jobs.run_next_day_signals(*_tables(spark, folder), history_dir or new_work_folder(spark, "signals"))
