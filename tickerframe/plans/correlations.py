"""Correlation queries over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerframe.operators import correlation as ops
from tickerframe.plans import jobs
from tickerframe.plans.defaults import first_study_tickers
from tickerframe.sources.tables import load_tables


def _pair(studies: DataFrame, ticker_a: str | None, ticker_b: str | None) -> tuple[str, str]:
    if ticker_a is None or ticker_b is None:
        first = first_study_tickers(studies, "correlation", at_least=2)
        ticker_a, ticker_b = ticker_a or first[0], ticker_b or first[1]
    return ticker_a, ticker_b


def align_pair(spark: SparkSession, folder: str, ticker_a: str | None = None, ticker_b: str | None = None) -> DataFrame:
    """Two stored tickers' closes on shared dates; by default the first correlation study's first pair."""
    t = load_tables(spark, folder)
    return ops.align_pair(t.quote_lines, *_pair(t.studies, ticker_a, ticker_b))


def pair_correlation(spark: SparkSession, folder: str, ticker_a: str | None = None,
                     ticker_b: str | None = None) -> DataFrame:
    """n and Pearson correlation of two stored tickers' closes."""
    t = load_tables(spark, folder)
    return ops.pair_correlation(t.quote_lines, *_pair(t.studies, ticker_a, ticker_b))


def ticker_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return ops.ticker_pairs(load_tables(spark, folder).studies)


def correlation_studies(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return ops.correlation_studies(t.quote_lines, t.studies)


def adjusted_close_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Correlations of adjusted closes, so that splits and dividends don't pass for co-movement."""
    t = load_tables(spark, folder)
    return ops.correlation_studies(t.quote_lines, t.studies, "adj_close")


def return_correlations(spark: SparkSession, folder: str, price: str = "close") -> DataFrame:
    """Correlations of daily log returns instead of price levels."""
    t = load_tables(spark, folder)
    return ops.return_correlations(t.quote_lines, t.studies, price)


def list_pair_correlations(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return ops.list_pair_correlations(t.quote_lines, t.ticker_lists)


def list_change_correlations(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return ops.list_change_correlations(t.quote_lines, t.ticker_lists)


def rolling_pair_correlation(spark: SparkSession, folder: str, window: int = 60) -> DataFrame:
    t = load_tables(spark, folder)
    return ops.rolling_pair_correlation(t.quote_lines, t.studies, window)


def top_correlated_partners(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    t = load_tables(spark, folder)
    return ops.top_correlated_partners(t.quote_lines, t.ticker_lists, k)


def approx_pair_correlation_screen(spark: SparkSession, folder: str, min_corr: float = 0.8) -> DataFrame:
    """Stored ticker pairs whose closes correlate at least ``min_corr``, found through sketches."""
    return ops.approx_pair_correlation_screen(load_tables(spark, folder).quote_lines, min_corr=min_corr)


def correlation_job(spark: SparkSession, folder: str, dir: str = "store", tickers: list[str] | None = None) -> DataFrame:
    """The correlation entry point; by default the store and the first correlation study's tickers."""
    t = load_tables(spark, folder)
    if tickers is None:
        tickers = first_study_tickers(t.studies, "correlation")
    return jobs.correlation_job_frame(t.quote_lines, dir, tickers)
