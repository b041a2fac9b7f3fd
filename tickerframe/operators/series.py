"""Panels of daily values keyed by (date, ticker), and the simple transforms over them.

All operators here are narrow (projections and filters over parsed lines)
except where noted, so Catalyst fuses them with the scan and pushes the
``file_path`` prefix filter into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerframe.functions import lines as L
from tickerframe.functions.dates import DEFAULT_END, DEFAULT_START, epoch_day, month_first_literal
from tickerframe.sources.quote_files import LANDING, STORE, parse_quote_lines, under


def stored_quotes(quote_lines: DataFrame) -> DataFrame:
    """Valid lines of ``store/`` files as typed quotes; repeats kept."""
    return parse_quote_lines(quote_lines.where(under(STORE)))


def landed_quotes(quote_lines: DataFrame) -> DataFrame:
    """Valid lines of ``landing/`` files as typed quotes; repeats kept."""
    return parse_quote_lines(quote_lines.where(under(LANDING)))


def close_by_date(quote_lines: DataFrame) -> DataFrame:
    """Stored closes keyed by (date, ticker): the input of the correlation job."""
    return stored_quotes(quote_lines).select("date", "ticker", "close")


def close_volume_by_date(quote_lines: DataFrame) -> DataFrame:
    """Stored close and volume keyed by (date, ticker)."""
    return stored_quotes(quote_lines).select("date", "ticker", "close", "volume")


def close_by_epoch_day(quote_lines: DataFrame) -> DataFrame:
    """Stored closes keyed by (epoch day, ticker)."""
    return stored_quotes(quote_lines).select(epoch_day(F.col("date")).alias("epoch_day"), "ticker", "close")


def change_by_epoch_day(quote_lines: DataFrame) -> DataFrame:
    """Stored changes as written, keyed by (epoch day, ticker): the backtest's input."""
    return stored_quotes(quote_lines).select(epoch_day(F.col("date")).alias("epoch_day"), "ticker", "change")


def epoch_days(quote_lines: DataFrame) -> DataFrame:
    """Every distinct valid quote date of any file with its epoch day."""
    return (
        parse_quote_lines(quote_lines)
        .select("date")
        .distinct()
        .select("date", epoch_day(F.col("date")).alias("epoch_day"))
    )


def match_ticker(quote_lines: DataFrame, pattern: str) -> DataFrame:
    """Stored quotes of every ticker containing ``pattern`` (case-sensitive); folders never match."""
    rows = stored_quotes(quote_lines)
    return rows.where(F.col("ticker").contains(pattern)).select("ticker", "date", "close")


def ticker_series(quote_lines: DataFrame, pattern: str, value: str = "close") -> DataFrame:
    """Stored values of tickers matching ``pattern`` as a bare (date, value) series.

    ``value`` is ``close`` or ``change``. Rows of several matching tickers pool.
    """
    if value not in ("close", "change"):
        raise ValueError("value must be 'close' or 'change'")
    rows = stored_quotes(quote_lines)
    return rows.where(F.col("ticker").contains(pattern)).select("date", F.col(value).alias("value"))


def quotes_in_range(quote_lines: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Stored quotes dated between two month-first bounds, both inclusive.

    A bound that is not a real date raises ``ValueError``.
    """
    lo, hi = F.lit(month_first_literal(start)).cast("date"), F.lit(month_first_literal(end)).cast("date")
    return (
        stored_quotes(quote_lines)
        .where(F.col("date").between(lo, hi))
        .select("ticker", "date", "open", "high", "low", "close", "volume", "adj_close", "change")
    )


def select_universe(quote_lines: DataFrame, ticker_lists: DataFrame, list_name: str) -> DataFrame:
    """Stored quotes of exactly the symbols a ticker list names (raw lines, exact match).

    A left-semi join, so a symbol listed twice never duplicates rows; the list
    side is one list's lines and is broadcast by the planner when small.
    """
    symbols = ticker_lists.where(F.col("list_name") == list_name).select(F.col("symbol").alias("ticker"))
    return stored_quotes(quote_lines).join(symbols, "ticker", "left_semi").select("ticker", "date", "close", "volume")


def shift_back(quote_lines: DataFrame) -> DataFrame:
    """Stored changes moved back one calendar day (a Monday's change lands on Sunday)."""
    return (
        stored_quotes(quote_lines)
        .where(F.col("change").isNotNull())
        .select("ticker", F.date_sub("date", 1).alias("date"), "change")
    )


def direction_label(quote_lines: DataFrame) -> DataFrame:
    """1.0 for a stored day whose change is strictly positive, else 0.0."""
    return (
        stored_quotes(quote_lines)
        .where(F.col("change").isNotNull())
        .select("ticker", "date", F.when(F.col("change") > 0, 1.0).otherwise(0.0).alias("label"))
    )


def change_to_next_newer(rows: DataFrame, group: list[str]) -> DataFrame:
    """Close minus the close of the nearest strictly newer date within ``group``.

    ``rows`` holds one row per distinct line (group columns, line_no, date,
    close). The newer close is that date's lowest line_no; the newest date gets
    0. One ordered pass per group (a file: bounded by its length): lines sorted
    newest date first, lowest line first within a date, mark each date's first
    line; the newer close is then the last marked close among strictly newer
    dates, a running frame.
    """
    day = F.unix_date("date")
    by_line = Window.partitionBy(*group).orderBy(day.desc(), F.col("line_no"))
    newer_days = Window.partitionBy(*group).orderBy(day.desc()).rangeBetween(Window.unboundedPreceding, -1)
    marked = rows.withColumn(
        "date_first_close",
        F.when(F.coalesce(F.lag(day).over(by_line) != day, F.lit(True)), F.col("close")),
    )
    return marked.withColumn(
        "expected_change",
        F.coalesce(
            F.col("close") - F.last("date_first_close", ignorenulls=True).over(newer_days), F.lit(0)
        ).cast(L.PRICE_TYPE),
    ).drop("date_first_close")


def close_change(quote_lines: DataFrame) -> DataFrame:
    """For each distinct landed line, its close minus the next newer date's close in the same file.

    Physical line order does not matter: dates order the file.
    """
    rows = landed_quotes(quote_lines).select("file_path", "line_no", "date", "close").distinct()
    return change_to_next_newer(rows, ["file_path"]).select(
        "file_path", "line_no", "date", "close", F.col("expected_change").alias("change")
    )


def stored_change_audit(quote_lines: DataFrame) -> DataFrame:
    """Stored lines whose eighth field is missing or differs from the change their closes imply."""
    rows = (
        stored_quotes(quote_lines)
        .select("file_path", "line_no", "ticker", "date", "close", F.col("change").alias("stored_change"))
        .distinct()
    )
    return (
        change_to_next_newer(rows, ["file_path"])
        .where(F.col("stored_change").isNull() | (F.col("stored_change") != F.col("expected_change")))
        .select("file_path", "line_no", "ticker", "date", "stored_change", "expected_change")
    )
