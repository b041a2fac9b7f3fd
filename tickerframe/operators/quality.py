"""Data-quality and freshness reports over quote files, runs and studies.

Each report is one or two grouped aggregates. Repeated deliveries are removed
with a partially aggregated group-by on (file_path, line_no) before anything
is shuffled by file or ticker, so a file delivered many times costs no more
than once past the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerframe.functions import lines as L
from tickerframe.operators.ingest import file_runs, quote_files, run_bounds
from tickerframe.operators.series import landed_quotes, stored_quotes
from tickerframe.sources.quote_files import LANDING, STORE, parse_quote_lines, under


def landed_file_inventory(quote_lines: DataFrame) -> DataFrame:
    """One row per quote file: ticker, first landing, deliveries, line counts, date span, field count."""
    line = L.strip_cr(F.col("value"))
    valid = L.is_valid(line)
    # Lines are classified where they are read: only flags, dates and counts are shuffled.
    tagged = quote_lines.select(
        "file_path",
        "line_no",
        "landed_at",
        L.is_header(line).alias("header"),
        valid.alias("valid"),
        F.when(valid, L.field_date(line)).alias("date"),
        F.when(valid, F.size(L.fields(line))).alias("n_fields"),
    )
    tagged = tagged.groupBy("file_path", "line_no", "header", "valid", "date", "n_fields").agg(
        F.min("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("copies")
    )
    return tagged.groupBy("file_path").agg(
        F.min("landed_at").alias("landed_at"),
        F.coalesce(F.sum(F.when(F.col("line_no") == 1, F.col("copies"))), F.lit(0)).cast("bigint").alias("deliveries"),
        F.max("line_no").cast("int").alias("lines"),
        F.count(F.when(F.col("header"), 1)).alias("headers"),
        F.count(F.when(F.col("valid"), 1)).alias("valid_lines"),
        F.count(F.when(~F.col("valid") & ~F.col("header"), 1)).alias("bad_lines"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.max("n_fields").cast("int").alias("fields"),
    ).select(
        "file_path",
        L.ticker_of(F.col("file_path")).alias("ticker"),
        "landed_at",
        "deliveries",
        "lines",
        "headers",
        "valid_lines",
        "bad_lines",
        "first_date",
        "last_date",
        "fields",
    )


def ohlc_violations(quote_lines: DataFrame) -> DataFrame:
    """Distinct valid lines whose prices contradict each other or are negative."""
    rows = parse_quote_lines(quote_lines)
    o, h, lo, c = (F.col(x) for x in ("open", "high", "low", "close"))
    negative = (o < 0) | (h < 0) | (lo < 0) | (c < 0) | (F.col("volume") < 0) | (F.col("adj_close") < 0)
    bad = (lo > h) | (o < lo) | (o > h) | (c < lo) | (c > h) | negative
    return rows.where(bad).select("file_path", "line_no", "ticker", "date", "open", "high", "low", "close").distinct()


def quote_restatements(quote_lines: DataFrame) -> DataFrame:
    """Ticker-days whose landed files disagree on the close (numerically).

    Each file's day is reduced to its closes first, so files are only counted, and no task keeps their paths in memory.
    """
    by_file = landed_quotes(quote_lines).groupBy("file_path", "date").agg(F.collect_set("close").alias("closes"))
    by_day = by_file.groupBy(L.ticker_of(F.col("file_path")).alias("ticker"), "date").agg(
        F.count(F.lit(1)).alias("files"), F.array_distinct(F.flatten(F.collect_set("closes"))).alias("closes")
    )
    return by_day.where(F.size("closes") >= 2).select(
        "ticker",
        "date",
        "files",
        F.size("closes").cast("bigint").alias("closes"),
        F.array_min("closes").alias("min_close"),
        F.array_max("closes").alias("max_close"),
    )


def stale_store_files(quote_lines: DataFrame, max_days: int = 30) -> DataFrame:
    """Stored tickers whose last stored day trails their newest landed day by more than ``max_days``."""
    rows = parse_quote_lines(quote_lines.where(under(STORE) | under(LANDING)))
    last = rows.groupBy("ticker").agg(
        F.max(F.when(F.col("file_path").startswith(STORE + "/"), F.col("date"))).alias("store_last"),
        F.max(F.when(F.col("file_path").startswith(LANDING + "/"), F.col("date"))).alias("landed_last"),
    )
    return (
        last.where(F.col("store_last").isNotNull() & F.col("landed_last").isNotNull())
        .select("ticker", "store_last", "landed_last", F.datediff("landed_last", "store_last").alias("lag_days"))
        .where(F.col("lag_days") > max_days)
    )


def store_catalog(quote_lines: DataFrame) -> DataFrame:
    """One row per stored ticker: when written, how many distinct valid quotes, their span and last close."""
    stored = quote_lines.where(under(STORE))
    written = stored.groupBy(L.ticker_of(F.col("file_path")).alias("ticker")).agg(
        F.max("landed_at").alias("written_at")
    )
    rows = parse_quote_lines(stored).select("file_path", "line_no", "ticker", "date", "close").distinct()
    stats = rows.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("quotes"),
        F.min("date").alias("first_date"),
        F.max(F.struct(F.col("date"), (-F.col("line_no")).alias("neg_line"), F.col("close"))).alias("last"),
    )
    return written.join(stats, "ticker", "left").select(
        "ticker",
        "written_at",
        F.coalesce("quotes", F.lit(0)).cast("bigint").alias("quotes"),
        "first_date",
        F.col("last.date").alias("last_date"),
        F.col("last.close").alias("last_close"),
    )


def late_files(quote_lines: DataFrame, fetch_runs: DataFrame, lag_seconds: int = 86400) -> DataFrame:
    """Landed files that arrived at least ``lag_seconds`` after their run started.

    ``newer_run`` flags a file overtaken by a later-started run of the same
    ticker whose file landed earlier: replaying late files blindly would then
    overwrite newer data. The per-ticker window orders that ticker's files
    (one per run), not its lines.
    """
    runs = run_bounds(fetch_runs).select("run_id", "out_dir", "started_at")
    files = file_runs(quote_files(quote_lines.where(~under(STORE))), runs)
    started_us = F.unix_micros("started_at")
    # Latest start first: runs that started strictly later form a growing frame.
    later = Window.partitionBy("ticker").orderBy(started_us.desc()).rangeBetween(Window.unboundedPreceding, -1)
    lag = F.floor((F.unix_micros("landed_at") - started_us) / F.lit(1_000_000)).cast("bigint")
    return (
        files.select(
            "file_path",
            "run_id",
            "ticker",
            "landed_at",
            lag.alias("lag_seconds"),
            F.coalesce(F.min("landed_at").over(later) < F.col("landed_at"), F.lit(False)).alias("newer_run"),
        )
        .where(F.col("lag_seconds") >= lag_seconds)
    )


def study_validation(quote_lines: DataFrame, studies: DataFrame) -> DataFrame:
    """Check each study: enough tickers, and a stored file with valid lines for every symbol."""
    known = stored_quotes(quote_lines).select("ticker").distinct().withColumn("known", F.lit(True))
    symbols = studies.select("study_id", F.explode(F.array_distinct("tickers")).alias("ticker"))
    unknown = (
        symbols.join(known, "ticker", "left")
        .groupBy("study_id")
        .agg(F.count(F.when(F.col("known").isNull(), 1)).cast("int").alias("unknown"))
    )
    base = studies.select(
        "study_id",
        "kind",
        F.size("tickers").cast("int").alias("n_tickers"),
        F.size(F.array_distinct("tickers")).cast("int").alias("n_distinct"),
    )
    out = base.join(unknown, "study_id", "left").withColumn("unknown", F.coalesce("unknown", F.lit(0)))
    status = (
        F.when(F.col("n_tickers") < 2, "too_few_tickers").when(F.col("unknown") > 0, "unknown_ticker").otherwise("ok")
    )
    return out.select("study_id", "kind", "n_tickers", "n_distinct", "unknown", status.alias("status"))


def approx_landed_days(quote_lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per ticker: an HyperLogLog++ estimate of its distinct landed days, and its exact landed line count."""
    return (
        landed_quotes(quote_lines)
        .groupBy("ticker")
        .agg(F.approx_count_distinct("date", rsd).alias("days"), F.count(F.lit(1)).alias("lines"))
    )


def change_quantiles_approx(quote_lines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per stored ticker: 1st, 50th and 99th percentile of its daily change, from a mergeable sketch."""
    rows = stored_quotes(quote_lines).where(F.col("change").isNotNull())
    q = F.percentile_approx(F.col("change").cast("double"), [0.01, 0.5, 0.99], accuracy)
    return (
        rows.groupBy("ticker")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("ticker", "n", F.col("q")[0].alias("p01"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p99"))
    )
