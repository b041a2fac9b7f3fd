"""Ingest: from landed fetch-run files to the per-ticker quote store.

A fetch run lands one file per symbol in its ``out_dir``. Rebuilding the store
means: per ticker, the file of the latest run (greatest ``started_at``, then
``run_id``) replaces the stored history, restricted to the run's requested
range, one row per date (lowest line wins), with the close-to-close change
recomputed in the stored sign (this close minus the next newer day's close).

Scale notes: files are resolved to runs on the *distinct file list*, not on
lines; the latest file per ticker is a partially aggregated ``max`` over that
list; duplicates per (ticker, date) collapse with a partially aggregated
``min`` before any shuffle by ticker. The only per-ticker window runs over
distinct dates, a set bounded by the calendar rather than by data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerframe.functions import lines as L
from tickerframe.functions.dates import month_first_date
from tickerframe.session import materialized
from tickerframe.sources.quote_files import STORE, parse_quote_lines, parse_with_line, under

STORE_COLUMNS = ["ticker", "date", "open", "high", "low", "close", "volume", "adj_close", "change", "source"]
_PRICES = ["open", "high", "low", "close", "volume", "adj_close"]


def run_bounds(fetch_runs: DataFrame) -> DataFrame:
    """Runs with parsed bounds.

    Adds start_date, end_date (null unless a real MM-dd-yyyy date), dates_real
    (both parse) and bounds_ok (both parse and start <= end); ``out_dir`` loses
    any trailing slash.
    """
    start, end = month_first_date(F.col("start_text")), month_first_date(F.col("end_text"))
    return fetch_runs.select(
        "run_id",
        "list_name",
        F.regexp_replace("out_dir", "/+$", "").alias("out_dir"),
        "started_at",
        "start_text",
        "end_text",
        start.alias("start_date"),
        end.alias("end_date"),
    ).select(
        "*",
        (F.col("start_date").isNotNull() & F.col("end_date").isNotNull()).alias("dates_real"),
        F.coalesce(F.col("start_date") <= F.col("end_date"), F.lit(False)).alias("bounds_ok"),
    )


def normalize_run_dates(fetch_runs: DataFrame) -> DataFrame:
    """Each run's month-first bounds as dates, and whether they form a usable range."""
    return run_bounds(fetch_runs).select("run_id", "start_date", "end_date", "bounds_ok")


def quote_files(quote_lines: DataFrame) -> DataFrame:
    """One row per distinct file: file_path, ticker, earliest landed_at."""
    return (
        quote_lines.groupBy("file_path")
        .agg(F.min("landed_at").alias("landed_at"))
        .select("file_path", L.ticker_of(F.col("file_path")).alias("ticker"), "landed_at")
    )


def file_runs(files: DataFrame, runs: DataFrame) -> DataFrame:
    """Attach each file to the run whose ``out_dir`` contains it (at any depth).

    Every proper folder prefix of a path is an equi-join candidate for
    ``out_dir``, so the match is a hash join rather than a prefix scan of runs.
    """
    prefixes = F.expr(
        """
        CASE WHEN size(split(file_path, '/')) >= 2 THEN
          transform(sequence(1, size(split(file_path, '/')) - 1), i -> array_join(slice(split(file_path, '/'), 1, i), '/'))
        ELSE array() END
        """
    )
    return files.select("*", F.explode(prefixes).alias("out_dir")).join(runs, "out_dir").drop("out_dir")


def store_sources(quote_lines: DataFrame, fetch_runs: DataFrame, since=None) -> DataFrame:
    """The files that the rebuilt store comes from: the landed file of each ticker's latest eligible run, else its stored files.

    Eligible runs have real month-first bounds (and started after ``since`` when
    given). Columns: ticker, file_path, run_id, started_at, start_date, end_date; the last four are null
    for stored files. The table has about one row per ticker and is written once, so the planner
    knows its size, and broadcasts it (so that lines are filtered where they are read) only if that is small.
    """
    runs = run_bounds(fetch_runs).where("dates_real")
    if since is not None:
        runs = runs.where(F.col("started_at") > F.lit(since).cast("timestamp"))
    run = ["run_id", "started_at", "start_date", "end_date"]
    files = materialized(quote_files(quote_lines).drop("landed_at"), "files")
    landed = file_runs(files, runs).groupBy("ticker").agg(F.max(F.struct("started_at", "run_id", "file_path", "start_date", "end_date")).alias("b"))
    landed = landed.select("ticker", "b.file_path", *[f"b.{c}" for c in run])
    stored = files.where(under(STORE)).join(landed.select("ticker"), "ticker", "left_anti")
    stored = stored.select("ticker", "file_path", *[F.lit(None).cast(landed.schema[c].dataType).alias(c) for c in run])
    return materialized(landed.unionByName(stored), "store-sources")


def first_per_date(rows: DataFrame, extra: list[str]) -> DataFrame:
    """One row per (ticker, date): the lowest line_no (then file_path) wins."""
    best = rows.groupBy("ticker", "date").agg(F.min(F.struct("line_no", "file_path", *extra)).alias("b"))
    return best.select("ticker", "date", *[F.col(f"b.{c}").alias(c) for c in ("line_no", "file_path", *extra)])


def with_stored_sign_change(rows: DataFrame) -> DataFrame:
    """Add ``change`` = close minus the next newer date's close per ticker; the newest gets 0.

    ``rows`` must hold one row per (ticker, date).
    """
    w = Window.partitionBy("ticker").orderBy("date")
    return rows.withColumn(
        "change", F.coalesce(F.col("close") - F.lead("close").over(w), F.lit(0)).cast(L.PRICE_TYPE)
    )


def rebuild_store_lines(quote_lines: DataFrame, sources: DataFrame) -> DataFrame:
    """The store rebuilt from ``sources`` with each row's source ``line`` text, for writers.

    Columns: STORE_COLUMNS + line. A ticker whose latest file keeps no row in
    range has no rows at all: its file still replaces the stored one. Landed and stored
    lines are read together, and only those of the sources are parsed; only stored rows keep the change of their line.
    """
    picked = sources.select("file_path", "start_date", "end_date", F.col("run_id").isNotNull().alias("landed"))
    rows = (
        parse_with_line(quote_lines.join(picked, "file_path"), "start_date", "end_date", "landed")
        .where(~F.col("landed") | F.col("date").between(F.col("start_date"), F.col("end_date")))
        .withColumnRenamed("change", "stored_change")
    )
    best = with_stored_sign_change(first_per_date(rows, [*_PRICES, "line", "landed", "stored_change"]))
    change = F.when(F.col("landed"), F.col("change")).otherwise(F.col("stored_change")).alias("change")
    return best.select(*STORE_COLUMNS[:-2], change, F.col("file_path").alias("source"), "line")


def rebuild_store(quote_lines: DataFrame, fetch_runs: DataFrame, since=None) -> DataFrame:
    """The per-ticker quote store rebuilt from landed runs (see module doc)."""
    return rebuild_store_lines(quote_lines, store_sources(quote_lines, fetch_runs, since)).select(*STORE_COLUMNS)


def stored_first_per_date(quote_lines: DataFrame) -> DataFrame:
    """The current store as it is: valid stored lines, one per (ticker, date), lowest line_no winning."""
    stored = parse_quote_lines(quote_lines.where(under(STORE)))
    return first_per_date(stored, [*_PRICES, "change"]).select(
        *STORE_COLUMNS[:-1], F.col("file_path").alias("source")
    )


_VERSION = ["tier", "started_at", "run_id", "rank"]


def history_candidates(quote_lines: DataFrame, fetch_runs: DataFrame) -> DataFrame:
    """Every valid quote that may enter the history, with what decides between two of a day.

    ``tier`` is 1 for lines within the range of the run that landed them, 0 for stored lines; ``rank`` is the
    negative line number. Landed and stored lines are read together.
    """
    runs = run_bounds(fetch_runs).where("dates_real")
    files = materialized(quote_files(quote_lines).drop("landed_at", "ticker"), "files")
    run = ["run_id", "started_at", "start_date", "end_date"]
    known = file_runs(files, runs).select("file_path", *run)
    stored = files.where(under(STORE)).select("file_path", *[F.lit(None).cast(known.schema[c].dataType).alias(c) for c in run])
    return (
        parse_quote_lines(quote_lines)
        .join(materialized(known.unionByName(stored), "run-files"), "file_path")
        .where(F.col("run_id").isNull() | F.col("date").between(F.col("start_date"), F.col("end_date")))
        .select(
            "ticker", "date", F.when(F.col("run_id").isNull(), 0).otherwise(1).alias("tier"), "started_at", "run_id",
            (-F.col("line_no")).alias("rank"), *_PRICES,
        )
    )


def best_per_date(candidates: DataFrame) -> DataFrame:
    """The candidate of each ticker and date with the greatest tier, run start, run and rank.

    One grouped ``max`` over a struct, so it is a single partially aggregated
    shuffle on (ticker, date) with no window and no join back.
    """
    best = candidates.groupBy("ticker", "date").agg(F.max(F.struct(*_VERSION, *_PRICES)).alias("b"))
    return best.select("ticker", "date", *[f"b.{c}" for c in (*_VERSION, *_PRICES)])


def quote_history_merge(quote_lines: DataFrame, fetch_runs: DataFrame) -> DataFrame:
    """One best quote per (ticker, date): from the latest run that delivered it in range, else the store."""
    return best_per_date(history_candidates(quote_lines, fetch_runs)).select("ticker", "date", *_PRICES, "run_id")


def history_gaps(quote_lines: DataFrame, fetch_runs: DataFrame, max_days: int = 4) -> DataFrame:
    """Consecutive dates of each ticker's merged history more than ``max_days`` apart."""
    merged = quote_history_merge(quote_lines, fetch_runs).select("ticker", "date")
    w = Window.partitionBy("ticker").orderBy("date")
    steps = merged.select("ticker", F.lag("date").over(w).alias("prev_date"), F.col("date").alias("next_date"))
    return (
        steps.where(F.col("prev_date").isNotNull())
        .select("ticker", "prev_date", "next_date", F.datediff("next_date", "prev_date").alias("gap_days"))
        .where(F.col("gap_days") > max_days)
    )


def period_bars(quote_lines: DataFrame, fetch_runs: DataFrame) -> DataFrame:
    """Weekly (from Monday) and monthly price bars of each ticker's merged history.

    A bar opens with its first quoted day and closes with its last. Columns: ticker, period, start_date, open, high, low,
    close, adj_close, volume, days.
    """
    starts = [F.struct(F.lit(p).alias("period"), F.trunc("date", p).alias("start_date")) for p in ("week", "month")]
    days = quote_history_merge(quote_lines, fetch_runs).withColumn("bar", F.explode(F.array(*starts)))
    bars = days.groupBy("ticker", "bar.period", "bar.start_date").agg(
        F.min_by("open", "date").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", "date").alias("close"), F.max_by("adj_close", "date").alias("adj_close"),
        F.sum("volume").alias("volume"), F.count("*").alias("days"),
    )
    return bars


def store_upsert_diff(quote_lines: DataFrame, fetch_runs: DataFrame) -> DataFrame:
    """Per ticker, how many days a full rebuild would insert, update, delete or leave alone."""
    cols = [*_PRICES, "change"]
    old = stored_first_per_date(quote_lines).select("ticker", "date", *[F.col(c).alias(f"old_{c}") for c in cols], F.lit(True).alias("in_old"))
    new = rebuild_store(quote_lines, fetch_runs).select("ticker", "date", *[F.col(c).alias(f"new_{c}") for c in cols], F.lit(True).alias("in_new"))
    both = old.join(new, ["ticker", "date"], "full")
    same = F.lit(True)
    for c in cols:
        same = same & F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
    kind = (
        F.when(F.col("in_old").isNull(), "inserted")
        .when(F.col("in_new").isNull(), "deleted")
        .when(same, "unchanged")
        .otherwise("updated")
    )
    tagged = both.select("ticker", kind.alias("kind"))
    return tagged.groupBy("ticker").agg(
        *[F.count(F.when(F.col("kind") == k, 1)).alias(k) for k in ("inserted", "updated", "deleted", "unchanged")]
    )


def requested_lines(fetch_runs: DataFrame, ticker_lists: DataFrame) -> DataFrame:
    """Each run's requested list lines (not blank after trimming), symbol kept exactly as written."""
    lines = ticker_lists.where(F.btrim("symbol", F.lit(" \t\r\n")) != "")
    runs = fetch_runs.select("run_id", "list_name", F.regexp_replace("out_dir", "/+$", "").alias("out_dir"))
    return runs.join(lines, "list_name").select("run_id", "out_dir", "line_no", "symbol")


def missing_tickers(fetch_runs: DataFrame, ticker_lists: DataFrame, quote_lines: DataFrame) -> DataFrame:
    """Requested list lines of each run that landed no file (exact ``out_dir/symbol`` path)."""
    paths = quote_lines.select("file_path").distinct()
    wanted = requested_lines(fetch_runs, ticker_lists).withColumn(
        "file_path", F.concat(F.col("out_dir"), F.lit("/"), F.col("symbol"))
    )
    return wanted.join(paths, "file_path", "left_anti").select("run_id", "line_no", "symbol")


def run_report(fetch_runs: DataFrame, ticker_lists: DataFrame, quote_lines: DataFrame) -> DataFrame:
    """One line per run: usable range, requested and missing symbols, files, valid/bad/out-of-range lines."""
    runs = run_bounds(fetch_runs)
    wanted = requested_lines(fetch_runs, ticker_lists).withColumn(
        "file_path", F.concat(F.col("out_dir"), F.lit("/"), F.col("symbol"))
    )
    paths = quote_lines.select("file_path").distinct()
    landed_flag = wanted.join(paths.withColumn("found", F.lit(True)), "file_path", "left")
    asked = landed_flag.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("requested"), F.count(F.when(F.col("found").isNull(), 1)).alias("missing")
    )
    file_map = materialized(file_runs(
        quote_files(quote_lines).drop("landed_at", "ticker"),
        runs.select("run_id", "out_dir", "start_date", "end_date", "dates_real"),
    ), "run-files")
    line = L.strip_cr(F.col("value"))
    # Lines are classified where they are read: only flags and dates are shuffled.
    classified = quote_lines.join(file_map.select("file_path"), "file_path", "left_semi").select(
        "file_path",
        "line_no",
        L.is_header(line).alias("header"),
        L.is_valid(line).alias("valid"),
        L.field_date(line).alias("date"),
    ).distinct()
    outside = (F.col("date") < F.col("start_date")) | (F.col("date") > F.col("end_date"))
    per_run_lines = classified.join(file_map, "file_path").groupBy("run_id").agg(
        F.count(F.when(F.col("valid"), 1)).alias("valid_lines"),
        F.count(F.when(~F.col("valid") & ~F.col("header"), 1)).alias("bad_lines"),
        F.count(F.when(F.col("valid") & F.col("dates_real") & outside, 1)).alias("out_of_range"),
    )
    per_run_files = file_map.groupBy("run_id").agg(F.countDistinct("file_path").alias("files"))
    per_run = per_run_files.join(per_run_lines, "run_id", "left")
    return (
        runs.select("run_id", "bounds_ok", "dates_real")
        .join(asked, "run_id", "left")
        .join(per_run, "run_id", "left")
        .select(
            "run_id",
            "bounds_ok",
            F.coalesce("requested", F.lit(0)).cast("bigint").alias("requested"),
            F.coalesce("missing", F.lit(0)).cast("bigint").alias("missing"),
            F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
            F.coalesce("valid_lines", F.lit(0)).cast("bigint").alias("valid_lines"),
            F.coalesce("bad_lines", F.lit(0)).cast("bigint").alias("bad_lines"),
            F.when(F.col("dates_real"), F.coalesce("out_of_range", F.lit(0))).cast("bigint").alias("out_of_range"),
        )
    )
