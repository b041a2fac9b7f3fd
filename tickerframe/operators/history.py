"""What was known when, what is still missing, and where prices were split.

* ``quote_version_history`` keeps every version of a ticker-day as it landed, so
  that a study can use only what was known on a given day.
* ``point_in_time_studies`` reruns correlation studies on the versions known when they were requested.
* ``refetch_plan`` lists the trading days that runs asked for and no file quotes,
  as date ranges to fetch next.
* ``split_events`` finds jumps between raw and adjusted closes.

Windows run over one ticker-day's deliveries or one ticker's dates, sets that the
number of runs and the calendar bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerframe.functions import lines as L
from tickerframe.operators.correlation import study_pairs
from tickerframe.operators.ingest import first_per_date, run_bounds
from tickerframe.operators.series import stored_quotes
from tickerframe.session import materialized
from tickerframe.sources.quote_files import LANDING, parse_quote_lines, under

_VALUES = ["open", "high", "low", "close", "volume", "adj_close"]


def quote_version_history(quote_lines: DataFrame) -> DataFrame:
    """Every version of each landed ticker-day with the period in which it was the latest known.

    Files landed at the same instant count once (lowest path, then line). A delivery
    that repeats the values before it adds nothing; a return to older values is a new
    version. Columns: ticker, date, version, the quote's values, known_from, known_to.

    Lines are shuffled and sorted once, by ticker-day: picking one line of an instant and
    comparing a ticker-day's deliveries both work in that partition and order.
    """
    rows = parse_quote_lines(quote_lines.where(under(LANDING)), "landed_at").repartition("ticker", "date")
    deliveries = rows.groupBy("ticker", "date", "landed_at").agg(
        F.min(F.struct("file_path", "line_no", *_VALUES)).alias("b")
    ).select("ticker", "date", "landed_at", *[F.col(f"b.{c}").alias(c) for c in _VALUES])
    in_time = Window.partitionBy("ticker", "date").orderBy("landed_at")
    same = F.lag("landed_at").over(in_time).isNotNull()
    for c in _VALUES:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(in_time))
    return (
        deliveries.select("*", same.alias("same"))
        .where(~F.col("same"))
        .select(
            "ticker",
            "date",
            F.row_number().over(in_time).cast("int").alias("version"),
            *_VALUES,
            F.col("landed_at").alias("known_from"),
            F.lead("landed_at").over(in_time).alias("known_to"),
        )
    )


def _exact_correlation(x: str, y: str) -> Column:
    """Pearson correlation in a group of rows, null when fewer than 2 or a side is constant."""
    varied = (F.count("*") >= 2) & (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(varied, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def point_in_time_studies(quote_lines: DataFrame, studies: DataFrame) -> DataFrame:
    """Each correlation study's pairs on the closes known when it was requested, beside the latest closes of the same days.

    A day counts if both tickers had a version then. ``restated`` counts the days on which a close has changed since.
    Columns: study_id, pos_a, pos_b, ticker_a, ticker_b, n, corr_then, corr_now, restated.
    """
    asked = studies.where(F.col("kind") == "correlation")
    pairs = study_pairs(asked).join(asked.select("study_id", "requested_at"), "study_id")
    wanted = asked.select("requested_at", F.explode("tickers").alias("ticker")).distinct()
    landed = quote_lines.join(wanted.select(F.col("ticker").alias("wanted")).distinct(), L.ticker_of(F.col("file_path")) == F.col("wanted"), "left_semi")
    versions = quote_version_history(landed)
    now = F.max_by("close", "version").over(Window.partitionBy("ticker", "date"))
    versions = versions.select("ticker", "date", "known_from", "known_to", *[c.cast("double").alias(n) for n, c in (("then", F.col("close")), ("now", now))])
    held = (F.col("known_from") <= F.col("requested_at")) & (F.col("known_to").isNull() | (F.col("known_to") > F.col("requested_at")))
    known = materialized(versions.join(wanted, "ticker").where(held).select("requested_at", "ticker", "date", "then", "now"), "known-quotes")

    a, b = (known.select("requested_at", F.col("ticker").alias(f"ticker_{s}"), "date", F.col("then").alias(f"then_{s}"), F.col("now").alias(f"now_{s}")) for s in "ab")
    each = pairs.select("requested_at", "ticker_a", "ticker_b").distinct()
    both = each.join(a, ["requested_at", "ticker_a"]).join(b, ["requested_at", "ticker_b", "date"])
    found = both.groupBy("requested_at", "ticker_a", "ticker_b").agg(
        F.count("*").alias("n"),
        _exact_correlation("then_a", "then_b").alias("corr_then"),
        _exact_correlation("now_a", "now_b").alias("corr_now"),
        F.count_if((F.col("then_a") != F.col("now_a")) | (F.col("then_b") != F.col("now_b"))).alias("restated"),
    )
    zero = F.lit(0).cast("bigint")
    return pairs.join(found, ["requested_at", "ticker_a", "ticker_b"], "left").select(
        "study_id", "pos_a", "pos_b", "ticker_a", "ticker_b", F.coalesce("n", zero).alias("n"), "corr_then", "corr_now",
        F.coalesce("restated", zero).alias("restated"),
    )


def refetch_plan(quote_lines: DataFrame, fetch_runs: DataFrame, ticker_lists: DataFrame) -> DataFrame:
    """Per requested symbol, each unbroken stretch of trading days that was asked for and never quoted.

    A trading day is a date that any ticker quotes. Trading days are numbered, so a
    request becomes a range of numbers; overlapping requests of a symbol are merged
    before they are spread into days, which bounds the days by symbols times calendar.
    Columns: symbol, start_text, end_text (MM-dd-yyyy), missing_days, runs.
    """
    quoted = materialized(parse_quote_lines(quote_lines).select("ticker", "date").distinct(), "quoted-days")
    # One row per calendar day that has quotes: small enough to number in one task.
    days = materialized(
        quoted.select("date").distinct().select("date", F.row_number().over(Window.orderBy("date")).alias("day")),
        "trading-days",
    )
    first, last = days.agg(F.min("date"), F.max("date")).first()
    asked_days = F.sequence(F.greatest("start_date", F.lit(first).cast("date")), F.least("end_date", F.lit(last).cast("date")))
    runs = (
        run_bounds(fetch_runs)
        .where(F.col("bounds_ok") & (F.col("start_date") <= F.lit(last).cast("date")) & (F.col("end_date") >= F.lit(first).cast("date")))
        .select("run_id", "list_name", F.explode(asked_days).alias("date"))
        .join(days, "date")
        .groupBy("run_id", "list_name")
        .agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    )
    symbols = ticker_lists.select("list_name", F.btrim("symbol", F.lit(" \t\r\n")).alias("symbol")).where("symbol <> ''").distinct()
    asked = symbols.join(runs, "list_name").select("symbol", "run_id", "lo", "hi")

    by_start = Window.partitionBy("symbol").orderBy("lo", "hi")
    reached = F.max("hi").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    merged = (
        asked.select("symbol", "lo", "hi").distinct()
        .select("*", F.when(F.col("lo") <= reached, 0).otherwise(1).alias("opens"))
        .select("*", F.sum("opens").over(by_start.rowsBetween(Window.unboundedPreceding, 0)).alias("part"))
        .groupBy("symbol", "part")
        .agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    )
    missing = (
        merged.select("symbol", F.explode(F.sequence("lo", "hi")).alias("day"))
        .join(days, "day")
        .join(quoted.withColumnRenamed("ticker", "symbol"), ["symbol", "date"], "left_anti")
    )
    stretches = (
        missing.select("*", (F.col("day") - F.row_number().over(Window.partitionBy("symbol").orderBy("day"))).alias("part"))
        .groupBy("symbol", "part")
        .agg(
            F.min("date").alias("start"), F.max("date").alias("end"), F.count(F.lit(1)).alias("missing_days"),
            F.min("day").alias("from_day"), F.max("day").alias("to_day"),
        )
    )
    text = "MM-dd-yyyy"
    return (
        stretches.join(asked, "symbol")
        .where((F.col("lo") <= F.col("to_day")) & (F.col("hi") >= F.col("from_day")))
        .groupBy("symbol", "start", "end", "missing_days")
        .agg(F.countDistinct("run_id").alias("runs"))
        .select("symbol", F.date_format("start", text).alias("start_text"), F.date_format("end", text).alias("end_text"),
                "missing_days", "runs")
    )


def split_events(quote_lines: DataFrame, min_jump: float = 0.01) -> DataFrame:
    """Stored ticker-days where close / adjusted close jumps by more than ``min_jump`` against the day before.

    ``factor`` is near 2 for a 2-for-1 split and near 0.1 for a 1-for-10 consolidation;
    large dividends appear as factors slightly above 1. Days without positive prices are skipped.
    """
    rows = first_per_date(stored_quotes(quote_lines).where("close > 0 AND adj_close > 0"), ["close", "adj_close"])
    ratios = rows.select("ticker", "date", (F.col("close").cast("double") / F.col("adj_close").cast("double")).alias("ratio"))
    w = Window.partitionBy("ticker").orderBy("date")
    steps = ratios.select(
        "ticker", "date", F.lag("date").over(w).alias("prev_date"), F.lag("ratio").over(w).alias("prev_ratio"), "ratio"
    ).withColumn("factor", F.col("prev_ratio") / F.col("ratio"))
    return steps.where((F.col("factor") > 1 + min_jump) | (F.col("factor") < 1 / (1 + min_jump)))
