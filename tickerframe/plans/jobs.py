"""End-to-end jobs: the correlation and backtest entry points, the ingest, and the scheduled chains.

The ``*_frame`` functions are lazy compositions returning a DataFrame. The
``run_*`` functions perform a job's durable steps (partitioned writes,
quarantine and report tables, a commit log) so that a job stopped halfway can
be run again and ends with the same output, never applying anything twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerframe.durable import finish_replacing, mark_of, overwrite_partitions, read_log, replace_partitions, set_mark
from tickerframe.functions import lines as L
from tickerframe.functions.dates import DEFAULT_END, DEFAULT_START, month_first_literal
from tickerframe.operators.backtest import backtest, folder_series, next_day_signals, svm_requests
from tickerframe.operators.correlation import correlate_pairs, study_pairs
from tickerframe.operators.ingest import (
    STORE_COLUMNS,
    best_per_date,
    first_per_date,
    history_candidates,
    missing_tickers,
    rebuild_store,
    rebuild_store_lines,
    store_sources,
    stored_first_per_date,
    with_stored_sign_change,
)
from tickerframe.session import materialized
from tickerframe.sources.quote_files import parse_quote_lines, parse_with_line, quarantine_bad_lines, under

_PRICES = ["open", "high", "low", "close", "volume", "adj_close"]
_PRICE_TYPES = "open decimal(18,4), high decimal(18,4), low decimal(18,4), close decimal(18,4), volume double, adj_close decimal(18,4)"
BAD_LINES = "file_path string, line_no int, ticker string, line string, reason string"
DELIVERIES = "file_path string, landed_at timestamp"
APPLIED = "run_id bigint, ticker string, file_path string, applied_at timestamp"
HISTORY = f"ticker string, date date, tier int, started_at timestamp, run_id bigint, rank int, {_PRICE_TYPES}"
SIGNALS = "study_id bigint, status string, target string, as_of date, n_train bigint, margin double, buy boolean"
RESULTS = (
    "study_id bigint, status string, n_train bigint, n_test bigint, n_buys bigint, total_pnl double, auc double, "
    "weights array<double>"
)


def _request(spark: SparkSession, tickers: list[str]) -> DataFrame:
    return spark.createDataFrame([(0, list(tickers))], "study_id bigint, tickers array<string>")


def correlation_job_frame(quote_lines: DataFrame, folder: str, tickers: list[str]) -> DataFrame:
    """Closing-price correlation of every position pair of ``tickers`` over the files in ``folder``.

    Tickers match file base names exactly, so folder names never match. The
    folder is scanned once for all pairs. Columns: pos_a, pos_b, ticker_a, ticker_b, n, corr.
    """
    spark = quote_lines.sparkSession
    pairs = study_pairs(_request(spark, tickers))
    rows = parse_quote_lines(quote_lines.where(under(folder))).select("ticker", "date", "close")
    return correlate_pairs(pairs, rows, "close").select("pos_a", "pos_b", "ticker_a", "ticker_b", "n", "corr")


def svm_backtest_job_frame(quote_lines: DataFrame, folder: str, tickers: list[str],
                           decisions_dir: str | None = None) -> DataFrame:
    """Backtest ``tickers`` (target first) on the files in ``folder``; one result row.

    A requested ticker with a 7-field line (no stored change) makes the status
    ``missing_change``; otherwise the study rules apply.
    """
    spark = quote_lines.sparkSession
    requested = spark.createDataFrame([(t,) for t in dict.fromkeys(tickers)] or [("",)], "ticker string")
    series = materialized(folder_series(quote_lines, folder).join(requested, "ticker", "left_semi"), "changes")
    lacking = (
        series.where(F.col("change").isNull())
        .select(F.lit(0).cast("bigint").alias("study_id"))
        .distinct()
        .withColumn("missing_change", F.lit(True))
    )
    result = backtest(_request(spark, tickers), series.where(F.col("change").isNotNull()), ["study_id"],
                      decisions_dir=decisions_dir)
    flagged = result.join(lacking, "study_id", "left").select(
        F.when(F.col("missing_change"), "missing_change").otherwise(F.col("status")).alias("status"),
        *[F.when(F.col("missing_change").isNull(), F.col(c)).alias(c) for c in
          ("n_train", "n_test", "n_buys", "total_pnl", "auc", "weights")],
    )
    return flagged


def run_svm_backtest(quote_lines: DataFrame, folder: str, tickers: list[str], out_dir: str) -> DataFrame:
    """Backtest ``tickers`` and log it: ``decisions/`` has each holdout day, ``result/`` the summary with its AUC."""
    result = svm_backtest_job_frame(quote_lines, folder, tickers, f"{out_dir}/decisions")
    result.write.mode("overwrite").parquet(f"{out_dir}/result")
    return quote_lines.sparkSession.read.schema(result.schema).parquet(f"{out_dir}/result")


def ingest_run_frame(quote_lines: DataFrame, ticker_lists: DataFrame, folder: str, list_name: str,
                     start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """8-field quotes per listed ticker from one landing folder, within [start, end], with changes.

    Files are ``folder/<line>`` for each raw line of the list (exact). A repeated
    date keeps its lowest line. Bounds are month-first text; a bound that is
    not a real date raises ``ValueError``.
    """
    lo, hi = month_first_literal(start), month_first_literal(end)
    base = folder.rstrip("/")
    wanted = ticker_lists.where(F.col("list_name") == list_name).select(
        F.concat(F.lit(base + "/"), F.col("symbol")).alias("file_path")
    ).distinct()
    rows = (
        parse_with_line(quote_lines.where(under(base)).join(wanted, "file_path", "left_semi"))
        .where(F.col("date").between(F.lit(lo).cast("date"), F.lit(hi).cast("date")))
    )
    return with_stored_sign_change(first_per_date(rows, [*_PRICES, "line"])).select(*STORE_COLUMNS[:-1], "line")


def run_ingest_run(quote_lines: DataFrame, ticker_lists: DataFrame, folder: str, list_name: str, out_dir: str,
                   start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Write the quotes of ``ingest_run_frame`` and return them.

    Under ``out_dir``, ``files/`` gets one 8-field file per ticker that landed, replacing only that ticker's
    earlier one, and ``missing/`` the lines of the list (line_no, symbol) that landed no file.
    """
    rows = materialized(ingest_run_frame(quote_lines, ticker_lists, folder, list_name, start, end), "run-quotes")
    landed = quote_lines.where(under(folder)).select("file_path").distinct()
    path = F.concat(F.lit(folder.rstrip("/") + "/"), F.col("symbol")).alias("file_path")
    asked = ticker_lists.where((F.col("list_name") == list_name) & (F.btrim("symbol", F.lit(" \t\r\n")) != ""))
    asked = asked.select("line_no", "symbol", path).join(landed.withColumn("found", F.lit(True)), "file_path", "left")
    tickers = asked.where("found").select(F.substring_index("file_path", "/", -1).alias("ticker")).distinct()
    write_ticker_files(render_ticker_files(rows, tickers), f"{out_dir}/files")
    asked.where("found IS NULL").select("line_no", "symbol").write.mode("overwrite").parquet(f"{out_dir}/missing")
    return rows.drop("line")


def write_quarantine(quote_lines: DataFrame, path: str) -> DataFrame:
    """Add every line that fails to parse to the table at ``path``, and read the table back.

    Only deliveries of files that ``path`` hasn't seen are checked. Their lines are added before the deliveries are noted,
    so a stop loses no line; one that it leads to be added again counts once, as in files delivered twice.
    """
    spark = quote_lines.sparkSession
    seen = read_log(spark, f"{path}/deliveries", DELIVERIES)
    new = materialized(quote_lines.select("file_path", "landed_at").distinct().join(seen, ["file_path", "landed_at"], "left_anti"), "new-deliveries")
    quarantine_bad_lines(quote_lines.join(new, ["file_path", "landed_at"], "left_semi")).write.mode("append").parquet(f"{path}/lines")
    new.write.mode("append").parquet(f"{path}/deliveries")
    return read_quarantine(spark, path)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The lines that ``write_quarantine`` collected at ``path``, each once."""
    return read_log(spark, f"{path}/lines", BAD_LINES).distinct()


def run_history_merge(quote_lines: DataFrame, fetch_runs: DataFrame, history_dir: str) -> DataFrame:
    """Merge the best quote of each ticker and day into the history table at ``history_dir``, and read it back.

    Days that the table has and these files lack stay; where both have a day, the later run wins, and a
    rerun changes nothing. After a stop, the next call first ends what was being replaced.
    """
    spark = quote_lines.sparkSession
    finish_replacing(spark, history_dir, HISTORY, "ticker")
    new = history_candidates(quote_lines, fetch_runs)
    known = read_log(spark, history_dir, HISTORY).join(new.select("ticker").distinct(), "ticker", "left_semi")
    replace_partitions(best_per_date(new.unionByName(known)), history_dir, "ticker")
    return read_log(spark, history_dir, HISTORY).select("ticker", "date", *_PRICES, "run_id")


def store_series(store: DataFrame) -> DataFrame:
    """(ticker, date, change) rows of a store table with a change."""
    return store.where(F.col("change").isNotNull()).select("ticker", "date", "change")


def render_ticker_files(store_lines: DataFrame, tickers: DataFrame) -> DataFrame:
    """The stored CSV text of each ticker: header, then one line per date, newest first.

    A line is the source line's first seven fields as written, a comma and the
    change as plain decimal text; a row without a change keeps seven fields.
    Tickers without rows get a header-only file. Columns: ticker, line_no, value.
    """
    change_text = L.plain_decimal_text(F.col("change"))
    body = F.when(
        F.col("change").isNull(), L.first_seven_fields(F.col("line"))
    ).otherwise(F.concat(L.first_seven_fields(F.col("line")), F.lit(","), change_text))
    w = Window.partitionBy("ticker").orderBy(F.desc("date"))
    rows = store_lines.select("ticker", (F.row_number().over(w) + 1).cast("int").alias("line_no"), body.alias("value"))
    headers = tickers.select("ticker", F.lit(1).alias("line_no"), F.lit(L.STORED_HEADER).alias("value"))
    return headers.unionByName(rows)


def write_ticker_files_frame(quote_lines: DataFrame, fetch_runs: DataFrame) -> DataFrame:
    """The rebuilt store rendered as per-ticker stored-file lines."""
    sources = store_sources(quote_lines, fetch_runs)
    return render_ticker_files(rebuild_store_lines(quote_lines, sources), sources.select("ticker").distinct())


def write_ticker_files(files: DataFrame, out_dir: str) -> None:
    """Write rendered lines as one text file per ticker under ``out_dir/ticker=<symbol>/``.

    Dynamic partition overwrite replaces only the tickers present in ``files``;
    every other ticker's folder is left alone. Rows of one ticker are shuffled
    to one task and sorted by line number, so each folder holds one ordered file.
    """
    (
        files.repartition("ticker")
        .sortWithinPartitions("ticker", "line_no")
        .select("ticker", "value")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("ticker")
        .text(out_dir)
    )


def read_ticker_files(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read folders written by ``write_ticker_files`` back as (ticker, line_no, value).

    The ticker is read as text (never inferred as a number), and lines are
    numbered by their position within each file.
    """
    text = (
        spark.read.option("basePath", out_dir)
        .schema("value string, ticker string")
        .text(out_dir, wholetext=True)
    )
    body = F.when(F.col("value").endswith("\n"), F.expr("substring(value, 1, length(value) - 1)")).otherwise(
        F.col("value")
    )
    return text.select("ticker", F.posexplode(F.split(body, "\n", -1)).alias("pos", "value")).select(
        "ticker", (F.col("pos") + 1).cast("int").alias("line_no"), "value"
    )


def run_ingest(spark: SparkSession, quote_lines: DataFrame, fetch_runs: DataFrame, ticker_lists: DataFrame,
               out_dir: str, since=None) -> DataFrame:
    """Rebuild the store and write it, with its side tables, restartably.

    Layout under ``out_dir``: ``quotes/`` (Parquet partitioned by ticker),
    ``files/`` (the per-ticker CSV text), ``quarantine/`` (every line of a landed
    or stored file that fails to parse; see ``read_quarantine``),
    ``missing/`` (requested symbols that landed no file) and ``applied_runs/``,
    the log of files whose rows are in the store, added to last. Only tickers whose latest
    file is not in that log are rewritten, from the files alone, so a rerun after a stop at any
    moment redoes the interrupted steps and ends with the same store, and a rerun after a finished
    ingest changes nothing. Returns the store as read back.
    """
    done = read_log(spark, f"{out_dir}/applied_runs", APPLIED)
    sources = store_sources(quote_lines, fetch_runs, since)
    fresh = sources.where("run_id IS NOT NULL").join(done, ["run_id", "file_path"], "left_anti")
    if mark_of(spark, f"{out_dir}/complete"):
        sources = sources.join(fresh.select("ticker"), "ticker", "left_semi")
    tickers = sources.select("ticker").distinct()
    # The rebuilt rows feed the Parquet store and the CSV files: computed once.
    lines = materialized(rebuild_store_lines(quote_lines, sources), "rebuilt-lines")

    overwrite_tickers(lines.select(*STORE_COLUMNS), tickers, f"{out_dir}/quotes")
    write_ticker_files(render_ticker_files(lines, tickers), f"{out_dir}/files")
    write_quarantine(quote_lines, f"{out_dir}/quarantine")
    missing_tickers(fetch_runs, ticker_lists, quote_lines).write.mode("overwrite").parquet(f"{out_dir}/missing")
    record = materialized(fresh, "applied").select("run_id", "ticker", "file_path", F.current_timestamp().alias("applied_at"))
    record.write.mode("append").parquet(f"{out_dir}/applied_runs")
    set_mark(spark, f"{out_dir}/complete")
    return read_store(spark, f"{out_dir}/quotes")


def overwrite_tickers(rows: DataFrame, tickers: DataFrame, quotes_dir: str) -> None:
    """Replace the stored rows of every ticker in ``tickers`` with its rows in ``rows``.

    A ticker left without rows still gets its partition replaced, by a single
    marker row with a null date that ``read_store`` skips, so an emptied
    ticker never keeps stale quotes. ``rows`` is computed once: the outer join makes the markers.
    """
    overwrite_partitions(tickers.distinct().join(rows, "ticker", "left"), quotes_dir, "ticker")


def read_store(spark: SparkSession, quotes_dir: str) -> DataFrame:
    """The written store, with the ticker read as text."""
    schema = (
        "date date, open decimal(18,4), high decimal(18,4), low decimal(18,4), close decimal(18,4), "
        "volume double, adj_close decimal(18,4), change decimal(18,4), source string, ticker string"
    )
    return (
        spark.read.schema(schema)
        .option("basePath", quotes_dir)
        .parquet(quotes_dir)
        .where(F.col("date").isNotNull())
        .select(*STORE_COLUMNS)
    )


def run_upsert(spark: SparkSession, quote_lines: DataFrame, fetch_runs: DataFrame, store_dir: str, since) -> DataFrame:
    """Apply only runs started after ``since`` to the store table under ``store_dir``.

    On first use the table is seeded from the current stored files, and marked once that is complete. Each
    ticker with a file in a newer run gets its partition replaced by that
    file's rows; all other partitions are untouched. The result for a ticker
    depends only on its latest file, so rerunning with the same ``since``
    after a stop ends with the same store.
    """
    quotes_dir = f"{store_dir}/quotes"
    if not mark_of(spark, f"{store_dir}/seeded"):
        overwrite_partitions(stored_first_per_date(quote_lines), quotes_dir, "ticker")
        set_mark(spark, f"{store_dir}/seeded")
    sources = store_sources(quote_lines, fetch_runs, since).where("run_id IS NOT NULL")
    affected = sources.select("ticker")
    rows = rebuild_store_lines(quote_lines, sources).select(*STORE_COLUMNS)
    overwrite_tickers(rows, affected, quotes_dir)
    return read_store(spark, quotes_dir)


def refresh_and_backtest_frame(store: DataFrame, studies: DataFrame) -> DataFrame:
    """Backtest every svm study on a (rebuilt) store's changes."""
    return backtest(svm_requests(studies), store_series(store), ["study_id"])


def refresh_and_correlate_frame(store: DataFrame, studies: DataFrame) -> DataFrame:
    """Closing-price correlations of every correlation study's pairs on a (rebuilt) store."""
    pairs = study_pairs(studies.where(F.col("kind") == "correlation"))
    return correlate_pairs(pairs, store.select("ticker", "date", "close"), "close").select(
        "study_id", "pos_a", "pos_b", "ticker_a", "ticker_b", "n", "corr"
    )


def run_refresh_and_backtest(spark: SparkSession, quote_lines: DataFrame, fetch_runs: DataFrame, studies: DataFrame,
                             work_dir: str, batch_studies: int = 500) -> DataFrame:
    """Write the rebuilt store, then backtest every svm study on it, resumably.

    Store and results lie in a folder of ``work_dir`` named for the files and runs they
    come from. So a restart on the same input skips a finished store and refits only
    studies without a result, and newly landed files lead to a new store and new results. Results
    are saved after every ``batch_studies`` studies or so: a stop costs the fits of one batch.
    """
    landed = quote_lines.select("file_path", "landed_at").distinct().select(F.xxhash64("file_path", "landed_at").alias("h"))
    known = landed.union(fetch_runs.select(F.xxhash64(*sorted(fetch_runs.columns)))).agg(F.bit_xor("h"), F.count("h")).first()
    work = f"{work_dir}/input-{known[0] or 0}-{known[1]}"
    if not mark_of(spark, f"{work}/store_done"):
        rebuild_store(quote_lines, fetch_runs).write.mode("overwrite").parquet(f"{work}/store")
        set_mark(spark, f"{work}/store_done")
    store = spark.read.parquet(f"{work}/store")
    finished = read_log(spark, f"{work}/results", RESULTS).select("study_id")
    todo = materialized(studies.where(F.col("kind") == "svm").join(finished, "study_id", "left_anti"), "studies")
    batches = -(-todo.count() // batch_studies)
    for batch in range(batches):
        some = todo.where(F.pmod(F.xxhash64("study_id"), F.lit(batches)) == batch)
        refresh_and_backtest_frame(store, some).write.mode("append").parquet(f"{work}/results")
    return read_log(spark, f"{work}/results", RESULTS).dropDuplicates(["study_id"])


def run_next_day_signals(quote_lines: DataFrame, studies: DataFrame, history_dir: str) -> DataFrame:
    """Compute every study's signal for the next trading day and keep the new ones in the history at ``history_dir``.

    The history has one signal per study and day that it was computed from; a rerun adds none.
    """
    signals = materialized(next_day_signals(quote_lines, studies), "signals")
    known = read_signals(quote_lines.sparkSession, history_dir).select("study_id", "as_of")
    new = signals.where("status = 'ok'").join(known, ["study_id", "as_of"], "left_anti")
    new.select(*signals.columns).write.mode("append").parquet(history_dir)
    return signals


def read_signals(spark: SparkSession, history_dir: str) -> DataFrame:
    """The signals kept so far, one per study and day."""
    return read_log(spark, history_dir, SIGNALS).dropDuplicates(["study_id", "as_of"])
