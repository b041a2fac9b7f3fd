"""Structured Streaming jobs that keep quote tables current as quote files land.

Quote lines arrive as new Parquet files in a source folder. Every job keeps
its progress in a checkpoint folder, so a stopped job restarts where it left
off, and every write it makes is idempotent, so a micro-batch replayed after a
failure never duplicates anything.

* ``start_quote_ingest``: the per-ticker store, merged batch by batch. The file of the latest run
  (started_at, then run_id) wins, so a late file never replaces a newer run's
  data, and the result does not depend on arrival order or repeated deliveries. Only the winning
  file's quotes are kept, one per date, so repeated and superseded deliveries take no space.
* ``start_latest_quotes``: a board of each ticker's latest landed quote, kept as
  streaming aggregation state (one row per ticker).
* ``start_late_file_alerts``: an alert for every requested symbol whose file hasn't landed some time after its run started,
  raised as soon as the stream's time has passed the deadline.
* ``start_bad_line_quarantine``: every line that is neither a header nor a valid
  quote, de-duplicated on (file_path, line_no) by streaming state and appended
  exactly once to a Parquet sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickerframe.durable import mark_of, overwrite_partitions, read_log, set_mark
from tickerframe.functions import lines as L
from tickerframe.operators.ingest import (
    STORE_COLUMNS,
    file_runs,
    first_per_date,
    requested_lines,
    run_bounds,
    with_stored_sign_change,
)
from tickerframe.sources.quote_files import STORE, parse_quote_lines, quote_line_text, under

_PRICES = ["open", "high", "low", "close", "volume", "adj_close"]
_OF_RUN = ["started_at", "run_id", "start_date", "end_date"]

STORE_SCHEMA = (
    "date date, line_no int, source string, open decimal(18,4), high decimal(18,4), low decimal(18,4), "
    "close decimal(18,4), volume double, adj_close decimal(18,4), stored_change decimal(18,4), "
    "started_at timestamp, run_id bigint, change decimal(18,4), ticker string"
)


def read_quote_line_stream(spark: SparkSession, source_dir: str, glob: str = "*.parquet",
                           max_files_per_trigger: int = 1000) -> DataFrame:
    """Quote lines as a stream of the Parquet files matching ``glob`` in ``source_dir``, a bounded number at a time."""
    schema = "file_path string, landed_at timestamp, line_no int, value string"
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    return reader.option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir)


class _IngestBatch:
    """The foreachBatch step of the streaming store ingest."""

    def __init__(self, fetch_runs: DataFrame, work_dir: str):
        self.runs = run_bounds(fetch_runs).where("dates_real")
        self.work = work_dir

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        """Merge the batch into ``store/``.

        The new rows of all touched tickers are complete in ``merged/`` before any of the store is replaced.
        A batch replayed after that point only replaces again, so nothing that a stop cut short is lost.
        """
        spark, work = batch.sparkSession, self.work
        if mark_of(spark, f"{work}/merged_batch") != batch_id:
            bad_lines(batch).write.mode("append").parquet(f"{work}/quarantine")
            self._merged(batch).write.mode("overwrite").parquet(f"{work}/merged")
            set_mark(spark, f"{work}/merged_batch", batch_id)
        merged = spark.read.schema(STORE_SCHEMA).parquet(f"{work}/merged")
        overwrite_partitions(merged, f"{work}/store", "ticker")

    def _merged(self, batch: DataFrame) -> DataFrame:
        """The store's new rows for every ticker in the batch; each has a row without a date, even if it has no quotes.

        The files that win are chosen first, by their runs alone, so only their lines are parsed and shuffled.
        """
        spark = batch.sparkSession
        columns = [c.split()[0] for c in STORE_SCHEMA.split(", ") if c.split()[0] != "change"]
        arrived = self._arrived(batch)
        known = read_log(spark, f"{self.work}/store", STORE_SCHEMA).join(arrived.select("ticker"), "ticker", "left_semi").select(*columns)
        # Stored files have no run, and nulls are the least: any landed file beats them.
        mine = F.struct("started_at", "run_id", F.when(F.col("run_id").isNotNull(), F.col("source")))
        versions = arrived.select("ticker", mine.alias("version")).unionByName(known.select("ticker", mine.alias("version")))
        best = versions.groupBy("ticker").agg(F.max("version").alias("best"))
        winning = arrived.join(best, "ticker").where(mine.eqNullSafe(F.col("best"))).drop("best")
        of_file = winning.drop("ticker").withColumnRenamed("source", "file_path")
        quotes = parse_quote_lines(batch.join(of_file, "file_path"), *_OF_RUN)
        in_range = F.col("run_id").isNull() | F.col("date").between(F.col("start_date"), F.col("end_date"))
        quotes = quotes.where(in_range).withColumnRenamed("file_path", "source").withColumnRenamed("change", "stored_change")
        kept = known.join(best, "ticker").where(mine.eqNullSafe(F.col("best")))
        rows = quotes.select(*columns).unionByName(kept.select(*columns)).unionByName(winning.select("ticker", "source", "started_at", "run_id"), True)
        rows = rows.withColumnRenamed("source", "file_path")
        one = with_stored_sign_change(first_per_date(rows, [*_PRICES, "stored_change", "started_at", "run_id"]))
        change = F.when(F.col("run_id").isNotNull(), F.col("change")).otherwise(F.col("stored_change")).alias("change")
        return one.withColumnRenamed("file_path", "source").select(*columns[:-1], change, "ticker")

    def _arrived(self, batch: DataFrame) -> DataFrame:
        """The batch's files with their runs, null for stored files. Written first, so that the planner knows how few they are."""
        files = batch.select("file_path").distinct().withColumn("ticker", L.ticker_of(F.col("file_path")))
        runs = file_runs(files, self.runs).select("file_path", "ticker", *_OF_RUN)
        stored = files.where(under(STORE)).select("file_path", "ticker", *[F.lit(None).cast(runs.schema[c].dataType).alias(c) for c in _OF_RUN])
        arrived = runs.unionByName(stored).withColumnRenamed("file_path", "source")
        arrived.write.mode("overwrite").parquet(f"{self.work}/arrived")
        return batch.sparkSession.read.schema(arrived.schema).parquet(f"{self.work}/arrived")


def start_quote_ingest(lines: DataFrame, fetch_runs: DataFrame, work_dir: str, checkpoint_dir: str,
                       available_now: bool = True) -> StreamingQuery:
    """Start the streaming store ingest; the store is kept under ``work_dir/store``."""
    writer = (
        lines.writeStream.foreachBatch(_IngestBatch(fetch_runs, work_dir))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_streamed_store(spark: SparkSession, work_dir: str) -> DataFrame:
    """The store kept by ``start_quote_ingest``, ticker read as text."""
    return (
        spark.read.schema(STORE_SCHEMA)
        .parquet(f"{work_dir}/store")
        .where(F.col("date").isNotNull())
        .select(*STORE_COLUMNS)
    )


def latest_quote_board(lines: DataFrame, fetch_runs: DataFrame) -> DataFrame:
    """Per ticker, the latest valid landed date and its close from the latest run that delivered it.

    Works on a stream or a table: a stream-static join attaches each file to
    its run (by out_dir prefix), and one grouped ``max`` over a priority struct
    keeps a single state row per ticker.
    """
    runs = run_bounds(fetch_runs).select("run_id", "out_dir", "started_at")
    prefixes = F.expr(
        """
        CASE WHEN size(split(file_path, '/')) >= 2 THEN
          transform(sequence(1, size(split(file_path, '/')) - 1), i -> array_join(slice(split(file_path, '/'), 1, i), '/'))
        ELSE array() END
        """
    )
    rows = (
        parse_quote_lines(lines)
        .select("ticker", "date", "close", "line_no", F.explode(prefixes).alias("out_dir"))
        .join(runs, "out_dir")
    )
    best = rows.groupBy("ticker").agg(
        F.max(F.struct("date", "started_at", "run_id", (-F.col("line_no")).alias("neg_line"), "close")).alias("b")
    )
    return best.select(
        "ticker", F.col("b.date").alias("date"), F.col("b.close").alias("close"), F.col("b.run_id").alias("run_id")
    )


def start_latest_quotes(lines: DataFrame, fetch_runs: DataFrame, board_dir: str, checkpoint_dir: str,
                        available_now: bool = True) -> StreamingQuery:
    """Keep ``board_dir`` holding the latest quote board; each trigger rewrites the (per-ticker) board."""

    def write_board(board: DataFrame, _batch_id: int) -> None:
        board.write.mode("overwrite").parquet(board_dir)

    writer = (
        latest_quote_board(lines, fetch_runs)
        .writeStream.outputMode("complete")
        .foreachBatch(write_board)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def bad_lines(lines: DataFrame) -> DataFrame:
    """Lines that are neither headers nor valid quotes, with their first failing reason."""
    return (
        quote_line_text(lines)
        .select("*", L.bad_reason(F.col("line")).alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def read_streamed_quarantine(spark: SparkSession, work_dir: str) -> DataFrame:
    """Lines the streaming ingest quarantined, each (file_path, line_no) once."""
    return read_log(spark, f"{work_dir}/quarantine", "file_path string, line_no int, line string, reason string").distinct()


def bad_line_stream(lines: DataFrame) -> DataFrame:
    """``bad_lines`` of a stream, one per (file_path, line_no) however often a file is delivered.

    The de-duplication state holds one key per distinct bad line seen, a small
    fraction of all lines.
    """
    return bad_lines(lines).dropDuplicates(["file_path", "line_no"])


def start_bad_line_quarantine(lines: DataFrame, quarantine_dir: str, checkpoint_dir: str,
                              available_now: bool = True) -> StreamingQuery:
    """Append each newly seen bad line to the Parquet table at ``quarantine_dir`` exactly once."""
    writer = (
        bad_line_stream(lines)
        .writeStream.format("parquet")
        .option("path", quarantine_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


ALERTS = "run_id bigint, symbol string, due_at timestamp"
LANDINGS = "file_path string, landed_at timestamp"


class _AlertBatch:
    """The foreachBatch step of the late file alerts.

    ``landings/`` logs each requested file's landings, ``clock/`` the latest landing of each batch and ``alerts/`` what was
    raised. Every row is true by itself, so a batch that runs again after a stop adds nothing new.
    """

    def __init__(self, fetch_runs: DataFrame, ticker_lists: DataFrame, work_dir: str, lag: str):
        due = fetch_runs.select("run_id", (F.col("started_at") + F.expr(f"INTERVAL {lag}")).alias("due_at"))
        path = F.concat("out_dir", F.lit("/"), "symbol").alias("file_path")
        self.requested = requested_lines(fetch_runs, ticker_lists).select("run_id", "symbol", path).distinct().join(due, "run_id")
        self.work = work_dir

    def __call__(self, batch: DataFrame, _batch_id: int) -> None:
        spark = batch.sparkSession
        landed = batch.groupBy("file_path").agg(F.min("landed_at").alias("landed_at"))
        landed.join(self.requested, "file_path", "left_semi").write.mode("append").parquet(f"{self.work}/landings")
        batch.agg(F.max("landed_at").alias("now")).write.mode("append").parquet(f"{self.work}/clock")
        now = read_log(spark, f"{self.work}/clock", "now timestamp").agg(F.max("now")).first()[0]
        late = without_file(self.requested.where(F.col("due_at") < F.lit(now)), self.work)
        raised = read_log(spark, f"{self.work}/alerts", ALERTS)
        new = late.join(raised, ["run_id", "symbol"], "left_anti")
        new.select("run_id", "symbol", "due_at").write.mode("append").parquet(f"{self.work}/alerts")


def without_file(requested: DataFrame, work_dir: str) -> DataFrame:
    """Requested symbols whose file hasn't landed by ``due_at``, as far as the landings under ``work_dir`` tell."""
    landings = read_log(requested.sparkSession, f"{work_dir}/landings", LANDINGS).groupBy("file_path").agg(F.min("landed_at").alias("landed_at"))
    return requested.join(landings, "file_path", "left").where(F.col("landed_at").isNull() | (F.col("landed_at") > F.col("due_at")))


def start_late_file_alerts(lines: DataFrame, fetch_runs: DataFrame, ticker_lists: DataFrame, work_dir: str, checkpoint_dir: str,
                           lag: str = "1 day", available_now: bool = True) -> StreamingQuery:
    """Raise an alert for every requested symbol whose file hasn't landed ``lag`` after its run started."""
    batch = _AlertBatch(fetch_runs, ticker_lists, work_dir, lag)
    writer = lines.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_late_file_alerts(spark: SparkSession, fetch_runs: DataFrame, ticker_lists: DataFrame, work_dir: str, lag: str = "1 day") -> DataFrame:
    """Alerts that still hold, one per run and symbol.

    Lines can arrive out of order. An alert goes if a line that arrived after it shows that the file had landed in time.
    """
    requested = _AlertBatch(fetch_runs, ticker_lists, work_dir, lag).requested
    raised = read_log(spark, f"{work_dir}/alerts", ALERTS).distinct()
    return without_file(requested, work_dir).join(raised, ["run_id", "symbol", "due_at"], "left_semi").select("run_id", "symbol", "due_at")
