"""Quote files as tables: scanning, parsing, quarantining and reading from disk.

The unit of input is ``quote_lines``: one row per text line of a quote file.
These functions turn it into typed quotes, keep the lines that fail apart with
a reason, and read real quote files on disk into the same shape.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerframe.functions import lines as L

QUOTE_COLUMNS = ["date", "open", "high", "low", "close", "volume", "adj_close", "change"]


def under(folder: str) -> Column:
    """Rows of files inside ``folder`` (at any depth)."""
    return F.col("file_path").startswith(folder.rstrip("/") + "/")


STORE = "store"
LANDING = "landing"


def scan_quote_directory(quote_lines: DataFrame, folder: str) -> DataFrame:
    """Every line of every file under ``folder``, tagged with its ticker, headers dropped.

    Blank and malformed lines are kept; a file delivered twice yields its lines twice.
    Columns: ticker, file_path, line_no, line.
    """
    line = L.strip_cr(F.col("value"))
    return (
        quote_lines.where(under(folder))
        .select(L.ticker_of(F.col("file_path")).alias("ticker"), "file_path", "line_no", line.alias("line"))
        .where(~L.is_header(F.col("line")))
    )


def quote_line_text(quote_lines: DataFrame, *also: str) -> DataFrame:
    """(file_path, line_no, ``also``, line): each value less one trailing CR.

    ``line`` is emitted by a generator, so the checks that follow read it instead
    of computing it again.
    """
    return quote_lines.select(
        "file_path", "line_no", *also, F.inline(F.array(F.struct(L.strip_cr(F.col("value")).alias("line"))))
    )


def parse_quote_lines(quote_lines: DataFrame, *also: str) -> DataFrame:
    """Typed quotes from the valid lines of ``quote_lines``; all other lines give no row.

    Duplicates are kept. ``change`` is the stored eighth field, null for 7-field lines.
    Columns: file_path, line_no, ``also`` (further columns of the input), ticker, date, open,
    high, low, close, volume, adj_close, change.
    """
    ticker = L.ticker_of(F.col("file_path")).alias("ticker")
    return (
        quote_line_text(quote_lines, *also)
        .where(L.is_valid(F.col("line")))
        .select("file_path", "line_no", *also, F.inline(L.parsed_row(F.col("line"), ticker)))
    )


def parse_with_line(quote_lines: DataFrame, *also: str) -> DataFrame:
    """``parse_quote_lines`` plus the raw ``line`` text, for writers that echo it."""
    ticker = L.ticker_of(F.col("file_path")).alias("ticker")
    return (
        quote_line_text(quote_lines, *also)
        .where(L.is_valid(F.col("line")))
        .select("file_path", "line_no", *also, "line", F.inline(L.parsed_row(F.col("line"), ticker)))
        .select("file_path", "line_no", *also, "ticker", *QUOTE_COLUMNS, "line")
    )


def distinct_lines(quote_lines: DataFrame) -> DataFrame:
    """One row per (file_path, line_no) with its text: repeated deliveries are copies.

    A hash aggregate with map-side partial aggregation, so a file delivered
    many times collapses before the shuffle instead of piling onto one task.
    """
    return quote_lines.select("file_path", "line_no", "value").distinct()


def quarantine_bad_lines(quote_lines: DataFrame) -> DataFrame:
    """Each distinct line that is neither a header nor a valid quote, with its first failing reason.

    Lines are kept whole, however long. Columns: file_path, line_no, ticker, line, reason.
    """
    bad = (
        quote_line_text(quote_lines)
        .select("*", L.bad_reason(F.col("line")).alias("reason"))
        .where(F.col("reason").isNotNull())
    )
    return bad.distinct().select(
        "file_path", "line_no", L.ticker_of(F.col("file_path")).alias("ticker"), "line", "reason"
    )


def scan_single_series(quote_lines: DataFrame, path: str) -> DataFrame:
    """One file's valid lines as a bare (date, close) series; repeats kept."""
    return parse_quote_lines(quote_lines.where(F.col("file_path") == path)).select("date", "close")


def read_quote_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read real quote files under ``folder`` into the ``quote_lines`` shape.

    ``file_path`` is relative to ``folder``, ``landed_at`` the file's modification
    time and ``line_no`` the 1-based line position. Each file becomes one text
    value that is split into lines inside its task; quote files are small
    (one symbol's daily history), so this never concentrates data. Files whose
    names start with ``_`` or ``.`` are skipped, as Spark's file sources do.
    """
    root = folder.rstrip("/")
    raw = (
        spark.read.option("recursiveFileLookup", "true")
        .text(root, wholetext=True)
        .select(
            F.col("value"),
            F.col("_metadata.file_path").alias("abs_path"),
            F.col("_metadata.file_modification_time").alias("landed_at"),
        )
    )
    # The metadata path is a percent-encoded URI; decode it (keeping '+') and
    # cut it after the folder's own path.
    decoded = F.url_decode(F.regexp_replace("abs_path", r"\+", "%2B"))
    anchor = _path_part(root) + "/"
    rel = F.expr(f"substr(decoded, instr(decoded, '{anchor}') + {len(anchor)})")
    body = F.when(F.col("value").endswith("\n"), F.expr("substring(value, 1, length(value) - 1)")).otherwise(F.col("value"))
    return (
        raw.withColumn("decoded", decoded)
        .select(
            rel.alias("file_path"),
            "landed_at",
            F.length(body).alias("body_len"),
            F.posexplode(F.split(body, "\n", -1)).alias("pos", "value"),
        )
        .where(F.col("body_len") > 0)
        .select("file_path", "landed_at", (F.col("pos") + 1).cast("int").alias("line_no"), "value")
    )


def _path_part(root: str) -> str:
    from urllib.parse import urlparse

    path = urlparse(root).path if "://" in root else root
    return path.rstrip("/").replace("'", "")
