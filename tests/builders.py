"""Small input tables built in the tests.

All quotes, symbols, runs and lists here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

LINES_SCHEMA = "file_path string, landed_at timestamp, line_no int, value string"
RUNS_SCHEMA = (
    "run_id bigint, list_name string, start_text string, end_text string, started_at timestamp, out_dir string"
)
LISTS_SCHEMA = "list_name string, line_no int, symbol string"
STUDIES_SCHEMA = "study_id bigint, kind string, tickers array<string>, requested_at timestamp"

T0 = dt.datetime(2020, 1, 1, 12, 0, 0)


def quote_lines(spark: SparkSession, files: dict[str, list[str]], landed: dict[str, dt.datetime] | None = None,
                copies: dict[str, int] | None = None) -> DataFrame:
    """One row per line of each file; ``copies`` delivers a file more than once."""
    rows = []
    for path, lines in files.items():
        when = (landed or {}).get(path, T0)
        for _ in range((copies or {}).get(path, 1)):
            rows += [(path, when, i + 1, text) for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, LINES_SCHEMA)


def quote(date: str, close: float | str, change: float | str | None = None, open_=None, high=None, low=None,
          volume="1000", adj=None) -> str:
    """A quote line; 7 fields, or 8 when ``change`` is given."""
    c = str(close)
    fields = [date, str(open_ or c), str(high or c), str(low or c), c, volume, str(adj or c)]
    if change is not None:
        fields.append(str(change))
    return ",".join(fields)


HEADER7 = "Date,Open,High,Low,Close,Volume,Adj Close"
HEADER8 = HEADER7 + ",0"


def runs(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, RUNS_SCHEMA)


def lists(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, LISTS_SCHEMA)


def studies(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame([(i, k, t, T0) for i, k, t in rows], STUDIES_SCHEMA)
