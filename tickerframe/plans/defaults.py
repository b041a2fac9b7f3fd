"""Parameter defaults read from the request tables when a query is run without them.

Each lookup reads one row of a small request table (studies, ticker lists or
fetch runs), so the driver only ever sees a handful of symbols.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_study_tickers(studies: DataFrame, kind: str, at_least: int = 1) -> list[str]:
    """Tickers of the lowest-id study of ``kind`` with at least ``at_least`` tickers."""
    row = (
        studies.where((F.col("kind") == kind) & (F.size("tickers") >= at_least))
        .orderBy("study_id")
        .select("tickers")
        .first()
    )
    if row is None:
        raise ValueError(f"no {kind} study with {at_least} or more tickers")
    return list(row["tickers"])


def first_list_name(ticker_lists: DataFrame) -> str:
    row = ticker_lists.select(F.min("list_name").alias("l")).first()
    if row is None or row["l"] is None:
        raise ValueError("no ticker lists")
    return row["l"]


def latest_usable_run(fetch_runs: DataFrame) -> dict:
    """out_dir, list_name and bounds of the latest run whose bounds are real dates in order."""
    from tickerframe.operators.ingest import run_bounds

    row = (
        run_bounds(fetch_runs)
        .where("bounds_ok")
        .orderBy(F.desc("started_at"), F.desc("run_id"))
        .select("out_dir", "list_name", "start_text", "end_text")
        .first()
    )
    if row is None:
        raise ValueError("no fetch run with usable bounds")
    return row.asDict()
