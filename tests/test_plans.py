"""Physical-plan properties that matter at scale."""

from __future__ import annotations

import os
import re

from tests.conftest import data_root
from tickerframe.operators import backtest, history, ingest, quality, series
from tickerframe.plans import jobs
from tickerframe.sources.tables import load_tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _exchanges(plan: str) -> int:
    return len(re.findall(r"Exchange (hashpartitioning|rangepartitioning|RoundRobinPartitioning|SinglePartition)", plan))


def test_correlation_plan_is_jvm_only_and_its_shuffles_do_not_grow_with_tickers(spark):
    t = load_tables(spark, os.path.join(data_root(), "sf0.01"))
    tickers = [r["ticker"] for r in series.close_by_date(t.quote_lines).select("ticker").distinct().orderBy("ticker").collect()]
    small = _plan(jobs.correlation_job_frame(t.quote_lines, "store", tickers[:2]))
    large = _plan(jobs.correlation_job_frame(t.quote_lines, "store", tickers[:6]))
    assert not any(node in small or node in large for node in PYTHON_NODES)
    assert _exchanges(small) == _exchanges(large)


def test_store_prefix_filter_and_column_pruning_reach_the_scan(spark):
    t = load_tables(spark, os.path.join(data_root(), "sf0.01"))
    plan = _plan(series.close_by_date(t.quote_lines))
    assert "StringStartsWith(file_path,store/)" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "landed_at" not in scan


def test_restatements_count_files_without_copying_rows_for_each_count(spark):
    t = load_tables(spark, os.path.join(data_root(), "sf0.01"))
    assert "Expand" not in _plan(quality.quote_restatements(t.quote_lines))


def test_next_day_examples_build_their_features_once(spark):
    t = load_tables(spark, os.path.join(data_root(), "sf0.01"))
    requests = backtest.svm_requests(t.studies)
    plan = _plan(backtest.next_day_examples(backtest.daily_changes(t.quote_lines, requests), requests))
    assert "collect_list" not in plan


def test_upsert_reads_the_lines_once_for_each_table_it_writes(spark, sf001, scratch_dir, monkeypatch):
    t = load_tables(spark, sf001)
    plans, write = [], jobs.overwrite_partitions
    monkeypatch.setattr(jobs, "overwrite_partitions", lambda rows, *to: plans.append(_plan(rows)) or write(rows, *to))
    jobs.run_upsert(spark, t.quote_lines, t.fetch_runs, scratch_dir, "2022-01-01T00:00:00Z")
    assert [plan.count("quote_lines.parquet") for plan in plans] == [1, 1]


def test_a_rebuild_parses_only_lines_of_its_source_files(spark, sf001):
    t = load_tables(spark, sf001)
    plan = _plan(ingest.rebuild_store(t.quote_lines, t.fetch_runs)).splitlines()
    parsed = [i for i, line in enumerate(plan) if "Generate inline" in line]
    joined = [i for i, line in enumerate(plan) if "Join [file_path" in line]
    assert parsed and joined and max(parsed) < min(joined)


def test_version_history_shuffles_and_sorts_its_lines_once(spark, sf001):
    plan = _plan(history.quote_version_history(load_tables(spark, sf001).quote_lines))
    assert _exchanges(plan) == 1
    assert len(re.findall(r"\bSort \[", plan)) == 1
