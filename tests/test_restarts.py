"""Every durable job, stopped at each of its writes in turn and run again, ends with the right tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql.readwriter import DataFrameWriter

from tests.builders import lists, quote, quote_lines, runs, studies
from tests.oracle import spark_rows
from tests.test_jobs import FILES, LISTS, RUNS
from tickerframe.operators import ingest
from tickerframe.plans import jobs
from tickerframe.streaming import quotes as streams


class Stopped(Exception):
    pass


@pytest.fixture
def stop_at(monkeypatch):
    """Let a job's n-th write under a folder fail: before it shows any file, or with half of its rows written."""
    state = {"folder": "none", "left": 0}

    def noted(name, plain):
        def call(self, *args):
            self.calls = [*getattr(self, "calls", []), (name, args)]
            return plain(self, *args)

        return call

    def stopped(writer, write, path):
        calls = getattr(writer, "calls", [])
        os.makedirs(f"{path}/_temporary/0", exist_ok=True)
        if not state["early"]:
            again = writer._df.where("hash(*) % 2 = 0").write
            for name, args in calls:
                again = getattr(again, name)(*args)
            write(again, path)
        elif ("mode", ("overwrite",)) in calls and not any(name == "partitionBy" for name, _ in calls):
            for name in os.listdir(path):
                if name != "_temporary":
                    os.remove(f"{path}/{name}")
        raise Stopped

    def cut(plain):
        def write(self, path, *args, **options):
            if path.startswith(state["folder"]):
                state["left"] -= 1
                if state["left"] == 0:
                    stopped(self, plain, path)
            return plain(self, path, *args, **options)

        return write

    for name in ("mode", "option", "partitionBy"):
        monkeypatch.setattr(DataFrameWriter, name, noted(name, getattr(DataFrameWriter, name)))
    for name in ("parquet", "text"):
        monkeypatch.setattr(DataFrameWriter, name, cut(getattr(DataFrameWriter, name)))
    return lambda folder, nth, early: state.update(folder=folder, left=nth, early=early)


@pytest.fixture(autouse=True)
def few_partitions(spark):
    """These tables have a few rows, and the jobs run many times."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


def each_stop(stop_at, scratch, job, check, before=lambda folder: None):
    """Stop at the first write, the second and so on, until the job gets through; each time, run it again and check."""
    for nth in range(1, 30):
        folder, early = os.path.join(scratch, str(nth)), nth % 2 == 1
        stop_at("none", 0, early)
        before(folder)
        stop_at(folder, nth, early)
        try:
            job(folder)
        except Exception as error:
            assert isinstance(error, Stopped) or "Stopped" in str(error), error
            stop_at("none", 0, early)
            check(job(folder), folder)
        else:
            return nth - 1


def tables(spark):
    return quote_lines(spark, FILES).coalesce(1).cache(), runs(spark, RUNS), lists(spark, LISTS)


def test_ingest(spark, scratch_dir, stop_at):
    lines, r, ls = tables(spark)
    want = spark_rows(ingest.rebuild_store(lines, r))

    def check(store, folder):
        assert spark_rows(store) == want
        assert [(b["file_path"], b["line_no"]) for b in jobs.read_quarantine(spark, f"{folder}/quarantine").collect()] == [("landing/run-1/A+B", 3)]
        assert spark.read.parquet(f"{folder}/missing").count() == 3
        assert spark.read.parquet(f"{folder}/applied_runs").select("ticker").distinct().count() == 2

    assert each_stop(stop_at, scratch_dir, lambda folder: jobs.run_ingest(spark, lines, r, ls, folder), check) >= 7


def test_upsert(spark, scratch_dir, stop_at):
    lines, r, _ = tables(spark)
    since = "2020-01-06T00:00:00Z"
    want = spark_rows(ingest.rebuild_store(lines, r, since=since))
    check = lambda store, _: spark_rows(store) == want or pytest.fail("another store")
    assert each_stop(stop_at, scratch_dir, lambda folder: jobs.run_upsert(spark, lines, r, folder, since), check) >= 3


def test_history_keeps_days_that_no_file_holds_any_more(spark, scratch_dir, stop_at):
    lines, r, _ = tables(spark)
    want = spark_rows(ingest.quote_history_merge(lines, r))
    early, late = lines.where("file_path NOT LIKE '%run-2%'"), lines.where("file_path LIKE '%run-2%'")

    seed = lambda folder: jobs.run_history_merge(early, r, f"{folder}/days")
    check = lambda history, _: spark_rows(history) == want or pytest.fail("another history")
    assert each_stop(stop_at, scratch_dir, lambda folder: jobs.run_history_merge(late, r, f"{folder}/days"), check, seed) >= 4


def test_refresh_keeps_finished_studies(spark, scratch_dir, stop_at, monkeypatch):
    days = [dt.date(2020, 1, 1) + dt.timedelta(days=i) for i in range(60)]
    files = {f"store/{t}": [quote(str(d), 10, str((i % k) - 1)) for i, d in enumerate(days)] for t, k in (("T", 5), ("F", 3))}
    lines, r = quote_lines(spark, files).coalesce(1).cache(), runs(spark, RUNS)
    asked = studies(spark, [(1, "svm", ["T", "F"]), (2, "svm", ["F", "T"]), (3, "svm", ["T"]), (4, "correlation", ["T", "F"])])
    fitted, plain = [], jobs.refresh_and_backtest_frame
    monkeypatch.setattr(jobs, "refresh_and_backtest_frame", lambda store, todo: fitted.append(todo.count()) or plain(store, todo))
    job = lambda folder: jobs.run_refresh_and_backtest(spark, lines, r, asked, folder, batch_studies=1)
    want = spark_rows(job(os.path.join(scratch_dir, "whole")))
    stop_at(os.path.join(scratch_dir, "cut"), 5, True)
    with pytest.raises(Stopped):
        job(os.path.join(scratch_dir, "cut"))
    stop_at(os.path.join(scratch_dir, "cut"), 0, True)
    saved = spark.read.parquet(*[os.path.join(scratch_dir, "cut", d, "results") for d in os.listdir(os.path.join(scratch_dir, "cut"))]).count()
    fitted.clear()
    assert spark_rows(job(os.path.join(scratch_dir, "cut"))) == want and len(want) == 3
    assert saved and sum(fitted) == 3 - saved


def test_stream(spark, scratch_dir, stop_at):
    lines, r, _ = tables(spark)
    source = os.path.join(scratch_dir, "arriving")
    lines.coalesce(1).write.parquet(source)
    want = spark_rows(ingest.rebuild_store(lines, r))

    def job(folder):
        stream = streams.read_quote_line_stream(spark, source)
        streams.start_quote_ingest(stream, r, f"{folder}/tables", f"{folder}-checkpoint").awaitTermination()
        return streams.read_streamed_store(spark, f"{folder}/tables")

    def check(store, folder):
        assert spark_rows(store) == want
        assert streams.read_streamed_quarantine(spark, f"{folder}/tables").count() == 1

    assert each_stop(stop_at, scratch_dir, job, check) >= 4
