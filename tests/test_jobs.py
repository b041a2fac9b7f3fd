"""Durable jobs: restartable ingest, partitioned ticker files, upserts and streams."""

from __future__ import annotations

import datetime as dt
import os

from tests.builders import HEADER7, HEADER8, lists, quote, quote_lines, runs, studies
from tests.oracle import spark_rows
from tickerframe.operators import ingest
from tickerframe.plans import jobs
from tickerframe.plans import streams as stream_queries
from tickerframe.streaming import quotes as streams

# Made-up landed files for three symbols whose names need care on disk.
FILES = {
    "landing/run-1/^IDX": [HEADER7, quote("2020-01-03", 13), quote("2020-01-02", 12)],
    "landing/run-2/^IDX": [HEADER7, quote("2020-01-06", 16), quote("2020-01-03", 15), quote("2020-01-02", 14)],
    "landing/run-1/A+B": [HEADER7, quote("2020-01-03", "7.25"), "", quote("2020-01-02", "7.5")],
    "store/0005": [HEADER8, quote("2019-12-31", 5, 0), quote("2019-12-30", "5.5", "0.5")],
    "store/^IDX": [HEADER8, quote("2019-12-31", 1, 0)],
}
RUNS = [
    (1, "w", "01-01-2020", "01-05-2020", dt.datetime(2020, 1, 5, 18), "landing/run-1"),
    (2, "w", "01-01-2020", "01-06-2020", dt.datetime(2020, 1, 6, 18), "landing/run-2"),
]
LISTS = [("w", 1, "^IDX"), ("w", 2, "A+B"), ("w", 3, "MISSING")]


def _tables(spark):
    return quote_lines(spark, FILES), runs(spark, RUNS), lists(spark, LISTS)


def test_ingest_writes_the_rebuilt_store_and_a_rerun_changes_nothing(spark, scratch_dir):
    lines, r, ls = _tables(spark)
    want = spark_rows(ingest.rebuild_store(lines, r))
    out = os.path.join(scratch_dir, "store")
    assert spark_rows(jobs.run_ingest(spark, lines, r, ls, out)) == want
    applied = spark_rows(spark.read.parquet(f"{out}/applied_runs").drop("applied_at"))
    assert spark_rows(jobs.run_ingest(spark, lines, r, ls, out)) == want
    assert spark_rows(spark.read.parquet(f"{out}/applied_runs").drop("applied_at")) == applied
    missing = [tuple(x) for x in spark.read.parquet(f"{out}/missing").collect()]
    assert sorted(missing) == [(1, 3, "MISSING"), (2, 2, "A+B"), (2, 3, "MISSING")]
    bad = jobs.read_quarantine(spark, f"{out}/quarantine").collect()
    assert [(b["file_path"], b["line_no"], b["reason"]) for b in bad] == [("landing/run-1/A+B", 3, "blank")]


def test_ticker_files_round_trip_with_symbols_kept_as_text(spark, scratch_dir):
    lines, r, _ = _tables(spark)
    rendered = jobs.write_ticker_files_frame(lines, r)
    out = os.path.join(scratch_dir, "files")
    jobs.write_ticker_files(rendered, out)
    back = jobs.read_ticker_files(spark, out)
    assert spark_rows(back) == spark_rows(rendered)
    assert {x["ticker"] for x in back.collect()} == {"^IDX", "A+B", "0005"}
    text = {(x["ticker"], x["line_no"]): x["value"] for x in back.collect()}
    assert text[("A+B", 2)] == "2020-01-03,7.25,7.25,7.25,7.25,1000,7.25,0"
    assert text[("A+B", 3)] == "2020-01-02,7.5,7.5,7.5,7.5,1000,7.5,0.25"
    assert text[("0005", 3)] == "2019-12-30,5.5,5.5,5.5,5.5,1000,5.5,0.5"
    # Parsing the written files again gives back the same store.
    reread = quote_lines(spark, {f"store/{t}": [text[(t, i)] for i in range(1, 1 + sum(k == t for k, _ in text))]
                                 for t in {k for k, _ in text}})
    assert spark_rows(ingest.stored_first_per_date(reread).drop("source")) == spark_rows(
        ingest.rebuild_store(lines, r).drop("source")
    )


def test_upsert_with_an_early_since_equals_a_full_rebuild_and_reruns_cleanly(spark, scratch_dir):
    lines, r, _ = _tables(spark)
    out = os.path.join(scratch_dir, "upsert")
    want = spark_rows(ingest.rebuild_store(lines, r))
    assert spark_rows(jobs.run_upsert(spark, lines, r, out, "2019-01-01T00:00:00Z")) == want
    assert spark_rows(jobs.run_upsert(spark, lines, r, out, "2019-01-01T00:00:00Z")) == want
    late = jobs.run_upsert(spark, lines, r, os.path.join(scratch_dir, "upsert2"), "2020-01-06T00:00:00Z")
    assert spark_rows(late) == spark_rows(ingest.rebuild_store(lines, r, since="2020-01-06T00:00:00Z"))


def test_upsert_empties_a_ticker_whose_latest_file_has_no_quote_in_range(spark, scratch_dir):
    files = {
        "landing/run-2/GONE": [HEADER7, None, "", quote("2021-01-04", 9)],
        "landing/run-2/KEPT": [HEADER7, quote("2020-01-03", 4), quote("2020-01-02", 3), quote("2020-01-02", 2)],
        "store/GONE": [HEADER8, quote("2019-12-31", 1, 0)],
        "store/KEPT": [HEADER8, quote("2019-12-31", 1, 0)],
        "store/OTHER": [HEADER8, quote("2019-12-31", 7, 0), None],
    }
    lines = quote_lines(spark, files, copies={"landing/run-2/KEPT": 2, "landing/run-2/GONE": 2})
    store = jobs.run_upsert(spark, lines, runs(spark, RUNS), scratch_dir, "2020-01-06T00:00:00Z")
    got = sorted((x["ticker"], str(x["date"]), int(x["close"]), int(x["change"])) for x in store.collect())
    assert got == [("KEPT", "2020-01-02", 3, -1), ("KEPT", "2020-01-03", 4, 0), ("OTHER", "2019-12-31", 7, 0)]


def test_refresh_and_backtest_resumes_without_refitting(spark, scratch_dir):
    days = [dt.date(2020, 1, 1) + dt.timedelta(days=i) for i in range(60)]
    files = {
        "store/T": [quote(str(d), 10, str((i % 5) - 2)) for i, d in enumerate(days)],
        "store/F": [quote(str(d), 10, str((i % 3) - 1)) for i, d in enumerate(days)],
    }
    lines, r = quote_lines(spark, files), runs(spark, RUNS)
    s = studies(spark, [(1, "svm", ["T", "F"]), (2, "svm", ["T"])])
    work = os.path.join(scratch_dir, "chain")
    first = spark_rows(jobs.run_refresh_and_backtest(spark, lines, r, s, work))
    again = spark_rows(jobs.run_refresh_and_backtest(spark, lines, r, s, work))
    assert first == again and len(first) == 2

    # A newer run lands: the store is rebuilt from it, and the studies are fitted again.
    files["landing/run-2/T"] = [quote(str(d), 10 + i % 7) for i, d in enumerate(days)]
    late = [(2, "w", "01-01-2020", "12-31-2020", dt.datetime(2020, 6, 1), "landing/run-2")]
    lines, r = quote_lines(spark, files), runs(spark, late)
    fresh = spark_rows(jobs.refresh_and_backtest_frame(ingest.rebuild_store(lines, r), s))
    assert spark_rows(jobs.run_refresh_and_backtest(spark, lines, r, s, work)) == fresh != first


def test_refresh_and_backtest_fits_only_studies_without_a_result(spark, scratch_dir, monkeypatch):
    days = [dt.date(2020, 1, 1) + dt.timedelta(days=i) for i in range(60)]
    files = {f"store/{t}": [quote(str(d), 10, str((i % k) - 1)) for i, d in enumerate(days)] for t, k in (("T", 5), ("F", 3))}
    lines, r = quote_lines(spark, files), runs(spark, RUNS)
    asked = []
    plain = jobs.refresh_and_backtest_frame

    def watched(store, todo):
        asked.append(sorted(x["study_id"] for x in todo.collect()))
        return plain(store, todo)

    monkeypatch.setattr(jobs, "refresh_and_backtest_frame", watched)
    one, two = [(1, "svm", ["T", "F"])], [(1, "svm", ["T", "F"]), (2, "svm", ["F", "T"])]
    jobs.run_refresh_and_backtest(spark, lines, r, studies(spark, one), scratch_dir)
    result = jobs.run_refresh_and_backtest(spark, lines, r, studies(spark, two), scratch_dir)
    assert asked == [[1], [2]] and result.count() == 2


def test_streamed_store_equals_the_rebuild_whatever_the_arrival_order(spark, scratch_dir):
    lines, r, _ = _tables(spark)
    source = os.path.join(scratch_dir, "arriving")
    # The newer run's file arrives first; the older run's files and a repeat delivery arrive later.
    order = [["landing/run-2/^IDX", "store/0005"], ["landing/run-1/^IDX", "store/^IDX"], ["landing/run-1/A+B"],
             ["landing/run-2/^IDX"]]
    work, checkpoint = os.path.join(scratch_dir, "tables"), os.path.join(scratch_dir, "checkpoint")
    for paths in order:
        quote_lines(spark, {p: FILES[p] for p in paths}).coalesce(1).write.mode("append").parquet(source)
        stream = streams.read_quote_line_stream(spark, source, glob="*.parquet")
        # A fresh query on the same checkpoint each time: a restart after a stop.
        streams.start_quote_ingest(stream.where("true"), r, work, checkpoint).awaitTermination()
    assert spark_rows(streams.read_streamed_store(spark, work)) == spark_rows(ingest.rebuild_store(lines, r))
    quarantined = streams.read_streamed_quarantine(spark, work).collect()
    assert [(q["file_path"], q["line_no"]) for q in quarantined] == [("landing/run-1/A+B", 3)]
    # Only the winning file of each ticker is kept, each of its dates once.
    kept = spark.read.parquet(f"{work}/store").where("date IS NOT NULL")
    assert kept.count() == kept.select("ticker", "date").distinct().count() == 7
    assert {x["source"] for x in kept.collect()} == {"landing/run-2/^IDX", "landing/run-1/A+B", "store/0005"}


def _tables_in_folders(spark, folder):
    """Write each table as a folder of several files, as Spark does."""
    for name, table in zip(("quote_lines", "fetch_runs", "ticker_lists"), _tables(spark)):
        table.repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_quote_board_and_quarantine_read_a_table_of_many_files(spark, scratch_dir):
    folder = _tables_in_folders(spark, scratch_dir)
    board = {r["ticker"]: (str(r["date"]), float(r["close"]), r["run_id"]) for r in stream_queries.streaming_latest_quotes(spark, folder).collect()}
    assert board == {"^IDX": ("2020-01-06", 16.0, 2), "A+B": ("2020-01-03", 7.25, 1)}
    bad = stream_queries.streaming_bad_line_quarantine(spark, folder).collect()
    assert [(b["file_path"], b["line_no"]) for b in bad] == [("landing/run-1/A+B", 3)]


def test_streamed_ingest_reads_a_table_of_many_files(spark, scratch_dir):
    lines, r, _ = _tables(spark)
    got = stream_queries.streaming_quote_ingest(spark, _tables_in_folders(spark, scratch_dir))
    assert spark_rows(got) == spark_rows(ingest.rebuild_store(lines, r))


def test_streamed_ingest_parses_only_the_files_that_win(spark, scratch_dir, monkeypatch):
    lines, r, _ = _tables(spark)
    lines.write.parquet(f"{scratch_dir}/arriving")
    parsed = []
    plain = streams.parse_quote_lines

    def watched(batch, *also):
        parsed.append({x["file_path"] for x in batch.select("file_path").collect()})
        return plain(batch, *also)

    monkeypatch.setattr(streams, "parse_quote_lines", watched)
    stream = streams.read_quote_line_stream(spark, f"{scratch_dir}/arriving")
    streams.start_quote_ingest(stream, r, f"{scratch_dir}/tables", f"{scratch_dir}/checkpoint").awaitTermination()
    assert parsed == [{"landing/run-2/^IDX", "landing/run-1/A+B", "store/0005"}]


def test_one_run_writes_its_files_and_reports_what_is_missing(spark, scratch_dir):
    lines, _, ls = _tables(spark)
    for _ in range(2):
        got = jobs.run_ingest_run(lines, ls, "landing/run-1", "w", scratch_dir, "01-01-2020", "01-05-2020")
        assert got.count() == 4
        text = {(x["ticker"], x["line_no"]): x["value"] for x in jobs.read_ticker_files(spark, f"{scratch_dir}/files").collect()}
        assert len(text) == 6 and text[("^IDX", 3)] == "2020-01-02,12,12,12,12,1000,12,-1"
        assert [tuple(x) for x in spark.read.parquet(f"{scratch_dir}/missing").collect()] == [(3, "MISSING")]


def test_history_table_keeps_known_days_and_takes_later_runs(spark, scratch_dir):
    lines, r, _ = _tables(spark)
    path = os.path.join(scratch_dir, "history")
    want = spark_rows(ingest.quote_history_merge(lines, r))
    early = lines.where("file_path NOT LIKE '%run-2%'")
    assert spark_rows(jobs.run_history_merge(early, r, path)) != want
    assert spark_rows(jobs.run_history_merge(lines.where("file_path LIKE '%run-2%'"), r, path)) == want
    assert spark_rows(jobs.run_history_merge(lines, r, path)) == want


def test_quarantine_table_and_backtest_log_are_complete_after_two_runs(spark, scratch_dir):
    lines, _, _ = _tables(spark)
    days = [dt.date(2020, 1, 1) + dt.timedelta(days=i) for i in range(60)]
    series = quote_lines(spark, {f"store/{t}": [quote(str(d), 10, str((i % k) - 1)) for i, d in enumerate(days)] for t, k in (("T", 5), ("F", 3))})
    for _ in range(2):
        bad = jobs.write_quarantine(lines, f"{scratch_dir}/quarantine").collect()
        assert [(b["file_path"], b["line_no"], b["ticker"], b["reason"]) for b in bad] == [("landing/run-1/A+B", 3, "A+B", "blank")]
        (result,) = jobs.run_svm_backtest(series, "store", ["T", "F"], scratch_dir).collect()
        (logged,) = spark.read.parquet(f"{scratch_dir}/result").collect()
        assert logged["auc"] == result["auc"] is not None
        assert spark.read.parquet(f"{scratch_dir}/decisions").count() == result["n_test"] == 31
