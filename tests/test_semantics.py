"""The rules that are easy to get subtly wrong, on small invented tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tests.builders import HEADER7, HEADER8, quote, quote_lines, runs, studies
from tickerframe.functions.dates import month_first_date
from tickerframe.operators import correlation, history, ingest, quality, series
from tickerframe.operators.backtest import svm_backtest_studies, training_set
from tickerframe.sources.quote_files import parse_quote_lines, quarantine_bad_lines, scan_quote_directory


def test_parse_keeps_valid_lines_only(spark):
    lines = quote_lines(spark, {"store/X.L": [
        HEADER8,
        quote("2020-01-03", "12.5", 0) + "\r",
        quote("2020-01-02", "12.50", "-0.10"),
        quote("2020-01-01", "12.6", None),
        "",
        HEADER8,
        "2019-02-30,1,1,1,1,1,1,1",
        '"2020-01-05",1,1,1,1,1,1',
        "2020-01-06,null,null,null,null,null,null",
        "2020-01-07,1,1,1,1",
        "2020-01-08,1,1,1,,100,1",
        "2020-01-09,1O2,1,1,1,100,1",
        "2020-01-10,1,1,1,1,000,1",
    ]})
    rows = {r["line_no"]: r for r in parse_quote_lines(lines).collect()}
    assert sorted(rows) == [2, 3, 4, 13]
    assert rows[2]["close"] == rows[3]["close"] == Decimal("12.5000")
    assert rows[2]["change"] == 0 and rows[3]["change"] == Decimal("-0.1000") and rows[4]["change"] is None
    assert rows[13]["volume"] == 0.0 and rows[2]["ticker"] == "X.L"
    reasons = {r["line_no"]: r["reason"] for r in quarantine_bad_lines(lines).collect()}
    assert reasons == {5: "blank", 7: "bad_date", 8: "bad_date", 9: "bad_number", 10: "field_count",
                       11: "bad_number", 12: "bad_number"}


def test_a_file_delivered_twice_is_quarantined_once(spark):
    lines = quote_lines(spark, {"landing/run-1/Y": ["", "bad"]}, copies={"landing/run-1/Y": 2})
    assert quarantine_bad_lines(lines).count() == 2
    assert scan_quote_directory(lines, "landing").count() == 4


def test_change_is_close_minus_next_newer_close_whatever_the_line_order(spark):
    # Rising closes written in shuffled order: each change is negative, the newest is 0.
    closes = {"2020-01-06": 14, "2020-01-02": 10, "2020-01-07": 15, "2020-01-03": 11}
    lines = quote_lines(spark, {"landing/run-1/R": [HEADER7] + [quote(d, c) for d, c in closes.items()]})
    got = {str(r["date"]): r["change"] for r in series.close_change(lines).collect()}
    assert got == {"2020-01-07": 0, "2020-01-06": -1, "2020-01-03": -3, "2020-01-02": -1}
    assert sum(got.values()) == closes["2020-01-02"] - closes["2020-01-07"]


def test_shift_back_is_one_calendar_day_and_zero_is_down(spark):
    lines = quote_lines(spark, {"store/S": [quote("2020-01-06", 10, 0), quote("2020-01-03", 11, "0.5")]})
    shifted = {str(r["date"]) for r in series.shift_back(lines).collect()}
    assert shifted == {"2020-01-05", "2020-01-02"}
    labels = {str(r["date"]): r["label"] for r in series.direction_label(lines).collect()}
    assert labels == {"2020-01-06": 0.0, "2020-01-03": 1.0}


def test_ticker_is_the_base_name_and_patterns_search_only_it(spark):
    lines = quote_lines(spark, {
        "store/AB/AB.L": [quote("2020-01-02", 1, 0)],
        "store/AB/ABC.L": [quote("2020-01-02", 2, 0)],
        "store/XY": [quote("2020-01-02", 3, 0)],
    })
    assert {r["ticker"] for r in series.match_ticker(lines, "AB").collect()} == {"AB.L", "ABC.L"}
    assert series.match_ticker(lines, "XY/").count() == 0
    assert series.match_ticker(lines, "").count() == 3


def test_correlation_edge_cases(spark):
    days = [f"2020-01-{d:02d}" for d in range(1, 8)]
    lines = quote_lines(spark, {
        "store/UP": [quote(d, 10 + i, 0) for i, d in enumerate(days)],
        "store/DOWN": [quote(d, 30 - 2 * i, 0) for i, d in enumerate(days)],
        "store/FLAT": [quote(d, 5, 0) for d in days],
        "store/ONE": [quote(days[0], 1, 0)],
        "store/LATER": [quote("2021-01-01", 1, 0), quote("2021-01-02", 2, 0)],
        "store/TWICE": [quote(d, 10 + i, 0) for i, d in enumerate(days)] + [quote(days[0], 10, 0)],
    })
    reqs = spark.createDataFrame(
        [(1, "UP", "DOWN"), (2, "UP", "FLAT"), (3, "UP", "ONE"), (4, "UP", "LATER"), (5, "UP", "TWICE"),
         (6, "UP", "UP"), (7, "UP", "NONE")],
        "id int, ticker_a string, ticker_b string",
    )
    got = {r["id"]: (r["n"], r["corr"]) for r in correlation.correlate_pairs(reqs, series.stored_quotes(lines)).collect()}
    assert got[1][0] == 7 and abs(got[1][1] + 1.0) < 1e-12
    assert got[2] == (7, None)
    assert got[3] == (1, None)
    assert got[4] == (0, None)
    assert got[5][0] == 8 and got[5][1] > 0.99
    assert got[6][0] == 7 and abs(got[6][1] - 1.0) < 1e-12
    assert got[7] == (0, None)


def test_study_pairs_follow_request_order_and_keep_repeats(spark):
    s = studies(spark, [(1, "correlation", ["B", "A", "B"]), (2, "svm", ["A"]), (3, "svm", [])])
    got = [(r["study_id"], r["pos_a"], r["pos_b"], r["ticker_a"], r["ticker_b"])
           for r in correlation.ticker_pairs(s).orderBy("study_id", "pos_a", "pos_b").collect()]
    assert got == [(1, 1, 2, "B", "A"), (1, 1, 3, "B", "B"), (1, 2, 3, "A", "B")]


def test_month_first_bounds_and_epoch_days(spark):
    texts = ["07-19-2015", "07/19/2015", "02-30-2019", "2015-07-19", "02-29-2016", "7-19-2015"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r["d"] for r in df.select(month_first_date(F.col("t")).alias("d")).collect()]
    assert got == [dt.date(2015, 7, 19), dt.date(2015, 7, 19), None, None, dt.date(2016, 2, 29), None]
    lines = quote_lines(spark, {"store/E": [quote(d, 1, 0) for d in
                                            ["1970-01-01", "1970-01-31", "1970-02-01", "1969-12-31", "2015-02-29"]]})
    days = {str(r["date"]): r["epoch_day"] for r in series.epoch_days(lines).collect()}
    assert days == {"1970-01-01": 0, "1970-01-31": 30, "1970-02-01": 31, "1969-12-31": -1}


def test_rebuild_takes_the_latest_run_within_its_range(spark):
    lines = quote_lines(spark, {
        "landing/run-1/T": [HEADER7, quote("2020-01-03", 13), quote("2020-01-02", 12), quote("2020-01-01", 11)],
        "landing/run-2/T": [HEADER7, quote("2020-01-04", 24), quote("2020-01-03", 23), quote("2020-01-03", 99),
                            quote("2020-01-02", 22), quote("2019-12-31", 20)],
        "landing/run-3/T": [HEADER7, quote("2020-01-05", 35)],
        "store/T": [HEADER8, quote("2019-06-01", 1, 0)],
        "store/U": [HEADER8, quote("2019-06-02", 2, 0), quote("2019-06-02", 3, 0)],
    })
    r = runs(spark, [
        (1, "w", "01-01-2020", "01-03-2020", dt.datetime(2020, 1, 4), "landing/run-1"),
        (2, "w", "01-01-2020", "01-03-2020", dt.datetime(2020, 1, 5), "landing/run-2"),
        (3, "w", "01-01-2020", "2020-01-05", dt.datetime(2020, 1, 6), "landing/run-3"),
    ])
    store = {(x["ticker"], str(x["date"])): x for x in ingest.rebuild_store(lines, r).collect()}
    assert sorted(store) == [("T", "2020-01-02"), ("T", "2020-01-03"), ("U", "2019-06-02")]
    assert store[("T", "2020-01-03")]["close"] == 23 and store[("T", "2020-01-03")]["change"] == 0
    assert store[("T", "2020-01-02")]["change"] == -1
    assert store[("T", "2020-01-02")]["source"] == "landing/run-2/T"
    assert store[("U", "2019-06-02")]["close"] == 2


def test_a_run_that_keeps_no_row_still_replaces_the_stored_file(spark):
    lines = quote_lines(spark, {"landing/run-1/T": [quote("2021-01-01", 5)], "store/T": [quote("2019-01-01", 1, 0)]})
    r = runs(spark, [(1, "w", "01-01-2020", "01-02-2020", dt.datetime(2020, 1, 3), "landing/run-1")])
    assert ingest.rebuild_store(lines, r).count() == 0
    assert {x["ticker"] for x in ingest.store_sources(lines, r).collect()} == {"T"}


def test_missing_tickers_match_list_lines_exactly(spark):
    from tests.builders import lists

    lines = quote_lines(spark, {"landing/run-1/GOOD": [quote("2020-01-01", 1)]})
    r = runs(spark, [(1, "w", "01-01-2020", "01-02-2020", dt.datetime(2020, 1, 3), "landing/run-1")])
    ls = lists(spark, [("w", 1, "GOOD"), ("w", 2, " GOOD"), ("w", 3, "good"), ("w", 4, "  \t"), ("w", 5, "GOOD")])
    got = sorted((x["line_no"], x["symbol"]) for x in ingest.missing_tickers(r, ls, lines).collect())
    assert got == [(2, " GOOD"), (3, "good")]


def test_calendar_shift_means_fridays_train_only_from_saturday_rows(spark):
    # Target rows on Monday 6th and Tuesday 7th; features every weekday.
    days = ["2020-01-02", "2020-01-03", "2020-01-06", "2020-01-07", "2020-03-02"]
    lines = quote_lines(spark, {
        "store/T": [quote(d, 1, c) for d, c in zip(days, ["1", "-1", "2", "-2", "0"])],
        "store/F": [quote(d, 1, c) for d, c in zip(days, ["0.1", "0.2", "0.3", "0.4", "0.5"])],
    })
    s = studies(spark, [(1, "svm", ["T", "F"])])
    got = sorted((str(r["date"]), r["label"]) for r in training_set(lines, s).collect())
    assert got == [("2020-01-02", 0.0), ("2020-01-06", 0.0)]


def test_backtest_statuses(spark):
    lines = quote_lines(spark, {"store/A": [quote("2020-01-02", 1, "1")], "store/B": [quote("2020-01-02", 1, "1")],
                                "store/C": [quote("2020-01-02", 1)]})
    s = studies(spark, [(1, "svm", ["A"]), (2, "svm", ["A", "Z"]), (3, "svm", ["A", "B"]), (4, "svm", ["A", "C"])])
    got = {r["study_id"]: (r["status"], r["weights"]) for r in svm_backtest_studies(lines, s).collect()}
    assert got == {1: ("too_few_tickers", None), 2: ("unknown_ticker", None), 3: ("no_training_rows", None),
                   4: ("unknown_ticker", None)}


def test_ohlc_violations_and_flat_days(spark):
    lines = quote_lines(spark, {"landing/run-1/O": [
        quote("2020-01-01", 5, volume="000"),
        quote("2020-01-02", 5, open_=6, high=5.5, low=4),
        quote("2020-01-03", 5, high=4, low=6),
        quote("2020-01-04", 5, adj="-1"),
    ]})
    assert sorted(r["line_no"] for r in quality.ohlc_violations(lines).collect()) == [2, 3, 4]


def test_versions_count_each_instant_once_and_see_returns_to_older_values(spark):
    at = {f"landing/run-{i}/A": dt.datetime(2020, 2, day) for i, day in ((1, 1), (2, 1), (3, 2), (4, 3), (5, 4))}
    closes = dict(zip(at, (5, 9, 5, 6, 5)))
    files = {path: [HEADER7, None, "", quote("2020-01-02", c), quote("2020-01-02", 7)] for path, c in closes.items()}
    lines = quote_lines(spark, files, landed=at, copies={"landing/run-1/A": 3, "landing/run-4/A": 2})
    got = sorted((r["version"], int(r["close"]), r["known_from"].day, r["known_to"] and r["known_to"].day)
                 for r in history.quote_version_history(lines).collect())
    assert got == [(1, 5, 1, 3), (2, 6, 3, 4), (3, 5, 4, None)]
