"""Approximate queries within their error bounds, and the backtest variants against each other."""

from __future__ import annotations

import datetime as dt
import math
import os

import numpy as np
import pandas as pd
import pytest

from tests.builders import quote, quote_lines, studies
from tests.conftest import data_root
from tests.oracle import duck
from tickerframe.operators import backtest as bt
from tickerframe.operators import correlation
from tickerframe.operators.correlation import approx_pair_correlation_screen, correlation_sketches, screen_candidates
from tickerframe.operators.series import stored_quotes
from tickerframe.operators.svm import linear_svc_weights, sgd_weights
from tickerframe.plans import backtests, reports
from tickerframe.sources.tables import load_tables


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.01")


def test_landed_days_within_five_percent(spark, folder):
    con = duck(folder)
    from tickerframe.functions.lines_sql import with_quote_rows

    exact = dict(con.execute(with_quote_rows(
        "SELECT ticker, count(DISTINCT date) FROM parsed WHERE starts_with(file_path, 'landing/') GROUP BY ticker"
    )).fetchall())
    lines = dict(con.execute(with_quote_rows(
        "SELECT ticker, count(*) FROM parsed WHERE starts_with(file_path, 'landing/') GROUP BY ticker"
    )).fetchall())
    got = {r["ticker"]: r for r in reports.approx_landed_days(spark, folder).collect()}
    assert set(got) == set(exact)
    for t, n in exact.items():
        assert abs(got[t]["days"] - n) <= 0.05 * n
        assert got[t]["lines"] == lines[t]


def test_change_quantiles_within_rank_tolerance(spark, folder):
    con = duck(folder)
    from tickerframe.functions.lines_sql import with_quote_rows

    values = con.execute(with_quote_rows(
        "SELECT ticker, CAST(change AS DOUBLE) FROM parsed WHERE starts_with(file_path, 'store/') AND n_fields = 8"
    )).fetchall()
    by_ticker = pd.DataFrame(values, columns=["ticker", "v"]).groupby("ticker")["v"].apply(sorted).to_dict()
    for r in reports.change_quantiles_approx(spark, folder).collect():
        vs = by_ticker[r["ticker"]]
        n = len(vs)
        assert r["n"] == n and r["p01"] <= r["p50"] <= r["p99"]
        for q, got in ((0.01, r["p01"]), (0.5, r["p50"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_screen_finds_correlated_pairs_among_few_candidates(spark):
    # Made-up prices: 300 independent series, of which the last 20 are followed closely by another one.
    rng = np.random.default_rng(7)
    values = rng.normal(size=(300, 250))
    values = np.vstack([values, values[-20:] + rng.normal(size=(20, 250)) * 0.4])
    days = [dt.date(2020, 1, 1) + dt.timedelta(days=i) for i in range(250)]
    frame = pd.DataFrame({"ticker": np.repeat([f"T{i:03}" for i in range(320)], 250), "date": days * 320, "close": values.ravel()})
    pairs = screen_candidates(correlation_sketches(spark.createDataFrame(frame))).collect()
    found = {(r["ticker_a"], r["ticker_b"]) for r in pairs}
    assert {(f"T{i + 280}", f"T{i + 300}") for i in range(20)} <= found
    assert len(found) < 0.05 * 320 * 319 / 2


def test_screen_reports_exact_correlations(spark):
    rng = np.random.default_rng(8)
    close = {t: np.round(100 + rng.normal(size=120) * 5, 2) for t in "ABCD"}
    close["E"] = np.round(close["B"] + rng.normal(size=120), 2)
    days = [dt.date(2020, 1, 1) + dt.timedelta(days=i) for i in range(120)]
    lines = quote_lines(spark, {f"store/{t}": [quote(str(d), c, 0) for d, c in zip(days, v)] for t, v in close.items()})
    (pair,) = approx_pair_correlation_screen(lines).collect()
    exact = np.corrcoef(close["B"], close["E"])[0, 1]
    assert (pair["ticker_a"], pair["ticker_b"], pair["n"]) == ("B", "E", 120)
    assert math.isclose(pair["corr"], exact, rel_tol=1e-9) and abs(pair["est_corr"] - exact) < 0.2


def test_screen_compares_blocks_of_tickers_without_sending_a_series_to_each_pair(spark, monkeypatch):
    # Made-up prices: ten noisy copies of one series, one of them constant on all days that it shares with the others.
    rng = np.random.default_rng(9)
    days = [dt.date(2020, 1, 1) + dt.timedelta(days=i) for i in range(120)]
    base = 100 + np.cumsum(rng.normal(size=120))
    close = {f"T{i}": dict(zip(days, np.round(base + rng.normal(size=120) * 0.2, 2))) for i in range(9)}
    close["T9"] = dict.fromkeys(days, 5.0) | {days[-1] + dt.timedelta(days=1 + i): 5.0 + i for i in range(3)}
    lines = quote_lines(spark, {f"store/{t}": [quote(str(d), c, 0) for d, c in v.items()] * (1 + (t == "T3")) for t, v in close.items()})
    monkeypatch.setattr(correlation, "BLOCK_TICKERS", 3)
    rows = stored_quotes(lines).select("ticker", "date", "close")
    found = approx_pair_correlation_screen(lines)
    assert "SortMergeJoin" not in (plan := found._jdf.queryExecution().executedPlan().toString()) and "BroadcastHashJoin" not in plan
    got = {(r["ticker_a"], r["ticker_b"]): (r["n"], r["corr"]) for r in found.collect()}
    assert set(got) == {(f"T{i}", f"T{j}") for i in range(9) for j in range(i + 1, 9)}
    exact = correlation.correlate_pairs(spark.createDataFrame(list(got), "ticker_a string, ticker_b string"), rows, "close").collect()
    for r in exact:
        n, corr = got[r["ticker_a"], r["ticker_b"]]
        assert n == r["n"] and math.isclose(corr, r["corr"], rel_tol=1e-9)


def test_job_and_sweep_agree_with_study_backtests(spark, folder):
    t = load_tables(spark, folder)
    study = {r["study_id"]: r for r in bt.svm_backtest_studies(t.quote_lines, t.studies).collect()}
    first_svm = min(k for k, r in study.items())
    tickers = [r["tickers"] for r in t.studies.where(f"study_id = {first_svm}").collect()][0]
    job = backtests.svm_backtest_job(spark, folder, "store", list(tickers)).collect()[0]
    assert job["status"] == study[first_svm]["status"]
    assert job["n_test"] == study[first_svm]["n_test"] and job["weights"] == study[first_svm]["weights"]

    sweep = bt.target_sweep_backtest(t.quote_lines, t.ticker_lists).collect()
    requests = spark.createDataFrame(
        [(i, r["tickers"]) for i, r in enumerate(bt.list_requests(t.ticker_lists).orderBy("list_name", "position").collect())],
        "study_id bigint, tickers array<string>",
    )
    direct = {r["study_id"]: r for r in bt.backtest(requests, bt.change_series(t.quote_lines), ["study_id"]).collect()}
    ordered = sorted(sweep, key=lambda r: (r["list_name"], r["position"]))
    assert [r["status"] for r in ordered] == [direct[i]["status"] for i in range(len(ordered))]
    assert [r["weights"] for r in ordered] == [direct[i]["weights"] for i in range(len(ordered))]


def test_walk_forward_retrains_before_every_fold_and_adds_up(spark):
    rng = np.random.default_rng(3)
    days = [dt.date(2020, 1, 1) + dt.timedelta(days=i) for i in range(200)]
    close = {t: np.round(50 + np.cumsum(rng.normal(size=200)), 2) for t in "TF"}
    lines = quote_lines(spark, {f"store/{t}": [quote(str(d), c, 0) for d, c in zip(days, close[t])] for t in "TF"})
    asked = studies(spark, [(1, "svm", ["T", "F"]), (2, "svm", ["T"]), (3, "svm", ["T", "NONE"])])
    got = bt.walk_forward(lines, asked).collect()
    assert {r["study_id"]: r["status"] for r in got} == {1: "ok", 2: "too_few_tickers", 3: "unknown_ticker"}
    change = {t: np.round(np.diff(close[t]), 2) for t in "TF"}
    # Day i's feature predicts the target on day i + 1; the last date has index 199.
    x, y, fold = change["F"][:-1, None], change["T"][1:], (199 - np.arange(2, 200)) // 30 + 1
    profit, hits = 0.0, []
    folds = sorted((r for r in got if r["study_id"] == 1), key=lambda r: -r["fold"])
    assert [r["fold"] for r in folds] == list(range(fold.max() - 1, 0, -1))
    for r in folds:
        train, test = fold > r["fold"], fold == r["fold"]
        w, _ = sgd_weights(x[train], (y[train] > 0).astype(float), np.ones(train.sum()))
        buy = x[test] @ w > 0
        profit += y[test][buy].sum()
        hits += zip(buy, y[test] > 0)
        assert (r["n_train"], r["n_test"], r["n_buys"]) == (train.sum(), test.sum(), buy.sum())
        assert np.allclose(r["weights"], w) and math.isclose(r["cumulative_pnl"], profit, abs_tol=1e-6)
        auc = (np.mean([b for b, up in hits if up]) + np.mean([not b for b, up in hits if not up])) / 2
        assert math.isclose(r["cumulative_auc"], auc)


def test_converging_solver_reaches_the_least_loss_or_says_so():
    rng = np.random.default_rng(5)
    x = rng.normal(size=(300, 3)) * [1, 10, 0.1]
    y = (x @ [1, 0.1, -5] + rng.normal(size=300) > 0).astype(float)
    weight = rng.integers(1, 4, 300).astype(float)
    w, _, converged = linear_svc_weights(x, y, weight)
    assert converged and not linear_svc_weights(x, y, weight, max_iter=0)[2]
    std = np.sqrt(np.average((x - np.average(x, axis=0, weights=weight)) ** 2, axis=0, weights=weight))

    def loss(v):
        return 0.005 * v @ v + np.average(np.maximum(1 - (2 * y - 1) * (x / std @ v), 0) ** 2, weights=weight)

    best = loss(w * std)
    assert all(loss(w * std + rng.normal(size=3) * size) > best for size in (1e-3, 0.1, 1) for _ in range(50))


def test_converging_backtest_gives_each_study_a_status(spark, folder):
    plain = {r["study_id"]: r for r in backtests.svm_backtest_studies(spark, folder).collect()}
    for r in backtests.linear_svc_backtest(spark, folder).collect():
        assert (r["status"], r["n_train"], r["n_test"]) == tuple(plain[r["study_id"]][c] for c in ("status", "n_train", "n_test"))
        assert r["converged"] is (True if r["status"] == "ok" else None)


def test_decision_log_adds_up_to_the_summary(spark, folder, scratch_dir):
    t = load_tables(spark, folder)
    path = os.path.join(scratch_dir, "decisions")
    summary = {r["study_id"]: r for r in bt.svm_backtest_studies(t.quote_lines, t.studies, decisions_dir=path).collect()}
    log = spark.read.parquet(path).toPandas()
    for study, r in summary.items():
        days = log[log["study_id"] == study]
        if r["status"] != "ok":
            continue
        assert int(days["weight"].sum()) == r["n_test"]
        assert int(days.loc[days["buy"], "weight"].sum()) == r["n_buys"]
        assert math.isclose(float((days["pnl"].astype(float) * days["weight"]).sum()), r["total_pnl"], abs_tol=1e-6)
