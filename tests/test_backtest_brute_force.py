"""The model queries against a direct, row-by-row implementation of the same rules.

Training and holdout rows come from the DuckDB statements of the example
queries; the descent, predictions, profit and AUCs are then computed with
plain Python loops over the expanded rows and compared with the Spark results.
"""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import defaultdict

import pytest

from tests.conftest import data_root
from tests.oracle import duck
from tickerframe.plans import backtests, backtests_sql


def descend(rows: list[tuple[float, list[float]]], iterations: int = 100) -> tuple[list[float], int]:
    """Full-batch hinge subgradient descent, step 1/sqrt(t), L2 0.01, stop on a small update."""
    k = len(rows[0][1])
    w = [0.0] * k
    t = 0
    for t in range(1, iterations + 1):
        g = [0.0] * k
        for label, x in rows:
            s = 2.0 * label - 1.0
            if s * sum(a * b for a, b in zip(w, x)) < 1.0:
                for i in range(k):
                    g[i] += s * x[i]
        g = [v / len(rows) for v in g]
        rate = 1.0 / math.sqrt(t)
        new = [wi * (1.0 - 0.01 * rate) + rate * gi for wi, gi in zip(w, g)]
        diff = math.sqrt(sum((a - b) ** 2 for a, b in zip(new, w)))
        norm = math.sqrt(sum(a * a for a in new))
        w = new
        if t >= 2 and diff < 0.001 * max(norm, 1.0):
            break
    return w, t


def expected(folder: str):
    con = duck(folder)
    training = defaultdict(list)
    for study, _date, label, features in con.execute(backtests_sql.TRAINING_SET_SQL).fetchall():
        training[study].append((float(label), [float(v) for v in features]))
    holdout = defaultdict(list)
    for study, date, change, features in con.execute(backtests_sql.HOLDOUT_SET_SQL).fetchall():
        holdout[study].append((date, float(change), [float(v) for v in features]))
    out = {}
    for study, rows in training.items():
        w, steps = descend(rows)
        days = [(d, c, sum(a * b for a, b in zip(w, x))) for d, c, x in holdout.get(study, [])]
        buys = [(c, m) for _d, c, m in days if m > 0]
        pos = [(c, m) for _d, c, m in days if c > 0.5]
        neg = [(c, m) for _d, c, m in days if c <= 0.5]
        auc = None
        if pos and neg:
            auc = (sum(m > 0 for _c, m in pos) / len(pos) + sum(m <= 0 for _c, m in neg) / len(neg)) / 2
        up = [m for _d, c, m in days if c > 0]
        down = [m for _d, c, m in days if c <= 0]
        auc_margin = None
        if up and down:
            won = sum((1.0 if a > b else 0.5 if a == b else 0.0) for a in up for b in down)
            auc_margin = won / (len(up) * len(down))
        out[study] = dict(
            weights=w, steps=steps, n_train=len(rows), n_test=len(days), n_buys=len(buys),
            pnl=sum(c for c, _m in buys), auc=auc, auc_margin=auc_margin,
            margins=sorted((str(d), round(m, 6)) for d, _c, m in days),
        )
    return out


def _close(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_model_queries_match_direct_implementation(spark, scale):
    folder = os.path.join(data_root(), scale)
    want = expected(folder)
    assert want, "the tables hold at least one trainable svm study"

    trained = {r["study_id"]: r for r in backtests.svm_train(spark, folder).collect()}
    assert set(trained) == set(want)
    for study, w in want.items():
        got = trained[study]
        assert got["n_train"] == w["n_train"] and got["steps"] == w["steps"]
        assert all(_close(a, b) for a, b in zip(got["weights"], w["weights"]))

    margins = defaultdict(list)
    for r in backtests.svm_predict(spark, folder).collect():
        margins[r["study_id"]].append((str(r["date"]), round(r["margin"], 6)))
        assert r["prediction"] == (1.0 if r["margin"] > 0 else 0.0)
    for study, w in want.items():
        got = sorted(margins.get(study, []))
        assert len(got) == len(w["margins"])
        assert all(g[0] == e[0] and _close(g[1], e[1], 1e-5) for g, e in zip(got, w["margins"]))

    totals = {r["study_id"]: r for r in backtests.total_pnl(spark, folder).collect()}
    aucs = {r["study_id"]: r for r in backtests.roc_auc(spark, folder).collect()}
    margin_aucs = {r["study_id"]: r for r in backtests.roc_auc_margin(spark, folder).collect()}
    results = {r["study_id"]: r for r in backtests.svm_backtest_studies(spark, folder).collect()}
    for study, w in want.items():
        assert totals[study]["n_test"] == w["n_test"] and totals[study]["n_buys"] == w["n_buys"]
        assert _close(float(totals[study]["total_pnl"]), w["pnl"])
        assert _close(aucs[study]["auc"], w["auc"])
        assert _close(margin_aucs[study]["auc"], w["auc_margin"])
        r = results[study]
        assert r["status"] == "ok"
        assert r["n_train"] == w["n_train"] and r["n_test"] == w["n_test"] and r["n_buys"] == w["n_buys"]
        assert _close(r["total_pnl"], w["pnl"]) and _close(r["auc"], w["auc"])


def next_day_expected(folder: str):
    """The next-trading-day backtest computed directly from the stored lines."""
    from tickerframe.functions.lines_sql import with_quote_rows

    con = duck(folder)
    rows = con.execute(with_quote_rows(
        "SELECT ticker, date, CAST(close AS DOUBLE), line_no, file_path FROM parsed WHERE starts_with(file_path, 'store/')"
    )).fetchall()
    first = {}
    for ticker, date, close, line_no, path in rows:
        key = (ticker, date)
        if key not in first or (line_no, path) < first[key][1]:
            first[key] = (close, (line_no, path))
    series = defaultdict(dict)
    for (ticker, date), (close, _) in first.items():
        series[ticker][date] = close
    change = {}
    for ticker, by_date in series.items():
        dates = sorted(by_date)
        change[ticker] = {d: by_date[d] - by_date[p] for p, d in zip(dates, dates[1:])}
    out = {}
    for study, tickers in con.execute("SELECT study_id, tickers FROM studies WHERE kind = 'svm'").fetchall():
        if len(tickers) < 2:
            out[study] = ("too_few_tickers",)
            continue
        if any(t not in series for t in set(tickers)):
            out[study] = ("unknown_ticker",)
            continue
        target, feats = tickers[0], tickers[1:]
        tdates = sorted(series[target])
        cutoff = max(tdates) - dt.timedelta(days=30)
        common = set.intersection(*(set(change[f]) for f in feats))
        train, hold = [], []
        for d in sorted(common):
            later = [t for t in tdates if t > d]
            if not later or later[0] not in change[target]:
                continue
            nd = later[0]
            x = [change[f][d] for f in feats]
            c = change[target][nd]
            (train if nd < cutoff else hold).append((1.0 if c > 0 else 0.0, c, x))
        if not train:
            out[study] = ("no_training_rows",)
            continue
        w, _ = descend([(label, x) for label, _c, x in train])
        margins = [(c, sum(a * b for a, b in zip(w, x))) for _l, c, x in hold]
        buys = [c for c, m in margins if m > 0]
        pos = [m for c, m in margins if c > 0]
        neg = [m for c, m in margins if c <= 0]
        auc = None
        if pos and neg:
            auc = (sum(m > 0 for m in pos) / len(pos) + sum(m <= 0 for m in neg) / len(neg)) / 2
        out[study] = ("ok", len(train), len(hold), len(buys), sum(buys), auc, w)
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_next_day_backtest_matches_direct_implementation(spark, scale):
    folder = os.path.join(data_root(), scale)
    want = next_day_expected(folder)
    got = {r["study_id"]: r for r in backtests.svm_backtest_next_day(spark, folder).collect()}
    assert set(got) == set(want)
    for study, w in want.items():
        r = got[study]
        assert r["status"] == w[0]
        if w[0] == "ok":
            assert (r["n_train"], r["n_test"], r["n_buys"]) == w[1:4]
            assert _close(r["total_pnl"], w[4]) and _close(r["auc"], w[5])
            assert all(_close(a, b) for a, b in zip(r["weights"], w[6]))
