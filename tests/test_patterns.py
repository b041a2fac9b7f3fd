"""Similar stretches, market factors and chosen features against plain computations over the same stored quotes."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from tests.builders import quote, quote_lines, studies
from tests.oracle import duck
from tests.test_risk import folder, stored
from tickerframe.operators import patterns
from tickerframe.operators.backtest import feature_search_backtest, next_day_backtest
from tickerframe.plans import backtests

__all__ = ["folder"]


def shape(closes):
    return (closes - closes.mean()) / closes.std()


def nearest(series, length, k):
    want = []
    for ticker, own in series.items():
        dates = sorted(own)
        latest = np.array([own[d] for d in dates[-length:]])
        if len(dates) < length or latest.min() == latest.max():
            continue
        found = []
        for other, closes in series.items():
            days = sorted(closes)
            near = []
            for i in range(len(days) - length + 1):
                past = np.array([closes[d] for d in days[i : i + length]])
                if days[i + length - 1] < dates[-length] and past.min() < past.max():
                    near.append((round(float(np.linalg.norm(shape(past) - shape(latest))), 9), days[i], days[i + length - 1]))
            found += [(d, other, a, b) for d, a, b in sorted(near)[:1]]
        found.sort(key=lambda x: x[:2])
        want += [(ticker, i + 1, other, a, b, d) for i, (d, other, a, b) in enumerate(found[:k])]
    return sorted(want)


def same_matches(got, want):
    got = sorted(tuple(r) for r in got)
    assert [r[:5] for r in got] == [r[:5] for r in want]
    assert np.allclose([r[5] for r in got], [r[5] for r in want], atol=1e-7)


def made_up(spark, closes):
    """Quotes invented for the test, one a day from the first of 2019."""
    day = lambda i: (dt.date(2019, 1, 1) + dt.timedelta(i)).isoformat()
    return quote_lines(spark, {f"store/{t}": [quote(day(i), c) for i, c in enumerate(x) if c] for t, x in closes.items()})


def test_scaled_constant_and_short_series(spark):
    wave = [10, 12, 11, 15, 10, 12, 11, 15]
    lines = made_up(spark, {"A": wave, "B": [3 * c for c in wave], "FLAT": [5] * 8, "NEW": [7, 8]})
    got = sorted(tuple(r) for r in patterns.similar_price_patterns(lines, length=4, k=3).collect())
    first, last = dt.date(2019, 1, 1), dt.date(2019, 1, 4)
    assert got == [(t, i + 1, m, first, last, 0.0) for t in "AB" for i, m in enumerate("AB")]
    assert patterns.similar_price_patterns(lines.limit(0)).collect() == []


def test_factors_of_few_and_of_many_series(spark):
    rng = np.random.default_rng(5)
    market, sector = rng.normal(0, 0.02, (2, 80))
    moves = {f"T{i:02}": market + (i % 2) * sector + rng.normal(0, 0.01, 80) for i in range(40)}
    rows = made_up(spark, {t: [round(float(c), 4) for c in 50 * np.exp(np.cumsum(r))] for t, r in moves.items()})
    got = patterns.market_factors(rows, k=2).toPandas()
    assert np.allclose(got.groupby("factor")["loading"].apply(lambda x: (x**2).sum()), 1)
    assert got.groupby("factor")["share"].first().is_monotonic_decreasing and (got.groupby("factor")["loading"].sum() >= 0).all()
    one = patterns.market_factors(made_up(spark, {"A": [1, 2, 3, 5], "B": [2, 4, 6, 10], "FLAT": [3, 3, 3]}), k=3).collect()
    assert sorted((r.factor, r.ticker, round(r.share, 6), round(r.loading, 6)) for r in one) == [(1, "A", 1.0, 0.707107), (1, "B", 1.0, 0.707107)]
    assert patterns.market_factors(rows.limit(0)).collect() == []


def leaders(series, target, k):
    own, found = series[target], []
    dates = sorted(own)
    cutoff = dates[-1] - dt.timedelta(30)
    change = lambda s: dict(zip(sorted(s)[1:], np.diff([s[d] for d in sorted(s)])))
    mine = change(own)
    for other, closes in series.items():
        pairs = [(c, next((x for x in dates if x > d), None)) for d, c in change(closes).items()]
        pairs = [(c, mine[d]) for c, d in pairs if d in mine and d < cutoff]
        if other != target and max(closes) >= cutoff and len(pairs) > 1 and np.ptp(pairs, axis=0).min() > 1e-9:
            found.append((-round(abs(np.corrcoef(np.transpose(pairs))[0, 1]) * math.sqrt(len(pairs)), 8), other))
    return [t for _, t in sorted(found)[:k]]


def test_features_are_the_best_leaders(spark, folder):
    series = stored(folder, "close")
    firsts = duck(folder).execute("SELECT DISTINCT tickers[1] FROM studies WHERE kind = 'svm' AND len(tickers) > 0").fetchall()
    got = {r.target: r for r in backtests.feature_search_backtest(spark, folder).collect()}
    assert {t: r.features for t, r in got.items()} == {t: leaders(series, t, 5) for (t,) in firsts if t in series}


def test_chosen_features_are_backtested_without_look_ahead(spark):
    rng = np.random.default_rng(8)
    lead = rng.normal(0, 1, 121)
    paths = {"LEAD": lead, "T": np.append(0, lead[:-1]), "NOISE": rng.normal(0, 1, 121), "OLD": np.append(lead[:60], np.full(61, np.nan))}
    closes = {t: [0 if np.isnan(c) else round(float(c), 2) for c in 100 + np.cumsum(x)] for t, x in paths.items()}
    wanted = studies(spark, [(1, "svm", ["T", "NOISE"]), (2, "svm", ["T"]), (3, "svm", ["GONE", "T"]), (4, "svm", []), (5, "correlation", ["NOISE"])])
    (got,) = feature_search_backtest(made_up(spark, closes), wanted, k=1).collect()
    (same,) = next_day_backtest(made_up(spark, closes), studies(spark, [(1, "svm", ["T", "LEAD"])])).collect()
    assert got.target == "T" and got.features == ["LEAD"] and got.auc > 0.9 and tuple(got)[2:] == tuple(same)[1:]
    later = {t: [c if i < 90 or not c else 200 - c for i, c in enumerate(x)] for t, x in closes.items()}
    assert feature_search_backtest(made_up(spark, later), wanted, k=2).first().features == feature_search_backtest(made_up(spark, closes), wanted, k=2).first().features
    (alone,) = feature_search_backtest(made_up(spark, {"T": closes["T"]}), wanted).collect()
    assert (alone.features, alone.status, alone.weights) == ([], "too_few_tickers", None)
