"""Clusters, regimes and next-day signals against plain computations over the same stored quotes."""

from __future__ import annotations

import itertools
import math
import os

import numpy as np
import pytest

from tests.conftest import data_root
from tests.oracle import duck, spark_rows
from tickerframe.functions.lines_sql import with_quote_rows
from tickerframe.operators.svm import sgd_weights
from tickerframe.plans import backtests, jobs

STORED = with_quote_rows(
    """
SELECT ticker, date, CAST(arg_min(close, row(line_no, file_path)) AS DOUBLE) AS close,
       CAST(arg_min(adj_close, row(line_no, file_path)) FILTER (adj_close > 0) AS DOUBLE) AS adj_close
FROM parsed WHERE starts_with(file_path, 'store/') GROUP BY ticker, date ORDER BY ticker, date
"""
)


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


def stored(folder, value):
    series = {}
    for ticker, date, close, adjusted in duck(folder).execute(STORED).fetchall():
        if (v := close if value == "close" else adjusted) is not None:
            series.setdefault(ticker, {})[date] = v
    return series


def cheapest(r, least):
    """The least cost of any split, by trying all."""
    cost = lambda a, b: (b - a) * math.log(max(np.mean(r[a:b] ** 2), 1e-12)) + 3 * math.log(len(r))
    best = [0.0] + [math.inf] * len(r)
    for b in range(1, len(r) + 1):
        best[b] = min([best[a] + cost(a, b) for a in range(b - least + 1) if best[a] < math.inf], default=math.inf)
    return best[-1], cost


def test_signals_equal_a_direct_fit(spark, folder, scratch_dir):
    series = stored(folder, "close")
    changes = {t: dict(zip(sorted(s)[1:], np.round(np.diff([s[d] for d in sorted(s)]), 4))) for t, s in series.items()}
    want = []
    for study, tickers in duck(folder).execute("SELECT study_id, tickers FROM studies WHERE kind = 'svm'").fetchall():
        status, rest = "ok", (None,) * 5
        if len(tickers) < 2:
            status = "too_few_tickers"
        elif not all(t in series for t in tickers):
            status = "unknown_ticker"
        else:
            target, *features = tickers
            dates = sorted(series[target])
            days = set.intersection(*(set(changes[t]) for t in features))
            pairs = [(d, next((x for x in dates if x > d), None)) for d in sorted(days)]
            pairs = [(d, e) for d, e in pairs if e in changes[target]]
            x = np.array([[changes[t][d] for t in features] for d, _ in pairs])
            y = np.array([float(changes[target][e] > 0) for _, e in pairs])
            if not pairs:
                status = "no_training_rows"
            elif dates[-1] not in days:
                status = "no_current_features"
            else:
                w = sgd_weights(x, y, np.ones(len(y)))[0]
                margin = float(np.dot(w, [changes[t][dates[-1]] for t in features]))
                rest = target, dates[-1].isoformat(), len(pairs), round(margin, 6), margin > 0
        want.append((study, status, *rest))
    for _ in range(2):
        got = spark_rows(backtests.next_day_signals(spark, folder, scratch_dir + "/signals"))
        assert [r[:5] + r[6:] for r in got] == [r[:5] + r[6:] for r in sorted(want)]
        assert np.allclose([r[5] or 0 for r in got], [r[5] or 0 for r in sorted(want)], rtol=1e-5, atol=1e-5)
        assert jobs.read_signals(spark, scratch_dir + "/signals").count() == sum(r[1] == "ok" for r in want)
        assert spark.read.parquet(scratch_dir + "/signals").count() == sum(r[1] == "ok" for r in want)
