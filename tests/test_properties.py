"""Properties on generated series (made-up closes), compared with direct numpy computations."""

from __future__ import annotations

import datetime as dt

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.builders import quote, quote_lines
from tickerframe.operators import correlation, series

DAY0 = dt.date(2020, 1, 1)

closes = st.lists(
    st.tuples(st.integers(0, 12), st.integers(100, 999)), min_size=1, max_size=14
)


def _lines(rows):
    return [quote(str(DAY0 + dt.timedelta(days=d)), f"{c / 10:.1f}", 0) for d, c in rows]


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(a=closes, b=closes)
def test_pair_correlation_equals_the_expanded_join(spark, a, b):
    lines = quote_lines(spark, {"store/A": _lines(a), "store/B": _lines(b)})
    reqs = spark.createDataFrame([("A", "B"), ("B", "A")], "ticker_a string, ticker_b string")
    got = {(r["ticker_a"], r["ticker_b"]): (r["n"], r["corr"])
           for r in correlation.correlate_pairs(reqs, series.stored_quotes(lines)).collect()}
    pairs = [(x / 10, y / 10) for da, x in a for db, y in b if da == db]
    n = len(pairs)
    assert got[("A", "B")][0] == got[("B", "A")][0] == n
    xs, ys = np.array([p[0] for p in pairs]), np.array([p[1] for p in pairs])
    if n < 2 or xs.min() == xs.max() or ys.min() == ys.max():
        assert got[("A", "B")][1] is None
    else:
        want = float(np.corrcoef(xs, ys)[0, 1])
        r = got[("A", "B")][1]
        assert abs(r - want) < 1e-9 and r == got[("B", "A")][1] and -1.0 <= r <= 1.0


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(a=closes)
def test_changes_telescope_to_oldest_minus_newest(spark, a):
    lines = quote_lines(spark, {"landing/run-1/A": _lines(a)})
    rows = series.close_change(lines).collect()
    first = {}
    for line_no, (d, c) in enumerate(a, start=1):
        first.setdefault(d, (line_no, c))
    by_date = {r["date"]: r for r in rows if first[(r["date"] - DAY0).days][0] == r["line_no"]}
    total = sum(float(r["change"]) for r in by_date.values())
    oldest, newest = min(first), max(first)
    assert abs(total - (first[oldest][1] - first[newest][1]) / 10) < 1e-9


def test_results_ignore_input_order_and_partitioning(spark):
    import os

    from tests.conftest import data_root
    from tests.oracle import spark_rows
    from tickerframe.operators.backtest import svm_backtest_studies
    from tickerframe.sources.tables import load_tables

    t = load_tables(spark, os.path.join(data_root(), "sf0.01"))
    one = t.quote_lines.repartition(1)
    many = t.quote_lines.repartition(13).orderBy("value")
    assert spark_rows(correlation.correlation_studies(one, t.studies)) == spark_rows(
        correlation.correlation_studies(many, t.studies)
    )
    w1 = {r["study_id"]: r["weights"] for r in svm_backtest_studies(one, t.studies).collect()}
    w2 = {r["study_id"]: r["weights"] for r in svm_backtest_studies(many, t.studies).collect()}
    assert w1 == w2
