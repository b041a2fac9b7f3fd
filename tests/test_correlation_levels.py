"""A correlation doesn't depend on the level of either series."""

import random
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest

from tickerframe.operators.correlation import correlate_pairs


def correlation(spark, a, b):
    days = [date(2020, 1, 1) + timedelta(days=i) for i in range(len(a))]
    rows = [(t, d, v) for t, series in (("A", a), ("B", b)) for d, v in zip(days, series)]
    frame = spark.createDataFrame(rows, "ticker string, date date, close decimal(18,4)")
    return correlate_pairs(spark.createDataFrame([("A", "B")], "ticker_a string, ticker_b string"), frame).first()


@pytest.mark.parametrize("level", [0, 100_000, 10_000_000, 1_000_000_000])
def test_adding_a_constant_changes_nothing(spark, level):
    rng = random.Random(1)
    a = [Decimal(rng.randrange(1000, 9000)).scaleb(-2) for _ in range(500)]
    b = [(x + Decimal(rng.randrange(0, 7000)).scaleb(-2)) for x in a]
    wanted = np.corrcoef(np.array(a, float), np.array(b, float))[0, 1]
    assert correlation(spark, [x + level for x in a], [x + level for x in b]).corr == pytest.approx(wanted, abs=1e-9)


def test_only_constant_or_single_days_give_null(spark):
    one = Decimal("5")
    assert correlation(spark, [one] * 5, [one + i for i in range(5)]).corr is None
    assert correlation(spark, [one], [one]).corr is None
    assert correlation(spark, [one, one + 1], [one + 10**9, one + 10**9 + 2]).corr == pytest.approx(1)
