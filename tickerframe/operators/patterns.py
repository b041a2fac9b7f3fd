"""What moves before, like or with what: leading tickers, similar stretches of prices, and the market's common movements.

Series are compared as products of matrices, a block of series against a block of those asked about, so the
rows shuffled grow with series times blocks and not with pairs. Each task reports only the best of its block.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerframe.operators.risk import adjusted_returns, close_series, shared_correlations
from tickerframe.session import materialized

#: Series in a block, and how many latest stretches or targets are compared with it in one task.
BLOCK_SERIES, BLOCK_STRETCHES, BLOCK_TARGETS = 128, 4096, 128
#: Latest stretches in one product of matrices.
STEP = 256
#: A factor is found once what is left of it after another pass over the returns is this small a part.
PRECISION = 1e-8


def _in_blocks(series: DataFrame, asked: DataFrame, asked_in_block: int, compare: Callable, schema: str) -> DataFrame:
    """Run ``compare`` on each block of ``series`` with each block of ``asked``; both have a ``ticker``."""
    ones, twos = -(-series.count() // BLOCK_SERIES) or 1, -(-asked.count() // asked_in_block) or 1
    own = lambda blocks: F.pmod(F.xxhash64("ticker"), F.lit(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    left = series.select("*", own(ones).alias("one"), every(twos).alias("two")).groupBy("one", "two")
    right = asked.select("*", own(twos).alias("two"), every(ones).alias("one")).groupBy("one", "two")
    return left.cogroup(right).applyInPandas(compare, schema)


def leading_tickers(series: DataFrame, targets: DataFrame, k: int, holdout_days: int = 30) -> DataFrame:
    """For each target, the tickers whose changes best precede its own: target, feature, score.

    Both tables have the columns of ``close_series``. A ticker's change on a day is paired with the target's change on its next stored
    date, if that lies before the last ``holdout_days``. The score is the size of the correlation times the root
    of the number of pairs. Tickers that end before those last days are left out. At least the ``k`` best are returned.
    """

    def compare(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows) and len(asked):
            rows = rows.sort_values("ticker")
            ends = [x for days in (*rows["days"], *asked["days"]) for x in (days[0], days[-1])]
            first, width = min(ends), max(ends) - min(ends) + 1
            there, moves = np.zeros((2, len(rows), width))
            for i, (days, closes) in enumerate(zip(rows["days"], rows["closes"])):
                there[i, days[1:] - first], moves[i, days[1:] - first] = 1, np.diff(closes)
            known, next_moves = np.zeros((2, len(asked), width))
            for i, (days, closes) in enumerate(zip(asked["days"], asked["closes"])):
                trained = days[1:] < days[-1] - holdout_days
                after = np.repeat(np.diff(closes)[trained], np.diff(days)[trained])
                span = slice(days[0] - first, days[0] - first + len(after))
                known[i, span], next_moves[i, span] = 1, after
            n, corr = shared_correlations(there, moves, known, next_moves)
            names, last = rows["ticker"].to_numpy(object), np.array([days[-1] for days in rows["days"]])
            for i, (target, days) in enumerate(zip(asked["ticker"], asked["days"])):
                score = (np.abs(corr[:, i]) * np.sqrt(n[:, i])).round(9)
                score[(names == target) | (last < days[-1] - holdout_days)] = np.nan
                best = np.argsort(-score, kind="stable")[:k]
                found += [(target, names[j], score[j]) for j in best if score[j] == score[j]]
        return pd.DataFrame(found, columns=["target", "feature", "score"])

    return _in_blocks(series, targets, BLOCK_TARGETS, compare, "target string, feature string, score double")


def shapes(stretches: np.ndarray) -> np.ndarray:
    """Each row less its mean, in units of its standard deviation."""
    return (stretches - stretches.mean(1, keepdims=True)) / stretches.std(1, keepdims=True)


def nearest_stretches(days: np.ndarray, closes: np.ndarray, begins: np.ndarray, wanted: np.ndarray) -> pd.DataFrame:
    """Of one series, the stretch nearest to each wanted shape among those that end before the day it begins.

    Products of matrices find the nearest up to rounding; the distance is then computed directly. Columns: ask, start, end, distance.
    """
    length = wanted.shape[1]
    stretches = np.lib.stride_tricks.sliding_window_view(closes, length) if len(closes) >= length else np.zeros((0, length))
    first = np.flatnonzero(stretches.max(1, initial=-np.inf) > stretches.min(1, initial=np.inf))
    past = shapes(stretches[first])
    reach = np.searchsorted(days[first + length - 1], begins)
    found = []
    for at in range(0, len(wanted), STEP):
        some = reach[at : at + STEP]
        likeness = past[: some.max()] @ wanted[at : at + STEP].T
        likeness[np.arange(len(likeness))[:, None] >= some] = -np.inf
        row, ask = np.nonzero((likeness >= likeness.max(0, initial=-np.inf) - 1e-9) & (some > 0))
        distance = np.sqrt(((past[row] - wanted[at + ask]) ** 2).sum(1)).round(9)
        order = np.lexsort((row, distance, ask))
        order = order[np.unique(ask[order], return_index=True)[1]]
        start = first[row[order]]
        found.append(pd.DataFrame({"ask": at + ask[order], "start": days[start], "end": days[start + length - 1], "distance": distance[order]}))
    return pd.concat(found)


def similar_price_patterns(quote_lines: DataFrame, length: int = 20, k: int = 5) -> DataFrame:
    """For each stored ticker, the ``k`` tickers with a past stretch that most resembles its latest ``length`` closes.

    Stretches are compared by shape, whatever their price level and scale, and end before the latest one begins. A ticker counts once,
    with its nearest stretch. Constant stretches have no shape. Columns: ticker, rank, match_ticker, match_start, match_end, distance.
    """
    if length < 2:
        raise ValueError("length must be 2 or more")
    series = close_series(quote_lines)
    latest = series.where(F.size("days") >= length).select(
        "ticker", F.element_at("days", -length).alias("begins"), F.slice("closes", -length, length).alias("closes")
    ).where(F.array_max("closes") > F.array_min("closes"))

    def compare(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        columns = ["ticker", "match_ticker", "start", "end", "distance"]
        if not len(rows) or not len(asked):
            return pd.DataFrame(columns=columns)
        wanted, begins = shapes(np.stack(asked["closes"])), asked["begins"].to_numpy()
        best = None
        for ticker, days, closes in zip(rows["ticker"], rows["days"], rows["closes"]):
            near = nearest_stretches(days, closes, begins, wanted).assign(match_ticker=ticker)
            best = near if best is None else pd.concat([best, near]).sort_values(["ask", "distance", "match_ticker"]).groupby("ask").head(k)
        return best.assign(ticker=asked["ticker"].to_numpy(object)[best["ask"]])[columns]

    found = _in_blocks(series, latest, BLOCK_STRETCHES, compare, "ticker string, match_ticker string, start int, end int, distance double")
    rank = F.row_number().over(Window.partitionBy("ticker").orderBy("distance", "match_ticker")).cast("int")
    dates = [F.date_from_unix_date(c).alias(f"match_{c}") for c in ("start", "end")]
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("ticker", "rank", "match_ticker", *dates, "distance")


def _standardised_returns(quote_lines: DataFrame) -> DataFrame:
    """Each ticker's log returns less their mean, in units of their deviation: ticker, days, z. Constant ones are left out."""

    def standardise(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("day")
        r = rows["r"].to_numpy()
        if r.max() - r.min() <= 1e-12:
            return pd.DataFrame(columns=["ticker", "days", "z"])
        return pd.DataFrame({"ticker": rows["ticker"].iloc[:1], "days": [rows["day"].to_numpy()], "z": [(r - r.mean()) / r.std()]})

    returns = adjusted_returns(quote_lines).select("ticker", F.unix_date("date").alias("day"), F.log("growth").alias("r"))
    return materialized(returns.groupBy("ticker").applyInPandas(standardise, "ticker string, days array<int>, z array<double>"), "standard-returns")


def _summed(series: DataFrame, first: int, size: int, width: int, weigh: Callable[[str, np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of all series, each times the ``width`` weights that ``weigh(ticker, days, z)`` gives it: a row per day."""
    names = [f"w{i}" for i in range(width)]

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, width))
        for batch in batches:
            for ticker, days, z in zip(batch["ticker"], batch["days"], batch["z"]):
                total[days - first] += np.outer(z, weigh(ticker, days - first, z))
        yield pd.DataFrame(total, columns=names).assign(day=np.arange(size, dtype=np.int32))

    rows = series.mapInPandas(add, ", ".join(f"{c} double" for c in names) + ", day int")
    return rows.groupBy("day").agg(*[F.sum(c).alias(c) for c in names]).toPandas().sort_values("day")[names].to_numpy()


def market_factors(quote_lines: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` main common movements of all stored tickers' adjusted returns: factor, ticker, share, loading.

    A factor is a direction over the tickers along which their standardised returns vary most, orthogonal to those before it;
    ``share`` is its part of all variation. The series stay in their partitions. Each pass over them multiplies a few
    columns, one number per calendar day, by the returns and back; only those columns reach the driver. Passes end once
    the factors no longer change.
    """
    series = _standardised_returns(quote_lines)
    bounds = series.agg(F.min(F.array_min("days")), F.max(F.array_max("days")), F.sum(F.size("z"))).first()
    schema = "factor int, ticker string, share double, loading double"
    if bounds[0] is None:
        return series.sparkSession.createDataFrame([], schema)
    first, size, total, width = bounds[0], bounds[1] - bounds[0] + 1, bounds[2], k + 5
    start = _summed(series, first, size, width, lambda ticker, days, z: np.append(1.0, np.random.default_rng(zlib.crc32(ticker.encode())).normal(size=width - 1)))
    basis, images, block = np.zeros((size, 0)), np.zeros((size, 0)), start
    while True:
        before = np.linalg.norm(block, axis=0).max()
        for _ in range(2):
            block = block - basis @ (basis.T @ block)
        new, sizes, _ = np.linalg.svd(block, full_matrices=False)
        new = new[:, sizes > 1e-10 * before]
        if not new.shape[1]:
            break
        block = _summed(series, first, size, new.shape[1], lambda ticker, days, z: z @ new[days])
        basis, images = np.hstack([basis, new]), np.hstack([images, block])
        product = basis.T @ images
        values, turns = np.linalg.eigh((product + product.T) / 2)
        values, turns = values[::-1][:k], turns[:, ::-1][:, :k]
        factors = basis @ turns
        if (np.linalg.norm(images @ turns - factors * values, axis=0) <= PRECISION * values[0]).all() and len(values) == k:
            break
    real = values > 1e-10 * total
    values, factors = values[real], factors[:, real] / np.sqrt(values[real])
    factors = factors * np.where(start[:, 0] @ factors < 0, -1, 1)

    def load(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            loadings = [z @ factors[days - first] for days, z in zip(batch["days"], batch["z"])]
            for i, value in enumerate(values):
                yield pd.DataFrame({"factor": i + 1, "ticker": batch["ticker"], "share": value / total, "loading": [x[i] for x in loadings]})

    return series.mapInPandas(load, schema)
