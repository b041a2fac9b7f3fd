"""Pearson correlation of ticker pairs over the dates both have.

Design for scale: the raw series are first reduced to *moments per (ticker,
date)*: row count, sum, sum of squares, min and max. That is a partially
aggregated ``groupBy`` (repeated deliveries collapse map-side), and it is all a
pair needs: when a date repeats m_a times on one side and m_b times on the
other, the inner join on date has m_a*m_b rows whose sums follow exactly from
the moments. So every requested pair costs one join of per-date moments and one
grouped aggregate, never the row explosion of joining raw repeated lines, and
the number of Spark jobs does not grow with the number of pairs. Each distinct
unordered ticker pair is computed once however many studies or lists request it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerframe.operators.ingest import first_per_date
from tickerframe.operators.series import stored_quotes
from tickerframe.session import materialized

_MOMENTS = ["m", "s", "ss", "lo", "hi"]


def distinct_values(rows: DataFrame, value: str = "value") -> DataFrame:
    """Per (ticker, date): each distinct ``value`` above the ticker's least (v), and how often it occurs (k).

    A correlation doesn't change with a series' level, but sums of squares of large, nearly equal
    numbers lose it. So the least value is subtracted first, exactly, as decimals.
    """
    seen = rows.where(F.col(value).isNotNull()).groupBy("ticker", "date", F.col(value).alias("v")).agg(F.count("*").alias("k"))
    v = (F.col("v") - F.min("v").over(Window.partitionBy("ticker"))).cast("double")
    return seen.select("ticker", "date", "k", v.alias("v"))


def date_moments(rows: DataFrame, value: str = "value") -> DataFrame:
    """Per (ticker, date): count, sum, sum of squares, min and max of ``value`` above the ticker's least."""
    return (
        distinct_values(rows, value)
        .groupBy("ticker", "date")
        .agg(
            F.sum("k").alias("m"),
            F.sum(F.col("k") * F.col("v")).alias("s"),
            F.sum(F.col("k") * F.col("v") * F.col("v")).alias("ss"),
            F.min("v").alias("lo"),
            F.max("v").alias("hi"),
        )
    )


def _side(moments: DataFrame, suffix: str) -> DataFrame:
    return moments.select(
        F.col("ticker").alias(f"t{suffix}"), "date", *[F.col(c).alias(f"{c}{suffix}") for c in _MOMENTS]
    )


def _joined_contributions(keys: DataFrame, moments: DataFrame) -> DataFrame:
    """Per (t1, t2, date): the sums the inner join of the two series' rows on that date contributes."""
    a, b = _side(moments, "1"), _side(moments, "2")
    joined = keys.join(a, "t1").join(b, ["t2", "date"])
    return joined.select(
        "t1",
        "t2",
        "date",
        (F.col("m1") * F.col("m2")).alias("n"),
        (F.col("m2") * F.col("s1")).alias("sx"),
        (F.col("m1") * F.col("s2")).alias("sy"),
        (F.col("m2") * F.col("ss1")).alias("sxx"),
        (F.col("m1") * F.col("ss2")).alias("syy"),
        (F.col("s1") * F.col("s2")).alias("sxy"),
        F.col("lo1"),
        F.col("hi1"),
        F.col("lo2"),
        F.col("hi2"),
    )


def pearson(n: Column, sx: Column, sy: Column, sxx: Column, syy: Column, sxy: Column,
            lo1: Column, hi1: Column, lo2: Column, hi2: Column) -> Column:
    """Sample Pearson correlation from sums; null when n < 2 or either side is constant."""
    nd = n.cast("double")
    cov = sxy - sx * sy / nd
    vx = sxx - sx * sx / nd
    vy = syy - sy * sy / nd
    r = F.try_divide(cov, F.sqrt(vx) * F.sqrt(vy))
    ok = (n >= 2) & (lo1 < hi1) & (lo2 < hi2)
    return F.when(ok, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def pair_keys(requests: DataFrame) -> DataFrame:
    """Distinct unordered ticker pairs (t1 <= t2) of a table with ticker_a and ticker_b."""
    return requests.select(
        F.least("ticker_a", "ticker_b").alias("t1"), F.greatest("ticker_a", "ticker_b").alias("t2")
    ).distinct()


def pair_statistics(keys: DataFrame, rows: DataFrame, value: str) -> DataFrame:
    """n and corr for each (t1, t2) in ``keys`` over the inner join of their rows on date."""
    keys = materialized(keys, "ticker-pairs")
    needed = keys.select(F.col("t1").alias("ticker")).union(keys.select(F.col("t2").alias("ticker"))).distinct()
    moments = date_moments(rows.join(needed, "ticker", "left_semi"), value)
    c = _joined_contributions(keys, moments)
    sums = c.groupBy("t1", "t2").agg(
        F.sum("n").alias("n"),
        *[F.sum(x).alias(x) for x in ("sx", "sy", "sxx", "syy", "sxy")],
        F.min("lo1").alias("lo1"),
        F.max("hi1").alias("hi1"),
        F.min("lo2").alias("lo2"),
        F.max("hi2").alias("hi2"),
    )
    return sums.select(
        "t1",
        "t2",
        "n",
        pearson(*[F.col(x) for x in ("n", "sx", "sy", "sxx", "syy", "sxy", "lo1", "hi1", "lo2", "hi2")]).alias("corr"),
    )


def correlate_pairs(requests: DataFrame, rows: DataFrame, value: str = "close") -> DataFrame:
    """Add ``n`` and ``corr`` to each request row (ticker_a, ticker_b, ...).

    ``rows`` holds (ticker, date, <value>). Pairs without a shared date get n = 0
    and a null corr; requests keep their own columns and order of orientation.
    """
    keys = pair_keys(requests)
    stats = pair_statistics(keys, rows, value)
    keyed = requests.withColumn("t1", F.least("ticker_a", "ticker_b")).withColumn(
        "t2", F.greatest("ticker_a", "ticker_b")
    )
    return (
        keyed.join(stats, ["t1", "t2"], "left")
        .withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("bigint"))
        .drop("t1", "t2")
    )


def study_pairs(studies: DataFrame) -> DataFrame:
    """Every pair of 1-based positions pos_a < pos_b of each study's tickers; no shuffle.

    Each position is paired with the later ones only; repeats are kept and
    orientation follows position. Columns: study_id, pos_a, pos_b, ticker_a, ticker_b.
    """
    first = studies.select("study_id", "tickers", F.posexplode("tickers").alias("i", "ticker_a"))
    later = F.slice("tickers", F.col("i") + 2, F.size("tickers"))
    return first.select("study_id", "i", "ticker_a", F.posexplode(later).alias("j", "ticker_b")).select(
        "study_id", (F.col("i") + 1).alias("pos_a"), (F.col("i") + F.col("j") + 2).alias("pos_b"), "ticker_a", "ticker_b"
    )


def ticker_pairs(studies: DataFrame) -> DataFrame:
    """All unordered position pairs of every study, whatever its kind."""
    return study_pairs(studies)


def clean_ticker_lists(ticker_lists: DataFrame) -> DataFrame:
    """Each list as an ordered set of symbols: trimmed, blanks and repeats dropped, order kept.

    Columns: list_name, position, symbol, line_no.
    """
    trimmed = ticker_lists.select("list_name", "line_no", F.btrim("symbol", F.lit(" \t\r\n")).alias("symbol"))
    first = trimmed.where(F.col("symbol") != "").groupBy("list_name", "symbol").agg(F.min("line_no").alias("line_no"))
    w = Window.partitionBy("list_name").orderBy("line_no")
    return first.select(
        "list_name", F.row_number().over(w).cast("int").alias("position"), "symbol", "line_no"
    )


def list_pairs(symbols: DataFrame) -> DataFrame:
    """Pairs pos_a < pos_b of each cleaned list. Columns: list_name, pos_a, pos_b, ticker_a, ticker_b."""
    a = symbols.select("list_name", F.col("position").alias("pos_a"), F.col("symbol").alias("ticker_a"))
    b = symbols.select("list_name", F.col("position").alias("pos_b"), F.col("symbol").alias("ticker_b"))
    return a.join(b, "list_name").where(F.col("pos_a") < F.col("pos_b"))


def correlation_studies(quote_lines: DataFrame, studies: DataFrame, value: str = "close") -> DataFrame:
    """Correlation of ``value`` (close or adj_close) for every position pair of every correlation study."""
    return _correlate_studies(studies, stored_quotes(quote_lines), value)


def _correlate_studies(studies: DataFrame, rows: DataFrame, value: str) -> DataFrame:
    pairs = study_pairs(studies.where(F.col("kind") == "correlation"))
    return correlate_pairs(pairs, rows, value).select("study_id", "pos_a", "pos_b", "ticker_a", "ticker_b", "n", "corr")


def return_correlations(quote_lines: DataFrame, studies: DataFrame, price: str = "close") -> DataFrame:
    """Correlation of daily log returns for every position pair of every correlation study.

    Returns pair up only when they span the same two dates, so the join key is the pair of dates.
    """
    rows = first_per_date(stored_quotes(quote_lines).where(F.col(price) > 0), [price])
    w = Window.partitionBy("ticker").orderBy("date")
    before = F.lag(price).over(w).cast("double")
    returns = rows.select(
        "ticker", F.struct(F.lag("date").over(w).alias("since"), "date").alias("date"),
        F.log(F.col(price).cast("double") / before).alias("value"),
    )
    return _correlate_studies(studies, returns, "value")


def list_pair_correlations(quote_lines: DataFrame, ticker_lists: DataFrame, value: str = "close") -> DataFrame:
    """Correlation of ``value`` (close or change) for every symbol pair of every ticker list."""
    pairs = list_pairs(clean_ticker_lists(ticker_lists))
    return correlate_pairs(pairs, stored_quotes(quote_lines), value).select(
        "list_name", "pos_a", "pos_b", "ticker_a", "ticker_b", "n", "corr"
    )


def list_change_correlations(quote_lines: DataFrame, ticker_lists: DataFrame) -> DataFrame:
    """Correlation of stored daily changes (not price levels) for every list pair."""
    return list_pair_correlations(quote_lines, ticker_lists, value="change")


def align_pair(quote_lines: DataFrame, ticker_a: str, ticker_b: str) -> DataFrame:
    """Two stored tickers' closes side by side on the dates both have (repeats multiply)."""
    rows = stored_quotes(quote_lines)
    a = rows.where(F.col("ticker") == ticker_a).select("date", F.col("close").alias("close_a"))
    b = rows.where(F.col("ticker") == ticker_b).select("date", F.col("close").alias("close_b"))
    return a.join(b, "date").select("date", "close_a", "close_b")


def pair_correlation(quote_lines: DataFrame, ticker_a: str, ticker_b: str) -> DataFrame:
    """One row: n joined rows and the Pearson correlation of two stored tickers' closes."""
    spark = quote_lines.sparkSession
    request = spark.createDataFrame([(ticker_a, ticker_b)], "ticker_a string, ticker_b string")
    return correlate_pairs(request, stored_quotes(quote_lines), "close").select("n", "corr")


def rolling_pair_correlation(quote_lines: DataFrame, studies: DataFrame, window: int = 60) -> DataFrame:
    """For every correlation-study pair, the correlation over each trailing run of ``window`` shared dates.

    One row per joined date that is at least the window-th distinct shared
    date. The window slides over per-date sums, so each pair is one ordered
    pass over its shared dates (a calendar-bounded partition).
    """
    if window < 1:
        raise ValueError("window must be positive")
    pairs = study_pairs(studies.where(F.col("kind") == "correlation"))
    keys = pair_keys(pairs)
    rows = stored_quotes(quote_lines)
    keys = materialized(keys, "ticker-pairs")
    needed = keys.select(F.col("t1").alias("ticker")).union(keys.select(F.col("t2").alias("ticker"))).distinct()
    moments = date_moments(rows.join(needed, "ticker", "left_semi"), "close")
    c = _joined_contributions(keys, moments)
    w = Window.partitionBy("t1", "t2").orderBy("date")
    frame = w.rowsBetween(-(window - 1), 0)
    rolled = c.select(
        "t1",
        "t2",
        "date",
        F.row_number().over(w).alias("k"),
        *[F.sum(x).over(frame).alias(x) for x in ("n", "sx", "sy", "sxx", "syy", "sxy")],
        F.min("lo1").over(frame).alias("lo1"),
        F.max("hi1").over(frame).alias("hi1"),
        F.min("lo2").over(frame).alias("lo2"),
        F.max("hi2").over(frame).alias("hi2"),
    ).where(F.col("k") >= window)
    stats = rolled.select(
        "t1",
        "t2",
        "date",
        pearson(*[F.col(x) for x in ("n", "sx", "sy", "sxx", "syy", "sxy", "lo1", "hi1", "lo2", "hi2")]).alias("corr"),
    )
    keyed = pairs.withColumn("t1", F.least("ticker_a", "ticker_b")).withColumn("t2", F.greatest("ticker_a", "ticker_b"))
    return keyed.join(stats, ["t1", "t2"]).select("study_id", "pos_a", "pos_b", "date", "corr")


def top_correlated_partners(quote_lines: DataFrame, ticker_lists: DataFrame, k: int = 3) -> DataFrame:
    """For each list member, the ``k`` other members whose stored closes correlate most with it.

    Ranked by corr descending, then partner ascending; null correlations never rank.
    """
    pairs = list_pairs(clean_ticker_lists(ticker_lists))
    scored = correlate_pairs(pairs, stored_quotes(quote_lines), "close").where(F.col("corr").isNotNull())
    both = scored.select("list_name", F.col("ticker_a").alias("ticker"), F.col("ticker_b").alias("partner"), "corr").union(
        scored.select("list_name", F.col("ticker_b").alias("ticker"), F.col("ticker_a").alias("partner"), "corr")
    )
    w = Window.partitionBy("list_name", "ticker").orderBy(F.desc("corr"), F.asc("partner"))
    return (
        both.select("*", F.row_number().over(w).cast("int").alias("rank"))
        .where(F.col("rank") <= k)
        .select("list_name", "ticker", "rank", "partner", "corr")
    )


def correlation_sketches(rows: DataFrame, bands: int = 64, band_bits: int = 12) -> DataFrame:
    """Per ticker, a random-projection sketch of its standardised closing series, and its signs cut into bands.

    Each ticker's closes (one per date) are standardised with the ticker's own
    mean and deviation, divided by sqrt(n), and projected on ``bands * band_bits`` vectors of +1 and -1,
    taken from hashes of the dates. For two tickers quoted on the same dates, the mean product of
    their sketches estimates their correlation, and the share of signs that agree grows with it. Constant
    series have no correlation and get no sketch. One task holds one ticker's dates, a set
    bounded by the calendar. Columns: ticker, sketch, codes (one number per band), and the series
    itself as days, copies and values (``distinct_values``).
    """
    if bands * band_bits % 64:
        raise ValueError("bands * band_bits must be a multiple of 64")
    words = [f"w{i}" for i in range(bands * band_bits // 64)]
    hashes = [F.xxhash64("date", F.lit(i)).alias(w) for i, w in enumerate(words)]
    hashed = distinct_values(rows, "close").select("ticker", F.unix_date("date").alias("day"), "k", "v", *hashes)
    columns = ["ticker", "sketch", "codes", "days", "copies", "values"]

    def sketch(pdf: pd.DataFrame) -> pd.DataFrame:
        days, copies, values = (pdf[c].to_numpy() for c in ("day", "k", "v"))
        _, first, place = np.unique(days, return_index=True, return_inverse=True)
        v = np.bincount(place, copies * values) / np.bincount(place, copies)
        if v.min() == v.max():
            return pd.DataFrame(columns=columns)
        z = (v - v.mean()) / v.std() / np.sqrt(len(v))
        bits = np.unpackbits(np.ascontiguousarray(pdf[words].to_numpy()[first]).view(np.uint8), axis=1)
        s = 2 * (z @ bits.astype(np.float32)) - z.sum()
        codes = (s >= 0).reshape(bands, band_bits) @ (1 << np.arange(band_bits))
        return pd.DataFrame([[pdf["ticker"].iloc[0], s, codes, days, copies, values]], columns=columns)

    schema = "ticker string, sketch array<double>, codes array<int>, days array<int>, copies array<bigint>, values array<double>"
    return hashed.groupBy("ticker").applyInPandas(sketch, schema)


#: Tickers of one block; a task compares two blocks.
BLOCK_TICKERS = 500


def _block(ticker: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(ticker), F.lit(blocks)).cast("int")


def _in_block_pairs(tickers: DataFrame, blocks: int) -> DataFrame:
    """Every ticker once for each pair of blocks (low <= high) with its own ``block``."""
    placed = tickers.withColumn("block", _block("ticker", blocks)).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    return placed.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")).drop("other")


def screen_candidates(sketches: DataFrame) -> DataFrame:
    """Pairs ticker_a < ticker_b that agree in all signs of some band."""
    blocks = sketches.count() // BLOCK_TICKERS + 1

    def agreeing(pdf: pd.DataFrame) -> pd.DataFrame:
        rows, columns = pdf[pdf["block"] == pdf["low"]], pdf[pdf["block"] == pdf["high"]]
        a, b = (np.array(x["codes"].tolist()).reshape(len(x), -1) for x in (rows, columns))
        same = np.zeros((len(a), len(b)), bool)
        for one, other in zip(a.T, b.T):
            same |= one[:, None] == other
        if pdf["low"].iloc[0] == pdf["high"].iloc[0]:
            same = np.triu(same, 1)
        i, j = np.nonzero(same)
        return pd.DataFrame({"a": rows["ticker"].to_numpy()[i], "b": columns["ticker"].to_numpy()[j]})

    placed = _in_block_pairs(sketches.select("ticker", "codes"), blocks)
    pairs = placed.groupBy("low", "high").applyInPandas(agreeing, "a string, b string")
    return pairs.select(F.least("a", "b").alias("ticker_a"), F.greatest("a", "b").alias("ticker_b"))


def correlated_candidates(candidates: DataFrame, sketches: DataFrame, min_corr: float) -> DataFrame:
    """Candidates whose exact correlation is ``min_corr`` or more, as ``correlate_pairs`` defines it.

    A series is sent once to each pair of blocks, not to each of its candidates. Columns: ticker_a, ticker_b,
    est_corr (from the sketches), n, corr.
    """
    blocks = sketches.count() // BLOCK_TICKERS + 1
    a, b = _block("ticker_a", blocks), _block("ticker_b", blocks)
    pairs = candidates.select("ticker_a", "ticker_b", F.least(a, b).alias("low"), F.greatest(a, b).alias("high"))
    series = _in_block_pairs(sketches.select("ticker", "sketch", "days", "copies", "values"), blocks)
    columns = ["ticker_a", "ticker_b", "est_corr", "n", "corr"]

    def correlate(pairs: pd.DataFrame, series: pd.DataFrame) -> pd.DataFrame:
        if pairs.empty:
            return pd.DataFrame(columns=columns)
        sketch = np.array(series["sketch"].tolist())
        days, day = np.unique(np.concatenate(series["days"].tolist()), return_inverse=True)
        shape = len(series), len(days)
        cell = np.repeat(np.arange(len(series)), series["days"].map(len)) * len(days) + day
        k, v = np.concatenate(series["copies"].tolist()), np.concatenate(series["values"].tolist())
        m, s, ss = (np.bincount(cell, x, minlength=len(series) * len(days)).reshape(shape) for x in (k, k * v, k * v * v))
        lo, hi = np.full(len(series) * len(days), np.inf), np.full(len(series) * len(days), -np.inf)
        np.minimum.at(lo, cell, v)
        np.maximum.at(hi, cell, v)
        lo, hi = lo.reshape(shape), hi.reshape(shape)
        index = pd.Index(series["ticker"])
        pairs = pairs.assign(i=index.get_indexer(pairs["ticker_a"]), j=index.get_indexer(pairs["ticker_b"]))
        found = []
        for i, some in pairs.groupby("i"):
            shared = np.flatnonzero(m[i])
            j = some["j"].to_numpy()
            at = np.ix_(j, shared)
            m1, s1, m2, s2 = m[i, shared], s[i, shared], m[at], s[at]
            n, sx, sy, sxy = m2 @ m1, m2 @ s1, s2 @ m1, s2 @ s1
            with np.errstate(divide="ignore", invalid="ignore"):
                spread = np.sqrt(m2 @ ss[i, shared] - sx * sx / n) * np.sqrt(ss[at] @ m1 - sy * sy / n)
                corr = np.clip((sxy - sx * sy / n) / spread, -1.0, 1.0)
            for at in np.flatnonzero((n >= 2) & (corr >= min_corr)):
                both = shared[m2[at] > 0]
                if all(lo[x, both].min() < hi[x, both].max() for x in (i, j[at])):
                    found.append((some["ticker_a"].iloc[at], some["ticker_b"].iloc[at], sketch[i] @ sketch[j[at]] / sketch.shape[1], int(n[at]), corr[at]))
        return pd.DataFrame(found, columns=columns)

    schema = "ticker_a string, ticker_b string, est_corr double, n bigint, corr double"
    return pairs.groupBy("low", "high").cogroup(series.groupBy("low", "high")).applyInPandas(correlate, schema)


def approx_pair_correlation_screen(quote_lines: DataFrame, min_corr: float = 0.8) -> DataFrame:
    """Screen all stored tickers for highly correlated closing prices without an all-pairs join.

    Only tickers that agree in a whole band of their sketches become candidates: about 98% of the pairs
    correlated by 0.8 and under 2% of unrelated ones. Candidates get their
    exact correlation over shared dates, and pairs with ``min_corr`` or more are reported. Recall is
    probabilistic; every reported pair is exact.
    Columns: ticker_a, ticker_b, est_corr (from the sketches), n, corr.
    """
    rows = stored_quotes(quote_lines).select("ticker", "date", "close")
    sketches = materialized(correlation_sketches(rows), "sketches")
    return correlated_candidates(screen_candidates(sketches), sketches, min_corr)
