"""DuckDB SQL restating the correlation queries of ``tickerframe.plans.correlations``, with their default parameters."""

from tickerframe.functions.lines_sql import WS, with_quote_rows

FIRST_PAIR = (
    "(SELECT tickers[1] AS a, tickers[2] AS b FROM studies WHERE kind = 'correlation' AND len(tickers) >= 2 "
    "ORDER BY study_id LIMIT 1)"
)


def pearson_sql(x: str, y: str) -> str:
    """Sample Pearson correlation, null when fewer than 2 rows or a side is constant."""
    return f"CASE WHEN count({x}) >= 2 AND min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({y}, {x}) END"


def _pair_stats(pairs_cte: str, keys: str, rows: str, value: str = "close") -> str:
    """CTEs then a SELECT: n and corr for each row of ``pairs`` (keys, ticker_a, ticker_b)."""
    return f"""
pairs AS ({pairs_cte}),
s AS (SELECT ticker, date, CAST({value} AS DOUBLE) AS v FROM {rows} WHERE {value} IS NOT NULL),
j AS (
  SELECT p.{keys.replace(', ', ', p.')}, x.v AS x, y.v AS y
  FROM pairs p JOIN s x ON x.ticker = p.ticker_a JOIN s y ON y.ticker = p.ticker_b AND y.date = x.date)
SELECT p.{keys.replace(', ', ', p.')}, p.ticker_a, p.ticker_b, count(j.x) AS n, {pearson_sql('j.x', 'j.y')} AS corr
FROM pairs p LEFT JOIN j USING ({keys})
GROUP BY p.{keys.replace(', ', ', p.')}, p.ticker_a, p.ticker_b
"""


STUDY_PAIRS = """
SELECT study_id, CAST(i AS INTEGER) AS pos_a, CAST(j AS INTEGER) AS pos_b, tickers[i] AS ticker_a, tickers[j] AS ticker_b
FROM (SELECT study_id, kind, tickers, unnest(range(1, len(tickers) + 1)) AS i FROM studies) a,
     LATERAL (SELECT unnest(range(1, len(a.tickers) + 1)) AS j) b
WHERE i < j
"""

LIST_SYMBOLS = f"""
SELECT list_name, CAST(row_number() OVER (PARTITION BY list_name ORDER BY line_no) AS INTEGER) AS position, symbol
FROM (SELECT list_name, symbol, min(line_no) AS line_no
      FROM (SELECT list_name, line_no, trim(symbol, {WS}) AS symbol FROM ticker_lists)
      WHERE symbol <> '' GROUP BY list_name, symbol)
"""

LIST_PAIRS = f"""
SELECT a.list_name, a.position AS pos_a, b.position AS pos_b, a.symbol AS ticker_a, b.symbol AS ticker_b
FROM ({LIST_SYMBOLS}) a JOIN ({LIST_SYMBOLS}) b ON a.list_name = b.list_name AND a.position < b.position
"""

STORED = "(SELECT * FROM parsed WHERE starts_with(file_path, 'store/'))"

ALIGN_PAIR_SQL = with_quote_rows(
    f"""
SELECT x.date, x.close AS close_a, y.close AS close_b
FROM {STORED} x JOIN {STORED} y ON x.date = y.date, {FIRST_PAIR} p
WHERE x.ticker = p.a AND y.ticker = p.b
"""
)

PAIR_CORRELATION_SQL = with_quote_rows(
    f"""
SELECT count(*) AS n, {pearson_sql('CAST(x.close AS DOUBLE)', 'CAST(y.close AS DOUBLE)')} AS corr
FROM {STORED} x JOIN {STORED} y ON x.date = y.date, {FIRST_PAIR} p
WHERE x.ticker = p.a AND y.ticker = p.b
"""
)

TICKER_PAIRS_SQL = "SELECT * FROM (" + STUDY_PAIRS + ")"

CORRELATION_STUDIES_SQL = with_quote_rows(
    _pair_stats(
        f"SELECT study_id, pos_a, pos_b, ticker_a, ticker_b FROM ({STUDY_PAIRS}) WHERE study_id IN "
        "(SELECT study_id FROM studies WHERE kind = 'correlation')",
        "study_id, pos_a, pos_b",
        STORED,
    )
)

_CORRELATION_PAIRS = (
    f"SELECT study_id, pos_a, pos_b, ticker_a, ticker_b FROM ({STUDY_PAIRS}) WHERE study_id IN "
    "(SELECT study_id FROM studies WHERE kind = 'correlation')"
)

ADJUSTED_CLOSE_CORRELATIONS_SQL = with_quote_rows(
    _pair_stats(_CORRELATION_PAIRS, "study_id, pos_a, pos_b", STORED, value="adj_close")
)

RETURN_CORRELATIONS_SQL = with_quote_rows(
    f"""
pairs AS ({_CORRELATION_PAIRS}),
c AS (
  SELECT ticker, date, CAST(close AS DOUBLE) AS v,
         row_number() OVER (PARTITION BY ticker, date ORDER BY line_no, file_path) AS k
  FROM {STORED} WHERE close > 0),
r AS (
  SELECT ticker, date, lag(date) OVER w AS since, ln(v / lag(v) OVER w) AS v
  FROM c WHERE k = 1 WINDOW w AS (PARTITION BY ticker ORDER BY date)),
j AS (
  SELECT p.study_id, p.pos_a, p.pos_b, x.v AS x, y.v AS y
  FROM pairs p JOIN r x ON x.ticker = p.ticker_a
               JOIN r y ON y.ticker = p.ticker_b AND y.date = x.date AND y.since = x.since)
SELECT p.study_id, p.pos_a, p.pos_b, p.ticker_a, p.ticker_b, count(j.x) AS n, {pearson_sql('j.x', 'j.y')} AS corr
FROM pairs p LEFT JOIN j USING (study_id, pos_a, pos_b)
GROUP BY p.study_id, p.pos_a, p.pos_b, p.ticker_a, p.ticker_b
"""
)

LIST_PAIR_CORRELATIONS_SQL = with_quote_rows(_pair_stats(LIST_PAIRS, "list_name, pos_a, pos_b", STORED))

LIST_CHANGE_CORRELATIONS_SQL = with_quote_rows(
    _pair_stats(LIST_PAIRS, "list_name, pos_a, pos_b", STORED, value="change")
)

CORRELATION_JOB_SQL = with_quote_rows(
    _pair_stats(
        """SELECT CAST(i AS INTEGER) AS pos_a, CAST(j AS INTEGER) AS pos_b, t[i] AS ticker_a, t[j] AS ticker_b
           FROM (SELECT t, unnest(range(1, len(t) + 1)) AS i FROM
                   (SELECT tickers AS t FROM studies WHERE kind = 'correlation' ORDER BY study_id LIMIT 1)) a,
                LATERAL (SELECT unnest(range(1, len(a.t) + 1)) AS j) b
           WHERE i < j""",
        "pos_a, pos_b",
        STORED,
    )
)

ROLLING_PAIR_CORRELATION_SQL = with_quote_rows(
    f"""
pairs AS (SELECT * FROM ({STUDY_PAIRS}) WHERE study_id IN (SELECT study_id FROM studies WHERE kind = 'correlation')),
s AS (SELECT ticker, date, CAST(close AS DOUBLE) AS v FROM {STORED}),
j AS (
  SELECT p.study_id, p.pos_a, p.pos_b, x.date, x.v AS x, y.v AS y
  FROM pairs p JOIN s x ON x.ticker = p.ticker_a JOIN s y ON y.ticker = p.ticker_b AND y.date = x.date),
d AS (
  SELECT study_id, pos_a, pos_b, date,
         row_number() OVER (PARTITION BY study_id, pos_a, pos_b ORDER BY date) AS k
  FROM (SELECT DISTINCT study_id, pos_a, pos_b, date FROM j)),
jk AS (SELECT j.*, d.k FROM j JOIN d USING (study_id, pos_a, pos_b, date))
SELECT d.study_id, d.pos_a, d.pos_b, d.date, {pearson_sql('jk.x', 'jk.y')} AS corr
FROM d JOIN jk ON jk.study_id = d.study_id AND jk.pos_a = d.pos_a AND jk.pos_b = d.pos_b
             AND jk.k BETWEEN d.k - 59 AND d.k
WHERE d.k >= 60
GROUP BY d.study_id, d.pos_a, d.pos_b, d.date
"""
)

TOP_CORRELATED_PARTNERS_SQL = with_quote_rows(
    f"""
sym AS (SELECT DISTINCT list_name, trim(symbol, {WS}) AS symbol FROM ticker_lists WHERE trim(symbol, {WS}) <> ''),
pairs AS (
  SELECT a.list_name, a.symbol AS ticker, b.symbol AS partner
  FROM sym a JOIN sym b ON a.list_name = b.list_name AND a.symbol <> b.symbol),
s AS (SELECT ticker, date, CAST(close AS DOUBLE) AS v FROM {STORED}),
c AS (
  SELECT p.list_name, p.ticker, p.partner, {pearson_sql('x.v', 'y.v')} AS corr
  FROM pairs p JOIN s x ON x.ticker = p.ticker JOIN s y ON y.ticker = p.partner AND y.date = x.date
  GROUP BY p.list_name, p.ticker, p.partner),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY list_name, ticker ORDER BY corr DESC, partner ASC) AS rank
  FROM c WHERE corr IS NOT NULL)
SELECT list_name, ticker, CAST(rank AS INTEGER) AS rank, partner, corr FROM ranked WHERE rank <= 3
"""
)
