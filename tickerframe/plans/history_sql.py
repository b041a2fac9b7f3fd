"""DuckDB SQL restating the queries of ``tickerframe.plans.history``, with their default parameters."""

from tickerframe.functions.lines_sql import WS, with_quote_rows
from tickerframe.plans.correlations_sql import STUDY_PAIRS, pearson_sql

_VALUES = "open, high, low, close, volume, adj_close"

QUOTE_VERSION_HISTORY_SQL = with_quote_rows(
    f"""
d AS (
  SELECT *, row_number() OVER (PARTITION BY ticker, date, landed_at ORDER BY file_path, line_no) AS k
  FROM parsed WHERE starts_with(file_path, 'landing/')),
c AS (
  SELECT *, lag(landed_at) OVER w IS NULL OR row({_VALUES}) IS DISTINCT FROM lag(row({_VALUES})) OVER w AS fresh
  FROM d WHERE k = 1 WINDOW w AS (PARTITION BY ticker, date ORDER BY landed_at))
SELECT ticker, date, CAST(row_number() OVER v AS INTEGER) AS version, {_VALUES},
       landed_at AS known_from, lead(landed_at) OVER v AS known_to
FROM c WHERE fresh WINDOW v AS (PARTITION BY ticker, date ORDER BY landed_at)
"""
)

REFETCH_PLAN_SQL = with_quote_rows(
    f"""
asked AS (
  SELECT DISTINCT trim(l.symbol, {WS}) AS symbol, r.run_id, r.s, r.e
  FROM ticker_lists l JOIN runs r USING (list_name)
  WHERE trim(l.symbol, {WS}) <> '' AND r.s IS NOT NULL AND r.e IS NOT NULL),
days AS (SELECT date, row_number() OVER (ORDER BY date) AS k FROM (SELECT DISTINCT date FROM parsed)),
missing AS (
  SELECT DISTINCT a.symbol, d.date, d.k FROM asked a JOIN days d ON d.date BETWEEN a.s AND a.e
  WHERE (a.symbol, d.date) NOT IN (SELECT ticker, date FROM parsed)),
parts AS (SELECT *, k - row_number() OVER (PARTITION BY symbol ORDER BY k) AS part FROM missing)
SELECT p.symbol, strftime(min(p.date), '%m-%d-%Y') AS start_text, strftime(max(p.date), '%m-%d-%Y') AS end_text,
       count(DISTINCT p.date) AS missing_days, count(DISTINCT a.run_id) AS runs
FROM parts p JOIN asked a ON a.symbol = p.symbol AND p.date BETWEEN a.s AND a.e
GROUP BY p.symbol, p.part
"""
)

SPLIT_EVENTS_SQL = with_quote_rows(
    """
r AS (
  SELECT ticker, date, CAST(close AS DOUBLE) / CAST(adj_close AS DOUBLE) AS ratio,
         row_number() OVER (PARTITION BY ticker, date ORDER BY line_no, file_path) AS k
  FROM parsed WHERE starts_with(file_path, 'store/') AND close > 0 AND adj_close > 0),
s AS (
  SELECT ticker, date, lag(date) OVER w AS prev_date, lag(ratio) OVER w AS prev_ratio, ratio
  FROM r WHERE k = 1 WINDOW w AS (PARTITION BY ticker ORDER BY date))
SELECT *, prev_ratio / ratio AS factor FROM s WHERE prev_ratio / ratio > 1.01 OR prev_ratio / ratio < 1 / 1.01
"""
)

POINT_IN_TIME_STUDIES_SQL = f"""
WITH versions AS ({QUOTE_VERSION_HISTORY_SQL}),
v AS (
  SELECT ticker, date, known_from, known_to, CAST(close AS DOUBLE) AS was,
         CAST(last_value(close) OVER (PARTITION BY ticker, date ORDER BY version ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS DOUBLE) AS now
  FROM versions),
pairs AS (SELECT p.*, s.requested_at FROM ({STUDY_PAIRS}) p JOIN studies s USING (study_id) WHERE s.kind = 'correlation'),
j AS (
  SELECT p.study_id, p.pos_a, p.pos_b, a.was AS wa, b.was AS wb, a.now AS na, b.now AS nb
  FROM pairs p
  JOIN v a ON a.ticker = p.ticker_a AND a.known_from <= p.requested_at AND (a.known_to IS NULL OR a.known_to > p.requested_at)
  JOIN v b ON b.ticker = p.ticker_b AND b.date = a.date AND b.known_from <= p.requested_at AND (b.known_to IS NULL OR b.known_to > p.requested_at))
SELECT p.study_id, p.pos_a, p.pos_b, p.ticker_a, p.ticker_b, count(wa) AS n, {pearson_sql('wa', 'wb')} AS corr_then,
       {pearson_sql('na', 'nb')} AS corr_now, count(CASE WHEN wa <> na OR wb <> nb THEN 1 END) AS restated
FROM pairs p LEFT JOIN j USING (study_id, pos_a, pos_b) GROUP BY ALL
"""
