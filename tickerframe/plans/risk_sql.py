"""DuckDB SQL restating the queries of ``tickerframe.plans.risk`` that SQL can state, with their default parameters."""

from tickerframe.functions.lines_sql import with_quote_rows
from tickerframe.plans.correlations_sql import LIST_SYMBOLS

LIST_RISK_REPORT_SQL = with_quote_rows(
    f"""
held AS ({LIST_SYMBOLS}),
first AS (
  SELECT ticker, date, CAST(adj_close AS DOUBLE) AS p, row_number() OVER (PARTITION BY ticker, date ORDER BY line_no, file_path) AS k
  FROM parsed WHERE starts_with(file_path, 'store/') AND adj_close > 0),
growth AS (SELECT ticker, date, p / lag(p) OVER (PARTITION BY ticker ORDER BY date) - 1 AS r FROM first WHERE k = 1),
mine AS (SELECT h.list_name, g.* FROM held h JOIN growth g ON g.ticker = h.symbol WHERE r IS NOT NULL),
daily AS (SELECT list_name, date, avg(r) AS r FROM mine GROUP BY list_name, date),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY list_name ORDER BY r) AS place, count(*) OVER (PARTITION BY list_name) AS days,
         product(1 + r) OVER (PARTITION BY list_name ORDER BY date) AS value FROM daily),
peaks AS (SELECT *, greatest(1, max(value) OVER (PARTITION BY list_name ORDER BY date)) AS peak FROM placed)
SELECT list_name, (SELECT count(DISTINCT ticker) FROM mine m WHERE m.list_name = p.list_name) AS tickers, any_value(days) AS days,
       -max(r) FILTER (place <= ceil(days / 100)) AS value_at_risk, -avg(r) FILTER (place <= ceil(days / 100)) AS expected_shortfall,
       max(1 - value / peak) AS max_drawdown
FROM peaks p GROUP BY list_name
"""
)
