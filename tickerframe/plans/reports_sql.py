"""DuckDB SQL restating the report queries of ``tickerframe.plans.reports``, with their default parameters."""

from tickerframe.functions.lines_sql import with_quote_rows

LANDED_FILE_INVENTORY_SQL = with_quote_rows(
    """
raw AS (
  SELECT file_path, min(landed_at) AS landed_at, count(*) FILTER (WHERE line_no = 1) AS deliveries,
         max(line_no) AS lines
  FROM ql GROUP BY file_path),
dl AS (
  SELECT DISTINCT c.file_path, c.line_no, c.is_header, c.is_valid,
         CASE WHEN c.is_valid THEN CAST(try_strptime(split_part(c.line, ',', 1), '%Y-%m-%d') AS DATE) END AS date,
         CASE WHEN c.is_valid THEN len(string_split(c.line, ',')) END AS n_fields
  FROM classified c),
agg AS (
  SELECT file_path,
         count(*) FILTER (WHERE is_header) AS headers,
         count(*) FILTER (WHERE is_valid) AS valid_lines,
         count(*) FILTER (WHERE NOT is_valid AND NOT is_header) AS bad_lines,
         min(date) AS first_date, max(date) AS last_date, CAST(max(n_fields) AS INTEGER) AS fields
  FROM dl GROUP BY file_path)
SELECT r.file_path, regexp_extract(r.file_path, '[^/]*$') AS ticker, r.landed_at, r.deliveries,
       CAST(r.lines AS INTEGER) AS lines, a.headers, a.valid_lines, a.bad_lines, a.first_date, a.last_date, a.fields
FROM raw r JOIN agg a USING (file_path)
"""
)

OHLC_VIOLATIONS_SQL = with_quote_rows(
    """
SELECT DISTINCT file_path, line_no, ticker, date, open, high, low, close FROM parsed
WHERE low > high OR open < low OR open > high OR close < low OR close > high
   OR open < 0 OR high < 0 OR low < 0 OR close < 0 OR volume < 0 OR adj_close < 0
"""
)

QUOTE_RESTATEMENTS_SQL = with_quote_rows(
    """
SELECT ticker, date, count(DISTINCT file_path) AS files, count(DISTINCT close) AS closes,
       min(close) AS min_close, max(close) AS max_close
FROM parsed WHERE starts_with(file_path, 'landing/')
GROUP BY ticker, date HAVING count(DISTINCT close) >= 2
"""
)

STALE_STORE_FILES_SQL = with_quote_rows(
    """
SELECT * FROM (
  SELECT ticker,
         max(date) FILTER (WHERE starts_with(file_path, 'store/')) AS store_last,
         max(date) FILTER (WHERE starts_with(file_path, 'landing/')) AS landed_last,
         CAST(max(date) FILTER (WHERE starts_with(file_path, 'landing/'))
              - max(date) FILTER (WHERE starts_with(file_path, 'store/')) AS INTEGER) AS lag_days
  FROM parsed GROUP BY ticker)
WHERE store_last IS NOT NULL AND landed_last IS NOT NULL AND lag_days > 30
"""
)

STORE_CATALOG_SQL = with_quote_rows(
    """
files AS (SELECT ticker, max(landed_at) AS written_at FROM ql WHERE starts_with(file_path, 'store/') GROUP BY ticker),
dl AS (SELECT DISTINCT file_path, line_no, ticker, date, close FROM parsed WHERE starts_with(file_path, 'store/')),
st AS (SELECT ticker, count(*) AS quotes, min(date) AS first_date, max(date) AS last_date FROM dl GROUP BY ticker),
lc AS (
  SELECT ticker, close AS last_close FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date DESC, line_no) AS rn FROM dl) WHERE rn = 1)
SELECT f.ticker, f.written_at, coalesce(st.quotes, 0) AS quotes, st.first_date, st.last_date, lc.last_close
FROM files f LEFT JOIN st USING (ticker) LEFT JOIN lc USING (ticker)
"""
)

LATE_FILES_SQL = with_quote_rows(
    """
f AS (
  SELECT fr.file_path, fr.run_id, fr.ticker, fr.started_at, min(q.landed_at) AS landed_at
  FROM file_runs fr JOIN quote_lines q USING (file_path)
  WHERE NOT starts_with(fr.file_path, 'store/')
  GROUP BY fr.file_path, fr.run_id, fr.ticker, fr.started_at)
SELECT a.file_path, a.run_id, a.ticker, a.landed_at,
       CAST(floor((epoch_us(a.landed_at) - epoch_us(a.started_at)) / 1000000) AS BIGINT) AS lag_seconds,
       EXISTS (SELECT 1 FROM f b WHERE b.ticker = a.ticker AND b.run_id <> a.run_id
                                   AND b.started_at > a.started_at AND b.landed_at < a.landed_at) AS newer_run
FROM f a
WHERE epoch_us(a.landed_at) - epoch_us(a.started_at) >= CAST(86400000000 AS BIGINT)
"""
)

STUDY_VALIDATION_SQL = with_quote_rows(
    """
known AS (SELECT DISTINCT ticker FROM parsed WHERE starts_with(file_path, 'store/')),
u AS (
  SELECT study_id, count(*) FILTER (WHERE t NOT IN (SELECT ticker FROM known)) AS unknown
  FROM (SELECT DISTINCT study_id, unnest(tickers) AS t FROM studies) GROUP BY study_id)
SELECT s.study_id, s.kind, CAST(len(s.tickers) AS INTEGER) AS n_tickers,
       CAST(len(list_distinct(s.tickers)) AS INTEGER) AS n_distinct,
       CAST(coalesce(u.unknown, 0) AS INTEGER) AS unknown,
       CASE WHEN len(s.tickers) < 2 THEN 'too_few_tickers'
            WHEN coalesce(u.unknown, 0) > 0 THEN 'unknown_ticker' ELSE 'ok' END AS status
FROM studies s LEFT JOIN u USING (study_id)
"""
)
