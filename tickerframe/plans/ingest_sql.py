"""DuckDB SQL restating the ingest queries of ``tickerframe.plans.ingest``, with their default parameters."""

from tickerframe.functions.lines_sql import WS, rebuilt_store_ctes, with_quote_rows
from tickerframe.plans.correlations_sql import STUDY_PAIRS, pearson_sql

STORE_SELECT = "SELECT ticker, date, open, high, low, close, volume, adj_close, change, source FROM store"

INGEST_LANDED_QUOTES_SQL = with_quote_rows(rebuilt_store_ctes() + STORE_SELECT)

INGEST_NEW_RUNS_SQL = with_quote_rows(
    rebuilt_store_ctes("r.started_at > TIMESTAMPTZ '2022-01-01 00:00:00+00'") + STORE_SELECT
)

INGEST_RUN_SQL = with_quote_rows(
    f"""
r AS (SELECT * FROM runs WHERE s IS NOT NULL AND e IS NOT NULL AND s <= e ORDER BY started_at DESC, run_id DESC LIMIT 1),
wanted AS (SELECT DISTINCT r.out_dir || '/' || t.symbol AS file_path FROM r JOIN ticker_lists t ON t.list_name = r.list_name),
kept AS (
  SELECT * FROM (
    SELECT p.*, row_number() OVER (PARTITION BY p.ticker, p.date ORDER BY p.line_no, p.file_path) AS rn
    FROM parsed p, r
    WHERE p.file_path IN (SELECT file_path FROM wanted) AND p.date BETWEEN r.s AND r.e) WHERE rn = 1)
SELECT ticker, date, open, high, low, close, volume, adj_close,
       CAST(coalesce(close - lead(close) OVER (PARTITION BY ticker ORDER BY date), 0) AS DECIMAL(18,4)) AS change
FROM kept
"""
)

_MERGED = """
cand AS (
  SELECT p.ticker, p.date, p.open, p.high, p.low, p.close, p.volume, p.adj_close, g.run_id, g.started_at,
         p.line_no, 1 AS tier
  FROM parsed p JOIN file_runs g USING (file_path) JOIN runs r ON r.run_id = g.run_id
  WHERE r.s IS NOT NULL AND r.e IS NOT NULL AND p.date BETWEEN g.s AND g.e
  UNION ALL
  SELECT ticker, date, open, high, low, close, volume, adj_close, NULL, NULL, line_no, 0
  FROM parsed WHERE starts_with(file_path, 'store/')),
merged AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, date
                                 ORDER BY tier DESC, started_at DESC NULLS LAST, run_id DESC NULLS LAST, line_no) AS rn
    FROM cand) WHERE rn = 1)
"""

QUOTE_HISTORY_MERGE_SQL = with_quote_rows(
    _MERGED + "SELECT ticker, date, open, high, low, close, volume, adj_close, run_id FROM merged"
)

HISTORY_GAPS_SQL = with_quote_rows(
    _MERGED
    + """,
steps AS (SELECT ticker, lag(date) OVER (PARTITION BY ticker ORDER BY date) AS prev_date, date AS next_date FROM merged)
SELECT ticker, prev_date, next_date, CAST(next_date - prev_date AS INTEGER) AS gap_days
FROM steps WHERE prev_date IS NOT NULL AND next_date - prev_date > 4
"""
)

STORE_UPSERT_DIFF_SQL = with_quote_rows(
    rebuilt_store_ctes()
    + """,
old AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY line_no, file_path) AS rn
    FROM parsed WHERE starts_with(file_path, 'store/')) WHERE rn = 1),
cmp AS (
  SELECT coalesce(o.ticker, n.ticker) AS ticker,
         CASE WHEN o.ticker IS NULL THEN 'inserted'
              WHEN n.ticker IS NULL THEN 'deleted'
              WHEN o.open IS NOT DISTINCT FROM n.open AND o.high IS NOT DISTINCT FROM n.high
                   AND o.low IS NOT DISTINCT FROM n.low AND o.close IS NOT DISTINCT FROM n.close
                   AND o.volume IS NOT DISTINCT FROM n.volume AND o.adj_close IS NOT DISTINCT FROM n.adj_close
                   AND o.change IS NOT DISTINCT FROM n.change THEN 'unchanged'
              ELSE 'updated' END AS kind
  FROM old o FULL OUTER JOIN store n ON o.ticker = n.ticker AND o.date = n.date)
SELECT ticker,
       count(*) FILTER (WHERE kind = 'inserted') AS inserted,
       count(*) FILTER (WHERE kind = 'updated') AS updated,
       count(*) FILTER (WHERE kind = 'deleted') AS deleted,
       count(*) FILTER (WHERE kind = 'unchanged') AS unchanged
FROM cmp GROUP BY ticker
"""
)

_REQUESTED = f"""
SELECT f.run_id, t.line_no, t.symbol, rtrim(f.out_dir, '/') || '/' || t.symbol AS file_path
FROM fetch_runs f JOIN ticker_lists t USING (list_name)
WHERE trim(t.symbol, {WS}) <> ''
"""

MISSING_TICKERS_SQL = f"""
SELECT run_id, line_no, symbol FROM ({_REQUESTED})
WHERE file_path NOT IN (SELECT DISTINCT file_path FROM quote_lines)
"""

RUN_REPORT_SQL = with_quote_rows(
    f"""
req AS (
  SELECT run_id, count(*) AS requested,
         count(*) FILTER (WHERE file_path NOT IN (SELECT DISTINCT file_path FROM quote_lines)) AS missing
  FROM ({_REQUESTED}) GROUP BY run_id),
fl AS (
  SELECT fr.run_id, count(DISTINCT fr.file_path) AS files FROM file_runs fr GROUP BY fr.run_id),
dl AS (SELECT DISTINCT c.file_path, c.line_no, c.is_header, c.is_valid,
                       CAST(try_strptime(split_part(c.line, ',', 1), '%Y-%m-%d') AS DATE) AS date
       FROM classified c),
ln AS (
  SELECT fr.run_id,
         count(*) FILTER (WHERE dl.is_valid) AS valid_lines,
         count(*) FILTER (WHERE NOT dl.is_valid AND NOT dl.is_header) AS bad_lines,
         count(*) FILTER (WHERE dl.is_valid AND (dl.date < r.s OR dl.date > r.e)) AS out_of_range
  FROM dl JOIN file_runs fr USING (file_path) JOIN runs r ON r.run_id = fr.run_id
  GROUP BY fr.run_id)
SELECT r.run_id, coalesce(r.s <= r.e, false) AS bounds_ok,
       coalesce(req.requested, 0) AS requested, coalesce(req.missing, 0) AS missing,
       coalesce(fl.files, 0) AS files, coalesce(ln.valid_lines, 0) AS valid_lines,
       coalesce(ln.bad_lines, 0) AS bad_lines,
       CASE WHEN r.s IS NOT NULL AND r.e IS NOT NULL THEN coalesce(ln.out_of_range, 0) END AS out_of_range
FROM runs r LEFT JOIN req USING (run_id) LEFT JOIN fl USING (run_id) LEFT JOIN ln USING (run_id)
"""
)

REFRESH_AND_CORRELATE_SQL = with_quote_rows(
    rebuilt_store_ctes()
    + f""",
pairs AS (SELECT * FROM ({STUDY_PAIRS}) WHERE study_id IN (SELECT study_id FROM studies WHERE kind = 'correlation')),
s AS (SELECT ticker, date, CAST(close AS DOUBLE) AS v FROM store),
j AS (
  SELECT p.study_id, p.pos_a, p.pos_b, x.v AS x, y.v AS y
  FROM pairs p JOIN s x ON x.ticker = p.ticker_a JOIN s y ON y.ticker = p.ticker_b AND y.date = x.date)
SELECT p.study_id, p.pos_a, p.pos_b, p.ticker_a, p.ticker_b, count(j.x) AS n, {pearson_sql('j.x', 'j.y')} AS corr
FROM pairs p LEFT JOIN j USING (study_id, pos_a, pos_b)
GROUP BY p.study_id, p.pos_a, p.pos_b, p.ticker_a, p.ticker_b
"""
)


def _plain_decimal(x: str) -> str:
    text = f"CAST({x} AS VARCHAR)"
    return (
        f"CASE WHEN contains({text}, '.') THEN regexp_replace(regexp_replace({text}, '0+$', ''), '\\.$', '') "
        f"ELSE {text} END"
    )


WRITE_TICKER_FILES_SQL = with_quote_rows(
    rebuilt_store_ctes()
    + f""",
tickers AS (SELECT ticker FROM chosen UNION SELECT DISTINCT ticker FROM ql WHERE starts_with(file_path, 'store/')),
body AS (
  SELECT ticker, CAST(1 + row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS INTEGER) AS line_no,
         CASE WHEN change IS NULL THEN array_to_string(list_slice(string_split(line, ','), 1, 7), ',')
              ELSE array_to_string(list_slice(string_split(line, ','), 1, 7), ',') || ',' || {_plain_decimal('change')}
         END AS value
  FROM store)
SELECT ticker, 1 AS line_no, 'Date,Open,High,Low,Close,Volume,Adj Close,0' AS value FROM tickers
UNION ALL SELECT ticker, line_no, value FROM body
"""
)

PERIOD_BARS_SQL = with_quote_rows(
    _MERGED
    + """,
b AS (
  SELECT 'week' AS period, CAST(date_trunc('week', date) AS DATE) AS start_date, * FROM merged
  UNION ALL SELECT 'month', CAST(date_trunc('month', date) AS DATE), * FROM merged)
SELECT ticker, period, start_date, arg_min(open, date) AS open, max(high) AS high, min(low) AS low, arg_max(close, date) AS close,
       arg_max(adj_close, date) AS adj_close, sum(volume) AS volume, count(*) AS days
FROM b GROUP BY ticker, period, start_date
"""
)
