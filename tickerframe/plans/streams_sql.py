"""DuckDB SQL restating the final tables of the streaming queries of ``tickerframe.plans.streams``."""

from tickerframe.functions.lines_sql import WS, with_quote_rows
from tickerframe.plans.ingest_sql import INGEST_LANDED_QUOTES_SQL
from tickerframe.plans.quotes_sql import QUARANTINE_BAD_LINES_SQL

# Once every file has arrived, the streamed store equals the full rebuild.
STREAMING_QUOTE_INGEST_SQL = INGEST_LANDED_QUOTES_SQL

STREAMING_BAD_LINE_QUARANTINE_SQL = (
    "SELECT file_path, line_no, line, reason FROM (" + QUARANTINE_BAD_LINES_SQL + ")"
)

STREAMING_LATEST_QUOTES_SQL = with_quote_rows(
    """
cand AS (
  SELECT p.ticker, p.date, p.close, f.run_id, f.started_at, p.line_no
  FROM parsed p JOIN file_runs f USING (file_path))
SELECT ticker, date, close, run_id FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker
                               ORDER BY date DESC, started_at DESC, run_id DESC, line_no) AS rn
  FROM cand) WHERE rn = 1
"""
)

LATE_FILE_ALERTS_SQL = f"""
WITH asked AS (
  SELECT DISTINCT r.run_id, l.symbol, r.started_at + INTERVAL 1 DAY AS due_at, rtrim(r.out_dir, '/') || '/' || l.symbol AS file_path
  FROM fetch_runs r JOIN ticker_lists l USING (list_name) WHERE trim(l.symbol, {WS}) <> ''),
landed AS (SELECT file_path, min(landed_at) AS landed_at FROM quote_lines GROUP BY file_path)
SELECT run_id, symbol, due_at FROM asked LEFT JOIN landed USING (file_path)
WHERE (landed_at IS NULL OR landed_at > due_at) AND due_at < (SELECT max(landed_at) FROM quote_lines)
"""
