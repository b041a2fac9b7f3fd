"""DuckDB SQL restating quote-line classification, shared by the SQL statements of the queries.

These texts are an independent statement of the line rules in
``tickerframe.functions.lines`` for DuckDB over the input tables registered as
views under their names. The statements kept beside each query's code
start with ``WITH`` + ``QUOTE_ROWS_CTE`` and may use:

``ql``         every quote_lines row with ``line`` (one trailing CR removed) and ``ticker``
``classified`` ``ql`` plus ``is_header`` and ``is_valid``
``parsed``     valid lines with typed columns (date, open, high, low, close, volume, adj_close, change)
``runs``       fetch runs with parsed month-first bounds ``s`` and ``e``
``file_runs``  each distinct landed file with the run whose out_dir contains it
"""

WS = "' ' || chr(9) || chr(13) || chr(10)"


def month_first_sql(text: str) -> str:
    """SQL turning month-first ``MM-dd-yyyy`` text into a date, null unless real."""
    return (
        f"CASE WHEN length({text}) = 10 AND regexp_full_match({text}, '[0-9]{{2}}.[0-9]{{2}}.[0-9]{{4}}') "
        f"THEN CAST(try_strptime(substr({text}, 7, 4) || '-' || substr({text}, 1, 2) || '-' || substr({text}, 4, 2), "
        f"'%Y-%m-%d') AS DATE) END"
    )


QUOTE_ROWS_CTE = rf"""
ql AS (
  SELECT file_path, landed_at, line_no, value,
         CASE WHEN ends_with(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END AS line,
         regexp_extract(file_path, '[^/]*$') AS ticker
  FROM quote_lines
),
classified AS (
  SELECT *,
         starts_with(line, 'Date') AS is_header,
         NOT starts_with(line, 'Date')
           AND regexp_full_match(line, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}(,-?[0-9]+(\.[0-9]+)?){{6,7}}')
           AND try_strptime(split_part(line, ',', 1), '%Y-%m-%d') IS NOT NULL AS is_valid
  FROM ql
),
parsed AS (
  SELECT file_path, line_no, ticker, landed_at, line,
         CAST(try_strptime(split_part(line, ',', 1), '%Y-%m-%d') AS DATE) AS date,
         TRY_CAST(split_part(line, ',', 2) AS DECIMAL(18,4)) AS open,
         TRY_CAST(split_part(line, ',', 3) AS DECIMAL(18,4)) AS high,
         TRY_CAST(split_part(line, ',', 4) AS DECIMAL(18,4)) AS low,
         TRY_CAST(split_part(line, ',', 5) AS DECIMAL(18,4)) AS close,
         TRY_CAST(split_part(line, ',', 6) AS DOUBLE) AS volume,
         TRY_CAST(split_part(line, ',', 7) AS DECIMAL(18,4)) AS adj_close,
         TRY_CAST(split_part(line, ',', 8) AS DECIMAL(18,4)) AS change,
         len(string_split(line, ',')) AS n_fields
  FROM classified WHERE is_valid
),
runs AS (
  SELECT run_id, list_name, rtrim(out_dir, '/') AS out_dir, started_at, start_text, end_text,
         {month_first_sql('start_text')} AS s,
         {month_first_sql('end_text')} AS e
  FROM fetch_runs
),
file_runs AS (
  SELECT f.file_path, f.ticker, r.run_id, r.started_at, r.s, r.e
  FROM (SELECT DISTINCT file_path, ticker FROM ql) f
  JOIN runs r ON starts_with(f.file_path, r.out_dir || '/')
)
"""


def with_quote_rows(body: str) -> str:
    """A full query: the shared CTEs, then ``body`` (more CTEs after a comma, or a SELECT)."""
    body = body.strip()
    joiner = ",\n" if not body.upper().startswith("SELECT") else "\n"
    return "WITH " + QUOTE_ROWS_CTE.strip() + joiner + body


# The store rebuilt from landed runs (latest eligible run's file per ticker,
# range-filtered, one row per date, change recomputed; other tickers as stored),
# as CTEs ``chosen`` and ``store`` for a run filter given as SQL over ``runs``.
def rebuilt_store_ctes(run_filter: str = "TRUE") -> str:
    return f"""
good_files AS (
  SELECT fr.* FROM file_runs fr JOIN runs r USING (run_id)
  WHERE r.s IS NOT NULL AND r.e IS NOT NULL AND ({run_filter})
),
chosen AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY started_at DESC, run_id DESC, file_path DESC) AS rn
    FROM good_files) WHERE rn = 1
),
landed_kept AS (
  SELECT * FROM (
    SELECT p.*, row_number() OVER (PARTITION BY p.ticker, p.date ORDER BY p.line_no) AS rn
    FROM parsed p JOIN chosen c USING (file_path)
    WHERE p.date BETWEEN c.s AND c.e) WHERE rn = 1
),
stored_kept AS (
  SELECT * FROM (
    SELECT p.*, row_number() OVER (PARTITION BY p.ticker, p.date ORDER BY p.line_no, p.file_path) AS rn
    FROM parsed p
    WHERE starts_with(p.file_path, 'store/') AND p.ticker NOT IN (SELECT ticker FROM chosen)) WHERE rn = 1
),
store AS (
  SELECT ticker, date, open, high, low, close, volume, adj_close,
         CAST(coalesce(close - lead(close) OVER (PARTITION BY ticker ORDER BY date), 0) AS DECIMAL(18,4)) AS change,
         file_path AS source, line
  FROM landed_kept
  UNION ALL
  SELECT ticker, date, open, high, low, close, volume, adj_close, change, file_path AS source, line
  FROM stored_kept
)
"""
