"""DuckDB SQL restating the quote queries of ``tickerframe.plans.quotes``, with their default parameters."""

from tickerframe.functions.lines_sql import WS, month_first_sql, with_quote_rows

STORE = "starts_with(file_path, 'store/')"
FIRST_SVM_TARGET = "(SELECT tickers[1] FROM studies WHERE kind = 'svm' AND len(tickers) >= 1 ORDER BY study_id LIMIT 1)"
EPOCH_DAY = "CAST(date - DATE '1970-01-01' AS INTEGER)"

SCAN_QUOTE_DIRECTORY_SQL = with_quote_rows(
    "SELECT ticker, file_path, line_no, line FROM ql WHERE starts_with(file_path, 'store/') AND NOT starts_with(line, 'Date')"
)

SCAN_SINGLE_SERIES_SQL = with_quote_rows(
    f"SELECT date, close FROM parsed WHERE file_path = 'store/' || {FIRST_SVM_TARGET}"
)

PARSE_QUOTE_LINES_SQL = with_quote_rows(
    "SELECT file_path, line_no, ticker, date, open, high, low, close, volume, adj_close, change FROM parsed"
)

QUARANTINE_BAD_LINES_SQL = with_quote_rows(
    r"""
SELECT DISTINCT file_path, line_no, ticker, line, reason FROM (
  SELECT file_path, line_no, ticker, line,
         CASE WHEN regexp_full_match(line, '[ \t\n\f\r\x0B]*') THEN 'blank'
              WHEN len(string_split(line, ',')) NOT IN (7, 8) THEN 'field_count'
              WHEN NOT regexp_full_match(split_part(line, ',', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   OR try_strptime(split_part(line, ',', 1), '%Y-%m-%d') IS NULL THEN 'bad_date'
              WHEN NOT is_valid THEN 'bad_number' END AS reason
  FROM classified WHERE NOT is_header)
WHERE reason IS NOT NULL
"""
)

CLOSE_BY_DATE_SQL = with_quote_rows(f"SELECT date, ticker, close FROM parsed WHERE {STORE}")

CLOSE_VOLUME_BY_DATE_SQL = with_quote_rows(f"SELECT date, ticker, close, volume FROM parsed WHERE {STORE}")

CLOSE_BY_EPOCH_DAY_SQL = with_quote_rows(f"SELECT {EPOCH_DAY} AS epoch_day, ticker, close FROM parsed WHERE {STORE}")

CHANGE_BY_EPOCH_DAY_SQL = with_quote_rows(f"SELECT {EPOCH_DAY} AS epoch_day, ticker, change FROM parsed WHERE {STORE}")

EPOCH_DAYS_SQL = with_quote_rows(f"SELECT DISTINCT date, {EPOCH_DAY} AS epoch_day FROM parsed")

MATCH_TICKER_SQL = with_quote_rows(f"SELECT ticker, date, close FROM parsed WHERE {STORE} AND contains(ticker, '.L')")

TICKER_SERIES_SQL = with_quote_rows(
    f"SELECT date, close AS value FROM parsed WHERE {STORE} AND contains(ticker, {FIRST_SVM_TARGET})"
)

QUOTES_IN_RANGE_SQL = with_quote_rows(
    f"""
SELECT ticker, date, open, high, low, close, volume, adj_close, change FROM parsed
WHERE {STORE} AND date BETWEEN DATE '2007-07-19' AND DATE '2015-07-19'
"""
)

SELECT_UNIVERSE_SQL = with_quote_rows(
    f"""
SELECT ticker, date, close, volume FROM parsed
WHERE {STORE} AND ticker IN (
  SELECT symbol FROM ticker_lists WHERE list_name = (SELECT min(list_name) FROM ticker_lists))
"""
)

SHIFT_BACK_SQL = with_quote_rows(
    f"SELECT ticker, CAST(date - INTERVAL 1 DAY AS DATE) AS date, change FROM parsed WHERE {STORE} AND n_fields = 8"
)

DIRECTION_LABEL_SQL = with_quote_rows(
    f"SELECT ticker, date, CASE WHEN change > 0 THEN 1.0 ELSE 0.0 END AS label FROM parsed WHERE {STORE} AND n_fields = 8"
)


def _change_against_newer(folder_test: str) -> str:
    return f"""
lines AS (SELECT DISTINCT file_path, line_no, ticker, date, close, change FROM parsed WHERE {folder_test}),
firsts AS (SELECT file_path, date, arg_min(close, line_no) AS close FROM lines GROUP BY file_path, date),
newer AS (SELECT file_path, date, lead(close) OVER (PARTITION BY file_path ORDER BY date) AS newer_close FROM firsts),
expected AS (
  SELECT l.*, CAST(coalesce(l.close - n.newer_close, 0) AS DECIMAL(18,4)) AS expected_change
  FROM lines l JOIN newer n USING (file_path, date))
"""


CLOSE_CHANGE_SQL = with_quote_rows(
    _change_against_newer("starts_with(file_path, 'landing/')")
    + "SELECT file_path, line_no, date, close, expected_change AS change FROM expected"
)

STORED_CHANGE_AUDIT_SQL = with_quote_rows(
    _change_against_newer(STORE)
    + """
SELECT file_path, line_no, ticker, date, change AS stored_change, expected_change FROM expected
WHERE change IS NULL OR change <> expected_change
"""
)

CLEAN_TICKER_LISTS_SQL = f"""
WITH t AS (SELECT list_name, line_no, trim(symbol, {WS}) AS symbol FROM ticker_lists),
f AS (SELECT list_name, symbol, min(line_no) AS line_no FROM t WHERE symbol <> '' GROUP BY list_name, symbol)
SELECT list_name, CAST(row_number() OVER (PARTITION BY list_name ORDER BY line_no) AS INTEGER) AS position,
       symbol, line_no
FROM f
"""

NORMALIZE_RUN_DATES_SQL = f"""
SELECT run_id, s AS start_date, e AS end_date, coalesce(s <= e, false) AS bounds_ok FROM (
  SELECT run_id, {month_first_sql('start_text')} AS s, {month_first_sql('end_text')} AS e FROM fetch_runs)
"""
