"""DuckDB SQL restating the example-building backtest queries of ``tickerframe.plans.backtests``.

Feature vectors are built by a recursive join over feature positions, which
is exactly the successive inner joins on date that define them (repeats
multiply). Model fits have no SQL statement here; they are checked against a
direct implementation of the descent in the tests.
"""

from tickerframe.functions.lines_sql import with_quote_rows

_SERIES = """
series AS (SELECT ticker, date, change FROM parsed WHERE starts_with(file_path, 'store/') AND n_fields = 8),
req AS (SELECT study_id, tickers FROM studies WHERE kind = 'svm'),
cut AS (
  SELECT r.study_id, r.tickers[1] AS target, max(s.date) AS last_date, CAST(max(s.date) - INTERVAL 30 DAY AS DATE) AS cutoff
  FROM req r JOIN series s ON s.ticker = r.tickers[1] GROUP BY r.study_id, r.tickers[1]),
fp AS (
  SELECT study_id, CAST(i AS INTEGER) AS pos, tickers[i + 1] AS ticker, len(tickers) - 1 AS nf
  FROM (SELECT study_id, tickers, unnest(range(1, len(tickers))) AS i FROM req WHERE len(tickers) >= 2)),
fv AS (SELECT fp.study_id, fp.pos, fp.nf, s.date, CAST(s.change AS DOUBLE) AS v FROM fp JOIN series s USING (ticker)),
x AS (
  WITH RECURSIVE combos(study_id, date, pos, nf, features) AS (
    SELECT study_id, date, pos, nf, [v] FROM fv WHERE pos = 1
    UNION ALL
    SELECT c.study_id, c.date, f.pos, c.nf, list_append(c.features, f.v)
    FROM combos c JOIN fv f ON f.study_id = c.study_id AND f.date = c.date AND f.pos = c.pos + 1)
  SELECT study_id, date, features FROM combos WHERE pos = nf)
"""

ALIGN_FEATURES_SQL = with_quote_rows(_SERIES + "SELECT study_id, date, features FROM x")

HOLDOUT_CUTOFF_SQL = with_quote_rows(_SERIES + "SELECT study_id, target, last_date, cutoff FROM cut")

SPLIT_BY_DATE_SQL = with_quote_rows(
    _SERIES
    + """
SELECT c.study_id, s.date, CASE WHEN s.date < c.cutoff THEN 'train' ELSE 'holdout' END AS side
FROM cut c JOIN series s ON s.ticker = c.target
"""
)

TRAINING_SET_SQL = with_quote_rows(
    _SERIES
    + """
SELECT c.study_id, CAST(s.date - INTERVAL 1 DAY AS DATE) AS date, CASE WHEN s.change > 0 THEN 1.0 ELSE 0.0 END AS label,
       x.features
FROM cut c JOIN series s ON s.ticker = c.target
JOIN x ON x.study_id = c.study_id AND x.date = CAST(s.date - INTERVAL 1 DAY AS DATE)
WHERE CAST(s.date - INTERVAL 1 DAY AS DATE) < c.cutoff
"""
)

HOLDOUT_SET_SQL = with_quote_rows(
    _SERIES
    + """
SELECT c.study_id, s.date, s.change, x.features
FROM cut c JOIN series s ON s.ticker = c.target
JOIN x ON x.study_id = c.study_id AND x.date = s.date
WHERE s.date >= c.cutoff
"""
)
