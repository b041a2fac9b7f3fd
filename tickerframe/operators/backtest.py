"""Direction-prediction backtests: feature alignment, examples, fits, scoring and evaluation.

A *request* is an ordered ticker array: the first is the target, the others
are features. Requests come from ``svm`` studies, from ticker lists (one per
member as target) or from a job's arguments; ``keys`` names the columns that
identify one.

Semantics follow the stored files exactly:

* values are the stored eighth field, the change, which is this close minus
  the *next newer* close, so an "up" label anticipates a fall;
* training pairs features on day d with the target's label on calendar day
  d+1 (a Monday label lands on Sunday and matches nothing), for d before the
  cutoff, the target's latest date minus 30 days;
* the holdout pairs features with the target's change on the *same* day, for
  days on or after the cutoff, so it looks ahead;
* a date repeated in a series multiplies through every join, as successive
  inner joins on date would.

Scale: repeats are never materialised. Each series is reduced to distinct
values per (request, position, date) with a multiplicity, feature vectors are
built from those with SQL array functions, and every example carries a
``weight``. Counts, sums and gradients use the weights; only the public
row-level outputs expand them. Requests are identified by key columns and all
of them are processed by the same few jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerframe.functions import lines as L
from tickerframe.operators.correlation import clean_ticker_lists
from tickerframe.operators.ingest import first_per_date
from tickerframe.operators.patterns import leading_tickers
from tickerframe.operators.risk import close_series
from tickerframe.operators.series import stored_quotes
from tickerframe.operators.svm import fit_expanding_models, fit_models
from tickerframe.session import materialized
from tickerframe.sources.quote_files import parse_quote_lines, under

HOLDOUT_DAYS = 30
AUC_POSITIVE_ABOVE = 0.5


def change_series(quote_lines: DataFrame) -> DataFrame:
    """Stored 8-field lines as (ticker, date, change); repeats kept."""
    return stored_quotes(quote_lines).where(F.col("change").isNotNull()).select("ticker", "date", "change")


def svm_requests(studies: DataFrame) -> DataFrame:
    """``svm`` studies as backtest requests keyed by study_id."""
    return studies.where(F.col("kind") == "svm").select("study_id", "tickers")


def list_requests(ticker_lists: DataFrame) -> DataFrame:
    """One request per member of each cleaned list with two or more symbols.

    The member is the target and the other members follow in list order.
    Each list's members are gathered into one array: a list is a request
    (symbols a user asked for), and every request row carries all of them
    anyway. Columns: list_name, position, target, tickers.
    """
    symbols = clean_ticker_lists(ticker_lists)
    members = symbols.groupBy("list_name").agg(
        F.array_sort(F.collect_list(F.struct("position", "symbol"))).alias("m")
    ).where(F.size("m") >= 2)
    exploded = members.select("list_name", "m", F.explode("m").alias("me"))
    others = F.transform(F.filter("m", lambda e: e["position"] != F.col("me.position")), lambda e: e["symbol"])
    return exploded.select(
        "list_name",
        F.col("me.position").alias("position"),
        F.col("me.symbol").alias("target"),
        F.concat(F.array(F.col("me.symbol")), others).alias("tickers"),
    )


def requested_changes(requests: DataFrame, series: DataFrame) -> DataFrame:
    """One row per requested ticker and date: ``changes`` lists the distinct changes with their ``copies``.

    Targets, features and cutoffs all come from this table. It is written once, so that the quote
    lines are parsed once and the planner knows how large it is.
    """
    wanted = requests.select(F.explode("tickers").alias("ticker")).distinct()
    counted = series.join(wanted, "ticker", "left_semi").groupBy("ticker", "date", "change").agg(F.count("*").alias("copies"))
    per_date = counted.groupBy("ticker", "date").agg(F.collect_list(F.struct("change", "copies")).alias("changes"))
    return materialized(per_date, "requested-changes")


def _targets(requests: DataFrame, keys: list[str]) -> DataFrame:
    return requests.where(F.size("tickers") >= 1).select(*keys, F.col("tickers")[0].alias("ticker"))


def _feature_positions(requests: DataFrame, keys: list[str]) -> DataFrame:
    feats = F.slice("tickers", 2, F.greatest(F.size("tickers") - 1, F.lit(0)))
    return requests.where(F.size("tickers") >= 2).select(
        *keys, F.size("tickers").alias("n_features_plus_one"), F.posexplode(feats).alias("i", "ticker")
    ).select(*keys, (F.col("i") + 1).alias("pos"), (F.col("n_features_plus_one") - 1).alias("n_features"), "ticker")


def target_rows(requests: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    """Target rows per request: distinct (date, change) with a multiplicity."""
    rows = _targets(requests, keys).join(changes, "ticker").select(*keys, "date", F.inline("changes"))
    return rows.withColumnRenamed("copies", "weight")


def cutoffs(requests: DataFrame, changes: DataFrame, keys: list[str], holdout_days: int = HOLDOUT_DAYS) -> DataFrame:
    """Per request whose target has rows: target, last_date and cutoff = last_date - holdout_days."""
    last = _targets(requests, keys).join(changes, "ticker").groupBy(*keys).agg(
        F.first("ticker").alias("target"), F.max("date").alias("last_date")
    )
    return last.select(*keys, "target", "last_date", F.date_sub("last_date", holdout_days).alias("cutoff"))


_COMBINE = """
aggregate(
  array_sort(per_pos),
  array(named_struct('x', cast(array() as array<double>), 'w', cast(1 as bigint))),
  (acc, p) -> flatten(transform(acc, a -> transform(p.changes, v ->
      named_struct('x', concat(a.x, array(cast(v.change as double))), 'w', a.w * v.copies)))))
"""


def feature_vectors(requests: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    """Per request and date where every feature has a value: each combination of feature values.

    Columns: keys, date, features (array<double>, feature order), weight (how
    many rows successive inner joins on date would give for it).

    The array gathered per (request, date) has one entry per feature, so no
    group grows with repeated deliveries or with the length of a history.
    """
    values = _feature_positions(requests, keys).join(changes, "ticker")
    per_date = (
        values.groupBy(*keys, "n_features", "date")
        .agg(F.collect_list(F.struct("pos", "changes")).alias("per_pos"))
        .where(F.size("per_pos") == F.col("n_features"))
    )
    return _combined(per_date, keys)


def _combined(per_date: DataFrame, keys: list[str]) -> DataFrame:
    return per_date.select(*keys, "date", F.explode(F.expr(_COMBINE)).alias("c")).select(
        *keys, "date", F.col("c.x").alias("features"), F.col("c.w").alias("weight")
    )


def member_vectors(requests: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    """``feature_vectors`` for requests that make each member of a list its target in turn.

    Each list is aligned by date once. A target's features are that row without the target, so
    single values don't cross the network once per target.
    """
    members = requests.where(F.col("position") == 1).select("list_name", F.size("tickers").alias("n"), F.posexplode("tickers").alias("pos", "ticker"))
    per_date = members.join(changes, "ticker").groupBy("list_name", "n", "date").agg(F.collect_list(F.struct("pos", "changes")).alias("all"))
    targets = per_date.where(F.size("all") >= F.col("n") - 1).select("*", F.explode(F.sequence(F.lit(1), "n")).alias("position"))
    others = F.filter("all", lambda e: e["pos"] != F.col("position") - 1)
    return _combined(targets.withColumn("per_pos", others).where(F.size("per_pos") == F.col("n") - 1), keys)


def up_label() -> Column:
    return F.when(F.col("change") > 0, 1.0).otherwise(0.0).alias("label")


def training_examples(requests: DataFrame, changes: DataFrame, keys: list[str], vectors=feature_vectors) -> DataFrame:
    """Features of day d with the target's up/down label from calendar day d+1, for d < cutoff.

    Columns: keys, date (d), label, features, weight.
    """
    t = target_rows(requests, changes, keys).select(
        *keys,
        F.date_sub("date", 1).alias("date"),
        up_label(),
        F.col("weight").alias("wt"),
    )
    x = vectors(requests, changes, keys).withColumnRenamed("weight", "wx")
    return (
        t.join(cutoffs(requests, changes, keys).select(*keys, "cutoff"), keys)
        .where(F.col("date") < F.col("cutoff"))
        .join(x, [*keys, "date"])
        .select(*keys, "date", "label", "features", (F.col("wt") * F.col("wx")).alias("weight"))
    )


def holdout_examples(requests: DataFrame, changes: DataFrame, keys: list[str], vectors=feature_vectors) -> DataFrame:
    """Target rows on or after the cutoff with the same day's features (look-ahead by design).

    Columns: keys, date, change, features, weight.
    """
    t = target_rows(requests, changes, keys).withColumnRenamed("weight", "wt")
    x = vectors(requests, changes, keys).withColumnRenamed("weight", "wx")
    return (
        t.join(cutoffs(requests, changes, keys).select(*keys, "cutoff"), keys)
        .where(F.col("date") >= F.col("cutoff"))
        .join(x, [*keys, "date"])
        .select(*keys, "date", "change", "features", (F.col("wt") * F.col("wx")).alias("weight"))
    )


def dot(features: Column, weights: Column) -> Column:
    """Plain dot product of two arrays, as a native expression."""
    return F.aggregate(F.zip_with(features, weights, lambda x, w: x * w), F.lit(0.0), lambda acc, v: acc + v)


def scored(holdout: DataFrame, models: DataFrame, keys: list[str]) -> DataFrame:
    """Holdout examples with margin, prediction (1.0 when the margin is strictly positive) and buy."""
    margin = dot(F.col("features"), F.col("weights"))
    return (
        holdout.join(models.select(*keys, "weights"), keys)
        .withColumn("margin", margin)
        .withColumn("prediction", F.when(F.col("margin") > 0, 1.0).otherwise(0.0))
        .withColumn("buy", F.col("prediction") == 1.0)
    )


def evaluate(scores: DataFrame, keys: list[str], positive: Column) -> DataFrame:
    """Per request: n_test, n_buys, exact total_pnl, and the hard-prediction AUC (TPR + TNR) / 2.

    ``positive`` marks the class the AUC treats as up. AUC is null unless both classes occur.
    """
    w = F.col("weight")
    pos = positive
    agg = scores.groupBy(*keys).agg(
        F.sum(w).alias("n_test"),
        F.sum(F.when(F.col("buy"), w).otherwise(0)).alias("n_buys"),
        F.sum(F.when(F.col("buy"), F.col("change") * w).otherwise(0)).alias("pnl"),
        F.sum(F.when(pos, w).otherwise(0)).alias("positives"),
        F.sum(F.when(~pos, w).otherwise(0)).alias("negatives"),
        F.sum(F.when(pos & F.col("buy"), w).otherwise(0)).alias("tp"),
        F.sum(F.when(~pos & ~F.col("buy"), w).otherwise(0)).alias("tn"),
    )
    auc = F.when(
        (F.col("positives") > 0) & (F.col("negatives") > 0),
        (F.col("tp") / F.col("positives") + F.col("tn") / F.col("negatives")) / 2.0,
    )
    return agg.select(*keys, "n_test", "n_buys", "pnl", "positives", "negatives", "tp", "tn", auc.alias("auc"))


def record_decisions(scores: DataFrame, keys: list[str], path: str) -> DataFrame:
    """Write each scored holdout day (keys, date, margin, buy, change, pnl, weight) to ``path``.

    Returns the written log, read back, so the summary is computed from it
    rather than by scoring the holdout a second time.
    """
    pnl = F.when(F.col("buy"), F.col("change")).otherwise(F.lit(0)).cast(L.PRICE_TYPE)
    log = scores.select(*keys, "date", "margin", "buy", "change", pnl.alias("pnl"), "weight")
    log.write.mode("overwrite").parquet(path)
    return log.sparkSession.read.schema(log.schema).parquet(path)


def backtest(requests: DataFrame, series: DataFrame, keys: list[str], solver: str = "sgd",
             decisions_dir: str | None = None, vectors=feature_vectors) -> DataFrame:
    """Run every request's backtest: status, n_train, n_test, n_buys, total_pnl, auc, weights.

    Status is too_few_tickers (under two), else unknown_ticker (a ticker has no
    rows), else no_training_rows, else ok; the other columns are null unless ok.
    The ``linear_svc`` solver adds ``converged``.
    """
    changes = requested_changes(requests, series)
    return finish_backtest(
        requests,
        keys,
        training_examples(requests, changes, keys, vectors),
        holdout_examples(requests, changes, keys, vectors),
        changes.select("ticker"),
        solver,
        F.col("change") > AUC_POSITIVE_ABOVE,
        decisions_dir,
    )


def with_unknown_tickers(requests: DataFrame, keys: list[str], tickers_with_rows: DataFrame) -> DataFrame:
    """Add ``unknown``, the number of a request's tickers without rows."""
    known = tickers_with_rows.distinct().withColumn("has_rows", F.lit(True))
    symbols = requests.select(*keys, F.explode(F.array_distinct("tickers")).alias("ticker"))
    missing = (
        symbols.join(known, "ticker", "left")
        .groupBy(*keys)
        .agg(F.count(F.when(F.col("has_rows").isNull(), 1)).alias("unknown"))
    )
    return requests.join(missing, keys, "left")


def request_status() -> Column:
    """Why a request has no result, or ``ok``: from tickers, unknown and weights."""
    return (
        F.when(F.size("tickers") < 2, "too_few_tickers")
        .when(F.coalesce(F.col("unknown"), F.lit(0)) > 0, "unknown_ticker")
        .when(F.col("weights").isNull(), "no_training_rows")
        .otherwise("ok")
    )


def finish_backtest(requests: DataFrame, keys: list[str], training: DataFrame, holdout: DataFrame,
                    tickers_with_rows: DataFrame, solver: str, positive: Column,
                    decisions_dir: str | None = None) -> DataFrame:
    """Fit, score and evaluate prepared examples, and give every request its status row.

    ``training`` holds keys, label, features, weight; ``holdout`` keys, change,
    features, weight; ``positive`` marks the holdout rows the AUC treats as up.
    With ``decisions_dir``, each holdout day's buy decision, change, profit and
    multiplicity is written there as the backtest's decision log.
    """
    models = fit_models(training, keys, solver)
    scores = scored(holdout, models, keys)
    if decisions_dir is not None:
        scores = record_decisions(scores, keys, decisions_dir)
    results = models.join(evaluate(scores, keys, positive), keys, "left")
    ok = request_status() == "ok"
    out = with_unknown_tickers(requests, keys, tickers_with_rows).join(results, keys, "left")
    return out.select(
        *[c for c in requests.columns if c != "tickers"],
        request_status().alias("status"),
        F.when(ok, F.col("n_train")).cast("bigint").alias("n_train"),
        F.when(ok, F.coalesce("n_test", F.lit(0))).cast("bigint").alias("n_test"),
        F.when(ok, F.coalesce("n_buys", F.lit(0))).cast("bigint").alias("n_buys"),
        F.when(ok, F.coalesce(F.col("pnl").cast("double"), F.lit(0.0))).alias("total_pnl"),
        F.when(ok, F.col("auc")).alias("auc"),
        F.when(ok, F.col("weights")).alias("weights"),
        *[F.when(ok, F.col("converged")).alias("converged")] * (solver == "linear_svc"),
    )


# Row-level views over svm studies (keyed by study_id), expanding multiplicities.

_STUDY = ["study_id"]


def _study_changes(quote_lines: DataFrame, studies: DataFrame) -> tuple[DataFrame, DataFrame]:
    requests = svm_requests(studies)
    return requests, requested_changes(requests, change_series(quote_lines))


def _expand(df: DataFrame) -> DataFrame:
    return df.select("*", F.explode(F.sequence(F.lit(1), F.col("weight").cast("int"))).alias("_copy")).drop(
        "_copy", "weight"
    )


def align_features(quote_lines: DataFrame, studies: DataFrame) -> DataFrame:
    """Per svm study and date: the feature tickers' changes in requested order (all combinations)."""
    requests, changes = _study_changes(quote_lines, studies)
    return _expand(feature_vectors(requests, changes, _STUDY)).select("study_id", "date", "features")


def _target_dates(quote_lines: DataFrame, studies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each svm study's target, and the stored (ticker, date) rows with a change of all targets, repeats kept."""
    targets = _targets(svm_requests(studies), _STUDY)
    return targets, change_series(quote_lines).select("ticker", "date").join(targets.select("ticker").distinct(), "ticker", "left_semi")


def holdout_cutoff(quote_lines: DataFrame, studies: DataFrame) -> DataFrame:
    """Per svm study whose target has rows: target, last_date, cutoff (last_date - 30 days)."""
    targets, dates = _target_dates(quote_lines, studies)
    last = dates.groupBy("ticker").agg(F.max("date").alias("last_date"))
    cutoff = F.date_sub("last_date", HOLDOUT_DAYS).alias("cutoff")
    return targets.join(last, "ticker").select("study_id", F.col("ticker").alias("target"), "last_date", cutoff)


def split_by_date(quote_lines: DataFrame, studies: DataFrame) -> DataFrame:
    """Each target row of each svm study marked train (before the cutoff) or holdout."""
    targets, dates = _target_dates(quote_lines, studies)
    counted = dates.groupBy("ticker", "date").agg(F.count("*").alias("weight"))
    cutoff = F.date_sub(F.max("date").over(Window.partitionBy("ticker")), HOLDOUT_DAYS)
    sides = counted.select("*", F.when(F.col("date") < cutoff, "train").otherwise("holdout").alias("side"))
    return _expand(targets.join(sides, "ticker")).select("study_id", "date", "side")


def training_set(quote_lines: DataFrame, studies: DataFrame) -> DataFrame:
    """Training examples of every svm study, one row per joined combination."""
    t = training_examples(*_study_changes(quote_lines, studies), _STUDY)
    return _expand(t).select("study_id", "date", "label", "features")


def holdout_set(quote_lines: DataFrame, studies: DataFrame) -> DataFrame:
    """Holdout examples of every svm study, one row per joined combination."""
    h = holdout_examples(*_study_changes(quote_lines, studies), _STUDY)
    return _expand(h).select("study_id", "date", "change", "features")


def svm_train(quote_lines: DataFrame, studies: DataFrame) -> DataFrame:
    """Weights of every svm study with training rows: study_id, n_train, steps, weights."""
    return fit_models(training_examples(*_study_changes(quote_lines, studies), _STUDY), _STUDY).drop("converged")


def _scores(quote_lines: DataFrame, studies: DataFrame) -> tuple[DataFrame, DataFrame]:
    requests, changes = _study_changes(quote_lines, studies)
    models = fit_models(training_examples(requests, changes, _STUDY), _STUDY)
    return scored(holdout_examples(requests, changes, _STUDY), models, _STUDY), models


def svm_predict(quote_lines: DataFrame, studies: DataFrame) -> DataFrame:
    """Margin and 0/1 prediction for every holdout row of every trained svm study."""
    scores, _ = _scores(quote_lines, studies)
    return _expand(scores).select("study_id", "date", "margin", "prediction")


def daily_pnl(quote_lines: DataFrame, studies: DataFrame) -> DataFrame:
    """Each holdout day's profit: the day's change on a buy, else 0 (one unit, stored sign)."""
    scores, _ = _scores(quote_lines, studies)
    pnl = F.when(F.col("buy"), F.col("change")).otherwise(F.lit(0)).cast(L.PRICE_TYPE)
    return _expand(scores).select("study_id", "date", "buy", "change", pnl.alias("pnl"))


def total_pnl(quote_lines: DataFrame, studies: DataFrame) -> DataFrame:
    """Per trained svm study: holdout rows, buys and the exact decimal profit (0 with no holdout)."""
    scores, models = _scores(quote_lines, studies)
    ev = evaluate(scores, _STUDY, F.col("change") > AUC_POSITIVE_ABOVE)
    return models.select("study_id").join(ev, "study_id", "left").select(
        "study_id",
        F.coalesce("n_test", F.lit(0)).cast("bigint").alias("n_test"),
        F.coalesce("n_buys", F.lit(0)).cast("bigint").alias("n_buys"),
        F.coalesce("pnl", F.lit(0)).cast("decimal(28,4)").alias("total_pnl"),
    )


def roc_auc(quote_lines: DataFrame, studies: DataFrame, positive_above: float = AUC_POSITIVE_ABOVE) -> DataFrame:
    """Per trained svm study: AUC of hard predictions against changes above ``positive_above``."""
    scores, models = _scores(quote_lines, studies)
    ev = evaluate(scores, _STUDY, F.col("change") > positive_above)
    return models.select("study_id").join(ev, "study_id", "left").select(
        "study_id",
        F.coalesce("positives", F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce("negatives", F.lit(0)).cast("bigint").alias("negatives"),
        "auc",
    )


def roc_auc_margin(quote_lines: DataFrame, studies: DataFrame) -> DataFrame:
    """Per trained svm study: the conventional AUC of raw margins against a positive change.

    Mann-Whitney form with ties counted half: holdout rows are grouped by
    distinct margin, and a running count of negatives below each margin gives
    the pairs won, so no pairs are ever materialised.
    """
    scores, models = _scores(quote_lines, studies)
    pos = F.col("change") > 0
    by_margin = scores.groupBy("study_id", "margin").agg(
        F.sum(F.when(pos, F.col("weight")).otherwise(0)).alias("p"),
        F.sum(F.when(~pos, F.col("weight")).otherwise(0)).alias("q"),
    )
    w = Window.partitionBy("study_id").orderBy("margin").rowsBetween(Window.unboundedPreceding, -1)
    ranked = by_margin.select("*", F.coalesce(F.sum("q").over(w), F.lit(0)).alias("q_below"))
    agg = ranked.groupBy("study_id").agg(
        F.sum("p").alias("positives"),
        F.sum("q").alias("negatives"),
        F.sum(F.col("p") * (F.col("q_below") + F.col("q") / 2.0)).alias("won"),
    )
    auc = F.when(
        (F.col("positives") > 0) & (F.col("negatives") > 0), F.col("won") / (F.col("positives") * F.col("negatives"))
    )
    return models.select("study_id").join(agg, "study_id", "left").select(
        "study_id",
        F.coalesce("positives", F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce("negatives", F.lit(0)).cast("bigint").alias("negatives"),
        auc.alias("auc"),
    )


def svm_backtest_studies(quote_lines: DataFrame, studies: DataFrame, solver: str = "sgd",
                         decisions_dir: str | None = None) -> DataFrame:
    """Backtest every svm study on the stored changes (decision log written when ``decisions_dir`` is given)."""
    return backtest(svm_requests(studies), change_series(quote_lines), _STUDY, solver, decisions_dir)


def target_sweep_backtest(quote_lines: DataFrame, ticker_lists: DataFrame) -> DataFrame:
    """Every member of every ticker list as target, the others as features: all fits in one job."""
    return backtest(list_requests(ticker_lists), change_series(quote_lines), ["list_name", "position"], vectors=member_vectors)


def folder_series(quote_lines: DataFrame, folder: str) -> DataFrame:
    """Valid lines of the files under ``folder`` as (ticker, date, change), change null for 7 fields."""
    return parse_quote_lines(quote_lines.where(under(folder))).select("ticker", "date", "change")


def daily_changes(quote_lines: DataFrame, requests: DataFrame) -> DataFrame:
    """Every requested ticker's stored dates, each with its close minus the previous stored close (null on the oldest).

    A repeated date keeps its lowest line. Columns: ticker, date, change.
    """
    wanted = requests.select(F.explode("tickers").alias("ticker")).distinct()
    rows = first_per_date(stored_quotes(quote_lines).join(wanted, "ticker", "left_semi"), ["close"])
    w = Window.partitionBy("ticker").orderBy("date")
    return materialized(rows.select("ticker", "date", (F.col("close") - F.lag("close").over(w)).alias("change")), "daily-changes")


def daily_vectors(requests: DataFrame, series: DataFrame) -> DataFrame:
    """``feature_vectors`` of ``daily_changes``."""
    known = series.where(F.col("change").isNotNull())
    changes = known.select("ticker", "date", F.array(F.struct("change", F.lit(1).cast("bigint").alias("copies"))).alias("changes"))
    return feature_vectors(requests, changes, _STUDY)


def next_day_examples(series: DataFrame, requests: DataFrame) -> DataFrame:
    """Features of each day with the target's change on its next stored date, without look-ahead.

    ``series`` are the ``daily_changes``. Features of day d predict the target's change on its next stored date after d.
    Columns: study_id, date, change, features, weight, last_date; ``date`` is the predicted day.
    """
    keys = _STUDY
    x = materialized(daily_vectors(requests, series), "daily-vectors")
    tdates = _targets(requests, keys).join(series, "ticker").select(*keys, "date", "change")
    last = tdates.groupBy(*keys).agg(F.max("date").alias("last_date"))
    both = x.select(*keys, "date", F.lit(None).cast("date").alias("tdate")).unionByName(
        tdates.select(*keys, "date", F.col("date").alias("tdate"))
    )
    # Newest first, the strictly later days are a growing frame, so the running
    # minimum is kept incrementally rather than recomputed for every row.
    after = Window.partitionBy(*keys).orderBy(F.unix_date("date").desc()).rangeBetween(Window.unboundedPreceding, -1)
    nxt = both.select(*keys, "date", F.min("tdate").over(after).alias("next_date")).where(F.col("next_date").isNotNull()).distinct()
    examples = (
        x.join(nxt, [*keys, "date"])
        .drop("date")
        .join(tdates.withColumnRenamed("date", "next_date"), [*keys, "next_date"])
        .where(F.col("change").isNotNull())
        .join(last, keys)
    )
    return examples.withColumnRenamed("next_date", "date")


def next_day_signals(quote_lines: DataFrame, studies: DataFrame) -> DataFrame:
    """Whether each svm study says to buy its target for the next trading day, by a model of its whole stored history.

    The model scores the features of ``as_of``, the target's latest stored date. Without any on that date, the status is
    ``no_current_features``; otherwise it is that of a backtest. Columns: study_id, status, target, as_of, n_train, margin, buy.
    """
    requests = svm_requests(studies)
    series = daily_changes(quote_lines, requests)
    models = fit_models(next_day_examples(series, requests).select(*_STUDY, up_label(), "features", "weight"), _STUDY)
    last = _targets(requests, _STUDY).join(series, "ticker").groupBy(*_STUDY).agg(F.max("date").alias("date"))
    current = daily_vectors(requests, series).join(last, [*_STUDY, "date"]).select(*_STUDY, F.col("date").alias("as_of"), "features")
    found = models.join(current, _STUDY, "left")
    out = with_unknown_tickers(requests, _STUDY, series.select("ticker")).join(found, _STUDY, "left")
    status = F.when((request_status() == "ok") & F.col("as_of").isNull(), "no_current_features").otherwise(request_status())
    margin = dot(F.col("features"), F.col("weights"))
    columns = {"target": F.col("tickers")[0], "as_of": F.col("as_of"), "n_train": F.col("n_train").cast("bigint"), "margin": margin, "buy": margin > 0}
    return out.select("study_id", status.alias("status"), *[F.when(status == "ok", c).alias(name) for name, c in columns.items()])


def next_day_backtest(quote_lines: DataFrame, studies: DataFrame, solver: str = "sgd") -> DataFrame:
    """Backtest svm studies on ``next_day_examples``: predicted days before the cutoff train, the rest test."""
    return backtest_next_day(quote_lines, svm_requests(studies), solver)


def backtest_next_day(quote_lines: DataFrame, requests: DataFrame, solver: str = "sgd") -> DataFrame:
    """``next_day_backtest`` of any requests keyed by ``study_id``, a number or a name; their other columns stay."""
    series = daily_changes(quote_lines, requests)
    examples, tickers = next_day_examples(series, requests), series.select("ticker")
    cutoff = F.date_sub("last_date", HOLDOUT_DAYS)
    training = examples.where(F.col("date") < cutoff).select("study_id", up_label(), "features", "weight")
    holdout = examples.where(F.col("date") >= cutoff)
    return finish_backtest(requests, _STUDY, training, holdout, tickers, solver, F.col("change") > 0)


def walk_forward(quote_lines: DataFrame, studies: DataFrame, step_days: int = HOLDOUT_DAYS, solver: str = "sgd") -> DataFrame:
    """Retrain every svm study each ``step_days`` days of its history, and test on the days that follow.

    Examples are those of ``next_day_examples``. Fold k holds the predicted days that lie
    (k-1)*step_days to k*step_days - 1 days before the target's last date; its model is trained on all
    earlier ones. Folds reach back to the study's first example, but the oldest has nothing to train on.
    One row per study and fold, with the profit and AUC of the fold and of all
    out-of-sample days so far (``cumulative_pnl``, ``cumulative_auc``). A study without any fold has one row with its status.
    """
    keys = ["study_id", "fold"]
    requests = svm_requests(studies)
    series = daily_changes(quote_lines, requests)
    examples, tickers = next_day_examples(series, requests), series.select("ticker")
    fold = (F.floor(F.datediff("last_date", "date") / step_days) + 1).cast("int")
    examples = materialized(examples.withColumn("fold", fold), "walk-forward-examples")
    models = fit_expanding_models(examples.select(*keys, up_label(), "features", "weight"), ["study_id"], solver)
    tested = evaluate(scored(examples, models, keys), keys, F.col("change") > 0)
    so_far = Window.partitionBy("study_id").orderBy(F.desc("fold")).rowsBetween(Window.unboundedPreceding, 0)
    total = {c: F.sum(c).over(so_far) for c in ("pnl", "tp", "positives", "tn", "negatives")}
    auc = (F.try_divide(total["tp"], total["positives"]) + F.try_divide(total["tn"], total["negatives"])) / 2
    last = examples.groupBy("study_id").agg(F.max("last_date").alias("last_date"))
    results = models.join(tested, keys).join(last, "study_id").select(
        *keys,
        F.date_sub("last_date", F.col("fold") * step_days).alias("train_end"),
        F.date_sub("last_date", (F.col("fold") - 1) * step_days).alias("holdout_end"),
        "n_train", "n_test", "n_buys", F.col("pnl").cast("double").alias("total_pnl"), "auc",
        total["pnl"].cast("double").alias("cumulative_pnl"), auc.alias("cumulative_auc"), "weights",
    )
    out = with_unknown_tickers(requests, _STUDY, tickers).join(results, "study_id", "left")
    ok = request_status() == "ok"
    rest = [c for c in results.columns if c != "study_id"]
    return out.select("study_id", request_status().alias("status"), *[F.when(ok, F.col(c)).alias(c) for c in rest])


def feature_search_backtest(quote_lines: DataFrame, studies: DataFrame, k: int = 5) -> DataFrame:
    """Backtest each svm study's target with the ``k`` stored tickers whose moves best precede its own.

    Features are chosen from the days that train the model, so the tested days never influence the choice. A target without stored
    rows has no result, one without any feature the status ``too_few_tickers``.
    Columns: target, features, status, n_train, n_test, n_buys, total_pnl, auc, weights.
    """
    series = close_series(quote_lines)
    wanted = studies.where((F.col("kind") == "svm") & (F.size("tickers") >= 1)).select(F.col("tickers")[0].alias("ticker"))
    targets = materialized(series.join(wanted.distinct(), "ticker", "left_semi"), "target-series")
    place = F.row_number().over(Window.partitionBy("target").orderBy(F.desc("score"), "feature"))
    best = leading_tickers(series, targets, k).withColumn("place", place).where(F.col("place") <= k)
    chosen = best.groupBy("target").agg(F.array_sort(F.collect_list(F.struct("place", "feature")))["feature"].alias("features"))
    requests = targets.select(F.col("ticker").alias("target")).join(chosen, "target", "left").select(
        F.col("target").alias("study_id"), F.coalesce("features", F.array().cast("array<string>")).alias("features")
    )
    requests = materialized(requests.withColumn("tickers", F.concat(F.array("study_id"), "features")), "feature-requests")
    return backtest_next_day(quote_lines, requests).withColumnRenamed("study_id", "target")
