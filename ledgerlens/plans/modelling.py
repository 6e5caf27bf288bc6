"""Demand-model jobs: fitting, in-sample and holdout scores, the mean baseline, backtests, encoding and scoring.

Fits and scores run on per-country moments from one grouped aggregate over the lines, so every job below costs one
or two scans however large the table is; only tables with one row per country (or month and country) follow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions import month_key
from ledgerlens.operators import history, in_force, model, prepare, robust, split, versions
from ledgerlens.session import shared_folder
from ledgerlens.sources.tables import invoice_lines, model_coefficients, scoring_requests, version_log


def complete_lines(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.complete_cases(invoice_lines(spark, folder))


def head_and_holdout(complete: DataFrame, fraction: float = 0.8) -> tuple[DataFrame, DataFrame]:
    """Per-country moments of the head (first ``fraction`` of lines in export order) and of the holdout.

    No line is shuffled: the boundary line is looked up first, and each line is then compared with it while the moments
    are aggregated. The small moment table is materialised, since fits, scores and baselines all read it.
    """
    shared_folder(complete.sparkSession)
    last = split.last_head_line(complete, fraction)
    parted = complete.withColumn("part", split.split_part(complete, last))
    m = model.split_moments(parted, last["head_copies"] if last else 0).checkpoint()
    return model.part_moments(m, "head"), model.part_moments(m, "holdout")


def linear_regression_fit(spark: SparkSession, folder: str) -> DataFrame:
    return model.fit(complete_lines(spark, folder))


def training_r2(spark: SparkSession, folder: str) -> DataFrame:
    return model.training_r2(complete_lines(spark, folder))


def mean_baseline(spark: SparkSession, folder: str) -> DataFrame:
    head, holdout = head_and_holdout(complete_lines(spark, folder))
    return model.mean_baseline(head, holdout)


def holdout_r2(spark: SparkSession, folder: str) -> DataFrame:
    """Score the model fitted on all lines on the last 20% of them.

    Those rows are part of the training set, so the score is in-sample; see :func:`leak_free_validation`.
    """
    complete = complete_lines(spark, folder)
    coefficients = model.fit(complete)
    _, holdout = head_and_holdout(complete)
    s = model.score_moments(holdout, coefficients)
    return s.select(F.col("test_rows").cast("bigint"), model.r2(F.col("ss_res"), F.col("ss_tot")).alias("model_r2"))


def leak_free_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Fit on the head only and score the holdout against the head's mean."""
    head, holdout = head_and_holdout(complete_lines(spark, folder))
    return model.validate(head, holdout, model.fit_from_moments(head))


def monthly_backtest(spark: SparkSession, folder: str) -> DataFrame:
    lines = invoice_lines(spark, folder).withColumn("year_month", month_key("invoice_date"))
    return model.monthly_backtest(prepare.complete_cases(lines, keep=["year_month"]))


def iterative_regression_fit(spark: SparkSession, folder: str) -> DataFrame:
    return model.iterative_fit(complete_lines(spark, folder))


def robust_regression_fit(spark: SparkSession, folder: str) -> DataFrame:
    """The demand model fitted so that a few extreme quantities barely move it."""
    return robust.robust_fit(complete_lines(spark, folder))


def one_hot_features(spark: SparkSession, folder: str) -> DataFrame:
    vocab = model.vocabulary(complete_lines(spark, folder))
    return model.one_hot(scoring_requests(spark, folder), vocab)


def coefficients_of(store: DataFrame, model_id: str) -> DataFrame:
    """The coefficient rows of one model in a store laid out as (model_id, country, effect, slope, intercept)."""
    return store.where(F.col("model_id") == F.lit(model_id)).select("country", "effect", "slope", "intercept")


def batch_predict(spark: SparkSession, folder: str, model_id: str | None = None) -> DataFrame:
    """Predict every scoring request with one stored model (by default the first model id in code-point order)."""
    store = model_coefficients(spark, folder)
    if model_id is None:
        model_id = store.agg(F.min("model_id")).collect()[0][0]
    if model_id is None or not store.where(F.col("model_id") == F.lit(model_id)).limit(1).collect():
        raise versions.VersionNotFound(f"no coefficients for model {model_id!r}")
    scored = model.predict(scoring_requests(spark, folder), coefficients_of(store, model_id))
    return scored.select("request_id", "prediction")


def score_requests(requests: DataFrame, log: DataFrame, store: DataFrame, model_id: str | None = None) -> DataFrame:
    """Score requests with a named model version, or the latest model of the catalog when none is named."""
    chosen = versions.resolve_version(log, "model", model_id)["version_id"]
    scored = model.predict(requests, coefficients_of(store, chosen))
    return scored.select("request_id", F.lit(chosen).alias("model_id"), "prediction")


def score_by_version(spark: SparkSession, folder: str, model_id: str | None = None) -> DataFrame:
    return score_requests(scoring_requests(spark, folder), version_log(spark, folder),
                          model_coefficients(spark, folder), model_id)


def score_with_model_in_force(spark: SparkSession, folder: str) -> DataFrame:
    """Score each request with the model that was the latest when it was made, to reproduce past predictions."""
    return in_force.predict_in_force(scoring_requests(spark, folder), version_log(spark, folder),
                                     model_coefficients(spark, folder))


def unseen_country_report(spark: SparkSession, folder: str) -> DataFrame:
    """Request countries the latest model never trained on (exact text; null is one group), with counts."""
    chosen = versions.resolve_latest(version_log(spark, folder), "model")["version_id"]
    vocab = coefficients_of(model_coefficients(spark, folder), chosen).select("country").distinct()
    requests = scoring_requests(spark, folder)
    unseen = requests.join(vocab, requests["country"] == vocab["country"], "left_anti")
    return unseen.groupBy("country").agg(F.count(F.lit(1)).alias("requests"))


def baseline_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Score the latest published model on the holdout against the mean baseline; the verdict is a row."""
    latest = versions.resolve_latest(version_log(spark, folder), "model")
    coefficients = coefficients_of(model_coefficients(spark, folder), latest["version_id"])
    head, holdout = head_and_holdout(complete_lines(spark, folder))
    verdict = model.validate(head, holdout, coefficients)
    return verdict.select(F.lit(latest["version_id"]).alias("model_id"),
                          F.lit(latest["path"]).alias("model_path"), "test_rows", "model_r2", "baseline_r2", "passed")


def model_version_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """All stored model versions, ranked by their score on the same holdout."""
    store = model_coefficients(spark, folder).withColumnRenamed("model_id", "id")
    head, holdout = head_and_holdout(complete_lines(spark, folder))
    ids = store.select("id").distinct()
    # One row per model and country, like the store itself.
    test = holdout.crossJoin(F.broadcast(ids))
    baseline = ids.crossJoin(F.broadcast(model.head_mean(head).select("baseline_mean")))
    scores = model.score_moments(test, store, by=["id"], baseline=baseline).select(
        F.col("id").alias("model_id"), model.r2(F.col("ss_res"), F.col("ss_tot")).alias("model_r2"),
        model.r2(F.col("ss_base"), F.col("ss_tot")).alias("baseline_r2"))
    # One row per model.
    rank = F.row_number().over(Window.orderBy(F.desc("model_r2"), "model_id"))
    return scores.select(rank.alias("rank"), "*", (F.col("model_r2") >= F.col("baseline_r2")).alias("passed"))


def model_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per month, the latest model's mean prediction beside the mean quantity sold."""
    latest = versions.resolve_latest(version_log(spark, folder), "model")["version_id"]
    lines = invoice_lines(spark, folder).withColumn("year_month", month_key("invoice_date"))
    # A mean prediction follows from the mean price, so the model meets one row per month and country.
    m = model.moments(prepare.complete_cases(lines, keep=["year_month"]), ["year_month", "country"])
    predicted = model.predict(m, coefficients_of(model_coefficients(spark, folder), latest), price="mx")
    return predicted.groupBy("year_month").agg(
        F.sum("n").alias("lines"), (F.sum(F.col("n") * F.col("prediction")) / F.sum("n")).alias("mean_prediction"),
        (F.sum(F.col("n") * F.col("my")) / F.sum("n")).alias("mean_quantity"))


def customer_history_model(spark: SparkSession, folder: str) -> DataFrame:
    """Does the size of a customer's earlier orders, which tells wholesale from retail, let the model beat the mean?"""
    shared_folder(spark)
    kept = [*prepare.POSITION, "invoice_date", "customer_id"]
    complete = prepare.complete_cases(invoice_lines(spark, folder), keep=kept)
    last = split.last_head_line(complete)
    parted = complete.withColumns({"part": split.split_part(complete, last),
                                   "customer": history.customer_number("customer_id")})
    orders = history.order_moments(parted, last["head_copies"] if last else 0)
    return history.compare_with_history(orders.checkpoint())


# ---------------------------------------------------------------------------------------------------------------
# DuckDB statements of what the jobs above return (tables registered as views under their names). The fit is the
# within-country closed form; the scores are computed row by row, independently of the moment algebra above.

_COMPLETE = ("SELECT source_file, source_sheet, row_number, invoice_date, customer_id, price, country, quantity::DOUBLE AS quantity "
             "FROM invoice_lines WHERE NOT coalesce(starts_with(invoice, 'C'), false) AND price IS NOT NULL "
             "AND NOT isnan(price) AND country IS NOT NULL AND quantity IS NOT NULL")


def _fit_sql(rows: str) -> str:
    """Coefficients (country, rows, effect, slope, intercept) of the rows of the SQL query ``rows``."""
    return f"""
(WITH g AS (SELECT country, count(*) AS n, avg(price) AS mx, avg(quantity) AS my,
                   coalesce(regr_sxx(quantity, price), 0) AS sxx, coalesce(regr_sxy(quantity, price), 0) AS sxy
            FROM ({rows}) GROUP BY country),
      s AS (SELECT sum(sxx) AS sxx, sum(sxy) AS sxy, avg(mx) AS amx, avg(my) AS amy FROM g),
      alt AS (SELECT sum((g.mx - s.amx) * (g.my - s.amy)) / (1 + sum((g.mx - s.amx) * (g.mx - s.amx))) AS b
              FROM g, s),
      sl AS (SELECT CASE WHEN s.sxx <> 0 THEN s.sxy / s.sxx ELSE alt.b END AS slope FROM s, alt),
      a AS (SELECT country, n, my - slope * mx AS ag, slope FROM g, sl),
      i AS (SELECT avg(ag) AS intercept FROM a)
 SELECT country, n::BIGINT AS rows, ag - intercept AS effect, slope, intercept FROM a, i)"""


_ORDERED = f"""
SELECT *, row_number() OVER (ORDER BY source_file, source_sheet, row_number) AS position,
       count(*) OVER () AS n FROM ({_COMPLETE})"""
_HEAD = f"SELECT * FROM ({_ORDERED}) WHERE position <= floor(n * 0.8)"
_HOLDOUT = f"SELECT * FROM ({_ORDERED}) WHERE position > floor(n * 0.8)"


def _r2_sql(rows: str, coefficients: str, baseline: str) -> str:
    """test_rows, model_r2 and baseline_r2 of ``rows`` scored with ``coefficients`` and the scalar ``baseline``."""
    return f"""
WITH t AS (SELECT * FROM ({rows})),
     c AS (SELECT * FROM {coefficients}),
     p AS (SELECT t.quantity AS y,
                  (SELECT max(intercept) FROM c) + (SELECT max(slope) FROM c) * t.price + coalesce(c.effect, 0) AS p
           FROM t LEFT JOIN c ON c.country = t.country),
     m AS (SELECT avg(y) AS ybar, count(*) AS k FROM p),
     b AS (SELECT ({baseline}) AS base)
SELECT m.k::BIGINT AS test_rows,
       CASE WHEN sum((y - ybar) * (y - ybar)) = 0 THEN 0.0
            ELSE 1 - sum((y - p) * (y - p)) / sum((y - ybar) * (y - ybar)) END AS model_r2,
       CASE WHEN sum((y - ybar) * (y - ybar)) = 0 THEN 0.0
            ELSE 1 - sum((y - base) * (y - base)) / sum((y - ybar) * (y - ybar)) END AS baseline_r2
FROM p, m, b GROUP BY m.k"""


LINEAR_REGRESSION_FIT_SQL = f"SELECT * FROM {_fit_sql(_COMPLETE)}"

TRAINING_R2_SQL = f"""
WITH r AS ({_r2_sql(_COMPLETE, _fit_sql(_COMPLETE), "SELECT 0.0")}),
     t AS (SELECT quantity AS y FROM ({_COMPLETE})),
     c AS (SELECT * FROM {_fit_sql(_COMPLETE)}),
     p AS (SELECT t.quantity AS y, c.intercept + c.slope * t.price + c.effect AS p
           FROM ({_COMPLETE}) t JOIN c ON c.country = t.country),
     s AS (SELECT sum((y - p) * (y - p)) AS ssr, sum((y - (SELECT avg(y) FROM t)) * (y - (SELECT avg(y) FROM t))) AS sst,
                  count(*) AS k FROM p)
SELECT k::BIGINT AS training_rows,
       CASE WHEN sst = 0 THEN (CASE WHEN ssr = 0 THEN 1.0 ELSE 0.0 END) ELSE 1 - ssr / sst END AS r2 FROM s"""

MEAN_BASELINE_SQL = f"""
WITH h AS (SELECT count(*) AS head_rows, avg(quantity) AS head_mean FROM ({_HEAD})),
     t AS (SELECT quantity AS y FROM ({_HOLDOUT})),
     m AS (SELECT avg(y) AS ybar, count(*) AS k FROM t)
SELECT h.head_rows::BIGINT AS head_rows, m.k::BIGINT AS holdout_rows, h.head_mean,
       CASE WHEN sum((y - ybar) * (y - ybar)) = 0 THEN 0.0
            ELSE 1 - sum((y - head_mean) * (y - head_mean)) / sum((y - ybar) * (y - ybar)) END AS baseline_r2
FROM t, m, h GROUP BY h.head_rows, m.k, h.head_mean"""

HOLDOUT_R2_SQL = f"""
SELECT test_rows, model_r2 FROM ({_r2_sql(_HOLDOUT, _fit_sql(_COMPLETE), "SELECT 0.0")})"""

LEAK_FREE_VALIDATION_SQL = f"""
SELECT test_rows, model_r2, baseline_r2, model_r2 >= baseline_r2 AS passed
FROM ({_r2_sql(_HOLDOUT, _fit_sql(_HEAD), f"SELECT avg(quantity) FROM ({_HEAD})")})"""

ONE_HOT_FEATURES_SQL = f"""
WITH v AS (SELECT DISTINCT country FROM ({_COMPLETE})),
     s AS (SELECT list(country ORDER BY country) AS vocab FROM v)
SELECT r.request_id,
       list_concat(list_transform(s.vocab, lambda x: CASE WHEN x = r.country THEN 1.0 ELSE 0.0 END)::DOUBLE[],
                   [CASE WHEN isnan(r.price) THEN NULL ELSE r.price END]) AS features
FROM scoring_requests r, s"""

_LATEST_MODEL = "(SELECT version_id FROM version_log WHERE kind = 'model' ORDER BY event_seq DESC LIMIT 1)"


def _predict_sql(model: str) -> str:
    return f"""
WITH c AS (SELECT * FROM model_coefficients WHERE model_id = {model}),
     k AS (SELECT max(slope) AS slope, max(intercept) AS intercept FROM c)
SELECT r.request_id, {model} AS model_id,
       CASE WHEN r.price IS NULL OR isnan(r.price) THEN NULL
            ELSE k.intercept + k.slope * r.price + coalesce(c.effect, 0) END AS prediction
FROM scoring_requests r CROSS JOIN k LEFT JOIN c ON c.country = r.country"""


BATCH_PREDICT_SQL = f"""
SELECT request_id, prediction FROM ({_predict_sql("(SELECT min(model_id) FROM model_coefficients)")})"""

SCORE_BY_VERSION_SQL = _predict_sql(_LATEST_MODEL)

SCORE_WITH_MODEL_IN_FORCE_SQL = """
WITH f AS (SELECT r.*, (SELECT arg_max(version_id, event_seq) FROM version_log
                        WHERE kind = 'model' AND created_at <= r.requested_at) AS model_id FROM scoring_requests r),
     k AS (SELECT model_id, max(slope) AS slope, max(intercept) AS intercept FROM model_coefficients GROUP BY model_id)
SELECT f.request_id, f.model_id, CASE WHEN isnan(f.price) THEN NULL
       ELSE k.intercept + k.slope * f.price + coalesce(c.effect, 0) END AS prediction
FROM f LEFT JOIN k ON k.model_id = f.model_id LEFT JOIN model_coefficients c ON c.model_id = f.model_id AND c.country = f.country"""

UNSEEN_COUNTRY_REPORT_SQL = f"""
SELECT r.country, count(*)::BIGINT AS requests FROM scoring_requests r
WHERE r.country IS NULL OR r.country NOT IN (SELECT country FROM model_coefficients WHERE model_id = {_LATEST_MODEL})
GROUP BY r.country"""

BASELINE_GATE_SQL = f"""
SELECT {_LATEST_MODEL} AS model_id,
       (SELECT path FROM version_log WHERE kind = 'model' ORDER BY event_seq DESC LIMIT 1) AS model_path,
       test_rows, model_r2, baseline_r2, model_r2 >= baseline_r2 AS passed
FROM ({_r2_sql(_HOLDOUT, f"(SELECT * FROM model_coefficients WHERE model_id = {_LATEST_MODEL})",
               f"SELECT avg(quantity) FROM ({_HEAD})")})"""

MODEL_VERSION_RANKING_SQL = f"""
WITH t AS MATERIALIZED ({_HOLDOUT}),
     base AS (SELECT avg(quantity) AS base FROM ({_HEAD})),
     m AS (SELECT model_id, max(slope) AS slope, max(intercept) AS intercept FROM model_coefficients GROUP BY model_id),
     p AS (SELECT m.model_id, t.quantity AS y, m.intercept + m.slope * t.price + coalesce(c.effect, 0) AS p
           FROM t CROSS JOIN m LEFT JOIN model_coefficients c ON c.model_id = m.model_id AND c.country = t.country),
     s AS (SELECT model_id, sum((y - p) * (y - p)) AS ssr, sum((y - base) * (y - base)) AS ssb,
                  sum((y - ybar) * (y - ybar)) AS sst
           FROM p, base, (SELECT avg(quantity) AS ybar FROM t) GROUP BY model_id),
     r AS (SELECT model_id, CASE WHEN sst = 0 THEN 0.0 ELSE 1 - ssr / sst END AS model_r2,
                  CASE WHEN sst = 0 THEN 0.0 ELSE 1 - ssb / sst END AS baseline_r2 FROM s)
SELECT row_number() OVER (ORDER BY model_r2 DESC, model_id)::INT AS rank, model_id, model_r2, baseline_r2,
       model_r2 >= baseline_r2 AS passed FROM r"""

CUSTOMER_HISTORY_MODEL_SQL = f"""
WITH r AS MATERIALIZED (
         SELECT price, country, quantity, position > floor(n * 0.8) AS held,
                CASE WHEN customer_id IS NULL OR invoice_date IS NULL THEN 0 ELSE coalesce(avg(quantity) OVER (
                    PARTITION BY regexp_replace(customer_id, '\\.0$', '') ORDER BY invoice_date NULLS LAST
                    RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING), 0) END AS history
         FROM ({_ORDERED})),
     c AS (SELECT held, quantity, price - avg(price) OVER g AS x, history - avg(history) OVER g AS h,
                  quantity - avg(quantity) OVER g AS y FROM r WINDOW g AS (PARTITION BY country)),
     s AS (SELECT sum(x * x) AS xx, sum(x * h) AS xh, sum(h * h) AS hh, sum(x * y) AS xy, sum(h * y) AS hy FROM c),
     b AS (SELECT (xy * hh - hy * xh) / (xx * hh - xh * xh) AS bx, (hy * xx - xy * xh) / (xx * hh - xh * xh) AS bh FROM s),
     e AS (SELECT sum((y - bx * x - bh * h) * (y - bx * x - bh * h)) AS ssr, var_pop(quantity) * count(*) AS sst
           FROM c, b WHERE held),
     p AS ({_r2_sql(_HOLDOUT, _fit_sql(_COMPLETE), f"SELECT avg(quantity) FROM ({_HEAD})")})
SELECT test_rows, model_r2 AS plain_r2, CASE WHEN sst = 0 THEN 0.0 ELSE 1 - ssr / sst END AS history_r2, baseline_r2,
       CASE WHEN sst = 0 THEN 0.0 ELSE 1 - ssr / sst END >= baseline_r2 AS passed FROM p, e"""

MODEL_DRIFT_REPORT_SQL = f"""
WITH c AS (SELECT * FROM model_coefficients WHERE model_id = {_LATEST_MODEL}),
     k AS (SELECT max(slope) AS slope, max(intercept) AS intercept FROM c)
SELECT strftime(r.invoice_date, '%Y-%m') AS year_month, count(*)::BIGINT AS lines,
       avg(k.intercept + k.slope * r.price + coalesce(c.effect, 0)) AS mean_prediction, avg(r.quantity) AS mean_quantity
FROM ({_COMPLETE}) r CROSS JOIN k LEFT JOIN c ON c.country = r.country GROUP BY 1"""

MONTHLY_BACKTEST_SQL = f"""
WITH rows AS (SELECT *, strftime(invoice_date, '%Y-%m') AS ym FROM ({_COMPLETE}) WHERE invoice_date IS NOT NULL),
     months AS (SELECT DISTINCT ym FROM rows),
     targets AS (SELECT ym FROM months WHERE ym > (SELECT min(ym) FROM months)),
     g AS (SELECT t.ym AS target, r.country, count(*) AS n, avg(r.price) AS mx, avg(r.quantity) AS my,
                  coalesce(regr_sxx(r.quantity, r.price), 0) AS sxx, coalesce(regr_sxy(r.quantity, r.price), 0) AS sxy
           FROM targets t JOIN rows r ON r.ym < t.ym GROUP BY t.ym, r.country),
     s AS (SELECT target, sum(sxx) AS sxx, sum(sxy) AS sxy, avg(mx) AS amx, avg(my) AS amy,
                  sum(n * my) / sum(n) AS train_mean, sum(n) AS train_rows FROM g GROUP BY target),
     alt AS (SELECT g.target, sum((g.mx - s.amx) * (g.my - s.amy)) / (1 + sum((g.mx - s.amx) * (g.mx - s.amx))) AS b
             FROM g JOIN s USING (target) GROUP BY g.target),
     sl AS (SELECT s.target, CASE WHEN s.sxx <> 0 THEN s.sxy / s.sxx ELSE alt.b END AS slope, s.train_mean,
                   s.train_rows FROM s JOIN alt USING (target)),
     a AS (SELECT g.target, g.country, g.my - sl.slope * g.mx AS ag FROM g JOIN sl USING (target)),
     i AS (SELECT target, avg(ag) AS intercept FROM a GROUP BY target),
     p AS (SELECT r.ym AS target, r.quantity AS y,
                  i.intercept + sl.slope * r.price + coalesce(a.ag - i.intercept, 0) AS p, sl.train_mean
           FROM rows r JOIN sl ON sl.target = r.ym JOIN i ON i.target = r.ym
           LEFT JOIN a ON a.target = r.ym AND a.country = r.country),
     m AS (SELECT target, avg(y) AS ybar FROM p GROUP BY target)
SELECT p.target AS year_month, any_value(sl.train_rows)::BIGINT AS train_rows, count(*)::BIGINT AS test_rows,
       CASE WHEN sum((y - ybar) * (y - ybar)) = 0 THEN 0.0
            ELSE 1 - sum((y - p) * (y - p)) / sum((y - ybar) * (y - ybar)) END AS model_r2,
       CASE WHEN sum((y - ybar) * (y - ybar)) = 0 THEN 0.0
            ELSE 1 - sum((y - p.train_mean) * (y - p.train_mean)) / sum((y - ybar) * (y - ybar)) END AS baseline_r2
FROM p JOIN m USING (target) JOIN sl USING (target) GROUP BY p.target"""
