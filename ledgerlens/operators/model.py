"""The linear demand model ``quantity ~ intercept + effect(country) + slope * price``.

The model is fitted from per-country moments (count, means and centred sums of squares and products), which one
grouped aggregate computes with partial aggregation on every executor, so a dominant country costs no more than a
rare one. The full one-hot design with an intercept is singular; its minimum-norm least-squares solution has a
closed form in those moments (the within-group estimator):

* ``slope = sum(Sxy_g) / sum(Sxx_g)`` over countries g;
* ``a_g = mean_y_g - slope * mean_x_g``; ``intercept`` is the unweighted mean of ``a_g``; ``effect_g = a_g - intercept``;
* if ``sum(Sxx_g)`` is 0, ``slope = sum(dx_g * dy_g) / (1 + sum(dx_g^2))`` with dx, dy the group means less their
  unweighted averages.

Scores (R-squared) also come from moments: for a group with test moments and a prediction ``A + b x``,
``sum (y - A - b x)^2 = Syy - 2 b Sxy + b^2 Sxx + n (mean_y - A - b mean_x)^2``. So a fit and all of its scores
cost one pass over the lines, and only tables with one row per country (or per month and country) follow.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import shared_folder

MOMENTS = ["n", "mx", "my", "sxx", "sxy", "syy", "lo", "hi"]
COEFFICIENTS = ["country", "rows", "effect", "slope", "intercept"]


def moments(df: DataFrame, keys: Sequence[str], x: str = "price", y: str = "quantity") -> DataFrame:
    """Per group: n, means, centred sums, and the lowest and highest x, by Spark's numerically stable aggregates."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(x).alias("mx"),
        F.avg(F.col(y).cast("double")).alias("my"),
        F.regr_sxx(F.col(y).cast("double"), x).alias("sxx"),
        F.regr_sxy(F.col(y).cast("double"), x).alias("sxy"),
        F.regr_syy(F.col(y).cast("double"), x).alias("syy"),
        F.min(x).alias("lo"),
        F.max(x).alias("hi"),
    )


def fit_from_moments(m: DataFrame, by: Sequence[str] = (), group: str = "country") -> DataFrame:
    """Coefficients (group, rows, effect, slope, intercept) from per-group moments, separately per ``by`` key.

    The input has one row per (by, group), so the windows below run over small tables.
    """
    # Partitioned by the model key (e.g. month); one model means one small partition of countries.
    whole = Window.partitionBy(*by) if by else Window.partitionBy()
    sxx = F.sum("sxx").over(whole)
    # Constant prices in every group leave rounding noise in the sums, so the price range decides.
    varies = F.max(F.col("hi") > F.col("lo")).over(whole)
    sxy = F.sum("sxy").over(whole)
    dx = F.col("mx") - F.avg("mx").over(whole)
    dy = F.col("my") - F.avg("my").over(whole)
    staged = m.withColumns({"_dx": dx, "_dy": dy, "_sxx": sxx, "_sxy": sxy, "_varies": varies})
    alt = F.sum(F.col("_dx") * F.col("_dy")).over(whole) / (1 + F.sum(F.col("_dx") * F.col("_dx")).over(whole))
    slope = F.when(F.col("_varies") & (F.col("_sxx") != 0), F.col("_sxy") / F.col("_sxx")).otherwise(alt)
    with_slope = staged.withColumn("slope", slope).withColumn("_a", F.col("my") - F.col("slope") * F.col("mx"))
    fitted = with_slope.withColumn("intercept", F.avg("_a").over(whole))
    return fitted.select(*by, F.col(group).alias("country"), F.col("n").cast("bigint").alias("rows"),
                         (F.col("_a") - F.col("intercept")).alias("effect"), "slope", "intercept")


def fit(complete: DataFrame) -> DataFrame:
    """Fit on lines with ``price``, ``country`` and ``quantity``; one row per training country."""
    return fit_from_moments(moments(complete, ["country"]))


def _squared_error(a: Column, b: Column) -> Column:
    """Sum of squared errors of the group for predictions a + b * x, from its moments (never negative)."""
    resid_mean = F.col("my") - a - b * F.col("mx")
    return F.greatest(
        F.lit(0.0),
        F.col("syy") - 2 * b * F.col("sxy") + b * b * F.col("sxx") + F.col("n") * resid_mean * resid_mean)


def score_moments(test: DataFrame, coefficients: DataFrame, by: Sequence[str] = (),
                  baseline: DataFrame | None = None) -> DataFrame:
    """Score a coefficient table on test moments (one row per (by, country)).

    Returns, per ``by`` key: test_rows, ss_res, ss_tot and test_mean; and ``ss_base`` when ``baseline`` (a table
    with ``by`` and ``baseline_mean``) is given. Countries the model never saw get effect 0.
    """
    by = list(by)
    effects = coefficients.select(*by, "country", "effect")
    params = coefficients.groupBy(*by).agg(F.max("slope").alias("_b"), F.max("intercept").alias("_i"))
    joined = test.join(effects, by + ["country"], "left")
    joined = joined.join(params, by, "left") if by else joined.crossJoin(F.broadcast(params))
    a = F.col("_i") + F.coalesce(F.col("effect"), F.lit(0.0))
    per_group = joined.select(*by, *MOMENTS, _squared_error(a, F.col("_b")).alias("_ssr"))
    # One row per (by, country): the window runs over a small table.
    w = Window.partitionBy(*by) if by else Window.partitionBy()
    per_group = per_group.withColumn("_mean", F.sum(F.col("n") * F.col("my")).over(w) / F.sum("n").over(w))
    gap_g = F.col("my") - F.col("_mean")
    out = per_group.groupBy(*by).agg(
        F.sum("n").alias("test_rows"), F.sum("_ssr").alias("ss_res"), F.first("_mean").alias("test_mean"),
        F.sum(F.col("syy") + F.col("n") * gap_g * gap_g).alias("ss_tot"))
    if baseline is not None:
        out = (out.join(baseline, by, "left") if by else out.crossJoin(F.broadcast(baseline)))
        gap = F.col("test_mean") - F.col("baseline_mean")
        out = out.withColumn("ss_base", F.col("ss_tot") + F.col("test_rows") * gap * gap)
    return out


def r2(ss_res: Column, ss_tot: Column) -> Column:
    """Holdout R-squared: 1 - SS_res / SS_tot, and 0.0 when the targets are constant."""
    return F.when(ss_tot == 0, F.lit(0.0)).otherwise(1 - ss_res / ss_tot)


def training_r2_value(ss_res: Column, ss_tot: Column) -> Column:
    """In-sample R-squared: with constant targets it is 1.0 for a perfect fit and 0.0 otherwise."""
    return F.when(ss_tot == 0, F.when(ss_res == 0, F.lit(1.0)).otherwise(F.lit(0.0))).otherwise(
        1 - ss_res / ss_tot)


def training_r2(complete: DataFrame) -> DataFrame:
    """Fit on the lines and score the fit in-sample; one row (training_rows, r2)."""
    m = moments(complete, ["country"])
    s = score_moments(m, fit_from_moments(m))
    return s.select(F.col("test_rows").cast("bigint").alias("training_rows"),
                    training_r2_value(F.col("ss_res"), F.col("ss_tot")).alias("r2"))


def merge_moments(m: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge per-group moments into coarser groups (parallel-variance formula), small inputs only."""
    keys = list(keys)
    w = Window.partitionBy(*keys) if keys else Window.partitionBy()
    n = F.sum("n").over(w)
    mx = F.sum(F.col("n") * F.col("mx")).over(w) / n
    my = F.sum(F.col("n") * F.col("my")).over(w) / n
    staged = m.withColumns({"_N": n, "_mx": mx, "_my": my})
    dx = F.col("mx") - F.col("_mx")
    dy = F.col("my") - F.col("_my")
    return staged.groupBy(*keys).agg(
        F.first("_N").alias("n"), F.first("_mx").alias("mx"), F.first("_my").alias("my"),
        F.sum(F.col("sxx") + F.col("n") * dx * dx).alias("sxx"),
        F.sum(F.col("sxy") + F.col("n") * dx * dy).alias("sxy"),
        F.sum(F.col("syy") + F.col("n") * dy * dy).alias("syy"),
        F.min("lo").alias("lo"), F.max("hi").alias("hi"))


def predict(rows: DataFrame, coefficients: DataFrame, price: str = "price", country: str = "country") -> DataFrame:
    """Add ``prediction = intercept + slope * price + effect(country)``, unrounded.

    The effect is taken from the coefficient row whose country equals the row's country exactly; an unseen or null
    country gets 0. A null or NaN price gives a null prediction. The per-country effects are joined by an
    equi-join the adaptive optimizer broadcasts when the measured table is small; slope and intercept come from a
    one-row aggregate that is broadcast.
    """
    effects = coefficients.groupBy("country").agg(F.max("effect").alias("_effect")).withColumnRenamed(
        "country", "_country")
    params = coefficients.agg(F.max("slope").alias("_slope"), F.max("intercept").alias("_intercept"))
    joined = rows.join(effects, rows[country] == effects["_country"], "left").crossJoin(F.broadcast(params))
    p = F.col(price)
    prediction = F.when(p.isNull() | F.isnan(p), F.lit(None).cast("double")).otherwise(
        F.col("_intercept") + F.col("_slope") * p + F.coalesce(F.col("_effect"), F.lit(0.0)))
    return joined.withColumn("prediction", prediction).drop("_country", "_effect", "_slope", "_intercept")


# ---------------------------------------------------------------------------------------------------------------
# Validation on an ordered head/holdout split


def share_boundary(m: DataFrame, boundary_head_copies: int = 0) -> DataFrame:
    """Moments with the group labelled 'boundary' divided: ``boundary_head_copies`` of its copies count for the head."""
    in_head = F.lit(boundary_head_copies).cast("bigint")
    shares = F.when(F.col("part") == "boundary", F.array(
        F.struct(F.lit("head").alias("part"), in_head.alias("n")),
        F.struct(F.lit("holdout").alias("part"), (F.col("n") - in_head).alias("n")))).otherwise(
        F.array(F.struct("part", "n")))
    rest = [name for name in m.columns if name not in ("part", "n")]
    return m.select(*rest, F.inline(shares)).where("n > 0")


def split_moments(parted: DataFrame, boundary_head_copies: int = 0) -> DataFrame:
    """Per (part, country) moments of lines labelled by ``split.split_part``.

    The copies of the boundary line are one small group, of which ``boundary_head_copies`` count for the head.
    """
    keys = ["part", "country"]
    return merge_moments(share_boundary(moments(parted, keys), boundary_head_copies), keys)


def part_moments(m: DataFrame, part: str) -> DataFrame:
    return m.where(F.col("part") == F.lit(part)).drop("part")


def head_mean(head: DataFrame) -> DataFrame:
    """One row: ``head_rows`` and ``baseline_mean``, the mean target of the head, from its per-country moments."""
    return head.agg(F.sum("n").cast("bigint").alias("head_rows"),
                    (F.sum(F.col("n") * F.col("my")) / F.sum("n")).alias("baseline_mean"))


def validate(head: DataFrame, holdout: DataFrame, coefficients: DataFrame) -> DataFrame:
    """One row: test_rows, model_r2, baseline_r2 and passed (model at least as good as the head's mean)."""
    base = head_mean(head).select("baseline_mean")
    s = score_moments(holdout, coefficients, baseline=base)
    return s.select(F.col("test_rows").cast("bigint").alias("test_rows"),
                    r2(F.col("ss_res"), F.col("ss_tot")).alias("model_r2"),
                    r2(F.col("ss_base"), F.col("ss_tot")).alias("baseline_r2")).withColumn(
        "passed", F.coalesce(F.col("model_r2") >= F.col("baseline_r2"), F.lit(False)))


def mean_baseline(head: DataFrame, holdout: DataFrame) -> DataFrame:
    """One row: head_rows, holdout_rows, head_mean and the holdout R-squared of predicting head_mean everywhere."""
    hm = head_mean(head)
    t = merge_moments(holdout, []).select(F.col("n").alias("_n"), F.col("my").alias("_my"), F.col("syy").alias("_s"))
    joined = hm.crossJoin(t)
    gap = F.col("_my") - F.col("baseline_mean")
    ss_base = F.col("_s") + F.col("_n") * gap * gap
    return joined.select("head_rows", F.col("_n").cast("bigint").alias("holdout_rows"),
                         F.col("baseline_mean").alias("head_mean"), r2(ss_base, F.col("_s")).alias("baseline_r2"))


# ---------------------------------------------------------------------------------------------------------------
# Monthly backtest


def running_moments(m: DataFrame, group: str, order: str) -> DataFrame:
    """Each row's moments merged with those of all earlier rows of its group, as running totals."""
    so_far = Window.partitionBy(group).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def total(value: Column) -> Column:
        return F.sum(value).over(so_far)

    # Taken around the group's first means, so that the few lines of the first rows lose no digits.
    staged = m.withColumns({"_x": F.first("mx").over(so_far), "_y": F.first("my").over(so_far)})
    n, dx, dy = F.col("n"), F.col("mx") - F.col("_x"), F.col("my") - F.col("_y")
    sums = staged.withColumns({
        "_n": total(n), "_sx": total(n * dx), "_sy": total(n * dy), "_sxx": total(F.col("sxx") + n * dx * dx),
        "_sxy": total(F.col("sxy") + n * dx * dy), "_syy": total(F.col("syy") + n * dy * dy),
        "_lo": F.min("lo").over(so_far), "_hi": F.max("hi").over(so_far)})
    mean_x, mean_y = F.col("_sx") / F.col("_n"), F.col("_sy") / F.col("_n")
    return sums.select(
        group, order, F.col("_n").alias("n"), (F.col("_x") + mean_x).alias("mx"), (F.col("_y") + mean_y).alias("my"),
        F.greatest(F.lit(0.0), F.col("_sxx") - F.col("_sx") * mean_x).alias("sxx"),
        (F.col("_sxy") - F.col("_sx") * mean_y).alias("sxy"),
        F.greatest(F.lit(0.0), F.col("_syy") - F.col("_sy") * mean_y).alias("syy"),
        F.col("_lo").alias("lo"), F.col("_hi").alias("hi"))


def monthly_backtest(complete: DataFrame, month: str = "year_month") -> DataFrame:
    """For every month but the earliest: fit on all earlier months, score on the month, against the training mean.

    One pass over the lines gives moments per (month, country), which are kept in the shared checkpoint folder. A
    country's running totals after one of its months are its training moments for every later month up to the
    next one in which it has lines.
    """
    shared_folder(complete.sparkSession)
    m = (moments(complete.where(F.col(month).isNotNull()), [month, "country"])
         .withColumnRenamed(month, "target").checkpoint())
    # One row; as many entries as the calendar has months.
    months = m.agg(F.collect_set("target").alias("_months"))
    following = F.lead("target").over(Window.partitionBy("country").orderBy("target"))
    totals = running_moments(m, "country", "target").withColumn("_next", following).withColumnRenamed("target", "_after")
    served = F.filter("_months", lambda t: (t > F.col("_after")) & (F.col("_next").isNull() | (t <= F.col("_next"))))
    train = totals.crossJoin(F.broadcast(months)).select("country", *MOMENTS, F.explode(served).alias("target"))
    coefficients = fit_from_moments(train, by=["target"])
    train_mean = train.groupBy("target").agg(
        F.sum("n").alias("train_rows"), (F.sum(F.col("n") * F.col("my")) / F.sum("n")).alias("baseline_mean"))
    test = m.join(train_mean.select("target"), "target")
    s = score_moments(test, coefficients, by=["target"], baseline=train_mean)
    return s.select(
        F.col("target").alias("year_month"), F.col("train_rows").cast("bigint"),
        F.col("test_rows").cast("bigint"),
        r2(F.col("ss_res"), F.col("ss_tot")).alias("model_r2"),
        r2(F.col("ss_base"), F.col("ss_tot")).alias("baseline_r2"))


# ---------------------------------------------------------------------------------------------------------------
# Feature encoding


def vocabulary(complete: DataFrame) -> DataFrame:
    """Training countries in code-point order with their 0-based index (one row per country)."""
    countries = complete.select("country").distinct()
    # One row per country: the ordered window runs over the vocabulary, not the lines.
    return countries.withColumn("index", (F.row_number().over(Window.orderBy("country")) - 1).cast("int"))


def one_hot(rows: DataFrame, vocab: DataFrame, key: str = "request_id") -> DataFrame:
    """``features``: one indicator per vocabulary entry (unseen or null country: all zeros), then the raw price
    (null for a null or NaN price). The vocabulary is joined by country and its size attached as one row."""
    size = vocab.agg(F.count(F.lit(1)).cast("int").alias("_v"))
    idx = vocab.select(F.col("country").alias("_country"), F.col("index").alias("_idx"))
    joined = rows.join(idx, rows["country"] == idx["_country"], "left").crossJoin(F.broadcast(size))
    indicators = F.transform(F.sequence(F.lit(0), F.col("_v") - 1),
                             lambda i: F.when(i == F.col("_idx"), F.lit(1.0)).otherwise(F.lit(0.0)))
    indicators = F.when(F.col("_v") > 0, indicators).otherwise(F.array().cast("array<double>"))
    price = F.when(F.isnan("price"), F.lit(None).cast("double")).otherwise(F.col("price"))
    return joined.select(key, F.concat(indicators, F.array(price)).alias("features"))


# ---------------------------------------------------------------------------------------------------------------
# Iterative cross-check


def iterative_fit(complete: DataFrame, tol: float = 1e-10, max_iter: int = 1000) -> DataFrame:
    """Fit the same model with Spark ML's distributed L-BFGS least squares (no regularisation) and return the
    identified quantities per country: ``level`` (prediction at price 0) and ``slope``.

    Country indicators use the last code-point country as the reference level, which makes the design full rank. No
    lines, no rows.
    """
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.regression import LinearRegression

    spark, kind = complete.sparkSession, "country string, level double, slope double"
    data = complete.select("country", "price", F.col("quantity").cast("double").alias("label"))
    countries = len(data.select("country").distinct().limit(2).collect())
    if not countries:
        return spark.createDataFrame([], kind)
    indexer = StringIndexer(inputCol="country", outputCol="_ci", stringOrderType="alphabetAsc").fit(data)
    encoded, inputs = indexer.transform(data), ["price"]
    if countries > 1:  # a single country needs no indicator beside the intercept
        encoded = OneHotEncoder(inputCol="_ci", outputCol="_c", dropLast=True).fit(encoded).transform(encoded)
        inputs = ["_c", "price"]
    features = VectorAssembler(inputCols=inputs, outputCol="features").transform(encoded)
    model = LinearRegression(solver="l-bfgs", regParam=0.0, elasticNetParam=0.0, tol=tol, maxIter=max_iter,
                             standardization=True, fitIntercept=True).fit(features)
    if model.summary.totalIterations >= max_iter:
        raise ValueError(f"the fit did not converge in {max_iter} iterations")
    coefs = [float(v) for v in model.coefficients.toArray()]
    labels = list(indexer.labels)
    n_levels = len(labels) - 1
    rows = [(c, model.intercept + (coefs[i] if i < n_levels else 0.0), coefs[-1]) for i, c in enumerate(labels)]
    return spark.createDataFrame(rows, kind)
