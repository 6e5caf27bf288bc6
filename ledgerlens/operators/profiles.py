"""Descriptive profiles of the lines: monthly quality metrics, price percentiles and the leading countries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import is_cancelled, is_regular, month_key, nan_to_null
from ledgerlens.operators.checks import RETAIL, Thresholds


def monthly_quality_profile(lines: DataFrame, t: Thresholds = RETAIL) -> DataFrame:
    """One row per invoice month (null dates form their own group): segment sizes and regular-line metrics.

    One grouped aggregate over the scan; months are bounded by the time span, so the result is small.
    """
    reg = is_regular("invoice", t.cancel_prefix)
    price = nan_to_null(F.col("price"))
    month = F.col("year_month") if "year_month" in lines.columns else month_key("invoice_date")
    g = lines.withColumn("year_month", month).groupBy("year_month").agg(
        F.count_if(reg).alias("regular_lines"),
        F.count_if(is_cancelled("invoice", t.cancel_prefix)).alias("cancelled_lines"),
        F.count_if(reg & F.col("description").isNull()).alias("_desc_missing"),
        F.median(F.when(reg, price)).alias("median_price"),
        F.count(F.when(reg, F.col("country"))).alias("_country_rows"),
        F.count_if(reg & (F.col("country") == F.lit(t.dominant_category))).alias("_dominant"),
    )
    return g.select(
        "year_month", "regular_lines", "cancelled_lines",
        F.try_divide(F.col("_desc_missing").cast("double"), F.col("regular_lines")).alias("description_null_rate"),
        "median_price",
        F.try_divide(F.col("_dominant").cast("double"), F.col("_country_rows")).alias("uk_share"),
    )


QUANTILES = (0.05, 0.5, 0.95)


def price_percentile_profile(lines: DataFrame, t: Thresholds = RETAIL) -> DataFrame:
    """Exact 5th, 50th and 95th percentiles of regular-line prices, linear between neighbours."""
    price = nan_to_null(F.col("price"))
    p = lines.where(is_regular("invoice", t.cancel_prefix)).agg(
        F.count(price).alias("prices"), F.percentile(price, F.array(*[F.lit(q) for q in QUANTILES])).alias("p"))
    return p.select("prices", F.col("p")[0].alias("p05"), F.col("p")[1].alias("p50"), F.col("p")[2].alias("p95"))


def approx_price_percentile_profile(lines: DataFrame, t: Thresholds = RETAIL,
                                    rank_error: float = 0.001) -> DataFrame:
    """The same percentiles from a mergeable quantile sketch; each estimate is one of the values, within
    ``rank_error`` of its target rank, in constant memory per partition."""
    price = nan_to_null(F.col("price"))
    accuracy = int(round(10.0 / rank_error))
    p = lines.where(is_regular("invoice", t.cancel_prefix)).agg(
        F.count(price).alias("prices"),
        F.percentile_approx(price, F.array(*[F.lit(q) for q in QUANTILES]), accuracy).alias("p"))
    return p.select("prices", F.col("p")[0].alias("p05"), F.col("p")[1].alias("p50"), F.col("p")[2].alias("p95"))


def top_country_shares(lines: DataFrame, k: int = 5, t: Thresholds = RETAIL) -> DataFrame:
    """The ``k`` countries (exact strings) with the most regular lines, ties by code point, with their share of
    regular lines that have a known country.

    Counts are aggregated map-side first, so a dominant country costs no more than a rare one; the top-k runs on
    one row per country.
    """
    counts = (lines.where(is_regular("invoice", t.cancel_prefix) & F.col("country").isNotNull())
              .groupBy("country").agg(F.count(F.lit(1)).alias("lines")))
    total = counts.agg(F.sum("lines").alias("_total"))
    top = counts.orderBy(F.desc("lines"), F.asc("country")).limit(k)
    ranked = top.crossJoin(F.broadcast(total)).withColumn(
        "rank", F.row_number().over(_rank_window()).cast("int"))
    return ranked.select("rank", "country", "lines",
                         (F.col("lines").cast("double") / F.col("_total")).alias("share")).orderBy("rank")


def _rank_window():
    from pyspark.sql import Window

    # Applied to the k rows of the top-k only.
    return Window.orderBy(F.desc("lines"), F.asc("country"))
