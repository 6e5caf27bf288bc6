"""Declarative data-quality checks over transaction lines.

Every check is measured by aggregate expressions, so a whole suite costs one scan: the scalar checks share one
conditional aggregate and the monthly checks share one grouped aggregate (month groups are bounded by the time
span, so everything after that aggregate is tiny). Checks return verdicts as rows and never raise; :func:`gate`
sums a report up in one verdict, for jobs that go ahead only if all checks pass.

The checks follow a few rules that are easy to get wrong:

* a numeric rate divides by *all* rows of its segment, so null and NaN values count as failures;
* a category share leaves null categories out of both counts;
* NaN is missing in every numeric metric;
* medians are exact and interpolated between the two middle values;
* drift is a strict comparison on unrounded doubles, and a missing baseline flags nothing;
* an empty segment fails every rate check and passes every null count.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import is_cancelled, is_regular, month_key, nan_to_null, strip_whitespace


@dataclass(frozen=True)
class Thresholds:
    """Parameters of the seventeen-check suite. The defaults are the retail preset."""

    description_null_max: float = 0.01
    price_positive_min: float = 0.98
    price_median_min: float = 0.50
    price_median_max: float = 20.00
    price_upper: float = 5000.0
    price_upper_min: float = 0.99
    dominant_category: str = "United Kingdom"
    dominant_min: float = 0.80
    placeholder_category: str = "Unspecified"
    placeholder_max: float = 0.02
    cancelled_negative_min: float = 0.99
    cancelled_price_min: float = 0.99
    required_categories: tuple[str, ...] = ("United Kingdom", "EIRE", "Germany", "France")
    first_month: str = "2009-12"
    last_month: str = "2011-12"
    reference_month: str = "2010-01"
    share_tolerance: float = 0.15
    median_tolerance: float = 5.0
    monthly_null_max: float = 0.05
    cancel_prefix: str = "C"


RETAIL = Thresholds()


def _month(df: DataFrame) -> Column:
    return F.col("year_month") if "year_month" in df.columns else month_key("invoice_date")


def _rate(matched: Column, rows: Column) -> Column:
    return F.try_divide(matched.cast("double"), rows.cast("double"))


def _count_if(pred: Column, weight: str | None = None) -> Column:
    """Rows matching ``pred``; with ``weight``, the sum of that column over them (rows standing for copies)."""
    if weight is None:
        return F.count_if(pred)
    return F.coalesce(F.sum(F.when(pred, F.col(weight))), F.lit(0)).cast("bigint")


def _median(value: Column, weight: str | None = None) -> Column:
    """Exact median, interpolated between the two middle values; with ``weight``, each row counts that often."""
    if weight is None:
        return F.median(value)
    return F.percentile(value, F.lit(0.5), F.col(weight))


def _between(value: Column, lo: float | None, hi: float | None) -> Column:
    """Inclusive bounds; an undefined value fails."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (value >= F.lit(lo))
    if hi is not None:
        cond = cond & (value <= F.lit(hi))
    return F.coalesce(cond & value.isNotNull(), F.lit(False))


def scalar_metrics(lines: DataFrame, keys: Sequence[str] = (), t: Thresholds = RETAIL,
                   invoice: str = "invoice", weight: str | None = None) -> DataFrame:
    """One conditional aggregate with every whole-segment metric of the suite, per ``keys`` group.

    Unused metrics are pruned by the optimizer, so single checks select from this too.
    """
    reg = is_regular(invoice, t.cancel_prefix)
    can = is_cancelled(invoice, t.cancel_prefix)
    price = nan_to_null(F.col("price"))
    country = F.col("country")
    stripped = strip_whitespace(country)
    aggs = [
        _count_if(reg, weight).alias("reg_rows"),
        _count_if(reg & F.col("description").isNull(), weight).alias("reg_description_missing"),
        _count_if(reg & F.col("quantity").isNull(), weight).alias("reg_quantity_missing"),
        _count_if(reg & price.isNull(), weight).alias("reg_price_missing"),
        _count_if(reg & F.col("invoice_date").isNull(), weight).alias("reg_date_missing"),
        _count_if(reg & (price > 0), weight).alias("reg_price_positive"),
        _count_if(reg & (price <= F.lit(t.price_upper)), weight).alias("reg_price_upper"),
        _count_if(reg & price.isNotNull(), weight).alias("reg_prices"),
        _median(F.when(reg, price), weight).alias("reg_price_median"),
        _count_if(reg & country.isNotNull(), weight).alias("reg_country_rows"),
        _count_if(reg & (stripped == F.lit(t.dominant_category)), weight).alias("reg_dominant"),
        _count_if(reg & (stripped == F.lit(t.placeholder_category)), weight).alias("reg_placeholder"),
        F.array(*[_count_if(reg & (country == F.lit(v)), weight) for v in t.required_categories]).alias("reg_required"),
        _count_if(can, weight).alias("can_rows"),
        _count_if(can & (F.col("quantity") < 0), weight).alias("can_negative_quantity"),
        _count_if(can & (price > 0), weight).alias("can_positive_price"),
        _count_if(can & F.col(invoice).startswith(t.cancel_prefix), weight).alias("can_prefix"),
    ]
    return lines.groupBy(*keys).agg(*aggs)


def monthly_metrics(lines: DataFrame, keys: Sequence[str] = (), t: Thresholds = RETAIL,
                    invoice: str = "invoice", weight: str | None = None) -> DataFrame:
    """Per month (null dates form their own group) of regular lines: size, null descriptions, dominant share and
    exact median price. The result has one row per (keys, month) and is small."""
    reg = lines.where(is_regular(invoice, t.cancel_prefix)).withColumn("year_month", _month(lines))
    price = nan_to_null(F.col("price"))
    return reg.groupBy(*keys, "year_month").agg(
        _count_if(F.lit(True), weight).alias("lines"),
        _count_if(F.col("description").isNull(), weight).alias("description_missing"),
        _count_if(F.col("country").isNotNull(), weight).alias("country_rows"),
        _count_if(F.col("country") == F.lit(t.dominant_category), weight).alias("dominant_rows"),
        _median(price, weight).alias("median_price"),
    ).withColumns({
        "null_rate": _rate(F.col("description_missing"), F.col("lines")),
        "dominant_share": _rate(F.col("dominant_rows"), F.col("country_rows")),
    })


def _rate_check(metrics: DataFrame, rows: str, matched: str, lo: float | None, hi: float | None) -> DataFrame:
    observed = _rate(F.col(matched), F.col(rows))
    return metrics.select(
        F.col(rows).alias("rows"), F.col(matched).alias("matched"), observed.alias("observed"),
        _between(observed, lo, hi).alias("passed"),
    )


def description_null_rate(lines: DataFrame, t: Thresholds = RETAIL) -> DataFrame:
    """Share of regular lines without a description, at most ``description_null_max``."""
    m = scalar_metrics(lines, t=t)
    observed = _rate(F.col("reg_description_missing"), F.col("reg_rows"))
    return m.select(
        F.col("reg_rows").alias("rows"), F.col("reg_description_missing").alias("missing"),
        observed.alias("observed"), _between(observed, None, t.description_null_max).alias("passed"),
    )


def _null_count(lines: DataFrame, metric: str, t: Thresholds) -> DataFrame:
    m = scalar_metrics(lines, t=t)
    return m.select(F.col("reg_rows").alias("rows"), F.col(metric).alias("observed"),
                    (F.col(metric) == 0).alias("passed"))


def quantity_not_null(lines: DataFrame, t: Thresholds = RETAIL) -> DataFrame:
    """No regular line lacks a quantity."""
    return _null_count(lines, "reg_quantity_missing", t)


def price_not_null(lines: DataFrame, t: Thresholds = RETAIL) -> DataFrame:
    """No regular line lacks a price; NaN counts as missing."""
    return _null_count(lines, "reg_price_missing", t)


def invoice_date_not_null(lines: DataFrame, t: Thresholds = RETAIL) -> DataFrame:
    """No regular line lacks an invoice date."""
    return _null_count(lines, "reg_date_missing", t)


def price_positive_rate(lines: DataFrame, t: Thresholds = RETAIL) -> DataFrame:
    """Share of regular lines with a price above zero, at least ``price_positive_min``."""
    return _rate_check(scalar_metrics(lines, t=t), "reg_rows", "reg_price_positive", t.price_positive_min, None)


def price_upper_bound_rate(lines: DataFrame, t: Thresholds = RETAIL) -> DataFrame:
    """Share of regular lines priced at most ``price_upper``, at least ``price_upper_min``."""
    return _rate_check(scalar_metrics(lines, t=t), "reg_rows", "reg_price_upper", t.price_upper_min, None)


def price_median_range(lines: DataFrame, t: Thresholds = RETAIL) -> DataFrame:
    """Exact median price of regular lines within the inclusive range."""
    m = scalar_metrics(lines, t=t)
    observed = F.col("reg_price_median")
    return m.select(F.col("reg_prices").alias("prices"), observed.alias("observed"),
                    _between(observed, t.price_median_min, t.price_median_max).alias("passed"))


def approx_price_median_range(lines: DataFrame, t: Thresholds = RETAIL, rank_error: float = 0.001) -> DataFrame:
    """Median range check with an approximate median (one of the values, within ``rank_error`` of rank n/2).

    For very large tables: the sketch holds O(1/rank_error) values per partition instead of every distinct price.
    """
    reg = lines.where(is_regular("invoice", t.cancel_prefix))
    price = nan_to_null(F.col("price"))
    accuracy = int(round(10.0 / rank_error))
    m = reg.agg(F.count(price).alias("prices"), F.percentile_approx(price, 0.5, accuracy).alias("observed"))
    return m.select("prices", "observed", _between(F.col("observed"), t.price_median_min,
                                                   t.price_median_max).alias("passed"))


def dominant_category_share(lines: DataFrame, t: Thresholds = RETAIL) -> DataFrame:
    """Share of regular lines with a known country whose stripped country is the dominant market."""
    return _rate_check(scalar_metrics(lines, t=t), "reg_country_rows", "reg_dominant", t.dominant_min, None)


def placeholder_share(lines: DataFrame, t: Thresholds = RETAIL) -> DataFrame:
    """Share of regular lines with a known country whose stripped country is the placeholder value."""
    return _rate_check(scalar_metrics(lines, t=t), "reg_country_rows", "reg_placeholder", None, t.placeholder_max)


def cancelled_negative_quantity(lines: DataFrame, t: Thresholds = RETAIL) -> DataFrame:
    """Share of cancellation lines with a negative quantity."""
    return _rate_check(scalar_metrics(lines, t=t), "can_rows", "can_negative_quantity", t.cancelled_negative_min,
                       None)


def cancelled_positive_price(lines: DataFrame, t: Thresholds = RETAIL) -> DataFrame:
    """Share of cancellation lines that still carry a positive price."""
    return _rate_check(scalar_metrics(lines, t=t), "can_rows", "can_positive_price", t.cancelled_price_min, None)


def cancelled_prefix_rate(lines: DataFrame, t: Thresholds = RETAIL) -> DataFrame:
    """Share of cancellation lines whose invoice carries the prefix; 1.0 unless the segment is empty."""
    return _rate_check(scalar_metrics(lines, t=t), "can_rows", "can_prefix", 1.0, 1.0)


def required_categories(lines: DataFrame, t: Thresholds = RETAIL) -> DataFrame:
    """One row per required country: whether regular lines carry it exactly (no trimming) and how often."""
    m = scalar_metrics(lines, t=t)
    values = F.array(*[F.lit(v) for v in t.required_categories])
    return m.select(F.inline(F.arrays_zip(values.alias("country"), F.col("reg_required").alias("lines")))).select(
        "country", (F.col("lines") > 0).alias("present"), F.col("lines").cast("bigint").alias("lines"))


def month_range(spark_df: DataFrame, first: str, last: str) -> DataFrame:
    """The calendar months from ``first`` to ``last`` ('YYYY-MM'), one row each, built without reading data."""
    seq = F.sequence(F.to_date(F.lit(first + "-01")), F.to_date(F.lit(last + "-01")), F.expr("INTERVAL 1 MONTH"))
    return spark_df.sparkSession.range(1).select(F.explode(seq).alias("month")).select(
        F.date_format("month", "yyyy-MM").alias("year_month"))


def month_coverage(lines: DataFrame, t: Thresholds = RETAIL) -> DataFrame:
    """One row per month of the range with its regular line count; months outside the range are ignored."""
    counts = monthly_metrics(lines, t=t).where(F.col("year_month").isNotNull()).select("year_month", "lines")
    months = month_range(lines, t.first_month, t.last_month)
    return months.join(counts, "year_month", "left").select(
        "year_month", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.col("lines") > 0, F.lit(False)).alias("present"))


def _with_baseline(monthly: DataFrame, keys: Sequence[str], t: Thresholds) -> DataFrame:
    """Add the reference month's share and median to every month of its key group (null without a reference
    month). The window runs over the monthly table, one row per (keys, month), so no second pass over the lines."""
    group = Window.partitionBy(*keys) if keys else Window.partitionBy()
    ref = F.col("year_month") == F.lit(t.reference_month)
    return monthly.withColumns({
        "baseline_share": F.max(F.when(ref, F.col("dominant_share"))).over(group),
        "baseline_median": F.max(F.when(ref, F.col("median_price"))).over(group),
    })


def _drift(observed: Column, baseline: Column, tolerance: float) -> list[Column]:
    delta = observed - baseline
    return [observed.alias("observed"), baseline.alias("baseline"), delta.alias("delta"),
            F.coalesce(F.abs(delta) > F.lit(tolerance), F.lit(False)).alias("is_violation")]


def monthly_share_drift(lines: DataFrame, t: Thresholds = RETAIL) -> DataFrame:
    """Months whose exact (unstripped) dominant-country share differs from the reference month's by more than the
    tolerance."""
    joined = _with_baseline(monthly_metrics(lines, t=t), (), t)
    return joined.select("year_month", *_drift(F.col("dominant_share"), F.col("baseline_share"), t.share_tolerance))


def monthly_median_drift(lines: DataFrame, t: Thresholds = RETAIL) -> DataFrame:
    """Months whose exact median price differs from the reference month's by more than the tolerance."""
    joined = _with_baseline(monthly_metrics(lines, t=t), (), t)
    return joined.select("year_month", *_drift(F.col("median_price"), F.col("baseline_median"), t.median_tolerance))


def approx_monthly_median_drift(lines: DataFrame, t: Thresholds = RETAIL, rank_error: float = 0.001) -> DataFrame:
    """As :func:`monthly_median_drift` with approximate medians, bounded memory per month."""
    accuracy = int(round(10.0 / rank_error))
    reg = lines.where(is_regular("invoice", t.cancel_prefix)).withColumn("year_month", _month(lines))
    m = reg.groupBy("year_month").agg(
        F.percentile_approx(nan_to_null(F.col("price")), 0.5, accuracy).alias("median_price"))
    ref = F.col("year_month") == F.lit(t.reference_month)
    # One row per month: the window runs over the monthly table only.
    joined = m.withColumn("baseline_median", F.max(F.when(ref, F.col("median_price"))).over(Window.partitionBy()))
    return joined.select("year_month", *_drift(F.col("median_price"), F.col("baseline_median"), t.median_tolerance))


def monthly_null_rate(lines: DataFrame, t: Thresholds = RETAIL) -> DataFrame:
    """Months where more than ``monthly_null_max`` of regular lines lack a description; no baseline."""
    m = monthly_metrics(lines, t=t)
    return m.select("year_month", "lines", F.col("null_rate").alias("observed"),
                    F.coalesce(F.col("null_rate") > F.lit(t.monthly_null_max), F.lit(False)).alias("is_violation"))


def monthly_summary(monthly: DataFrame, keys: Sequence[str], t: Thresholds) -> DataFrame:
    """Per key group: missing months of the range and violating months of the three drift checks."""
    joined = _with_baseline(monthly, keys, t)
    share_delta = F.abs(F.col("dominant_share") - F.col("baseline_share"))
    median_delta = F.abs(F.col("median_price") - F.col("baseline_median"))
    in_range = (F.col("year_month") >= F.lit(t.first_month)) & (F.col("year_month") <= F.lit(t.last_month))
    return joined.groupBy(*keys).agg(
        F.count_distinct(F.when(in_range & (F.col("lines") > 0), F.col("year_month"))).alias("covered_months"),
        F.count_if(share_delta > F.lit(t.share_tolerance)).alias("share_violations"),
        F.count_if(median_delta > F.lit(t.median_tolerance)).alias("median_violations"),
        F.count_if(F.col("null_rate") > F.lit(t.monthly_null_max)).alias("null_rate_violations"),
    )


def months_in_range(t: Thresholds) -> int:
    y0, m0 = map(int, t.first_month.split("-"))
    y1, m1 = map(int, t.last_month.split("-"))
    return (y1 - y0) * 12 + (m1 - m0) + 1




def _row(name: str, segment: str, observed: Column, lo: float | None, hi: float | None, passed: Column,
         detail: Column) -> Column:
    return F.struct(
        F.lit(name).alias("check_name"), F.lit(segment).alias("segment"), observed.cast("double").alias("observed"),
        F.lit(lo).cast("double").alias("min_allowed"), F.lit(hi).cast("double").alias("max_allowed"),
        F.coalesce(passed, F.lit(False)).alias("passed"), detail.alias("detail"))


def report(lines: DataFrame, keys: Sequence[str] = (), t: Thresholds = RETAIL, weight: str | None = None) -> DataFrame:
    """All seventeen checks as rows (per ``keys`` group), from one scalar and one monthly aggregate.

    Every check is evaluated even when others fail, and failures are rows, never exceptions. With ``weight``, each
    input row stands for that many identical lines (see :func:`check_counts`).
    """
    keys = list(keys)
    s = scalar_metrics(lines, keys, t, weight=weight)
    ms = monthly_summary(monthly_metrics(lines, keys, t, weight=weight), keys, t)
    if keys:
        both = s.join(ms, keys, "left")
    else:
        both = s.crossJoin(F.broadcast(ms))
    n_months = months_in_range(t)
    missing_months = F.lit(n_months) - F.coalesce(F.col("covered_months"), F.lit(0))
    share_v = F.coalesce(F.col("share_violations"), F.lit(0))
    median_v = F.coalesce(F.col("median_violations"), F.lit(0))
    null_v = F.coalesce(F.col("null_rate_violations"), F.lit(0))
    missing_required = F.size(F.filter(F.col("reg_required"), lambda c: c == 0))
    absent = F.array_join(F.filter(F.array(*[F.when(F.col("reg_required")[i] == 0, F.lit(v))
                                              for i, v in enumerate(t.required_categories)]),
                                   lambda c: c.isNotNull()), ", ")

    def rate(matched: str, rows: str) -> Column:
        return _rate(F.col(matched), F.col(rows))

    def frac(matched: str, rows: str) -> Column:
        return F.format_string("%d of %d rows", F.col(matched), F.col(rows))

    median = F.col("reg_price_median")
    rows = [
        _row("description_null_rate", "regular", rate("reg_description_missing", "reg_rows"), None,
             t.description_null_max, _between(rate("reg_description_missing", "reg_rows"), None,
                                              t.description_null_max),
             frac("reg_description_missing", "reg_rows")),
        _row("quantity_not_null", "regular", F.col("reg_quantity_missing"), None, 0.0,
             F.col("reg_quantity_missing") == 0, frac("reg_quantity_missing", "reg_rows")),
        _row("price_not_null", "regular", F.col("reg_price_missing"), None, 0.0,
             F.col("reg_price_missing") == 0, frac("reg_price_missing", "reg_rows")),
        _row("invoice_date_not_null", "regular", F.col("reg_date_missing"), None, 0.0,
             F.col("reg_date_missing") == 0, frac("reg_date_missing", "reg_rows")),
        _row("price_positive_rate", "regular", rate("reg_price_positive", "reg_rows"), t.price_positive_min, None,
             _between(rate("reg_price_positive", "reg_rows"), t.price_positive_min, None),
             frac("reg_price_positive", "reg_rows")),
        _row("price_median_range", "regular", median, t.price_median_min, t.price_median_max,
             _between(median, t.price_median_min, t.price_median_max),
             F.format_string("median of %d prices", F.col("reg_prices"))),
        _row("price_upper_bound_rate", "regular", rate("reg_price_upper", "reg_rows"), t.price_upper_min, None,
             _between(rate("reg_price_upper", "reg_rows"), t.price_upper_min, None),
             frac("reg_price_upper", "reg_rows")),
        _row("dominant_category_share", "regular", rate("reg_dominant", "reg_country_rows"), t.dominant_min, None,
             _between(rate("reg_dominant", "reg_country_rows"), t.dominant_min, None),
             frac("reg_dominant", "reg_country_rows")),
        _row("placeholder_share", "regular", rate("reg_placeholder", "reg_country_rows"), None, t.placeholder_max,
             _between(rate("reg_placeholder", "reg_country_rows"), None, t.placeholder_max),
             frac("reg_placeholder", "reg_country_rows")),
        _row("cancelled_negative_quantity", "cancelled", rate("can_negative_quantity", "can_rows"),
             t.cancelled_negative_min, None,
             _between(rate("can_negative_quantity", "can_rows"), t.cancelled_negative_min, None),
             frac("can_negative_quantity", "can_rows")),
        _row("cancelled_positive_price", "cancelled", rate("can_positive_price", "can_rows"),
             t.cancelled_price_min, None,
             _between(rate("can_positive_price", "can_rows"), t.cancelled_price_min, None),
             frac("can_positive_price", "can_rows")),
        _row("cancelled_prefix_rate", "cancelled", rate("can_prefix", "can_rows"), 1.0, 1.0,
             _between(rate("can_prefix", "can_rows"), 1.0, 1.0), frac("can_prefix", "can_rows")),
        _row("required_categories", "regular", missing_required, None, 0.0, missing_required == 0,
             F.concat(F.lit("missing: "), absent)),
        _row("month_coverage", "regular", missing_months, None, 0.0, missing_months == 0,
             F.format_string("%d of %d months present", F.coalesce(F.col("covered_months"), F.lit(0)),
                             F.lit(n_months))),
        _row("monthly_share_drift", "regular", share_v, None, 0.0, share_v == 0,
             F.format_string("months beyond %s of %s", F.lit(str(t.share_tolerance)), F.lit(t.reference_month))),
        _row("monthly_median_drift", "regular", median_v, None, 0.0, median_v == 0,
             F.format_string("months beyond %s of %s", F.lit(str(t.median_tolerance)), F.lit(t.reference_month))),
        _row("monthly_null_rate", "regular", null_v, None, 0.0, null_v == 0,
             F.format_string("months above %s", F.lit(str(t.monthly_null_max)))),
    ]
    return both.select(*keys, F.inline(F.array(*rows)))


def gate(verdicts: DataFrame) -> DataFrame:
    """One row that sums a report up: whether all its checks ``passed``, their number and the names of the failed ones."""
    failed = F.array_sort(F.collect_list(F.when(~F.col("passed"), F.col("check_name"))))
    return verdicts.agg((F.count_if("passed") == F.count(F.lit(1))).alias("passed"),
                        F.count(F.lit(1)).alias("checks"), failed.alias("failed_checks"))


CHECK_COLUMNS = ["invoice", "description", "quantity", "price", "country", "invoice_date", "year_month"]


def check_projection(lines: DataFrame, t: Thresholds = RETAIL) -> DataFrame:
    """Lines reduced to what the seventeen checks look at, with equal lines made identical.

    The invoice keeps only its segment (the prefix or not, null kept), the description only whether it is null,
    the quantity only its sign and the date only its month; price and country stay exact. Grouping this projection
    with a count (:func:`check_counts`) gives a table whose size is bounded by months x prices x countries, not by
    the number of lines, and :func:`report` with ``weight="copies"`` on it equals the report on the lines.
    """
    month = _month(lines)
    q = F.col("quantity")
    return lines.select(
        F.when(F.col("invoice").isNull(), F.lit(None).cast("string"))
        .when(F.col("invoice").startswith(t.cancel_prefix), F.lit(t.cancel_prefix)).otherwise(F.lit("-"))
        .alias("invoice"),
        F.when(F.col("description").isNotNull(), F.lit("")).alias("description"),
        F.when(q.isNull(), F.lit(None).cast("bigint")).otherwise(F.signum(q).cast("bigint")).alias("quantity"),
        F.col("price"), F.col("country"),
        F.when(F.col("invoice_date").isNotNull(), F.to_timestamp_ntz(F.concat(month, F.lit("-01")))).alias(
            "invoice_date"),
        month.alias("year_month"))


def check_counts(projected: DataFrame, weight: str | None = None) -> DataFrame:
    """Group a :func:`check_projection` (or merge earlier groupings) into distinct rows with ``copies``."""
    total = F.count(F.lit(1)) if weight is None else F.sum(weight)
    return projected.groupBy(*CHECK_COLUMNS).agg(total.cast("bigint").alias("copies"))
