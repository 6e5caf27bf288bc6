"""Quality jobs over the landed lines of a table folder: the seventeen checks, the report and the profiles.

Each job takes a session and the folder holding ``invoice_lines.parquet`` and returns a DataFrame; nothing runs
until the caller acts on it. Jobs read only the columns they use, so the scan prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import checks, drift, prepare, profiles
from ledgerlens.sources.tables import invoice_lines


def description_null_rate(spark: SparkSession, folder: str) -> DataFrame:
    return checks.description_null_rate(invoice_lines(spark, folder))


def quantity_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return checks.quantity_not_null(invoice_lines(spark, folder))


def price_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return checks.price_not_null(invoice_lines(spark, folder))


def invoice_date_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return checks.invoice_date_not_null(invoice_lines(spark, folder))


def price_positive_rate(spark: SparkSession, folder: str) -> DataFrame:
    return checks.price_positive_rate(invoice_lines(spark, folder))


def price_median_range(spark: SparkSession, folder: str) -> DataFrame:
    return checks.price_median_range(invoice_lines(spark, folder))


def approx_price_median_range(spark: SparkSession, folder: str) -> DataFrame:
    return checks.approx_price_median_range(invoice_lines(spark, folder))


def price_upper_bound_rate(spark: SparkSession, folder: str) -> DataFrame:
    return checks.price_upper_bound_rate(invoice_lines(spark, folder))


def dominant_category_share(spark: SparkSession, folder: str) -> DataFrame:
    return checks.dominant_category_share(invoice_lines(spark, folder))


def placeholder_share(spark: SparkSession, folder: str) -> DataFrame:
    return checks.placeholder_share(invoice_lines(spark, folder))


def cancelled_negative_quantity(spark: SparkSession, folder: str) -> DataFrame:
    return checks.cancelled_negative_quantity(invoice_lines(spark, folder))


def cancelled_positive_price(spark: SparkSession, folder: str) -> DataFrame:
    return checks.cancelled_positive_price(invoice_lines(spark, folder))


def cancelled_prefix_rate(spark: SparkSession, folder: str) -> DataFrame:
    return checks.cancelled_prefix_rate(invoice_lines(spark, folder))


def required_categories(spark: SparkSession, folder: str) -> DataFrame:
    return checks.required_categories(invoice_lines(spark, folder))


def month_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return checks.month_coverage(invoice_lines(spark, folder))


def monthly_share_drift(spark: SparkSession, folder: str) -> DataFrame:
    return checks.monthly_share_drift(invoice_lines(spark, folder))


def monthly_median_drift(spark: SparkSession, folder: str) -> DataFrame:
    return checks.monthly_median_drift(invoice_lines(spark, folder))


def approx_monthly_median_drift(spark: SparkSession, folder: str) -> DataFrame:
    return checks.approx_monthly_median_drift(invoice_lines(spark, folder))


def monthly_null_rate(spark: SparkSession, folder: str) -> DataFrame:
    return checks.monthly_null_rate(invoice_lines(spark, folder))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """All seventeen checks, one verdict row each; :func:`quality_gate` is the verdict on all of them."""
    return checks.report(invoice_lines(spark, folder))


def quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the lines may be used: one row, passed only if all seventeen checks are, with the names of those that failed."""
    return checks.gate(quality_report(spark, folder))


def quality_report_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """The seventeen checks per export file, to find the file that breaks the gate."""
    return checks.report(invoice_lines(spark, folder), keys=["source_file"]).select(
        "source_file", "check_name", "observed", "passed")


def quality_report_per_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """The seventeen checks per source sheet; the yearly sheets overlap for a week, which shows up here."""
    return checks.report(invoice_lines(spark, folder), keys=["source_sheet"]).select(
        "source_sheet", "check_name", "observed", "passed")


def monthly_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.monthly_quality_profile(invoice_lines(spark, folder))


def monthly_price_distribution_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Months whose whole price distribution differs from January 2010's, which a stable median can hide."""
    return drift.distribution_drift(prepare.regular(invoice_lines(spark, folder)))


def price_percentile_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.price_percentile_profile(invoice_lines(spark, folder))


def approx_price_percentile_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.approx_price_percentile_profile(invoice_lines(spark, folder))


def top_country_shares(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.top_country_shares(invoice_lines(spark, folder))


# ---------------------------------------------------------------------------------------------------------------
# DuckDB statements of what the jobs above return, over the tables registered as views under their names. The tests
# compare each job with its statement.

# Regular lines: invoice null or not starting with upper-case C.
_REGULAR = "NOT coalesce(starts_with(invoice, 'C'), false)"
_CANCELLED = "coalesce(starts_with(invoice, 'C'), false)"
# Python's str.strip() white space, as in ledgerlens.functions.WHITESPACE.
_WS = ("chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)"
       "||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)"
       "||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)")
_PRICE = "CASE WHEN isnan(price) THEN NULL ELSE price END"
_REG = f"(SELECT * FROM invoice_lines WHERE {_REGULAR})"
_CAN = f"(SELECT * FROM invoice_lines WHERE {_CANCELLED})"


DESCRIPTION_NULL_RATE_SQL = f"""
SELECT count(*)::BIGINT AS rows, count_if(description IS NULL)::BIGINT AS missing,
       CASE WHEN count(*) = 0 THEN NULL ELSE count_if(description IS NULL)::DOUBLE / count(*) END AS observed,
       coalesce(count(*) > 0 AND count_if(description IS NULL)::DOUBLE / count(*) <= 0.01, false) AS passed
FROM {_REG} s"""

QUANTITY_NOT_NULL_SQL = f"""
SELECT count(*)::BIGINT AS rows, count_if(quantity IS NULL)::BIGINT AS observed,
       count_if(quantity IS NULL) = 0 AS passed FROM {_REG} s"""

PRICE_NOT_NULL_SQL = f"""
SELECT count(*)::BIGINT AS rows, count_if(price IS NULL OR isnan(price))::BIGINT AS observed,
       count_if(price IS NULL OR isnan(price)) = 0 AS passed FROM {_REG} s"""

INVOICE_DATE_NOT_NULL_SQL = f"""
SELECT count(*)::BIGINT AS rows, count_if(invoice_date IS NULL)::BIGINT AS observed,
       count_if(invoice_date IS NULL) = 0 AS passed FROM {_REG} s"""


def _segment_rate(segment: str, pred: str, op: str, bound: float, base: str = "true") -> str:
    return f"""
SELECT count(*)::BIGINT AS rows, count_if({pred})::BIGINT AS matched,
       CASE WHEN count(*) = 0 THEN NULL ELSE count_if({pred})::DOUBLE / count(*) END AS observed,
       coalesce(count(*) > 0 AND count_if({pred})::DOUBLE / count(*) {op} {bound}, false) AS passed
FROM {segment} s WHERE {base}"""


PRICE_POSITIVE_RATE_SQL = _segment_rate(_REG, "price > 0 AND NOT isnan(price)", ">=", 0.98)
PRICE_UPPER_BOUND_RATE_SQL = _segment_rate(_REG, "price <= 5000 AND NOT isnan(price)", ">=", 0.99)
DOMINANT_CATEGORY_SHARE_SQL = _segment_rate(_REG, f"trim(country, {_WS}) = 'United Kingdom'", ">=", 0.80,
                                            "country IS NOT NULL")
PLACEHOLDER_SHARE_SQL = _segment_rate(_REG, f"trim(country, {_WS}) = 'Unspecified'", "<=", 0.02,
                                      "country IS NOT NULL")
CANCELLED_NEGATIVE_QUANTITY_SQL = _segment_rate(_CAN, "quantity < 0", ">=", 0.99)
CANCELLED_POSITIVE_PRICE_SQL = _segment_rate(_CAN, "price > 0 AND NOT isnan(price)", ">=", 0.99)
CANCELLED_PREFIX_RATE_SQL = _segment_rate(_CAN, "starts_with(invoice, 'C')", "=", 1.0)

PRICE_MEDIAN_RANGE_SQL = f"""
SELECT count({_PRICE})::BIGINT AS prices, median({_PRICE}) AS observed,
       coalesce(median({_PRICE}) BETWEEN 0.5 AND 20.0, false) AS passed FROM {_REG} s"""

REQUIRED_CATEGORIES_SQL = f"""
SELECT r.country, count(s.country) > 0 AS present, count(s.country)::BIGINT AS lines
FROM (VALUES ('United Kingdom'), ('EIRE'), ('Germany'), ('France')) r(country)
LEFT JOIN {_REG} s ON s.country = r.country
GROUP BY r.country"""

MONTH_COVERAGE_SQL = f"""
SELECT strftime(m, '%Y-%m') AS year_month, count(s.invoice_date)::BIGINT AS lines, count(s.invoice_date) > 0 AS present
FROM range(DATE '2009-12-01', DATE '2012-01-01', INTERVAL 1 MONTH) t(m)
LEFT JOIN {_REG} s ON strftime(s.invoice_date, '%Y-%m') = strftime(m, '%Y-%m')
GROUP BY m"""

_MONTHLY = f"""
WITH g AS (
  SELECT strftime(invoice_date, '%Y-%m') AS year_month, count(*) AS lines,
         count_if(description IS NULL) AS missing,
         CASE WHEN count(country) = 0 THEN NULL
              ELSE count_if(country = 'United Kingdom')::DOUBLE / count(country) END AS share,
         median({_PRICE}) AS med
  FROM {_REG} s GROUP BY 1),
b AS (SELECT max(CASE WHEN year_month = '2010-01' THEN share END) AS bs,
             max(CASE WHEN year_month = '2010-01' THEN med END) AS bm FROM g)"""

MONTHLY_SHARE_DRIFT_SQL = _MONTHLY + """
SELECT year_month, share AS observed, bs AS baseline, share - bs AS delta,
       coalesce(abs(share - bs) > 0.15, false) AS is_violation FROM g, b"""

MONTHLY_MEDIAN_DRIFT_SQL = _MONTHLY + """
SELECT year_month, med AS observed, bm AS baseline, med - bm AS delta,
       coalesce(abs(med - bm) > 5.0, false) AS is_violation FROM g, b"""

MONTHLY_NULL_RATE_SQL = _MONTHLY + """
SELECT year_month, lines::BIGINT AS lines, missing::DOUBLE / lines AS observed,
       missing::DOUBLE / lines > 0.05 AS is_violation FROM g"""

MONTHLY_QUALITY_PROFILE_SQL = f"""
SELECT strftime(invoice_date, '%Y-%m') AS year_month,
       count_if({_REGULAR})::BIGINT AS regular_lines, count_if({_CANCELLED})::BIGINT AS cancelled_lines,
       CASE WHEN count_if({_REGULAR}) = 0 THEN NULL
            ELSE count_if({_REGULAR} AND description IS NULL)::DOUBLE / count_if({_REGULAR}) END
         AS description_null_rate,
       median(CASE WHEN {_REGULAR} THEN {_PRICE} END) AS median_price,
       CASE WHEN count(CASE WHEN {_REGULAR} THEN country END) = 0 THEN NULL
            ELSE count_if({_REGULAR} AND country = 'United Kingdom')::DOUBLE
                 / count(CASE WHEN {_REGULAR} THEN country END) END AS uk_share
FROM invoice_lines GROUP BY 1"""

PRICE_PERCENTILE_PROFILE_SQL = f"""
SELECT count({_PRICE})::BIGINT AS prices, quantile_cont({_PRICE}, 0.05) AS p05,
       quantile_cont({_PRICE}, 0.5) AS p50, quantile_cont({_PRICE}, 0.95) AS p95 FROM {_REG} s"""

TOP_COUNTRY_SHARES_SQL = f"""
WITH c AS (SELECT country, count(*) AS lines FROM {_REG} s WHERE country IS NOT NULL GROUP BY country),
r AS (SELECT row_number() OVER (ORDER BY lines DESC, country ASC)::INTEGER AS rank, country, lines,
             lines::DOUBLE / sum(lines) OVER () AS share FROM c)
SELECT rank, country, lines::BIGINT AS lines, share FROM r WHERE rank <= 5"""

MONTHLY_PRICE_DISTRIBUTION_DRIFT_SQL = f"""
WITH r AS (SELECT strftime(invoice_date, '%Y-%m') AS ym, CASE WHEN isnan(price) THEN NULL ELSE price END AS x
           FROM invoice_lines WHERE {_REGULAR}),
     base AS (SELECT x, count(*) AS n FROM r WHERE ym = '2010-01' AND x IS NOT NULL GROUP BY x),
     points AS (SELECT DISTINCT x FROM r WHERE x IS NOT NULL),
     months AS (SELECT ym, count(x) AS prices FROM r GROUP BY ym),
     shares AS (SELECT m.ym, m.prices, p.x,
                       sum(count(r.x)) OVER (PARTITION BY m.ym ORDER BY p.x) / m.prices AS own,
                       sum(any_value(coalesce(b.n, 0))) OVER (PARTITION BY m.ym ORDER BY p.x) / (SELECT sum(n) FROM base) AS base
                FROM months m CROSS JOIN points p LEFT JOIN base b USING (x)
                LEFT JOIN r ON r.ym IS NOT DISTINCT FROM m.ym AND r.x = p.x
                WHERE m.prices > 0 GROUP BY m.ym, m.prices, p.x)
SELECT m.ym AS year_month, m.prices, max(abs(s.own - s.base))::DOUBLE AS distance,
       coalesce(max(abs(s.own - s.base)) > 0.15, false) AS is_violation
FROM months m LEFT JOIN shares s ON s.ym IS NOT DISTINCT FROM m.ym GROUP BY m.ym, m.prices"""
