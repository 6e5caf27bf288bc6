"""Segment and normalisation jobs over the landed lines: narrow transformations that stream through one scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import month_key, wall_clock_as_utc
from ledgerlens.operators import demand_changes, prepare, retention, returns, rules, spelling, split
from ledgerlens.sources.tables import invoice_lines, scoring_requests

POSITION = prepare.POSITION


def segment_regular(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.regular(invoice_lines(spark, folder))


def segment_cancelled(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.cancelled(invoice_lines(spark, folder))


def reference_period(spark: SparkSession, folder: str, period: str = "2010-01") -> DataFrame:
    return prepare.reference_period(invoice_lines(spark, folder), period)


def complete_cases(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.complete_cases(invoice_lines(spark, folder))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every sale once: the yearly sheets of an export overlap, and some rows land twice."""
    return prepare.deduplicated(invoice_lines(spark, folder))


def returns_matched_to_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Which sale each cancelled unit came from, oldest sale first, and the units that no sale explains."""
    return returns.match_returns(deduplicated_lines(spark, folder))


def product_demand_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Per product, the months from which on it sold at a lasting new level, over the 24 full months of the log."""
    # Copies of a sale are alike, so what is not sold here need not be compared.
    sold = demand_changes.sold_in(prepare.regular(invoice_lines(spark, folder)), demand_changes.FIRST, demand_changes.MONTHS)
    return demand_changes.demand_changes(prepare.deduplicated(sold))


def returning_customers(spark: SparkSession, folder: str) -> DataFrame:
    """For any two months, how many customers of the first bought again in the other."""
    return retention.returning_customers(prepare.regular(invoice_lines(spark, folder)))


def column_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which columns of the lines determine another one, with few exceptions."""
    return rules.column_rules(invoice_lines(spark, folder), prepare.SALE)


def country_spelling_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """Country texts that look like misspellings of a commoner one; the model takes each spelling for a market of its own."""
    return spelling.spelling_repairs(invoice_lines(spark, folder), scoring_requests(spark, folder))


def normalize_schema(spark: SparkSession, folder: str) -> DataFrame:
    lines = invoice_lines(spark, folder)
    out = prepare.normalize_schema(lines)
    return out.select(*POSITION, "invoice_no", "stock_code", "description", "quantity", "invoice_date", "price",
                      "customer_id", "country", "received_at")


def timestamp_to_utc(spark: SparkSession, folder: str) -> DataFrame:
    return invoice_lines(spark, folder).select(*POSITION, wall_clock_as_utc("invoice_date").alias("invoice_date"))


def month_bucket(spark: SparkSession, folder: str) -> DataFrame:
    return invoice_lines(spark, folder).select(*POSITION, month_key("invoice_date").alias("year_month"))


def ordered_head(spark: SparkSession, folder: str, n: int = 500) -> DataFrame:
    return split.ordered_head(prepare.complete_cases(invoice_lines(spark, folder)), n)


def min_rows_guard(spark: SparkSession, folder: str, min_rows: int = 1000) -> DataFrame:
    return split.min_rows_guard(prepare.complete_cases(invoice_lines(spark, folder)), min_rows)


def ordered_holdout_split(spark: SparkSession, folder: str, fraction: float = 0.8) -> DataFrame:
    return split.ordered_holdout_split(prepare.complete_cases(invoice_lines(spark, folder)), fraction)


# ---------------------------------------------------------------------------------------------------------------
# DuckDB statements of what the jobs above return (tables registered as views under their names).

_REGULAR = "NOT coalesce(starts_with(invoice, 'C'), false)"
_COMPLETE = (f"SELECT source_file, source_sheet, row_number, price, country, quantity FROM invoice_lines "
             f"WHERE {_REGULAR} AND price IS NOT NULL AND NOT isnan(price) AND country IS NOT NULL "
             f"AND quantity IS NOT NULL")
_ALL = ("source_file, source_sheet, row_number, invoice, stock_code, description, quantity, invoice_date, price, "
        "customer_id, country, received_at")

SEGMENT_REGULAR_SQL = f"SELECT {_ALL} FROM invoice_lines WHERE {_REGULAR}"
SEGMENT_CANCELLED_SQL = f"SELECT {_ALL} FROM invoice_lines WHERE starts_with(invoice, 'C')"
REFERENCE_PERIOD_SQL = f"SELECT {_ALL} FROM invoice_lines WHERE {_REGULAR} AND strftime(invoice_date, '%Y-%m') = '2010-01'"
COMPLETE_CASES_SQL = _COMPLETE
DEDUPLICATED_LINES_SQL = f"""
WITH once AS (SELECT * FROM invoice_lines
              QUALIFY row_number() OVER (PARTITION BY source_file, source_sheet, row_number) = 1),
     counted AS (SELECT *, count(*) FILTER (source_sheet = 'Year 2009-2010') OVER sale AS first_sheet,
                        count(*) FILTER (source_sheet <> 'Year 2009-2010') OVER sale AS second_sheet FROM once
                 WINDOW sale AS (PARTITION BY source_file, invoice, stock_code, description, quantity, invoice_date, price,
                                              customer_id, country))
SELECT {_ALL} FROM counted
WHERE CASE WHEN source_sheet = 'Year 2009-2010' THEN first_sheet >= second_sheet ELSE second_sheet > first_sheet END"""
# Both sides of a customer's product as stretches of one axis of units, over all its lines at once.
RETURNS_MATCHED_TO_SALES_SQL = f"""
WITH m AS (SELECT source_file, source_sheet, row_number, stock_code, invoice_date, abs(quantity) AS units,
                  regexp_replace(customer_id, '\\.0$', '') AS customer, NOT {_REGULAR} AS returned
           FROM ({DEDUPLICATED_LINES_SQL})
           WHERE CASE WHEN {_REGULAR} THEN quantity > 0 ELSE quantity < 0 END),
     x AS (SELECT *, sum(CASE WHEN returned THEN -units ELSE units END) OVER w AS x,
                  sum(CASE WHEN returned THEN 0 ELSE units END) OVER w AS sold
           FROM m WHERE customer IS NOT NULL AND invoice_date IS NOT NULL
           WINDOW w AS (PARTITION BY customer, stock_code ORDER BY invoice_date, returned, source_file, source_sheet, row_number
                        ROWS UNBOUNDED PRECEDING)),
     l AS (SELECT *, least(0, min(x) OVER (w ROWS UNBOUNDED PRECEDING)) AS low,
                  coalesce(least(0, min(x) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)), 0) AS low_before
           FROM x WINDOW w AS (PARTITION BY customer, stock_code ORDER BY invoice_date, returned, source_file, source_sheet,
                               row_number)),
     s AS (SELECT *, sold - units AS b, sold AS e FROM l WHERE NOT returned),
     r AS (SELECT *, sold - (x - low) - units + low_before - low AS b, sold - (x - low) AS e FROM l WHERE returned)
SELECT r.source_file AS return_file, r.source_sheet AS return_sheet, r.row_number AS return_row, s.source_file AS sale_file,
       s.source_sheet AS sale_sheet, s.row_number AS sale_row, (least(r.e, s.e) - greatest(r.b, s.b))::BIGINT AS units
FROM r JOIN s ON s.customer = r.customer AND s.stock_code = r.stock_code AND s.b < r.e AND r.b < s.e
UNION ALL SELECT source_file, source_sheet, row_number, NULL, NULL, NULL, (low_before - low)::BIGINT FROM r WHERE low < low_before
UNION ALL SELECT source_file, source_sheet, row_number, NULL, NULL, NULL, units FROM m
          WHERE returned AND (customer IS NULL OR invoice_date IS NULL)"""
RETURNING_CUSTOMERS_SQL = f"""
WITH c AS (SELECT DISTINCT strftime(invoice_date, '%Y-%m') AS ym, regexp_replace(customer_id, '\\.0$', '') AS customer
           FROM invoice_lines WHERE {_REGULAR} AND customer_id IS NOT NULL AND invoice_date IS NOT NULL),
     m AS (SELECT ym, count(*) AS customers FROM c GROUP BY ym)
SELECT f.ym AS first_month, l.ym AS later_month, f.customers,
       (SELECT count(*) FROM c a JOIN c b USING (customer) WHERE a.ym = f.ym AND b.ym = l.ym) AS returning
FROM m f JOIN m l ON f.ym < l.ym"""
NORMALIZE_SCHEMA_SQL = """
SELECT source_file, source_sheet, row_number, invoice AS invoice_no, stock_code, description, quantity,
       invoice_date, price, customer_id, country, received_at FROM invoice_lines"""
TIMESTAMP_TO_UTC_SQL = """
SELECT source_file, source_sheet, row_number, timezone('UTC', invoice_date) AS invoice_date FROM invoice_lines"""
MONTH_BUCKET_SQL = """
SELECT source_file, source_sheet, row_number, strftime(invoice_date, '%Y-%m') AS year_month FROM invoice_lines"""
ORDERED_HEAD_SQL = f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY source_file, source_sheet, row_number)::BIGINT AS position,
         source_file, source_sheet, row_number, price, country, quantity FROM ({_COMPLETE}))
WHERE position <= 500"""
MIN_ROWS_GUARD_SQL = f"SELECT count(*)::BIGINT AS rows, 1000::BIGINT AS min_rows, count(*) >= 1000 AS passed FROM ({_COMPLETE})"
ORDERED_HOLDOUT_SPLIT_SQL = f"""
SELECT row_number() OVER (ORDER BY source_file, source_sheet, row_number)::BIGINT AS position,
       source_file, source_sheet, row_number,
       row_number() OVER (ORDER BY source_file, source_sheet, row_number) > floor(count(*) OVER () * 0.8) AS is_holdout
FROM ({_COMPLETE})"""
