"""Customers who come back: overlaps between months, from set sketches that merge.

A sketch keeps a fixed number of hashed customers per month, whatever the number of lines. Up to that number of customers all
counts are exact; beyond it their usual error is the union's size over the square root of that number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import month_key
from ledgerlens.operators.history import customer_number

SKETCH_BITS = 14  # 16,384 customers: a usual error of 0.8% of the union


def returning_customers(lines: DataFrame, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """(first_month, later_month, customers, returning) for every pair of months in which known customers bought."""
    known = lines.where("customer_id is not null and invoice_date is not null")
    months = known.groupBy(month_key("invoice_date").alias("month")).agg(
        F.theta_sketch_agg(customer_number("customer_id"), sketch_bits).alias("buyers")).checkpoint()
    first = months.select(F.col("month").alias("first_month"), F.col("buyers").alias("first"))
    later = months.select(F.col("month").alias("later_month"), F.col("buyers").alias("later"))
    # One row per pair of calendar months.
    return first.join(later, F.col("first_month") < F.col("later_month")).select(
        "first_month", "later_month", F.theta_sketch_estimate("first").alias("customers"),
        F.theta_sketch_estimate(F.theta_intersection("first", "later")).alias("returning"))
