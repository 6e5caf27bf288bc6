"""Drift of a whole distribution: the Kolmogorov-Smirnov distance of each month from a reference month.

Lines fold to counts per month and price first. Shares of lines up to a price are running sums over these counts, taken range
by range on all tasks, so neither the lines nor the prices of a month are sorted in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import month_key, nan_to_null
from ledgerlens.operators.split import prefix_offsets
from ledgerlens.session import shared_folder


def distribution_drift(lines: DataFrame, value: str = "price", date: str = "invoice_date", reference: str = "2010-01",
                       tolerance: float = 0.15) -> DataFrame:
    """(year_month, prices, distance, is_violation): the largest gap between the shares of prices up to any one price.

    Null and NaN prices are left out of both shares; without any price in the month or in the reference month there is no
    distance and no violation. Lines without a date form a month of their own.
    """
    shared_folder(lines.sparkSession)
    counts = lines.groupBy(month_key(date).alias("year_month"), nan_to_null(value).alias("value")).agg(
        F.count(F.lit(1)).alias("n")).checkpoint()
    known = counts.where("value is not null")
    months = counts.groupBy("year_month").agg(F.sum(F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)).alias("prices"))

    # Between two prices of a month only the reference's share grows, so the gap is largest at or just below one of them.
    below = prefix_offsets(known, ["year_month", "value"], "n")
    starts = below.groupBy("year_month").agg(F.min("_offset").alias("start"), F.sum("n").alias("total"))
    own = below.alias("own").join(starts.alias("month"), F.col("own.year_month").eqNullSafe(F.col("month.year_month"))).select(
        "own.year_month", "value", ((F.col("_offset") - F.col("start")) / F.col("total")).alias("below"),
        ((F.col("_offset") - F.col("start") + F.col("n")) / F.col("total")).alias("upto"))
    in_reference = F.when(F.col("year_month") == reference, F.col("n")).otherwise(0)
    base = prefix_offsets(known.groupBy("value").agg(F.sum(in_reference).alias("m")), ["value"], "m")
    size = known.where(F.col("year_month") == reference).agg(F.sum("n").alias("size"))
    gaps = own.join(base, "value").crossJoin(F.broadcast(size)).groupBy("year_month").agg(F.max(F.greatest(
        F.abs(F.col("below") - F.col("_offset") / F.col("size")),
        F.abs(F.col("upto") - (F.col("_offset") + F.col("m")) / F.col("size")))).alias("distance"))
    return months.alias("month").join(gaps.alias("gap"), F.col("month.year_month").eqNullSafe(F.col("gap.year_month")), "left").select(
        "month.year_month", "prices", "distance", F.coalesce(F.col("distance") > tolerance, F.lit(False)).alias("is_violation"))
