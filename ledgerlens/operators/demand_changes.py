"""Months in which a product's demand moved to a lasting new level.

A product's monthly series is cut into runs of some months each, so that squared deviations from the runs' means plus a
penalty per cut are as small as possible. The best cuts up to a month follow from the best cuts up to earlier months. A
series has one entry per calendar month, so all of this happens inside one row per product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHORTEST_RUN = 3
FIRST, MONTHS = "2009-12", 24


def _month(first: str) -> Column:
    start = F.to_date(F.lit(f"{first}-01"))
    return (F.year("invoice_date") - F.year(start)) * 12 + F.month("invoice_date") - F.month(start)


def sold_in(lines: DataFrame, first: str, months: int) -> DataFrame:
    """Lines with a positive quantity in `months` calendar months from `first` ('YYYY-MM') on."""
    return lines.where((F.col("quantity") > 0) & _month(first).between(0, months - 1))


def monthly_units(lines: DataFrame, first: str, months: int) -> DataFrame:
    """(stock_code, series): units sold in each of `months` calendar months from `first` ('YYYY-MM') on."""
    sold = sold_in(lines, first, months).select("stock_code", _month(first).alias("month"), "quantity")
    # At most one row per product and month, so the list is as short as the series.
    units = sold.groupBy("stock_code", "month").agg(F.sum("quantity").alias("units")).groupBy("stock_code").agg(
        F.map_from_entries(F.collect_list(F.struct("month", "units"))).alias("units"))
    series = F.transform(F.sequence(F.lit(0), F.lit(months - 1)), lambda at: F.coalesce(F.col("units")[at], F.lit(0)).cast("double"))
    return units.select("stock_code", series.alias("series"))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _running(values: Column) -> Column:
    """Sums of the first 0, 1, 2, ... values."""
    return F.transform(F.sequence(F.lit(0), F.size(values)), lambda upto: _total(F.slice(values, F.lit(1), upto)))


def best_cuts(series: DataFrame, shortest: int = SHORTEST_RUN) -> DataFrame:
    """Adds `best`: the least ``cost``, its number of ``cuts`` and the positions at which its runs ``start``.

    Each cut costs the series' mean squared change from month to month, times the logarithm of its length. Among equal
    costs the fewest cuts win.
    """
    length = F.size("series")
    changes = F.transform(F.sequence(F.lit(1), length - 1), lambda at: F.pow(F.col("series")[at] - F.col("series")[at - 1], F.lit(2)))
    # Sums are taken around the mean, which keeps their digits.
    centred = F.transform("series", lambda value: value - F.col("mean"))
    staged = (series.withColumns({"mean": _total(F.col("series")) / length, "penalty": F.log(length) * _total(changes) / (length - 1)})
              .withColumn("centred", centred)
              .withColumns({"sums": _running(F.col("centred")),
                            "squares": _running(F.transform("centred", lambda value: value * value))}))

    def option(begin: Column, end: Column, before: Column) -> Column:
        """The best cuts before `begin`, followed by one run up to `end`."""
        total = F.col("sums")[end] - F.col("sums")[begin]
        spread = F.greatest(F.lit(0.0), F.col("squares")[end] - F.col("squares")[begin] - total * total / (end - begin))
        first = begin == 0
        return F.struct((before["cost"] + spread + F.when(first, 0.0).otherwise(F.col("penalty"))).alias("cost"),
                        (before["cuts"] + F.when(first, 0).otherwise(1)).alias("cuts"),
                        F.concat(before["starts"], F.array(begin)).alias("starts"))

    def extended(best: Column, end: Column) -> Column:
        """`best` holds the best cuts of the first 0, 1, 2, ... months; null where these are too few for a run."""
        options = F.transform(F.sequence(F.lit(0), end - shortest), lambda begin: F.when(
            best[begin].isNotNull(), option(begin, end, best[begin])))
        return F.concat(best, F.array(F.when(end >= shortest, F.array_min(options))))

    kind = "struct<cost: double, cuts: int, starts: array<int>>"
    nothing = F.array(F.struct(F.lit(0.0), F.lit(0), F.array().cast("array<int>")).cast(kind))
    best = F.aggregate(F.sequence(F.lit(1), length), nothing.cast(f"array<{kind}>"),
                       lambda best, end: extended(best, end).cast(f"array<{kind}>"))
    return staged.select(*series.columns, best[length].alias("best"))


def demand_changes(lines: DataFrame, first: str = FIRST, months: int = MONTHS, shortest: int = SHORTEST_RUN) -> DataFrame:
    """(stock_code, changes, change_months, cost) for every product sold in the given months."""
    found = best_cuts(monthly_units(lines, first, months), shortest)
    name = F.transform(F.slice("best.starts", F.lit(2), F.col("best.cuts")), lambda at: F.date_format(
        F.add_months(F.to_date(F.lit(f"{first}-01")), at), "yyyy-MM"))
    return found.select("stock_code", F.col("best.cuts").alias("changes"), name.alias("change_months"), "best.cost")
