"""Matching returned units to the sales they cancel, oldest sale first.

For one customer and product, sold units wait in a queue and each return takes units from its front. Both sides then cover
the same axis of units: a sale covers the units sold up to it, a return the units matched up to it, and the two share units
where their stretches overlap. How many units were matched follows from running sums, so nothing is matched one by one.

A large customer may buy one product very often. Running sums are therefore taken within a day and then over the days, and
stretches are first compared by day, so no task needs all lines of a customer and product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import is_cancelled
from ledgerlens.operators.codes import split_by_codes
from ledgerlens.operators.history import customer_number
from ledgerlens.operators.prepare import POSITION
from ledgerlens.session import run_folder

PRODUCT = ["customer", "stock_code"]
DAY = [*PRODUCT, "day"]
MATCH_COLUMNS = ["return_file", "return_sheet", "return_row", "sale_file", "sale_sheet", "sale_row", "units"]


def _movements(lines: DataFrame) -> DataFrame:
    """Sales and returns with their number of units; other lines (no quantity, none sold, cancelled without minus) are left out."""
    returned = is_cancelled("invoice")
    moved = (returned & (F.col("quantity") < 0)) | (~returned & (F.col("quantity") > 0))
    return lines.where(moved).select(
        F.struct(*POSITION).alias("line"), returned.alias("returned"), F.abs("quantity").alias("units"),
        customer_number("customer_id").alias("customer"), "stock_code", "invoice_date",
        F.to_date("invoice_date").alias("day"))


def _on_the_unit_axis(moves: DataFrame) -> DataFrame:
    """The stretch (begin, end] of units that each sale sold or each return was matched to, and a return's `unmatched` units.

    With X the units sold less those returned so far, a return finds too few units exactly when X reaches a new low below 0.
    """
    change = F.when(F.col("returned"), -F.col("units")).otherwise(F.col("units"))
    sold = F.when(F.col("returned"), 0).otherwise(F.col("units"))
    in_order = Window.partitionBy(*DAY).orderBy("invoice_date", "returned", "line")
    upto = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    within = moves.withColumns({"x": F.sum(change).over(upto), "sold": F.sum(sold).over(upto)})
    within = within.withColumns({"low": F.min("x").over(upto), "low_before": F.min("x").over(before)})

    days = moves.groupBy(*DAY).agg(F.sum(change).alias("change"), F.sum(sold).alias("sold"))
    lows = within.groupBy(*DAY).agg(F.min("x").alias("low"))
    # One row per customer, product and day.
    earlier = Window.partitionBy(*PRODUCT).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    starts = days.join(lows, DAY).withColumns({
        "x0": F.coalesce(F.sum("change").over(earlier), F.lit(0)), "sold0": F.coalesce(F.sum("sold").over(earlier), F.lit(0))})
    starts = starts.withColumn("low0", F.least(F.lit(0), F.min(F.col("x0") + F.col("low")).over(earlier)))

    placed = within.join(starts.select(*DAY, "x0", "sold0", "low0"), DAY)
    lowest = F.least("low0", F.col("x0") + F.col("low"))
    unmatched = F.least("low0", F.col("x0") + F.col("low_before")) - lowest
    waiting = F.col("x0") + F.col("x") - lowest
    end = F.col("sold0") + F.col("sold") - F.when(F.col("returned"), waiting).otherwise(0)
    return placed.select(*DAY, "line", "returned", "units", end.alias("end"),
                         F.when(F.col("returned"), unmatched).otherwise(0).alias("unmatched")).withColumn(
        "begin", F.col("end") - F.col("units") + F.col("unmatched"))


def _shared_stretches(sales: DataFrame, returns: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, sale, returned, begin, end): the stretches that one of `sales` and one of `returns` share.

    Both have (keys, item, begin, end), where the stretches of one side do not overlap. Their ends cut the axis into pieces,
    and each piece belongs to the sale and to the return that end next.
    """
    def ends(side: DataFrame, sale: Column, returned: Column) -> DataFrame:
        return side.where("end > begin").select(*keys, "end", sale.alias("sale"), returned.alias("returned"))

    item = F.struct("item", "begin")
    cuts = ends(sales, item, F.lit(None)).unionByName(ends(returns, F.lit(None), item))
    backwards = Window.partitionBy(*keys).orderBy(F.desc("end"))
    upto = backwards.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pieces = cuts.select(*keys, "end", F.lead("end").over(backwards).alias("next"),
                         F.last("sale", ignorenulls=True).over(upto).alias("sale"),
                         F.last("returned", ignorenulls=True).over(upto).alias("returned"))
    begin = F.greatest("next", "sale.begin", "returned.begin")
    return pieces.where("sale is not null and returned is not null").select(
        *keys, F.col("sale.item").alias("sale"), F.col("returned.item").alias("returned"), begin.alias("begin"), "end").where(
        "end > begin")


def _clipped(lines: DataFrame, stretches: DataFrame, day: str) -> DataFrame:
    """The parts of lines that lie in stretches of their day."""
    line, part = lines.alias("line"), stretches.withColumnRenamed(day, "day").alias("part")
    same = [F.col(f"line.{name}") == F.col(f"part.{name}") for name in DAY]
    begin, end = (pick(F.col(f"line.{name}"), F.col(f"part.{name}")) for pick, name in ((F.greatest, "begin"), (F.least, "end")))
    other = "sold_on" if day == "returned_on" else "returned_on"
    return line.join(part, [*same, F.col("line.begin") < F.col("part.end"), F.col("part.begin") < F.col("line.end")]).select(
        *[F.col(f"line.{name}") for name in PRODUCT], F.col("line.day").alias(day), f"part.{other}",
        F.col("line.line").alias("item"), begin.alias("begin"), end.alias("end"))


def _of_returned_products(moves: DataFrame) -> DataFrame:
    """Movements of customers and products with a return, and a few others, which then match nothing."""
    product = F.xxhash64(*PRODUCT)
    return split_by_codes(moves, product, moves.where("returned").select(product.alias("code")))[1]


def match_returns(lines: DataFrame) -> DataFrame:
    """One row per return and sale that share units, and one with null sale columns for a return's units without a sale.

    Returns are cancellation lines with a negative quantity, sales all other lines with a positive one. A return takes
    units of the same customer and product that were sold no later than it, the oldest first; equal times go by file,
    sheet and row. Returns without a customer or date match nothing. `lines` must hold each spreadsheet row once.
    """
    spark = lines.sparkSession
    folder = run_folder(spark, "movements")
    _movements(lines).write.parquet(folder)
    moves = spark.read.parquet(folder)
    known = F.col("customer").isNotNull() & F.col("day").isNotNull()
    # Few products come back, so most sales end here.
    placed_folder = run_folder(spark, "unit-axis")
    _on_the_unit_axis(_of_returned_products(moves.where(known))).write.parquet(placed_folder)
    placed = spark.read.parquet(placed_folder)
    sales, returns = placed.where("not returned"), placed.where("returned")

    def by_day(side: DataFrame) -> DataFrame:
        return side.groupBy(*DAY).agg(F.min("begin").alias("begin"), F.max("end").alias("end")).select(
            *PRODUCT, F.col("day").alias("item"), "begin", "end")

    days = _shared_stretches(by_day(sales), by_day(returns), PRODUCT).select(
        *PRODUCT, F.col("sale").alias("sold_on"), F.col("returned").alias("returned_on"), "begin", "end")
    matched = _shared_stretches(_clipped(sales, days, "sold_on"), _clipped(returns, days, "returned_on"),
                                [*PRODUCT, "sold_on", "returned_on"])
    # A sale or return that reaches over several stretches of days has a piece in each.
    pairs = matched.groupBy("returned", "sale").agg(F.sum(F.col("end") - F.col("begin")).alias("units"))
    nowhere = F.lit(None).cast(moves.schema["line"].dataType)
    left = returns.where("unmatched > 0").select(F.col("line").alias("returned"), nowhere.alias("sale"),
                                                 F.col("unmatched").alias("units"))
    unknown = moves.where(~known & F.col("returned")).select(F.col("line").alias("returned"), nowhere.alias("sale"), "units")
    columns = [F.col(f"{side}.{name}") for side in ("returned", "sale") for name in POSITION]
    return pairs.unionByName(left).unionByName(unknown).select(
        *[column.alias(name) for column, name in zip(columns, MATCH_COLUMNS)], F.col("units").cast("bigint").alias("units"))


def net_of_returns(lines: DataFrame, matches: DataFrame) -> DataFrame:
    """Lines with each sale's quantity lowered by its ``returned_units``, which are 0 for lines that nobody sent back."""
    came_back = matches.where("sale_row is not null").groupBy(
        *[F.col(name).alias(f"_{own}") for name, own in zip(MATCH_COLUMNS[3:6], POSITION)]).agg(F.sum("units").alias("_units"))
    kept, touched = split_by_codes(lines, F.xxhash64(*POSITION), came_back.select(
        F.xxhash64(*[f"_{name}" for name in POSITION]).alias("code")))
    joined = touched.join(came_back, [touched[name] == came_back[f"_{name}"] for name in POSITION], "left")
    units = F.coalesce("_units", F.lit(0).cast("bigint"))
    lowered = joined.withColumn("quantity", F.col("quantity") - units).select(*lines.columns, units.alias("returned_units"))
    return kept.withColumn("returned_units", F.lit(0).cast("bigint")).unionByName(lowered)
