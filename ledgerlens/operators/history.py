"""A demand model that also knows how much a customer ordered before.

Lines are folded to one row per part, country, customer and minute first, because all lines of an order share these and
hence the customer's history. Everything later reads that much smaller table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators import model

ORDER = ["part", "country", "customer", "invoice_date"]


def customer_number(value: Column | str) -> Column:
    """The customer number without the '.0' that some exports append."""
    return F.regexp_replace(value, r"\.0\z", "")


def order_moments(parted: DataFrame, boundary_head_copies: int = 0) -> DataFrame:
    """Moments per order of lines labelled by ``split.split_part``, with the customer's ``history``."""
    return with_history(model.share_boundary(model.moments(parted, ORDER), boundary_head_copies))


def with_history(orders: DataFrame) -> DataFrame:
    """Adds ``history``: the mean quantity of the customer's lines with an earlier date; 0 if none or if either is null."""
    known = orders.where("customer is not null and invoice_date is not null")
    moments = known.groupBy("customer", "invoice_date").agg(
        F.sum("n").alias("lines"), F.sum(F.col("n") * F.col("my")).alias("units"))
    # A customer has at most one row per minute here, however many lines they have.
    before = Window.partitionBy("customer").orderBy("invoice_date").rowsBetween(Window.unboundedPreceding, -1)
    past = moments.select("customer", "invoice_date",
                          (F.sum("units").over(before) / F.sum("lines").over(before)).alias("history"))
    return orders.join(past, ["customer", "invoice_date"], "left").fillna(0.0, ["history"])


def merged(orders: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The moments of :func:`model.moments` per group of orders, and those of the history: mh, shh, sxh and shy.

    Plain sums that every task can begin on its own, so a country with most orders needs no task to itself. They are
    taken around the overall means, which keeps their digits; whole numbers, so that equal quantities leave no rounding noise.
    """
    n = F.col("n")
    centre = orders.agg(*(F.coalesce(F.round(F.sum(n * F.col(mean)) / F.sum(n)), F.lit(0.0))
                          for mean in ("mx", "my", "history"))).first()
    x, y, h = (F.col(mean) - F.lit(at) for mean, at in zip(("mx", "my", "history"), centre))
    sums = orders.groupBy(*keys).agg(
        F.sum(n).alias("n"), F.sum(n * x).alias("x"), F.sum(n * y).alias("y"), F.sum(n * h).alias("h"),
        F.sum(F.col("sxx") + n * x * x).alias("xx"), F.sum(F.col("sxy") + n * x * y).alias("xy"),
        F.sum(F.col("syy") + n * y * y).alias("yy"), F.sum(n * h * h).alias("hh"), F.sum(n * x * h).alias("xh"),
        F.sum(n * h * y).alias("hy"), F.min("lo").alias("lo"), F.max("hi").alias("hi"))

    def centred(one: str, other: str) -> Column:
        return F.col(one + other) - F.col(one) * F.col(other) / n

    return sums.select(
        *keys, "n", (F.col("x") / n + centre[0]).alias("mx"), (F.col("y") / n + centre[1]).alias("my"),
        (F.col("h") / n + centre[2]).alias("mh"), centred("x", "x").alias("sxx"), centred("x", "y").alias("sxy"),
        centred("y", "y").alias("syy"), centred("h", "h").alias("shh"), centred("x", "h").alias("sxh"),
        centred("h", "y").alias("shy"), "lo", "hi")


def slopes(m: DataFrame) -> DataFrame:
    """One row: the least-squares slopes ``by_price`` and ``by_history`` within countries.

    The history's slope comes from what prices leave unexplained. A constant price, and a history that follows from the
    price, get slope 0; every least-squares solution predicts the same for the lines it was fitted to.
    """
    whole = m.agg(*(F.sum(name).alias(name) for name in ("sxx", "sxy", "sxh", "shh", "shy")),
                  F.max(F.col("hi") > F.col("lo")).alias("varies"))
    per_price = F.when(F.col("varies") & (F.col("sxx") > 0), 1 / F.col("sxx")).otherwise(0.0)
    left = F.col("shh") - F.col("sxh") * F.col("sxh") * per_price
    by_history = F.when(left > 1e-9 * F.col("shh"), (F.col("shy") - F.col("sxh") * F.col("sxy") * per_price) / left)
    return whole.withColumn("by_history", F.coalesce(by_history, F.lit(0.0))).select(
        ((F.col("sxy") - F.col("by_history") * F.col("sxh")) * per_price).alias("by_price"), "by_history")


def squared_error(train: DataFrame, test: DataFrame) -> DataFrame:
    """One row ``ss_res``: squared errors on ``test`` of the model fitted to ``train``, which has all its countries."""
    means = train.select("country", *(F.col(name).alias(f"_{name}") for name in ("mx", "my", "mh")))
    b, g = F.col("by_price"), F.col("by_history")
    gap = F.col("my") - F.col("_my") - b * (F.col("mx") - F.col("_mx")) - g * (F.col("mh") - F.col("_mh"))
    error = (F.col("syy") + b * b * F.col("sxx") + g * g * F.col("shh") + 2 * b * g * F.col("sxh")
             - 2 * b * F.col("sxy") - 2 * g * F.col("shy") + F.col("n") * gap * gap)
    return (test.join(means, "country").crossJoin(F.broadcast(slopes(train)))
            .agg(F.sum(F.greatest(F.lit(0.0), error)).alias("ss_res")))


def compare_with_history(orders: DataFrame) -> DataFrame:
    """One row: holdout scores of the plain model, of the one with history, and of the head's mean.

    Both models are fitted to all lines, the holdout included. ``passed``: the history makes the model at least as good as
    the mean.
    """
    train, parts = merged(orders, ["country"]), merged(orders, ["part", "country"])
    head, holdout = model.part_moments(parts, "head"), model.part_moments(parts, "holdout")
    total = model.merge_moments(holdout, []).select(F.col("syy").alias("ss_tot"))
    with_it = squared_error(train, holdout).crossJoin(total).select(
        model.r2(F.col("ss_res"), F.col("ss_tot")).alias("history_r2"))
    plain = model.validate(head, holdout, model.fit_from_moments(train))
    return plain.crossJoin(with_it).select(
        "test_rows", F.col("model_r2").alias("plain_r2"), "history_r2", "baseline_r2",
        F.coalesce(F.col("history_r2") >= F.col("baseline_r2"), F.lit(False)).alias("passed"))
