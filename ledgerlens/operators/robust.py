"""The demand model fitted so that a few extreme quantities barely move it.

``quantity ~ level(country) + slope * price`` minimises the sum of ``sqrt(1 + (r / scale)²) - 1`` over the errors r: squares for
small errors, plain amounts for large ones. Every step is a weighted regression whose weights follow from the errors before
it, by one grouped aggregate. Levels stay a table; only the slope and the total loss pass through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import run_folder

SCALE = 10.0
CLOSE = 1e-8  # largest change of a level or the slope, relative to 1 plus its size, at which the fit ends


def _sums(points: DataFrame, levels: DataFrame, slope: float, scale: float) -> DataFrame:
    """Per country: its level, its loss, the gradient and two kinds of weights, each also times price."""
    x, n = F.col("price"), F.col("n")
    error = F.col("quantity") - F.col("level") - F.lit(slope) * x
    spread = F.sqrt(1 + F.pow(error / scale, 2))
    pull = n * error / spread
    # `full` weights bound the loss from above, so their steps never raise it; `near` weights are its curvature, and their
    # steps end the search quickly once it is near the minimum.
    weights = {"full": n / spread, "near": n / F.pow(spread, 3)}
    terms = {"loss": n * (spread - 1), "g": pull, "gx": pull * x}
    for kind, weight in weights.items():
        terms |= {kind: weight, f"{kind}_x": weight * x, f"{kind}_xx": weight * x * x}
    return points.join(levels, "country").groupBy("country").agg(
        F.first("level").alias("level"), F.first("moved").alias("moved"),
        *[F.sum(term).alias(name) for name, term in terms.items()])


def _slope_change(kind: str) -> Column:
    """The common slope's step with every country's level moving along; null where no country's price varies."""
    w, wx, wxx = F.col(kind), F.col(f"{kind}_x"), F.col(f"{kind}_xx")
    return F.try_divide(F.sum(F.col("gx") - wx * F.col("g") / w), F.sum(wxx - wx * wx / w))


def robust_fit(complete: DataFrame, scale: float = SCALE, most_steps: int = 200) -> DataFrame:
    """(country, rows, level, slope) of the fit on lines with ``price``, ``country`` and ``quantity``.

    Without any country that has two different prices the slope is 0. No lines, no rows.
    """
    spark = complete.sparkSession
    folder = run_folder(spark, "robust-fit")
    # Equal lines fold to one row, so every step reads distinct prices and quantities, not lines.
    complete.groupBy("country", "price", "quantity").agg(F.count(F.lit(1)).alias("n")).write.parquet(folder)
    points = spark.read.parquet(folder)
    countries = points.groupBy("country").agg(
        F.sum("n").alias("rows"), F.expr("percentile(quantity, 0.5, n)").alias("level"),
        (F.min("price") < F.max("price")).alias("varies")).checkpoint()
    varies = countries.agg(F.max("varies")).first()[0]
    levels, slope = countries.select("country", "level", F.lit(0.0).alias("moved")), 0.0
    kept, lowest, change, kind = None, None, 0.0, "start"
    for _ in range(most_steps):
        sums = _sums(points, levels, slope, scale).checkpoint()
        total = sums.agg(F.sum("loss").alias("loss"), F.max("moved").alias("moved"), _slope_change("near").alias("near"),
                         _slope_change("full").alias("full")).first()
        if total["loss"] is None:
            break
        if kind == "near" and total["loss"] > lowest * (1 + 1e-12):  # too far from the minimum for this step
            slope, kind = slope - change, "full"
            sums, total = kept
        else:
            if kind == "near" and max(total["moved"], abs(change) / (1 + abs(slope))) <= CLOSE:
                break
            kind = "near"
        kept, lowest = (sums, total), total["loss"]
        change = total[kind] if varies else 0.0
        slope += change
        step = (F.col("g") - F.lit(change) * F.col(f"{kind}_x")) / F.col(kind)
        levels = sums.select("country", (F.col("level") + step).alias("level"),
                             (F.abs(step) / (1 + F.abs("level"))).alias("moved"))
    else:
        raise ValueError(f"the fit did not end within {most_steps} steps")
    return countries.select("country", "rows").join(levels, "country").select(
        "country", "rows", "level", F.lit(slope).alias("slope"))
