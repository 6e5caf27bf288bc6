"""The version that was the latest at a given time.

Saves are few and requests many, so the save log becomes a table of periods, cut at midnight, and requests look up the
period of their day. Requests stay where they are while that table is small enough to be sent to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def periods(log: DataFrame, kind: str, until: DataFrame) -> DataFrame:
    """(day, begin, end, version_id): which version of `kind` was the latest from `begin` until before `end`.

    The latest version is the save with the largest ``event_seq`` so far, even if a smaller one was stamped later. `until` is
    one row with the last time of interest. Periods that reach over midnight have one row for each day.
    """
    # One row per save, so these windows are as small as the log.
    by_time = Window.orderBy("created_at")
    saves = log.where(F.col("kind") == kind).groupBy("created_at").agg(
        F.max(F.struct("event_seq", "version_id")).alias("save"))
    latest = saves.withColumns({"latest": F.max("save").over(by_time), "next": F.lead("created_at").over(by_time)})
    open_end = F.col("until") + F.expr("interval 1 microsecond")
    spans = latest.crossJoin(F.broadcast(until.toDF("until"))).select(
        F.col("created_at").alias("from"), F.coalesce("next", F.greatest(open_end, "created_at")).alias("to"),
        "latest.version_id")
    days = F.explode(F.sequence(F.to_date("from"), F.to_date("to")))
    return spans.select(days.alias("day"), F.col("from").alias("begin"), F.col("to").alias("end"), "version_id")


def with_version_in_force(rows: DataFrame, log: DataFrame, kind: str, at: str) -> DataFrame:
    """Adds ``model_id``, the version of `kind` that was the latest at time `at`; null before the first save."""
    spans = periods(log, kind, rows.agg(F.max(at)))
    inside = (F.to_date(rows[at]) == spans["day"]) & (rows[at] >= spans["begin"]) & (rows[at] < spans["end"])
    return rows.join(spans, inside, "left").select(*[rows[name] for name in rows.columns], spans["version_id"].alias("model_id"))


def predict_in_force(requests: DataFrame, log: DataFrame, store: DataFrame, at: str = "requested_at") -> DataFrame:
    """(request_id, model_id, prediction) of each request by the model that was the latest when it was made.

    Countries the model never saw have no effect. Requests before the first model, without a usable price or whose model has
    no stored coefficients get no prediction.
    """
    asked = with_version_in_force(requests, log, "model", at)
    effects = store.select(F.col("model_id").alias("_model"), F.col("country").alias("_country"), "effect")
    shared = store.groupBy(F.col("model_id").alias("_id")).agg(F.max("slope").alias("slope"), F.max("intercept").alias("intercept"))
    joined = asked.join(shared, asked["model_id"] == shared["_id"], "left").join(
        effects, (asked["model_id"] == effects["_model"]) & (asked["country"] == effects["_country"]), "left")
    price = F.nanvl("price", F.lit(None).cast("double"))
    return joined.select("request_id", "model_id", (F.col("intercept") + F.col("slope") * price + F.coalesce(
        "effect", F.lit(0.0))).alias("prediction"))
