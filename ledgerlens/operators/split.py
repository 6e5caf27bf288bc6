"""Positional operations on lines in export order: head, size guard and the ordered head/holdout split.

Export order is (source_file, source_sheet, row_number); rows that share that position are identical copies and
interchangeable. Nothing sorts the table: lines are counted per bucket of ``bucket_rows`` spreadsheet rows, and a
running sum over that small table tells at which position each bucket starts.

* Scores and fits on the head or the holdout only need the line at the boundary (:func:`last_head_line`). It is looked
  up inside its bucket, and every other line is told apart by comparing it with that one, so no line moves.
* :func:`ordered_holdout_split` returns every line with its position, so there the lines are ranked within buckets.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from ledgerlens.operators.prepare import POSITION
from ledgerlens.session import shared_folder

VALUES = ["price", "country", "quantity"]
BUCKET = ["source_file", "source_sheet", "_bucket"]
BUCKET_ROWS = 1 << 16
EXPAND_CHUNK = 1 << 16


def _bucketed(complete: DataFrame, bucket_rows: int) -> DataFrame:
    return complete.withColumn("_bucket", F.floor(F.col("row_number") / F.lit(bucket_rows)))


def bucket_offsets(complete: DataFrame, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Per bucket its number of lines ``_size`` and the number of lines before it, ``_offset``."""
    sizes = _bucketed(complete, bucket_rows).groupBy(*BUCKET).agg(F.count(F.lit(1)).alias("_size"))
    return prefix_offsets(sizes, BUCKET, "_size")


def head_size(offsets: DataFrame, fraction: float) -> int:
    """How many lines the head has: floor(lines * fraction)."""
    lines = offsets.agg(F.max(F.col("_offset") + F.col("_size")).alias("n")).collect()[0]["n"] or 0
    return math.floor(lines * fraction)


def last_head_line(complete: DataFrame, fraction: float = 0.8, bucket_rows: int = BUCKET_ROWS) -> Row | None:
    """The line at which the head ends, with ``head_copies``, the number of its copies that are in the head.

    None when the head is empty. Only the one bucket that holds the boundary is ranked.
    """
    offsets = bucket_offsets(complete, bucket_rows)
    size = head_size(offsets, fraction)
    if size == 0:
        return None
    bucket = offsets.where((F.col("_offset") < size) & (F.col("_offset") + F.col("_size") >= size)).collect()[0]
    first_row = bucket["_bucket"] * bucket_rows
    inside = complete.where((F.col("source_file") == bucket["source_file"])
                            & (F.col("source_sheet") == bucket["source_sheet"])
                            & F.col("row_number").between(first_row, first_row + bucket_rows - 1))
    copies = inside.groupBy(*POSITION, *VALUES).agg(F.count(F.lit(1)).alias("copies"))
    # One bucket: the window sees at most bucket_rows spreadsheet rows.
    so_far = Window.orderBy(*POSITION, *VALUES).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    beyond = F.sum("copies").over(so_far) + F.lit(bucket["_offset"] - size)
    return (copies.withColumn("_beyond", beyond).where("_beyond >= 0").orderBy("_beyond").limit(1)
            .select(*POSITION, *VALUES, (F.col("copies") - F.col("_beyond")).alias("head_copies")).collect()[0])


def split_part(complete: DataFrame, last: Row | None) -> Column:
    """'head' or 'holdout' for each line, and 'boundary' for the copies of the line at which the head ends."""
    if last is None:
        return F.lit("holdout")
    names = POSITION + VALUES
    line = F.struct(*names)
    end = F.struct(*(F.lit(last[name]).cast(complete.schema[name].dataType).alias(name) for name in names))
    return F.when(line < end, "head").when(line == end, "boundary").otherwise("holdout")


def prefix_offsets(sizes: DataFrame, keys: list[str], size: str) -> DataFrame:
    """Adds ``_offset`` to each key and its size: the sum of ``size`` over all keys ordered before it (an exclusive running sum).

    Distributed: the table is range-partitioned by the keys and materialised in the shared checkpoint folder (so
    the sampled range bounds cannot change between the two reads below), each partition takes its own running sum,
    and only one total per partition meets in a single ordered pass.
    """
    spark = sizes.sparkSession
    shared_folder(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = sizes.repartitionByRange(parts, *keys).withColumn("_pid", F.spark_partition_id()).checkpoint()
    within = Window.partitionBy("_pid").orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.coalesce(F.sum(size).over(within), F.lit(0)))
    totals = ranged.groupBy("_pid").agg(F.sum(size).alias("_total"))
    # One row per range partition.
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    base = totals.select("_pid", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_base"))
    return local.join(F.broadcast(base), "_pid").select(
        *keys, size, (F.col("_base") + F.col("_local")).alias("_offset"))


def ordered_holdout_split(complete: DataFrame, fraction: float = 0.8, bucket_rows: int = BUCKET_ROWS,
                          chunk: int = EXPAND_CHUNK) -> DataFrame:
    """Lines in export order with their 1-based position and whether they fall in the last ``1 - fraction``.

    Copies of a line are one row with a count until the end. They are then expanded in chunks that are spread over
    tasks, so no task writes all copies of a line that landed very often.
    """
    offsets = bucket_offsets(complete, bucket_rows)
    size = head_size(offsets, fraction)
    copies = _bucketed(complete, bucket_rows).groupBy(*BUCKET, "row_number").agg(F.count(F.lit(1)).alias("copies"))
    in_bucket = Window.partitionBy(*BUCKET).orderBy("row_number").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (copies.withColumn("_end", F.sum("copies").over(in_bucket)).join(offsets, BUCKET)
              .withColumn("_last", F.col("_offset") + F.col("_end"))
              .withColumn("_first", F.col("_last") - F.col("copies") + 1))
    chunks = (placed.select(*POSITION, "_last", F.explode(F.sequence("_first", "_last", F.lit(chunk).cast("bigint"))).alias("_from"))
              .repartition(*POSITION, "_from"))
    position = F.explode(F.sequence("_from", F.least("_last", F.col("_from") + F.lit(chunk - 1))))
    return (chunks.select(position.alias("position"), *POSITION)
            .withColumn("is_holdout", F.col("position") > F.lit(size)))


def ordered_head(complete: DataFrame, n: int = 500) -> DataFrame:
    """The first ``n`` lines in export order with their 1-based position.

    Planned as a top-k: each task keeps its best ``n`` rows and one task merges them, so no full sort happens.
    """
    top = complete.orderBy(*POSITION, *VALUES).limit(n)
    # The window runs over the n rows of the top-k only.
    rank = Window.orderBy(*POSITION, *VALUES)
    return top.select(F.row_number().over(rank).cast("bigint").alias("position"), *POSITION, *VALUES)


def min_rows_guard(complete: DataFrame, min_rows: int = 1000) -> DataFrame:
    """One row: the number of lines, the minimum and whether training may go ahead (exactly ``min_rows`` passes)."""
    return complete.agg(F.count(F.lit(1)).alias("rows")).select(
        "rows", F.lit(min_rows).cast("bigint").alias("min_rows"), (F.col("rows") >= min_rows).alias("passed"))
