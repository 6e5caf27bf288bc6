"""Structured Streaming jobs: landed lines, archives and scoring requests processed as they arrive.

Sources are folders that files land in (Parquet with a declared schema); every query keeps its progress in a
checkpoint folder, so a stopped job resumes where it left off with no row lost or counted twice.

* Appending jobs (snapshot rows, archive rows, predictions) write through Spark's file sink, whose commit log makes
  the output exactly-once. Deduplicated lines are compared with those appended before, and written in one folder per batch id.
* Monitoring jobs keep their aggregates in the state store. No watermark is set: late lines must still count in
  their invoice month, and the state is bounded by the calendar (one entry per month, or per month and checked
  value) rather than by the number of lines. Each trigger writes only the groups that changed, to a folder named by
  its batch id; readers take the newest value of every group.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.functions import is_regular, month_key, wall_clock_as_utc
from ledgerlens.operators import checks, codes, model, prepare
from ledgerlens.session import complete_copies, path_exists
from ledgerlens.sources import workbooks

LINE_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("source_sheet", T.StringType()),
    T.StructField("row_number", T.LongType()),
    T.StructField("invoice", T.StringType()),
    T.StructField("stock_code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("invoice_date", T.TimestampNTZType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])
REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("country", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])
ARCHIVE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])


def landed(spark: SparkSession, folder: str, schema: T.StructType, files_per_trigger: int = 64) -> DataFrame:
    """A stream of the Parquet files landing in ``folder``, oldest first, a bounded number per micro-batch."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
            .option("latestFirst", "false").parquet(folder))


# ---------------------------------------------------------------------------------------------------------------
# Results of monitoring jobs, stored as changes

WHOLE_EVERY = 64  # micro-batches from one whole result to the next; readers merge at most this many


def _stored(spark: SparkSession, out: str) -> list[str]:
    """The newest whole result under ``out``, if any, and the changes written after it."""
    def number(path: str) -> str:
        return path.rpartition("-")[2].partition(".")[0]

    whole = complete_copies(spark, f"{out}/whole-*")[-1:]
    return whole + [path for path in complete_copies(spark, f"{out}/changes-*") if not whole or number(path) > number(whole[0])]


def _newest(groups: DataFrame) -> DataFrame:
    return groups.groupBy("key").agg(F.max_by("value", "batch").alias("value"), F.max("batch").alias("batch"))


def _write_changes(changed: DataFrame, keys: tuple[str, ...], batch_id: int, out: str) -> None:
    """Write the groups that a micro-batch changed, and now and then all groups; a replayed batch finds its copy and skips."""
    spark = changed.sparkSession
    is_whole = batch_id % WHOLE_EVERY == WHOLE_EVERY - 1
    path = f"{out}/{'whole' if is_whole else 'changes'}-{batch_id:012d}"
    if complete_copies(spark, path):
        return
    groups = changed.select(F.struct(*keys).alias("key"), F.struct(*[c for c in changed.columns if c not in keys]).alias("value"),
                            F.lit(batch_id).cast("long").alias("batch"))
    if is_whole and (earlier := _stored(spark, out)):
        groups = _newest(spark.read.parquet(*earlier).unionByName(groups))
    if path_exists(spark, path):
        path = f"{path}.{uuid.uuid4().hex[:8]}"
    groups.write.parquet(path)


def latest_result(spark: SparkSession, out: str) -> DataFrame:
    """All groups of a monitoring query as they were last written."""
    stored = _stored(spark, out)
    if not stored:
        raise FileNotFoundError(f"no complete result under {out}")
    return _newest(spark.read.parquet(*stored)).select("key.*", "value.*")


def _monitoring_query(aggregated: DataFrame, keys: tuple[str, ...], out: str, checkpoint: str, name: str,
                      available_now: bool) -> StreamingQuery:
    writer = (aggregated.writeStream.outputMode("update").queryName(name)
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: _write_changes(df, keys, batch_id, out)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# ---------------------------------------------------------------------------------------------------------------
# Monitoring


def late_arrival_counts(lines: DataFrame, lateness_hours: float = 24.0) -> DataFrame:
    """Per invoice month: all lines, lines landed more than ``lateness_hours`` after their invoice time, and the
    largest delay in hours (null for lines without a date)."""
    delay_us = F.unix_micros("received_at") - F.unix_micros(wall_clock_as_utc("invoice_date"))
    return lines.groupBy(month_key("invoice_date").alias("year_month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(delay_us > F.lit(int(lateness_hours * 3_600_000_000))).alias("late_lines"),
        F.max(delay_us / F.lit(3_600_000_000.0)).alias("max_delay_hours"))


def start_late_arrival_report(lines: DataFrame, out: str, checkpoint: str,
                              available_now: bool = False) -> StreamingQuery:
    return _monitoring_query(late_arrival_counts(lines), ("year_month",), out, checkpoint, "late_arrival_report", available_now)


def monthly_null_counts(lines: DataFrame) -> DataFrame:
    """Per invoice month, regular lines and those without a description."""
    return lines.where(is_regular("invoice")).groupBy(month_key("invoice_date").alias("year_month")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("description").isNull()).alias("missing"))


def null_rate_verdicts(counts: DataFrame, limit: float = 0.05) -> DataFrame:
    observed = F.col("missing").cast("double") / F.col("lines")
    return counts.select("year_month", F.col("lines").cast("bigint"), observed.alias("observed"),
                         (observed > F.lit(limit)).alias("is_violation"))


def start_monthly_null_rate(lines: DataFrame, out: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    return _monitoring_query(monthly_null_counts(lines), ("year_month",), out, checkpoint, "monthly_null_rate", available_now)


def start_quality_counts(lines: DataFrame, out: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Keep the counted check projection of everything landed (see ``checks.check_counts``) in streaming state."""
    counts = checks.check_counts(checks.check_projection(lines))
    return _monitoring_query(counts, tuple(checks.CHECK_COLUMNS), out, checkpoint, "quality_counts", available_now)


def quality_report(counts: DataFrame) -> DataFrame:
    """The seventeen-check report over the lines summarised by a counted projection."""
    return checks.report(counts, weight="copies")


# ---------------------------------------------------------------------------------------------------------------
# Appending jobs


def _append(df: DataFrame, out: str, checkpoint: str, name: str, available_now: bool,
            partition_by: tuple[str, ...] = ()) -> StreamingQuery:
    writer = (df.writeStream.format("parquet").outputMode("append").queryName(name)
              .option("checkpointLocation", checkpoint))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(out)


def start_lines_to_snapshot(lines: DataFrame, out: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Normalise landed lines and append them to a snapshot table partitioned by month."""
    return _append(prepare.normalize_lines(lines), out, checkpoint, "lines_to_snapshot", available_now,
                   ("year_month",))


def _append_new_lines(landed_lines: DataFrame, batch_id: int, out: str, copies_within: str) -> None:
    """Write the lines of a micro-batch that were not appended lately, each once; a replayed batch finds its copy and skips."""
    spark = landed_lines.sparkSession
    path = f"{out}/lines-{batch_id:012d}"
    if complete_copies(spark, path):
        return
    since = spark.range(1).select(F.unix_millis(F.current_timestamp() - F.expr(f"INTERVAL '{copies_within}'"))).first()[0]
    code = F.xxhash64(*prepare.POSITION)
    places = landed_lines.select(*prepare.POSITION)
    earlier = complete_copies(spark, f"{out}/lines-*", since)
    appended = spark.read.schema(places.schema).parquet(*earlier) if earlier else places.limit(0)
    # Few lines land twice, so only those whose code occurs again are compared; all others pass without a shuffle.
    again = codes.repeated(places.unionByName(appended).select(code.alias("code")))
    single, several = codes.split_by_codes(landed_lines, code, again)
    _, known = codes.split_by_codes(appended, code, again)
    several, known = several.dropDuplicates(prepare.POSITION).alias("several"), known.alias("known")
    same = [F.col(f"several.{name}").eqNullSafe(F.col(f"known.{name}")) for name in prepare.POSITION]
    if path_exists(spark, path):
        path = f"{path}.{uuid.uuid4().hex[:8]}"
    single.unionByName(several.join(known, same, "left_anti")).write.parquet(path)


def start_deduplicated_lines(lines: DataFrame, out: str, checkpoint: str, available_now: bool = False,
                             copies_within: str = "7 days") -> StreamingQuery:
    """Append landed lines, each spreadsheet row once; read them with ``read_appended``.

    A row is remembered for ``copies_within`` after it was appended, by the clock of the stream rather than by a time in the row.
    So a line is never taken for too late, however old its dates are. The appended lines themselves are the memory: no other
    state is kept, and executors hold none of it between micro-batches.
    """
    writer = (lines.writeStream.queryName("deduplicated_lines").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: _append_new_lines(df, batch_id, out, copies_within)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_archive_ingest(archives: DataFrame, out: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Decode each landed archive's yearly sheets once and append the normalised rows to the snapshot table."""
    rows = prepare.normalize_lines(workbooks.read_workbooks(archives))
    return _append(rows, out, checkpoint, "archive_ingest", available_now, ("year_month",))


def start_scoring(requests: DataFrame, coefficients: DataFrame, model_id: str, out: str, checkpoint: str,
                  available_now: bool = False) -> StreamingQuery:
    """Score requests as they land with one fixed model and append the predictions."""
    scored = model.predict(requests, coefficients).select(
        "request_id", F.lit(model_id).alias("model_id"), "prediction")
    return _append(scored, out, checkpoint, "scoring", available_now)


def read_appended(spark: SparkSession, out: str, schema: T.StructType | None = None) -> DataFrame:
    """Rows committed by an appending query; files of unfinished batches are hidden.

    Without a schema there must be at least one row.
    """
    batches = complete_copies(spark, f"{out}/lines-*")
    return (spark.read.schema(schema) if schema else spark.read).parquet(*batches or [out])
