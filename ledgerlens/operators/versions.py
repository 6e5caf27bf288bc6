"""Content-addressed snapshots and the version catalog.

A *catalog* is an append-only Parquet table with one row per save (the schema of the save log below). Saving a
dataset or a model appends a row; the latest version of a kind is the row with the largest ``event_seq``, so saving
known content again moves ``latest`` back to it without writing data twice.

Content ids are computed from the rows, not from file bytes (which vary with partitioning): every row gets two 64-bit
hashes of its values and of which of them are null, and slices of these hashes are summed. Sums are order-free and do
not cancel repeated rows, so the id depends on the multiset of rows only, and the whole computation is one partial
aggregate per task plus a one-row merge.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.session import complete_copies, path_exists

CATALOG_SCHEMA = T.StructType([
    T.StructField("event_seq", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("version_id", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("rows", T.LongType()),
    T.StructField("columns", T.ArrayType(T.StringType())),
    T.StructField("source_url", T.StringType()),
    T.StructField("training_rows", T.LongType()),
    T.StructField("input_schema", T.ArrayType(T.StructType([T.StructField("name", T.StringType()),
                                                            T.StructField("type", T.StringType())]))),
    T.StructField("output_schema", T.ArrayType(T.StructType([T.StructField("name", T.StringType()),
                                                             T.StructField("type", T.StringType())]))),
    T.StructField("training_score", T.DoubleType()),
    T.StructField("dependencies", T.ArrayType(T.StringType())),
    T.StructField("model_type", T.StringType()),
])
CATALOG_COLUMNS = [f.name for f in CATALOG_SCHEMA.fields]

DATASET_METADATA = ["path", "rows", "columns", "created_at", "source_url"]
MODEL_METADATA = ["path", "created_at", "training_rows", "input_schema", "output_schema", "training_score",
                  "dependencies", "model_type"]


class VersionNotFound(LookupError):
    """No version of the requested kind, or no version with the requested id, is in the catalog."""


# ---------------------------------------------------------------------------------------------------------------
# Fingerprints


def _hashable(field: T.StructField) -> Column:
    """A value that ``xxhash64`` takes whole: it skips nulls inside nested values and knows no maps."""
    nested = isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType))
    return F.to_json(field.name, {"ignoreNullFields": "false"}) if nested else F.col(field.name)


def schema_text(df: DataFrame) -> str:
    """Column names and types in order, the part of a fingerprint that a rename or retype changes."""
    return ",".join(f"{f.name}:{f.dataType.simpleString()}" for f in df.schema.fields)


def fingerprint(df: DataFrame, columns: Sequence[Column] | None = None) -> DataFrame:
    """One row ``(version_id, rows)``: a 12-hex-digit id of the column names, types and the multiset of rows.

    ``columns`` may replace the values that are hashed (used to round model coefficients first).
    """
    values = list(columns) if columns is not None else [_hashable(f) for f in df.schema.fields]
    # xxhash64 passes over nulls, so which values are null is hashed as well.
    nulls = [value.isNull() for value in values]
    # Slices of 21 bits: their sums stay exact up to four trillion rows.
    slices = [F.sum(F.shiftrightunsigned(F.xxhash64(F.lit(salt), *nulls, *values), shift).bitwiseAND(F.lit(0x1FFFFF)))
              for salt in ("first", "second") for shift in (0, 21, 42)]
    sums = df.agg(F.count(F.lit(1)).alias("rows"), F.array(*slices).alias("_sums"))
    digest = F.sha2(F.concat_ws("|", F.lit(schema_text(df)), F.col("rows").cast("string"),
                                F.col("_sums").cast("array<string>")), 256)
    return sums.select(F.substring(digest, 1, 12).alias("version_id"), F.col("rows").cast("bigint"))


# ---------------------------------------------------------------------------------------------------------------
# Catalog reads


def portable_path(path: Column) -> Column:
    """A stored path with Windows separators turned into '/'."""
    return F.regexp_replace(path, r"\\", "/")


def latest(log: DataFrame, kind: str) -> DataFrame:
    """The save of ``kind`` with the largest ``event_seq`` (at most one row); latest means last saved."""
    # Planned as a top-1 over the filtered log: each task keeps its newest save, one task merges them.
    return log.where(F.col("kind") == F.lit(kind)).orderBy(F.desc("event_seq")).limit(1)


def history(log: DataFrame, kind: str, metadata: Sequence[str]) -> DataFrame:
    """One row per version of ``kind`` with the metadata of its last save."""
    last = F.max_by(F.struct(*[F.col(c) for c in metadata]), F.col("event_seq"))
    return (log.where(F.col("kind") == F.lit(kind)).groupBy("version_id").agg(last.alias("_m"))
            .select("version_id", *[F.col("_m")[c].alias(c) for c in metadata]))


def dataset_history(log: DataFrame) -> DataFrame:
    return history(log, "dataset", DATASET_METADATA)


def model_history(log: DataFrame) -> DataFrame:
    return history(log, "model", MODEL_METADATA)


def resolve_latest(log: DataFrame, kind: str) -> dict:
    """The latest save of ``kind`` as a dict (a catalog lookup); raises :class:`VersionNotFound` if none."""
    rows = latest(log, kind).collect()
    if not rows:
        raise VersionNotFound(f"the catalog holds no {kind} version")
    return rows[0].asDict()


def resolve_version(log: DataFrame, kind: str, version_id: str | None) -> dict:
    """The last save of a named version, or the latest of ``kind`` when ``version_id`` is None."""
    if version_id is None:
        return resolve_latest(log, kind)
    rows = (log.where((F.col("kind") == F.lit(kind)) & (F.col("version_id") == F.lit(version_id)))
            .orderBy(F.desc("event_seq")).limit(1).collect())
    if not rows:
        raise VersionNotFound(f"unknown {kind} version {version_id!r}")
    return rows[0].asDict()


# ---------------------------------------------------------------------------------------------------------------
# Folding the log into a current catalog (one entry per version)

CATALOG_STATE = ["kind", "version_id", "event_seq", "saves", "created_at", "path", "rows", "training_rows",
                 "training_score", "is_latest"]


SAVE_METADATA = ["event_seq", "created_at", "path", "rows", "training_rows", "training_score"]


def fold(log: DataFrame) -> DataFrame:
    """Per (kind, version_id): the metadata of its last save, the number of saves and whether it is latest."""
    last = F.max_by(F.struct(*SAVE_METADATA), F.col("event_seq"))
    found = log.groupBy("kind", "version_id").agg(F.count(F.lit(1)).cast("bigint").alias("saves"), last.alias("_m"))
    # One row per version: the window covers the catalog, never the data.
    newest = F.max("_m.event_seq").over(Window.partitionBy("kind"))
    return found.select("kind", "version_id", "saves", "_m.*", (F.col("_m.event_seq") == newest).alias("is_latest")).select(*CATALOG_STATE)


def merge(saves: DataFrame | None, log: DataFrame) -> DataFrame:
    """The saves of both, each ``event_seq`` once, in whatever order they arrive; `log` wins where both have one."""
    new = log.select("kind", "version_id", *SAVE_METADATA)
    return new if saves is None else new.unionByName(saves.join(new.select("event_seq"), "event_seq", "left_anti"))


# ---------------------------------------------------------------------------------------------------------------
# Catalog writes


def catalog_path(root: str) -> str:
    return f"{root.rstrip('/')}/catalog"


def read_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The save log stored under ``root`` (empty with the catalog schema when nothing was saved yet)."""
    path = catalog_path(root)
    if not path_exists(spark, path):
        return spark.createDataFrame([], CATALOG_SCHEMA)
    return spark.read.schema(CATALOG_SCHEMA).parquet(path)


def seed_catalog(spark: SparkSession, root: str, log: DataFrame) -> None:
    """Start the catalog under ``root`` from an existing save log, unless it has been started already."""
    if _complete(spark, catalog_path(root)):
        return
    log.select(*[F.col(f.name).cast(f.dataType) for f in CATALOG_SCHEMA.fields]).coalesce(1).write.mode(
        "append").parquet(catalog_path(root))


def append_save(spark: SparkSession, root: str, entry: dict) -> DataFrame:
    """Append one save to the catalog with ``event_seq`` = largest + 1 and return the appended row.

    Assumes one writer at a time, like any append-only log without a lock service. The row is appended only after
    the data it points to is complete.
    """
    current = read_catalog(spark, root).agg(F.max("event_seq").alias("m")).collect()[0]["m"]
    row = {name: entry.get(name) for name in CATALOG_COLUMNS}
    row["event_seq"] = int(current or 0) + 1
    if row.get("created_at") is None:
        row["created_at"] = _dt.datetime.now(_dt.timezone.utc)
    df = spark.createDataFrame([row], CATALOG_SCHEMA)
    df.coalesce(1).write.mode("append").parquet(catalog_path(root))
    return df


def _complete(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path}/_SUCCESS")


def write_once(spark: SparkSession, df: DataFrame, folder: str, version_id: str,
               partition_by: Sequence[str] = ()) -> tuple[str, bool]:
    """Write ``df`` as Parquet under ``folder/version_id`` unless a complete copy exists there.

    Returns ``(path, written)``. A partial directory left by a failed attempt is never deleted: the data goes to a
    fresh sibling path instead, which later saves find.
    """
    path = f"{folder.rstrip('/')}/{version_id}"
    copies = complete_copies(spark, path)
    if copies:
        return copies[0], False
    if path_exists(spark, path):
        path = f"{path}.{uuid.uuid4().hex[:8]}"
    writer = df.write.option("compression", "snappy")
    if partition_by:
        # Without this every task would leave a small file in every folder; large folders are split by measured size.
        writer = (df.hint("rebalance", *(F.col(name) for name in partition_by)).write.option("compression", "snappy")
                  .partitionBy(*partition_by))
    writer.parquet(path)
    return path, True
