"""Ingestion jobs: raw zip archives of exported workbooks -> typed rows -> normalised, content-addressed snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import prepare
from ledgerlens.plans.versions import open_store, read_snapshot, save_snapshot
from ledgerlens.session import run_folder
from ledgerlens.sources import workbooks
from ledgerlens.sources.tables import invoice_lines, workbook_archives

LINE_COLUMNS = ["source_file", "source_sheet", "row_number", "invoice", "stock_code", "description", "quantity",
                "invoice_date", "price", "customer_id", "country", "received_at"]


def archive_extract(spark: SparkSession, folder: str) -> DataFrame:
    """The first '.xlsx' member of every archive, with its bytes; an archive without one fails the job."""
    return workbooks.extract_members(workbook_archives(spark, folder))


def workbook_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of the two yearly sheets of every archive's workbook."""
    return workbooks.read_workbooks(workbook_archives(spark, folder))


def union_sources(landed: DataFrame, decoded: DataFrame) -> DataFrame:
    """Landed rows plus decoded rows, matched by column name; columns only one side has are null on the other."""
    return landed.unionByName(decoded, allowMissingColumns=True).select(*LINE_COLUMNS)


def union_with_source(spark: SparkSession, folder: str) -> DataFrame:
    return union_sources(invoice_lines(spark, folder), workbooks.read_workbooks(workbook_archives(spark, folder)))


def normalized_archive_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot rows decoded from the archives (renamed, typed, UTC-labelled, month-keyed)."""
    rows = workbooks.read_workbooks(workbook_archives(spark, folder))
    return prepare.normalize_lines(rows)


def ingest_archives_to_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Decode every archive, save the normalised rows as the latest dataset version and return the stored rows.

    The decoded rows are written once to the shared folder before fingerprinting and saving, so the archives are
    decoded a single time even though the fingerprint and the write are two actions.
    """
    root = open_store(spark, folder)
    decoded = normalized_archive_rows(spark, folder)
    staged = run_folder(spark, "decoded")
    decoded.write.parquet(staged)
    saved = save_snapshot(spark, spark.read.parquet(staged), root,
                          source_url=f"{folder.rstrip('/')}/workbook_archives.parquet")
    return read_snapshot(spark, saved.collect()[0]["path"])
