"""Readers for the Parquet tables a deployment lands in one folder, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan ``<folder>/<name>.parquet``; filters and projections applied later are pushed into this scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Landed workbook rows, one per spreadsheet row (the transaction log)."""
    return read_table(spark, folder, "invoice_lines")


def scoring_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Rows to score with the demand model."""
    return read_table(spark, folder, "scoring_requests")


def version_log(spark: SparkSession, folder: str) -> DataFrame:
    """The save log of dataset and model versions."""
    return read_table(spark, folder, "version_log")


def model_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Published coefficient tables of the demand model, one row per model and country."""
    return read_table(spark, folder, "model_coefficients")


def workbook_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Raw zip archives of exported workbooks, one row per file."""
    return read_table(spark, folder, "workbook_archives")
