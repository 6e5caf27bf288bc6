"""Normalisation and segmentation of transaction lines.

Everything but `deduplicated` is a narrow transformation (no shuffle), so it pipelines into the scan and the filters reach
the Parquet reader where Spark can push them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import is_cancelled, is_missing_number, is_regular, month_key, utc_wall_clock, wall_clock_as_utc
from ledgerlens.operators.codes import repeated, split_by_codes
from ledgerlens.session import run_folder

# Position of a line in its export: file, sheet and spreadsheet row. Copies share it.
POSITION = ["source_file", "source_sheet", "row_number"]

# Column of the landed lines -> normalised column.
LINE_RENAMES = {"invoice": "invoice_no"}

# Types of the normalised identifier and value columns.
NORMALISED_TYPES = {
    "invoice_no": "string",
    "stock_code": "string",
    "description": "string",
    "customer_id": "string",
    "country": "string",
    "quantity": "bigint",
    "price": "double",
}

# Columns of a dataset snapshot, in order, followed by the position columns that let the input order be rebuilt.
SNAPSHOT_COLUMNS = [
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "price",
    "customer_id",
    "country",
    "source_sheet",
    "year_month",
]
SNAPSHOT_WITH_POSITION = SNAPSHOT_COLUMNS + ["source_file", "row_number"]


def regular(lines: DataFrame, invoice: str = "invoice") -> DataFrame:
    """Regular order lines: invoice null or not starting with upper-case 'C'. Rows are unchanged."""
    return lines.where(is_regular(invoice))


def cancelled(lines: DataFrame, invoice: str = "invoice") -> DataFrame:
    """Cancellation lines: invoice starting with upper-case 'C'. The exact complement of :func:`regular`."""
    return lines.where(is_cancelled(invoice))


def in_period(lines: DataFrame, period: str, date: str = "invoice_date") -> DataFrame:
    """Lines whose zone-less date falls in the calendar month ``period`` ('YYYY-MM'); null dates never qualify.

    A range of dates, which the Parquet reader can use to skip row groups.
    """
    first = F.to_date(F.lit(f"{period}-01"))
    return lines.where((F.col(date) >= first.cast("timestamp_ntz"))
                       & (F.col(date) < F.add_months(first, 1).cast("timestamp_ntz")))


def reference_period(lines: DataFrame, period: str = "2010-01", invoice: str = "invoice") -> DataFrame:
    """Regular lines of the baseline month against which monthly drift is measured."""
    return in_period(regular(lines, invoice), period)


def complete_cases(lines: DataFrame, invoice: str = "invoice", keep: list[str] | None = None) -> DataFrame:
    """Regular lines with a usable price (not null, not NaN), a country and a quantity.

    Projects the position columns plus the model's features and target; zero, negative and outlying values stay.
    """
    keep = POSITION if keep is None else keep
    return (
        lines.where(is_regular(invoice))
        .where(~is_missing_number("price") & F.col("country").isNotNull() & F.col("quantity").isNotNull())
        .select(*keep, "price", "country", "quantity")
    )


# What makes two lines of different sheets the same sale.
SALE = ["invoice", "stock_code", "description", "quantity", "invoice_date", "price", "customer_id", "country"]


def deduplicated(lines: DataFrame, read_again: bool = False) -> DataFrame:
    """Lines without copies of one spreadsheet row and without sales that stand on several sheets of a file.

    Of each sale the sheet with most lines keeps them all, the first sheet by name among equals; nulls equal nulls. So a
    line that an invoice repeats on one sheet stays repeated. Copies of a spreadsheet row are alike in all columns, so only
    sales that a file holds more than once are compared; all other lines pass without a shuffle.

    With `read_again`, which is for results that are read more than once, they are compared right away and what is left of
    them is stored, so each read only scans the lines.
    """
    sale_in_file = F.xxhash64("source_file", *SALE)
    twice = repeated(lines.select(sale_in_file.alias("code")))
    if read_again:
        twice = twice.checkpoint()
    single, several = split_by_codes(lines, sale_in_file, twice)
    compared = _one_sheet_each(several)
    if read_again:
        stored = run_folder(lines.sparkSession, "compared-sales")
        compared.write.parquet(stored)
        compared = lines.sparkSession.read.schema(compared.schema).parquet(stored)
    return single.unionByName(compared)


def _one_sheet_each(lines: DataFrame) -> DataFrame:
    once = lines.dropDuplicates(POSITION)
    per_sheet = once.groupBy("source_file", "source_sheet", *SALE).agg(F.count(F.lit(1)).alias("n"))
    on_several = (per_sheet.groupBy("source_file", *SALE)
                  .agg(F.count(F.lit(1)).alias("sheets"),
                       F.min_by("source_sheet", F.struct(-F.col("n"), "source_sheet")).alias("keeper"))
                  .where("sheets > 1").drop("sheets"))
    line, sale = once.alias("line"), on_several.alias("sale")
    # Written so that no filter for nulls reaches one side only; both sides then share one scan and shuffle of `once`.
    same = F.col("line.source_file").isNotNull()
    for name in ["source_file", *SALE]:
        same &= F.col(f"line.{name}").eqNullSafe(F.col(f"sale.{name}"))
    return line.join(sale, same & (F.col("line.source_sheet") != F.col("sale.keeper")), "left_anti")


def normalize_schema(lines: DataFrame, renames: Mapping[str, str] = LINE_RENAMES,
                     types: Mapping[str, str] = NORMALISED_TYPES) -> DataFrame:
    """Rename the source columns to the normalised names and fix their types; other columns pass through."""
    out = lines.withColumnsRenamed(dict(renames))
    present = {name: F.col(name).cast(t) for name, t in types.items() if name in out.columns}
    return out.withColumns(present)


def timestamp_to_utc(lines: DataFrame, date: str = "invoice_date") -> DataFrame:
    """Label the zone-less ``date`` column as UTC, keeping its wall clock."""
    return lines.withColumn(date, wall_clock_as_utc(date))


def normalize_lines(lines: DataFrame) -> DataFrame:
    """Landed lines -> snapshot rows: renamed, typed, dated in UTC and keyed by month.

    Values are unchanged (no trimming or case folding); ``received_at`` is dropped and the position columns stay.
    """
    typed = normalize_schema(lines)
    keyed = typed.withColumn("year_month", month_key("invoice_date"))
    return timestamp_to_utc(keyed).select(*SNAPSHOT_WITH_POSITION)


def snapshot_as_lines(snapshot: DataFrame) -> DataFrame:
    """View snapshot rows with the names and zone-less dates of landed lines, so checks and models run on either."""
    return snapshot.withColumnRenamed("invoice_no", "invoice").withColumn("invoice_date", utc_wall_clock("invoice_date"))
