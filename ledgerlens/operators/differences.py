"""Which rows two versions of a table hold a different number of times.

Both versions are summed up by the 64-bit codes of their rows, and codes that the versions hold equally often drop out. Only
rows with one of the other codes are compared themselves, so comparing two large, almost equal versions shuffles little more
than a code for each row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.codes import WORDS, split_by_codes


def _hash(salt: str, columns: Sequence[str]) -> Column:
    # xxhash64 passes over nulls, so which values are null is hashed as well.
    return F.xxhash64(F.lit(salt), *[F.col(name).isNull() for name in columns], *columns)


def changed_codes(old: DataFrame, new: DataFrame, columns: Sequence[str], month: str) -> DataFrame:
    """The months and codes of rows that the two versions do not hold equally often."""
    # Rows count by a second code, so that different rows with the same first one do not make up for each other.
    weight = F.shiftrightunsigned(_hash("second", columns), 32) + 1
    both = old.select(month, _hash("first", columns).alias("code"), weight.alias("weight")).unionByName(
        new.select(month, _hash("first", columns).alias("code"), (-weight).alias("weight")))
    return both.groupBy(month, "code").agg(F.sum("weight").alias("weight")).where("weight != 0").select(month, "code")


def row_differences(old: DataFrame, new: DataFrame, columns: Sequence[str], month: str = "year_month",
                    buckets: int = WORDS) -> DataFrame:
    """(columns, old_rows, new_rows) for every distinct row that the versions do not hold equally often.

    Nulls are equal, and so are NaNs. `month` is one of the columns and the one that both versions are partitioned by:
    months without a difference are not read a second time. With fewer `buckets` for the changed codes, more rows that did
    not change are compared.
    """
    changed = changed_codes(old, new, columns, month).checkpoint()
    months = [row[0] for row in changed.select(month).distinct().collect()]
    touched = F.col(month).isin([name for name in months if name is not None])
    if None in months:
        touched = touched | F.col(month).isNull()

    def candidates(rows: DataFrame, side: int) -> DataFrame:
        _, found = split_by_codes(rows.where(touched), _hash("first", columns), changed.select("code"), buckets)
        return found.select(*columns, *[F.lit(int(at == side)).alias(name) for at, name in enumerate(("old_rows", "new_rows"))])

    both = candidates(old, 0).unionByName(candidates(new, 1))
    return both.groupBy(*columns).agg(F.sum("old_rows").alias("old_rows"), F.sum("new_rows").alias("new_rows")).where(
        "old_rows != new_rows")
