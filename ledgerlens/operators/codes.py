"""Picking the few rows of a large table that need a closer look, without shuffling the others.

Rows are told apart by 64-bit codes of their keys. The wanted codes are marked in a table of bits that every task gets, and
each row looks up its own bit. Other rows may share a marked bit, so the picked rows hold all wanted ones and a few more; what
is done with them must be right for those too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 2 ** 20  # of 64 bits; the table of bits never has more rows, however many codes are marked


def repeated(codes: DataFrame) -> DataFrame:
    """The values of the column `code` that occur more than once."""
    return codes.groupBy("code").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("code")


def _word(code: Column, words: int) -> Column:
    return F.pmod(code, F.lit(words))


def _bit(code: Column) -> Column:
    """A number with one bit set, which does not follow from the word."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), F.shiftrightunsigned(code, 58).cast("int"))


def split_by_codes(rows: DataFrame, code: Column, wanted: DataFrame, words: int = WORDS) -> tuple[DataFrame, DataFrame]:
    """`rows` whose `code` is surely not among the codes of `wanted`, and all others."""
    marks = wanted.groupBy(_word(F.col("code"), words).alias("_word")).agg(F.bit_or(_bit(F.col("code"))).alias("_bits"))
    looked_up = rows.withColumn("_code", code).join(F.broadcast(marks), _word(F.col("_code"), words) == F.col("_word"), "left")
    marked = F.coalesce(F.col("_bits").bitwiseAND(_bit(F.col("_code"))) != 0, F.lit(False))
    return looked_up.where(~marked).select(*rows.columns), looked_up.where(marked).select(*rows.columns)
