"""Category texts that look like misspellings of a commoner one.

Two texts within a distance of two edits become equal once at most two characters are deleted from each. So every text is
listed under all that is left of it after such deletions, and only texts that meet there are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MOST_EDITS = 2


def _without(text: Column, at: Column) -> Column:
    """The text without its character `at`, counted from 1; the whole text for 0."""
    return F.when(at == 0, text).otherwise(F.concat(F.substring(text, F.lit(1), at - 1), F.substring(text, at + 1, F.length(text))))


def _remains(texts: DataFrame, edits: int) -> DataFrame:
    """(text, remain): hashes of what is left of each text after up to `edits` deletions."""
    left = texts.select("text", F.col("text").alias("remain"))
    for _ in range(edits):
        places = F.explode(F.sequence(F.lit(0), F.length("remain")))
        left = left.select("text", "remain", places.alias("at")).select("text", _without(F.col("remain"), F.col("at")).alias("remain"))
    return left.select("text", F.xxhash64("remain").alias("remain")).distinct()


def close_pairs(texts: DataFrame, edits: int = MOST_EDITS) -> DataFrame:
    """(one, other, distance) for all pairs of different texts within `edits` insertions, deletions and replacements.

    `texts` has one distinct, non-null `text` per row. A text of n characters is listed about n²/2 times, which suits
    names, not documents.
    """
    remains = _remains(texts, edits)
    one = remains.select(F.col("text").alias("one"), "remain")
    other = remains.select(F.col("text").alias("other"), "remain")
    met = one.join(other, "remain").where("one != other").select("one", "other").distinct()
    return met.withColumn("distance", F.levenshtein("one", "other")).where(F.col("distance") <= edits)


def spelling_repairs(lines: DataFrame, requests: DataFrame, edits: int = MOST_EDITS) -> DataFrame:
    """For every country text the similar ones with more lines, and which of these it most likely stands for."""
    def counts(table: DataFrame, name: str) -> DataFrame:
        return table.where("country is not null").groupBy(F.col("country").alias("text")).agg(F.count(F.lit(1)).alias(name))

    known = counts(lines, "lines").join(counts(requests, "requests"), "text", "full").fillna(0, ["lines", "requests"]).checkpoint()
    pairs = close_pairs(known.select("text"), edits)
    country = known.withColumnRenamed("text", "one")
    market = known.select(F.col("text").alias("other"), F.col("lines").alias("market_lines"))
    repairs = pairs.join(country, "one").join(market, "other").where("market_lines > lines")
    # The texts similar to one text.
    likeliest = Window.partitionBy("one").orderBy(F.desc("market_lines"), "distance", "other")
    return repairs.select(F.col("one").alias("country"), F.col("other").alias("market"), "distance", "lines", "requests",
                          "market_lines", (F.row_number().over(likeliest) == 1).alias("is_likely"))
