"""Allow and block rules for URLs, matched by hashed expressions of host suffix and path prefix.

A URL is expanded into the expressions that a rule for it could have: the last labels of its host followed by the first
characters of its path, in the shapes that occur among the rules. Rules are found by an equi-join on a short prefix of
the expression's SHA-256 digest and confirmed by the full digest. Of several rules the longest decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

HASH_PREFIX = 8  # hex digits
DEFAULT_VERDICT = "allow"

_URL = r"(?s)\A.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What follows the first `://`, up to `/`, `?`, `#` or the end, with A-Z in lower case; empty without `://`."""
    host = F.coalesce(F.regexp_extract(url, _URL, 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host, up to `?`, `#` or the end."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def rule_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """A table of (host, path, verdict) rules."""
    rows = [F.struct(*(F.lit(value).alias(name) for name, value in zip(("host", "path", "verdict"), rule)))
            for rule in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def url_verdicts(pages: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """`pages` with the struct column `url_verdict`: `host`, `path`, `rule` (its host and path, or null) and `verdict`.

    A rule fits its host and all subdomains if the path starts with the rule's. The longest rule decides; of equally long
    ones the one with the longer host, then a blocking one. URLs without a rule are allowed. The rules' shapes (labels in
    the host, length of the path) are read first; there are few, however many rules there are.
    """
    labels, length = F.size(F.split("host", r"\.")), F.length("path")
    shapes = sorted(map(tuple, rules.select(labels, length).distinct().collect()))
    known = rules.select(F.concat("host", "path").alias("rule"), F.length("host").alias("host_length"), "verdict",
                         F.sha2(F.concat("host", "path"), 256).alias("rule_digest"))
    known = known.withColumn("short", F.substring("rule_digest", 1, HASH_PREFIX))
    places = pages.select(url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path")).distinct()
    # Hosts with fewer labels give the whole host; shorter paths give no expression.
    expressions = F.array(*(F.when(F.length("path") >= size, F.concat(F.substring_index("host", ".", -depth),
                                                                     F.substring("path", 1, size)))
                            for depth, size in shapes)) if shapes else F.array().cast("array<string>")
    expanded = (places.select("host", "path", F.explode(F.array_distinct(F.array_compact(expressions))).alias("expression"))
                .withColumn("digest", F.sha2("expression", 256))
                .withColumn("short", F.substring("digest", 1, HASH_PREFIX)))
    decided = (expanded.join(known, "short").where(F.col("digest") == F.col("rule_digest"))
               .groupBy("host", "path").agg(F.max(F.struct(
                   F.length("rule").alias("length"), "host_length", (F.col("verdict") == "block").alias("blocks"),
                   "rule", "verdict")).alias("_found"))
               .select(F.struct("host", "path").alias("_place"), "_found"))
    place = F.struct(url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    return (pages.drop("url_verdict").withColumn("url_verdict", place)
            .join(decided, F.col("url_verdict") == F.col("_place"), "left")
            .withColumn("url_verdict", F.struct(
                F.col("url_verdict.host").alias("host"), F.col("url_verdict.path").alias("path"),
                F.col("_found.rule").alias("rule"),
                F.coalesce("_found.verdict", F.lit(DEFAULT_VERDICT)).alias("verdict")))
            .drop("_place", "_found"))
