"""From raw documents to token ids: drop poor and toxic texts, near duplicates and benchmark leaks, then encode.

Every stage takes (spark, docs, folder), where `docs` has the columns of the documents table and `folder` holds the
tables `labels` and `benchmark`. What a stage returns is written as Parquet and read again by the next one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlens.llm import decontamination, near_duplicates, sentencepieces, site_quality, toxicity
from ledgerlens.llm.queries import table, tokenizer_file


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    weights = site_quality.train(docs, table(spark, folder, "labels"))
    judged = site_quality.site_quality(docs, weights, "source", "lang", into="_quality")
    return judged.where("_quality.keep").select(*docs.columns)


def keep_civil(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops toxic documents."""
    model = toxicity.train(docs, table(spark, folder, "labels"))
    score = toxicity.toxicity(model)("text")["score"]
    return docs.where(score < toxicity.REJECT_FROM)


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near duplicates, the one with the smallest id.

    Texts are told apart by id and content, so a text goes only if it is a copy itself, whatever else has its id. The same
    text stays once, also without an id.
    """
    keyed = docs.withColumn("_row", F.struct(F.coalesce("doc_id", F.lit(2 ** 63 - 1)).alias("id"), F.xxhash64("text").alias("version")))
    found = near_duplicates.near_duplicate_components(keyed, "_row").groupBy("_row").agg(
        F.count("*").alias("_rows"), F.max(F.col("_row") != F.col("component_id")).alias("_extra"))
    marked = found.where("_extra or _rows > 1").checkpoint()
    repeated = marked.where("not _extra")
    single = keyed.join(marked, "_row", "left_anti").select(*docs.columns)
    return single.union(keyed.join(repeated, "_row", "left_semi").dropDuplicates(["_row"]).select(*docs.columns))


def keep_unseen(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold benchmark passages."""
    found = decontamination.benchmark_hits(docs, table(spark, folder, "benchmark"), into="_hits")
    return found.where("_hits.n_hit = 0").select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Ids of each document's text, with the bytes that each piece stands for."""
    return docs.select("doc_id", "source", "lang", sentencepieces.encode(tokenizer_file())("text").alias("encoded")).select(
        "doc_id", "source", "lang", F.size("encoded.ids").alias("n_tokens"), "encoded.*")


STAGES = [
    ("quality", keep_good),
    ("toxicity", keep_civil),
    ("near duplicates", keep_distinct),
    ("decontamination", keep_unseen),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of `folder`; what each returns is kept below the folder in spark.checkpoint.dir."""
    shared = f"{spark.conf.get('spark.checkpoint.dir').rstrip('/')}/corpus-{uuid.uuid4()}"
    docs = table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{shared}/{number}")
        docs = spark.read.parquet(f"{shared}/{number}")
    return docs
