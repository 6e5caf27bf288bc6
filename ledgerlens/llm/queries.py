"""The operators of this package applied to the tables of a folder, as (spark, folder) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ledgerlens.llm import (decontamination, dialogues, filter_audit, licenses, line_labels, main_text, near_duplicates,
                            sentencepieces, site_quality, source_mix, toxicity, url_rules, whitening)

ROWS_PER_BATCH = 500
MODEL_FILE = "piece_bpe_32k.model"

# Host, path and verdict: which hosts and sections to crawl.
CRAWL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the folder. Texts are long, so the session is told to send Python few rows at a time."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_PER_BATCH)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(folder: str | None = None) -> str:
    """The SentencePiece model in `folder`, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE)


def held_out(id: str = "doc_id") -> Column:
    """Whether a row is kept from training, by a checksum of its id: a quarter of all rows."""
    return F.crc32(F.col(id).cast("string").cast("binary")) % 4 == 2


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in documents."""
    return licenses.license_notices(table(spark, folder, "documents"),
                                    licenses.template_table(spark, licenses.TEMPLATES))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a quarter of the documents is held out from training."""
    docs = table(spark, folder, "documents")
    model = toxicity.train(docs, table(spark, folder, "labels").where(~held_out()))
    scored = docs.select("doc_id", toxicity.toxicity(model)("text").alias("toxicity"))
    return scored.select("doc_id", held_out().alias("held_out"), "toxicity.score",
                         (F.col("toxicity.score") >= toxicity.REJECT_FROM).cast("int").alias("predicted"),
                         "toxicity.offending")


def conversation_views(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation from the view of each participant."""
    return dialogues.participant_views(table(spark, folder, "conversations"))


def crawl_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages the crawl rules allow."""
    judged = url_rules.url_verdicts(table(spark, folder, "pages").select("page_id", "url"),
                                    url_rules.rule_table(spark, CRAWL_RULES))
    return judged.select("page_id", "url_verdict.*")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of documents, with digests of the ids and of the decoded text to compare tokenizations by."""
    encoded = table(spark, folder, "documents").select(
        "doc_id", sentencepieces.encode(tokenizer_file())("text").alias("encoded"))
    return encoded.select(
        "doc_id", F.size("encoded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("encoded.ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(sentencepieces.decode(tokenizer_file())("encoded.ids"), 256).alias("decoded_sha256"))


def document_line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of repeats and symbols, line labels and the verdict for every document."""
    docs = table(spark, folder, "documents")
    model = line_labels.train(docs, table(spark, folder, "labels"))
    return docs.select("doc_id", line_labels.line_quality(model)("text").alias("quality")).select("doc_id", "quality.*")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of which benchmark items."""
    found = decontamination.benchmark_hits(table(spark, folder, "documents").select("doc_id", "text"),
                                           table(spark, folder, "benchmark"))
    hits = F.col("benchmark_hits")
    return found.select("doc_id", hits["n_words"].alias("n_words"), hits["n_hit"].alias("n_hit"),
                        F.size(hits["items"]).cast("long").alias("n_items"),
                        F.sha2(F.array_join(hits["items"], ","), 256).alias("items_sha256"),
                        (hits["n_hit"] > 0).alias("contaminated"), hits["spans"].alias("spans"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = table(spark, folder, "pages").select("page_id", "url", main_text.main_text()("html").alias("main"))
    return pages.select("page_id", "url", "main.text", F.length("main.text").cast("long").alias("n_chars"))


def duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of documents; the document with the smallest id of each is kept."""
    found = near_duplicates.near_duplicate_components(table(spark, folder, "documents"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def document_site_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of documents by text, source and the source's language section."""
    docs = table(spark, folder, "documents")
    weights = site_quality.train(docs, table(spark, folder, "labels"))
    judged = site_quality.site_quality(docs.select("doc_id", "text", "source", "lang"), weights, "source", "lang")
    return judged.select("doc_id", "site_quality.*")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes that weighs its source."""
    mixed = source_mix.mix_sources(table(spark, folder, "documents"))
    source = F.col("sources")[0]
    return mixed.select("doc_id", "size", source["size"].alias("source_size"), source["target"].alias("target"),
                        (F.col("size") * F.col("copies")).alias("taken"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding by its first four whitened components."""
    return whitening.whiten(table(spark, folder, "embeddings"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each quality filter removes in every order of the filters, by language."""
    return filter_audit.filter_audit(table(spark, folder, "documents"), table(spark, folder, "labels"))
