"""The corpus operators bound to a folder of tables.

Each function takes a Spark session and the folder that holds ``documents``,
``benchmark``, ``labels`` and ``pages``, and returns its result for every row.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procura.llm import (
    decontamination,
    licenses,
    line_quality,
    main_text,
    mixture,
    repeats,
    repetition,
    sharding,
    simhash,
    token_counts,
    toxicity,
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def repetition_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition measures of every document and whether it passes the quality rules."""
    return repetition.repetition_quality(table(spark, folder, "documents"))


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 50 words that an earlier document holds."""
    return repeats.remove_repeats(table(spark, folder, "documents"), window=50).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight contiguous shards of near-equal bytes over all documents."""
    return sharding.shard_documents(table(spark, folder, "documents"), n_shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near-duplicates it belongs to."""
    found = simhash.near_duplicates(table(spark, folder, "documents"), shingle_words=3, radius=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items, with the share of each item they contain."""
    return decontamination.contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def curriculum_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a weighted mix of all sources takes from every document, in training order."""
    return mixture.mix_sources(table(spark, folder, "documents"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page."""
    return main_text.extract_main_text(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_tokens(spark: SparkSession, folder: str, vocabulary: str | None = None, limit: int = 512) -> DataFrame:
    """Tokens of every document, and which documents exceed ``limit``.

    ``vocabulary`` defaults to byte_bpe_50k.json in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = token_counts.token_counts(table(spark, folder, "documents"), vocabulary)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def held_out() -> Column:
    """Whether a document's label is kept for testing: one in five, by the CRC of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic, learned from the labels that are not held out."""
    docs = table(spark, folder, "documents")
    model = toxicity.fit_toxicity(docs, table(spark, folder, "labels").where(~held_out()))
    return judged(toxicity.toxicity_scores(docs, model), 0.5)


def line_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is of good quality, learned from the labels that are not held out."""
    docs = table(spark, folder, "documents")
    chain = line_quality.fit_line_quality(docs, table(spark, folder, "labels").where(~held_out()))
    return judged(line_quality.line_quality(docs, chain), 0.3)


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses that every document names, by phrase or by the wording of a notice."""
    return licenses.license_notices(table(spark, folder, "documents"))


def judged(scores: DataFrame, limit: float) -> DataFrame:
    return scores.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= limit).cast("int").alias("predicted"))
