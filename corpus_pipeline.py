"""From raw documents to training shards.

Toxic documents go, one document of each near-duplicate group stays, documents
that hold benchmark items go, the rest is mixed to the sources' target weights
in training order, and the mix is cut into shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from procura.llm import decontamination, mixture, sharding, simhash, toxicity
from procura.llm.jobs import table
from procura.llm.stored import store


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model, fitted to the folder's labels, does not reject."""
    return toxicity.without_toxic(docs, toxicity.fit_toxicity(docs, table(spark, folder, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document of the smallest id of each group whose SimHash fingerprints are linked."""
    return simhash.first_of_groups(docs, shingle_words=3, radius=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the folder's benchmark."""
    return decontamination.without_contaminated(docs, table(spark, folder, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix takes them, in training order."""
    return mixture.mixed_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mixed documents with their shard and their slot in it, which follow the training order."""
    return sharding.shards_in_stored_order(docs, n_shards=8)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("mixture", mix),
    ("shards", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; what each keeps is written before the next reads it."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = store(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
