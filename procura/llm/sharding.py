"""Contiguous shards of near-equal size from global prefix sums of bytes.

Documents are ordered by a hash of their text, so that equal texts are
neighbours, and range-partitioned in that order.  Each partition's total gives
the next one its offset; offset plus running sum places every document on one
global scale of bytes, which is cut at equal distances.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procura.llm.stored import store


def text_key(text: str) -> Column:
    return F.xxhash64(F.coalesce(F.col(text).cast("string"), F.lit("")))


def shard_documents(docs: DataFrame, n_shards: int = 8, id_col: str = "doc_id", text_col: str = "text",
                    whole_groups: float = 0.01) -> DataFrame:
    """Shard and slot of every document: id, size, text_crc32, shard, slot, text_key.

    The size is the text's UTF-8 bytes plus one; a null text has size 1.
    Slots count from 0 within a shard.  Equal texts stay in one shard unless
    they outweigh both ``whole_groups`` of a shard and two of the largest
    documents, which no cut can balance better; such groups are cut like any
    other documents.  Repeated rows get a slot each, and null ids are ordered
    first.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col), (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), text_key(text_col).alias("text_key"))
    ranged = store(rows.repartitionByRange("text_key", id_col).withColumn("part", F.spark_partition_id()), "shard_ranges")

    # One row per partition, so these windows and this broadcast stay small.
    by_part = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    totals = ranged.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"),
                                          F.max("size").alias("longest")).select(
        "part", F.max("longest").over(whole).alias("longest"),
        F.coalesce(F.sum("bytes").over(by_part), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("n").over(by_part), F.lit(0)).alias("rows_before"), F.sum("bytes").over(whole).alias("total"))

    order = Window.partitionBy("part").orderBy("text_key", id_col, "size")
    running = order.rowsBetween(Window.unboundedPreceding, 0)
    placed = store(
        ranged.withColumns({"end": F.sum("size").over(running), "row": F.row_number().over(order)})
        .join(F.broadcast(totals), "part")
        .select(id_col, "size", "text_crc32", "text_key", "total", "longest",
                (F.col("rows_before") + F.col("row")).alias("row"),
                F.expr(f"int((bytes_before + end - size) * {n_shards} div total)").alias("shard")),
        "shard_places")

    # A cut splits one group at most: fewer rows than shards.
    split = (placed.groupBy("text_key")
             .agg(F.min("shard").alias("home"), F.max("shard").alias("last"), F.sum("size").alias("bytes"),
                  F.first("total").alias("total"), F.first("longest").alias("longest"))
             .where((F.col("home") < F.col("last"))
                    & (F.col("bytes") <= F.greatest(F.col("total") * whole_groups / n_shards, 2 * F.col("longest"))))
             .select("text_key", "home"))
    homed = placed.join(F.broadcast(split), "text_key", "left").withColumn("shard", F.coalesce("home", "shard"))
    firsts = homed.groupBy("shard").agg(F.min("row").alias("first"))
    return homed.join(F.broadcast(firsts), "shard").select(
        id_col, "size", "text_crc32", "shard", (F.col("row") - F.col("first")).alias("slot"), "text_key")


def with_shards(docs: DataFrame, n_shards: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with the column ``shard`` added (a column of that name is replaced).

    Only the shards' first keys come back to the caller's process, so the
    texts themselves are never shuffled.
    """
    key = F.struct(F.col("text_key"), F.col(id_col))
    firsts = (shard_documents(docs, n_shards, id_col, text_col).groupBy("shard").agg(F.min(key).alias("first"))
              .orderBy("shard").collect())
    id_type = docs.schema[id_col].dataType
    own = F.struct(text_key(text_col), F.col(id_col))
    passed = []
    for before, row in zip(firsts, firsts[1:]):
        first = F.struct(F.lit(row.first[0]), F.lit(row.first[1]).cast(id_type))
        passed.append(F.when(own >= first, F.lit(row.shard - before.shard)).otherwise(0))
    start = F.lit(firsts[0].shard if firsts else 0)
    return docs.withColumn("shard", reduce(lambda a, b: a + b, passed, start).cast("int"))


def shards_in_stored_order(docs: DataFrame, n_shards: int = 8, text_col: str = "text") -> DataFrame:
    """The documents of Parquet files that Spark wrote, cut into shards of near-equal bytes in the order written.

    Adds ``shard`` and ``slot`` (columns of these names are replaced): sorted
    by both, the documents are in their stored order again.  The texts
    themselves are never shuffled.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("shard", "slot")]
    docs = docs.select(F.struct(*kept).alias("row"), F.col(text_col).alias("text"), F.col("_metadata.file_name").alias("file"),
                       F.col("_metadata.row_index").alias("at"))
    # A write numbers its files by partition, and those of one partition again.
    numbers = [F.regexp_extract("file", pattern, 1).try_cast("long") for pattern in (r"^part-(\d+)", r"-c(\d+)\.")]
    size = (F.octet_length(F.coalesce(F.col("text").cast("string"), F.lit(""))) + 1).cast("long")
    rows = store(docs.select("file", "at", size.alias("size")), "stored_sizes")

    # One row per file, so this window stays small.
    earlier = Window.orderBy(*numbers, "file").rowsBetween(Window.unboundedPreceding, -1)
    files = store(
        rows.groupBy("file").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
        .select("file", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
                F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("rows_before"),
                F.sum("bytes").over(Window.partitionBy()).alias("total")), "stored_files")
    running = Window.partitionBy("file").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    firsts = (rows.withColumn("end", F.sum("size").over(running)).join(files, "file")
              .select((F.col("rows_before") + F.col("at")).alias("place"),
                      F.expr(f"int((bytes_before + end - size) * {n_shards} div total)").alias("shard"))
              .groupBy("shard").agg(F.min("place").alias("first")).orderBy("shard").collect())

    place = F.col("rows_before") + F.col("at")
    shard, first = F.lit(0), F.lit(0)
    for found in firsts:
        shard = F.when(place >= found[1], found.shard).otherwise(shard)
        first = F.when(place >= found[1], found[1]).otherwise(first)
    return docs.join(files.select("file", "rows_before"), "file").select(
        "row.*", shard.cast("int").alias("shard"), (place - first).cast("long").alias("slot"))
