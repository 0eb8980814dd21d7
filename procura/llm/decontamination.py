"""Benchmark decontamination: test items found inside long documents.

Both sides are cut into shingles of five words, in lower case and without
punctuation.  Items are partitioned by their number of shingles; from the
largest size a partition may hold follows how many of an item's smallest
shingle hashes (its MinHash sketch) must be kept so that a document holding
enough of the item can't miss all of them.  Documents that meet a sketch are
candidates, and exact containment of the item's shingles decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procura.llm.stored import store
from procura.llm.textscan import row_key

SHINGLE_WORDS = 5
LEAST_WORDS = 3  # of an item; shorter ones stand in too many texts to show a leak


def words_of(text: str) -> Column:
    """Lower-case words: runs of letters and digits."""
    return F.array_remove(F.split(F.lower(F.col(text).cast("string")), r"[^\p{L}\p{N}]+"), "")


def shingles_of(words: str, make, length: int = SHINGLE_WORDS) -> Column:
    """``make`` applied to every run of ``length`` consecutive words; null for shorter texts."""
    last = F.size(words) - length
    runs = F.transform(F.sequence(F.lit(0), last), lambda i: make(*(F.get(F.col(words), i + k) for k in range(length))))
    return F.when(last >= 0, runs)


def shingles_of_item(make) -> Column:
    """The shingles of an item's ``words``; a shorter item is one shingle as a whole."""
    return F.coalesce(*(shingles_of("words", make, n) for n in range(SHINGLE_WORDS, LEAST_WORDS - 1, -1)))


def contaminated(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8, id_col: str = "doc_id",
                 text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Pairs of a document and a test item of which it holds at least ``threshold`` of the shingles.

    Returns the document's id, the item's id, ``n_shingles`` (distinct, of the
    item) and ``containment``.  Items of three or four words must stand in the
    document as a whole; shorter, null or empty ones match nothing.  Rows that share an id count as one document or item, which
    holds what any of its rows holds.
    """
    items = store(
        benchmark.select(F.col(item_col), words_of(item_text_col).alias("words"))
        .select(item_col, F.array_distinct(shingles_of_item(lambda *w: F.concat_ws(" ", *w))).alias("shingles"),
                F.array_sort(F.array_distinct(shingles_of_item(F.xxhash64))).alias("hashes"),
                F.least(F.size("words"), F.lit(SHINGLE_WORDS)).alias("length"))
        .where(F.size("shingles") > 0)
        # Sizes up to the next power of two share a partition and its bound.
        .withColumn("partition", F.ceil(F.log2(F.size("hashes")))), "test_items")
    missing = F.floor((1 - threshold) * F.pow(F.lit(2.0), F.col("partition")) + 1e-9)
    sketches = store(items.select(item_col, F.explode(F.slice("hashes", F.lit(1), (missing + 1).cast("int"))).alias("hash"))
                     .distinct(), "item_sketches")

    # Documents are cut into shingles of the lengths that items have: five words, and whole shorter items.
    lengths = [row.length for row in items.select("length").distinct().collect()] or [SHINGLE_WORDS]
    cut = [F.coalesce(shingles_of("words", F.xxhash64, n), F.array().cast("array<bigint>")) for n in sorted(lengths)]
    hits = (docs.select(F.col(id_col), words_of(text_col).alias("words"))
            .select(id_col, F.explode(F.concat(*cut)).alias("hash"))
            .join(sketches, "hash").select(id_col, item_col).distinct())
    candidates = store(hits, "item_candidates").select(F.col(id_col).alias("doc"), F.col(item_col).alias("item"))

    found = F.size(F.filter("shingles", lambda s: F.contains(F.col("plain"), F.concat(F.lit(" "), s, F.lit(" ")))))
    near = items.select(F.col(item_col), "shingles")
    return (docs.select(F.col(id_col), F.col(text_col).alias("text"))
            .join(candidates, F.col(id_col).eqNullSafe(F.col("doc")))
            .withColumn("plain", F.concat(F.lit(" "), F.array_join(words_of("text"), " "), F.lit(" ")))
            .join(near, F.col("item").eqNullSafe(near[item_col]))
            .select(id_col, item_col, F.size("shingles").alias("n_shingles"),
                    (found / F.size("shingles")).alias("containment"))
            .where(F.col("containment") >= threshold)
            .groupBy(id_col, item_col).agg(F.max("n_shingles").alias("n_shingles"),
                                           F.max("containment").alias("containment")))


def without_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         **options) -> DataFrame:
    """The documents that hold no test item, with their own columns; each row is judged by its own text."""
    keyed = docs.select(F.struct("*").alias("row"), row_key(id_col, text_col).alias("key"), F.col(text_col).alias("text"))
    bad = store(contaminated(keyed, benchmark, id_col="key", text_col="text", **options).select("key").distinct(), "contaminated")
    return keyed.join(bad, "key", "left_anti").select("row.*")
