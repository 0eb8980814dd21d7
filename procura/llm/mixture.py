"""Mixing sources to target weights along a curriculum.

Each source gets a target number of words from its weight, never more than a
set number of passes over its documents.  Within the run its intensity changes
from the start to the end of a schedule; the integral of that schedule is the
source's cumulative demand.  A document's place in its source's stream,
inverted through that demand, is its position in the training run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procura.llm.stored import store

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, passes: float) -> DataFrame:
    """``sizes`` (source, source_size) with each source's rank and target.

    Sources by name, null last, take ``weights`` in turn and share ``share``
    of all words.  A target stops at ``passes`` times the source's size, and
    the rest is shared again by weight.  That ends at one common level of
    words per unit of weight: the highest of those found when the sources
    that fill up first are taken as full one after another.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    fills = Window.orderBy(F.col("cap") / F.col("weight"), "rank")
    before, after = fills.rowsBetween(Window.unboundedPreceding, -1), fills.rowsBetween(0, Window.unboundedFollowing)
    whole = Window.partitionBy()
    level = (share * F.sum("source_size").over(whole) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) \
        / F.sum("weight").over(after)
    return (sizes.withColumn("rank", F.row_number().over(by_name) - 1)
            .withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))),
                                               (F.col("rank") % len(weights) + 1).cast("int")))
            .withColumn("cap", F.col("source_size") * float(passes))
            .withColumn("level", level)
            .withColumn("level", F.max("level").over(whole))
            .select("source", "source_size", "rank",
                    F.greatest(F.lit(0.0), F.least("cap", F.col("weight") * F.col("level"))).alias("target")))


def position(words: Column, target: Column, start: Column, end: Column) -> Column:
    """When, from 0 to 1, a source has asked for ``words`` of its ``target``.

    Its intensity runs linearly from ``start`` to ``end``, so the demand up to
    t is proportional to start * t + (end - start) * t * t / 2; this is its
    inverse.
    """
    part = F.least(F.lit(1.0), words / target)
    root = F.sqrt(start * start + (end * end - start * start) * part)
    return F.when(part <= 0, F.lit(0.0)).otherwise((start + end) * part / (start + root))


def assigned(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, passes: int = 2,
                schedule: Sequence[tuple[float, float]] = ((1.0, 1.0), (0.5, 1.5), (1.5, 0.5)),
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                carry: Sequence[str] = ()) -> DataFrame:
    """What the mix takes of every document, one row per input row.

    Returns ``carry`` columns in the struct ``row``, the id, ``size`` (words),
    ``source_size``, ``target``, ``taken`` (words, repeats counted) and
    ``positions``, one per use of the document.  Whole documents are taken, in
    an order fixed by a hash of their id, until their source's target is
    reached to within half a document.  Null and empty texts have size 0 and
    are never taken.  A null source is a source of its own.
    """
    order_key = F.xxhash64(F.col(id_col))
    rows = docs.select(
        F.struct(*carry).alias("row") if carry else F.lit(None).cast("int").alias("row"), F.col(id_col),
        F.col(source_col).cast("string").alias("source"), order_key.alias("key"),
        F.shiftrightunsigned(order_key, 54).alias("bucket"),
        F.coalesce(F.regexp_count(F.col(text_col).cast("string"), F.lit(WORD)), F.lit(0)).cast("long").alias("size"))

    # 1024 buckets a source: a large source is summed by many tasks.
    buckets = rows.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    buckets = store(buckets, "mixture_buckets")
    sizes = buckets.groupBy("source").agg(F.sum("words").alias("source_size"))
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    targets = source_targets(sizes, weights, share, passes).withColumnRenamed("source", "name")
    places = store(
        buckets.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
        .join(targets, F.col("source").eqNullSafe(F.col("name")))
        .select("name", F.col("bucket").alias("place"), "before", "source_size", "target", "rank"), "mixture_places")

    running = Window.partitionBy("source", "bucket").orderBy("key", id_col, "size") \
        .rowsBetween(Window.unboundedPreceding, 0)
    begun = F.array(*(F.array(F.lit(float(a)), F.lit(float(b))) for a, b in schedule))
    pace = F.element_at(begun, (F.col("rank") % len(schedule) + 1).cast("int"))
    used = F.filter(F.transform(F.sequence(F.lit(0), F.lit(passes - 1)),
                                lambda i: F.col("middle") + i * F.col("source_size")), lambda w: w < F.col("target"))
    return (rows.join(places, F.col("source").eqNullSafe(F.col("name")) & (F.col("bucket") == F.col("place")))
            .withColumn("middle", F.col("before") + F.sum("size").over(running) - F.col("size") / 2)
            .withColumn("used", F.when(F.col("size") > 0, used).otherwise(F.array().cast("array<double>")))
            .withColumn("pace", pace)
            .withColumn("positions", F.transform("used", lambda w: position(
                w, F.col("target"), F.element_at("pace", 1), F.element_at("pace", 2))))
            .select("row", id_col, "size", "source_size", "target",
                    (F.col("size") * F.size("used")).cast("long").alias("taken"), "positions"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """What the mix takes of every document, as ``assigned``, sorted by its first position."""
    return assigned(docs, id_col=id_col, **options).drop("row").orderBy(
        F.try_element_at("positions", F.lit(1)).asc_nulls_last(), id_col)


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The documents in training order, each as often as the mix takes it, with their own columns."""
    mixed = assigned(docs, id_col=id_col, carry=docs.columns, **options)
    return (mixed.select("row", F.explode("positions").alias("position"))
            .orderBy("position").select("row.*"))
