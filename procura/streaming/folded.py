"""Totals over the current ledger, kept up to date delivery by delivery.

Every ledger line adds to one row of the totals.  A newer version of a line
takes the older one's share back and adds its own; a repeated or older one
changes nothing, so deliveries may come in any order and more than once.

The totals are stored in parts (folders by some of their columns), and a
delivery replaces only the parts whose totals it changes.  It first stores the
lines that count anew, next to the versions they replace, and then folds them
in; each part remembers the last delivery folded into it.  A job that dies half
way is finished by the next one.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from procura.sources.schemas import LEDGER


@dataclass(frozen=True)
class Totals:
    """A stored table of totals.

    ``share`` maps ledger rows to id, modified_at, the ``keys`` of the row they
    add to, and measures.  It keeps every row; the measure ``n`` is 1 where a
    row counts, else 0.  ``parts`` are the keys that name the folders.  Where
    these are many and ``small``, a task writes as many of them as make up its
    usual size, and each is one file.
    """

    root: str
    parts: tuple[str, ...]
    keys: tuple[str, ...]
    share: Callable[[DataFrame], DataFrame]
    small: bool = False


@lru_cache(maxsize=64)
def _schema(spark: SparkSession, totals: Totals) -> StructType:
    fields = totals.share(spark.createDataFrame([], LEDGER)).schema.fields
    return StructType([StructField(f.name, f.dataType, True) for f in fields])


def _measures(spark: SparkSession, totals: Totals) -> list[str]:
    return [c for c in _schema(spark, totals).names if c not in ("id", "modified_at", *totals.keys)]


def _read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A stored dataset; empty before the first delivery."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.range(0).select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in schema))


LOG = StructType([StructField("version", LongType()), StructField("delivery", StringType()), StructField("folded", BooleanType())])


def _note(spark: SparkSession, totals: Totals, version: int, delivery: str, folded: bool) -> None:
    values = (version, delivery, folded)
    (spark.range(1, numPartitions=1).select(*(F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(values, LOG)))
     .write.mode("append").parquet(f"{totals.root}/log"))


def _stored(spark: SparkSession, totals: Totals) -> DataFrame:
    """The totals as stored: rows that no line adds to any more keep their part alive with ``n`` 0."""
    schema = _schema(spark, totals)
    fields = [schema[c] for c in (*totals.keys, *_measures(spark, totals))]
    return _read(spark, f"{totals.root}/totals", StructType([*fields, StructField("version", LongType())]))


def read_totals(spark: SparkSession, totals: Totals) -> DataFrame:
    """The totals over all lines delivered so far: keys and measures."""
    return _stored(spark, totals).where("n <> 0").drop("version")


def _fold(spark: SparkSession, totals: Totals, delivery: str, again: bool) -> None:
    """Add what noted lines changed to the stored parts, version by version; ``again`` skips parts that have it already."""
    schema, measures = _schema(spark, totals), _measures(spark, totals)
    # Folders name the versions: constants would have Spark compile the same steps anew for each of them.
    lines = (spark.read.schema(StructType([*schema.fields, StructField("old", schema), StructField("version", LongType())]))
             .parquet(f"{totals.root}/lines/delivery={delivery}"))
    sums = [F.sum(m).cast(schema[m].dataType).alias(m) for m in measures]
    changed = " OR ".join(f"{m} <> 0" for m in measures)
    withdrawn = lines.where("old IS NOT NULL").select("old.*", "version").withColumns({m: -F.col(m) for m in measures})
    shares = lines.drop("old").unionByName(withdrawn).where(changed).select(*totals.keys, *measures, "version")

    # Parts travel as hashes, never more of them than there are folders to write.
    part = F.xxhash64(*totals.parts)
    touched: dict[int, list[int]] = {}
    for row in (shares.groupBy("version", *totals.keys).agg(*sums).where(changed)
                .select("version", part.alias("part")).distinct().collect()):
        touched.setdefault(row.version, []).append(row.part)
    done = dict(_stored(spark, totals).groupBy(part).agg(F.max("version")).collect()) if again else {}
    for version in sorted(touched):
        parts = [p for p in touched[version] if done.get(p, 0) < version]
        if not parts:
            continue
        rows = _stored(spark, totals).unionByName(shares.where(F.col("version") == version)).where(part.isin(*parts))
        if totals.small:
            rows = rows.repartition(*totals.parts)  # without a number, Spark fits the tasks to the size of the rows
        after = rows.groupBy(*totals.keys).agg(*sums, F.max("version").alias("version"))
        if not totals.small:
            after = after.hint("rebalance", *totals.parts)  # a part is one file unless it is large
        (after.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*totals.parts).parquet(f"{totals.root}/totals"))


def apply_delivery(totals: Totals, delivery: DataFrame) -> None:
    """Bring the stored totals up to date with a delivery of ledger rows."""
    apply_deliveries(totals, delivery, F.lit(1), 1)


def apply_deliveries(totals: Totals, rows: DataFrame, number: Column, count: int) -> None:
    """Apply deliveries that wait, one after the other: ``number`` (1 to ``count``) is the delivery of each of the ``rows``.

    All lines are compared with their earlier versions at once; the totals are
    stored after each delivery.
    """
    spark = rows.sparkSession
    schema = _schema(spark, totals)
    log = sorted(_read(spark, f"{totals.root}/log", LOG).collect())
    last = log[-1].version if log else 0
    if log and not log[-1].folded:
        _fold(spark, totals, log[-1].delivery, again=True)
        _note(spark, totals, last, log[-1].delivery, True)

    lines = _read(spark, f"{totals.root}/lines",
                  StructType([*schema.fields, StructField("delivery", StringType()), StructField("version", LongType())]))
    known = (lines.where(F.col("delivery").isin(*{entry.delivery for entry in log})).drop("delivery")
             .join(rows.select("id"), "id", "left_semi"))
    # A share keeps its line's id as it is, so the version travels in it.
    new = (totals.share(rows.withColumn("id", F.struct("id", (number + last).cast("long").alias("version"))))
           .withColumns({"version": F.col("id.version"), "id": F.col("id.id")}))
    # What counted before each line: the newest of the earlier deliveries, or of its own.
    before = Window.partitionBy("id").orderBy("version", F.desc("modified_at")).rowsBetween(Window.unboundedPreceding, -1)
    line = F.struct("modified_at", F.struct(*schema.names).alias("line"))
    newest = new.unionByName(known).withColumn("old", F.max(line).over(before)["line"])
    own = uuid.uuid4().hex
    (newest.where(F.col("version") > last).where("old IS NULL OR modified_at > old.modified_at").hint("rebalance", "version")
     .write.partitionBy("version").parquet(f"{totals.root}/lines/delivery={own}"))
    _note(spark, totals, last + count, own, False)
    _fold(spark, totals, own, again=False)
    _note(spark, totals, last + count, own, True)
