"""Per company and day, ledger lines accepted and dropped behind a watermark,
from the ledger read as a stream in arrival order.

Each micro-batch (lines arriving in created_at order) is tagged with the
per-line watermark rule of :func:`procura.plans.sequence.tag_late`, carrying
the greatest doc_date seen in earlier batches.  Lines of ids already seen in
an earlier batch are ignored (an id counts once, as its first version).
State - seen ids, the greatest doc_date and the counts - is kept in
versioned tables numbered by the batch id, so a re-run batch recomputes the
same version and a restart continues after the last committed one.  A version
of the seen ids holds only those that its batch brought.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampType

from procura.functions.exprs import utc_day
from procura.plans.sequence import first_versions, tag_late
from procura.sources import versioned

CO = "company_code"
SEEN = StructType([StructField("id", LongType())])
HIGH = StructType([StructField("max_doc_date", TimestampType())])
COUNTS = StructType([
    StructField(CO, StringType()),
    StructField("day", DateType()),
    StructField("accepted", LongType()),
    StructField("late", LongType()),
])


def _roots(root: str) -> tuple[str, str, str]:
    return os.path.join(root, "seen"), os.path.join(root, "high"), os.path.join(root, "counts")


def watermark_step(root: str, delay: dt.timedelta = dt.timedelta(days=7)) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function updating the accepted / late counts."""
    seen_root, high_root, counts_root = _roots(root)

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        version = batch_id + 1
        seen = versioned.read_all(spark, seen_root, SEEN, before=version)
        high = versioned.read_latest(spark, high_root, HIGH, before=version)
        counts = versioned.read_latest(spark, counts_root, COUNTS, before=version)

        # Kept rows hold all columns they come with, so the others are dropped first.
        lines = batch.select("id", CO, "doc_date", "created_at", "modified_at")
        rows = first_versions(lines).join(seen, "id", "left_anti").persist()
        earlier_max = high.select(F.max("max_doc_date")).scalar()
        tagged = tag_late(rows, delay, earlier_max)
        new_counts = (
            tagged.withColumn("day", utc_day("doc_date"))
            .groupBy(CO, "day")
            .agg(F.count(F.when(~F.col("late"), 1)).alias("accepted"),
                 F.count(F.when(F.col("late"), 1)).alias("late"))
        )
        merged = counts.unionByName(new_counts).groupBy(CO, "day").agg(
            F.sum("accepted").alias("accepted"), F.sum("late").alias("late")
        )
        new_high = high.unionByName(rows.select(F.col("doc_date").alias("max_doc_date"))).agg(
            F.max("max_doc_date").alias("max_doc_date")
        )
        versioned.write_version(merged, counts_root, version, note=f"batch {batch_id}")
        versioned.write_version(new_high, high_root, version, note=f"batch {batch_id}")
        versioned.write_version(rows.select("id"), seen_root, version, note=f"batch {batch_id}")
        rows.unpersist()

    return step


def read_counts(spark, root: str) -> DataFrame:
    return versioned.read_latest(spark, _roots(root)[2], COUNTS)
