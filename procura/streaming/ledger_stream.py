"""The ledger read as a stream: a current table and running totals kept up to
date micro-batch by micro-batch.

Each micro-batch is merged into stored state with ``foreachBatch``:

* the current ledger: per id the row with the greatest modified_at;
* running totals (see :mod:`procura.streaming.live_tables`): for every
  line whose current version changes, its old contribution is subtracted
  and its new one added, so a later version replaces the earlier one and a
  repeated delivery counts once.

State versions are numbered by the micro-batch id and a batch always reads
the state committed before it.  When Spark re-runs a batch after a failure
or a restart, the batch recomputes the same version from the same input,
so nothing is counted twice; the streaming checkpoint tells where to resume.
Totals are summed as decimals so that adding and removing contributions
leaves no rounding residue.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from procura.functions.exprs import GOODS_RECEIVED_ACCOUNT, utc_day
from procura.operators.ledger import is_invoice, is_order, is_receipt, row_class_any_account
from procura.plans.maintenance import merge_latest
from procura.sources import versioned
from procura.sources.schemas import LEDGER

CO = "company_code"
DEC = "decimal(38,10)"


def ledger_file_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    """The ledger extract folder as a stream, oldest files first, with the declared schema."""
    return (
        spark.readStream.schema(LEDGER)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )


def run_until_caught_up(stream: DataFrame, on_batch: Callable[[DataFrame, int], None], checkpoint_dir: str) -> None:
    """Process everything available now in micro-batches, then stop.

    Progress is kept in ``checkpoint_dir``; a later call resumes after the
    last completed batch.
    """
    query = (
        stream.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_table_step(current_root: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that merges each batch into the stored current ledger."""

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        version = batch_id + 1
        previous = versioned.read_latest(spark, current_root, LEDGER, before=version)
        merged = merge_latest(previous, batch.select(*LEDGER.fieldNames()))
        versioned.write_version(merged, current_root, version, note=f"batch {batch_id}", partition_by=[CO])

    return step


# --- the two running-total views -------------------------------------------------

ACTIVITY_KEYS = [CO, "day", "row_class"]


def daily_activity_contribution(rows: DataFrame) -> DataFrame:
    """Per line: its (company, UTC day, row class), one line and its units."""
    return rows.select(
        "id", "modified_at",
        CO, utc_day("doc_date").alias("day"), row_class_any_account().alias("row_class"),
        F.col("units").cast(DEC).alias("units"), F.lit(1).cast("bigint").alias("n"),
    )


ORDER_ITEM_KEYS = [CO, "order_no", "item"]


def order_item_contribution(rows: DataFrame, account: str = GOODS_RECEIVED_ACCOUNT) -> DataFrame:
    """Per line: its order item and ordered / received / invoiced units; lines
    without an order number or outside these classes count zero."""
    o, r, i = is_order(account), is_receipt(account), is_invoice(account)
    counts = F.col("order_no").isNotNull() & (o | r | i)
    zero = F.lit(0).cast(DEC)
    return rows.select(
        "id", "modified_at", *ORDER_ITEM_KEYS,
        F.when(counts & o, -F.col("units")).otherwise(zero).cast(DEC).alias("ordered_units"),
        F.when(counts & r, -F.col("units")).otherwise(zero).cast(DEC).alias("received_units"),
        F.when(counts & i, F.col("units")).otherwise(zero).cast(DEC).alias("invoiced_units"),
        F.when(counts, 1).otherwise(0).cast("bigint").alias("n"),
    )


def read_totals(spark: SparkSession, totals_root: str, schema: StructType) -> DataFrame:
    """The latest committed totals with decimal measures as doubles; ``n`` is
    the number of current lines in the group."""
    t = versioned.read_latest(spark, totals_root, schema)
    return t.select(*[F.col(f.name).cast("double").alias(f.name) if f.dataType.typeName() == "decimal"
                      else F.col(f.name) for f in schema.fields])
