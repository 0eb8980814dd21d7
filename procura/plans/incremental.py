"""Keeping the stored open receipt lines current as ledger batches arrive.

Whether a receipt line is open depends only on the ledger lines of its own
order item (company, order, item) and on the master tables.  So after a
batch only the order items it touches are recomputed: the items of the
batch's lines and the items their previous versions belonged to.

The ledger extract itself (every delivered row, with its modified_at) is the
source of truth.  Batches that wait are prepared together: one pass over the
extract finds which version of a line counts after which batch, and stores
the lines of the touched items batch by batch.  Then one batch after the other
is applied.  It adds a version to the result, which holds the touched items
alone; of every item the latest version counts.  The commit note is the
processed watermark (the greatest modified_at covered), so a restarted job
continues after it.  What a batch shuffles and writes grows with the items it
touches, not with the ledger or the result.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from procura.functions.exprs import GOODS_RECEIVED_ACCOUNT, ts_literal
from procura.operators.ledger import is_invoice, is_receipt
from procura.plans.open_receipts import open_receipt_line_rows
from procura.sources import versioned
from procura.sources.schemas import LEDGER

CO = "company_code"
ITEM_KEY = [CO, "order_no", "item"]
RESULT_COLUMNS = [CO, "receipt_id", "order_no", "item", "direction", "received_units", "invoiced_units",
                  "total_received_units"]
# What decides whether a receipt line is open.
LINE_COLUMNS = ["id", *ITEM_KEY, "creditor", "kind", "subtype", "account", "origin", "units"]


def _result_root(root: str) -> str:
    return os.path.join(root, "result")


def progress(spark: SparkSession, root: str) -> tuple[int | None, dt.datetime | None]:
    """(last committed version, processed watermark), or (None, None) before the first batch."""
    res_root = _result_root(root)
    v = versioned.latest_version(spark, res_root)
    if v is None:
        return None, None
    note = versioned.last_note(spark, res_root)
    return v, dt.datetime.fromisoformat(note)


def touched_lines(extract: DataFrame, watermark: dt.datetime | None, ends: Sequence[dt.datetime],
                  account: str = GOODS_RECEIVED_ACCOUNT) -> DataFrame:
    """For each batch, the receipt and invoice lines of the order items it touches, as they stand after it.

    Batch ``i`` (from 1) holds the rows modified up to ``ends[i - 1]`` and after
    the end before it, or ``watermark``.  Lines that just left an item come
    too, with ``live`` false, so that an item without lines is known as touched.
    """
    modified = F.col("modified_at")
    after = [watermark, *ends[:-1]] if watermark else ends[:-1]
    arrived = sum(((modified > ts_literal(end)).cast("int") for end in after), F.lit(0 if watermark else 1))
    counts = is_receipt(account) | is_invoice(account)
    for key in ITEM_KEY:
        counts = counts & F.col(key).isNotNull()
    # Other lines carry only id and time through the shuffle.
    rows = extract.where(modified <= ts_literal(ends[-1])).select(
        "id", "modified_at", arrived.alias("arrived"), F.when(counts, F.struct(*LINE_COLUMNS)).alias("line"))
    later = F.lead("arrived").over(Window.partitionBy("id").orderBy("modified_at"))
    versions = (rows.withColumn("replaced", later).where("line IS NOT NULL AND (replaced IS NULL OR replaced > arrived)")
                .select("line.*", "arrived", "replaced"))
    item = Window.partitionBy(*ITEM_KEY)
    batches = F.array_union(F.collect_set("arrived").over(item), F.collect_set("replaced").over(item))
    return (versions.withColumn("batches", batches)
            .withColumn("batch", F.explode(F.filter("batches", lambda b: (b > 0) & (b >= F.col("arrived"))
                                                    & (F.col("replaced").isNull() | (b <= F.col("replaced"))))))
            .select(*LINE_COLUMNS, (F.col("replaced").isNull() | (F.col("batch") < F.col("replaced"))).alias("live"), "batch"))


def refresh_open_receipts(
    spark: SparkSession,
    root: str,
    extract: DataFrame,
    masters: Mapping[str, DataFrame],
    watermark: dt.datetime | None,
    ends: Sequence[dt.datetime],
    result_schema: StructType,
    previous_version: int | None,
    account: str = GOODS_RECEIVED_ACCOUNT,
) -> int | None:
    """Apply the waiting batches, one after the other: each holds the extract rows
    modified up to its end in ``ends`` and after the end before it.

    ``previous_version`` and ``watermark`` are the state the batches apply to
    (from :func:`progress`).  After each batch the open lines of the order items
    it touches are committed as the next version, with its end as the note.
    """
    if not ends:
        return previous_version
    folder = os.path.join(root, "touched", uuid.uuid4().hex)
    touched_lines(extract, watermark, ends, account).write.partitionBy("batch").parquet(folder)
    schema = StructType([*(LEDGER[c] for c in LINE_COLUMNS), StructField("live", BooleanType()), StructField("batch", LongType())])
    # The sums of invoices include amounts, which are not asked for here.
    amounts = {c: F.lit(None).cast(LEDGER[c].dataType) for c in ("amount_cur", "vat_amount", "rate")}
    stored = spark.read.schema(schema).parquet(folder).withColumns(amounts)
    version = -1 if previous_version is None else previous_version
    for number, end in enumerate(ends, 1):
        version += 1
        lines = stored.where(F.col("batch") == number)
        opened = open_receipt_line_rows(lines.where("live"), masters, account=account).select(*RESULT_COLUMNS)
        # A row without a receipt tells that the item was looked at, also where nothing of it is open.
        result = opened.unionByName(lines.select(*ITEM_KEY).distinct(), allowMissingColumns=True)
        versioned.write_version(result.withColumn("version", F.lit(version).cast("long")), _result_root(root), version,
                                note=end.isoformat())
    return version


def read_result(spark: SparkSession, root: str, result_schema: StructType) -> DataFrame:
    """The open receipt lines after the last batch: of every order item, those of its latest version."""
    log = versioned.commits(spark, _result_root(root))
    if log is None:
        return spark.createDataFrame([], result_schema).select(*RESULT_COLUMNS)
    folders = [row.folder for row in log.groupBy("version").agg(F.max_by("folder", "committed_at").alias("folder")).collect()]
    rows = spark.read.schema(StructType([*result_schema.fields, StructField("version", LongType())])).parquet(*folders)
    latest = F.max("version").over(Window.partitionBy(*ITEM_KEY))
    return (rows.withColumn("latest", latest).where("version = latest AND receipt_id IS NOT NULL").select(*RESULT_COLUMNS))
