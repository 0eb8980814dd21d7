"""Stored tables: the current ledger, its classified form, merges of new
ledger batches, the quarantine of unusable lines and file exports.

Writers take the target path as an argument.  Tables that reports read
again are partitioned by ``company_code``, so a report for some companies
scans only their folders.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from procura.functions.exprs import GOODS_RECEIVED_ACCOUNT
from procura.operators.ledger import classify, current_ledger, latest_per_key
from procura.sources import versioned
from procura.sources.schemas import LEDGER
from procura.sources.tables import check_company_codes

CO = "company_code"

CLASSIFIED_COLUMNS = ["id", CO, "row_class", "direction", "order_no", "item", "creditor", "units"]


def write_partitioned(df: DataFrame, path: str, by: str = CO) -> None:
    """Overwrite ``path`` with ``df`` as parquet, one folder per value of ``by``.

    Rows are first rebalanced by ``by``: small companies get one file each, and
    a large one is spread over as many tasks as its size needs.
    """
    df.hint("rebalance", by).write.mode("errorifexists").partitionBy(by).parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table written by :func:`write_partitioned`, columns in ``schema`` order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def ledger_classified(current: DataFrame, account: str = GOODS_RECEIVED_ACCOUNT) -> DataFrame:
    """Every current ledger line tagged as order, receipt, invoice or other, with direction."""
    return classify(current, account).select(*CLASSIFIED_COLUMNS)


def merge_latest(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Stored rows merged with a batch by id; per id the greatest modified_at wins.

    Repeating the batch, or splitting it into pieces merged one after the
    other, gives the same table.  One shuffle on id.
    """
    return latest_per_key(stored.unionByName(batch), ["id"])


def create_ledger_table(root: str, rows: DataFrame) -> int:
    """Start a stored current-ledger table at ``root`` from ``rows`` (version 0)."""
    versioned.write_version(current_ledger(rows), root, 0, note="base", partition_by=[CO])
    return 0


def upsert_ledger(spark: SparkSession, root: str, batch: DataFrame, schema: StructType = LEDGER) -> int:
    """Merge ``batch`` into the stored current ledger at ``root``; returns the new version."""
    v = versioned.latest_version(spark, root)
    stored = versioned.read_latest(spark, root, schema)
    merged = merge_latest(stored.select(*schema.fieldNames()), batch.select(*schema.fieldNames()))
    new = 0 if v is None else v + 1
    versioned.write_version(merged, root, new, note="merge", partition_by=[CO])
    return new


def read_ledger_table(spark: SparkSession, root: str, schema: StructType = LEDGER) -> DataFrame:
    return versioned.read_latest(spark, root, schema).select(*schema.fieldNames())


def load_company_ledger(
    ledger: DataFrame, companies: DataFrame, codes: Iterable[str] | None = None
) -> DataFrame:
    """The current ledger of the requested companies (all registered ones by default).

    Unknown codes fail before any ledger data is read.  A requested list
    becomes an ``IN`` filter that reaches the scan (and prunes company
    folders of a partitioned table); the default keeps the registry's
    companies with a semi-join against the small registry.
    """
    if codes is None:
        rows = ledger.join(companies.select(CO), CO, "left_semi")
    else:
        wanted = check_company_codes(companies, codes)
        rows = ledger.where(F.col(CO).isin(wanted))
    return current_ledger(rows)


def export_json(df: DataFrame, path: str, by: str | None = CO) -> None:
    """Write rows as JSON objects (one per line), one folder per ``by`` value if given.

    Every column is written, nulls as explicit nulls, timestamps as ISO-8601
    text in UTC.  The folder column is a copy, so each object keeps its own
    ``by`` key.
    """
    writer = df.withColumn("company", F.col(by)).write.partitionBy("company") if by else df.write
    (
        writer.mode("errorifexists")
        .option("ignoreNullFields", "false")
        .option("timeZone", "UTC")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .json(path)
    )


def read_json_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return (
        spark.read.schema(schema)
        .option("timeZone", "UTC")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .json(path)
        .select(*schema.fieldNames())
    )


def export_replies(reports: Mapping[str, DataFrame], companies: DataFrame, root: str) -> DataFrame:
    """Write each company's rows of each report as JSON and count the objects of every reply.

    The replies of one run form a new version under ``root``, in folders
    ``reply=NAME/company=CODE``; it replaces the earlier one once all of it is
    written, so a run that dies leaves the last replies in force.  Companies
    without rows in a report get no folder and count 0; rows of companies
    that are not registered are left out.
    """
    spark = companies.sparkSession
    before = versioned.latest_version(spark, root)
    version = 0 if before is None else before + 1
    folder = versioned.new_attempt_path(root, version)
    for name, report in reports.items():
        export_json(report.join(companies.select(CO), CO, "left_semi"), f"{folder}/reply={name}")
    versioned.commit(spark, root, version, folder, "replies")
    written = spark.read.schema(f"{CO} string, reply string, company string").json(folder)
    objects = written.groupBy(CO, "reply").agg(F.count("*").alias("objects"))
    expected = companies.select(CO, F.explode(F.array(*map(F.lit, reports))).alias("reply"))
    return expected.join(objects, [CO, "reply"], "left").select(
        CO, "reply", F.coalesce("objects", F.lit(0)).alias("objects"))
