"""A stored table that is replaced version by version.

Each version is a complete parquet dataset in its own new folder
``root/v=<n>-<attempt>``; a version counts only after it is recorded in the
commit log ``root/_commits`` (a tiny JSON dataset appended to after the
data is written).  Readers always take the highest committed version, so a
job that dies half way leaves the previous version in place.  Nothing is
ever overwritten or deleted: re-running a step writes a fresh attempt
folder and commits it again, and readers take the latest commit of a
version.  Only Spark reads and writes are used, so the same code runs on
local disks, HDFS or object stores.

With a table format that supports MERGE (Delta Lake, Iceberg) the merge
steps built on this would be a single MERGE INTO statement.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

COMMIT_SCHEMA = StructType([
    StructField("version", LongType(), False),
    StructField("folder", StringType(), False),
    StructField("note", StringType(), True),
    StructField("committed_at", TimestampType(), True),
])


def _commits_path(root: str) -> str:
    return os.path.join(root, "_commits")


def new_attempt_path(root: str, version: int) -> str:
    return os.path.join(root, f"v={version}-{uuid.uuid4().hex}")


def _latest_commit(spark: SparkSession, root: str, version: int | None = None, before: int | None = None):
    log = commits(spark, root)
    if log is None:
        return None
    if version is not None:
        log = log.where(F.col("version") == version)
    if before is not None:
        log = log.where(F.col("version") < before)
    return log.orderBy(F.col("version").desc(), F.col("committed_at").desc()).first()


def version_path(spark: SparkSession, root: str, version: int) -> str:
    """Folder of the latest committed attempt of ``version``."""
    row = _latest_commit(spark, root, version)
    if row is None:
        raise FileNotFoundError(f"version {version} of {root} is not committed")
    return row.folder


def commits(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.schema(COMMIT_SCHEMA).json(_commits_path(root))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def latest_version(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    """Highest committed version (below ``before`` when given), or None."""
    log = commits(spark, root)
    if log is None:
        return None
    if before is not None:
        log = log.where(F.col("version") < before)
    row = log.agg(F.max("version").alias("v")).first()
    return None if row is None or row.v is None else int(row.v)


def last_note(spark: SparkSession, root: str) -> str | None:
    """The note of the highest committed version (e.g. a processed watermark)."""
    row = _latest_commit(spark, root)
    return None if row is None else row.note


def read_version(spark: SparkSession, root: str, version: int, schema: StructType | None = None) -> DataFrame:
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(version_path(spark, root, version))


def read_latest(spark: SparkSession, root: str, schema: StructType, before: int | None = None) -> DataFrame:
    """The highest committed version, or an empty table of ``schema``."""
    latest = _latest_commit(spark, root, before=before)
    if latest is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(latest.folder)


def read_all(spark: SparkSession, root: str, schema: StructType, before: int | None = None) -> DataFrame:
    """The rows of all committed versions (below ``before`` when given), where each holds only what it adds."""
    log = commits(spark, root)
    if log is None:
        return spark.createDataFrame([], schema)
    if before is not None:
        log = log.where(F.col("version") < before)
    latest = log.groupBy("version").agg(F.max_by("folder", "committed_at").alias("folder")).collect()
    if not latest:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*(row.folder for row in latest))


def write_version(df: DataFrame, root: str, version: int, note: str | None = None,
                  partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a new attempt of version ``version`` and commit it."""
    folder = new_attempt_path(root, version)
    writer = df.write.mode("errorifexists")
    if partition_by:
        df = df.sortWithinPartitions(*partition_by)
        writer = df.write.mode("errorifexists").partitionBy(*partition_by)
    writer.parquet(folder)
    commit(df.sparkSession, root, version, folder, note)


def commit(spark: SparkSession, root: str, version: int, folder: str, note: str | None = None) -> None:
    """Record ``folder``, completely written, as version ``version`` of ``root``."""
    entry = spark.createDataFrame(
        [(int(version), folder, note, dt.datetime.now(dt.timezone.utc))], COMMIT_SCHEMA
    )
    entry.coalesce(1).write.mode("append").json(_commits_path(root))
