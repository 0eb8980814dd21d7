"""Purchasing tables that every company keeps in a store of its own.

The registry of companies names each store: a folder with one Parquet dataset
per table, without a company code.  Stores of different ages differ in their
columns; loading reconciles them with the declared schemas.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procura.sources.schemas import SCHEMAS
from procura.sources.tables import PER_COMPANY, check_company_codes

CO = "company_code"
STORE_TABLES = tuple(sorted(PER_COMPANY - {"companies", "payments"}))


class MissingStoreError(FileNotFoundError):
    """A requested company has no store, or its store lacks a table."""


def open_store_table(spark: SparkSession, root: str, code: str, database: str | None, table: str) -> DataFrame:
    """One table of one company's store as it is stored."""
    path = f"{root.rstrip('/')}/{database}/{table}.parquet"
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        raise MissingStoreError(f"company {code} has no table {table} in its store {database!r}") from error


def reconciled(parts: dict[str, DataFrame], table: str) -> DataFrame:
    """One table from the stores of several companies, each row with its company's code.

    Declared columns take their declared types; those that a store lacks are
    null.  Further columns are kept, as text where stores disagree on the type.
    """
    declared = [f for f in SCHEMAS[table].fields if f.name != CO]
    types = defaultdict(set)
    for df in parts.values():
        for field in df.schema.fields:
            types[field.name].add(field.dataType)
    further = [c for c in sorted(types) if c not in SCHEMAS[table].fieldNames()]

    def adapted(code: str, df: DataFrame) -> DataFrame:
        own = set(df.columns)
        columns = [F.lit(code).alias(CO)]
        columns += [(F.col(f.name) if f.name in own else F.lit(None)).cast(f.dataType).alias(f.name) for f in declared]
        for c in further:
            kind = next(iter(types[c])) if len(types[c]) == 1 else "string"
            columns.append((F.col(f"`{c}`") if c in own else F.lit(None)).cast(kind).alias(c))
        return df.select(*columns)

    return reduce(DataFrame.unionByName, (adapted(code, df) for code, df in parts.items()))


def load_company_stores(companies: DataFrame, root: str, target: str, codes: Iterable[str] | None = None) -> DataFrame:
    """Combine the companies' stores under ``root`` into one table per name under ``target``, in folders by company.

    ``codes`` are the companies to load, by default all registered ones; only
    their stores are read.  A code that the registry doesn't know, or a company
    without a store, fails the job before anything is written.  Returns per
    company and table the rows ``loaded`` and the names of columns ``missing``
    from the store or ``extra`` in it.
    """
    spark = companies.sparkSession
    if codes is not None:
        companies = companies.where(F.col(CO).isin(check_company_codes(companies, codes)))
    stores = {row[0]: row[1] for row in companies.select(CO, "database_name").collect()}  # the registry names each store
    parts = {table: {code: open_store_table(spark, root, code, database, table) for code, database in sorted(stores.items())}
             for table in STORE_TABLES}

    found, counts = [], []
    for table, by_code in parts.items() if stores else ():
        declared = set(SCHEMAS[table].fieldNames())
        found += [(code, table, sorted(declared - set(df.columns) - {CO}), sorted(set(df.columns) - declared))
                  for code, df in by_code.items()]
        combined, path = reconciled(by_code, table), f"{target}/{table}"
        # Every task holds rows of one company, so it writes one file.
        combined.write.mode("errorifexists").partitionBy(CO).parquet(path)
        written = spark.read.schema(combined.schema).parquet(path)
        counts.append(written.groupBy(CO).agg(F.count("*").alias("loaded")).withColumn("table_name", F.lit(table)))
    report = spark.createDataFrame(found, f"{CO} string, table_name string, missing array<string>, extra array<string>")
    if not counts:
        return report.select(CO, "table_name", F.lit(0).cast("long").alias("loaded"), "missing", "extra")
    return report.join(reduce(DataFrame.unionByName, counts), [CO, "table_name"], "left").select(
        CO, "table_name", F.coalesce("loaded", F.lit(0)).cast("long").alias("loaded"), "missing", "extra")
