"""Table loading: one parquet dataset per table, read with its declared schema.

A table path may be a single parquet file or a directory of files, possibly
partitioned by ``company_code``; Spark prunes partitions and pushes filters
and column selections into the scan either way.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procura.sources.schemas import SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    """Where table ``name`` lives under ``base_dir``: ``name.parquet`` or ``name/``."""
    single = os.path.join(base_dir, f"{name}.parquet")
    if "://" in base_dir or os.path.exists(single):
        return single
    return os.path.join(base_dir, name)


def load_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one purchasing table with its declared schema."""
    if name not in SCHEMAS:
        raise KeyError(f"unknown table {name!r}; known: {sorted(SCHEMAS)}")
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def load_tables(
    spark: SparkSession, base_dir: str, names: Iterable[str] | None = None
) -> dict[str, DataFrame]:
    """Read several tables (all by default) into a name -> DataFrame mapping."""
    return {n: load_table(spark, base_dir, n) for n in (names or SCHEMAS)}


# Tables whose rows belong to one company.  employee_companies is shared:
# restricting it would change which company an employee resolves to.
PER_COMPANY = frozenset({
    "ledger", "order_lines", "order_headers", "supplier_items", "articles", "vat_codes",
    "payment_terms", "payments", "journals", "journal_entries", "companies",
})


class UnknownCompanyError(ValueError):
    """A requested company code is not in the company registry."""


def check_company_codes(companies: DataFrame, codes: Iterable[str]) -> list[str]:
    """Validate requested company codes against the registry.

    Only the requested codes travel to the driver (a bounded, caller-supplied
    list), never the registry itself.
    """
    wanted = sorted(set(codes))
    if not wanted:
        return wanted
    found = {
        r.company_code
        for r in companies.where(F.col("company_code").isin(wanted))
        .select("company_code")
        .distinct()
        .collect()
    }
    missing = [c for c in wanted if c not in found]
    if missing:
        raise UnknownCompanyError(f"company codes not in the registry: {missing}")
    return wanted


def load_companies(
    tables: Mapping[str, DataFrame],
    codes: Iterable[str] | None = None,
    names: Iterable[str] | None = None,
) -> dict[str, DataFrame]:
    """Restrict per-company tables to the requested company codes.

    ``codes=None`` means every company of the registry.  Unknown codes raise
    :class:`UnknownCompanyError` before any data is read.  The restriction is
    a plain filter on ``company_code``, so on a table partitioned by company
    only the requested partitions are scanned.
    """
    selected = dict(tables) if names is None else {n: tables[n] for n in names}
    if codes is None:
        return selected
    wanted = check_company_codes(tables["companies"], codes)
    return {
        name: (df.where(F.col("company_code").isin(wanted)) if name in PER_COMPANY else df)
        for name, df in selected.items()
    }
