"""Captured supplier invoices: the per-company list and the checks around it.

Captured invoices are not stored per company.  An invoice belongs to the
company of the employee who captured it; an employee registered with several
companies is resolved to the greatest company code (by code point).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procura.functions import filters
from procura.functions.exprs import day_text, month_text
from procura.functions.filters import InvoiceFilter
from procura.functions.text import normalised_name

INVOICE_COLUMNS = ["id", "invoice_id", "creditor_name", "invoice_date", "amount", "register_status"]


def employee_company(employee_companies: DataFrame) -> DataFrame:
    """One row per employee: the greatest of its company codes.

    A partial (map-side) max aggregate, so repeated rows and a hot employee
    cost nothing extra in the shuffle.
    """
    return employee_companies.groupBy("employee").agg(F.max("company_code").alias("company_code"))


def _with_company(captured_invoices: DataFrame, employee_companies: DataFrame) -> DataFrame:
    # Inner join: invoices with a null or unknown employee have no company.
    return captured_invoices.join(employee_company(employee_companies), "employee", "inner")


def _invoice_output(df: DataFrame, with_company: bool = False) -> DataFrame:
    cols = [
        F.col("id"),
        F.col("invoice_id"),
        F.col("creditor_name"),
        day_text("invoice_date").alias("invoice_date"),
        F.col("amount"),
        F.col("register_status"),
    ]
    if with_company:
        cols = [F.col("company_code")] + cols
    return df.select(*cols)


def invoice_list(
    captured_invoices: DataFrame,
    employee_companies: DataFrame,
    company: str,
    flt: InvoiceFilter = InvoiceFilter(),
) -> DataFrame:
    """One company's captured invoices under optional filters.

    Ranges follow the report rule: both bounds -> inclusive between, one bound
    -> equality with it.  Name and status compare exactly.  All filters are
    plain predicates on ``captured_invoices`` and reach the parquet scan.
    """
    if company is None:
        raise ValueError("company is required")
    inv = filters.apply(
        captured_invoices,
        filters.range_or_point("invoice_id", flt.invoice_id_from, flt.invoice_id_to),
        filters.range_or_point("invoice_date", flt.date_from, flt.date_to),
        filters.range_or_point("amount", flt.amount_from, flt.amount_to),
        filters.eq("creditor_name", flt.creditor_name),
        filters.eq("register_status", flt.register_status),
    )
    emp = employee_company(employee_companies).where(F.col("company_code") == company)
    return _invoice_output(inv.join(emp, "employee", "inner"))


def invoice_list_all_companies(captured_invoices: DataFrame, employee_companies: DataFrame) -> DataFrame:
    """Every company's invoice list in one run; each invoice appears at most once."""
    return _invoice_output(_with_company(captured_invoices, employee_companies), with_company=True)


def captured_invoice_orphans(captured_invoices: DataFrame, employee_companies: DataFrame) -> DataFrame:
    """Invoices that no company list shows: no employee, or an employee without company."""
    known = employee_companies.select("employee").distinct()
    unknown = captured_invoices.where(F.col("employee").isNotNull()).join(known, "employee", "left_anti")
    missing = captured_invoices.where(F.col("employee").isNull())
    return missing.select("id", "invoice_id", "employee", "amount", F.lit("no_employee").alias("reason")).unionByName(
        unknown.select("id", "invoice_id", "employee", "amount", F.lit("unknown_employee").alias("reason"))
    )


def captured_invoices_monthly(captured_invoices: DataFrame, employee_companies: DataFrame) -> DataFrame:
    """Invoices per company, month and register status, with totals and credit notes."""
    inv = _with_company(captured_invoices.where(F.col("invoice_date").isNotNull()), employee_companies)
    return (
        inv.withColumn("month", month_text("invoice_date"))
        .groupBy("company_code", "month", "register_status")
        .agg(
            F.count(F.lit(1)).alias("invoices"),
            F.sum("amount").alias("amount"),
            F.count(F.when(F.col("amount") < 0, 1)).alias("credit_notes"),
        )
    )


def employee_invoice_workload(captured_invoices: DataFrame) -> DataFrame:
    """Per employee: invoices captured, their amount, unregistered ones and the period."""
    return (
        captured_invoices.where(F.col("employee").isNotNull())
        .groupBy("employee")
        .agg(
            F.count(F.lit(1)).alias("invoices"),
            F.sum("amount").alias("amount"),
            F.count(F.when(F.col("register_status").isNull(), 1)).alias("unregistered"),
            F.min("captured_at").alias("first_captured"),
            F.max("captured_at").alias("last_captured"),
        )
    )


def captured_invoice_duplicates(captured_invoices: DataFrame) -> DataFrame:
    """Invoices captured twice: same normalised supplier name, date and amount.

    ``ids`` lists the group's ids; its length is bounded by how often one
    invoice is captured again, which a key cannot inflate without also being
    reported as a duplicate of itself.  Grouping is partial (map side).
    """
    return (
        captured_invoices.where(F.col("invoice_date").isNotNull())
        .withColumn("name", normalised_name("creditor_name"))
        .groupBy("name", "invoice_date", "amount")
        .agg(F.sort_array(F.collect_list("id")).alias("ids"), F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= 2)
    )


def creditor_name_variants(captured_invoices: DataFrame) -> DataFrame:
    """Normalised supplier names written in two or more raw spellings.

    The spellings list holds distinct raw names of one normalised name; it is
    built from a per-(name, spelling) pre-aggregate, so the group sees each
    spelling once however many invoices carry it.
    """
    per_spelling = (
        captured_invoices.withColumn("name", normalised_name("creditor_name"))
        .groupBy("name", "creditor_name")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_spelling.groupBy("name")
        .agg(
            F.sort_array(F.collect_list("creditor_name")).alias("spellings"),
            F.sum("n").alias("invoices"),
        )
        .where(F.size("spellings") >= 2)
    )
