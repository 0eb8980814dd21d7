"""Purchase-journal summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procura.functions.exprs import day_text, month_text

# Journals whose entries are summarised by default.
DEFAULT_ENTRY_JOURNALS = (" 60", " 64", " 67")
# Entry statuses that count: posted (P) and entered (E).
DEFAULT_STATUSES = ("P", "E")
# Journal types left out of the summary by default.
DEFAULT_EXCLUDED_TYPES = ("W", "T", "R", "V", "M", "K", "B", "G")
# Balance-type journals, totalled by closing minus opening instead of amount.
BALANCE_TYPES = ("K", "G", "B")


def journal_list(
    journals: DataFrame,
    journal_entries: DataFrame,
    entry_journals: Sequence[str] = DEFAULT_ENTRY_JOURNALS,
    statuses: Sequence[str] = DEFAULT_STATUSES,
    excluded_types: Sequence[str] = DEFAULT_EXCLUDED_TYPES,
) -> DataFrame:
    """Per company and journal: qualifying entries, last entry date and total.

    Entries are filtered first (their predicates reach the scan), aggregated
    per (company, journal, type) map side, and only then joined to the
    journal rows, so the join sees one row per journal.  Balance-type
    journals total closing minus opening; the others total the amount.
    """
    jr = journals.where(F.col("type").isNotNull() & ~F.col("type").isin(*excluded_types))
    entries = journal_entries.where(
        F.col("journal").isin(*entry_journals)
        & F.col("status").isin(*statuses)
        & F.col("entry_type").isNotNull()
        & (F.col("entry_type") != "R")
    )
    per_journal = entries.groupBy("company_code", "journal").agg(
        F.count("entry_no").alias("entries"),
        F.max("doc_date").alias("last_doc_date"),
        F.sum("amount").alias("amount_total"),
        F.sum(F.col("closing") - F.col("opening")).alias("balance_total"),
    )
    joined = jr.join(per_journal, ["company_code", "journal"], "left")
    total = F.when(F.col("type").isin(*BALANCE_TYPES), F.col("balance_total")).otherwise(F.col("amount_total"))
    return joined.select(
        "company_code",
        "journal",
        "abbreviation",
        F.col("name").alias("description"),
        F.coalesce(F.col("entries"), F.lit(0)).cast("bigint").alias("entries"),
        F.coalesce(day_text("last_doc_date"), F.lit("1900-01-01")).alias("last_entry"),
        F.coalesce(total, F.lit(0.0)).alias("total"),
    ).orderBy("company_code", "journal")


def journal_monthly_totals(journal_entries: DataFrame) -> DataFrame:
    """Posted entries and amount per company, journal and month."""
    entries = journal_entries.where(
        F.col("status").isin("P", "E")
        & F.col("entry_type").isNotNull()
        & (F.col("entry_type") != "R")
        & F.col("doc_date").isNotNull()
    )
    return (
        entries.withColumn("month", month_text("doc_date"))
        .groupBy("company_code", "journal", "month")
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.count("entry_no").alias("numbered"),
            F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount"),
        )
    )


def journal_entries_unknown_journal(journal_entries: DataFrame, journals: DataFrame) -> DataFrame:
    """Entries booked in journals that the company's journal table does not define."""
    known = journals.select("company_code", "journal").distinct()
    return (
        journal_entries.join(known, ["company_code", "journal"], "left_anti")
        .groupBy("company_code", "journal")
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount"),
            F.min("doc_date").alias("first_date"),
            F.max("doc_date").alias("last_date"),
        )
    )
