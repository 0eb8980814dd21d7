"""The current ledger stored for searches by creditor, document date and delivery note.

Lines are ordered along a space-filling curve over the three columns, so that
every file spans a small range of each, and a search on any one of them can
leave out most files by their least and greatest values.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from procura.functions.exprs import month_text

BITS = 5  # the curve tells 2 ** BITS ranges of each column apart
PREFIX = 4
SEARCHED = {"creditor": F.col, "doc_date": month_text, "doc_no": lambda c: F.substring(c, 1, PREFIX)}


def with_ranges(lines: DataFrame, column: str, position: str) -> DataFrame:
    """``position``: which of 2 ** BITS ranges, of about equal numbers of lines, a column's value lies in."""
    value = SEARCHED[column](column)
    # One row per creditor, month or prefix; equal values share a range.
    order = Window.orderBy(F.col("value").asc_nulls_first())
    counted = lines.groupBy(value.alias("value")).agg(F.count("*").alias("n"))
    ranges = counted.select("value", F.floor(
        (F.sum("n").over(order) - F.col("n") / 2) * 2**BITS / F.sum("n").over(Window.partitionBy())).cast("int").alias(position))
    return lines.join(ranges, value.eqNullSafe(F.col("value"))).drop("value")


def write_lookup_store(current: DataFrame, path: str, files: int = 128) -> None:
    """Store every line once and unchanged, in ``files`` files of about equal size."""
    columns = [f"_range_{c}" for c in SEARCHED]
    placed = reduce(lambda df, pair: with_ranges(df, *pair), zip(SEARCHED, columns), current)
    bits = [F.shiftleft(F.shiftright(c, b).bitwiseAND(1), b * len(columns) + k) for k, c in enumerate(columns) for b in range(BITS)]
    curve = reduce(lambda a, b: a + b, bits)
    placed.repartitionByRange(files, curve, "id").select(*current.columns).write.mode("errorifexists").parquet(path)


def search_costs(store: DataFrame) -> DataFrame:
    """Per search and value that occurs: matching ``lines``, and the share of all lines in files that may match.

    A file is left out if no match can lie between its least and greatest value.
    """
    lines = store.select("creditor", month_text("doc_date").alias("month"), "doc_no", F.col("_metadata.file_path").alias("file"))
    searches = {"creditor": "creditor", "month": "month", "doc_prefix": "doc_no"}
    ends = [F.struct(F.lit(s).alias("search"), F.min(c).alias("least"), F.max(c).alias("greatest")) for s, c in searches.items()]
    files = lines.groupBy("file").agg(F.count("*").alias("size"), F.array(*ends).alias("ends"))
    total = files.agg(F.sum("size")).first()[0]
    files = files.select("size", F.inline("ends"))

    # A note shorter than the prefix also finds longer ones that start with it.
    starts = F.transform(F.sequence(F.lit(0), F.lit(PREFIX)), lambda n: F.substring("doc_no", F.lit(1), n))
    keys = F.concat(
        F.array(*(F.struct(F.lit(s).alias("search"), F.col(s).alias("value"), F.lit(True).alias("occurs")) for s in ("creditor", "month"))),
        F.transform(F.array_distinct(starts), lambda v: F.struct(
            F.lit("doc_prefix").alias("search"), v.alias("value"), (v == F.substring("doc_no", 1, PREFIX)).alias("occurs"))))
    own = F.array(*(F.struct(F.lit(s).alias("search"), F.col(s).alias("value"), F.lit(True).alias("occurs")) for s in ("creditor", "month")))
    values = (lines.select(F.inline(F.coalesce(keys, own))).where("value IS NOT NULL").groupBy("search", "value")
              .agg(F.count("*").alias("lines"), F.max("occurs").alias("occurs")).where("occurs"))
    first = F.when(F.col("search") == "doc_prefix", F.expr("left(least, char_length(value))")).otherwise(F.col("least"))
    may = values.join(files.withColumnRenamed("search", "of"),
                      (F.col("search") == F.col("of")) & (F.col("greatest") >= F.col("value")) & (first <= F.col("value")))
    return may.groupBy("search", "value").agg(F.first("lines").alias("lines"), (F.sum("size") / total).alias("read_share"))
