"""When unpaid payment terms will be paid, learned from the terms already paid."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procura.functions.exprs import ts_literal
from procura.operators.joins import null_safe_join

CO = "company_code"
AS_OF = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
MICROS_PER_HOUR = 3_600_000_000

# What a term's delay depends on; the later ones explain what the earlier ones leave.
EFFECTS = (CO, "creditor", "blocked", "size")


class PoorForecastError(RuntimeError):
    """The forecast is hardly better than adding the usual delay to every due date."""


def terms_with_payment(payment_terms: DataFrame, payments: DataFrame) -> DataFrame:
    """Payment terms (type W) with the time of their first payment and the order of magnitude of their amount."""
    first = payments.where("amount > 0").groupBy(CO, F.col("term_id").alias("id")).agg(F.min("paid_at").alias("paid_at"))
    return payment_terms.where("type = 'W'").join(first, [CO, "id"], "left").select(
        "id", CO, "creditor", "blocked", "amount", "due_date", "paid_at", F.length(F.format_string("%.0f", F.abs("amount"))).alias("size"))


def _hours(start: Column | str, end: Column | str) -> Column:
    return F.round((F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_HOUR)


class PaymentDelays:
    """Hours from due date to payment: the usual delay, shifted by each of ``EFFECTS``.

    A shift is the median of what the earlier ones leave unexplained, drawn
    towards zero as if ``support`` more terms had none.  Whole hours keep the
    exact medians small, also for a company with most of the terms, and equal
    input gives equal shifts whatever its order.
    """

    def __init__(self, paid: DataFrame, support: float = 5.0):
        left = paid.where("due_date IS NOT NULL").select(*EFFECTS, _hours("due_date", "paid_at").alias("left"))
        self.usual = left.agg(F.percentile("left", F.lit(0.5))).first()[0] or 0.0
        left = left.withColumn("left", F.col("left") - self.usual)
        self.shifts: dict[str, DataFrame] = {}
        for effect in EFFECTS:
            n = F.count("*")
            # One row per key, stored, so that the next effect doesn't compute the earlier ones again.
            self.shifts[effect] = left.groupBy(effect).agg(
                F.round(F.percentile("left", F.lit(0.5)) * n / (n + support)).alias("shift")).checkpoint()
            left = self._shifted(left, effect, -1)

    def _shifted(self, df: DataFrame, effect: str, sign: int) -> DataFrame:
        joined = null_safe_join(df, self.shifts[effect], [effect], "left")
        return joined.withColumn("left", F.col("left") + sign * F.coalesce("shift", F.lit(0.0))).drop("shift")

    def expected(self, terms: DataFrame, as_of: dt.datetime) -> DataFrame:
        """``terms`` with ``expected_at``: never before ``as_of``, which also stands in for a missing due date."""
        df = terms.withColumn("left", F.lit(self.usual))
        for effect in EFFECTS:
            df = self._shifted(df, effect, 1)
        at = F.timestamp_micros(F.unix_micros("due_date") + (F.col("left") * MICROS_PER_HOUR).cast("long"))
        return df.withColumn("expected_at", F.greatest(at, ts_literal(as_of))).drop("left")


def forecast_payments(payment_terms: DataFrame, payments: DataFrame, path: str, as_of: dt.datetime = AS_OF,
                      fewest: int = 500, limit: float = 0.8) -> DataFrame:
    """Write and return the forecast for every term not paid before ``as_of``.

    Learns only from payments before ``as_of``.  Later payments, where there
    are any, measure the error on terms due from then on: with ``fewest`` such
    terms or more, it must be at most ``limit`` times that of the usual delay.
    """
    now = ts_literal(as_of)
    terms = terms_with_payment(payment_terms, payments)
    is_paid = F.coalesce(F.col("paid_at") < now, F.lit(False))
    delays = PaymentDelays(terms.where(is_paid))
    delays.expected(terms.where(~is_paid), as_of).write.parquet(f"{path}/forecast")
    forecast = payments.sparkSession.read.parquet(f"{path}/forecast")

    error = forecast_error(forecast, delays.usual, as_of)
    error.write.parquet(f"{path}/error")
    found = payments.sparkSession.read.schema(error.schema).parquet(f"{path}/error").first()
    if found.terms >= fewest and found.error_hours > limit * found.usual_error_hours:
        raise PoorForecastError(f"off by {found.error_hours:.0f} hours on average, the usual delay by {found.usual_error_hours:.0f}")
    return forecast.select("id", CO, "creditor", "amount", "due_date", "expected_at")


def forecast_error(forecast: DataFrame, usual: float, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Mean absolute error in hours on terms due from ``as_of`` on and paid since, and that of the usual delay alone."""
    later = forecast.where((F.col("due_date") >= ts_literal(as_of)) & F.col("paid_at").isNotNull())
    return later.agg(F.count("*").alias("terms"),
                     F.avg(F.abs(_hours("expected_at", "paid_at"))).alias("error_hours"),
                     F.avg(F.abs(_hours("due_date", "paid_at") - usual)).alias("usual_error_hours"))
