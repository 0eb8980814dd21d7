"""Session settings the jobs are tuned for.

``configure`` only sets what a job needs to be correct and efficient:
adaptive execution (runtime re-planning, partition coalescing, skew-join
splitting) and the UTC session zone for displaying timestamps.  Reports
never depend on the session zone: day, month and year helpers work on the
UTC calendar explicitly.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def builder(master: str | None = None, app_name: str = "procura", shuffle_partitions: int | None = None):
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in RECOMMENDED.items():
        b = b.config(k, v)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b.config("spark.ui.enabled", "false")
