"""Where jobs keep what they write: a run folder under the shared checkpoint folder.

On a cluster the shared folder is the one the cluster names in
``spark.checkpoint.dir``; it is read from the session.  Only a local session
without such a setting (tests, a laptop) gets a private folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; set one only for local sessions."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None  # a remote (Spark Connect) session: only the setting is visible
    if not root and sc is not None and sc.getCheckpointDir():
        root = os.path.dirname(sc.getCheckpointDir().rstrip("/"))
    if not root:
        master = spark.conf.get("spark.master", "") or ""
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder to write to")
        root = tempfile.mkdtemp(prefix="procura-")
    if sc is not None and not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), "procura", job, uuid.uuid4().hex)


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and read it back.

    Later steps neither repeat its work nor depend on the executors that did
    it, and Spark plans joins with its real size.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
