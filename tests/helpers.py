"""Shared test helpers: data folders, DuckDB runs of SQL, row comparison."""

import datetime as dt
import math
import os


def data_dir(name: str) -> str:
    """Folder of one data set (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR.

    The odd tables (nulls, repeated rows and keys) may sit beside the scale
    folders; tests on them are skipped where a data directory lacks them.
    """
    path = os.path.join(os.environ["TEST_DATA_DIR"], name)
    if name == "odd" and not os.path.isdir(path):
        import pytest

        pytest.skip("no odd tables next to the scale folders")
    return path


def make_spark(checkpoint_dir: str):
    from procura.session import builder

    spark = (
        builder("local[4]", app_name="procura-tests", shuffle_partitions=8)
        .config("spark.checkpoint.dir", checkpoint_dir)
        .config("spark.sql.autoBroadcastJoinThreshold", "-1")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    return v


def _key(row):
    return tuple(
        (0, "") if v is None else (1, round(v, 3) if isinstance(v, float) else str(v)) for v in row
    )


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def rows_equal(actual, expected):
    """Compare two row lists as multisets, with a float tolerance. Returns (ok, message)."""
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    if len(a) != len(e):
        return False, f"row counts differ: {len(a)} vs {len(e)}"
    for ra, re_ in zip(a, e):
        if len(ra) != len(re_) or not all(_close(x, y) for x, y in zip(ra, re_)):
            return False, f"first difference:\n  spark:  {ra}\n  sql:    {re_}"
    return True, ""


def duckdb_rows(folder: str, sql: str):
    import duckdb

    from procura.sources.schemas import SCHEMAS

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()
