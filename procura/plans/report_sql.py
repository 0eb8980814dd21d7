"""Independent SQL statements of what several reports return.

Each ``sql/NAME.sql`` states report NAME's result in plain SQL over the raw
tables (registered as views under their table names), written without
regard to the DataFrame code.  The test suite runs them on DuckDB and
compares the rows with the Spark result.  ``{OTHER}`` stands for the
statement of report OTHER.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def statement(name: str) -> str:
    return re.sub(r"\{([a-z_]+)\}", lambda other: statement(other[1]), (SQL_DIR / f"{name}.sql").read_text())


def all_statements() -> dict[str, str]:
    return {name: statement(name) for name in available()}
