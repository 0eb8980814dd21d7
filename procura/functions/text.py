"""Supplier-name normalisation.

Names are compared after Unicode NFC normalisation, full lower-casing,
trimming and collapsing inner white space to one blank.  Spark has no
Unicode normalisation function, so this one step runs as an Arrow-batched
pandas UDF; it is a per-value helper, all grouping stays in Spark.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

_SPACES = re.compile(r"\s+")


def normalise_name_value(name: str | None) -> str | None:
    """NFC, full lower case, trimmed, inner white-space runs as one blank."""
    if name is None:
        return None
    return _SPACES.sub(" ", unicodedata.normalize("NFC", name).lower()).strip()


@F.pandas_udf(StringType())
def _normalise_names(names: pd.Series) -> pd.Series:
    return names.map(normalise_name_value, na_action="ignore")


def normalised_name(c: str | Column) -> Column:
    """Column of normalised supplier names (see module doc)."""
    return _normalise_names(F.col(c) if isinstance(c, str) else c)
