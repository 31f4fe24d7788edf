"""Unicode normalisation of dimension names (states, regions)."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def normalize_text(value: str | None) -> str | None:
    """NFC form, white space removed at both ends, upper case with full case mapping."""
    if value is None:
        return None
    return unicodedata.normalize("NFC", value).strip().upper()


@F.pandas_udf(StringType())
def normalize_name(values: pd.Series) -> pd.Series:
    """Vectorised :func:`normalize_text`.  Apply it to distinct values, not to every row."""
    return values.map(normalize_text, na_action="ignore")
