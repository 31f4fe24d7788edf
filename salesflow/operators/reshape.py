"""Unpivot of the wide silver layout into the long monthly gold layout."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.datasets import MONTHS
from salesflow.functions import year_month


def month_volumes(months: list[str] = MONTHS) -> Column:
    """Array of (month, volume) structs, one per month column, NULL volumes kept."""
    return F.array(*[
        F.struct(F.lit(i + 1).alias("month"), F.col(f"`{m}`").alias("volume"))
        for i, m in enumerate(months)
    ])


def unpivot_months(wide: DataFrame, ids: list[str]) -> DataFrame:
    """Exactly 12 rows per wide row: ``ids`` plus ``month`` (1..12) and ``volume``."""
    return wide.select(*[F.col(c) for c in ids], F.inline(month_volumes()))


def to_gold(silver: DataFrame, created_at: Column | None = None, carry: list[str] | None = None) -> DataFrame:
    """Long monthly gold rows from silver rows.

    ``created_at`` defaults to the load's current timestamp, one value for the
    whole load.  ``carry`` names extra columns (lineage, dataset) kept in front.
    """
    carry = carry or []
    stamp = created_at if created_at is not None else F.current_timestamp()
    long = unpivot_months(silver, carry + ["product", "unit", "uf", "year"])
    return long.select(
        *[F.col(c) for c in carry],
        "product", "unit", "uf", "volume",
        year_month("year", "month").alias("year_month"),
        stamp.alias("created_at"),
        "year",
    )
