"""Casts and projections of the bronze and silver layers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.datasets import MEASURE_CELLS, MONTH_CELLS, MONTHS, POSITION
from salesflow.functions import parse_number, product_from_label, round_total, truncate_year, unit_from_label


def cast_bronze(rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed bronze row from repaired text cells, followed by the columns ``keep``.

    ``ano`` and the 13 measures become doubles under the number rule; the
    dimensions are copied unchanged, with no trimming or case change.
    """
    return rows.select(
        *[F.col(c) for c in POSITION],
        F.col("combustivel"),
        parse_number("ano").alias("ano"),
        F.col("regiao"),
        F.col("estado"),
        *[parse_number(c).alias(c) for c in MEASURE_CELLS],
        *(keep or []),
    )


def to_silver(bronze: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Conform typed bronze rows into the wide silver layout.

    One output row per input row.  ``keep`` lists extra bronze columns to carry
    along in front (for example ``source`` for lineage-aware reports).
    """
    keep = keep or []
    return bronze.select(
        *[F.col(c) for c in keep],
        *[F.col(cell).alias(m) for cell, m in zip(MONTH_CELLS, MONTHS)],
        round_total("vol_total").alias("total"),
        product_from_label("combustivel").alias("product"),
        unit_from_label("combustivel").alias("unit"),
        truncate_year("ano").alias("year"),
        F.col("estado").alias("uf"),
        F.col("regiao").alias("regiao"),
    )
