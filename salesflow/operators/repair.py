"""Undo the cyclic shift that workbook conversion leaves in the measure cells.

Conversion rotates the 13 measure cells (twelve months and the total) of every
data row by a position-dependent amount.  With ``offset`` the number of rows
extracted from earlier sheets of the same workbook and ``row_idx`` the 0-based
data row position within its sheet::

    shift  = ((offset + row_idx) mod 13) + 1
    out[i] = in[(i + shift) mod 13]

The repair is a pure projection once every row carries its offset, so rows can
be repaired in any partitioning and order.  Offsets come from a small
per-sheet aggregate, one row per (workbook, sheet), joined only to the rows of
later sheets; no window runs over data rows, so a workbook holding a large
share of all rows never ends up in one task (the join is broadcast when the
aggregate is small and split by adaptive skew handling when it is not).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.datasets import DATASETS, MEASURE_CELLS, RING

# Highest sheet index the pipeline extracts; later sheets' offsets need only the sheets before it.
LAST_SHEET = max(d.sheet_idx for d in DATASETS)


def shift_for(offset: Column, row_idx: Column) -> Column:
    """Rotation applied to a row: 1 for the first row, 13 (identity) every 13th row."""
    return (F.pmod(offset + row_idx, F.lit(RING)) + F.lit(1)).cast("int")


def rotate_ring(cells: list[Column], shift: Column) -> list[Column]:
    """Rotate a ring of cells left by ``shift``: output cell i is input cell (i + shift) mod n."""
    ring = F.array(*cells)
    n = len(cells)
    return [F.get(ring, F.pmod(F.lit(i) + shift, F.lit(n)).cast("int")) for i in range(n)]


def sheet_row_counts(rows: DataFrame) -> DataFrame:
    """Distinct data row positions per (source, sheet_idx); re-delivered copies count once.

    The first aggregation removes copies by (source, sheet_idx, row_idx) with a
    map-side combine; the second counts positions per sheet, again combined map-side.
    """
    return (
        rows.select("source", "sheet_idx", "row_idx").distinct()
        .groupBy("source", "sheet_idx").agg(F.count(F.lit(1)).alias("sheet_rows"))
    )


def sheet_offsets(rows: DataFrame, last_sheet: int = LAST_SHEET) -> DataFrame:
    """Offset of every later sheet: rows of the sheets extracted before it in the same workbook.

    Returns (source, sheet_idx, offset) for sheets 1..``last_sheet``.  Only
    sheets that precede another one are counted, and each count is fanned out
    to the sheets after it and summed, so there is no window at all and the
    last sheet's rows are never scanned for positions.
    """
    counts = sheet_row_counts(rows.filter(F.col("sheet_idx") < last_sheet))
    later = F.explode(F.sequence(F.col("sheet_idx") + 1, F.lit(last_sheet))).alias("target")
    fanned = counts.select("source", "sheet_rows", later)
    return fanned.groupBy("source", F.col("target").alias("sheet_idx")).agg(
        F.sum("sheet_rows").cast("bigint").alias("offset"))


def with_shift(rows: DataFrame, carry: bool = True, offsets: DataFrame | None = None) -> DataFrame:
    """Add the ``shift`` column to decoded rows.

    With ``carry`` (the default) the counter continues from one sheet to the
    next within a workbook, so rows of the first sheet (sheet_idx 0) keep offset
    0 and only later sheets are joined to their offsets.  Without ``carry`` the
    counter restarts in every sheet and nothing is joined.  ``offsets`` may be
    given when the sheet counts come from elsewhere, such as a decoder that
    counted the rows of a whole file.
    """
    if not carry:
        return rows.withColumn("shift", shift_for(F.lit(0).cast("bigint"), F.col("row_idx")))
    if offsets is None:
        offsets = sheet_offsets(rows)
    first = rows.filter(F.col("sheet_idx") == 0).withColumn("offset", F.lit(0).cast("bigint"))
    later = rows.filter(F.col("sheet_idx") != 0).join(
        offsets.select("source", "sheet_idx", "offset"), ["source", "sheet_idx"], "left")
    cols = rows.columns + ["offset"]
    both = first.select(*cols).unionByName(later.select(*cols))
    return both.withColumn("shift", shift_for(F.coalesce("offset", F.lit(0).cast("bigint")), F.col("row_idx"))).drop("offset")


def repair_measures(rows: DataFrame, shift: str = "shift", cells: list[str] = MEASURE_CELLS) -> DataFrame:
    """Rotate the measure cells of every row back into month order by its ``shift``."""
    fixed = rotate_ring([F.col(c) for c in cells], F.col(shift))
    return rows.withColumns({c: v for c, v in zip(cells, fixed)})


def repair_sheet_rows(rows: DataFrame, carry: bool = True, offsets: DataFrame | None = None,
                      keep_shift: bool = False) -> DataFrame:
    """Repair decoded sheet rows; every other column is left untouched."""
    out = repair_measures(with_shift(rows, carry=carry, offsets=offsets))
    return out if keep_shift else out.drop("shift")
