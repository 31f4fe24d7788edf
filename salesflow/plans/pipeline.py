"""Composition of the layers as lazy DataFrames: decoded rows to bronze, silver and gold.

Nothing here writes; the jobs in :mod:`salesflow.plans.layers` store the
results.  Reports build on these functions directly, so Catalyst sees one plan
from the source scans to the report and prunes what the report does not use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.datasets import DATASETS, DIESEL, OIL, POSITION, RAW_CELLS, RING
from salesflow.operators.conform import cast_bronze, to_silver
from salesflow.operators.repair import repair_measures, repair_sheet_rows, shift_for
from salesflow.operators.reports import monthly_rollup
from salesflow.operators.reshape import to_gold
from salesflow.sources.tables import read_input
from salesflow.sources.workbooks import decode_workbooks

BRONZE_ORDER = POSITION + RAW_CELLS


def dataset_of(sheet_idx: str | Column = "sheet_idx") -> Column:
    """Dataset name of a sheet index: 'oil_fuels' for 0, 'diesel' for 1."""
    c = F.col(sheet_idx) if isinstance(sheet_idx, str) else sheet_idx
    return F.when(c == OIL.sheet_idx, F.lit(OIL.name)).when(c == DIESEL.sheet_idx, F.lit(DIESEL.name))


# ---------------------------------------------------------------- inputs

def sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded sheet rows."""
    return read_input(spark, data_dir, "sheet_rows")


def report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "report_files")


def releases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "releases")


# ---------------------------------------------------------------- bronze

def repaired_sheet_rows(rows: DataFrame, carry: bool = True, keep_shift: bool = False) -> DataFrame:
    """Decoded sheet rows with the measure ring back in month order, still as text."""
    return repair_sheet_rows(rows, carry=carry, keep_shift=keep_shift)


def bronze_from_sheet_rows(rows: DataFrame, carry: bool = True, offsets: DataFrame | None = None) -> DataFrame:
    """Typed bronze rows from decoded sheet cells: repair, then cast.  Copies stay copies.

    ``offsets`` gives the rotation offsets of later sheets when ``rows`` does not hold whole workbooks.
    """
    return cast_bronze(repair_sheet_rows(rows, carry=carry, offsets=offsets)).select(*BRONZE_ORDER)


def repaired_workbook_cells(decoded: DataFrame) -> DataFrame:
    """Fuel rows of decoded workbooks as repaired text cells, sheet rows and cache records together.

    Sheet rows are rotated back with the offset the decoder counted in their own file; cache records are
    already in month order, which is a shift of 13 (the identity), so one projection handles both.
    """
    shift = F.when(F.col("kind") == "sheet", shift_for(F.col("offset"), F.col("row_idx"))).otherwise(F.lit(RING))
    return repair_measures(decoded.filter(F.col("kind") != "rejected").withColumn("shift", shift)).drop("shift", "offset")


def bronze_from_decoded(decoded: DataFrame) -> DataFrame:
    """Typed bronze rows of decoded workbooks: repaired sheet rows plus unrotated cache records."""
    return cast_bronze(repaired_workbook_cells(decoded)).select(*BRONZE_ORDER)


def bronze_from_workbooks(files: DataFrame) -> DataFrame:
    """Typed bronze rows of workbook files."""
    return bronze_from_decoded(decode_workbooks(files))


def bronze(spark: SparkSession, data_dir: str, sheet_idx: int | None = None) -> DataFrame:
    """Bronze rows of both inputs: decoded sheet rows and workbook files.

    With ``sheet_idx`` only that sheet's rows are kept.  The filter is applied
    to the repaired rows, never to the raw ones, because later sheets need the
    earlier sheets' row counts; Catalyst still drops the offset computation
    when only the first sheet is wanted.
    """
    rows = sheet_rows(spark, data_dir)
    out = bronze_from_sheet_rows(rows).unionByName(bronze_from_workbooks(report_files(spark, data_dir)))
    return out if sheet_idx is None else out.filter(F.col("sheet_idx") == sheet_idx)


def bronze_of(df: DataFrame, sheet_idx: int) -> DataFrame:
    return df.filter(F.col("sheet_idx") == sheet_idx)


# ---------------------------------------------------------------- silver and gold

def silver(spark: SparkSession, data_dir: str, keep: list[str] | None = None, sheet_idx: int | None = None) -> DataFrame:
    """Silver rows of both datasets (or one) with a ``dataset`` column and any ``keep`` bronze columns."""
    b = bronze(spark, data_dir, sheet_idx).filter(F.col("sheet_idx").isin([d.sheet_idx for d in DATASETS]))
    b = b.withColumn("dataset", dataset_of("sheet_idx"))
    return to_silver(b, keep=["dataset"] + (keep or []))


def gold(spark: SparkSession, data_dir: str, created_at: Column | None = None, keep: list[str] | None = None,
         sheet_idx: int | None = None) -> DataFrame:
    """Gold rows of both datasets (or one) with a ``dataset`` column in front."""
    carry = ["dataset"] + (keep or [])
    return to_gold(silver(spark, data_dir, keep=keep, sheet_idx=sheet_idx), created_at=created_at, carry=carry)


def _index_of(dataset: str) -> int:
    return next(d.sheet_idx for d in DATASETS if d.name == dataset)


def monthly(spark: SparkSession, data_dir: str, dataset: str | None = None) -> DataFrame:
    """Gold-like monthly rows pre-aggregated per (dataset, uf, product, unit, year, month).

    Reports that only sum volumes use these instead of gold; see
    :func:`salesflow.operators.reports.monthly_rollup`.
    """
    idx = None if dataset is None else _index_of(dataset)
    return monthly_rollup(silver(spark, data_dir, sheet_idx=idx))
