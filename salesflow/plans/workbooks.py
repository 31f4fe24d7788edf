"""Workbook-file queries: decoded sheets, pivot-cache records and the file inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.operators.conform import cast_bronze
from salesflow.plans import pipeline as P
from salesflow.sources import workbooks as W


def decode_workbook_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw text cells of the two fuel sheets of every readable workbook, unrepaired."""
    return W.workbook_sheet_rows(P.report_files(spark, data_dir))


def decode_pivot_caches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot-cache records as typed fuel rows: first cache oil, second diesel, not rotated."""
    decoded = W.decode_workbooks(P.report_files(spark, data_dir)).filter(F.col("kind") == "cache")
    return cast_bronze(decoded).select(*P.BRONZE_ORDER)


def workbook_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each workbook file with whether it opens, its sheets, caches and fuel row counts."""
    inv = W.workbook_inventory(P.report_files(spark, data_dir))
    return inv.select("path", "length", "readable", "sheet_names", "n_caches", "oil_rows", "diesel_rows")


def rejected_workbook_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workbook files the extraction sets aside, with the reason: unreadable, or no fuel sheet nor cache."""
    return W.rejected_files(P.report_files(spark, data_dir))
