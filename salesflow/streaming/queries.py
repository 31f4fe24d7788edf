"""Streaming queries over a folder of input tables, run until the available input is processed.

Each function streams the stored input tables, processes everything available
(``availableNow``) from a fresh checkpoint under the session's storage root,
declares the input complete and returns the maintained result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesflow.plans import pipeline as P
from salesflow.plans.current import read_current_silver
from salesflow.plans.releases import OUTPUT_COLUMNS
from salesflow.storage import new_run_dir
from salesflow.streaming import jobs as J


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Streams over the stored ``sheet_rows`` and ``report_files`` tables of ``data_dir``."""
    return (J.sheet_rows_stream(spark, J.stored_table(f"{data_dir}/sheet_rows.parquet")),
            J.files_stream(spark, J.stored_table(f"{data_dir}/report_files.parquet")))


def stream_ingest_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming bronze load of decoded sheet rows, restartable from its checkpoint."""
    rows, _ = _inputs(spark, data_dir)
    root = new_run_dir(spark, "stream-ingest-rows")
    J.ingest_sheet_rows(spark, rows, root, f"{root}/_checkpoint", complete=True)
    return J.read_bronze_tables(spark, root)


def stream_ingest_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming extraction of workbook files to bronze; rejected files are listed apart."""
    _, files = _inputs(spark, data_dir)
    root = new_run_dir(spark, "stream-ingest-files")
    J.ingest_workbooks(spark, files, root, f"{root}/_checkpoint")
    return J.read_bronze_tables(spark, root)


def stream_reconcile_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconciliation failures emitted as sheet rows and workbook files stream in."""
    rows, files = _inputs(spark, data_dir)
    root = new_run_dir(spark, "stream-alerts")
    J.alerts_from_sheet_rows(spark, rows, root, f"{root}/_checkpoint/rows", complete=True)
    J.alerts_from_workbooks(spark, files, root, f"{root}/_checkpoint/files")
    return J.read_alerts(spark, root)


def stream_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """National monthly totals kept current as sheet rows and workbook files stream in."""
    rows, files = _inputs(spark, data_dir)
    root = new_run_dir(spark, "stream-national")
    J.national_from_sheet_rows(spark, rows, root, f"{root}/_checkpoint/rows", complete=True)
    J.national_from_workbooks(spark, files, root, f"{root}/_checkpoint/files")
    return J.read_national(spark, root)


def stream_upsert_latest_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming merge of arriving rows and files into the current silver table."""
    rows, files = _inputs(spark, data_dir)
    root = new_run_dir(spark, "stream-upsert")
    J.upsert_from_streams(spark, rows, files, P.releases(spark, data_dir), root, f"{root}/_checkpoint", complete=True)
    return read_current_silver(spark, root).select(*[f"`{c}`" for c in OUTPUT_COLUMNS])
