"""Streaming jobs: bronze ingestion, reconciliation alerts, national totals, current silver.

Two kinds of input streams feed them: decoded **sheet rows**, in any order and batch size, and
**workbook files**, one row per file.  :mod:`salesflow.streaming.engine` says when their rows are final.

Each job processes what is available and stops, and resumes from its checkpoint.  Jobs over sheet rows
take ``complete``, which releases the rows of later sheets (diesel): a table with the ``source`` of every
workbook that is now whole, or true for all that have arrived.  Until then these rows stay unpublished.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.datasets import BRONZE_SCHEMA, DATASETS, SHEET_ROWS_SCHEMA
from salesflow.operators import quality as Q
from salesflow.operators.conform import to_silver
from salesflow.operators.reshape import to_gold
from salesflow.plans import pipeline as P
from salesflow.plans.current import merge_releases, release_rows
from salesflow.sources.published import Store
from salesflow.sources.workbooks import decode_workbooks, rejections
from salesflow.storage import stage
from salesflow.streaming.engine import SheetRowLoad, append_to, load_workbooks, read_batches, run_available, write_batch

FILES_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
NATIONAL_KEYS = ["dataset", "product", "unit", "year_month"]
NATIONAL_SCHEMA = "dataset string, product string, unit string, year_month date, volume double, states bigint"


def stored_table(path: str) -> str:
    """A stored table as the source of a stream, whether ``path`` is a folder of files or a single file.

    Spark streams from folders and from patterns.  A pattern that matches nothing but ``path`` covers both.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def _parquet_stream(spark: SparkSession, schema: str, folder: str, pattern: str | None,
                    max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def sheet_rows_stream(spark: SparkSession, folder: str, pattern: str | None = None,
                      max_files: int | None = None) -> DataFrame:
    """Decoded sheet rows arriving as Parquet files in ``folder`` (optionally only names matching ``pattern``)."""
    return _parquet_stream(spark, SHEET_ROWS_SCHEMA, folder, pattern, max_files)


def files_stream(spark: SparkSession, folder: str, pattern: str | None = None,
                 max_files: int | None = None) -> DataFrame:
    """Workbook files as a stream of stored listings in the ``binaryFile`` layout."""
    return _parquet_stream(spark, FILES_SCHEMA, folder, pattern, max_files)


def landing_stream(spark: SparkSession, glob: str) -> DataFrame:
    """Workbook files as they land in a folder, read by Spark's ``binaryFile`` source."""
    return spark.readStream.format("binaryFile").schema(FILES_SCHEMA).load(glob)


def _known_datasets(bronze: DataFrame) -> DataFrame:
    """Rows of the known datasets with their ``dataset`` name."""
    known = bronze.filter(F.col("sheet_idx").isin([d.sheet_idx for d in DATASETS]))
    return known.withColumn("dataset", P.dataset_of("sheet_idx"))


# ---------------------------------------------------------------- bronze ingestion

def ingest_sheet_rows(spark: SparkSession, stream: DataFrame, root: str, checkpoint: str,
                      complete: bool | DataFrame = False) -> None:
    """Append arriving sheet rows to the bronze tables."""
    publish = append_to(f"{root}/bronze", _known_datasets, by="dataset")
    SheetRowLoad(spark, f"{root}/staging/bronze", publish).run(stream, checkpoint, complete)


def ingest_workbooks(spark: SparkSession, stream: DataFrame, root: str, checkpoint: str) -> None:
    """Append the rows of arriving workbook files to the bronze tables, and list the rejected files."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = stage(decode_workbooks(batch), "decoded-workbooks")
        write_batch(rejections(decoded), f"{root}/rejected_files", "workbooks", batch_id)
        write_batch(_known_datasets(P.bronze_from_decoded(decoded)), f"{root}/bronze", "workbooks", batch_id, "dataset")
    run_available(stream, handle, checkpoint)


def read_bronze_tables(spark: SparkSession, root: str) -> DataFrame:
    """Rows of both bronze tables that have been published so far."""
    return read_batches(spark, f"{root}/bronze", BRONZE_SCHEMA).select(*P.BRONZE_ORDER)


# ---------------------------------------------------------------- reconciliation alerts

def alerts_from_sheet_rows(spark: SparkSession, stream: DataFrame, root: str, checkpoint: str,
                           complete: bool | DataFrame = False) -> None:
    """Append an alert for each arriving sheet row whose total differs from its months."""
    SheetRowLoad(spark, f"{root}/staging/alerts", append_to(f"{root}/alerts", Q.reconcile_totals)).run(
        stream, checkpoint, complete)


def alerts_from_workbooks(spark: SparkSession, stream: DataFrame, root: str, checkpoint: str) -> None:
    """Append an alert for each such row of arriving workbook files."""
    load_workbooks(stream, checkpoint, append_to(f"{root}/alerts", Q.reconcile_totals))


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    return read_batches(spark, f"{root}/alerts")


# ---------------------------------------------------------------- national monthly totals

def _state_totals(bronze: DataFrame) -> DataFrame:
    """Sums of the non-NULL volumes per month and state, which add up across batches."""
    gold = to_gold(to_silver(_known_datasets(bronze), keep=["dataset"]), carry=["dataset"])
    gold = gold.filter(F.col("year_month").isNotNull() & F.col("volume").isNotNull())
    return gold.groupBy(*NATIONAL_KEYS, "uf").agg(F.sum("volume").alias("volume"))


def publish_national(spark: SparkSession, root: str) -> None:
    """Add up the state totals of all batches and publish them in place of the last ones."""
    totals = read_batches(spark, f"{root}/state_totals").groupBy(*NATIONAL_KEYS).agg(
        F.sum("volume").alias("volume"), F.count_distinct("uf").alias("states"))
    store = Store(spark, root)
    store.replace("national_totals", totals)
    store.publish()


def read_national(spark: SparkSession, root: str) -> DataFrame:
    """The published national totals."""
    return Store(spark, root).read("national_totals", NATIONAL_SCHEMA)


def national_from_sheet_rows(spark: SparkSession, stream: DataFrame, root: str, checkpoint: str,
                             complete: bool | DataFrame = False) -> None:
    """Add arriving sheet rows to the national totals."""
    SheetRowLoad(spark, f"{root}/staging/state_totals", append_to(f"{root}/state_totals", _state_totals)).run(
        stream, checkpoint, complete)
    publish_national(spark, root)


def national_from_workbooks(spark: SparkSession, stream: DataFrame, root: str, checkpoint: str) -> None:
    """Add arriving workbook files to the national totals."""
    load_workbooks(stream, checkpoint, append_to(f"{root}/state_totals", _state_totals))
    publish_national(spark, root)


# ---------------------------------------------------------------- current silver by release

def upsert_from_streams(spark: SparkSession, rows: DataFrame, files: DataFrame, releases: DataFrame, root: str,
                        checkpoint: str, complete: bool | DataFrame = False) -> None:
    """Merge arriving sheet rows and workbook files into the current tables stored under ``root``.

    Each batch is merged once and rewrites only the years it touches.  The latest publication counts, not the
    latest arrival, so late and out-of-order releases end up right.
    """
    def merge(bronze: DataFrame, source: str, number: int) -> None:
        merge_releases(Store(spark, root), release_rows(bronze, releases), batch=(source, number), gold=False)

    # Files first: they are few, and each merge writes the current figures of its years anew.
    load_workbooks(files, f"{checkpoint}/files", merge)
    SheetRowLoad(spark, f"{root}/staging", merge).run(rows, f"{checkpoint}/sheet_rows", complete)
