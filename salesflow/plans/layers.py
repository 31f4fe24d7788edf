"""Layer jobs: build and store bronze, silver and gold, refresh them, register them.

Each ``run_*`` job takes the folder holding the input tables and the root of a store, whose tables ``bronze``,
``silver`` and ``gold`` it replaces in one switch.  The query functions at the end of the module take
``(spark, data_dir)``, run the job into a fresh folder under the session's storage root and return what was
stored, read back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.datasets import DATASETS, DIESEL, MEASURE_CELLS, MONTHS, OIL, Dataset
from salesflow.functions.numbers import NUMBER_PATTERN as _NUMBER
from salesflow.operators.conform import to_silver
from salesflow.operators.reshape import to_gold
from salesflow.plans import pipeline as P
from salesflow.sources import tables as T
from salesflow.sources.published import Store, fingerprint
from salesflow.sources.workbooks import decode_workbooks, rejections
from salesflow.storage import new_run_dir, stage


# ---------------------------------------------------------------- jobs

def _by_dataset(rows: DataFrame) -> DataFrame:
    """Rows of the known datasets with their ``dataset`` name."""
    known = [d.sheet_idx for d in DATASETS]
    return rows.filter(F.col("sheet_idx").isin(known)).withColumn("dataset", P.dataset_of("sheet_idx"))


def run_bronze(spark: SparkSession, rows: DataFrame, root: str) -> None:
    """Store bronze rows of both datasets, replacing earlier ones."""
    store = Store(spark, root)
    T.write_layer(store, "bronze", _by_dataset(rows))
    store.publish()


def run_bronze_from_workbooks(spark: SparkSession, files: DataFrame, root: str) -> None:
    """Extraction job over workbook files; unreadable or sheetless files go to ``rejected_files``.

    A bad file contributes no rows and does not stop the run.  Every file is decoded once.
    """
    store, decoded = Store(spark, root), stage(decode_workbooks(files), "decoded-workbooks")
    T.write_layer(store, "bronze", _by_dataset(P.bronze_from_decoded(decoded)))
    store.replace("rejected_files", rejections(decoded))
    store.publish()


def run_silver(spark: SparkSession, root: str, dataset: Dataset) -> None:
    """Stored bronze of one dataset to its silver table, replacing the whole table."""
    store = Store(spark, root)
    bronze = T.read_layer(store, "bronze").filter(F.col("dataset") == dataset.name)
    T.write_layer(store, "silver", to_silver(bronze, keep=["dataset"]), dataset.name)
    store.publish()


def run_gold(spark: SparkSession, root: str, dataset: Dataset, created_at: Column | None = None) -> None:
    """Stored silver of one dataset to its long gold table, replacing the whole table."""
    store = Store(spark, root)
    silver = T.read_layer(store, "silver").filter(F.col("dataset") == dataset.name)
    T.write_layer(store, "gold", to_gold(silver, created_at=created_at, carry=["dataset"]), dataset.name)
    store.publish()


def run_full_refresh(spark: SparkSession, data_dir: str, root: str) -> None:
    """Rebuild bronze, then silver, then gold of both datasets, one job each, and publish them together.

    The first failure stops the run and leaves the tables as they were.  A rerun over the same input goes on
    behind the last layer that was finished.
    """
    inputs = P.sheet_rows(spark, data_dir), P.report_files(spark, data_dir)
    store = Store(spark, root, run=f"refresh-{fingerprint(*inputs)}")
    for layer, rows, options in (
            ("bronze", lambda: _by_dataset(P.bronze(spark, data_dir)), {}),
            ("silver", lambda: to_silver(T.read_layer(store, "bronze"), keep=["dataset"]), {}),
            # Silver is read split by split from its year folders, so each task writes few gold partitions.
            ("gold", lambda: to_gold(T.read_layer(store, "silver"), carry=["dataset"]), {"rebalance": False})):
        if layer not in store.finished:
            T.write_layer(store, layer, rows(), **options)
    store.publish()


def layer_counts(spark: SparkSession, root: str) -> DataFrame:
    """One row per layer and dataset with its row count, as read back from storage."""
    store = Store(spark, root)
    names = spark.createDataFrame([(d.name,) for d in DATASETS], "dataset string")
    parts = [names.join(T.read_layer(store, layer).groupBy("dataset").agg(F.count(F.lit(1)).alias("rows")), "dataset", "left")
             .select(F.lit(layer).alias("layer"), "dataset", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))
             for layer in T.LAYERS]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def register_layers(spark: SparkSession, root: str) -> DataFrame:
    """Register the six stored tables by name and describe them with SQL over those names."""
    parts = []
    for name, layer, _ in T.register_layers(Store(spark, root)):
        if layer == "bronze":
            partitions = "CAST(NULL AS BIGINT)"
        else:
            partitions = "count(DISTINCT year) + max(CASE WHEN year IS NULL THEN 1 ELSE 0 END)"
        parts.append(spark.sql(
            f"SELECT '{name}' AS table_name, '{layer}' AS layer, CAST({partitions} AS BIGINT) AS partitions, "
            f"count(*) AS rows FROM `{name}`"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def layer_balance(spark: SparkSession, root: str) -> DataFrame:
    """Rows and volume per dataset across the stored bronze, silver and gold tables."""
    month_sum = sum(F.coalesce(F.col(f"`{m}`"), F.lit(0.0)) for m in MONTHS)
    parts = []
    for d in DATASETS:
        b = T.read_bronze(spark, root, d.name).agg(F.count(F.lit(1)).alias("bronze_rows"))
        s = T.read_silver(spark, root, d.name).agg(
            F.count(F.lit(1)).alias("silver_rows"),
            F.coalesce(F.sum(month_sum), F.lit(0.0)).alias("silver_volume"))
        g = T.read_gold(spark, root, d.name).agg(
            F.count(F.lit(1)).alias("gold_rows"),
            F.coalesce(F.sum("volume"), F.lit(0.0)).alias("gold_volume"))
        key = F.lit(d.name).alias("dataset")
        parts.append(b.select(key, "*").join(s.select(key, "*"), "dataset").join(g.select(key, "*"), "dataset"))
    out = parts[0].unionByName(parts[1])
    tolerance = F.lit(1e-9) * F.greatest(F.lit(1.0), F.abs("silver_volume"))
    return out.select(
        "dataset", "bronze_rows", "silver_rows", "gold_rows", "silver_volume", "gold_volume",
        ((F.col("silver_rows") == F.col("bronze_rows"))
         & (F.col("gold_rows") == F.col("silver_rows") * 12)
         & (F.abs(F.col("silver_volume") - F.col("gold_volume")) <= tolerance)).alias("balanced"))


# ---------------------------------------------------------------- queries over (spark, data_dir)

def _stored_bronze(spark: SparkSession, rows: DataFrame) -> DataFrame:
    root = new_run_dir(spark, "bronze")
    run_bronze(spark, rows, root)
    return T.read_layer(Store(spark, root), "bronze").drop("dataset")


def bronze_from_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repaired, typed bronze rows of decoded sheets, as stored in the two bronze tables."""
    return _stored_bronze(spark, P.bronze_from_sheet_rows(P.sheet_rows(spark, data_dir)))


def bronze_no_carry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze with the shift counter restarted in every sheet, stored apart from the default bronze."""
    return _stored_bronze(spark, P.bronze_from_sheet_rows(P.sheet_rows(spark, data_dir), carry=False))


def bronze_from_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole extraction job over workbook files, as stored in the two bronze tables."""
    root = new_run_dir(spark, "bronze-workbooks")
    run_bronze_from_workbooks(spark, P.report_files(spark, data_dir), root)
    return T.read_layer(Store(spark, root), "bronze").drop("dataset")


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every layer of both datasets and report the rows of each stored table."""
    root = new_run_dir(spark, "full-refresh")
    run_full_refresh(spark, data_dir, root)
    return layer_counts(spark, root)


def register_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh, then register the six layer tables by name with their year partitions."""
    root = new_run_dir(spark, "register")
    run_full_refresh(spark, data_dir, root)
    return register_layers(spark, root)


def layer_balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh, then check rows and volume balance between the stored layers."""
    root = new_run_dir(spark, "balance")
    run_full_refresh(spark, data_dir, root)
    return layer_balance(spark, root)


def _stored_dataset(spark: SparkSession, data_dir: str, dataset: Dataset, *jobs: Callable) -> str:
    """The root of a fresh store that holds bronze and what ``jobs`` make of one dataset."""
    root = new_run_dir(spark, dataset.name)
    run_bronze(spark, P.bronze(spark, data_dir), root)
    for job in jobs:
        job(spark, root, dataset)
    return root


def silver_oil_fuels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze to the typed wide silver table of oil derivatives, stored by year."""
    return T.read_silver(spark, _stored_dataset(spark, data_dir, OIL, run_silver), OIL.name)


def silver_diesel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze to the typed wide silver table of diesel by type, stored by year."""
    return T.read_silver(spark, _stored_dataset(spark, data_dir, DIESEL, run_silver), DIESEL.name)


def gold_oil_fuels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver to the long monthly gold table of oil derivatives, stored by year."""
    return T.read_gold(spark, _stored_dataset(spark, data_dir, OIL, run_silver, run_gold), OIL.name)


def gold_diesel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver to the long monthly gold table of diesel by type, stored by year."""
    return T.read_gold(spark, _stored_dataset(spark, data_dir, DIESEL, run_silver, run_gold), DIESEL.name)


# ---------------------------------------------------------------- reference SQL (DuckDB, over the input tables)

def _sql_number(expr: str) -> str:
    """DuckDB form of the bronze number rule."""
    return (f"TRY_CAST(regexp_extract({expr}, '{_NUMBER}', 1) AS DOUBLE)")


def _repaired_bronze_sql(carry: bool) -> str:
    offset = "CASE WHEN r.sheet_idx = 1 THEN coalesce(o.n, 0) ELSE 0 END" if carry else "0"
    ring = ", ".join(MEASURE_CELLS)
    cells = ",\n  ".join(
        f"{_sql_number(f'ring[((({i} + shift) % 13) + 1)]')} AS {c}" for i, c in enumerate(MEASURE_CELLS))
    return f"""
WITH oil_positions AS (
  SELECT source, count(DISTINCT row_idx) AS n FROM sheet_rows WHERE sheet_idx = 0 GROUP BY source
), shifted AS (
  SELECT r.*, list_value({ring}) AS ring, (({offset} + r.row_idx) % 13) + 1 AS shift
  FROM sheet_rows r LEFT JOIN oil_positions o ON o.source = r.source
)
SELECT source, sheet_idx, row_idx, combustivel, {_sql_number('ano')} AS ano, regiao, estado,
  {cells}
FROM shifted
"""


# Bronze rows of decoded sheet rows: repaired (counter carried into the diesel sheet) and cast.
REPAIRED_BRONZE_SQL = _repaired_bronze_sql(carry=True)
# Bronze rows with the counter restarted in every sheet.
NO_CARRY_BRONZE_SQL = _repaired_bronze_sql(carry=False)
