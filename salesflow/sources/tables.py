"""Scans and sinks of the stored layers, and their registration in the catalog.

The layers bronze, silver and gold are tables of one :class:`~salesflow.sources.published.Store`, which makes
every change visible in one switch.  Each layer holds both datasets, with ``dataset`` as a partition column;
silver and gold are also partitioned by ``year``.  A write replaces the whole layer or one dataset of it, so
years absent from the new data disappear.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.datasets import BRONZE_SCHEMA, DATASETS, GOLD_COLUMNS, GOLD_SCHEMA, POSITION, RAW_CELLS, SILVER_COLUMNS, SILVER_SCHEMA
from salesflow.sources.published import Store, catalog_table

LAYERS = ("bronze", "silver", "gold")
SCHEMAS = {"bronze": BRONZE_SCHEMA, "silver": SILVER_SCHEMA, "gold": GOLD_SCHEMA}
COLUMNS = {"bronze": POSITION + RAW_CELLS, "silver": SILVER_COLUMNS, "gold": GOLD_COLUMNS}
PARTITIONS = {"bronze": ("dataset",), "silver": ("dataset", "year"), "gold": ("dataset", "year")}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A source table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write ``df`` as a new table at ``path``, with files that follow the data of each partition."""
    writer = (df.hint("rebalance", partition_by) if partition_by else df).write
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def write_layer(store: Store, layer: str, rows: DataFrame, dataset: str | None = None, rebalance: bool = True) -> None:
    """Write a layer anew, or only one ``dataset`` of it; ``rows`` carry a ``dataset`` column.

    The change is the store's own until it publishes.
    """
    covers = (lambda p: True) if dataset is None else (lambda p: p["dataset"] == dataset)
    columns = [f"`{c}`" for c in ("dataset", *COLUMNS[layer])]
    store.replace(layer, rows.select(*columns), PARTITIONS[layer], covers, rebalance=rebalance and layer != "bronze")


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, which is empty as long as nothing has been written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], schema)


def read_layer(store: Store, layer: str, dataset: str | None = None) -> DataFrame:
    """A layer in its declared column order behind ``dataset``, or the rows of one dataset without that column.

    Raises if the layer was never written.
    """
    rows = store.read(layer, f"dataset string, {SCHEMAS[layer]}")
    columns = [F.col(f"`{c}`") for c in COLUMNS[layer]]
    return rows.select("dataset", *columns) if dataset is None else rows.filter(F.col("dataset") == dataset).select(*columns)


def read_bronze(spark: SparkSession, root: str, dataset: str) -> DataFrame:
    return read_layer(Store(spark, root), "bronze", dataset)


def read_silver(spark: SparkSession, root: str, dataset: str) -> DataFrame:
    return read_layer(Store(spark, root), "silver", dataset)


def read_gold(spark: SparkSession, root: str, dataset: str) -> DataFrame:
    return read_layer(Store(spark, root), "gold", dataset)


def register_layers(store: Store, layers: tuple[str, ...] = LAYERS) -> list[tuple[str, str, str]]:
    """Make published layers queryable in SQL as ``<layer>_<dataset>``; returns (name, layer, dataset) of each.

    All names read one view, ``fuel_layers``, which a single statement replaces.  So they work at any time and
    move on to a new publication together.
    """
    spark, types = store.spark, {}
    for layer in layers:
        for field in SCHEMAS[layer].replace("`", "").split(", "):
            types.setdefault(*field.split(" "))
    selects = []
    for layer in layers:
        schema = ", ".join(f"`{c}` {types[c]}" for c in COLUMNS[layer])
        behind = catalog_table(store, layer, f"dataset string, {schema}", PARTITIONS[layer])
        columns = (f"`{c}`" if c in COLUMNS[layer] else f"CAST(NULL AS {kind}) AS `{c}`" for c, kind in types.items())
        selects.append(f"SELECT '{layer}' AS layer, dataset, {', '.join(columns)} FROM `{behind}`")
    spark.sql(f"CREATE OR REPLACE VIEW fuel_layers AS {' UNION ALL '.join(selects)}")
    names = [(f"{layer}_{d.name}", layer, d.name) for layer in layers for d in DATASETS]
    for name, layer, dataset in names:
        columns = ", ".join(f"`{c}`" for c in COLUMNS[layer])
        spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS SELECT {columns} FROM fuel_layers WHERE layer = '{layer}' AND dataset = '{dataset}'")
    return names
