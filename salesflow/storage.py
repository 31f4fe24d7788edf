"""Where written tables live.

Jobs that store layers take a root folder.  Entry points that only receive a session find it in the
session: ``salesflow.storage.dir`` when set, else the shared checkpoint folder the cluster names in
``spark.checkpoint.dir``.  Each run gets a fresh sub-folder, so a run only ever replaces what it wrote
itself.  A session in local mode with neither setting uses its own warehouse folder; on a cluster a
shared folder must be configured.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

STORAGE_CONF = "salesflow.storage.dir"


def storage_root(spark: SparkSession) -> str:
    root = spark.conf.get(STORAGE_CONF, None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_runs"
    if not root:
        raise RuntimeError(
            f"no storage folder: set {STORAGE_CONF} or spark.checkpoint.dir to a shared location")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the storage root for one run of ``name``."""
    return f"{storage_root(spark)}/salesflow-runs/{name}-{uuid.uuid4().hex}"


def stage(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a table in the shared folder and read back.

    What follows no longer depends on the steps before: a lost executor costs no recomputation, and
    a table that is used twice is computed once.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
