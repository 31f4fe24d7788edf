"""Incremental refresh: rebuild only the gold years that newly arrived workbooks touch.

Each run compares the workbooks that have landed (decoded sheet rows and workbook files) with the ones already
loaded.  For the new ones only, it adds their silver rows (exact, since a workbook arrives whole) and computes
gold anew for the years these rows carry.  Silver, gold and the list of loaded workbooks change in one switch,
so a run that is stopped anywhere leaves no trace, and one with nothing new changes nothing.  After the last
arrival the gold tables equal a full rebuild, apart from ``created_at``, which is per run.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.datasets import GOLD_COLUMNS, SILVER_SCHEMA
from salesflow.operators.conform import to_silver
from salesflow.operators.reshape import to_gold
from salesflow.plans import pipeline as P
from salesflow.sources import tables as T
from salesflow.sources.published import Store
from salesflow.storage import new_run_dir


def refresh_gold(spark: SparkSession, landed_rows: DataFrame, landed_files: DataFrame, root: str) -> int:
    """One incremental run over everything landed so far; returns the number of new workbooks.

    A path can arrive as sheet rows and as a file; each counts for itself.
    """
    store = Store(spark, root)
    loaded = store.read_or_empty("loaded_sources", "source string, kind string")
    seen = lambda kind, name: loaded.filter(F.col("kind") == kind).select(F.col("source").alias(name))
    new_rows = landed_rows.join(seen("rows", "source"), "source", "left_anti")
    new_files = landed_files.join(seen("file", "path"), "path", "left_anti")
    arrived = (new_rows.select("source", F.lit("rows").alias("kind")).distinct()
               .unionByName(new_files.select(F.col("path").alias("source"), F.lit("file").alias("kind"))))
    version = store.append("loaded_sources", arrived)[0]["version"]
    count = store.read("loaded_sources", "source string, kind string", lambda p: p["version"] == version).count()
    if count == 0:
        return 0
    bronze = P.bronze_from_sheet_rows(new_rows).unionByName(P.bronze_from_workbooks(new_files))
    known = bronze.withColumn("dataset", P.dataset_of("sheet_idx")).filter(F.col("dataset").isNotNull())
    written = store.append("silver", to_silver(known, keep=["dataset"]), T.PARTITIONS["silver"])
    years = {(p["dataset"], p["year"]) for p in written}
    touched = lambda p: (p["dataset"], p["year"]) in years
    silver = store.read("silver", f"dataset string, {SILVER_SCHEMA}", touched)
    gold = to_gold(silver, carry=["dataset"]).select("dataset", *GOLD_COLUMNS)
    store.replace("gold", gold, T.PARTITIONS["gold"], touched, rebalance=False)  # read by year already
    store.publish()
    return count


# Instants at which the landing area is refreshed when the whole history is replayed.
DEFAULT_CUTOFFS = (datetime(2008, 1, 1, tzinfo=timezone.utc), datetime(2016, 1, 1, tzinfo=timezone.utc))


def landed_by(rows: DataFrame, files: DataFrame, releases: DataFrame, cutoff: datetime | None):
    """Sheet rows and files that had reached the landing area at ``cutoff`` (everything when None).

    A file's arrival is its landing time; decoded sheet rows arrive when their
    release was received.  Rows of workbooks with no known arrival land last.
    """
    if cutoff is None:
        return rows, files
    arrived = releases.filter(F.col("received_at") <= F.lit(cutoff)).select("source").distinct()
    return (rows.join(arrived, "source", "left_semi"),
            files.filter(F.col("modificationTime") <= F.lit(cutoff)))


def incremental_gold_refresh(spark: SparkSession, data_dir: str,
                             cutoffs: tuple[datetime, ...] = DEFAULT_CUTOFFS) -> DataFrame:
    """Replay the landing history: one incremental run per cutoff, a final one with everything,
    and one more with nothing new.  Returns the final rows of both gold tables with their dataset.
    """
    root = new_run_dir(spark, "incremental")
    rows, files, releases = P.sheet_rows(spark, data_dir), P.report_files(spark, data_dir), P.releases(spark, data_dir)
    for cutoff in (*cutoffs, None, None):
        refresh_gold(spark, *landed_by(rows, files, releases, cutoff), root)
    return T.read_layer(Store(spark, root), "gold")
