"""A load that checks every workbook first and keeps the bad ones out of the published tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.datasets import BRONZE_SCHEMA, MONTH_CELLS
from salesflow.operators.conform import to_silver
from salesflow.operators.quality import fails_to_reconcile
from salesflow.operators.reshape import to_gold
from salesflow.plans import pipeline as P
from salesflow.sources import tables as T
from salesflow.sources.published import Store, fingerprint
from salesflow.storage import new_run_dir

CHECKED_SCHEMA = f"dataset string, {BRONZE_SCHEMA}, bad boolean"
REPORT_SCHEMA = "source string, rows bigint, bad_rows bigint, accepted boolean"
#: Largest share of bad rows that a workbook may have.
MAX_BAD = 0.1


def checked_bronze(bronze: DataFrame) -> DataFrame:
    """Bronze rows with ``dataset`` and ``bad``: a key is missing, or the total differs from the months."""
    unkeyed = F.col("combustivel").isNull() | F.col("ano").isNull() | F.col("estado").isNull()
    bad = unkeyed | fails_to_reconcile([F.col(c) for c in MONTH_CELLS], F.col("vol_total"))
    return bronze.withColumns({"dataset": P.dataset_of("sheet_idx"), "bad": bad})


def load_report(checked: DataFrame, paths: DataFrame, max_bad: float) -> DataFrame:
    """Rows and bad rows of every workbook in ``paths`` (column ``source``), and whether it is accepted."""
    counts = checked.groupBy("source").agg(F.count(F.lit(1)).alias("rows"), F.count_if("bad").alias("bad_rows"))
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    found = paths.distinct().join(counts, "source", "left").select("source", zero("rows"), zero("bad_rows"))
    return found.withColumn("accepted", (F.col("rows") > 0) & (F.col("bad_rows") <= max_bad * F.col("rows")))


def run_gated_refresh(spark: SparkSession, data_dir: str, root: str, max_bad: float = MAX_BAD) -> DataFrame:
    """Load all workbooks of ``data_dir``, check them, and publish silver and gold from the accepted ones.

    Returns the report on every workbook.  Silver, gold and the report change in one switch.  If no workbook is
    accepted, silver and gold stay.  So they do if the run fails; started again over the same input, it passes
    over what was finished.
    """
    rows, files = P.sheet_rows(spark, data_dir), P.report_files(spark, data_dir)
    store = Store(spark, root, run=f"gated-{fingerprint(rows, files, max_bad=max_bad)}")
    store.build("checked_bronze", lambda: checked_bronze(P.bronze(spark, data_dir)))
    checked = store.read("checked_bronze", CHECKED_SCHEMA)
    paths = rows.select("source").union(files.select("path"))
    store.build("load_report", lambda: load_report(checked, paths, max_bad))
    report = store.read("load_report", REPORT_SCHEMA)
    accepted = report.filter("accepted").select("source")
    if not accepted.isEmpty():
        good = checked.filter(F.col("dataset").isNotNull()).join(accepted, "source", "left_semi")
        for layer, make in (("silver", lambda: to_silver(good, keep=["dataset"])),
                            ("gold", lambda: to_gold(T.read_layer(store, "silver"), carry=["dataset"]))):
            if layer not in store.finished:
                T.write_layer(store, layer, make(), rebalance=layer == "silver")
    store.publish()
    return report


def gated_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every workbook with its rows, its bad rows and whether its figures went into the published tables."""
    return run_gated_refresh(spark, data_dir, new_run_dir(spark, "gated"))
