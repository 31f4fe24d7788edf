"""Sales totals by state and product that are kept up to date as releases arrive.

The totals count current figures only, so an arrival changes a total by the difference between the figures it
replaces and its own, and by nothing where a later publication is known.  Four tables of a store carry this on:
the figures that count for each grain (``counted_figures``, by year), the totals (``sales_totals``), the record
of all changes (``total_changes``) and the releases counted (``counted_releases``).  An arrival reads the
figures of its own years and never the rows of earlier releases.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesflow.datasets import MONTHS
from salesflow.operators.releases import GRAIN, with_releases
from salesflow.plans import pipeline as P
from salesflow.sources.published import Store
from salesflow.storage import new_run_dir

LINE = ["dataset", "uf", "product", "unit"]
#: Sums of volumes are exact, so totals don't depend on the order in which they were built up.
EXACT = "decimal(38,6)"
ARRIVAL = "release_id bigint, received_at timestamp"
GRAIN_SCHEMA = "office string, dataset string, product string, unit string, year int, uf string"
LINE_SCHEMA = "dataset string, uf string, product string, unit string"
FIGURES = f"{GRAIN_SCHEMA}, published_at timestamp, {ARRIVAL}, volume {EXACT}, months bigint"
TOTALS = f"{LINE_SCHEMA}, volume {EXACT}, months bigint"
CHANGES = f"{ARRIVAL}, {LINE_SCHEMA}, before double, after double"


def release_figures(rows: DataFrame) -> DataFrame:
    """Volume and number of stated months of each grain in each release."""
    cells = [F.col(f"`{m}`") for m in MONTHS]
    volume = sum(F.coalesce(c.cast(EXACT), F.lit(0).cast(EXACT)) for c in cells)
    months = sum(c.isNotNull().cast("long") for c in cells)
    return rows.groupBy(*GRAIN, "published_at", "release_id", "received_at").agg(
        F.sum(volume).cast(EXACT).alias("volume"), F.sum(months).alias("months"))


def count_arrivals(store: Store, rows: DataFrame) -> None:
    """Count the releases of ``rows`` in, one after another in the order of their arrival.

    ``rows`` are silver rows with ``dataset`` and their release.  Releases that never arrived don't count, and
    one that was counted before changes nothing.
    """
    counted = store.read_or_empty("counted_releases", "release_id bigint")
    news = rows.filter(F.col("received_at").isNotNull()).join(counted, "release_id", "left_anti")
    written = store.replace("arrived_figures", release_figures(news), ("year",))
    if not written:
        return
    years = {p["year"] for p in written}
    touched = lambda p: p["year"] in years
    arrived = store.read("arrived_figures", FIGURES).withColumn("new", F.lit(True))
    known = store.read_or_empty("counted_figures", FIGURES, touched).withColumn("new", F.lit(False))
    figures = arrived.unionByName(known)
    # One row for each release that states the grain; the latest publication so far is what counts.
    newest = F.max(F.struct("published_at", "release_id", "volume", "months"))
    so_far = Window.partitionBy(*GRAIN).orderBy("new", "received_at", "release_id")
    counts = figures.withColumn("now", newest.over(so_far.rowsBetween(Window.unboundedPreceding, 0)))
    counts = counts.withColumn("past", F.lag("now").over(so_far)).filter("new")
    gain = lambda c: (F.col(f"now.{c}") - F.coalesce(F.col(f"past.{c}"), F.lit(0))).alias(c)
    steps = counts.select(*LINE, "release_id", "received_at", gain("volume"), gain("months")).groupBy(
        *LINE, "release_id", "received_at").agg(F.sum("volume").cast(EXACT).alias("volume"), F.sum("months").alias("months"))

    totals = store.read_or_empty("sales_totals", TOTALS).select(
        *LINE, F.lit(None).cast("long").alias("release_id"), F.lit(None).cast("timestamp").alias("received_at"), "volume", "months")
    in_order = Window.partitionBy(*LINE).orderBy(F.col("release_id").isNotNull(), "received_at", "release_id")
    upto = in_order.rowsBetween(Window.unboundedPreceding, 0)
    total = F.when(F.sum("months").over(upto) > 0, F.round(F.sum("volume").over(upto), 3).cast("double"))
    lines = totals.unionByName(steps).withColumn("after", total)
    changes = lines.withColumn("before", F.lag("after").over(in_order)).filter(F.col("release_id").isNotNull())
    version = store.append("total_changes", changes.select("release_id", "received_at", *LINE, "before", "after"))[0]["version"]

    store.replace("sales_totals", totals.unionByName(steps).groupBy(*LINE).agg(
        F.sum("volume").cast(EXACT).alias("volume"), F.sum("months").alias("months")))
    latest = figures.groupBy(*GRAIN).agg(F.max(F.struct("published_at", "release_id", "received_at", "volume", "months")).alias("now"))
    store.replace("counted_figures", latest.select(*GRAIN, "now.*"), ("year",), touched)
    done = store.read("total_changes", CHANGES, lambda p: p["version"] == version)
    store.append("counted_releases", done.select("release_id").distinct())
    store.publish()


def read_totals(spark: SparkSession, root: str) -> DataFrame:
    """The stored totals; NULL where no current figure states a volume."""
    totals = Store(spark, root).read_or_empty("sales_totals", TOTALS)
    return totals.select(*LINE, F.when(F.col("months") > 0, F.round("volume", 3).cast("double")).alias("volume"))


#: Arrivals up to here are counted first when the whole history is replayed, the others after them.
HALFWAY = datetime(2014, 1, 1, tzinfo=timezone.utc)


def sales_totals_by_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each arriving release changed the sales totals by state and product."""
    root = new_run_dir(spark, "totals")
    releases = P.releases(spark, data_dir)
    for arrived in (F.col("received_at") < F.lit(HALFWAY), F.col("received_at") >= F.lit(HALFWAY)):
        rows = with_releases(P.silver(spark, data_dir, keep=["source"]), releases.filter(arrived), ("received_at",))
        count_arrivals(Store(spark, root), rows)
    return Store(spark, root).read_or_empty("total_changes", CHANGES)
