"""Release-aware views: current figures per office and grain, revisions, lineage.

Offices publish releases that restate earlier figures.  The current value of
a grain (office, dataset, product, unit, year, uf) comes from the release with
the greatest ``published_at`` (ties: greatest ``release_id``), regardless of
when it arrived, so a late arrival never replaces a later publication.

The winner of each grain is found with a map-side combined ``max`` over a
(published_at, release_id) struct and joined back on the grain; no window is
run over data rows, so a grain restated by many releases is never gathered in
one task.  Merging is associative and idempotent: merging releases one at a
time, in any order, gives the all-at-once result, and merging a release again
changes nothing.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesflow.datasets import MONTHS, SILVER_COLUMNS
from salesflow.functions import days_between, utc_date
from salesflow.operators.keys import join_null_safe

GRAIN = ["office", "dataset", "product", "unit", "year", "uf"]
CURRENT_COLUMNS = ["dataset", "office", "source", "release_id", "published_at"] + SILVER_COLUMNS
DEFAULT_AS_OF = datetime(2015, 1, 1, tzinfo=timezone.utc)


def with_releases(silver: DataFrame, releases: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Silver rows (with dataset and source) joined to their release; unannounced sources drop out.

    ``keep`` names further release columns to carry along.
    """
    r = releases.select("source", "release_id", "office", "published_at", *keep)
    return silver.join(r, "source", "inner")


def keep_latest(rows: DataFrame, grain: list[str] = GRAIN) -> DataFrame:
    """Rows of the latest-published release of every grain, copies included."""
    winners = rows.groupBy(*grain).agg(F.max(F.struct("published_at", "release_id")).alias("w"))
    winners = winners.select(*grain, F.col("w.release_id").alias("release_id"))
    return join_null_safe(rows, winners, grain + ["release_id"], "left_semi")


def validity_periods(rows: DataFrame) -> DataFrame:
    """Every figure with the period in which it was the current one; ``rows`` carry ``received_at``.

    A release counts from its arrival until the first arrival of one published later for the same grain.
    Figures that were outdated on arrival are left out, and so are releases that never arrived.  The
    window runs over one row per grain and release, not over the figures.
    """
    arrived = rows.filter(F.col("received_at").isNotNull())
    versions = arrived.select(*GRAIN, "release_id", "published_at", "received_at").distinct()
    later = (Window.partitionBy(*GRAIN).orderBy(F.desc("published_at"), F.desc("release_id"))
             .rowsBetween(Window.unboundedPreceding, -1))
    versions = versions.withColumn("valid_to", F.min("received_at").over(later))
    versions = versions.filter(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("received_at")))
    periods = versions.select(*GRAIN, "release_id", F.col("received_at").alias("valid_from"), "valid_to")
    return join_null_safe(arrived, periods, GRAIN + ["release_id"])


def current_silver(silver: DataFrame, releases: DataFrame) -> DataFrame:
    return keep_latest(with_releases(silver, releases)).select(*[F.col(f"`{c}`") for c in CURRENT_COLUMNS])


def received_by(releases: DataFrame, as_of: datetime) -> DataFrame:
    """Releases that had reached the landing area at ``as_of``."""
    return releases.filter(F.col("received_at").isNotNull() & (F.col("received_at") <= F.lit(as_of)))


def as_of_silver(silver: DataFrame, releases: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The current table as it stood at ``as_of``, from the releases received by then."""
    return current_silver(silver, received_by(releases, as_of))


def release_values(rows: DataFrame) -> DataFrame:
    """Per grain and release: the sum of the non-NULL months of that release's rows (NULL when none)."""
    cells = [F.col(f"`{m}`") for m in MONTHS]
    any_value = F.greatest(*[c.isNotNull().cast("int") for c in cells]) == 1
    row_sum = F.when(any_value, sum(F.coalesce(c, F.lit(0.0)) for c in cells))
    return rows.groupBy(*GRAIN, "release_id", "published_at").agg(F.sum(row_sum).alias("value"))


def latest_values(rows: DataFrame) -> DataFrame:
    """Per grain, the ``volume`` stated by its latest-published release; one shuffle per aggregation, no join."""
    newest = F.max_by("value", F.struct("published_at", "release_id"))
    return release_values(rows).groupBy(*GRAIN).agg(newest.alias("volume"))


def revision_diffs(rows: DataFrame) -> DataFrame:
    """Consecutive restatements of each grain: old and new release, values and delta."""
    v = release_values(rows)
    w = Window.partitionBy(*GRAIN).orderBy("published_at", "release_id")
    v = v.withColumn("old_release_id", F.lag("release_id").over(w)).withColumn("old_value", F.lag("value").over(w))
    v = v.filter(F.col("old_release_id").isNotNull())
    return v.select(*GRAIN, "old_release_id", F.col("release_id").alias("new_release_id"), "old_value",
                    F.col("value").alias("new_value"), (F.col("value") - F.col("old_value")).alias("delta"))


def late_releases(releases: DataFrame, days: int = 30) -> DataFrame:
    """Releases received more than ``days`` after publication."""
    delay = days_between("published_at", "received_at")
    late = releases.filter(F.col("received_at").isNotNull()).withColumn("delay_days", delay)
    late = late.filter(F.unix_micros("received_at") - F.unix_micros("published_at") > F.lit(days * 86_400_000_000))
    return late.select("release_id", "source", "office", "published_at", "received_at", "delay_days",
                       (F.col("last_year") - F.col("first_year") + 1).cast("int").alias("years_covered"))


def office_activity(releases: DataFrame, rows_per_source: DataFrame) -> DataFrame:
    """Per office: releases announced and received, publication span, rows delivered, worst delay."""
    summary = releases.groupBy("office").agg(
        F.count(F.lit(1)).alias("announced"),
        F.count("received_at").alias("received"),
        F.min("published_at").alias("first_published"),
        F.max("published_at").alias("last_published"),
        F.max(F.when(F.col("received_at").isNotNull(), days_between("published_at", "received_at"))).alias("max_delay_days"))
    sources = releases.select("office", "source").distinct()
    delivered = sources.join(rows_per_source, "source", "inner").groupBy("office").agg(F.sum("n").alias("rows"))
    out = summary.join(delivered, "office", "left")
    return out.select("office", "announced", "received", "first_published", "last_published",
                      F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), "max_delay_days")


def release_lineage(releases: DataFrame, sheet_rows_per_source: DataFrame, file_paths: DataFrame,
                    bronze_per_source: DataFrame) -> DataFrame:
    """Each workbook path from announcement through arrival to bronze, with its status.

    The four per-source inputs are stacked into one keyed table and combined by
    one aggregation, instead of a chain of full outer joins.
    """
    none_ts = F.lit(None).cast("timestamp")
    parts = [
        releases.select("source", "release_id", "published_at", "received_at", F.lit(True).alias("announced"),
                        F.lit(0).cast("long").alias("sheet_rows_n"), F.lit(False).alias("file_present"),
                        F.lit(0).cast("long").alias("bronze_n")),
        sheet_rows_per_source.select("source", F.lit(None).cast("long").alias("release_id"), none_ts.alias("published_at"),
                                     none_ts.alias("received_at"), F.lit(False).alias("announced"),
                                     F.col("n").cast("long").alias("sheet_rows_n"), F.lit(False).alias("file_present"),
                                     F.lit(0).cast("long").alias("bronze_n")),
        file_paths.select(F.col("path").alias("source"), F.lit(None).cast("long").alias("release_id"),
                          none_ts.alias("published_at"), none_ts.alias("received_at"), F.lit(False).alias("announced"),
                          F.lit(0).cast("long").alias("sheet_rows_n"), F.lit(True).alias("file_present"),
                          F.lit(0).cast("long").alias("bronze_n")),
        bronze_per_source.select("source", F.lit(None).cast("long").alias("release_id"), none_ts.alias("published_at"),
                                 none_ts.alias("received_at"), F.lit(False).alias("announced"),
                                 F.lit(0).cast("long").alias("sheet_rows_n"), F.lit(False).alias("file_present"),
                                 F.col("n").cast("long").alias("bronze_n")),
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    out = stacked.groupBy("source").agg(
        F.max("release_id").alias("release_id"), F.max("published_at").alias("published_at"),
        F.max("received_at").alias("received_at"), F.max("announced").alias("announced"),
        F.sum("sheet_rows_n").alias("sheet_rows_n"), F.max("file_present").alias("file_present"),
        F.sum("bronze_n").alias("bronze_n"))
    status = (F.when(~F.col("announced"), F.lit("unannounced"))
              .when((F.col("sheet_rows_n") == 0) & ~F.col("file_present"), F.lit("missing"))
              .when(F.col("bronze_n") == 0, F.lit("rejected"))
              .otherwise(F.lit("loaded")))
    return out.select("source", "release_id", "published_at", "received_at", "announced", "sheet_rows_n",
                      "file_present", "bronze_n", status.alias("status"))


def release_year_coverage(releases: DataFrame, years_per_source: DataFrame) -> DataFrame:
    """Claimed against found years of every release with bronze rows.

    ``years_per_source`` has one row per (source, year) with its row count ``n``,
    NULL years included (they only mark that the source has rows).
    """
    r = releases.select("release_id", "source", F.col("first_year").alias("claimed_first"),
                        F.col("last_year").alias("claimed_last"))
    j = r.join(years_per_source, "source", "inner")
    inside = F.col("year").between(F.col("claimed_first"), F.col("claimed_last"))
    out = j.groupBy("release_id", "source", "claimed_first", "claimed_last").agg(
        F.min("year").alias("found_first"), F.max("year").alias("found_last"),
        F.sum(F.when(F.col("year").isNotNull() & ~inside, F.col("n")).otherwise(F.lit(0))).cast("long").alias("outside_rows"),
        F.count_distinct(F.when(inside, F.col("year"))).alias("present"))
    span = F.greatest(F.col("claimed_last") - F.col("claimed_first") + 1, F.lit(0))
    return out.select("release_id", "source", "claimed_first", "claimed_last", "found_first", "found_last",
                      "outside_rows", (span - F.col("present")).cast("int").alias("missing_years"))


def latest_month_by_release(gold_with_source: DataFrame, releases: DataFrame) -> DataFrame:
    """Latest month with a volume per release and dataset, and its lag behind publication in months."""
    g = gold_with_source.filter(F.col("volume").isNotNull() & F.col("year_month").isNotNull())
    latest = g.groupBy("source", "dataset").agg(F.max("year_month").alias("latest_month"))
    j = latest.join(releases.select("source", "release_id", "published_at"), "source", "inner")
    j = j.groupBy("release_id", "dataset", "published_at").agg(F.max("latest_month").alias("latest_month"))
    pub = utc_date("published_at")
    lag = (F.year(pub) - F.year("latest_month")) * 12 + (F.month(pub) - F.month("latest_month"))
    return j.select("release_id", "dataset", "published_at", "latest_month", lag.cast("int").alias("lag_months"))
