"""Aggregate reports over the long gold rows and the wide silver rows.

Every input row counts: copies and every release are included, nothing is
de-duplicated, as in the published tables.  Text keys are compared exactly
and NULL forms its own group (``groupBy`` already treats NULL keys that way).
Grouped sums use ``F.sum``, which skips NULLs and is NULL for a group without
any value.  All aggregations combine map-side before their shuffle, so a hot
state or product shrinks to one partial row per task before it is exchanged.
Windows only ever run over already aggregated rows (one row per state, product
or month), never over raw data rows.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesflow.datasets import DIESEL, MONTHS, OIL
from salesflow.functions import year_month
from salesflow.operators.reshape import month_volumes

GRAIN = ["dataset", "uf", "product", "unit"]


def monthly_rollup(silver: DataFrame, keys: list[str] = GRAIN) -> DataFrame:
    """Gold-like long rows pre-aggregated to (keys, year, month), straight from wide silver rows.

    Summing the twelve month columns per (keys, year) before unpivoting gives
    the same sums as grouping the gold rows, because each gold row is one
    month cell of one silver row; a month is NULL only when all its cells are.
    The aggregation combines map-side on wide rows, so twelve times fewer rows
    are generated and shuffled than when the reports start from gold.
    """
    wide = silver.groupBy(*keys, "year").agg(*[F.sum(f"`{m}`").alias(m) for m in MONTHS])
    long = wide.select(*keys, "year", F.inline(month_volumes()))
    return long.select(*keys, "volume", year_month("year", "month").alias("year_month"), "year")


def _nonnull(gold: DataFrame) -> DataFrame:
    return gold.filter(F.col("volume").isNotNull())


def volume_by(gold: DataFrame, keys: list[str]) -> DataFrame:
    """Sum of non-NULL volumes per ``keys``; NULL when a group has only NULL volumes."""
    return gold.groupBy(*keys).agg(F.sum("volume").alias("volume"))


def sales_by_uf_product(gold_oil: DataFrame) -> DataFrame:
    return volume_by(gold_oil, ["uf", "product", "unit"])


def diesel_by_uf_type(gold_diesel: DataFrame) -> DataFrame:
    return volume_by(gold_diesel.withColumnRenamed("product", "type"), ["uf", "type", "unit"])


def sales_by_uf_product_year(gold: DataFrame) -> DataFrame:
    return volume_by(gold, ["dataset", "uf", "product", "unit", "year"])


def row_month_sum(months: list[str] = MONTHS) -> F.Column:
    """Sum of a wide row's non-NULL months; NULL when every month is NULL."""
    cols = [F.col(f"`{m}`") for m in months]
    any_value = F.greatest(*[c.isNotNull().cast("int") for c in cols]) == 1
    return F.when(any_value, sum(F.coalesce(c, F.lit(0.0)) for c in cols))


def region_year_totals(silver: DataFrame) -> DataFrame:
    """Volume per dataset, region and year beside the totals the offices reported."""
    return silver.groupBy("dataset", "regiao", "year").agg(
        F.sum(row_month_sum()).alias("volume"),
        F.sum("total").alias("total_reported"))


def national_monthly_series(gold: DataFrame) -> DataFrame:
    """National monthly volume per dataset and product, with the number of reporting states."""
    g = _nonnull(gold).filter(F.col("year_month").isNotNull())
    return g.groupBy("dataset", "product", "unit", "year_month").agg(
        F.sum("volume").alias("volume"),
        F.count_distinct("uf").alias("states"))


def state_volumes(gold: DataFrame) -> DataFrame:
    """Annual volume per (dataset, product, unit, year, uf) over groups with a non-NULL volume."""
    return _nonnull(gold).groupBy("dataset", "product", "unit", "year", "uf").agg(F.sum("volume").alias("volume"))


def state_share_of_national(gold: DataFrame) -> DataFrame:
    """Each state's share of the national annual volume per dataset and product."""
    national = Window.partitionBy("dataset", "product", "unit", "year")
    v = state_volumes(gold).withColumn("national", F.sum("volume").over(national))
    return v.select("dataset", "product", "unit", "year", "uf", "volume", "national",
                    F.when(F.col("national") != 0, F.col("volume") / F.col("national")).alias("share"))


def top_states_per_product_year(gold: DataFrame, top: int = 5) -> DataFrame:
    """States ranked by annual volume within each dataset, product and year; ranks up to ``top``, ties kept."""
    v = state_volumes(gold.filter(F.col("uf").isNotNull()))
    order = Window.partitionBy("dataset", "product", "unit", "year").orderBy(F.col("volume").desc())
    ranked = v.withColumn("rank", F.rank().over(order).cast("int"))
    return ranked.filter(F.col("rank") <= top).select("dataset", "product", "unit", "year", "uf", "volume", "rank")


def product_ranking_by_year(gold: DataFrame) -> DataFrame:
    """Products ranked by national annual volume within each dataset and year."""
    v = _nonnull(gold).groupBy("dataset", "year", "product", "unit").agg(F.sum("volume").alias("volume"))
    order = Window.partitionBy("dataset", "year").orderBy(F.col("volume").desc())
    return v.withColumn("rank", F.rank().over(order).cast("int"))


def concentration_hhi(shares: DataFrame) -> DataFrame:
    """Herfindahl index of state shares per dataset, product and year."""
    s = shares.filter(F.col("share").isNotNull())
    return s.groupBy("dataset", "product", "unit", "year").agg(
        F.count(F.lit(1)).alias("states"),
        F.sum(F.col("share") * F.col("share")).alias("hhi"))


def monthly_matrix_by_uf_year(gold: DataFrame) -> DataFrame:
    """Wide report with one column per month, rebuilt from gold, and the annual sum."""
    g = gold.filter(F.col("year_month").isNotNull()).withColumn("month", F.month("year_month"))
    aggs = [F.sum(F.when(F.col("month") == i + 1, F.col("volume"))).alias(m) for i, m in enumerate(MONTHS)]
    wide = g.groupBy("dataset", "uf", "product", "unit", "year").agg(*aggs)
    return wide.withColumn("annual", row_month_sum())


def period_volume(gold: DataFrame, start: date = date(2010, 1, 1), end: date = date(2014, 12, 1)) -> DataFrame:
    """Volume over a span of months per dataset, state and product.

    The ``year`` condition is implied by the month span; stating it lets a
    year-partitioned gold table be read only for the years the span touches.
    """
    g = gold.filter(F.col("year").between(start.year, end.year)
                    & F.col("year_month").between(F.lit(start), F.lit(end))
                    & F.col("volume").isNotNull())
    return g.groupBy(*GRAIN).agg(F.sum("volume").alias("volume"),
                                 F.count_distinct("year_month").alias("months"))


def seasonality_profile(gold: DataFrame) -> DataFrame:
    """Share of each calendar month in the volume of a dataset and product over all years."""
    g = _nonnull(gold).filter(F.col("year_month").isNotNull())
    by_month = g.groupBy("dataset", "product", "unit", F.month("year_month").alias("month")).agg(
        F.sum("volume").alias("volume"))
    whole = F.sum("volume").over(Window.partitionBy("dataset", "product", "unit"))
    out = by_month.withColumn("all_months", whole)
    return out.select("dataset", "product", "unit", "month", "volume",
                      F.when(F.col("all_months") != 0, F.col("volume") / F.col("all_months")).alias("share"))


def oil_vs_diesel_by_state_year(gold: DataFrame) -> DataFrame:
    """Oil and diesel annual volume side by side per state and year, in one aggregation."""
    out = gold.groupBy("uf", "year").agg(
        F.sum(F.when(F.col("dataset") == OIL.name, F.col("volume"))).alias("oil"),
        F.sum(F.when(F.col("dataset") == DIESEL.name, F.col("volume"))).alias("diesel"))
    both = F.col("oil") + F.col("diesel")
    return out.filter(F.col("oil").isNotNull() | F.col("diesel").isNotNull()).select(
        "uf", "year", "oil", "diesel",
        F.when(F.col("oil").isNotNull() & F.col("diesel").isNotNull() & (both != 0),
               F.col("diesel") / both).alias("diesel_share"))


def missing_months_report(gold: DataFrame) -> DataFrame:
    """Gold months without a volume per dataset and year."""
    out = gold.groupBy("dataset", "year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("volume").isNull()).alias("null_rows"))
    return out.withColumn("null_share", F.col("null_rows") / F.col("rows"))


def negative_volume_report(gold: DataFrame) -> DataFrame:
    """Months booked with negative volume (returns) per dataset, state, product and month."""
    neg = gold.filter(F.col("volume") < 0)
    return neg.groupBy("dataset", "uf", "product", "unit", "year_month").agg(
        F.count(F.lit(1)).alias("negative_rows"),
        F.sum("volume").alias("negative_volume"))


def distinct_grains_per_year(gold: DataFrame) -> DataFrame:
    """Exact number of (uf, product, unit) series with sales per dataset and year, NULL counted as a value."""
    series = _nonnull(gold).select("dataset", "year", "uf", "product", "unit").distinct()
    return series.groupBy("dataset", "year").agg(F.count(F.lit(1)).alias("grains"))


def approx_volume_quantiles(gold: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of monthly volume per dataset and product.

    ``percentile_approx`` keeps a bounded sketch per group, so a hot product
    never needs its values gathered in one place; its rank error is at most
    ``n / accuracy``.
    """
    g = _nonnull(gold)
    q = F.percentile_approx("volume", [0.5, 0.9, 0.99], accuracy)
    out = g.groupBy("dataset", "product", "unit").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select("dataset", "product", "unit", "n",
                      F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def approx_distinct_grains_by_year(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct (source, product, uf) triples per year with a HyperLogLog++ sketch."""
    triple = F.struct("source", "product", "uf")
    return silver.groupBy("year").agg(F.approx_count_distinct(triple, rsd).alias("grains"))


def diesel_type_share_by_state_year(gold_diesel: DataFrame) -> DataFrame:
    """Each diesel type's share of a state's annual diesel volume (types with a volume only)."""
    v = _nonnull(gold_diesel).groupBy("uf", "year", F.col("product").alias("type"), "unit").agg(
        F.sum("volume").alias("volume"))
    v = v.withColumn("state_total", F.sum("volume").over(Window.partitionBy("uf", "year")))
    return v.select("uf", "year", "type", "unit", "volume", "state_total",
                    F.when(F.col("state_total") != 0, F.col("volume") / F.col("state_total")).alias("share"))
