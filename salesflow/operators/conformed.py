"""Monthly sales under one spelling per state and product, and what they say about substitution."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from salesflow.datasets import DIESEL, MONTHS, OIL
from salesflow.functions import normalize_name
from salesflow.functions.text import normalize_text
from salesflow.operators.releases import keep_latest
from salesflow.operators.reshape import to_gold

CUBIC_METRES = "(M3)"
GRAIN = ["office", "dataset", "product", "year", "uf"]


@F.pandas_udf(StringType())
def product_in_cubic_metres(labels: pd.Series) -> pd.Series:
    """Normalised product of a label that ends in '(m3)' in any case; NULL for other labels."""
    def product(label: str | None) -> str | None:
        text = normalize_text(label)
        return text.removesuffix(CUBIC_METRES).rstrip() if text and text.endswith(CUBIC_METRES) else None
    return labels.map(product)


def with_conformed_names(rows: DataFrame) -> DataFrame:
    """Silver rows with their ``label``, under conformed ``product`` and ``uf``.

    ``reason`` says why a row can't be used and is NULL for usable ones.  Names are normalised once for each
    spelling and joined back, so ``rows`` are read three times and had better be stored.
    """
    products = rows.select("label").distinct().withColumn("product", product_in_cubic_metres("label"))
    states = rows.select("uf").distinct().withColumn("state", normalize_name("uf"))
    named = (rows.drop("product").join(products.filter(F.col("label").isNotNull()), "label", "left")
             .join(states.filter(F.col("uf").isNotNull()), "uf", "left").drop("uf").withColumnRenamed("state", "uf"))
    reason = (F.when(F.col("label").isNull(), "no label")
              .when(F.col("product").isNull(), "not in cubic metres")
              .when(F.col("product") == "", "no product")
              .when(F.coalesce("uf", F.lit("")) == "", "no state")
              .when(~F.coalesce(F.col("year").between(1000, 9999), F.lit(False)), "no year"))
    return named.withColumn("reason", reason)


DIESEL_OIL = "ÓLEO DIESEL"


def diesel_sheet_agreement(usable: DataFrame) -> DataFrame:
    """Diesel of each workbook, state and year as the oil sheet states it and as the diesel types add up to."""
    cells = [F.col(f"`{m}`") for m in MONTHS]
    stated = F.greatest(*[c.isNotNull() for c in cells])
    volume = F.when(stated, sum(F.coalesce(c, F.lit(0.0)) for c in cells))
    diesel = usable.filter((F.col("dataset") == DIESEL.name) | (F.col("product") == DIESEL_OIL))
    side = lambda d, name: F.round(F.sum(F.when(F.col("dataset") == d.name, volume)), 3).alias(name)
    sums = diesel.groupBy("source", "uf", "year").agg(side(OIL, "oil_sheet"), side(DIESEL, "by_type"))
    return sums.filter("oil_sheet IS NOT NULL OR by_type IS NOT NULL").withColumn(
        "difference", F.round(F.col("oil_sheet") - F.col("by_type"), 3))


def conformed_monthly_sales(usable: DataFrame) -> DataFrame:
    """Volume and number of offices per dataset, state, product and month, from each office's latest figures.

    The wide rows are summed per office before the months are unpivoted.
    """
    per_office = keep_latest(usable, GRAIN).groupBy(*GRAIN).agg(*[F.sum(f"`{m}`").alias(m) for m in MONTHS])
    monthly = to_gold(per_office.withColumn("unit", F.lit("m3")), carry=["dataset"]).filter(F.col("volume").isNotNull())
    return monthly.groupBy("dataset", "uf", "product", "year_month").agg(
        F.sum("volume").alias("volume"), F.count(F.lit(1)).alias("offices"))


def fuel_substitution(monthly: DataFrame, least_volume: float = 0.0005) -> DataFrame:
    """Correlation of the yearly changes of two products of a state, over the months in which both have one.

    ``monthly`` has one row per uf, product and month.  Products that replace each other move in opposite
    directions, which shows as a correlation near -1.
    """
    sold = monthly.filter(F.col("volume") > least_volume).select("uf", "product", "year_month", "volume")
    before = sold.select("uf", "product", F.add_months("year_month", 12).alias("year_month"), F.col("volume").alias("before"))
    changes = sold.join(before, ["uf", "product", "year_month"]).select(
        "uf", "product", "year_month", (F.col("volume") / F.col("before") - 1).alias("change"))
    a = changes.select("uf", "year_month", F.col("product").alias("product_a"), F.col("change").alias("a"))
    b = changes.select("uf", "year_month", F.col("product").alias("product_b"), F.col("change").alias("b"))
    pairs = a.join(b, ["uf", "year_month"]).filter(F.col("product_a") < F.col("product_b"))
    moves = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    correlation = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    return pairs.groupBy("uf", "product_a", "product_b").agg(
        F.count(F.lit(1)).alias("months"),
        F.when(moves, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation))).alias("correlation"))
