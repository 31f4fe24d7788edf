"""Queries over conformed monthly sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.datasets import DATASETS, OIL
from salesflow.operators import conformed as C
from salesflow.operators.conform import to_silver
from salesflow.operators.releases import with_releases
from salesflow.plans import pipeline as P
from salesflow.sources import tables as T
from salesflow.storage import new_run_dir, stage


def _labelled_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows of both datasets, each delivered row once, with their place and label."""
    bronze = P.bronze(spark, data_dir).distinct().filter(F.col("sheet_idx").isin([d.sheet_idx for d in DATASETS]))
    bronze = bronze.withColumns({"dataset": P.dataset_of("sheet_idx"), "label": F.col("combustivel")})
    return to_silver(bronze, keep=["dataset", "source", "sheet_idx", "row_idx", "label"])


def run_conformed_monthly_sales(spark: SparkSession, data_dir: str, root: str) -> str:
    """Store the conformed table by year, and the rows set aside with their reason; returns the table's folder."""
    silver = stage(with_releases(_labelled_silver(spark, data_dir), P.releases(spark, data_dir)), "labelled-rows")
    rows = C.with_conformed_names(silver)
    aside = rows.filter(F.col("reason").isNotNull())
    T.write_table(aside.select("source", "sheet_idx", "row_idx", "label", "reason"), f"{root}/set_aside")
    monthly = C.conformed_monthly_sales(stage(rows.filter(F.col("reason").isNull()), "conformed-rows"))
    path = f"{root}/monthly_sales"
    T.write_table(monthly.withColumn("year", F.year("year_month")), path, "year")
    return path


def conformed_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales in cubic metres under one spelling per state and product, from current figures only."""
    path = run_conformed_monthly_sales(spark, data_dir, new_run_dir(spark, "conformed"))
    return spark.read.parquet(path).drop("year")


def fuel_substitution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which oil products replace each other in a state, by how their yearly changes move together."""
    return C.fuel_substitution(conformed_monthly_sales(spark, data_dir).filter(F.col("dataset") == OIL.name))


def diesel_sheet_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the diesel in a workbook's oil sheet equals the sum of its diesel types, by state and year."""
    rows = C.with_conformed_names(stage(_labelled_silver(spark, data_dir), "labelled-rows"))
    return C.diesel_sheet_agreement(rows.filter(F.col("reason").isNull()))
