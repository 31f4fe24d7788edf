"""Workbook files merged into the stored current tables: any order, repeated files, repeated batches."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from salesflow.operators import releases as RL
from salesflow.operators.conform import to_silver
from salesflow.operators.reshape import to_gold
from salesflow.plans import pipeline as P
from salesflow.plans.current import GOLD_KEYS, read_current_gold
from salesflow.streaming.current import merge_files, refresh_current
from salesflow.streaming.jobs import files_stream


def figures(gold):
    return Counter(tuple(r) for r in gold.select(*GOLD_KEYS, "product", "unit", "uf", "volume", "year_month", "year").collect())


def expected(files, releases):
    bronze = P.bronze_from_workbooks(files).withColumn("dataset", P.dataset_of("sheet_idx"))
    return figures(to_gold(RL.current_silver(to_silver(bronze, keep=["dataset", "source"]), releases), carry=GOLD_KEYS))


def test_batches_in_any_order_give_the_current_figures(spark, sf001, tmp_path):
    files, releases = P.report_files(spark, sf001), P.releases(spark, sf001)
    want = expected(files, releases)
    assert want
    late = F.pmod(F.xxhash64("path"), F.lit(2)) == 1
    for name, first in (("a", late), ("b", ~late)):
        root = str(tmp_path / name)
        merge_files(files.filter(first), 0, releases, root)
        merge_files(files.filter(~first), 1, releases, root)
        merge_files(files.filter(~first), 1, releases, root)  # repeated after a stop
        merge_files(files.filter(first), 2, releases, root)  # landed again
        assert figures(read_current_gold(spark, root)) == want


def test_refresh_of_a_folder_resumes(spark, sf001, tmp_path):
    files, releases = P.report_files(spark, sf001), P.releases(spark, sf001)
    landed, root = str(tmp_path / "landed"), str(tmp_path / "out")
    early = F.pmod(F.xxhash64("path"), F.lit(3)) == 0
    for part in (early, ~early):
        files.filter(part).write.mode("append").parquet(landed)
        refresh_current(files_stream(spark, landed), releases, root, f"{root}/_checkpoint")
    assert figures(read_current_gold(spark, root)) == expected(files, releases)


def test_nothing_landed_reads_as_empty(spark, tmp_path):
    assert read_current_gold(spark, str(tmp_path)).count() == 0
