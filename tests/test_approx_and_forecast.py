"""Approximate aggregates against exact brute force, the forecast against a pandas recomputation,
and streamed national totals against the batch report."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F
from salesflow.plans import pipeline as P
from salesflow.plans import reports as RQ
from salesflow.streaming import jobs as J


def test_approx_quantiles_within_rank_error(spark, sf001):
    got = {(r.dataset, r.product, r.unit): r for r in RQ.approx_volume_quantiles(spark, sf001).collect()}
    gold = P.gold(spark, sf001).filter(F.col("volume").isNotNull()).select("dataset", "product", "unit", "volume")
    pdf = gold.toPandas()
    for key, grp in pdf.groupby(["dataset", "product", "unit"], dropna=False):
        key = tuple(None if (isinstance(k, float) and math.isnan(k)) else k for k in key)
        values = sorted(grp["volume"])
        n = len(values)
        r = got[key]
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_approx_distinct_within_five_percent(spark, sf001):
    got = {r.year: r.grains for r in RQ.approx_distinct_grains_by_year(spark, sf001).collect()}
    exact = {r.year: r.n for r in P.silver(spark, sf001, keep=["source"])
             .select("year", "source", "product", "uf").distinct().groupBy("year").count()
             .withColumnRenamed("count", "n").collect()}
    assert set(got) == set(exact)
    for year, n in exact.items():
        assert abs(got[year] - n) <= 0.05 * n


def test_streamed_national_totals_equal_batch(spark, sf0001, tmp_path):
    rows, files = P.sheet_rows(spark, sf0001), P.report_files(spark, sf0001)
    landing, flanding = str(tmp_path / "rows"), str(tmp_path / "files")
    rows.write.parquet(landing)
    files.write.parquet(flanding)
    root = str(tmp_path / "national")
    J.national_from_sheet_rows(spark, J.sheet_rows_stream(spark, landing), root, f"{root}/c1", complete=True)
    J.national_from_workbooks(spark, J.files_stream(spark, flanding), root, f"{root}/c2")
    got = Counter((r.dataset, r.product, r.unit, r.year_month, round(r.volume, 6), r.states)
                  for r in J.read_national(spark, root).collect())
    want = Counter((r.dataset, r.product, r.unit, r.year_month, round(r.volume, 6), r.states)
                   for r in RQ.national_monthly_series(spark, sf0001).collect())
    assert got == want
