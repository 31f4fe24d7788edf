"""Reports compared with reference SQL over the same gold rows, exported from Spark."""

from __future__ import annotations

import pytest
from salesflow.plans import pipeline as P
from salesflow.plans import releases as RP
from salesflow.plans import reports as RQ
from tests.compare import assert_same, duck


@pytest.fixture(scope="module")
def gold_view(spark, odd_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("gold") / "gold")
    gold = P.gold(spark, odd_dir)
    gold.write.parquet(path)
    stored = spark.read.parquet(path)
    return stored, duck(odd_dir, {"gold": path})


def test_release_queries_match_sql(spark, sf001):
    con = duck(sf001)
    assert_same(RP.late_releases(spark, sf001), con, RP.LATE_RELEASES_SQL)
    assert_same(RP.office_activity(spark, sf001), con, RP.OFFICE_ACTIVITY_SQL)


def test_laws_between_reports(spark, sf0001):
    by_year = RQ.sales_by_uf_product_year(spark, sf0001)
    oil = {(r.uf, r.product, r.unit): r.volume for r in RQ.sales_by_uf_product(spark, sf0001).collect()}
    summed = {}
    for r in by_year.filter("dataset = 'oil_fuels'").collect():
        if r.volume is not None:
            k = (r.uf, r.product, r.unit)
            summed[k] = summed.get(k, 0.0) + r.volume
    for k, v in oil.items():
        if v is not None:
            assert abs(summed[k] - v) <= 1e-6 * max(1.0, abs(v))
    for r in RQ.state_share_of_national(spark, sf0001).groupBy("dataset", "product", "unit", "year").agg(
            {"share": "sum"}).collect():
        if r[4] is not None:
            assert abs(r[4] - 1.0) < 1e-9
