"""Queries compared with reference SQL over bronze, silver and gold rows exported from Spark.

The layer rows are built once by the pipeline and written to Parquet; the SQL
then restates each query from those rows, independently of the Spark code.
"""

from __future__ import annotations

import pytest

from salesflow.plans import pipeline as P
from salesflow.plans import quality as QP
from salesflow.plans import releases as RP
from salesflow.plans import reports as RQ
from tests.compare import assert_same, duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def layers(request, spark, tmp_path_factory):
    from tests.conftest import data_root
    import os
    data_dir = os.path.join(data_root(), request.param)
    base = tmp_path_factory.mktemp("layers")
    paths = {"bronze": str(base / "bronze"), "silver": str(base / "silver"), "gold": str(base / "gold")}
    P.bronze(spark, data_dir).write.parquet(paths["bronze"])
    P.silver(spark, data_dir, keep=["source"]).write.parquet(paths["silver"])
    P.gold(spark, data_dir, keep=["source"]).write.parquet(paths["gold"])
    return data_dir, duck(data_dir, paths)


CASES = [
    ("reconcile_totals", QP.reconcile_totals, QP.RECONCILE_TOTALS_SQL),
    ("total_mismatch_by_year", QP.total_mismatch_by_year, QP.TOTAL_MISMATCH_SQL),
    ("duplicate_grain_report", QP.duplicate_grain_report, QP.DUPLICATE_GRAINS_SQL),
    ("label_parse_report", QP.label_parse_report, QP.LABEL_PARSE_SQL),
    ("region_year_totals", RQ.region_year_totals, RQ.REGION_YEAR_TOTALS_SQL),
    ("seasonality_profile", RQ.seasonality_profile, RQ.SEASONALITY_SQL),
    ("ytd_cumulative_volume", RQ.ytd_cumulative_volume, RQ.YTD_SQL),
    ("yoy_growth_by_uf_product", RQ.yoy_growth_by_uf_product, RQ.YOY_SQL),
    ("concentration_hhi", RQ.concentration_hhi, RQ.HHI_SQL),
    ("product_ranking_by_year", RQ.product_ranking_by_year, RQ.PRODUCT_RANKING_SQL),
    ("oil_vs_diesel_by_state_year", RQ.oil_vs_diesel_by_state_year, RQ.OIL_VS_DIESEL_SQL),
    ("missing_months_report", RQ.missing_months_report, RQ.MISSING_MONTHS_SQL),
    ("negative_volume_report", RQ.negative_volume_report, RQ.NEGATIVE_VOLUME_SQL),
    ("distinct_grains_per_year", RQ.distinct_grains_per_year, RQ.DISTINCT_GRAINS_SQL),
    ("sales_by_uf_product", RQ.sales_by_uf_product, RQ.SALES_BY_UF_PRODUCT_SQL),
    ("diesel_type_share_by_state_year", RQ.diesel_type_share_by_state_year, RQ.DIESEL_TYPE_SHARE_SQL),
    ("national_monthly_series", RQ.national_monthly_series, RQ.NATIONAL_MONTHLY_SERIES_SQL),
    ("top_states_per_product_year", RQ.top_states_per_product_year, RQ.TOP_STATES_SQL),
    ("state_share_of_national", RQ.state_share_of_national, RQ.STATE_SHARE_SQL),
    ("monthly_matrix_by_uf_year", RQ.monthly_matrix_by_uf_year, RQ.MONTHLY_MATRIX_SQL),
    ("mom_change", RQ.mom_change, RQ.MOM_CHANGE_SQL),
    ("rolling_12m_volume", RQ.rolling_12m_volume, RQ.ROLLING_12M_SQL),
    ("peak_month_per_grain", RQ.peak_month_per_grain, RQ.PEAK_MONTH_SQL),
    ("volume_outliers", RQ.volume_outliers, RQ.VOLUME_OUTLIERS_SQL),
    ("coverage_years", RQ.coverage_years, RQ.COVERAGE_YEARS_SQL),
    ("sales_by_uf_product_year", RQ.sales_by_uf_product_year, RQ.SALES_BY_UF_PRODUCT_YEAR_SQL),
    ("state_region_conflicts", QP.state_region_conflicts, QP.STATE_REGION_CONFLICTS_SQL),
    ("upsert_current_silver", RP.upsert_current_silver, RP.CURRENT_SILVER_SQL),
    ("as_of_silver", RP.as_of_silver, RP.AS_OF_SILVER_SQL),
    ("current_sales_by_uf_product", RP.current_sales_by_uf_product, RP.CURRENT_SALES_SQL),
    ("current_diesel_by_uf_type", RP.current_diesel_by_uf_type, RP.CURRENT_DIESEL_SQL),
    ("revision_diffs", RP.revision_diffs, RP.REVISION_DIFFS_SQL),
    ("release_year_coverage", RP.release_year_coverage, RP.RELEASE_YEAR_COVERAGE_SQL),
    ("latest_month_by_release", RP.latest_month_by_release, RP.LATEST_MONTH_SQL),
    ("release_lineage", RP.release_lineage, RP.RELEASE_LINEAGE_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, layers, name, query, sql):
    data_dir, con = layers
    assert_same(query(spark, data_dir), con, sql, digits=4)
