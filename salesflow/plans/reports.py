"""Report queries over a folder of input tables.

Each function takes ``(spark, data_dir)`` and returns the report as a lazy
DataFrame built from the source tables through bronze, silver and gold, so
the whole chain is one plan that Catalyst prunes to the columns the report
needs.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.datasets import DIESEL, OIL
from salesflow.operators import reports as R
from salesflow.operators import series as S
from salesflow.plans import layers as L
from salesflow.plans import pipeline as P
from salesflow.sources import tables as T
from salesflow.sources.published import Store
from salesflow.storage import new_run_dir


def _gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly volumes of both datasets, pre-aggregated from silver (sums equal those over gold)."""
    return P.monthly(spark, data_dir)


def _gold_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gold rows themselves, for reports that look at single monthly values."""
    return P.gold(spark, data_dir)


def sales_by_uf_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oil-derivative sales volume by state and product."""
    return R.sales_by_uf_product(P.monthly(spark, data_dir, OIL.name))


def diesel_by_uf_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diesel sales volume by state and diesel type."""
    return R.diesel_by_uf_type(P.monthly(spark, data_dir, DIESEL.name))


def diesel_type_share_by_state_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each diesel type's share of a state's annual diesel volume."""
    return R.diesel_type_share_by_state_year(P.monthly(spark, data_dir, DIESEL.name))


def sales_by_uf_product_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual sales volume per dataset, state, product and year."""
    return R.sales_by_uf_product_year(_gold(spark, data_dir))


def region_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume per dataset, region and year from silver, beside the reported totals."""
    return R.region_year_totals(P.silver(spark, data_dir))


def national_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """National monthly volume per dataset and product as a dated series."""
    return R.national_monthly_series(_gold(spark, data_dir))


def state_share_of_national(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each state's share of national annual volume per dataset and product."""
    return R.state_share_of_national(_gold(spark, data_dir))


def top_states_per_product_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five leading states by annual volume per dataset, product and year, ties kept."""
    return R.top_states_per_product_year(_gold(spark, data_dir))


def product_ranking_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products ranked by national annual volume within each dataset and year."""
    return R.product_ranking_by_year(_gold(spark, data_dir))


def concentration_hhi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Herfindahl index of state shares per dataset, product and year."""
    return R.concentration_hhi(R.state_share_of_national(_gold(spark, data_dir)))


def monthly_matrix_by_uf_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """One column per month for each dataset, state, product and year, rebuilt from gold."""
    return R.monthly_matrix_by_uf_year(_gold(spark, data_dir))


def period_volume(spark: SparkSession, data_dir: str, start: date = date(2010, 1, 1),
                  end: date = date(2014, 12, 1)) -> DataFrame:
    """Volume of a span of months, read from the stored gold tables only for the years it touches."""
    root = new_run_dir(spark, "period")
    L.run_full_refresh(spark, data_dir, root)
    return R.period_volume(T.read_layer(Store(spark, root), "gold"), start, end)


def seasonality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each calendar month in national volume per dataset and product."""
    return R.seasonality_profile(_gold(spark, data_dir))


def oil_vs_diesel_by_state_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oil and diesel annual volume side by side per state and year, with diesel's share."""
    return R.oil_vs_diesel_by_state_year(_gold(spark, data_dir))


def missing_months_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold months without a volume per dataset and year."""
    return R.missing_months_report(_gold_rows(spark, data_dir))


def negative_volume_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold months with negative volume (returns) per dataset, state, product and month."""
    return R.negative_volume_report(_gold_rows(spark, data_dir))


def distinct_grains_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of state and product series with sales per dataset and year."""
    return R.distinct_grains_per_year(_gold(spark, data_dir))


def approx_volume_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of monthly volume per dataset and product."""
    return R.approx_volume_quantiles(_gold_rows(spark, data_dir))


def approx_distinct_grains_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct workbook, product and state combinations per year."""
    return R.approx_distinct_grains_by_year(P.silver(spark, data_dir, keep=["source"]))


def _series(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.series_from_rollup(_gold(spark, data_dir))


def mom_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month change of each dataset, state and product series."""
    return S.mom_change(_series(spark, data_dir))


def rolling_12m_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing twelve-month volume of each series at every month it has."""
    return S.rolling_12m_volume(_series(spark, data_dir))


def ytd_cumulative_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-to-date cumulative volume of each series."""
    return S.ytd_cumulative_volume(_series(spark, data_dir))


def yoy_growth_by_uf_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year change of annual volume of each series."""
    return S.yoy_growth_by_uf_product(_series(spark, data_dir))


def peak_month_per_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """The month or months of highest volume of each series year."""
    return S.peak_month_per_grain(_series(spark, data_dir))


def coverage_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last year with sales, and missing years between, of each series."""
    return S.coverage_years(_series(spark, data_dir))


def volume_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months above five times the median month of the same series year."""
    return S.volume_outliers(_series(spark, data_dir))


def forecast_monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve-month seasonal forecast of each dataset, state and product series."""
    return S.forecast_monthly_volume(_series(spark, data_dir))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the forecast would have been off in every past year, with and without its growth factor."""
    return S.forecast_backtest(_series(spark, data_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB, over a ``gold`` view)
# ``gold`` holds the gold rows of both datasets with a ``dataset`` column.

SALES_BY_UF_PRODUCT_SQL = """
SELECT uf, product, unit, sum(volume) AS volume FROM gold WHERE dataset = 'oil_fuels' GROUP BY ALL
"""

SALES_BY_UF_PRODUCT_YEAR_SQL = """
SELECT dataset, uf, product, unit, year, sum(volume) AS volume FROM gold GROUP BY ALL
"""

NATIONAL_MONTHLY_SERIES_SQL = """
SELECT dataset, product, unit, year_month, sum(volume) AS volume, count(DISTINCT uf) AS states
FROM gold WHERE volume IS NOT NULL AND year_month IS NOT NULL GROUP BY ALL
"""

TOP_STATES_SQL = """
WITH v AS (
  SELECT dataset, product, unit, year, uf, sum(volume) AS volume
  FROM gold WHERE uf IS NOT NULL AND volume IS NOT NULL GROUP BY ALL
), r AS (
  SELECT *, CAST(rank() OVER (PARTITION BY dataset, product, unit, year ORDER BY volume DESC) AS INTEGER) AS rank FROM v
)
SELECT * FROM r WHERE rank <= 5
"""

STATE_SHARE_SQL = """
WITH v AS (
  SELECT dataset, product, unit, year, uf, sum(volume) AS volume FROM gold WHERE volume IS NOT NULL GROUP BY ALL
), n AS (SELECT *, sum(volume) OVER (PARTITION BY dataset, product, unit, year) AS national FROM v)
SELECT *, CASE WHEN national <> 0 THEN volume / national END AS share FROM n
"""

MONTHLY_MATRIX_SQL = """
WITH m AS (
  SELECT dataset, uf, product, unit, year,
    sum(volume) FILTER (WHERE month(year_month) = 1) AS jan, sum(volume) FILTER (WHERE month(year_month) = 2) AS fev,
    sum(volume) FILTER (WHERE month(year_month) = 3) AS mar, sum(volume) FILTER (WHERE month(year_month) = 4) AS abr,
    sum(volume) FILTER (WHERE month(year_month) = 5) AS mai, sum(volume) FILTER (WHERE month(year_month) = 6) AS jun,
    sum(volume) FILTER (WHERE month(year_month) = 7) AS jul, sum(volume) FILTER (WHERE month(year_month) = 8) AS ago,
    sum(volume) FILTER (WHERE month(year_month) = 9) AS "set", sum(volume) FILTER (WHERE month(year_month) = 10) AS "out",
    sum(volume) FILTER (WHERE month(year_month) = 11) AS nov, sum(volume) FILTER (WHERE month(year_month) = 12) AS dez
  FROM gold WHERE year_month IS NOT NULL GROUP BY ALL
)
SELECT *, CASE WHEN coalesce(jan, fev, mar, abr, mai, jun, jul, ago, "set", "out", nov, dez) IS NOT NULL THEN
  coalesce(jan, 0) + coalesce(fev, 0) + coalesce(mar, 0) + coalesce(abr, 0) + coalesce(mai, 0) + coalesce(jun, 0)
  + coalesce(jul, 0) + coalesce(ago, 0) + coalesce("set", 0) + coalesce("out", 0) + coalesce(nov, 0) + coalesce(dez, 0)
  END AS annual
FROM m
"""

_SERIES = """series AS (
  SELECT dataset, uf, product, unit, year_month, sum(volume) AS volume,
    year(year_month) * 12 + month(year_month) - 1 AS m
  FROM gold WHERE year_month IS NOT NULL AND volume IS NOT NULL GROUP BY ALL
)"""

MOM_CHANGE_SQL = f"""
WITH {_SERIES}
SELECT s.dataset, s.uf, s.product, s.unit, s.year_month, s.volume, p.volume AS prev_volume, s.volume - p.volume AS change
FROM series s LEFT JOIN series p ON p.dataset IS NOT DISTINCT FROM s.dataset AND p.uf IS NOT DISTINCT FROM s.uf
  AND p.product IS NOT DISTINCT FROM s.product AND p.unit IS NOT DISTINCT FROM s.unit AND p.m = s.m - 1
"""

ROLLING_12M_SQL = f"""
WITH {_SERIES}
SELECT s.dataset, s.uf, s.product, s.unit, s.year_month, sum(p.volume) AS rolling, CAST(count(*) AS INTEGER) AS months_present
FROM series s JOIN series p ON p.dataset IS NOT DISTINCT FROM s.dataset AND p.uf IS NOT DISTINCT FROM s.uf
  AND p.product IS NOT DISTINCT FROM s.product AND p.unit IS NOT DISTINCT FROM s.unit AND p.m BETWEEN s.m - 11 AND s.m
GROUP BY s.dataset, s.uf, s.product, s.unit, s.year_month
"""

PEAK_MONTH_SQL = f"""
WITH {_SERIES}, p AS (
  SELECT *, year(year_month) AS year, max(volume) OVER (PARTITION BY dataset, uf, product, unit, year(year_month)) AS peak
  FROM series
)
SELECT dataset, uf, product, unit, year, month(year_month) AS month, peak AS volume FROM p
WHERE volume >= peak - 1e-4
"""

VOLUME_OUTLIERS_SQL = f"""
WITH {_SERIES}, m AS (
  SELECT *, year(year_month) AS year,
    median(volume) OVER (PARTITION BY dataset, uf, product, unit, year(year_month)) AS median
  FROM series
)
SELECT dataset, uf, product, unit, year, month(year_month) AS month, volume, median, volume / median AS ratio
FROM m WHERE median > 0 AND volume > 5 * median
"""

COVERAGE_YEARS_SQL = f"""
WITH {_SERIES}
SELECT dataset, uf, product, unit, min(year(year_month)) AS first_year, max(year(year_month)) AS last_year,
  CAST(count(DISTINCT year(year_month)) AS INTEGER) AS years,
  CAST(max(year(year_month)) - min(year(year_month)) + 1 - count(DISTINCT year(year_month)) AS INTEGER) AS gaps
FROM series GROUP BY ALL
"""


# ---------------------------------------------------------------- reference SQL (DuckDB, over ``silver`` and ``gold`` views)

REGION_YEAR_TOTALS_SQL = """
SELECT dataset, regiao, year,
  sum(CASE WHEN "jan" IS NOT NULL OR "fev" IS NOT NULL OR "mar" IS NOT NULL OR "abr" IS NOT NULL OR "mai" IS NOT NULL OR "jun" IS NOT NULL OR "jul" IS NOT NULL OR "ago" IS NOT NULL OR "set" IS NOT NULL OR "out" IS NOT NULL OR "nov" IS NOT NULL OR "dez" IS NOT NULL THEN coalesce("jan", 0) + coalesce("fev", 0) + coalesce("mar", 0) + coalesce("abr", 0) + coalesce("mai", 0) + coalesce("jun", 0) + coalesce("jul", 0) + coalesce("ago", 0) + coalesce("set", 0) + coalesce("out", 0) + coalesce("nov", 0) + coalesce("dez", 0) END) AS volume, sum(total) AS total_reported
FROM silver GROUP BY ALL
"""

SEASONALITY_SQL = """
WITH m AS (
  SELECT dataset, product, unit, month(year_month) AS month, sum(volume) AS volume
  FROM gold WHERE volume IS NOT NULL AND year_month IS NOT NULL GROUP BY ALL
)
SELECT *, CASE WHEN sum(volume) OVER w <> 0 THEN volume / sum(volume) OVER w END AS share
FROM m WINDOW w AS (PARTITION BY dataset, product, unit)
"""

YTD_SQL = f"""
WITH {_SERIES}
SELECT dataset, uf, product, unit, year_month,
  sum(volume) OVER (PARTITION BY dataset, uf, product, unit, year(year_month) ORDER BY year_month
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ytd
FROM series
"""

YOY_SQL = f"""
WITH {_SERIES}, a AS (
  SELECT dataset, uf, product, unit, year(year_month) AS year, sum(volume) AS annual FROM series GROUP BY ALL
)
SELECT a.dataset, a.uf, a.product, a.unit, a.year, a.annual, p.annual AS prev_annual,
  CASE WHEN p.annual <> 0 THEN (a.annual - p.annual) / p.annual END AS growth
FROM a LEFT JOIN a p ON p.dataset IS NOT DISTINCT FROM a.dataset AND p.uf IS NOT DISTINCT FROM a.uf
  AND p.product IS NOT DISTINCT FROM a.product AND p.unit IS NOT DISTINCT FROM a.unit AND p.year = a.year - 1
"""

HHI_SQL = f"""
WITH shares AS ({STATE_SHARE_SQL})
SELECT dataset, product, unit, year, count(*) AS states, sum(share * share) AS hhi
FROM shares WHERE share IS NOT NULL GROUP BY ALL
"""

PRODUCT_RANKING_SQL = """
WITH v AS (
  SELECT dataset, year, product, unit, sum(volume) AS volume FROM gold WHERE volume IS NOT NULL GROUP BY ALL
)
SELECT *, CAST(rank() OVER (PARTITION BY dataset, year ORDER BY volume DESC) AS INTEGER) AS rank FROM v
"""

OIL_VS_DIESEL_SQL = """
WITH v AS (
  SELECT uf, year, sum(volume) FILTER (WHERE dataset = 'oil_fuels') AS oil,
    sum(volume) FILTER (WHERE dataset = 'diesel') AS diesel
  FROM gold GROUP BY ALL
)
SELECT *, CASE WHEN oil + diesel <> 0 THEN diesel / (oil + diesel) END AS diesel_share
FROM v WHERE oil IS NOT NULL OR diesel IS NOT NULL
"""

MISSING_MONTHS_SQL = """
SELECT dataset, year, count(*) AS rows, count(*) FILTER (WHERE volume IS NULL) AS null_rows,
  count(*) FILTER (WHERE volume IS NULL) / count(*) AS null_share
FROM gold GROUP BY ALL
"""

NEGATIVE_VOLUME_SQL = """
SELECT dataset, uf, product, unit, year_month, count(*) AS negative_rows, sum(volume) AS negative_volume
FROM gold WHERE volume < 0 GROUP BY ALL
"""

DISTINCT_GRAINS_SQL = """
SELECT dataset, year, count(*) AS grains
FROM (SELECT DISTINCT dataset, year, uf, product, unit FROM gold WHERE volume IS NOT NULL) GROUP BY ALL
"""

DIESEL_TYPE_SHARE_SQL = """
WITH v AS (
  SELECT uf, year, product AS type, unit, sum(volume) AS volume
  FROM gold WHERE dataset = 'diesel' AND volume IS NOT NULL GROUP BY ALL
), t AS (SELECT *, sum(volume) OVER (PARTITION BY uf, year) AS state_total FROM v)
SELECT *, CASE WHEN state_total <> 0 THEN volume / state_total END AS share FROM t
"""
