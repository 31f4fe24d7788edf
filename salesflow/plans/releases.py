"""Release-aware queries: current figures, time travel, revisions, lineage and timeliness."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.datasets import DIESEL, OIL, Dataset
from salesflow.operators import releases as RL
from salesflow.operators import reports as R
from salesflow.plans import current as C
from salesflow.plans import pipeline as P
from salesflow.sources import tables as T
from salesflow.sources.published import Store
from salesflow.storage import new_run_dir, stage

OUTPUT_COLUMNS = [c for c in RL.CURRENT_COLUMNS if c != "published_at"]


def _silver_with_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.silver(spark, data_dir, keep=["source"])


def _joined(spark: SparkSession, data_dir: str, releases: DataFrame | None = None) -> DataFrame:
    """Silver rows joined to their release, written once as a table in the storage folder.

    The latest-publication rule reads these rows twice (for the winners and for
    the rows kept); storing them cuts the lineage, so the repair and casts of
    the raw rows run once instead of twice, and a lost executor recomputes from
    the stored table rather than from the raw rows.
    """
    rel = P.releases(spark, data_dir) if releases is None else releases
    path = f"{new_run_dir(spark, 'release-rows')}/joined"
    RL.with_releases(_silver_with_source(spark, data_dir), rel).write.parquet(path)
    return spark.read.parquet(path)


def run_upsert_current_silver(spark: SparkSession, data_dir: str, root: str, gold: bool = False) -> None:
    """Merge the releases that arrived as files, then those that arrived as sheet rows, into the current tables."""
    releases = P.releases(spark, data_dir)
    for bronze in (P.bronze_from_workbooks(P.report_files(spark, data_dir)),
                   P.bronze_from_sheet_rows(P.sheet_rows(spark, data_dir))):
        C.merge_releases(Store(spark, root), C.release_rows(bronze, releases), gold=gold)


def _select_output(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(f"`{c}`") for c in OUTPUT_COLUMNS])


def upsert_current_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current silver table: per office and grain, the latest published release's rows."""
    root = new_run_dir(spark, "current")
    run_upsert_current_silver(spark, data_dir, root)
    return _select_output(C.read_current_silver(spark, root))


def latest_releases(rows: DataFrame) -> DataFrame:
    """Each office's release that was published last, among those with rows."""
    newest = rows.groupBy("office").agg(F.max(F.struct("published_at", "release_id")).alias("newest"))
    return newest.select("newest.release_id")


def withdraw_releases(spark: SparkSession, data_dir: str, withdrawn: list[int] | None = None) -> DataFrame:
    """What changes in the current figures when releases are withdrawn: by default each office's latest."""
    root = new_run_dir(spark, "withdrawn")
    run_upsert_current_silver(spark, data_dir, root, gold=True)
    store = Store(spark, root)
    if withdrawn is None:
        withdrawn = latest_releases(store.read_or_empty("release_rows", C.ROWS_SCHEMA))
    changes = C.withdraw_releases(store, withdrawn)
    return changes.select("change", *[F.col(f"`{c}`") for c in OUTPUT_COLUMNS])


def as_of_silver(spark: SparkSession, data_dir: str, as_of: datetime = RL.DEFAULT_AS_OF) -> DataFrame:
    """The current silver table as it stood at ``as_of``, from releases received by then."""
    received = RL.received_by(P.releases(spark, data_dir), as_of)
    return _select_output(RL.keep_latest(_joined(spark, data_dir, received)))


def silver_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every figure with the period in which it was current, stored by year and read back.

    The rows with ``valid_from <= t`` and ``valid_to`` after ``t`` or NULL are the current table as of ``t``.
    """
    rows = stage(RL.with_releases(_silver_with_source(spark, data_dir), P.releases(spark, data_dir), ("received_at",)),
                 "release-rows")
    path = f"{new_run_dir(spark, 'history')}/silver_history"
    T.write_table(RL.validity_periods(rows), path, "year")
    return spark.read.parquet(path).select(*[F.col(f"`{c}`") for c in OUTPUT_COLUMNS], "valid_from", "valid_to")


def current_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long monthly table of the current figures, stored by year and read back."""
    root = new_run_dir(spark, "current-gold")
    run_upsert_current_silver(spark, data_dir, root, gold=True)
    cols = ["dataset", "office", "release_id", "product", "unit", "uf", "volume", "year_month", "created_at", "year"]
    return C.read_current_gold(spark, root).select(*cols)


def _current_volumes(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    """Yearly volume per office, state and product as its latest release states it.

    Volumes are summed per grain and release before the latest release is picked.
    """
    silver = P.silver(spark, data_dir, keep=["source"], sheet_idx=dataset.sheet_idx)
    return RL.latest_values(RL.with_releases(silver, P.releases(spark, data_dir)))


def current_sales_by_uf_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oil-derivative sales by state and product from each office's latest figures only."""
    return R.sales_by_uf_product(_current_volumes(spark, data_dir, OIL))


def current_diesel_by_uf_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diesel sales by state and type from each office's latest figures only."""
    return R.diesel_by_uf_type(_current_volumes(spark, data_dir, DIESEL))


def revision_diffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each office's figures for a grain changed from one release to the next."""
    rows = RL.with_releases(_silver_with_source(spark, data_dir), P.releases(spark, data_dir))
    return RL.revision_diffs(rows)


def late_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Releases that reached the landing area more than 30 days after publication."""
    return RL.late_releases(P.releases(spark, data_dir))


def office_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per office: releases announced and received, publication span, rows delivered."""
    per_source = P.sheet_rows(spark, data_dir).groupBy("source").agg(F.count(F.lit(1)).alias("n"))
    return RL.office_activity(P.releases(spark, data_dir), per_source)


def release_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each workbook from announcement through arrival to bronze."""
    rows = P.sheet_rows(spark, data_dir).groupBy("source").agg(F.count(F.lit(1)).alias("n"))
    files = P.report_files(spark, data_dir).select("path")
    bronze = P.bronze(spark, data_dir).groupBy("source").agg(F.count(F.lit(1)).alias("n"))
    return RL.release_lineage(P.releases(spark, data_dir), rows, files, bronze)


def release_year_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years each release claims against the years its bronze rows carry."""
    b = P.bronze(spark, data_dir).withColumn("year", F.col("ano").try_cast("int"))
    years = b.groupBy("source", "year").agg(F.count(F.lit(1)).alias("n"))
    return RL.release_year_coverage(P.releases(spark, data_dir), years)


def latest_month_by_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest month each release reports per dataset and its lag behind publication."""
    return RL.latest_month_by_release(P.gold(spark, data_dir, keep=["source"]), P.releases(spark, data_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB, over the input tables)

# Releases received more than 30 days after publication.
LATE_RELEASES_SQL = """
SELECT release_id, source, office, published_at, received_at,
  (epoch_us(received_at) - epoch_us(published_at)) / 86400000000.0 AS delay_days,
  CAST(last_year - first_year + 1 AS INTEGER) AS years_covered
FROM releases
WHERE received_at IS NOT NULL AND epoch_us(received_at) - epoch_us(published_at) > 30 * 86400000000
"""

# Per office: releases announced and received, publication span, rows delivered, worst delay.
OFFICE_ACTIVITY_SQL = """
WITH per_source AS (SELECT source, count(*) AS n FROM sheet_rows GROUP BY source),
sources AS (SELECT DISTINCT office, source FROM releases),
delivered AS (SELECT s.office, sum(p.n) AS rows FROM sources s JOIN per_source p USING (source) GROUP BY s.office)
SELECT r.office, count(*) AS announced, count(r.received_at) AS received,
  min(r.published_at) AS first_published, max(r.published_at) AS last_published,
  CAST(coalesce(max(d.rows), 0) AS BIGINT) AS rows,
  max((epoch_us(r.received_at) - epoch_us(r.published_at)) / 86400000000.0) AS max_delay_days
FROM releases r LEFT JOIN delivered d ON d.office = r.office
GROUP BY r.office
"""


# ---------------------------------------------------------------- reference SQL (DuckDB, over ``silver``, ``bronze`` and ``gold`` views)

_WITH_RELEASES = """joined AS (
  SELECT s.*, r.release_id, r.office, r.published_at FROM silver s JOIN releases r ON r.source = s.source
)"""

# Per office and grain, the rows of the latest-published release.
CURRENT_SILVER_SQL = f"""
WITH {_WITH_RELEASES}, ranked AS (
  SELECT *, rank() OVER (PARTITION BY office, dataset, product, unit, year, uf
                         ORDER BY published_at DESC, release_id DESC) AS rk
  FROM joined
)
SELECT dataset, office, source, release_id, "jan", "fev", "mar", "abr", "mai", "jun", "jul", "ago", "set", "out", "nov", "dez", total, product, unit, year, uf, regiao
FROM ranked WHERE rk = 1
"""

# Consecutive restatements of each grain.
REVISION_DIFFS_SQL = f"""
WITH {_WITH_RELEASES}, v AS (
  SELECT office, dataset, product, unit, year, uf, release_id, published_at,
    sum(CASE WHEN "jan" IS NOT NULL OR "fev" IS NOT NULL OR "mar" IS NOT NULL OR "abr" IS NOT NULL OR "mai" IS NOT NULL OR "jun" IS NOT NULL OR "jul" IS NOT NULL OR "ago" IS NOT NULL OR "set" IS NOT NULL OR "out" IS NOT NULL OR "nov" IS NOT NULL OR "dez" IS NOT NULL THEN coalesce("jan", 0) + coalesce("fev", 0) + coalesce("mar", 0) + coalesce("abr", 0) + coalesce("mai", 0) + coalesce("jun", 0) + coalesce("jul", 0) + coalesce("ago", 0) + coalesce("set", 0) + coalesce("out", 0) + coalesce("nov", 0) + coalesce("dez", 0) END) AS value
  FROM joined GROUP BY ALL
), l AS (
  SELECT *, lag(release_id) OVER w AS old_release_id, lag(value) OVER w AS old_value
  FROM v WINDOW w AS (PARTITION BY office, dataset, product, unit, year, uf ORDER BY published_at, release_id)
)
SELECT office, dataset, product, unit, year, uf, old_release_id, release_id AS new_release_id, old_value,
  value AS new_value, value - old_value AS delta
FROM l WHERE old_release_id IS NOT NULL
"""

# Claimed against found years of every release with bronze rows.
RELEASE_YEAR_COVERAGE_SQL = """
WITH b AS (SELECT source, TRY_CAST(trunc(ano) AS INTEGER) AS year FROM bronze),
j AS (
  SELECT r.release_id, r.source, r.first_year AS claimed_first, r.last_year AS claimed_last, b.year
  FROM releases r JOIN b ON b.source = r.source
)
SELECT release_id, source, claimed_first, claimed_last, min(year) AS found_first, max(year) AS found_last,
  count(*) FILTER (WHERE year IS NOT NULL AND NOT (year BETWEEN claimed_first AND claimed_last)) AS outside_rows,
  CAST(greatest(claimed_last - claimed_first + 1, 0)
       - count(DISTINCT year) FILTER (WHERE year BETWEEN claimed_first AND claimed_last) AS INTEGER) AS missing_years
FROM j GROUP BY release_id, source, claimed_first, claimed_last
"""

# Latest month with a volume per release and dataset, and its lag behind publication.
LATEST_MONTH_SQL = """
WITH l AS (
  SELECT source, dataset, max(year_month) AS latest_month
  FROM gold WHERE volume IS NOT NULL AND year_month IS NOT NULL GROUP BY ALL
), j AS (
  SELECT r.release_id, l.dataset, r.published_at, max(l.latest_month) AS latest_month
  FROM l JOIN releases r ON r.source = l.source GROUP BY ALL
)
SELECT *, CAST(12 * (year(published_at) - year(latest_month)) + month(published_at) - month(latest_month) AS INTEGER)
  AS lag_months
FROM j
"""

# Each workbook path from announcement through arrival to bronze.
RELEASE_LINEAGE_SQL = """
WITH paths AS (SELECT source FROM releases UNION SELECT source FROM sheet_rows UNION SELECT path FROM report_files),
sr AS (SELECT source, count(*) AS n FROM sheet_rows GROUP BY source),
bz AS (SELECT source, count(*) AS n FROM bronze GROUP BY source),
rl AS (SELECT source, max(release_id) AS release_id, max(published_at) AS published_at,
         max(received_at) AS received_at FROM releases GROUP BY source),
f AS (SELECT DISTINCT path FROM report_files)
SELECT p.source, rl.release_id, rl.published_at, rl.received_at, rl.source IS NOT NULL AS announced,
  coalesce(sr.n, 0) AS sheet_rows_n, f.path IS NOT NULL AS file_present, coalesce(bz.n, 0) AS bronze_n,
  CASE WHEN rl.source IS NULL THEN 'unannounced'
       WHEN coalesce(sr.n, 0) = 0 AND f.path IS NULL THEN 'missing'
       WHEN coalesce(bz.n, 0) = 0 THEN 'rejected' ELSE 'loaded' END AS status
FROM paths p LEFT JOIN rl ON rl.source = p.source LEFT JOIN sr ON sr.source = p.source
  LEFT JOIN bz ON bz.source = p.source LEFT JOIN f ON f.path = p.source
"""


# The current table as it stood on 2015-01-01, from the releases received by then.
AS_OF_SILVER_SQL = CURRENT_SILVER_SQL.replace(
    "FROM silver s JOIN releases r ON r.source = s.source",
    "FROM silver s JOIN releases r ON r.source = s.source "
    "WHERE r.received_at IS NOT NULL AND r.received_at <= TIMESTAMPTZ '2015-01-01 00:00:00+00'")

_CURRENT_VOLUME = """sum(CASE WHEN "jan" IS NOT NULL OR "fev" IS NOT NULL OR "mar" IS NOT NULL OR "abr" IS NOT NULL OR "mai" IS NOT NULL OR "jun" IS NOT NULL OR "jul" IS NOT NULL OR "ago" IS NOT NULL OR "set" IS NOT NULL OR "out" IS NOT NULL OR "nov" IS NOT NULL OR "dez" IS NOT NULL THEN coalesce("jan", 0) + coalesce("fev", 0) + coalesce("mar", 0) + coalesce("abr", 0) + coalesce("mai", 0) + coalesce("jun", 0) + coalesce("jul", 0) + coalesce("ago", 0) + coalesce("set", 0) + coalesce("out", 0) + coalesce("nov", 0) + coalesce("dez", 0) END)"""

# Oil-derivative and diesel sales from each office's latest figures only.
CURRENT_SALES_SQL = f"""
WITH cur AS ({CURRENT_SILVER_SQL})
SELECT uf, product, unit, {_CURRENT_VOLUME} AS volume FROM cur WHERE dataset = 'oil_fuels' GROUP BY ALL
"""
CURRENT_DIESEL_SQL = f"""
WITH cur AS ({CURRENT_SILVER_SQL})
SELECT uf, product AS type, unit, {_CURRENT_VOLUME} AS volume FROM cur WHERE dataset = 'diesel' GROUP BY ALL
"""
