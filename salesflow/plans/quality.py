"""Data-quality queries over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.datasets import DATASETS, MEASURE_CELLS, POSITION
from salesflow.functions import is_well_formed_label, normalize_name, parse_number, product_from_label, unit_from_label
from salesflow.operators import quality as Q
from salesflow.operators.conform import cast_bronze
from salesflow.operators.repair import sheet_offsets, with_shift
from salesflow.operators.restore import restore_volumes
from salesflow.plans import pipeline as P
from salesflow.plans import sqltext as sql
from salesflow.sources import tables as T
from salesflow.sources.published import Store
from salesflow.sources.workbooks import decode_workbooks
from salesflow.storage import new_run_dir, stage


def reconcile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows whose reported total differs from the sum of their months."""
    return Q.reconcile_totals(P.bronze(spark, data_dir))


def total_mismatch_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing rows per dataset and year, with the size of the discrepancies."""
    return Q.total_mismatch_by_year(Q.reconcile_totals(P.bronze(spark, data_dir), keep=["ano"]))


def _typed_unrepaired(rows: DataFrame) -> DataFrame:
    """Decoded rows cast as in bronze but not repaired, with the shift the repair would apply."""
    shifted = with_shift(rows)
    return shifted.select(*POSITION, "shift", *[parse_number(c).alias(c) for c in MEASURE_CELLS])


def detect_row_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw sheet row, the cyclic shifts under which its total matches its month sum."""
    return Q.detect_row_shift(_typed_unrepaired(P.sheet_rows(spark, data_dir)))


def infer_sheet_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per workbook sheet, the rotation offset that best explains its totals."""
    rows = P.sheet_rows(spark, data_dir)
    fits = Q.detect_row_shift(_typed_unrepaired(rows))
    return Q.infer_sheet_offset(fits, sheet_offsets(rows))


def repair_check_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per workbook sheet, rows that reconcile before and after the repair."""
    rows = P.sheet_rows(spark, data_dir)
    raw = rows.select(*POSITION, *[parse_number(c).alias(c) for c in MEASURE_CELLS])
    return Q.repair_check_by_source(raw, P.bronze_from_sheet_rows(rows))


def duplicate_grain_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grains reported more than once within one workbook sheet, and whether their values conflict."""
    return Q.duplicate_grain_report(P.bronze(spark, data_dir))


def label_parse_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct product label with the product and unit silver gives it."""
    labels = P.bronze(spark, data_dir).groupBy("sheet_idx", F.col("combustivel").alias("label")).agg(
        F.count(F.lit(1)).alias("rows"))
    return labels.select("sheet_idx", "label", product_from_label("label").alias("product"),
                         unit_from_label("label").alias("unit"), is_well_formed_label("label").alias("well_formed"),
                         "rows")


def state_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw state spellings grouped by their normalised form.

    Rows are first counted per raw spelling, so the Python normalisation runs
    once per distinct spelling, not once per row.
    """
    spellings = (P.sheet_rows(spark, data_dir).filter(F.col("estado").isNotNull())
                 .groupBy("estado").agg(F.count(F.lit(1)).alias("n")))
    named = spellings.withColumn("normalized", normalize_name("estado"))
    return named.groupBy("normalized").agg(
        F.count(F.lit(1)).alias("variants"),
        F.sort_array(F.collect_list("estado")).alias("spellings"),
        F.sum("n").alias("rows"))


def state_region_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """States reported under more than one region, after normalising both names."""
    pairs = (P.sheet_rows(spark, data_dir).filter(F.col("estado").isNotNull() & F.col("regiao").isNotNull())
             .groupBy("estado", "regiao").agg(F.count(F.lit(1)).alias("n")))
    named = pairs.select(normalize_name("estado").alias("state"), normalize_name("regiao").alias("region"), "n")
    out = named.groupBy("state").agg(F.sort_array(F.collect_set("region")).alias("regions"),
                                     F.sum("n").alias("rows"))
    return out.filter(F.size("regions") >= 2)


def validate_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bad source rows per validation rule, counted before anything is cast or stored.

    The repair only moves cells within a row, which no rule depends on, so the rows are checked as they are.
    """
    return Q.validate_source(Q.rule_flags(P.sheet_rows(spark, data_dir)))


def restore_unreadable_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows of both inputs with the volumes won back that the cast loses, and the names of their columns."""
    cells = P.repaired_sheet_rows(P.sheet_rows(spark, data_dir)).select(*P.BRONZE_ORDER).unionByName(
        P.repaired_workbook_cells(decode_workbooks(P.report_files(spark, data_dir))).select(*P.BRONZE_ORDER))
    return restore_volumes(cells)


def run_quarantine(spark: SparkSession, data_dir: str, root: str) -> None:
    """Write rows breaking a rule, with their reasons, to the table ``quarantine``; the rest go to bronze.

    The rules are applied once, in a stored table that both writes read.
    """
    marked = Q.quarantine_reasons(Q.rule_flags(P.repaired_sheet_rows(P.sheet_rows(spark, data_dir))))
    checked = stage(marked.drop(*Q.RULES, "year_key"), "checked-rows")
    store = Store(spark, root)
    store.replace("quarantine", checked.filter(F.size("reasons") > 0).select(*POSITION, "reasons"))
    accepted = cast_bronze(checked.filter(F.size("reasons") == 0))
    accepted = accepted.filter(F.col("sheet_idx").isin([d.sheet_idx for d in DATASETS]))
    T.write_layer(store, "bronze", accepted.withColumn("dataset", P.dataset_of("sheet_idx")))
    store.publish()


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking a validation rule with the rules they break, as stored in the quarantine table."""
    root = new_run_dir(spark, "quarantine")
    run_quarantine(spark, data_dir, root)
    return Store(spark, root).read("quarantine", "source string, sheet_idx int, row_idx long, reasons array<string>")


def cast_failure_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every numeric cell whose text is not a number, under its true column after repair."""
    return Q.cast_failure_cells(P.repaired_sheet_rows(P.sheet_rows(spark, data_dir)))


def dedupe_redelivered_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per workbook sheet position; re-delivered copies are equal in every column."""
    return P.sheet_rows(spark, data_dir).distinct()


# ---------------------------------------------------------------- reference SQL (DuckDB, over the input tables)

def _bad_cell(c: str) -> str:
    return f"({c} IS NOT NULL AND NOT coalesce({sql.is_number(c)}, false))"


# One row per sheet position: copies of a (source, sheet, row_idx) collapse.
DEDUPED_SHEET_ROWS_SQL = """
SELECT * FROM sheet_rows
QUALIFY row_number() OVER (PARTITION BY source, sheet, row_idx) = 1
"""

# Numeric cells whose text fails the number rule, under their repaired column names.
CAST_FAILURE_CELLS_SQL = f"""
WITH {sql.repaired_text()}
SELECT source, sheet_idx, row_idx, "column", raw FROM (
  UNPIVOT (SELECT source, sheet_idx, row_idx, {", ".join(sql.NUMERIC)} FROM repaired)
  ON {", ".join(sql.NUMERIC)} INTO NAME "column" VALUE raw
)
WHERE NOT coalesce({sql.is_number("raw")}, false)
"""

# Violations per validation rule over repaired, uncast sheet rows.
VALIDATION_COUNTS_SQL = f"""
WITH {sql.repaired_text()}, flags AS (
  SELECT *, {sql.number("ano")} AS year_key,
    (combustivel IS NULL OR ano IS NULL OR estado IS NULL) AS missing_key,
    (combustivel IS NOT NULL AND NOT {sql.well_formed("combustivel")}) AS bad_label,
    ({" OR ".join(_bad_cell(c) for c in sql.NUMERIC)}) AS bad_cast
  FROM repaired
), grains AS (
  SELECT count(*) AS n FROM flags GROUP BY source, sheet_idx, combustivel, year_key, estado
)
SELECT 'missing_key' AS rule, CAST(count(*) FILTER (WHERE missing_key) AS BIGINT) AS violations FROM flags
UNION ALL SELECT 'bad_label', CAST(count(*) FILTER (WHERE bad_label) AS BIGINT) FROM flags
UNION ALL SELECT 'bad_cast', CAST(count(*) FILTER (WHERE bad_cast) AS BIGINT) FROM flags
UNION ALL SELECT 'duplicate_grain', CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) FROM grains
"""

# Rows breaking at least one rule, with the broken rules in rule order.
QUARANTINED_ROWS_SQL = f"""
WITH {sql.repaired_text()}, flags AS (
  SELECT *, {sql.number("ano")} AS year_key,
    (combustivel IS NULL OR ano IS NULL OR estado IS NULL) AS missing_key,
    (combustivel IS NOT NULL AND NOT {sql.well_formed("combustivel")}) AS bad_label,
    ({" OR ".join(_bad_cell(c) for c in sql.NUMERIC)}) AS bad_cast,
    count(*) OVER (PARTITION BY source, sheet_idx, combustivel, year_key, estado) > 1 AS duplicate_grain
  FROM repaired
), reasons AS (
  SELECT source, sheet_idx, row_idx,
    list_filter(list_value(CASE WHEN missing_key THEN 'missing_key' END, CASE WHEN bad_label THEN 'bad_label' END,
                           CASE WHEN bad_cast THEN 'bad_cast' END, CASE WHEN duplicate_grain THEN 'duplicate_grain' END),
                lambda x: x IS NOT NULL) AS reasons
  FROM flags
)
SELECT * FROM reasons WHERE len(reasons) > 0
"""


def _fits_sql() -> str:
    cells = [sql.number(f"ring[{i + 1}]") for i in range(13)]
    cases = []
    for k in range(1, 14):
        rot = [cells[(i + k) % 13] for i in range(13)]
        months = " + ".join(f"coalesce({c}, 0)" for c in rot[:12])
        cases.append(f"CASE WHEN {rot[12]} IS NOT NULL AND abs(({months}) - {rot[12]}) <= 0.001 THEN {k} END")
    return f"list_filter(list_value({', '.join(cases)}), lambda x: x IS NOT NULL)"


# Fitting cyclic shifts of every unrepaired row, with the shift the repair applies.
ROW_SHIFT_FITS_SQL = f"""
WITH {sql.shifted_rows()}, fits AS (
  SELECT source, sheet_idx, row_idx, {_fits_sql()} AS fits, CAST(shift AS INTEGER) AS expected FROM shifted
)
SELECT source, sheet_idx, row_idx, fits, expected, list_contains(fits, expected) AS agrees FROM fits
"""


def _reconciles(cells: list[str]) -> str:
    months = " + ".join(f"coalesce({c}, 0)" for c in cells[:12])
    any_month = " OR ".join(f"{c} IS NOT NULL" for c in cells[:12])
    total = cells[12]
    return (f"NOT (({total} IS NOT NULL AND abs(({months}) - {total}) > 0.001) "
            f"OR ({total} IS NULL AND ({any_month})))")


# Rows reconciling before and after the repair, per workbook sheet.
REPAIR_CHECK_SQL = f"""
WITH {sql.shifted_rows()}, checked AS (
  SELECT source, sheet_idx,
    {_reconciles([sql.number(f"ring[{i + 1}]") for i in range(13)])} AS raw_ok,
    {_reconciles([sql.number(f"ring[((({i} + shift) % 13) + 1)]") for i in range(13)])} AS repaired_ok
  FROM shifted
)
SELECT source, sheet_idx, count(*) AS rows, count(*) FILTER (WHERE raw_ok) AS raw_ok,
  count(*) FILTER (WHERE repaired_ok) AS repaired_ok,
  count(*) FILTER (WHERE repaired_ok) / count(*) AS repaired_share
FROM checked GROUP BY source, sheet_idx
"""

# Raw state spellings grouped by their normalised form.
STATE_NAME_VARIANTS_SQL = """
WITH spellings AS (
  SELECT estado, count(*) AS n FROM sheet_rows WHERE estado IS NOT NULL GROUP BY estado
)
SELECT upper(trim(nfc_normalize(estado))) AS normalized, count(*) AS variants,
  list_sort(list(estado)) AS spellings, sum(n) AS rows
FROM spellings GROUP BY 1
"""


# ---------------------------------------------------------------- reference SQL (DuckDB, over a ``bronze`` view)
# ``bronze`` holds the bronze rows of both inputs (decoded sheet rows and workbook files).

_RECONCILED = """checked AS (
  SELECT *, coalesce(vol_jan, 0) + coalesce(vol_fev, 0) + coalesce(vol_mar, 0) + coalesce(vol_abr, 0) + coalesce(vol_mai, 0) + coalesce(vol_jun, 0) + coalesce(vol_jul, 0) + coalesce(vol_ago, 0) + coalesce(vol_set, 0) + coalesce(vol_out, 0) + coalesce(vol_nov, 0) + coalesce(vol_dez, 0) AS month_sum, (vol_jan IS NOT NULL OR vol_fev IS NOT NULL OR vol_mar IS NOT NULL OR vol_abr IS NOT NULL OR vol_mai IS NOT NULL OR vol_jun IS NOT NULL OR vol_jul IS NOT NULL OR vol_ago IS NOT NULL OR vol_set IS NOT NULL OR vol_out IS NOT NULL OR vol_nov IS NOT NULL OR vol_dez IS NOT NULL) AS any_month FROM bronze
), failing AS (
  SELECT * FROM checked
  WHERE (vol_total IS NOT NULL AND abs(month_sum - vol_total) > 0.001) OR (vol_total IS NULL AND any_month)
)"""

# Bronze rows whose total differs from the sum of their months.
RECONCILE_TOTALS_SQL = f"""
WITH {_RECONCILED}
SELECT source, sheet_idx, row_idx, month_sum, vol_total AS total, month_sum - vol_total AS diff FROM failing
"""

# Failing rows per dataset and year.
TOTAL_MISMATCH_SQL = f"""
WITH {_RECONCILED}
SELECT sheet_idx, TRY_CAST(trunc(ano) AS INTEGER) AS year, count(*) AS flagged,
  count(*) FILTER (WHERE vol_total IS NULL) AS null_total, coalesce(sum(abs(month_sum - vol_total)), 0) AS abs_diff
FROM failing GROUP BY ALL
"""

# Grains on more than one row of a workbook sheet.
DUPLICATE_GRAINS_SQL = """
SELECT source, sheet_idx, combustivel, ano, estado, count(*) AS rows, count(DISTINCT row_idx) AS positions,
  count(DISTINCT list_value(vol_jan, vol_fev, vol_mar, vol_abr, vol_mai, vol_jun, vol_jul, vol_ago, vol_set, vol_out, vol_nov, vol_dez, vol_total)) > 1 AS conflicting
FROM bronze GROUP BY ALL HAVING count(*) > 1
"""

# Every distinct label with the product and unit of the silver rule.
LABEL_PARSE_SQL = f"""
SELECT sheet_idx, combustivel AS label,
  CASE WHEN combustivel IS NULL THEN NULL WHEN length(combustivel) > 5
       THEN left(combustivel, length(combustivel) - 5) ELSE '' END AS product,
  substring(combustivel, greatest(length(combustivel) - 2, 1), length(combustivel) - greatest(length(combustivel) - 2, 1))
    AS unit,
  {sql.well_formed("combustivel")} AS well_formed, count(*) AS rows
FROM bronze GROUP BY ALL
"""

# States reported under more than one region, both names normalised.
STATE_REGION_CONFLICTS_SQL = """
WITH pairs AS (
  SELECT upper(trim(nfc_normalize(estado))) AS state, upper(trim(nfc_normalize(regiao))) AS region
  FROM sheet_rows WHERE estado IS NOT NULL AND regiao IS NOT NULL
)
SELECT state, list_sort(list(DISTINCT region)) AS regions, count(*) AS rows
FROM pairs GROUP BY state HAVING count(DISTINCT region) >= 2
"""

# Best rotation offset per workbook sheet against the offset the repair carries.
SHEET_OFFSET_SQL = f"""
WITH fitted AS ({ROW_SHIFT_FITS_SQL}),
offsets AS (SELECT * FROM range(13) AS t(c)),
scores AS (
  SELECT f.source, f.sheet_idx, o.c,
    count(*) FILTER (WHERE list_contains(f.fits, CAST(((o.c + f.row_idx) % 13) + 1 AS INTEGER))) AS score
  FROM fitted f, offsets o GROUP BY f.source, f.sheet_idx, o.c
),
best AS (
  SELECT source, sheet_idx, CAST(first(c ORDER BY score DESC, c ASC) AS INTEGER) AS best_offset,
    max(score) AS best_score
  FROM scores GROUP BY source, sheet_idx
),
sizes AS (SELECT source, sheet_idx, count(*) AS rows FROM sheet_rows GROUP BY source, sheet_idx),
oil AS (SELECT source, count(DISTINCT row_idx) AS n FROM sheet_rows WHERE sheet_idx = 0 GROUP BY source)
SELECT b.source, b.sheet_idx, s.rows, b.best_offset, b.best_score,
  CAST(CASE WHEN b.sheet_idx = 1 THEN coalesce(o.n, 0) % 13 ELSE 0 END AS INTEGER) AS carried,
  b.best_offset = CAST(CASE WHEN b.sheet_idx = 1 THEN coalesce(o.n, 0) % 13 ELSE 0 END AS INTEGER) AS matches
FROM best b JOIN sizes s ON s.source = b.source AND s.sheet_idx = b.sheet_idx
  LEFT JOIN oil o ON o.source = b.source
"""
