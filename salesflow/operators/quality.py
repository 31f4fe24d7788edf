"""Checks on decoded and bronze rows: reconciliation, shift detection, validation rules.

A row reconciles when its reported total matches the sum of its months.
Rotated rows mostly do not, which is how the shift was found; reconciliation is
still only a check, since all-zero rows or rows selling in one month reconcile
under any shift.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.datasets import MEASURE_CELLS, MONTH_CELLS, NUMERIC_CELLS, RING
from salesflow.functions import is_number_text, is_well_formed_label, parse_number, truncate_year
from salesflow.operators.keys import join_null_safe

TOLERANCE = 0.001


def month_sum(cells: list[Column]) -> Column:
    """Sum of the non-NULL months, 0 when all are NULL."""
    return reduce(lambda a, b: a + b, [F.coalesce(c, F.lit(0.0)) for c in cells])


def fails_to_reconcile(months: list[Column], total: Column, tolerance: float = TOLERANCE) -> Column:
    """Total present and off by more than ``tolerance``, or total missing beside some month."""
    any_month = reduce(lambda a, b: a | b, [m.isNotNull() for m in months])
    off = F.abs(month_sum(months) - total) > F.lit(tolerance)
    return F.coalesce(total.isNotNull() & off, F.lit(False)) | (total.isNull() & any_month)


def where_once(df: DataFrame, condition: Column, columns: list[Column]) -> DataFrame:
    """Rows of ``df`` where ``condition`` holds, projected to ``columns``.

    A plain ``filter`` on a condition over computed columns is pushed below
    their projection, where every reference re-evaluates the expression that
    computes the column (here the repair and the number rule of each cell).
    Emitting the kept row from one generator over the projected columns
    evaluates each cell once per row.
    """
    return df.select(F.inline(F.array_compact(F.array(F.when(condition, F.struct(*columns))))))


def reconcile_totals(bronze: DataFrame, tolerance: float = TOLERANCE, keep: list[str] | None = None) -> DataFrame:
    """Bronze rows whose total differs from the sum of their months; copies each give a row.

    ``keep`` names bronze columns to carry along after the check's columns.
    """
    months = [F.col(c) for c in MONTH_CELLS]
    s = month_sum(months)
    columns = [F.col("source"), F.col("sheet_idx"), F.col("row_idx"), s.alias("month_sum"),
               F.col("vol_total").alias("total"), (s - F.col("vol_total")).alias("diff"),
               *[F.col(c) for c in (keep or [])]]
    return where_once(bronze, fails_to_reconcile(months, F.col("vol_total"), tolerance), columns)


def total_mismatch_by_year(flagged_with_ano: DataFrame) -> DataFrame:
    """Failing rows per dataset and year with the size of their discrepancies."""
    f = flagged_with_ano.withColumn("year", truncate_year("ano"))
    return f.groupBy("sheet_idx", "year").agg(
        F.count(F.lit(1)).alias("flagged"),
        F.count_if(F.col("total").isNull()).alias("null_total"),
        F.coalesce(F.sum(F.abs("diff")), F.lit(0.0)).alias("abs_diff"))


def candidate_fits(cells: list[Column], tolerance: float = TOLERANCE) -> Column:
    """Shifts k in 1..13 for which the rotated row's total equals its month sum, ascending.

    Every index is a constant, so the 13 candidates are plain column arithmetic.
    """
    n = len(cells)
    fits = []
    for k in range(1, n + 1):
        rotated = [cells[(i + k) % n] for i in range(n)]
        total = rotated[-1]
        ok = total.isNotNull() & (F.abs(month_sum(rotated[:-1]) - total) <= F.lit(tolerance))
        fits.append(F.when(ok, F.lit(k)))
    return F.array_compact(F.array(*fits))


def detect_row_shift(typed_raw: DataFrame) -> DataFrame:
    """Per raw row: the fitting shifts, the shift the repair applies, and whether they agree.

    ``typed_raw`` holds unrepaired cells cast to double and the repair's ``shift``.
    """
    fits = candidate_fits([F.col(c) for c in MEASURE_CELLS])
    return typed_raw.select("source", "sheet_idx", "row_idx", fits.alias("fits"),
                            F.col("shift").alias("expected")).withColumn(
        "agrees", F.array_contains("fits", F.col("expected")))


def infer_sheet_offset(fits: DataFrame, carried: DataFrame) -> DataFrame:
    """Best rotation offset per workbook sheet, compared with the offset the repair carries.

    ``fits`` has source, sheet_idx, row_idx and fits; ``carried`` has source,
    sheet_idx and the repair's offset.  One aggregation scores all 13 offsets.
    """
    scores = [
        F.sum(F.array_contains("fits", (F.pmod(F.lit(c) + F.col("row_idx"), F.lit(RING)) + 1).cast("int"))
              .cast("long")).alias(f"s{c}")
        for c in range(RING)
    ]
    g = fits.groupBy("source", "sheet_idx").agg(F.count(F.lit(1)).alias("rows"), *scores)
    arr = F.array(*[F.col(f"s{c}") for c in range(RING)])
    best = (F.array_position(arr, F.array_max(arr)) - 1).cast("int")
    g = g.select("source", "sheet_idx", "rows", best.alias("best_offset"), F.array_max(arr).alias("best_score"))
    out = g.join(carried.select("source", "sheet_idx", (F.col("offset") % RING).cast("int").alias("carried")),
                 ["source", "sheet_idx"], "left")
    out = out.withColumn("carried", F.coalesce("carried", F.lit(0)))
    return out.select("source", "sheet_idx", "rows", "best_offset", "best_score", "carried",
                      (F.col("best_offset") == F.col("carried")).alias("matches"))


def reconciles(cells: list[Column]) -> Column:
    return ~fails_to_reconcile(cells[:-1], cells[-1])


def repair_check_by_source(raw_typed: DataFrame, repaired_typed: DataFrame) -> DataFrame:
    """Rows reconciling before and after repair per workbook sheet.

    Both inputs are the same rows, cast; counting is done on their union with a
    flag, so the sheet rows are aggregated in one pass.
    """
    cells = [F.col(c) for c in MEASURE_CELLS]
    raw = raw_typed.select("source", "sheet_idx", F.lit(1).alias("n"),
                           reconciles(cells).cast("long").alias("raw_ok"), F.lit(0).cast("long").alias("repaired_ok"))
    fixed = repaired_typed.select("source", "sheet_idx", F.lit(0).alias("n"), F.lit(0).cast("long").alias("raw_ok"),
                                  reconciles(cells).cast("long").alias("repaired_ok"))
    out = raw.unionByName(fixed).groupBy("source", "sheet_idx").agg(
        F.sum("n").cast("long").alias("rows"), F.sum("raw_ok").alias("raw_ok"), F.sum("repaired_ok").alias("repaired_ok"))
    return out.withColumn("repaired_share", F.col("repaired_ok") / F.col("rows"))


def duplicate_grain_report(bronze: DataFrame) -> DataFrame:
    """Grains (source, sheet_idx, combustivel, ano, estado) on more than one row of a workbook sheet.

    ``conflicting`` compares the 13 measures as one struct, so NULL equals NULL.
    """
    keys = ["source", "sheet_idx", "combustivel", "ano", "estado"]
    values = F.struct(*[F.col(c) for c in MEASURE_CELLS])
    out = bronze.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("row_idx").alias("positions"),
        F.count_distinct(values).alias("value_sets"))
    return out.filter(F.col("rows") > 1).select(*keys, "rows", "positions",
                                                (F.col("value_sets") > 1).alias("conflicting"))


# ---------------------------------------------------------------- validation rules

RULES = ["missing_key", "bad_label", "bad_cast", "duplicate_grain"]
GRAIN_KEYS = ["source", "sheet_idx", "combustivel", "year_key", "estado"]


def rule_flags(repaired_text: DataFrame) -> DataFrame:
    """Row-level rule flags on repaired, uncast rows, plus the grain key used for duplicates."""
    missing = F.col("combustivel").isNull() | F.col("ano").isNull() | F.col("estado").isNull()
    bad_label = F.col("combustivel").isNotNull() & ~is_well_formed_label("combustivel")
    bad_cast = reduce(lambda a, b: a | b,
                      [F.col(c).isNotNull() & ~F.coalesce(is_number_text(c), F.lit(False)) for c in NUMERIC_CELLS])
    return repaired_text.select(
        "*",
        missing.alias("missing_key"), bad_label.alias("bad_label"), bad_cast.alias("bad_cast"),
        parse_number("ano").alias("year_key"))


def duplicate_grains(flags: DataFrame) -> DataFrame:
    """Grains occurring on more than one row, with their row count (map-side combined)."""
    g = flags.groupBy(*GRAIN_KEYS).agg(F.count(F.lit(1)).alias("grain_rows"))
    return g.filter(F.col("grain_rows") > 1)


def validate_source(flags: DataFrame) -> DataFrame:
    """Violations per rule, always all four rules; the rows are read once and combined per grain."""
    grains = flags.groupBy(*GRAIN_KEYS).agg(
        F.count(F.lit(1)).alias("grain_rows"), *[F.count_if(F.col(r)).alias(r) for r in RULES[:3]])
    repeated = F.when(F.col("grain_rows") > 1, F.col("grain_rows"))
    sums = grains.agg(*[F.sum(r).alias(r) for r in RULES[:3]], F.sum(repeated).alias(RULES[3]))
    return sums.select(F.inline(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.coalesce(r, F.lit(0)).cast("long").alias("violations")) for r in RULES])))


def quarantine_reasons(flags: DataFrame) -> DataFrame:
    """Every row with its broken rules, in rule order (empty when it breaks none)."""
    dups = duplicate_grains(flags).select(*GRAIN_KEYS, F.lit(True).alias("duplicate_grain"))
    marked = join_null_safe(flags, dups, GRAIN_KEYS, "left")
    reasons = F.array_compact(F.array(*[F.when(F.coalesce(F.col(r), F.lit(False)), F.lit(r)) for r in RULES]))
    return marked.withColumn("reasons", reasons)


def cast_failure_cells(repaired_text: DataFrame) -> DataFrame:
    """One row per non-NULL numeric cell whose text is not a number, under its repaired column name."""
    entries = F.array_compact(F.array(*[
        F.when(F.col(c).isNotNull() & ~F.coalesce(is_number_text(c), F.lit(False)),
               F.struct(F.lit(c).alias("column"), F.col(c).alias("raw")))
        for c in NUMERIC_CELLS]))
    return repaired_text.select("source", "sheet_idx", "row_idx", F.inline(entries))
