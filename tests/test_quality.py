"""Quality queries against reference SQL over the input tables, and their laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from salesflow.plans import quality as QP
from tests.compare import assert_same, duck

CASES = [
    ("dedupe_redelivered_rows", QP.DEDUPED_SHEET_ROWS_SQL),
    ("cast_failure_cells", QP.CAST_FAILURE_CELLS_SQL),
    ("validate_source", QP.VALIDATION_COUNTS_SQL),
    ("detect_row_shift", QP.ROW_SHIFT_FITS_SQL),
    ("repair_check_by_source", QP.REPAIR_CHECK_SQL),
    ("state_name_variants", QP.STATE_NAME_VARIANTS_SQL),
    ("infer_sheet_offset", QP.SHEET_OFFSET_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, sql):
    assert_same(getattr(QP, name)(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name, sql):
    assert_same(getattr(QP, name)(spark, odd_dir), duck(odd_dir), sql)


def test_quarantine_matches_sql_and_rule_counts(spark, odd_dir):
    q = QP.quarantine_bad_rows(spark, odd_dir)
    assert_same(q, duck(odd_dir), QP.QUARANTINED_ROWS_SQL)
    counts = {r.rule: r.violations for r in QP.validate_source(spark, odd_dir).collect()}
    for rule, n in counts.items():
        assert q.filter(F.array_contains("reasons", rule)).count() == n


def test_dedupe_is_idempotent(spark, odd_dir):
    once = QP.dedupe_redelivered_rows(spark, odd_dir)
    twice = once.dropDuplicates(["source", "sheet", "row_idx"])
    assert once.count() == twice.count()


def test_repair_agrees_with_detected_shifts(spark, sf001):
    d = QP.detect_row_shift(spark, sf001)
    with_fit = d.filter(F.size("fits") > 0)
    assert with_fit.filter("agrees").count() >= 0.9 * with_fit.count()
    offsets = QP.infer_sheet_offset(spark, sf001)
    assert offsets.filter("matches").count() == offsets.count()
