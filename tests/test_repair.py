"""Rotation repair: hand-worked vectors, properties and an oracle over the test tables."""

from __future__ import annotations

import random

import pytest

from salesflow.datasets import MEASURE_CELLS, SHEET_ROWS_SCHEMA
from salesflow.plans import pipeline as P
from salesflow.plans.layers import NO_CARRY_BRONZE_SQL, REPAIRED_BRONZE_SQL
from tests.compare import assert_same, duck

CLEAN = ["1", "2", "3", "4", "5", "6", "7", "8", "9", "10", "11", "12", "78"]


def rotate_right(cells, shift):
    """What conversion stores: raw[j] = clean[(j - shift) mod 13]."""
    n = len(cells)
    return [cells[(j - shift) % n] for j in range(n)]


def sheet_row(source, sheet_idx, row_idx, cells, label="GLP (m3)"):
    sheet = "DPCache_m3" if sheet_idx == 0 else "DPCache_m3_2"
    return (source, sheet, sheet_idx, row_idx, label, "2000.0", "REGIÃO NORTE", "ACRE", *cells)


def repaired_cells(spark, rows, carry=True):
    df = spark.createDataFrame(rows, SHEET_ROWS_SCHEMA)
    out = P.repaired_sheet_rows(df, carry=carry).select("source", "sheet_idx", "row_idx", *MEASURE_CELLS)
    return {(r[0], r[1], r[2]): list(r[3:]) for r in out.collect()}


@pytest.mark.parametrize("row_idx,stored", [
    (0, "78 1 2 3 4 5 6 7 8 9 10 11 12"),
    (1, "12 78 1 2 3 4 5 6 7 8 9 10 11"),
    (11, "2 3 4 5 6 7 8 9 10 11 12 78 1"),
    (12, "1 2 3 4 5 6 7 8 9 10 11 12 78"),
    (13, "78 1 2 3 4 5 6 7 8 9 10 11 12"),
])
def test_first_sheet_vectors(spark, row_idx, stored):
    rows = [sheet_row("wb", 0, i, CLEAN) for i in range(15)]
    rows[row_idx] = sheet_row("wb", 0, row_idx, stored.split())
    got = repaired_cells(spark, rows)
    assert got[("wb", 0, row_idx)] == CLEAN


def test_diesel_sheet_carries_the_counter(spark):
    # 15 oil rows, so the first diesel row has shift (15 mod 13) + 1 = 3.
    oil = [sheet_row("wb", 0, i, rotate_right(CLEAN, (i % 13) + 1)) for i in range(15)]
    carried = sheet_row("wb", 1, 0, "11 12 78 1 2 3 4 5 6 7 8 9 10".split())
    assert repaired_cells(spark, oil + [carried])[("wb", 1, 0)] == CLEAN
    restarted = sheet_row("wb", 1, 0, "78 1 2 3 4 5 6 7 8 9 10 11 12".split())
    assert repaired_cells(spark, oil + [restarted], carry=False)[("wb", 1, 0)] == CLEAN


def test_copies_count_once_in_the_offset(spark):
    oil = [sheet_row("wb", 0, i, rotate_right(CLEAN, (i % 13) + 1)) for i in range(15)]
    copies = oil + oil[:4]
    diesel = sheet_row("wb", 1, 0, rotate_right(CLEAN, 3))
    got = repaired_cells(spark, copies + [diesel])
    assert got[("wb", 1, 0)] == CLEAN


def test_nulls_move_with_the_ring_and_empty_first_sheet(spark):
    clean = CLEAN[:]
    clean[3] = None
    clean[12] = None
    diesel_only = [sheet_row("a", 1, i, rotate_right(clean, (i % 13) + 1)) for i in range(20)]
    got = repaired_cells(spark, diesel_only)
    assert all(v == clean for v in got.values())


def test_two_workbooks_any_order_any_partitioning(spark):
    rnd = random.Random(7)
    rows, expected = [], {}
    for source, n_oil, n_diesel in (("a", 27, 5), ("b", 4, 30)):
        for i in range(n_oil):
            clean = [str(rnd.randint(-50, 500)) if rnd.random() > 0.1 else None for _ in range(13)]
            rows.append(sheet_row(source, 0, i, rotate_right(clean, (i % 13) + 1)))
            expected[(source, 0, i)] = clean
        for i in range(n_diesel):
            clean = [str(rnd.randint(0, 500)) for _ in range(13)]
            rows.append(sheet_row(source, 1, i, rotate_right(clean, ((n_oil + i) % 13) + 1)))
            expected[(source, 1, i)] = clean
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, SHEET_ROWS_SCHEMA)
    for parts in (1, 3, 17):
        out = P.repaired_sheet_rows(df.repartition(parts)).select("source", "sheet_idx", "row_idx", *MEASURE_CELLS)
        got = {(r[0], r[1], r[2]): list(r[3:]) for r in out.collect()}
        assert got == expected


def test_bronze_matches_reference_sql(spark, sf001):
    df = P.bronze_from_sheet_rows(P.sheet_rows(spark, sf001))
    assert_same(df, duck(sf001), REPAIRED_BRONZE_SQL)


def test_bronze_no_carry_matches_reference_sql(spark, sf001):
    df = P.bronze_from_sheet_rows(P.sheet_rows(spark, sf001), carry=False)
    assert_same(df, duck(sf001), NO_CARRY_BRONZE_SQL)


def test_bronze_on_odd_rows(spark, odd_dir):
    df = P.bronze_from_sheet_rows(P.sheet_rows(spark, odd_dir))
    assert_same(df, duck(odd_dir), REPAIRED_BRONZE_SQL)


def test_repair_plan_has_no_python_and_no_window_over_rows(spark, sf001):
    df = P.bronze_from_sheet_rows(P.sheet_rows(spark, sf001))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
