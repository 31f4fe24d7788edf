"""Repair across lost rows and restored volumes, against brute force on made-up rows."""

from __future__ import annotations

import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from salesflow.datasets import MEASURE_CELLS, RAW_CELLS, SHEET_ROWS_SCHEMA
from salesflow.operators.alignment import CHANGE, cheapest_offsets, repair_across_lost_rows
from salesflow.operators.repair import repair_sheet_rows
from salesflow.operators.restore import restore_volumes
from salesflow.plans import pipeline as P
from tests.compare import multiset


def test_offsets_are_the_cheapest_and_change_as_late_as_possible():
    rng = random.Random(2)
    among = [0, 3, 7]  # few offsets, so that all ways can be tried
    for _ in range(150):
        suits = [sum(1 << c for c in among if rng.random() < 0.5) for _ in range(rng.randint(1, 7))]
        start = rng.choice(among)

        def order(way):
            before = [start, *way]
            cost = sum(not s >> c & 1 for s, c in zip(suits, way)) + CHANGE * sum(a != b for a, b in zip(before, way))
            return cost, [(a != b, b) for a, b in zip(before, way)]
        best = min(itertools.product(among, repeat=len(suits)), key=order)
        assert cheapest_offsets(np.array(suits), start).tolist() == list(best)


def test_sheets_are_repaired_across_lost_rows_and_whole_ones_as_usual(spark):
    rng, rows = random.Random(6), []
    for source, sheet, n in (("a", 0, 70), ("a", 1, 40), ("b", 0, 25)):
        for i in range(n):
            months = [float(rng.randint(1, 900)) for _ in range(12)]
            ring, shift = [*months, sum(months)], (i + (70 if sheet else 0)) % 13 + 1
            stored = [str(ring[(k - shift) % 13]) for k in range(13)]
            rows.append((source, "s", sheet, i, "P (m3)", "2020", "R", f"{source}{sheet}-{i}", *stored))
    whole = spark.createDataFrame(rows, SHEET_ROWS_SCHEMA)
    usual = repair_sheet_rows(whole).select("estado", *MEASURE_CELLS)
    assert multiset(repair_across_lost_rows(whole.union(whole)).select(usual.columns).collect()) == multiset(usual.union(usual).collect())
    lost = {("a", 0): {10, 30, 31}, ("a", 1): {0, 20}, ("b", 0): set()}
    closed, seen = [], {}
    for row in rows:
        key = row[0], row[2]
        if row[3] not in lost[key]:
            seen[key] = seen.get(key, -1) + 1
            closed.append((*row[:3], seen[key], *row[4:]))
    damaged = spark.createDataFrame(closed, SHEET_ROWS_SCHEMA)
    found = repair_across_lost_rows(damaged).select(usual.columns)
    want = {r["estado"]: r for r in usual.collect()}
    assert damaged.count() == len(closed) and all(r == want[r["estado"]] for r in found.collect())
    assert repair_across_lost_rows(damaged.limit(0)).count() == 0


def test_volumes_are_restored_where_that_is_certain(spark, sf0001):
    months = [str(k) for k in range(1, 13)]  # their sum is 78
    cases = {
        "whole": ([*months, "78"], {}, []),
        "comma": (["1,5", *months[1:], "78"], {"vol_jan": 1.5}, ["vol_jan"]),
        "month from balance": (["-", *months[1:], "78"], {"vol_jan": 1.0}, ["vol_jan"]),
        "total from months": ([*months, "?"], {"vol_total": 78.0}, ["vol_total"]),
        "both rules": (["1,5", "", *months[2:], "78,25"], {"vol_jan": 1.5, "vol_fev": 1.75, "vol_total": 78.25}, ["vol_jan", "vol_fev", "vol_total"]),
        "two unreadable": (["-", "", *months[2:], "78"], {"vol_jan": None, "vol_fev": None}, []),
        "no total": (["-", *months[1:], None], {"vol_jan": None, "vol_total": None}, []),
        "no months": ([None] * 12 + ["?"], {c: None for c in MEASURE_CELLS}, []),
        "two commas": (["1,5,0", *months[1:], None], {"vol_jan": None, "vol_total": None}, []),
    }
    rows = [("f", 0, i, name, "2020", "R", "S", *cells) for i, (name, (cells, _, _)) in enumerate(cases.items())]
    schema = "source string, sheet_idx int, row_idx bigint, " + ", ".join(f"{c} string" for c in RAW_CELLS)
    plain = dict(zip(MEASURE_CELLS, [*map(float, range(1, 13)), 78.0]))
    for r in restore_volumes(spark.createDataFrame(rows, schema)).collect():
        _, changed, restored = cases[r["combustivel"]]
        assert {c: r[c] for c in MEASURE_CELLS} == plain | changed, r["combustivel"]
        assert r["restored"] == restored and r["ano"] == 2020.0
    cells = P.repaired_sheet_rows(P.sheet_rows(spark, sf0001)).select(*P.BRONZE_ORDER)
    usual = P.bronze_from_sheet_rows(P.sheet_rows(spark, sf0001))
    same = restore_volumes(cells).filter(F.size("restored") == 0).drop("restored")
    assert multiset(same.collect()) <= multiset(usual.collect())
