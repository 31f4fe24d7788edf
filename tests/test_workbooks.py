"""Workbook decoding: sheets, pivot caches, inventory and rejected files, on generated packages."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from salesflow.datasets import MEASURE_CELLS, RAW_CELLS, SOURCE_HEADERS
from salesflow.plans import layers
from salesflow.plans import pipeline as P
from salesflow.sources import workbooks as W
from salesflow.sources.published import Store
from tests.xlsx_writer import workbook

FILES_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def clean_rows(n, label, seed):
    """Fuel rows made up for the test, with totals that match their months."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        months = [None if rnd.random() < 0.1 else round(rnd.uniform(-5, 900), 3) for _ in range(12)]
        total = round(sum(m for m in months if m is not None), 3)
        rows.append([label, 2000.0 + i % 3, "REGIÃO NORTE", f"ESTADO {i % 4}", *months, total])
    return rows


def rotated(rows, offset):
    out = []
    for i, row in enumerate(rows):
        shift = ((offset + i) % 13) + 1
        ring = row[4:]
        out.append(row[:4] + [ring[(j - shift) % 13] for j in range(13)])
    return out


OIL = clean_rows(15, "GASOLINA C (m3)", 1)
DIESEL = clean_rows(4, "ÓLEO DIESEL S-10 (m3)", 2)
SHEETS = workbook([("Notas", [["Observação"], ["texto"]]),
                   ("DPCache_m3_2", [SOURCE_HEADERS] + rotated(DIESEL, len(OIL))),
                   ("DPCache_m3", [SOURCE_HEADERS] + rotated(OIL, 0))])
CACHES = workbook([("Resumo", [["Tabela"]])], caches=[OIL, DIESEL])
ONLY_NOTES = workbook([("Notas", [["nada"]])])
OIL_ONLY = workbook([("DPCache_m3", [SOURCE_HEADERS] + rotated(OIL[:5], 0))])
TRUNCATED = SHEETS[: len(SHEETS) // 2]


@pytest.fixture(scope="module")
def files(spark):
    t = dt.datetime(2020, 1, 1)
    rows = [(p, t, len(c), c) for p, c in [("a.xlsx", SHEETS), ("b.xlsx", CACHES), ("c.xlsx", TRUNCATED),
                                           ("d.xlsx", ONLY_NOTES), ("e.xlsx", OIL_ONLY)]]
    return spark.createDataFrame(rows, FILES_SCHEMA).repartition(3)


def as_text(v):
    return None if v is None else str(v)


def test_sheet_cells_are_text_in_sheet_order(spark, files):
    got = {(r.source, r.sheet, r.row_idx): [r[c] for c in RAW_CELLS]
           for r in W.workbook_sheet_rows(files).collect()}
    assert {k[0] for k in got} == {"a.xlsx", "e.xlsx"}
    for i, row in enumerate(rotated(OIL, 0)):
        assert got[("a.xlsx", "DPCache_m3", i)] == [as_text(v) for v in row]
    assert len([k for k in got if k[1] == "DPCache_m3_2"]) == len(DIESEL)


def test_bronze_from_workbooks_repairs_sheets_and_keeps_caches(spark, files):
    got = {(r.source, r.sheet_idx, r.row_idx): [r[c] for c in MEASURE_CELLS]
           for r in P.bronze_from_workbooks(files).collect()}
    for source in ("a.xlsx", "b.xlsx"):
        for idx, rows in ((0, OIL), (1, DIESEL)):
            for i, row in enumerate(rows):
                assert got[(source, idx, i)] == row[4:], (source, idx, i)
    assert sum(1 for k in got if k[0] == "e.xlsx") == 5
    assert not any(k[0] in ("c.xlsx", "d.xlsx") for k in got)


def test_inventory_and_rejected_files(spark, files):
    inv = {r.path: r for r in W.workbook_inventory(files).collect()}
    assert inv["a.xlsx"].readable and inv["a.xlsx"].sheet_names == ["Notas", "DPCache_m3_2", "DPCache_m3"]
    assert (inv["a.xlsx"].oil_rows, inv["a.xlsx"].diesel_rows, inv["a.xlsx"].n_caches) == (15, 4, 0)
    assert (inv["b.xlsx"].oil_rows, inv["b.xlsx"].diesel_rows, inv["b.xlsx"].n_caches) == (15, 4, 2)
    assert not inv["c.xlsx"].readable and inv["c.xlsx"].sheet_names == [] and inv["c.xlsx"].oil_rows is None
    assert (inv["e.xlsx"].oil_rows, inv["e.xlsx"].diesel_rows) == (5, None)
    rejected = {r.path: r.reason for r in W.rejected_files(files).collect()}
    assert set(rejected) == {"c.xlsx", "d.xlsx"}
    assert rejected["c.xlsx"].startswith("unreadable")


def test_real_files_decode_and_reconcile(spark, sf001):
    """The stored workbook files decode, and most repaired rows reconcile."""
    from salesflow.operators.quality import reconcile_totals
    b = P.bronze_from_workbooks(P.report_files(spark, sf001))
    n = b.count()
    assert n > 0
    assert reconcile_totals(b).count() < 0.2 * n


def test_legacy_xls_without_reader_is_rejected_with_reason(spark):
    # A made-up file that only carries the legacy container signature.
    from salesflow.sources.xlsx import OLE2_MAGIC
    content = OLE2_MAGIC + b"\x00" * 512
    files = spark.createDataFrame([("old.xls", dt.datetime(2020, 1, 1), len(content), content)], FILES_SCHEMA)
    assert P.bronze_from_workbooks(files).count() == 0
    rejected = {r.path: r.reason for r in W.rejected_files(files).collect()}
    assert "old.xls" in rejected and "xls" in rejected["old.xls"]


def test_every_file_is_decoded_once(spark, files, tmp_path):
    log = str(tmp_path / "read")

    @F.pandas_udf("binary")
    def noted(paths: pd.Series, contents: pd.Series) -> pd.Series:
        with open(log, "a", encoding="utf-8") as file:
            file.writelines(f"{path}\n" for path in paths)
        return contents

    root = str(tmp_path / "out")
    layers.run_bronze_from_workbooks(spark, files.withColumn("content", noted.asNondeterministic()("path", "content")), root)
    with open(log, encoding="utf-8") as file:
        assert sorted(file.read().split()) == sorted(r["path"] for r in files.select("path").collect())
    assert {r["path"] for r in Store(spark, root).read("rejected_files", "path string, reason string").collect()} == {
        r["path"] for r in W.rejected_files(files).collect()}
