"""Damaged workbooks, missing tables, stopped runs and inputs stored as folders of part files."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pytest

from salesflow.datasets import OIL as OIL_DATASET
from salesflow.datasets import SOURCE_HEADERS
from salesflow.functions.labels import is_well_formed_label
from salesflow.plans import incremental, layers
from salesflow.plans import pipeline as P
from salesflow.sources import tables as T
from salesflow.sources import workbooks as W
from salesflow.sources.published import Store
from salesflow.streaming import jobs, queries
from tests.compare import multiset
from tests.test_workbooks import DIESEL, FILES_SCHEMA, OIL, SHEETS, rotated
from tests.xlsx_writer import workbook


def with_part(content: bytes, name: str, change) -> bytes:
    """The package with one part changed, or left out if ``change`` gives None (damage made up for the test)."""
    out = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(content)) as old, zipfile.ZipFile(out, "w") as new:
        assert name in old.namelist()
        for part in old.namelist():
            data = change(old.read(part)) if part == name else old.read(part)
            if data is not None:
                new.writestr(part, data)
    return out.getvalue()


@pytest.fixture(scope="module")
def damaged(spark):
    with zipfile.ZipFile(io.BytesIO(SHEETS)) as package:
        sheet = sorted(n for n in package.namelist() if n.startswith("xl/worksheets/sheet"))[-1]
    contents = {
        "good.xlsx": SHEETS,
        "cut-sheet.xlsx": with_part(SHEETS, sheet, lambda data: data[:len(data) // 2]),
        "no-sheet.xlsx": with_part(SHEETS, sheet, lambda data: None),
        "bad-relations.xlsx": with_part(SHEETS, "xl/_rels/workbook.xml.rels", lambda data: b"<broken"),
        "diesel-only.xlsx": workbook([("DPCache_m3_2", [SOURCE_HEADERS] + rotated(DIESEL, 0))]),
    }
    rows = [(path, dt.datetime(2020, 1, 1), len(c), c) for path, c in contents.items()]
    return spark.createDataFrame(rows, FILES_SCHEMA)


def test_a_damaged_workbook_is_rejected_whole_and_stops_nothing(damaged):
    bronze = P.bronze_from_workbooks(damaged).collect()
    assert {r["source"] for r in bronze} == {"good.xlsx"} and len(bronze) == len(OIL) + len(DIESEL)
    bad = {"cut-sheet.xlsx", "no-sheet.xlsx", "bad-relations.xlsx", "diesel-only.xlsx"}
    assert {r["path"] for r in W.rejected_files(damaged).collect()} == bad
    inventory = {r["path"]: r for r in W.workbook_inventory(damaged).collect()}
    assert len(inventory) == 5 and all(r["readable"] for r in inventory.values())
    assert inventory["diesel-only.xlsx"]["diesel_rows"] == len(DIESEL)
    assert inventory["cut-sheet.xlsx"]["oil_rows"] is None


def test_landing_folder_streams_workbook_files(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.xlsx").write_bytes(SHEETS)
    root = str(tmp_path / "out")
    jobs.ingest_workbooks(spark, jobs.landing_stream(spark, str(tmp_path / "in")), root, f"{root}/_checkpoint")
    assert jobs.read_bronze_tables(spark, root).count() == len(OIL) + len(DIESEL)


def test_streams_read_tables_stored_as_folders(spark, sf0001, tmp_path):
    for name in ("sheet_rows", "report_files"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    found = queries.stream_ingest_sheet_rows(spark, str(tmp_path))
    assert multiset(found.collect()) == multiset(layers.bronze_from_sheet_rows(spark, sf0001).select(found.columns).collect())


def test_gold_stays_when_silver_is_missing(spark, tmp_path):
    with pytest.raises(Exception, match="no table silver"):
        layers.run_gold(spark, str(tmp_path), OIL_DATASET)
    assert not (tmp_path / "gold").exists()


@pytest.mark.parametrize("stopped_at", [1, 2, 3])
def test_a_stopped_refresh_is_made_good_by_the_next(spark, sf0001, tmp_path, monkeypatch, stopped_at):
    rows, files = P.sheet_rows(spark, sf0001), P.report_files(spark, sf0001)
    some = rows.select("source").distinct().orderBy("source").limit(2)
    root, calls, replace = str(tmp_path), [], Store.replace
    incremental.refresh_gold(spark, rows.join(some, "source", "left_semi"), files.limit(0), root)
    before = T.read_layer(Store(spark, root), "gold").count()

    def failing(*args, **kwargs):
        calls.append(1)
        if len(calls) == stopped_at:
            raise RuntimeError("stopped")
        return replace(*args, **kwargs)

    monkeypatch.setattr(Store, "replace", failing)
    with pytest.raises(RuntimeError, match="stopped"):
        incremental.refresh_gold(spark, rows, files, root)
    assert T.read_layer(Store(spark, root), "gold").count() == before
    assert incremental.refresh_gold(spark, rows, files, root) > 0
    assert incremental.refresh_gold(spark, rows, files, root) == 0
    assert T.read_layer(Store(spark, root), "gold").count() == P.gold(spark, sf0001).count()


def test_label_with_a_line_break_behind_the_unit_is_malformed(spark):
    labels = spark.createDataFrame([("GLP (m3)",), ("GLP (m3)\n",)], "label string")
    assert [r[0] for r in labels.select(is_well_formed_label("label")).collect()] == [True, False]


def test_registering_leaves_a_table_of_that_name_alone(spark, sf0001, tmp_path):
    spark.sql("DROP VIEW IF EXISTS silver_diesel")
    spark.range(3).write.mode("overwrite").saveAsTable("silver_diesel")
    try:
        store = Store(spark, str(tmp_path))
        T.write_layer(store, "silver", P.silver(spark, sf0001).limit(5))
        with pytest.raises(Exception, match="silver_diesel"):
            T.register_layers(store, ("silver",))
        assert spark.table("silver_diesel").count() == 3
    finally:
        spark.sql("DROP TABLE silver_diesel")
