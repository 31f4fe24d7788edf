"""Streaming jobs: arrival in pieces, stop and restart, replayed batches."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from salesflow.operators import quality as Q
from salesflow.plans import pipeline as P
from salesflow.operators import releases as RL
from salesflow.plans.current import read_current_silver
from salesflow.plans.releases import OUTPUT_COLUMNS
from salesflow.streaming import jobs as J
from salesflow.streaming.engine import SheetRowLoad, append_to, read_batches


def multiset(df):
    return Counter(tuple(r) for r in df.collect())


def land_in_pieces(rows, folder, pieces):
    """Write the rows as ``pieces`` files in arbitrary order; returns a writer per piece."""
    keyed = rows.withColumn("_piece", F.pmod(F.xxhash64("source", "sheet", "row_idx", "vol_total"), F.lit(pieces)))

    def land(k):
        keyed.filter(F.col("_piece") == k).drop("_piece").coalesce(1).write.mode("append").parquet(folder)
    return land


def test_ingest_sheet_rows_survives_restarts(spark, sf0001, tmp_path):
    rows = P.sheet_rows(spark, sf0001)
    landing, root = str(tmp_path / "landing"), str(tmp_path / "out")
    land = land_in_pieces(rows, landing, 4)
    checkpoint = f"{root}/_checkpoint"
    want = multiset(P.bronze_from_sheet_rows(rows))
    for k in range(4):
        land(k)
        J.ingest_sheet_rows(spark, J.sheet_rows_stream(spark, landing, max_files=1), root, checkpoint)
        published = multiset(J.read_bronze_tables(spark, root))
        # Rows of the first sheet are final at once; later sheets wait for whole workbooks.
        assert published <= want and all(row[1] == 0 for row in published)
    # Completing twice, as after a stop, changes nothing.
    for _ in range(2):
        J.ingest_sheet_rows(spark, J.sheet_rows_stream(spark, landing), root, checkpoint, complete=True)
        assert multiset(J.read_bronze_tables(spark, root)) == want


def test_replayed_batch_is_idempotent(spark, sf0001, tmp_path):
    rows = P.sheet_rows(spark, sf0001)
    table = str(tmp_path / "bronze")
    load = SheetRowLoad(spark, str(tmp_path / "staging"), append_to(table, lambda bronze: bronze))
    load.arrive(rows.filter("sheet_idx = 1"), 0)
    load.arrive(rows.filter("sheet_idx = 0"), 1)
    load.arrive(rows.filter("sheet_idx = 0"), 1)
    load.complete()
    got = read_batches(spark, table).select(*P.BRONZE_ORDER)
    assert multiset(got) == multiset(P.bronze_from_sheet_rows(rows))


def test_completing_one_workbook_writes_only_its_rows(spark, sf0001, tmp_path):
    rows, published = P.sheet_rows(spark, sf0001), []
    want = Counter(r["source"] for r in rows.filter("sheet_idx = 1").select("source").collect())
    one, *others = sorted(want)

    def publish(bronze, source, number):
        if source == "completed" and len(published) == 1:
            published.append(None)
            raise RuntimeError("stopped")
        if source == "completed":
            published.append(Counter(r["source"] for r in bronze.collect()))

    load = SheetRowLoad(spark, str(tmp_path / "staging"), publish)
    load.complete()  # nothing has arrived
    load.arrive(rows, 0)
    load.complete(spark.createDataFrame([(one,)], "source string"))
    with pytest.raises(RuntimeError, match="stopped"):
        load.complete()
    load.arrive(rows.filter(F.col("source") == one), 1)  # delivered once more
    load.complete()
    load.complete()
    seen = [p for p in published if p]
    assert seen == [{one: want[one]}, {s: want[s] for s in others}, {one: want[one]}]


def test_workbook_stream_matches_batch(spark, sf001, tmp_path):
    files = P.report_files(spark, sf001)
    landing, root = str(tmp_path / "files"), str(tmp_path / "bronze")
    for path in [r.path for r in files.select("path").collect()]:
        files.filter(F.col("path") == path).write.mode("append").parquet(landing)
    checkpoint = f"{root}/_checkpoint"
    J.ingest_workbooks(spark, J.files_stream(spark, landing, max_files=1), root, checkpoint)
    J.ingest_workbooks(spark, J.files_stream(spark, landing, max_files=1), root, checkpoint)
    assert multiset(J.read_bronze_tables(spark, root)) == multiset(P.bronze_from_workbooks(files))


def test_alerts_and_upsert_streams_match_batch(spark, sf0001, tmp_path):
    rows, files = P.sheet_rows(spark, sf0001), P.report_files(spark, sf0001)
    landing, flanding = str(tmp_path / "rows"), str(tmp_path / "files")
    land = land_in_pieces(rows, landing, 3)
    for k in range(3):
        land(k)
    files.write.parquet(flanding)
    root = str(tmp_path / "alerts")
    J.alerts_from_sheet_rows(spark, J.sheet_rows_stream(spark, landing, max_files=1), root, f"{root}/c1",
                             complete=True)
    J.alerts_from_workbooks(spark, J.files_stream(spark, flanding), root, f"{root}/c2")
    assert multiset(J.read_alerts(spark, root)) == multiset(Q.reconcile_totals(P.bronze(spark, sf0001)))
    up = str(tmp_path / "upsert")
    J.upsert_from_streams(spark, J.sheet_rows_stream(spark, landing, max_files=1), J.files_stream(spark, flanding),
                          P.releases(spark, sf0001), up, f"{up}/c", complete=True)
    got = multiset(read_current_silver(spark, up).select(*[f"`{c}`" for c in OUTPUT_COLUMNS]))
    current = RL.current_silver(P.silver(spark, sf0001, keep=["source"]), P.releases(spark, sf0001))
    want = multiset(current.select(*[f"`{c}`" for c in OUTPUT_COLUMNS]))
    assert got == want


def test_streams_read_tables_stored_as_one_file_or_as_a_folder(spark, sf0001, tmp_path):
    files = P.report_files(spark, sf0001)
    files.coalesce(1).write.parquet(str(tmp_path / "folder.parquet"))
    part = next((tmp_path / "folder.parquet").glob("part-*"))
    part.rename(tmp_path / "single.parquet")
    files.repartition(2).write.mode("overwrite").parquet(str(tmp_path / "folder.parquet"))
    for name in ("single", "folder"):
        root = str(tmp_path / name)
        J.ingest_workbooks(spark, J.files_stream(spark, J.stored_table(f"{tmp_path}/{name}.parquet")), root, f"{root}/_c")
        assert multiset(J.read_bronze_tables(spark, root)) == multiset(P.bronze_from_workbooks(files))
