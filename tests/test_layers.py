"""Layer jobs: refresh laws, sink replacement, catalog registration and incremental refresh."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from salesflow.datasets import DATASETS, DIESEL, MONTHS, OIL, SHEET_ROWS_SCHEMA, SILVER_SCHEMA
from salesflow.plans import incremental, layers
from salesflow.plans import pipeline as P
from salesflow.sources import tables as T
from salesflow.sources.published import Store
from salesflow.storage import new_run_dir


def rows_of(df, drop=("created_at",)):
    cols = [c for c in df.columns if c not in drop]
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_full_refresh_laws_and_rerun(spark, sf0001):
    root = new_run_dir(spark, "test-refresh")
    layers.run_full_refresh(spark, sf0001, root)
    counts = {(r.layer, r.dataset): r.rows for r in layers.layer_counts(spark, root).collect()}
    for d in DATASETS:
        assert counts[("silver", d.name)] == counts[("bronze", d.name)]
        assert counts[("gold", d.name)] == 12 * counts[("silver", d.name)]
    balance = layers.layer_balance(spark, root).collect()
    assert all(r.balanced for r in balance)
    first = rows_of(T.read_gold(spark, root, "oil_fuels"))
    layers.run_full_refresh(spark, sf0001, root)
    assert rows_of(T.read_gold(spark, root, "oil_fuels")) == first
    again = {(r.layer, r.dataset): r.rows for r in layers.layer_counts(spark, root).collect()}
    assert again == counts


def test_gold_volume_equals_silver_months(spark, sf0001):
    root = new_run_dir(spark, "test-volume")
    layers.run_full_refresh(spark, sf0001, root)
    silver = T.read_silver(spark, root, "diesel")
    s = silver.select(sum(F.coalesce(F.col(f"`{m}`"), F.lit(0.0)) for m in MONTHS).alias("v")).agg(F.sum("v")).first()[0]
    g = T.read_gold(spark, root, "diesel").agg(F.sum("volume")).first()[0]
    assert abs(s - g) <= 1e-6 * max(1.0, abs(s))


def test_silver_and_gold_of_one_dataset_follow_its_bronze(spark, sf0001):
    bronze = P.bronze(spark, sf0001)
    for query, table, d in ((layers.silver_oil_fuels, P.silver, OIL), (layers.silver_diesel, P.silver, DIESEL),
                            (layers.gold_oil_fuels, P.gold, OIL), (layers.gold_diesel, P.gold, DIESEL)):
        found = query(spark, sf0001)
        want = table(spark, sf0001).filter(F.col("dataset") == d.name)
        assert rows_of(found) == rows_of(want.select(*[f"`{c}`" for c in found.columns]))
    assert bronze.columns == layers.bronze_from_workbooks(spark, sf0001).columns


def test_replacing_a_dataset_drops_absent_years_and_leaves_the_other_alone(spark, tmp_path):
    silver = lambda *rows: spark.createDataFrame(rows, "dataset string, jan double, year int").select(
        "*", *[F.lit(None).cast(t).alias(c) for c, t in (f.replace("`", "").split(" ") for f in SILVER_SCHEMA.split(", ")) if c not in ("jan", "year")])
    store = Store(spark, str(tmp_path))
    T.write_layer(store, "silver", silver(("diesel", 1.0, 2019), ("diesel", 2.0, None), ("oil_fuels", 3.0, 2019)))
    T.write_layer(store, "silver", silver(("diesel", 4.0, 2020), ("diesel", 5.0, None)), "diesel")
    store.publish()
    assert {r["jan"] for r in T.read_silver(spark, str(tmp_path), "diesel").collect()} == {4.0, 5.0}
    assert {r["jan"] for r in T.read_silver(spark, str(tmp_path), "oil_fuels").collect()} == {3.0}


def test_register_tables(spark, sf0001):
    root = new_run_dir(spark, "test-register")
    layers.run_full_refresh(spark, sf0001, root)
    counts = {f"{r.layer}_{r.dataset}": r.rows for r in layers.layer_counts(spark, root).collect()}
    described = {r.table_name: r for r in layers.register_layers(spark, root).collect()}
    assert set(described) == set(counts)
    for name, r in described.items():
        assert r.rows == counts[name]
        assert (r.partitions is None) == (r.layer == "bronze")
    years = spark.sql("SELECT count(DISTINCT year) FROM gold_oil_fuels").first()[0]
    nulls = spark.sql("SELECT count(*) FROM gold_oil_fuels WHERE year IS NULL").first()[0]
    assert described["gold_oil_fuels"].partitions == years + (1 if nulls else 0)
    again = {r.table_name: r.rows for r in layers.register_layers(spark, root).collect()}
    assert again == counts


def test_incremental_refresh_equals_full_rebuild(spark, sf0001):
    full_root = new_run_dir(spark, "test-full")
    layers.run_full_refresh(spark, sf0001, full_root)
    expected = Counter()
    for d in DATASETS:
        for r in T.read_gold(spark, full_root, d.name).drop("created_at").collect():
            expected[(d.name, *r)] += 1
    got = rows_of(incremental.incremental_gold_refresh(spark, sf0001))
    assert got == expected


def test_empty_input_gives_empty_readable_tables(spark, tmp_path):
    root = str(tmp_path / "empty")
    layers.run_bronze(spark, P.bronze_from_sheet_rows(spark.createDataFrame([], SHEET_ROWS_SCHEMA)), root)
    for d in DATASETS:
        layers.run_silver(spark, root, d)
        layers.run_gold(spark, root, d)
        assert T.read_silver(spark, root, d.name).count() == T.read_gold(spark, root, d.name).count() == 0
    assert {r["rows"] for r in layers.layer_counts(spark, root).collect()} == {0}
