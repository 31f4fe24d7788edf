"""Stored tables change in one switch: failed, repeated and competing runs, and names in SQL."""

from __future__ import annotations

from collections import Counter

import pytest

from salesflow.plans import layers
from salesflow.sources import tables as T
from salesflow.sources.published import Store, fingerprint

SCHEMA = "v int, year int"


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def frame(spark, *pairs):
    return spark.createDataFrame(list(pairs), SCHEMA)


def test_readers_see_a_change_only_once_it_is_published(spark, tmp_path):
    root = str(tmp_path)
    store = Store(spark, root)
    store.replace("a", frame(spark, (1, 2019), (2, 2020), (3, None)), ("year",))
    assert "a" not in Store(spark, root)
    with pytest.raises(LookupError, match="no table a"):
        Store(spark, root).read("a", SCHEMA)
    store.publish()
    reader = Store(spark, root).read("a", SCHEMA)
    store.replace("a", frame(spark, (4, 2020), (5, 2021)), ("year",), covers=lambda p: p["year"] in ("2020", "2021"))
    store.replace("b", frame(spark, (9, 1)))
    assert rows(Store(spark, root).read("a", SCHEMA)) == rows(frame(spark, (1, 2019), (2, 2020), (3, None)))
    assert "b" not in Store(spark, root)
    store.publish(input=3)
    now = Store(spark, root)
    assert rows(now.read("a", SCHEMA)) == rows(frame(spark, (1, 2019), (4, 2020), (3, None), (5, 2021)))
    assert rows(now.read("b", SCHEMA)) == {(9, 1): 1} and now.merged == {"input": 3}
    assert rows(reader) == rows(frame(spark, (1, 2019), (2, 2020), (3, None)))  # opened before, still whole
    now.replace("a", frame(spark), ("year",))
    now.publish()
    assert Store(spark, root).read("a", SCHEMA).count() == 0


def test_the_second_of_two_writers_is_refused(spark, tmp_path):
    first, second = Store(spark, str(tmp_path)), Store(spark, str(tmp_path))
    for store, value in ((first, 1), (second, 2)):
        store.replace("a", frame(spark, (value, 1)))
    first.publish()
    with pytest.raises(Exception, match="already exists"):
        second.publish()
    assert rows(Store(spark, str(tmp_path)).read("a", SCHEMA)) == {(1, 1): 1}


def test_a_failed_refresh_changes_nothing_and_the_next_goes_on_behind_it(spark, sf0001, tmp_path, monkeypatch):
    root, write = str(tmp_path), T.write_layer
    layers.run_full_refresh(spark, sf0001, root)
    before = {d: rows(T.read_gold(spark, root, d)) for d in ("oil_fuels", "diesel")}
    written = []

    def recording(store, layer, *args, **kwargs):
        if layer == "gold" and "gold" not in written:
            written.append(layer)
            raise RuntimeError("stopped")
        written.append(layer)
        write(store, layer, *args, **kwargs)

    monkeypatch.setattr(T, "write_layer", recording)
    with pytest.raises(RuntimeError, match="stopped"):
        layers.run_full_refresh(spark, sf0001, root)
    assert {d: rows(T.read_gold(spark, root, d)) for d in before} == before
    assert Store(spark, root).number == 1
    layers.run_full_refresh(spark, sf0001, root)
    assert written == ["bronze", "silver", "gold", "gold"]  # bronze and silver were not written again
    assert Store(spark, root).number == 2
    assert T.read_gold(spark, root, "diesel").count() == sum(before["diesel"].values())


def test_a_name_works_before_and_after_a_refresh(spark, tmp_path):
    store, root = Store(spark, str(tmp_path)), str(tmp_path)
    layer = spark.range(3).selectExpr("'diesel' AS dataset", "'P' AS product", "'m3' AS unit", "'U' AS uf", "1D AS volume",
                                      "DATE'2020-01-01' AS year_month", "current_timestamp() AS created_at", "IF(id = 0, NULL, 2018 + id) AS year")
    T.write_layer(store, "gold", layer)
    store.publish()
    assert ("gold_diesel", "gold", "diesel") in T.register_layers(store, ("gold",))
    old = spark.table("gold_diesel")
    assert spark.sql("SELECT count(*), count(DISTINCT year) FROM gold_diesel").first()[:] == (3, 2)
    for k in range(3):
        T.write_layer(store, "gold", layer.filter("year = 2019"))
        assert spark.table("gold_diesel").count() in (1, 3)
        store.publish()
        T.register_layers(Store(spark, root), ("gold",))
        assert spark.table("gold_diesel").count() == 1
        assert k or old.count() == 3  # a query made before the refresh still has its tables
    assert len(spark.catalog.listTables(pattern="gold__*")) == 2
    assert spark.table("gold_oil_fuels").count() == 0


def test_fingerprints_follow_the_files(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.range(3).write.parquet(path)
    first = fingerprint(spark.read.parquet(path), limit=1)
    assert first == fingerprint(spark.read.parquet(path), limit=1) != fingerprint(spark.read.parquet(path), limit=2)
    spark.range(1).write.mode("append").parquet(path)
    assert first != fingerprint(spark.read.parquet(path), limit=1)
