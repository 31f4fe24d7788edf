"""Every stage of the corpus pipeline on odd rows, and what each must drop or keep."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from tests.llm.conftest import DOCS, sentence


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rng = random.Random(9)
    item, passage, near = sentence(rng, 40), sentence(rng, 60), sentence(rng, 200)
    texts = {i: f"{sentence(rng, 90)}." for i in range(20)}
    texts |= {20: texts[0], 21: near, 22: near, 23: f"{sentence(rng, 50)} {item} {sentence(rng, 40)}",
              24: f"{sentence(rng, 90)} {passage} end", 25: f"{sentence(rng, 90)} {passage} stop", 26: "spam " * 50, 27: None, 28: ""}
    rows = [(i, t, "xx", f"s{i % 2}", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path, passage


def test_stages_drop_what_they_should_and_keep_the_rest(spark, folder):
    path, passage = folder
    docs, kept = spark.read.parquet(f"{path}/documents.parquet"), []
    columns = docs.columns
    for i, (_, function) in enumerate(corpus_pipeline.STAGES):
        docs = corpus_pipeline.stage(function(spark, docs, path), "test")
        assert docs.columns == columns or i == len(corpus_pipeline.STAGES) - 1
        kept.append({r["doc_id"]: r["text"] for r in docs.collect()})
    clean = set(range(20))
    assert set(kept[0]) == clean | {20, 21, 22, 23, 24, 25}
    assert set(kept[1]) == clean | {21, 23, 24, 25}
    assert all(kept[2][i] == kept[1][i] for i in clean)
    assert not any(passage in text for text in kept[2].values()) and kept[2][24].endswith("end")
    assert set(kept[3]) == clean | {21, 24, 25}
    assert set(kept[4]) <= set(kept[3])


@pytest.mark.parametrize("name,function", corpus_pipeline.STAGES)
def test_stages_leave_columns_of_other_names_alone(spark, folder, name, function):
    taken = ["stays", "alone", "kept", "n_words", "hits", "items", "n_removed", "bundle", "rest", "component_id", "a.b"]
    docs = spark.read.parquet(f"{folder[0]}/documents.parquet")
    docs = docs.selectExpr("*", *(f"concat('{c}', doc_id) AS `{c}`" for c in taken))
    found = function(spark, docs, folder[0]).collect()
    assert found and all(r[c] == f"{c}{r['doc_id']}" for r in found for c in taken)


@pytest.mark.parametrize("name,function", corpus_pipeline.STAGES)
def test_stages_take_odd_rows_and_empty_tables(spark, odd_docs, folder, name, function):
    without_ids = odd_docs.selectExpr("CAST(NULL AS BIGINT) AS doc_id", "text", "lang", "source", "n_chars")
    found = function(spark, odd_docs.union(odd_docs).union(without_ids), folder[0])
    assert set(odd_docs.columns) <= set(found.columns)
    assert found.count() <= 3 * odd_docs.count()
    assert function(spark, odd_docs.limit(0), folder[0]).count() == 0
