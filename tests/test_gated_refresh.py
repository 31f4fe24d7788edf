"""The checked load: what is accepted, and what readers see when runs fail or nothing is accepted."""

from __future__ import annotations

from collections import Counter

import pytest

from salesflow.operators import quality as Q
from salesflow.plans import gated
from salesflow.plans import pipeline as P
from salesflow.sources import tables as T
from salesflow.sources.published import Store


def rows(df):
    return Counter(tuple(r) for r in df.drop("created_at").collect())


def test_bad_workbooks_stay_out_and_failed_runs_leave_no_trace(spark, sf0001, tmp_path, monkeypatch):
    root = str(tmp_path)
    bronze = P.bronze(spark, sf0001)
    failing = Counter((r["source"], r["sheet_idx"], r["row_idx"]) for r in Q.reconcile_totals(bronze).collect())
    n, bad = Counter(), Counter()
    for r in bronze.collect():
        n[r["source"]] += 1
        bad[r["source"]] += None in (r["combustivel"], r["ano"], r["estado"]) or (r["source"], r["sheet_idx"], r["row_idx"]) in failing
    paths = {r[0] for r in P.sheet_rows(spark, sf0001).select("source").union(P.report_files(spark, sf0001).select("path")).collect()}
    limit = sorted(bad[s] / n[s] for s in n)[len(n) // 2]
    want = {s: (n[s], bad[s], n[s] > 0 and bad[s] <= limit * n[s]) for s in paths}

    report = gated.run_gated_refresh(spark, sf0001, root, max_bad=limit)
    assert {r["source"]: tuple(r)[1:] for r in report.collect()} == want
    accepted = [s for s, (_, _, good) in want.items() if good]
    assert 0 < len(accepted) < len(n)
    silver, gold = rows(T.read_layer(Store(spark, root), "silver")), rows(T.read_layer(Store(spark, root), "gold"))
    expected = P.silver(spark, sf0001, keep=["source"]).filter("source IN ('" + "', '".join(accepted) + "')")
    assert silver == rows(expected.select("dataset", *[f"`{c}`" for c in T.COLUMNS["silver"]]))
    assert sum(gold.values()) == 12 * sum(n[s] for s in accepted)

    gated.run_gated_refresh(spark, sf0001, root, max_bad=-1)  # nothing is good enough
    assert rows(T.read_layer(Store(spark, root), "silver")) == silver

    made, write = [], T.write_layer

    def stopping(store, layer, *args, **kwargs):
        made.append(layer)
        if made == ["silver", "gold"]:
            raise RuntimeError("stopped")
        write(store, layer, *args, **kwargs)

    monkeypatch.setattr(T, "write_layer", stopping)
    with pytest.raises(RuntimeError, match="stopped"):
        gated.run_gated_refresh(spark, sf0001, root, max_bad=1)
    assert rows(T.read_layer(Store(spark, root), "silver")) == silver
    assert rows(T.read_layer(Store(spark, root), "gold")) == gold
    gated.run_gated_refresh(spark, sf0001, root, max_bad=1)
    assert made == ["silver", "gold", "gold"]
    assert T.read_layer(Store(spark, root), "silver").count() == sum(n.values())
