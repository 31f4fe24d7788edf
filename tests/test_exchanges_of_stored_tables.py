"""Rows that are read by year go back to their tables without another exchange."""

from __future__ import annotations

import pytest

from salesflow.plans import current as C
from salesflow.plans import pipeline as P
from salesflow.plans import releases as RP
from salesflow.plans.incremental import incremental_gold_refresh
from salesflow.sources.published import Store, everything
from salesflow.streaming import jobs as J
from salesflow.streaming.queries import stream_upsert_latest_release


@pytest.fixture
def exchanged(monkeypatch) -> list[str]:
    """Names of the tables whose rows are exchanged before they are written."""
    tables, replace = [], Store.replace

    def noting(store, table, rows, by=(), covers=everything, rebalance=True):
        if by and rebalance:
            tables.append(table)
        return replace(store, table, rows, by, covers, rebalance)
    monkeypatch.setattr(Store, "replace", noting)
    return tables


def test_current_months_are_not_exchanged(spark, sf0001, tmp_path, exchanged):
    merged = C.release_rows(P.bronze(spark, sf0001), P.releases(spark, sf0001))
    C.merge_releases(Store(spark, str(tmp_path)), merged)
    assert exchanged == ["current_silver"]


def test_a_withdrawal_exchanges_no_table(spark, sf0001, tmp_path, exchanged):
    merged = C.release_rows(P.bronze(spark, sf0001), P.releases(spark, sf0001)).checkpoint()
    C.merge_releases(Store(spark, str(tmp_path)), merged)
    exchanged.clear()
    assert C.withdraw_releases(Store(spark, str(tmp_path)), RP.latest_releases(merged)).count() > 0
    assert exchanged == []


def test_refreshed_months_are_not_exchanged(spark, sf0001, exchanged):
    assert incremental_gold_refresh(spark, sf0001, cutoffs=()).count() > 0
    assert "gold" not in exchanged


def test_files_are_merged_before_the_many_sheet_rows(spark, sf0001, monkeypatch):
    inputs, merge = [], J.merge_releases
    monkeypatch.setattr(J, "merge_releases", lambda *args, batch, **more: (inputs.append(batch[0]), merge(*args, batch=batch, **more)))
    assert stream_upsert_latest_release(spark, sf0001).count() > 0
    assert list(dict.fromkeys(inputs)) == ["workbooks", "sheet_rows", "completed"]
