"""Sales totals after every arrival, against the current figures of the releases arrived by then."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from salesflow.datasets import MONTHS
from salesflow.operators.releases import GRAIN, with_releases
from salesflow.plans import pipeline as P
from salesflow.plans import totals
from salesflow.sources.published import Store


@pytest.mark.parametrize("cuts", [(), ("2010-01-01", "2016-06-01")])
def test_totals_follow_every_arrival(spark, sf0001, tmp_path, cuts):
    root = str(tmp_path)
    silver = with_releases(P.silver(spark, sf0001, keep=["source"]), P.releases(spark, sf0001), ("received_at",)).checkpoint()
    batch = F.lit(0)
    for cut in cuts:
        batch += (F.col("received_at") >= cut).cast("int")
    for k in range(len(cuts) + 1):
        count = silver.filter((batch == k) | F.col("received_at").isNull())
        totals.count_arrivals(Store(spark, root), count)
        totals.count_arrivals(Store(spark, root), count)  # counted before: changes nothing
    found = {tuple(r)[:1] + tuple(r)[2:6]: r for r in Store(spark, root).read("total_changes", totals.CHANGES).collect()}

    releases, figures, expected, last = defaultdict(list), {}, {}, {}
    for r in silver.filter("received_at IS NOT NULL").collect():
        releases[r["received_at"], r["release_id"]].append(r)
    for (_, release), rows in sorted(releases.items()):
        own = defaultdict(list)
        for r in rows:
            own[tuple(r[c] for c in GRAIN)].append(r)
        for grain, those in own.items():
            if grain not in figures or (figures[grain][0]["published_at"], figures[grain][0]["release_id"]) < (those[0]["published_at"], release):
                figures[grain] = those
        sums = defaultdict(list)
        for grain, those in figures.items():
            _, dataset, product, unit, _, uf = grain
            sums[dataset, uf, product, unit] += [r[m] for r in those for m in MONTHS if r[m] is not None]
        for line in {(r["dataset"], r["uf"], r["product"], r["unit"]) for r in rows}:
            after = sum(sums[line]) if sums[line] else None
            expected[release, *line] = last.get(line), after
            last[line] = after
    assert set(found) == set(expected)
    for key, (before, after) in expected.items():
        assert (found[key]["before"], found[key]["after"]) == (pytest.approx(before, abs=2e-3), pytest.approx(after, abs=2e-3))
    stored = {tuple(r)[:4]: r["volume"] for r in totals.read_totals(spark, root).collect()}
    assert {k: pytest.approx(v, abs=2e-3) for k, v in last.items()} == stored


def test_an_arrival_reads_no_rows_of_earlier_releases(spark, sf0001, tmp_path):
    store = Store(spark, str(tmp_path))
    silver = with_releases(P.silver(spark, sf0001, keep=["source"]), P.releases(spark, sf0001), ("received_at",)).checkpoint()
    first = silver.filter("received_at IS NOT NULL").select("release_id").first()[0]
    totals.count_arrivals(store, silver.filter(F.col("release_id") != first))
    versions = {p["year"]: p["version"] for p, _ in store.partitions("counted_figures")}
    late = silver.filter(F.col("release_id") == first)
    totals.count_arrivals(store, late)
    now = {p["year"]: p["version"] for p, _ in store.partitions("counted_figures")}
    years = {None if r[0] is None else str(r[0]) for r in late.select("year").distinct().collect()}
    assert {y for y in now if now[y] != versions.get(y)} == years
