"""Release-aware views: merge laws, time travel, lineage and partition pruning."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from salesflow.operators import releases as RL
from salesflow.plans import pipeline as P
from salesflow.plans import releases as RP
from salesflow.plans import reports as RQ


def ms(df):
    return Counter(tuple(r) for r in df.collect())


def test_merging_one_release_at_a_time_in_any_order_equals_all_at_once(spark, sf0001):
    rows = RL.with_releases(P.silver(spark, sf0001, keep=["source"]), P.releases(spark, sf0001))
    cols = RL.CURRENT_COLUMNS
    rows = rows.select(*[F.col(f"`{c}`") for c in cols]).cache()
    ids = sorted(r[0] for r in rows.select("release_id").distinct().collect())
    everything = ms(RL.keep_latest(rows))
    for order in (ids, list(reversed(ids))):
        current = rows.limit(0)
        for rid in order:
            current = RL.keep_latest(current.unionByName(rows.filter(F.col("release_id") == rid)))
            current = spark.createDataFrame(current.collect(), rows.schema)
        assert ms(current) == everything
    rows.unpersist()


def test_as_of_after_every_arrival_equals_current_of_received(spark, sf0001):
    rel = P.releases(spark, sf0001)
    late = dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc)
    got = RP.as_of_silver(spark, sf0001, as_of=late)
    received = rel.filter(F.col("received_at").isNotNull())
    want = RL.current_silver(P.silver(spark, sf0001, keep=["source"]), received)
    assert ms(got) == ms(want.select(*[F.col(f"`{c}`") for c in RP.OUTPUT_COLUMNS]))


def test_latest_publication_wins_regardless_of_arrival(spark):
    # Releases and figures made up for the test.
    schema = ("dataset string, office string, source string, release_id bigint, published_at timestamp, "
              "jan double, fev double, mar double, abr double, mai double, jun double, jul double, ago double, "
              "`set` double, `out` double, nov double, dez double, total double, product string, unit string, "
              "year int, uf string, regiao string")
    t1, t2 = dt.datetime(2010, 1, 1), dt.datetime(2011, 1, 1)
    base = [None] * 12 + [None, "GLP", "m3", 2009, None, "R"]
    early = ("oil_fuels", "OF1", "a", 1, t1, *([1.0] + base[1:]))
    later = ("oil_fuels", "OF1", "b", 2, t2, *([2.0] + base[1:]))
    rows = spark.createDataFrame([later, early, early], schema)
    got = RL.keep_latest(rows).collect()
    assert [r.release_id for r in got] == [2]
    tie = ("oil_fuels", "OF1", "c", 3, t2, *([3.0] + base[1:]))
    got = RL.keep_latest(spark.createDataFrame([later, tie, tie], schema)).collect()
    assert sorted(r.release_id for r in got) == [3, 3]


def test_lineage_statuses(spark, sf001):
    lin = {r.source: r for r in RP.release_lineage(spark, sf001).collect()}
    assert all(r.status in ("unannounced", "missing", "rejected", "loaded") for r in lin.values())
    rel = {r.source for r in P.releases(spark, sf001).select("source").collect()}
    assert {s for s, r in lin.items() if r.announced} == rel
    for r in lin.values():
        if r.status == "loaded":
            assert r.bronze_n > 0


def test_period_volume_reads_only_touched_years(spark, sf0001):
    df = RQ.period_volume(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan and "2010" in plan and "2014" in plan
