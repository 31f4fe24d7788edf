"""The stored current figures under merges in parts, repeated merges and withdrawals."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from salesflow.operators import releases as RL
from salesflow.plans import current as C
from salesflow.plans import pipeline as P
from salesflow.plans import releases as RP
from salesflow.sources.published import Store


def rows(df):
    return Counter(tuple(r) for r in df.select(sorted(f"`{c}`" for c in df.columns if c != "created_at")).collect())


def test_releases_in_parts_repeated_and_withdrawn(spark, sf0001, tmp_path):
    root, releases = str(tmp_path), P.releases(spark, sf0001)
    merged = C.release_rows(P.bronze(spark, sf0001).distinct(), releases).checkpoint()
    half = F.pmod("row_idx", F.lit(2)) == 0
    current = lambda among: rows(RL.keep_latest(among).select(*C._columns(C.CURRENT_SCHEMA)))
    everything = current(merged)
    for part in (merged.filter(half), merged.filter(~half), merged.filter(half)):
        C.merge_releases(Store(spark, root), part)
    assert Store(spark, root).number == 2  # the third merge changed nothing
    assert rows(C.read_current_silver(spark, root)) == everything
    gold = rows(C.read_current_gold(spark, root))
    assert sum(gold.values()) == 12 * sum(everything.values())

    gone = [r[0] for r in RP.latest_releases(merged).collect()]
    left = merged.filter(~F.col("release_id").isin(gone))
    changes = C.withdraw_releases(Store(spark, root), gone)
    after = current(left)
    assert rows(C.read_current_silver(spark, root)) == after
    assert sum(rows(C.read_current_gold(spark, root)).values()) == 12 * sum(after.values())
    by_change = lambda change: rows(changes.filter(F.col("change") == change).drop("change"))
    assert (by_change("removed"), by_change("restored")) == (everything - after, after - everything)
    assert by_change("removed") and by_change("restored")
    number = Store(spark, root).number
    assert C.withdraw_releases(Store(spark, root), gone).count() == 0 and Store(spark, root).number == number
    C.merge_releases(Store(spark, root), merged)
    assert rows(C.read_current_silver(spark, root)) == everything
    assert rows(C.read_current_gold(spark, root)) == gold


def test_a_merge_rewrites_only_the_years_it_touches(spark, sf0001, tmp_path):
    root = str(tmp_path)
    merged = C.release_rows(P.bronze(spark, sf0001), P.releases(spark, sf0001)).checkpoint()
    C.merge_releases(Store(spark, root), merged, batch=("a", 1))
    before = {p["year"]: p["version"] for p, _ in Store(spark, root).partitions("current_silver")}
    year = next(y for y in before if y)
    C.merge_releases(Store(spark, root), merged.filter(f"year = {year}").limit(3), batch=("b", 1))
    C.merge_releases(Store(spark, root), merged, batch=("a", 1))  # the same batch again
    after = {p["year"]: p["version"] for p, _ in Store(spark, root).partitions("current_silver")}
    assert {y for y in before if before[y] != after[y]} == {year}
