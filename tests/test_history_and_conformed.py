"""Validity periods, conformed monthly sales, substitution and the forecast's past errors."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesflow.datasets import MONTHS
from salesflow.operators import conformed as C
from salesflow.operators import releases as RL
from salesflow.operators.reshape import to_gold
from salesflow.plans import conformed as CP
from salesflow.plans import pipeline as P
from salesflow.plans import releases as RP


def test_history_gives_every_past_state(spark, sf0001):
    history = RP.silver_history(spark, sf0001).cache()
    for year in (2006, 2015, 2100):
        t = dt.datetime(year, 1, 1, tzinfo=dt.timezone.utc)
        then = history.filter((F.col("valid_from") <= F.lit(t)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(t))))
        got = Counter(tuple(r) for r in then.drop("valid_from", "valid_to").collect())
        assert got == Counter(tuple(r) for r in RP.as_of_silver(spark, sf0001, as_of=t).collect())
    history.unpersist()


def test_current_queries_hold_the_latest_figures(spark, sf0001, tmp_path):
    rows = lambda df: Counter(tuple(r) for r in df.drop("created_at").collect())
    want = RL.current_silver(P.silver(spark, sf0001, keep=["source"]), P.releases(spark, sf0001))
    want = want.select(*[f"`{c}`" for c in RP.OUTPUT_COLUMNS])
    assert rows(RP.upsert_current_silver(spark, sf0001)) == rows(want)
    gold = RP.current_gold(spark, sf0001)
    keys = ["dataset", "office", "release_id"]
    assert rows(gold) == rows(to_gold(want, carry=keys).select(gold.columns))


def test_diesel_agreement_of_hand_made_rows(spark):
    def row(dataset, product, uf, jan, fev=None):  # made up for the test
        return (dataset, "w", uf, 2001, product, jan, fev, *[None] * 10)
    schema = "dataset string, source string, uf string, year int, product string, " + ", ".join(f"`{m}` double" for m in MONTHS)
    found = C.diesel_sheet_agreement(spark.createDataFrame([
        row("oil_fuels", "ÓLEO DIESEL", "A", 1.5, 2.0), row("oil_fuels", "ÓLEO DIESEL", "A", 1.0), row("oil_fuels", "GLP", "A", 9.0),
        row("diesel", "S10", "A", 4.0), row("diesel", "S500", "A", None, 0.25), row("diesel", "S10", "B", 3.0),
        row("oil_fuels", "ÓLEO DIESEL", "C", None), row("oil_fuels", "ÓLEO DIESEL", "D", 0.0)], schema)).collect()
    assert {tuple(r)[1:] for r in found} == {("A", 2001, 4.5, 4.25, 0.25), ("B", 2001, None, 3.0, None), ("D", 2001, 0.0, None, None)}


def test_conformed_sales_of_hand_made_rows(spark):
    # Offices and figures made up for the test.
    def row(label, uf, year, office, release, jan):
        return ("oil_fuels", label, uf, year, office, release, dt.datetime(2000 + release, 1, 1), jan, *[None] * 11)
    schema = ("dataset string, label string, uf string, year int, office string, release_id long, "
              "published_at timestamp, " + ", ".join(f"`{m}` double" for m in MONTHS))
    rows = C.with_conformed_names(spark.createDataFrame([
        row("GLP (m3)", "São", 2001, "A", 1, 1.0),  # replaced by the next release
        row("glp  (M3) ", " SÃO", 2001, "A", 2, 2.0),
        row("GLP(m3)", "são", 2001, "B", 1, 4.0),
        row("GLP (ton)", "X", 2001, "A", 1, 8.0), row(None, "X", 2001, "A", 1, 8.0), row("(m3)", "X", 2001, "A", 1, 8.0),
        row("GLP (m3)", " ", 2001, "A", 1, 8.0), row("GLP (m3)", "X", None, "A", 1, 8.0)], schema))
    assert Counter(r.reason for r in rows.collect()) == {
        None: 3, "not in cubic metres": 1, "no label": 1, "no product": 1, "no state": 1, "no year": 1}
    got = C.conformed_monthly_sales(rows.filter("reason IS NULL")).collect()
    assert [tuple(r) for r in got] == [("oil_fuels", "SÃO", "GLP", dt.date(2001, 1, 1), 6.0, 2)]


def test_conformed_queries_run_on_odd_rows(spark, odd_dir):
    sales = CP.conformed_monthly_sales(spark, odd_dir)
    keys = sales.select("dataset", "uf", "product", "year_month")
    assert keys.count() == keys.distinct().count() > 0
    found = CP.fuel_substitution(spark, odd_dir).collect()
    assert all(r.product_a < r.product_b and (r.correlation is None or -1 <= r.correlation <= 1) for r in found)


def test_substitution_matches_numpy(spark):
    rng = np.random.default_rng(5)
    volumes = {p: rng.uniform(1, 9, 36) for p in "AB"} | {"C": np.ones(36)}
    rows = [("U", p, dt.date(2001 + i // 12, i % 12 + 1, 1), float(v)) for p, vs in volumes.items() for i, v in enumerate(vs)]
    got = {(r.product_a, r.product_b): r for r in C.fuel_substitution(
        spark.createDataFrame(rows, "uf string, product string, year_month date, volume double")).collect()}
    change = {p: v[12:] / v[:-12] - 1 for p, v in volumes.items()}
    assert set(got) == {("A", "B"), ("A", "C"), ("B", "C")} and got["A", "B"].months == 24
    assert got["A", "B"].correlation == pytest.approx(np.corrcoef(change["A"], change["B"])[0, 1])
    assert got["A", "C"].correlation is None
