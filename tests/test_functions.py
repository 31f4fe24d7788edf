"""Scalar rules: label split, number casts, rounding and month dates."""

from __future__ import annotations

import datetime as dt

import pytest

from salesflow.functions import (is_well_formed_label, parse_number, product_from_label, round_total,
                                 truncate_year, unit_from_label, year_month)
from salesflow.functions.text import normalize_text


@pytest.mark.parametrize("label,product,unit,ok", [
    ("ÓLEO DIESEL (m3)", "ÓLEO DIESEL", "m3", True),
    ("GLP(m3)", "GL", "m3", False),
    ("GLP (ton)", "GLP ", "on", False),
    ("GLP (kg) ", "GLP ", "g)", False),
    ("QUEROSENE", "QUER", "EN", False),
    ("(m3)", "", "m3", False),
    (" (m3)", "", "m3", False),
    ("X (m3)", "X", "m3", True),
    (None, None, None, False),
])
def test_label_split(spark, label, product, unit, ok):
    row = spark.createDataFrame([(label,)], "l string").select(
        product_from_label("l"), unit_from_label("l"), is_well_formed_label("l")).first()
    assert tuple(row) == (product, unit, ok)


@pytest.mark.parametrize("text,value", [
    ("2000.0", 2000.0), (" 1.5 ", 1.5), ("1,5", None), ("", None), ("-", None), ("abc", None),
    ("2e3", 2000.0), ("-12.25", -12.25), ("+.5", 0.5), ("1.", 1.0), ("ano 2016", None),
    ("NaN", None), ("Infinity", None), ("1d", None), (None, None), ("\t7\n", 7.0),
])
def test_number_rule(spark, text, value):
    assert spark.createDataFrame([(text,)], "t string").select(parse_number("t")).first()[0] == value


@pytest.mark.parametrize("ano,year", [
    (2000.0, 2000), (2000.7, 2000), (-0.5, 0), (float("nan"), None), (1e12, None), (None, None),
])
def test_year_truncation(spark, ano, year):
    assert spark.createDataFrame([(ano,)], "a double").select(truncate_year("a")).first()[0] == year


def test_total_rounding_half_away_from_zero(spark):
    df = spark.createDataFrame([(0.0625,), (-0.0625,), (1234.5675,)], "t double")
    assert [r[0] for r in df.select(round_total("t")).collect()] == [0.063, -0.063, 1234.568]


def test_year_month(spark):
    df = spark.createDataFrame([(2020, 2), (None, 1), (99, 3), (10000, 1), (2020, None)], "y int, m int")
    got = [r[0] for r in df.select(year_month("y", "m")).collect()]
    assert got == [dt.date(2020, 2, 1), None, None, None, None]


def test_normalize_text():
    decomposed = "SÃO VENÂNCIO "
    assert normalize_text(decomposed) == "SÃO VENÂNCIO"
    assert normalize_text("  Costa Do Sol") == "COSTA DO SOL"
    assert normalize_text("straße") == "STRASSE"
    assert normalize_text(None) is None


def test_month_number(spark):
    from salesflow.functions import month_number
    df = spark.createDataFrame([("jan",), ("set",), ("dez",), ("Jan",), ("xyz",), (None,)], "m string")
    assert [r[0] for r in df.select(month_number("m")).collect()] == [1, 9, 12, None, None, None]
