"""Properties of the repair and the unpivot on generated rows (Hypothesis)."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salesflow.datasets import MEASURE_CELLS, MONTHS, SHEET_ROWS_SCHEMA
from salesflow.operators.reshape import to_gold
from salesflow.plans import pipeline as P

cell = st.one_of(st.none(), st.integers(-10_000, 10_000).map(lambda v: f"{v / 8}"))
ring = st.lists(cell, min_size=13, max_size=13)
# A workbook: its oil and diesel sheets, each a list of clean measure rings (made up for the test).
workbook = st.tuples(st.lists(ring, min_size=0, max_size=30), st.lists(ring, min_size=0, max_size=15))


def stored(clean, shift):
    """What conversion leaves: raw[j] = clean[(j - shift) mod 13]."""
    return [clean[(j - shift) % 13] for j in range(13)]


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(books=st.lists(workbook, min_size=1, max_size=3), parts=st.integers(1, 7))
def test_repair_inverts_the_shift_in_any_partitioning(spark, books, parts):
    rows, expected = [], {}
    for b, (oil, diesel) in enumerate(books):
        for idx, sheet, offset in ((0, oil, 0), (1, diesel, len(oil))):
            for i, clean in enumerate(sheet):
                name = "DPCache_m3" if idx == 0 else "DPCache_m3_2"
                raw = stored(clean, ((offset + i) % 13) + 1)
                rows.append((f"wb{b}", name, idx, i, "GLP (m3)", "2001", "R", "S", *raw))
                expected[(f"wb{b}", idx, i)] = clean
    df = spark.createDataFrame(rows, SHEET_ROWS_SCHEMA).repartition(parts)
    out = P.repaired_sheet_rows(df).select("source", "sheet_idx", "row_idx", *MEASURE_CELLS)
    assert {(r[0], r[1], r[2]): list(r[3:]) for r in out.collect()} == expected


month = st.one_of(st.none(), st.integers(-1000, 1000).map(lambda v: v / 16))


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(silver_rows=st.lists(st.tuples(st.lists(month, min_size=12, max_size=12),
                                      st.one_of(st.none(), st.integers(-5, 10_005))), max_size=20))
def test_unpivot_keeps_twelve_rows_and_the_volume(spark, silver_rows):
    schema = ", ".join(f"`{m}` double" for m in MONTHS) + ", product string, unit string, uf string, year int"
    data = [(*months, "P", "m3", "U", year) for months, year in silver_rows]
    gold = to_gold(spark.createDataFrame(data, schema))
    assert gold.count() == 12 * len(data)
    total = sum(v for months, _ in silver_rows for v in months if v is not None)
    got = gold.agg(F.sum("volume")).first()[0] or 0.0
    assert got == total
    valid = [y for _, y in silver_rows if y is not None and 1000 <= y <= 9999]
    assert gold.filter(F.col("year_month").isNotNull()).count() == 12 * len(valid)


number_text = st.text(alphabet="0123456789+-.eE ,\t\nxdfNaIny", max_size=12)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(texts=st.lists(number_text, min_size=50, max_size=200))
def test_number_rule_equals_its_pattern(spark, texts):
    """The cheap number check agrees with the decimal-number pattern it implements."""
    import re

    from salesflow.functions import NUMBER_PATTERN, parse_number

    def by_pattern(t):
        m = re.fullmatch(NUMBER_PATTERN.replace(r"\s", r"[ \t\n\x0b\f\r]"), t)
        return float(m.group(1)) if m else None

    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_number("t")).collect()]
    assert got == [by_pattern(t) for t in texts]
