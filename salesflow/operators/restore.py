"""Win back volumes that a load loses because their text is no number."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.datasets import MEASURE_CELLS, MONTH_CELLS, NUMERIC_CELLS
from salesflow.functions import parse_number

TOTAL = len(MONTH_CELLS)


def _with_point(text: Column) -> Column:
    """The number that a text states with one decimal comma."""
    one_comma = F.length(text) - F.length(F.translate(text, ",", "")) == 1
    return F.when(one_comma, parse_number(F.translate(text, ",", ".")))


def restore_volumes(repaired: DataFrame) -> DataFrame:
    """Typed rows from repaired text cells, with unreadable volumes restored where that is certain.

    A text with one decimal comma takes the number it states.  If just one unreadable cell is left in the row
    then, the balance gives it: a month is the total less the other months, the total is the sum of the
    months.  ``restored`` names the cells filled, in column order.  All others are as the usual cast has them.
    """
    # Each step is an array or a struct of its own, so every text is parsed once.
    cell = lambda t: F.struct(t.isNotNull().alias("given"), parse_number(t).alias("plain"), _with_point(t).alias("comma"))
    others = [c for c in repaired.columns if c not in MEASURE_CELLS]
    known = repaired.select(*others, F.transform(F.array(*MEASURE_CELLS), cell).alias("cells"))
    number = lambda c: F.coalesce(c["plain"], c["comma"])
    known = known.select(*others, F.transform("cells", lambda c: F.struct(
        number(c).alias("value"), (c["plain"].isNull() & c["comma"].isNotNull()).alias("restored"),
        (c["given"] & number(c).isNull()).alias("unreadable"))).alias("cells"))
    months = F.filter(F.transform(F.slice("cells", 1, TOTAL), lambda c: c["value"]), lambda v: v.isNotNull())
    known = known.select(
        *others, "cells", F.aggregate(months, F.lit(0.0), lambda a, v: a + v).alias("sum"), (F.size(months) > 0).alias("any"),
        (F.size(F.filter("cells", lambda c: c["unreadable"])) == 1).alias("one"), F.col("cells")[TOTAL]["value"].alias("total"))
    by_balance = lambda i: F.when(i < TOTAL, F.col("total") - F.col("sum")).when(F.col("any"), F.col("sum"))
    filled = F.transform("cells", lambda c, i: F.when(
        F.col("one") & c["unreadable"], F.struct(F.round(by_balance(i), 3).alias("value"), by_balance(i).isNotNull().alias("restored"))
    ).otherwise(F.struct(c["value"].alias("value"), c["restored"].alias("restored"))))
    known = known.select(*others, filled.alias("cells"))
    names = F.array(*map(F.lit, MEASURE_CELLS))
    restored = F.filter(F.transform("cells", lambda c, i: F.when(c["restored"], F.get(names, i))), lambda n: n.isNotNull())
    return known.select(*[parse_number(c).alias(c) if c in NUMERIC_CELLS else c for c in others],
                        *[F.col("cells")[i]["value"].alias(c) for i, c in enumerate(MEASURE_CELLS)], restored.alias("restored"))
