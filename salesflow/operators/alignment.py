"""Repair rotated rows of sheets that lost rows on the way.

The usual repair derives a row's shift from its position, so one lost row turns every later row wrongly.  Here
each row says by its own balance which offsets of the rotation would suit it, and the sheet is cut into
stretches of constant offset: the cheapest way to explain all rows, where an unsuitable offset costs 1 for each
row and a change of offset 3.  Dynamic programming finds it, run by run of rows that are suited alike.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.datasets import MEASURE_CELLS, RING
from salesflow.functions import parse_number
from salesflow.operators.quality import candidate_fits
from salesflow.operators.repair import repair_measures, sheet_offsets, shift_for

MISFIT, CHANGE = 1, 3
ROW = ["source", "sheet_idx", "row_idx"]


def cheapest_offsets(suits: np.ndarray, start: int) -> np.ndarray:
    """Offset of every row; bit c of ``suits`` says that offset c suits the row, ``start`` is the offset before.

    Of equally cheap ways, the one that keeps an offset longer is taken, then the one with the smaller offset.
    """
    begins = np.flatnonzero(np.diff(suits, prepend=-1))
    lengths = np.diff(np.append(begins, len(suits)))
    costs = MISFIT * lengths[:, None] * (1 - (suits[begins][:, None] >> np.arange(RING) & 1))
    # What a run and all behind it cost at least, by the offset that the run gets.
    ahead = np.zeros((len(begins) + 1, RING), np.int64)
    for i in range(len(begins) - 1, -1, -1):
        after = ahead[i + 1] if i + 1 < len(begins) else 0 * ahead[i]
        ahead[i] = costs[i] + np.minimum(after, after.min() + CHANGE)
    chosen, now = np.zeros(len(begins), np.int64), start
    for i in range(len(begins)):
        if ahead[i, now] > ahead[i].min() + CHANGE:
            now = int(ahead[i].argmin())
        chosen[i] = now
    return np.repeat(chosen, lengths)


def suitable_offsets(cells: list[Column], row_idx: Column) -> Column:
    """Offsets of the rotation under which the row's total equals its months, as a bit mask."""
    bit = lambda k: F.call_function("shiftleft", F.lit(1), F.pmod(k - 1 - row_idx, F.lit(RING)).cast("int"))
    return F.aggregate(candidate_fits(cells), F.lit(0), lambda mask, k: mask + bit(k))


def _align(sheet: pd.DataFrame) -> pd.DataFrame:
    sheet = sheet.sort_values("row_idx")
    offsets = cheapest_offsets(sheet["suits"].to_numpy(), int(sheet["start"].iloc[0]))
    return sheet[ROW].assign(offset=offsets)


def repair_across_lost_rows(rows: DataFrame) -> DataFrame:
    """Decoded sheet rows with their cells in month order and the ``shift`` that was undone.

    A sheet whose rows all suit the usual offset comes out as from the usual repair.  Rows at one position
    of a sheet are copies and repaired alike.  One sheet (about a million rows at most) is aligned in one
    task, from its positions and masks alone.
    """
    starts = sheet_offsets(rows).select("source", "sheet_idx", F.pmod("offset", F.lit(RING)).cast("int").alias("start"))
    numbers = rows.dropDuplicates(ROW).select(*ROW, *[parse_number(c).alias(c) for c in MEASURE_CELLS])
    suits = numbers.select(*ROW, suitable_offsets([F.col(c) for c in MEASURE_CELLS], F.col("row_idx")).alias("suits"))
    started = suits.join(starts, ["source", "sheet_idx"], "left").fillna(0, ["start"])
    offsets = started.groupBy("source", "sheet_idx").applyInPandas(
        _align, "source string, sheet_idx int, row_idx bigint, offset bigint")
    return repair_measures(rows.join(offsets, ROW).withColumn("shift", shift_for(F.col("offset"), F.col("row_idx"))).drop("offset"))
