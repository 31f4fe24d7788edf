"""How the filters of a corpus interact: what each removes in every order in which they could be applied.

A document fails some of the filters; which ones is all that matters, so a part of the corpus comes down to
one count for each combination of failures (at most 32 for five filters).  A walk over all subsets of the
filters in Gray-code order toggles one filter at a time.  It keeps, for each combination, how many active
filters it fails, and the survivors of the active subset.  The survivors of every subset are stored, and a
step of any order is the difference between two of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Beyond this many filters their orders are too many to list.
MOST_FILTERS = 7
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

STEPS = ("part string, filter_order string, step int, kept long, removed long, redundant long, "
         "unique_fails long, good_lost long, toxic_lost long, shapley long")


def survivors_of_subsets(failures: np.ndarray, counts: np.ndarray, n_filters: int) -> np.ndarray:
    """What is left under each subset of the filters (a bit mask); row s of the result belongs to subset s.

    ``failures`` has the failed filters of each combination as a bit mask, ``counts`` its rows in columns.
    """
    failed_active = np.zeros(len(failures), np.int64)
    left, subset = counts.sum(0), 0
    states = np.zeros((1 << n_filters, counts.shape[1]), np.int64)
    states[0] = left
    for i in range(1, 1 << n_filters):
        toggled = (i & -i).bit_length() - 1
        subset ^= 1 << toggled
        hit = failures >> toggled & 1 == 1
        if subset >> toggled & 1:
            left = left - counts[hit & (failed_active == 0)].sum(0)
            failed_active[hit] += 1
        else:
            failed_active[hit] -= 1
            left = left + counts[hit & (failed_active == 0)].sum(0)
        states[subset] = left
    return states


def steps_of_orders(states: np.ndarray, names: str) -> Iterator[tuple]:
    """The rows of every order of the filters, from the survivors of every subset."""
    n, everything = len(names), len(states) - 1
    rows = states[:, 0]
    fails = [rows[0] - rows[1 << f] for f in range(n)]
    alone = [rows[everything ^ (1 << f)] - rows[everything] for f in range(n)]
    # A subset stands before a filter in so many orders.
    weight = [factorial(k) * factorial(n - 1 - k) for k in range(n)]
    shapley = [sum(weight[s.bit_count()] * int(rows[s] - rows[s | 1 << f]) for s in range(len(states)) if not s >> f & 1)
               for f in range(n)]
    for order in permutations(range(n)):
        before = 0
        for step, f in enumerate(order, 1):
            after = before | 1 << f
            removed, good, toxic = states[before] - states[after]
            yield ("".join(names[g] for g in order), step, rows[after], removed, fails[f] - removed, alone[f], good, toxic, shapley[f])
            before = after


def _audit(names: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, cells in zip(batch.column("part").to_pylist(), batch.column("cells").to_pylist()):
                table = np.array([[c["failures"], c["n"], c["good"], c["toxic"]] for c in cells], np.int64)
                found = zip(*steps_of_orders(survivors_of_subsets(table[:, 0], table[:, 1:], len(names)), names))
                kinds = [pa.string(), pa.int32(), *[pa.int64()] * 7]
                columns = [pa.array(c, k) for c, k in zip(found, kinds)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part] * len(columns[0]), pa.string()), *columns],
                    ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"])
    return run


def audit_filters(cells: DataFrame, names: str) -> DataFrame:
    """One row for each part, order of the filters and step in it.

    ``cells`` counts documents: ``part``, ``failures`` (bit i is set if the filter with the i-th letter of
    ``names`` fails), ``n`` documents, of which ``good`` and ``toxic`` are known to be so.  Its rows may repeat
    a part's combination.  Every step says how many documents are ``kept`` after it and ``removed`` in it, how
    many fail its filter but were removed before (``redundant``), how many fail no other filter
    (``unique_fails``), how many good and toxic ones it loses, and what its filter removes over all orders
    (``shapley``).  An empty table gives an empty table.
    """
    if not 1 <= len(names) <= MOST_FILTERS:
        raise ValueError(f"between 1 and {MOST_FILTERS} filters")
    sums = cells.groupBy("part", "failures").agg(*(F.sum(c).alias(c) for c in ("n", "good", "toxic")))
    # At most one row for each combination of failures comes together here.
    parts = sums.groupBy("part").agg(F.collect_list(F.struct("failures", "n", "good", "toxic")).alias("cells"))
    return parts.mapInArrow(_audit(names), STEPS)


def _n_removed(text: Column, characters: str) -> Column:
    """How many of ``characters`` are in ``text``."""
    return F.char_length(text) - F.char_length(F.translate(text, characters, ""))


def text_failures(text: Column) -> Column:
    """Which of the filters A to D a text fails, as a bit mask.

    A: under 200 words; B: under half of the words distinct; C: over 3% capitals; D: any of ``#$%&*|``.
    """
    words = F.array_remove(F.split(F.translate(text, "\t\n\x0b\x0c\r", "     "), " "), "")
    # One step after another, or the words would be split again for every use.
    counts = F.transform(F.array(words), lambda w: F.struct(F.size(w).alias("n"), F.size(F.array_distinct(w)).alias("distinct")))[0]
    rules = F.transform(F.array(counts), lambda c: F.when(c["n"] < 200, 1).otherwise(0) + F.when(100 * c["distinct"] < 50 * c["n"], 2).otherwise(0))[0]
    capitals = F.when(100 * _n_removed(text, CAPITALS) > 3 * F.char_length(text), 4).otherwise(0)
    symbols = F.when(reduce(Column.__or__, (F.contains(text, F.lit(c)) for c in "#$%&*|")), 8).otherwise(0)
    return rules + capitals + symbols


COPY = 16


def count_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by ``part`` (their language) and failures of the filters A to D above and E.

    E fails for a text that is the same as one with a smaller ``doc_id`` anywhere in the table.  ``good`` and
    ``toxic`` count the documents that ``labels`` knows as such; labels given twice count once, and any that
    says so decides.  A null text is empty, a null language is the part ''.  Rows that share an id and a text
    don't make each other fail; rows without an id never fail E, nor make others fail.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text_failures(text).alias("failures"),
                       F.unhex(F.sha2(text, 256)).alias("content"))
    known = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("long")).alias("good"),
                                         F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    same = ["content", "part", "failures", "good", "toxic"]
    labelled = rows.join(known, "doc_id", "left").withColumns(
        {c: F.coalesce(c, F.lit(0).cast("long")) for c in ("good", "toxic")})
    # Rows of one text are summed up before they meet, and only the number with the smallest id is remembered.
    by_id = labelled.groupBy("doc_id", *same).agg(F.count("*").alias("n"))
    smallest = F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "n")))
    alike = by_id.groupBy(*same).agg(F.sum("n").alias("n"), smallest.alias("least"),
                                     F.sum(F.when(F.col("doc_id").isNull(), F.col("n")).otherwise(0)).alias("nameless"))
    texts = alike.groupBy("content").agg(F.min("least.doc_id").alias("first"),
                                         F.collect_list(F.struct(*same[1:], "n", "least", "nameless")).alias("alike"))
    each = texts.select("first", F.inline("alike"))
    original = F.col("nameless") + F.when(F.col("least.doc_id") == F.col("first"), F.col("least.n")).otherwise(0)
    split = F.array(F.struct(F.col("failures").alias("failures"), original.alias("n")),
                    F.struct((F.col("failures") + COPY).alias("failures"), (F.col("n") - original).alias("n")))
    cells = each.select("part", "good", "toxic", F.inline(split)).where("n > 0")
    return cells.select("part", "failures", "n", (F.col("good") * F.col("n")).alias("good"), (F.col("toxic") * F.col("n")).alias("toxic"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five filters remove from every language's documents, in every order."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels"))
    return audit_filters(count_failures(docs, labels), "ABCDE")
