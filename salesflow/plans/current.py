"""The stored current figures: what each office's latest release says, kept up to date release by release.

Three tables of one store belong together and always change in one switch:

- ``release_rows``: the silver rows of every merged release, by year;
- ``current_silver``: those of the latest-published release of each grain, by year;
- ``current_gold``: the same figures by month.

A grain belongs to one year, so a change reads and rewrites only the years that it touches.  Rows that are read
by year are written as they come; only those that a join has scattered are exchanged to bring years together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.datasets import GOLD_COLUMNS, GOLD_SCHEMA, SILVER_SCHEMA
from salesflow.operators import releases as RL
from salesflow.operators.conform import to_silver
from salesflow.operators.keys import join_null_safe
from salesflow.operators.reshape import to_gold
from salesflow.plans import pipeline as P
from salesflow.sources.published import Partition, Store

POSITION = ["source", "sheet_idx", "row_idx"]
ROWS_SCHEMA = ("dataset string, office string, source string, release_id bigint, published_at timestamp, "
               f"sheet_idx int, row_idx bigint, {SILVER_SCHEMA}")
CURRENT_SCHEMA = f"dataset string, office string, source string, release_id bigint, published_at timestamp, {SILVER_SCHEMA}"
GOLD_KEYS = ["dataset", "office", "release_id"]
CURRENT_GOLD_SCHEMA = f"dataset string, office string, release_id bigint, {GOLD_SCHEMA}"
BY_YEAR = ("year",)
#: Folders of one year from which on a merge also brings the year's release rows together again.
MOST_FOLDERS = 24


def _in(years: set[str | None]) -> Callable[[Partition], bool]:
    return lambda partition: partition["year"] in years


def _columns(schema: str) -> list[str]:
    return [f"`{field.split()[0].strip('`')}`" for field in schema.split(", ")]


def release_rows(bronze: DataFrame, releases: DataFrame) -> DataFrame:
    """Bronze rows as silver rows with their place and release; rows without a release are left out."""
    known = bronze.withColumn("dataset", P.dataset_of("sheet_idx")).filter(F.col("dataset").isNotNull())
    return RL.with_releases(to_silver(known, keep=["dataset", *POSITION]), releases).select(*_columns(ROWS_SCHEMA))


def _rewrite_current(store: Store, silver: DataFrame, years: set[str | None], gold: bool = False,
                     rebalance: bool = True) -> None:
    """Replace the ``years`` of the current tables by ``silver``; gold follows if there is such a table."""
    touched = _in(years)
    store.replace("current_silver", silver.select(*_columns(CURRENT_SCHEMA)), BY_YEAR, touched, rebalance=rebalance)
    if gold or "current_gold" in store:
        stored = store.read("current_silver", CURRENT_SCHEMA, touched)
        months = to_gold(stored, carry=GOLD_KEYS).select(*GOLD_KEYS, *GOLD_COLUMNS)
        store.replace("current_gold", months, BY_YEAR, touched, rebalance=False)


def _not_merged(rows: DataFrame, merged: DataFrame) -> DataFrame:
    """The ``rows`` that stand where no merged row stood.

    Only rows of workbooks that are known already are compared by their place; the others need no exchange.
    """
    known = F.broadcast(merged.select("source").distinct())  # one row for each workbook
    again = rows.join(known, "source", "left_semi").join(merged.select(*POSITION), POSITION, "left_anti")
    return rows.join(known, "source", "left_anti").unionByName(again)


def merge_releases(store: Store, rows: DataFrame, batch: tuple[str, int] | None = None, gold: bool = True) -> None:
    """Merge rows of releases (as :func:`release_rows` gives them) into the current tables.

    Rows that stand where a merged row of the same workbook stood are known already, so a release may arrive
    in parts, and merging it again changes nothing.  A ``batch`` of a stream, given as its input and number, is
    taken as it is, copies included, unless the tables hold this batch or a later one of the input.  Without
    ``gold``, a store that has no monthly table gets none.
    """
    if batch and store.merged.get(batch[0], -1) >= batch[1]:
        return
    if not batch and "release_rows" in store:
        rows = _not_merged(rows, store.read("release_rows", ROWS_SCHEMA)).select(*_columns(ROWS_SCHEMA))
    written = store.append("release_rows", rows, BY_YEAR, rebalance=False)
    if written:
        years, version = {p["year"] for p in written}, written[0]["version"]
        fresh = store.read("release_rows", CURRENT_SCHEMA, lambda p: p["version"] == version)
        current = store.read_or_empty("current_silver", CURRENT_SCHEMA, _in(years))
        # Figures of offices without news stay as they are; there is one row for each office and dataset.
        news = F.broadcast(fresh.select("office", "dataset").distinct())
        rivals, others = (current.join(news, ["office", "dataset"], how) for how in ("left_semi", "left_anti"))
        _rewrite_current(store, RL.keep_latest(rivals.unionByName(fresh)).unionByName(others), years, gold)
        _bring_together(store, years)
    if written or batch:
        store.publish(**({batch[0]: batch[1]} if batch else {}))


def _bring_together(store: Store, years: set[str | None]) -> None:
    folders = [p["year"] for p, _ in store.partitions("release_rows")]
    many = {year for year in years if folders.count(year) >= MOST_FOLDERS}
    if many:
        within = _in(many)
        store.replace("release_rows", store.read("release_rows", ROWS_SCHEMA, within), BY_YEAR, within)


def withdraw_releases(store: Store, withdrawn: Iterable[int] | DataFrame) -> DataFrame:
    """Take releases back out of the tables; the figures that they had replaced return.

    ``withdrawn`` has the ids, as numbers or as a table with the column ``release_id``.  Returns the rows of
    the current silver table that change: ``removed`` ones and ``restored`` ones.  Withdrawing releases again
    changes nothing, and merging them again brings the tables back.
    """
    spark = store.spark
    if not isinstance(withdrawn, DataFrame):
        withdrawn = spark.createDataFrame([(i,) for i in withdrawn], "release_id bigint")
    gone = withdrawn.select("release_id").distinct()
    changes_schema = f"change string, {CURRENT_SCHEMA}"
    if "release_rows" not in store:
        return spark.createDataFrame([], changes_schema)
    # Years are few; they decide which partitions are read and written.
    held = store.read("release_rows", ROWS_SCHEMA).join(gone, "release_id", "left_semi")
    years = {None if r[0] is None else str(r[0]) for r in held.select("year").distinct().collect()}
    touched = _in(years)
    if not years:
        return spark.createDataFrame([], changes_schema)
    current = store.read("current_silver", CURRENT_SCHEMA, touched)
    removed = current.join(gone, "release_id", "left_semi").select(*_columns(CURRENT_SCHEMA))
    left = store.read("release_rows", ROWS_SCHEMA, touched).join(gone, "release_id", "left_anti")
    store.replace("release_rows", left.select(*_columns(ROWS_SCHEMA)), BY_YEAR, touched, rebalance=False)
    # Only grains that lose their figures get others; for these the next release counts.
    open_grains = removed.select(*RL.GRAIN).distinct()
    older = join_null_safe(store.read("release_rows", CURRENT_SCHEMA, touched), open_grains, RL.GRAIN, "left_semi")
    changes = removed.select(F.lit("removed").alias("change"), "*").unionByName(
        RL.keep_latest(older).select(F.lit("restored").alias("change"), *_columns(CURRENT_SCHEMA)))
    version = store.replace("withdrawal", changes, ("change",), rebalance=False)
    changes = store.read("withdrawal", changes_schema) if version else spark.createDataFrame([], changes_schema)
    stay = current.join(gone, "release_id", "left_anti").select(*_columns(CURRENT_SCHEMA))
    restored = changes.filter("change = 'restored'").drop("change")
    _rewrite_current(store, stay.unionByName(restored), years, rebalance=False)
    store.publish()
    return changes


def read_current_silver(spark: SparkSession, root: str) -> DataFrame:
    """The current figures; empty before any release has been merged."""
    return Store(spark, root).read_or_empty("current_silver", CURRENT_SCHEMA)


def read_current_gold(spark: SparkSession, root: str) -> DataFrame:
    """The current monthly figures; empty before any release has been merged."""
    return Store(spark, root).read_or_empty("current_gold", CURRENT_GOLD_SCHEMA)
