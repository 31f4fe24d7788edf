"""Keep the stored current silver and gold tables up to date with the workbook files that arrive.

Each batch of files is decoded once into bronze and merged from there.  Bronze, the list of rejected files and
the current tables change in one switch, which also notes the number of the batch.  So a batch that is repeated
after a stop is merged once, and the tables end as if the job had never stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from salesflow.datasets import BRONZE_SCHEMA
from salesflow.plans import pipeline as P
from salesflow.plans.current import merge_releases, release_rows
from salesflow.sources.published import Store
from salesflow.sources.workbooks import decode_workbooks, rejections
from salesflow.storage import stage
from salesflow.streaming.engine import run_available

INPUT = "landed_files"


def merge_files(files: DataFrame, number: int, releases: DataFrame, root: str) -> None:
    """Carry one batch of workbook files into bronze and the current tables under ``root``.

    Files that arrived in an earlier batch are left out.  Damaged files are listed in ``rejected_files``
    with the reason.  Rows of a file without a release stay in bronze only.
    """
    store = Store(files.sparkSession, root)
    if store.merged.get(INPUT, -1) >= number:
        return
    fresh = files.join(store.read_or_empty("landed", "path string"), "path", "left_anti")
    decoded = stage(decode_workbooks(fresh), "decoded-workbooks")
    store.append("rejected_files", rejections(decoded))
    version = store.append("bronze", P.bronze_from_decoded(decoded))[0]["version"]
    store.append("landed", fresh.select("path"))
    bronze = store.read("bronze", BRONZE_SCHEMA, lambda p: p["version"] == version)
    merge_releases(store, release_rows(bronze, releases), batch=(INPUT, number))


def refresh_current(stream: DataFrame, releases: DataFrame, root: str, checkpoint: str) -> None:
    """Merge all workbook files that have arrived since the last run, then stop.

    ``stream`` has the layout of Spark's ``binaryFile`` source, with ``path`` as ``releases`` names it in ``source``.
    """
    run_available(stream, lambda batch, number: merge_files(batch, number, releases, root), checkpoint)
