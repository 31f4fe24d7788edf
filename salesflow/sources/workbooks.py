"""Spark sources over workbook files: decoded sheet cells, pivot-cache records, inventory.

The input is a DataFrame in the layout of Spark's ``binaryFile`` source
(``path, modificationTime, length, content``), either
``spark.read.format("binaryFile").load(glob)`` or a stored listing of the same
shape.  Each workbook is decoded inside one Python task with
``mapInArrow``; decoding is the only place where data rows cross into
Python, and everything after it (repair, casts, unions) is plain Spark.
The same pass gives the rows of good workbooks and the reasons against the others.
A workbook counts whole or not at all, so its rows wait, packed as Arrow batches,
until its end was read without damage.  For very large workbooks set
``spark.sql.execution.arrow.maxBytesPerBatch`` so that an Arrow batch holds few
files.
"""

from __future__ import annotations

import contextlib
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.datasets import DIESEL, OIL, RAW_CELLS
from salesflow.sources.xlsx import (DAMAGES, NoFuelData, UnreadableWorkbook, is_legacy_xls, iter_cache_records, iter_sheet_rows,
                                   legacy_sheet_rows, open_workbook)

CHUNK_ROWS = 20_000

# kind 'sheet': a worksheet data row, cells rotated as converted;
# kind 'cache': a pivot-cache record, already in month order.
# kind 'rejected': a workbook without rows, with the reason.
DECODED_SCHEMA = (
    "source string, kind string, sheet string, sheet_idx int, row_idx bigint, offset bigint, "
    + ", ".join(f"{c} string" for c in RAW_CELLS) + ", reason string"
)

INVENTORY_SCHEMA = (
    "path string, length bigint, readable boolean, sheet_names array<string>, n_caches int, "
    "oil_rows bigint, diesel_rows bigint, reason string"
)

_ARROW = pa.schema([(name, {"int": pa.int32(), "bigint": pa.int64()}.get(kind, pa.string()))
                    for name, kind in (field.split(" ") for field in DECODED_SCHEMA.split(", "))])
_FUEL_SHEETS = (OIL, DIESEL)


def read_workbook_files(spark: SparkSession, glob: str) -> DataFrame:
    """Workbook files from a location, one row per file, in the ``binaryFile`` layout."""
    return spark.read.format("binaryFile").load(glob)


def fuel_rows(path: str, content: bytes) -> Iterator[list]:
    """Decoded rows of one workbook file; raises :class:`UnreadableWorkbook` at the first damage.

    Sheet rows carry ``offset``, the number of rows extracted from the fuel sheets before theirs in this file
    (the oil sheet is extracted first, whatever the tab order), which is what the rotation counter has reached.
    """
    if is_legacy_xls(content):
        oil = legacy_sheet_rows(content, OIL.sheet)
        try:
            diesel = legacy_sheet_rows(content, DIESEL.sheet)
        except UnreadableWorkbook:
            diesel = []
        for d, rows, offset in ((OIL, oil, 0), (DIESEL, diesel, len(oil))):
            yield from ([path, "sheet", d.sheet, d.sheet_idx, i, offset, *cells, None] for i, cells in enumerate(rows))
        return
    book = open_workbook(content)
    if book.damage:
        raise UnreadableWorkbook(book.damage)
    if book.sheet_part(OIL.sheet) is None and not book.caches:
        raise NoFuelData(f"no {OIL.sheet} sheet and no pivot caches")
    try:
        offset = 0
        for dataset in _FUEL_SHEETS:
            n = 0
            if book.sheet_part(dataset.sheet) is not None:
                for n, cells in enumerate(iter_sheet_rows(book, dataset.sheet), 1):
                    yield [path, "sheet", dataset.sheet, dataset.sheet_idx, n - 1, offset, *cells, None]
            offset += n
        for dataset, index in zip(_FUEL_SHEETS, range(len(book.caches))):
            for i, values in enumerate(iter_cache_records(book, index)):
                yield [path, "cache", None, dataset.sheet_idx, i, 0, *values, None]
    except DAMAGES as exc:
        raise UnreadableWorkbook(f"{type(exc).__name__}: {exc}") from exc


def rejection(exc: UnreadableWorkbook) -> str:
    """Why a workbook gives no rows."""
    return str(exc) if isinstance(exc, NoFuelData) else f"unreadable: {exc}"


def _packed(rows: list[list]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _ARROW)], schema=_ARROW)


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ready: list[list] = []  # rows of small workbooks, which share a batch
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
            waiting, rows = [], []
            try:
                for row in fuel_rows(path, content.as_py()):
                    rows.append(row)
                    if len(rows) == CHUNK_ROWS:
                        waiting.append(_packed(rows))
                        rows = []
            except UnreadableWorkbook as exc:
                waiting, rows = [], [[path, "rejected", *[None] * (len(_ARROW) - 3), rejection(exc)]]
            yield from waiting
            ready += rows
            if len(ready) >= CHUNK_ROWS:
                yield _packed(ready)
                ready = []
    if ready:
        yield _packed(ready)


def decode_workbooks(files: DataFrame) -> DataFrame:
    """All fuel rows of workbook files, sheet rows (rotated) and pivot-cache records, and the rejected files."""
    return files.select("path", "content").mapInArrow(_decode_batches, DECODED_SCHEMA)


def rejections(decoded: DataFrame) -> DataFrame:
    """The files among ``decoded`` that gave no rows, with the reason."""
    return decoded.filter(F.col("kind") == "rejected").select(F.col("source").alias("path"), "reason")


def workbook_sheet_rows(files: DataFrame) -> DataFrame:
    """Raw text cells of the two fuel sheets, in the layout of ``sheet_rows``; nothing repaired."""
    decoded = decode_workbooks(files).filter(F.col("kind") == "sheet")
    return decoded.select("source", "sheet", "sheet_idx", "row_idx", *RAW_CELLS)


def inspect_file(path: str, length: int, content: bytes) -> dict:
    """Inventory entry of one file; ``reason`` says why it gives no bronze rows, if it does not."""
    entry = {"path": path, "length": length, "readable": False, "sheet_names": [], "n_caches": 0,
             "oil_rows": None, "diesel_rows": None, "reason": None}
    if not is_legacy_xls(content):
        try:
            book = open_workbook(content)
        except UnreadableWorkbook as exc:
            return entry | {"reason": rejection(exc)}
        entry |= {"readable": True, "sheet_names": book.sheet_names, "n_caches": len(book.caches)}
    try:
        rows = Counter((r[1], r[3]) for r in fuel_rows(path, content))
    except NoFuelData as exc:
        entry["reason"] = str(exc)
        if book.sheet_part(DIESEL.sheet) is not None:
            with contextlib.suppress(*DAMAGES):
                entry["diesel_rows"] = sum(1 for _ in iter_sheet_rows(book, DIESEL.sheet))
        return entry
    except UnreadableWorkbook as exc:
        return entry | {"reason": rejection(exc)}
    for column, index, dataset in (("oil_rows", 0, OIL), ("diesel_rows", 1, DIESEL)):
        if is_legacy_xls(content) or book.sheet_part(dataset.sheet) is not None:
            entry[column] = rows["sheet", dataset.sheet_idx]
        elif index < len(book.caches):
            entry[column] = rows["cache", dataset.sheet_idx]
    return entry


def _inventory_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        entries = [inspect_file(p, n, bytes(c)) for p, n, c in zip(batch["path"], batch["length"], batch["content"])]
        frame = pd.DataFrame(entries, columns=["path", "length", "readable", "sheet_names", "n_caches",
                                               "oil_rows", "diesel_rows", "reason"])
        frame["length"] = frame["length"].astype("int64")
        frame["n_caches"] = frame["n_caches"].astype("int32")
        for c in ("oil_rows", "diesel_rows"):
            frame[c] = frame[c].astype("Int64")
        yield frame


def workbook_inventory(files: DataFrame) -> DataFrame:
    """One row per file: whether it opens, its sheets and caches, and its fuel row counts."""
    return files.select("path", "length", "content").mapInPandas(_inventory_batches, INVENTORY_SCHEMA)


def rejected_files(files: DataFrame) -> DataFrame:
    """Files that give no bronze rows, with the reason: damaged, or no oil sheet nor caches."""
    return rejections(decode_workbooks(files))
