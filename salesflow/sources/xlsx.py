"""Reading Office Open XML (.xlsx) workbook packages without an Excel library.

A workbook is a zip package.  ``xl/workbook.xml`` lists the sheets in tab
order and the pivot caches in workbook order; ``xl/_rels/workbook.xml.rels``
maps their relationship ids to part names.  Worksheet cells hold numbers as
stored text, shared-string indexes (``t="s"``) or inline strings
(``t="inlineStr"``); empty cells are omitted.  A pivot cache definition lists
the fields and their shared items, and its records part holds one ``<r>`` per
record with positional ``x`` (shared item index), ``n`` (number), ``s``
(string), ``b``, ``d``, ``e`` and ``m`` (missing) values.

These helpers work on the bytes of one file; the Spark side lives in
:mod:`salesflow.sources.workbooks`, which runs them one file per task.
"""

from __future__ import annotations

import io
import posixpath
import zipfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from xml.etree import ElementTree as ET

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

WORKBOOK_PART = "xl/workbook.xml"
N_CELLS = 17  # columns A..Q of a fuel sheet


def _tag(local: str) -> str:
    return f"{{{MAIN_NS}}}{local}"


class UnreadableWorkbook(Exception):
    """The bytes are not a workbook package."""


class NoFuelData(UnreadableWorkbook):
    """A workbook without the sheets and caches that fuel rows come from."""


#: What reading a damaged package, part or cell can raise.
DAMAGES = (zipfile.BadZipFile, zlib.error, ET.ParseError, LookupError, ValueError, EOFError, OSError, NotImplementedError)


# First bytes of an OLE2 compound file: the container of legacy binary .xls workbooks.
OLE2_MAGIC = bytes.fromhex("D0CF11E0A1B11AE1")


def is_legacy_xls(content: bytes) -> bool:
    return content[:8] == OLE2_MAGIC


def legacy_sheet_rows(content: bytes, sheet_name: str, width: int = N_CELLS) -> list[list[str | None]]:
    """Data rows of a sheet of a legacy .xls workbook, as text; needs the optional ``xlrd`` package.

    Raises :class:`UnreadableWorkbook` when ``xlrd`` is missing or the sheet is absent.
    """
    try:
        import pandas as pd
        import xlrd  # optional: only legacy .xls workbooks need it
    except ImportError as exc:
        raise UnreadableWorkbook("legacy .xls workbook: install xlrd to read it") from exc
    try:
        frame = pd.read_excel(io.BytesIO(content), sheet_name=sheet_name, header=0, dtype=str, engine="xlrd")
    except (ValueError, xlrd.XLRDError) as exc:
        raise UnreadableWorkbook(f"legacy .xls workbook: {exc}") from exc
    frame = frame.iloc[:, :width]
    return [[None if pd.isna(v) else str(v) for v in row] + [None] * (width - len(row))
            for row in frame.itertuples(index=False)]


@dataclass
class Workbook:
    """Parts of an opened workbook package."""

    package: zipfile.ZipFile
    sheets: list[tuple[str, str]] = field(default_factory=list)   # (name, part) in tab order
    caches: list[tuple[str, str | None]] = field(default_factory=list)  # (definition, records) in order
    damage: str | None = None  # what is wrong with the list of parts
    _shared: list[str] | None = None

    @property
    def sheet_names(self) -> list[str]:
        return [name for name, _ in self.sheets]

    def sheet_part(self, name: str) -> str | None:
        for sheet_name, part in self.sheets:
            if sheet_name == name:
                return part
        return None

    def shared_strings(self) -> list[str]:
        if self._shared is None:
            self._shared = read_shared_strings(self.package)
        return self._shared


def _resolve(base_dir: str, target: str) -> str:
    if target.startswith("/"):
        return target.lstrip("/")
    return posixpath.normpath(posixpath.join(base_dir, target))


def _relationships(package: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Relationship id to resolved part name for ``part``; empty when it has none."""
    base_dir, name = posixpath.split(part)
    rels_part = posixpath.join(base_dir, "_rels", name + ".rels")
    try:
        root = ET.fromstring(package.read(rels_part))
    except KeyError:
        return {}
    return {
        rel.get("Id"): _resolve(base_dir, rel.get("Target", ""))
        for rel in root.iter(f"{{{PKG_REL_NS}}}Relationship")
    }


def open_workbook(content: bytes) -> Workbook:
    """Open a package and list its sheets and pivot caches; raises :class:`UnreadableWorkbook`.

    A package that opens but has a damaged list of parts is returned with ``damage`` set.
    """
    try:
        package = zipfile.ZipFile(io.BytesIO(content))
        root = ET.fromstring(package.read(WORKBOOK_PART))
    except DAMAGES as exc:
        raise UnreadableWorkbook(f"{type(exc).__name__}: {exc}") from exc
    book = Workbook(package)
    try:
        rels = _relationships(package, WORKBOOK_PART)
    except DAMAGES as exc:
        rels, book.damage = {}, f"{type(exc).__name__}: {exc}"
    sheets = root.find(_tag("sheets"))
    for sheet in (sheets if sheets is not None else []):
        part = rels.get(sheet.get(f"{{{REL_NS}}}id"))
        book.sheets.append((sheet.get("name", ""), part))
    caches = root.find(_tag("pivotCaches"))
    for cache in (caches if caches is not None else []):
        definition = rels.get(cache.get(f"{{{REL_NS}}}id"))
        records = None
        if definition is not None:
            try:
                records = next(iter(_relationships(package, definition).values()), None)
            except DAMAGES as exc:
                book.damage = f"{type(exc).__name__}: {exc}"
        book.caches.append((definition, records))
    return book


def _text_of(element: ET.Element) -> str:
    """Concatenated ``<t>`` text of a string item, skipping phonetic runs."""
    parts = []
    for child in element:
        if child.tag == _tag("t"):
            parts.append(child.text or "")
        elif child.tag == _tag("r"):
            for t in child.iter(_tag("t")):
                parts.append(t.text or "")
    return "".join(parts)


def read_shared_strings(package: zipfile.ZipFile) -> list[str]:
    try:
        data = package.open("xl/sharedStrings.xml")
    except KeyError:
        return []
    out = []
    with data:
        for _, element in ET.iterparse(data):
            if element.tag == _tag("si"):
                out.append(_text_of(element))
                element.clear()
    return out


def column_index(ref: str) -> int:
    """0-based column of a cell reference such as 'Q12'."""
    n = 0
    for ch in ref:
        if "A" <= ch <= "Z":
            n = n * 26 + (ord(ch) - 64)
        elif "a" <= ch <= "z":
            n = n * 26 + (ord(ch) - 96)
        else:
            break
    return n - 1


def _cell_text(cell: ET.Element, shared: list[str]) -> str | None:
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        inline = cell.find(_tag("is"))
        return _text_of(inline) if inline is not None else None
    value = cell.find(_tag("v"))
    if value is None or value.text is None:
        return None
    if kind == "s":
        return shared[int(value.text)]
    return value.text


def iter_sheet_rows(book: Workbook, sheet_name: str, width: int = N_CELLS) -> Iterator[list[str | None]]:
    """Data rows of a sheet after its header row, each as ``width`` cell texts (None if omitted)."""
    part = book.sheet_part(sheet_name)
    if part is None:
        return
    shared = book.shared_strings()
    header_seen = False
    with book.package.open(part) as data:
        for _, element in ET.iterparse(data):
            if element.tag != _tag("row"):
                continue
            if not header_seen:
                header_seen = True
                element.clear()
                continue
            cells: list[str | None] = [None] * width
            position = 0
            for cell in element.iter(_tag("c")):
                ref = cell.get("r")
                position = column_index(ref) if ref else position
                if 0 <= position < width:
                    cells[position] = _cell_text(cell, shared)
                position += 1
            element.clear()
            yield cells


def _item_value(item: ET.Element) -> str | None:
    local = item.tag.rsplit("}", 1)[-1]
    if local == "m":
        return None
    return item.get("v")


def _cache_shared_items(book: Workbook, definition: str) -> list[list[str | None]]:
    root = ET.fromstring(book.package.read(definition))
    fields = []
    for cache_field in root.iter(_tag("cacheField")):
        items = cache_field.find(_tag("sharedItems"))
        fields.append([_item_value(i) for i in items] if items is not None else [])
    return fields


def iter_cache_records(book: Workbook, index: int, width: int = N_CELLS) -> Iterator[list[str | None]]:
    """Records of the ``index``-th pivot cache as ``width`` value texts (None when missing)."""
    definition, records = book.caches[index]
    if definition is None or records is None:
        return
    shared = _cache_shared_items(book, definition)
    with book.package.open(records) as data:
        for _, element in ET.iterparse(data):
            if element.tag != _tag("r"):
                continue
            values: list[str | None] = [None] * width
            for position, item in enumerate(element):
                if position >= width:
                    break
                local = item.tag.rsplit("}", 1)[-1]
                if local == "x":
                    items = shared[position] if position < len(shared) else []
                    k = int(item.get("v", "-1"))
                    values[position] = items[k] if 0 <= k < len(items) else None
                else:
                    values[position] = _item_value(item)
            element.clear()
            yield values
