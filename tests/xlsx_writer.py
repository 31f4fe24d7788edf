"""A minimal .xlsx package writer for tests: sheets, shared and inline strings, pivot caches.

The packages follow the published Office Open XML layout closely enough for
the reader under test; they are made up for the tests.
"""

from __future__ import annotations

import io
import zipfile
from xml.sax.saxutils import escape

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def col_letter(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def _cell(ref: str, value, shared: list[str], inline: bool) -> str:
    if value is None:
        return ""
    if isinstance(value, (int, float)):
        return f'<c r="{ref}"><v>{value}</v></c>'
    if inline:
        return f'<c r="{ref}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
    if value not in shared:
        shared.append(value)
    return f'<c r="{ref}" t="s"><v>{shared.index(value)}</v></c>'


def sheet_xml(rows: list[list], shared: list[str], inline_every: int = 3) -> str:
    body = []
    for r, row in enumerate(rows, start=1):
        cells = "".join(_cell(f"{col_letter(c)}{r}", v, shared, inline=(c + r) % inline_every == 0)
                        for c, v in enumerate(row))
        body.append(f'<row r="{r}">{cells}</row>')
    return f'<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="{MAIN}"><sheetData>{"".join(body)}</sheetData></worksheet>'


def _cache_value(value, items: list | None) -> str:
    if value is None:
        return "<m/>"
    if items is not None:
        return f'<x v="{items.index(value)}"/>'
    if isinstance(value, (int, float)):
        return f'<n v="{value}"/>'
    return f'<s v="{escape(value)}"/>'


def cache_parts(records: list[list], shared_fields=(0, 2, 3)) -> tuple[str, str]:
    fields = []
    items_of = {}
    for f in range(17):
        if f in shared_fields:
            items = []
            for rec in records:
                if rec[f] is not None and rec[f] not in items:
                    items.append(rec[f])
            items_of[f] = items
            inner = "".join(f'<s v="{escape(v)}"/>' for v in items)
            fields.append(f'<cacheField name="F{f}"><sharedItems count="{len(items)}">{inner}</sharedItems></cacheField>')
        else:
            fields.append(f'<cacheField name="F{f}"><sharedItems containsNumber="1"/></cacheField>')
    definition = (f'<?xml version="1.0" encoding="UTF-8"?><pivotCacheDefinition xmlns="{MAIN}" xmlns:r="{REL}" '
                  f'r:id="rId1" recordCount="{len(records)}"><cacheFields count="17">{"".join(fields)}</cacheFields>'
                  f'</pivotCacheDefinition>')
    recs = "".join("<r>" + "".join(_cache_value(v, items_of.get(f)) for f, v in enumerate(rec)) + "</r>"
                   for rec in records)
    records_xml = f'<?xml version="1.0" encoding="UTF-8"?><pivotCacheRecords xmlns="{MAIN}" count="{len(records)}">{recs}</pivotCacheRecords>'
    return definition, records_xml


def workbook(sheets: list[tuple[str, list[list]]], caches: list[list[list]] = ()) -> bytes:
    """Bytes of an .xlsx package with the given sheets (name, rows incl. header) and pivot caches."""
    shared: list[str] = []
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        rels = []
        sheet_entries = []
        for i, (name, rows) in enumerate(sheets, start=1):
            z.writestr(f"xl/worksheets/sheet{i}.xml", sheet_xml(rows, shared))
            rels.append(f'<Relationship Id="rId{i}" Type="{REL}/worksheet" Target="worksheets/sheet{i}.xml"/>')
            sheet_entries.append(f'<sheet name="{escape(name)}" sheetId="{i}" r:id="rId{i}"/>')
        cache_entries = []
        for j, records in enumerate(caches, start=1):
            rid = len(sheets) + j
            definition, records_xml = cache_parts(records)
            z.writestr(f"xl/pivotCache/pivotCacheDefinition{j}.xml", definition)
            z.writestr(f"xl/pivotCache/pivotCacheRecords{j}.xml", records_xml)
            z.writestr(f"xl/pivotCache/_rels/pivotCacheDefinition{j}.xml.rels",
                       f'<?xml version="1.0" encoding="UTF-8"?><Relationships xmlns="{PKG}"><Relationship Id="rId1" '
                       f'Type="{REL}/pivotCacheRecords" Target="pivotCacheRecords{j}.xml"/></Relationships>')
            rels.append(f'<Relationship Id="rId{rid}" Type="{REL}/pivotCacheDefinition" '
                        f'Target="pivotCache/pivotCacheDefinition{j}.xml"/>')
            cache_entries.append(f'<pivotCache cacheId="{j}" r:id="rId{rid}"/>')
        sst = "".join(f"<si><t>{escape(s)}</t></si>" for s in shared)
        z.writestr("xl/sharedStrings.xml",
                   f'<?xml version="1.0" encoding="UTF-8"?><sst xmlns="{MAIN}" count="{len(shared)}">{sst}</sst>')
        caches_xml = f"<pivotCaches>{''.join(cache_entries)}</pivotCaches>" if cache_entries else ""
        z.writestr("xl/workbook.xml",
                   f'<?xml version="1.0" encoding="UTF-8"?><workbook xmlns="{MAIN}" xmlns:r="{REL}">'
                   f'<sheets>{"".join(sheet_entries)}</sheets>{caches_xml}</workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   f'<?xml version="1.0" encoding="UTF-8"?><Relationships xmlns="{PKG}">{"".join(rels)}</Relationships>')
    return buf.getvalue()
