"""Shared fragments of the reference SQL (DuckDB dialect) that tests compare the queries with."""

from __future__ import annotations

from salesflow.datasets import MEASURE_CELLS, NUMERIC_CELLS
from salesflow.functions.labels import WELL_FORMED_LABEL
from salesflow.functions.numbers import NUMBER_PATTERN


def number(expr: str) -> str:
    """The bronze number rule."""
    return f"TRY_CAST(regexp_extract({expr}, '{NUMBER_PATTERN}', 1) AS DOUBLE)"


def is_number(expr: str) -> str:
    return f"regexp_matches({expr}, '{NUMBER_PATTERN}')"


def well_formed(expr: str) -> str:
    return f"coalesce(regexp_matches({expr}, '{WELL_FORMED_LABEL}'), false)"


def shifted_rows(carry: bool = True) -> str:
    """CTE body: sheet_rows with ``ring`` (the 13 stored cells) and the repair's ``shift``."""
    offset = "CASE WHEN r.sheet_idx = 1 THEN coalesce(o.n, 0) ELSE 0 END" if carry else "0"
    return f"""oil_positions AS (
  SELECT source, count(DISTINCT row_idx) AS n FROM sheet_rows WHERE sheet_idx = 0 GROUP BY source
), shifted AS (
  SELECT r.*, list_value({", ".join(MEASURE_CELLS)}) AS ring, (({offset} + r.row_idx) % 13) + 1 AS shift
  FROM sheet_rows r LEFT JOIN oil_positions o ON o.source = r.source
)"""


def repaired_text_columns() -> str:
    """Select list of the repaired text cells from ``shifted``."""
    return ", ".join(f"ring[((({i} + shift) % 13) + 1)] AS {c}" for i, c in enumerate(MEASURE_CELLS))


def repaired_text(carry: bool = True) -> str:
    """CTE list ending in ``repaired``: sheet_rows with the ring back in month order, as text."""
    return f"""{shifted_rows(carry)}, repaired AS (
  SELECT source, sheet, sheet_idx, row_idx, combustivel, ano, regiao, estado, {repaired_text_columns()}
  FROM shifted
)"""


NUMERIC = NUMERIC_CELLS
