"""Dataset descriptions and the column layout of every layer.

A fuel-sales workbook carries two datasets, each in its own sheet: oil
derivatives and diesel by type.  Both share one cell layout: four dimensions
followed by a block of twelve monthly volumes and an annual total.  The block
is handled as a ring of thirteen cells by the rotation repair.
"""

from __future__ import annotations

from dataclasses import dataclass

# Portuguese month abbreviations used as silver column names, January first.
MONTHS = ["jan", "fev", "mar", "abr", "mai", "jun", "jul", "ago", "set", "out", "nov", "dez"]

# Raw cells of a decoded sheet row, in source column order A..Q.
DIMENSION_CELLS = ["combustivel", "ano", "regiao", "estado"]
MONTH_CELLS = [f"vol_{m}" for m in MONTHS]
MEASURE_CELLS = MONTH_CELLS + ["vol_total"]  # the 13-cell ring
RAW_CELLS = DIMENSION_CELLS + MEASURE_CELLS
RING = len(MEASURE_CELLS)

# Cells that must parse as numbers in bronze.
NUMERIC_CELLS = ["ano"] + MEASURE_CELLS

# Columns that place a decoded row inside its workbook.
POSITION = ["source", "sheet_idx", "row_idx"]

# Header of the 17 source columns as they appear in the workbook.
SOURCE_HEADERS = ["COMBUSTÍVEL", "ANO", "REGIÃO", "ESTADO",
                  "Jan", "Fev", "Mar", "Abr", "Mai", "Jun",
                  "Jul", "Ago", "Set", "Out", "Nov", "Dez", "TOTAL"]


@dataclass(frozen=True)
class Dataset:
    """One fuel dataset: where it lives in a workbook and how it is named."""

    name: str          # dataset name used in table names and reports
    sheet: str         # sheet name inside the workbook
    sheet_idx: int     # extraction order within a workbook
    description: str


OIL = Dataset("oil_fuels", "DPCache_m3", 0, "oil-derivative fuel sales by state and product")
DIESEL = Dataset("diesel", "DPCache_m3_2", 1, "diesel sales by state and type")
DATASETS = (OIL, DIESEL)

SHEET_ROWS_SCHEMA = (
    "source string, sheet string, sheet_idx int, row_idx bigint, "
    + ", ".join(f"{c} string" for c in RAW_CELLS)
)

BRONZE_SCHEMA = (
    "source string, sheet_idx int, row_idx bigint, combustivel string, ano double, "
    "regiao string, estado string, "
    + ", ".join(f"{c} double" for c in MEASURE_CELLS)
)

SILVER_COLUMNS = MONTHS + ["total", "product", "unit", "year", "uf", "regiao"]
SILVER_SCHEMA = (
    ", ".join(f"`{m}` double" for m in MONTHS)
    + ", total double, product string, unit string, year int, uf string, regiao string"
)

GOLD_COLUMNS = ["product", "unit", "uf", "volume", "year_month", "created_at", "year"]
GOLD_SCHEMA = (
    "product string, unit string, uf string, volume double, year_month date, "
    "created_at timestamp, year int"
)
