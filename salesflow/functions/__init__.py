"""Column expressions shared by the layer jobs and the reports.

Everything here returns a ``pyspark.sql.Column`` built from built-in Spark
functions, so it stays inside whole-stage code generation.  The one exception
is :func:`normalize_name`, a vectorised pandas UDF for Unicode normalisation,
which Spark SQL has no built-in for; callers apply it to distinct values only.
"""

from salesflow.functions.dates import days_between, month_number, utc_date, year_month
from salesflow.functions.labels import is_well_formed_label, product_from_label, unit_from_label
from salesflow.functions.numbers import NUMBER_PATTERN, is_number_text, parse_number, round_total, truncate_year
from salesflow.functions.text import normalize_name

__all__ = [
    "NUMBER_PATTERN", "days_between", "month_number", "is_number_text", "is_well_formed_label", "normalize_name",
    "parse_number", "product_from_label", "round_total", "truncate_year", "unit_from_label",
    "utc_date", "year_month",
]
