"""The fixed-width split of a product label such as 'ÓLEO DIESEL (m3)'.

The label ends in a five-character unit suffix ' (xx)'.  The split is by width,
not by pattern, so labels without that suffix are cut anyway; the quality
reports flag those with :func:`is_well_formed_label`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNIT_SUFFIX_WIDTH = 5  # ' (' + two unit characters + ')'

# A label with at least one character before a ' (xx)' unit suffix.
WELL_FORMED_LABEL = r"(?s)^.+ \(..\)\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def product_from_label(c: str | Column) -> Column:
    """Label without its last five characters; '' when it has five or fewer."""
    label = _col(c)
    return F.substr(label, F.lit(1), F.length(label) - F.lit(UNIT_SUFFIX_WIDTH))


def unit_from_label(c: str | Column) -> Column:
    """The two characters before the last one: 'X (m3)' gives 'm3'."""
    return F.substring(_col(c), -3, 2)


def is_well_formed_label(c: str | Column) -> Column:
    """True for a label ending in ' (xx)' with something before it; false for NULL."""
    return F.coalesce(_col(c).rlike(WELL_FORMED_LABEL), F.lit(False))
