"""Parsing of numeric cell text and the numeric conversions of silver."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with '.' as separator, optional sign and exponent, with
# surrounding white space allowed.  Group 1 is the number itself.
NUMBER_PATTERN = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# White space removed around a number: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"
# The only characters a decimal number with sign and exponent can hold.
NUMBER_CHARS = "0123456789+-.eE"


def parse_number(c: str | Column) -> Column:
    """Text to double under the bronze rule; anything else, such as '', '-' or '1,5', is NULL.

    Equivalent to matching :data:`NUMBER_PATTERN` and casting, but cheaper:
    after trimming white space, text made only of digits, signs, '.' and 'e'
    is cast with ``try_cast``, which accepts exactly the well-formed decimals
    among such strings and gives NULL for the rest (and never raises,
    whatever the session's ANSI setting).  Words such as 'NaN' or 'Infinity'
    and type suffixes never pass the character check.
    """
    text = F.btrim(_col(c), F.lit(WHITE_SPACE))
    only_number_chars = F.translate(text, NUMBER_CHARS, "") == F.lit("")
    return F.when(only_number_chars, text.try_cast("double"))


def is_number_text(c: str | Column) -> Column:
    """True when the text is a decimal number under the bronze rule; false for NULL."""
    return parse_number(c).isNotNull()


def truncate_year(c: str | Column) -> Column:
    """Double year to int, truncating toward zero; NaN or values outside int give NULL."""
    return _col(c).try_cast("int")


def round_total(c: str | Column) -> Column:
    """Annual total rounded half away from zero to 3 decimals (months are not rounded)."""
    return F.round(_col(c), 3)
