"""CSV line fields as column expressions.

A staged line is split at every comma; quotes are not special, so a quoted
comma adds a field. A field that is empty or exactly two double quotes is
NULL. An integer field holds an optional minus sign and ASCII digits within
the 32-bit signed range; anything else (spaces, a plus sign, a decimal point,
letters, overflow) makes the line malformed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer field: optional minus, then ASCII digits only.
INT_TEXT = r"^-?[0-9]+\z"


def split_fields(line: Column) -> Column:
    """All comma-separated parts of a line (limit -1 keeps trailing empties)."""
    return F.split(line, ",", -1)


def field_count(line: Column) -> Column:
    """Number of comma-separated parts. An empty line has one field, and
    stripping surrounding white space cannot change the count."""
    return F.size(split_fields(line))


def field(fields: Column, index: int) -> Column:
    """The 0-based field of a split line, NULL when the line is shorter."""
    return F.get(fields, F.lit(index))


def is_empty_field(text: Column) -> Column:
    return (text == F.lit("")) | (text == F.lit('""'))


def int32_field_ok(text: Column) -> Column:
    """True when the field is NULL-like or a 32-bit decimal integer."""
    return is_empty_field(text) | (text.rlike(INT_TEXT) & text.try_cast("int").isNotNull())


def int32_field(text: Column) -> Column:
    """The integer value of a field, NULL when empty or malformed."""
    return F.when(text.rlike(INT_TEXT), text.try_cast("int"))


def text_field(text: Column) -> Column:
    """A text field as written (no trimming); empty or "" is NULL."""
    return F.when(~is_empty_field(text), text)
