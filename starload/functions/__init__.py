"""Column expressions: CSV fields, timestamps, calendar and name collation.

All of them are built from Spark's own functions, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from starload.functions.calendar import (
    epoch_micros_utc,
    in_year,
    quarter_of,
    year_of,
    year_start,
)
from starload.functions.collation import NAME_COLLATION, name_key
from starload.functions.fields import (
    field,
    field_count,
    int32_field,
    int32_field_ok,
    is_empty_field,
    split_fields,
    text_field,
)
from starload.functions.timestamps import TIMESTAMP_PATTERN, parse_utc_timestamp

__all__ = [
    "NAME_COLLATION",
    "TIMESTAMP_PATTERN",
    "epoch_micros_utc",
    "field",
    "field_count",
    "in_year",
    "int32_field",
    "int32_field_ok",
    "is_empty_field",
    "name_key",
    "parse_utc_timestamp",
    "quarter_of",
    "split_fields",
    "text_field",
    "year_of",
    "year_start",
]
