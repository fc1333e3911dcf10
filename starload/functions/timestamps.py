"""Hire time text to a UTC wall-clock timestamp.

Accepted text is `yyyy-MM-dd'T'HH:mm:ss` with zero-padded fields that form a
real date and time, followed by `Z`, `+HH`, `-HH`, `+HHMM` or `-HHMM`. The
result is the same instant as a UTC wall clock (`timestamp_ntz`). Any other
text (an offset with a colon, no offset, a space instead of `T`, unpadded
fields, month 13) gives NULL. The arithmetic never consults the session time
zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIMESTAMP_PATTERN = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})"
    r"(Z|([+-])([0-9]{2})([0-9]{2})?)\z"
)

# Largest offset the parser accepts, in minutes (18 hours).
MAX_OFFSET_MINUTES = 18 * 60


def _int_at(text: Column, pos: int, length: int) -> Column:
    """Digits at a fixed 1-based position (the pattern already checked them)."""
    return F.substring(text, pos, length).try_cast("int")


def parse_utc_timestamp(text: Column) -> Column:
    """Parse hire time text into a UTC `timestamp_ntz`, NULL when it does not parse.

    One regular-expression test checks the shape; the fields then sit at fixed
    positions, so they are read with cheap substrings.
    """
    local = F.try_make_timestamp_ntz(
        _int_at(text, 1, 4),
        _int_at(text, 6, 2),
        _int_at(text, 9, 2),
        _int_at(text, 12, 2),
        _int_at(text, 15, 2),
        _int_at(text, 18, 2),
    )
    zone = F.substring(text, 20, 5)
    # "Z" has no digits, and a failed cast costs more than all the rest.
    off_hours = F.coalesce(F.when(F.length(zone) >= 3, _int_at(zone, 2, 2)), F.lit(0))
    off_minutes = F.coalesce(F.when(F.length(zone) == 5, _int_at(zone, 4, 2)), F.lit(0))
    sign = F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset = sign * (off_hours * 60 + off_minutes)
    valid = (
        text.rlike(TIMESTAMP_PATTERN)
        & local.isNotNull()
        & (_int_at(text, 18, 2) < 60)
        & (off_minutes < 60)
        & (off_hours * 60 + off_minutes <= MAX_OFFSET_MINUTES)
    )
    return F.when(valid, F.timestamp_add("MINUTE", -offset, local))
