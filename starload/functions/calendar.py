"""Calendar fields of UTC wall-clock timestamps.

Hire times are stored as `timestamp_ntz` holding the UTC wall clock, so
`year` and `quarter` never depend on the session time zone. A year filter is
written as a half-open range so that Parquet scans can skip row groups.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch start as a wall-clock value, for time-zone-free arithmetic.
EPOCH_NTZ = "1970-01-01 00:00:00"


def year_start(year: int) -> Column:
    """Midnight of January 1 of `year`, as a `timestamp_ntz` literal."""
    return F.lit(f"{int(year):04d}-01-01 00:00:00").cast("timestamp_ntz")


def in_year(ts: Column, year: int) -> Column:
    """`ts` lies in the calendar year; NULL never does. Pushes down to Parquet."""
    return (ts >= year_start(year)) & (ts < year_start(int(year) + 1))


def year_of(ts: Column) -> Column:
    return F.year(ts)


def quarter_of(ts: Column) -> Column:
    return F.quarter(ts)


def epoch_micros_utc(ts_ntz: Column) -> Column:
    """Microseconds since the epoch of a UTC wall-clock `timestamp_ntz`."""
    return F.timestamp_diff("MICROSECOND", F.lit(EPOCH_NTZ).cast("timestamp_ntz"), ts_ntz)
