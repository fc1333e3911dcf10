"""How department and job names compare in reports.

Names that differ only by case or accents are one name (white space still
counts). Spark's ICU collation `UNICODE_CI_AI` gives that comparison; groups
are labelled with their smallest member in plain binary order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NAME_COLLATION = "UNICODE_CI_AI"


def name_key(name: Column) -> Column:
    """A grouping and sorting key that ignores case and accents."""
    return F.collate(name, NAME_COLLATION)
