"""Hire counts that can be given to outsiders, since no group is small enough to point to a person."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions import quarter_of, year_of
from starload.operators.visibility import committed_values

#: What hires are grouped by, from the finest level to the coarsest.
LEVELS = (("department_id", "job_id", "year", "quarter"), ("department_id", "job_id", "year"), ("department_id", "year"), ("year",), ())
SMALLEST_GROUP = 10


def anonymous_release(hires: DataFrame, control: DataFrame | None, smallest: int = SMALLEST_GROUP) -> DataFrame:
    """Groups of at least `smallest` committed hires, each hire counted once, as finely as it can be.

    A group that is too small at one level joins its neighbours at the next. What is too
    small even as a whole is withheld. Hires are read and counted once; every
    further level adds up the counts of the groups left over. Hires without a time form a
    year of their own.
    """
    rows = committed_values(hires, control, ["datetime", "department_id", "job_id"])
    rows = rows.select("department_id", "job_id", year_of(F.col("datetime")).alias("year"), quarter_of(F.col("datetime")).alias("quarter"))
    left = rows.groupBy(*LEVELS[0]).agg(F.count("*").alias("hires")).checkpoint()
    types, released = dict(left.dtypes), []
    for number, keys in enumerate(LEVELS, start=1):
        groups = left.groupBy(*keys).agg(F.sum("hires").alias("hires")) if number > 1 else left
        columns = [F.col(c) if c in keys else F.lit(None).cast(types[c]).alias(c) for c in LEVELS[0]]
        released.append(groups.where(F.col("hires") >= smallest).select(F.lit(number).alias("level"), *columns, "hires"))
        left = groups.where(F.col("hires") < smallest)
    return reduce(DataFrame.unionByName, released)


ANONYMOUS_RELEASE_SQL = """
WITH hires AS (
  SELECT h.department_id, h.job_id, year(h.datetime)::INT AS y, quarter(h.datetime)::INT AS q
  FROM hired_employees h JOIN batch_control b ON b.batch_id = h.batch_id AND b.status = 'SUCCESS'
  QUALIFY row_number() OVER (PARTITION BY h.id ORDER BY b.created_at, b.batch_id) = 1),
l1 AS (SELECT *, count(*) OVER (PARTITION BY department_id, job_id, y, q) AS n1 FROM hires),
l2 AS (SELECT *, count(*) FILTER (n1 < 10) OVER (PARTITION BY department_id, job_id, y) AS n2 FROM l1),
l3 AS (SELECT *, count(*) FILTER (n1 < 10 AND n2 < 10) OVER (PARTITION BY department_id, y) AS n3 FROM l2),
l4 AS (SELECT *, count(*) FILTER (n1 < 10 AND n2 < 10 AND n3 < 10) OVER (PARTITION BY y) AS n4 FROM l3),
l5 AS (SELECT *, count(*) FILTER (n1 < 10 AND n2 < 10 AND n3 < 10 AND n4 < 10) OVER () AS n5 FROM l4),
levels AS (
  SELECT *, CASE WHEN n1 >= 10 THEN 1 WHEN n2 >= 10 THEN 2 WHEN n3 >= 10 THEN 3 WHEN n4 >= 10 THEN 4 WHEN n5 >= 10 THEN 5 END AS level FROM l5)
SELECT level, CASE WHEN level <= 3 THEN department_id END AS department_id, CASE WHEN level <= 2 THEN job_id END AS job_id,
  CASE WHEN level <= 4 THEN y END AS year, CASE WHEN level = 1 THEN q END AS quarter, count(*) AS hires
FROM levels WHERE level IS NOT NULL GROUP BY ALL
"""
