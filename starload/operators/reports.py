"""Hiring reports over the committed star schema.

Every report starts from the committed hires (one row per id, see
`visibility`). Where a report joins the dimensions, it first aggregates the
hires by department and job id, so the join and the name grouping only see
one row per id pair instead of one row per hire.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions import in_year, name_key, quarter_of, year_of
from starload.operators.visibility import committed_dimension, committed_hires, committed_values

DEFAULT_YEAR = 2021
REPORT_NAMES = ("hires_per_quarter", "departments_above_avg")

# Columns each report reads from the committed hires (see committed_hires).
TIME_DEPT_JOB = ["datetime", "department_id", "job_id"]
TIME_DEPT = ["datetime", "department_id"]


def _quarter_counts(ts: Column) -> list[Column]:
    return [F.count_if(quarter_of(ts) == q).alias(f"Q{q}") for q in (1, 2, 3, 4)]


def year_filter(hires: DataFrame, control: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Committed hires whose UTC hire time lies in `year`."""
    return committed_hires(hires, control).where(in_year(F.col("datetime"), year))


def star_join(
    hires: DataFrame, departments: DataFrame, jobs: DataFrame, control: DataFrame
) -> DataFrame:
    """Committed hires with their department and job names (inner join on both)."""
    deps = committed_dimension(departments, control, "department").withColumnRenamed(
        "id", "department_id"
    )
    jbs = committed_dimension(jobs, control, "job").withColumnRenamed("id", "job_id")
    return (
        committed_hires(hires, control)
        .join(deps, "department_id")
        .join(jbs, "job_id")
        .select("id", "name", "datetime", "department_id", "department", "job_id", "job")
    )


def quarter_pivot(hires: DataFrame, control: DataFrame) -> DataFrame:
    """Hires per department id, job id and year, spread over Q1..Q4 (zero-filled)."""
    h = committed_values(hires, control, TIME_DEPT_JOB).where(F.col("datetime").isNotNull())
    return h.groupBy(
        "department_id", "job_id", year_of(F.col("datetime")).alias("year")
    ).agg(*_quarter_counts(F.col("datetime")))


def group_count(hires: DataFrame, control: DataFrame) -> DataFrame:
    """Hires per department id and year (NULL year for a NULL hire time)."""
    h = committed_values(hires, control, TIME_DEPT)
    return h.groupBy("department_id", year_of(F.col("datetime")).alias("year")).agg(
        F.count(F.lit(1)).alias("hired")
    )


def mean_group_size(hires: DataFrame, control: DataFrame) -> DataFrame:
    """Per year: hiring departments, hires, and the mean hires per hiring department."""
    per_dept = (
        committed_values(hires, control, TIME_DEPT)
        .where(F.col("datetime").isNotNull())
        .groupBy(year_of(F.col("datetime")).alias("year"), "department_id")
        .agg(F.count(F.lit(1)).alias("hired"))
    )
    return per_dept.groupBy("year").agg(
        F.count(F.lit(1)).alias("departments"),
        F.sum("hired").alias("hires"),
        (F.sum("hired") / F.count(F.lit(1))).cast("double").alias("mean_hired"),
    )


def _named_quarters(
    counts: DataFrame, departments: DataFrame, jobs: DataFrame, control: DataFrame, extra: list[str]
) -> DataFrame:
    """Join id-level quarter counts to committed names and merge equal names."""
    deps = committed_dimension(departments, control, "department").withColumnRenamed(
        "id", "department_id"
    )
    jbs = committed_dimension(jobs, control, "job").withColumnRenamed("id", "job_id")
    named = counts.join(deps, "department_id").join(jbs, "job_id")
    return named.groupBy(
        *extra,
        name_key(F.col("department")).alias("_dk"),
        name_key(F.col("job")).alias("_jk"),
    ).agg(
        F.min("department").alias("department"),
        F.min("job").alias("job"),
        *[F.sum(f"Q{q}").alias(f"Q{q}") for q in (1, 2, 3, 4)],
    )


def hires_per_quarter(
    hires: DataFrame,
    departments: DataFrame,
    jobs: DataFrame,
    control: DataFrame,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """A year's hires per department name and job name by calendar quarter.

    Names that differ only by case or accents are one group, labelled by the
    smallest member in binary order; rows are sorted by both names the same way.
    """
    counts = (
        committed_values(hires, control, TIME_DEPT_JOB)
        .where(in_year(F.col("datetime"), year))
        .groupBy("department_id", "job_id")
        .agg(*_quarter_counts(F.col("datetime")))
    )
    grouped = _named_quarters(counts, departments, jobs, control, [])
    return grouped.orderBy("_dk", "_jk").select(
        "department", "job", "Q1", "Q2", "Q3", "Q4"
    )


def hires_per_quarter_by_year(
    hires: DataFrame, departments: DataFrame, jobs: DataFrame, control: DataFrame
) -> DataFrame:
    """`hires_per_quarter` for every calendar year at once."""
    counts = (
        committed_values(hires, control, TIME_DEPT_JOB)
        .where(F.col("datetime").isNotNull())
        .groupBy("department_id", "job_id", year_of(F.col("datetime")).alias("year"))
        .agg(*_quarter_counts(F.col("datetime")))
    )
    grouped = _named_quarters(counts, departments, jobs, control, ["year"])
    return grouped.orderBy("year", "_dk", "_jk").select(
        "year", "department", "job", "Q1", "Q2", "Q3", "Q4"
    )


def _above_mean(per_dept: DataFrame, departments: DataFrame, control: DataFrame) -> DataFrame:
    """Departments hiring strictly more than the mean of their year.

    The mean covers every department id with a hire that year, named or not.
    The comparison is exact: hired * departments > hires.
    """
    means = per_dept.groupBy("year").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("hired").alias("_total")
    )
    above = per_dept.join(means, "year").where(
        F.col("hired") * F.col("_n") > F.col("_total")
    )
    deps = committed_dimension(departments, control, "department").withColumnRenamed(
        "id", "department_id"
    )
    return above.join(deps, "department_id").select(
        "year", F.col("department_id").alias("id"), "department", "hired"
    )


def departments_above_avg(
    hires: DataFrame, departments: DataFrame, control: DataFrame, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Departments whose hires in `year` exceed the mean per hiring department,
    largest first."""
    per_dept = (
        committed_values(hires, control, TIME_DEPT)
        .where(in_year(F.col("datetime"), year))
        .groupBy("department_id")
        .agg(F.count(F.lit(1)).alias("hired"))
        .withColumn("year", F.lit(int(year)))
    )
    return (
        _above_mean(per_dept, departments, control)
        .orderBy(F.desc("hired"), "id")
        .select("id", "department", "hired")
    )


def departments_above_avg_by_year(
    hires: DataFrame, departments: DataFrame, control: DataFrame
) -> DataFrame:
    """`departments_above_avg` for every calendar year at once."""
    per_dept = (
        committed_values(hires, control, TIME_DEPT)
        .where(F.col("datetime").isNotNull())
        .groupBy(year_of(F.col("datetime")).alias("year"), "department_id")
        .agg(F.count(F.lit(1)).alias("hired"))
    )
    return _above_mean(per_dept, departments, control).orderBy(
        "year", F.desc("hired"), "id"
    )


def run_report(
    name: str,
    hires: DataFrame,
    departments: DataFrame,
    jobs: DataFrame,
    control: DataFrame,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Run a named report for a year; an unknown name raises ValueError."""
    if name == "hires_per_quarter":
        return hires_per_quarter(hires, departments, jobs, control, year)
    if name == "departments_above_avg":
        return departments_above_avg(hires, departments, control, year)
    raise ValueError(f"unknown report {name!r}; known reports: {', '.join(REPORT_NAMES)}")


# Cross-check SQL (DuckDB dialect) for the reports above, over the stored tables
# registered as views under their own names. Used by the tests as an oracle.
COMMITTED_CTE = """
WITH ok AS (SELECT batch_id, created_at FROM batch_control WHERE status = 'SUCCESS'),
hires AS (
  SELECT h.id, h.name, h.datetime, h.department_id, h.job_id, h.batch_id
  FROM hired_employees h JOIN ok USING (batch_id)
  QUALIFY row_number() OVER (PARTITION BY h.id ORDER BY ok.created_at, h.batch_id) = 1
),
deps AS (
  SELECT d.id, d.department FROM departments d JOIN ok USING (batch_id)
  QUALIFY row_number() OVER (PARTITION BY d.id ORDER BY ok.created_at, d.batch_id) = 1
),
jbs AS (
  SELECT j.id, j.job FROM jobs j JOIN ok USING (batch_id)
  QUALIFY row_number() OVER (PARTITION BY j.id ORDER BY ok.created_at, j.batch_id) = 1
)
"""

DEDUPE_BY_KEY_SQL = COMMITTED_CTE + "SELECT * FROM hires"

YEAR_FILTER_SQL = (
    COMMITTED_CTE
    + "SELECT * FROM hires WHERE datetime >= TIMESTAMP '2021-01-01' AND datetime < TIMESTAMP '2022-01-01'"
)

STAR_JOIN_SQL = COMMITTED_CTE + """
SELECT h.id, h.name, h.datetime, h.department_id, d.department, h.job_id, j.job
FROM hires h JOIN deps d ON d.id = h.department_id JOIN jbs j ON j.id = h.job_id
"""

QUARTER_PIVOT_SQL = COMMITTED_CTE + """
SELECT department_id, job_id, CAST(year(datetime) AS INTEGER) AS year,
  CAST(count(*) FILTER (WHERE quarter(datetime) = 1) AS BIGINT) AS Q1,
  CAST(count(*) FILTER (WHERE quarter(datetime) = 2) AS BIGINT) AS Q2,
  CAST(count(*) FILTER (WHERE quarter(datetime) = 3) AS BIGINT) AS Q3,
  CAST(count(*) FILTER (WHERE quarter(datetime) = 4) AS BIGINT) AS Q4
FROM hires WHERE datetime IS NOT NULL GROUP BY 1, 2, 3
"""

GROUP_COUNT_SQL = COMMITTED_CTE + """
SELECT department_id, CAST(year(datetime) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS hired
FROM hires GROUP BY 1, 2
"""

MEAN_GROUP_SIZE_SQL = COMMITTED_CTE + """
SELECT year, CAST(count(*) AS BIGINT) AS departments, CAST(sum(n) AS BIGINT) AS hires,
  CAST(sum(n) AS DOUBLE) / count(*) AS mean_hired
FROM (SELECT CAST(year(datetime) AS INTEGER) AS year, department_id, count(*) AS n
      FROM hires WHERE datetime IS NOT NULL GROUP BY 1, 2) GROUP BY year
"""

HIRES_PER_QUARTER_SQL = COMMITTED_CTE + """
SELECT min(d.department) AS department, min(j.job) AS job,
  CAST(count(*) FILTER (WHERE quarter(h.datetime) = 1) AS BIGINT) AS Q1,
  CAST(count(*) FILTER (WHERE quarter(h.datetime) = 2) AS BIGINT) AS Q2,
  CAST(count(*) FILTER (WHERE quarter(h.datetime) = 3) AS BIGINT) AS Q3,
  CAST(count(*) FILTER (WHERE quarter(h.datetime) = 4) AS BIGINT) AS Q4
FROM hires h JOIN deps d ON d.id = h.department_id JOIN jbs j ON j.id = h.job_id
WHERE h.datetime >= TIMESTAMP '2021-01-01' AND h.datetime < TIMESTAMP '2022-01-01'
GROUP BY lower(strip_accents(d.department)), lower(strip_accents(j.job))
ORDER BY lower(strip_accents(min(d.department))), lower(strip_accents(min(j.job)))
"""

HIRES_PER_QUARTER_BY_YEAR_SQL = COMMITTED_CTE + """
SELECT CAST(year(h.datetime) AS INTEGER) AS year, min(d.department) AS department, min(j.job) AS job,
  CAST(count(*) FILTER (WHERE quarter(h.datetime) = 1) AS BIGINT) AS Q1,
  CAST(count(*) FILTER (WHERE quarter(h.datetime) = 2) AS BIGINT) AS Q2,
  CAST(count(*) FILTER (WHERE quarter(h.datetime) = 3) AS BIGINT) AS Q3,
  CAST(count(*) FILTER (WHERE quarter(h.datetime) = 4) AS BIGINT) AS Q4
FROM hires h JOIN deps d ON d.id = h.department_id JOIN jbs j ON j.id = h.job_id
WHERE h.datetime IS NOT NULL
GROUP BY 1, lower(strip_accents(d.department)), lower(strip_accents(j.job))
"""

DEPARTMENTS_ABOVE_AVG_SQL = COMMITTED_CTE + """
, per AS (
  SELECT department_id, count(*) AS hired FROM hires
  WHERE datetime >= TIMESTAMP '2021-01-01' AND datetime < TIMESTAMP '2022-01-01'
  GROUP BY department_id)
SELECT d.id, d.department, CAST(p.hired AS BIGINT) AS hired
FROM per p JOIN deps d ON d.id = p.department_id
WHERE p.hired > (SELECT avg(hired) FROM per)
ORDER BY hired DESC, d.id
"""

DEPARTMENTS_ABOVE_AVG_BY_YEAR_SQL = COMMITTED_CTE + """
, per AS (
  SELECT CAST(year(datetime) AS INTEGER) AS year, department_id, count(*) AS hired FROM hires
  WHERE datetime IS NOT NULL GROUP BY 1, 2),
m AS (SELECT year, avg(hired) AS mean FROM per GROUP BY year)
SELECT p.year, d.id, d.department, CAST(p.hired AS BIGINT) AS hired
FROM per p JOIN m USING (year) JOIN deps d ON d.id = p.department_id
WHERE p.hired > m.mean
"""

# The quarterly report by year over batches committed by the control table
# with the pending status writes applied (latest write per batch wins).
INCREMENTAL_QUARTER_REPORT_SQL = HIRES_PER_QUARTER_BY_YEAR_SQL.replace(
    "WITH ok AS (SELECT batch_id, created_at FROM batch_control WHERE status = 'SUCCESS'),",
    """WITH merged AS (
  SELECT COALESCE(c.batch_id, l.batch_id) AS batch_id, COALESCE(l.status, c.status) AS status,
    COALESCE(c.created_at, l.first_logged) AS created_at
  FROM batch_control c FULL JOIN (
    SELECT batch_id, arg_max(status, event_id) AS status, arg_min(logged_at, event_id) AS first_logged
    FROM batch_log GROUP BY batch_id) l ON c.batch_id = l.batch_id),
ok AS (SELECT batch_id, created_at FROM merged WHERE status = 'SUCCESS'),""",
)
