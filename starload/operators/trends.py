"""How hiring develops: monthly trend, forecast, and when published counts changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.functions import quarter_of, year_of
from starload.operators.reports import COMMITTED_CTE, TIME_DEPT, TIME_DEPT_JOB
from starload.operators.visibility import committed_dimension, committed_hires, committed_values, earliest_batch_rows


def monthly_hires(hires: DataFrame, control: DataFrame) -> DataFrame:
    """Committed hires per department id and month (its first day); hires without a time are left out."""
    timed = committed_values(hires, control, TIME_DEPT).where("datetime is not null")
    return timed.groupBy("department_id", F.trunc(F.col("datetime").cast("date"), "month").alias("month")).agg(
        F.count("*").alias("hired")
    )


def hiring_trend(hires: DataFrame, departments: DataFrame, control: DataFrame) -> DataFrame:
    """Every department's hires month by month, with a rolling year and the same month a year earlier.

    All departments cover the same months, from the first to the last with a hire
    anywhere. `last_12_months` is NULL in the first 11 of them, `year_earlier` in the
    first 12. Departments are told apart by id, not by name.
    """
    named = committed_dimension(departments, control, "department").withColumnRenamed("id", "department_id")
    hired = monthly_hires(hires, control).join(named, "department_id")
    span = hired.agg(F.sequence(F.min("month"), F.max("month"), F.expr("interval 1 month")).alias("months")).scalar()
    grid = hired.groupBy("department_id").agg(F.min("department").alias("department")).withColumn("month", F.explode(span))
    filled = grid.join(hired.drop("department"), ["department_id", "month"], "left").withColumn("hired", F.coalesce("hired", F.lit(0)))
    months = Window.partitionBy("department_id").orderBy("month")
    return filled.select(
        "department_id", "department", "month", "hired",
        F.when(F.row_number().over(months) >= 12, F.sum("hired").over(months.rowsBetween(-11, 0))).alias("last_12_months"),
        F.lag("hired", 12).over(months).alias("year_earlier"),
    )


def hiring_forecast(hires: DataFrame, control: DataFrame) -> DataFrame:
    """Each department's monthly hires in the last full year, forecast from the years before, next to what happened.

    The last full year is the latest with a hire in each of its twelve months. A
    single month of a single department is mostly chance, so the forecast takes the
    level from the department (its hires in the year before) and the season from the
    whole company (each month's part of that year's hires).
    """
    monthly = monthly_hires(hires, control).withColumn("year", F.year("month"))
    full = monthly.groupBy("year").agg(F.count_distinct("month").alias("months")).where("months = 12")
    dated = monthly.withColumn("target", full.agg(F.max("year")).scalar())
    before = dated.where("year < target")
    level = before.groupBy("department_id", "target").agg(F.sum(F.when(F.col("year") == F.col("target") - 1, F.col("hired")).otherwise(0)).alias("level"))
    grid = level.withColumn("number", F.explode(F.sequence(F.lit(1), F.lit(12)))).withColumn("month", F.make_date("target", "number", F.lit(1)))
    season = before.where("year = target - 1").groupBy(F.month("month").alias("number")).agg(F.sum("hired").alias("in_month"))
    season = season.withColumn("part", F.col("in_month") / F.sum("in_month").over(Window.partitionBy(F.lit(0)))).select("number", "part")
    actual = dated.where("year = target").select("department_id", "month", F.col("hired").alias("actual"))
    return grid.join(season, "number", "left").join(actual, ["department_id", "month"], "left").select(
        "department_id", "month", F.coalesce("actual", F.lit(0)).alias("actual"),
        F.coalesce(F.col("level") * F.col("part"), F.lit(0.0)).alias("forecast"),
    )


def report_restatements(hires: DataFrame, departments: DataFrame, jobs: DataFrame, control: DataFrame) -> DataFrame:
    """Which committed batch changed the published hires of which quarter, and by how much.

    Reports show a hire once its department and job are stored too, so it enters
    them with the latest of three batches: its own and the first ones that hold its
    department and its job. Hires are counted per combination before these are
    looked up.
    """
    counted = (
        committed_hires(hires, control, keep_created_at=True, columns=TIME_DEPT_JOB)
        .where("datetime is not null")
        .groupBy(
            "department_id", "job_id", F.struct("created_at", "batch_id").alias("own"),
            year_of(F.col("datetime")).alias("year"), quarter_of(F.col("datetime")).cast("int").alias("quarter"),
        )
        .agg(F.count("*").alias("hired"))
    )
    for table, key, name in ((departments, "department_id", "with_department"), (jobs, "job_id", "with_job")):
        first = earliest_batch_rows(table, control, ["id"], keep_created_at=True)
        counted = counted.join(first.select(F.col("id").alias(key), F.struct("created_at", "batch_id").alias(name)), key)
    entered = counted.groupBy(F.greatest("own", "with_department", "with_job").alias("batch"), "year", "quarter").agg(
        F.sum("hired").alias("added")
    )
    so_far = Window.partitionBy("year", "quarter").orderBy("batch").rowsBetween(Window.unboundedPreceding, 0)
    return entered.select("batch.batch_id", "year", "quarter", "added", F.sum("added").over(so_far).alias("total"))


def hire_history(hires: DataFrame, control: DataFrame, sent: DataFrame) -> DataFrame:
    """Every version of each hire record: the stored one, then what staged lines said later.

    `sent` has typed hire lines with `staged_at`. A record equal to the one before it
    is no new version; a return to older values is. Lines without an id are left out.
    The stored row comes first whatever its date, so `valid_from` may step back once.
    """
    values = ["name", "datetime", "department_id", "job_id"]
    stored = committed_hires(hires, control, keep_created_at=True).select(
        "id", *values, F.col("created_at").alias("valid_from"), F.lit(0).alias("sent"), F.lit("").alias("file_path"), F.lit(0).alias("line_no")
    )
    lines = sent.select(
        F.col("id").cast("bigint"), "name", "datetime", F.col("department_id").cast("bigint"), F.col("job_id").cast("bigint"),
        F.col("staged_at").alias("valid_from"), F.lit(1).alias("sent"), "file_path", "line_no",
    )
    in_order = Window.partitionBy("id").orderBy("sent", "valid_from", "file_path", "line_no")
    record = F.struct(*values)
    changed = stored.unionByName(lines).where("id is not null").withColumn("same", record.eqNullSafe(F.lag(record).over(in_order)))
    return changed.where(~F.col("same")).select(
        "id", F.row_number().over(in_order).alias("version"), *values, "valid_from", F.lead("valid_from").over(in_order).alias("valid_to")
    )


# The same results in DuckDB's SQL, over the stored tables as views.
HIRING_TREND_SQL = COMMITTED_CTE + """
, timed AS (
  SELECT d.id, d.department, CAST(date_trunc('month', h.datetime) AS DATE) AS month
  FROM hires h JOIN deps d ON d.id = h.department_id WHERE h.datetime IS NOT NULL),
months AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM timed),
filled AS (
  SELECT g.id, g.department, m.month, (SELECT count(*) FROM timed t WHERE t.id = g.id AND t.month = m.month) AS hired
  FROM (SELECT DISTINCT id, department FROM timed) g CROSS JOIN months m)
SELECT id AS department_id, department, month, CAST(hired AS BIGINT) AS hired,
  CAST(CASE WHEN row_number() OVER w >= 12 THEN sum(hired) OVER (PARTITION BY id ORDER BY month ROWS 11 PRECEDING) END AS BIGINT) AS last_12_months,
  CAST(lag(hired, 12) OVER w AS BIGINT) AS year_earlier
FROM filled WINDOW w AS (PARTITION BY id ORDER BY month)
"""

REPORT_RESTATEMENTS_SQL = COMMITTED_CTE + """
, places AS (SELECT batch_id, row_number() OVER (ORDER BY created_at, batch_id) AS place FROM ok),
first_dep AS (SELECT id, min(place) AS place FROM departments JOIN places USING (batch_id) GROUP BY id),
first_job AS (SELECT id, min(place) AS place FROM jobs JOIN places USING (batch_id) GROUP BY id),
entered AS (
  SELECT greatest(p.place, d.place, j.place) AS place, CAST(year(h.datetime) AS INTEGER) AS year,
    CAST(quarter(h.datetime) AS INTEGER) AS quarter, count(*) AS added
  FROM hires h JOIN places p USING (batch_id) JOIN first_dep d ON d.id = h.department_id JOIN first_job j ON j.id = h.job_id
  WHERE h.datetime IS NOT NULL GROUP BY 1, 2, 3)
SELECT p.batch_id, year, quarter, CAST(added AS BIGINT) AS added,
  CAST(sum(added) OVER (PARTITION BY year, quarter ORDER BY place) AS BIGINT) AS total
FROM entered JOIN places p USING (place)
"""
