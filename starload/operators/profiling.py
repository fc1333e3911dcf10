"""Profiling and audit reports over the stored tables.

These describe the store itself: row counts per batch status, what each batch
holds, rows left by uncommitted batches, ids stored more than once, hires that
the reports silently drop, names that merge under the report collation, and
approximate profiles (distinct names, load lag quantiles).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions import epoch_micros_utc, name_key, year_of
from starload.operators.visibility import committed_hires, committed_values, known_ids, visible_rows
from starload.specs import SUCCESS

# Base-2 logarithm of the buckets of the distinct-name sketch; 14 gives errors below 1%.
SKETCH_BITS = 14
# Accuracy of the lag quantile sketch: rank error is at most hires / accuracy.
LAG_QUANTILE_ACCURACY = 10000
LAG_QUANTILES = [0.5, 0.9, 0.99]
MICROS_PER_DAY = 86_400_000_000


def _stored(departments: DataFrame, jobs: DataFrame, hires: DataFrame) -> list[tuple[str, DataFrame]]:
    return [("departments", departments), ("jobs", jobs), ("hired_employees", hires)]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def row_counts(
    departments: DataFrame, jobs: DataFrame, hires: DataFrame, control: DataFrame
) -> DataFrame:
    """Rows and distinct ids per stored table and status of the row's batch
    (NULL status when the batch has no control row)."""
    status = control.select("batch_id", "status")
    parts = [
        df.select("id", "batch_id")
        .join(status, "batch_id", "left")
        .groupBy("status")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("distinct_ids"))
        .select(F.lit(name).alias("table_name"), "status", "rows", "distinct_ids")
        for name, df in _stored(departments, jobs, hires)
    ]
    return _union(parts)


def batch_inventory(
    departments: DataFrame, jobs: DataFrame, hires: DataFrame, control: DataFrame
) -> DataFrame:
    """Per batch id (in control or in any table): status, created_at and rows held per table."""
    tagged = _union(
        [df.select("batch_id", F.lit(name).alias("_t")) for name, df in _stored(departments, jobs, hires)]
    )
    counts = tagged.groupBy("batch_id").agg(
        F.count_if(F.col("_t") == "departments").alias("departments"),
        F.count_if(F.col("_t") == "jobs").alias("jobs"),
        F.count_if(F.col("_t") == "hired_employees").alias("hires"),
    )
    out = control.select("batch_id", "status", "created_at").join(counts, "batch_id", "full")
    return out.select(
        "batch_id",
        "status",
        "created_at",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("departments", "jobs", "hires")],
    )


def stale_batch_rows(
    departments: DataFrame, jobs: DataFrame, hires: DataFrame, control: DataFrame
) -> DataFrame:
    """Rows of batches that are not committed (or have no control row), per table
    and batch; `retried` counts those whose id also has a committed row."""
    status = control.select("batch_id", "status")
    parts = []
    for name, df in _stored(departments, jobs, hires):
        stale = (
            df.select("id", "batch_id")
            .join(status, "batch_id", "left")
            .where(F.col("status").isNull() | (F.col("status") != SUCCESS))
        )
        # Only ids of stale rows matter: cut the committed ids down first.
        committed = (
            known_ids(df, control)
            .join(stale.select("id").distinct(), "id", "left_semi")
            .withColumn("_committed", F.lit(True))
        )
        parts.append(
            stale.join(committed, "id", "left")
            .groupBy("batch_id", "status")
            .agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_if(F.col("_committed").isNotNull()).alias("retried"),
            )
            .select(F.lit(name).alias("table_name"), "batch_id", "status", "rows", "retried")
        )
    return _union(parts)


def id_reuse_conflicts(hires: DataFrame, control: DataFrame) -> DataFrame:
    """Hire ids stored in two or more batches: how many batches, how many
    committed, and whether the copies disagree (NULLs equal each other)."""
    values = F.struct("name", "datetime", "department_id", "job_id")
    per_batch = hires.groupBy("id", "batch_id").agg(
        F.min(values).alias("lo"), F.max(values).alias("hi")
    )
    status = control.select("batch_id", "status")
    per_id = (
        per_batch.join(status, "batch_id", "left")
        .groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("batches"),
            F.count_if(F.col("status") == SUCCESS).alias("committed"),
            F.min("lo").alias("lo"),
            F.max("hi").alias("hi"),
        )
        .where(F.col("batches") >= 2)
    )
    return per_id.select("id", "batches", "committed", (~F.col("lo").eqNullSafe(F.col("hi"))).alias("differs"))


def orphan_references(
    hires: DataFrame, departments: DataFrame, jobs: DataFrame, control: DataFrame
) -> DataFrame:
    """Committed hires whose department or job has no committed row."""
    deps = known_ids(departments, control).select(F.col("id").alias("department_id"), F.lit(True).alias("_d"))
    jbs = known_ids(jobs, control).select(F.col("id").alias("job_id"), F.lit(True).alias("_j"))
    h = (
        committed_values(hires, control, ["department_id", "job_id"])
        .select("id", "department_id", "job_id")
        .join(deps, "department_id", "left")
        .join(jbs, "job_id", "left")
    )
    missing = (
        F.when(F.col("_d").isNull() & F.col("_j").isNull(), "both")
        .when(F.col("_d").isNull(), "department")
        .when(F.col("_j").isNull(), "job")
    )
    return h.select("id", "department_id", "job_id", missing.alias("missing")).where(
        F.col("missing").isNotNull()
    )


def name_collation_groups(departments: DataFrame, jobs: DataFrame, control: DataFrame) -> DataFrame:
    """Names that two or more ids share once case and accents are ignored."""
    parts = []
    for name, df, col in (("departments", departments, "department"), ("jobs", jobs, "job")):
        parts.append(
            visible_rows(df, control)
            .where(F.col(col).isNotNull())
            .groupBy(name_key(F.col(col)).alias("_k"))
            .agg(
                F.min(col).alias("label"),
                F.count_distinct("id").alias("ids"),
                F.count_distinct(col).alias("variants"),
            )
            .where(F.col("ids") >= 2)
            .select(F.lit(name).alias("table_name"), "label", "ids", "variants")
        )
    return _union(parts)


def approx_distinct_names(hires: DataFrame, control: DataFrame) -> DataFrame:
    """Per department and year: exact hires and an estimate of distinct names.

    Each group keeps one HyperLogLog sketch, which combines before the shuffle.
    Missing names are not counted.
    """
    hashed = F.when(F.col("name").isNotNull(), F.xxhash64("name"))
    return (
        committed_values(hires, control, ["name", "datetime", "department_id"])
        .groupBy("department_id", year_of(F.col("datetime")).alias("year"))
        .agg(F.count(F.lit(1)).alias("hires"), F.hll_sketch_estimate(F.hll_sketch_agg(hashed, SKETCH_BITS)).alias("names"))
    )


def approx_hire_lag_quantiles(hires: DataFrame, control: DataFrame) -> DataFrame:
    """Per hire year: hires and the 0.5 / 0.9 / 0.99 quantiles of the lag (days)
    between the hire time and the creation of the batch that stored it."""
    h = committed_hires(hires, control, keep_created_at=True, columns=["datetime"]).where(
        F.col("datetime").isNotNull()
    )
    lag = (F.unix_micros("created_at") - epoch_micros_utc(F.col("datetime"))) / F.lit(MICROS_PER_DAY)
    q = (
        h.select(year_of(F.col("datetime")).alias("year"), lag.cast("double").alias("lag"))
        .groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("hires"),
            F.percentile_approx("lag", LAG_QUANTILES, LAG_QUANTILE_ACCURACY).alias("_q"),
        )
    )
    return q.select(
        "year",
        "hires",
        F.col("_q")[0].alias("lag_p50_days"),
        F.col("_q")[1].alias("lag_p90_days"),
        F.col("_q")[2].alias("lag_p99_days"),
    )


# Cross-check SQL (DuckDB dialect) for the exact reports above.
ROW_COUNTS_SQL = """
SELECT t.table_name, c.status, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT t.id) AS BIGINT) AS distinct_ids
FROM (SELECT 'departments' AS table_name, id, batch_id FROM departments
      UNION ALL SELECT 'jobs', id, batch_id FROM jobs
      UNION ALL SELECT 'hired_employees', id, batch_id FROM hired_employees) t
LEFT JOIN batch_control c USING (batch_id)
GROUP BY 1, 2
"""

BATCH_INVENTORY_SQL = """
WITH t AS (SELECT 'd' AS t, batch_id FROM departments UNION ALL SELECT 'j', batch_id FROM jobs
           UNION ALL SELECT 'h', batch_id FROM hired_employees),
ids AS (SELECT batch_id FROM batch_control UNION SELECT batch_id FROM t)
SELECT ids.batch_id, c.status, c.created_at,
  CAST((SELECT count(*) FROM t WHERE t.batch_id = ids.batch_id AND t.t = 'd') AS BIGINT) AS departments,
  CAST((SELECT count(*) FROM t WHERE t.batch_id = ids.batch_id AND t.t = 'j') AS BIGINT) AS jobs,
  CAST((SELECT count(*) FROM t WHERE t.batch_id = ids.batch_id AND t.t = 'h') AS BIGINT) AS hires
FROM ids LEFT JOIN batch_control c USING (batch_id)
"""

STALE_BATCH_ROWS_SQL = """
WITH ok AS (SELECT batch_id FROM batch_control WHERE status = 'SUCCESS'),
t AS (SELECT 'departments' AS table_name, id, batch_id FROM departments
      UNION ALL SELECT 'jobs', id, batch_id FROM jobs
      UNION ALL SELECT 'hired_employees', id, batch_id FROM hired_employees),
committed AS (SELECT DISTINCT table_name, id FROM t JOIN ok USING (batch_id))
SELECT t.table_name, t.batch_id, c.status, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE EXISTS (SELECT 1 FROM committed k WHERE k.table_name = t.table_name AND k.id = t.id)) AS BIGINT) AS retried
FROM t LEFT JOIN batch_control c USING (batch_id)
WHERE c.status IS NULL OR c.status <> 'SUCCESS'
GROUP BY 1, 2, 3
"""

ID_REUSE_CONFLICTS_SQL = """
SELECT h.id, CAST(count(DISTINCT h.batch_id) AS BIGINT) AS batches,
  CAST(count(DISTINCT CASE WHEN c.status = 'SUCCESS' THEN h.batch_id END) AS BIGINT) AS committed,
  count(DISTINCT (h.name, h.datetime, h.department_id, h.job_id)) > 1 AS differs
FROM hired_employees h LEFT JOIN batch_control c USING (batch_id)
GROUP BY h.id HAVING count(DISTINCT h.batch_id) >= 2
"""

ORPHAN_REFERENCES_SQL = """
WITH ok AS (SELECT batch_id, created_at FROM batch_control WHERE status = 'SUCCESS'),
hires AS (
  SELECT h.* FROM hired_employees h JOIN ok USING (batch_id)
  QUALIFY row_number() OVER (PARTITION BY h.id ORDER BY ok.created_at, h.batch_id) = 1),
d AS (SELECT DISTINCT id FROM departments JOIN ok USING (batch_id)),
j AS (SELECT DISTINCT id FROM jobs JOIN ok USING (batch_id))
SELECT id, department_id, job_id,
  CASE WHEN department_id NOT IN (SELECT id FROM d) AND job_id NOT IN (SELECT id FROM j) THEN 'both'
       WHEN department_id NOT IN (SELECT id FROM d) THEN 'department' ELSE 'job' END AS missing
FROM hires
WHERE department_id NOT IN (SELECT id FROM d) OR job_id NOT IN (SELECT id FROM j)
"""

NAME_COLLATION_GROUPS_SQL = """
WITH ok AS (SELECT batch_id FROM batch_control WHERE status = 'SUCCESS'),
n AS (SELECT 'departments' AS table_name, id, department AS name FROM departments JOIN ok USING (batch_id)
      UNION ALL SELECT 'jobs', id, job FROM jobs JOIN ok USING (batch_id))
SELECT table_name, min(name) AS label, CAST(count(DISTINCT id) AS BIGINT) AS ids,
  CAST(count(DISTINCT name) AS BIGINT) AS variants
FROM n WHERE name IS NOT NULL
GROUP BY table_name, lower(strip_accents(name))
HAVING count(DISTINCT id) >= 2
"""
