"""The quarterly hires report, maintained by folding in newly committed batches.

State, on shared storage under one folder:

- `pivot/<name>`: hire counts per (year, department_id, job_id) by quarter;
- `folds`: for each version, its pivot and the batches it covers.

A refresh compares the batches that are committed now with the batches the
current version covers. Only ids held by batches that joined or left the set
are recomputed: their old survivors (earliest covered batch) are subtracted
and their new survivors added, so the cost follows the new batches, not the
history. Names are attached when the report is read, so merged names follow
the committed dimension rows. A version becomes current once its `folds` rows
are written. Every refresh writes to a folder of its own, so one that was stopped changes
nothing and is not in the way of the next.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions import quarter_of, year_of
from starload.operators.batches import merge_status
from starload.operators.reports import _named_quarters
from starload.operators.visibility import committed_values
from starload.session import ensure_checkpoint_dir, new_work_dir
from starload.specs import SUCCESS
from starload.tables import read_tables

PIVOT_KEYS = ["year", "department_id", "job_id"]
QUARTERS = ["Q1", "Q2", "Q3", "Q4"]
FOLDS_SCHEMA = "version bigint, batch_id string, pivot string"
PIVOT_SCHEMA = "year int, department_id bigint, job_id bigint, Q1 bigint, Q2 bigint, Q3 bigint, Q4 bigint"


def _current_version(spark: SparkSession, state: str) -> int | None:
    folds = spark.read.schema(FOLDS_SCHEMA).parquet(f"{state}/folds")
    return folds.agg(F.max("version")).first()[0]


def _newest_folds(spark: SparkSession, state: str) -> DataFrame:
    v = _current_version(spark, state)
    folds = spark.read.schema(FOLDS_SCHEMA).parquet(f"{state}/folds")
    return folds.where(F.col("version") == F.lit(v if v is not None else -1))


def covered_batches(spark: SparkSession, state: str) -> DataFrame:
    return _newest_folds(spark, state).where("batch_id is not null").select("batch_id")


def current_pivot(spark: SparkSession, state: str) -> DataFrame:
    row = _newest_folds(spark, state).select("pivot").first()
    if row is None:
        return spark.createDataFrame([], PIVOT_SCHEMA)
    return spark.read.schema(PIVOT_SCHEMA).parquet(f"{state}/pivot/{row[0]}")


def _as_committed(control: DataFrame, batches: DataFrame) -> DataFrame:
    """Control rows of `batches`, all treated as committed."""
    return control.join(batches, "batch_id", "left_semi").select(
        "batch_id", F.lit(SUCCESS).alias("status"), "created_at"
    )


def _counts(hires: DataFrame, control: DataFrame, sign: int) -> DataFrame:
    h = committed_values(hires, control, ["datetime", "department_id", "job_id"]).where(
        F.col("datetime").isNotNull()
    )
    return h.groupBy(year_of(F.col("datetime")).alias("year"), "department_id", "job_id").agg(
        *[(F.count_if(quarter_of(F.col("datetime")) == q) * sign).alias(f"Q{q}") for q in (1, 2, 3, 4)]
    )


def init_state(spark: SparkSession, state: str) -> None:
    spark.createDataFrame([], FOLDS_SCHEMA).write.mode("append").parquet(f"{state}/folds")


def refresh(spark: SparkSession, state: str, hires: DataFrame, control: DataFrame) -> int | None:
    """Bring the stored pivot up to the batches committed in `control`.

    Returns the current version. Batches already covered are never folded twice.
    """
    ensure_checkpoint_dir(spark)
    version = _current_version(spark, state)
    covered = covered_batches(spark, state).checkpoint(eager=True)
    target = control.where(F.col("status") == SUCCESS).select("batch_id").distinct().checkpoint(eager=True)
    changed = target.join(covered, "batch_id", "left_anti").unionByName(
        covered.join(target, "batch_id", "left_anti")
    )
    if changed.isEmpty():
        return version
    if covered.isEmpty() or not covered.join(target, "batch_id", "left_anti").isEmpty():
        # Without earlier batches there is nothing to compare with. Rows of a batch that was
        # undone are gone, so what they added cannot be taken back.
        return _write_version(spark, state, _counts(hires, _as_committed(control, target), 1), target, version)
    touched = hires.join(changed, "batch_id", "left_semi").select("id").distinct()
    rows = hires.join(touched, "id", "left_semi")
    delta = _counts(rows, _as_committed(control, covered), -1).unionByName(
        _counts(rows, _as_committed(control, target), 1)
    )
    merged = (
        current_pivot(spark, state)
        .unionByName(delta)
        .groupBy(*PIVOT_KEYS)
        .agg(*[F.sum(q).cast("bigint").alias(q) for q in QUARTERS])
        .where(F.greatest(*[F.abs(F.col(q)) for q in QUARTERS]) > 0)
    )
    return _write_version(spark, state, merged, target, version)


def _write_version(spark: SparkSession, state: str, pivot: DataFrame, target: DataFrame, version: int | None) -> int:
    following, name = 0 if version is None else version + 1, uuid.uuid4().hex
    pivot.write.parquet(f"{state}/pivot/{name}")
    # A version without batches has one row all the same, which names its pivot.
    folds = spark.createDataFrame([(following, name)], "version bigint, pivot string").join(target, how="left")
    folds.select("version", "batch_id", "pivot").coalesce(1).write.mode("append").parquet(f"{state}/folds")
    return following


def read_report(
    spark: SparkSession, state: str, departments: DataFrame, jobs: DataFrame, control: DataFrame
) -> DataFrame:
    """The stored report with names: one row per year and name group."""
    named = _named_quarters(current_pivot(spark, state), departments, jobs, control, ["year"])
    return named.orderBy("year", "_dk", "_jk").select("year", "department", "job", *QUARTERS)


def run_incremental_quarter_report(spark: SparkSession, folder: str) -> DataFrame:
    """Build the report from the batches committed in the control table, then
    fold in the batches whose status the log changed."""
    t = read_tables(spark, folder)
    state = new_work_dir(spark, "quarter-report")
    init_state(spark, state)
    refresh(spark, state, t.hired_employees, t.batch_control)
    current = merge_status(t.batch_control, t.batch_log)
    refresh(spark, state, t.hired_employees, current)
    return read_report(spark, state, t.departments, t.jobs, current)
