"""Jobs that write: each copies the store folder into a fresh store database
under the session's shared working folder, runs there, and returns what it
reads back. The source folder is never changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators import dimension_merge
from starload.operators.batches import purge_closure
from starload.operators.staging import known_keys
from starload.plans import loading, maintenance
from starload.session import ensure_checkpoint_dir, new_work_dir
from starload.sources.export import ExportTarget, export_committed
from starload.specs import FAILED, LOAD_ORDER
from starload.store import Store
from starload.tables import HiringTables, read_table, read_tables, table_path

def copy_store(spark: SparkSession, folder: str, with_log: bool = False) -> tuple[Store, HiringTables]:
    """A fresh store holding the folder's tables. With `with_log`, the pending
    status writes come along; otherwise the control table alone decides."""
    t = read_tables(spark, folder)
    store = Store.copy_of(
        spark,
        t.departments,
        t.jobs,
        t.hired_employees,
        t.batch_control,
        new_work_dir(spark, "store"),
        log=t.batch_log if with_log else None,
    )
    return store, t


def run_load_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome of loading each staged drop alone into the store as given."""
    return _trial_loads(spark, folder)[1]


def _trial_loads(spark: SparkSession, folder: str) -> tuple[Store, DataFrame]:
    t = read_tables(spark, folder)
    trials = Store.create(spark, new_work_dir(spark, "trials"))
    stored = known_keys(t.departments, t.jobs, t.hired_employees, t.batch_control)
    return trials, loading.load_each_alone(trials, stored, t.landing_lines)


def run_load_all_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Load every staged drop in drop-name order, each seeing the earlier ones."""
    store, t = copy_store(spark, folder)
    return loading.load_all_drops(store, t.landing_lines)


def run_rescue_failed_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Add the good lines of every staged drop and set the faulty ones aside."""
    store, t = copy_store(spark, folder)
    return loading.rescue_drops(store, t.landing_lines, store.name("set_aside_lines"))


def run_merge_duplicate_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Write the tables with equal names merged, and the ids merged away, to a fresh folder; return those ids."""
    t = read_tables(spark, folder)
    ensure_checkpoint_dir(spark)
    return merge_dimensions(t, new_work_dir(spark, "merged"))


def merge_dimensions(t: HiringTables, target: str) -> DataFrame:
    """Write merged departments, jobs and hires under `target`, with the mapping of old to kept ids."""
    spark, control = t.batch_control.sparkSession, t.batch_control
    kept = {}
    for name, dimension, column in (("departments", t.departments, "department"), ("jobs", t.jobs, "job")):
        kept[name] = dimension_merge.kept_ids(dimension, control, column).checkpoint(eager=True)
        dimension_merge.merged_dimension(kept[name], column).write.parquet(table_path(target, name))
    dimension_merge.moved_hires(t.hired_employees, control, kept["departments"], kept["jobs"]).write.parquet(table_path(target, "hired_employees"))
    away = [dimension_merge.merged_away(kept[n], t.hired_employees, control, n, c) for n, c in (("departments", "department_id"), ("jobs", "job_id"))]
    away[0].unionByName(away[1]).write.parquet(table_path(target, "merged_ids"))
    return read_table(spark, target, "merged_ids")


def run_run_history(spark: SparkSession, folder: str) -> DataFrame:
    """Load every drop (each alone), then read the run results back."""
    return _trial_loads(spark, folder)[0].run_results().select("batch_id", "drop", "status", "errors", "inserted")


def run_batch_status_upsert(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    rows = [spark.createDataFrame([], s.stored_schema) for s in LOAD_ORDER]  # statuses need none
    store = Store.copy_of(spark, *rows, t.batch_control, new_work_dir(spark, "store"), log=t.batch_log)
    return maintenance.apply_status_log(store)


def run_batch_rollback(spark: SparkSession, folder: str) -> DataFrame:
    store, _ = copy_store(spark, folder)
    return maintenance.rollback_batch(store)


def run_recover_interrupted_batches(spark: SparkSession, folder: str) -> DataFrame:
    store, _ = copy_store(spark, folder, with_log=True)
    return maintenance.recover_interrupted_batches(store)


def run_batch_cascade_purge(spark: SparkSession, folder: str) -> DataFrame:
    store, _ = copy_store(spark, folder)
    return maintenance.cascade_purge(store)


def run_purge_closure(spark: SparkSession, folder: str) -> DataFrame:
    """Closure of the FAILED batches of the control table (read-only)."""
    t = read_tables(spark, folder)
    start = t.batch_control.where(F.col("status") == FAILED).select("batch_id")
    return purge_closure(t.hired_employees, t.departments, t.jobs, start)


def run_committed_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the committed star schema to a fresh Parquet serving folder; return its hires."""
    t = read_tables(spark, folder)
    target = ExportTarget(format="parquet", path=new_work_dir(spark, "export"))
    tables = {"departments": t.departments, "jobs": t.jobs, "hired_employees": t.hired_employees}
    export_committed(spark, tables, t.batch_control, target)
    return target.served(spark, "hired_employees")


def run_stored_key_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Committed ids per stored table, each table read once."""
    t = read_tables(spark, folder)
    return known_keys(t.departments, t.jobs, t.hired_employees, t.batch_control)
