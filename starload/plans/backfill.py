"""Load hires that had to wait for their department or job.

A load drops hires whose department or job is unknown. Here they are kept in a table of
the store, `waiting_hires`, and added once a file has brought what they lack. Each run
takes the lines that arrived since the last one. A hire is ready at the latest of three
times: its own arrival and those of its parents. Later arrivals can only be ready later,
so it does not matter how arrivals are split into runs. Every id is loaded once, from
the line that was ready first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.specs import DEPARTMENTS, FAILED, HIRED_EMPLOYEES, JOBS, PENDING, SUCCESS
from starload.store import Store

TABLES = {
    "waiting_hires": "id bigint, name string, datetime timestamp_ntz, department_id bigint, job_id bigint, "
    "file_path string, line_no int, arrived_at timestamp",
    "arrived_parents": "table_name string, id bigint, since timestamp",
    "backfilled_hires": "id bigint, file_path string, line_no int, arrived_at timestamp, loaded_at timestamp, batch_id string",
}
#: When parents that are stored already became known.
ALWAYS = "0001-01-01 00:00:00"


def _open(store: Store) -> None:
    for table, columns in TABLES.items():
        store.spark.sql(f"CREATE TABLE IF NOT EXISTS {store.name(table)} ({columns}) USING parquet")


def first_ready_lines(store: Store) -> DataFrame:
    """For every waiting id the line that can be loaded first, with `ready_at`, NULL if it still lacks a parent.

    Ties, and ids without a line that is ready, go to the line that arrived first, then
    by file path and line number.
    """
    waiting = store.table("waiting_hires")
    key = lambda table, column: waiting.select(F.lit(table).alias("table_name"), F.col(column).alias("id"))
    keys = key(HIRED_EMPLOYEES.name, "id").unionByName(key(DEPARTMENTS.name, "department_id")).unionByName(key(JOBS.name, "job_id"))
    known = store.known_among(keys.where("id is not null").distinct()).checkpoint(eager=True)
    parents = store.table("arrived_parents").unionByName(known.where(F.col("table_name") != HIRED_EMPLOYEES.name).withColumn("since", F.lit(ALWAYS).cast("timestamp")))
    parents = parents.groupBy("table_name", "id").agg(F.min("since").alias("since"))

    lines = waiting.join(known.where(F.col("table_name") == HIRED_EMPLOYEES.name).select("id"), "id", "left_anti")
    for column, table in (("department_id", DEPARTMENTS.name), ("job_id", JOBS.name)):
        since = parents.where(F.col("table_name") == table).select(F.col("id").alias("_parent"), F.col("since").alias(f"{column}_since"))
        # Lines without a parent id get a key of their own, so that they do not meet in one task.
        own = F.coalesce(F.col(column), F.xxhash64("file_path", "line_no"))
        lines = lines.join(since, (own == F.col("_parent")) & F.col(column).isNotNull(), "left").drop("_parent")
    complete = F.col("department_id_since").isNotNull() & F.col("job_id_since").isNotNull()
    lines = lines.withColumn("ready_at", F.when(complete, F.greatest("arrived_at", "department_id_since", "job_id_since")))
    order = ["ready_at", "arrived_at", "file_path", "line_no"]
    others = ["name", "datetime", "department_id", "job_id"]
    best = lines.groupBy("id").agg(F.min(F.struct(F.col("ready_at").isNull().alias("_late"), *order, *others)).alias("line"))
    return best.select("id", *(f"line.{c}" for c in order + others))


def backfill_hires(store: Store, hires: DataFrame, parents: DataFrame, batch_id: str) -> None:
    """Take in lines that arrived, and load the waiting hires that are complete now as one batch.

    `hires` and `parents` are typed lines (see `sources.landing`) with `arrived_at`. Hires
    without an id and parents without an id or a name are left out. Taking in the same
    lines again adds nothing.
    """
    _open(store)
    store._insert("waiting_hires", hires.where("id is not null"))
    arrived = parents.where("id is not null and name is not null").groupBy("table_name", "id").agg(F.min("arrived_at").alias("since"))
    store._insert("arrived_parents", arrived)
    ready = first_ready_lines(store).where("ready_at is not null").withColumn("batch_id", F.lit(batch_id)).checkpoint(eager=True)
    if ready.isEmpty():
        return
    store.log_status([batch_id], PENDING)
    try:
        store.append(HIRED_EMPLOYEES.name, ready)
        store._insert("backfilled_hires", ready.withColumnRenamed("ready_at", "loaded_at"))
    except Exception:
        store.drop_batches([batch_id])
        store.log_status([batch_id], FAILED)
        raise
    store.log_status([batch_id], SUCCESS)


def backfill_state(store: Store) -> DataFrame:
    """One row per hire id taken in so far: the line that counts, when it arrived and when it was loaded (NULL: it waits)."""
    committed = store.control().where(F.col("status") == SUCCESS).select("batch_id")
    loaded = store.table("backfilled_hires").join(committed, "batch_id", "left_semi").drop("batch_id")
    waiting = first_ready_lines(store).select("id", "file_path", "line_no", "arrived_at", F.lit(None).cast("timestamp").alias("loaded_at"))
    return loaded.unionByName(waiting).select(F.col("id").cast("int").alias("id"), "file_path", "line_no", "arrived_at", "loaded_at")
