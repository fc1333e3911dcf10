"""A batch-tracked hiring store kept as a Spark database of Parquet tables.

Layout (all managed tables of one database):

- `departments`, `jobs`, `hired_employees`: partitioned by `batch_id`, so a
  batch is appended as new partitions and undone by dropping them. Reports read
  only the partitions of committed batches (dynamic partition pruning);
- `batch_log`: append-only status writes (`event_id` orders them), kept in parts;
- `batch_control`: the status of every batch as of its newest version, with the first
  and last event of each, so that later events can be folded into it;
- `stored_ids`: the ids of each batch and table as bitmaps, so that a load finds the
  ids it may not add again without reading the tables. A bitmap covers 32,768
  neighbouring ids in 4 KB;
- `hire_parents`: the department and job ids that each batch's hires refer to, with counts;
- `run_results`: one JSON record per load (status, ordered errors, counts).

Readers see the newest version of `batch_control` with the events written since
folded into it; an event that arrives late still counts in its place. `fold_log`
writes the result as the next version, after which earlier parts of the log are not
read again. Versions take turns in two partitions, so the current one stays whole while
the next is written.

Appends to data tables and status events are separate commits, so a batch only becomes
visible with its SUCCESS event, written after its last append and its indexes. The store
assumes one writer at a time.
"""

from __future__ import annotations

import re
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.operators.batches import event_statuses, fold_statuses, parent_pairs, snapshot_statuses
from starload.operators.visibility import success_batches
from starload.session import ensure_checkpoint_dir
from starload.specs import (
    BATCH_CONTROL_SCHEMA,
    BATCH_LOG_SCHEMA,
    DEPARTMENTS,
    HIRED_EMPLOYEES,
    JOBS,
    LOAD_ORDER,
    PURGED,
    RUN_RESULT_SCHEMA,
    SPECS,
)

# Batch ids end up in partition paths and DDL, so they are restricted to these characters.
BATCH_ID_PATTERN = re.compile(r"^[A-Za-z0-9_.:+-]+$")

DATA_TABLES = tuple(s.name for s in LOAD_ORDER)
INDEXES = {
    "stored_ids": "table_name string, bucket bigint, ids binary, batch_id string",
    "hire_parents": "department_id bigint, job_id bigint, hires bigint, batch_id string",
}


def check_batch_id(batch_id: str) -> str:
    if not isinstance(batch_id, str) or not BATCH_ID_PATTERN.match(batch_id):
        raise ValueError(f"invalid batch id {batch_id!r}")
    return batch_id


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


class Store:
    """Handle on a store database; all reads and writes are DataFrame jobs."""

    def __init__(self, spark: SparkSession, database: str):
        self.spark = spark
        self.database = database

    # ------------------------------------------------------------------ setup
    @classmethod
    def create(
        cls,
        spark: SparkSession,
        location: str,
        database: str | None = None,
    ) -> "Store":
        """Create an empty store in a new database at `location`."""
        ensure_checkpoint_dir(spark)
        db = database or f"starload_{uuid.uuid4().hex[:12]}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{location}'")
        store = cls(spark, db)
        for spec in LOAD_ORDER:
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {store.name(spec.name)} ({_ddl(spec.stored_schema)}) "
                f"USING parquet PARTITIONED BY (batch_id)"
            )
        for index, columns in INDEXES.items():
            spark.sql(f"CREATE TABLE IF NOT EXISTS {store.name(index)} ({columns}) USING parquet PARTITIONED BY (batch_id)")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {store.name('batch_control')} ({_ddl(BATCH_CONTROL_SCHEMA)}, first_event bigint, "
            "last_event bigint, version bigint, slot int) USING parquet PARTITIONED BY (slot)"
        )
        spark.sql(f"CREATE TABLE IF NOT EXISTS {store.name('batch_log')} ({_ddl(BATCH_LOG_SCHEMA)}, part bigint) USING parquet PARTITIONED BY (part)")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {store.name('run_results')} ({_ddl(RUN_RESULT_SCHEMA)}) USING json")
        return store

    @classmethod
    def copy_of(
        cls,
        spark: SparkSession,
        departments: DataFrame,
        jobs: DataFrame,
        hires: DataFrame,
        control: DataFrame,
        location: str,
        log: DataFrame | None = None,
    ) -> "Store":
        """A new store holding a copy of the given tables (and status log)."""
        store = cls.create(spark, location)
        for spec, df in ((DEPARTMENTS, departments), (JOBS, jobs), (HIRED_EMPLOYEES, hires)):
            store.append(spec.name, df)
        store.add_snapshot(control)
        if log is not None:
            store.append_log_events(log)
        return store

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def folder(self, label: str) -> str:
        """A folder beside the store's tables, for what is derived from them."""
        location = self.spark.sql(f"DESCRIBE DATABASE `{self.database}`").where("info_name = 'Location'").first()[1]
        return f"{location.rstrip('/')}/_{label}"

    def _insert(self, table: str, df: DataFrame) -> None:
        schema = self.spark.table(self.name(table)).schema
        out = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        if table in SPECS or table in INDEXES:
            # Few files per batch; Spark splits a large batch over several writers.
            out = out.hint("rebalance", "batch_id")
        out.write.insertInto(self.name(table))

    # ------------------------------------------------------------------ reads
    def _fresh(self, name: str) -> DataFrame:
        """Read a table with a fresh file listing (writes may come from other
        sessions, such as a stream's micro-batch session)."""
        self.spark.catalog.refreshTable(self.name(name))
        return self.spark.table(self.name(name))

    def table(self, name: str) -> DataFrame:
        df = self._fresh(name)
        if name in SPECS:
            return df.select(*SPECS[name].columns)
        return df.dropDuplicates(["event_id"]).drop("part") if name == "batch_log" else df

    @property
    def departments(self) -> DataFrame:
        return self.table("departments")

    @property
    def jobs(self) -> DataFrame:
        return self.table("jobs")

    @property
    def hired_employees(self) -> DataFrame:
        return self.table("hired_employees")

    @property
    def batch_log(self) -> DataFrame:
        return self.table("batch_log")

    def _since_version(self) -> tuple[DataFrame, DataFrame]:
        """The newest version of the control table, and the events written since."""
        control, log = self._fresh("batch_control"), self._fresh("batch_log")
        newest = control.select(F.coalesce(F.max("version"), F.lit(0))).scalar()
        return control.where(F.col("version") == newest), log.where(F.col("part") >= newest)

    def statuses(self) -> DataFrame:
        """Current status of every batch with its first and last event, purged batches included."""
        folded, log = self._since_version()
        return fold_statuses(folded.drop("version", "slot").unionByName(event_statuses(log)))

    def control(self) -> DataFrame:
        """Current status of every batch that was not purged.

        A purged batch comes back only with a status written after the purge.
        """
        return self.statuses().where(F.col("status") != PURGED).select(*BATCH_CONTROL_SCHEMA.fieldNames())

    def known_among(self, keys: DataFrame) -> DataFrame:
        """Those of the distinct `keys` (table_name, id) that a committed batch holds.

        Only bitmaps are read, and of these the ones whose range of ids the keys touch.
        """
        wanted = keys.groupBy("table_name", F.bitmap_bucket_number("id").alias("bucket")).agg(F.collect_list("id").alias("wanted"))
        committed = self._fresh("stored_ids").join(success_batches(self.control()), "batch_id", "left_semi")
        stored = committed.join(wanted, ["table_name", "bucket"], "left_semi").groupBy("table_name", "bucket").agg(F.bitmap_or_agg("ids").alias("ids"))

        def is_stored(i):
            place = F.bitmap_bit_position(i)
            byte = F.conv(F.hex(F.substring("ids", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
            return F.getbit(byte, (place % 8).cast("int")) == 1

        return wanted.join(stored, ["table_name", "bucket"]).select("table_name", F.explode(F.filter("wanted", is_stored)).alias("id"))

    def parent_pairs(self) -> DataFrame:
        """What each batch's hires refer to (see `operators.batches.parent_pairs`)."""
        return self._fresh("hire_parents")

    def status_of(self, batch_id: str) -> str | None:
        row = self.control().where(F.col("batch_id") == batch_id).select("status").first()
        return row[0] if row else None

    def run_results(self) -> DataFrame:
        """The latest result of every load; an interrupted load may have written one more before."""
        latest = self.table("run_results").groupBy("batch_id").agg(F.max_by(F.struct(*RUN_RESULT_SCHEMA.fieldNames()), "finished_at").alias("r"))
        return latest.select("r.*")

    # ----------------------------------------------------------------- writes
    def fold_log(self, more: DataFrame | None = None) -> None:
        """Write the next version of the control table, with all events so far folded into it."""
        current = self.statuses()
        if more is not None:
            current = fold_statuses(current.unionByName(more))
        rows, version = current.coalesce(1).checkpoint(eager=True), self._newest()[0] + 1
        columns = ", ".join(rows.columns)
        self.spark.sql(
            f"INSERT OVERWRITE {self.name('batch_control')} PARTITION (slot = {version % 2}) SELECT {columns}, {version} FROM {{rows}}", rows=rows
        )

    def add_snapshot(self, control: DataFrame) -> None:
        """Take over the batches of another control table; they count as older than every event."""
        self.fold_log(snapshot_statuses(control))

    def _newest(self) -> tuple[int, int]:
        """The newest version of the control table, and the last event written so far."""
        folded, log = self._since_version()
        ends = folded.select("version", "last_event").unionByName(log.select(F.lit(0).cast("bigint").alias("version"), F.col("event_id").alias("last_event")))
        return tuple(ends.agg(*(F.coalesce(F.max(c), F.lit(0)) for c in ends.columns)).first())

    def _write_events(self, events: DataFrame, version: int) -> None:
        self._insert("batch_log", events.withColumn("part", F.lit(version)))

    def log_status(self, batch_ids: list[str], status: str) -> None:
        """Append one status write per batch (event ids continue the log)."""
        if not batch_ids:
            return
        (version, last), now = self._newest(), datetime.now(timezone.utc)
        rows = [(last + i + 1, check_batch_id(b), status, now) for i, b in enumerate(batch_ids)]
        self._write_events(self.spark.createDataFrame(rows, BATCH_LOG_SCHEMA), version)

    def log_statuses(self, statuses: DataFrame) -> None:
        """Append status writes given as a DataFrame `batch_id, status`.

        Event ids continue the log; writes made together share one moment and
        get distinct, increasing ids without gathering them into one task.
        """
        version, last = self._newest()
        events = statuses.select(
            (F.lit(last + 1) + F.monotonically_increasing_id()).cast("bigint").alias("event_id"),
            "batch_id",
            "status",
            F.current_timestamp().alias("logged_at"),
        )
        self._write_events(events, version)

    def append_log_events(self, events: DataFrame) -> None:
        """Append status writes that carry their own event ids. Replaying them changes no status."""
        self._write_events(events, self._newest()[0])

    def append(self, table: str, rows: DataFrame) -> None:
        """Append rows (already stamped with their batch id) to a data table and its indexes."""
        self._insert(table, rows.select(*SPECS[table].columns))
        with_id = rows.where("id is not null").groupBy("batch_id", F.bitmap_bucket_number("id").alias("bucket"))
        bitmaps = with_id.agg(F.bitmap_construct_agg(F.bitmap_bit_position("id")).alias("ids"))
        self._insert("stored_ids", bitmaps.withColumn("table_name", F.lit(table)))
        if table == HIRED_EMPLOYEES.name:
            self._insert("hire_parents", parent_pairs(rows))

    def drop_batches(self, batch_ids: list[str]) -> None:
        """Remove the batches' rows from hires, jobs and departments, in that order."""
        if not batch_ids:
            return
        partitions = ", ".join(f"PARTITION (batch_id = '{check_batch_id(b)}')" for b in batch_ids)
        for table in (*reversed(DATA_TABLES), *INDEXES):
            self.spark.sql(f"ALTER TABLE {self.name(table)} DROP IF EXISTS {partitions}")

    def write_run_results(self, results: DataFrame) -> None:
        self._insert("run_results", results.select(*RUN_RESULT_SCHEMA.fieldNames()))
