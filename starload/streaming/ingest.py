"""Consume staged drops from a stream of files, loading each drop exactly once.

A drop is complete only with all its files, which may arrive in several micro-batches,
and nothing marks the last one. So one stream stores arriving lines, partitioned by
drop, and a second one keeps a timer for each drop, which starts anew with every file.
When a drop has been quiet for long enough, it is released and loaded while both streams
go on. `load_arrived` does the same at once for all drops that still wait, for instance
after a stream that ends when it has caught up.

Drops are loaded in the order of their latest arrival time and then of their names, each
as its own batch that sees the rows of drops loaded before it. A file that arrives after
its drop was loaded is never added silently: it is recorded as a failed load of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from starload.plans.loading import _read_back, load_in_order, record_failures
from starload.session import new_work_dir
from starload.sources.landing import LANDING_ROOT, drop_file_pattern
from starload.specs import LANDING_SCHEMA
from starload.store import Store
from starload.streaming.common import EPOCH, append_changes, run_until_caught_up, stream_table
from starload.tables import read_tables

CONSUMED_SCHEMA = "drop string, file_path string, position int"
ARRIVED_SCHEMA = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in LANDING_SCHEMA) + f", {EPOCH} bigint, drop string"
FILES_SCHEMA = f"drop string, file_path string, staged_at timestamp, {EPOCH} bigint"


def start_ingest(lines_stream: DataFrame, work: str, root: str = LANDING_ROOT, **trigger) -> StreamingQuery:
    """Store arriving lines and the names of their files under `work`.

    A replayed micro-batch is counted once when they are read. The stream ends when it
    has caught up, unless a trigger is given, such as `processingTime="1 minute"`.
    """
    spark, pattern = lines_stream.sparkSession, drop_file_pattern(root)

    def store_lines(batch: DataFrame, epoch: int) -> None:
        lines = batch.where(F.col("file_path").rlike(pattern)).withColumn("drop", F.regexp_extract("file_path", pattern, 2))
        lines.withColumn(EPOCH, F.lit(epoch).cast("bigint")).hint("rebalance", "drop").write.mode("append").partitionBy("drop").parquet(f"{work}/arrived")
        append_changes(lines.groupBy("drop", "file_path").agg(F.max("staged_at").alias("staged_at")), epoch, f"{work}/files")

    store_lines(spark.createDataFrame([], LANDING_SCHEMA), -1)
    return (
        lines_stream.writeStream.option("checkpointLocation", f"{work}/checkpoint")
        .foreachBatch(store_lines)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def start_releasing(store: Store, work: str, quiet_seconds: int, root: str = LANDING_ROOT, **trigger) -> StreamingQuery:
    """Load every drop once no file of it has arrived for `quiet_seconds`, while `start_ingest` goes on."""

    def timer(key: tuple[str], files: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            yield pd.DataFrame({"drop": [key[0]]})
            return
        state.update((sum(map(len, files)),))
        state.setTimeoutDuration(quiet_seconds * 1000)

    files = store.spark.readStream.schema(FILES_SCHEMA).parquet(f"{work}/files")
    quiet = files.groupBy("drop").applyInPandasWithState(timer, "drop string", "files bigint", "append", GroupStateTimeout.ProcessingTimeTimeout)
    return (
        quiet.writeStream.option("checkpointLocation", f"{work}/released")
        .foreachBatch(lambda batch, _: load_arrived(store, work, root, [r["drop"] for r in batch.distinct().collect()]))
        .trigger(**(trigger or {"processingTime": f"{quiet_seconds} seconds"}))
        .start()
    )


def arrived_lines(spark: SparkSession, work: str, drops: list[str], files: DataFrame) -> DataFrame:
    """Stored lines of these drops, each once, and of these only the `files` (file_path) known when the order was set.

    Only the partitions of the drops are read. Each task gets all names of files, so that
    lines are dealt out once, to find those of a replayed micro-batch.
    """
    lines = spark.read.schema(ARRIVED_SCHEMA).parquet(f"{work}/arrived").where(F.col("drop").isin(drops))
    once = lines.join(F.broadcast(files), "file_path", "left_semi").dropDuplicates(["file_path", "line_no"])
    return once.select(*LANDING_SCHEMA.fieldNames())


def load_arrived(store: Store, work: str, root: str = LANDING_ROOT, drops: list[str] | None = None) -> None:
    """Load the given drops, or all that arrived, unless they were loaded before, and record files that came too late."""
    spark = store.spark
    if drops == []:
        return
    wanted = F.lit(True) if drops is None else F.col("drop").isin(drops)
    spark.createDataFrame([], CONSUMED_SCHEMA).write.mode("append").parquet(f"{work}/consumed")
    consumed = spark.read.schema(CONSUMED_SCHEMA).parquet(f"{work}/consumed").checkpoint(eager=True)
    files = spark.read.schema(FILES_SCHEMA).parquet(f"{work}/files").where(wanted)
    files = files.groupBy("file_path", "drop").agg(F.max("staged_at").alias("staged_at")).join(consumed.select("file_path"), "file_path", "left_anti").checkpoint(eager=True)
    late = files.join(consumed.select("drop").distinct(), "drop", "left_semi")
    record_failures(store, late.select("drop", "file_path"), "arrived after its drop was loaded")
    late.select("drop", "file_path", F.lit(None).cast("int").alias("position")).write.mode("append").parquet(f"{work}/consumed")

    waiting = files.join(consumed.select("drop").distinct(), "drop", "left_anti")
    names = [r["drop"] for r in waiting.groupBy("drop").agg(F.max("staged_at").alias("last")).orderBy("last", "drop").collect()]
    load_in_order(store, arrived_lines(spark, work, names, waiting.select("file_path")), names, root)
    done = consumed.agg(F.coalesce(F.max("position"), F.lit(0))).first()[0]
    positions = spark.createDataFrame([(d, i) for i, d in enumerate(names, start=done + 1)], "drop string, position int")
    waiting.join(positions, "drop").select("drop", "file_path", "position").write.mode("append").parquet(f"{work}/consumed")


def read_ingest(store: Store, work: str) -> DataFrame:
    """One row per consumed drop: consume order, status and rows added per table."""
    spark = store.spark
    consumed = spark.read.schema(CONSUMED_SCHEMA).parquet(f"{work}/consumed").where("position is not null")
    drops = consumed.groupBy("drop").agg(F.min("position").alias("position"))
    seq = drops.select("drop", F.row_number().over(Window.orderBy("position")).alias("seq"))
    outcome = _read_back(store, [r["drop"] for r in drops.collect()])
    return seq.join(outcome, "drop").select(
        "seq", "drop", "status", "departments_inserted", "jobs_inserted", "hired_employees_inserted"
    )


def run_consume_once_ingest(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    work = new_work_dir(spark, "ingest")
    store = Store.copy_of(spark, t.departments, t.jobs, t.hired_employees, t.batch_control, f"{work}/store")
    run_until_caught_up(start_ingest(stream_table(spark, f"{folder}/landing_lines.parquet"), work))
    load_arrived(store, work)
    return read_ingest(store, work)
