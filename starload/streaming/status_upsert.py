"""Apply batch status writes to the control table as they arrive.

Each micro-batch of log rows is appended to the store's status log and folded into
the control table, which is written anew. Events count by their id, so a micro-batch
that is replayed after a stop changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starload.session import new_work_dir
from starload.store import Store
from starload.streaming.common import run_until_caught_up, stream_table
from starload.tables import read_tables


def upsert_writer(store: Store):
    def write(batch: DataFrame, epoch_id: int) -> None:
        store.append_log_events(batch)
        store.fold_log()

    return write


def start_status_upsert(store: Store, log_stream: DataFrame, checkpoint: str):
    return (
        log_stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(upsert_writer(store))
        .trigger(availableNow=True)
        .start()
    )


def run_streaming_status_upsert(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    work = new_work_dir(spark, "status-upsert")
    store = Store.copy_of(
        spark, t.departments.limit(0), t.jobs.limit(0), t.hired_employees.limit(0), t.batch_control, f"{work}/store"
    )
    q = start_status_upsert(store, stream_table(spark, f"{folder}/batch_log.parquet"), f"{work}/checkpoint")
    run_until_caught_up(q)
    return store.control()
