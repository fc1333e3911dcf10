"""Per department, job, year and quarter hire counts, kept current as committed
hire rows are appended.

Hire rows arrive as a stream of files; only rows of SUCCESS batches (a static
control table) count, and each hire id counts once with its first row in
stream order (file arrival time, file, row position). The ids already counted
live in a `seen` table on shared storage, which is the job's state: each
micro-batch appends only ids not seen in earlier ones and publishes what they add
to each count. A micro-batch replayed after a stop finds and writes the same again,
which readers count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions import quarter_of, year_of
from starload.operators.visibility import success_batches
from starload.session import new_work_dir
from starload.streaming.common import append_changes, run_until_caught_up, stream_table

GROUP = ["department_id", "job_id", "year", "quarter"]
SEEN_SCHEMA = "id bigint, _epoch bigint"


def ordered_hires(hire_stream: DataFrame) -> DataFrame:
    """Hire rows with their stream position (arrival time, file, row)."""
    return hire_stream.select(
        "*",
        F.struct(
            F.col("_metadata.file_modification_time").alias("t"),
            F.col("_metadata.file_path").alias("f"),
            F.col("_metadata.row_index").alias("r"),
        ).alias("_pos"),
    )


def counts_writer(control: DataFrame, seen_path: str, output: str):
    committed = success_batches(control).select("batch_id")

    def write(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.join(committed, "batch_id", "left_semi")
        firsts = rows.groupBy("id").agg(
            F.min(F.struct("_pos", "datetime", "department_id", "job_id")).alias("_f")
        ).select("id", "_f.datetime", "_f.department_id", "_f.job_id")
        # Ids of this epoch are left out: a replay after a stop finds the same new ids again.
        earlier = spark.read.schema(SEEN_SCHEMA).parquet(seen_path).where(F.col("_epoch") < epoch_id)
        new = firsts.join(earlier.select("id"), "id", "left_anti").checkpoint(eager=True)
        new.select("id", F.lit(epoch_id).cast("bigint").alias("_epoch")).write.mode("append").parquet(seen_path)
        counts = (
            new.where(F.col("datetime").isNotNull())
            .groupBy("department_id", "job_id", year_of(F.col("datetime")).alias("year"), quarter_of(F.col("datetime")).alias("quarter"))
            .agg(F.count(F.lit(1)).alias("hired"))
        )
        append_changes(counts, epoch_id, output)

    return write


def start_quarter_counts(hire_stream: DataFrame, control: DataFrame, work: str):
    spark = hire_stream.sparkSession
    spark.createDataFrame([], SEEN_SCHEMA).write.mode("append").parquet(f"{work}/seen")
    spark.createDataFrame([], "department_id bigint, job_id bigint, year int, quarter int, hired bigint").withColumn(
        "_epoch", F.lit(None).cast("bigint")
    ).write.mode("append").parquet(f"{work}/out")
    return (
        ordered_hires(hire_stream)
        .writeStream.option("checkpointLocation", f"{work}/checkpoint")
        .foreachBatch(counts_writer(control, f"{work}/seen", f"{work}/out"))
        .trigger(availableNow=True)
        .start()
    )


def read_quarter_counts(spark: SparkSession, work: str) -> DataFrame:
    """Current counts: the sum of what each epoch added, with replayed epochs counted once."""
    added = spark.read.parquet(f"{work}/out").distinct()
    return added.groupBy(*GROUP).agg(F.sum("hired").alias("hired"))


def run_streaming_quarter_counts(spark: SparkSession, folder: str) -> DataFrame:
    work = new_work_dir(spark, "quarter-counts")
    control = spark.read.parquet(f"{folder}/batch_control.parquet")
    q = start_quarter_counts(stream_table(spark, f"{folder}/hired_employees.parquet"), control, work)
    run_until_caught_up(q)
    return read_quarter_counts(spark, work)
