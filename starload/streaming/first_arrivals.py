"""First arrival of each staged hire id across the stream.

A stateful aggregation keeps, per id, the earliest line by (staged_at,
file_path, line_no) and the number of lines seen; the published result has
one row per id however late its copies arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions import field, field_count, int32_field, split_fields
from starload.session import new_work_dir
from starload.sources.landing import LANDING_ROOT, table_file_pattern
from starload.specs import HIRED_EMPLOYEES
from starload.streaming.common import changelog_writer, read_latest, run_until_caught_up, stream_table


def first_arrivals(lines: DataFrame, root: str = LANDING_ROOT) -> DataFrame:
    pattern = table_file_pattern(root)
    hires = lines.where(F.col("file_path").rlike(pattern)).where(
        F.regexp_extract("file_path", pattern, 1) == HIRED_EMPLOYEES.name
    )
    fields = split_fields(F.col("line"))
    ids = hires.where(field_count(F.col("line")) == HIRED_EMPLOYEES.arity).select(
        int32_field(field(fields, 0)).alias("id"), "staged_at", "file_path", "line_no"
    ).where(F.col("id").isNotNull())
    return ids.groupBy("id").agg(
        F.min(F.struct("staged_at", "file_path", "line_no")).alias("first"),
        F.count(F.lit(1)).alias("seen"),
    )


def start_first_arrivals(lines_stream: DataFrame, output: str, checkpoint: str, root: str = LANDING_ROOT):
    return (
        first_arrivals(lines_stream, root)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(changelog_writer(output))
        .trigger(availableNow=True)
        .start()
    )


def read_first_arrivals(spark: SparkSession, output: str) -> DataFrame:
    latest = read_latest(spark, output, ["id"])
    return latest.select(
        "id",
        F.col("first.file_path").alias("file_path"),
        F.col("first.line_no").alias("line_no"),
        F.col("first.staged_at").alias("staged_at"),
        (F.col("seen") - 1).alias("copies"),
    )


def run_streaming_first_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    work = new_work_dir(spark, "first-arrivals")
    q = start_first_arrivals(stream_table(spark, f"{folder}/landing_lines.parquet"), f"{work}/out", f"{work}/checkpoint")
    run_until_caught_up(q)
    return read_first_arrivals(spark, f"{work}/out")
