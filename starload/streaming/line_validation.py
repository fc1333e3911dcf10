"""Per-file arity and parse results of staged lines, kept current as files arrive.

Every check is local to a line, so the stream is one stateful aggregation per
file: lines, wrong field count, right count but a malformed id field, and
well-formed lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions import field, field_count, int32_field_ok, split_fields
from starload.session import new_work_dir
from starload.sources.landing import LANDING_ROOT, drop_file_pattern, expected_arity
from starload.specs import HIRED_EMPLOYEES
from starload.streaming.common import changelog_writer, read_latest, run_until_caught_up, stream_table

KEYS = ["file_path", "table_name"]


def line_checks(lines: DataFrame, root: str = LANDING_ROOT) -> DataFrame:
    """Per accepted file: lines, bad_arity, malformed and well_formed counts."""
    pattern = drop_file_pattern(root)
    accepted = lines.where(F.col("file_path").rlike(pattern)).withColumn(
        "table_name", F.regexp_extract("file_path", pattern, 1)
    )
    fields = split_fields(F.col("line"))
    arity_ok = field_count(F.col("line")) == expected_arity(F.col("table_name"))
    ints_ok = int32_field_ok(field(fields, 0)) & F.when(
        F.col("table_name") == HIRED_EMPLOYEES.name,
        int32_field_ok(field(fields, 3)) & int32_field_ok(field(fields, 4)),
    ).otherwise(F.lit(True))
    return accepted.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~arity_ok).alias("bad_arity"),
        F.count_if(arity_ok & ~ints_ok).alias("malformed"),
        F.count_if(arity_ok & ints_ok).alias("well_formed"),
    )


def start_line_validation(lines_stream: DataFrame, output: str, checkpoint: str, root: str = LANDING_ROOT):
    """Start the stream; each micro-batch publishes the files whose counts changed."""
    return (
        line_checks(lines_stream, root)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(changelog_writer(output))
        .trigger(availableNow=True)
        .start()
    )


def read_line_validation(spark: SparkSession, output: str) -> DataFrame:
    return read_latest(spark, output, KEYS).select(
        "file_path", "table_name", "lines", "bad_arity", "malformed", "well_formed"
    )


def run_streaming_line_validation(spark: SparkSession, folder: str) -> DataFrame:
    work = new_work_dir(spark, "line-validation")
    q = start_line_validation(stream_table(spark, f"{folder}/landing_lines.parquet"), f"{work}/out", f"{work}/checkpoint")
    run_until_caught_up(q)
    return read_line_validation(spark, f"{work}/out")
