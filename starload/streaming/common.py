"""Stream sources, changelog sinks and run helpers shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

EPOCH = "_epoch"


def stream_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table (one file or a folder of files) as a stream of files."""
    schema = spark.read.parquet(path).schema
    files = spark.read.parquet(path).inputFiles()
    reader = spark.readStream.schema(schema)
    if len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/").split("/")[-1]):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def append_changes(changes: DataFrame, epoch_id: int, path: str) -> None:
    """Append one micro-batch of updated rows, tagged with its epoch.

    A replayed epoch appends the same rows again, which `read_latest` absorbs.
    """
    changes.withColumn(EPOCH, F.lit(epoch_id).cast("bigint")).write.mode("append").parquet(path)


def read_latest(spark: SparkSession, path: str, keys: list[str], schema: str | None = None) -> DataFrame:
    """The latest row per key of a changelog written by `append_changes`."""
    log = spark.read.parquet(path)
    values = [c for c in log.columns if c not in keys and c != EPOCH]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(EPOCH)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def changelog_writer(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, epoch_id: int) -> None:
        append_changes(batch, epoch_id, path)

    return write


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an `availableNow` query to process everything, raising its error."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
