"""Intermediate results that outlive the executors that made them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starload.session import new_work_dir


def written(df: DataFrame, label: str) -> DataFrame:
    """The rows as a Parquet table in the session's shared folder.

    Later steps read the table instead of repeating the work, also after an
    executor is lost. The table stays in the folder named by `spark.checkpoint.dir`.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
