"""Read the stored tables and the staged lines from a folder of Parquet files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "departments",
    "jobs",
    "hired_employees",
    "batch_control",
    "batch_log",
    "landing_lines",
)


@dataclass
class HiringTables:
    """The store as a set of DataFrames (nothing is read until an action runs)."""

    departments: DataFrame
    jobs: DataFrame
    hired_employees: DataFrame
    batch_control: DataFrame
    batch_log: DataFrame
    landing_lines: DataFrame


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str) -> HiringTables:
    """Open every table of the hiring store kept as `<folder>/<name>.parquet`."""
    return HiringTables(**{n: read_table(spark, folder, n) for n in TABLE_NAMES})
