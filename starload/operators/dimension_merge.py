"""Merge departments and jobs that are stored under several ids with the same name.

Names compare as in the reports. The smallest id of a name is kept and takes the
smallest spelling; hires of the other ids move to it. Ids without a name stay as
they are. All inputs and results count committed rows only, one per id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions import name_key
from starload.operators.visibility import committed_hires, committed_values, earliest_batch_rows


def kept_ids(dimension: DataFrame, control: DataFrame, name_column: str) -> DataFrame:
    """Every id with its name and batch, the id that its name keeps, and the kept spelling."""
    rows = earliest_batch_rows(dimension, control, ["id", name_column]).withColumnRenamed(name_column, "name")
    named = rows.where("name is not null").withColumn("_key", name_key(F.col("name")))
    groups = named.groupBy("_key").agg(F.min("id").alias("kept_id"), F.min("name").alias("kept_name"))
    unnamed = rows.where("name is null").select("id", "name", "batch_id", F.col("id").alias("kept_id"), F.col("name").alias("kept_name"))
    return named.join(groups, "_key").select("id", "name", "batch_id", "kept_id", "kept_name").unionByName(unnamed)


def merged_dimension(kept: DataFrame, name_column: str) -> DataFrame:
    """The stored table without the ids that were merged away."""
    return kept.where("id = kept_id").select("id", F.col("kept_name").alias(name_column), "batch_id")


def moved_hires(hires: DataFrame, control: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Committed hires that point to kept ids; `departments` and `jobs` come from `kept_ids`."""
    moved = committed_hires(hires, control)
    for column, kept in (("department_id", departments), ("job_id", jobs)):
        away = kept.where("id != kept_id").select(F.col("id").alias(column), "kept_id")
        moved = moved.join(away, column, "left").withColumn(column, F.coalesce("kept_id", column)).drop("kept_id")
    return moved.select("id", "name", "datetime", "department_id", "job_id", "batch_id")


def merged_away(kept: DataFrame, hires: DataFrame, control: DataFrame, table_name: str, hire_column: str) -> DataFrame:
    """One row per id merged away: its old name, the kept id, and how many hires move."""
    counts = committed_values(hires, control, [hire_column]).groupBy(F.col(hire_column).alias("id")).agg(F.count("*").alias("hires"))
    return kept.where("id != kept_id").join(counts, "id", "left").select(
        F.lit(table_name).alias("table_name"), "id", "name", "kept_id", F.coalesce("hires", F.lit(0)).alias("hires")
    )
