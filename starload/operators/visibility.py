"""Which stored rows are committed, and which row of a repeated id counts.

A row is visible when its batch has status SUCCESS in the control table.
An id with visible rows in several batches is represented by the row of the
batch created first (ties: smallest batch id); exact copies inside one batch
collapse. The survivor is picked with one grouped `min` over a struct that
leads with (created_at, batch_id): the aggregate is combined map-side before
the shuffle, so an id repeated millions of times never lands whole in one task.

Functions that take `control` also take None in its place, for rows that are settled
already, such as those of `plans.committed`. They are then used as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.specs import SUCCESS


def success_batches(control: DataFrame) -> DataFrame:
    """`batch_id, created_at` of every committed batch (one row per batch)."""
    return control.where(F.col("status") == SUCCESS).select("batch_id", "created_at")


def visible_rows(rows: DataFrame, control: DataFrame) -> DataFrame:
    """Rows whose batch is committed (a semi-join; control is one row per batch)."""
    return rows.join(success_batches(control), "batch_id", "left_semi")


def earliest_batch_rows(
    rows: DataFrame,
    control: DataFrame | None,
    columns: list[str],
    key: str = "id",
    keep_created_at: bool = False,
) -> DataFrame:
    """One visible row per `key`: the row of its earliest committed batch.

    Output columns are `key`, `columns`, `batch_id` (and `created_at` when asked).
    """
    if control is None:
        return rows.select(key, *(c for c in columns if c not in (key, "batch_id")), "batch_id")
    others = [c for c in columns if c not in (key, "batch_id")]
    joined = rows.join(success_batches(control), "batch_id", "inner")
    picked = joined.groupBy(key).agg(
        F.min(F.struct("created_at", "batch_id", *others)).alias("_row")
    )
    out = [F.col(key)] + [F.col(f"_row.{c}").alias(c) for c in others]
    out.append(F.col("_row.batch_id").alias("batch_id"))
    if keep_created_at:
        out.append(F.col("_row.created_at").alias("created_at"))
    return picked.select(*out)


HIRE_COLUMNS = ["id", "name", "datetime", "department_id", "job_id", "batch_id"]


def committed_hires(
    hires: DataFrame,
    control: DataFrame | None,
    keep_created_at: bool = False,
    columns: list[str] | None = None,
) -> DataFrame:
    """One row per committed hire id, as stored, from its earliest committed batch.

    `columns` narrows the row to what the caller reads. Rows of one id within
    one batch are copies, so the survivor's values do not depend on it, while
    the shuffle by id carries only those columns (Catalyst cannot prune fields
    inside the aggregated struct by itself).
    """
    cols = HIRE_COLUMNS if columns is None else ["id", *[c for c in columns if c not in ("id", "batch_id")], "batch_id"]
    return earliest_batch_rows(hires, control, cols, keep_created_at=keep_created_at)


def committed_values(hires: DataFrame, control: DataFrame | None, columns: list[str]) -> DataFrame:
    """`id` and the given columns of every committed hire, for reports.

    Batches are numbered by creation first (the control table has one row per batch),
    so that the survivor of an id is found by comparing integers. With columns of
    fixed width Spark then hashes the ids instead of sorting all rows.
    """
    if control is None:
        return hires.select("id", *columns)
    in_order = Window.orderBy("created_at", "batch_id")
    ranks = success_batches(control).select("batch_id", F.row_number().over(in_order).alias("_rank"))
    return hires.select("id", "batch_id", *columns).join(ranks, "batch_id").groupBy("id").agg(*(F.min_by(c, "_rank").alias(c) for c in columns))


def committed_dimension(dim: DataFrame, control: DataFrame | None, name_col: str) -> DataFrame:
    """`id, <name_col>` of each committed dimension id, named by its earliest batch."""
    return earliest_batch_rows(dim, control, ["id", name_col]).select("id", name_col)


def known_ids(rows: DataFrame, control: DataFrame) -> DataFrame:
    """Distinct ids of committed rows: the ids a load must not insert again."""
    return visible_rows(rows.select("id", "batch_id"), control).select("id").distinct()
