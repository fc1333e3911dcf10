"""Batch status and batch dependency logic (pure DataFrame functions).

Status writes form a log ordered by `event_id`. The control table is the log
folded onto a snapshot: the latest event decides a batch's status, and a batch
keeps the creation time it was first given. Folding is idempotent, so replayed
or repeated writes change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.specs import FAILED


def snapshot_statuses(control: DataFrame) -> DataFrame:
    """The rows of a control snapshot in the form that `fold_statuses` merges; they come before every event."""
    return control.select("batch_id", "status", "created_at", F.lit(0).cast("bigint").alias("first_event"), F.lit(0).cast("bigint").alias("last_event"))


def event_statuses(log: DataFrame) -> DataFrame:
    """The status writes of a log in the form that `fold_statuses` merges."""
    return log.select("batch_id", "status", F.col("logged_at").alias("created_at"), F.col("event_id").alias("first_event"), F.col("event_id").alias("last_event"))


def fold_statuses(rows: DataFrame) -> DataFrame:
    """One row per batch, in the same form, so that later events can be folded into the result.

    The status is that of the latest event and the creation time that of the first, by
    event id; the times written never order events. So it does not matter in which
    order, how often or in how many steps events are folded.
    """
    return rows.groupBy("batch_id").agg(
        F.max_by("status", "last_event").alias("status"),
        F.min_by("created_at", F.when(F.col("created_at").isNotNull(), F.col("first_event"))).alias("created_at"),
        F.min("first_event").alias("first_event"),
        F.max("last_event").alias("last_event"),
    )


def merge_status(control: DataFrame, log: DataFrame) -> DataFrame:
    """A control snapshot with the status writes of a log applied, one row per batch in either."""
    return fold_statuses(snapshot_statuses(control).unionByName(event_statuses(log))).select("batch_id", "status", "created_at")


def failed_batches(control: DataFrame) -> DataFrame:
    return control.where(F.col("status") == FAILED).select("batch_id")


def dimension_batches(departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """`table_name, id, batch_id`: where each dimension id has rows (distinct)."""
    return (
        departments.select(F.lit("departments").alias("table_name"), "id", "batch_id")
        .unionByName(jobs.select(F.lit("jobs").alias("table_name"), "id", "batch_id"))
        .distinct()
    )


def hire_references(hires: DataFrame) -> DataFrame:
    """`batch_id, table_name, id, hires`: each hire batch's distinct references
    to department and job ids, with how many hire rows make them.

    This is the only pass over the fact table; everything downstream works on
    this small batch-by-dimension table.
    """
    per = parent_pairs(hires).withColumnRenamed("hires", "n")
    return (
        per.select("batch_id", F.lit("departments").alias("table_name"), F.col("department_id").alias("id"), "n")
        .unionByName(per.select("batch_id", F.lit("jobs").alias("table_name"), F.col("job_id").alias("id"), "n"))
        .groupBy("batch_id", "table_name", "id")
        .agg(F.sum("n").alias("hires"))
    )


def parent_pairs(hires: DataFrame) -> DataFrame:
    """`batch_id, department_id, job_id, hires`: the pairs of parents that each batch's hires refer to."""
    return hires.groupBy("batch_id", "department_id", "job_id").agg(F.count(F.lit(1)).alias("hires"))


def orphaned_ids(dim_batches: DataFrame, purged: DataFrame) -> DataFrame:
    """`table_name, id` of dimension ids whose rows all lie in the `purged` batches."""
    marked = dim_batches.join(purged.select("batch_id", F.lit(True).alias("_p")), "batch_id", "left")
    return (
        marked.groupBy("table_name", "id")
        .agg(F.count_if(F.col("_p").isNull()).alias("_kept"))
        .where(F.col("_kept") == 0)
        .select("table_name", "id")
    )


def cascade_purge_plan(
    pairs: DataFrame, departments: DataFrame, jobs: DataFrame, purge: DataFrame
) -> DataFrame:
    """Which batches of `purge` may go: `batch_id, purged, blocking_hires`.

    A batch is refused while a hire row outside the purge set refers to a
    dimension id that the purge would orphan and that has a row in that batch.
    `pairs` comes from `parent_pairs`, so the blocking count is a sum over a small table.
    """
    p = purge.select("batch_id").distinct()
    dims = dimension_batches(departments, jobs)
    orphans = orphaned_ids(dims, p)
    holders = (
        dims.join(orphans, ["table_name", "id"], "left_semi")
        .join(p, "batch_id", "left_semi")
        .groupBy("table_name", "id")
        .agg(F.collect_set("batch_id").alias("_holders"))
    )
    surviving = (
        pairs.join(p, "batch_id", "left_anti")
        .groupBy("department_id", "job_id")
        .agg(F.sum("hires").alias("n"))
    )
    dh = holders.where(F.col("table_name") == "departments").select(
        F.col("id").alias("department_id"), F.col("_holders").alias("_dh")
    )
    jh = holders.where(F.col("table_name") == "jobs").select(
        F.col("id").alias("job_id"), F.col("_holders").alias("_jh")
    )
    blocked = (
        surviving.join(dh, "department_id", "left")
        .join(jh, "job_id", "left")
        .where(F.col("_dh").isNotNull() | F.col("_jh").isNotNull())
        .select(
            F.explode(
                F.array_union(
                    F.coalesce("_dh", F.array().cast("array<string>")),
                    F.coalesce("_jh", F.array().cast("array<string>")),
                )
            ).alias("batch_id"),
            "n",
        )
        .groupBy("batch_id")
        .agg(F.sum("n").alias("blocking_hires"))
    )
    out = p.join(blocked, "batch_id", "left")
    return out.select(
        "batch_id",
        F.col("blocking_hires").isNull().alias("purged"),
        F.coalesce("blocking_hires", F.lit(0)).cast("bigint").alias("blocking_hires"),
    )


def purge_closure(
    hires: DataFrame, departments: DataFrame, jobs: DataFrame, start: DataFrame
) -> DataFrame:
    """Every batch that must be purged together with the `start` batches.

    The closure grows from `start` by adding any batch holding a hire that
    refers to a department or job id whose rows all lie in the closure, until
    nothing changes. `depth` is 0 for start batches, otherwise one more than
    the smallest depth among the batches holding the dimension rows it depends
    on; `hires` counts the batch's hire rows.

    The fact table is read once (into per-batch references); the iterations
    run over batch-sized tables, with lineage cut by checkpoints.
    """
    refs = hire_references(hires).checkpoint(eager=True)
    dims = dimension_batches(departments, jobs).checkpoint(eager=True)
    closure = start.select("batch_id").distinct().checkpoint(eager=True)
    while True:
        orphans = orphaned_ids(dims, closure)
        added = (
            refs.join(orphans, ["table_name", "id"], "left_semi")
            .select("batch_id")
            .distinct()
            .join(closure, "batch_id", "left_anti")
        )
        if added.isEmpty():
            break
        closure = closure.unionByName(added).checkpoint(eager=True)
    orphans = orphaned_ids(dims, closure)
    edges = (
        refs.join(orphans, ["table_name", "id"])
        .select(F.col("batch_id").alias("dependent"), "table_name", "id")
        .join(dims.withColumnRenamed("batch_id", "holder"), ["table_name", "id"])
        .join(closure.withColumnRenamed("batch_id", "dependent"), "dependent", "left_semi")
        .where(F.col("holder") != F.col("dependent"))
        .select("holder", "dependent")
        .distinct()
        .checkpoint(eager=True)
    )
    depth = start.select("batch_id", F.lit(0).alias("depth")).distinct().checkpoint(eager=True)
    while True:
        relaxed = (
            edges.join(depth.withColumnRenamed("batch_id", "holder"), "holder")
            .groupBy(F.col("dependent").alias("batch_id"))
            .agg((F.min("depth") + 1).alias("depth"))
        )
        nxt = (
            depth.unionByName(relaxed)
            .groupBy("batch_id")
            .agg(F.min("depth").alias("depth"))
            .checkpoint(eager=True)
        )
        changed = nxt.join(depth, ["batch_id", "depth"], "left_anti")
        depth = nxt
        if changed.isEmpty():
            break
    counts = hires.groupBy("batch_id").agg(F.count(F.lit(1)).alias("hires"))
    return (
        closure.join(depth, "batch_id", "left")
        .join(counts, "batch_id", "left")
        .select(
            "batch_id",
            F.col("depth").cast("int").alias("depth"),
            F.coalesce("hires", F.lit(0)).cast("bigint").alias("hires"),
        )
    )
