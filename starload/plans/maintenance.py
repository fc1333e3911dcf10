"""Store maintenance: status folding, rollback, recovery and purges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.operators.batches import cascade_purge_plan
from starload.specs import FAILED, LOAD_ORDER, PENDING, PURGED
from starload.store import Store, check_batch_id


def apply_status_log(store: Store) -> DataFrame:
    """Write the control table with every status write applied, and return it.

    Inserts new batches, overwrites statuses by log order and keeps each
    batch's first creation time. Re-running with the same log changes nothing.
    """
    store.fold_log()
    return store.control()


def _rows_per_batch(store: Store, batch_ids: list[str]) -> dict[tuple[str, str], int]:
    out: dict[tuple[str, str], int] = {}
    if not batch_ids:
        return out
    for spec in LOAD_ORDER:
        rows = (
            store.table(spec.name)
            .where(F.col("batch_id").isin(batch_ids))
            .groupBy("batch_id")
            .agg(F.count(F.lit(1)).alias("n"))
            .collect()
        )
        for r in rows:
            out[(spec.name, r["batch_id"])] = r["n"]
    return out


def default_rollback_batch(store: Store) -> str | None:
    """The batch that is PENDING now with the latest creation time."""
    row = (
        store.control()
        .where(F.col("status") == PENDING)
        .orderBy(F.desc("created_at"), F.desc("batch_id"))
        .select("batch_id")
        .first()
    )
    return row[0] if row else None


def rollback_batch(store: Store, batch_id: str | None = None) -> DataFrame:
    """Undo one batch: mark it FAILED, then remove its rows from hires, jobs and
    departments, in that order. Rows of other batches are untouched. Safe to
    repeat: a second rollback removes nothing.

    Returns `table_name, removed, remaining` per stored table.
    """
    batch_id = batch_id or default_rollback_batch(store)
    tables = ["hired_employees", "jobs", "departments"]
    spark = store.spark
    if batch_id is None:
        removed = {}
    else:
        check_batch_id(batch_id)
        removed = _rows_per_batch(store, [batch_id])
        store.log_status([batch_id], FAILED)
        store.drop_batches([batch_id])
    remaining = {t: store.table(t).count() for t in tables}
    return spark.createDataFrame(
        [(t, removed.get((t, batch_id), 0), remaining[t]) for t in tables],
        "table_name string, removed bigint, remaining bigint",
    )


def recover_interrupted_batches(store: Store) -> DataFrame:
    """Roll back every batch whose current status is PENDING.

    Meant for a restart while no load runs, so every PENDING batch was
    interrupted. Returns the rows removed per batch and table.
    """
    pending = [r[0] for r in store.control().where(F.col("status") == PENDING).select("batch_id").collect()]
    counts = _rows_per_batch(store, pending)
    if pending:
        store.log_status(pending, FAILED)
        store.drop_batches(pending)
    return store.spark.createDataFrame(
        [
            (
                b,
                counts.get(("hired_employees", b), 0),
                counts.get(("jobs", b), 0),
                counts.get(("departments", b), 0),
            )
            for b in pending
        ],
        "batch_id string, hires_removed bigint, jobs_removed bigint, departments_removed bigint",
    )


def default_purge_set(store: Store) -> list[str]:
    return [r[0] for r in store.control().where(F.col("status") == FAILED).select("batch_id").collect()]


def cascade_purge(store: Store, batch_ids: list[str] | None = None) -> DataFrame:
    """Purge batches and all their rows, refusing a batch while surviving hires
    still refer to dimension rows that only the purge set holds. What hires refer to
    comes from the store's index, so the purge is planned without reading them.

    Returns `batch_id, purged, blocking_hires, rows_removed` per batch.
    """
    spark = store.spark
    ids = default_purge_set(store) if batch_ids is None else list(batch_ids)
    for b in ids:
        check_batch_id(b)
    purge = spark.createDataFrame([(b,) for b in ids], "batch_id string")
    plan = cascade_purge_plan(store.parent_pairs(), store.departments, store.jobs, purge).collect()
    go = [r["batch_id"] for r in plan if r["purged"]]
    counts = _rows_per_batch(store, go)
    store.drop_batches(go)
    store.log_status(go, PURGED)
    rows = [
        (
            r["batch_id"],
            r["purged"],
            r["blocking_hires"],
            sum(counts.get((s.name, r["batch_id"]), 0) for s in LOAD_ORDER) if r["purged"] else 0,
        )
        for r in plan
    ]
    return spark.createDataFrame(rows, "batch_id string, purged boolean, blocking_hires bigint, rows_removed bigint")
