"""The rows that count, one per id, kept as tables so that reports need not pick them again.

They are a serving copy inside the store's own folder (see `sources.export`). Reading
them first folds in what changed since: batches that were committed, also late ones,
rolled back or loaded anew. Only the ids these hold are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from starload.sources.export import ExportTarget, export_committed
from starload.specs import LOAD_ORDER
from starload.store import Store


def committed_tables(store: Store) -> dict[str, DataFrame]:
    """Departments, jobs and hires with one row per committed id, as of now.

    Reports take these with `control=None` and read them without a shuffle by id.
    """
    target = ExportTarget(path=store.folder("committed"))
    export_committed(store.spark, {s.name: store.table(s.name) for s in LOAD_ORDER}, store.statuses(), target)
    return {s.name: target.served(store.spark, s.name) for s in LOAD_ORDER}
