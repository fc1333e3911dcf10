"""A serving copy of the committed star schema, kept right by changing only wrong rows.

The copy lives in any DataFrame sink: a folder of Parquet tables, or a database through
Spark's JDBC source (`format="jdbc"` with `url` and connection options; each table goes
to a `dbtable` of the same name). All writes are appends:

- `departments`, `jobs`, `hired_employees`: served rows, with the export that wrote them;
- `replaced_rows`: ids whose rows from earlier exports no longer count;
- `exports`: the batches that each export covers. It is written last, and rows of an
  export without it are not read, so a stopped export is made good by the next.

An export compares the batches committed now with those of the last export. Only ids in
batches that joined, left or were loaded anew since can have a wrong row. For these the
served row is compared with the right one, that of the id's earliest committed batch.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators.visibility import earliest_batch_rows, success_batches
from starload.session import ensure_checkpoint_dir
from starload.specs import LOAD_ORDER, SPECS

EXPORTS = "exports"
EXPORTS_SCHEMA = "export_id string, position bigint, batch_id string, last_event bigint, created_at timestamp"
REPLACED = "replaced_rows"
REPLACED_SCHEMA = "table_name string, id bigint, old_batch_id string, export_id string"


@dataclass
class ExportTarget:
    """Where exported tables go: `format` plus a folder (files) or options (jdbc)."""

    format: str = "parquet"
    path: str | None = None
    options: dict = field(default_factory=dict)

    def _opts(self, table: str) -> dict:
        if self.format == "jdbc":
            return {**self.options, "dbtable": table}
        return dict(self.options)

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """A table as it is stored; one that does not exist yet has no rows."""
        schema = {EXPORTS: EXPORTS_SCHEMA, REPLACED: REPLACED_SCHEMA}.get(table)
        if schema is None:
            schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SPECS[table].stored_schema) + ", export_id string"
        reader = spark.read.format(self.format).options(**self._opts(table))
        try:
            return reader.load() if self.format == "jdbc" else reader.schema(schema).load(f"{self.path}/{table}")
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or re.search("does(n't| not) exist", str(err).lower()):
                return spark.createDataFrame([], schema)
            raise

    def append(self, table: str, rows: DataFrame) -> None:
        writer = rows.write.format(self.format).mode("append").options(**self._opts(table))
        if self.format == "jdbc":
            writer.save()
        else:
            writer.save(f"{self.path}/{table}")

    def served(self, spark: SparkSession, table: str) -> DataFrame:
        """The rows that readers should see, with the table's own columns."""
        done = self.read(spark, EXPORTS).select("export_id", "position").distinct()
        gone = self.read(spark, REPLACED).where(F.col("table_name") == table).join(done, "export_id")
        gone = gone.select(F.col("id").alias("_id"), F.col("position").alias("_gone_at"))
        rows = self.read(spark, table).join(done, "export_id")
        return rows.join(gone, (F.col("id") == F.col("_id")) & (F.col("position") < F.col("_gone_at")), "left_anti").select(*SPECS[table].columns)


def row_changes(served: DataFrame, right: DataFrame) -> DataFrame:
    """`id, old, new` for every id whose served row is not the right one; either may be missing."""
    whole = lambda df, name: df.select("id", F.struct(*df.columns).alias(name))
    both = whole(served, "old").join(whole(right.select(*served.columns), "new"), "id", "full")
    return both.where(~F.col("old").eqNullSafe(F.col("new")))


def _covered(spark: SparkSession, target: ExportTarget) -> tuple[int, DataFrame]:
    """Position of the last finished export, and the batches it covers."""
    exports = target.read(spark, EXPORTS)
    position = exports.agg(F.max("position")).first()[0] or 0
    return position, exports.where((F.col("position") == position) & F.col("batch_id").isNotNull())


def export_committed(spark: SparkSession, tables: dict[str, DataFrame], control: DataFrame, target: ExportTarget) -> DataFrame:
    """Bring the serving copy up to the batches that `control` has as committed.

    `control` may carry `last_event` (see `Store.statuses`), which also tells apart two
    loads of the same batch. Returns the changes: table_name, id, action (insert, replace
    or remove), old_batch_id and new_batch_id. Running it again changes nothing.
    """
    ensure_checkpoint_dir(spark)
    position, before = _covered(spark, target)
    event = F.col("last_event") if "last_event" in control.columns else F.lit(0).cast("bigint")
    now = success_batches(control).join(control.select("batch_id", event.alias("last_event")), "batch_id").checkpoint(eager=True)
    same = ["batch_id", "last_event", "created_at"]
    changed = now.join(before, same, "left_anti").select("batch_id").unionByName(before.join(now, same, "left_anti").select("batch_id")).distinct()
    changed = changed.checkpoint(eager=True)
    export_id, changes = uuid.uuid4().hex, []
    if changed.isEmpty():
        return spark.createDataFrame([], "table_name string, id bigint, action string, old_batch_id string, new_batch_id string")
    for spec in LOAD_ORDER:
        stored, served = tables[spec.name].select(*spec.columns), target.served(spark, spec.name)
        if position:
            touched = stored.select("id", "batch_id").unionByName(served.select("id", "batch_id")).join(changed, "batch_id", "left_semi").select("id").distinct()
            touched = touched.checkpoint(eager=True)
            stored, served = (df.join(touched, "id", "left_semi") for df in (stored, served))
        right = earliest_batch_rows(stored, control, spec.columns)
        found = row_changes(served.select(*spec.columns), right).checkpoint(eager=True)
        target.append(spec.name, found.where("new is not null").select("new.*", F.lit(export_id).alias("export_id")))
        replaced = found.where("old is not null").select(F.lit(spec.name).alias("table_name"), "id", F.col("old.batch_id").alias("old_batch_id"))
        target.append(REPLACED, replaced.withColumn("export_id", F.lit(export_id)))
        action = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "remove").otherwise("replace")
        changes.append(found.select(
            F.lit(spec.name).alias("table_name"), "id", action.alias("action"), F.col("old.batch_id").alias("old_batch_id"), F.col("new.batch_id").alias("new_batch_id")
        ))
    # An export that covers no batch has one row without a batch, so that it counts as finished.
    covered = spark.createDataFrame([(export_id, position + 1)], "export_id string, position bigint").join(now, how="left")
    target.append(EXPORTS, covered.coalesce(1).select("export_id", "position", "batch_id", "last_event", "created_at"))
    return reduce(DataFrame.unionByName, changes)
