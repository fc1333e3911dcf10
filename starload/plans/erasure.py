"""Erase people's names on request, from stored hires and from the staged lines they came in.

Only the name goes: every hire, line and field stays, so no count changes. Both kinds of rows
lie in tables partitioned by where they came from (batch or file). A partition with a name
to erase is written anew as a whole; the others aren't touched.

The new partitions are first written to a table of their own, named in the log, and then put
in place of the old ones. If a run stops in between, `put_in_place` with that table ends its work.
Copies made earlier, such as exports, keep their names until they are made anew.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.sources.landing import LANDING_ROOT
from starload.store import Store

LOG = logging.getLogger(__name__)
OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"
#: Up to so many requested ids, every task gets all of them (under 300 MB), and rows are changed where they are read.
MOST_SHARED_REQUESTS = 5_000_000


def owner_of(line: Column) -> Column:
    """The hire id that a line begins with, if it has fields enough to hold a name."""
    first = F.trim(F.substring_index(line, ",", 1))
    return F.when((F.regexp_count(line, F.lit(",")) >= 4) & first.rlike(r"^[0-9]{1,18}\z"), first.try_cast("bigint"))


def without_name(line: Column) -> Column:
    """The line without the text between its first comma and the third from the end; commas stay."""
    first, last = F.substring_index(line, ",", 1), F.substring_index(line, ",", -3)
    name = F.substring(line, F.length(first) + 2, F.length(line) - F.length(first) - F.length(last) - 2)
    return F.concat(first, F.lit(","), F.regexp_replace(name, "[^,]+", ""), F.lit(","), last)


def put_in_place(store: Store, table: str, staged: str) -> None:
    """Replace those partitions of a table that the staged table holds. Safe to repeat."""
    conf, rows = store.spark.conf, store.spark.table(store.name(staged))
    before = conf.get(OVERWRITE_MODE)
    conf.set(OVERWRITE_MODE, "dynamic")
    try:
        rows.select(*store.spark.table(store.name(table)).columns).write.insertInto(store.name(table), overwrite=True)
    finally:
        conf.set(OVERWRITE_MODE, before)


def rows_of_changed(rows: DataFrame, counts: DataFrame, part: str) -> DataFrame:
    """The rows of the partitions that `counts` lists; no other partition is read.

    Spark leaves partitions out by a join only if the other side has a condition, which
    here holds for every row.
    """
    return rows.join(F.broadcast(counts.where("erased > 0")), part, "left_semi")


def _erase(store: Store, table: str, part: str, column: str, key: Column, erased: Column, wanted: DataFrame, few: bool, within: Column) -> DataFrame:
    """Write `erased` to `column` in the rows whose key is in `wanted`; returns the number of changed rows by partition.

    With `few` keys no row is moved to find them, so rows stay with others of their partition.
    """
    spark = store.spark
    spark.catalog.refreshTable(store.name(table))
    rows, wanted = spark.table(store.name(table)), F.broadcast(wanted) if few else wanted
    keyed = rows.where(within).withColumn("_key", key).withColumn("_erased", erased)
    changed = keyed.join(wanted, "_key", "left_semi").where((F.col(column) != "") & ~F.col(column).eqNullSafe(F.col("_erased")))
    counts = changed.groupBy(part).agg(F.count("*").alias("erased")).checkpoint()
    if not counts.isEmpty():
        value = F.when(F.col("_wanted"), F.col("_erased")).otherwise(F.col(column))
        anew = rows_of_changed(keyed, counts, part).join(wanted.withColumn("_wanted", F.lit(True)), "_key", "left")
        anew = anew.withColumn(column, value).select(*rows.columns)
        staged = f"erasing_{table}_{uuid.uuid4().hex[:12]}"
        LOG.info("New partitions of %s are written to %s", table, staged)
        (anew if few else anew.hint("rebalance", part)).write.saveAsTable(store.name(staged))
        put_in_place(store, table, staged)
        spark.sql(f"DROP TABLE {store.name(staged)}")
        spark.catalog.refreshTable(store.name(table))
    return counts.select(F.lit(table).alias("source"), F.col(part).alias("part"), "erased")


def erase_names(store: Store, requests: DataFrame, lines_table: str = "landing_lines", root: str = LANDING_ROOT) -> DataFrame:
    """Erase the names of the hires whose `id` is requested; returns `source, part, erased`.

    Stored rows get a null name, whatever their batch. `lines_table` is a table of the store's
    database with staged lines, partitioned by `file_path`. Lines lose their name in all
    files but those of departments and jobs, also where a load would reject them. Names that are null or
    empty already don't count, so a second run changes nothing.
    """
    wanted = requests.where("id is not null").select(F.col("id").alias("_key")).distinct().checkpoint()
    few = wanted.count() <= MOST_SHARED_REQUESTS
    hires = _erase(store, "hired_employees", "batch_id", "name", F.col("id"), F.lit(None).cast("string"), wanted, few, F.lit(True))
    path, line = F.col("file_path"), F.col("line")
    is_hire_file = ~(path.startswith(f"{root}/departments/") | path.startswith(f"{root}/jobs/"))
    # Lines of nobody get negative keys, which no request has, so that the join spreads them.
    key = F.coalesce(owner_of(line), -F.col("line_no").cast("bigint") - 1)
    lines = _erase(store, lines_table, "file_path", "line", key, without_name(line), wanted.where("_key >= 0"), few, is_hire_file)
    return hires.unionByName(lines)
