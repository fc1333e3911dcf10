"""Keep the good lines of drops that a few bad lines would sink.

Every staged line is added, skipped (its id is stored already) or set aside with a
reason. Drops count in ascending name, and each sees what earlier ones added. That
order needs no loop: an id is added by the first drop that has a good line for it,
so the smallest drop name per id says from when on it is known.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.operators import quality
from starload.specs import DEPARTMENTS, HIRED_EMPLOYEES, JOBS, LOAD_ORDER, MAX_NAME_CHARS

#: Drop name of what the store held before; it sorts before every other.
STORED = ""


def line_fault() -> Column:
    """Why a line cannot be stored whatever else is known; NULL for a good line.

    A line that an earlier run set aside keeps its reason (`held_for`), so that a
    rerun does not add what is out for correction.
    """
    is_dimension = F.col("table_name") != HIRED_EMPLOYEES.name
    return (
        F.when(F.col("held_for").isNotNull(), F.col("held_for"))
        .when(~F.col("arity_ok"), "wrong field count")
        .when(~F.col("well_formed"), "malformed id")
        .when(F.col("id").isNull(), "no id")
        .when(is_dimension & F.col("name").isNull(), "no name")
        .when(F.char_length("name") > MAX_NAME_CHARS, "long name")
    )


def _with_since(keys: DataFrame, known: DataFrame) -> DataFrame:
    """Add `since`, the first drop that adds an id: the store itself, or the first whose `parents_ok` is true.

    Stored ids are looked up right before the drops of an id are compared: both need
    the keys dealt out by id, so they move once.
    """
    every = Window.partitionBy("table_name", "id")
    first = F.min(F.when(F.col("_stored"), F.lit(STORED)).when(F.col("parents_ok"), F.col("drop"))).over(every)
    return keys.join(known.withColumn("_stored", F.lit(True)), ["table_name", "id"], "left").withColumn("since", first).drop("_stored")


def key_fates(good: DataFrame, known: DataFrame) -> DataFrame:
    """What becomes of the first good line of every drop, table and id.

    `known` has the table name and id of every stored row. `since` is the drop from
    which on the id is known, if any. Only hires can be orphaned.
    """
    first = F.min(F.struct("file_path", "line_no", "department_id", "job_id")).alias("first")
    keys = good.groupBy("drop", "table_name", F.col("id").cast("bigint").alias("id")).agg(first)
    dimensions = keys.where(F.col("table_name") != HIRED_EMPLOYEES.name).withColumn("parents_ok", F.lit(True))
    dimensions = _with_since(dimensions, known)

    parents = known_since(known, dimensions)
    hires = keys.where(F.col("table_name") == HIRED_EMPLOYEES.name)
    for column, table in (("department_id", DEPARTMENTS.name), ("job_id", JOBS.name)):
        own = parents.where(F.col("table_name") == table).select(F.col("id").alias("_parent"), F.col("since").alias(f"_{column}"))
        hires = hires.join(own, F.col(f"first.{column}").cast("bigint") == F.col("_parent"), "left").drop("_parent")
    in_time = (F.col("_department_id") <= F.col("drop")) & (F.col("_job_id") <= F.col("drop"))
    hires = hires.withColumn("parents_ok", F.coalesce(in_time, F.lit(False))).drop("_department_id", "_job_id")
    hires = _with_since(hires, known)

    fate = F.when(F.col("since") < F.col("drop"), "skipped").when(F.col("parents_ok"), "added").otherwise("set aside")
    return dimensions.unionByName(hires).withColumn("fate", fate)


def known_since(known: DataFrame, keys: DataFrame) -> DataFrame:
    """`table_name, id, since` of every id that is stored or that a drop adds."""
    stored = known.select("table_name", "id", F.lit(STORED).alias("since"))
    added = keys.where("since is not null").select("table_name", "id", "since")
    return stored.unionByName(added).groupBy("table_name", "id").agg(F.min("since").alias("since"))


def judged_lines(staged: DataFrame, keys: DataFrame) -> DataFrame:
    """The staged lines with their fate and, where they are set aside, the reason."""
    lines = staged.withColumn("fault", line_fault()).drop("arity_ok", "well_formed", "table_ok")
    bad = lines.where("fault is not null").select("*", F.lit("set aside").alias("fate"), F.col("fault").alias("reason"))
    own = keys.select("drop", "table_name", F.col("id").cast("int").alias("id"), "first", F.col("fate").alias("_fate"))
    good = lines.where("fault is null").join(own, ["drop", "table_name", "id"])
    is_first = (F.col("file_path") == F.col("first.file_path")) & (F.col("line_no") == F.col("first.line_no"))
    fate = F.when(is_first, F.col("_fate")).otherwise("set aside")
    reason = F.when(~is_first, "repeated id").when(F.col("_fate") == "set aside", "unknown department or job")
    good = good.withColumn("fate", fate).withColumn("reason", reason).drop("first", "_fate")
    return good.unionByName(bad).drop("fault")


def rescue_outcomes(judged: DataFrame, staged: DataFrame, since: DataFrame) -> DataFrame:
    """Lines per drop by fate, and whether an ordinary load would have failed the drop.

    `since` comes from `known_since`, for all tables.
    """
    of_fate = lambda fate: F.col("fate") == fate
    counts = judged.groupBy("drop").agg(
        *(F.count_if(of_fate("added") & (F.col("table_name") == s.name)).alias(f"{s.name}_inserted") for s in LOAD_ORDER),
        F.count_if(of_fate("set aside")).alias("set_aside"), F.count_if(of_fate("skipped")).alias("skipped"),
    )
    flagged = quality.with_new_flag(staged, since, gate="table")
    # The outcomes read the lines several times, so what they read is kept.
    flagged = flagged.select("drop", "table_name", "id", "name", "well_formed", "table_ok", "is_new").checkpoint(eager=True)
    ordinary = quality.drop_outcomes(flagged)
    return counts.join(ordinary.select("drop", (F.col("status") == "FAILED").alias("rescued")), "drop").select(
        "drop", "rescued", *(f"{s.name}_inserted" for s in LOAD_ORDER), "set_aside", "skipped"
    )
