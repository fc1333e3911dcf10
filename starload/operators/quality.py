"""Validation of staged drops before anything is written.

The checks follow the loader's rules, per drop and table:

- arity gate: every line of a file has the table's field count (2 or 5);
- duplicate keys: an id (NULL included) on two or more well-formed lines;
- empty names: a department or job line without a name;
- nothing new: a table with input that would add no row;
- constraints: a row to append with a NULL id or a name over 255 characters.

`batch_verdict` turns them into the loader's ordered error messages, and
`drop_outcomes` into the status and insert counts of loading each drop alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.operators.staging import drop_dimension_ids, with_known_flag, with_parent_flags
from starload.specs import HIRED_EMPLOYEES, LOAD_ORDER, MAX_NAME_CHARS, SPECS, SUCCESS, TableSpec

CONSTRAINT_MESSAGE = f"A new row has no id or a name over {MAX_NAME_CHARS} characters."
# Error messages of a rejected drop, in the order they are reported.
SCHEMA_MESSAGE = "{file} does not match the expected schema."
MISSING_COLUMNS_MESSAGE = "{file} schema mismatch."
DUPLICATE_MESSAGE = "Duplicate IDs in {file}"
EMPTY_NAME_MESSAGES = {
    "departments": "Empty department names in departments.csv",
    "jobs": "Empty job names in jobs.csv",
}
NOTHING_NEW_MESSAGES = {
    "departments": "No new departments to insert.",
    "jobs": "No new jobs to insert.",
    "hired_employees": "No valid hired employees to insert.",
}


def arity_gate(staged: DataFrame) -> DataFrame:
    """Per accepted file: lines, lines with a wrong field count, and whether it passes."""
    return staged.groupBy("file_path", "table_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~F.col("arity_ok")).alias("bad_lines"),
    ).withColumn("passes", F.col("bad_lines") == 0)


def duplicate_keys(staged: DataFrame) -> DataFrame:
    """Ids on two or more well-formed lines of one drop and table (NULL is a value)."""
    return (
        staged.where("well_formed")
        .groupBy("drop", "table_name", "id")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") >= 2)
    )


def null_names(staged: DataFrame) -> DataFrame:
    """Well-formed department and job lines whose name is empty or ""."""
    return staged.where(
        F.col("well_formed")
        & (F.col("table_name") != HIRED_EMPLOYEES.name)
        & F.col("name").isNull()
    ).select("drop", "table_name", "file_path", "line_no")


def with_new_flag(staged: DataFrame, known: DataFrame, gate: str | None = None) -> DataFrame:
    """Add `is_new`: a well-formed line with an id that is NULL or not committed,
    and for a hire, department and job ids that are committed or new in the drop."""
    s = with_parent_flags(with_known_flag(staged, known, "_stored"), known, staged, gate)
    flag = F.col("well_formed") & F.col("_stored").isNull() & F.col("dep_ok") & F.col("job_ok")
    return s.withColumn("is_new", flag).drop("_stored", "dep_ok", "job_ok")


def _distinct_new_ids(cond):
    """Distinct ids among lines meeting `cond`, where NULL counts as one value."""
    return F.count_distinct(F.when(cond, F.col("id"))) + F.max(
        F.when(cond & F.col("id").isNull(), 1).otherwise(0)
    )


def nothing_new(staged: DataFrame, known: DataFrame) -> DataFrame:
    """Per drop and table with input: lines, distinct new ids, and whether the
    load would add nothing. Dimension files with a wrong field count add no
    parents for the drop's hires."""
    s = with_new_flag(staged, known, gate="file")
    return s.groupBy("drop", "table_name").agg(
        F.count(F.lit(1)).alias("lines"),
        _distinct_new_ids(F.col("is_new")).cast("bigint").alias("new_rows"),
    ).withColumn("nothing_new", F.col("new_rows") == 0)


def constraint_check(staged: DataFrame, known: DataFrame) -> DataFrame:
    """Rows a load would append that break a stored constraint, counted per rule:
    `null_id`, `long_name` (over 255 characters) and `repeated_id`."""
    return violations(with_new_flag(staged, known))


def violations(flagged: DataFrame) -> DataFrame:
    """`constraint_check` of lines that already carry `is_new`."""
    rows = flagged.where("is_new")
    repeated = (
        rows.groupBy("drop", "table_name", "id")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= 2)
        .groupBy("drop", "table_name")
        .agg(F.sum("n").alias("violations"))
        .select("drop", "table_name", F.lit("repeated_id").alias("rule"), "violations")
    )
    simple = rows.groupBy("drop", "table_name").agg(
        F.count_if(F.col("id").isNull()).alias("null_id"),
        F.count_if(F.char_length("name") > MAX_NAME_CHARS).alias("long_name"),
    )
    unpivoted = simple.select(
        "drop",
        "table_name",
        F.explode(
            F.array(
                F.struct(F.lit("null_id").alias("rule"), F.col("null_id").alias("violations")),
                F.struct(F.lit("long_name").alias("rule"), F.col("long_name").alias("violations")),
            )
        ).alias("_r"),
    ).select("drop", "table_name", "_r.rule", "_r.violations")
    return unpivoted.unionByName(repeated).where(F.col("violations") > 0).select(
        "drop", "table_name", "rule", F.col("violations").cast("bigint").alias("violations")
    )


def _table_flags(s: DataFrame) -> DataFrame:
    """Per drop and table: the verdict flags, after the per-table arity gate.

    Takes lines flagged by `with_new_flag` with the gate "table".
    """
    gated = F.col("table_ok")
    per = s.groupBy("drop", "table_name").agg(
        (~F.min("table_ok")).alias("arity_err"),
        F.count_if(gated).alias("lines"),
        F.count_if(gated & F.col("well_formed")).alias("wf_lines"),
        F.count_if(gated & F.col("is_new")).alias("new_lines"),
        F.count_if(
            gated & F.col("well_formed") & (F.col("table_name") != HIRED_EMPLOYEES.name) & F.col("name").isNull()
        ).alias("empty_names"),
    )
    dups = (
        s.where(F.col("table_ok") & F.col("well_formed"))
        .groupBy("drop", "table_name", "id")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= 2)
        .select("drop", "table_name", F.lit(True).alias("dup_err"))
        .distinct()
    )
    out = per.join(dups, ["drop", "table_name"], "left")
    return out.select(
        "drop",
        "table_name",
        "arity_err",
        F.coalesce("dup_err", F.lit(False)).alias("dup_err"),
        (F.col("empty_names") > 0).alias("empty_err"),
        ((F.col("lines") > 0) & (F.col("new_lines") == 0)).alias("nonew_err"),
    )


def _ordered_errors(flags: DataFrame) -> DataFrame:
    """Collapse per-table flags into one ordered error array per drop."""
    names = [s.name for s in LOAD_ORDER]
    kinds = ("arity_err", "dup_err", "empty_err", "nonew_err")
    wide = flags.groupBy("drop").agg(
        *[
            F.coalesce(F.max(F.when(F.col("table_name") == t, F.col(k))), F.lit(False)).alias(f"{t}__{k}")
            for t in names
            for k in kinds
        ]
    )
    messages = [F.when(F.col(f"{t}__arity_err"), F.lit(SCHEMA_MESSAGE.format(file=SPECS[t].file_name))) for t in names]
    for t in names:
        messages.append(F.when(F.col(f"{t}__dup_err"), F.lit(DUPLICATE_MESSAGE.format(file=SPECS[t].file_name))))
        if t in EMPTY_NAME_MESSAGES:
            messages.append(F.when(F.col(f"{t}__empty_err"), F.lit(EMPTY_NAME_MESSAGES[t])))
        messages.append(F.when(F.col(f"{t}__nonew_err"), F.lit(NOTHING_NEW_MESSAGES[t])))
    errors = F.array_compact(F.array(*messages))
    return wide.select("drop", errors.alias("errors"))


def batch_verdict(staged: DataFrame, known: DataFrame) -> DataFrame:
    """Each drop's validation errors in the loader's fixed order; any error fails it.

    Of new rows it only counts whether a table has any. So the lines are flagged with that,
    at most three rows for each drop, and the other checks read them where they lie.
    """
    new = with_new_flag(staged, known, gate="table").where(F.col("table_ok") & F.col("is_new"))
    adding = new.select("drop", "table_name").distinct().withColumn("is_new", F.lit(True))
    return verdicts(staged.join(F.broadcast(adding), ["drop", "table_name"], "left"))


def verdicts(flagged: DataFrame) -> DataFrame:
    """`batch_verdict` of lines that already carry `is_new`, set with the gate "table"."""
    out = _ordered_errors(_table_flags(flagged))
    return out.select("drop", "errors", (F.size("errors") > 0).alias("failed"))


def drop_outcomes(flagged: DataFrame) -> DataFrame:
    """Status and new-row counts of loading each drop, from its flagged lines.

    `flagged` comes from `with_new_flag` with the gate "table"; it is read several
    times, so callers keep it. A drop fails on any verdict error or constraint
    violation; its counts are then 0. Otherwise each table adds its new rows.
    """
    broken = violations(flagged).where(F.col("rule") != "repeated_id").select("drop").distinct()
    news = flagged.where("is_new").groupBy("drop").agg(
        *[F.count_if(F.col("table_name") == s.name).alias(f"{s.name}_inserted") for s in LOAD_ORDER]
    )
    out = verdicts(flagged).join(broken.withColumn("_broken", F.lit(True)), "drop", "left").join(news, "drop", "left")
    failed = F.col("failed") | F.col("_broken").isNotNull()
    status = F.when(failed, F.lit("FAILED")).otherwise(F.lit("SUCCESS"))
    counts = [
        F.when(failed, F.lit(0)).otherwise(F.coalesce(F.col(f"{s.name}_inserted"), F.lit(0))).cast("bigint").alias(f"{s.name}_inserted")
        for s in LOAD_ORDER
    ]
    errors = F.when(failed & (F.size("errors") == 0), F.array(F.lit(CONSTRAINT_MESSAGE))).otherwise(F.col("errors"))
    return out.select("drop", status.alias("status"), *counts, errors.alias("errors"))


def _candidates(staged: DataFrame, known: DataFrame) -> DataFrame:
    """The lines that a drop without a fault of its own may add, as short rows.

    Their ids are not committed. `_department` and `_job` name a parent that neither the
    store nor the drop itself has, so that an earlier drop must bring it; `_breaks` marks
    rows that the store refuses.
    """
    hire = F.col("table_name") == HIRED_EMPLOYEES.name
    lines = staged.where(F.col("well_formed") & (~hire | (F.col("department_id").isNotNull() & F.col("job_id").isNotNull())))
    breaks = F.col("id").isNull() | F.coalesce(F.char_length("name") > MAX_NAME_CHARS, F.lit(False))
    lines = lines.select("drop", "table_name", F.col("id").cast("bigint").alias("id"), "department_id", "job_id", breaks.alias("_breaks"))
    fresh = lines.join(known.select("table_name", "id"), ["table_name", "id"], "left_anti")
    own = drop_dimension_ids(staged)
    for column, table, missing in (("department_id", "departments", "_department"), ("job_id", "jobs", "_job")):
        stored = known.where(F.col("table_name") == table).select(F.col("id").alias(column), F.lit(True).alias("_known"))
        added = own.where(F.col("table_name") == table).select("drop", F.col("id").alias(column), F.lit(True).alias("_own"))
        fresh = fresh.withColumn(column, F.col(column).cast("bigint")).join(stored, column, "left").join(added, ["drop", column], "left")
        fresh = fresh.withColumn(missing, F.when(F.col("_known").isNull() & F.col("_own").isNull(), F.col(column))).drop("_known", "_own", column)
    return fresh


def _with_first_adding(candidates: DataFrame, good: list[str]) -> DataFrame:
    """Candidates whose parents are there when their drop is loaded, with `since`, the first drop that adds the id.

    `good` names the drops that succeed.
    """
    succeeds = F.col("drop").isin(good)
    waits = F.col("_department").isNotNull() | F.col("_job").isNotNull()
    brought = candidates.where(succeeds & (F.col("table_name") != HIRED_EMPLOYEES.name)).groupBy("table_name", "id").agg(F.min("drop").alias("_since"))
    waiting = candidates.where(waits)
    for column, table in (("_department", "departments"), ("_job", "jobs")):
        parents = brought.where(F.col("table_name") == table).select(F.col("id").alias(column), "_since")
        there = F.col(column).isNull() | (F.col("_since") < F.col("drop"))
        waiting = waiting.join(parents, column, "left").where(there).drop("_since")
    ready = candidates.where(~waits).unionByName(waiting).drop("_department", "_job")
    # A drop in which an id repeats has a fault of its own, so an id has one row a drop at most.
    return ready.withColumn("since", F.min(F.when(succeeds, F.col("drop"))).over(Window.partitionBy("table_name", "id")))


def outcomes_in_turn(staged: DataFrame, known: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Flagged lines and outcomes of drops loaded one after another, by ascending name.

    What a drop adds depends only on which drops before it succeed. So all drops are
    judged at once, in rounds: a round takes it that those succeed that did in the round
    before, and before the first round all that have no fault of their own. When a round
    confirms what it took for granted, its outcomes are those of loading in turn: the
    first drop depends on nothing, and each later one only on drops before it. Rounds
    follow how far outcomes depend on each other, not how many drops there are. They read
    short rows of what may be added; the lines themselves are judged once, at the end.
    """
    faults = staged.where(~F.col("table_ok")).select("drop").unionByName(duplicate_keys(staged).select("drop")).unionByName(null_names(staged).select("drop"))
    faulty = [r["drop"] for r in faults.distinct().collect()]
    sound = staged.where(~F.col("drop").isin(faulty))
    tables = {(r["drop"], r["table_name"]) for r in sound.select("drop", "table_name").distinct().collect()}
    candidates = _candidates(sound, known).checkpoint(eager=True)
    good = {drop for drop, _ in tables}
    while True:
        ready = _with_first_adding(candidates, sorted(good))
        new = ready.where(F.col("id").isNull() | F.col("since").isNull() | (F.col("since") >= F.col("drop")))
        found = {(r["drop"], r["table_name"]): r["broken"] for r in new.groupBy("drop", "table_name").agg(F.max("_breaks").alias("broken")).collect()}
        failed = {drop for drop, table in tables if found.get((drop, table), True)}
        confirmed = {drop for drop, _ in tables} - failed
        if confirmed == good:
            break
        good = confirmed
    added = ready.where((F.col("since") == F.col("drop")) & F.col("id").isNotNull()).select("table_name", "id", "since")
    flagged = with_new_flag(staged, known.withColumn("since", F.lit("")).unionByName(added), gate="table").checkpoint(eager=True)
    return flagged, drop_outcomes(flagged).checkpoint(eager=True)


def missing_columns(df: DataFrame, spec: TableSpec) -> list[str]:
    """Names of the spec's CSV columns that the relation lacks (schema-only check)."""
    have = set(df.columns)
    return [c for c in spec.csv_fields if c not in have]


def required_columns(relations: dict[str, DataFrame]) -> DataFrame:
    """Per incoming relation: its rows, the columns its table requires and the
    ones it lacks. A relation with missing columns is rejected before any
    other check (`ok` false)."""
    parts = []
    for table, df in relations.items():
        spec = SPECS[table]
        missing = missing_columns(df, spec)
        parts.append(
            df.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(table).alias("table_name"),
                F.array(*[F.lit(c) for c in spec.csv_fields]).alias("required"),
                F.array(*[F.lit(c) for c in missing]).cast("array<string>").alias("missing"),
                "rows",
                F.lit(not missing).alias("ok"),
                F.lit(MISSING_COLUMNS_MESSAGE.format(file=spec.file_name) if missing else None).cast("string").alias("error"),
            )
        )
    return reduce(lambda a, b: a.unionByName(b), parts)

