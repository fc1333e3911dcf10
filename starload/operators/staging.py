"""Line-level decisions on staged drops: what a load would keep, and why not.

Every staged line of an accepted file gets exactly one fate, the first that
fits:

1. `bad_arity` - its file has a line with the wrong field count;
2. `malformed` - an id field is neither empty, "" nor a 32-bit integer;
3. `repeat` - an earlier line (by file path, then line number) of the same
   drop and table has the same id (NULL counts as a value);
4. `stored` - a committed row already has the id;
5. `orphaned` - a hire whose department or job id is neither committed nor
   added by a well-formed line of the same drop;
6. `accepted`.

Repeats are found with a grouped `min` of the line position per id and a
join back, so a hot id never forces all its lines into one window partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.operators.visibility import committed_dimension, known_ids
from starload.specs import DEPARTMENTS, HIRED_EMPLOYEES, JOBS

FATES = ("bad_arity", "malformed", "repeat", "stored", "orphaned", "accepted")


def known_dimension_keys(departments: DataFrame, jobs: DataFrame, control: DataFrame) -> DataFrame:
    """`table_name, id` of every committed department and job id."""
    parts = [known_ids(df, control).select(F.lit(name).alias("table_name"), "id") for name, df in ((DEPARTMENTS.name, departments), (JOBS.name, jobs))]
    return parts[0].unionByName(parts[1])


def known_keys(
    departments: DataFrame, jobs: DataFrame, hires: DataFrame, control: DataFrame
) -> DataFrame:
    """`table_name, id` of every committed id of the three stored tables."""
    own = known_ids(hires, control).select(F.lit(HIRED_EMPLOYEES.name).alias("table_name"), "id")
    return known_dimension_keys(departments, jobs, control).unionByName(own)


def referenced_keys(staged: DataFrame) -> DataFrame:
    """`table_name, id` of every id the staged lines mention: their own ids and,
    for hires, their department and job ids."""
    own = staged.select("table_name", F.col("id").cast("bigint").alias("id"))
    hires = staged.where(F.col("table_name") == HIRED_EMPLOYEES.name)
    deps = hires.select(F.lit(DEPARTMENTS.name).alias("table_name"), F.col("department_id").cast("bigint").alias("id"))
    jbs = hires.select(F.lit(JOBS.name).alias("table_name"), F.col("job_id").cast("bigint").alias("id"))
    return own.unionByName(deps).unionByName(jbs).where(F.col("id").isNotNull()).distinct()


def relevant_known(known: DataFrame, staged: DataFrame) -> DataFrame:
    """The committed keys that staged lines mention.

    Staged drops are small next to the store, so this semi-join lets the scan
    of the stored ids be filtered by a broadcast of the staged keys instead of
    shuffling every stored id.
    """
    return known.join(referenced_keys(staged), ["table_name", "id"], "left_semi")


def _since(known: DataFrame) -> Column:
    """Drop from which on a key is known; the empty name comes before every drop."""
    return F.col("since") if "since" in known.columns else F.lit("")


def _join_key(column: Column) -> Column:
    """The id as a join key. Lines without one get a key each, so that they do not all
    meet in one task; callers exclude them by a condition of their own."""
    return F.coalesce(column.cast("bigint"), F.xxhash64("file_path", "line_no"))


def with_known_flag(staged: DataFrame, known: DataFrame, flag: str) -> DataFrame:
    """Add `flag`: true when the line's id is committed, else NULL.

    Known keys may carry `since`, the drop that added them; they count for later drops only.
    """
    k = known.select(F.col("table_name").alias("_kt"), F.col("id").alias("_kid"), _since(known).alias("_since"), F.lit(True).alias(flag))
    same = (F.col("table_name") == F.col("_kt")) & (_join_key(F.col("id")) == F.col("_kid"))
    return staged.join(k, same & F.col("id").isNotNull() & (F.col("_since") < F.col("drop")), "left").drop("_kt", "_kid", "_since")


def drop_dimension_ids(staged: DataFrame, gate: str | None = None) -> DataFrame:
    """`drop, table_name, id` of non-NULL ids on well-formed dimension lines.

    `gate="file"` leaves out files that have a line of wrong field count;
    `gate="table"` leaves out a drop's whole table when any of its files has one.
    """
    cond = F.col("well_formed") & (F.col("table_name") != HIRED_EMPLOYEES.name) & F.col("id").isNotNull()
    if gate == "file":
        cond = cond & F.col("file_ok")
    elif gate == "table":
        cond = cond & F.col("table_ok")
    return staged.where(cond).select("drop", "table_name", F.col("id").cast("bigint").alias("id")).distinct()


def with_parent_flags(lines: DataFrame, known: DataFrame, staged: DataFrame, gate: str | None = None) -> DataFrame:
    """Add `dep_ok` and `job_ok`: the hire's department (job) id is committed or
    added by a well-formed line of the same drop. Other lines need no parents."""
    drop_ids = drop_dimension_ids(staged, gate)
    out = lines
    for column, table, flag in (("department_id", DEPARTMENTS.name, "dep_ok"), ("job_id", JOBS.name, "job_ok")):
        before = known.where(F.col("table_name") == table).select(F.col("id").alias("_before"), _since(known).alias("_since"))
        own = drop_ids.where(F.col("table_name") == table).select(F.col("drop").alias("_drop"), F.col("id").alias("_own"))
        key, has_key = _join_key(F.col(column)), F.col(column).isNotNull()
        out = out.join(before, (key == F.col("_before")) & has_key & (F.col("_since") < F.col("drop")), "left")
        out = out.join(own, (key == F.col("_own")) & has_key & (F.col("_drop") == F.col("drop")), "left")
        found = F.col("_before").isNotNull() | F.col("_own").isNotNull()
        out = out.withColumn(flag, (F.col("table_name") != HIRED_EMPLOYEES.name) | found).drop("_before", "_since", "_own", "_drop")
    return out


def line_fates(staged: DataFrame, known: DataFrame) -> DataFrame:
    """Every staged line of an accepted file with its fate (see module doc)."""
    candidates = staged.where(F.col("file_ok") & F.col("well_formed"))
    firsts = candidates.groupBy("drop", "table_name", "id").agg(
        F.min(F.struct("file_path", "line_no")).alias("_first")
    ).withColumnRenamed("drop", "_fd").withColumnRenamed("table_name", "_ft").withColumnRenamed("id", "_fid")
    s = staged.join(
        firsts,
        (F.col("drop") == F.col("_fd"))
        & (F.col("table_name") == F.col("_ft"))
        & F.col("id").eqNullSafe(F.col("_fid")),
        "left",
    ).drop("_fd", "_ft", "_fid")
    s = with_parent_flags(with_known_flag(s, known, "_stored"), known, staged)
    is_first = F.struct("file_path", "line_no").eqNullSafe(F.col("_first"))
    fate = (
        F.when(~F.col("file_ok"), "bad_arity")
        .when(~F.col("well_formed"), "malformed")
        .when(~is_first, "repeat")
        .when(F.col("_stored").isNotNull(), "stored")
        .when(~(F.col("dep_ok") & F.col("job_ok")), "orphaned")
        .otherwise("accepted")
    )
    return s.withColumn("fate", fate).drop("_first", "_stored", "dep_ok", "job_ok")


def load_reconciliation(staged: DataFrame, known: DataFrame) -> DataFrame:
    """Line counts per drop, table and fate; a drop's counts add up to its lines."""
    return (
        line_fates(staged, known)
        .groupBy("drop", "table_name", "fate")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def quarantine_rejects(staged: DataFrame, known: DataFrame) -> DataFrame:
    """Every staged line a load would not store, unchanged, with its reason."""
    return (
        line_fates(staged, known)
        .where(F.col("fate") != "accepted")
        .select("drop", "table_name", "file_path", "line_no", "line", F.col("fate").alias("reason"))
    )


def new_hire_lines(staged: DataFrame, known: DataFrame) -> DataFrame:
    """Well-formed hire lines whose id is NULL or not committed yet (insert-only)."""
    h = staged.where((F.col("table_name") == HIRED_EMPLOYEES.name) & F.col("well_formed"))
    h = with_known_flag(h, known, "_stored")
    return h.where(F.col("_stored").isNull()).drop("_stored")


def new_rows_anti_join(staged: DataFrame, known: DataFrame) -> DataFrame:
    return new_hire_lines(staged, known).select("drop", "file_path", "line_no", "id")


def foreign_key_filter(staged: DataFrame, known: DataFrame) -> DataFrame:
    """New hire lines with the reason a load would drop them (NULL when kept)."""
    h = with_parent_flags(new_hire_lines(staged, known), known, staged)
    reason = F.when(~F.col("dep_ok"), "department").when(~F.col("job_ok"), "job")
    return h.select("drop", "file_path", "line_no", "id", reason.alias("orphan_reason"))


def key_union_distinct(staged: DataFrame, known: DataFrame) -> DataFrame:
    """Per drop with a hire file, the department and job ids a hire may refer to:
    committed ids plus the ids the same drop adds, flagged `is_new`."""
    hire_drops = staged.where(F.col("table_name") == HIRED_EMPLOYEES.name).select(
        F.collect_set("drop")
    ).scalar()
    dims = known.where(F.col("table_name") != HIRED_EMPLOYEES.name)
    stored = dims.select(F.explode(hire_drops).alias("drop"), "table_name", "id")
    added = drop_dimension_ids(staged).join(
        staged.where(F.col("table_name") == HIRED_EMPLOYEES.name).select("drop").distinct(), "drop", "left_semi"
    )
    keys = stored.unionByName(added).distinct()
    flagged = keys.join(
        dims.select("table_name", "id", F.lit(False).alias("_stored")), ["table_name", "id"], "left"
    )
    return flagged.select("drop", "table_name", "id", F.col("_stored").isNull().alias("is_new"))


def dimension_rename_attempts(
    staged: DataFrame, departments: DataFrame, jobs: DataFrame, control: DataFrame
) -> DataFrame:
    """Staged dimension lines that repeat a committed id under another name."""
    stored = committed_dimension(departments, control, "department").select(
        F.lit(DEPARTMENTS.name).alias("_t"), F.col("id").alias("_id"), F.col("department").alias("stored_name")
    ).unionByName(
        committed_dimension(jobs, control, "job").select(
            F.lit(JOBS.name).alias("_t"), F.col("id").alias("_id"), F.col("job").alias("stored_name")
        )
    )
    lines = staged.where(
        F.col("well_formed") & (F.col("table_name") != HIRED_EMPLOYEES.name) & F.col("id").isNotNull()
    )
    j = lines.join(
        stored, (F.col("table_name") == F.col("_t")) & (F.col("id").cast("bigint") == F.col("_id"))
    )
    return j.where(~F.col("name").eqNullSafe(F.col("stored_name"))).select(
        "drop", "table_name", "file_path", "line_no", "id", "stored_name", F.col("name").alias("staged_name")
    )


def replayed_files(lines: DataFrame) -> DataFrame:
    """Files whose content repeats an earlier file line for line.

    Each file gets an order-sensitive fingerprint (line count and two XORs of
    64-bit hashes of line number and text), computed with partial aggregation.
    Files sharing a fingerprint are then checked line by line against the
    group's first file only, so equality is exact and no pairs are formed
    inside a group.
    """
    sig = lines.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("staged_at").alias("staged_at"),
        F.bit_xor(F.xxhash64("line_no", "line")).alias("_h1"),
        F.bit_xor(F.xxhash64("line", "line_no", F.lit("fingerprint"))).alias("_h2"),
    )
    firsts = sig.groupBy("lines", "_h1", "_h2").agg(
        F.min(F.struct("staged_at", "file_path")).alias("_first")
    )
    cand = sig.join(firsts, ["lines", "_h1", "_h2"]).where(
        F.col("file_path") != F.col("_first.file_path")
    ).select("file_path", F.col("_first.file_path").alias("first_path"), "lines")
    a = lines.select("file_path", "line_no", "line")
    b = lines.select(
        F.col("file_path").alias("_fp"), F.col("line_no").alias("_ln"), F.col("line").alias("_l")
    )
    matched = (
        cand.join(a, "file_path")
        .join(b, (F.col("first_path") == F.col("_fp")) & (F.col("line_no") == F.col("_ln")), "left")
        .groupBy("file_path", "first_path", "lines")
        .agg(F.count_if(F.col("line").eqNullSafe(F.col("_l"))).alias("_same"))
    )
    return matched.where(F.col("_same") == F.col("lines")).select("file_path", "first_path", "lines")
