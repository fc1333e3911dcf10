"""Staged CSV lines: which table and drop a file feeds, and what each line holds.

Staged files live under `<root>/<table>/<drop>-<suffix>.csv`, where `<table>`
is departments, jobs or hired_employees and `<drop>` names the set of files
staged together for one load. Any other file (another folder, another
extension) is never loaded. Lines are kept one row per line
(`file_path, line_no, line, staged_at`).

`staged_lines` parses every line of an accepted file once into typed columns
plus flags (field count, integer fields, well-formed). All checks and loads
are then joins and aggregates over that one frame.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions import (
    field,
    int32_field,
    int32_field_ok,
    parse_utc_timestamp,
    split_fields,
    text_field,
)
from starload.specs import HIRED_EMPLOYEES, SPECS

LANDING_ROOT = "/landing"
TABLE_ALTERNATIVES = "|".join(SPECS)


def drop_file_pattern(root: str = LANDING_ROOT) -> str:
    """`<root>/<table>/<drop>-<suffix>.csv`; group 1 is the table, group 2 the drop."""
    return rf"^{root.rstrip('/')}/({TABLE_ALTERNATIVES})/([^/]+)-[^/-]*\.csv$"


def table_file_pattern(root: str = LANDING_ROOT) -> str:
    """`<root>/<table>/<name>.csv`; group 1 is the table."""
    return rf"^{root.rstrip('/')}/({TABLE_ALTERNATIVES})/[^/]+\.csv$"


def expected_arity(table: Column) -> Column:
    expr = None
    for spec in SPECS.values():
        expr = (F.when if expr is None else expr.when)(table == spec.name, F.lit(spec.arity))
    return expr


def landing_files(lines: DataFrame, root: str = LANDING_ROOT) -> DataFrame:
    """One row per staged file: whether a load may read it, its table and drop,
    its number of lines and its arrival time."""
    pattern = drop_file_pattern(root)
    files = lines.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines"), F.min("staged_at").alias("staged_at")
    )
    accepted = F.col("file_path").rlike(pattern)
    return files.select(
        "file_path",
        accepted.alias("accepted"),
        F.when(accepted, F.regexp_extract("file_path", pattern, 1)).alias("table_name"),
        F.when(accepted, F.regexp_extract("file_path", pattern, 2)).alias("drop"),
        "lines",
        "staged_at",
    )


def _parsed(lines: DataFrame, table: Column) -> DataFrame:
    """Split and type every line for the table it belongs to.

    The split is a projection of its own, so that it runs once a line and not once for
    every mention of a field.
    """
    kept, lines, table = lines.columns, lines.select("*", split_fields(F.col("line")).alias("_fields"), table.alias("_table")), F.col("_table")
    fields = F.col("_fields")
    is_hire = table == HIRED_EMPLOYEES.name
    n = F.size(fields)
    # Text that is not valid UTF-8 has no fields to speak of, so it counts as a wrong number.
    arity_ok = (n == expected_arity(table)) & F.is_valid_utf8("line")
    f0, f1, f2, f3, f4 = (field(fields, i) for i in range(5))
    ints_ok = int32_field_ok(f0) & F.when(
        is_hire, int32_field_ok(f3) & int32_field_ok(f4)
    ).otherwise(F.lit(True))
    return lines.select(
        *kept,
        n.alias("n_fields"),
        arity_ok.alias("arity_ok"),
        (arity_ok & ints_ok).alias("well_formed"),
        F.when(arity_ok, int32_field(f0)).alias("id"),
        F.when(arity_ok, text_field(f1)).alias("name"),
        F.when(arity_ok & is_hire, f2).alias("datetime_text"),
        F.when(arity_ok & is_hire, parse_utc_timestamp(f2)).alias("datetime"),
        F.when(arity_ok & is_hire, int32_field(f3)).alias("department_id"),
        F.when(arity_ok & is_hire, int32_field(f4)).alias("job_id"),
    )


def parsed_lines(lines: DataFrame, root: str = LANDING_ROOT) -> DataFrame:
    """Lines of accepted files, typed, with their drop and table and these flags:

    - `arity_ok`: the line is valid UTF-8 and has the table's field count (2 or 5);
    - `well_formed`: arity ok and every integer field empty, "" or 32-bit.
    """
    pattern = drop_file_pattern(root)
    accepted = lines.where(F.col("file_path").rlike(pattern)).select(
        F.regexp_extract("file_path", pattern, 2).alias("drop"),
        F.regexp_extract("file_path", pattern, 1).alias("table_name"),
        "file_path",
        "line_no",
        "line",
        "staged_at",
    )
    return _parsed(accepted, F.col("table_name"))


def staged_lines(lines: DataFrame, root: str = LANDING_ROOT) -> DataFrame:
    """`parsed_lines` with two more flags, for checks that judge whole files:

    - `file_ok`: no line of the same file has a wrong field count;
    - `table_ok`: no file of the same drop and table has one.

    Faulty tables, at most three for each drop, are sent to the lines. Faulty files may be
    many, so the lines are dealt out by file to meet them, but only if `file_ok` is read:
    callers that don't need it leave it out before they keep the lines.
    """
    parsed = parsed_lines(lines, root)
    files = parsed.where(~F.col("arity_ok")).select("file_path").distinct()
    drop, table = (F.regexp_extract("file_path", drop_file_pattern(root), group) for group in (2, 1))
    tables = files.groupBy(drop.alias("_drop"), table.alias("_table")).agg(F.count("*").alias("_bad_files"))
    # Files are counted and names compared null-safely so that both look-ups come from one search for faulty files.
    same_table = F.col("drop").eqNullSafe(F.col("_drop")) & F.col("table_name").eqNullSafe(F.col("_table"))
    flagged = parsed.join(F.broadcast(tables), same_table, "left").drop("_drop", "_table")
    flagged = flagged.join(files.withColumn("_bad_file", F.lit(True)), "file_path", "left")
    flags = {"file_ok": F.col("_bad_file").isNull(), "table_ok": F.col("_bad_files").isNull()}
    return flagged.withColumns(flags).drop("_bad_file", "_bad_files")


def with_table_flag(parsed: DataFrame) -> DataFrame:
    """Add `table_ok` (see `staged_lines`) to parsed lines that are kept already.

    Only the tables with a bad line are looked up, at most three for each drop, so the
    lines stay where they are.
    """
    bad = parsed.where(~F.col("arity_ok")).select("drop", "table_name", F.lit(False).alias("table_ok")).distinct().checkpoint(eager=True)
    return parsed.join(F.broadcast(bad), ["drop", "table_name"], "left").withColumn("table_ok", F.coalesce("table_ok", F.lit(True)))


def typed_hire_lines(lines: DataFrame, root: str = LANDING_ROOT) -> DataFrame:
    """Hire CSV lines that convert under the five-column schema; others drop."""
    return sent_hires(lines, root).drop("staged_at")


def sent_hires(lines: DataFrame, root: str = LANDING_ROOT) -> DataFrame:
    """Converted hire lines with the time they were staged.

    The result is the same whichever columns are read later: a line either
    converts in full or is absent.
    """
    pattern = table_file_pattern(root)
    hire_files = lines.where(F.col("file_path").rlike(pattern)).where(
        F.regexp_extract("file_path", pattern, 1) == HIRED_EMPLOYEES.name
    )
    parsed = _parsed(hire_files, F.lit(HIRED_EMPLOYEES.name))
    return parsed.where("well_formed").select(
        "file_path", "line_no", "id", "name", "datetime", "department_id", "job_id", "staged_at"
    )


def typed_dimension_lines(lines: DataFrame, root: str = LANDING_ROOT) -> DataFrame:
    """Department and job CSV lines that convert under their two-column schema."""
    return sent_dimensions(lines, root).drop("staged_at")


def sent_dimensions(lines: DataFrame, root: str = LANDING_ROOT) -> DataFrame:
    """Converted department and job lines with the time they were staged."""
    pattern = table_file_pattern(root)
    table = F.regexp_extract("file_path", pattern, 1)
    dims = lines.where(F.col("file_path").rlike(pattern)).withColumn("table_name", table).where(
        F.col("table_name") != HIRED_EMPLOYEES.name
    )
    parsed = _parsed(dims, F.col("table_name"))
    return parsed.where("well_formed").select("table_name", "file_path", "line_no", "id", "name", "staged_at")


def timestamp_texts(lines: DataFrame, root: str = LANDING_ROOT) -> DataFrame:
    """Every distinct hire time text of five-field hire lines, its parsed UTC
    value and how many lines carry it."""
    pattern = table_file_pattern(root)
    hire_files = lines.where(F.col("file_path").rlike(pattern)).where(
        F.regexp_extract("file_path", pattern, 1) == HIRED_EMPLOYEES.name
    )
    fields = split_fields(F.col("line"))
    texts = hire_files.where(F.size(fields) == HIRED_EMPLOYEES.arity).select(
        field(fields, 2).alias("text")
    )
    counted = texts.groupBy("text").agg(F.count(F.lit(1)).alias("lines"))
    return counted.select("text", parse_utc_timestamp(F.col("text")).alias("parsed"), "lines")


def read_landing_files(spark, path: str, root: str = LANDING_ROOT) -> DataFrame:
    """Staged CSV files on disk as lines (`file_path, line_no, line, staged_at`).

    `path` is a folder holding `<table>/<drop>-<suffix>.csv` files. `file_path`
    is rewritten to start with `root`, so that the same rules apply to files
    and to line tables. Line numbers follow the byte order of each file: each
    split is numbered on its own, then offset by the line counts of the
    earlier splits of its file, so no file is ever gathered into one task.
    """
    from pyspark.sql import Window

    base = path.rstrip("/")
    raw = (
        spark.read.option("recursiveFileLookup", "true")
        .text(base)
        .select(
            F.col("value").alias("line"),
            # The path comes as a URL, in which a plus sign stands for itself.
            F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))).alias("_path"),
            F.col("_metadata.file_modification_time").alias("staged_at"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_pos"),
        )
    )
    blocks = raw.groupBy("_path", "_block").agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    # One row for each split of a file, so the lines stay where they are read.
    numbered = raw.join(F.broadcast(blocks), ["_path", "_block"])
    # Paths come with a scheme that `path` may lack, so the folder is looked up in them.
    folder = re.sub("^[a-z0-9]+:/*", "/", base) + "/"
    rel = F.substring(F.col("_path"), F.locate(folder, F.col("_path")) + len(folder), F.length("_path"))
    return numbered.select(
        F.concat(F.lit(root.rstrip("/") + "/"), rel).alias("file_path"),
        (F.col("_before") + F.col("_pos") - F.col("_first") + 1).cast("int").alias("line_no"),
        "line",
        "staged_at",
    )
