"""Loading staged drops into a store as all-or-nothing batches.

A load of one drop, or of several at once:

1. records the batch as PENDING before reading any line (so a stop leaves
   it recoverable);
2. parses the drop's lines once and keeps them for all checks;
3. validates against the committed ids (rows of SUCCESS batches);
4. on success appends the new rows, stamped with the batch id, to
   departments, jobs and hired_employees;
5. writes one run result (status, ordered errors, inserted counts), then
   records SUCCESS or FAILED. An error on the way removes the batch's rows and
   records FAILED with the error's text.

Rows appended by a batch stay invisible until its SUCCESS event, so readers
never see half a batch; a batch stopped half way is undone by
`recover_interrupted_batches`. Staged input is never deleted.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators import quality, rescue, staging
from starload.sources.landing import LANDING_ROOT, drop_file_pattern, parsed_lines, read_landing_files, staged_lines, with_table_flag
from starload.specs import FAILED, LOAD_ORDER, PENDING, RUN_RESULT_SCHEMA, SUCCESS
from starload.store import BATCH_ID_PATTERN, Store

#: Takes typed lines and the stored keys they mention; gives the lines with `is_new`, and an outcome per drop.
Judge = Callable[[DataFrame, DataFrame], tuple[DataFrame, DataFrame]]

#: Takes distinct keys (table_name, id) and gives those that are stored and committed.
Lookup = Callable[[DataFrame], DataFrame]

SET_ASIDE_COLUMNS = "drop string, table_name string, file_path string, line_no int, line string, reason string"
#: What a load reads of a parsed line; the text itself is left behind.
LOADED_COLUMNS = ["drop", "table_name", "file_path", "line_no", "arity_ok", "well_formed", "id", "name", "datetime", "department_id", "job_id"]
RESULT_COLUMNS = ["drop", "status", "departments_inserted", "jobs_inserted", "hired_employees_inserted"]


def batch_id_for_drop(drop: str) -> str:
    """Batch id of a drop, the same in every run, so that reruns find earlier outcomes.

    That is the drop's name, or a plain form of it with a checksum when the name
    has characters that a partition cannot carry.
    """
    if BATCH_ID_PATTERN.match(drop):
        return drop
    return f"{re.sub('[^A-Za-z0-9_.:+-]', '_', drop)}-{hashlib.sha256(drop.encode()).hexdigest()[:12]}"


def _new_rows(flagged: DataFrame, spec) -> DataFrame:
    rows = flagged.where(F.col("is_new") & (F.col("table_name") == spec.name))
    cols = {
        "id": F.col("id").cast("bigint"),
        "name": F.col("name"),
        "department": F.col("name"),
        "job": F.col("name"),
        "datetime": F.col("datetime"),
        "department_id": F.col("department_id").cast("bigint"),
        "job_id": F.col("job_id").cast("bigint"),
        "batch_id": F.col("batch_id"),
    }
    return rows.select(*[cols[c].alias(c) for c in spec.columns])


def _run_results(outcomes: DataFrame) -> DataFrame:
    return outcomes.select(
        F.col("batch_id"),
        "drop",
        "status",
        "errors",
        F.when(
            F.col("status") == SUCCESS,
            F.struct(
                F.col("departments_inserted").alias("departments"),
                F.col("jobs_inserted").alias("jobs"),
                F.col("hired_employees_inserted").alias("hired_employees"),
            ),
        ).alias("inserted"),
        F.current_timestamp().alias("finished_at"),
    )


def _drop_names(lines: DataFrame, root: str) -> list[str]:
    """Staged drops in ascending name, from the paths alone."""
    pattern = drop_file_pattern(root)
    named = lines.where(F.col("file_path").rlike(pattern)).select(F.regexp_extract("file_path", pattern, 2).alias("drop"))
    return sorted(r[0] for r in named.distinct().collect())


def _load(store: Store, lines: DataFrame, names: list[str], root: str, judge: Judge, lookup: Lookup | None = None) -> None:
    """Load the drops, each as its own batch; `judge` decides what each may add.

    `lookup` finds the ids that are known, by default in the store. A drop whose
    batch already succeeded is not loaded again.
    """
    todo = _open_batches(store, names)
    if todo:
        try:
            staged, known = _parse(store.spark, lines, todo, root, lookup or store.known_among)
            _append(store, *judge(staged, known), todo)
        except Exception as error:
            _undo(store, todo, str(error))


def _open_batches(store: Store, names: list[str]) -> dict[str, str]:
    """Record a PENDING batch for every drop that is not loaded yet; returns them by drop."""
    batches = {name: batch_id_for_drop(name) for name in names}
    tried = store.control().where(F.col("batch_id").isin(list(batches.values())))
    status = {r["batch_id"]: r["status"] for r in tried.select("batch_id", "status").collect()}
    todo = {name: batch for name, batch in batches.items() if status.get(batch) != SUCCESS}
    store.drop_batches([batch for batch in todo.values() if batch in status])
    store.log_status(list(todo.values()), PENDING)
    return todo


def _parse(spark: SparkSession, lines: DataFrame, todo: dict[str, str], root: str, lookup: Lookup) -> tuple[DataFrame, DataFrame]:
    """Typed lines of the drops, parsed once, and the stored keys they mention."""
    wanted = lines.where(F.regexp_extract("file_path", drop_file_pattern(root), 2).isin(list(todo)))
    if len(todo) == 1:
        # A plain substring test that the Parquet scan can evaluate itself.
        wanted = wanted.where(F.col("file_path").contains(f"/{next(iter(todo))}-"))
    parsed = parsed_lines(wanted, root).select(*LOADED_COLUMNS).checkpoint(eager=True)
    staged = with_table_flag(parsed)
    return staged, lookup(staging.referenced_keys(parsed)).checkpoint(eager=True)


def _each_alone(staged: DataFrame, known: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Flagged lines and outcomes of drops that see nothing of each other."""
    flagged = quality.with_new_flag(staged, known, gate="table").checkpoint(eager=True)
    return flagged, quality.drop_outcomes(flagged).checkpoint(eager=True)


def _in_turn(order: list[str]) -> Judge:
    """Judge drops that are loaded in the given order, each after the ones before."""

    def judge(staged: DataFrame, known: DataFrame) -> tuple[DataFrame, DataFrame]:
        # Drops go by numbers that sort in this order while they are judged.
        turns = staged.sparkSession.createDataFrame([(d, f"{i:09d}") for i, d in enumerate(order)], "drop string, _turn string")
        # One row a drop, so the lines are not dealt out by drop to meet it.
        numbers = F.broadcast(turns.coalesce(1).checkpoint(eager=True))
        numbered = staged.join(numbers, "drop").drop("drop").withColumnRenamed("_turn", "drop")
        named = (df.withColumnRenamed("drop", "_turn").join(numbers, "_turn").drop("_turn") for df in quality.outcomes_in_turn(numbered, known))
        return tuple(named)

    return judge


def _undo(store: Store, todo: dict[str, str], error: str) -> None:
    """Remove what failed loads appended, mark them FAILED and record the error."""
    store.drop_batches(list(todo.values()))
    store.log_status(list(todo.values()), FAILED)
    outcomes = store.spark.createDataFrame([(b, d, FAILED, [error]) for d, b in todo.items()], "batch_id string, drop string, status string, errors array<string>")
    zeros = {f"{s.name}_inserted": F.lit(0).cast("bigint") for s in LOAD_ORDER}
    store.write_run_results(_run_results(outcomes.withColumns(zeros)))


def record_failures(store: Store, files: DataFrame, reason: str) -> None:
    """Write one failed run result for each file (drop, file_path) that no load may read any more."""
    store.write_run_results(
        files.select(
            F.concat_ws("/", "drop", F.regexp_extract("file_path", "[^/]+/[^/]+$", 0)).alias("batch_id"), "drop", F.lit(FAILED).alias("status"),
            F.array(F.concat_ws(" ", "file_path", F.lit(reason))).alias("errors"),
            F.lit(None).cast(RUN_RESULT_SCHEMA["inserted"].dataType).alias("inserted"), F.current_timestamp().alias("finished_at"),
        )
    )


def _append(store: Store, flagged: DataFrame, outcomes: DataFrame, todo: dict[str, str]) -> None:
    """Add the new rows of good drops and record all outcomes; a drop without lines succeeds with nothing to add.

    Results are written before the status: a stop in between leaves the batches
    PENDING, and their next load writes newer results.
    """
    named = store.spark.createDataFrame(list(todo.items()), "drop string, batch_id string")
    outcomes = named.join(outcomes, "drop", "left").select(
        "drop", "batch_id", F.coalesce("status", F.lit(SUCCESS)).alias("status"), F.coalesce("errors", F.array().cast("array<string>")).alias("errors"),
        *(F.coalesce(f"{s.name}_inserted", F.lit(0)).alias(f"{s.name}_inserted") for s in LOAD_ORDER),
    ).checkpoint(eager=True)
    good = flagged.where("is_new").join(F.broadcast(outcomes.where(F.col("status") == SUCCESS).select("drop", "batch_id")), "drop")
    for spec in LOAD_ORDER:
        store.append(spec.name, _new_rows(good, spec))
    store.write_run_results(_run_results(outcomes))
    store.log_statuses(outcomes.select("batch_id", "status"))


def _read_back(store: Store, names: list[str]) -> DataFrame:
    """Outcome per drop as the store now records it: status and rows per table.

    Only the partitions of the given batches are scanned.
    """
    spark = store.spark
    batches = {name: batch_id_for_drop(name) for name in names}
    drops = spark.createDataFrame(list(batches.items()), "drop string, batch_id string")
    counts = None
    for spec in LOAD_ORDER:
        c = (
            store.table(spec.name)
            .where(F.col("batch_id").isin(list(batches.values())))
            .groupBy("batch_id")
            .agg(F.count(F.lit(1)).alias(f"{spec.name}_inserted"))
        )
        counts = c if counts is None else counts.join(c, "batch_id", "full")
    out = drops.join(store.control().select("batch_id", "status"), "batch_id", "left").join(
        counts, "batch_id", "left"
    )
    ok = F.col("status") == SUCCESS
    return out.select(
        "drop",
        "status",
        *[
            F.when(ok, F.coalesce(F.col(f"{s.name}_inserted"), F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias(f"{s.name}_inserted")
            for s in LOAD_ORDER
        ],
    )


def load_batch(store: Store, lines: DataFrame, drop: str, root: str = LANDING_ROOT) -> DataFrame:
    """Load one staged drop as one batch; a drop already loaded is not loaded again.

    Returns the drop's status and inserted counts.
    """
    _load(store, lines, [drop], root, _each_alone)
    return _read_back(store, [drop])


def load_each_alone(trials: Store, stored: DataFrame, lines: DataFrame, root: str = LANDING_ROOT) -> DataFrame:
    """Load every staged drop as if it were the only one, and tell how each would end.

    Drops may add the same ids, so they can't share a store. Each is checked against the
    ids in `stored` (table_name, id), and its rows go to a batch of the store `trials`,
    where every batch stands for itself. The store that the ids come from is only read.
    Returns one row per drop with its status and inserted counts.
    """
    names = _drop_names(lines, root)
    _load(trials, lines, names, root, _each_alone, lambda keys: stored.join(keys, ["table_name", "id"], "left_semi"))
    return _read_back(trials, names)


def load_in_order(store: Store, lines: DataFrame, order: list[str], root: str = LANDING_ROOT) -> None:
    """Load drops in the given order, one batch each, so that each sees the rows of those before.

    Lines are parsed and stored keys looked up once for all drops, and the drops are
    judged together (see `quality.outcomes_in_turn`). Their batches are committed together.
    """
    _load(store, lines, order, root, _in_turn(order))


def load_all_drops(store: Store, lines: DataFrame, root: str = LANDING_ROOT, drops: list[str] | None = None) -> DataFrame:
    """Load every staged drop in ascending drop name (see `load_in_order`).

    A rerun skips drops whose batch already succeeded. `drops` names the drops where
    files may be empty and so have no lines to tell.
    """
    names = _drop_names(lines, root) if drops is None else sorted(set(drops))
    load_in_order(store, lines, names, root)
    order = store.spark.createDataFrame(list(enumerate(names, start=1)), "seq int, drop string")
    return order.join(_read_back(store, names), "drop").select("seq", *RESULT_COLUMNS)


def load_upload_folder(store: Store, path: str) -> DataFrame:
    """Load the CSV files under `path` (`<table>/<drop>-<suffix>.csv`), drop by drop.

    Files are listed first, so that drops of empty files count too: they succeed with
    nothing to add. A file that is not UTF-8 fails its drop. Returns each drop's run result.
    """
    files = store.spark.read.option("recursiveFileLookup", "true").text(path).inputFiles()
    pattern = re.compile(drop_file_pattern(""))
    found = (pattern.match("/" + "/".join(unquote(f).split("/")[-2:])) for f in files)
    names = sorted({m[2] for m in found if m})
    loaded = load_all_drops(store, read_landing_files(store.spark, path), drops=names)
    errors = store.run_results().where(F.col("batch_id").isin([batch_id_for_drop(n) for n in names])).select("drop", "errors")
    return loaded.join(errors, "drop", "left").select(
        "drop", "status", F.coalesce("errors", F.array().cast("array<string>")).alias("errors"), *(f"{s.name}_inserted" for s in LOAD_ORDER)
    )


def rescue_drops(store: Store, lines: DataFrame, set_aside: str, root: str = LANDING_ROOT) -> DataFrame:
    """Add the good lines of every staged drop, and keep the faulty ones in the table `set_aside`.

    Rows are added in one new batch per drop, so an interrupted run is undone like any
    load. A rerun adds nothing: all good ids are known by then, and lines in `set_aside`
    stay there, also when a later drop has brought what they lacked. Returns one row per
    drop (see `operators.rescue`).
    """
    spark = store.spark
    spark.sql(f"CREATE TABLE IF NOT EXISTS {set_aside} ({SET_ASIDE_COLUMNS}) USING parquet")
    spark.catalog.refreshTable(set_aside)
    held = spark.table(set_aside).select("file_path", "line_no", F.col("reason").alias("held_for"))
    staged = staged_lines(lines, root).select(*LOADED_COLUMNS, "line", "table_ok")
    staged = staged.join(held, ["file_path", "line_no"], "left").checkpoint(eager=True)
    known = store.known_among(staging.referenced_keys(staged)).checkpoint(eager=True)
    keys = rescue.key_fates(staged.where(rescue.line_fault().isNull()), known).checkpoint(eager=True)
    judged = rescue.judged_lines(staged, keys).checkpoint(eager=True)
    outcomes = rescue.rescue_outcomes(judged, staged, rescue.known_since(known, keys)).checkpoint(eager=True)

    faulty = judged.where("fate = 'set aside' and held_for is null")
    faulty.select("drop", "table_name", "file_path", "line_no", "line", "reason").write.insertInto(set_aside)

    added = judged.where("fate = 'added'").withColumn("is_new", F.lit(True))
    run = uuid.uuid4().hex[:12]
    batches = {r[0]: f"{batch_id_for_drop(r[0])}-{run}" for r in added.select("drop").distinct().collect()}
    if batches:
        store.log_status(list(batches.values()), PENDING)
        try:
            # One row a drop, so the lines are not dealt out by drop to meet it.
            named = added.join(F.broadcast(spark.createDataFrame(list(batches.items()), "drop string, batch_id string")), "drop")
            for spec in LOAD_ORDER:
                store.append(spec.name, _new_rows(named, spec))
        except Exception:
            store.drop_batches(list(batches.values()))
            store.log_status(list(batches.values()), FAILED)
            raise
        store.log_status(list(batches.values()), SUCCESS)
    return outcomes
