"""Jobs over the staged lines: scans, checks and line accounting (read-only)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starload.operators import quality, staging
from starload.sources import landing
from starload.session import ensure_checkpoint_dir, new_work_dir
from starload.tables import read_tables


#: What the verdict on a drop reads of its lines.
VERDICT_COLUMNS = ["drop", "table_name", "file_path", "line_no", "well_formed", "id", "name", "department_id", "job_id", "table_ok"]


def _staged_and_known(spark: SparkSession, folder: str, columns: list[str] | None = None):
    """Parsed staged lines and the committed keys they mention, both
    materialised once (checkpointed) because every check reads them several
    times. `columns` names what the caller reads of the lines, by default all."""
    ensure_checkpoint_dir(spark)
    t = read_tables(spark, folder)
    staged = landing.staged_lines(t.landing_lines).select(*(columns or ["*"])).checkpoint(eager=True)
    known = staging.relevant_known(staging.known_keys(t.departments, t.jobs, t.hired_employees, t.batch_control), staged)
    return t, staged, known.checkpoint(eager=True)


def run_landing_scan(spark: SparkSession, folder: str) -> DataFrame:
    return landing.landing_files(read_tables(spark, folder).landing_lines)


def run_csv_scan_typed(spark: SparkSession, folder: str) -> DataFrame:
    return landing.typed_hire_lines(read_tables(spark, folder).landing_lines)


def run_dimension_csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    return landing.typed_dimension_lines(read_tables(spark, folder).landing_lines)


def run_parse_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    return landing.timestamp_texts(read_tables(spark, folder).landing_lines)


def run_arity_gate(spark: SparkSession, folder: str) -> DataFrame:
    return quality.arity_gate(landing.parsed_lines(read_tables(spark, folder).landing_lines))


def run_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_keys(landing.parsed_lines(read_tables(spark, folder).landing_lines))


def run_null_names(spark: SparkSession, folder: str) -> DataFrame:
    return quality.null_names(landing.parsed_lines(read_tables(spark, folder).landing_lines))


def run_replayed_files(spark: SparkSession, folder: str) -> DataFrame:
    return staging.replayed_files(read_tables(spark, folder).landing_lines)


def run_nothing_new(spark: SparkSession, folder: str) -> DataFrame:
    _, staged, known = _staged_and_known(spark, folder)
    return quality.nothing_new(staged, known)


def run_constraint_check(spark: SparkSession, folder: str) -> DataFrame:
    _, staged, known = _staged_and_known(spark, folder)
    return quality.constraint_check(staged, known)


def run_batch_verdict(spark: SparkSession, folder: str) -> DataFrame:
    _, staged, known = _staged_and_known(spark, folder, VERDICT_COLUMNS)
    return quality.batch_verdict(staged, known)


def run_new_rows_anti_join(spark: SparkSession, folder: str) -> DataFrame:
    _, staged, known = _staged_and_known(spark, folder)
    return staging.new_rows_anti_join(staged, known)


def run_foreign_key_filter(spark: SparkSession, folder: str) -> DataFrame:
    _, staged, known = _staged_and_known(spark, folder)
    return staging.foreign_key_filter(staged, known)


def run_key_union_distinct(spark: SparkSession, folder: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    t = read_tables(spark, folder)
    staged = landing.parsed_lines(t.landing_lines).select("drop", "table_name", "id", "well_formed").checkpoint(eager=True)
    return staging.key_union_distinct(staged, staging.known_dimension_keys(t.departments, t.jobs, t.batch_control))


def run_load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    _, staged, known = _staged_and_known(spark, folder)
    return staging.load_reconciliation(staged, known)


def run_quarantine_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Write every staged line a load would not store, with its reason, to a fresh folder."""
    _, staged, known = _staged_and_known(spark, folder)
    target = new_work_dir(spark, "quarantine")
    staging.quarantine_rejects(staged, known).write.parquet(target)
    return spark.read.parquet(target)


def run_dimension_rename_attempts(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    staged = landing.parsed_lines(t.landing_lines)
    return staging.dimension_rename_attempts(staged, t.departments, t.jobs, t.batch_control)


def run_required_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Check the typed relations parsed from the staged lines against their specs."""
    lines = read_tables(spark, folder).landing_lines
    dims = landing.typed_dimension_lines(lines)
    relations = {
        "departments": dims.where("table_name = 'departments'").withColumnRenamed("name", "department"),
        "jobs": dims.where("table_name = 'jobs'").withColumnRenamed("name", "job"),
        "hired_employees": landing.typed_hire_lines(lines),
    }
    return quality.required_columns(relations)
