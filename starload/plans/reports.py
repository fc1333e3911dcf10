"""Report and profiling jobs over a store folder (read-only)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starload.operators import profiling, release, reports, trends
from starload.operators.visibility import committed_hires
from starload.session import ensure_checkpoint_dir
from starload.sources.landing import sent_hires
from starload.tables import read_tables


def run_dedupe_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """One committed row per hire id (earliest committed batch wins)."""
    t = read_tables(spark, folder)
    return committed_hires(t.hired_employees, t.batch_control)


def run_year_filter(spark: SparkSession, folder: str, year: int = reports.DEFAULT_YEAR) -> DataFrame:
    t = read_tables(spark, folder)
    return reports.year_filter(t.hired_employees, t.batch_control, year)


def run_star_join(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return reports.star_join(t.hired_employees, t.departments, t.jobs, t.batch_control)


def run_quarter_pivot(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return reports.quarter_pivot(t.hired_employees, t.batch_control)


def run_group_count(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return reports.group_count(t.hired_employees, t.batch_control)


def run_mean_group_size(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return reports.mean_group_size(t.hired_employees, t.batch_control)


def run_hires_per_quarter(
    spark: SparkSession, folder: str, year: int = reports.DEFAULT_YEAR
) -> DataFrame:
    t = read_tables(spark, folder)
    return reports.hires_per_quarter(t.hired_employees, t.departments, t.jobs, t.batch_control, year)


def run_hires_per_quarter_by_year(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return reports.hires_per_quarter_by_year(t.hired_employees, t.departments, t.jobs, t.batch_control)


def run_departments_above_avg(
    spark: SparkSession, folder: str, year: int = reports.DEFAULT_YEAR
) -> DataFrame:
    t = read_tables(spark, folder)
    return reports.departments_above_avg(t.hired_employees, t.departments, t.batch_control, year)


def run_departments_above_avg_by_year(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return reports.departments_above_avg_by_year(t.hired_employees, t.departments, t.batch_control)


def run_named_report(
    spark: SparkSession, folder: str, name: str = "hires_per_quarter", year: int = reports.DEFAULT_YEAR
) -> DataFrame:
    """Run a report by name; an unknown name raises ValueError."""
    t = read_tables(spark, folder)
    return reports.run_report(name, t.hired_employees, t.departments, t.jobs, t.batch_control, year)


def run_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return profiling.row_counts(t.departments, t.jobs, t.hired_employees, t.batch_control)


def run_batch_inventory(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return profiling.batch_inventory(t.departments, t.jobs, t.hired_employees, t.batch_control)


def run_stale_batch_rows(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return profiling.stale_batch_rows(t.departments, t.jobs, t.hired_employees, t.batch_control)


def run_id_reuse_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return profiling.id_reuse_conflicts(t.hired_employees, t.batch_control)


def run_orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return profiling.orphan_references(t.hired_employees, t.departments, t.jobs, t.batch_control)


def run_name_collation_groups(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return profiling.name_collation_groups(t.departments, t.jobs, t.batch_control)


def run_approx_distinct_names(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return profiling.approx_distinct_names(t.hired_employees, t.batch_control)


def run_approx_hire_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return profiling.approx_hire_lag_quantiles(t.hired_employees, t.batch_control)


def run_hiring_trend(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return trends.hiring_trend(t.hired_employees, t.departments, t.batch_control)


def run_hiring_forecast(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return trends.hiring_forecast(t.hired_employees, t.batch_control)


def run_report_restatements(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return trends.report_restatements(t.hired_employees, t.departments, t.jobs, t.batch_control)


def run_hire_history(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return trends.hire_history(t.hired_employees, t.batch_control, sent_hires(t.landing_lines))


def run_anonymous_release(spark: SparkSession, folder: str) -> DataFrame:
    """Hire counts for outsiders, in groups of ten hires or more."""
    t = read_tables(spark, folder)
    ensure_checkpoint_dir(spark)
    return release.anonymous_release(t.hired_employees, t.batch_control)
