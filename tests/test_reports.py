"""Reports: a hand-checked golden case, DuckDB oracles over the shared tables,
and plan properties."""

import os
from datetime import datetime

import duckdb
import pytest

from starload.operators import profiling, reports
from starload.plans import reports as report_jobs
from starload.tables import TABLE_NAMES, read_tables

from .conftest import at, control, data_dir, sorted_rows, stored

B1, B2, BX = "b1", "b2", "bx"


@pytest.fixture(scope="module")
def golden(spark):
    deps = stored(spark, "departments", [(1, "Alpha", B1), (2, "Beta", B1), (3, "Gamma", B1), (4, "Delta", B1), (5, "Ghost", BX)])
    jobs = stored(spark, "jobs", [(10, "GPU Lead", B1), (11, "Gardener", B1), (12, "Gardener", B1)])
    hires = stored(
        spark,
        "hired_employees",
        [
            (1, "A", datetime(2021, 1, 1), 1, 10, B1),
            (2, "B", datetime(2021, 3, 31, 23, 59, 59), 1, 11, B1),
            (3, None, datetime(2021, 4, 1), 1, 12, B1),
            (4, "D", datetime(2021, 9, 30, 12), 2, 10, B1),
            (5, "E", datetime(2021, 12, 31, 23), 2, 10, B1),
            (6, "F", datetime(2022, 1, 1, 4, 30), 2, 11, B1),
            (7, "G", datetime(2021, 7, 1), 3, 11, B1),
            (8, "H", None, 4, 10, B1),
            # A later committed copy of hire 1 in another department: the earliest batch wins.
            (1, "A2", datetime(2021, 6, 1), 3, 10, B2),
            # Rows of an uncommitted batch are never counted.
            (9, "X", datetime(2021, 5, 5), 5, 10, BX),
            (9, "X", datetime(2021, 5, 5), 5, 10, BX),
        ],
    )
    ctl = control(spark, [(B1, "SUCCESS", at(1)), (B2, "SUCCESS", at(2)), (BX, "FAILED", at(3))])
    return hires, deps, jobs, ctl


def test_hires_per_quarter_golden(golden):
    hires, deps, jobs, ctl = golden
    got = [tuple(r) for r in reports.hires_per_quarter(hires, deps, jobs, ctl).collect()]
    assert got == [
        ("Alpha", "Gardener", 1, 1, 0, 0),
        ("Alpha", "GPU Lead", 1, 0, 0, 0),
        ("Beta", "GPU Lead", 0, 0, 1, 1),
        ("Gamma", "Gardener", 0, 0, 1, 0),
    ]


def test_departments_above_avg_golden(golden):
    hires, deps, _, ctl = golden
    assert [tuple(r) for r in reports.departments_above_avg(hires, deps, ctl).collect()] == [(1, "Alpha", 3)]


def test_reports_ignore_session_time_zone(spark, golden):
    hires, deps, jobs, ctl = golden
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        outs = []
        for zone in ("UTC", "Pacific/Kiritimati", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            outs.append(sorted_rows(reports.hires_per_quarter(hires, deps, jobs, ctl)))
        assert outs[0] == outs[1] == outs[2]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_dedupe_keeps_earliest_batch_and_collapses_copies(golden):
    hires, _, _, ctl = golden
    from starload.operators.visibility import committed_hires

    rows = {r["id"]: r for r in committed_hires(hires, ctl).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 6, 7, 8]
    assert rows[1]["name"] == "A" and rows[1]["batch_id"] == B1


def test_run_report_rejects_unknown_name(golden):
    hires, deps, jobs, ctl = golden
    with pytest.raises(ValueError):
        reports.run_report("top_departments", hires, deps, jobs, ctl)


def test_report_plans_stay_in_the_jvm(spark):
    folder = data_dir("sf0.001")
    for df in (
        report_jobs.run_hires_per_quarter(spark, folder),
        report_jobs.run_departments_above_avg(spark, folder),
        report_jobs.run_hires_per_quarter_by_year(spark, folder),
    ):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "PythonUDF" not in plan


ORACLES = [
    ("dedupe_by_key", report_jobs.run_dedupe_by_key, reports.DEDUPE_BY_KEY_SQL),
    ("year_filter", report_jobs.run_year_filter, reports.YEAR_FILTER_SQL),
    ("star_join", report_jobs.run_star_join, reports.STAR_JOIN_SQL),
    ("quarter_pivot", report_jobs.run_quarter_pivot, reports.QUARTER_PIVOT_SQL),
    ("group_count", report_jobs.run_group_count, reports.GROUP_COUNT_SQL),
    ("mean_group_size", report_jobs.run_mean_group_size, reports.MEAN_GROUP_SIZE_SQL),
    ("hires_per_quarter", report_jobs.run_hires_per_quarter, reports.HIRES_PER_QUARTER_SQL),
    ("hires_per_quarter_by_year", report_jobs.run_hires_per_quarter_by_year, reports.HIRES_PER_QUARTER_BY_YEAR_SQL),
    ("departments_above_avg", report_jobs.run_departments_above_avg, reports.DEPARTMENTS_ABOVE_AVG_SQL),
    ("departments_above_avg_by_year", report_jobs.run_departments_above_avg_by_year, reports.DEPARTMENTS_ABOVE_AVG_BY_YEAR_SQL),
    ("row_counts", report_jobs.run_row_counts, profiling.ROW_COUNTS_SQL),
    ("batch_inventory", report_jobs.run_batch_inventory, profiling.BATCH_INVENTORY_SQL),
    ("stale_batch_rows", report_jobs.run_stale_batch_rows, profiling.STALE_BATCH_ROWS_SQL),
    ("id_reuse_conflicts", report_jobs.run_id_reuse_conflicts, profiling.ID_REUSE_CONFLICTS_SQL),
    ("orphan_references", report_jobs.run_orphan_references, profiling.ORPHAN_REFERENCES_SQL),
    ("name_collation_groups", report_jobs.run_name_collation_groups, profiling.NAME_COLLATION_GROUPS_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, datetime) and v.tzinfo is not None:
        from datetime import timezone

        return v.astimezone(timezone.utc).replace(tzinfo=None)
    return v


def _duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLE_NAMES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", ORACLES, ids=[o[0] for o in ORACLES])
def test_matches_duckdb_oracle(spark, scale, name, job, sql):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    try:
        got = sorted((tuple(_norm(x) for x in r) for r in job(spark, folder).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    want = sorted((tuple(_norm(x) for x in r) for r in _duck(folder).execute(sql).fetchall()), key=repr)
    assert got == want


def test_hires_per_quarter_order_is_by_names_ignoring_case(spark):
    rows = report_jobs.run_hires_per_quarter(spark, data_dir("sf0.01")).collect()
    keys = [(r["department"], r["job"]) for r in rows]
    from starload.functions import name_key
    from pyspark.sql import functions as F

    df = spark.createDataFrame(keys, "d string, j string")
    expected = [tuple(r) for r in df.orderBy(name_key(F.col("d")), name_key(F.col("j"))).collect()]
    assert keys == expected


def test_read_tables_opens_every_table(spark):
    t = read_tables(spark, data_dir("sf0.001"))
    assert t.hired_employees.count() > 0 and t.landing_lines.count() > 0





def test_results_do_not_depend_on_partitioning(spark, golden):
    hires, deps, jobs, ctl = golden
    base = sorted_rows(reports.hires_per_quarter(hires, deps, jobs, ctl))
    for n in (1, 3, 13):
        got = sorted_rows(
            reports.hires_per_quarter(hires.repartition(n), deps.repartition(n), jobs.repartition(n), ctl.repartition(n))
        )
        assert got == base
