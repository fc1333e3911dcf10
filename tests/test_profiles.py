"""Approximate profiles against exact brute force, and the exact audit reports."""

from pyspark.sql import functions as F

from starload.functions import year_of
from starload.operators.visibility import committed_hires
from starload.plans import reports as report_jobs
from starload.plans import store_jobs
from starload.tables import read_tables

from .conftest import data_dir


def test_distinct_names_within_five_percent(spark):
    folder = data_dir("sf0.01")
    t = read_tables(spark, folder)
    exact = {
        (r[0], r[1]): (r[2], r[3])
        for r in committed_hires(t.hired_employees, t.batch_control)
        .groupBy("department_id", year_of(F.col("datetime")).alias("year"))
        .agg(F.count("*"), F.count_distinct("name"))
        .collect()
    }
    got = {(r[0], r[1]): (r[2], r[3]) for r in report_jobs.run_approx_distinct_names(spark, folder).collect()}
    assert got.keys() == exact.keys()
    for k, (hires, names) in got.items():
        assert hires == exact[k][0]
        assert abs(names - exact[k][1]) <= 0.05 * exact[k][1]


def test_lag_quantiles_within_one_percent_of_rank(spark):
    folder = data_dir("sf0.01")
    t = read_tables(spark, folder)
    h = committed_hires(t.hired_employees, t.batch_control, keep_created_at=True).where(F.col("datetime").isNotNull())
    lags = {}
    for r in h.select(
        year_of(F.col("datetime")).alias("y"),
        ((F.unix_micros("created_at") - F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("datetime"))) / 86400e6).alias("lag"),
    ).collect():
        lags.setdefault(r["y"], []).append(r["lag"])
    got = report_jobs.run_approx_hire_lag_quantiles(spark, folder).collect()
    assert {r["year"] for r in got} == set(lags)
    for r in got:
        values = sorted(lags[r["year"]])
        n = len(values)
        assert r["hires"] == n
        for q, col in ((0.5, "lag_p50_days"), (0.9, "lag_p90_days"), (0.99, "lag_p99_days")):
            ranks = [i for i, v in enumerate(values, start=1) if abs(v - r[col]) < 1e-9]
            assert ranks, (r["year"], col)
            assert min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_export_twice_adds_nothing(spark):
    from starload.session import new_work_dir
    from starload.sources.export import ExportTarget, export_committed

    folder = data_dir("sf0.001")
    t = read_tables(spark, folder)
    target = ExportTarget(path=new_work_dir(spark, "test-export"))
    tables = {"departments": t.departments, "jobs": t.jobs, "hired_employees": t.hired_employees}
    export_committed(spark, tables, t.batch_control, target)
    hires = target.served(spark, "hired_employees")
    first = hires.count()
    assert export_committed(spark, tables, t.batch_control, target).isEmpty()
    assert first == hires.count() == committed_hires(t.hired_employees, t.batch_control).count()


def test_purge_closure_job_starts_from_failed_batches(spark):
    got = store_jobs.run_purge_closure(spark, data_dir("sf0.001")).collect()
    failed = {r[0] for r in read_tables(spark, data_dir("sf0.001")).batch_control.where("status = 'FAILED'").collect()}
    assert {r["batch_id"] for r in got if r["depth"] == 0} == failed
