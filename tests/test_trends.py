"""Trend, forecast, restatement and history jobs: rows worked out by hand, and SQL over the test tables."""

import os
from datetime import date, datetime

import pytest

from starload.operators import trends
from starload.plans import reports as report_jobs
from starload.sources.landing import sent_hires

from .conftest import at, control, landing, sorted_rows, stored
from .test_reports import _duck, _norm


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [(report_jobs.run_hiring_trend, trends.HIRING_TREND_SQL), (report_jobs.run_report_restatements, trends.REPORT_RESTATEMENTS_SQL)],
    ids=["hiring_trend", "report_restatements"],
)
def test_matches_sql(spark, scale, job, sql):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = sorted((tuple(_norm(x) for x in r) for r in job(spark, folder).collect()), key=repr)
    assert got and got == sorted((tuple(_norm(x) for x in r) for r in _duck(folder).execute(sql).fetchall()), key=repr)


def test_trend_fills_months_without_hires(spark):
    hires = stored(spark, "hired_employees", [(n, "x", when, dep, 1, "b") for n, (when, dep) in enumerate([
        (datetime(2020, 1, 5), 1), (datetime(2020, 1, 6), 1), (datetime(2021, 1, 31), 1), (datetime(2020, 3, 1), 2), (None, 2), (datetime(2019, 1, 1), 9),
    ])])
    rows = {(r.department_id, r.month): tuple(r)[3:] for r in trends.hiring_trend(hires, stored(spark, "departments", [(1, "A", "b"), (2, "A", "b")]), control(spark, [("b", "SUCCESS", at(1))])).collect()}
    assert len(rows) == 26
    assert rows[1, date(2020, 1, 1)] == (2, None, None) and rows[1, date(2020, 12, 1)] == (0, 2, None) and rows[1, date(2021, 1, 1)] == (1, 1, 2)
    assert rows[2, date(2021, 1, 1)] == (0, 1, 0)


def test_hires_enter_reports_with_their_last_missing_part(spark):
    ctl = control(spark, [("b1", "SUCCESS", at(1)), ("b2", "SUCCESS", at(2)), ("b3", "SUCCESS", at(3)), ("bx", "FAILED", at(4))])
    when = datetime(2021, 2, 1)
    hires = stored(spark, "hired_employees", [(1, "a", when, 1, 1, "b1"), (2, "b", when, 2, 1, "b1"), (3, "c", when, 1, 1, "b3"), (4, "d", when, 3, 1, "b1")])
    deps, jobs = stored(spark, "departments", [(1, "A", "b1"), (2, "B", "b2"), (3, "C", "bx")]), stored(spark, "jobs", [(1, "J", "b1")])
    assert sorted_rows(trends.report_restatements(hires, deps, jobs, ctl)) == [("b1", 2021, 1, 1, 1), ("b2", 2021, 1, 1, 2), ("b3", 2021, 1, 1, 3)]


def test_history_keeps_changes_and_returns_but_not_repeats(spark):
    hires = stored(spark, "hired_employees", [(1, "Ann", datetime(2021, 1, 1), 1, 1, "b")])
    old, new = "1,Ann,2021-01-01T00:00:00Z,1,1", "1,Anne,2021-01-01T00:00:00Z,1,1"
    lines = landing(spark, {"/landing/hired_employees/d-1.csv": [old, new, new, old, "2,,,,", ",x,,,", "z,x,,,"]})
    got = trends.hire_history(hires, control(spark, [("b", "SUCCESS", at(1))]), sent_hires(lines)).orderBy("id", "version").collect()
    assert [(r.id, r.version, r.name) for r in got] == [(1, 1, "Ann"), (1, 2, "Anne"), (1, 3, "Ann"), (2, 1, None)]
    assert [a.valid_to for a in got] == [got[1].valid_from, got[2].valid_from, None, None]


def test_forecast_beats_last_years_months_and_ignores_later_hires(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    from starload.tables import read_tables

    t = read_tables(spark, folder)
    rows = trends.hiring_forecast(t.hired_employees, t.batch_control).collect()
    year = rows[0].month.year
    past = {(r.department_id, r.month): r.hired for r in trends.monthly_hires(t.hired_employees, t.batch_control).collect()}
    plain = sum(abs(r.actual - past.get((r.department_id, r.month.replace(year=year - 1)), 0)) for r in rows)
    assert 0 < sum(abs(r.actual - r.forecast) for r in rows) < plain
    fewer = t.hired_employees.where(f"year(datetime) < {year} or id % 3 > 0")
    assert {(r.department_id, r.month, round(r.forecast, 9)) for r in trends.hiring_forecast(fewer, t.batch_control).collect()} == {
        (r.department_id, r.month, round(r.forecast, 9)) for r in rows
    }
