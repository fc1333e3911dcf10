"""Rescued drops, merged dimensions and uploaded files, with results worked out by hand on made-up rows."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from starload.operators import dimension_merge, reports
from starload.plans import incremental_report, loading
from starload.session import new_work_dir
from starload.store import Store

from .conftest import at, control, landing, sorted_rows, stored

WHEN = "2021-02-01T00:00:00Z"


def small_store(spark):
    return Store.copy_of(
        spark, stored(spark, "departments", [(1, "Sales", "old")]), stored(spark, "jobs", [(1, "Clerk", "old")]),
        stored(spark, "hired_employees", [(1, "A", datetime(2021, 1, 1), 1, 1, "old")]), control(spark, [("old", "SUCCESS", at(1))]),
        new_work_dir(spark, "test-store"),
    )


def test_good_lines_are_rescued_in_drop_order(spark):
    lines = landing(spark, {
        "/landing/departments/a-1.csv": ["2,Legal", "3,", "x,Bad", "1,Sales"],
        "/landing/hired_employees/a-1.csv": [f"2,B,{WHEN},2,1", f"2,C,{WHEN},1,1", f"3,D,{WHEN},1,9", f",E,{WHEN},1,1", "4,short"],
        "/landing/jobs/b 1-1.csv": ["9,Cook"],
        "/landing/hired_employees/b 1-1.csv": [f"3,D,{WHEN},1,9", f"2,B,{WHEN},1,1", f"5,{'n' * 256},{WHEN},1,1"],
        "/landing/hired_employees/c-1.csv": [f"6,F,{WHEN},1,9"],
    })
    store = small_store(spark)
    table = store.name("set_aside_lines")
    assert sorted_rows(loading.rescue_drops(store, lines, table)) == [("a", True, 1, 0, 1, 6, 1), ("b 1", True, 0, 1, 1, 1, 1), ("c", False, 0, 0, 1, 0, 0)]
    reasons = {(r.file_path.split("/")[2][0] + r.drop[0], r.line_no): r.reason for r in spark.table(table).collect()}
    assert reasons == {
        ("da", 2): "no name", ("da", 3): "malformed id", ("ha", 2): "repeated id", ("ha", 3): "unknown department or job",
        ("ha", 4): "no id", ("ha", 5): "wrong field count", ("hb", 3): "long name",
    }
    held = sorted(r.id for r in store.hired_employees.collect())
    assert held == [1, 2, 3, 6] and store.control().where("status = 'SUCCESS'").count() == 4
    again = loading.rescue_drops(store, lines, table).agg(*(F.sum(f"{t}_inserted") for t in ("departments", "jobs", "hired_employees"))).first()
    assert tuple(again) == (0, 0, 0) and spark.table(table).count() == 7 and store.hired_employees.count() == 4


def test_lines_set_aside_stay_out_of_reruns(spark):
    lines = landing(spark, {"/landing/hired_employees/a-1.csv": [f"2,B,{WHEN},1,9", f"3,C,{WHEN},1,1"], "/landing/jobs/b-1.csv": ["9,Cook"]})
    store = small_store(spark)
    table = store.name("set_aside_lines")
    first = sorted_rows(loading.rescue_drops(store, lines, table))
    assert first[0][-2:] == (1, 0) and sorted(r.id for r in store.hired_employees.collect()) == [1, 3]
    again = sorted_rows(loading.rescue_drops(store, lines, table))
    assert [r[2:5] for r in again] == [(0, 0, 0)] * 2 and again[0][-2:] == (1, 1)
    assert spark.table(table).count() == 1 and store.hired_employees.count() == 2


def test_missing_texts_and_lines_that_come_twice(spark):
    # Made-up lines: some have no text, no department or an id that other drops and the store have too.
    lines = landing(spark, {
        "/landing/departments/a-1.csv": [None, "2,Legal", "1,Sales"],
        "/landing/hired_employees/a-1.csv": [None, f"1,A,{WHEN},1,1", f"2,B,{WHEN},,1", f"3,C,{WHEN},2,1"],
        "/landing/hired_employees/b-1.csv": [f"2,B,{WHEN},2,1", f"3,C,{WHEN},2,1", f"4,,{WHEN},1,1"],
    })
    store = small_store(spark)
    got = sorted_rows(loading.rescue_drops(store, lines.unionByName(lines.where("line_no = 3")), store.name("set_aside_lines")))
    assert got == [("a", True, 1, 0, 1, 4, 3), ("b", True, 0, 0, 3, 0, 1)]
    assert sorted(r.id for r in store.hired_employees.collect()) == [1, 2, 3, 4, 4]


def test_stopped_refresh_is_not_in_the_way(spark, monkeypatch):
    state, write = new_work_dir(spark, "report"), incremental_report._write_version
    incremental_report.init_state(spark, state)
    hires = stored(spark, "hired_employees", [(1, "A", datetime(2021, 1, 1), 1, 1, "b1")])
    ctl = control(spark, [("b1", "SUCCESS", at(1))])

    def stop(spark, state, pivot, target, version):
        write(spark, state, pivot, target.select(F.raise_error(F.lit("stopped here")).alias("batch_id")), version)

    with monkeypatch.context() as patched, pytest.raises(Exception, match="stopped here"):
        patched.setattr(incremental_report, "_write_version", stop)
        incremental_report.refresh(spark, state, hires, ctl)
    assert incremental_report.current_pivot(spark, state).isEmpty()
    incremental_report.refresh(spark, state, hires, ctl)
    assert incremental_report.current_pivot(spark, state).count() == 1


def test_equal_names_merge_and_reports_stay(spark):
    ctl = control(spark, [("b1", "SUCCESS", at(1)), ("b2", "SUCCESS", at(2)), ("b3", "FAILED", at(3))])
    deps = stored(spark, "departments", [(2, "sales", "b1"), (5, "SALES", "b2"), (6, "Sales ", "b1"), (7, None, "b1"), (8, None, "b1"), (1, "Sales", "b3")])
    jobs = stored(spark, "jobs", [(1, "Clerk", "b1"), (3, "Clérk", "b1")])
    day = datetime(2021, 5, 1)
    hires = stored(spark, "hired_employees", [(1, "A", day, 5, 3, "b1"), (2, "B", day, 2, 1, "b1"), (3, "C", day, 7, None, "b2"), (2, "B", day, 5, 1, "b2")])
    kept_deps, kept_jobs = dimension_merge.kept_ids(deps, ctl, "department"), dimension_merge.kept_ids(jobs, ctl, "job")
    assert sorted_rows(dimension_merge.merged_away(kept_deps, hires, ctl, "departments", "department_id")) == [("departments", 5, "SALES", 2, 1)]
    assert sorted_rows(dimension_merge.merged_away(kept_jobs, hires, ctl, "jobs", "job_id")) == [("jobs", 3, "Clérk", 1, 1)]
    new_deps, new_jobs = dimension_merge.merged_dimension(kept_deps, "department"), dimension_merge.merged_dimension(kept_jobs, "job")
    assert sorted_rows(new_deps.select("id", "department")) == [(2, "SALES"), (6, "Sales "), (7, None), (8, None)]
    moved = dimension_merge.moved_hires(hires, ctl, kept_deps, kept_jobs)
    assert sorted_rows(moved.select("id", "department_id", "job_id")) == [(1, 2, 1), (2, 2, 1), (3, 7, None)]
    counts = [[tuple(r)[3:] for r in reports.hires_per_quarter_by_year(*tables, ctl).collect()] for tables in ((hires, deps, jobs), (moved, new_deps, new_jobs))]
    assert counts[0] == counts[1] == [(0, 2, 0, 0)]
    assert dimension_merge.kept_ids(new_deps, ctl, "department").where("id != kept_id").isEmpty()


def test_uploaded_files_load_with_empty_and_wrongly_encoded_ones(spark, tmp_path):
    files = {
        "departments/a-1.csv": b"2,Legal\n", "hired_employees/b-1.csv": f"2,Zoë,{WHEN},2,1\n".encode("latin-1"),
        "hired_employees/c d-1.csv": f"2,Zoë,{WHEN},2,1\n".encode(), "jobs/e-1.csv": b"", "jobs/f-1.csv": b",Cook\n", "other/g-1.csv": b"1,x\n",
    }
    for name, data in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(data)
    assert sorted_rows(loading.load_upload_folder(small_store(spark), str(tmp_path))) == [
        ("a", "SUCCESS", [], 1, 0, 0), ("b", "FAILED", ["hired_employees.csv does not match the expected schema."], 0, 0, 0),
        ("c d", "SUCCESS", [], 0, 0, 1), ("e", "SUCCESS", [], 0, 0, 0),
        ("f", "FAILED", ["A new row has no id or a name over 255 characters."], 0, 0, 0),
    ]


def test_incremental_report_follows_commits_rollbacks_and_resent_ids(spark):
    deps, jobs = stored(spark, "departments", [(1, "Sales", "b1")]), stored(spark, "jobs", [(1, "Clerk", "b1")])
    rows = [(1, "A", datetime(2021, 1, 1), 1, 1, "b1"), (2, "B", datetime(2021, 1, 2), 1, 1, "b2"), (1, "A", datetime(2021, 8, 1), 1, 1, "b3")]
    state = new_work_dir(spark, "test-report")
    incremental_report.init_state(spark, state)
    for batches, quarters in (("b1", (1, 0, 0, 0)), ("b1 b2", (2, 0, 0, 0)), ("b1", (1, 0, 0, 0)), ("b1 b3", (1, 0, 0, 0))):
        ctl = control(spark, [(b, "SUCCESS", at(int(b[1]))) for b in batches.split()])
        hires = stored(spark, "hired_employees", [r for r in rows if r[-1] in batches])
        incremental_report.refresh(spark, state, hires, ctl)
        assert sorted_rows(incremental_report.read_report(spark, state, deps, jobs, ctl)) == [(2021, "Sales", "Clerk", *quarters)]


def test_first_report_counts_hires_once(spark, monkeypatch):
    state, signs, counts = new_work_dir(spark, "report"), [], incremental_report._counts
    monkeypatch.setattr(incremental_report, "_counts", lambda hires, ctl, sign: signs.append(sign) or counts(hires, ctl, sign))
    hires = stored(spark, "hired_employees", [(1, "Ann", datetime(2021, 1, 1), 1, 1, "a"), (1, "Ann", datetime(2021, 5, 1), 1, 1, "b")])
    incremental_report.init_state(spark, state)
    incremental_report.refresh(spark, state, hires, control(spark, [("a", "SUCCESS", at(1)), ("b", "SUCCESS", at(2))]))
    assert signs == [1] and sorted_rows(incremental_report.current_pivot(spark, state)) == [(2021, 1, 1, 1, 0, 0, 0)]
