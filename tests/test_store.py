"""Loads, rollbacks, recovery and purges on a fresh store per test."""

from datetime import datetime

import pytest

from starload.operators import reports
from starload.operators.batches import purge_closure
from starload.plans import loading, maintenance
from starload.session import new_work_dir
from starload.store import Store

from .conftest import at, control, landing, stored

# Made-up staged drop of the golden case: four departments, three jobs, ten hires.
GOLDEN = {
    "/landing/departments/g-000.csv": ["1,Alpha", "2,Beta", "3,Gamma", "4,Delta"],
    "/landing/jobs/g-000.csv": ["10,GPU Lead", "11,Gardener", "12,Gardener"],
    "/landing/hired_employees/g-000.csv": [
        "1,A,2021-01-01T00:00:00Z,1,10",
        "2,B,2021-03-31T23:59:59Z,1,11",
        "3,,2021-04-01T00:00:00Z,1,12",
        "4,D,2021-09-30T12:00:00Z,2,10",
        "5,E,2022-01-01T01:00:00+02,2,10",
        "6,F,2021-12-31T23:30:00-05,2,11",
        "7,G,2021-07-01T00:00:00Z,3,11",
        "8,H,,4,10",
        "9,I,2021-05-05T00:00:00Z,99,10",
        "10,J,2021-05-05T00:00:00Z,1,",
    ],
}


def empty_store(spark):
    return Store.copy_of(
        spark,
        stored(spark, "departments", []),
        stored(spark, "jobs", []),
        stored(spark, "hired_employees", []),
        control(spark, []),
        new_work_dir(spark, "test-store"),
    )


def outcome(df):
    return {r["drop"]: (r["status"], r["departments_inserted"], r["jobs_inserted"], r["hired_employees_inserted"]) for r in df.collect()}


def test_golden_load_then_reports(spark):
    store = empty_store(spark)
    assert outcome(loading.load_batch(store, landing(spark, GOLDEN), "g")) == {"g": ("SUCCESS", 4, 3, 8)}
    ctl = store.control()
    r1 = [tuple(r) for r in reports.hires_per_quarter(store.hired_employees, store.departments, store.jobs, ctl).collect()]
    assert r1 == [
        ("Alpha", "Gardener", 1, 1, 0, 0),
        ("Alpha", "GPU Lead", 1, 0, 0, 0),
        ("Beta", "GPU Lead", 0, 0, 1, 1),
        ("Gamma", "Gardener", 0, 0, 1, 0),
    ]
    assert [tuple(r) for r in reports.departments_above_avg(store.hired_employees, store.departments, ctl).collect()] == [
        (1, "Alpha", 3)
    ]
    result = store.run_results().collect()
    assert len(result) == 1 and result[0]["status"] == "SUCCESS" and list(result[0]["errors"]) == []
    assert result[0]["inserted"]["hired_employees"] == 8
    # Loading the same drop again changes nothing: its batch already succeeded.
    assert outcome(loading.load_batch(store, landing(spark, GOLDEN), "g")) == {"g": ("SUCCESS", 4, 3, 8)}
    assert store.hired_employees.count() == 8


def test_replayed_dimensions_fail_the_whole_drop(spark):
    store = empty_store(spark)
    loading.load_batch(store, landing(spark, GOLDEN), "g").collect()
    files = {
        "/landing/departments/r-000.csv": ["1,Alpha", "2,Beta"],
        "/landing/hired_employees/r-000.csv": ["50,New,2021-01-01T00:00:00Z,1,10"],
    }
    assert outcome(loading.load_batch(store, landing(spark, files), "r")) == {"r": ("FAILED", 0, 0, 0)}
    assert store.hired_employees.where("id = 50").count() == 0
    errors = store.run_results().where("drop = 'r'").first()["errors"]
    assert list(errors) == ["No new departments to insert."]


def test_stored_id_wins_and_partial_overlap_loads(spark):
    store = empty_store(spark)
    loading.load_batch(store, landing(spark, GOLDEN), "g").collect()
    files = {"/landing/departments/p-000.csv": ["1,Renamed", "7,Eta"]}
    assert outcome(loading.load_batch(store, landing(spark, files), "p")) == {"p": ("SUCCESS", 1, 0, 0)}
    names = dict(store.departments.select("id", "department").collect())
    assert names[1] == "Alpha" and names[7] == "Eta"


def test_interrupted_load_is_invisible_then_recovered_and_retried(spark):
    store = empty_store(spark)
    lines = landing(spark, GOLDEN)
    # A load that stops after its first append: the batch stays PENDING.
    store.log_status(["g"], "PENDING")
    store.append("departments", stored(spark, "departments", [(1, "Alpha", "g")]))
    visible = reports.star_join(store.hired_employees, store.departments, store.jobs, store.control())
    assert visible.count() == 0
    rec = {r["batch_id"]: tuple(r)[1:] for r in maintenance.recover_interrupted_batches(store).collect()}
    assert rec == {"g": (0, 0, 1)}
    assert store.departments.count() == 0 and store.status_of("g") == "FAILED"
    assert maintenance.recover_interrupted_batches(store).count() == 0
    assert outcome(loading.load_batch(store, lines, "g")) == {"g": ("SUCCESS", 4, 3, 8)}


def test_rollback_is_safe_to_repeat_and_keeps_other_batches(spark):
    store = empty_store(spark)
    loading.load_batch(store, landing(spark, GOLDEN), "g").collect()
    store.append("hired_employees", stored(spark, "hired_employees", [(1, "A", datetime(2021, 1, 1), 1, 10, "other")]))
    first = {r["table_name"]: (r["removed"], r["remaining"]) for r in maintenance.rollback_batch(store, "g").collect()}
    assert first == {"hired_employees": (8, 1), "jobs": (3, 0), "departments": (4, 0)}
    again = {r["table_name"]: (r["removed"], r["remaining"]) for r in maintenance.rollback_batch(store, "g").collect()}
    assert again == {"hired_employees": (0, 1), "jobs": (0, 0), "departments": (0, 0)}
    assert store.status_of("g") == "FAILED"


def test_load_all_drops_sees_earlier_drops(spark):
    store = empty_store(spark)
    files = dict(GOLDEN)
    files["/landing/hired_employees/h-000.csv"] = ["60,Late,2021-02-02T00:00:00Z,3,12"]
    files["/landing/departments/i-000.csv"] = ["1,Alpha"]
    got = {r["drop"]: (r["seq"], r["status"], r["hired_employees_inserted"]) for r in loading.load_all_drops(store, landing(spark, files)).collect()}
    assert got == {"g": (1, "SUCCESS", 8), "h": (2, "SUCCESS", 1), "i": (3, "FAILED", 0)}


def test_status_folding_is_idempotent(spark):
    store = empty_store(spark)
    store.log_status(["b1"], "PENDING")
    store.log_status(["b1"], "SUCCESS")
    store.log_status(["b2"], "PENDING")
    a = sorted((r["batch_id"], r["status"]) for r in maintenance.apply_status_log(store).collect())
    b = sorted((r["batch_id"], r["status"]) for r in maintenance.apply_status_log(store).collect())
    assert a == b == [("b1", "SUCCESS"), ("b2", "PENDING")]


@pytest.fixture()
def purge_case(spark):
    deps = stored(spark, "departments", [(1, "Alpha", "f1"), (2, "Beta", "ok"), (3, "Gamma", "f2")])
    jobs = stored(spark, "jobs", [(10, "Lead", "ok"), (11, "Cook", "f2")])
    hires = stored(
        spark,
        "hired_employees",
        [
            (1, "A", None, 1, 10, "ok"),  # refers to department 1, held only by f1
            (2, "B", None, 2, 10, "f2"),
            (3, "C", None, 3, 11, "ok2"),  # refers to department 3 and job 11, held only by f2
        ],
    )
    ctl = control(spark, [("ok", "SUCCESS", at(1)), ("f1", "FAILED", at(2)), ("f2", "FAILED", at(3)), ("ok2", "SUCCESS", at(4))])
    return deps, jobs, hires, ctl


def test_cascade_purge_refuses_blocked_batches(spark, purge_case):
    deps, jobs, hires, ctl = purge_case
    store = Store.copy_of(spark, deps, jobs, hires, ctl, new_work_dir(spark, "test-store"))
    got = {r["batch_id"]: (r["purged"], r["blocking_hires"], r["rows_removed"]) for r in maintenance.cascade_purge(store).collect()}
    assert got == {"f1": (False, 1, 0), "f2": (False, 1, 0)}
    got = {r["batch_id"]: tuple(r)[1:] for r in maintenance.cascade_purge(store, ["ok2", "f2"]).collect()}
    assert got == {"ok2": (True, 0, 1), "f2": (True, 0, 3)}
    assert sorted(r[0] for r in store.control().select("batch_id").collect()) == ["f1", "ok"]


def test_purge_closure_depths(spark, purge_case):
    deps, jobs, hires, ctl = purge_case
    start = spark.createDataFrame([("f1",), ("f2",)], "batch_id string")
    got = {r["batch_id"]: (r["depth"], r["hires"]) for r in purge_closure(hires, deps, jobs, start).collect()}
    assert got == {"f1": (0, 0), "f2": (0, 1), "ok": (1, 1), "ok2": (1, 1)}


def test_error_in_a_load_leaves_no_rows_and_is_reported(spark):
    from pyspark.sql import functions as F

    store = empty_store(spark)
    # Lines whose text cannot be read: any load that reads them stops with an error.
    unreadable = landing(spark, GOLDEN).withColumn("line", F.raise_error(F.lit("line text unavailable")))
    assert outcome(loading.load_batch(store, unreadable, "g")) == {"g": ("FAILED", 0, 0, 0)}
    result = store.run_results().first()
    assert (result["status"], result["inserted"]) == ("FAILED", None) and "line text unavailable" in result["errors"][0]
    assert store.hired_employees.count() == 0
    assert outcome(loading.load_batch(store, landing(spark, GOLDEN), "g")) == {"g": ("SUCCESS", 4, 3, 8)}
    assert [r["status"] for r in store.run_results().collect()] == ["SUCCESS"]


@pytest.mark.parametrize("step", ["append", "write_run_results", "log_statuses"])
def test_load_that_fails_at_any_step_can_be_retried(spark, monkeypatch, step):
    store = empty_store(spark)
    original, calls = getattr(Store, step), []

    def fail_once(self, *args):
        original(self, *args)
        calls.append(step)
        if len(calls) == 1:
            raise RuntimeError("stopped here")

    monkeypatch.setattr(Store, step, fail_once)
    assert outcome(loading.load_batch(store, landing(spark, GOLDEN), "g")) == {"g": ("FAILED", 0, 0, 0)}
    assert store.hired_employees.count() == store.departments.count() == 0
    assert outcome(loading.load_batch(store, landing(spark, GOLDEN), "g")) == {"g": ("SUCCESS", 4, 3, 8)}


def test_load_without_lines_succeeds_with_zeros(spark):
    store = empty_store(spark)
    assert outcome(loading.load_batch(store, landing(spark, {}), "none")) == {"none": ("SUCCESS", 0, 0, 0)}
    assert store.run_results().first()["status"] == "SUCCESS"


def test_drop_names_may_hold_any_characters(spark):
    store = empty_store(spark)
    lines = landing(spark, {"/landing/jobs/new jobs-000.csv": ["1,Clerk"]})
    assert outcome(loading.load_all_drops(store, lines)) == {"new jobs": ("SUCCESS", 0, 1, 0)}


def test_rollback_and_purge_by_default_spare_batches_committed_since(spark):
    store = empty_store(spark)
    loading.load_batch(store, landing(spark, GOLDEN), "g")
    store.add_snapshot(control(spark, [("g", "PENDING", at(1))]))
    maintenance.rollback_batch(store)
    maintenance.cascade_purge(store)
    assert store.hired_employees.count() == 8


def test_late_status_events_count_in_their_place(spark):
    store = empty_store(spark)
    schema = store.batch_log.schema
    store.append_log_events(spark.createDataFrame([(5, "b1", "SUCCESS", at(5))], schema))
    assert store.status_of("b1") == "SUCCESS"
    store.append_log_events(spark.createDataFrame([(3, "b2", "FAILED", at(3)), (4, "b1", "PENDING", at(4))], schema))
    got = {r["batch_id"]: (r["status"], r["created_at"].day) for r in store.control().collect()}
    assert got == {"b1": ("SUCCESS", 4), "b2": ("FAILED", 3)}


def test_folded_log_is_not_read_again(spark):
    store = empty_store(spark)
    event = lambda n, batch, status: spark.createDataFrame([(n, batch, status, at(n))], store.batch_log.schema)
    store.append_log_events(event(5, "b1", "SUCCESS"))
    maintenance.apply_status_log(store)
    written = store.table("batch_control").orderBy("version").collect()[-1]
    assert (written["batch_id"], written["status"], written["first_event"], written["last_event"]) == ("b1", "SUCCESS", 5, 5)
    # Late events still count in their place, and a replayed one changes nothing.
    for late in (event(3, "b1", "PENDING"), event(4, "b2", "PENDING"), event(5, "b1", "SUCCESS")):
        store.append_log_events(late)
        store.fold_log()
    assert {(r["batch_id"], r["status"], r["created_at"].day) for r in store.control().collect()} == {("b1", "SUCCESS", 3), ("b2", "PENDING", 4)}
    store.append_log_events(event(6, "b2", "FAILED"))
    assert store.status_of("b2") == "FAILED"
    # Only the part of the log written since the last fold is scanned.
    _, log = store._since_version()
    files = store._fresh("batch_log").inputFiles()
    assert [r["event_id"] for r in log.collect()] == [6] and len(files) == 5


def test_stop_while_the_control_table_is_written(spark):
    store = empty_store(spark)
    store.log_status(["b1"], "SUCCESS")
    store.fold_log()
    store.fold_log()
    version, _ = store._newest()
    spark.sql(f"TRUNCATE TABLE {store.name('batch_control')} PARTITION (slot = {(version + 1) % 2})")  # as a stopped write leaves it
    assert store.status_of("b1") == "SUCCESS"
    store.fold_log()
    assert store.status_of("b1") == "SUCCESS"
