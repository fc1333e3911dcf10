"""Indexes and settled rows that the store keeps, against what its tables hold. Rows are made up for the test."""

import random

from starload.operators import reports
from starload.operators.staging import known_keys
from starload.operators.visibility import committed_hires
from starload.plans import maintenance
from starload.plans.committed import committed_tables
from starload.plans.loading import load_batch
from starload.session import new_work_dir
from starload.store import Store

from .conftest import at, control, landing, sorted_rows, stored
from .test_store import GOLDEN, empty_store, outcome


def test_known_ids_come_from_bitmaps_alone(spark):
    rng = random.Random(6)
    ids = [0, 1, -1, -5, 32768, 32769, 2**31 - 1, -(2**31), *(rng.randrange(-100_000, 100_000) for _ in range(3000))]
    rows = [(i, "n", None, 1, 1, rng.choice("abc")) for i in ids]
    store = Store.copy_of(
        spark, stored(spark, "departments", [(7, "Ops", "a"), (8, "Ops", "b")]), stored(spark, "jobs", []), stored(spark, "hired_employees", rows),
        control(spark, [("a", "SUCCESS", at(1)), ("b", "FAILED", at(2)), ("c", "SUCCESS", at(3))]), new_work_dir(spark, "test-store"),
    )
    wanted = {("hired_employees", i) for i in ids} | {("hired_employees", i + 1) for i in ids} | {("departments", i) for i in (7, 8, 9)}
    keys = spark.createDataFrame(sorted(wanted), "table_name string, id bigint")
    found = store.known_among(keys)
    known = known_keys(store.departments, store.jobs, store.hired_employees, store.control())
    assert sorted_rows(found) == sorted_rows(known.join(keys, ["table_name", "id"], "left_semi"))
    assert not any("/hired_employees/" in f or "/departments/" in f for f in found.inputFiles())


def test_purge_is_planned_from_the_index(spark):
    store = empty_store(spark)
    load_batch(store, landing(spark, GOLDEN), "g").collect()
    assert sorted(tuple(r) for r in store.parent_pairs().collect())[:2] == [(1, 10, 1, "g"), (1, 11, 1, "g")]
    # A hire whose row is missing from the table still blocks the purge, so the table is not read for it.
    store._insert("hire_parents", spark.createDataFrame([(1, 10, 4, "other")], "department_id long, job_id long, hires long, batch_id string"))
    assert [tuple(r) for r in maintenance.cascade_purge(store, ["g"]).collect()] == [("g", False, 4, 0)]


def test_settled_rows_follow_commits_late_commits_and_rollbacks(spark):
    store = empty_store(spark)

    def check():
        settled, now = committed_tables(store), store.control()
        hires = settled["hired_employees"]
        assert sorted_rows(hires) == sorted_rows(committed_hires(store.hired_employees, now))
        report = reports.hires_per_quarter(hires, settled["departments"], settled["jobs"], None)
        assert report.collect() == reports.hires_per_quarter(store.hired_employees, store.departments, store.jobs, now).collect()
        return hires

    check()
    load_batch(store, landing(spark, GOLDEN), "g").collect()
    check()
    # An older batch with some of the same ids commits late.
    store.append("hired_employees", stored(spark, "hired_employees", [(i, "older", None, 2, 10, "late") for i in (1, 2, 70)]))
    store.add_snapshot(control(spark, [("late", "SUCCESS", at(1))]))
    assert {r["batch_id"] for r in check().where("id < 3").collect()} == {"late"}
    maintenance.rollback_batch(store, "late")
    hires = check()
    assert {r["batch_id"] for r in hires.collect()} == {"g"}
    plan = reports.group_count(hires, None)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(id" not in plan
    assert outcome(load_batch(store, landing(spark, GOLDEN), "g"))["g"][0] == "SUCCESS"
