"""Erasing names from stored hires and staged lines; people and lines are made up for the test."""

from datetime import datetime

from pyspark.sql import functions as F

from starload.plans import erasure
from starload.plans.erasure import erase_names, put_in_place
from starload.session import new_work_dir
from starload.store import Store

from .conftest import at, control, landing, plan_of, sorted_rows, stored

WHEN = datetime(2021, 1, 1)
LINES = {
    "/landing/hired_employees/a-0.csv": ["7,Ann,2021-01-01T00:00:00Z,1,1", " 7 ,Ann, Jr,2021-01-01T00:00:00Z,1,1", "8,Bob,,1,1", "7,,,1,1", "7,,,,1,1", "7,Ann,1", ""],
    "/landing/employees/b.txt": ['007,"",x,1,1', "7x,Ann,,1,1", "9,Cid,,1,1"],
    "/landing/hired_employees/c-0.csv": ["8,Bob,,1,1"],
    "/landing/jobs/d-0.csv": ["7,Ann,,1,1"],
}


def files_of(store, table, part):
    """The files that hold each partition."""
    rows = store.spark.table(store.name(table)).select(part, F.input_file_name().alias("f")).distinct()
    return {r[0]: r[1] for r in rows.collect()}


def test_names_go_and_all_else_stays(spark):
    hires = [(7, "Ann", WHEN, 1, 1, "a"), (8, "Bob", WHEN, 1, 1, "a"), (7, " ", None, 1, 1, "b"), (8, "Bob", WHEN, 1, 1, "c"), (7, None, WHEN, 1, 1, "c"), (7, "", WHEN, 1, 1, "c")]
    store = Store.copy_of(
        spark, stored(spark, "departments", []), stored(spark, "jobs", []), stored(spark, "hired_employees", hires),
        control(spark, [(b, "SUCCESS", at(1)) for b in "abc"]), new_work_dir(spark, "erasure"),
    )
    landing(spark, LINES).write.partitionBy("file_path").saveAsTable(store.name("landing_lines"))
    files = files_of(store, "hired_employees", "batch_id") | files_of(store, "landing_lines", "file_path")
    requests = spark.createDataFrame([(7,), (7,), (-3,), (1000,)], "id bigint")

    assert sorted_rows(erase_names(store, requests)) == [
        ("hired_employees", "a", 1), ("hired_employees", "b", 1), ("landing_lines", "/landing/employees/b.txt", 1), ("landing_lines", "/landing/hired_employees/a-0.csv", 2)]
    assert sorted_rows(store.hired_employees) == sorted([(i, None if i == 7 and b != "c" else n, *rest, b) for i, n, *rest, b in hires], key=repr)
    lines = {}
    for r in spark.table(store.name("landing_lines")).orderBy("line_no").collect():
        lines.setdefault(r.file_path, []).append(r.line)
    want = {path: list(rows) for path, rows in LINES.items()}
    want["/landing/hired_employees/a-0.csv"][:2] = ["7,,2021-01-01T00:00:00Z,1,1", " 7 ,,,2021-01-01T00:00:00Z,1,1"]
    want["/landing/employees/b.txt"][0] = "007,,x,1,1"
    assert lines == want
    now = files_of(store, "hired_employees", "batch_id") | files_of(store, "landing_lines", "file_path")
    assert {part for part in files if files[part] != now[part]} == {"a", "b", "/landing/employees/b.txt", "/landing/hired_employees/a-0.csv"}
    assert erase_names(store, requests).count() == 0 and not [t for t in spark.catalog.listTables(store.database) if t.name.startswith("erasing")]


def test_partitions_without_such_names_are_not_read_anew(spark):
    hires = [(7, "Ann", WHEN, 1, 1, "a"), (8, "Bob", WHEN, 1, 1, "b"), (None, None, None, 1, 1, "c"), (7, "Ann", WHEN, 1, 1, "a")]
    store = Store.copy_of(
        spark, stored(spark, "departments", []), stored(spark, "jobs", []), stored(spark, "hired_employees", hires), control(spark, []), new_work_dir(spark, "erasure")
    )
    counts = spark.createDataFrame([("a", 2)], "batch_id string, erased bigint").checkpoint()
    changed = erasure.rows_of_changed(store.hired_employees, counts, "batch_id")
    assert sorted_rows(changed.select("id", "name")) == [(7, "Ann")] * 2
    assert "dynamicpruning" in plan_of(spark, lambda: changed)


def test_a_stopped_run_can_be_ended(spark):
    store = Store.copy_of(
        spark, stored(spark, "departments", []), stored(spark, "jobs", []), stored(spark, "hired_employees", [(7, "Ann", WHEN, 1, 1, "a"), (8, "Bob", WHEN, 1, 1, "b")]),
        control(spark, []), new_work_dir(spark, "erasure"),
    )
    stored(spark, "hired_employees", [(7, None, WHEN, 1, 1, "a")]).write.saveAsTable(store.name("erasing_stopped"))
    for _ in range(2):
        put_in_place(store, "hired_employees", "erasing_stopped")
        assert sorted_rows(store.hired_employees.select("id", "name")) == [(7, None), (8, "Bob")]


def test_many_requests_end_like_few(spark, monkeypatch):
    assert erasure.MOST_SHARED_REQUESTS > 2
    hires = [(7, "Ann", WHEN, 1, 1, "a"), (8, "Bob", WHEN, 1, 1, "a"), (9, "Cid", WHEN, 1, 1, "b")]
    requests, seen = spark.createDataFrame([(7,), (7,), (None,), (1000,)], "id bigint"), []
    for most in (erasure.MOST_SHARED_REQUESTS, 1):
        monkeypatch.setattr(erasure, "MOST_SHARED_REQUESTS", most)
        store = Store.copy_of(
            spark, stored(spark, "departments", []), stored(spark, "jobs", []), stored(spark, "hired_employees", hires), control(spark, []), new_work_dir(spark, "erasure")
        )
        landing(spark, LINES).write.partitionBy("file_path").saveAsTable(store.name("landing_lines"))
        seen.append([sorted_rows(df) for df in (erase_names(store, requests), store.hired_employees, spark.table(store.name("landing_lines")))])
    assert seen[0] == seen[1] and ("hired_employees", "a", 1) in seen[0][0]
