"""Hires that wait for their department or job, on rows made up for the test."""

from datetime import datetime

from starload.plans.backfill import backfill_hires, backfill_state

from .conftest import at, control, sorted_rows, stored
from .test_store import empty_store

HIRES = "id int, name string, datetime timestamp_ntz, department_id int, job_id int, file_path string, line_no int, arrived_at timestamp"
PARENTS = "table_name string, id int, name string, arrived_at timestamp"


def hire(i, department, job, line, day):
    return (i, "A", datetime(2021, 1, 1), department, job, "f", line, at(day))


def test_runs_may_be_split_anywhere(spark):
    hires = [
        hire(1, 1, 1, 1, 1), hire(2, 5, 1, 2, 1), hire(2, 1, 1, 3, 4), hire(3, 5, 6, 4, 2), hire(3, 5, 6, 5, 2),
        hire(4, 9, 1, 6, 1), hire(4, 9, 1, 7, 3), hire(5, None, 1, 8, 1), hire(None, 1, 1, 9, 1), hire(100, 1, 1, 10, 1), hire(6, 1, 6, 11, 9),
    ]
    parents = [("departments", 5, "Ops", at(6)), ("departments", 5, "Ops", at(5)), ("jobs", 6, "Cook", at(3)), ("departments", 9, None, at(2))]
    expected = [
        (1, "f", 1, at(1), at(1)), (2, "f", 3, at(4), at(4)), (3, "f", 4, at(2), at(5)), (4, "f", 6, at(1), None),
        (5, "f", 8, at(1), None), (6, "f", 11, at(9), at(9)),
    ]
    for cuts in ([10], [2, 5, 10]):
        store = empty_store(spark)
        store.append("departments", stored(spark, "departments", [(1, "Sales", "old")]))
        store.append("jobs", stored(spark, "jobs", [(1, "Clerk", "old")]))
        store.append("hired_employees", stored(spark, "hired_employees", [(100, "B", None, 1, 1, "old")]))
        store.add_snapshot(control(spark, [("old", "SUCCESS", at(1))]))
        before = 0
        for cut in cuts:
            new = lambda rows: [r for r in rows if at(1 + before) <= r[-1] < at(1 + cut)]
            run = spark.createDataFrame(new(hires), HIRES), spark.createDataFrame(new(parents), PARENTS)
            backfill_hires(store, *run, f"run-{cut}")
            before = cut
        got = [(r.id, r.file_path, r.line_no, r.arrived_at, r.loaded_at) for r in backfill_state(store).orderBy("id").collect()]
        plain = lambda rows: [tuple(v.timestamp() if isinstance(v, datetime) else v for v in r) for r in rows]
        assert plain(got) == plain(expected), cuts
        backfill_hires(store, *run, "again")
        assert sorted(r.id for r in store.hired_employees.collect()) == [1, 2, 3, 6, 100]
    assert store.status_of("again") is None and sorted_rows(store.hired_employees)[0][-1] == "run-2"
