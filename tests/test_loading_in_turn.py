"""Drops judged together must end like drops loaded one by one. All lines are made up for the test."""

import random

from starload.operators.staging import known_keys
from starload.plans import loading
from starload.session import new_work_dir
from starload.store import Store

from .conftest import landing, sorted_rows, stored
from .test_store import GOLDEN, empty_store, outcome

TABLES = ("departments", "jobs", "hired_employees")


def random_drops(rng, n):
    """Drops that add each other's parents, repeat ids, and fail now and then."""
    files = {}
    for d in range(n):
        files[f"/landing/hired_employees/d{d}-0.csv"] = [
            f"{i},Ann,2021-01-01T00:00:00Z,{rng.randint(1, 4)},{rng.choice([1, 2, ''])}" for i in rng.sample(range(1, 30), rng.randint(2, 5))
        ]
        for table in ("departments", "jobs"):
            if rng.random() < 0.5:
                lines = [f"{i},{'Sales' if rng.random() < 0.95 else ''}" for i in rng.sample(range(1, 9), rng.randint(1, 3))]
                files[f"/landing/{table}/d{d}-0.csv"] = lines + ["1,2,3"] * (rng.random() < 0.1)
    return files


def test_together_ends_like_one_by_one(spark):
    seen = set()
    for seed in (1, 2):
        lines = landing(spark, random_drops(random.Random(seed), 6)).checkpoint()
        together, one_by_one = empty_store(spark), empty_store(spark)
        for store in (together, one_by_one):
            store.append("departments", stored(spark, "departments", [(1, "Ops", "old")]))
            store.append("jobs", stored(spark, "jobs", [(1, "Clerk", "old")]))
            store.log_status(["old"], "SUCCESS")
        got = outcome(loading.load_all_drops(together, lines))
        expected = {}
        for d in range(6):
            expected |= outcome(loading.load_batch(one_by_one, lines, f"d{d}"))
        assert got == expected
        seen |= {status for status, *_ in got.values()}
        for table in TABLES:
            assert sorted_rows(together.table(table)) == sorted_rows(one_by_one.table(table))
        errors = [{r["drop"]: list(r["errors"]) for r in s.run_results().collect()} for s in (together, one_by_one)]
        assert errors[0] == errors[1]
    assert seen == {"SUCCESS", "FAILED"}


def jobs_of(spark, group, action):
    spark.sparkContext.setJobGroup(group, group)
    action()
    spark.sparkContext.setJobGroup("other", "other")
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))


def test_jobs_do_not_grow_with_the_drops(spark):
    def load(n):
        files = {f"/landing/jobs/d{d:02}-0.csv": [f"{d},Clerk"] for d in range(n)}
        lines = landing(spark, files).checkpoint()
        store = empty_store(spark)
        return jobs_of(spark, f"load-{n}", lambda: loading.load_all_drops(store, lines).collect())

    assert load(24) <= load(3) + 5


def test_jobs_do_not_grow_with_a_chain_of_drops(spark):
    """Each drop succeeds only if the one before brought the department of its hire."""

    def load(n):
        files = {f"/landing/departments/d{d:02}-0.csv": [f"{d},Sales"] for d in range(1, n)}
        files |= {f"/landing/hired_employees/d{d:02}-0.csv": [f"{d},Ann,2021-01-01T00:00:00Z,{d - 1},1"] for d in range(1, n)}
        lines = landing(spark, files | {"/landing/departments/d00-0.csv": ["0,Sales"], "/landing/jobs/d00-0.csv": ["1,Clerk"]}).checkpoint()
        store, got = empty_store(spark), {}
        jobs = jobs_of(spark, f"chain-{n}", lambda: got.update(outcome(loading.load_all_drops(store, lines))))
        assert got == {"d00": ("SUCCESS", 1, 1, 0)} | {f"d{d:02}": ("SUCCESS", 1, 0, 1) for d in range(1, n)}
        return jobs

    assert load(8) <= load(3) + 5


def test_each_alone_leaves_the_store_as_it_is(spark):
    store = empty_store(spark)
    loading.load_batch(store, landing(spark, GOLDEN), "g").collect()
    files = {"/landing/jobs/a-0.csv": ["5,Clerk", "10,GPU Lead"], "/landing/jobs/b-0.csv": ["5,Cook"], "/landing/jobs/c-0.csv": ["10,GPU Lead"]}
    trials = Store.create(spark, new_work_dir(spark, "trials"))
    known = known_keys(store.departments, store.jobs, store.hired_employees, store.control())
    got = outcome(loading.load_each_alone(trials, known, landing(spark, files)))
    assert got == {"a": ("SUCCESS", 0, 1, 0), "b": ("SUCCESS", 0, 1, 0), "c": ("FAILED", 0, 0, 0)}
    assert store.jobs.where("id = 5").isEmpty() and store.control().count() == 1
    # In one store only the first drop may add the id they share.
    assert outcome(loading.load_all_drops(store, landing(spark, files))) == {"a": ("SUCCESS", 0, 1, 0), "b": ("FAILED", 0, 0, 0), "c": ("FAILED", 0, 0, 0)}
    assert [tuple(r) for r in store.jobs.where("id = 5").collect()] == [(5, "Clerk", "a")]
