"""The serving copy after commits, late commits, rollbacks and stops equals a fresh export. Rows are made up for the test."""

import random
from datetime import datetime

import pytest

from starload.session import new_work_dir
from starload.sources.export import EXPORTS, ExportTarget, export_committed
from starload.specs import SPECS

from .conftest import at, control, sorted_rows, stored


def made_up_tables(spark, rng):
    """Ids that several batches hold, some of their rows twice."""
    rows = {"departments": [], "jobs": [], "hired_employees": []}
    for batch in "abcd":
        for i in rng.sample(range(12), 6):
            rows["departments"].append((i, f"{batch}{i}", batch))
            rows["jobs"].append((i, "same", batch))
            rows["hired_employees"] += [(i, None, datetime(2021, 1, 1), i, 1, batch)] * rng.randint(1, 2)
    return {name: stored(spark, name, r).checkpoint() for name, r in rows.items()}


def served(spark, target):
    return {name: sorted_rows(target.served(spark, name)) for name in SPECS}


def test_every_change_of_batches_ends_like_a_fresh_export(spark):
    rng = random.Random(4)
    tables, target = made_up_tables(spark, rng), ExportTarget(path=new_work_dir(spark, "serving"))
    before = {}
    for statuses in ("SF--", "SSS-", "FSPS", "SSSS", "FFFF", "FSFS"):
        rows = [(b, {"S": "SUCCESS", "F": "FAILED", "P": "PENDING"}[s], at(9 - n)) for n, (b, s) in enumerate(zip("abcd", statuses)) if s != "-"]
        present = control(spark, rows)
        changes = sorted_rows(export_committed(spark, tables, present, target))
        fresh = ExportTarget(path=new_work_dir(spark, "serving"))
        export_committed(spark, tables, present, fresh)
        after = served(spark, target)
        assert after == served(spark, fresh)
        expected = []
        for name in SPECS:
            old, new = ({r[0]: r for r in s.get(name, [])} for s in (before, after))
            for i in old.keys() | new.keys():
                if old.get(i) != new.get(i):
                    action = "insert" if i not in old else "replace" if i in new else "remove"
                    expected.append((name, i, action, old[i][-1] if i in old else None, new[i][-1] if i in new else None))
        assert changes == sorted(expected, key=repr)
        assert export_committed(spark, tables, present, target).isEmpty()
        before = after


@pytest.mark.parametrize("table", ["jobs", EXPORTS])
def test_stopped_export_is_made_good(spark, monkeypatch, table):
    tables, target = made_up_tables(spark, random.Random(5)), ExportTarget(path=new_work_dir(spark, "serving"))
    first, second = (control(spark, [("a", s, at(1)), ("b", "SUCCESS", at(2))]) for s in ("PENDING", "SUCCESS"))
    export_committed(spark, tables, first, target)
    before, append = served(spark, target), ExportTarget.append

    def stop(self, name, rows):
        if name == table:
            raise RuntimeError("stopped here")
        append(self, name, rows)

    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(ExportTarget, "append", stop)
        export_committed(spark, tables, second, target)
    assert served(spark, target) == before
    export_committed(spark, tables, second, target)
    fresh = ExportTarget(path=new_work_dir(spark, "serving"))
    export_committed(spark, tables, second, fresh)
    assert served(spark, target) == served(spark, fresh) != before


def test_batch_loaded_anew_under_its_old_name(spark):
    target = ExportTarget(path=new_work_dir(spark, "serving"))
    none = {name: stored(spark, name, []) for name in SPECS}
    state = lambda event: control(spark, [("a", "SUCCESS", at(1))]).selectExpr("*", f"cast({event} as bigint) as last_event")
    for event, name in ((1, "Ops"), (3, "Operations")):
        export_committed(spark, none | {"departments": stored(spark, "departments", [(1, name, "a")])}, state(event), target)
        assert sorted_rows(target.served(spark, "departments")) == [(1, name, "a")]
