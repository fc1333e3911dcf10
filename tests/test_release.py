"""Anonymous counts: a hand-worked case, SQL over the test tables, and the promises to people."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from starload.operators import release
from starload.operators.visibility import committed_hires
from starload.plans.reports import run_anonymous_release
from starload.tables import read_tables

from .conftest import at, control, sorted_rows, stored
from .test_reports import _duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql_and_counts_every_hire_once(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = run_anonymous_release(spark, folder)
    rows = sorted_rows(got)
    assert rows and rows == sorted(_duck(folder).execute(release.ANONYMOUS_RELEASE_SQL).fetchall(), key=repr)
    t = read_tables(spark, folder)
    total = committed_hires(t.hired_employees, t.batch_control).count()
    assert min(r[-1] for r in rows) >= 10 and 0 <= total - sum(r[-1] for r in rows) < 10


def test_small_groups_join_their_neighbours(spark):
    year = lambda y, month=1: datetime(y, month, 1)
    people = [(year(2020), 1, 1)] * 3 + [(year(2020, 4), 1, 1)] * 2 + [(year(2020, 7), 1, 1)] * 1 + [(year(2020), 1, 2)] * 2 + [(None, 2, 1)] * 2 + [(year(2021), 3, 1)]
    hires = stored(spark, "hired_employees", [(n, "x", *p, "b") for n, p in enumerate(people)])
    ctl = control(spark, [("b", "SUCCESS", at(1))])
    assert sorted_rows(release.anonymous_release(hires, ctl, smallest=3)) == sorted(
        [(1, 1, 1, 2020, 1, 3), (2, 1, 1, 2020, None, 3), (5, None, None, None, None, 5)], key=repr)
    assert release.anonymous_release(hires.where(F.lit(False)), ctl).count() == 0
    assert release.anonymous_release(hires, ctl, smallest=12).count() == 0
