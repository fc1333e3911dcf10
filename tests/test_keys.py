"""Ranges of ids for parallel database reads, checked on Parquet tables with ids made up for the test."""

import pytest
from pyspark.sql import functions as F

from starload.session import new_work_dir
from starload.sources.keys import id_ranges

#: A dense block and two clusters far apart.
SKEWED = [*range(10_000), *range(10**12, 10**12 + 5000), *range(-(10**15), -(10**15) + 5000)]


def table(spark, ids):
    path = new_work_dir(spark, "ids")
    spark.createDataFrame([(i,) for i in ids], "id bigint").write.parquet(path)
    return spark.read.parquet(path)


def counts(rows, ranges):
    """Rows in each range; fails unless every row meets exactly one condition."""
    met = rows.select(*(F.when(F.expr(r), 1).otherwise(0).alias(f"r{n}") for n, r in enumerate(ranges)))
    total = sum(F.col(c) for c in met.columns)
    assert met.where(total != 1).isEmpty()
    return list(met.agg(*(F.sum(c) for c in met.columns)).first())


def test_ranges_of_skewed_ids_are_of_similar_size(spark):
    rows = table(spark, SKEWED)
    sizes = counts(rows, id_ranges(rows, 16))
    assert len(sizes) == 16 and max(sizes) <= 1.1 * len(SKEWED) / 16 and min(sizes) >= 0.9 * len(SKEWED) / 16


def test_ranges_cover_ids_that_came_later(spark):
    ranges = id_ranges(table(spark, SKEWED), 8)
    later = table(spark, [None, -(2**63), -7, 5, 10**13, 2**63 - 1])
    assert sum(counts(later, ranges)) == 6


@pytest.mark.parametrize("ids, parts", [([], 4), ([None], 4), ([3], 4), ([3] * 50, 4), ([1, 2], 1)])
def test_few_ids(spark, ids, parts):
    rows = table(spark, ids)
    ranges = id_ranges(rows, parts)
    assert len(ranges) <= 2 and sum(counts(rows, ranges) if ids else [0]) == len(ids)
