"""Reading the ids of a database table in parallel ranges of similar size.

Spark's JDBC source reads one query per range. Even steps from the lowest to the highest
id would leave most ranges empty where ids come in clusters, so the bounds follow the ids:
they are approximate quantiles of a table that Spark reads anyway, such as the rows last
exported to that database. Parquet tables need no ranges: Spark splits their scan itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def id_ranges(ids: DataFrame, parts: int, accuracy: int = 10_000) -> list[str]:
    """Conditions on `id` that split it into `parts` ranges at most; every id, null too, meets exactly one.

    Ranges hold about equally many of the given `ids`, off by 1/`accuracy` of all. An id
    that fills whole ranges by itself gets one. Without ids there is one range for all.
    """
    steps = [i / parts for i in range(1, parts)]
    cuts = ids.agg(F.percentile_approx("id", steps, accuracy)).first()[0] if steps else []
    bounds = sorted(set(cuts or []))
    if not bounds:
        return ["id IS NULL OR id IS NOT NULL"]
    inner = [f"id > {low} AND id <= {high}" for low, high in zip(bounds, bounds[1:])]
    return [f"id IS NULL OR id <= {bounds[0]}", *inner, f"id > {bounds[-1]}"]


def jdbc_ids(spark: SparkSession, url: str, table: str, ranges: list[str], properties: dict | None = None) -> DataFrame:
    """Distinct ids of a database table, with one query for each range of `id_ranges`.

    The table may have changed since the ranges were made; they still cover every id once.
    """
    rows = spark.read.jdbc(url, table, predicates=ranges, properties=dict(properties or {}))
    return rows.select(F.col("id").cast("bigint").alias("id")).distinct()
