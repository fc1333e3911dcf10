"""Shared fixtures: one local SparkSession and helpers that build small inputs."""

from __future__ import annotations

import contextlib
import io
import os
import tempfile
from datetime import datetime, timezone

import pytest
from pyspark.sql import SparkSession

from starload.specs import BATCH_CONTROL_SCHEMA, LANDING_SCHEMA, SPECS


def data_dir(scale: str) -> str:
    """Folder of one scale of the shared test tables (from TEST_DATA_DIR)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("starload-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="starload-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


STAGED = datetime(2026, 1, 1, tzinfo=timezone.utc)


def landing(spark, files: dict[str, list[str]], staged_at=None):
    """Landing lines from {path: [line, ...]}; line numbers start at 1."""
    rows = []
    for i, (path, lines) in enumerate(files.items()):
        when = (staged_at or {}).get(path, datetime(2026, 1, 1, 0, i, tzinfo=timezone.utc))
        for n, line in enumerate(lines, start=1):
            rows.append((path, n, line, when))
    return spark.createDataFrame(rows, LANDING_SCHEMA)


def stored(spark, table: str, rows: list[tuple]):
    return spark.createDataFrame(rows, SPECS[table].stored_schema)


def control(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, BATCH_CONTROL_SCHEMA)


def at(day: int) -> datetime:
    return datetime(2025, 1, day, tzinfo=timezone.utc)


def plan_of(spark, make) -> str:
    """The physical plan of what `make` returns, when Spark takes no table for small by itself."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    shown = io.StringIO()
    try:
        with contextlib.redirect_stdout(shown):
            make().explain()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    return shown.getvalue()


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)
