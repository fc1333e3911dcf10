"""Staged-line, status and key-scan jobs against their DuckDB SQL, on the
shared tables (including the copy with nulls and repeated keys)."""

import os
from datetime import datetime, timezone

import duckdb
import pytest

from starload.operators import reports, staged_sql
from starload.plans import staging as staging_jobs
from starload.plans import store_jobs
from starload.plans.incremental_report import run_incremental_quarter_report
from starload.streaming import first_arrivals, line_validation
from starload.tables import TABLE_NAMES

ORACLES = [
    ("landing_scan", staging_jobs.run_landing_scan, staged_sql.LANDING_SCAN_SQL),
    ("csv_scan_typed", staging_jobs.run_csv_scan_typed, staged_sql.CSV_SCAN_TYPED_SQL),
    ("parse_timestamp", staging_jobs.run_parse_timestamp, staged_sql.PARSE_TIMESTAMP_SQL),
    ("dimension_csv_scan", staging_jobs.run_dimension_csv_scan, staged_sql.DIMENSION_CSV_SCAN_SQL),
    ("arity_gate", staging_jobs.run_arity_gate, staged_sql.ARITY_GATE_SQL),
    ("duplicate_keys", staging_jobs.run_duplicate_keys, staged_sql.DUPLICATE_KEYS_SQL),
    ("null_names", staging_jobs.run_null_names, staged_sql.NULL_NAMES_SQL),
    ("new_rows_anti_join", staging_jobs.run_new_rows_anti_join, staged_sql.NEW_ROWS_ANTI_JOIN_SQL),
    ("foreign_key_filter", staging_jobs.run_foreign_key_filter, staged_sql.FOREIGN_KEY_FILTER_SQL),
    ("key_union_distinct", staging_jobs.run_key_union_distinct, staged_sql.KEY_UNION_DISTINCT_SQL),
    ("nothing_new", staging_jobs.run_nothing_new, staged_sql.NOTHING_NEW_SQL),
    ("constraint_check", staging_jobs.run_constraint_check, staged_sql.CONSTRAINT_CHECK_SQL),
    ("load_reconciliation", staging_jobs.run_load_reconciliation, staged_sql.LOAD_RECONCILIATION_SQL),
    ("dimension_rename_attempts", staging_jobs.run_dimension_rename_attempts, staged_sql.DIMENSION_RENAME_ATTEMPTS_SQL),
    ("replayed_files", staging_jobs.run_replayed_files, staged_sql.REPLAYED_FILES_SQL),
    ("quarantine_rejects", staging_jobs.run_quarantine_rejects, staged_sql.QUARANTINE_REJECTS_SQL),
    ("batch_status_upsert", store_jobs.run_batch_status_upsert, staged_sql.BATCH_STATUS_UPSERT_SQL),
    ("stored_key_scan", store_jobs.run_stored_key_scan, staged_sql.STORED_KEY_SCAN_SQL),
    ("committed_export", store_jobs.run_committed_export, reports.DEDUPE_BY_KEY_SQL),
    ("batch_verdict", staging_jobs.run_batch_verdict, staged_sql.BATCH_VERDICT_SQL),
    ("load_batch", store_jobs.run_load_batch, staged_sql.LOAD_BATCH_SQL),
    ("batch_rollback", store_jobs.run_batch_rollback, staged_sql.BATCH_ROLLBACK_SQL),
    ("recover_interrupted_batches", store_jobs.run_recover_interrupted_batches, staged_sql.RECOVER_INTERRUPTED_BATCHES_SQL),
    ("batch_cascade_purge", store_jobs.run_batch_cascade_purge, staged_sql.BATCH_CASCADE_PURGE_SQL),
    ("incremental_quarter_report", run_incremental_quarter_report, reports.INCREMENTAL_QUARTER_REPORT_SQL),
    ("streaming_line_validation", line_validation.run_streaming_line_validation, staged_sql.STREAMING_LINE_VALIDATION_SQL),
    ("streaming_first_arrivals", first_arrivals.run_streaming_first_arrivals, staged_sql.STREAMING_FIRST_ARRIVALS_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, datetime) and v.tzinfo is not None:
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", ORACLES, ids=[o[0] for o in ORACLES])
def test_matches_duckdb_oracle(spark, scale, name, job, sql):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    try:
        got = sorted((tuple(_norm(x) for x in r) for r in job(spark, folder).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLE_NAMES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    want = sorted((tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)
    assert got == want
