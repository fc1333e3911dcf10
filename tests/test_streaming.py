"""Streaming jobs over files that arrive in several drops, with restarts."""

import time
from datetime import datetime, timezone


from starload.session import new_work_dir
from starload.specs import LANDING_SCHEMA
from starload.store import Store
from starload.streaming import first_arrivals, ingest, line_validation, quarter_counts, status_upsert
from starload.streaming.common import run_until_caught_up

from .conftest import at, control, plan_of, sorted_rows, stored


def _write_part(spark, folder: str, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def _lines(files, minute):
    when = datetime(2026, 1, 1, 0, minute, tzinfo=timezone.utc)
    return [(p, n, line, when) for p, ls in files.items() for n, line in enumerate(ls, start=1)]


def _stream(spark, folder, schema):
    return spark.readStream.schema(schema).parquet(folder)


def test_line_validation_survives_restart(spark):
    work = new_work_dir(spark, "test-stream")
    src = f"{work}/src"
    first = {"/landing/jobs/a-000.csv": ["1,x", "y,z", "1,2,3"]}
    second = {"/landing/hired_employees/b-000.csv": ["1,A,2021-01-01T00:00:00Z,1,1", "2,B,,x,1", ""], "/landing/x/b.csv": ["1"]}
    _write_part(spark, src, _lines(first, 0), LANDING_SCHEMA)
    q = line_validation.start_line_validation(_stream(spark, src, LANDING_SCHEMA), f"{work}/out", f"{work}/ck")
    run_until_caught_up(q)
    _write_part(spark, src, _lines(second, 1), LANDING_SCHEMA)
    q = line_validation.start_line_validation(_stream(spark, src, LANDING_SCHEMA), f"{work}/out", f"{work}/ck")
    run_until_caught_up(q)
    got = {r["file_path"]: tuple(r)[2:] for r in line_validation.read_line_validation(spark, f"{work}/out").collect()}
    assert got == {
        "/landing/jobs/a-000.csv": (3, 1, 1, 1),
        "/landing/hired_employees/b-000.csv": (3, 1, 1, 1),
    }


def test_first_arrivals_keep_earliest_and_count_copies(spark):
    work = new_work_dir(spark, "test-stream")
    src = f"{work}/src"
    late = {"/landing/hired_employees/z-000.csv": ["7,A,,1,1", "8,B,,1,1"]}
    early = {"/landing/hired_employees/a-000.csv": ["7,A,,1,1", "x,C,,1,1"]}
    _write_part(spark, src, _lines(late, 5), LANDING_SCHEMA)
    q = first_arrivals.start_first_arrivals(_stream(spark, src, LANDING_SCHEMA), f"{work}/out", f"{work}/ck")
    run_until_caught_up(q)
    # A copy staged earlier arrives later in the stream: it becomes the first arrival.
    _write_part(spark, src, _lines(early, 1), LANDING_SCHEMA)
    q = first_arrivals.start_first_arrivals(_stream(spark, src, LANDING_SCHEMA), f"{work}/out", f"{work}/ck")
    run_until_caught_up(q)
    got = {r["id"]: (r["file_path"], r["copies"]) for r in first_arrivals.read_first_arrivals(spark, f"{work}/out").collect()}
    assert got == {7: ("/landing/hired_employees/a-000.csv", 1), 8: ("/landing/hired_employees/z-000.csv", 0)}


def test_quarter_counts_count_each_id_once(spark):
    work = new_work_dir(spark, "test-stream")
    src = f"{work}/src"
    schema = stored(spark, "hired_employees", []).schema
    ctl = control(spark, [("ok", "SUCCESS", at(1)), ("bad", "FAILED", at(2))])
    _write_part(spark, src, [(1, "A", datetime(2021, 2, 1), 1, 10, "ok"), (2, "B", datetime(2021, 5, 1), 1, 10, "bad")], schema)
    q = quarter_counts.start_quarter_counts(_stream(spark, src, schema), ctl, work)
    run_until_caught_up(q)
    _write_part(spark, src, [(1, "A", datetime(2021, 2, 1), 1, 10, "ok"), (3, "C", datetime(2021, 2, 3), 1, 10, "ok"), (4, "D", None, 1, 10, "ok")], schema)
    q = quarter_counts.start_quarter_counts(_stream(spark, src, schema), ctl, work)
    run_until_caught_up(q)
    got = [tuple(r) for r in quarter_counts.read_quarter_counts(spark, work).collect()]
    assert got == [(1, 10, 2021, 1, 2)]


def test_status_upsert_stream_matches_batch_merge(spark):
    work = new_work_dir(spark, "test-stream")
    src = f"{work}/src"
    ctl = control(spark, [("b1", "PENDING", at(1)), ("b2", "SUCCESS", at(2))])
    store = Store.copy_of(spark, stored(spark, "departments", []), stored(spark, "jobs", []), stored(spark, "hired_employees", []), ctl, f"{work}/store")
    schema = "event_id bigint, batch_id string, status string, logged_at timestamp"
    _write_part(spark, src, [(1, "b1", "SUCCESS", at(5)), (2, "b3", "PENDING", at(6))], schema)
    q = status_upsert.start_status_upsert(store, _stream(spark, src, schema), f"{work}/ck")
    run_until_caught_up(q)
    # A replayed write and a write stamped earlier but logged later.
    _write_part(spark, src, [(2, "b3", "PENDING", at(6)), (3, "b1", "FAILED", at(4))], schema)
    q = status_upsert.start_status_upsert(store, _stream(spark, src, schema), f"{work}/ck")
    run_until_caught_up(q)
    got = {r["batch_id"]: (r["status"], r["created_at"]) for r in store.control().collect()}
    assert {k: v[0] for k, v in got.items()} == {"b1": "FAILED", "b2": "SUCCESS", "b3": "PENDING"}
    assert got["b1"][1] == at(1).replace(tzinfo=None) or got["b1"][1].replace(tzinfo=None) == datetime(2025, 1, 1)


def test_ingest_loads_each_drop_once_across_restarts(spark):
    work = new_work_dir(spark, "test-stream")
    src = f"{work}/src"
    store = Store.copy_of(spark, stored(spark, "departments", []), stored(spark, "jobs", []), stored(spark, "hired_employees", []), control(spark, []), f"{work}/store")
    d1 = {"/landing/departments/d1-000.csv": ["1,A"], "/landing/jobs/d1-000.csv": ["10,J"], "/landing/hired_employees/d1-000.csv": ["100,X,,1,10"]}
    d2 = {"/landing/hired_employees/d2-000.csv": ["101,Y,,1,10", "100,X,,1,10"]}
    _write_part(spark, src, _lines(d1, 0), LANDING_SCHEMA)
    run_until_caught_up(ingest.start_ingest(_stream(spark, src, LANDING_SCHEMA), work))
    ingest.load_arrived(store, work)
    _write_part(spark, src, _lines(d2, 1), LANDING_SCHEMA)
    run_until_caught_up(ingest.start_ingest(_stream(spark, src, LANDING_SCHEMA), work))
    ingest.load_arrived(store, work)
    got = {r["drop"]: tuple(r) for r in ingest.read_ingest(store, work).collect()}
    assert got == {"d1": (1, "d1", "SUCCESS", 1, 1, 1), "d2": (2, "d2", "SUCCESS", 0, 0, 1)}
    assert store.hired_employees.count() == 2


def test_drop_split_over_two_runs_loads_whole_and_late_files_are_reported(spark):
    work = new_work_dir(spark, "test-stream")
    src = f"{work}/src"
    store = Store.copy_of(spark, stored(spark, "departments", []), stored(spark, "jobs", []), stored(spark, "hired_employees", []), control(spark, []), f"{work}/store")
    parts = [{"/landing/departments/d1-000.csv": ["1,A"]}, {"/landing/jobs/d1-000.csv": ["10,J"], "/landing/hired_employees/d1-000.csv": ["100,X,,1,10"]}]
    for n, files in enumerate(parts):
        _write_part(spark, src, _lines(files, n), LANDING_SCHEMA)
        run_until_caught_up(ingest.start_ingest(_stream(spark, src, LANDING_SCHEMA), work))
    ingest.load_arrived(store, work)
    want = [(1, "d1", "SUCCESS", 1, 1, 1)]
    assert [tuple(r) for r in ingest.read_ingest(store, work).collect()] == want
    _write_part(spark, src, _lines({"/landing/jobs/d1-001.csv": ["11,K"]}, 2), LANDING_SCHEMA)
    run_until_caught_up(ingest.start_ingest(_stream(spark, src, LANDING_SCHEMA), work))
    ingest.load_arrived(store, work)
    assert [tuple(r) for r in ingest.read_ingest(store, work).collect()] == want
    failed = [r["errors"] for r in store.run_results().collect() if r["status"] == "FAILED"]
    assert failed == [["/landing/jobs/d1-001.csv arrived after its drop was loaded"]]


def test_replayed_epoch_adds_no_quarter_counts(spark):
    work = new_work_dir(spark, "test-stream")
    schema = stored(spark, "hired_employees", []).schema
    ctl = control(spark, [("ok", "SUCCESS", at(1))])
    spark.createDataFrame([], quarter_counts.SEEN_SCHEMA).write.parquet(f"{work}/seen")
    hires = spark.createDataFrame([(1, "A", datetime(2021, 2, 1), 1, 10, "ok")], schema).selectExpr("*", "1 as _pos")
    quarter_counts.counts_writer(ctl, f"{work}/seen", f"{work}/lost")(hires, 0)  # stopped before its counts were kept
    for _ in range(2):
        quarter_counts.counts_writer(ctl, f"{work}/seen", f"{work}/out")(hires, 0)
    assert [tuple(r) for r in quarter_counts.read_quarter_counts(spark, work).collect()] == [(1, 10, 2021, 1, 1)]


def test_quarter_counts_job_equals_batch_count_in_file_order(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from .conftest import data_dir

    folder = data_dir("sf0.01")
    got = sorted(tuple(r) for r in quarter_counts.run_streaming_quarter_counts(spark, folder).collect())
    hires = spark.read.parquet(f"{folder}/hired_employees.parquet").select("*", F.col("_metadata.row_index").alias("pos"))
    ok = spark.read.parquet(f"{folder}/batch_control.parquet").where("status = 'SUCCESS'").select("batch_id")
    first = (
        hires.join(ok, "batch_id", "left_semi")
        .withColumn("rn", F.row_number().over(Window.partitionBy("id").orderBy("pos")))
        .where("rn = 1 AND datetime IS NOT NULL")
    )
    want = sorted(
        tuple(r)
        for r in first.groupBy(
            "department_id", "job_id", F.year("datetime").alias("year"), F.quarter("datetime").alias("quarter")
        )
        .count()
        .collect()
    )
    assert got == want


def test_ingest_job_equals_sequential_loads_in_arrival_order(spark):
    from pyspark.sql import functions as F

    from starload.plans import loading, store_jobs
    from starload.sources.landing import drop_file_pattern

    from .conftest import data_dir

    folder = data_dir("sf0.001")
    got = {r["drop"]: tuple(r) for r in ingest.run_consume_once_ingest(spark, folder).collect()}
    store, t = store_jobs.copy_store(spark, folder)
    pattern = drop_file_pattern()
    order = [
        r["drop"]
        for r in t.landing_lines.where(F.col("file_path").rlike(pattern))
        .groupBy(F.regexp_extract("file_path", pattern, 2).alias("drop"))
        .agg(F.max("staged_at").alias("last"))
        .orderBy("last", "drop")
        .collect()
    ]
    want = {}
    for seq, drop in enumerate(order, start=1):
        r = loading.load_batch(store, t.landing_lines, drop).first()
        want[drop] = (seq, drop, r["status"], r["departments_inserted"], r["jobs_inserted"], r["hired_employees_inserted"])
    assert got == want


def test_arrived_lines_are_dealt_out_once(spark):
    work = new_work_dir(spark, "test-stream")
    when = datetime(2026, 1, 1, tzinfo=timezone.utc)
    rows = [(f"/landing/jobs/{d}-{f}.csv", 1, "1,J", when, epoch, d) for d, f, epoch in (("a", 0, 0), ("a", 0, 1), ("a", 1, 2), ("b", 0, 0))]
    spark.createDataFrame(rows, ingest.ARRIVED_SCHEMA).write.partitionBy("drop").parquet(f"{work}/arrived")
    files = spark.createDataFrame([("/landing/jobs/a-0.csv",), ("/landing/jobs/b-0.csv",)], "file_path string")
    assert sorted_rows(ingest.arrived_lines(spark, work, ["a"], files).select("file_path", "line_no", "line")) == [("/landing/jobs/a-0.csv", 1, "1,J")]
    plan = plan_of(spark, lambda: ingest.arrived_lines(spark, work, ["a"], files))
    assert "SortMergeJoin" not in plan and plan.count("hashpartitioning") == 1


def test_quiet_drops_load_while_the_stream_runs(spark):
    work = new_work_dir(spark, "test-stream")
    src = f"{work}/src"
    store = Store.copy_of(spark, stored(spark, "departments", []), stored(spark, "jobs", []), stored(spark, "hired_employees", []), control(spark, []), f"{work}/store")
    _write_part(spark, src, _lines({"/landing/departments/d1-000.csv": ["1,A"]}, 0), LANDING_SCHEMA)
    streams = [ingest.start_ingest(_stream(spark, src, LANDING_SCHEMA), work, processingTime="1 second")]

    def wait_for(what):
        deadline = time.time() + 120
        while not what():
            assert time.time() < deadline and all(s.isActive for s in streams), [s.exception() for s in streams]
            time.sleep(1)

    try:
        streams.append(ingest.start_releasing(store, work, 6, processingTime="1 second"))
        # The second part comes before the drop has been quiet for long enough.
        _write_part(spark, src, _lines({"/landing/jobs/d1-000.csv": ["10,J"], "/landing/hired_employees/d1-000.csv": ["100,X,,1,10"]}, 1), LANDING_SCHEMA)
        wait_for(lambda: store.status_of("d1") == "SUCCESS")
        assert store.hired_employees.count() == store.jobs.count() == 1
        _write_part(spark, src, _lines({"/landing/jobs/d1-001.csv": ["11,K"]}, 2), LANDING_SCHEMA)
        _write_part(spark, src, _lines({"/landing/jobs/d2-001.csv": ["12,L"]}, 3), LANDING_SCHEMA)
        wait_for(lambda: store.status_of("d2") == "SUCCESS" and store.run_results().where("status = 'FAILED'").count() == 1)
    finally:
        for stream in streams:
            stream.stop()
    failed = store.run_results().where("status = 'FAILED'").first()["errors"]
    assert failed == ["/landing/jobs/d1-001.csv arrived after its drop was loaded"]
