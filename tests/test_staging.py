"""Staged-line parsing and validation, checked against hand-computed answers
and a brute-force Python model of the line fates."""

import re

import pytest
from pyspark.sql import functions as F

from starload.operators import quality, staging
from starload.plans import staging as staging_jobs
from starload.sources import landing as landing_src

from .conftest import at, control, data_dir, landing, plan_of, stored

B1 = "b1"

# Made-up staged files for the tests, including malformed and repeated lines.
FILES = {
    "/landing/departments/d1-000.csv": ["1,Alpha", "5,Epsilon", "6,", "x,Bad"],
    "/landing/jobs/d1-000.csv": ["10,Lead", "11,Gardener", "11,Gardener"],
    "/landing/hired_employees/d1-000.csv": [
        "id,name,datetime,department_id,job_id",
        "100,Ann,2021-01-01T00:00:00Z,1,10",
        "101,Bob,2021-02-01T00:00:00+02,5,11",
        "102,Cy,not-a-date,99,10",
        "103,Di,2021-03-01T00:00:00Z,1,",
        "100,Ann again,2021-01-01T00:00:00Z,1,10",
        "200,Stored,2021-01-01T00:00:00Z,1,10",
        ",NoId,2021-01-01T00:00:00Z,1,10",
        "104, Ed ,2021-05-05T00:00:00-05:00,6,10",
    ],
    "/landing/hired_employees/d2-000.csv": ["300,Zed,2021-01-01T00:00:00Z,1,10", '301,"Quoted, name",x,1,10'],
    "/landing/jobs/d2-000.csv": ["10,Lead"],
    "/landing/hired_employees/d2-readme.txt": ["notes"],
    "/landing/employees/d3-000.csv": ["1,x"],
}


@pytest.fixture(scope="module")
def store_tables(spark):
    deps = stored(spark, "departments", [(1, "Alpha", B1), (2, "Beta", B1)])
    jobs = stored(spark, "jobs", [(10, "Lead", B1)])
    hires = stored(spark, "hired_employees", [(200, "Stored", None, 1, 10, B1)])
    ctl = control(spark, [(B1, "SUCCESS", at(1))])
    return deps, jobs, hires, ctl


@pytest.fixture(scope="module")
def staged(spark):
    return landing_src.staged_lines(landing(spark, FILES)).cache()


@pytest.fixture(scope="module")
def known(store_tables):
    deps, jobs, hires, ctl = store_tables
    return staging.known_keys(deps, jobs, hires, ctl).cache()


def _model_fates():
    """Brute-force fates straight from the rules, in plain Python."""
    pat = re.compile(r"^/landing/(departments|jobs|hired_employees)/([^/]+)-[^/-]*\.csv$")
    arity = {"departments": 2, "jobs": 2, "hired_employees": 5}
    known = {("departments", 1), ("departments", 2), ("jobs", 10), ("hired_employees", 200)}

    def int_ok(f):
        if f in ("", '""'):
            return True
        return bool(re.fullmatch(r"-?[0-9]+", f)) and -(2**31) <= int(f) < 2**31

    def int_val(f):
        return None if f in ("", '""') else int(f)

    lines = []
    for path, ls in FILES.items():
        m = pat.match(path)
        if not m:
            continue
        table, drop = m.group(1), m.group(2)
        file_ok = all(len(x.split(",")) == arity[table] for x in ls)
        for n, line in enumerate(ls, start=1):
            parts = line.split(",")
            lines.append(dict(path=path, n=n, table=table, drop=drop, parts=parts, file_ok=file_ok))
    dim_ids = {}
    for ln in lines:
        p = ln["parts"]
        if ln["table"] != "hired_employees" and len(p) == 2 and int_ok(p[0]) and p[0] not in ("", '""'):
            dim_ids.setdefault((ln["drop"], ln["table"]), set()).add(int(p[0]))
    seen = set()
    fates = {}
    for ln in sorted(lines, key=lambda x: (x["path"], x["n"])):
        p, t = ln["parts"], ln["table"]
        ints = [0] if t != "hired_employees" else [0, 3, 4]
        if not ln["file_ok"]:
            fate = "bad_arity"
        elif not all(int_ok(p[i]) for i in ints):
            fate = "malformed"
        else:
            key = (ln["drop"], t, int_val(p[0]))
            if key in seen:
                fate = "repeat"
            else:
                seen.add(key)
                i = int_val(p[0])
                if i is not None and (t, i) in known:
                    fate = "stored"
                elif t == "hired_employees" and not all(
                    (v := int_val(p[k])) is not None
                    and ((dim, v) in known or v in dim_ids.get((ln["drop"], dim), set()))
                    for k, dim in ((3, "departments"), (4, "jobs"))
                ):
                    fate = "orphaned"
                else:
                    fate = "accepted"
        fates[(ln["path"], ln["n"])] = fate
    return fates


def test_line_fates_match_brute_force(staged, known):
    got = {(r["file_path"], r["line_no"]): r["fate"] for r in staging.line_fates(staged, known).collect()}
    assert got == _model_fates()


def test_reconciliation_adds_up_to_lines(staged, known):
    per_drop = {}
    for r in staging.load_reconciliation(staged, known).collect():
        per_drop[r["drop"]] = per_drop.get(r["drop"], 0) + r["lines"]
    lines = {r["drop"]: r["count"] for r in staged.groupBy("drop").count().collect()}
    assert per_drop == lines


def test_landing_scan_flags_unreadable_files(spark):
    files = {r["file_path"]: r for r in landing_src.landing_files(landing(spark, FILES)).collect()}
    assert files["/landing/hired_employees/d1-000.csv"]["drop"] == "d1"
    assert files["/landing/hired_employees/d1-000.csv"]["lines"] == 9
    assert not files["/landing/hired_employees/d2-readme.txt"]["accepted"]
    assert files["/landing/employees/d3-000.csv"]["table_name"] is None


def test_typed_scan_same_rows_under_any_projection(spark):
    lines = landing(spark, FILES)
    full = landing_src.typed_hire_lines(lines)
    assert full.count() == full.select("id").count() == full.select("name", "datetime").count() == len(
        full.collect()
    )
    rows = {r["line_no"]: r for r in full.where(F.col("file_path").endswith("d1-000.csv")).collect()}
    assert 1 not in rows  # the header line does not convert
    assert rows[9]["name"] == " Ed " and rows[9]["datetime"] is None
    assert rows[8]["id"] is None


def test_verdict_orders_errors_and_gates_bad_files(staged, known):
    got = {r["drop"]: list(r["errors"]) for r in quality.batch_verdict(staged, known).collect()}
    assert got["d1"] == [
        "Empty department names in departments.csv",
        "Duplicate IDs in jobs.csv",
        "Duplicate IDs in hired_employees.csv",
    ]
    assert got["d2"] == [
        "hired_employees.csv does not match the expected schema.",
        "No new jobs to insert.",
    ]


def test_duplicate_keys_counts_null_ids_and_copies(spark):
    files = {"/landing/jobs/d-000.csv": ["1,a", "1,a", ",b", '"",c', "2,d"]}
    got = sorted((tuple(r) for r in quality.duplicate_keys(landing_src.staged_lines(landing(spark, files))).collect()), key=repr)
    assert got == sorted([("d", "jobs", None, 2), ("d", "jobs", 1, 2)], key=repr)


def test_nothing_new_and_constraints(spark, store_tables):
    deps, jobs, hires, ctl = store_tables
    files = {
        "/landing/departments/d-000.csv": ["1,Alpha", "2,Beta"],
        "/landing/jobs/d-000.csv": ["20,Night", ",Unnamed", "21," + "x" * 256, "22," + "y" * 255],
    }
    staged = landing_src.staged_lines(landing(spark, files))
    known = staging.known_keys(deps, jobs, hires, ctl)
    nn = {r["table_name"]: (r["lines"], r["new_rows"], r["nothing_new"]) for r in quality.nothing_new(staged, known).collect()}
    assert nn == {"departments": (2, 0, True), "jobs": (4, 4, False)}
    cc = sorted(tuple(r) for r in quality.constraint_check(staged, known).collect())
    assert cc == [("d", "jobs", "long_name", 1), ("d", "jobs", "null_id", 1)]


def test_key_union_lists_stored_and_new_keys(spark, staged, known):
    got = {(r["drop"], r["table_name"], r["id"]): r["is_new"] for r in staging.key_union_distinct(staged, known).collect()}
    assert got[("d1", "departments", 5)] is True
    assert got[("d1", "departments", 2)] is False
    assert got[("d2", "jobs", 10)] is False
    assert ("d2", "departments", 5) not in got


def test_replayed_files_exact(spark):
    files = {
        "/landing/hired_employees/a-000.csv": ["1,a", "2,b"],
        "/landing/hired_employees/b-000.csv": ["1,a", "2,b"],
        "/landing/hired_employees/c-000.csv": ["2,b", "1,a"],
        "/other/c.csv": ["1,a", "2,b"],
    }
    got = sorted(tuple(r) for r in staging.replayed_files(landing(spark, files)).collect())
    assert got == [
        ("/landing/hired_employees/b-000.csv", "/landing/hired_employees/a-000.csv", 2),
        ("/other/c.csv", "/landing/hired_employees/a-000.csv", 2),
    ]


def test_staging_jobs_run_on_shared_tables(spark):
    folder = data_dir("sf0.01")
    fates = staging_jobs.run_load_reconciliation(spark, folder)
    assert set(r["fate"] for r in fates.collect()) <= set(staging.FATES)
    gate = staging_jobs.run_arity_gate(spark, folder).collect()
    assert all(r["passes"] == (r["bad_lines"] == 0) for r in gate)
    assert staging_jobs.run_parse_timestamp(spark, folder).where("text = ''").select("parsed").first()[0] is None


def test_reading_csv_files_numbers_lines_per_file(spark, tmp_path):
    root = tmp_path / "landing"
    (root / "jobs").mkdir(parents=True)
    (root / "hired_employees").mkdir(parents=True)
    (root / "jobs" / "d-000.csv").write_text("1,a\n2,b\n\n3,c")
    (root / "hired_employees" / "d-000.csv").write_text("1,A,2021-01-01T00:00:00Z,1,1\n")
    lines = landing_src.read_landing_files(spark, str(root))
    got = sorted((r["file_path"], r["line_no"], r["line"]) for r in lines.collect())
    assert got == [
        ("/landing/hired_employees/d-000.csv", 1, "1,A,2021-01-01T00:00:00Z,1,1"),
        ("/landing/jobs/d-000.csv", 1, "1,a"),
        ("/landing/jobs/d-000.csv", 2, "2,b"),
        ("/landing/jobs/d-000.csv", 3, ""),
        ("/landing/jobs/d-000.csv", 4, "3,c"),
    ]
    verdict = {r["drop"]: list(r["errors"]) for r in quality.batch_verdict(
        landing_src.staged_lines(lines), staging.known_keys(*[stored(spark, t, []) for t in ("departments", "jobs", "hired_employees")], control(spark, []))
    ).collect()}
    assert verdict == {"d": ["jobs.csv does not match the expected schema.", "No valid hired employees to insert."]}


def test_lines_of_files_stay_where_they_are_read(spark, tmp_path):
    (tmp_path / "jobs").mkdir()
    (tmp_path / "jobs" / "d-1.csv").write_text("1,Cook\n2,Clerk\n")
    plan = plan_of(spark, lambda: landing_src.read_landing_files(spark, str(tmp_path)))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_required_columns_names_what_is_missing(spark):
    relations = {
        "departments": spark.createDataFrame([(1,)], "id int"),
        "jobs": spark.createDataFrame([(1, "Cook", 2)], "id int, job string, extra int"),
    }
    got = {r.table_name: (r.ok, list(r.missing), r.error, r.rows) for r in quality.required_columns(relations).collect()}
    assert got == {"departments": (False, ["department"], "departments.csv schema mismatch.", 1), "jobs": (True, [], None, 1)}


def test_file_with_other_encoding_fails_its_gate(spark, tmp_path):
    from starload.sources.landing import parsed_lines, read_landing_files

    folder = tmp_path / "jobs" / "jobs"  # the upload folder may be called like a table
    folder.mkdir(parents=True)
    (folder / "d-1.csv").write_bytes("1,Café\n2,Cook\n".encode("latin-1"))  # deliberately not UTF-8
    (folder / "d-2.csv").write_bytes("3,Café\n".encode())
    gate = quality.arity_gate(parsed_lines(read_landing_files(spark, str(tmp_path / "jobs"))))
    assert {r.file_path[-7:]: (r.bad_lines, r.passes) for r in gate.collect()} == {"d-1.csv": (1, False), "d-2.csv": (0, True)}


def test_lines_stay_in_place_to_learn_of_faulty_tables(spark):
    # Made-up files; a line without text is no fault, and a line may come twice.
    lines = landing(spark, {
        "/landing/jobs/a-1.csv": ["1,Cook", None], "/landing/jobs/a-2.csv": ["2,Clerk,old"], "/landing/jobs/b-1.csv": [None, "1,Cook"], "/landing/jobs/c.csv": ["1"],
    })
    lines = lines.unionByName(lines.where("line_no = 1"))
    flags = sorted((r.file_path[-7:-4], r.line_no, r.file_ok, r.table_ok) for r in landing_src.staged_lines(lines).collect())
    assert flags == [
        ("a-1", 1, True, False), ("a-1", 1, True, False), ("a-1", 2, True, False), ("a-2", 1, False, False), ("a-2", 1, False, False),
        ("b-1", 1, True, True), ("b-1", 1, True, True), ("b-1", 2, True, True),
    ]
    assert "SortMergeJoin" not in plan_of(spark, lambda: landing_src.staged_lines(lines).drop("file_ok"))


def test_verdict_looks_lines_up_once(spark, store_tables):
    # Made-up files with missing texts, ids and parents, and lines that come twice.
    lines = landing(spark, {
        "/landing/departments/a-1.csv": ["3,Legal", None], "/landing/hired_employees/a-1.csv": ["1,A,x,3,10", "2,B,x,,10"],
        "/landing/departments/b-1.csv": ["1,Alpha"], "/landing/hired_employees/b-1.csv": ["200,Stored,x,1,10", "3,C,x,3,10", ",D,x,1,"],
        "/landing/jobs/c-1.csv": [",Cook", None], "/landing/hired_employees/c-1.csv": ["1,A,x,1,10"], "/landing/jobs/d-1.csv": ["x,Cook"],
    })
    staged = landing_src.staged_lines(lines.unionByName(lines.where("file_path like '%/hired_employees/c-%'"))).checkpoint()
    known = staging.known_keys(*store_tables).checkpoint()
    assert {r.drop: r.errors for r in quality.batch_verdict(staged, known).collect()} == {
        "a": [], "b": ["No new departments to insert.", "No valid hired employees to insert."],
        "c": ["Duplicate IDs in hired_employees.csv"], "d": ["No new jobs to insert."],
    }
    assert plan_of(spark, lambda: quality.batch_verdict(staged, known)).count("SortMergeJoin") <= 6
