"""Cross-check SQL (DuckDB dialect) for the staged-line jobs and status folding.

The tests run these over the stored tables and staged lines registered as
views under their own names, and compare them with the Spark jobs. They
restate the rules in plain SQL: split at every comma, integer fields empty,
"" or 32-bit decimal, file and table arity gates, committed keys from SUCCESS
batches.
"""

from __future__ import annotations

# A staged file a load may read: group 1 is the table, group 2 the drop.
DROP_FILE = r"^/landing/(departments|jobs|hired_employees)/([^/]+)-[^/-]*\.csv$"
# A table file by name only: group 1 is the table.
TABLE_FILE = r"^/landing/(departments|jobs|hired_employees)/[^/]+\.csv$"


def _int_ok(x: str) -> str:
    return f"({x} IN ('', '\"\"') OR (regexp_full_match({x}, '-?[0-9]+') AND TRY_CAST({x} AS INTEGER) IS NOT NULL))"


def _int_val(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '-?[0-9]+') THEN TRY_CAST({x} AS INTEGER) END)"


def _text(x: str) -> str:
    return f"(CASE WHEN {x} NOT IN ('', '\"\"') THEN {x} END)"


def _timestamp(t: str) -> str:
    shape = "[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}([0-9]{2})?)"
    hh = f"COALESCE(TRY_CAST(substr({t}, 21, 2) AS INTEGER), 0)"
    mm = f"COALESCE(TRY_CAST(substr({t}, 23, 2) AS INTEGER), 0)"
    sign = f"(CASE WHEN substr({t}, 20, 1) = '-' THEN -1 ELSE 1 END)"
    return (
        f"(CASE WHEN regexp_full_match({t}, '{shape}') AND TRY_CAST(substr({t}, 18, 2) AS INTEGER) < 60 "
        f"AND {mm} < 60 AND {hh} * 60 + {mm} <= 1080 "
        f"THEN try_strptime(substr({t}, 1, 19), '%Y-%m-%dT%H:%M:%S') - to_minutes({sign} * ({hh} * 60 + {mm})) END)"
    )


STAGED_CTE = f"""
WITH f AS (
  SELECT file_path, line_no, line, staged_at,
    regexp_extract(file_path, '{DROP_FILE}', 1) AS table_name,
    regexp_extract(file_path, '{DROP_FILE}', 2) AS drop_name,
    string_split(line, ',') AS parts
  FROM landing_lines WHERE regexp_matches(file_path, '{DROP_FILE}')),
p AS (SELECT *, len(parts) = CASE WHEN table_name = 'hired_employees' THEN 5 ELSE 2 END AS arity_ok FROM f),
s AS (
  SELECT drop_name, table_name, file_path, line_no, line, staged_at, arity_ok,
    arity_ok AND {_int_ok('parts[1]')} AND (table_name <> 'hired_employees' OR ({_int_ok('parts[4]')} AND {_int_ok('parts[5]')})) AS well_formed,
    CASE WHEN arity_ok THEN {_int_val('parts[1]')} END AS id,
    CASE WHEN arity_ok THEN {_text('parts[2]')} END AS name,
    CASE WHEN arity_ok AND table_name = 'hired_employees' THEN {_int_val('parts[4]')} END AS department_id,
    CASE WHEN arity_ok AND table_name = 'hired_employees' THEN {_int_val('parts[5]')} END AS job_id,
    bool_and(arity_ok) OVER (PARTITION BY file_path) AS file_ok,
    bool_and(arity_ok) OVER (PARTITION BY drop_name, table_name) AS table_ok
  FROM p),
ok AS (SELECT batch_id FROM batch_control WHERE status = 'SUCCESS'),
known AS (
  SELECT DISTINCT 'departments' AS table_name, id FROM departments JOIN ok USING (batch_id)
  UNION ALL SELECT DISTINCT 'jobs', id FROM jobs JOIN ok USING (batch_id)
  UNION ALL SELECT DISTINCT 'hired_employees', id FROM hired_employees JOIN ok USING (batch_id)),
dimids AS (
  SELECT DISTINCT drop_name, table_name, id, file_ok, table_ok FROM s
  WHERE well_formed AND table_name <> 'hired_employees' AND id IS NOT NULL)
"""


def _known(table: str, col: str) -> str:
    return f"EXISTS (SELECT 1 FROM known k WHERE k.table_name = '{table}' AND k.id = {col})"


def _parent(table: str, col: str, gate: str = "TRUE") -> str:
    return (
        f"({_known(table, col)} OR EXISTS (SELECT 1 FROM dimids d WHERE d.drop_name = s.drop_name "
        f"AND d.table_name = '{table}' AND d.id = {col} AND {gate}))"
    )


def _is_new(gate: str = "TRUE") -> str:
    return (
        f"(s.well_formed AND NOT EXISTS (SELECT 1 FROM known k WHERE k.table_name = s.table_name AND k.id = s.id) "
        f"AND (s.table_name <> 'hired_employees' OR ({_parent('departments', 's.department_id', gate)} "
        f"AND {_parent('jobs', 's.job_id', gate)})))"
    )


LANDING_SCAN_SQL = f"""
SELECT file_path, regexp_matches(file_path, '{DROP_FILE}') AS accepted,
  CASE WHEN regexp_matches(file_path, '{DROP_FILE}') THEN regexp_extract(file_path, '{DROP_FILE}', 1) END AS table_name,
  CASE WHEN regexp_matches(file_path, '{DROP_FILE}') THEN regexp_extract(file_path, '{DROP_FILE}', 2) END AS "drop",
  CAST(count(*) AS BIGINT) AS lines, min(staged_at) AS staged_at
FROM landing_lines GROUP BY file_path
"""

_HIRE_FILE_LINES = f"""
WITH h AS (
  SELECT file_path, line_no, string_split(line, ',') AS parts FROM landing_lines
  WHERE regexp_matches(file_path, '{TABLE_FILE}') AND regexp_extract(file_path, '{TABLE_FILE}', 1) = 'hired_employees'
    AND len(string_split(line, ',')) = 5)
"""

CSV_SCAN_TYPED_SQL = _HIRE_FILE_LINES + f"""
SELECT file_path, line_no, {_int_val('parts[1]')} AS id, {_text('parts[2]')} AS name, {_timestamp('parts[3]')} AS datetime,
  {_int_val('parts[4]')} AS department_id, {_int_val('parts[5]')} AS job_id
FROM h WHERE {_int_ok('parts[1]')} AND {_int_ok('parts[4]')} AND {_int_ok('parts[5]')}
"""

PARSE_TIMESTAMP_SQL = _HIRE_FILE_LINES + f"""
SELECT parts[3] AS text, {_timestamp('parts[3]')} AS parsed, CAST(count(*) AS BIGINT) AS lines FROM h GROUP BY parts[3]
"""

DIMENSION_CSV_SCAN_SQL = f"""
WITH d AS (
  SELECT regexp_extract(file_path, '{TABLE_FILE}', 1) AS table_name, file_path, line_no, string_split(line, ',') AS parts
  FROM landing_lines WHERE regexp_matches(file_path, '{TABLE_FILE}'))
SELECT table_name, file_path, line_no, {_int_val('parts[1]')} AS id, {_text('parts[2]')} AS name
FROM d WHERE table_name IN ('departments', 'jobs') AND len(parts) = 2 AND {_int_ok('parts[1]')}
"""

ARITY_GATE_SQL = STAGED_CTE + """
SELECT file_path, table_name, CAST(count(*) AS BIGINT) AS lines,
  CAST(count(*) FILTER (WHERE NOT arity_ok) AS BIGINT) AS bad_lines, count(*) FILTER (WHERE NOT arity_ok) = 0 AS passes
FROM s GROUP BY file_path, table_name
"""

DUPLICATE_KEYS_SQL = STAGED_CTE + """
SELECT drop_name AS "drop", table_name, id, CAST(count(*) AS BIGINT) AS occurrences
FROM s WHERE well_formed GROUP BY drop_name, table_name, id HAVING count(*) >= 2
"""

NULL_NAMES_SQL = STAGED_CTE + """
SELECT drop_name AS "drop", table_name, file_path, line_no FROM s
WHERE well_formed AND table_name <> 'hired_employees' AND name IS NULL
"""

NEW_ROWS_ANTI_JOIN_SQL = STAGED_CTE + f"""
SELECT drop_name AS "drop", file_path, line_no, id FROM s
WHERE table_name = 'hired_employees' AND well_formed AND NOT {_known('hired_employees', 's.id')}
"""

FOREIGN_KEY_FILTER_SQL = STAGED_CTE + f"""
SELECT drop_name AS "drop", file_path, line_no, id,
  CASE WHEN NOT {_parent('departments', 's.department_id')} THEN 'department'
       WHEN NOT {_parent('jobs', 's.job_id')} THEN 'job' END AS orphan_reason
FROM s WHERE table_name = 'hired_employees' AND well_formed AND NOT {_known('hired_employees', 's.id')}
"""

KEY_UNION_DISTINCT_SQL = STAGED_CTE + """
, hd AS (SELECT DISTINCT drop_name FROM s WHERE table_name = 'hired_employees'),
kd AS (SELECT table_name, id FROM known WHERE table_name <> 'hired_employees'),
u AS (SELECT hd.drop_name, kd.table_name, kd.id FROM hd CROSS JOIN kd
      UNION SELECT d.drop_name, d.table_name, d.id FROM dimids d JOIN hd USING (drop_name))
SELECT drop_name AS "drop", table_name, CAST(id AS BIGINT) AS id,
  NOT EXISTS (SELECT 1 FROM kd WHERE kd.table_name = u.table_name AND kd.id = u.id) AS is_new
FROM u
"""

NOTHING_NEW_SQL = STAGED_CTE + f"""
, n AS (SELECT s.*, {_is_new('d.file_ok')} AS is_new FROM s)
SELECT drop_name AS "drop", table_name, CAST(count(*) AS BIGINT) AS lines,
  CAST(count(DISTINCT CASE WHEN is_new THEN id END) + max(CASE WHEN is_new AND id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS new_rows,
  count(DISTINCT CASE WHEN is_new THEN id END) + max(CASE WHEN is_new AND id IS NULL THEN 1 ELSE 0 END) = 0 AS nothing_new
FROM n GROUP BY drop_name, table_name
"""

CONSTRAINT_CHECK_SQL = STAGED_CTE + f"""
, app AS (SELECT s.* FROM s WHERE {_is_new()}),
r AS (
  SELECT drop_name, table_name, 'null_id' AS rule, count(*) FILTER (WHERE id IS NULL) AS v FROM app GROUP BY drop_name, table_name
  UNION ALL SELECT drop_name, table_name, 'long_name', count(*) FILTER (WHERE length(name) > 255) FROM app GROUP BY drop_name, table_name
  UNION ALL SELECT drop_name, table_name, 'repeated_id', sum(n) FROM (
    SELECT drop_name, table_name, id, count(*) AS n FROM app GROUP BY drop_name, table_name, id HAVING count(*) >= 2)
    GROUP BY drop_name, table_name)
SELECT drop_name AS "drop", table_name, rule, CAST(v AS BIGINT) AS violations FROM r WHERE v > 0
"""

_FATES = STAGED_CTE + f"""
, c AS (SELECT file_path, line_no, row_number() OVER (PARTITION BY drop_name, table_name, id ORDER BY file_path, line_no) AS rn
        FROM s WHERE file_ok AND well_formed),
fates AS (
  SELECT s.drop_name, s.table_name, s.file_path, s.line_no, s.line,
    CASE WHEN NOT s.file_ok THEN 'bad_arity'
         WHEN NOT s.well_formed THEN 'malformed'
         WHEN c.rn > 1 THEN 'repeat'
         WHEN EXISTS (SELECT 1 FROM known k WHERE k.table_name = s.table_name AND k.id = s.id) THEN 'stored'
         WHEN s.table_name = 'hired_employees' AND NOT ({_parent('departments', 's.department_id')} AND {_parent('jobs', 's.job_id')}) THEN 'orphaned'
         ELSE 'accepted' END AS fate
  FROM s LEFT JOIN c USING (file_path, line_no))
"""

LOAD_RECONCILIATION_SQL = _FATES + """
SELECT drop_name AS "drop", table_name, fate, CAST(count(*) AS BIGINT) AS lines FROM fates GROUP BY drop_name, table_name, fate
"""

QUARANTINE_REJECTS_SQL = _FATES + """
SELECT drop_name AS "drop", table_name, file_path, line_no, line, fate AS reason FROM fates WHERE fate <> 'accepted'
"""

DIMENSION_RENAME_ATTEMPTS_SQL = STAGED_CTE + """
, okc AS (SELECT batch_id, created_at FROM batch_control WHERE status = 'SUCCESS'),
names AS (
  SELECT 'departments' AS table_name, d.id, d.department AS stored_name FROM departments d JOIN okc USING (batch_id)
  QUALIFY row_number() OVER (PARTITION BY d.id ORDER BY okc.created_at, d.batch_id) = 1
  UNION ALL
  SELECT 'jobs', j.id, j.job FROM jobs j JOIN okc USING (batch_id)
  QUALIFY row_number() OVER (PARTITION BY j.id ORDER BY okc.created_at, j.batch_id) = 1)
SELECT s.drop_name AS "drop", s.table_name, s.file_path, s.line_no, s.id, n.stored_name, s.name AS staged_name
FROM s JOIN names n ON n.table_name = s.table_name AND n.id = s.id
WHERE s.well_formed AND s.table_name <> 'hired_employees' AND s.name IS DISTINCT FROM n.stored_name
"""

REPLAYED_FILES_SQL = """
WITH c AS (
  SELECT file_path, min(staged_at) AS staged_at, CAST(count(*) AS BIGINT) AS lines,
    string_agg(line, chr(10) ORDER BY line_no) AS content
  FROM landing_lines GROUP BY file_path),
f AS (SELECT *, first_value(file_path) OVER (PARTITION BY content, lines ORDER BY staged_at, file_path) AS first_path FROM c)
SELECT file_path, first_path, lines FROM f WHERE file_path <> first_path
"""

STREAMING_LINE_VALIDATION_SQL = STAGED_CTE + """
SELECT file_path, table_name, CAST(count(*) AS BIGINT) AS lines,
  CAST(count(*) FILTER (WHERE NOT arity_ok) AS BIGINT) AS bad_arity,
  CAST(count(*) FILTER (WHERE arity_ok AND NOT well_formed) AS BIGINT) AS malformed,
  CAST(count(*) FILTER (WHERE well_formed) AS BIGINT) AS well_formed
FROM s GROUP BY file_path, table_name
"""

STREAMING_FIRST_ARRIVALS_SQL = _HIRE_FILE_LINES + f"""
, i AS (SELECT {_int_val('parts[1]')} AS id, h.file_path, h.line_no, l.staged_at
        FROM h JOIN landing_lines l USING (file_path, line_no))
SELECT id, arg_min(file_path, (staged_at, file_path, line_no)) AS file_path,
  arg_min(line_no, (staged_at, file_path, line_no)) AS line_no,
  min(staged_at) AS staged_at, CAST(count(*) - 1 AS BIGINT) AS copies
FROM i WHERE id IS NOT NULL GROUP BY id
"""

BATCH_STATUS_UPSERT_SQL = """
WITH l AS (
  SELECT batch_id, arg_max(status, event_id) AS status, arg_min(logged_at, event_id) AS first_logged
  FROM batch_log GROUP BY batch_id)
SELECT COALESCE(c.batch_id, l.batch_id) AS batch_id, COALESCE(l.status, c.status) AS status,
  COALESCE(c.created_at, l.first_logged) AS created_at
FROM batch_control c FULL JOIN l ON c.batch_id = l.batch_id
"""

STORED_KEY_SCAN_SQL = """
WITH ok AS (SELECT batch_id FROM batch_control WHERE status = 'SUCCESS')
SELECT DISTINCT 'departments' AS table_name, id FROM departments JOIN ok USING (batch_id)
UNION ALL SELECT DISTINCT 'jobs', id FROM jobs JOIN ok USING (batch_id)
UNION ALL SELECT DISTINCT 'hired_employees', id FROM hired_employees JOIN ok USING (batch_id)
"""

_FILES = {"departments": "departments.csv", "jobs": "jobs.csv", "hired_employees": "hired_employees.csv"}
_EMPTY = {"departments": "Empty department names in departments.csv", "jobs": "Empty job names in jobs.csv"}
_NOTHING = {
    "departments": "No new departments to insert.",
    "jobs": "No new jobs to insert.",
    "hired_employees": "No valid hired employees to insert.",
}


def _flag(table: str, kind: str) -> str:
    return f"COALESCE(bool_or(table_name = '{table}' AND {kind}), FALSE)"


_MESSAGES = [f"CASE WHEN {t}_arity THEN '{f} does not match the expected schema.' END" for t, f in _FILES.items()]
for _t, _f in _FILES.items():
    _MESSAGES.append(f"CASE WHEN {_t}_dup THEN 'Duplicate IDs in {_f}' END")
    if _t in _EMPTY:
        _MESSAGES.append(f"CASE WHEN {_t}_empty THEN '{_EMPTY[_t]}' END")
    _MESSAGES.append(f"CASE WHEN {_t}_nonew THEN '{_NOTHING[_t]}' END")

_VERDICT = STAGED_CTE + f"""
, n AS (SELECT s.*, {_is_new('d.table_ok')} AS is_new_gated, {_is_new()} AS is_new FROM s),
t AS (
  SELECT drop_name, table_name,
    NOT bool_and(arity_ok) AS arity_err,
    count(*) FILTER (WHERE table_ok) AS lines,
    count(*) FILTER (WHERE table_ok AND is_new_gated) AS new_lines,
    count(*) FILTER (WHERE table_ok AND well_formed AND table_name <> 'hired_employees' AND name IS NULL) AS empty_names
  FROM n GROUP BY drop_name, table_name),
dup AS (
  SELECT DISTINCT drop_name, table_name FROM (
    SELECT drop_name, table_name, id FROM s WHERE table_ok AND well_formed
    GROUP BY drop_name, table_name, id HAVING count(*) >= 2)),
fl AS (
  SELECT t.*, dup.drop_name IS NOT NULL AS dup_err, empty_names > 0 AS empty_err,
    lines > 0 AND new_lines = 0 AS nonew_err
  FROM t LEFT JOIN dup USING (drop_name, table_name)),
w AS (
  SELECT drop_name,
    {", ".join(f"{_flag(t, k + '_err')} AS {t}_{k}" for t in _FILES for k in ("arity", "dup", "empty", "nonew"))}
  FROM fl GROUP BY drop_name),
v AS (
  SELECT drop_name, list_filter([{", ".join(_MESSAGES)}], lambda x: x IS NOT NULL) AS errors FROM w),
broken AS (
  SELECT DISTINCT drop_name FROM n WHERE is_new AND (id IS NULL OR length(name) > 255)),
news AS (
  SELECT drop_name,
    count(*) FILTER (WHERE is_new AND table_name = 'departments') AS departments_inserted,
    count(*) FILTER (WHERE is_new AND table_name = 'jobs') AS jobs_inserted,
    count(*) FILTER (WHERE is_new AND table_name = 'hired_employees') AS hired_employees_inserted
  FROM n GROUP BY drop_name)
"""

BATCH_VERDICT_SQL = _VERDICT + """
SELECT drop_name AS "drop", errors, len(errors) > 0 AS failed FROM v
"""

LOAD_BATCH_SQL = _VERDICT + """
, o AS (
  SELECT v.drop_name, len(v.errors) > 0 OR b.drop_name IS NOT NULL AS failed, news.*
  FROM v LEFT JOIN broken b USING (drop_name) LEFT JOIN news USING (drop_name))
SELECT drop_name AS "drop", CASE WHEN failed THEN 'FAILED' ELSE 'SUCCESS' END AS status,
  CAST(CASE WHEN failed THEN 0 ELSE departments_inserted END AS BIGINT) AS departments_inserted,
  CAST(CASE WHEN failed THEN 0 ELSE jobs_inserted END AS BIGINT) AS jobs_inserted,
  CAST(CASE WHEN failed THEN 0 ELSE hired_employees_inserted END AS BIGINT) AS hired_employees_inserted
FROM o
"""

_DATA_ROWS = """
rows AS (
  SELECT 'departments' AS table_name, batch_id FROM departments
  UNION ALL SELECT 'jobs', batch_id FROM jobs
  UNION ALL SELECT 'hired_employees', batch_id FROM hired_employees)
"""

BATCH_ROLLBACK_SQL = f"""
WITH b AS (
  SELECT batch_id FROM batch_control WHERE status = 'PENDING'
  ORDER BY created_at DESC, batch_id DESC LIMIT 1),
{_DATA_ROWS}
SELECT t.table_name,
  CAST(count(r.batch_id) FILTER (WHERE r.batch_id IN (SELECT batch_id FROM b)) AS BIGINT) AS removed,
  CAST(count(r.batch_id) FILTER (WHERE r.batch_id NOT IN (SELECT batch_id FROM b)) AS BIGINT) AS remaining
FROM (VALUES ('hired_employees'), ('jobs'), ('departments')) t(table_name)
LEFT JOIN rows r ON r.table_name = t.table_name
GROUP BY t.table_name
"""

RECOVER_INTERRUPTED_BATCHES_SQL = f"""
WITH cur AS ({BATCH_STATUS_UPSERT_SQL}),
p AS (SELECT batch_id FROM cur WHERE status = 'PENDING'),
{_DATA_ROWS}
SELECT p.batch_id,
  CAST(count(r.table_name) FILTER (WHERE r.table_name = 'hired_employees') AS BIGINT) AS hires_removed,
  CAST(count(r.table_name) FILTER (WHERE r.table_name = 'jobs') AS BIGINT) AS jobs_removed,
  CAST(count(r.table_name) FILTER (WHERE r.table_name = 'departments') AS BIGINT) AS departments_removed
FROM p LEFT JOIN rows r USING (batch_id)
GROUP BY p.batch_id
"""

BATCH_CASCADE_PURGE_SQL = f"""
WITH p AS (SELECT DISTINCT batch_id FROM batch_control WHERE status = 'FAILED'),
dims AS (
  SELECT DISTINCT 'departments' AS t, id, batch_id FROM departments
  UNION SELECT DISTINCT 'jobs', id, batch_id FROM jobs),
marked AS (SELECT dims.*, p.batch_id IS NOT NULL AS in_p FROM dims LEFT JOIN p USING (batch_id)),
orph AS (SELECT t, id FROM marked GROUP BY t, id HAVING bool_and(in_p)),
holders AS (SELECT DISTINCT m.t, m.id, m.batch_id FROM marked m JOIN orph USING (t, id) WHERE m.in_p),
hs AS (
  SELECT row_number() OVER () AS rid, h.department_id, h.job_id FROM hired_employees h
  WHERE h.batch_id NOT IN (SELECT batch_id FROM p)),
refs AS (
  SELECT hs.rid, hd.batch_id FROM hs JOIN holders hd ON hd.t = 'departments' AND hd.id = hs.department_id
  UNION SELECT hs.rid, hj.batch_id FROM hs JOIN holders hj ON hj.t = 'jobs' AND hj.id = hs.job_id),
blk AS (SELECT batch_id, count(*) AS n FROM refs GROUP BY batch_id),
{_DATA_ROWS},
per AS (SELECT batch_id, count(*) AS n FROM rows GROUP BY batch_id)
SELECT p.batch_id, blk.n IS NULL AS purged, CAST(COALESCE(blk.n, 0) AS BIGINT) AS blocking_hires,
  CAST(CASE WHEN blk.n IS NULL THEN COALESCE(per.n, 0) ELSE 0 END AS BIGINT) AS rows_removed
FROM p LEFT JOIN blk USING (batch_id) LEFT JOIN per USING (batch_id)
"""
