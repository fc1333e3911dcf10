"""Declared table specs of the hiring star schema.

A spec is the single source of truth for a table's CSV layout, its stored
columns, its key, its name column and its foreign keys. Validation, parsing
and loading are all driven from these specs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Longest name a stored table accepts, in Unicode characters.
MAX_NAME_CHARS = 255

# Status values of a batch.
PENDING = "PENDING"
SUCCESS = "SUCCESS"
FAILED = "FAILED"
# Written when a purge removes a batch; readers don't see it until it is loaded again.
PURGED = "PURGED"


@dataclass(frozen=True)
class TableSpec:
    """Layout of one loadable table."""

    name: str
    csv_fields: tuple[str, ...]
    int_fields: tuple[str, ...]
    name_field: str
    stored_schema: T.StructType
    foreign_keys: dict[str, str] = field(default_factory=dict)
    key: str = "id"

    @property
    def arity(self) -> int:
        return len(self.csv_fields)

    @property
    def file_name(self) -> str:
        return f"{self.name}.csv"

    @property
    def csv_schema(self) -> T.StructType:
        """Typed schema of a parsed CSV line (ids are 32-bit, as in the files)."""
        out = []
        for f in self.csv_fields:
            if f in self.int_fields:
                out.append(T.StructField(f, T.IntegerType(), True))
            elif f == "datetime":
                out.append(T.StructField(f, T.TimestampNTZType(), True))
            else:
                out.append(T.StructField(f, T.StringType(), True))
        return T.StructType(out)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.stored_schema.fields]


DEPARTMENTS = TableSpec(
    name="departments",
    csv_fields=("id", "department"),
    int_fields=("id",),
    name_field="department",
    stored_schema=T.StructType(
        [
            T.StructField("id", T.LongType(), True),
            T.StructField("department", T.StringType(), True),
            T.StructField("batch_id", T.StringType(), True),
        ]
    ),
)

JOBS = TableSpec(
    name="jobs",
    csv_fields=("id", "job"),
    int_fields=("id",),
    name_field="job",
    stored_schema=T.StructType(
        [
            T.StructField("id", T.LongType(), True),
            T.StructField("job", T.StringType(), True),
            T.StructField("batch_id", T.StringType(), True),
        ]
    ),
)

HIRED_EMPLOYEES = TableSpec(
    name="hired_employees",
    csv_fields=("id", "name", "datetime", "department_id", "job_id"),
    int_fields=("id", "department_id", "job_id"),
    name_field="name",
    stored_schema=T.StructType(
        [
            T.StructField("id", T.LongType(), True),
            T.StructField("name", T.StringType(), True),
            T.StructField("datetime", T.TimestampNTZType(), True),
            T.StructField("department_id", T.LongType(), True),
            T.StructField("job_id", T.LongType(), True),
            T.StructField("batch_id", T.StringType(), True),
        ]
    ),
    foreign_keys={"department_id": "departments", "job_id": "jobs"},
)

# Load order: parents before the fact table.
LOAD_ORDER = (DEPARTMENTS, JOBS, HIRED_EMPLOYEES)
SPECS = {s.name: s for s in LOAD_ORDER}
DIMENSIONS = (DEPARTMENTS, JOBS)

BATCH_CONTROL_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.StringType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("created_at", T.TimestampType(), True),
    ]
)

BATCH_LOG_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType(), True),
        T.StructField("batch_id", T.StringType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("logged_at", T.TimestampType(), True),
    ]
)

LANDING_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("line", T.StringType(), True),
        T.StructField("staged_at", T.TimestampType(), True),
    ]
)

RUN_RESULT_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.StringType(), True),
        T.StructField("drop", T.StringType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("errors", T.ArrayType(T.StringType()), True),
        T.StructField(
            "inserted",
            T.StructType(
                [
                    T.StructField("departments", T.LongType(), True),
                    T.StructField("jobs", T.LongType(), True),
                    T.StructField("hired_employees", T.LongType(), True),
                ]
            ),
            True,
        ),
        T.StructField("finished_at", T.TimestampType(), True),
    ]
)
