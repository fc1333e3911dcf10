"""Column functions: CSV fields, hire time parsing, calendar, collation."""

from datetime import datetime

from pyspark.sql import functions as F

from starload.functions import (
    field_count,
    in_year,
    int32_field,
    int32_field_ok,
    name_key,
    parse_utc_timestamp,
    text_field,
)

TIMES = {
    "2021-01-01T00:00:00Z": datetime(2021, 1, 1),
    "2022-01-01T01:00:00+02": datetime(2021, 12, 31, 23),
    "2021-12-31T23:30:00-05": datetime(2022, 1, 1, 4, 30),
    "2021-05-05T10:00:00-0500": datetime(2021, 5, 5, 15),
    "2021-05-05T10:00:00+0530": datetime(2021, 5, 5, 4, 30),
    "2020-02-29T12:00:00+00": datetime(2020, 2, 29, 12),
    "2021-05-05T10:00:00-05:00": None,
    "2021-05-05T10:00:00": None,
    "2021-13-05T10:00:00Z": None,
    "2021-02-30T10:00:00Z": None,
    "2021-2-05T10:00:00Z": None,
    "2021-05-05 10:00:00Z": None,
    "2021-05-05T24:00:00Z": None,
    "2021-05-05T23:59:60Z": None,
    "": None,
    "not-a-date": None,
}


def test_parse_timestamp_cases_in_any_session_zone(spark):
    df = spark.createDataFrame([(k,) for k in TIMES], "t string")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = dict(df.select("t", parse_utc_timestamp(F.col("t"))).collect())
            assert got == TIMES, zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)




def test_int32_and_text_fields(spark):
    cases = ["5", "-7", "007", "", '""', " 5", "5.0", "+5", "x", "2147483647", "2147483648", "-2147483648", "-2147483649"]
    df = spark.createDataFrame([(c,) for c in cases], "f string")
    got = {r[0]: (r[1], r[2]) for r in df.select("f", int32_field_ok(F.col("f")), int32_field(F.col("f"))).collect()}
    assert got["5"] == (True, 5)
    assert got["-7"] == (True, -7)
    assert got["007"] == (True, 7)
    assert got[""] == (True, None)
    assert got['""'] == (True, None)
    for bad in (" 5", "5.0", "+5", "x", "2147483648", "-2147483649"):
        assert got[bad][0] is False, bad
    assert got["2147483647"] == (True, 2147483647)
    assert got["-2147483648"] == (True, -2147483648)
    names = dict(
        spark.createDataFrame([("",), ('""',), ("  ",), ("Ann",)], "f string")
        .select("f", text_field(F.col("f")))
        .collect()
    )
    assert names == {"": None, '""': None, "  ": "  ", "Ann": "Ann"}


def test_field_count_ignores_quotes(spark):
    lines = {"1,a": 2, "": 1, '1,"a,b"': 3, "1,a,": 3, " 1 , a ": 2}
    df = spark.createDataFrame([(k,) for k in lines], "l string")
    assert dict(df.select("l", field_count(F.col("l"))).collect()) == lines


def test_year_range_is_half_open_and_pushed_down(spark, tmp_path):
    rows = [(datetime(2020, 12, 31, 23, 59, 59),), (datetime(2021, 1, 1),), (datetime(2021, 12, 31, 23, 59, 59),), (datetime(2022, 1, 1),), (None,)]
    path = str(tmp_path / "t")
    spark.createDataFrame(rows, "ts timestamp_ntz").write.parquet(path)
    df = spark.read.parquet(path).where(in_year(F.col("ts"), 2021))
    assert sorted(r[0] for r in df.collect()) == [datetime(2021, 1, 1), datetime(2021, 12, 31, 23, 59, 59)]
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts" in plan


def test_names_merge_ignoring_case_and_accents_not_spaces(spark):
    df = spark.createDataFrame([("Logística",), ("logistica",), ("Logistica ",), ("Data  Platform",), ("Data Platform",)], "n string")
    groups = df.groupBy(name_key(F.col("n"))).agg(F.min("n").alias("label"), F.count("*").alias("c"))
    got = {r["label"]: r["c"] for r in groups.collect()}
    assert got == {"Logística": 2, "Logistica ": 1, "Data  Platform": 1, "Data Platform": 1}
