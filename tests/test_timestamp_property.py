"""The hire-time parser against a plain-Python model on generated text."""

import re
from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starload.functions import parse_utc_timestamp

SHAPE = re.compile(r"(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(Z|([+-])(\d{2})(\d{2})?)")


def model(text: str):
    """What the parser must return, written independently with datetime."""
    m = SHAPE.fullmatch(text)
    if not m or not text.isascii():
        return None
    y, mo, d, h, mi, s = (int(m.group(i)) for i in range(1, 7))
    try:
        local = datetime(y, mo, d, h, mi, s)
    except ValueError:
        return None
    if m.group(7) == "Z":
        return local
    oh, om = int(m.group(9)), int(m.group(10) or 0)
    if om >= 60 or oh * 60 + om > 18 * 60:
        return None
    sign = -1 if m.group(8) == "-" else 1
    return local - sign * timedelta(minutes=oh * 60 + om)


def two(lo, hi):
    return st.integers(lo, hi).map(lambda v: f"{v:02d}")


zone = st.one_of(
    st.just("Z"),
    st.tuples(st.sampled_from("+-"), two(0, 25)).map("".join),
    st.tuples(st.sampled_from("+-"), two(0, 25), two(0, 75)).map("".join),
    st.tuples(st.sampled_from("+-"), two(0, 14), st.just(":"), two(0, 59)).map("".join),
    st.just(""),
)
stamp = st.tuples(
    st.integers(1, 9999).map(lambda v: f"{v:04d}"), two(0, 14), two(0, 33), two(0, 25), two(0, 61), two(0, 61), zone
).map(lambda p: f"{p[0]}-{p[1]}-{p[2]}T{p[3]}:{p[4]}:{p[5]}{p[6]}")
mangled = st.tuples(stamp, st.integers(0, 24), st.sampled_from([" ", "", "x", "T", "-", "0", "٣"])).map(
    lambda p: p[0][: p[1]] + p[2] + p[0][p[1] + 1 :]
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(stamp, mangled), min_size=20, max_size=60))
def test_parser_matches_model(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = dict(df.select("t", parse_utc_timestamp(F.col("t"))).collect())
    assert got == {t: model(t) for t in texts}
