"""Strict text typing against a plain-Python reading of the same rules, on random text."""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from centwise.functions.parse import parse_bigint, parse_decimal

SPACE = " \t\n\r\f\v"


def python_bigint(text):
    if text is None:
        return None
    t = text.strip(SPACE)
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    value = int(t)
    return value if -(2**63) <= value < 2**63 else None


def python_decimal(text, precision, scale):
    if text is None:
        return None
    t = text.strip(SPACE)
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return None
    try:
        value = Decimal(t).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return value if abs(value) < Decimal(10) ** (precision - scale) else None


pieces = st.sampled_from(["", " ", "\t", "+", "-", "0", "7", "12", "999", ".", ",", "e", "E", "e+3", "e-2", "$", "G", "n/a", "00", "5"])
texts = st.one_of(st.none(), st.lists(pieces, max_size=6).map("".join), st.text(max_size=8))


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(texts, min_size=1, max_size=60))
def test_typing_matches_plain_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(
        "v",
        parse_bigint(F.col("v")).alias("i"),
        parse_decimal(F.col("v"), 16, 4).alias("w"),
        parse_decimal(F.col("v"), 16, 2).alias("m"),
    ).collect()
    for row in rows:
        assert row.i == python_bigint(row.v), row.v
        assert row.w == python_decimal(row.v, 16, 4), row.v
        assert row.m == python_decimal(row.v, 16, 2), row.v


def python_timestamp(text):
    import datetime as dt

    if text is None:
        return None
    shape = r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?"
    if not re.fullmatch(shape, text):
        return None
    try:
        value = dt.datetime.fromisoformat(text)
    except ValueError:
        return None
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc).replace(tzinfo=None)


stamps = st.builds(
    lambda y, mo, d, sep, h, mi, s, frac, off: f"{y:04d}-{mo:02d}-{d:02d}{sep}{h:02d}:{mi:02d}:{s:02d}{frac}{off}",
    st.integers(2020, 2030),
    st.integers(1, 13),
    st.integers(1, 31),
    st.sampled_from(["T", " ", "t", ""]),
    st.integers(0, 24),
    st.integers(0, 59),
    st.integers(0, 59),
    st.sampled_from(["", ".5", ".250", ".123456"]),
    st.sampled_from(["", "Z", "+00:00", "+02:00", "-05:00", "+05:30", " "]),
)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.one_of(st.none(), stamps, st.text(max_size=6)), min_size=1, max_size=60))
def test_time_typing_matches_plain_python(spark, values):
    from centwise.functions.parse import parse_timestamp

    df = spark.createDataFrame([(v,) for v in values], "v string")
    for row in df.select("v", parse_timestamp(F.col("v")).alias("t")).collect():
        assert row.t == python_timestamp(row.v), row.v
