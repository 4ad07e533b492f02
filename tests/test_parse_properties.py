"""Lenient parsers against plain-Python statements of the same rules, on generated text."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.functions import to_decimal_double, to_long, to_utc_timestamp

INT_TEXT = re.compile(r"[+-]?[0-9]+")
DEC_TEXT = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")


def py_long(s):
    if s is None:
        return None
    t = s.strip(" ")
    if not INT_TEXT.fullmatch(t):
        return None
    v = int(t)
    return v if -(2**63) <= v < 2**63 else None


def py_double(s):
    if s is None:
        return None
    t = s.strip(" ")
    return float(t) if DEC_TEXT.fullmatch(t) else None


pieces = st.sampled_from([" ", "  ", "+", "-", "0", "7", "42", "9" * 20, ".", ".5", "1.", "e3", "\t", " ", "n/a", ""])
texts = st.one_of(st.none(), st.lists(pieces, max_size=4).map("".join))


@settings(max_examples=5, deadline=None)
@given(st.lists(texts, min_size=20, max_size=60))
def test_numbers_follow_the_stated_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = df.select(to_long("s").alias("l"), to_decimal_double("s").alias("d")).collect()
    assert [r["l"] for r in got] == [py_long(v) for v in values]
    assert [r["d"] for r in got] == [py_double(v) for v in values]


stamps = st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2090, 1, 1)).map(
    lambda d: d.replace(microsecond=0)
)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(stamps, st.integers(-14, 14), st.sampled_from(["space", "z", "offset", "junk"])), min_size=10, max_size=40))
def test_timestamps_convert_to_utc(spark, cases):
    texts, expected = [], []
    for d, hours, shape in cases:
        if shape == "space":
            texts.append(d.strftime("%Y-%m-%d %H:%M:%S"))
            expected.append(d)
        elif shape == "z":
            texts.append(d.strftime("%Y-%m-%dT%H:%M:%SZ"))
            expected.append(d)
        elif shape == "offset":
            sign = "+" if hours >= 0 else "-"
            texts.append(d.strftime("%Y-%m-%dT%H:%M:%S") + f"{sign}{abs(hours):02d}:00")
            expected.append(d - dt.timedelta(hours=hours))
        else:
            texts.append(d.strftime("%d/%m/%Y"))
            expected.append(None)
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(to_utc_timestamp(F.col("s"))).collect()]
    assert got == expected
