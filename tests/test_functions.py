"""Text cleaning and lenient parsing on handmade values, odd ones included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidemark.functions import code, date_key, strip_spaces, to_decimal_double, to_long, to_utc_timestamp


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_strip_spaces_removes_only_ascii_spaces(spark):
    values = ["  eur ", "\teur\t", " eur ", "   ", None, "a b"]
    assert one_column(spark, values, strip_spaces) == ["eur", "\teur\t", " eur ", "", None, "a b"]


def test_code_trims_then_upper_cases(spark):
    assert one_column(spark, ["  eur ", "Paid", None], code) == ["EUR", "PAID", None]


def test_to_long_accepts_sign_and_digits_only(spark):
    values = ["12", " 12 ", "-5", "+7", "1.0", "1e3", "abc", "", None, "99999999999999999999"]
    assert one_column(spark, values, to_long) == [12, 12, -5, 7, None, None, None, None, None, None]


def test_to_decimal_double_reads_plain_decimals(spark):
    values = ["-12.50", "0.00", "12", ".5", "n/a", "1e3", "NaN", None]
    assert one_column(spark, values, to_decimal_double) == [-12.5, 0.0, 12.0, 0.5, None, None, None, None]


def test_to_utc_timestamp_formats(spark):
    values = [
        "2026-01-02 01:30:00",
        "2026-01-02T01:30:00Z",
        "2026-01-02T01:30:00+02:00",
        "not-a-time",
        "unknown",
        "2026",
        None,
    ]
    got = one_column(spark, values, to_utc_timestamp)
    want = [dt.datetime(2026, 1, 2, 1, 30), dt.datetime(2026, 1, 2, 1, 30), dt.datetime(2026, 1, 1, 23, 30)]
    assert got[:3] == want
    assert got[3:] == [None, None, None, None]


def test_date_key_is_yyyymmdd(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 9, 20, 23, 59),), (None,)], "ts timestamp")
    assert [r[0] for r in df.select(date_key("ts")).collect()] == [20260920, None]


def test_only_the_stated_shapes_are_read(spark):
    # Made-up texts that look close to valid ones.
    texts = ["2026-01-02T01:30:00", "2026-01-02 01:30:00+02:00", "2026-01-02 01:30:00.5", "2026-01-02 01:30:00\n", "12\n"]
    row = spark.createDataFrame([(t,) for t in texts], "s string").selectExpr("s")
    from tidemark.functions import to_long, to_utc_timestamp

    assert [tuple(r) for r in row.select(to_utc_timestamp("s"), to_long("s")).collect()] == [(None, None)] * 5
