"""Column functions: folding, id wrapping, time text, daylight-saving windows, rendering, keys."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from monitrail.config import utc
from monitrail.functions.keys import key_greater
from monitrail.functions.text import fold, has_digit, unwrap_id, wrap_id
from monitrail.functions.timefn import format_ts, hours_between, local_window_end, months_before, parse_ts, shift_days


def one(spark, expr, schema="x string", value=None):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_fold_ignores_case_and_trailing_spaces_only(spark):
    rows = spark.createDataFrame([("LifeTimeID  ",), ("  lifetimeid",), (None,)], "x string")
    got = [r[0] for r in rows.select(fold("x")).collect()]
    assert got == ["lifetimeid", "  lifetimeid", None]


def test_wrap_and_unwrap_are_inverse_and_keep_spaces(spark):
    df = spark.createDataFrame([(" 12 34 ",), ("",), ("a'b",)], "x string")
    back = df.select(unwrap_id(wrap_id("x")).alias("y"), wrap_id("x").alias("w")).collect()
    assert [r.y for r in back] == [" 12 34 ", "", "a'b"]
    assert back[0].w == "(' 12 34 ')"


def test_digit_test(spark):
    df = spark.createDataFrame([("unknown",), ("A1",), ("",)], "x string")
    assert [r[0] for r in df.select(has_digit("x")).collect()] == [False, True, False]


def test_format_and_parse_timestamps(spark):
    ts = datetime(2026, 2, 1, 7, 0, 0, 123000, tzinfo=timezone.utc)
    text = one(spark, format_ts(F.col("x")), "x timestamp", ts)
    assert text == "2026-02-01 07:00:00.123 +00:00"
    back = one(spark, parse_ts(F.lit("2026-02-01 08:00:00.123 +01:00")))
    assert back.replace(tzinfo=timezone.utc) == ts.replace(tzinfo=timezone.utc)
    assert one(spark, parse_ts(F.lit("not a time"))) is None


def test_format_does_not_depend_on_session_zone(spark):
    ts = datetime(2026, 2, 1, 7, 0, 0, 123000, tzinfo=timezone.utc)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        text = one(spark, format_ts(F.col("x")), "x timestamp", ts)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert text == "2026-02-01 07:00:00.123 +00:00"


@pytest.mark.parametrize(
    "local_midnight_utc, hours",
    [(datetime(2024, 3, 30, 23, 0, tzinfo=timezone.utc), 3.0), (datetime(2024, 10, 26, 22, 0, tzinfo=timezone.utc), 5.0)],
)
def test_window_end_follows_wall_clock_across_dst(spark, local_midnight_utc, hours):
    df = spark.createDataFrame([(local_midnight_utc,)], "ts timestamp")
    end = local_window_end("ts", 4, "Europe/Warsaw")
    got = df.select(hours_between(end, "ts").alias("h")).first()["h"]
    assert got == hours


def test_window_end_is_four_hours_on_ordinary_days(spark):
    df = spark.createDataFrame([(utc(2026, 2, 1, 10),)], "ts timestamp")
    assert df.select(hours_between(local_window_end("ts", 4, "Europe/Warsaw"), "ts")).first()[0] == 4.0


def test_months_before_clamps_month_end(spark):
    got = spark.range(1).select(months_before(utc(2026, 3, 31), 1).alias("c")).first()["c"]
    assert got.replace(tzinfo=None) == datetime(2026, 2, 28)


def test_shift_keeps_intervals(spark):
    df = spark.createDataFrame([(utc(2026, 3, 29, 0), 12000), (utc(2026, 3, 29, 1), 12000)], "ts timestamp, d int")
    rows = df.select(shift_days("ts", "d").alias("s")).collect()
    assert (rows[1].s - rows[0].s).total_seconds() == 3600


def test_key_comparison_is_lexicographic(spark):
    rows = [
        (2, 1, 1, 1, 9, 9, True),
        (1, 2, 1, 1, 1, 9, True),
        (1, 1, 2, 1, 1, 1, True),
        (1, 1, 1, 1, 1, 1, False),
        (1, 1, 0, 1, 1, 1, False),
        (0, 9, 9, 1, 1, 1, False),
    ]
    df = spark.createDataFrame(rows, "a int, b int, c int, x int, y int, z int, want boolean")
    got = df.select(key_greater(["a", "b", "c"], ["x", "y", "z"]).alias("g"), "want").collect()
    assert all(r.g == r.want for r in got)
