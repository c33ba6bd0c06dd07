"""Wall-clock time arithmetic must not depend on the session time zone, also for
times inside a daylight-saving gap or overlap."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fareline.functions import time as T

CASES = [
    (dt.datetime(2022, 3, 13, 1, 59, 59), dt.datetime(2022, 3, 13, 2, 59, 31)),
    (dt.datetime(2022, 3, 13, 2, 59, 31), dt.datetime(2022, 3, 13, 4, 19, 48)),
    (dt.datetime(2022, 11, 6, 0, 30, 0), dt.datetime(2022, 11, 6, 1, 30, 0, 250000)),
    (dt.datetime(1969, 12, 31, 23, 0, 0), dt.datetime(2022, 6, 30, 12, 0, 0)),
]


@pytest.fixture(params=["UTC", "America/New_York", "Europe/Athens", "Asia/Kolkata"])
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def test_wall_clock_arithmetic(spark, zone):
    df = spark.createDataFrame(CASES, "a timestamp_ntz, b timestamp_ntz")
    rows = df.select(
        "a", "b",
        T.minutes_between("a", "b").alias("m"),
        T.seconds_between("a", "b").alias("s"),
        T.from_epoch_micros(T.epoch_micros("b")).alias("back"),
        T.wall_clock(T.wall_clock_instant("b")).alias("via_instant"),
        T.period_start("b", "1969-12-01", 15).alias("p"),
        T.add_seconds(F.col("a"), F.lit(3600)).alias("plus_hour"),
    ).collect()
    for r in rows:
        assert r.m == pytest.approx((r.b - r.a).total_seconds() / 60, abs=1e-9)
        assert r.s == (r.b - r.a).total_seconds() // 1
        assert r.back == r.b and r.via_instant == r.b
        days = (r.b - dt.datetime(1969, 12, 1)).total_seconds() // 86400 // 15 * 15
        assert r.p == dt.datetime(1969, 12, 1) + dt.timedelta(days=days)
        assert r.plus_hour == r.a + dt.timedelta(hours=1)
