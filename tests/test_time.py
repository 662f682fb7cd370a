"""Calendar helpers give UTC months and day counts whatever the session time zone."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from harvestline.functions.time import utc_month_start, whole_days_between

UTC = dt.timezone.utc


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo", "Asia/Tokyo"])
def test_month_and_days_ignore_session_zone(spark, zone):
    instants = [
        dt.datetime(2026, 12, 31, 23, 30, tzinfo=UTC),
        dt.datetime(2027, 1, 1, 0, 0, tzinfo=UTC),
        dt.datetime(2024, 2, 29, 12, 0, tzinfo=UTC),
    ]
    now = dt.datetime(2027, 1, 1, tzinfo=UTC)
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(t,) for t in instants], "ts timestamp")
        rows = df.select(
            F.unix_seconds(utc_month_start(F.col("ts"))).alias("m"),
            whole_days_between(F.col("ts"), F.lit(now)).alias("d"),
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    months = [dt.datetime.fromtimestamp(r.m, UTC) for r in rows]
    assert months == [
        dt.datetime(2026, 12, 1, tzinfo=UTC),
        dt.datetime(2027, 1, 1, tzinfo=UTC),
        dt.datetime(2024, 2, 1, tzinfo=UTC),
    ]
    assert [r.d for r in rows] == [0, 0, (now - instants[2]).days]
