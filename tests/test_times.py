"""Differences of wall-clock times do not depend on the session time zone."""

from __future__ import annotations

import pytest

from slipwatch.functions.times import micros_between


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_hours_across_a_clock_change(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        row = spark.sql("select timestamp_ntz '2024-03-09 05:00:00' a, timestamp_ntz '2024-03-10 02:30:00' b")
        assert row.select(micros_between("a", "b") / 3_600_000_000).first()[0] == 21.5
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
