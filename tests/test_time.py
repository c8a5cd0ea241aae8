"""UTC date and hour by floor division, whatever the session time zone."""

import pytest

from tradelake.functions.timecols import utc_date, utc_hour, utc_month


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kolkata"])
def test_utc_partition_values(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(-1,), (1740787199999,), (1740787200000,), (1705332600000,)], "ms long")
        got = [(str(r.d), r.h, r.m) for r in df.select(utc_date("ms").alias("d"), utc_hour("ms").alias("h"), utc_month("ms").alias("m")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [
        ("1969-12-31", 23, 196912),
        ("2025-02-28", 23, 202502),
        ("2025-03-01", 0, 202503),
        ("2024-01-15", 15, 202401),
    ]
