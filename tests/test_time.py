"""UTC calendar units do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from campusflow.functions.time import hour_end, hour_start, utc_date, utc_year


def test_utc_units_under_another_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    try:
        df = spark.sql("SELECT TIMESTAMP '2023-12-31 23:30:00 UTC' AS ts")
        row = df.select(
            utc_date(F.col("ts")).alias("d"),
            utc_year(F.col("ts")).alias("y"),
            F.unix_micros(hour_start(F.col("ts"))).alias("h0"),
            F.unix_micros(hour_end(F.col("ts"))).alias("h1"),
        ).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    epoch_2330 = int(dt.datetime(2023, 12, 31, 23, 30, tzinfo=dt.timezone.utc).timestamp())
    assert row.d == dt.date(2023, 12, 31) and row.y == 2023
    assert row.h0 == (epoch_2330 - 1800) * 1_000_000 and row.h1 == (epoch_2330 + 1800) * 1_000_000
