"""UTC calendar units of timestamps, whatever the session time zone.

Spark's ``to_date``, ``year`` and ``date_trunc`` on a timestamp use the session time
zone. Days, years and hours of the platform are UTC units, so these helpers derive them
from the instant itself (epoch arithmetic, or a shift into UTC wall-clock time).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOUR_MICROS = 3_600_000_000


def _utc_wall_clock(ts: Column) -> Column:
    """The timestamp whose session-zone wall clock reads the instant's UTC time."""
    return F.to_utc_timestamp(ts, F.current_timezone())


def utc_date(ts: Column) -> Column:
    return F.to_date(_utc_wall_clock(ts))


def utc_year(ts: Column) -> Column:
    return F.year(_utc_wall_clock(ts))


def hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding ``ts`` (epoch-aligned, so zone-independent)."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / _HOUR_MICROS) * _HOUR_MICROS)


def hour_end(ts: Column) -> Column:
    return F.timestamp_micros((F.floor(F.unix_micros(ts) / _HOUR_MICROS) + 1) * _HOUR_MICROS)
