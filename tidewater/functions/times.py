"""Time expressions that do not depend on the session time zone.

File versions and audit times are zone-less UTC wall-clock values (timestamp_ntz). Arithmetic on
them goes through epoch microseconds so that no conversion ever consults the session zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def micros_of(ts_ntz: Column) -> Column:
    """Microseconds since the epoch of a zone-less timestamp."""
    return F.timestamp_diff("MICROSECOND", F.expr(EPOCH_NTZ), ts_ntz)


def ntz_from_micros(micros: Column) -> Column:
    """The zone-less timestamp that lies `micros` microseconds after the epoch."""
    return F.timestamp_add("MICROSECOND", micros, F.expr(EPOCH_NTZ))


def truncate_to_millis(ts_ntz: Column) -> Column:
    """A zone-less timestamp with its sub-millisecond digits dropped (a file version)."""
    us = micros_of(ts_ntz)
    return ntz_from_micros(us - F.pmod(us, F.lit(1000)))


def ntz_from_instant(ts: Column) -> Column:
    """The UTC wall-clock of an instant (a timestamp with zone, such as a file modification time)."""
    return ntz_from_micros(F.unix_micros(ts))


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from start to end, rounded down."""
    return F.floor((micros_of(end) - micros_of(start)) / F.lit(1_000_000)).cast("bigint")


def utc_now() -> dt.datetime:
    """The current UTC wall-clock time without a zone, at microsecond precision."""
    return dt.datetime.now(dt.UTC).replace(tzinfo=None)


def utc_now_column() -> Column:
    """The current UTC time as a zone-less timestamp, whatever the session time zone."""
    return ntz_from_instant(F.current_timestamp())


def ntz_literal(value: dt.datetime) -> Column:
    """A zone-less timestamp literal for a naive datetime, read as written."""
    return F.expr(f"TIMESTAMP_NTZ'{value.isoformat(sep=' ')}'")
