"""Time parsing and formatting.

Sensor times carry no zone and whole seconds.  They are parsed strictly (a
malformed or impossible date gives null rather than an error) and read in the
session time zone, which the jobs set to UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOG_DATE_FORMAT = "yyyy-MM-dd HH:mm:ss"
ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"
_LOG_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
_ISO_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$"


def parse_log_date(c: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` to a timestamp; anything else to null."""
    return F.when(
        F.regexp_like(c, F.lit(_LOG_DATE_SHAPE)),
        F.try_to_timestamp(c, F.lit(LOG_DATE_FORMAT)),
    )


def parse_iso(c: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` to a timestamp; anything else to null."""
    return F.when(
        F.regexp_like(c, F.lit(_ISO_SHAPE)), F.try_to_timestamp(c, F.lit(ISO_FORMAT))
    )


def epoch_seconds(ts: Column) -> Column:
    return F.unix_seconds(ts)


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, as a double (microsecond precision)."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def assign_event_time(records, date_col: str = "Date", on_bad: str = "drop", tz: str = "UTC",
                      fallback=None, out: str = "ts"):
    """Parse ``date_col`` (``yyyy-MM-dd HH:mm:ss``) into ``out`` as UTC.

    ``tz`` is the zone the wall-clock times were written in.  Rows whose time
    does not parse are dropped (``on_bad="drop"``), kept with a null time
    (``"keep"``), or given ``fallback`` (a column or a literal time,
    ``"fallback"``).
    """
    ts = parse_log_date(F.col(date_col))
    if tz != "UTC":
        ts = F.to_utc_timestamp(ts, tz)
    if on_bad == "fallback":
        if fallback is None:
            raise ValueError("on_bad='fallback' needs a fallback")
        fb = fallback if isinstance(fallback, Column) else F.lit(fallback).cast("timestamp")
        ts = F.coalesce(ts, fb)
    elif on_bad not in ("drop", "keep"):
        raise ValueError("on_bad must be 'drop', 'keep' or 'fallback'")
    out_df = records.withColumn(out, ts)
    return out_df.filter(F.col(out).isNotNull()) if on_bad == "drop" else out_df
