"""Timestamp column functions: epoch seconds, batch labels, parsing and repeatable random times."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Batch label format: 24-hour clock, zero-padded, no separators that need quoting in a path.
LABEL_FORMAT = "yyyy-MM-dd_HH-mm-ss"
# Text form with microseconds; it reads back with a space or a 'T' separator.
MICROS_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def _session_zone() -> str:
    spark = SparkSession.getActiveSession()
    return spark.conf.get("spark.sql.session.timeZone") if spark else "UTC"


def utc_wall(ts: Column) -> Column:
    """A timestamp whose wall clock in the session time zone reads as ``ts`` in UTC, so that
    dates and formatted text come out in UTC whatever the session time zone."""
    zone = _session_zone()
    return ts if zone in ("UTC", "Z", "Etc/UTC", "GMT") else F.to_utc_timestamp(ts, zone)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of ``ts``."""
    return F.to_date(utc_wall(ts))


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01T00:00:00Z, rounded down (also before 1970)."""
    micros = F.unix_micros(ts.cast("timestamp"))
    return F.floor(micros / F.lit(1_000_000)).cast("long")


def batch_label(ts: Column) -> Column:
    """``ts`` in UTC as yyyy-MM-dd_HH-mm-ss."""
    return F.date_format(utc_wall(ts), LABEL_FORMAT)


def parse_label(label: Column) -> Column:
    """A batch label read back as a UTC time."""
    parsed = F.to_timestamp(label, LABEL_FORMAT)
    zone = _session_zone()
    return parsed if zone in ("UTC", "Z", "Etc/UTC", "GMT") else F.from_utc_timestamp(parsed, zone)


def micros_text(ts: Column) -> Column:
    """``ts`` in UTC with microseconds."""
    return F.date_format(utc_wall(ts), MICROS_TEXT_FORMAT)


def parse_time_text(text: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss[.ffffff]' as a UTC time, with a space or a 'T' between date and time; null if it
    is neither."""
    return F.concat(text, F.lit("Z")).try_cast("timestamp")


def random_whole_second(key: Column, start: str, end: str, seed: int) -> Column:
    """A repeatable uniform whole-second timestamp in [start, end], both included.

    The draw hashes the key with the seed (xxhash64), so it does not depend on partitioning or
    row order, unlike ``rand``.
    """
    lo = F.unix_seconds(F.to_timestamp(F.lit(start)))
    hi = F.unix_seconds(F.to_timestamp(F.lit(end)))
    span = hi - lo + 1
    offset = F.pmod(F.xxhash64(key, F.lit(seed)), span)
    return F.timestamp_seconds(lo + offset)
