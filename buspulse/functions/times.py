"""Epoch conversions, calendar fields and local time, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    expr,
    floor,
    format_string,
    from_utc_timestamp,
    lit,
    pmod,
    rint,
    timestamp_add,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
    unix_seconds,
    when,
)

from buspulse.fleet import LOCAL_TIME_ZONE

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

SECOND_US = 1_000_000
MINUTE_US = 60 * SECOND_US
HOUR_US = 60 * MINUTE_US

# Supported timestamp range (years 1 to 9999) in epoch milliseconds.
MIN_TIMESTAMP_MS = -62_135_596_800_000
MAX_TIMESTAMP_MS = 253_402_300_799_999

# Payload timestamps below this threshold are treated as epoch seconds, all others as epoch milliseconds.
_EPOCH_MS_THRESHOLD = 1e12
_MAX_EVENT_MS = 10**14


def floor_to(value: Column, step: int) -> Column:
    """Round the integer ``value`` down to a multiple of ``step``."""
    return value - pmod(value, lit(step))


def epoch_ms(stamp: Column) -> Column:
    """Normalise epoch seconds or milliseconds to integer milliseconds, or null if out of range."""
    millis = when(stamp < _EPOCH_MS_THRESHOLD, stamp * 1000).otherwise(stamp)
    return when((millis >= 1) & (millis < _MAX_EVENT_MS + 1), millis.try_cast("bigint"))


def epoch_instant(stamp: Column) -> Column:
    """Convert epoch seconds or milliseconds to a timestamp, to the nearest microsecond; null if ``epoch_ms`` is."""
    unit_us = when(stamp < _EPOCH_MS_THRESHOLD, SECOND_US).otherwise(1000)
    integer_part = when(epoch_ms(stamp).isNotNull(), floor(stamp))
    # Scale the fractional part separately, since epoch microseconds are at the precision limit of a double.
    return timestamp_micros(
        integer_part * unit_us + rint((stamp - integer_part) * unit_us).cast("bigint")
    )


def ms_to_timestamp(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, or null if outside the supported range."""
    return timestamp_millis(
        when(millis.between(MIN_TIMESTAMP_MS, MAX_TIMESTAMP_MS), millis)
    )


def truncate_timestamp(instant: Column, step_us: int) -> Column:
    """Truncate ``instant`` to the start of its UTC minute, hour or other ``step_us`` interval."""
    return timestamp_micros(floor_to(unix_micros(instant), step_us))


def hour_slot(time_ms: Column) -> Column:
    """Return the hour in a 366-day cycle, a partition key whose cardinality is bounded for any payload timestamp."""
    return pmod(floor(time_ms / HOUR_MS), lit(366 * 24)).alias("hour_slot")


def utc_date(instant: Column) -> Column:
    return date_from_unix_date(floor(unix_seconds(instant) / 86_400).cast("int"))


def utc_hour(instant: Column) -> Column:
    return (pmod(unix_seconds(instant), lit(86_400)) / 3_600).cast("int")


def local_date(instant: Column) -> Column:
    return utc_date(from_utc_timestamp(instant, LOCAL_TIME_ZONE))


def local_hour(instant: Column) -> Column:
    return utc_hour(from_utc_timestamp(instant, LOCAL_TIME_ZONE))


def local_time_text(instant: Column) -> Column:
    """Format as local time with a UTC offset, e.g. ``2025-10-26 02:59:55+02:00``. Non-zero fractions use six digits."""
    local_seconds = unix_seconds(from_utc_timestamp(instant, LOCAL_TIME_ZONE))
    wall_clock = timestamp_add(
        "SECOND", local_seconds, expr("timestamp_ntz '1970-01-01 00:00:00'")
    )
    offset_minutes = ((local_seconds - unix_seconds(instant)) / 60).cast("int")
    offset = format_string(
        "%+03d:%02d", (offset_minutes / 60).cast("int"), F.abs(offset_minutes) % 60
    )
    micros = pmod(unix_micros(instant), lit(SECOND_US))
    fraction = when(micros > 0, format_string(".%06d", micros)).otherwise("")
    return concat(wall_clock.cast("string"), fraction, offset)
