"""Deduplicate stored readings and process them as a time series per bus."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, timestamp_micros, unix_micros

from buspulse.fleet import COMPONENTS, MAX_PAUSE_SECONDS
from buspulse.functions.geo import has_gps_fix, position
from buspulse.functions.metrics import metric_columns, status_level
from buspulse.functions.times import MINUTE_US, SECOND_US
from buspulse.operators.ordered import SlicedOrder
from buspulse.operators.rows import first_per_key, alias_columns, unpivot_cases
from buspulse.operators.scans import RunStart, Scan, break_on_gap

MAX_PAUSE_US = MAX_PAUSE_SECONDS * SECOND_US
PAUSE = break_on_gap("time_us", MAX_PAUSE_US)

# Partition each bus's history into 15-minute slices so that a high-volume bus does not skew one task.
BUS_HISTORY = SlicedOrder(
    keys=("license_plate",), order=("time_us",), slice_width=15 * MINUTE_US
)


def filter_with_plate(df: DataFrame) -> DataFrame:
    return df.filter("license_plate is not null")


def deduplicate_readings(readings: DataFrame, **columns: Column) -> DataFrame:
    """Deduplicate readings by license plate and time, keeping the first one stored.

    The result has ``license_plate``, ``time_us`` (epoch microseconds), ``reading_id`` and ``columns``.
    """
    projected = filter_with_plate(readings).select(
        "license_plate",
        unix_micros("reading_time").alias("time_us"),
        "reading_id",
        *alias_columns(**columns),
    )
    return first_per_key(projected, ["license_plate", "time_us"], ["reading_id"])


def get_distinct_gps_fixes(readings: DataFrame, **columns: Column) -> DataFrame:
    """Return the deduplicated readings that have a GPS fix, with ``latitude`` and ``longitude``."""
    return deduplicate_readings(
        readings, **metric_columns("gps.latitude", "gps.longitude"), **columns
    ).filter(has_gps_fix(position()))


def reading_time() -> Column:
    return timestamp_micros("time_us")


def with_previous_report(history: DataFrame, *columns: str) -> DataFrame:
    """Add ``previous_time_us`` and ``previous_<column>`` from the bus's previous report.

    They are null if the gap between the reports exceeds ``MAX_PAUSE_US``.
    """
    return BUS_HISTORY.with_previous(history, *columns, within=MAX_PAUSE_US)


def with_trips(history: DataFrame, **scans: Scan) -> DataFrame:
    """Add ``trip_start_us`` and any extra ``scans`` in one pass. A trip is keyed by plate and ``trip_start_us``."""
    return BUS_HISTORY.scan(history, trip_start_us=RunStart("time_us", PAUSE), **scans)


def get_status_transitions(readings: DataFrame) -> DataFrame:
    """Return ``level_before`` and ``level_after`` per ``component`` for consecutive reports with non-null levels."""
    levels = deduplicate_readings(
        readings, **{component: status_level(component) for component in COMPONENTS}
    )
    cases = {
        name: {"level_before": col(f"previous_{name}"), "level_after": col(name)}
        for name in COMPONENTS
    }
    transitions = unpivot_cases(
        with_previous_report(levels, *COMPONENTS),
        "component",
        cases,
        keep=["reading_id", "license_plate"],
    )
    return transitions.filter("level_before is not null and level_after is not null")
