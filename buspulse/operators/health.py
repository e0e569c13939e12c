"""Per-bus health statistics over one-minute windows, and the alarms derived from them.

The statistics are mergeable sums and counts: readings aggregate into panes, panes into windows, and
late readings into existing windows. Batch and streaming jobs share every step.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, rint, unix_millis, when

from buspulse.functions.metrics import (
    is_failing,
    metric,
    powertrain_code,
    powertrain_name,
)
from buspulse.operators.history import filter_with_plate
from buspulse.operators.payloads import ARRIVAL_ORDER, get_usable_telemetry
from buspulse.operators.rows import alias_columns, unpivot_cases
from buspulse.operators.windows import HEALTH_WINDOWS, arrival_rank
from buspulse.schemas import SUMMARY_PAYLOAD
from buspulse.thresholds import ALARMS, TOLERANCE, Thresholds

WINDOW_KEY = ("license_plate", "window_start")
ADDITIVE_STATS = (
    "records",
    "tyre_sum",
    "tyre_count",
    "battery_sum",
    "battery_count",
    "count_engine_stat",
    "count_brake_stat",
)
STAT_COLUMNS = (*ADDITIVE_STATS, "powertrain_code", "rank")
HEALTH_METRICS = (
    "tyre_pressure",
    "engine_status",
    "brake_status",
    "hybrid.battery_temperature",
    "electric.battery_temperature",
)


def extract_record_stats(records: DataFrame) -> DataFrame:
    """Extract the stats, plate, event time and arrival order of each usable record on the processing topics."""
    return extract_event_stats(get_usable_telemetry(records, *HEALTH_METRICS))


def extract_event_stats(decoded: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Like ``extract_record_stats``, but for already decoded records. Also selects ``extra_columns``."""
    return decoded.select(
        "license_plate",
        "event_ms",
        *ARRIVAL_ORDER,
        *_figures(rank=arrival_rank()),
        *extra_columns,
    )


def extract_reading_stats(readings: DataFrame) -> DataFrame:
    """Extract the stats, plate and event time (``event_ms``) of each stored reading that has a license plate."""
    event_ms = unix_millis("reading_time").alias("event_ms")
    return filter_with_plate(readings).select(
        "license_plate", event_ms, *_figures(rank=col("reading_id"))
    )


def stat_aggregates() -> list[Column]:
    """Return the aggregates that merge partial stats. The powertrain comes from the last record to arrive."""
    sums = [f"sum({name}) as {name}" for name in ADDITIVE_STATS]
    return [
        expr(sql)
        for sql in (
            *sums,
            "max_by(powertrain_code, rank) as powertrain_code",
            "max(rank) as rank",
        )
    ]


def compute_window_measures(stats: DataFrame) -> DataFrame:
    """Aggregate a batch of stats into one-minute windows and compute their measures."""
    return with_measures(
        HEALTH_WINDOWS.aggregate(stats, "license_plate", "event_ms", stat_aggregates())
    )


def with_means(windows: DataFrame) -> DataFrame:
    """Add ``window_end`` and the unrounded tyre pressure and battery temperature means to aggregated windows."""
    return windows.withColumns(
        {
            "window_end": HEALTH_WINDOWS.end(),
            "avg_tyre_press": expr("try_divide(tyre_sum, tyre_count)"),
            "avg_battery_temp": expr("try_divide(battery_sum, battery_count)"),
        }
    )


def with_measures(windows: DataFrame) -> DataFrame:
    """Like ``with_means``, but also add ``type``. Battery temperature is null for ``termic`` (combustion) buses."""
    with_type = with_means(windows).withColumn(
        "type", powertrain_name(col("powertrain_code"))
    )
    return with_type.withColumn(
        "avg_battery_temp", expr("if(type = 'termic', null, avg_battery_temp)")
    )


def breaches_threshold(
    measure: Column, threshold: float, when_low: bool = False
) -> Column:
    """Check whether a measure is at or above ``threshold`` (at or below if ``when_low``); false if it is null."""
    return coalesce(
        (
            measure <= threshold + TOLERANCE
            if when_low
            else measure >= threshold - TOLERANCE
        ),
        lit(False),
    )


def with_alarms(measures: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Add the four alarm flags. The battery flag is null for ``termic`` (combustion) buses."""
    flags = {
        alarm.flag: breaches_threshold(
            col(alarm.measure), thresholds.limit(alarm), alarm.raised_when_low
        )
        for alarm in ALARMS
    }
    flags["alarm_battery_temp"] = when(
        col("type") != "termic", flags["alarm_battery_temp"]
    )
    return measures.withColumns(flags)


def build_summaries(
    measures: DataFrame, thresholds: Thresholds, *extra_columns: str
) -> DataFrame:
    """Build the published window summaries. Means are rounded to four decimals after alarms are evaluated."""
    rounded_means = {
        name: _round_to_four_decimals(col(name))
        for name in ("avg_tyre_press", "avg_battery_temp")
    }
    return (
        with_alarms(measures, thresholds)
        .withColumns(rounded_means)
        .select(*SUMMARY_PAYLOAD.names, *extra_columns)
    )


def explode_alarms(flagged: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return one row per true alarm flag, with the ``alarm`` name and the ``measure`` that triggered it."""
    cases = {
        alarm.name: {
            "measure": col(alarm.measure).cast("double"),
            "where": col(alarm.flag),
        }
        for alarm in ALARMS
    }
    return unpivot_cases(flagged.filter(has_alarm()), "alarm", cases, keep)


def has_alarm() -> Column:
    """Check whether any of the four alarm flags is true; never null."""
    return expr(" or ".join(f"{alarm.flag} is true" for alarm in ALARMS))


def _round_to_four_decimals(mean: Column) -> Column:
    """Round half up, even when floating-point summation order leaves a mean slightly below the midpoint."""
    return rint(mean * 10_000 + 1e-6) / 10_000


def _figures(rank: Column) -> list[Column]:
    tyre_pressure = metric("tyre_pressure")
    battery_temperature = metric("battery_temperature")
    return alias_columns(
        records=lit(1).cast("bigint"),
        tyre_sum=tyre_pressure,
        tyre_count=tyre_pressure.isNotNull().cast("bigint"),
        battery_sum=battery_temperature,
        battery_count=battery_temperature.isNotNull().cast("bigint"),
        count_engine_stat=is_failing("engine").cast("bigint"),
        count_brake_stat=is_failing("brake").cast("bigint"),
        powertrain_code=powertrain_code(),
        rank=rank,
    )
