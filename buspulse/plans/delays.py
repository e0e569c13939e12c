"""Telemetry ingestion lag, watermarks and the late records dropped by the core job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, size, unix_millis

from buspulse.fleet import PROCESSING_TOPICS
from buspulse.functions.times import HOUR_US, truncate_timestamp
from buspulse.functions.topics import matches_topics
from buspulse.operators.payloads import ARRIVAL_ORDER, get_usable_telemetry
from buspulse.operators.rows import alias_columns, approx_quantiles
from buspulse.operators.windows import (
    HEALTH_WINDOWS,
    watermark_columns,
    with_event_clock,
)
from buspulse.sources.tables import read_table

CLOCK_TOLERANCE_MS = 500


def watermark_trace(spark: SparkSession, tables: str) -> DataFrame:
    """Return the watermark at each record's arrival: the last millisecond of event time considered complete."""
    return _load_telemetry_with_lag(spark, tables).select(
        "record_id", "license_plate", "event_ms", *watermark_columns()
    )


def late_record_drops(spark: SparkSession, tables: str) -> DataFrame:
    """Return records that arrived after any of their windows closed, with the number of windows that dropped them."""
    last_closed_start = (
        col("clock_ms") - HEALTH_WINDOWS.grace_ms - HEALTH_WINDOWS.size_ms
    )
    closed_windows = F.filter(
        HEALTH_WINDOWS.starts(col("event_ms")), lambda start: start <= last_closed_start
    )
    return (
        _load_telemetry_with_lag(spark, tables)
        .filter(col("behind_ms") > HEALTH_WINDOWS.grace_ms)
        .select(
            "record_id",
            "license_plate",
            "event_ms",
            "behind_ms",
            size(closed_windows).alias("windows_lost"),
        )
        .filter("windows_lost > 0")
    )


def ingest_lag_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Compute bus-to-broker lag quantiles per topic and UTC hour.

    Also counts the records whose lag exceeds the out-of-orderness bound and the grace period.
    """
    lag_ms = unix_millis("broker_time") - col("event_ms")
    count_aggs = alias_columns(
        records=count("*"),
        over_15s=count_if(lag_ms > HEALTH_WINDOWS.disorder_ms),
        over_105s=count_if(lag_ms > HEALTH_WINDOWS.grace_ms),
    )
    return (
        get_usable_telemetry(read_table(spark, tables, "topic_records"))
        .groupBy(
            "topic", truncate_timestamp(col("broker_time"), HOUR_US).alias("hour_start")
        )
        .agg(*count_aggs, *approx_quantiles(lag_ms, p50_ms=0.5, p99_ms=0.99))
    )


def fast_bus_clocks(
    spark: SparkSession, tables: str, tolerance_ms: int = CLOCK_TOLERANCE_MS
) -> DataFrame:
    """Detect buses with clock skew, where event time is ahead of broker time by more than ``tolerance_ms``.

    The watermark is shared across the fleet, so one fast clock makes records from all other buses appear late.
    """
    skew_ms = col("event_ms") - unix_millis("broker_time")
    skew_aggs = alias_columns(
        records=count("*"),
        early_records=count_if(skew_ms > tolerance_ms),
        max_lead_ms=F.max(skew_ms),
    )
    telemetry_df = get_usable_telemetry(read_table(spark, tables, "topic_records"))
    return (
        telemetry_df.groupBy("license_plate")
        .agg(*skew_aggs)
        .filter("early_records > 0")
    )


def _load_telemetry_with_lag(spark: SparkSession, tables: str) -> DataFrame:
    """Load usable telemetry with the event clock at arrival (``clock_ms``) and the lag behind it (``behind_ms``)."""
    records_df = read_table(spark, tables, "topic_records").filter(
        matches_topics(PROCESSING_TOPICS)
    )
    events_df = get_usable_telemetry(records_df).select(
        "license_plate", "event_ms", *ARRIVAL_ORDER
    )
    return with_event_clock(events_df, sampled_from=records_df).withColumns(
        watermark_columns()
    )
