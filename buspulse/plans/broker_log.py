"""Broker log reports: payload parsing and profiling, invalid records and idle partitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    sha2,
    unix_micros,
    when,
    zeroifnull,
)

from buspulse.fleet import (
    DASHBOARD_TOPIC,
    FLEET_TOPICS,
    PROCESSING_TOPICS,
    STORAGE_TOPIC,
    TELEMETRY_TOPICS,
)
from buspulse.functions.metrics import metric_columns, powertrain
from buspulse.functions.times import SECOND_US
from buspulse.functions.topics import matches_topics
from buspulse.operators.census import profile_json_fields
from buspulse.operators.frames import (
    PARTITION_LOG,
    decode_dashboard_summaries,
    with_frame_numbers,
)
from buspulse.operators.history import MAX_PAUSE_US
from buspulse.operators.payloads import (
    decode,
    decode_events,
    event_reject_reason,
    get_rejected_records,
    summary_reject_reason,
)
from buspulse.operators.rows import alias_columns
from buspulse.operators.scans import LastBefore, MaxBefore
from buspulse.schemas import SUMMARY_PAYLOAD
from buspulse.sources.folders import resolve_output_folder
from buspulse.sources.outputs import AppendTable
from buspulse.sources.tables import read_table


def telemetry_parse(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Parse telemetry from the processing topics into flat typed rows. Write corrupt payloads to ``quarantine``."""
    records = read_table(spark, tables, "topic_records").filter(
        matches_topics(PROCESSING_TOPICS)
    )
    corrupt_records = get_rejected_records(
        decode(records, "license_plate"), when(~col("is_object"), "corrupt")
    )
    AppendTable(resolve_output_folder(spark, output) / "quarantine").insert_missing(
        corrupt_records, ["record_id"]
    )

    fields = alias_columns(
        event_ms=zeroifnull("event_ms"),
        time_missing=col("event_ms").isNull(),
        powertrain=powertrain(),
        **metric_columns(
            "gps.latitude",
            "gps.longitude",
            "speed",
            "tyre_pressure",
            "engine_status",
            "brake_status",
        ),
        **metric_columns(
            "num_psg", "battery_temperature", "battery_level", "fuel_level"
        ),
    )
    return (
        decode_events(records, "collected_metrics")
        .filter("is_object")
        .select("record_id", "license_plate", *fields)
    )


def payload_quarantine(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Idempotently append invalid records from the fleet topics to the ``quarantine`` table, and return the table."""
    records = read_table(spark, tables, "topic_records").filter(
        matches_topics(FLEET_TOPICS)
    )
    reject_reason = when(
        matches_topics(DASHBOARD_TOPIC, STORAGE_TOPIC), summary_reject_reason()
    ).otherwise(event_reject_reason())
    quarantine = AppendTable(resolve_output_folder(spark, output) / "quarantine")
    quarantine.insert_missing(
        get_rejected_records(
            decode_events(records, *SUMMARY_PAYLOAD.names), reject_reason
        ),
        ["record_id"],
    )
    return quarantine.read()


def payload_field_census(spark: SparkSession, tables: str) -> DataFrame:
    """Profile each topic's fields, JSON types and first-seen times to detect schema drift from firmware changes."""
    return profile_json_fields(read_table(spark, tables, "topic_records"))


def topic_copy_check(spark: SparkSession, tables: str) -> DataFrame:
    """Reconcile the broker's stored and live topics, returning payloads whose record counts differ.

    Every reading should be on both a telemetry and a processing topic, and every summary on both the storage
    and the dashboard topic. A mismatch means that the history and the alarms are based on different data.
    """
    is_stored = matches_topics(TELEMETRY_TOPICS, STORAGE_TOPIC)
    is_live = matches_topics(PROCESSING_TOPICS, DASHBOARD_TOPIC)
    kind = when(matches_topics(STORAGE_TOPIC, DASHBOARD_TOPIC), "summary").otherwise(
        "telemetry"
    )
    aggregates = alias_columns(
        first_record_id=F.min("record_id"),
        stored_copies=count_if(is_stored),
        live_copies=count_if(is_live),
    )
    return (
        read_table(spark, tables, "topic_records")
        .filter(is_stored | is_live)
        .groupBy(*alias_columns(kind=kind, payload_sha256=sha2("payload", 256)))
        .agg(*aggregates)
        .filter("stored_copies != live_copies")
    )


def idle_partitions(spark: SparkSession, tables: str) -> DataFrame:
    """Find gaps of more than two minutes between consecutive records in each partition of the processing topics."""
    records = (
        read_table(spark, tables, "topic_records")
        .filter(matches_topics(PROCESSING_TOPICS))
        .drop("payload", "headers")
    )
    idle_us = unix_micros("broker_time") - unix_micros("idle_from")
    return (
        PARTITION_LOG.per("topic")
        .scan(records, idle_from=LastBefore("broker_time"))
        .filter(idle_us > MAX_PAUSE_US)
        .select(
            "topic",
            "partition_no",
            col("log_offset").alias("resume_offset"),
            "idle_from",
            *alias_columns(
                idle_until=col("broker_time"), idle_seconds=idle_us / SECOND_US
            ),
        )
    )


def dashboard_frame_runs(spark: SparkSession, tables: str) -> DataFrame:
    """Return one row per dashboard frame, flagging those where a late revision reverted to an earlier window."""
    summaries = decode_dashboard_summaries(
        read_table(spark, tables, "topic_records")
    ).select(
        "record_id",
        "partition_no",
        "log_offset",
        "license_plate",
        "window_start",
        "window_end",
    )
    aggregates = alias_columns(
        first_offset=F.min("log_offset"),
        records=count("*"),
        plates=count_distinct("license_plate"),
        shown=expr("any(frame_no < last_frame_no)"),
        goes_back=expr("count_if(window_end < newest_end) > 0"),
    )
    with_frames = with_frame_numbers(summaries, newest_end=MaxBefore("window_end"))
    return with_frames.groupBy(
        "partition_no", "frame_no", "window_start", "window_end"
    ).agg(*aggregates)
