"""Parse the JSON ``payload`` of broker records and inbound messages into typed columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from buspulse.fleet import PROCESSING_TOPICS
from buspulse.functions.json_text import decode_json
from buspulse.functions.times import epoch_ms
from buspulse.functions.topics import matches_topics
from buspulse.schemas import (
    FLEET_PAYLOAD,
    QUOTABLE_NUMBERS,
    SUMMARY_PAYLOAD,
    prune_schema,
)

# The order in which records reached the broker.
ARRIVAL_ORDER = ("broker_time", "record_id")
# Source columns stored with quarantined records and inbound messages, alongside the reason and the payload.
RECORD_ORIGIN = ("record_id", "topic", "partition_no", "log_offset")
MESSAGE_ORIGIN = ("message_id", "session_id", "topic")

_OPTIONAL_SUMMARY_FIELDS = ("type", "avg_battery_temp", "alarm_battery_temp")


def decode(records: DataFrame, *paths: str) -> DataFrame:
    """Add the payload fields at the dotted ``paths``, and ``is_object``. Other fields are skipped."""
    return decode_json(
        records, "payload", prune_schema(FLEET_PAYLOAD, *paths), QUOTABLE_NUMBERS
    )


def decode_events(records: DataFrame, *paths: str) -> DataFrame:
    """Like ``decode``, but also add ``license_plate``, ``timestamp`` and the event time ``event_ms``."""
    decoded = decode(records, "license_plate", "timestamp", *paths)
    return decoded.withColumn("event_ms", epoch_ms(col("timestamp")))


def decode_summaries(records: DataFrame) -> DataFrame:
    """Decode all window summary fields from the payload."""
    return decode(records, *SUMMARY_PAYLOAD.names)


def metric_paths(*metrics: str) -> list[str]:
    return [f"collected_metrics.{path}" for path in metrics]


def get_usable_telemetry(records: DataFrame, *metrics: str) -> DataFrame:
    """Return the usable records on the processing topics, with ``metrics`` decoded into ``collected_metrics``."""
    return decode_events(
        records.filter(matches_topics(PROCESSING_TOPICS)), *metric_paths(*metrics)
    ).filter(is_usable())


def is_usable() -> Column:
    """Check whether a decoded event has both a license plate and an event time."""
    return expr("license_plate is not null and event_ms is not null")


def is_complete() -> Column:
    """Check whether a decoded summary has all the fields required for every powertrain."""
    required_fields = [
        name for name in SUMMARY_PAYLOAD.names if name not in _OPTIONAL_SUMMARY_FIELDS
    ]
    return expr(" and ".join(f"{name} is not null" for name in required_fields))


def event_reject_reason() -> Column:
    """Return the reject reason for a decoded event, or null if it is usable."""
    return _identity_reject_reason().when(col("event_ms").isNull(), "no_time")


def summary_reject_reason() -> Column:
    """Return the reject reason for a decoded summary, or null if it is complete."""
    return _identity_reject_reason().when(~is_complete(), "incomplete")


def get_rejected_records(
    decoded: DataFrame,
    reject_reason: Column,
    origin_columns: tuple[str, ...] = RECORD_ORIGIN,
) -> DataFrame:
    """Return the rejected rows in the quarantine schema: ``origin_columns``, ``reason`` and the raw ``payload``."""
    return decoded.select(
        *origin_columns, reject_reason.alias("reason"), "payload"
    ).filter("reason is not null")


def _identity_reject_reason() -> Column:
    return when(~col("is_object"), "corrupt").when(
        col("license_plate").isNull(), "no_plate"
    )
