"""Convert broker records to time-series documents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    struct,
    try_parse_json,
    try_variant_get,
    when,
)

from buspulse.fleet import BATTERY_POWERTRAINS, CRITICAL_EVENT_TYPES
from buspulse.functions.json_text import is_fully_decoded
from buspulse.functions.times import epoch_instant, epoch_ms, ms_to_timestamp, utc_date
from buspulse.functions.topics import collection_name
from buspulse.operators.payloads import (
    decode_events,
    event_reject_reason,
    summary_reject_reason,
)
from buspulse.operators.rows import alias_columns
from buspulse.schemas import FLEET_PAYLOAD

TELEMETRY = "telemetry"
ALARM = "alarm"
PROCESSING = "processing"
KINDS = (TELEMETRY, ALARM, PROCESSING)


def classify_records(records: DataFrame, kinds: Sequence[str] = KINDS) -> DataFrame:
    """Decode records and add their ``kind`` and reject reason (``fault``, null for valid records).

    The kind is derived from the payload type, regardless of topic. Kinds not in ``kinds`` are rejected.
    The raw ``payload`` is retained only for records that are rejected or not fully decoded.
    """
    payload_type, kind = col("type"), col("kind")
    inferred_kind = (
        when(payload_type.isNull(), TELEMETRY)
        .when(payload_type.isin(*CRITICAL_EVENT_TYPES), ALARM)
        .otherwise(PROCESSING)
    )
    reject_reason = (
        when(~col("is_object"), "corrupt")
        .when(~kind.isin(*kinds), "wrong_kind")
        .when(kind == TELEMETRY, event_reject_reason())
        .when(kind == ALARM, _alarm_reject_reason())
        .otherwise(_window_reject_reason())
    )
    needs_raw_payload = col("fault").isNotNull() | ~is_fully_decoded(
        "payload", FLEET_PAYLOAD
    )
    return (
        decode_events(records.drop("headers"), *FLEET_PAYLOAD.names)
        .withColumn("kind", inferred_kind)
        .withColumn("fault", reject_reason)
        .withColumn("payload", when(needs_raw_payload, col("payload")))
    )


def to_documents(classified: DataFrame) -> DataFrame:
    """Convert valid records (null ``fault``) to documents.

    Every document has a ``timestamp`` and ``metadata``: the event type for alarms, otherwise the license plate.
    Fields specific to the other two kinds are null. ``original`` holds the raw payload of messages with unknown
    or mistyped fields, so no data is lost when a firmware update changes the schema.
    """
    is_telemetry, is_alarm, is_window = (col("kind") == kind for kind in KINDS)
    window_end = ms_to_timestamp(col("window_end"))
    metadata = alias_columns(
        license_plate=when(~is_alarm, col("license_plate")),
        type=when(is_alarm, col("type")),
    )
    alarm_fields = {
        "license_plate": col("license_plate"),
        "info_autobus": col("info_autobus"),
        "created_at": epoch_instant(col("created_at")),
    }
    battery = expr("struct(avg_battery_temp as avg, alarm_battery_temp as alarm)")
    window_fields = {
        "window": struct(
            *alias_columns(start=ms_to_timestamp(col("window_start")), end=window_end)
        ),
        "tyre_pressure": expr(
            "struct(avg_tyre_press as avg, alarm_tyre_press as alarm)"
        ),
        "engine_status": expr(
            "struct(count_engine_stat as count, alarm_engine_stat as alarm)"
        ),
        "brake_status": expr(
            "struct(count_brake_stat as count, alarm_brake_stat as alarm)"
        ),
        "battery_temperature": when(col("type").isin(*BATTERY_POWERTRAINS), battery),
    }
    documents = classified.filter("fault is null").select(
        "record_id",
        collection_name(col("topic"), col("type")).alias("collection"),
        "kind",
        when(is_window, window_end)
        .otherwise(epoch_instant(col("timestamp")))
        .alias("timestamp"),
        struct(*metadata).alias("metadata"),
        when(is_telemetry, col("collected_metrics")).alias("collected_metrics"),
        *[when(is_alarm, field).alias(name) for name, field in alarm_fields.items()],
        *[when(is_window, field).alias(name) for name, field in window_fields.items()],
        col("payload").alias("original"),
    )
    return documents.withColumn("doc_date", utc_date(col("timestamp")))


def get_undeclared_field(path: str, data_type: str = "string") -> Column:
    """Extract a field that is not in the schema, such as ``$.firmware``, from a stored document; null if absent."""
    return try_variant_get(try_parse_json("original"), path, data_type)


def _alarm_reject_reason() -> Column:
    return when(col("event_ms").isNull(), "no_time").when(
        epoch_ms(col("created_at")).isNull(), "no_created_at"
    )


def _window_reject_reason() -> Column:
    is_out_of_range = (
        ms_to_timestamp(col("window_start")).isNull()
        | ms_to_timestamp(col("window_end")).isNull()
    )
    return summary_reject_reason().when(is_out_of_range, "no_time")
