"""Schema definitions for the JSON payloads and input tables."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()


def struct_of(**fields: DataType) -> StructType:
    """Build a ``StructType`` with nullable fields."""
    return StructType([StructField(name, dtype) for name, dtype in fields.items()])


def flatten_field_types(schema: StructType) -> dict[str, DataType]:
    """Map the dotted path of every field, including structs and their nested fields, to its data type."""
    field_types = {}
    for field in schema:
        field_types[field.name] = field.dataType
        if isinstance(field.dataType, StructType):
            field_types |= {
                f"{field.name}.{path}": dtype
                for path, dtype in flatten_field_types(field.dataType).items()
            }
    return field_types


def prune_schema(schema: StructType, *paths: str) -> StructType:
    """Return ``schema`` with only the fields selected by the dotted ``paths``."""
    selected_fields = {}
    for field in schema:
        prefix = field.name + "."
        nested_paths = [
            path.removeprefix(prefix) for path in paths if path.startswith(prefix)
        ]
        if field.name in paths:
            selected_fields[field.name] = field.dataType
        elif nested_paths:
            selected_fields[field.name] = prune_schema(field.dataType, *nested_paths)
    return struct_of(**selected_fields)


GPS = struct_of(latitude=DOUBLE, longitude=DOUBLE)
BUS_SNAPSHOT = struct_of(gps=GPS, num_psg=INT)
METRICS = struct_of(
    gps=GPS,
    speed=DOUBLE,
    tyre_pressure=DOUBLE,
    brake_status=STRING,
    engine_status=STRING,
    num_psg=INT,
    environmental=struct_of(temperature=DOUBLE, humidity=DOUBLE),
    termic=struct_of(fuel_level=DOUBLE, fuel_consumption=DOUBLE),
    hybrid=struct_of(
        battery_level=DOUBLE,
        battery_temperature=DOUBLE,
        fuel_level=DOUBLE,
        fuel_consumption=DOUBLE,
    ),
    electric=struct_of(battery_level=DOUBLE, battery_temperature=DOUBLE),
)

TELEMETRY_PAYLOAD = struct_of(
    license_plate=STRING, timestamp=DOUBLE, collected_metrics=METRICS
)
CRITICAL_EVENT_PAYLOAD = struct_of(
    type=STRING,
    license_plate=STRING,
    info_autobus=BUS_SNAPSHOT,
    created_at=DOUBLE,
    timestamp=DOUBLE,
)
SUMMARY_PAYLOAD = struct_of(
    license_plate=STRING,
    type=STRING,
    window_start=LONG,
    window_end=LONG,
    avg_tyre_press=DOUBLE,
    count_engine_stat=LONG,
    count_brake_stat=LONG,
    alarm_tyre_press=BOOLEAN,
    alarm_engine_stat=BOOLEAN,
    alarm_brake_stat=BOOLEAN,
    avg_battery_temp=DOUBLE,
    alarm_battery_temp=BOOLEAN,
)
# Union of the fields of all fleet message types.
FLEET_PAYLOAD = struct_of(
    **{
        field.name: field.dataType
        for field in (*TELEMETRY_PAYLOAD, *CRITICAL_EVENT_PAYLOAD, *SUMMARY_PAYLOAD)
    }
)
# Numeric fields that some firmware sends as quoted strings.
QUOTABLE_NUMBERS = ("timestamp", "speed", "tyre_pressure")

CONTACT_INFO = struct_of(
    name=STRING, tel=LONG, addr=struct_of(country=STRING, city=STRING)
)

HEADERS = ArrayType(struct_of(key=STRING, value=BinaryType()))

TABLE_SCHEMAS = {
    "readings": struct_of(
        reading_id=LONG,
        license_plate=STRING,
        reading_time=TIMESTAMP,
        collected_metrics=METRICS,
    ),
    "critical_events": struct_of(
        event_id=LONG,
        event_type=STRING,
        license_plate=STRING,
        event_time=TIMESTAMP,
        created_at=TIMESTAMP,
        info_autobus=BUS_SNAPSHOT,
    ),
    "topic_records": struct_of(
        record_id=LONG,
        topic=STRING,
        partition_no=INT,
        log_offset=LONG,
        broker_time=TIMESTAMP,
        payload=STRING,
        headers=HEADERS,
    ),
    "inbound_messages": struct_of(
        message_id=LONG,
        session_id=LONG,
        received_at=TIMESTAMP,
        topic=STRING,
        mid=INT,
        dup=BOOLEAN,
        payload=STRING,
    ),
    "vehicles": struct_of(license_plate=STRING, powertrain=STRING),
    "metric_limits": struct_of(
        metric=STRING, low_limit=DOUBLE, high_limit=DOUBLE, max_step=DOUBLE
    ),
    "threshold_sets": struct_of(
        set_id=LONG,
        tyre_limit=STRING,
        engine_limit=STRING,
        brake_limit=STRING,
        battery_limit=STRING,
    ),
    "contacts": struct_of(seq_no=LONG, contact_id=LONG, info=STRING),
    "word_draws": struct_of(draw_id=LONG, word_id=LONG, ts_ms=LONG),
    "word_list": struct_of(word_id=LONG, word=STRING),
}
