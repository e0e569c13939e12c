"""DuckDB SQL fragments for decoding payloads, shared by the ``*_sql`` modules.

The field extractors read from a ``doc`` column that holds a JSON object or null.
"""

_NUMBER_TYPES = "('DOUBLE', 'BIGINT', 'UBIGINT')"


def with_json_doc(table: str, column: str = "payload") -> str:
    return f"""(SELECT *, CASE WHEN json_valid({column}) THEN
                            CASE WHEN json_type({column}) = 'OBJECT' THEN {column} END END AS doc FROM {table})"""


def _json_field(path: str, json_types: str, sql_type: str) -> str:
    return f"(CASE WHEN json_type(doc, '$.{path}') IN {json_types} THEN TRY_CAST(doc ->> '$.{path}' AS {sql_type}) END)"


def text(path: str) -> str:
    return _json_field(path, "('VARCHAR')", "VARCHAR")


def json_number(path: str) -> str:
    return _json_field(path, _NUMBER_TYPES, "DOUBLE")


def json_integer(path: str, sql_type: str = "BIGINT") -> str:
    return _json_field(path, "('BIGINT', 'UBIGINT')", sql_type)


def flag(path: str) -> str:
    return _json_field(path, "('BOOLEAN')", "BOOLEAN")


def json_quotable_number(path: str) -> str:
    is_decimal = (
        rf"regexp_full_match({text(path)}, '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')"
    )
    return f"coalesce({json_number(path)}, CASE WHEN {is_decimal} THEN TRY_CAST({text(path)} AS DOUBLE) END)"


def json_struct(path: str, **members: str) -> str:
    fields = ", ".join(f"'{name}': {value}" for name, value in members.items())
    return f"(CASE WHEN json_type(doc, '$.{path}') = 'OBJECT' THEN {{{fields}}} END)"


def _json_number_struct(path: str, *field_names: str) -> str:
    return json_struct(
        path, **{name: json_number(f"{path}.{name}") for name in field_names}
    )


def _to_epoch_ms(epoch: str) -> str:
    millis = f"trunc(CASE WHEN {epoch} < 1e12 THEN {epoch} * 1000 ELSE {epoch} END)"
    return (
        f"(CASE WHEN {millis} BETWEEN 1 AND 1e14 THEN TRY_CAST({millis} AS BIGINT) END)"
    )


def _to_timestamp(epoch: str) -> str:
    micros = f"TRY_CAST({epoch}::VARCHAR AS DECIMAL(28, 10)) * CASE WHEN {epoch} < 1e12 THEN 1000000 ELSE 1000 END"
    return f"(CASE WHEN {_to_epoch_ms(epoch)} IS NOT NULL THEN make_timestamp(TRY_CAST({micros} AS BIGINT)) END)"


_METRICS = json_struct(
    "collected_metrics",
    gps=_json_number_struct("collected_metrics.gps", "latitude", "longitude"),
    speed=json_quotable_number("collected_metrics.speed"),
    tyre_pressure=json_quotable_number("collected_metrics.tyre_pressure"),
    brake_status=text("collected_metrics.brake_status"),
    engine_status=text("collected_metrics.engine_status"),
    num_psg=json_integer("collected_metrics.num_psg", "INTEGER"),
    environmental=_json_number_struct(
        "collected_metrics.environmental", "temperature", "humidity"
    ),
    termic=_json_number_struct(
        "collected_metrics.termic", "fuel_level", "fuel_consumption"
    ),
    hybrid=_json_number_struct(
        "collected_metrics.hybrid",
        "battery_level",
        "battery_temperature",
        "fuel_level",
        "fuel_consumption",
    ),
    electric=_json_number_struct(
        "collected_metrics.electric", "battery_level", "battery_temperature"
    ),
)
_SNAPSHOT = json_struct(
    "info_autobus",
    gps=_json_number_struct("info_autobus.gps", "latitude", "longitude"),
    num_psg=json_integer("info_autobus.num_psg", "INTEGER"),
)

# Flattens the metrics struct ``m`` into top-level columns.
FLAT_METRICS = """
    m.gps.latitude AS latitude, m.gps.longitude AS longitude, m.speed AS speed, m.tyre_pressure AS tyre_pressure,
    m.engine_status AS engine_status, m.brake_status AS brake_status, m.num_psg AS num_psg,
    m.environmental.temperature AS temperature, m.environmental.humidity AS humidity,
    CASE WHEN m.hybrid IS NOT NULL THEN 'hybrid' WHEN m.electric IS NOT NULL THEN 'electric'
         ELSE 'termic' END AS powertrain,
    if(m.hybrid IS NOT NULL, m.hybrid.battery_temperature, m.electric.battery_temperature) AS battery_temperature,
    if(m.hybrid IS NOT NULL, m.hybrid.battery_level, m.electric.battery_level) AS battery_level,
    CASE WHEN m.hybrid IS NOT NULL THEN m.hybrid.fuel_level
         WHEN m.electric IS NULL THEN m.termic.fuel_level END AS fuel_level,
    m.gps.latitude IS NOT NULL AND m.gps.longitude IS NOT NULL
        AND (m.gps.latitude <> 0 OR m.gps.longitude <> 0) AS is_fix,
    coalesce(m.engine_status IN ('pessimo', 'mediocre'), false) AS engine_fails,
    coalesce(m.brake_status IN ('pessimo', 'mediocre'), false) AS brake_fails
"""


def decoded(table: str) -> str:
    """Build a subquery that adds payload fields, timestamps and the ``usable`` and ``complete`` flags to ``table``."""
    return f"""(
        SELECT *, {FLAT_METRICS},
            {_to_epoch_ms("stamp")} AS event_ms, {_to_timestamp("stamp")} AS event_time, {_to_timestamp("created")} AS created_at,
            license_plate IS NOT NULL AND {_to_epoch_ms("stamp")} IS NOT NULL AS usable,
            license_plate IS NOT NULL AND window_start IS NOT NULL AND window_end IS NOT NULL
                AND avg_tyre_press IS NOT NULL AND count_engine_stat IS NOT NULL AND count_brake_stat IS NOT NULL
                AND alarm_tyre_press IS NOT NULL AND alarm_engine_stat IS NOT NULL
                AND alarm_brake_stat IS NOT NULL AS complete
        FROM (
            SELECT *, {text("license_plate")} AS license_plate, {text("type")} AS type,
                {json_quotable_number("timestamp")} AS stamp, {json_number("created_at")} AS created,
                {_METRICS} AS m, {_SNAPSHOT} AS info_autobus,
                {json_integer("window_start")} AS window_start, {json_integer("window_end")} AS window_end,
                {json_number("avg_tyre_press")} AS avg_tyre_press, {json_number("avg_battery_temp")} AS avg_battery_temp,
                {json_integer("count_engine_stat")} AS count_engine_stat, {json_integer("count_brake_stat")} AS count_brake_stat,
                {flag("alarm_tyre_press")} AS alarm_tyre_press, {flag("alarm_engine_stat")} AS alarm_engine_stat,
                {flag("alarm_brake_stat")} AS alarm_brake_stat, {flag("alarm_battery_temp")} AS alarm_battery_temp
            FROM {with_json_doc(table)}))"""


DECODED_RECORDS = decoded("topic_records")
DECODED_MESSAGES = decoded("inbound_messages")
TELEMETRY = f"(FROM {DECODED_RECORDS} WHERE starts_with(topic, 'fleet.processing.autobus.data.') AND usable)"
DASHBOARD_SUMMARIES = f"(FROM {DECODED_RECORDS} WHERE topic = 'fleet.processing.autobus.dashboard' AND doc IS NOT NULL)"
STORED_SUMMARIES = f"(FROM {DECODED_RECORDS} WHERE topic = 'fleet.processing.autobus.storage' AND complete)"

TELEMETRY_WITH_CLOCK = f"""(
    SELECT *, max(event_ms) OVER (ORDER BY broker_time, record_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock_ms
    FROM {TELEMETRY})"""

SUMMARIES_WITH_FRAME = f"""(
    SELECT *, frame_no < max(frame_no) OVER (PARTITION BY partition_no) AS shown
    FROM (SELECT *, (sum(opens::INTEGER) OVER (PARTITION BY partition_no ORDER BY log_offset))::BIGINT AS frame_no
          FROM (SELECT *, row_number() OVER log = 1 OR window_start IS DISTINCT FROM lag(window_start) OVER log
                          OR window_end IS DISTINCT FROM lag(window_end) OVER log AS opens
                FROM {DASHBOARD_SUMMARIES} WINDOW log AS (PARTITION BY partition_no ORDER BY log_offset))))"""

CONTACTS = f"""(
    FROM (SELECT *, {json_integer("tel")} AS tel, {text("name")} AS name,
                 {text("addr.country")} AS country, {text("addr.city")} AS city
          FROM {with_json_doc("contacts", "info")})
    WHERE tel BETWEEN -9999999999 AND 9999999999)"""
