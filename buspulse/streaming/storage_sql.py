"""DuckDB SQL equivalents of the final results of the ``storage`` jobs."""

from buspulse.operators.payloads_sql import DECODED_RECORDS, STORED_SUMMARIES

_DOCUMENTS = f"""(
    SELECT *,
        replace(topic, '.', '_') || if(contains(topic, 'processing') AND type <> '', '_' || type, '') AS collection
    FROM (SELECT *, CASE WHEN type IS NULL THEN 'telemetry' WHEN type IN ('enginelight', 'panicbutton') THEN 'alarm'
                         ELSE 'processing' END AS kind
          FROM {DECODED_RECORDS})
    WHERE CASE kind WHEN 'telemetry' THEN usable WHEN 'processing' THEN complete
                    ELSE event_ms IS NOT NULL AND created_at IS NOT NULL END)"""

STORED_DOCUMENTS_SQL = f"""
SELECT record_id, collection, kind, if(kind = 'processing', epoch_ms(window_end), event_time) AS doc_time,
    doc_time::DATE AS doc_date, if(kind = 'alarm', type, license_plate) AS meta_value
FROM {_DOCUMENTS}
WHERE starts_with(topic, 'fleet.telemetry.autobus.') OR starts_with(topic, 'fleet.alarm.autobus.')
    OR topic = 'fleet.processing.autobus.storage'
"""

TELEMETRY_DOCUMENTS_SQL = f"""
SELECT record_id, collection, event_time AS "timestamp", {{'license_plate': license_plate}} AS metadata,
    m AS collected_metrics
FROM {_DOCUMENTS} WHERE starts_with(topic, 'fleet.telemetry.autobus.') AND kind = 'telemetry'
"""

ALARM_DOCUMENTS_SQL = f"""
SELECT record_id, collection, event_time AS "timestamp", {{'type': type}} AS metadata,
    license_plate, info_autobus, created_at
FROM {_DOCUMENTS} WHERE starts_with(topic, 'fleet.alarm.autobus.') AND kind = 'alarm'
"""

WINDOW_DOCUMENTS_SQL = f"""
SELECT record_id, collection, epoch_ms(window_end) AS "timestamp", {{'license_plate': license_plate}} AS metadata,
    {{'start': epoch_ms(window_start), 'end': epoch_ms(window_end)}} AS "window",
    {{'avg': avg_tyre_press, 'alarm': alarm_tyre_press}} AS tyre_pressure,
    {{'count': count_engine_stat, 'alarm': alarm_engine_stat}} AS engine_status,
    {{'count': count_brake_stat, 'alarm': alarm_brake_stat}} AS brake_status,
    if(type IN ('hybrid', 'electric'), {{'avg': avg_battery_temp, 'alarm': alarm_battery_temp}}, NULL)
        AS battery_temperature
FROM {_DOCUMENTS} WHERE topic = 'fleet.processing.autobus.storage' AND kind = 'processing'
"""

CURRENT_WINDOWS_SQL = f"""
SELECT license_plate, type, window_start, window_end, avg_tyre_press, count_engine_stat, count_brake_stat,
    alarm_tyre_press, alarm_engine_stat, alarm_brake_stat, avg_battery_temp, alarm_battery_temp, record_id,
    count(*) OVER (PARTITION BY license_plate, window_start) AS versions
FROM {STORED_SUMMARIES}
QUALIFY row_number() OVER (PARTITION BY license_plate, window_start ORDER BY broker_time DESC, record_id DESC) = 1
"""
