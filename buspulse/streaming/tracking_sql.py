"""DuckDB SQL equivalents of the final results of the ``tracking`` jobs."""

from buspulse.operators.payloads_sql import DECODED_RECORDS, TELEMETRY

_LATEST_RECORD_PREDICATE = "row_number() OVER (PARTITION BY license_plate ORDER BY event_ms DESC, record_id DESC) = 1"

VEHICLE_LATEST_STATE_SQL = f"""
WITH telemetry AS MATERIALIZED {TELEMETRY}
FROM (SELECT license_plate, record_id, event_ms, speed, tyre_pressure, engine_status, brake_status, num_psg
      FROM telemetry QUALIFY {_LATEST_RECORD_PREDICATE})
LEFT JOIN (SELECT license_plate, latitude, longitude, event_ms AS position_ms
           FROM telemetry WHERE is_fix QUALIFY {_LATEST_RECORD_PREDICATE}) USING (license_plate)
"""

FLEET_MINUTE_BOARD_SQL = f"""
SELECT epoch_ms(event_ms // 60000 * 60000) AS minute_start, powertrain, count(*) AS buses,
    count(*) FILTER (speed > 0) AS moving,
    coalesce(sum(num_psg) FILTER (num_psg BETWEEN 0 AND 75), 0)::BIGINT AS passengers,
    count(*) FILTER (engine_fails OR brake_fails) AS failing
FROM (FROM {TELEMETRY}
      QUALIFY row_number() OVER (PARTITION BY license_plate, event_ms // 60000
                                 ORDER BY event_ms DESC, record_id DESC) = 1)
GROUP BY ALL
"""

SILENT_VEHICLE_ALERTS_SQL = f"""
SELECT license_plate, event_ms AS last_heard_ms,
    lead(event_ms) OVER (PARTITION BY license_plate ORDER BY event_ms) AS resumed_ms
FROM (SELECT DISTINCT license_plate, event_ms FROM {TELEMETRY})
QUALIFY coalesce(resumed_ms, max(event_ms) OVER ()) - event_ms > 120000
"""

CRITICAL_EVENT_CONTEXT_SQL = f"""
WITH usable_records AS MATERIALIZED (FROM {DECODED_RECORDS} WHERE usable)
SELECT e.record_id, e.license_plate, e.event_ms, e.type AS event_type, count(t.record_id) AS records,
    max(t.speed) AS max_speed, min(t.tyre_pressure) AS min_tyre_pressure,
    count(*) FILTER (t.engine_fails) AS failing_engine
FROM (FROM usable_records WHERE starts_with(topic, 'fleet.alarm.autobus.')) e
LEFT JOIN (FROM usable_records WHERE starts_with(topic, 'fleet.telemetry.autobus.')) t
    ON t.license_plate = e.license_plate AND t.event_ms BETWEEN e.event_ms - 60000 AND e.event_ms
GROUP BY ALL
"""
