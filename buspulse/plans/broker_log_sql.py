"""DuckDB reference queries for ``broker_log``."""

from buspulse.operators.payloads_sql import SUMMARIES_WITH_FRAME, DECODED_RECORDS

TELEMETRY_PARSE_SQL = f"""
SELECT record_id, license_plate, coalesce(event_ms, 0) AS event_ms, event_ms IS NULL AS time_missing, powertrain,
    latitude, longitude, speed, tyre_pressure, engine_status, brake_status, num_psg,
    battery_temperature, battery_level, fuel_level
FROM {DECODED_RECORDS} WHERE starts_with(topic, 'fleet.processing.autobus.data.') AND doc IS NOT NULL
"""

PAYLOAD_QUARANTINE_SQL = f"""
SELECT record_id, topic, partition_no, log_offset,
    CASE WHEN doc IS NULL THEN 'corrupt' WHEN license_plate IS NULL THEN 'no_plate'
         WHEN topic IN ('fleet.processing.autobus.dashboard', 'fleet.processing.autobus.storage')
             THEN if(complete, NULL, 'incomplete')
         WHEN event_ms IS NULL THEN 'no_time' END AS reason,
    payload
FROM {DECODED_RECORDS} WHERE starts_with(topic, 'fleet.') AND reason IS NOT NULL
"""

TOPIC_COPY_CHECK_SQL = """
SELECT if(is_summary, 'summary', 'telemetry') AS kind, sha256(payload) AS payload_sha256,
    min(record_id) AS first_record_id, count(*) FILTER (is_stored) AS stored_copies,
    count(*) FILTER (NOT is_stored) AS live_copies
FROM (SELECT *, topic IN ('fleet.processing.autobus.storage', 'fleet.processing.autobus.dashboard') AS is_summary,
             topic = 'fleet.processing.autobus.storage' OR starts_with(topic, 'fleet.telemetry.autobus.') AS is_stored
      FROM topic_records)
WHERE is_summary OR is_stored OR starts_with(topic, 'fleet.processing.autobus.data.')
GROUP BY is_summary, payload HAVING stored_copies <> live_copies
"""

IDLE_PARTITIONS_SQL = """
SELECT topic, partition_no, log_offset AS resume_offset, make_timestamp(lag(us) OVER w) AS idle_from,
    make_timestamp(us) AS idle_until, (us - lag(us) OVER w) / 1e6 AS idle_seconds
FROM (SELECT *, epoch_us(broker_time) AS us FROM topic_records)
WHERE starts_with(topic, 'fleet.processing.autobus.data.')
WINDOW w AS (PARTITION BY topic, partition_no ORDER BY log_offset) QUALIFY idle_seconds > 120
"""

DASHBOARD_FRAME_RUNS_SQL = f"""
SELECT partition_no, frame_no, window_start, window_end, min(log_offset) AS first_offset, count(*) AS records,
    count(DISTINCT license_plate) AS plates, shown,
    coalesce(window_end < max(window_end) OVER (PARTITION BY partition_no ORDER BY frame_no), false) AS goes_back
FROM {SUMMARIES_WITH_FRAME} GROUP BY partition_no, frame_no, window_start, window_end, shown
"""
