"""DuckDB reference queries for ``archive``."""

from buspulse.operators.history_sql import DISTINCT_READINGS, READINGS
from buspulse.operators.payloads_sql import DECODED_RECORDS

ARCHIVE_MERGE_SQL = f"""
SELECT * EXCLUDE (arrival)
FROM (SELECT license_plate, reading_time, 'archive' AS origin, reading_id AS source_id,
             speed, tyre_pressure, engine_status, NULL AS arrival
      FROM {DISTINCT_READINGS}
      UNION ALL
      SELECT license_plate, event_time, 'log', record_id, speed, tyre_pressure, engine_status, broker_time
      FROM {DECODED_RECORDS} WHERE starts_with(topic, 'fleet.telemetry.autobus.') AND usable)
QUALIFY row_number() OVER (PARTITION BY license_plate, reading_time ORDER BY origin, arrival, source_id) = 1
"""

MINUTE_ROLLUP_SQL = f"""
SELECT license_plate, date_trunc('minute', reading_time) AS minute_start, count(*) AS records,
    avg(speed) AS avg_speed, max(speed) AS max_speed, min(tyre_pressure) AS min_tyre_pressure,
    arg_max(num_psg, (us, reading_id)) FILTER (num_psg IS NOT NULL) AS last_num_psg
FROM {READINGS} WHERE license_plate IS NOT NULL GROUP BY ALL
"""
