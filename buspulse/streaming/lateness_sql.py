"""DuckDB SQL equivalents of the final results of ``lateness``."""

from buspulse.operators.health_sql import (
    SUMMARY_COLUMNS,
    window_health_sql,
    assign_windows_sql,
)
from buspulse.operators.payloads_sql import TELEMETRY_WITH_CLOCK, TELEMETRY

_ACCEPTED = f"(FROM {assign_windows_sql(TELEMETRY_WITH_CLOCK)} WHERE coalesce(clock_ms, 0) < w_end + 105000)"

LATE_AWARE_WINDOWS_SQL = f"SELECT {SUMMARY_COLUMNS} FROM {window_health_sql(_ACCEPTED)}"

DUE_WINDOW_ALARMS_SQL = f"{LATE_AWARE_WINDOWS_SQL} WHERE w_end + 15000 <= (SELECT max(event_ms) FROM {TELEMETRY})"

WINDOW_FIRINGS_SQL = f"""
SELECT license_plate, w_start AS window_start,
    row_number() OVER (PARTITION BY license_plate, w_start ORDER BY records) AS firing_no,
    if(is_late, record_id, NULL) AS late_record_id, records, tyre AS avg_tyre_press,
    engine AS count_engine_stat, brake AS count_brake_stat
FROM (SELECT license_plate, w_start, w_end, record_id, is_late, lead(is_late, 1, true) OVER w AS next_is_late,
             count(*) OVER w AS records, avg(tyre_pressure) OVER w AS tyre,
             count(*) FILTER (engine_fails) OVER w AS engine, count(*) FILTER (brake_fails) OVER w AS brake
      FROM (SELECT *, coalesce(clock_ms, 0) >= w_end + 15000 AS is_late FROM {_ACCEPTED})
      WINDOW w AS (PARTITION BY license_plate, w_start ORDER BY broker_time, record_id))
WHERE is_late OR next_is_late AND w_end + 15000 <= (SELECT max(event_ms) FROM {TELEMETRY})
"""
