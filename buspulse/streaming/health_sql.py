"""DuckDB reference queries for the final results of the ``health`` jobs."""

from buspulse.operators.health_sql import (
    SUMMARY_COLUMNS,
    window_health_sql,
    assign_windows_sql,
)
from buspulse.operators.payloads_sql import TELEMETRY

WINDOW_ALARMS_SQL = (
    f"SELECT {SUMMARY_COLUMNS} FROM {window_health_sql(assign_windows_sql(TELEMETRY))}"
)

CLOSED_WINDOWS_SQL = f"""
WITH telemetry AS MATERIALIZED {TELEMETRY}
SELECT license_plate, w_start AS window_start, w_end AS window_end, records, tyre AS avg_tyre_press,
    any_battery AS avg_battery_temp, engine AS count_engine_stat, brake AS count_brake_stat
FROM {window_health_sql(assign_windows_sql("telemetry"))} WHERE w_end + 105000 <= (SELECT max(event_ms) FROM telemetry)
"""
