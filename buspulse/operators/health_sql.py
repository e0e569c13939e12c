"""DuckDB SQL fragments for sliding windows and their alarms, shared by the ``*_sql`` modules."""

from buspulse.operators.history_sql import READINGS


def assign_windows_sql(
    relation: str, size_ms: int = 60000, slide_ms: int = 5000
) -> str:
    """Build SQL that emits each row once per window containing its ``event_ms``, adding ``w_start`` and ``w_end``."""
    return f"""(
        SELECT *, w_start + {size_ms} AS w_end
        FROM (SELECT *, unnest(range(floor(event_ms / {slide_ms})::BIGINT * {slide_ms}, event_ms - {size_ms},
                                     -{slide_ms})) AS w_start
              FROM {relation}))"""


def window_health_sql(
    windowed_relation: str, arrival: str = "(broker_time, record_id)"
) -> str:
    """Build SQL that computes unrounded stats and alarm flags per license plate and window."""
    return f"""(
        SELECT *, coalesce(tyre <= 2.0 + 1e-9, false) AS tyre_alarm, engine >= 12 AS engine_alarm,
            brake >= 15 AS brake_alarm, if(kind = 'termic', NULL, any_battery) AS battery,
            if(kind = 'termic', NULL, coalesce(any_battery >= 45.0 - 1e-9, false)) AS battery_alarm
        FROM (SELECT license_plate, w_start, w_end, arg_max(powertrain, {arrival}) AS kind, count(*) AS records,
                  avg(tyre_pressure) AS tyre, avg(battery_temperature) AS any_battery,
                  count(*) FILTER (engine_fails) AS engine, count(*) FILTER (brake_fails) AS brake
              FROM {windowed_relation} GROUP BY ALL))"""


SUMMARY_COLUMNS = """
    license_plate, kind AS type, w_start AS window_start, w_end AS window_end,
    round(tyre + 1e-10, 4) AS avg_tyre_press, engine AS count_engine_stat, brake AS count_brake_stat,
    tyre_alarm AS alarm_tyre_press, engine_alarm AS alarm_engine_stat, brake_alarm AS alarm_brake_stat,
    round(battery + 1e-10, 4) AS avg_battery_temp, battery_alarm AS alarm_battery_temp
"""

STORED_WINDOWS = window_health_sql(
    assign_windows_sql(
        f"(SELECT *, floor(us / 1000)::BIGINT AS event_ms FROM {READINGS} WHERE license_plate IS NOT NULL)"
    ),
    arrival="reading_id",
)
