"""DuckDB reference queries for the final results of the ``dashboard`` jobs."""

from buspulse.operators.payloads_sql import DASHBOARD_SUMMARIES, SUMMARIES_WITH_FRAME


def _format_local_time(epoch_ms: str) -> str:
    local_time = f"timezone('Europe/Rome', timezone('UTC', epoch_ms({epoch_ms})))"
    formatted_time = (
        f"replace(strftime({local_time}, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '')"
    )
    return f"{formatted_time} || '+0' || date_diff('hour', epoch_ms({epoch_ms}), {local_time}) || ':00'"


def _format_alarm(flag: str) -> str:
    return f"CASE {flag} WHEN true THEN '!!! ALLARME !!!' WHEN false THEN 'Falso' END"


_CELLS = {
    "plate_text": "license_plate",
    "start_text": _format_local_time("window_start"),
    "end_text": _format_local_time("window_end"),
    "tyre_text": "avg_tyre_press::VARCHAR || ' bar'",
    "engine_text": "count_engine_stat::VARCHAR",
    "brake_text": "count_brake_stat::VARCHAR",
    "battery_text": "avg_battery_temp::VARCHAR || ' °C'",
    "tyre_alarm": _format_alarm("alarm_tyre_press"),
    "engine_alarm": _format_alarm("alarm_engine_stat"),
    "brake_alarm": _format_alarm("alarm_brake_stat"),
    "battery_alarm": _format_alarm("alarm_battery_temp"),
}

LIVE_DASHBOARD_SQL = f"""
SELECT record_id, partition_no, frame_no,
    {", ".join(f"coalesce(if(complete, {cell}, NULL), '') AS {name}" for name, cell in _CELLS.items())}
FROM {SUMMARIES_WITH_FRAME} WHERE shown
"""

FLEET_WIDE_DASHBOARD_SQL = f"""
WITH winners AS (
    FROM {DASHBOARD_SUMMARIES} WHERE complete
    QUALIFY window_end < max(window_end) OVER () AND row_number() OVER (
        PARTITION BY window_start, window_end, license_plate ORDER BY broker_time DESC, record_id DESC) = 1)
SELECT record_id, window_start, window_end,
    {", ".join(f"coalesce({cell}, '') AS {name}" for name, cell in _CELLS.items())},
    count(*) OVER frame AS frame_buses,
    count(*) FILTER (alarm_tyre_press OR alarm_engine_stat OR alarm_brake_stat OR alarm_battery_temp) OVER frame
        AS frame_alarmed,
    rank() OVER (ORDER BY window_end DESC, window_start DESC) = 1 AS is_current
FROM winners WINDOW frame AS (PARTITION BY window_start, window_end)
"""

_UNPIVOT_ALARMS = """unnest(['tyre', 'engine', 'brake', 'battery']) AS alarm,
    unnest([alarm_tyre_press, alarm_engine_stat, alarm_brake_stat, coalesce(alarm_battery_temp, false)]) AS raised"""

ALARM_FEEDS_SQL = f"""
SELECT record_id, alarm, license_plate, window_start, window_end, measure
FROM (SELECT *, {_UNPIVOT_ALARMS},
             unnest([avg_tyre_press, count_engine_stat, count_brake_stat, avg_battery_temp]) AS measure
      FROM {DASHBOARD_SUMMARIES})
WHERE raised
"""

ALARM_TRANSITIONS_SQL = f"""
WITH fresh AS (
    FROM {DASHBOARD_SUMMARIES} WHERE complete
    QUALIFY coalesce(window_end > max(window_end) OVER (PARTITION BY license_plate ORDER BY broker_time, record_id
                                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true))
SELECT record_id, alarm, license_plate, window_end, if(raised, 'raised', 'cleared') AS transition
FROM (SELECT *, {_UNPIVOT_ALARMS} FROM fresh)
QUALIFY raised <> lag(raised, 1, false) OVER (PARTITION BY license_plate, alarm ORDER BY window_end)
"""
