"""DuckDB SQL equivalents of the ``condition`` plans."""

from buspulse.operators.history_sql import (
    AFTER_PAUSE,
    DISTINCT_READINGS,
    LOCAL_TIME,
    STATUSES,
    with_runs,
)

FLEET_HEALTH_ROLLUP_SQL = f"""
SELECT coalesce(kind, 'all') AS powertrain, coalesce(local_day, 'all') AS service_date, count(*) AS records,
    count(DISTINCT license_plate) AS buses, avg(tyre_pressure) AS avg_tyre_pressure,
    count(*) FILTER (engine_fails) AS failing_engine, count(*) FILTER (brake_fails) AS failing_brake,
    count(DISTINCT license_plate) FILTER (engine_fails OR brake_fails) AS failing_buses
FROM (SELECT *, powertrain AS kind, strftime({LOCAL_TIME}, '%Y-%m-%d') AS local_day FROM {DISTINCT_READINGS})
GROUP BY CUBE (kind, local_day) HAVING count(*) > 0
"""

_KNOWN_STATUSES = f"(FROM {STATUSES} WHERE level IS NOT NULL)"

STATUS_HISTORY_SQL = f"""
SELECT license_plate, component, min(reading_time) AS valid_from,
    lead(min(reading_time)) OVER (PARTITION BY license_plate, component ORDER BY run) AS valid_to,
    status, count(*) AS records
FROM {with_runs(_KNOWN_STATUSES, "license_plate, component", "status <> lag(status) OVER w")}
GROUP BY license_plate, component, run, status
"""

_PRESSURES = f"(FROM {DISTINCT_READINGS} WHERE tyre_pressure BETWEEN 1.0 AND 4.5)"

TYRE_LEAK_TREND_SQL = f"""
SELECT license_plate, min(reading_time) AS trip_start, count(*) AS records,
    regr_slope(tyre_pressure, elapsed) AS bar_per_hour,
    regr_intercept(tyre_pressure, elapsed) + bar_per_hour * max(elapsed) AS end_pressure,
    if(end_pressure <= 2, 0, (2 - end_pressure) / bar_per_hour) AS hours_to_alarm
FROM (SELECT *, (us - min(us) OVER (PARTITION BY license_plate, run)) / 3.6e9 AS elapsed
      FROM {with_runs(_PRESSURES, "license_plate", AFTER_PAUSE)})
GROUP BY license_plate, run HAVING count(*) >= 12 AND max(us) - min(us) >= 300000000 AND bar_per_hour < -0.5
"""
