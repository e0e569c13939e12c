"""DuckDB SQL equivalents of the ``quality`` plans."""

from buspulse.functions.metrics import NUMERIC_METRICS
from buspulse.operators.history_sql import (
    AFTER_PAUSE,
    DISTINCT_READINGS,
    READINGS,
    STATUS_SCALE_SQL,
    STATUS_TRANSITIONS,
    with_runs,
)

_UNPIVOT_NUMERIC_METRICS = f"""unnest({NUMERIC_METRICS}) AS metric,
    unnest([{", ".join(f"m.{path}::DOUBLE" for path in NUMERIC_METRICS)}]) AS value"""

RANGE_CHECK_SQL = f"""
SELECT reading_id, metric, license_plate, if(value < low_limit, 'low', 'high') AS problem,
    value AS bad_number, NULL::VARCHAR AS bad_text
FROM (SELECT reading_id, license_plate, {_UNPIVOT_NUMERIC_METRICS} FROM {READINGS}) JOIN metric_limits USING (metric)
WHERE value < low_limit OR value > high_limit
UNION ALL
SELECT reading_id, metric, license_plate, 'unknown', NULL, status
FROM (SELECT reading_id, license_plate, unnest(['engine_status', 'brake_status']) AS metric,
             unnest([engine_status, brake_status]) AS status FROM {READINGS})
WHERE NOT list_contains({STATUS_SCALE_SQL}, status)
"""

DRIFT_CHECK_SQL = f"""
SELECT reading_id, metric, license_plate, reading_time, lag(value) OVER w AS value_before, value AS value_after
FROM (SELECT reading_id, license_plate, reading_time, us, {_UNPIVOT_NUMERIC_METRICS} FROM {DISTINCT_READINGS})
JOIN metric_limits USING (metric)
WINDOW w AS (PARTITION BY license_plate, metric ORDER BY us)
QUALIFY us - lag(us) OVER w <= 120000000 AND abs(value - value_before) > max_step + 1e-9
"""

STATUS_STEP_CHECK_SQL = f"""
SELECT reading_id, component, license_plate, status_before, status AS status_after,
    level_change::INTEGER AS level_change
FROM {STATUS_TRANSITIONS} WHERE abs(level_change) > 1
"""

_SENSOR_VALUES = f"""(
    FROM (SELECT license_plate, us, reading_time,
                 unnest(['tyre_pressure', 'temperature', 'humidity', 'battery_temperature']) AS metric,
                 unnest([tyre_pressure, temperature, humidity, battery_temperature]) AS value
          FROM {DISTINCT_READINGS})
    WHERE value IS NOT NULL)"""

STUCK_SENSORS_SQL = f"""
SELECT license_plate, metric, min(reading_time) AS stuck_from, max(reading_time) AS stuck_until,
    count(*) AS records, min(value) AS stuck_value
FROM {with_runs(_SENSOR_VALUES, "license_plate, metric", f"{AFTER_PAUSE} OR value <> lag(value) OVER w")}
GROUP BY license_plate, metric, run
HAVING count(*) >= 12 AND max(us) - min(us) >= 60000000
"""

SENSOR_COMPLETENESS_SQL = f"""
SELECT license_plate, reading_time::DATE AS reading_date, count(*) AS records, count(*) - count(DISTINCT us) AS repeats,
    count(*) FILTER (us < newest) AS out_of_order, count(*) FILTER (NOT is_fix) AS no_fix,
    count(*) - count(speed) AS no_speed, count(*) - count(tyre_pressure) AS no_tyre_pressure,
    count(*) FILTER (engine_status IS NULL OR brake_status IS NULL) AS no_status
FROM (SELECT *, max(us) OVER (PARTITION BY license_plate ORDER BY reading_id) AS newest
      FROM {READINGS} WHERE license_plate IS NOT NULL)
GROUP BY ALL
"""
