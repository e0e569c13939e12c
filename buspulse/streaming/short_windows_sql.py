"""DuckDB SQL equivalents of the final results of ``short_windows``."""

from buspulse.operators.health_sql import assign_windows_sql
from buspulse.operators.payloads_sql import TELEMETRY_WITH_CLOCK, TELEMETRY

_WINDOWED = assign_windows_sql(TELEMETRY, size_ms=10000, slide_ms=1000)

_THRESHOLD_PREDICATE = """CASE feed WHEN 'speed' THEN measure >= 15 - 1e-9 WHEN 'tyre' THEN measure <= 1.5 + 1e-9
                       WHEN 'battery' THEN measure >= 45 - 1e-9 ELSE measure >= 5 END"""

SHORT_WINDOW_FILTERS_SQL = f"""
SELECT license_plate, w_start AS window_start, w_end AS window_end, feed, measure
FROM (SELECT *, unnest(['speed', 'tyre', 'engine', 'brake', 'battery']) AS feed, unnest(measures) AS measure
      FROM (SELECT license_plate, w_start, w_end, [
                avg(speed), avg(tyre_pressure),
                count(*) FILTER (engine_status IN ('pessimo', 'mediocre', 'cattivo')),
                count(*) FILTER (brake_status IN ('pessimo', 'mediocre', 'cattivo')),
                if(arg_max(powertrain, (broker_time, record_id)) = 'termic', NULL,
                   list_avg(list(m.hybrid.battery_temperature) || list(m.electric.battery_temperature)))] AS measures
            FROM {_WINDOWED} GROUP BY ALL))
WHERE {_THRESHOLD_PREDICATE}
"""

SPEED_WINDOWS_SQL = f"""
SELECT license_plate, w_start AS window_start, w_end AS window_end, avg(speed) AS avg_speed
FROM {_WINDOWED} GROUP BY ALL HAVING avg(speed) >= 15 - 1e-9
"""

DUE_SHORT_WINDOW_FEEDS_SQL = f"""
WITH accepted AS (
    SELECT *, coalesce(clock_ms, 0) >= w_end + 10000 AS is_late
    FROM {assign_windows_sql(TELEMETRY_WITH_CLOCK, size_ms=10000, slide_ms=1000)} WHERE coalesce(clock_ms, 0) < w_end + 40000),
states AS (
    SELECT license_plate, w_start, w_end, record_id, is_late, lead(is_late, 1, true) OVER w AS next_is_late,
        count(*) OVER w AS records, [
            avg(speed) OVER w, avg(tyre_pressure) OVER w,
            count(*) FILTER (engine_status IN ('pessimo', 'mediocre', 'cattivo')) OVER w,
            count(*) FILTER (brake_status IN ('pessimo', 'mediocre', 'cattivo')) OVER w,
            if(powertrain = 'termic', NULL, list_avg(
                list(m.hybrid.battery_temperature) OVER w || list(m.electric.battery_temperature) OVER w))] AS measures
    FROM accepted WINDOW w AS (PARTITION BY license_plate, w_start ORDER BY broker_time, record_id)),
firings AS (
    SELECT *, row_number() OVER (PARTITION BY license_plate, w_start ORDER BY records) AS firing_no FROM states
    WHERE is_late OR next_is_late AND w_end + 10000 <= (SELECT max(event_ms) FROM {TELEMETRY}))
FROM (SELECT license_plate, w_start AS window_start, w_end AS window_end, firing_no,
          unnest(['speed', 'tyre', 'engine', 'brake', 'battery']) AS feed,
          if(is_late, record_id, NULL) AS late_record_id, unnest(measures) AS measure
      FROM firings)
WHERE {_THRESHOLD_PREDICATE}
"""
