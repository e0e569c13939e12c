"""DuckDB SQL equivalents of the ``tracks`` queries."""

from buspulse.operators.history_sql import GPS_FIXES, with_runs

DIRECTION_REVERSALS_SQL = f"""
SELECT reading_id, axis, license_plate, reading_time,
    if(axis = 'latitude', if(change > 0, 'NORD', 'SUD'), if(change > 0, 'EST', 'OVEST')) AS direction
FROM (SELECT *, value - lag(value) OVER w AS change, us - lag(us) OVER w AS gap
      FROM (SELECT *, unnest(['latitude', 'longitude']) AS axis, unnest([latitude, longitude]) AS value FROM {GPS_FIXES})
      WINDOW w AS (PARTITION BY license_plate, axis ORDER BY us))
WHERE change <> 0 AND gap <= 120000000
QUALIFY sign(change) <> lag(sign(change)) OVER (PARTITION BY license_plate, axis ORDER BY us)
"""

_FIXES_WITH_AREA_FLAG = f"""(
    SELECT *, latitude BETWEEN 44.49321 AND 44.83591 AND longitude BETWEEN 11.27662 AND 11.61932 AS inside
    FROM {GPS_FIXES})"""

SERVICE_AREA_EXITS_SQL = f"""
SELECT license_plate, min(reading_time) AS left_at, max(reading_time) AS last_outside_at,
    lead(min(reading_time)) OVER (PARTITION BY license_plate ORDER BY run) AS returned_at, count(*) AS fixes
FROM {with_runs(_FIXES_WITH_AREA_FLAG, "license_plate", "inside <> lag(inside) OVER w")}
GROUP BY license_plate, run, inside QUALIFY NOT inside
"""
