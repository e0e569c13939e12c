"""DuckDB SQL equivalents of the ``trips`` queries."""

from buspulse.operators.history_sql import (
    DISTINCT_READINGS,
    LOCAL_TIME,
    TRIP_READINGS,
    metres,
)

VEHICLE_TRIPS_SQL = f"""
SELECT license_plate, min(reading_time) AS trip_start, max(reading_time) AS trip_end, count(*) AS records,
    coalesce(sum(step_m) FILTER (is_fix), 0) / 1000 AS distance_km,
    avg(speed) AS avg_speed, max(speed) AS max_speed, max(num_psg) AS max_num_psg
FROM (SELECT *, {metres("lag(latitude) OVER w", "lag(longitude) OVER w", "latitude", "longitude")} AS step_m
      FROM {TRIP_READINGS} WINDOW w AS (PARTITION BY license_plate, run, is_fix ORDER BY us))
GROUP BY license_plate, run
"""

DAILY_VEHICLE_USAGE_SQL = f"""
SELECT license_plate, {LOCAL_TIME}::DATE AS service_date, sum(lasts) AS service_seconds,
    coalesce(sum(lasts) FILTER (speed = 0), 0) AS standing_seconds,
    coalesce(sum(speed * lasts / 3600) FILTER (speed BETWEEN 0 AND 100), 0) AS distance_km,
    coalesce(sum(num_psg * speed * lasts / 3600) FILTER (speed BETWEEN 0 AND 100 AND num_psg BETWEEN 0 AND 75), 0)
        AS passenger_km
FROM (SELECT *, (lead(us) OVER (PARTITION BY license_plate ORDER BY us) - us) / 1e6 AS gap,
             if(gap <= 120, gap, 0) AS lasts
      FROM {DISTINCT_READINGS})
GROUP BY ALL
"""

PASSENGER_CHANGE_CADENCE_SQL = f"""
SELECT reading_id, license_plate, psg_change,
    place - lag(place, 1, 1) OVER (PARTITION BY license_plate, run ORDER BY us) AS readings_since,
    readings_since % 24 = 0 AS on_cadence
FROM (SELECT *, row_number() OVER w AS place, num_psg::BIGINT - lag(num_psg IGNORE NULLS) OVER w AS psg_change
      FROM {TRIP_READINGS} WINDOW w AS (PARTITION BY license_plate, run ORDER BY us))
WHERE psg_change <> 0
"""


def _interpolate(column: str) -> str:
    sample = f"if({column} IS NULL, NULL, {{'us': us, 'value': {column}}}) IGNORE NULLS"
    before = f"(last_value({sample}) OVER behind)"
    after = f"(first_value({sample}) OVER ahead)"
    slope = f"({after}.value - {before}.value) / ({after}.us - {before}.us)"
    return f"if({before}.us = us, {before}.value, {before}.value + {slope} * (us - {before}.us)) AS {column}"


TELEMETRY_RESAMPLE_SQL = f"""
WITH reports AS (SELECT license_plate, run, us, speed, tyre_pressure, num_psg, false AS on_grid FROM {TRIP_READINGS}),
grid AS (
    SELECT license_plate, run, unnest(range(ceil(first_us / 5e6)::BIGINT * 5000000, last_us + 1, 5000000)) AS us,
        true AS on_grid
    FROM (SELECT license_plate, run, min(us) AS first_us, max(us) AS last_us FROM reports GROUP BY ALL))
SELECT license_plate, make_timestamp(us) AS grid_time, {_interpolate("speed")}, {_interpolate("tyre_pressure")},
    last_value(num_psg IGNORE NULLS) OVER behind AS num_psg
FROM (FROM reports UNION ALL BY NAME FROM grid)
WINDOW behind AS (PARTITION BY license_plate, run ORDER BY us, on_grid),
    ahead AS (PARTITION BY license_plate, run ORDER BY us, on_grid ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
QUALIFY on_grid
"""
