"""DuckDB reference query for ``bunching``."""

from buspulse.operators.history_sql import GPS_FIXES, metres, with_runs

_RUNS = with_runs("together", "plate_a, plate_b", "us - lag(us) OVER w > 10000000")

BUS_BUNCHING_SQL = f"""
WITH positions AS (
    SELECT license_plate, (us + 9999999) // 10000000 * 10000000 AS tick, latitude, longitude FROM {GPS_FIXES}
    QUALIFY row_number() OVER (PARTITION BY license_plate, tick ORDER BY us DESC) = 1),
together AS (
    SELECT a.license_plate AS plate_a, b.license_plate AS plate_b, a.tick AS us,
        a.latitude AS y_a, a.longitude AS x_a, b.latitude AS y_b, b.longitude AS x_b,
        {metres("a.latitude", "a.longitude", "b.latitude", "b.longitude")} AS gap
    FROM positions a JOIN positions b ON a.tick = b.tick AND a.license_plate < b.license_plate WHERE gap <= 200)
SELECT plate_a, plate_b, make_timestamp(min(us)) AS run_start, make_timestamp(max(us)) AS run_end, avg(gap) AS avg_gap_m
FROM (SELECT *, {metres("first(y_a) OVER r", "first(x_a) OVER r", "y_a", "x_a")} AS travel_a,
             {metres("first(y_b) OVER r", "first(x_b) OVER r", "y_b", "x_b")} AS travel_b
      FROM {_RUNS} WINDOW r AS (PARTITION BY plate_a, plate_b, run ORDER BY us))
GROUP BY plate_a, plate_b, run HAVING max(us) - min(us) >= 120000000 AND max(travel_a) > 200 AND max(travel_b) > 200
"""
