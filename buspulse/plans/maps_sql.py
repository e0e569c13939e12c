"""DuckDB SQL equivalents of the ``maps`` plans."""

from buspulse.operators.history_sql import GPS_FIXES, READINGS

AREA_CONDITIONS_MAP_SQL = f"""
SELECT cell_y, cell_x, hour_start, count(*) AS buses,
    avg(own_speed) AS avg_speed, avg(own_temperature) AS avg_temperature, avg(own_humidity) AS avg_humidity
FROM (SELECT floor(latitude * 100)::BIGINT AS cell_y, floor(longitude * 100)::BIGINT AS cell_x,
             date_trunc('hour', reading_time) AS hour_start, license_plate,
             avg(speed) FILTER (speed BETWEEN 0 AND 100) AS own_speed,
             avg(temperature) FILTER (temperature BETWEEN -5 AND 30) AS own_temperature,
             avg(humidity) FILTER (humidity BETWEEN 0 AND 100) AS own_humidity
      FROM {GPS_FIXES} GROUP BY ALL)
GROUP BY ALL
"""

SLOW_ZONES_SQL = f"""
WITH RECURSIVE slow AS (
    SELECT floor(latitude * 1000)::BIGINT AS cell_y, floor(longitude * 1000)::BIGINT AS cell_x, avg(speed) AS avg_speed
    FROM {READINGS} WHERE is_fix AND speed BETWEEN 0 AND 100 GROUP BY ALL HAVING avg(speed) < 15 - 1e-9),
reach AS (
    SELECT cell_y, cell_x, avg_speed, cell_y AS y, cell_x AS x FROM slow
    UNION
    SELECT reach.cell_y, reach.cell_x, reach.avg_speed, slow.cell_y, slow.cell_x
    FROM reach JOIN slow ON slow.cell_y BETWEEN y - 1 AND y + 1 AND slow.cell_x BETWEEN x - 1 AND x + 1)
SELECT cell_y, cell_x, avg_speed, min([y, x])[1] AS zone_y, min([y, x])[2] AS zone_x, count(*) AS zone_cells
FROM reach GROUP BY ALL
"""
