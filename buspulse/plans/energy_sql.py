"""DuckDB SQL equivalents of the ``energy`` plans."""

from buspulse.operators.history_sql import DISTINCT_READINGS, READINGS, metres

_LEVELS = f"""(
    FROM (SELECT *, if(powertrain = 'electric', battery_level, fuel_level) AS level,
                 CASE powertrain WHEN 'termic' THEN 480 WHEN 'hybrid' THEN 400 ELSE 100 END AS brim
          FROM {DISTINCT_READINGS})
    WHERE level BETWEEN 0 AND brim)"""

REFILL_DETECTION_SQL = f"""
SELECT reading_id, license_plate, reading_time, powertrain,
    lag(level) OVER (PARTITION BY license_plate, powertrain ORDER BY us) AS level_before, brim - level_before AS amount
FROM {_LEVELS} QUALIFY level = brim AND level_before < brim
"""

FUEL_CONSUMPTION_CHECK_SQL = f"""
SELECT reading_id, license_plate, powertrain,
    round(if(powertrain = 'hybrid', 400, 480) - fuel_level, 2) AS derived_litres,
    if(powertrain = 'hybrid', m.hybrid.fuel_consumption, m.termic.fuel_consumption) AS reported_litres,
    abs(derived_litres - reported_litres) < 0.005 AS agrees
FROM {READINGS} WHERE fuel_level IS NOT NULL
"""

ENERGY_EFFICIENCY_SQL = f"""
SELECT license_plate, powertrain, sum(fall) AS used, sum(step_m) / 1000 AS distance_km,
    100 * used / nullif(distance_km, 0) AS used_per_100km
FROM (SELECT license_plate, powertrain, lag(level) OVER w - level AS fall, us - lag(us) OVER w AS gap,
             {metres("lag(latitude) OVER w", "lag(longitude) OVER w", "latitude", "longitude")} AS step_m
      FROM {_LEVELS} WHERE is_fix WINDOW w AS (PARTITION BY license_plate, powertrain ORDER BY us))
WHERE fall >= 0 AND gap <= 120000000 GROUP BY 1, 2
"""
