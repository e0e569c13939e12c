"""DuckDB SQL equivalents of the ``occupancy`` plans."""

from buspulse.operators.history_sql import LOCAL_TIME, READINGS

OCCUPANCY_BY_HOUR_SQL = f"""
SELECT isodow({LOCAL_TIME})::INTEGER AS weekday, hour({LOCAL_TIME})::INTEGER AS local_hour, count(*) AS bus_minutes,
    avg(aboard) AS avg_load, list_sort(list(aboard))[(count(*) * 9 + 9) // 10] AS p90_load,
    avg((aboard >= 60)::INTEGER) AS crowded_share
FROM (SELECT license_plate, date_trunc('minute', reading_time) AS reading_time, max(num_psg) AS aboard
      FROM {READINGS} WHERE license_plate IS NOT NULL AND num_psg BETWEEN 0 AND 75 GROUP BY ALL)
GROUP BY ALL
"""
