"""DuckDB SQL equivalents of the ``incidents`` plans."""

from buspulse.operators.health_sql import STORED_WINDOWS
from buspulse.operators.history_sql import EVENTS, READINGS, metres

CRITICAL_EVENT_ENRICHMENT_SQL = f"""
SELECT event_id, event_type, license_plate, fix.latitude AS latitude, fix.longitude AS longitude,
    fix.taken AS position_time, num_psg,
    if(is_fix, {metres("fix.latitude", "fix.longitude", "own_latitude", "own_longitude")}, NULL) AS snapshot_offset_m
FROM (SELECT event_id, event_type, e.license_plate, e.is_fix, e.latitude AS own_latitude, e.longitude AS own_longitude,
          arg_max({{'latitude': r.latitude, 'longitude': r.longitude, 'taken': reading_time}}, (r.us, reading_id))
              FILTER (r.is_fix) AS fix,
          arg_max(num_psg, (r.us, reading_id)) FILTER (num_psg IS NOT NULL) AS num_psg
      FROM {EVENTS} e LEFT JOIN {READINGS} r ON r.license_plate = e.license_plate AND r.us <= e.us GROUP BY ALL)
"""

POST_CRITICAL_ACTIVITY_SQL = f"""
SELECT license_plate, make_timestamp(first_us) AS first_event_time,
    count(DISTINCT us) FILTER (us > first_us) AS readings_after, max(reading_time) AS last_reading_time,
    CASE WHEN first_us IS NULL THEN 'clean' WHEN readings_after = 0 THEN 'withdrawn' ELSE 'still_active' END AS verdict
FROM {READINGS} FULL JOIN (SELECT license_plate, min(us) AS first_us FROM {EVENTS} GROUP BY ALL) USING (license_plate)
WHERE license_plate IS NOT NULL GROUP BY license_plate, first_us
"""

ALARMS_BEFORE_CRITICAL_SQL = f"""
SELECT event_id, event_type, count(*) FILTER (tyre_alarm) AS tyre_windows,
    count(*) FILTER (engine_alarm) AS engine_windows, count(*) FILTER (brake_alarm) AS brake_windows,
    count(*) FILTER (battery_alarm) AS battery_windows,
    max(us - w_end * 1000) FILTER (tyre_alarm OR engine_alarm OR brake_alarm OR battery_alarm) / 1e6 AS warning_seconds
FROM {EVENTS} e LEFT JOIN {STORED_WINDOWS} w
    ON w.license_plate = e.license_plate AND w_end * 1000 <= us AND w_end * 1000 > us - 600000000
GROUP BY ALL
"""

_DISTANCE_M = metres("e.latitude", "e.longitude", "o.latitude", "o.longitude")

VEHICLES_NEAR_INCIDENT_SQL = f"""
SELECT event_id, o.license_plate, min({_DISTANCE_M}) AS distance_m
FROM {EVENTS} e JOIN {READINGS} o ON o.us BETWEEN e.us - 60000000 AND e.us + 60000000
WHERE e.is_fix AND o.is_fix AND o.license_plate IS NOT NULL AND o.license_plate IS DISTINCT FROM e.license_plate
GROUP BY ALL HAVING distance_m <= 1000
"""

INCIDENT_CLUSTERS_SQL = f"""
WITH RECURSIVE links AS (
    SELECT e.event_id AS one, o.event_id AS other
    FROM {EVENTS} e JOIN {EVENTS} o ON o.us BETWEEN e.us - 1800000000 AND e.us + 1800000000
    WHERE e.is_fix AND o.is_fix AND {_DISTANCE_M} <= 1000),
reach AS (
    SELECT event_id, event_id AS member FROM critical_events
    UNION
    SELECT event_id, other FROM reach JOIN links ON one = member)
SELECT reach.event_id, min(member) AS cluster_id, count(*) AS cluster_size,
    count(DISTINCT license_plate) AS cluster_plates
FROM reach JOIN critical_events ON critical_events.event_id = member GROUP BY ALL
"""
