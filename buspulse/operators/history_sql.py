"""DuckDB SQL fragments for the stored history, shared by the ``*_sql`` modules. ``us`` is epoch microseconds."""

from buspulse.operators.payloads_sql import FLAT_METRICS

STATUS_SCALE_SQL = (
    "['pessimo', 'mediocre', 'cattivo', 'accettabile', 'buono', 'ottimo', 'eccellente']"
)
LOCAL_TIME = "timezone('Europe/Rome', timezone('UTC', reading_time))"

READINGS = f"""(
    SELECT reading_id, license_plate, us, make_timestamp(us) AS reading_time, m, {FLAT_METRICS}
    FROM (SELECT reading_id, license_plate, epoch_us(reading_time) AS us, collected_metrics AS m FROM readings))"""

DISTINCT_READINGS = f"""(
    FROM {READINGS} WHERE license_plate IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY license_plate, us ORDER BY reading_id) = 1)"""

GPS_FIXES = f"(FROM {DISTINCT_READINGS} WHERE is_fix)"

STATUSES = f"""(
    SELECT *, list_position({STATUS_SCALE_SQL}, status) - 1 AS level
    FROM (SELECT reading_id, license_plate, us, reading_time,
                 unnest(['engine', 'brake']) AS component, unnest([engine_status, brake_status]) AS status
          FROM {DISTINCT_READINGS}))"""

STATUS_TRANSITIONS = f"""(
    SELECT *, lag(status) OVER w AS status_before, level - lag(level) OVER w AS level_change
    FROM {STATUSES} WINDOW w AS (PARTITION BY license_plate, component ORDER BY us)
    QUALIFY us - lag(us) OVER w <= 120000000 AND level_change IS NOT NULL)"""

EVENTS = """(
    SELECT event_id, event_type, license_plate, epoch_us(event_time) AS us,
        info_autobus.gps.latitude AS latitude, info_autobus.gps.longitude AS longitude,
        latitude IS NOT NULL AND longitude IS NOT NULL AND (latitude <> 0 OR longitude <> 0) AS is_fix
    FROM critical_events)"""

AFTER_PAUSE = "us - lag(us) OVER w > 120000000"


def with_runs(relation: str, keys: str, start_condition: str, order: str = "us") -> str:
    """Build SQL that adds a ``run`` number, incremented where ``start_condition`` over window ``w`` is true or null."""
    return f"""(
        SELECT *, sum(opens_run::INTEGER) OVER (PARTITION BY {keys} ORDER BY {order}) AS run
        FROM (SELECT *, coalesce({start_condition}, true) AS opens_run
              FROM {relation} WINDOW w AS (PARTITION BY {keys} ORDER BY {order})))"""


def metres(latitude_1: str, longitude_1: str, latitude_2: str, longitude_2: str) -> str:
    return f"""(2 * 6371000 * asin(sqrt(pow(sin(radians({latitude_2} - {latitude_1}) / 2), 2)
        + cos(radians({latitude_1})) * cos(radians({latitude_2}))
          * pow(sin(radians({longitude_2} - {longitude_1}) / 2), 2))))"""


TRIP_READINGS = with_runs(DISTINCT_READINGS, "license_plate", AFTER_PAUSE)
