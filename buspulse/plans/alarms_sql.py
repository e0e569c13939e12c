"""DuckDB reference queries for ``alarms``."""

from buspulse.operators.health_sql import STORED_WINDOWS, SUMMARY_COLUMNS
from buspulse.operators.history_sql import with_runs
from buspulse.operators.payloads_sql import STORED_SUMMARIES

WINDOW_ALARMS_BACKFILL_SQL = f"SELECT {SUMMARY_COLUMNS}, records FROM {STORED_WINDOWS}"

THRESHOLD_SWEEP_SQL = rf"""
WITH figures AS MATERIALIZED {STORED_WINDOWS},
proposals AS (
    SELECT set_id, TRY_CAST(tyre_limit AS DOUBLE) AS t, TRY_CAST(engine_limit AS DOUBLE) AS e,
        TRY_CAST(brake_limit AS DOUBLE) AS b, TRY_CAST(battery_limit AS DOUBLE) AS c,
        coalesce(regexp_full_match(tyre_limit, '[0-9]+\.[0-9]+') AND t > 1.0 AND t < 4.5
            AND regexp_full_match(battery_limit, '[0-9]+\.[0-9]+') AND c > 5 AND c < 55
            AND regexp_full_match(engine_limit, '[0-9]+') AND e > 0
            AND regexp_full_match(brake_limit, '[0-9]+') AND b > 0, false) AS valid
    FROM threshold_sets)
SELECT set_id, valid,
    if(valid, (SELECT count(*) FROM figures WHERE tyre <= t + 1e-9), NULL) AS tyre_windows,
    if(valid, (SELECT count(*) FROM figures WHERE engine >= e), NULL) AS engine_windows,
    if(valid, (SELECT count(*) FROM figures WHERE brake >= b), NULL) AS brake_windows,
    if(valid, (SELECT count(*) FROM figures WHERE battery >= c - 1e-9), NULL) AS battery_windows
FROM proposals
"""

_ALARMED_WINDOWS = f"""(
    FROM (SELECT license_plate, w_start, w_end, unnest(['tyre', 'engine', 'brake', 'battery']) AS alarm,
                 unnest([tyre, engine, brake, battery]) AS measure,
                 unnest([tyre_alarm, engine_alarm, brake_alarm, battery_alarm]) AS raised
          FROM {STORED_WINDOWS})
    WHERE raised)"""

ALARM_EPISODES_SQL = f"""
SELECT license_plate, alarm, epoch_ms(min(w_start)) AS episode_start, epoch_ms(max(w_end)) AS episode_end,
    count(*) AS windows, if(alarm = 'tyre', min(measure), max(measure)) AS worst
FROM {with_runs(_ALARMED_WINDOWS, "license_plate, alarm", "w_start - lag(w_start) OVER w > 5000", order="w_start")}
GROUP BY license_plate, alarm, run
"""

WORST_VEHICLES_SQL = f"""
SELECT type, (row_number() OVER (PARTITION BY type ORDER BY alarmed_windows DESC, license_plate))::INTEGER AS place,
    license_plate, windows, alarmed_windows, alarmed_windows / windows AS alarmed_share
FROM (SELECT type, license_plate, count(*) AS windows,
          count(*) FILTER (alarm_tyre_press OR alarm_engine_stat OR alarm_brake_stat OR alarm_battery_temp)
              AS alarmed_windows
      FROM (FROM {STORED_SUMMARIES} WHERE type IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY license_plate, window_start
                                       ORDER BY broker_time DESC, record_id DESC) = 1)
      GROUP BY ALL)
WHERE alarmed_windows > 0 QUALIFY place <= 10
"""
