"""DuckDB SQL equivalents of the ``reliability`` plans."""

from buspulse.operators.history_sql import EVENTS, READINGS
from buspulse.operators.payloads_sql import DECODED_RECORDS, text

ENGINE_LIGHT_SURVIVAL_SQL = f"""
WITH failures AS (
    SELECT license_plate, min(us) AS failed_us FROM {EVENTS} WHERE event_type = 'enginelight' GROUP BY ALL),
kinds AS (
    SELECT license_plate, first(powertrain ORDER BY votes DESC, powertrain) AS powertrain
    FROM (SELECT license_plate, powertrain, count(*) AS votes FROM {READINGS} GROUP BY ALL) GROUP BY ALL),
service AS (
    SELECT license_plate, failed_us IS NOT NULL AS fails,
        coalesce(sum(gap) FILTER (gap <= 120000000 AND us <= coalesce(failed_us, us)), 0) // 60000000 AS minutes
    FROM (SELECT license_plate, us, us - lag(us) OVER (PARTITION BY license_plate ORDER BY us) AS gap FROM {READINGS})
    LEFT JOIN failures USING (license_plate) GROUP BY ALL),
outcomes AS (
    SELECT powertrain, minutes::BIGINT AS service_minutes,
        count(*) FILTER (fails) AS failed, count(*) FILTER (NOT fails) AS censored
    FROM kinds JOIN service USING (license_plate) GROUP BY ALL)
SELECT *, product(1 - failed / at_risk) OVER (PARTITION BY powertrain ORDER BY service_minutes) AS survival
FROM (SELECT powertrain, service_minutes,
          (sum(failed + censored) OVER (PARTITION BY powertrain ORDER BY service_minutes DESC))::BIGINT AS at_risk,
          failed, censored
      FROM outcomes)
"""

FAULT_CODES_SQL = f"""
WITH kept AS (
    SELECT record_id, license_plate, event_time, coalesce({text("firmware")}, 'unknown') AS firmware,
        json_extract(doc, '$.diagnostics.codes[*]') AS codes
    FROM {DECODED_RECORDS} WHERE starts_with(topic, 'fleet.telemetry.autobus.') AND type IS NULL AND usable
    QUALIFY row_number() OVER (PARTITION BY license_plate, event_time ORDER BY record_id) = 1),
fleets AS (SELECT firmware, count(DISTINCT license_plate) AS firmware_buses FROM kept GROUP BY ALL)
SELECT firmware, element ->> '$' AS code, count(*) AS occurrences, count(DISTINCT record_id) AS documents,
    count(DISTINCT license_plate) AS buses, min(event_time) AS first_seen, max(event_time) AS last_seen, firmware_buses
FROM (SELECT *, unnest(codes) AS element FROM kept) JOIN fleets USING (firmware)
WHERE json_type(element) = 'VARCHAR' GROUP BY ALL
"""
