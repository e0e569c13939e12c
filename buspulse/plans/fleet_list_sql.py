"""DuckDB SQL equivalents of the ``fleet_list`` plans."""

from buspulse.operators.history_sql import READINGS

DUPLICATE_PLATES_SQL = """
SELECT license_plate, count(*) AS entries, list_sort(list_distinct(list(powertrain))) AS powertrains,
    count(DISTINCT powertrain) > 1 AS conflicting
FROM vehicles WHERE license_plate IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""

POWERTRAIN_AGREEMENT_SQL = f"""
WITH reports AS (
    SELECT license_plate, sum(n)::BIGINT AS records, first(powertrain ORDER BY n DESC, powertrain) AS reported,
        (sum(n) - max(n))::BIGINT AS dissenting
    FROM (SELECT license_plate, powertrain, count(*) AS n FROM {READINGS} GROUP BY ALL) GROUP BY ALL)
SELECT license_plate, coalesce(records, 0) AS records, reported, coalesce(dissenting, 0) AS dissenting,
    CASE WHEN count(vehicles.license_plate) = 0 THEN 'unlisted' WHEN reported IS NULL THEN 'silent'
         WHEN bool_and(powertrain IS NOT DISTINCT FROM reported) THEN 'agrees' ELSE 'differs' END AS verdict
FROM reports FULL JOIN vehicles USING (license_plate)
WHERE license_plate IS NOT NULL GROUP BY 1, 2, 3, 4
"""
