"""DuckDB SQL equivalents of the ``delays`` plans."""

from buspulse.operators.health_sql import assign_windows_sql
from buspulse.operators.payloads_sql import TELEMETRY_WITH_CLOCK, TELEMETRY

WATERMARK_TRACE_SQL = f"""
SELECT record_id, license_plate, event_ms, clock_ms - 15001 AS watermark_ms,
    greatest(coalesce(clock_ms - event_ms, 0), 0) AS behind_ms, coalesce(event_ms <= watermark_ms, false) AS is_late
FROM {TELEMETRY_WITH_CLOCK}
"""

LATE_RECORD_DROPS_SQL = f"""
SELECT record_id, license_plate, event_ms, clock_ms - event_ms AS behind_ms, count(*)::INTEGER AS windows_lost
FROM {assign_windows_sql(TELEMETRY_WITH_CLOCK)} WHERE clock_ms >= w_end + 105000 GROUP BY ALL
"""

FAST_BUS_CLOCKS_SQL = f"""
SELECT license_plate, count(*) AS records, count(*) FILTER (lead_ms > 500) AS early_records, max(lead_ms) AS max_lead_ms
FROM (SELECT *, event_ms - epoch_ms(broker_time) AS lead_ms FROM {TELEMETRY}) GROUP BY ALL HAVING early_records > 0
"""
