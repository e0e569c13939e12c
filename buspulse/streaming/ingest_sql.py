"""DuckDB SQL equivalents of the final results of ``ingest``."""

from buspulse.operators.payloads_sql import DECODED_MESSAGES

MESSAGE_DEDUP_SQL = f"""
SELECT license_plate, event_ms, coalesce(type, 'telemetry') AS event_type, message_id, topic, payload
FROM {DECODED_MESSAGES} WHERE usable
QUALIFY row_number() OVER (PARTITION BY license_plate, event_ms, event_type ORDER BY received_at, message_id) = 1
"""
