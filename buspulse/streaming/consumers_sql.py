"""DuckDB reference queries for the final results of the ``consumers`` jobs."""

RECORD_METADATA_LOG_SQL = """
SELECT record_id, topic, partition_no, log_offset, epoch_ms(broker_time) / 1000 AS broker_seconds,
    headers[1].key AS header_key, try(decode(headers[1].value)) AS header_value, strlen(payload) AS payload_bytes
FROM topic_records WHERE starts_with(topic, 'fleet.telemetry.autobus.')
"""

CONSUMER_OFFSETS_SQL = """
SELECT topic, partition_no, min(log_offset) AS first_offset, max(log_offset) + 1 AS next_offset, count(*) AS records,
    next_offset - first_offset - records AS missing_offsets,
    make_timestamp(epoch_us(max(broker_time))) AS last_broker_time
FROM topic_records GROUP BY topic, partition_no
"""
