"""Factories for synthetic broker records, used in record-level tests."""

import json
from datetime import UTC, datetime, timedelta
from itertools import count

from buspulse.fleet import DASHBOARD_TOPIC, PROCESSING_TOPICS

BASE_TIME = datetime(2025, 10, 26, tzinfo=UTC)
BASE_TIME_MS = int(BASE_TIME.timestamp() * 1000)

_record_counter = count(1)


def make_record(topic: str, payload: dict | str | None, partition_no: int = 0) -> dict:
    """Build a broker record whose ID, offset and broker time increase with each call."""
    sequence_number = next(_record_counter)
    return {
        "record_id": sequence_number,
        "topic": topic,
        "partition_no": partition_no,
        "log_offset": sequence_number,
        "broker_time": BASE_TIME + timedelta(milliseconds=sequence_number),
        "payload": json.dumps(payload) if isinstance(payload, dict) else payload,
    }


def make_telemetry_record(
    offset_seconds: float, plate: str = "AA111AA", **metrics
) -> dict:
    """Build a telemetry record with an event time ``offset_seconds`` after ``BASE_TIME``."""
    payload = {
        "license_plate": plate,
        "timestamp": BASE_TIME.timestamp() + offset_seconds,
        "collected_metrics": metrics,
    }
    return make_record(PROCESSING_TOPICS + "termic", payload)


def summary(offset_seconds: int, plate: str = "AA111AA", partition_no: int = 0) -> dict:
    """Build a complete dashboard summary record for the window starting ``offset_seconds`` after ``BASE_TIME``."""
    start_ms = BASE_TIME_MS + 1000 * offset_seconds
    payload = {
        "license_plate": plate,
        "type": "termic",
        "window_start": start_ms,
        "window_end": start_ms + 60_000,
    }
    payload |= {"avg_tyre_press": 2.0, "count_engine_stat": 0, "count_brake_stat": 3}
    payload |= {
        "alarm_tyre_press": True,
        "alarm_engine_stat": False,
        "alarm_brake_stat": False,
    }
    return make_record(DASHBOARD_TOPIC, payload, partition_no)
