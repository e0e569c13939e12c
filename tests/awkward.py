"""Generate small test tables dense with edge cases. All content, including the corrupt text, is synthetic.

The data is skewed: one bus has over a third of the rows. Gaps and delays fall on and around every threshold,
ids are not in time order, and histories span midnight and many of the operators' slice boundaries.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from buspulse.fleet import FULL_LEVELS, STATUS_SCALE
from buspulse.schemas import TABLE_SCHEMAS

HISTORY_START = datetime(2025, 10, 20, 21, 40, tzinfo=UTC)
LOG_START = datetime(2025, 10, 28, 23, 50, tzinfo=UTC)

_FIRST_ID = 10**6
_REPORT_COUNTS_BY_PLATE = {
    "HT000HT": 900,
    "AB123CD": 300,
    "ab123cd": 150,
    " AB123CD": 150,
    "": 100,
    "ÈÜ999ß": 200,
    None: 50,
    "ONCE": 1,
}
_GAPS_US = [0, 1, 999, 10**6, 10**6, 2 * 10**6] + [5 * 10**6] * 8 + [17_500_000]
_PAUSES_US = [
    60 * 10**6,
    120 * 10**6,
    120 * 10**6,
    120 * 10**6 + 1,
    120_001_000,
    2_000 * 10**6,
]
_SHORT_DELAYS_MS = [0, 0, 0, 1, 300, 1_000, 15_000, 15_001, 25_000]
_LONG_DELAYS_MS = [60_000, 104_999, 105_000, 110_000, 165_000, 900_000]
_CORRUPT_PAYLOADS = [
    None,
    "",
    "  ",
    "ping",
    "[]",
    "42",
    "null",
    '"text"',
    '{"license_plate": "AB1',
    "{}{}",
    "{} x",
    "{'a': 1}",
]
_INVALID_VALUES = [
    None,
    "",
    "n/d",
    "nan",
    "12",
    "3.5",
    True,
    7,
    2.5,
    [1],
    {},
    {"speed": 1},
]


def write_table(
    base_dir: Path, name: str, rows: list[dict], part: str = "made-up"
) -> None:
    """Append ``rows`` to the table ``name`` as a new Parquet file."""
    table_dir = base_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file and then rename it, since a running job may be watching the directory.
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[name])),
        table_dir / "_incomplete",
    )
    (table_dir / "_incomplete").rename(table_dir / f"{part}.parquet")


def write_edge_case_tables(
    base_dir: Path, seed: int = 1, punctual: bool = False
) -> None:
    """Write every table that scales with data volume, with its rows shuffled and split across two files.

    If ``punctual`` is true, no record arrives late enough for a streaming job to drop it.
    """
    rng = random.Random(seed)
    delays_ms = _SHORT_DELAYS_MS if punctual else _SHORT_DELAYS_MS * 4 + _LONG_DELAYS_MS
    historical_reports = _generate_reports(rng, HISTORY_START)
    live_reports = _generate_reports(rng, LOG_START, share=0.4)
    tables = {
        "readings": _generate_readings(rng, historical_reports),
        "critical_events": _generate_critical_events(rng, historical_reports),
        "topic_records": _generate_topic_records(
            rng, live_reports, [] if punctual else historical_reports[::100], delays_ms
        ),
        "inbound_messages": _generate_inbound_messages(rng, live_reports, delays_ms),
        "vehicles": _generate_vehicles(rng),
        "contacts": _generate_contacts(rng),
        "word_draws": _generate_word_draws(rng),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        write_table(base_dir, name, rows[::2], "even")
        write_table(base_dir, name, rows[1::2], "odd")


def _generate_reports(
    rng: random.Random, start: datetime, share: float = 1.0
) -> list[tuple]:
    """Generate ``(plate, time, metrics)`` tuples. Values tend to repeat, which produces runs and triggers alarms."""
    reports = []
    for plate, count in _REPORT_COUNTS_BY_PLATE.items():
        time = start
        powertrain = rng.choice(list(FULL_LEVELS))
        state = {
            "latitude": 44.4935,
            "longitude": 11.2999,
            "tyre": 2.0,
            "level": 90.0,
            "warmth": 45.0,
            "speed": 15.0,
        }
        state |= {
            "engine": "pessimo",
            "brake": "mediocre",
            "load": 60,
            "air": 20.0,
            "dark": False,
        }
        for _ in range(max(1, int(count * share))):
            time += timedelta(
                microseconds=rng.choice(
                    _PAUSES_US if rng.random() < 0.025 else _GAPS_US
                )
            )
            _mutate_state(rng, state, FULL_LEVELS[powertrain])
            reports.append(
                (
                    plate,
                    time,
                    _corrupt_fields(rng, _generate_metrics(rng, state, powertrain)),
                )
            )
    return reports


def _mutate_state(rng: random.Random, state: dict, capacity: float) -> None:
    changes = {
        "latitude": (0.6, round(state["latitude"] + rng.uniform(-0.001, 0.001), 5)),
        "longitude": (0.6, round(state["longitude"] + rng.uniform(-0.002, 0.002), 5)),
        "tyre": (0.08, rng.choice([0.9, 1.0, 1.5, 1.85, 2.0, 2.15, 3.3, 4.5, 4.6])),
        "level": (
            0.4,
            rng.choice(
                [capacity, capacity + 1, -1.0]
                + [round(abs(state["level"] - 0.37), 2)] * 9
            ),
        ),
        "warmth": (0.08, rng.choice([4.9, 30.0, 43.25, 45.0, 46.75, 55.0])),
        "speed": (
            0.4,
            rng.choice([-1.0, 0.0, 0.0, 7.5, 15.0, 20.0, 35.0, 100.0, 100.5]),
        ),
        "engine": (0.1, rng.choice([*STATUS_SCALE, "pessimo", "Pessimo", ""])),
        "brake": (0.05, rng.choice([*STATUS_SCALE, "mediocre", "mediocre "])),
        "load": (0.08, rng.choice([-1, 0, 20, 40, 59, 60, 75, 76])),
        "air": (0.1, rng.choice([-5.0, 17.5, 20.0, 30.0, 31.0])),
        "dark": (0.05, rng.random() < 0.15),
    }
    state.update(
        {
            name: value
            for name, (probability, value) in changes.items()
            if rng.random() < probability
        }
    )


def _generate_metrics(rng: random.Random, state: dict, powertrain: str) -> dict:
    battery = {"battery_level": state["level"], "battery_temperature": state["warmth"]}
    fuel_consumption = round(
        FULL_LEVELS[powertrain] - state["level"] + rng.choice([0, 0, 0.01]), 2
    )
    fuel = {"fuel_level": state["level"], "fuel_consumption": fuel_consumption}
    sections = {"termic": fuel, "hybrid": battery | fuel, "electric": battery}
    included_sections = (
        [powertrain]
        if rng.random() < 0.95
        else rng.sample(list(sections), rng.randint(0, 3))
    )
    is_sensor_dropout = state["dark"]
    return {
        "gps": {
            axis: 0.0 if is_sensor_dropout else state[axis]
            for axis in ("latitude", "longitude")
        },
        "speed": None if is_sensor_dropout else state["speed"],
        "tyre_pressure": state["tyre"],
        "brake_status": state["brake"],
        "engine_status": state["engine"],
        "num_psg": None if is_sensor_dropout else state["load"],
        "environmental": {
            "temperature": state["air"],
            "humidity": float(rng.randint(40, 55)),
        },
        **{name: sections[name] for name in included_sections},
    }


def _corrupt_fields(
    rng: random.Random, value, replacements=(None,), probability: float = 0.02
):
    """Randomly replace ``value``, or its nested fields at any depth, with values from ``replacements``."""
    if rng.random() < probability:
        return rng.choice(replacements)
    if isinstance(value, dict):
        return {
            name: _corrupt_fields(rng, child, replacements, probability)
            for name, child in value.items()
        }
    return value


def _generate_ids(rng: random.Random, count: int) -> list[int]:
    """Generate unique ids in random order, spanning several slices."""
    return rng.sample(range(_FIRST_ID, 2 * _FIRST_ID), count)


def _generate_readings(rng: random.Random, reports: list[tuple]) -> list[dict]:
    return [
        {
            "reading_id": reading_id,
            "license_plate": plate,
            "reading_time": time,
            "collected_metrics": metrics,
        }
        for reading_id, (plate, time, metrics) in zip(
            _generate_ids(rng, len(reports)), reports
        )
    ]


def _generate_events(
    rng: random.Random, reports: list[tuple], count: int
) -> list[tuple]:
    events = []
    for plate, time, metrics in rng.choices(reports, k=count):
        snapshot = metrics and {"gps": metrics["gps"], "num_psg": metrics["num_psg"]}
        time += timedelta(seconds=rng.choice([0, 0, 3, 60, 120, 600]))
        event = (
            rng.choice(["enginelight", "panicbutton"]),
            rng.choice([plate] * 9 + ["ZZ999ZZ"]),
            time,
            snapshot,
        )
        events += [event] * rng.choice([1, 1, 1, 2])
    return events


def _generate_critical_events(rng: random.Random, reports: list[tuple]) -> list[dict]:
    events = _generate_events(rng, reports, 70)
    return [
        {
            "event_id": event_id,
            "event_type": event_type,
            "license_plate": plate,
            "event_time": time,
            "info_autobus": snapshot,
        }
        for event_id, (event_type, plate, time, snapshot) in zip(
            _generate_ids(rng, len(events)), events
        )
    ]


def _generate_payload(
    rng: random.Random, fields: dict, time: datetime | None = None
) -> str | None:
    if rng.random() < 0.03:
        return rng.choice(_CORRUPT_PAYLOADS)
    fields = {
        name: _corrupt_fields(rng, value, _INVALID_VALUES)
        for name, value in fields.items()
        if rng.random() > 0.01
    }
    if time:
        seconds = time.timestamp()
        invalid_timestamp = rng.choice([None, 0, -1, "nan", "", True, 1e15])
        fields["timestamp"] = rng.choice(
            [seconds] * 20 + [str(seconds), int(seconds * 1000), invalid_timestamp]
        )
    if rng.random() < 0.05:
        fields["extra"] = {
            "a.b": 1,
            "a": {"b": 2.5, "": [{"hidden": 1}]},
            "è": {"deep": {"deeper": {"x": None}}},
        }
    return json.dumps(
        fields, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None] * 9 + [1])
    )


def _generate_messages(rng: random.Random, reports: list[tuple]) -> list[tuple]:
    """Generate the time, topic category, topic subtype and payload of each telemetry and alarm message."""
    messages = [
        (
            time,
            "telemetry",
            rng.choice(list(FULL_LEVELS)),
            {"license_plate": plate, "collected_metrics": metrics},
        )
        for plate, time, metrics in reports
    ]
    for event_type, plate, time, snapshot in _generate_events(rng, reports, 40):
        fields = {
            "type": event_type,
            "license_plate": plate,
            "info_autobus": snapshot,
            "created_at": time.timestamp() - 9,
        }
        messages.append((time, "alarm", event_type, fields))
    return [
        (time, category, subtype, _generate_payload(rng, fields, time))
        for time, category, subtype, fields in messages
    ]


def _generate_summaries(rng: random.Random) -> list[tuple]:
    summaries = []
    for step in range(60):
        for plate in rng.sample(list(_REPORT_COUNTS_BY_PLATE), 3):
            sent_at = LOG_START + timedelta(seconds=25 * step)
            end_ms = int(sent_at.timestamp() * 1000) - rng.choice(
                [0] * 8 + [25_000, 600_000]
            )
            powertrain = rng.choice(
                ["termic", "hybrid", "electric"] * 5
                + ["", "Hybrid", "a/b è", "enginelight"]
            )
            fields = {
                "license_plate": plate,
                "type": powertrain,
                "window_start": end_ms - 60_000,
                "window_end": end_ms,
            }
            fields |= {
                "avg_tyre_press": rng.choice([2.0, 3.1234, 0.0005]),
                "count_engine_stat": rng.randint(0, 20),
            }
            fields |= {"count_brake_stat": 3, "alarm_tyre_press": rng.random() < 0.4}
            fields |= {
                "alarm_engine_stat": step % 20 > 9,
                "alarm_brake_stat": rng.random() < 0.1,
            }
            if powertrain != "termic":
                fields |= {
                    "avg_battery_temp": rng.choice([31.125, 45, -2.5]),
                    "alarm_battery_temp": rng.random() < 0.3,
                }
            summaries.append((sent_at, _generate_payload(rng, fields)))
    return summaries


def _generate_arrival_time(
    rng: random.Random, time: datetime, delays_ms: list[int]
) -> datetime:
    return time.replace(microsecond=0) + timedelta(milliseconds=rng.choice(delays_ms))


def _generate_topic_records(
    rng: random.Random,
    reports: list[tuple],
    replayed_reports: list[tuple],
    delays_ms: list[int],
) -> list[dict]:
    messages = [
        (LOG_START, topic, '{"ID": 1}')
        for topic in ("depot.climate", "fleet.processing.autobus.storage")
    ]
    for time, category, subtype, payload in _generate_messages(
        rng, reports + replayed_reports
    ):
        topics = [f"fleet.{category}.autobus.{subtype}"] + [
            f"fleet.processing.autobus.data.{subtype}"
        ] * (category != "alarm")
        for _ in range(rng.choice([1] * 15 + [2])):
            messages += [
                (
                    _generate_arrival_time(rng, max(time, LOG_START), delays_ms),
                    topic,
                    payload,
                )
                for topic in topics
            ]
    for time, payload in _generate_summaries(rng):
        messages += [
            (time, f"fleet.processing.autobus.{name}", payload)
            for name in ("dashboard", "storage")
        ]

    encoding_header = {"key": "content-encoding", "value": b"JSON"}
    header_choices = [[encoding_header]] * 9 + [
        None,
        [],
        [{"key": "k", "value": b"\xff"}, encoding_header],
        [{"key": "k", "value": None}],
    ]
    records, offset = [], 2**32
    for record_id, (time, topic, payload) in zip(
        _generate_ids(rng, len(messages)),
        sorted(messages, key=lambda record: record[0]),
    ):
        offset += rng.choice([1, 1, 2, 900])
        log_position = {
            "topic": topic,
            "partition_no": rng.choice([0, 0, 0, 1]),
            "log_offset": offset,
        }
        records.append(
            {
                "record_id": record_id,
                "broker_time": time,
                "payload": payload,
                **log_position,
            }
        )
        records[-1]["headers"] = rng.choice(header_choices)
    return records


def _generate_inbound_messages(
    rng: random.Random, reports: list[tuple], delays_ms: list[int]
) -> list[dict]:
    messages = []
    for time, category, subtype, payload in _generate_messages(rng, reports):
        session_id = rng.choice([101, 101, 101, 102, 103])
        message = {
            "session_id": session_id,
            "topic": f"fleet/{category}/autobus/{subtype}",
            "payload": payload,
        }
        message["mid"] = rng.randint(1, {101: 400, 102: 40, 103: 10}[session_id])
        for attempt in range(rng.choice([1] * 4 + [2])):
            dup_flag = rng.random() < (0.8 if attempt else 0.15)
            messages.append(
                {
                    **message,
                    "dup": dup_flag,
                    "received_at": _generate_arrival_time(rng, time, delays_ms),
                }
            )
    messages.sort(key=lambda message: message["received_at"])
    return [
        {**message, "message_id": message_id}
        for message_id, message in zip(
            sorted(_generate_ids(rng, len(messages))), messages
        )
    ]


def _generate_vehicles(rng: random.Random) -> list[dict]:
    plates = [*list(_REPORT_COUNTS_BY_PLATE)[1:], "SI000LE"]
    powertrains = ["termic", "hybrid", "electric", "Hybrid", None]
    return [
        {"license_plate": rng.choice(plates), "powertrain": rng.choice(powertrains)}
        for _ in range(14)
    ]


def _generate_contacts(rng: random.Random) -> list[dict]:
    phone_numbers = [
        0,
        -5,
        123,
        2**31 - 1,
        9_999_999_999,
        10_000_000_000,
        12.0,
        1e22,
        "77",
    ]
    countries = [
        "Chinaland",
        "Chinaland",
        "South China",
        "china",
        " Chinaland",
        "",
        "Ømark",
    ]
    contacts = []
    for seq_no in _generate_ids(rng, 250):
        fields = {"name": 'A "b" \\ ù\n', "tel": rng.choice(phone_numbers)}
        fields["addr"] = {"country": rng.choice(countries), "city": "X"}
        fields |= rng.choice(
            [
                {},
                {
                    "unknown": None,
                    "nested": {"tel": 1, "list": [1.5, None, {}]},
                    "big": 10**30,
                },
            ]
        )
        contacts.append(
            {
                "seq_no": seq_no,
                "contact_id": rng.choice([1, 2, None]),
                "info": _generate_payload(rng, fields),
            }
        )
    return contacts


def _generate_word_draws(rng: random.Random) -> list[dict]:
    start_ms = int(LOG_START.timestamp() * 1000)
    word_ids = [0, 0, 0, 1, 16, 17, 99, None]
    draws = [
        {
            "draw_id": draw_id,
            "word_id": rng.choice(word_ids),
            "ts_ms": start_ms + rng.randint(0, 80),
        }
        for draw_id in _generate_ids(rng, 200)
    ]
    return draws + draws[:10]
