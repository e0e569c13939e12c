"""Tests on small inputs with hand-computed expected results."""

import json
from datetime import timedelta

import pytest

from buspulse.fleet import ALARM_TOPICS, TELEMETRY_TOPICS
from buspulse.plans import fleet_list, quality
from buspulse.streaming.counters import RunningSumJob, SlidingCountJob
from buspulse.streaming.dashboard import AlarmTransitionJob
from buspulse.streaming.health import WindowAlarmJob
from buspulse.streaming.lateness import LateAwareWindowJob, WindowFiringJob
from buspulse.streaming.short_windows import SpeedWindowJob
from buspulse.streaming.tracking import EventContextJob
from tests.awkward import write_table
from tests.records import (
    BASE_TIME,
    BASE_TIME_MS,
    make_record,
    summary,
    make_telemetry_record,
)
from tests.restarting import append_and_process


def test_alarms_trigger_exactly_at_thresholds(workspace):
    def make_window_records(
        plate: str,
        pressure: float,
        battery_temp: float,
        engine_faults: int,
        brake_faults: int,
    ) -> list[dict]:
        return [
            make_telemetry_record(
                second,
                plate,
                tyre_pressure=pressure,
                electric={"battery_temperature": battery_temp},
                engine_status="mediocre" if second < engine_faults else "cattivo",
                brake_status="pessimo" if second < brake_faults else "Pessimo",
            )
            for second in range(20)
        ]

    records = (
        make_window_records("AT", 2.0, 45.0, 12, 15)
        + make_window_records("SHORT", 2.00001, 44.99999, 11, 14)
        + [make_telemetry_record(0, "BLANK")]
    )
    windows_df = (
        append_and_process(WindowAlarmJob(workspace), records)
        .result()
        .filter(f"window_start = {BASE_TIME_MS}")
    )

    assert sorted(
        tuple(row) for row in windows_df.drop("window_start", "window_end").collect()
    ) == [
        ("AT", "electric", 2.0, 12, 15, True, True, True, 45.0, True),
        ("BLANK", "termic", None, 0, 0, False, False, False, None, None),
        ("SHORT", "electric", 2.0, 11, 14, False, False, False, 45.0, False),
    ]


def test_readings_one_second_apart_share_nine_speed_windows(workspace):
    speeds = {"FAST": (12.0, 30.0), "SLOW": (12.0, 16.0)}
    records = [
        make_telemetry_record(second, plate, speed=pair[second])
        for plate, pair in speeds.items()
        for second in (0, 1)
    ]
    speed_windows = (
        append_and_process(SpeedWindowJob(workspace), records)
        .result()
        .orderBy("license_plate", "window_start")
        .collect()
    )

    assert [row.license_plate for row in speed_windows] == ["FAST"] * 10 + ["SLOW"]
    assert [row.avg_speed for row in speed_windows] == pytest.approx(
        [21.0] * 9 + [30.0, 16.0]
    )


def test_event_falls_in_two_or_three_sliding_windows_including_before_epoch(workspace):
    events = [
        {"draw_id": ts_ms, "word_id": 7, "ts_ms": ts_ms} for ts_ms in (-21, 0, 1, 10)
    ]
    counts_df = (
        append_and_process(SlidingCountJob(workspace), events)
        .result()
        .select("window_start", "event_count")
    )

    assert dict(counts_df.collect()) == {
        -24: 1,
        -22: 1,
        -4: 1,
        -2: 2,
        0: 2,
        6: 1,
        8: 1,
        10: 1,
    }


def test_each_contact_emits_running_sum_for_its_country(workspace):
    country_tels = [
        ("North", 10),
        ("South", 7),
        ("north", 1),
        ("South", "5"),
        ("South", 20),
    ]
    contacts = [
        {
            "seq_no": seq_no,
            "info": json.dumps({"tel": tel, "addr": {"country": country}}),
        }
        for seq_no, (country, tel) in enumerate(country_tels)
    ]
    sums_df = (
        append_and_process(RunningSumJob(workspace), contacts)
        .result()
        .orderBy("seq_no")
        .select("country", "running_sum")
    )

    assert [tuple(row) for row in sums_df.collect()] == [
        ("North", 10),
        ("South", 7),
        ("north", 1),
        ("South", 27),
    ]


def make_first_window_boundary_records() -> list[dict]:
    """Build readings of 1 to 5 bar arriving just before and exactly when the first window fires (75 s) and closes (165 s)."""
    records = [make_telemetry_record(0, tyre_pressure=1.0)]
    for pressure, clock_seconds in enumerate([74.999, 75, 164.999, 165], start=2):
        records += [
            make_telemetry_record(clock_seconds, "CLOCK"),
            make_telemetry_record(1, tyre_pressure=float(pressure)),
        ]
    return records


FIRST_WINDOW_FILTER = f"license_plate = 'AA111AA' and window_start = {BASE_TIME_MS}"


def test_window_fires_on_time_and_for_each_late_record_until_closed(workspace):
    records = make_first_window_boundary_records()
    firings_df = (
        append_and_process(WindowFiringJob(workspace), records)
        .result()
        .filter(FIRST_WINDOW_FILTER)
    )
    assert sorted(
        firings_df.select(
            "firing_no", "late_record_id", "records", "avg_tyre_press"
        ).collect()
    ) == [
        (1, None, 2, 1.5),
        (2, records[4]["record_id"], 3, 2.0),
        (3, records[6]["record_id"], 4, 2.5),
    ]


def test_final_window_result_includes_only_records_received_before_close(workspace):
    windows_df = append_and_process(
        LateAwareWindowJob(workspace), make_first_window_boundary_records()
    ).result()
    avg_pressure_df = (
        windows_df.filter("license_plate = 'AA111AA'")
        .orderBy("window_start")
        .select("avg_tyre_press")
    )
    assert avg_pressure_df.collect() == [(2.0,)] * 11 + [(2.5,)]


def test_alarm_transitions_ignore_stale_summaries(workspace):
    def make_tyre_alarm_summary(second: int, alarm: bool) -> dict:
        record = summary(second)
        return record | {
            "payload": json.dumps(
                json.loads(record["payload"]) | {"alarm_tyre_press": alarm}
            )
        }

    flags = [(0, False), (5, True), (5, False), (0, False), (10, True), (15, False)]
    transitions_df = append_and_process(
        AlarmTransitionJob(workspace),
        [make_tyre_alarm_summary(*flag) for flag in flags],
    ).result()
    assert sorted(
        transitions_df.select("window_end", "alarm", "transition").collect()
    ) == [
        (BASE_TIME_MS + 65_000, "tyre", "raised"),
        (BASE_TIME_MS + 75_000, "tyre", "cleared"),
    ]


def test_event_context_lookback_bounds_are_inclusive(workspace):
    def make_event(plate: str) -> dict:
        fields = {
            "type": "panicbutton",
            "license_plate": plate,
            "timestamp": BASE_TIME_MS + 60_000,
        }
        return make_record(ALARM_TOPICS + "panicbutton", fields)

    speeds = {-0.001: 99.0, 0: 10.0, 60: 20.0, 60.002: 99.0}
    readings = [
        make_telemetry_record(second, speed=speed, engine_status="pessimo")
        for second, speed in speeds.items()
    ]
    readings = [
        reading | {"topic": TELEMETRY_TOPICS + "termic"} for reading in readings
    ]
    contexts_df = append_and_process(
        EventContextJob(workspace),
        [make_event("AA111AA"), make_event("QUIET"), *readings],
    ).result()
    actual_df = contexts_df.select(
        "license_plate", "records", "max_speed", "min_tyre_pressure", "failing_engine"
    )
    assert sorted(actual_df.collect()) == [
        ("AA111AA", 2, 20.0, None, 2),
        ("QUIET", 0, None, None, 0),
    ]


def write_readings(tables_dir, metrics_by_second: list[tuple[int, dict]]) -> str:
    readings = [
        dict(
            reading_id=i,
            license_plate="A",
            reading_time=BASE_TIME + timedelta(seconds=second),
            collected_metrics=metrics,
        )
        for i, (second, metrics) in enumerate(metrics_by_second, start=1)
    ]
    write_table(tables_dir, "readings", readings)
    return str(tables_dir)


def test_range_bounds_are_inclusive_and_statuses_are_case_sensitive(spark, tmp_path):
    write_table(
        tmp_path,
        "metric_limits",
        [{"metric": "speed", "low_limit": 0.0, "high_limit": 100.0}],
    )
    metrics = [
        {"speed": 0.0},
        {"speed": 100.0},
        {"speed": -0.5},
        {"speed": 100.5, "brake_status": "Buono"},
        None,
    ]
    assert sorted(
        quality.range_check(
            spark, write_readings(tmp_path, list(enumerate(metrics)))
        ).collect()
    ) == [
        (3, "speed", "A", "low", -0.5, None),
        (4, "brake_status", "A", "unknown", None, "Buono"),
        (4, "speed", "A", "high", 100.5, None),
    ]


def test_duplicate_plates_conflict_only_when_powertrains_differ(spark, tmp_path):
    vehicles = [
        ("A", "termic"),
        ("A", "Termic"),
        ("B", "hybrid"),
        ("B", None),
        ("b", "hybrid"),
        *[(None, None)] * 2,
    ]
    write_table(
        tmp_path,
        "vehicles",
        [
            {"license_plate": plate, "powertrain": powertrain}
            for plate, powertrain in vehicles
        ],
    )
    assert sorted(fleet_list.duplicate_plates(spark, str(tmp_path)).collect()) == [
        ("A", 2, ["Termic", "termic"], True),
        ("B", 2, ["hybrid"], False),
    ]
