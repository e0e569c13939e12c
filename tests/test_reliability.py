"""Test survival curves and fault code reports against hand-computed results and reference SQL, using synthetic data."""

from datetime import timedelta

import pytest

from buspulse.fleet import TELEMETRY_TOPICS
from buspulse.plans.reliability import engine_light_survival, fault_code_report
from buspulse.plans.reliability_sql import ENGINE_LIGHT_SURVIVAL_SQL, FAULT_CODES_SQL
from tests.awkward import write_table
from tests.comparing import assert_matches_sql
from tests.records import BASE_TIME, BASE_TIME_MS, make_record


def test_survival_measures_service_time_to_first_engine_light_and_keeps_censored_buses_at_risk(
    spark, tmp_path
):
    seconds = {
        "A": [0, 60, 60, 120],
        "B": [0, 60, 180.001],
        "C": [0, 120, 500],
        "D": [1, 121, 241],
        None: [0, 60],
    }
    times = [
        (plate, BASE_TIME + timedelta(seconds=second))
        for plate in seconds
        for second in seconds[plate]
    ]
    readings = [
        dict(reading_id=i, license_plate=plate, reading_time=time)
        for i, (plate, time) in enumerate(times)
    ]
    readings += [
        dict(
            reading_id=100 + i,
            license_plate="TIE",
            reading_time=BASE_TIME,
            collected_metrics={powertrain: {}},
        )
        for i, powertrain in enumerate(["hybrid", "electric"])
    ]
    alarms = [
        ("A", "enginelight", 60),
        ("A", "enginelight", 999),
        ("B", "panicbutton", 0),
        ("C", "enginelight", 999),
    ]
    alarms += [("TIE", "enginelight", -1), ("STRANGER", "enginelight", 0)]
    events = [
        dict(
            event_id=i,
            license_plate=plate,
            event_type=event_type,
            event_time=BASE_TIME + timedelta(seconds=second),
        )
        for i, (plate, event_type, second) in enumerate(alarms)
    ]
    write_table(tmp_path, "readings", readings)
    write_table(tmp_path, "critical_events", events)

    assert sorted(engine_light_survival(spark, str(tmp_path)).collect()) == [
        ("electric", 0, 1, 1, 0, 0.0),
        ("termic", 1, 4, 1, 1, 0.75),
        ("termic", 2, 2, 1, 0, 0.375),
        ("termic", 4, 1, 0, 1, 0.375),
    ]


def test_fault_code_report_ignores_duplicate_records_and_non_string_codes(
    spark, tmp_path
):
    def make_reading(plate: str, second: int, **extra_fields) -> dict:
        fields = {"license_plate": plate, "timestamp": BASE_TIME_MS + 1000 * second}
        return make_record(TELEMETRY_TOPICS + "termic", fields | extra_fields)

    records = [
        make_reading(
            "A",
            0,
            firmware="2.1",
            diagnostics={"codes": ["D1", 7, None, ["D2"], {"a": "D2"}, "D1", "é "]},
        ),
        make_reading("A", 0, firmware="2.1", diagnostics={"codes": ["REPEAT"]}),
        make_reading("A", 5, firmware="2.1", diagnostics={"codes": ["D1"]}),
        make_reading("B", 0, diagnostics={"codes": "D1"}, firmware="2.1"),
        make_reading("C", 0, diagnostics=[{"codes": ["D1"]}], firmware="2.1"),
        make_reading("D", 0, diagnostics={"codes": {"a": "D1"}}, firmware="2.1"),
        make_reading("A", 9, firmware=2.1, diagnostics={"codes": ["7"]}),
        make_reading("E", 0),
    ]
    write_table(tmp_path, "topic_records", records)
    report_df = fault_code_report(spark, str(tmp_path))

    assert sorted(report_df.drop("first_seen", "last_seen").collect()) == [
        ("2.1", "D1", 3, 2, 1, 4),
        ("2.1", "é ", 1, 1, 1, 4),
        ("unknown", "7", 1, 1, 1, 2),
    ]
    assert_matches_sql(report_df, str(tmp_path), FAULT_CODES_SQL)


@pytest.mark.parametrize(
    ("report", "sql"),
    [
        (engine_light_survival, ENGINE_LIGHT_SURVIVAL_SQL),
        (fault_code_report, FAULT_CODES_SQL),
    ],
    ids=["survival", "fault_codes"],
)
def test_report_matches_reference_sql(spark, tables, report, sql):
    assert_matches_sql(report(spark, tables), tables, sql)
