"""Tests for streaming job behaviour across micro-batches, using individual records."""

import json
import time
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, input_file_name

from buspulse.fleet import (
    ALARM_TOPICS,
    DASHBOARD_TOPIC,
    PROCESSING_TOPICS,
    STORAGE_TOPIC,
    TELEMETRY_TOPICS,
)
from buspulse.operators.documents import get_undeclared_field
from buspulse.sources.tables import stream_random_draws, stream_table
from buspulse.streaming.counters import SlidingCountJob, WordTotalsJob
from buspulse.streaming.dashboard import DashboardJob
from buspulse.streaming.health import WindowAlarmJob
from buspulse.streaming.job import await_all
from buspulse.streaming.monitor import MonitoredWindowAlarmJob
from buspulse.streaming.short_windows import SpeedWindowJob
from buspulse.streaming.storage import StorageJob
from buspulse.streaming.system import LiveFleetSystem
from buspulse.streaming.tracking import MinuteBoardJob, SilenceAlertJob
from buspulse.thresholds import Thresholds
from tests.awkward import write_table
from tests.comparing import collect_rows
from tests.records import (
    BASE_TIME,
    BASE_TIME_MS,
    make_record,
    summary,
    make_telemetry_record,
)
from tests.restarting import append_and_process


def index_by_window_start(windows, column: str) -> dict:
    """Map each window's start, in seconds since ``BASE_TIME``, to its value of ``column``."""
    return {
        (row["window_start"] - BASE_TIME_MS) // 1000: row[column]
        for row in collect_rows(windows)
    }


def test_late_record_updates_only_open_windows_and_monitor_counts_dropped_windows(
    workspace,
):
    append_and_process(
        MonitoredWindowAlarmJob(workspace),
        [
            make_telemetry_record(0, tyre_pressure=4.0),
            make_telemetry_record(135, plate="BB222BB"),
        ],
    )
    job = append_and_process(
        MonitoredWindowAlarmJob(workspace),
        [make_telemetry_record(1, tyre_pressure=2.0)],
    )

    # At second 135, the watermark (105 seconds behind) has closed the windows that ended by second 30.
    means = index_by_window_start(
        job.windows.read().filter("license_plate = 'AA111AA'"), "avg_tyre_press"
    )
    assert means == {
        start: 4.0 if start + 60 <= 30 else 3.0 for start in range(-55, 5, 5)
    }
    first_batch, second_batch = collect_rows(job.result().orderBy("batch_id"))
    # Those six windows are evicted from state in the batch that closes them.
    assert (
        first_batch["input_rows"],
        first_batch["watermark"],
        first_batch["state_rows"],
    ) == (2, None, 24 - 6)
    assert (
        second_batch["input_rows"],
        second_batch["late_windows_dropped"],
        second_batch["state_rows"],
    ) == (1, 6, 18)
    assert (second_batch["watermark"] - BASE_TIME).total_seconds() == 30


def test_window_alarm_job_publishes_to_both_topics_alarm_feeds_and_dashboard(workspace):
    hot_battery = {"battery_temperature": 40.0}
    records = [
        make_telemetry_record(0, "TERMIC", tyre_pressure=2.5, engine_status="mediocre"),
        make_telemetry_record(
            0, "HYBRID", tyre_pressure=2.6, brake_status="pessimo", hybrid=hot_battery
        ),
        make_record(PROCESSING_TOPICS + "termic", "made-up text that is no JSON"),
        make_record(
            PROCESSING_TOPICS + "termic",
            {"license_plate": "TERMIC", "timestamp": "nan"},
        ),
    ]
    job = append_and_process(
        WindowAlarmJob(
            workspace, thresholds=Thresholds(tyre=2.5, engine=1, brake=1, battery=40.0)
        ),
        records,
    )
    assert job.topics.read().isEmpty() and job.alarm_feeds.read().isEmpty()
    job.finish()

    published = [
        (row["topic"], json.loads(row["payload"]))
        for row in collect_rows(job.topics.read())
    ]
    assert (
        sorted(topic for topic, _ in published)
        == [DASHBOARD_TOPIC] * 24 + [STORAGE_TOPIC] * 24
    )
    assert {(fields["type"], len(fields)) for _, fields in published} == {
        ("termic", 10),
        ("hybrid", 12),
    }
    alarms = {
        (row["alarm"], row["license_plate"])
        for row in collect_rows(job.alarm_feeds.read())
    }
    assert alarms == {
        ("tyre", "TERMIC"),
        ("engine", "TERMIC"),
        ("brake", "HYBRID"),
        ("battery", "HYBRID"),
    }
    assert sorted(row["reason"] for row in collect_rows(job.quarantine.read())) == [
        "corrupt",
        "no_time",
    ]

    dashboard = DashboardJob(workspace.stage("dashboard"))
    dashboard.run(job.topics.subscribe(dashboard.subscription))
    assert sorted(
        row["frame_no"] for row in collect_rows(dashboard.result())
    ) == sorted([*range(1, 12)] * 2)
    board = dashboard.board.read().select("partition_no", "plate_text")
    assert sorted(board.collect()) == [(0, "HYBRID"), (0, "TERMIC")]


def test_window_is_published_when_due_or_updated_and_stored_once_on_close(workspace):
    def get_published_means(job: WindowAlarmJob, topic: str) -> list[float]:
        """Return the mean tyre pressures published to ``topic`` for the window from second -55 to 5."""
        rows = (
            job.topics.read()
            .filter(col("topic") == topic)
            .orderBy("log_offset")
            .collect()
        )
        summaries = [json.loads(row.payload) for row in rows]
        return [
            fields["avg_tyre_press"]
            for fields in summaries
            if fields["window_end"] == BASE_TIME_MS + 5_000
        ]

    def process_batch(*records: dict) -> tuple:
        job = append_and_process(WindowAlarmJob(workspace), list(records))
        return (
            get_published_means(job, DASHBOARD_TOPIC),
            get_published_means(job, STORAGE_TOPIC),
            job.alarm_feeds.read().count(),
        )

    assert process_batch(
        make_telemetry_record(0, tyre_pressure=1.5), make_telemetry_record(19.999)
    ) == ([], [], 0)
    assert process_batch(
        make_telemetry_record(1, tyre_pressure=4.5), make_telemetry_record(20)
    ) == ([3.0], [], 0)
    assert process_batch(
        make_telemetry_record(2, tyre_pressure=4.5), make_telemetry_record(110)
    ) == ([3.0, 3.5], [3.5], 0)

    WindowAlarmJob(workspace).finish()
    assert get_published_means(WindowAlarmJob(workspace), STORAGE_TOPIC) == [3.5]
    with pytest.raises(StreamingQueryException, match="after the end of the input"):
        process_batch(make_telemetry_record(111))


def test_monitor_logs_progress_when_started_directly(spark, workspace, tmp_path):
    write_table(tmp_path, "topic_records", [make_telemetry_record(0)])
    job = MonitoredWindowAlarmJob(workspace)
    await_all(job.start(stream_table(spark, str(tmp_path), job.source)))
    assert job.result().select("batch_id", "input_rows", "state_rows").collect() == [
        (0, 1, 12)
    ]


def test_sliding_count_includes_event_arriving_milliseconds_late(workspace):
    append_and_process(
        SlidingCountJob(workspace),
        [{"draw_id": 1, "word_id": 7, "ts_ms": ms} for ms in (1_000, 1_006)],
    )
    job = append_and_process(
        SlidingCountJob(workspace), [{"draw_id": 2, "word_id": 7, "ts_ms": 1_000}]
    )
    counts = dict(job.result().select("window_start", "event_count").collect())
    assert counts == {996: 2, 998: 2, 1_000: 2, 1_002: 1, 1_004: 1, 1_006: 1}


def test_record_arriving_days_late_updates_minute_totals(workspace):
    append_and_process(
        MinuteBoardJob(workspace),
        [
            make_telemetry_record(0, "A", num_psg=1),
            make_telemetry_record(0, "B", num_psg=2),
            make_telemetry_record(300_000),
        ],
    )
    job = append_and_process(
        MinuteBoardJob(workspace),
        [
            make_telemetry_record(59, "A", num_psg=10),
            make_telemetry_record(30, "C", num_psg=20),
        ],
    )
    assert job.result().orderBy("minute_start").select(
        "buses", "passengers"
    ).collect() == [(3, 32), (1, 0)]


def test_speed_window_is_emitted_only_when_due(workspace):
    assert (
        append_and_process(
            SpeedWindowJob(workspace), [make_telemetry_record(0, speed=20.0)]
        )
        .feeds.read()
        .isEmpty()
    )
    job = append_and_process(
        SpeedWindowJob(workspace),
        [make_telemetry_record(2, speed=0.0), make_telemetry_record(11, speed=0.0)],
    )
    assert index_by_window_start(job.feeds.read(), "avg_speed") == {-9: 20.0}
    job.finish()
    assert (
        index_by_window_start(job.feeds.read(), "avg_speed") == {-9: 20.0, -8: 20.0}
        and job.feeds.read().count() == 2
    )


def test_late_record_can_retract_high_speed_window(workspace):
    append_and_process(
        SpeedWindowJob(workspace),
        [make_telemetry_record(0, speed=20.0), make_telemetry_record(45, speed=0.0)],
    )
    job = append_and_process(
        SpeedWindowJob(workspace), [make_telemetry_record(0.5, speed="2.0")]
    )

    assert index_by_window_start(job.result(), "avg_speed") == dict.fromkeys(
        range(-9, -4), 20.0
    )
    assert job.feeds.read().count() == 10


def test_dashboard_is_blank_until_frame_is_complete(workspace):
    def read_board(job: DashboardJob) -> list[tuple]:
        return sorted(
            (row["partition_no"], row["frame_no"], row["plate_text"])
            for row in collect_rows(job.board.read())
        )

    job = append_and_process(
        DashboardJob(workspace), [summary(0, "A"), summary(0, "C", partition_no=1)]
    )
    assert read_board(job) == [(0, None, ""), (1, None, "")]
    assert job.result().isEmpty()

    job = append_and_process(
        DashboardJob(workspace), [summary(0, "B"), summary(5, "A")]
    )
    assert read_board(job) == [(0, 1, "A"), (0, 1, "B"), (1, None, "")]

    job = append_and_process(
        DashboardJob(workspace), [summary(5, "B"), summary(5, "C", partition_no=1)]
    )
    assert read_board(job) == [(0, 1, "A"), (0, 1, "B"), (1, 1, "C")]
    row = job.board.read().first()
    assert (row.start_text, row.tyre_text, row.battery_text) == (
        "2025-10-26 02:00:00+02:00",
        "2.0 bar",
        "",
    )
    assert (row.tyre_alarm, row.engine_alarm, row.battery_alarm) == (
        "!!! ALLARME !!!",
        "Falso",
        "",
    )


def test_silent_vehicle_alert_opens_on_timeout_and_is_retracted_or_closed(workspace):
    def process_and_get_alerts(*records: dict) -> list[tuple]:
        rows = (
            append_and_process(SilenceAlertJob(workspace), list(records))
            .result()
            .filter("license_plate = 'QUIET'")
            .collect()
        )
        return sorted(
            (
                row.last_heard_ms - BASE_TIME_MS,
                row.resumed_ms and row.resumed_ms - BASE_TIME_MS,
            )
            for row in rows
        )

    assert process_and_get_alerts(
        make_telemetry_record(0, "QUIET"), make_telemetry_record(121)
    ) == [(0, None)]
    assert process_and_get_alerts(make_telemetry_record(60, "QUIET")) == []
    assert process_and_get_alerts(
        make_telemetry_record(200, "QUIET"), make_telemetry_record(9000, "QUIET")
    ) == [(60_000, 200_000), (200_000, 9_000_000)]
    late_records = [
        make_telemetry_record(second, "QUIET") for second in (-500, 180, 4000)
    ]
    assert process_and_get_alerts(*late_records) == [
        (-500_000, 0),
        (200_000, 4_000_000),
        (4_000_000, 9_000_000),
    ]


def test_storage_persists_or_quarantines_every_record_and_prunes_partitions_on_read(
    workspace,
):
    epoch_seconds = BASE_TIME.timestamp()
    out_of_range_window = json.loads(summary(0)["payload"]) | {"window_end": 2**62}
    records = [
        make_record(
            TELEMETRY_TOPICS + "termic",
            {"license_plate": "A", "timestamp": epoch_seconds - 1},
        ),
        make_record(
            TELEMETRY_TOPICS + "termic",
            {"license_plate": "B", "timestamp": epoch_seconds, "firmware": "2.1"},
        ),
        make_record(
            ALARM_TOPICS + "panicbutton",
            {
                "type": "enginelight",
                "timestamp": epoch_seconds,
                "created_at": epoch_seconds,
            },
        ),
        make_record(
            ALARM_TOPICS + "panicbutton",
            {"type": "panicbutton", "timestamp": epoch_seconds},
        ),
        make_record(STORAGE_TOPIC, {"type": "termic", "license_plate": "A"}),
        make_record(STORAGE_TOPIC, out_of_range_window),
        make_record("depot.climate", None),
    ]
    job = append_and_process(StorageJob(workspace), records)

    original_payloads = [
        row.original for row in job.collections.read().orderBy("record_id").collect()
    ]
    assert original_payloads == [None, records[1]["payload"], None]
    assert (
        job.collections.read()
        .filter(get_undeclared_field("$.firmware") == "2.1")
        .count()
        == 1
    )
    assert sorted(row.reason for row in job.quarantine.read().collect()) == [
        "incomplete",
        "no_created_at",
        "no_time",
    ]
    partition_df = job.collections.read("fleet_telemetry_autobus_termic").filter(
        "doc_date = date '2025-10-26'"
    )
    (file_path,) = {row[0] for row in partition_df.select(input_file_name()).collect()}
    assert "/folder=fleet_telemetry_autobus_termic/doc_date=2025-10-26/" in file_path
    plate = col("metadata.license_plate")
    assert (
        job.collections.find_one(
            "fleet_telemetry_autobus_termic", plate == "B"
        ).record_id
        == records[1]["record_id"]
    )
    assert (
        job.collections.find_one("fleet_telemetry_autobus_termic", plate == "C") is None
    )


def wait_until(queries: list, condition) -> None:
    """Wait until ``condition`` returns true, then stop the streaming queries."""
    deadline = time.monotonic() + 300

    def stop_when_done() -> None:
        assert time.monotonic() < deadline, "the job did not get there in time"
        if condition():
            for query in queries:
                query.stop()

    await_all(queries, on_poll=stop_when_done)


def test_live_pipeline_runs_stages_concurrently(spark, workspace, tmp_path):
    pipeline = LiveFleetSystem(replace(workspace, interval="1 second"))
    write_table(tmp_path, pipeline.source, [], part="none-yet")
    queries = pipeline.start(stream_table(spark, str(tmp_path), pipeline.source))
    envelope = {
        "session_id": 1,
        "received_at": BASE_TIME,
        "topic": "fleet/telemetry/autobus/termic",
        "dup": False,
    }
    messages = [
        envelope
        | {
            "message_id": second,
            "mid": second,
            "payload": make_telemetry_record(second, tyre_pressure=3.0)["payload"],
        }
        for second in (1, 30)
    ]
    write_table(tmp_path, pipeline.source, messages)

    # At second 30, the three windows that ended by second 15 are due to be emitted.
    expected = {
        "fleet_telemetry_autobus_termic": 2,
        "fleet_processing_autobus_storage_termic": 3,
    }
    wait_until(
        queries,
        lambda: dict(pipeline.result().select("collection", "documents").collect())
        == expected,
    )


def test_word_totals_job_consumes_random_draw_stream(spark, workspace):
    dictionary = spark.createDataFrame(
        [(0, "zero"), (1, "one"), (2, "never")], "word_id long, word string"
    )
    job = WordTotalsJob(replace(workspace, interval="1 second"), dictionary)
    queries = job.start(stream_random_draws(spark, word_ids=2, per_second=50))
    wait_until(queries, lambda: job.totals.exists() and job.result().count() > 1)
    assert {row.word for row in job.result().collect()} == {"zero", "one"}
