"""Record-level tests for the ten-second window feeds."""

from buspulse.streaming.short_windows import DueShortWindowJob
from tests.records import BASE_TIME_MS, make_telemetry_record
from tests.restarting import append_and_process


def test_window_fires_on_watermark_and_for_each_record_within_allowed_lateness(
    workspace,
):
    early_records = [
        make_telemetry_record(0, speed=20.0),
        make_telemetry_record(19.5, "CLOCK"),
    ]
    assert (
        append_and_process(DueShortWindowJob(workspace), early_records)
        .result()
        .filter(f"window_start = {BASE_TIME_MS}")
        .isEmpty()
    )

    fire_trigger = make_telemetry_record(20, "CLOCK")
    late_slow = make_telemetry_record(1, speed=0.0)
    late_fast = make_telemetry_record(2, speed=40.0)
    close_trigger = make_telemetry_record(50, "CLOCK")
    too_late = make_telemetry_record(3, speed=99.0)
    job = append_and_process(
        DueShortWindowJob(workspace),
        [fire_trigger, late_slow, late_fast, close_trigger, too_late],
    )

    firings_df = (
        job.result()
        .filter(f"window_start = {BASE_TIME_MS}")
        .select("firing_no", "feed", "late_record_id", "measure")
    )
    assert sorted(firings_df.collect()) == [
        (1, "speed", None, 20.0),
        (3, "speed", late_fast["record_id"], 20.0),
    ]
    watermarks_df = (
        job.watermarks.read()
        .orderBy("record_id")
        .selectExpr(f"watermark_ms - {BASE_TIME_MS}")
    )
    assert [row[0] for row in watermarks_df.collect()] == [
        None,
        -10_001,
        9_499,
        9_999,
        9_999,
        9_999,
        39_999,
    ]
