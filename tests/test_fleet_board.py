"""Tests for incremental updates to the fleet dashboard."""

from buspulse.streaming.fleet_board import FleetBoardJob
from tests.records import BASE_TIME_MS, summary
from tests.restarting import append_and_process


def test_dashboard_waits_for_later_window_and_advances_monotonically(workspace):
    def process_and_read_board(*records: dict) -> list:
        board_df = append_and_process(
            FleetBoardJob(workspace), list(records)
        ).board.read()
        return sorted(
            board_df.select("plate_text", "window_start", "frame_buses").collect()
        )

    assert process_and_read_board(summary(0, "A"), summary(0, "B", partition_no=1)) == [
        ("", None, None)
    ]
    assert FleetBoardJob(workspace).result().isEmpty()
    assert process_and_read_board(summary(5, "A"), summary(10, "A")) == [
        ("A", BASE_TIME_MS + 5_000, 1)
    ]

    updated_record = summary(0, "A", partition_no=2)
    late_record = summary(5, "B", partition_no=1)
    assert process_and_read_board(updated_record, late_record) == [
        ("A", BASE_TIME_MS + 5_000, 2),
        ("B", BASE_TIME_MS + 5_000, 2),
    ]
    rows = (
        FleetBoardJob(workspace)
        .result()
        .orderBy("window_start", "plate_text")
        .collect()
    )
    assert [(row.frame_alarmed, row.is_current) for row in rows] == [(2, False)] * 2 + [
        (2, True)
    ] * 2
    assert rows[0].record_id == updated_record["record_id"]
