"""Tests for bus bunching detection. All GPS tracks are synthetic."""

import math
from collections import Counter
from datetime import timedelta
from unittest import mock

import pytest

from buspulse.functions.geo import EARTH_RADIUS_M
from buspulse.operators import proximity
from buspulse.operators.ordered import SLICE_DIVISOR_SETTING
from buspulse.plans.bunching import (
    _filter_moving_buses,
    _resample_positions,
    bus_bunching,
)
from buspulse.plans.bunching_sql import BUS_BUNCHING_SQL
from buspulse.sources.folders import materialize
from buspulse.sources.tables import read_table
from tests.awkward import write_table
from tests.comparing import assert_matches_sql, collect_rows
from tests.records import BASE_TIME
from tests.test_plans import get_executed_plan


def make_track(
    plate: str | None, ticks: range, longitude: float | None = 9.0, step_m: float = 50
) -> list[dict]:
    """Build readings for a bus that moves north by ``step_m`` metres per 10-second tick."""
    return [
        dict(
            license_plate=plate,
            reading_time=BASE_TIME + timedelta(seconds=10 * tick),
            collected_metrics={
                "gps": {
                    "latitude": 45 + math.degrees(step_m * tick / EARTH_RADIUS_M),
                    "longitude": longitude,
                }
            },
        )
        for tick in ticks
    ]


def write_tracks(tables_dir, *tracks: list[dict]) -> str:
    readings = [reading for track in tracks for reading in track]
    write_table(
        tables_dir,
        "readings",
        [reading | {"reading_id": i} for i, reading in enumerate(readings)],
    )
    return str(tables_dir)


def test_bunching_requires_two_consecutive_minutes_and_two_moving_buses(
    spark, tmp_path
):
    def make_offsets(num_ticks: int, start_m: float = 0) -> dict[int, float]:
        return {tick: start_m + 50 * tick for tick in range(num_ticks)}

    # Each scenario gets its own longitude and maps plate -> tick -> northward offset in metres.
    scenarios = [
        {"A": make_offsets(13), "B": make_offsets(13, 150), "C": make_offsets(20, 300)},
        {"BRIEF1": make_offsets(12), "BRIEF2": make_offsets(20)},
        {
            "GAP1": make_offsets(24),
            "GAP2": {
                tick: north_m
                for tick, north_m in make_offsets(24).items()
                if tick != 12
            },
        },
        {
            "PARKED1": dict.fromkeys(range(30), 0),
            "PARKED2": dict.fromkeys(range(30), 10),
        },
        {
            "PASSING": {tick: 25 * tick - 190 for tick in range(30)},
            "WAITING": dict.fromkeys(range(29), 0) | {29: -500},
        },
        {
            plate: {tick: max(tick - 20, 0) * 110 for tick in range(23)}
            for plate in ("LEAVING1", "LEAVING2")
        },
    ]
    readings = [
        dict(
            license_plate=plate,
            reading_time=BASE_TIME + timedelta(seconds=10 * tick - 69.5),
            collected_metrics={
                "gps": {
                    "latitude": 45 + math.degrees(north_m / EARTH_RADIUS_M),
                    "longitude": longitude,
                }
            },
        )
        for longitude, buses in enumerate(scenarios)
        for plate, track in buses.items()
        for tick, north_m in track.items()
    ]
    write_table(
        tmp_path,
        "readings",
        [reading | {"reading_id": i} for i, reading in enumerate(readings)],
    )

    start = BASE_TIME - timedelta(seconds=60)
    assert sorted(
        tuple(row.values()) for row in collect_rows(bus_bunching(spark, str(tmp_path)))
    ) == [
        ("A", "B", start, start + timedelta(seconds=120), pytest.approx(150)),
        ("B", "C", start, start + timedelta(seconds=120), pytest.approx(150)),
        ("LEAVING1", "LEAVING2", start, start + timedelta(seconds=220), 0),
    ]


def test_bus_bunching_matches_sql(spark, samples):
    tables_dir = str(samples / "sf0.1")
    assert_matches_sql(bus_bunching(spark, tables_dir), tables_dir, BUS_BUNCHING_SQL)


def test_position_replication_across_grid_cells_is_bounded(spark, tmp_path):
    tables_dir = write_tracks(
        tmp_path,
        *[
            make_track(f"BUS{i}", range(100), 9 + i // 2 / 100 + i % 2 / 500)
            for i in range(20)
        ],
    )
    with mock.patch.object(
        proximity, "materialize", wraps=proximity.materialize
    ) as materialize_spy:
        assert_matches_sql(
            bus_bunching(spark, tables_dir), tables_dir, BUS_BUNCHING_SQL
        )

    (replicated_df,) = materialize_spy.call_args.args
    assert replicated_df.count() < 3 * 20 * 100


def test_keeps_first_duplicate_and_ignores_rows_without_plate_or_position(
    spark, tmp_path
):
    ticks = range(30)
    invalid_tracks = (
        make_track("B", range(14, 15), None),
        make_track("NAN", ticks, math.nan),
        make_track("FAR", ticks, math.inf),
    )
    tables_dir = write_tracks(
        tmp_path,
        *invalid_tracks,
        *[make_track(plate, ticks) for plate in ("", "B", "B", None)],
        make_track("", ticks, 10),
    )

    runs = [
        (row["plate_a"], row["plate_b"], row["run_start"])
        for row in collect_rows(bus_bunching(spark, tables_dir))
    ]
    assert sorted(runs) == [
        ("", "B", BASE_TIME),
        ("", "B", BASE_TIME + timedelta(seconds=150)),
    ]


@pytest.mark.parametrize("divisor", [1, 1000], ids=["hours", "less_than_a_tick"])
def test_moving_bus_filter_spans_time_slices_with_single_scan(
    spark, tmp_path, setting, divisor
):
    setting(SLICE_DIVISOR_SETTING, divisor)
    multi_hour_ticks = range(-400, 400)
    gapped_tracks = [
        make_track("BROKEN", ticks)
        for ticks in (range(-6, 7), range(8, 20), range(21, 35))
    ]
    tables_dir = write_tracks(
        tmp_path,
        make_track("CREEPING", multi_hour_ticks, step_m=0.3),
        make_track("PARKED", multi_hour_ticks, step_m=0),
        *gapped_tracks,
    )
    moving_df = _filter_moving_buses(
        materialize(_resample_positions(read_table(spark, tables_dir, "readings")))
    )

    assert get_executed_plan(moving_df).count("FileScan") == 1
    assert Counter(row.license_plate for row in moving_df.collect()) == {
        "CREEPING": 800,
        "BROKEN": 13 + 14,
    }
