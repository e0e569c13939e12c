"""Tests that model training, iterative and multi-stage jobs handle empty input tables."""

import pytest

from buspulse.plans import (
    archive,
    bunching,
    incidents,
    maps,
    models,
    occupancy,
    quality,
    reliability,
)
from buspulse.streaming import fleet_board, short_windows, system


@pytest.mark.parametrize(
    "job",
    [
        archive.minute_rollup_refresh,
        bunching.bus_bunching,
        fleet_board.fleet_wide_dashboard,
        incidents.incident_clusters,
        maps.travel_times_from_hub,
        models.battery_temperature_model,
        models.engine_light_risk,
        models.vehicle_usage_clusters,
        occupancy.occupancy_forecast,
        quality.drift_check,
        reliability.engine_light_survival,
        reliability.fault_code_report,
        short_windows.due_short_window_feeds,
        system.fleet_end_to_end,
    ],
    ids=lambda job: job.__name__,
)
def test_empty_input_returns_no_rows(spark, empty_tables, job):
    assert job(spark, empty_tables).collect() == []
