"""Test stop and line inference on synthetic networks with known ground truth."""

import random
from datetime import timedelta

import pytest

from buspulse.plans import routes
from buspulse.sources.tables import read_table
from tests import brute_force
from tests.awkward import write_table
from tests.records import BASE_TIME


def learn_network_from_journeys(
    spark, tables_dir, journeys: dict[str, list[tuple]]
) -> routes.RouteNetwork:
    """Infer a network from simulated buses that serve their stops and halt in traffic at two random points per leg."""
    rng, readings = random.Random(0), []
    for plate, stops in journeys.items():
        for stop_index, (stop, next_stop) in enumerate(
            zip(stops, [*stops[1:], stops[-1]])
        ):
            for step, progress in enumerate(
                [0.0, *sorted(rng.random() for _ in range(5))]
            ):
                position = [
                    a + progress * (b - a) + rng.uniform(-0.00008, 0.00008)
                    for a, b in zip(stop, next_stop)
                ]
                gps = dict(zip(("latitude", "longitude"), position))
                metrics = {
                    "gps": gps,
                    "speed": 20.0 * (step % 2),
                    "num_psg": stop_index,
                }
                time = BASE_TIME + timedelta(seconds=20 * (6 * stop_index + step))
                readings.append(
                    {
                        "license_plate": plate,
                        "reading_time": time,
                        "collected_metrics": metrics,
                    }
                )
    write_table(
        tables_dir,
        "readings",
        [reading | {"reading_id": i} for i, reading in enumerate(readings)],
    )
    return routes.infer_route_network(read_table(spark, str(tables_dir), "readings"))


def test_lines_sharing_a_leg_are_not_merged(spark, tmp_path):
    lines = {
        name: [
            (44.6 + 0.005 * step, 11.4 + side * 0.007 * max(abs(step - 3.5) - 0.5, 0))
            for step in range(8)
        ]
        for name, side in (("west", -1), ("east", 1))
    }
    true_lines = {f"BUS{i}": list(lines)[i % 2] for i in range(100)}
    journeys = {
        plate: lines[true_lines[plate]][i // 2 % 4 :][:5][:: (-1) ** (i // 8)]
        for i, plate in enumerate(true_lines)
    }
    network = learn_network_from_journeys(spark, tmp_path, journeys)

    inferred_lines = [
        (row.license_plate, row.line_id) for row in network.trip_lines.collect()
    ]
    assert brute_force.group_by_label(inferred_lines) == brute_force.group_by_label(
        true_lines.items()
    )
    assert [
        row["count"] for row in network.line_stops.groupBy("line_id").count().collect()
    ] == [8, 8]


@pytest.mark.parametrize("buses", [12, 1_200])
def test_stops_stay_distinct_as_fleet_size_grows(spark, tmp_path, buses):
    line = [(44.6 + 0.005 * step, 11.4) for step in range(5)]
    network = learn_network_from_journeys(
        spark, tmp_path, {f"BUS{i}": line[:: (-1) ** i] for i in range(buses)}
    )
    stops = sorted(
        (row.latitude, row.longitude) for row in network.line_stops.collect()
    )
    assert len(stops) == 5 and all(
        brute_force.metres(inferred, expected) < 15
        for inferred, expected in zip(stops, line)
    )
