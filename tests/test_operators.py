"""Tests that the slice-, tile- and grid-partitioned operators match naive reference implementations."""

import math
import random
from itertools import combinations, groupby, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from buspulse.operators import simplify
from buspulse.operators.graph import connected_components, grid_shortest_paths
from buspulse.operators.lookback import trailing_aggregates
from buspulse.operators.ordered import SlicedOrder
from buspulse.operators.proximity import (
    ProximityThreshold,
    cluster_by_proximity,
    proximity_join,
)
from buspulse.operators.scans import (
    FirstAfter,
    LastBefore,
    MaxBefore,
    RunCount,
    RunningSum,
    RunNumber,
    RunStart,
    break_on_change,
    break_on_gap,
)
from buspulse.operators.windows import SlidingWindows
from tests import brute_force
from tests.comparing import assert_same_rows

SITE_SCHEMA = "struct<latitude: double, longitude: double, time_us: bigint>"


@pytest.fixture(scope="module")
def series() -> list[dict]:
    rng = random.Random(5)
    return [
        {
            "key": key,
            "at": timestamp,
            "value": rng.choice([None, None, 1, 1, 1, 2, 9]) if key != "void" else None,
        }
        for key, size in (("hot", 150), ("single", 1), ("sparse", 12), ("void", 5))
        for timestamp in sorted(rng.sample(range(-100, 200), size))
    ]


@pytest.mark.parametrize("slice_width", [1, 7, 1000])
def test_scan_results_are_independent_of_slice_width(spark, series, slice_width):
    breaks = break_on_change("value") | break_on_gap("at", 3)
    actual = SlicedOrder(("key",), ("at",), slice_width).scan(
        spark.createDataFrame(series, "key string, at long, value long"),
        last=LastBefore("value"),
        following=FirstAfter("value"),
        greatest=MaxBefore("value"),
        total=RunningSum("at"),
        run=RunNumber(breaks),
        runs=RunCount(breaks),
        start=RunStart("at", breaks),
    )

    expected = []
    for _, group in groupby(series, key=lambda row: row["key"]):
        rows = list(group)
        run_starts = [rows[0]["at"]]
        run_starts += [
            b["at"]
            for a, b in pairwise(rows)
            if a["value"] != b["value"] or b["at"] - a["at"] > 3
        ]
        for index, row in enumerate(rows):
            preceding = [
                other["value"] for other in rows[:index] if other["value"] is not None
            ]
            following = [
                other["value"]
                for other in rows[index + 1 :]
                if other["value"] is not None
            ]
            started_runs = [start for start in run_starts if start <= row["at"]]
            neighbours = {
                "last": next(reversed(preceding), None),
                "following": next(iter(following), None),
            }
            cumulative = {
                "greatest": max(preceding, default=None),
                "total": sum(other["at"] for other in rows[: index + 1]),
            }
            expected.append(
                row
                | neighbours
                | cumulative
                | {
                    "run": len(started_runs),
                    "runs": len(run_starts),
                    "start": started_runs[-1],
                }
            )
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(("slice_width", "min_length"), [(1, 2), (7, 1), (20, 3)])
def test_runs_are_merged_across_slices(spark, series, slice_width, min_length):
    df = spark.createDataFrame(series, "key string, at long, value long").withColumn(
        "total", col("at")
    )
    order = SlicedOrder(("key",), ("at",), slice_width)
    actual = order.runs(
        df, break_on_change("value") | break_on_gap("at", 3), min_length, total=F.sum
    )

    runs = []
    for row in series:
        key, timestamp, value = row.values()
        if (
            not runs
            or (runs[-1]["key"], runs[-1]["value"]) != (key, value)
            or timestamp - runs[-1]["last"] > 3
        ):
            if runs and runs[-1]["key"] == key:
                runs[-1]["next"] = timestamp
            runs.append(
                {
                    "key": key,
                    "value": value,
                    "first": timestamp,
                    "next": None,
                    "length": 0,
                    "total": 0,
                }
            )
        runs[-1].update(
            last=timestamp,
            length=runs[-1]["length"] + 1,
            total=runs[-1]["total"] + timestamp,
        )
    assert_same_rows(actual, [run for run in runs if run["length"] >= min_length])


@pytest.mark.parametrize("slice_width", [2, 7])
def test_previous_and_next_rows_are_found_across_slices(spark, series, slice_width):
    order = SlicedOrder(("key",), ("at",), slice_width)
    df = spark.createDataFrame(series, "key string, at long, value long")
    actual = order.with_next(order.with_previous(df, "value", within=3), within=3)

    expected = [
        row | {"previous_at": None, "previous_value": None, "next_at": None}
        for row in series
    ]
    for previous, current in pairwise(expected):
        if previous["key"] == current["key"] and current["at"] - previous["at"] <= 3:
            previous["next_at"] = current["at"]
            current.update(previous_at=previous["at"], previous_value=previous["value"])
    assert_same_rows(actual, expected)


def test_trailing_aggregate_bounds_are_inclusive(spark, series):
    df = spark.createDataFrame(series, "key string, at long, value long")
    query_points = [("hot", timestamp) for timestamp in range(-110, 220, 3)] + [
        ("absent", 0)
    ]
    duplicated_points_df = spark.createDataFrame(
        query_points * 2, "key string, at long"
    )
    actual = trailing_aggregates(
        duplicated_points_df, df, "key", "at", 10, {"value": F.sum}
    )

    expected = []
    for key, timestamp in query_points:
        values = [
            row["value"]
            for row in series
            if row["key"] == key
            and timestamp - 10 <= row["at"] <= timestamp
            and row["value"]
        ]
        expected.append(
            {"key": key, "at": timestamp, "value": sum(values) if values else None}
        )
    assert_same_rows(actual, expected)


def test_batch_sliding_windows_aggregate_across_slices(spark):
    times = random.Random(2).choices(range(-3000, 3000), k=600)
    df = spark.createDataFrame(
        [("k", time, 1) for time in times], "key string, time long, n long"
    )
    actual = SlidingWindows(size_ms=6, slide_ms=2).aggregate(
        df, "key", "time", [F.sum("n").alias("n")]
    )

    counts = {
        start: sum(start <= time < start + 6 for time in times)
        for start in range(-3010, 3010, 2)
    }
    assert_same_rows(
        actual,
        [
            {"key": "k", "window_start": start, "n": n}
            for start, n in counts.items()
            if n
        ],
    )


@pytest.mark.parametrize("batch_rows", [30, 100, 250])
def test_track_simplification_buffers_at_most_one_batch_and_one_chunk(
    spark, setting, monkeypatch, batch_rows
):
    gps_fixes = spark.range(6_000).selectExpr(
        "string(id % 2) as license_plate",
        "id * 1000000 as time_us",
        "id as reading_id",
        "44 + sin(id / 40) / 100 as latitude",
        "11 + id / 1e5 as longitude",
    )
    expected = sorted(
        simplify.simplify_tracks(gps_fixes, 25.0, piece_rows=100).collect()
    )
    original_func = simplify._essential

    def call_with_size_check(time_us, *args):
        if len(time_us) > batch_rows + 100:
            raise ValueError(f"{len(time_us)} fixes at once")
        return original_func(time_us, *args)

    monkeypatch.setattr(simplify, "_essential", call_with_size_check)
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    assert (
        sorted(simplify.simplify_tracks(gps_fixes, 25.0, piece_rows=100).collect())
        == expected
    )
    assert 120 < len(expected) < 6_000


@pytest.mark.parametrize("batch_edges", [20, 10_000], ids=["many_batches", "one_batch"])
def test_connected_components_on_path_star_and_random_edges(
    spark, setting, batch_edges
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", batch_edges)
    rng = random.Random(4)
    edges = list(pairwise(rng.sample(range(200), 200))) + [
        (500, leaf) for leaf in range(400, 499)
    ]
    edges += [tuple(rng.sample(range(-90, -1), 2)) for _ in range(40)]
    actual = connected_components(
        spark.createDataFrame(edges, "source long, target long")
    ).collect()

    nodes = {node for edge in edges for node in edge}
    assert brute_force.group_by_label(actual) == brute_force.find_connected_components(
        nodes, edges
    )
    assert all(
        row.component <= row.node and (row.component, row.component) in actual
        for row in actual
    )


def test_shortest_paths_can_cross_tile_boundaries_repeatedly(spark):
    rng = random.Random(6)
    cells = [(y, x) for y in range(-3, 3) for x in range(-3, 3)]
    edges = [
        (*a, *b, rng.choice([0.0, 1.0, 5.0, 20.0]))
        for a in cells
        for b in cells
        if math.dist(a, b) == 1
    ]
    edges = rng.sample(edges, 85)
    actual = grid_shortest_paths(
        spark.createDataFrame(
            edges, "cell_y long, cell_x long, to_y long, to_x long, cost double"
        ),
        spark.createDataFrame([(0, 0)], "cell_y long, cell_x long"),
        tile_size=3,
    )

    assert {
        (row.cell_y, row.cell_x): row.cost for row in actual.collect()
    } == brute_force.compute_shortest_path_costs(edges, (0, 0))


def generate_sites(count: int) -> list[tuple]:
    """Generate ``count`` random sites each in a town, on either side of the antimeridian and near the North Pole."""
    rng = random.Random(count)
    areas = [
        (44.5, 11.3, 0.03),
        (0.0, 179.99, 0.01),
        (0.0, -179.99, 0.01),
        (89.98, 0, 180),
    ]
    return [
        (
            latitude + rng.uniform(-0.02, 0.02),
            longitude + rng.uniform(-spread, spread),
            rng.randint(-150, 150),
        )
        for latitude, longitude, spread in areas
        for _ in range(count)
    ]


def are_within_reach(
    site_a: tuple, site_b: tuple, threshold: ProximityThreshold
) -> bool:
    return (
        abs(site_a[2] - site_b[2]) <= threshold.micros
        and brute_force.metres(site_a[:2], site_b[:2]) <= threshold.metres
    )


@pytest.mark.parametrize("reaches_per_cell", [2, 8], ids=["narrow", "wide"])
@pytest.mark.parametrize("points_per_key", [10, 100_000], ids=["salted", "plain"])
def test_proximity_join_finds_all_pairs_within_threshold(
    spark, points_per_key, reaches_per_cell
):
    threshold = ProximityThreshold(1000.0, 60)
    centres = generate_sites(8)
    points = generate_sites(60)
    actual = proximity_join(
        spark.createDataFrame(zip(centres), f"centre {SITE_SCHEMA}"),
        spark.createDataFrame(zip(points), f"site {SITE_SCHEMA}"),
        threshold,
        points_per_key,
        reaches_per_cell,
    )

    expected = [
        (centre, point)
        for centre in centres
        for point in points
        if are_within_reach(centre, point, threshold)
    ]
    assert sorted(
        (tuple(row.centre), tuple(row.site)) for row in actual.collect()
    ) == sorted(expected)


def test_proximity_clustering_is_exact_when_bounds_are_inconclusive(spark):
    rng = random.Random(8)
    threshold = ProximityThreshold(1000.0, 30)
    sites = generate_sites(25) + [(10.0, 10.0, 0)] * 60
    # Pairs of dense groups, offset diagonally to fall just inside or just outside the distance threshold.
    for pair_index in range(24):
        for shift in (0.0, 0.0077 + 0.00003 * pair_index):
            corner = (20 + pair_index / 10 + shift, 20 + shift)
            sites += [
                (
                    *(coord + rng.uniform(0, 0.002) for coord in corner),
                    rng.randint(0, 59),
                )
                for _ in range(25)
            ]
    # Two diamond-shaped groups, in metres from (0, 0), connected only through a pair of non-corner sites.
    for north, east, bridge_offset in ((1428, 285, 220), (285, 1428, -220)):
        offsets = [
            (250, 0, 0),
            (-250, 0, 20),
            (0, 250, 5),
            (0, -250, 5),
            (-bridge_offset, bridge_offset, 10),
        ]
        sites += [
            ((north + dy) / 111_195, (east + dx) / 111_195, time)
            for dy, dx, time in offsets
        ]
    actual = cluster_by_proximity(
        spark.createDataFrame(enumerate(sites), f"point_id long, site {SITE_SCHEMA}"),
        threshold,
    )

    edges = [
        (a, b)
        for a, b in combinations(range(len(sites)), 2)
        if are_within_reach(sites[a], sites[b], threshold)
    ]
    assert brute_force.group_by_label(
        actual.collect()
    ) == brute_force.find_connected_components(range(len(sites)), edges)
