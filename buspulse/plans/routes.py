"""Infer the network of stops and lines from the locations where buses stop.

1. A stop event is a stationary bus during a trip, snapped to a grid of roughly twenty-metre cells.
2. A stop is a region of adjacent cells around which the load changes in a large enough share of stop events. This
   share is independent of the number of buses on the road, so halts in traffic never merge two stops.
3. A leg is an undirected pair of stops that a trip served consecutively. A traversal is one trip travelling one leg.
4. A line is a connected component of legs that are frequently traversed consecutively. This keeps lines
   separate when they only intersect at a stop, or when a bus occasionally switches between them.
5. A leg where trips branch is shared. It does not connect lines; each traversal is assigned to its trip's line.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    try_add,
    try_divide,
    when,
    xxhash64,
)

from buspulse.functions.geo import has_gps_fix, to_grid_cell, position
from buspulse.functions.metrics import metric_columns
from buspulse.operators.graph import (
    CELL_KEY,
    connected_components,
    relabel,
    with_regions,
)
from buspulse.operators.history import BUS_HISTORY, deduplicate_readings, with_trips
from buspulse.operators.rows import last_per_key, alias_columns, with_group_aggregates
from buspulse.operators.scans import LastBefore
from buspulse.sources.folders import materialize, resolve_output_folder
from buspulse.sources.outputs import save
from buspulse.sources.tables import read_table

# Grid cells per degree. The cell width roughly matches the GPS position error.
STOP_GRID = 5000
# Two legs belong to the same line if at least this share of the busier leg's traversals continues onto the other.
MIN_THROUGH_SHARE = 0.05
# Minimum share and minimum number of a leg's traversals that a transition needs to count as a branch.
MIN_BRANCH_SHARE, MIN_BRANCH_RIDES = 0.2, 5
MIN_BOARDING_SHARE = 0.2

_TRIP_KEY = ["license_plate", "trip_start_us"]
_TRIP_HISTORY_ORDER = BUS_HISTORY.per("trip_start_us")


@dataclass(frozen=True)
class RouteNetwork:
    """``line_stops`` has one row per line and stop, ``trip_lines`` one per trip, and ``stop_cells`` maps cells to stops."""

    line_stops: DataFrame
    trip_lines: DataFrame
    stop_cells: DataFrame


def infer_route_network(readings: DataFrame) -> RouteNetwork:
    """Infer stops and lines from readings. IDs are hashes of grid cells, so they are stable across runs on the same roads."""
    stop_events = materialize(_detect_stop_events(readings))
    stop_cells = materialize(_find_stop_cells(stop_events))
    arrivals = materialize(
        _get_stop_arrivals(
            stop_events.join(stop_cells.select(*CELL_KEY, "stop_id"), list(CELL_KEY))
        )
    )

    traversals = materialize(_with_line_ids(arrivals.filter("leg is not null")))
    line_stop_counts = materialize(
        traversals.select(
            "line_id",
            *_TRIP_KEY,
            explode(array("previous_stop", "stop_id")).alias("stop_id"),
        )
        .groupBy("line_id", "stop_id")
        .agg(count_distinct(*_TRIP_KEY).alias("trips"))
    )
    stop_centroids = stop_cells.groupBy("stop_id").agg(
        *[
            (F.sum(axis) / F.sum("calls")).alias(axis)
            for axis in ("latitude", "longitude")
        ]
    )
    line_stops = line_stop_counts.join(stop_centroids, "stop_id").select(
        "line_id", "stop_id", "latitude", "longitude", "trips"
    )
    return RouteNetwork(
        line_stops,
        _assign_trip_lines(stop_events, arrivals, traversals, line_stop_counts),
        stop_cells.select(*CELL_KEY, "stop_id"),
    )


def route_discovery(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write the ``line_stops`` table and return each trip with its line, or null if it served no stop on any line."""
    network = infer_route_network(read_table(spark, tables, "readings"))
    save(network.line_stops, resolve_output_folder(spark, output) / "line_stops")
    return network.trip_lines


def bus_line_stops(spark: SparkSession, tables: str) -> DataFrame:
    """Return the stops of each inferred line, with their coordinates and trip counts."""
    return infer_route_network(read_table(spark, tables, "readings")).line_stops


def route_agreement(spark: SparkSession, tables: str) -> DataFrame:
    """Evaluate the lines inferred from about 80% of the buses against the trips of the held-out buses.

    ``trips`` counts held-out trips serving at least two inferred stops; ``explained`` counts those covered by a single line.
    """
    readings = read_table(spark, tables, "readings")
    is_held_out = pmod(xxhash64("license_plate"), lit(5)) == 0
    network = infer_route_network(readings.filter(~is_held_out))
    visits = _detect_stop_events(readings.filter(is_held_out)).join(
        network.stop_cells, list(CELL_KEY)
    )
    visits = materialize(visits.select(*_TRIP_KEY, "stop_id").distinct())
    line_match_counts = (
        visits.join(network.line_stops, "stop_id")
        .groupBy(*_TRIP_KEY, "line_id")
        .count()
    )
    best_match_counts = line_match_counts.groupBy(*_TRIP_KEY).agg(
        F.max("count").alias("on_best_line")
    )
    trips = (
        visits.groupBy(*_TRIP_KEY)
        .count()
        .filter("count > 1")
        .join(best_match_counts, _TRIP_KEY, "left")
    )
    totals = trips.agg(
        *alias_columns(
            trips=count("*"), explained=count_if(col("count") == col("on_best_line"))
        )
    )
    return totals.withColumn("agreement", try_divide("explained", "trips"))


def _detect_stop_events(readings: DataFrame) -> DataFrame:
    """Return the readings where a bus stopped or its load changed while stationary, plus each trip's first reading.

    The grid cell is null for readings that are only included to represent their trip.
    """
    history = deduplicate_readings(
        readings, **metric_columns("gps.latitude", "gps.longitude", "speed", "num_psg")
    )
    is_stationary = when(has_gps_fix(position()), col("speed") == 0)
    trip_readings = with_trips(
        history.drop("reading_id"),
        stood=LastBefore(is_stationary),
        last_load=LastBefore("num_psg"),
    )
    is_trip_start = col("time_us") == col("trip_start_us")
    load_changed = ~is_trip_start & (col("num_psg") != col("last_load"))
    cell_cols = {
        name: when(is_stationary, index)
        for name, index in to_grid_cell(position(), STOP_GRID).items()
    }
    return trip_readings.filter(
        is_trip_start | (is_stationary & (expr("stood is not true") | load_changed))
    ).select(
        *_TRIP_KEY,
        "time_us",
        "latitude",
        "longitude",
        *alias_columns(**cell_cols, boarding=load_changed),
    )


def _find_stop_cells(stop_events: DataFrame) -> DataFrame:
    """Return the grid cells that belong to a stop, with the ``stop_id`` and the summed coordinates of their stop events."""
    aggregates = alias_columns(
        calls=count("*"),
        boardings=count_if("boarding"),
        latitude=F.sum("latitude"),
        longitude=F.sum("longitude"),
    )
    cells = materialize(
        stop_events.filter("cell_y is not null").groupBy(*CELL_KEY).agg(*aggregates)
    )
    neighbours = cells
    for axis in CELL_KEY:
        neighbours = neighbours.withColumn(
            axis, explode(array(*[try_add(axis, lit(offset)) for offset in (-1, 0, 1)]))
        )
    boarding_shares = neighbours.groupBy(*CELL_KEY).agg(
        (F.sum("boardings") / F.sum("calls")).alias("share")
    )
    cells = cells.join(
        boarding_shares.filter(col("share") >= MIN_BOARDING_SHARE),
        list(CELL_KEY),
        "left_semi",
    )
    stop_cells = with_group_aggregates(
        with_regions(cells), "region", "node", stop_id=F.min(xxhash64(*CELL_KEY))
    )
    return stop_cells.select(*CELL_KEY, "stop_id", "calls", "latitude", "longitude")


def _get_stop_arrivals(stop_events: DataFrame) -> DataFrame:
    """Collapse a trip's consecutive events at the same stop into one arrival, and add the inbound ``leg``."""
    visits = _TRIP_HISTORY_ORDER.scan(
        stop_events.select(*_TRIP_KEY, "time_us", "stop_id"),
        previous_stop=LastBefore("stop_id"),
    )
    endpoints = ("previous_stop", "stop_id")
    leg_id = when(
        col("previous_stop").isNotNull(),
        xxhash64(least(*endpoints), greatest(*endpoints)),
    )
    return visits.filter("previous_stop is distinct from stop_id").withColumn(
        "leg", leg_id
    )


def _with_line_ids(traversals: DataFrame) -> DataFrame:
    """Add ``line_id``. Shared segments are pruned iteratively from their ends until the surrounding legs are consecutive."""
    unshared_traversals = traversals
    while True:
        transitions = materialize(
            _find_frequent_transitions(
                _TRIP_HISTORY_ORDER.scan(
                    unshared_traversals, previous_leg=LastBefore("leg")
                )
            )
        )
        branching_legs = _find_branching_legs(transitions)
        if branching_legs.isEmpty():
            break
        unshared_traversals = materialize(
            unshared_traversals.join(branching_legs, "leg", "left_anti")
        )
    unshared_traversals = materialize(
        relabel(
            unshared_traversals.withColumn("line_id", col("leg")),
            "line_id",
            connected_components(transitions),
        )
    )
    main_lines = last_per_key(
        unshared_traversals.groupBy(*_TRIP_KEY, "line_id").count(),
        _TRIP_KEY,
        ["count", "line_id"],
    ).drop("count")
    return unshared_traversals.unionByName(
        traversals.join(unshared_traversals, [*_TRIP_KEY, "time_us"], "left_anti").join(
            main_lines, _TRIP_KEY
        )
    )


def _find_branching_legs(transitions: DataFrame) -> DataFrame:
    """Return the legs with more than two branches, i.e. more than one per endpoint."""
    leg_transitions = transitions.selectExpr(
        "stack(2, source, source_rides, target, target_rides) as (leg, rides)", "count"
    )
    branches = leg_transitions.filter(
        col("count") >= greatest(MIN_BRANCH_SHARE * col("rides"), lit(MIN_BRANCH_RIDES))
    )
    return branches.groupBy("leg").count().filter("count > 2")


def _find_frequent_transitions(traversals: DataFrame) -> DataFrame:
    """Return the pairs of consecutively traversed legs, as ``source`` and ``target``, that meet ``MIN_THROUGH_SHARE``."""
    leg_cols = ("leg", "previous_leg")
    transitions = (
        traversals.filter("leg != previous_leg")
        .groupBy(*alias_columns(source=least(*leg_cols), target=greatest(*leg_cols)))
        .count()
    )
    for side in ("source", "target"):
        transitions = transitions.join(
            traversals.groupBy(col("leg").alias(side)).agg(
                count("*").alias(f"{side}_rides")
            ),
            side,
        )
    return transitions.filter(
        col("count") >= MIN_THROUGH_SHARE * greatest("source_rides", "target_rides")
    )


def _assign_trip_lines(
    stop_events: DataFrame,
    arrivals: DataFrame,
    traversals: DataFrame,
    line_stop_counts: DataFrame,
) -> DataFrame:
    """Assign each trip the most frequent line among its legs. Single-stop trips fall back to that stop's busiest line."""
    legs_per_line = traversals.groupBy(
        *_TRIP_KEY, col("line_id").alias("ridden_line")
    ).count()
    main_lines = last_per_key(legs_per_line, _TRIP_KEY, ["count", "ridden_line"])
    trip_stop_counts = arrivals.groupBy(*_TRIP_KEY).agg(
        *alias_columns(stops_served=count_distinct("stop_id"), stop_id=F.min("stop_id"))
    )
    # Materialize this side so adaptive query execution can broadcast it or split the trips of a skewed stop.
    busiest_lines = materialize(
        last_per_key(line_stop_counts, ["stop_id"], ["trips", "line_id"])
    )
    return (
        stop_events.select(*_TRIP_KEY)
        .distinct()
        .join(
            trip_stop_counts.join(busiest_lines, "stop_id", "left"), _TRIP_KEY, "left"
        )
        .join(main_lines, _TRIP_KEY, "left")
        .selectExpr(
            "license_plate",
            "timestamp_micros(trip_start_us) as trip_start",
            "zeroifnull(stops_served) as stops_served",
            "coalesce(ridden_line, line_id) as line_id",
        )
    )
