"""Bus bunching detection: find pairs of buses that travel close together."""

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, sequence, sqrt

from buspulse.functions.geo import AXES, to_cartesian_m, distance_m, position
from buspulse.functions.times import HOUR_US, SECOND_US, floor_to
from buspulse.operators.history import get_distinct_gps_fixes
from buspulse.operators.ordered import SlicedOrder
from buspulse.operators.proximity import ProximityThreshold, proximity_join
from buspulse.operators.rows import last_per_key, alias_columns
from buspulse.operators.scans import break_on_gap
from buspulse.sources.folders import materialize
from buspulse.sources.tables import read_table

TICK_US = 10 * SECOND_US
MAX_GAP_M = 200.0
MIN_TRAVEL_M = 200.0
MIN_RUN_US = 120 * SECOND_US

_MIN_TICKS = MIN_RUN_US // TICK_US + 1
_TICK_GAP_BREAK = break_on_gap("tick_us", TICK_US)
_BUS_TICK_KEY = ["license_plate", "tick_us"]
_PAIR_KEY = ("plate_a", "plate_b")
_BUS_TICK_ORDER = SlicedOrder(
    keys=("license_plate",), order=("tick_us",), slice_width=HOUR_US
)
_PAIR_TICK_ORDER = SlicedOrder(keys=_PAIR_KEY, order=("tick_us",), slice_width=HOUR_US)
# In this self-join every position is also a search centre. Grid cells of 1.6 km replicate each one
# about twice, and still contain few buses per tick.
_RADII_PER_CELL = 8


def bus_bunching(spark: SparkSession, tables: str) -> DataFrame:
    """Find runs of at least two minutes in which two moving buses stayed within 200 metres of each other.

    Positions are compared every ten seconds, and a missing position for either bus ends the run. Both buses must
    get over 200 metres from their starting positions, which excludes parked ones. Three buses yield three pairs.
    """
    positions = materialize(
        _filter_moving_buses(
            materialize(_resample_positions(read_table(spark, tables, "readings")))
        )
    )
    points = positions.selectExpr(
        "license_plate", "struct(latitude, longitude, tick_us as time_us)"
    )
    left = points.toDF("plate_a", "centre")
    right = points.toDF("plate_b", "site")
    nearby_pairs = (
        proximity_join(
            left,
            right,
            ProximityThreshold(MAX_GAP_M, micros=0),
            points_per_key=1_000,
            reaches_per_cell=_RADII_PER_CELL,
        )
        .filter("plate_a < plate_b")
        .select(
            *_PAIR_KEY,
            *alias_columns(
                tick_us=col("site.time_us"),
                gap_m=distance_m(col("centre"), col("site")),
            ),
        )
    )
    runs = materialize(
        _PAIR_TICK_ORDER.runs(nearby_pairs, _TICK_GAP_BREAK, _MIN_TICKS, gap_m=F.sum)
    )
    departures = materialize(_find_departure_ticks(runs, positions))
    for plate_col in _PAIR_KEY:
        with_departure = runs.join(
            departures.withColumnRenamed("license_plate", plate_col),
            [plate_col, "first"],
        )
        runs = with_departure.filter("departure_us <= last").drop("departure_us")
    return runs.selectExpr(
        *_PAIR_KEY,
        "timestamp_micros(first) as run_start",
        "timestamp_micros(last) as run_end",
        "gap_m / length as avg_gap_m",
    )


def _resample_positions(readings: DataFrame) -> DataFrame:
    """Resample each bus's position to ticks, using its latest GPS fix since the previous tick."""
    fixes = get_distinct_gps_fixes(readings).withColumn(
        "tick_us", floor_to(col("time_us") + (TICK_US - 1), TICK_US)
    )
    return last_per_key(fixes, _BUS_TICK_KEY, ["time_us"]).select(
        *_BUS_TICK_KEY, "latitude", "longitude"
    )


def _filter_moving_buses(positions: DataFrame) -> DataFrame:
    """Drop segments of consecutive ticks that are too short, or cover too little distance, to contain a run.

    This stops buses parked at a depot from producing pairs. A single shuffle by bus and slice is reused
    both to find the segments and to join them back to their positions.
    """
    # Spark infers this filter on only one side of the join, and exchange reuse requires identical plans on both.
    positions = positions.filter("license_plate is not null and tick_us is not null")
    tick_slice = _BUS_TICK_ORDER.slice_at(positions, "tick_us")
    positions = positions.repartition("license_plate", tick_slice)
    coordinates = to_cartesian_m(position())
    bbox_cols = {
        f"{bound}_{axis}": coordinates[axis]
        for axis in AXES
        for bound in ("low", "high")
    }
    bbox_aggs = {name: F.min if name.startswith("low") else F.max for name in bbox_cols}
    segments = _BUS_TICK_ORDER.runs(
        positions.select(*_BUS_TICK_KEY, *alias_columns(**bbox_cols)),
        _TICK_GAP_BREAK,
        _MIN_TICKS,
        **bbox_aggs,
    )
    bbox_diagonal = sqrt(
        reduce(add, [(col(f"high_{axis}") - col(f"low_{axis}")) ** 2 for axis in AXES])
    )
    # A one-metre tolerance covers rounding and the difference between arc and chord length.
    moving_segments = segments.filter(bbox_diagonal > MIN_TRAVEL_M - 1)
    slices = sequence(
        _BUS_TICK_ORDER.slice_at(moving_segments, "first"),
        _BUS_TICK_ORDER.slice_at(moving_segments, "last"),
    )
    spans = moving_segments.select(
        *alias_columns(plate=col("license_plate"), slice=explode(slices)),
        "first",
        "last",
    )
    same_slice = (col("license_plate") == col("plate")) & (tick_slice == col("slice"))
    in_segment = col("tick_us").between(col("first"), col("last"))
    # Segments do not overlap, so the inner join cannot duplicate positions. A semi-join would add another shuffle.
    return positions.join(spans.hint("merge"), same_slice & in_segment).select(
        *positions.columns
    )


def _find_departure_ticks(runs: DataFrame, positions: DataFrame) -> DataFrame:
    """For each bus and run start (``first``), find the earliest tick it is over ``MIN_TRAVEL_M`` from its origin."""
    bus_runs = runs.select(
        explode(array(*_PAIR_KEY)).alias("license_plate"), "first", "last"
    )
    spans = bus_runs.groupBy("license_plate", "first").agg(F.max("last").alias("last"))
    origins = spans.withColumn("tick_us", col("first")).join(positions, _BUS_TICK_KEY)
    return (
        _explode_ticks(origins.select(*spans.columns, position().alias("origin")))
        .join(positions.hint("merge"), _BUS_TICK_KEY)
        .filter(distance_m(col("origin"), position()) > MIN_TRAVEL_M)
        .groupBy("license_plate", "first")
        .agg(F.min("tick_us").alias("departure_us"))
    )


def _explode_ticks(spans: DataFrame) -> DataFrame:
    """Explode each span into one row per tick. Spark underestimates the result size, so joins must not broadcast it."""
    return spans.withColumn("tick_us", explode(sequence("first", "last", lit(TICK_US))))
