"""Spatiotemporal joins and clustering. A site is a struct of ``latitude``, ``longitude`` and ``time_us``."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count_distinct,
    exists,
    explode,
    floor,
    greatest,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    size,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from buspulse.functions.geo import AXES, to_cartesian_m, distance_m
from buspulse.functions.times import floor_to
from buspulse.operators.graph import connected_components, relabel
from buspulse.operators.rows import alias_columns
from buspulse.sources.folders import materialize

_DIMENSIONS = (*AXES, "t")
# Pads the grid search radius so that rounding errors cannot exclude a site exactly at the threshold.
_DISTANCE_TOLERANCE_M = 1.0
# Slightly above sqrt(3), so that a cell's diagonal is shorter than the radius.
_CELLS_PER_RADIUS = 1.75
_DENSITY_SAMPLE_FRACTION = 0.01


def site(place: Column, timestamp: Column | str) -> Column:
    return struct(
        *alias_columns(
            latitude=place["latitude"],
            longitude=place["longitude"],
            time_us=unix_micros(timestamp),
        )
    )


@dataclass(frozen=True)
class ProximityThreshold:
    """Maximum distance (``metres``) and time difference (``micros``) for two sites to match, both inclusive."""

    metres: float
    micros: int

    def links(self, one: Column, other: Column) -> Column:
        return (F.abs(one["time_us"] - other["time_us"]) <= self.micros) & (
            distance_m(one, other) <= self.metres
        )

    def along(self, dimension: str) -> float:
        return self.micros if dimension == "t" else self.metres + _DISTANCE_TOLERANCE_M

    def may_link(self, one: Column, other: Column) -> Column:
        """Check whether two bounding boxes are close enough to contain matching sites."""
        gaps = {
            name: greatest(
                one["low"][name] - other["high"][name],
                other["low"][name] - one["high"][name],
                lit(0),
            )
            for name in _DIMENSIONS
        }
        squared_distance = reduce(add, [gaps[axis] ** 2 for axis in AXES])
        return (gaps["t"] <= self.micros) & (
            squared_distance <= (self.metres + _DISTANCE_TOLERANCE_M) ** 2
        )


def proximity_join(
    centres: DataFrame,
    points: DataFrame,
    threshold: ProximityThreshold,
    points_per_key: int = 100_000,
    reaches_per_cell: int = 2,
) -> DataFrame:
    """Join each row of ``centres`` to the ``points`` whose ``site`` is within ``threshold`` of its ``centre``.

    This is an equi-join on a spatiotemporal grid with a cell width of ``reaches_per_cell`` times the threshold.
    Each point belongs to one cell, and each centre is replicated to every cell within range. The join key is
    salted so that the densest cell, estimated from a sample, has about ``points_per_key`` points per salt.

    A centre covers ``1 + 2 / reaches_per_cell`` cells per dimension on average; a zero time threshold joins on
    equal timestamps. Wider cells mean less replication but more comparisons, which pays off with many centres.
    """
    point_coords = _to_spacetime_coordinates(col("site"))
    centre_coords = _to_spacetime_coordinates(col("centre"))
    for name in _DIMENSIONS:
        point_key = point_coords[name]
        centre_key = centre_coords[name]
        if cell_width := reaches_per_cell * threshold.along(name):
            first_cell = floor((centre_key - threshold.along(name)) / cell_width)
            last_cell = floor((centre_key + threshold.along(name)) / cell_width)
            point_key = floor(point_key / cell_width)
            centre_key = explode(sequence(first_cell, last_cell))
        points = points.withColumn(f"_{name}", point_key)
        centres = centres.withColumn(f"_{name}", centre_key)
    cell_columns = [f"_{name}" for name in _DIMENSIONS]
    max_sampled_count = (
        points.sample(_DENSITY_SAMPLE_FRACTION, seed=0)
        .groupBy(*cell_columns)
        .count()
        .agg(F.max("count"))
        .first()[0]
        or 1
    )
    num_salts = math.ceil(max_sampled_count / _DENSITY_SAMPLE_FRACTION / points_per_key)
    points = points.withColumn("_salt", pmod(xxhash64("site"), lit(num_salts)))
    # Materialize the replicated centres so that Spark uses their actual size to decide whether to broadcast them.
    centres = materialize(
        centres.withColumn("_salt", explode(sequence(lit(0), lit(num_salts - 1))))
    )
    join_keys = [*cell_columns, "_salt"]
    return (
        points.join(centres, join_keys)
        .filter(threshold.links(col("centre"), col("site")))
        .drop(*join_keys)
    )


def cluster_by_proximity(points: DataFrame, threshold: ProximityThreshold) -> DataFrame:
    """Assign a ``cluster`` to each ``point_id`` by single-linkage clustering on ``site``.

    Grid cells are small enough that all points in a cell are within ``threshold`` of each other. The graph
    therefore has one node per cell, with a bounded number of neighbours regardless of density. Comparing the
    extreme sites of two cells nearly always determines whether they are linked. The remaining sites are
    compared only for unresolved cell pairs that are not already in the same connected component.
    """
    coordinates = _to_spacetime_coordinates(col("site"))
    cell_indexes = {
        axis: floor(coordinates[axis] * _CELLS_PER_RADIUS / threshold.metres)
        for axis in AXES
    }
    time_bucket = floor_to(coordinates["t"], threshold.micros)
    gridded_points = materialize(
        points.withColumns(
            {
                **coordinates,
                "cell": struct(*alias_columns(**cell_indexes, t=time_bucket)),
            }
        )
    )

    cells = materialize(_summarise_cells(gridded_points))
    members = gridded_points.join(cells.select("cell", "node"), "cell")
    neighbour_pairs = materialize(_find_neighbour_cell_pairs(cells, threshold))
    edges = neighbour_pairs.filter("linked").select("source", "target")
    components = connected_components(edges)

    unresolved_pairs = neighbour_pairs.filter("linked is null").withColumns(
        {"one": col("source"), "other": col("target")}
    )
    cross_component_pairs = relabel(
        relabel(unresolved_pairs, "one", components), "other", components
    ).filter("one != other")
    if not cross_component_pairs.isEmpty():
        components = connected_components(
            edges.unionByName(
                _filter_linked_cell_pairs(cross_component_pairs, members, threshold)
            )
        )
    return relabel(
        members.select("point_id", col("node").alias("cluster")), "cluster", components
    )


def _to_spacetime_coordinates(place: Column) -> dict[str, Column]:
    return {**to_cartesian_m(place), "t": place["time_us"]}


def _box(low: Callable[[str], Column], high: Callable[[str], Column]) -> Column:
    """Build a bounding box struct. ``low`` and ``high`` map a dimension name to its lower and upper bound."""
    corners = {
        corner: struct(*[bound_fn(name).alias(name) for name in _DIMENSIONS])
        for corner, bound_fn in (("low", low), ("high", high))
    }
    return struct(*alias_columns(**corners))


def _summarise_cells(gridded_points: DataFrame) -> DataFrame:
    """Compute each cell's node id, bounding box and extreme sites, and flag cells that have no other sites."""
    extremes = [
        agg_fn("site", name) for name in _DIMENSIONS for agg_fn in (min_by, max_by)
    ]
    extreme_sites = array_distinct(array(*extremes))
    aggregates = alias_columns(
        node=F.min("point_id"),
        box=_box(F.min, F.max),
        outermost=extreme_sites,
        is_whole=size(extreme_sites) == count_distinct("site"),
    )
    return gridded_points.groupBy("cell").agg(*aggregates)


def _find_neighbour_cell_pairs(
    cells: DataFrame, threshold: ProximityThreshold
) -> DataFrame:
    """Return each pair of cells within range once. ``linked`` is null if their extreme sites are inconclusive."""
    # Cells within range are at most two apart, so a cell's neighbours fall in two four-cell blocks per axis.
    left = cells.select(struct("*").alias("one"))
    right = cells.select(struct("*").alias("other"), col("cell.t"))
    for axis in AXES:
        first_block = floor((col(f"one.cell.{axis}") - 2) / 4)
        left = left.withColumn(axis, explode(array(first_block, first_block + 1)))
        right = right.withColumn(axis, floor(col(f"other.cell.{axis}") / 4))
    left = left.withColumn(
        "t", explode(array("one.cell.t", col("one.cell.t") + threshold.micros))
    )

    extremes_match = exists(
        "one.outermost",
        lambda a: exists("other.outermost", lambda b: threshold.links(a, b)),
    )
    is_linked = when(extremes_match, True).when(
        col("one.is_whole") & col("other.is_whole"), False
    )
    return (
        left.join(right.hint("shuffle_hash"), list(_DIMENSIONS))
        .filter("one.cell.t < other.cell.t or one.node < other.node")
        .filter(threshold.may_link(col("one.box"), col("other.box")))
        .select(
            *alias_columns(
                source=col("one.node"), target=col("other.node"), linked=is_linked
            ),
            *alias_columns(source_box=col("one.box"), target_box=col("other.box")),
        )
    )


def _filter_linked_cell_pairs(
    pairs: DataFrame, members: DataFrame, threshold: ProximityThreshold
) -> DataFrame:
    """Keep cell pairs with matching sites, comparing only sites within range of the other cell's bounding box."""
    sites = members.select("node", "site", _box(col, col).alias("spot")).distinct()

    def get_candidate_sites(side: str, other_side: str) -> DataFrame:
        side_sites = pairs.join(sites.withColumnRenamed("node", side), side)
        candidates = side_sites.filter(
            threshold.may_link(col("spot"), col(f"{other_side}_box"))
        )
        return candidates.select(
            struct("source", "target").alias(f"{side}_pair"),
            col("site").alias(f"{side}_site"),
        )

    join_condition = (col("source_pair") == col("target_pair")) & threshold.links(
        col("source_site"), col("target_site")
    )
    return (
        get_candidate_sites("source", "target")
        .join(get_candidate_sites("target", "source"), join_condition, "left_semi")
        .select("source_pair.*")
    )
