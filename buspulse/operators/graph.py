"""Connected components and shortest paths. Each iteration is materialized to a work folder to truncate lineage."""

import heapq
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    floor,
    greatest,
    inline,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    try_add,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from buspulse.operators.rows import join_group_aggregates, alias_columns
from buspulse.schemas import DOUBLE, BOOLEAN, LONG, struct_of
from buspulse.sources.folders import Location, materialize, create_work_folder

CELL_KEY = ("cell_y", "cell_x")

_REACHED_SCHEMA = struct_of(cell_y=LONG, cell_x=LONG, cost=DOUBLE, pending=BOOLEAN)
# Adjacency is symmetric, so only four of a cell's eight neighbours need to be checked.
_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by the component's minimum node ID.

    Only nodes with an edge (``source``, ``target``) to another node are returned.

    Each iteration runs union-find on every Arrow batch, assigns each node the root with the minimum hash
    across its batches, and contracts the graph. This shrinks even a long chain by a constant factor
    (Lacki et al., "Connected Components at Scale via Local Contractions", 2018). No task holds more than a batch.
    """
    with create_work_folder(edges.sparkSession).scratch() as scratch:
        components = _contract_graph(edges, scratch)
        min_nodes = components.groupBy("component").agg(F.min("node").alias("least"))
        return materialize(
            join_group_aggregates(components, min_nodes, "component").selectExpr(
                "node", "least as component"
            )
        )


def relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace the node ID in ``column`` with its component ID. Isolated nodes keep their own ID."""
    lookup = components.select(
        col("node").alias(column), col("component").alias("_component")
    )
    joined = df.join(lookup, column, "left")
    return joined.withColumn(column, coalesce("_component", column)).select(*df.columns)


def with_regions(cells: DataFrame) -> DataFrame:
    """Add a unique ``node`` ID to distinct grid cells, and a ``region`` ID shared by adjacent cells."""
    cells = materialize(cells.withColumn("node", monotonically_increasing_id()))
    neighbours = [
        struct(
            *alias_columns(
                cell_y=try_add("cell_y", lit(dy)), cell_x=try_add("cell_x", lit(dx))
            )
        )
        for dy, dx in _NEIGHBOUR_OFFSETS
    ]
    edges = cells.select(col("node").alias("source"), inline(array(*neighbours))).join(
        cells.select(col("node").alias("target"), *CELL_KEY), list(CELL_KEY)
    )
    return relabel(
        cells.withColumn("region", col("node")), "region", connected_components(edges)
    )


def grid_shortest_paths(
    links: DataFrame, origins: DataFrame, tile_size: int = 16
) -> DataFrame:
    """Compute the minimum ``cost`` of reaching each cell from any cell in ``origins``.

    Each link is a directed edge from ``cell_y``, ``cell_x`` to ``to_y``, ``to_x`` with a non-negative ``cost``.
    Dijkstra's algorithm runs in parallel on square tiles, and paths that leave a tile continue in the next
    iteration. The iteration count therefore depends on the tile boundaries a path crosses, not on its edge count.
    """
    tile_columns = {
        "tile_y": floor(col("cell_y") / tile_size),
        "tile_x": floor(col("cell_x") / tile_size),
    }
    leaves_tile = (floor(col("to_y") / tile_size) != col("tile_y")) | (
        floor(col("to_x") / tile_size) != col("tile_x")
    )
    tiled_links = (
        links.withColumns(tile_columns)
        .withColumn("leaves_tile", leaves_tile)
        .groupBy(*tile_columns)
    )
    reached = origins.select(
        *CELL_KEY, *alias_columns(cost=lit(0.0), pending=lit(True))
    )
    while True:
        frontier = (
            reached.where("pending").withColumns(tile_columns).groupBy(*tile_columns)
        )
        candidates = tiled_links.cogroup(frontier).applyInArrow(
            _explore_tile, _REACHED_SCHEMA
        )
        # Ties go to the explored entry, so a cell is pending only after its cost strictly decreases.
        best = F.min(struct("cost", "pending")).alias("best")
        reached = materialize(
            candidates.unionByName(reached)
            .groupBy(*CELL_KEY)
            .agg(best)
            .select(*CELL_KEY, "best.*")
        )
        if reached.where("pending").isEmpty():
            return reached.drop("pending")


def union_find(num_nodes: int, endpoints: np.ndarray) -> np.ndarray:
    """Return the minimum node index in each node's set, given a 2 x E array of edge ``endpoints``.

    Each iteration attaches the larger of two connected roots to the smaller and applies path compression,
    until no edge spans two trees.
    """
    parent = np.arange(num_nodes)
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return parent


def _contract_graph(edges: DataFrame, scratch: Location) -> DataFrame:
    """Find components by recursive contraction, labelling each with an arbitrary member node."""
    endpoints = alias_columns(
        source=least("source", "target"), target=greatest("source", "target")
    )
    edges = materialize(
        edges.select(*endpoints).where("source != target").distinct(), scratch
    )
    if edges.isEmpty():
        return edges.limit(0).toDF("node", "component")
    hashed_edges = edges.withColumns(
        {"source_hash": xxhash64("source"), "target_hash": xxhash64("target")}
    )
    roots = hashed_edges.mapInArrow(_find_roots_by_batch, "node bigint, root bigint")
    labels = materialize(
        roots.groupBy("node").agg(min_by("root", xxhash64("root")).alias("component")),
        scratch,
    )
    contracted = relabel(relabel(edges, "source", labels), "target", labels)
    return relabel(labels, "component", _contract_graph(contracted, scratch))


def _find_roots_by_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # The hash is a bijection on 64-bit integers, so it uniquely identifies each node.
        hashes = np.concatenate([batch["source_hash"], batch["target_hash"]])
        _, first_indices, endpoints = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        nodes = np.concatenate([batch["source"], batch["target"]])[first_indices]
        yield pa.record_batch(
            {
                "node": nodes,
                "root": nodes[union_find(len(nodes), endpoints.reshape(2, -1))],
            }
        )


def _explore_tile(links: pa.Table, frontier: pa.Table) -> pa.Table:
    adjacency = defaultdict(list)
    for link in links.to_pylist():
        adjacency[link["cell_y"], link["cell_x"]].append(link)
    queue = sorted(
        (entry["cost"], entry["cell_y"], entry["cell_x"], False)
        for entry in frontier.to_pylist()
    )
    reached = {}
    while queue:
        cost, cell_y, cell_x, is_outside_tile = heapq.heappop(queue)
        if (cell_y, cell_x) not in reached:
            reached[cell_y, cell_x] = {
                "cell_y": cell_y,
                "cell_x": cell_x,
                "cost": cost,
                "pending": is_outside_tile,
            }
            for link in adjacency[cell_y, cell_x]:
                heapq.heappush(
                    queue,
                    (
                        cost + link["cost"],
                        link["to_y"],
                        link["to_x"],
                        link["leaves_tile"],
                    ),
                )
    return pa.Table.from_pylist(
        list(reached.values()), to_arrow_schema(_REACHED_SCHEMA)
    )
