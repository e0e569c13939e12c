"""An exact set similarity join that emits only enough edges to merge components, without enumerating all pairs.

Input rows have a ``row_id``, their current ``component``, its ``component_size``, and their ``shingles``.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from buspulse.operators.graph import union_find
from buspulse.operators.rows import join_group_aggregates, alias_columns
from buspulse.sources.folders import Location, materialize

BLOCK_SHINGLES = 2**17
# Each row counts as at least this many shingles, which also caps the number of rows per block.
_MIN_ROW_LOAD = 256


def is_similar(
    overlap: Column | np.ndarray, size_sum: Column | np.ndarray, percent: int
) -> Column | np.ndarray:
    """Return whether the Jaccard similarity is at least ``percent``, using integer arithmetic."""
    return 100 * overlap >= percent * (size_sum - overlap)


def find_cross_component_links(
    sets: DataFrame,
    percent: int,
    scratch: Location,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return edges (``source``, ``target``) that connect any two components containing similar sets.

    Prefix filtering produces groups of candidate rows. Each group is split into blocks of bounded size, and
    each task compares two blocks and returns a spanning forest. Rows in a group's largest component are not
    compared with each other, so the cost of a large near-duplicate cluster scales with the rows outside it.
    """
    candidates = materialize(_build_candidate_groups(sets, percent), scratch)
    tiles = _assign_tiles(candidates, block_shingles).join(
        sets.select("row_id", "shingles"), "row_id"
    )

    def compare_blocks(tile: pa.Table) -> pa.Table:
        return _find_spanning_links(tile, percent)

    return tiles.groupBy("group", "low", "high").applyInArrow(
        compare_blocks, "source bigint, target bigint"
    )


def _build_candidate_groups(sets: DataFrame, percent: int) -> DataFrame:
    """Assign rows to candidate groups so that similar rows from different components share a ``group``.

    Shingles are ranked by descending frequency. In each of two similar sets, the rank of their rarest shared
    shingle is at least the size of their overlap (Xiao et al., "Efficient Similarity Joins for Near Duplicate
    Detection", 2008). Shared boilerplate ranks too early to pass this filter. All rows with a given shingle are
    assigned to the group of its largest component, so a row is in few groups however many shingles it shares.
    """
    size = F.size("shingles").cast("bigint").alias("size")
    occurrences = sets.select(
        "row_id",
        "component",
        "component_size",
        size,
        explode("shingles").alias("shingle"),
    )
    shared_shingles = occurrences.groupBy("shingle").count().filter("count > 1")
    rank = (
        row_number()
        .over(Window.partitionBy("row_id").orderBy(desc("count"), "shingle"))
        .cast("bigint")
    )
    ranked = join_group_aggregates(occurrences, shared_shingles, "shingle").withColumn(
        "place", rank
    )
    prefixes = ranked.filter(f"100 * place >= {percent} * size")

    # The smaller of two similar sets has a larger share of its shingles in the overlap, so its prefix is shorter.
    in_short_prefix = (100 + percent) * col("place") >= 2 * percent * col("size")
    has_candidates = bool_or(in_short_prefix) & (
        F.min("component") < F.max("component")
    )
    largest_component = F.max(struct("component_size", "component")).component
    groups = (
        prefixes.groupBy("shingle")
        .agg(*alias_columns(group=largest_component, is_open=has_candidates))
        .filter("is_open")
    )
    return (
        join_group_aggregates(prefixes, groups, "shingle")
        .select("group", "row_id", "component", "size")
        .distinct()
    )


def _assign_tiles(candidates: DataFrame, block_shingles: int) -> DataFrame:
    """Replicate each row once per block pair (``low``, ``high``) that includes its own ``block``.

    Rows outside the group's largest component get the lowest block numbers.
    """
    is_outer = col("component") != col("group")

    def count_blocks(condition: Column) -> Column:
        return ceil(
            F.sum(when(condition, greatest("size", lit(_MIN_ROW_LOAD))).otherwise(0))
            / block_shingles
        )

    block_counts = candidates.groupBy("group").agg(
        *alias_columns(outer=count_blocks(is_outer), inner=count_blocks(~is_outer))
    )
    row_hash = xxhash64("row_id")
    num_outer = col("outer")
    num_inner = col("inner")
    block = when(is_outer, pmod(row_hash, num_outer)).otherwise(
        num_outer + pmod(row_hash, num_inner)
    )
    other_block = explode(
        sequence(lit(0), when(is_outer, num_outer + num_inner).otherwise(num_outer) - 1)
    )
    return (
        join_group_aggregates(candidates, block_counts, "group")
        .select(
            "group",
            "row_id",
            "component",
            *alias_columns(block=block, partner=other_block),
        )
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
    )


def _find_spanning_links(tile: pa.Table, percent: int) -> pa.Table:
    """Return a spanning forest of similar components, comparing each low-block set with all high-block sets at once."""
    shingles = tile["shingles"].combine_chunks()
    sizes = shingles.value_lengths().to_numpy().astype(np.int64)
    unique_shingles, codes = np.unique(shingles.flatten(), return_inverse=True)
    components, component_idx = np.unique(tile["component"], return_inverse=True)
    is_low, is_high = (
        tile["block"].to_numpy() == tile[side][0].as_py() for side in ("low", "high")
    )
    high_codes = codes[np.repeat(is_high, sizes)]
    high_sizes = sizes[is_high]
    offsets = np.cumsum(sizes) - sizes
    high_offsets = np.cumsum(high_sizes) - high_sizes

    edges = [np.empty((2, 0), np.int64)]
    for row in np.flatnonzero(is_low & is_high.any()):
        shingle_mask = np.zeros(len(unique_shingles), bool)
        shingle_mask[codes[offsets[row] : offsets[row] + sizes[row]]] = True
        overlaps = np.add.reduceat(
            shingle_mask[high_codes], high_offsets, dtype=np.int64
        )
        neighbours = component_idx[is_high][
            is_similar(overlaps, high_sizes + sizes[row], percent)
        ]
        edges.append(
            np.stack([np.full_like(neighbours, component_idx[row]), neighbours])
        )
    roots = components[union_find(len(components), np.hstack(edges))]
    return pa.table({"source": roots, "target": components}).filter(roots != components)
