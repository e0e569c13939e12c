"""Size-balanced sharding, using range partitioning on sampled splitters."""

from bisect import bisect_right

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    crc32,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    when,
    xxhash64,
)

from buspulse.functions.lookup import json_literal, search_sorted
from buspulse.llm.corpus import (
    pack_inputs,
    read_documents,
    text_or_empty,
    unpack_inputs,
)
from buspulse.llm.expressions import named_struct
from buspulse.llm.ranges import with_position
from buspulse.operators.rows import alias_columns
from buspulse.sources.folders import materialize

DEFAULT_NUM_SHARDS = 8


def stored_size() -> Column:
    """Return the size of the text in UTF-8 bytes, plus one byte for a separator."""
    return octet_length(text_or_empty()).cast("bigint") + 1


def assign_shards(
    docs: DataFrame,
    shards: int = DEFAULT_NUM_SHARDS,
    key: str = "text",
    size: Column | None = None,
    tolerance: float = 0.02,
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, its consecutive 0-based position within the shard.

    Rows are range-partitioned by the hash of ``key``, using splitters from a size-weighted sample; oversized
    ranges are subdivided, even within a single key. A shard is a contiguous range of that order. Rows with
    equal keys share a shard, unless that would move its boundary by more than ``tolerance`` times the mean
    shard size. A shard therefore deviates from the mean size by at most twice the tolerance or one row. The
    result does not depend on the sample.

    Null keys form one group. A null text has size 1, and a null or smaller ``size`` is treated as 1. Ties are
    broken by the hash of ``doc_id``, including nulls, and duplicate rows each get a slot. Texts are never
    split, so with few or very large rows some shards stay empty. Empty input yields empty output. Existing
    ``shard`` and ``slot`` columns are overwritten.
    """
    if shards < 1:
        raise ValueError(f"shards must be positive, got {shards}")
    size = greatest(stored_size() if size is None else size, lit(1)).cast("bigint")
    sort_keys = {
        "key": xxhash64(key),
        "tie": xxhash64("doc_id"),
        "row_id": monotonically_increasing_id(),
    }
    packed = materialize(pack_inputs(docs, size=size, **sort_keys))
    positioned = with_position(packed, list(sort_keys), "size")
    total_size = packed.agg(F.sum("size")).first()[0] or 0
    boundaries = (
        _find_shard_boundaries(positioned, total_size, shards, tolerance)
        if total_size
        else []
    )

    sharded = positioned.withColumn(
        "shard", search_sorted(boundaries, col("rows_before"))
    )
    return unpack_inputs(
        sharded,
        "shard",
        slot=col("rows_before")
        - json_literal([0, *boundaries], "array<bigint>")[col("shard")],
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet to ``path/shard=<n>/``. Multiple tasks write each shard; file name order follows slot order."""
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def shard_assignment(spark: SparkSession, tables: str) -> DataFrame:
    """Assign every document to one of eight shards of near-equal byte size, keeping duplicates adjacent."""
    checksum = crc32(text_or_empty().cast("binary"))
    metadata_cols = alias_columns(
        size=stored_size(), text_crc32=checksum, text_hash=xxhash64("text")
    )
    doc_metadata = read_documents(spark, tables).select("doc_id", *metadata_cols)
    return assign_shards(doc_metadata, key="text_hash", size=col("size")).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' as law",
        "shard",
        "slot",
        "cast(null as int) as grown_shard",
    )


def _find_shard_boundaries(
    positioned: DataFrame, total_size: int, shards: int, tolerance: float
) -> list[int]:
    """Return the starting row offset of each shard after the first.

    Only the bounds of one row and its key group are collected per boundary.
    """
    targets = [total_size * shard // shards for shard in range(1, shards)]
    start = named_struct(size=col("size_before"), rows=col("rows_before"))
    end = named_struct(
        size=col("size_before") + col("size"), rows=col("rows_before") + 1
    )
    contains_target = search_sorted(targets, end["size"] - 1) > search_sorted(
        targets, start["size"] - 1
    )
    boundary_rows = collect_list(when(contains_target, array(start, end)))
    groups = positioned.groupBy("key").agg(
        *alias_columns(edges=array(F.min(start), F.max(end)), holders=boundary_rows)
    )
    candidates = sorted(groups.select(explode("holders"), "edges").collect())

    def find_nearest_boundary(target: int) -> int:
        candidate = candidates[
            bisect_right(candidates, target, key=lambda row: row[0][0].size) - 1
        ]
        row_bound, group_bound = (
            min(bounds, key=lambda bound: abs(bound.size - target))
            for bounds in candidate
        )
        return (
            group_bound
            if abs(group_bound.size - target) <= tolerance * total_size / shards
            else row_bound
        ).rows

    return sorted(map(find_nearest_boundary, targets))
