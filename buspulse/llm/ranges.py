"""Compute each row's exact position in a global sort order, using range partitioning on sampled boundaries."""

from collections.abc import Sequence
from itertools import accumulate, count

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from buspulse.functions.lookup import json_literal, search_sorted
from buspulse.operators.rows import alias_columns
from buspulse.schemas import LONG

_RANGES_PER_PARTITION = 8
_MAX_RANGES = 32_768
_SAMPLES_PER_RANGE = 16
# A range whose load exceeds this multiple of the target load is split again.
_MAX_RANGE_LOAD = 2.0


def with_position(
    df: DataFrame,
    order_by: Sequence[str],
    size_col: str,
    samples: int = _SAMPLES_PER_RANGE,
) -> DataFrame:
    """Add ``rows_before`` and ``size_before``: the count and ``size_col`` sum of the preceding rows in sort order.

    ``df`` is scanned several times and should be materialized. The ``order_by`` columns must be numeric or string,
    non-null, and together form a unique key. The rows are shuffled once, and a window runs within each range.
    Only about ``samples`` keys and one summary per range are collected to the driver, for at most 32,768 ranges.
    """
    range_id, range_stats = compute_balanced_ranges(df, order_by, size_col, samples)
    preceding_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def get_range_offset(metric: str) -> Column:
        totals = [
            range_stats[index][metric] if index in range_stats else 0
            for index in range(max(range_stats, default=0))
        ]
        return json_literal(list(accumulate(totals, initial=0)), ArrayType(LONG))[
            col("_range")
        ]

    position_cols = {
        "rows_before": get_range_offset("rows") + F.count("*").over(preceding_window),
        "size_before": get_range_offset("size")
        + zeroifnull(F.sum(size_col).over(preceding_window)),
    }
    return df.withColumn("_range", range_id).withColumns(position_cols).drop("_range")


def compute_balanced_ranges(
    df: DataFrame, order_by: Sequence[str], size_col: str, samples: int
) -> tuple[Column, dict[int, Row]]:
    """Return a range id column, and the ``rows``, ``size`` and ``load`` of each non-empty range.

    A row's load is the fraction of one range that it fills, weighted equally by size and row count, so that
    neither large nor empty rows cause skew. Keys are sampled in proportion to load, and the sample quantiles
    become the range boundaries. Overloaded ranges are resampled and split again.
    """
    key = struct(*order_by)
    key_schema = df.select(*order_by).schema
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_ranges = min(_RANGES_PER_PARTITION * num_partitions, _MAX_RANGES)
    total_rows, total_size = df.agg(F.count("*"), F.sum(size_col)).first()
    load = least(
        lit(1.0),
        (col(size_col) / (total_size or 1) + 1 / (total_rows or 1)) * num_ranges / 2,
    )

    boundaries, range_id, overloaded_ranges = set(), lit(0), [0]
    for attempt in count():
        random_value = shiftrightunsigned(xxhash64(key, lit(attempt)), 11) / 2.0**53
        sample = df.filter(
            (random_value < load * samples) & range_id.isin(overloaded_ranges)
        )
        boundaries.update(
            _compute_range_boundaries(
                sample.select(key, greatest(load, lit(1 / samples))).collect()
            )
        )
        range_id = search_sorted(
            [boundary.asDict() for boundary in sorted(boundaries)], key, key_schema
        )
        aggregations = alias_columns(
            rows=F.count("*"), size=F.sum(size_col), load=F.sum(load)
        )
        range_stats = {
            row.no: row
            for row in df.groupBy(range_id.alias("no")).agg(*aggregations).collect()
        }
        overloaded_ranges = [
            index
            for index, stats in range_stats.items()
            if stats.load > _MAX_RANGE_LOAD
        ]
        if not overloaded_ranges:
            return range_id, range_stats


def _compute_range_boundaries(sample: list[Row]) -> list[Row]:
    """Return the sampled keys at which the estimated cumulative load would overflow the current range."""
    boundaries, range_load = [], 0.0
    for key, load in sorted(sample):
        if range_load + load > 1:
            boundaries.append(key)
            range_load = 0.0
        range_load += load
    return boundaries
