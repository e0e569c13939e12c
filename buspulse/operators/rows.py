"""Shared DataFrame helpers for aliasing, reshaping, deduplication by key and skew-tolerant joins."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    inline,
    lit,
    max_by,
    min_by,
    percentile_approx,
    pmod,
    struct,
    xxhash64,
)

_SALT_BUCKETS = 1024
_QUANTILE_ACCURACY = 10_000


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within the context for reuse across outputs. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def precomputed(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``cached``, but populate the cache eagerly so that concurrent readers do not duplicate the work."""
    with cached(rows):
        rows.count()
        yield rows


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column to its keyword name, for use in ``select``, ``groupBy``, ``agg`` and ``struct``."""
    return [column.alias(name) for name, column in columns.items()]


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


def with_optimizer_barrier(column: Column) -> Column:
    """Wrap an expensive ``select`` column in a single-row generator so Catalyst does not inline it into filters."""
    return explode(array(column))


def approx_quantiles(value: Column, **probabilities: float) -> list[Column]:
    """Return aggregates for the named quantiles, using one mergeable sketch with a rank error of at most 0.01%."""
    estimates = percentile_approx(
        value, list(probabilities.values()), _QUANTILE_ACCURACY
    )
    return [estimates[index].alias(name) for index, name in enumerate(probabilities)]


def unpivot_cases(
    rows: DataFrame,
    label_column: str,
    cases: Mapping[str, Mapping[str, Column]],
    keep: Sequence[str],
) -> DataFrame:
    """Unpivot to one row per input row and case, with ``keep``, the case name in ``label_column`` and its columns.

    All cases must have the same columns. An optional column named ``where`` acts as a filter on the
    case's rows and is dropped from the output.
    """
    structs = [
        struct(lit(name).alias(label_column), *alias_columns(**columns))
        for name, columns in cases.items()
    ]
    unpivoted = rows.select(*keep, inline(array(*structs)))
    return (
        unpivoted.filter(col("where")).drop("where")
        if "where" in unpivoted.columns
        else unpivoted
    )


def bounded_sample(rows: DataFrame, row_hash: Column, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows, taking those with the smallest 64-bit ``row_hash``.

    Rows are prefiltered by hash, because the combined top-k candidates of all tasks would grow with the input.
    """
    fraction = 2 * max_rows / max(rows.count(), 1)
    return (
        rows.filter(row_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(row_hash)
        .limit(max_rows)
    )


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order``, which must have no ties. Duplicates are combined map-side."""
    return _select_one_per_key(rows, keys, order, min_by)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the last row per key by ``order``, with ``aggregates`` computed over all rows for that key."""
    return _select_one_per_key(rows, keys, order, max_by, **aggregates)


def with_group_aggregates(
    rows: DataFrame, key: str, row_id: str, **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row without shuffling a large group into a single task.

    Rows are salted by ``row_id``, and each group's aggregates are replicated only to the salts present in it.
    """
    salted = rows.withColumn("_salt", pmod(xxhash64(row_id), lit(_SALT_BUCKETS)))
    group_aggregates = salted.groupBy(key).agg(
        *alias_columns(**aggregates), collect_set("_salt").alias("_salt")
    )
    return salted.join(
        group_aggregates.withColumn("_salt", explode("_salt")), [key, "_salt"]
    ).drop("_salt")


def join_group_aggregates(
    rows: DataFrame, group_aggregates: DataFrame, key: str
) -> DataFrame:
    """Join rows to their group aggregates on ``key`` so that adaptive query execution (AQE) can split a hot key.

    AQE splits a skewed join only if both sides come directly from a shuffle, which an aggregation by the join
    key does not. A generator hides the aggregates' partitioning from the planner, forcing an extra shuffle.
    """
    return rows.join(
        group_aggregates.withColumn(key, with_optimizer_barrier(col(key))), key
    )


def _select_one_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    select_fn: Callable[..., Column],
    **aggregates: Column,
) -> DataFrame:
    value_columns = [
        name for name in rows.columns if name not in keys and name not in aggregates
    ]
    grouped = rows.groupBy(*keys)
    if len(order) == 1:
        # Aggregating each column separately keeps numeric types in a hash aggregation; a struct would force a sort.
        return grouped.agg(
            *[select_fn(name, order[0]).alias(name) for name in value_columns],
            *alias_columns(**aggregates),
        )
    selected_row = select_fn(struct(*value_columns), struct(*order)).alias("_row")
    return grouped.agg(selected_row, *alias_columns(**aggregates)).select(
        *keys, "_row.*", *aggregates
    )
