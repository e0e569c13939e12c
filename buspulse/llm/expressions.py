"""Column expressions for strings and arrays. All run in at most O(n log n) time in the input length."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    floor,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from buspulse.operators.rows import alias_columns

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """Split ``text`` into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def named_struct(**fields: Column) -> Column:
    return struct(*alias_columns(**fields))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluated once. Spark has no subexpression elimination inside array functions."""
    return transform(array(value), lambda bound: body(bound))[0]


def case_when(cases: Iterable[tuple[Column, Column | str]]) -> Column:
    """Return the value of the first case whose condition is true, or null if none is."""
    return coalesce(*[when(condition, value) for condition, value in cases])


def total(numbers: Column, data_type: str = "bigint") -> Column:
    return aggregate(numbers, lit(0).cast(data_type), lambda acc, x: acc + x)


def map_adjacent_pairs(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``combine`` to each pair of adjacent elements."""
    num_pairs = greatest(size(values) - 1, lit(0))
    return zip_with(
        F.slice(values, 1, num_pairs), F.slice(values, 2, num_pairs), combine
    )


def prefix_sums(numbers: Column) -> Column:
    """Compute inclusive prefix sums with a Hillis-Steele scan, doubling the stride on each pass."""

    def apply_scan_step(sums: Column, exponent: Column) -> Column:
        stride = F.pow(lit(2), exponent).cast("int")
        return transform(sums, lambda x, i: x + coalesce(get(sums, i - stride), lit(0)))

    return let(
        numbers,
        lambda values: aggregate(
            sequence(lit(0), floor(log2(size(values) + 1))), values, apply_scan_step
        ),
    )


def matches(text: Column, pattern: Column | str) -> Column:
    """Return the leftmost non-overlapping matches of ``pattern``, which must not match the empty string.

    Each has its ``value``, its ``start`` and exclusive ``end`` in code points, and the ``gap`` of text before it.
    """

    def locate_matches(values: Column) -> Column:
        gaps = when(
            size(values) > 0, F.slice(split(text, lit(pattern)), 1, size(values))
        ).otherwise(values)
        return let(
            zip_with(
                gaps, values, lambda gap, value: named_struct(gap=gap, value=value)
            ),
            add_offsets,
        )

    def add_offsets(segments: Column) -> Column:
        ends = prefix_sums(
            transform(
                segments, lambda segment: length(segment.gap) + length(segment.value)
            )
        )
        return zip_with(
            segments,
            ends,
            lambda segment, end: named_struct(
                start=end - length(segment.value),
                end=end,
                value=segment.value,
                gap=segment.gap,
            ),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)
