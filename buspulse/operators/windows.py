"""Sliding event-time windows and the event-time clock used to detect late records."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    struct,
    timestamp_millis,
    unix_micros,
    unix_millis,
    xxhash64,
    zeroifnull,
)

from buspulse.functions.lookup import search_sorted
from buspulse.functions.times import SECOND_MS, floor_to
from buspulse.operators.ordered import SlicedOrder
from buspulse.operators.rows import bounded_sample
from buspulse.operators.scans import MaxBefore

# Number of consecutive windows per key that one task handles in a batch aggregation.
_WINDOWS_PER_SLICE = 720
_ROWS_PER_TASK = 400_000

_ARRIVALS = SlicedOrder(
    keys=(), order=("arrival_slice", "broker_time", "record_id"), slice_width=1
)
_SLICES_PER_PARTITION = 16
_MAX_SLICES = 32_768
_SAMPLES_PER_SLICE = 4


@dataclass(frozen=True)
class SlidingWindows:
    """Half-open windows of ``size_ms`` that start at every multiple of ``slide_ms``.

    A window fires once event time is ``disorder_ms`` past its end. Late records can update it for
    another ``lateness_ms``.
    """

    size_ms: int
    slide_ms: int
    disorder_ms: int = 0
    lateness_ms: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.slide_ms <= self.size_ms:
            raise ValueError("the slide must be positive and no longer than the window")
        if self.disorder_ms < 0 or self.lateness_ms < 0:
            raise ValueError("disorder and lateness cannot be negative")

    @property
    def grace_ms(self) -> int:
        """Grace period after the window end during which records are still accepted."""
        return self.disorder_ms + self.lateness_ms

    def end(self) -> Column:
        """Return the window end, computed from the ``window_start`` column."""
        return col("window_start") + self.size_ms

    def is_due(self, clock_ms: Column) -> Column:
        return clock_ms >= self.end() + self.disorder_ms

    def is_open(self, clock_ms: Column) -> Column:
        return clock_ms < self.end() + self.grace_ms

    def starts(self, time_ms: Column) -> Column:
        """Return the start times of all windows that contain ``time_ms``."""
        return sequence(
            self._first_start(time_ms),
            floor_to(time_ms, self.slide_ms),
            lit(self.slide_ms),
        )

    def watermark(self, clock_ms: Column) -> Column:
        """Return the watermark: the last millisecond of event time considered complete."""
        return clock_ms - self.disorder_ms - 1

    def accepted(self, events: DataFrame) -> DataFrame:
        """Return one row per record and window still open at the record's ``clock_ms`` (0 if null)."""
        return (
            events.withColumn("clock_ms", zeroifnull("clock_ms"))
            .withColumn("window_start", explode(self.starts(col("event_ms"))))
            .filter(self.is_open(col("clock_ms")))
        )

    def aggregate_stream(
        self, stream: DataFrame, key: str, time_col: str, aggregates: Sequence[Column]
    ) -> DataFrame:
        """Aggregate a stream by key and ``window_start``, evicting each window's state after its grace period."""
        window = F.window(
            "event_time",
            f"{self.size_ms} milliseconds",
            f"{self.slide_ms} milliseconds",
        )
        return (
            stream.withColumn("event_time", timestamp_millis(time_col))
            .withWatermark("event_time", f"{self.grace_ms} milliseconds")
            .groupBy(key, window)
            .agg(*aggregates)
            .withColumn("window_start", unix_millis("window.start"))
            .drop("window")
        )

    def aggregate(
        self, rows: DataFrame, key: str, time_col: str, merges: Sequence[Column]
    ) -> DataFrame:
        """Aggregate a batch by key and ``window_start``. Each of ``merges`` must be able to re-aggregate its output.

        Rows are pre-aggregated into panes of one slide, so later stages do not depend on a key's event rate.
        Panes are then shuffled by time slice, and exploded into windows only in the task that aggregates them.
        A task holds all of its windows in memory, so the input is counted first to scale the number of partitions.
        """
        if self.size_ms % self.slide_ms:
            raise ValueError(
                "a batch aggregation needs a window size that is a multiple of the slide"
            )
        slice_ms = _WINDOWS_PER_SLICE * self.slide_ms
        pane = col("_pane")
        slice_start = col("_slice_start")
        first_start = self._first_start(pane)
        slice_starts = sequence(
            floor_to(first_start, slice_ms), floor_to(pane, slice_ms), lit(slice_ms)
        )
        last_in_slice = slice_start + (slice_ms - self.slide_ms)
        window_starts = sequence(
            greatest(first_start, slice_start),
            least(pane, last_in_slice),
            lit(self.slide_ms),
        )
        num_partitions = max(
            math.ceil(rows.count() / _ROWS_PER_TASK),
            rows.sparkSession.sparkContext.defaultParallelism,
        )
        return (
            rows.groupBy(key, floor_to(col(time_col), self.slide_ms).alias("_pane"))
            .agg(*merges)
            .withColumn("_slice_start", explode(slice_starts))
            .repartition(num_partitions, key, "_slice_start")
            .withColumn("window_start", explode(window_starts))
            .groupBy(key, "_slice_start", "window_start")
            .agg(*merges)
            .drop("_slice_start")
        )

    def _first_start(self, time_ms: Column) -> Column:
        return floor_to(time_ms - self.size_ms, self.slide_ms) + self.slide_ms


HEALTH_WINDOWS = SlidingWindows(
    60 * SECOND_MS,
    5 * SECOND_MS,
    disorder_ms=15 * SECOND_MS,
    lateness_ms=90 * SECOND_MS,
)
SHORT_WINDOWS = SlidingWindows(
    10 * SECOND_MS, SECOND_MS, disorder_ms=10 * SECOND_MS, lateness_ms=30 * SECOND_MS
)


def with_event_clock(
    events: DataFrame, sampled_from: DataFrame | None = None
) -> DataFrame:
    """Add ``clock_ms``: the maximum ``event_ms`` of all records that arrived earlier, across all buses.

    Records are range-partitioned by arrival order into a bounded number of similarly sized slices, even if all
    share one timestamp. Boundaries are sampled from ``events``, or from ``sampled_from``, a similar dataset
    that is cheaper to read.
    """
    arrival = struct(unix_micros("broker_time").alias("time_us"), "record_id")
    arrivals = (events if sampled_from is None else sampled_from).dropna(
        subset=["broker_time", "record_id"]
    )
    arrivals = arrivals.select(arrival.alias("arrival"))
    num_partitions = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_slices = min(_SLICES_PER_PARTITION * num_partitions, _MAX_SLICES)
    sample = sorted(
        bounded_sample(
            arrivals, xxhash64("arrival"), num_slices * _SAMPLES_PER_SLICE
        ).collect()
    )
    boundaries = [
        row.arrival.asDict() for row in sample[_SAMPLES_PER_SLICE::_SAMPLES_PER_SLICE]
    ]
    sliced = events.withColumn(
        "arrival_slice",
        search_sorted(boundaries, arrival, arrivals.schema["arrival"].dataType),
    )
    return _ARRIVALS.scan(sliced, clock_ms=MaxBefore("event_ms")).drop("arrival_slice")


def with_event_clock_from(events: DataFrame, clock_ms: int) -> DataFrame:
    """Like ``with_event_clock``, but resume from the ``clock_ms`` of earlier batches (0 if none advanced it)."""
    return with_event_clock(events).withColumn(
        "clock_ms", greatest("clock_ms", lit(clock_ms or None))
    )


def watermark_columns() -> dict[str, Column]:
    """Return the watermark, event-time lag and late-record flag columns derived from ``clock_ms``."""
    watermark = HEALTH_WINDOWS.watermark(col("clock_ms"))
    return {
        "watermark_ms": watermark,
        "behind_ms": greatest(col("clock_ms") - col("event_ms"), lit(0)),
        "is_late": coalesce(col("event_ms") <= watermark, lit(False)),
    }


def arrival_rank() -> Column:
    """Encode ``broker_time`` and ``record_id`` as a single numeric key that preserves their sort order.

    Unlike a struct, a number fits in a hash aggregation buffer, which avoids sorting the windowed rows.
    """
    return expr(f"cast(unix_micros(broker_time) as decimal(18)) * {2**64} + record_id")
