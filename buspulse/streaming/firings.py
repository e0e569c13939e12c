"""Per-record window triggering, so that the output does not depend on micro-batch boundaries."""

from abc import abstractmethod
from collections.abc import Callable, Mapping
from typing import ClassVar

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from buspulse.fleet import PROCESSING_TOPICS
from buspulse.operators.health import WINDOW_KEY
from buspulse.operators.payloads import ARRIVAL_ORDER
from buspulse.operators.rows import cached, last_per_key, alias_columns, precomputed
from buspulse.operators.scans import cumulative_frame
from buspulse.operators.windows import SlidingWindows, with_event_clock_from
from buspulse.streaming.job import (
    BatchStateStore,
    EventClock,
    StreamJob,
    Workspace,
    run_writes_concurrently,
)

_FIRING_ORDER_COLUMNS = ("late_arrival_us", "late_record_id")


class FiringJob(StreamJob):
    """Emit a window once when it is due, and again for each late record. Closed windows are evicted from state."""

    subscription = (PROCESSING_TOPICS,)
    windows: ClassVar[SlidingWindows]
    # The aggregate function for each statistic column. Must include a sum for ``records``.
    merges: ClassVar[Mapping[str, Callable[[str], Column]]]

    def __init__(self, workspace: Workspace) -> None:
        super().__init__(workspace)
        self._clock = EventClock(workspace)
        self._open_windows = BatchStateStore(workspace, "open_windows")

    def start(self, stream: DataFrame) -> list[StreamingQuery]:
        record_stats = self._figures(stream).select(
            "license_plate", "event_ms", *ARRIVAL_ORDER, *self.merges
        )
        return [self.workspace.start("firings", record_stats, self._fire)]

    @abstractmethod
    def _figures(self, stream: DataFrame) -> DataFrame:
        """Return the valid records with the statistic columns listed in ``merges``."""

    @abstractmethod
    def _emit(self, firings: DataFrame, batch_id: int) -> None:
        """Write a batch's firings, which contain ``firing_no``, ``late_record_id`` and the aggregated statistics."""

    def _observe(self, records_with_clock: DataFrame, batch_id: int) -> None:
        """Optional hook that receives a batch's records, each with the event clock at its arrival in ``clock_ms``."""

    def _fire(self, record_stats: DataFrame, batch_id: int) -> None:
        with cached(record_stats):
            clock_before_ms, clock_after_ms = self._clock.advance(
                record_stats, batch_id
            )
            with cached(
                with_event_clock_from(record_stats, clock_before_ms)
            ) as records_with_clock:
                steps = self._open_windows.plus(
                    self._steps(self.windows.accepted(records_with_clock)), batch_id
                )
                with precomputed(
                    self._accumulated(steps, clock_after_ms)
                ) as window_states:
                    run_writes_concurrently(
                        window_states.sparkSession,
                        lambda: self._emit(window_states.filter("fires"), batch_id),
                        lambda: self._observe(records_with_clock, batch_id),
                        lambda: self._open_windows.save(
                            self._still_open(window_states, clock_after_ms), batch_id
                        ),
                    )

    def _steps(self, windowed_records: DataFrame) -> DataFrame:
        """Assign records to aggregation steps: on-time records share a window's first step; late ones get one each."""
        is_late = self.windows.is_due(col("clock_ms"))
        step_columns = alias_columns(
            late_arrival_us=when(is_late, unix_micros("broker_time")),
            late_record_id=when(is_late, col("record_id")),
            firing_no=lit(0).cast("bigint"),
        )
        return windowed_records.select(*WINDOW_KEY, *step_columns, *self.merges)

    def _accumulated(self, steps: DataFrame, clock_ms: int) -> DataFrame:
        """Compute each window's running aggregates and firing count per step, and whether the step ``fires``."""
        cumulative_window = cumulative_frame(
            Window.partitionBy(*WINDOW_KEY).orderBy(*_FIRING_ORDER_COLUMNS)
        )
        is_first_firing_due = (col("firing_no") == 0) & self.windows.is_due(
            lit(clock_ms)
        )
        running_aggregates = {
            name: agg_fn(name).over(cumulative_window)
            for name, agg_fn in self.merges.items()
        }
        running_aggregates["firing_no"] = F.sum(
            col("firing_no") + col("fires").cast("int")
        ).over(cumulative_window)
        return (
            steps.groupBy(*WINDOW_KEY, *_FIRING_ORDER_COLUMNS)
            .agg(
                *[
                    agg_fn(name).alias(name)
                    for name, agg_fn in {**self.merges, "firing_no": F.sum}.items()
                ]
            )
            .withColumn(
                "fires", col("late_record_id").isNotNull() | is_first_firing_due
            )
            .withColumns(running_aggregates)
        )

    def _still_open(self, window_states: DataFrame, clock_ms: int) -> DataFrame:
        """Return the latest state of each open window, to be used as its first step in the next batch."""
        latest_states = last_per_key(
            window_states.filter(self.windows.is_open(lit(clock_ms))),
            WINDOW_KEY,
            ["records"],
        )
        return latest_states.withColumns(
            {name: lit(None).cast("bigint") for name in _FIRING_ORDER_COLUMNS}
        )
