"""Variants of the core job that evaluate lateness per record.

Spark's watermark only advances between micro-batches, so the records it drops depend on batch boundaries.
These jobs use the event clock at each record's arrival, so their output is independent of batching.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp
from pyspark.sql.streaming import StreamingQuery

from buspulse.fleet import PROCESSING_TOPICS
from buspulse.operators.health import (
    STAT_COLUMNS,
    WINDOW_KEY,
    stat_aggregates,
    extract_record_stats,
    build_summaries,
    with_measures,
)
from buspulse.operators.payloads import ARRIVAL_ORDER, get_usable_telemetry
from buspulse.operators.rows import cached, alias_columns
from buspulse.operators.windows import (
    HEALTH_WINDOWS,
    watermark_columns,
    with_event_clock_from,
)
from buspulse.sources.outputs import AppendTable, UpsertTable
from buspulse.streaming.firings import FiringJob
from buspulse.streaming.health import WindowAlarmJob
from buspulse.streaming.job import BatchStateStore, EventClock, StreamJob, Workspace
from buspulse.streaming.open_windows import OpenWindowState
from buspulse.thresholds import DEFAULT_THRESHOLDS, Thresholds

_WINDOW_METRIC_COLUMNS = (*WINDOW_KEY, *STAT_COLUMNS)


class LateAwareWindowJob(StreamJob):
    """Maintain the current result of every window from exactly the records that arrived before it closed."""

    subscription = (PROCESSING_TOPICS,)

    def __init__(
        self, workspace: Workspace, thresholds: Thresholds = DEFAULT_THRESHOLDS
    ) -> None:
        super().__init__(workspace)
        self.windows = UpsertTable(workspace.output / "windows", WINDOW_KEY)
        self._thresholds = thresholds
        self._clock = EventClock(workspace)
        self._open_windows = OpenWindowState(workspace, HEALTH_WINDOWS)

    def start(self, stream: DataFrame) -> list[StreamingQuery]:
        return [
            self.workspace.start("windows", extract_record_stats(stream), self._update)
        ]

    def result(self) -> DataFrame:
        return self.windows.read()

    def _update(self, stats_df: DataFrame, batch_id: int) -> None:
        with cached(stats_df):
            prev_clock_ms, clock_ms = self._clock.advance(stats_df, batch_id)
            windowed_df = _assign_to_open_windows(stats_df, prev_clock_ms).select(
                *_WINDOW_METRIC_COLUMNS
            )
            self._open_windows.update(
                windowed_df, stat_aggregates(), clock_ms, batch_id, self._keep
            )

    def _keep(self, windows_df: DataFrame, batch_id: int) -> None:
        self.windows.upsert(
            build_summaries(
                with_measures(windows_df.filter("changed")), self._thresholds
            ),
            batch_id,
        )


def late_aware_windows(spark: SparkSession, tables: str) -> DataFrame:
    """Return the final window results that a live run over the broker log would produce."""
    return LateAwareWindowJob.result_for(spark, tables)


class DueWindowAlarmJob(WindowAlarmJob):
    """Run the core job with per-record lateness, emitting each window to all sinks as soon as it is due.

    Storage receives each window 90 seconds sooner, but also receives every update caused by a late record.
    The last windows of a backlog stay pending until more records arrive, even at the end of the input.
    """

    def finish(self) -> None:
        """Skip the final flush, since windows must not be published before they are due."""

    def _accepted(self, stats_df: DataFrame, clock_ms: int) -> DataFrame:
        projected_df = stats_df.select(
            "license_plate", "event_ms", *ARRIVAL_ORDER, *STAT_COLUMNS
        )
        return _assign_to_open_windows(projected_df, clock_ms).select(
            *_WINDOW_METRIC_COLUMNS
        )

    def _results(self, windows_df: DataFrame) -> DataFrame:
        return super()._results(
            windows_df.withColumns({"changed": col("fires"), "closes": col("fires")})
        )


def due_window_alarms(spark: SparkSession, tables: str) -> DataFrame:
    """Return the latest published result of every window that is due by the end of the broker log."""
    return DueWindowAlarmJob.result_for(spark, tables)


class WindowFiringJob(FiringJob):
    """Log every window firing: one when the window is due, and one for each late record that it accepts."""

    windows = HEALTH_WINDOWS
    merges = dict.fromkeys(
        ("records", "tyre_sum", "tyre_count", "count_engine_stat", "count_brake_stat"),
        F.sum,
    )

    def __init__(self, workspace: Workspace) -> None:
        super().__init__(workspace)
        self.firings = AppendTable(workspace.output / "firings")

    def result(self) -> DataFrame:
        return self.firings.read()

    def _figures(self, stream: DataFrame) -> DataFrame:
        return extract_record_stats(stream)

    def _emit(self, firings_df: DataFrame, batch_id: int) -> None:
        results_df = firings_df.selectExpr(
            *WINDOW_KEY,
            "firing_no",
            "late_record_id",
            "records",
            "try_divide(tyre_sum, tyre_count) as avg_tyre_press",
            "count_engine_stat",
            "count_brake_stat",
        )
        self.firings.append(results_df, batch_id)


def window_firings(spark: SparkSession, tables: str) -> DataFrame:
    """Return the on-time firing and all late firings of each window in the broker log."""
    return WindowFiringJob.result_for(spark, tables)


class WatermarkInspectorJob(StreamJob):
    """Log each record's watermark at arrival, whether it was late, and its processing time."""

    subscription = (PROCESSING_TOPICS,)

    def __init__(self, workspace: Workspace) -> None:
        super().__init__(workspace)
        self.trace = AppendTable(workspace.output / "trace")
        self._clock = EventClock(workspace)

    def start(self, stream: DataFrame) -> list[StreamingQuery]:
        events_df = get_usable_telemetry(stream).select(
            "license_plate", "event_ms", *ARRIVAL_ORDER
        )
        return [self.workspace.start("trace", events_df, self._inspect)]

    def result(self) -> DataFrame:
        return self.trace.read().drop("processed_at")

    def _inspect(self, events_df: DataFrame, batch_id: int) -> None:
        with cached(events_df):
            prev_clock_ms, _ = self._clock.advance(events_df, batch_id)
            with_clock_df = with_event_clock_from(events_df, prev_clock_ms)
            trace_cols = alias_columns(
                **watermark_columns(), processed_at=current_timestamp()
            )
            self.trace.append(
                with_clock_df.select(
                    "record_id", "license_plate", "event_ms", *trace_cols
                ),
                batch_id,
            )


def live_watermark_trace(spark: SparkSession, tables: str) -> DataFrame:
    """Return the per-record watermark trace for the broker log."""
    return WatermarkInspectorJob.result_for(spark, tables)


def _assign_to_open_windows(stats_df: DataFrame, prev_clock_ms: int) -> DataFrame:
    """Return one row per record and window still open at its arrival, given the event clock before the batch."""
    return HEALTH_WINDOWS.accepted(with_event_clock_from(stats_df, prev_clock_ms))
