"""Low-latency jobs on ten-second windows that slide by one second.

A window is checked against the feed thresholds when it is due, and again when a late record updates it. The
window may then no longer breach its threshold, so the final result is computed from the current windows table.
"""

from abc import abstractmethod
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    current_timestamp,
    expr,
    max_by,
    min_by,
    try_divide,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from buspulse.fleet import POOR_STATUSES, PROCESSING_TOPICS
from buspulse.functions.metrics import is_failing, metric, powertrain
from buspulse.operators.health import HEALTH_METRICS, WINDOW_KEY, breaches_threshold
from buspulse.operators.payloads import ARRIVAL_ORDER, get_usable_telemetry
from buspulse.operators.rows import cached, alias_columns, unpivot_cases
from buspulse.operators.windows import SHORT_WINDOWS, arrival_rank
from buspulse.sources.outputs import AppendTable, UpsertTable
from buspulse.streaming.firings import FiringJob
from buspulse.streaming.job import (
    FINAL_BATCH_ID,
    EventClock,
    StreamJob,
    Workspace,
    run_writes_concurrently,
)
from buspulse.streaming.open_windows import OpenWindowState

# Inclusive thresholds for the five feeds: km/h, bar, two counts of poor statuses, and degrees Celsius.
FEED_THRESHOLDS = {"speed": 15.0, "tyre": 1.5, "engine": 5, "brake": 5, "battery": 45.0}


class _FeedJob(StreamJob):
    """Maintain ten-second window aggregates and append due windows that breach a threshold to the feeds."""

    subscription = (PROCESSING_TOPICS,)

    def __init__(self, workspace: Workspace, feeds: AppendTable) -> None:
        super().__init__(workspace)
        self.windows = UpsertTable(workspace.output / "windows", WINDOW_KEY)
        self.feeds = feeds
        self._clock = EventClock(workspace)
        # Spark's state store retains windows for late records, so they are only buffered here until due.
        self._waiting = OpenWindowState(
            workspace, replace(SHORT_WINDOWS, lateness_ms=0)
        )

    def result(self) -> DataFrame:
        return self._feed_rows(self.windows.read())

    def finish(self) -> None:
        if (remaining_df := self._waiting.close_all()) is not None:
            self._feed(remaining_df, FINAL_BATCH_ID)

    @abstractmethod
    def _feed_rows(self, windows_df: DataFrame) -> DataFrame:
        """Return the feed rows for the given windows."""

    def _start_windows(
        self, readings_df: DataFrame, agg_exprs: list[Column]
    ) -> list[StreamingQuery]:
        max_event_ms = F.max("event_ms").alias("event_ms")
        windows_df = SHORT_WINDOWS.aggregate_stream(
            readings_df, "license_plate", "event_ms", [*agg_exprs, max_event_ms]
        )
        return [
            self.workspace.start("windows", windows_df, self._publish, mode="update")
        ]

    def _publish(self, updates_df: DataFrame, batch_id: int) -> None:
        latest_values = [
            min_by(name, "carried").alias(name)
            for name in updates_df.columns
            if name not in WINDOW_KEY
        ]
        with cached(updates_df):
            _, clock_ms = self._clock.advance(updates_df, batch_id)
            run_writes_concurrently(
                updates_df.sparkSession,
                lambda: self._waiting.update(
                    updates_df, latest_values, clock_ms, batch_id, self._feed
                ),
                lambda: self.windows.upsert(updates_df, batch_id),
            )

    def _feed(self, windows_df: DataFrame, batch_id: int) -> None:
        self.feeds.append(self._feed_rows(windows_df.filter("fires")), batch_id)


class ShortWindowJob(_FeedJob):
    """Route ten-second window aggregates to the speed, tyre, engine, brake and battery feeds."""

    def __init__(self, workspace: Workspace) -> None:
        super().__init__(
            workspace, AppendTable(workspace.output / "feeds", partition_by=["feed"])
        )

    def start(self, stream: DataFrame) -> list[StreamingQuery]:
        # A record with both battery sections contributes both temperatures.
        avg_battery_sql = "try_divide(zeroifnull(sum(hybrid)) + zeroifnull(sum(electric)), count(hybrid) + count(electric))"
        agg_exprs = alias_columns(
            speed=avg("speed"),
            tyre=avg("tyre"),
            engine=count_if("engine"),
            brake=count_if("brake"),
            battery=when(max_by("has_battery", "rank"), expr(avg_battery_sql)),
        )
        return self._start_windows(_extract_feed_values(stream), agg_exprs)

    def _feed_rows(self, windows_df: DataFrame) -> DataFrame:
        return _find_threshold_breaches(windows_df)


def short_window_filters(spark: SparkSession, tables: str) -> DataFrame:
    """Return one row per ten-second window and feed whose threshold is breached, with the breaching value."""
    return ShortWindowJob.result_for(spark, tables)


class DueShortWindowJob(FiringJob):
    """Route ten-second window firings to the feeds using per-record lateness, and log the watermark.

    ``firing_no`` also counts firings that breached no threshold. The last windows of a backlog stay pending until
    more records arrive. ``watermarks`` holds each record's watermark at arrival (null for the first record) and
    its processing time.
    """

    windows = SHORT_WINDOWS
    _MEANS = ("speed", "tyre", "battery")
    merges = {
        **dict.fromkeys(("records", "engine", "brake"), F.sum),
        **{f"{name}_{suffix}": F.sum for name in _MEANS for suffix in ("sum", "count")},
        **dict.fromkeys(("arrival", "battery_arrival"), F.max),
    }

    def __init__(self, workspace: Workspace) -> None:
        super().__init__(workspace)
        self.feeds = AppendTable(workspace.output / "feeds", partition_by=["feed"])
        self.watermarks = AppendTable(workspace.output / "watermarks")

    def result(self) -> DataFrame:
        return self.feeds.read().select(
            *WINDOW_KEY, "window_end", "firing_no", "feed", "late_record_id", "measure"
        )

    def _figures(self, stream: DataFrame) -> DataFrame:
        return _extract_feed_values(stream).selectExpr(
            "license_plate",
            "event_ms",
            *ARRIVAL_ORDER,
            "1L as records",
            "bigint(engine) as engine",
            "bigint(brake) as brake",
            "speed as speed_sum",
            "bigint(speed is not null) as speed_count",
            "tyre as tyre_sum",
            "bigint(tyre is not null) as tyre_count",
            "zeroifnull(hybrid) + zeroifnull(electric) as battery_sum",
            "bigint(hybrid is not null) + bigint(electric is not null) as battery_count",
            "rank as arrival",
            "if(has_battery, rank, null) as battery_arrival",
        )

    def _emit(self, firings_df: DataFrame, batch_id: int) -> None:
        means = {
            name: try_divide(f"{name}_sum", f"{name}_count") for name in self._MEANS
        }
        means["battery"] = when(
            col("battery_arrival") == col("arrival"), means["battery"]
        )
        self.feeds.append(
            _find_threshold_breaches(
                firings_df.withColumns(means), "firing_no", "late_record_id"
            ),
            batch_id,
        )

    def _observe(self, with_clock_df: DataFrame, batch_id: int) -> None:
        time_cols = alias_columns(
            processed_at=current_timestamp(),
            watermark_ms=self.windows.watermark(col("clock_ms")),
        )
        self.watermarks.append(
            with_clock_df.select("record_id", "license_plate", *time_cols), batch_id
        )


def due_short_window_feeds(spark: SparkSession, tables: str) -> DataFrame:
    """Return all rows written to the five feeds by on-time and late firings over the broker log."""
    return DueShortWindowJob.result_for(spark, tables)


class SpeedWindowJob(_FeedJob):
    """Report the ten-second windows in which a bus averages at least ``min_speed`` km/h."""

    def __init__(
        self, workspace: Workspace, min_speed: float = FEED_THRESHOLDS["speed"]
    ) -> None:
        super().__init__(workspace, AppendTable(workspace.output / "feed"))
        self._min_speed = min_speed

    def start(self, stream: DataFrame) -> list[StreamingQuery]:
        speeds_df = get_usable_telemetry(stream, "speed").select(
            "license_plate", "event_ms", metric("speed")
        )
        return self._start_windows(
            speeds_df.filter("speed is not null"), alias_columns(avg_speed=avg("speed"))
        )

    def _feed_rows(self, windows_df: DataFrame) -> DataFrame:
        breaches_df = windows_df.filter(
            breaches_threshold(col("avg_speed"), self._min_speed)
        )
        return breaches_df.select(
            *WINDOW_KEY, SHORT_WINDOWS.end().alias("window_end"), "avg_speed"
        )


def speed_window_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Return one row per bus and ten-second window with a mean speed of at least 15 km/h."""
    return SpeedWindowJob.result_for(spark, tables)


def _extract_feed_values(stream: DataFrame) -> DataFrame:
    """Extract the input values for the five feeds from each usable record."""
    value_cols = alias_columns(
        speed=metric("speed"),
        tyre=metric("tyre_pressure"),
        engine=is_failing("engine", POOR_STATUSES),
        brake=is_failing("brake", POOR_STATUSES),
        hybrid=metric("hybrid.battery_temperature"),
        electric=metric("electric.battery_temperature"),
        has_battery=powertrain() != "termic",
        rank=arrival_rank(),
    )
    readings_df = get_usable_telemetry(stream, "speed", *HEALTH_METRICS)
    return readings_df.select("license_plate", "event_ms", *ARRIVAL_ORDER, *value_cols)


def _find_threshold_breaches(windows_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Unpivot to one row per window and ``feed`` whose ``measure`` breaches that feed's threshold."""
    feed_cases = {
        feed: {
            "measure": col(feed).cast("double"),
            "where": breaches_threshold(col(feed), threshold, when_low=feed == "tyre"),
        }
        for feed, threshold in FEED_THRESHOLDS.items()
    }
    with_end_df = windows_df.withColumn("window_end", SHORT_WINDOWS.end())
    return unpivot_cases(
        with_end_df, "feed", feed_cases, [*WINDOW_KEY, "window_end", *extra_cols]
    )
