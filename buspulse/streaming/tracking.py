"""Streaming jobs for live fleet tracking: latest state, per-minute totals, inactivity alerts and event context."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    every,
    floor,
    inline,
    lit,
    max_by,
    stack,
    struct,
    timestamp_millis,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from buspulse.fleet import (
    ALARM_TOPICS,
    MAX_PAUSE_SECONDS,
    PROCESSING_TOPICS,
    TELEMETRY_TOPICS,
)
from buspulse.functions.geo import has_gps_fix
from buspulse.functions.metrics import (
    is_failing,
    metric,
    metric_columns,
    powertrain_code,
    powertrain_name,
    valid_metric,
)
from buspulse.functions.times import DAY_MS, MINUTE_MS, SECOND_MS, floor_to, hour_slot
from buspulse.functions.topics import matches_topics
from buspulse.operators.health import WINDOW_KEY
from buspulse.operators.lookback import trailing_aggregates
from buspulse.operators.ordered import SlicedOrder
from buspulse.operators.payloads import (
    decode_events,
    is_usable,
    metric_paths,
    get_usable_telemetry,
)
from buspulse.operators.rows import cached, last_per_key, alias_columns
from buspulse.operators.scans import FirstAfter, RunningSum
from buspulse.operators.windows import HEALTH_WINDOWS
from buspulse.sources.outputs import UpsertTable, SnapshotTable
from buspulse.streaming.job import BatchStateStore, EventClock, StreamJob, Workspace


class LatestStateJob(StreamJob):
    """Maintain each bus's latest condition and last known position. Late records never overwrite newer state."""

    subscription = (PROCESSING_TOPICS,)
    _CONDITION = ("speed", "tyre_pressure", "engine_status", "brake_status", "num_psg")
    _POSITION = ("latitude", "longitude", "position_ms", "position_record_id")

    def __init__(self, workspace: Workspace) -> None:
        super().__init__(workspace)
        self.states = SnapshotTable(workspace.output / "states")

    def start(self, stream: DataFrame) -> list[StreamingQuery]:
        has_fix = has_gps_fix(metric("gps"))
        position_cols = (
            metric("gps.latitude"),
            metric("gps.longitude"),
            col("event_ms"),
            col("record_id"),
        )
        reports_df = get_usable_telemetry(stream, "gps", *self._CONDITION).select(
            "license_plate",
            "record_id",
            "event_ms",
            *alias_columns(**metric_columns(*self._CONDITION)),
            *[
                when(has_fix, value).alias(name)
                for name, value in zip(self._POSITION, position_cols, strict=True)
            ],
        )
        return [self.workspace.start("states", reports_df, self._upsert)]

    def result(self) -> DataFrame:
        return self.states.read().drop("position_record_id")

    def _upsert(self, reports_df: DataFrame, batch_id: int) -> None:
        self.states.merge(reports_df, batch_id, self._latest)

    def _latest(self, reports_df: DataFrame) -> DataFrame:
        condition = max_by(
            struct("record_id", "event_ms", *self._CONDITION),
            struct("event_ms", "record_id"),
        )
        position = max_by(
            struct(*self._POSITION), struct("position_ms", "position_record_id")
        )
        latest_df = reports_df.groupBy("license_plate").agg(
            *alias_columns(condition=condition, position=position)
        )
        return latest_df.select("license_plate", "condition.*", "position.*")


def vehicle_latest_state(spark: SparkSession, tables: str) -> DataFrame:
    """Return each bus's latest condition and last known position at the end of the broker log."""
    return LatestStateJob.result_for(spark, tables)


class MinuteBoardJob(StreamJob):
    """Maintain fleet totals per minute and powertrain, using each bus's latest report in that minute.

    The latest report per bus and minute is persisted, so a record updates its minute no matter how late it
    arrives. The output table has one row per minute with an array of per-powertrain totals, so an upsert can
    also remove a powertrain from that minute.
    """

    subscription = (PROCESSING_TOPICS,)

    def __init__(self, workspace: Workspace) -> None:
        super().__init__(workspace)
        self.board = UpsertTable(workspace.output / "board", ["minute_start"])
        self.last_reports = UpsertTable(
            workspace.output / "last_reports", WINDOW_KEY, partition_by=["hour_slot"]
        )

    def start(self, stream: DataFrame) -> list[StreamingQuery]:
        report_cols = alias_columns(
            window_start=floor_to(col("event_ms"), MINUTE_MS),
            code=powertrain_code(),
            moving=metric("speed") > 0,
            passengers=zeroifnull(valid_metric("num_psg")),
            failing=is_failing("engine") | is_failing("brake"),
        )
        metric_names = (
            "speed",
            "num_psg",
            "engine_status",
            "brake_status",
            "hybrid",
            "electric",
        )
        reports_df = get_usable_telemetry(stream, *metric_names).select(
            "license_plate", "event_ms", "record_id", *report_cols
        )
        return [self.workspace.start("board", reports_df, self._update)]

    def result(self) -> DataFrame:
        return self.board.read().select("minute_start", inline("lines"))

    def _update(self, reports_df: DataFrame, batch_id: int) -> None:
        with cached(
            reports_df.select("*", hour_slot(col("window_start")))
        ) as reports_df:
            self.last_reports.merge(reports_df, batch_id, self._last_of_minute)
            minutes_df = reports_df.select("window_start", "hour_slot").distinct()
            affected_df = self.last_reports.touched_by(minutes_df).join(
                minutes_df, minutes_df.columns, "left_semi"
            )
            self.board.upsert(self._totals(affected_df), batch_id)

    @staticmethod
    def _last_of_minute(reports_df: DataFrame) -> DataFrame:
        return last_per_key(reports_df, WINDOW_KEY, ["event_ms", "record_id"])

    @staticmethod
    def _totals(latest_reports_df: DataFrame) -> DataFrame:
        aggregations = alias_columns(
            powertrain=powertrain_name(col("code")),
            buses=count("*"),
            moving=count_if("moving"),
            passengers=F.sum("passengers"),
            failing=count_if("failing"),
        )
        return (
            latest_reports_df.groupBy(
                timestamp_millis("window_start").alias("minute_start"), "code"
            )
            .agg(struct(*aggregations).alias("line"))
            .groupBy("minute_start")
            .agg(collect_list("line").alias("lines"))
        )


def fleet_minute_board(spark: SparkSession, tables: str) -> DataFrame:
    """Return counts of reporting, moving and failing buses and of passengers, per minute and powertrain."""
    return MinuteBoardJob.result_for(spark, tables)


class SilenceAlertJob(StreamJob):
    """Alert when a bus's last report lags the fleet's event time by over two minutes; close on its next report.

    Each report covers a two-minute interval for its bus, and a silence is a gap in that coverage. Coverage from
    earlier batches is the bus's first-to-last report span minus its closed alerts. The job therefore needs only
    one row per bus and one per alert, and a record can shorten, split or retract an alert no matter how late
    it arrives.
    """

    subscription = (PROCESSING_TOPICS,)
    _SILENCE_MS = MAX_PAUSE_SECONDS * SECOND_MS
    _ALERT = ["license_plate", "last_heard_ms", "resumed_ms"]
    _EDGES = SlicedOrder(
        keys=("license_plate",), order=("edge_ms",), slice_width=DAY_MS
    )

    def __init__(self, workspace: Workspace) -> None:
        super().__init__(workspace)
        self.open = SnapshotTable(workspace.output / "open")
        self.closed = UpsertTable(
            workspace.output / "closed", self._ALERT, partition_by=["resumed_day"]
        )
        self._spans = BatchStateStore(workspace, "spans")

    def start(self, stream: DataFrame) -> list[StreamingQuery]:
        reports_df = get_usable_telemetry(stream).selectExpr(
            "license_plate", "event_ms as first_ms", "event_ms as last_ms"
        )
        return [self.workspace.start("alerts", reports_df, self._update)]

    def result(self) -> DataFrame:
        return (
            self.closed.read()
            .filter("not withdrawn")
            .select(*self._ALERT)
            .unionByName(self.open.read())
        )

    def _update(self, reports_df: DataFrame, batch_id: int) -> None:
        bounds = alias_columns(first_ms=F.min("first_ms"), last_ms=F.max("last_ms"))
        # A gap inside a two-minute bucket cannot exceed the threshold, so only its first and last reports matter.
        buckets_df = reports_df.groupBy(
            "license_plate", floor_to(col("first_ms"), self._SILENCE_MS)
        ).agg(*bounds)
        with cached(
            self._spans.plus(buckets_df.select(*reports_df.columns), batch_id)
        ) as activity_df:
            min_new_event_ms = F.min(when(~col("carried"), col("first_ms")))
            since_ms, max_event_ms = activity_df.agg(
                min_new_event_ms, F.max("last_ms")
            ).first()
            self.closed.upsert(
                self._revised_alerts(
                    activity_df, lit(since_ms).cast("bigint"), batch_id
                ),
                batch_id,
            )

            spans_df = activity_df.groupBy("license_plate").agg(*bounds)
            inactive_df = spans_df.filter(
                lit(max_event_ms) - col("last_ms") > self._SILENCE_MS
            )
            alerts_df = inactive_df.select(
                "license_plate", "last_ms", lit(None).cast("bigint")
            ).toDF(*self._ALERT)
            self.open.replace(alerts_df, batch_id)
            self._spans.save(spans_df, batch_id)

    def _revised_alerts(
        self, activity_df: DataFrame, since_ms: Column, batch_id: int
    ) -> DataFrame:
        """Return the closed alerts added or retracted (``withdrawn``) by reports from ``since_ms`` onward."""
        existing_df = (
            activity_df.select("license_plate", "last_ms", "first_ms")
            .toDF(*self._ALERT)
            .limit(0)
        )
        if batch_id:
            may_change = (col("resumed_day") >= floor(since_ms / DAY_MS)) & (
                col("resumed_ms") > since_ms
            )
            existing_df = (
                self.closed.read(before=batch_id)
                .filter(may_change & ~col("withdrawn"))
                .select(*self._ALERT)
            )

        # Union alerts as inverted spans (end before start), so the running sum subtracts them from the coverage.
        spans_df = activity_df.select("license_plate", "last_ms", "first_ms").union(
            existing_df
        )
        edge = stack(
            lit(2), "first_ms", lit(1), col("last_ms") + self._SILENCE_MS, lit(-1)
        )
        grouped_edges = spans_df.select(
            "license_plate", edge.alias("edge_ms", "step")
        ).groupBy("license_plate", "edge_ms")
        coverage_df = self._EDGES.scan(
            grouped_edges.agg(F.sum("step").alias("step")),
            vouchers=RunningSum("step"),
            resumed_ms=FirstAfter("edge_ms"),
        )
        gaps_df = coverage_df.filter("vouchers = 0 and resumed_ms is not null").select(
            "license_plate", col("edge_ms") - self._SILENCE_MS, "resumed_ms", lit(False)
        )
        grouped_alerts = (
            existing_df.withColumn("withdrawn", lit(True))
            .union(gaps_df)
            .groupBy(*self._ALERT)
        )
        changes_df = grouped_alerts.agg(
            *alias_columns(withdrawn=every("withdrawn"), sides=count("*"))
        ).filter("sides = 1")
        return changes_df.drop("sides").withColumn(
            "resumed_day", floor(col("resumed_ms") / DAY_MS)
        )


def silent_vehicle_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Return every reporting gap longer than two minutes. ``resumed_ms`` is null while the gap is ongoing."""
    return SilenceAlertJob.result_for(spark, tables)


class EventContextJob(StreamJob):
    """Enrich each critical event with its bus's telemetry aggregates for the preceding minute, in any arrival order.

    An event is emitted immediately and updated while late telemetry can still affect it. Telemetry is
    retained in state only as long as an event arriving ``lateness_ms`` late could need it.
    """

    subscription = (ALARM_TOPICS, TELEMETRY_TOPICS)
    _MOMENT = ["license_plate", "event_ms"]
    _MERGES = {
        "records": F.sum,
        "max_speed": F.max,
        "min_tyre_pressure": F.min,
        "failing_engine": F.sum,
    }

    def __init__(
        self, workspace: Workspace, lateness_ms: int = HEALTH_WINDOWS.grace_ms
    ) -> None:
        super().__init__(workspace)
        self.contexts = UpsertTable(workspace.output / "contexts", ["record_id"])
        self._lateness_ms = lateness_ms
        self._clock = EventClock(workspace)
        self._open_events = BatchStateStore(workspace, "events")
        self._telemetry = BatchStateStore(workspace, "telemetry")

    def start(self, stream: DataFrame) -> list[StreamingQuery]:
        fields = ["type", *metric_paths("speed", "tyre_pressure", "engine_status")]
        value_cols = alias_columns(
            event_type=col("type"),
            is_event=matches_topics(ALARM_TOPICS),
            records=lit(1),
            max_speed=metric("speed"),
            min_tyre_pressure=metric("tyre_pressure"),
            failing_engine=is_failing("engine").cast("int"),
        )
        valid_df = decode_events(
            stream.filter(matches_topics(*self.subscription)), *fields
        ).filter(is_usable())
        return [
            self.workspace.start(
                "contexts",
                valid_df.select("record_id", *self._MOMENT, *value_cols),
                self._join,
            )
        ]

    def result(self) -> DataFrame:
        return self.contexts.read()

    def _join(self, records_df: DataFrame, batch_id: int) -> None:
        event_cols = ["record_id", *self._MOMENT, "event_type"]
        events_df = self._open_events.plus(
            records_df.filter("is_event").select(*event_cols), batch_id
        )
        telemetry_df = (
            self._telemetry.plus(
                records_df.filter("not is_event").select(*self._MOMENT, *self._MERGES),
                batch_id,
            )
            .groupBy(*self._MOMENT)
            .agg(
                *[agg_func(name).alias(name) for name, agg_func in self._MERGES.items()]
            )
        )
        trailing_df = trailing_aggregates(
            events_df, telemetry_df, *self._MOMENT, span=MINUTE_MS, merges=self._MERGES
        )
        enriched_df = events_df.join(trailing_df, self._MOMENT).fillna(
            0, ["records", "failing_engine"]
        )
        with cached(records_df):
            _, max_event_ms = self._clock.advance(records_df, batch_id)
            self.contexts.upsert(
                enriched_df.select(*event_cols, *self._MERGES), batch_id
            )
            watermark_ms = max_event_ms - self._lateness_ms
            self._open_events.save(
                events_df.filter(col("event_ms") >= watermark_ms), batch_id
            )
            self._telemetry.save(
                telemetry_df.filter(col("event_ms") >= watermark_ms - MINUTE_MS),
                batch_id,
            )


def critical_event_context(spark: SparkSession, tables: str) -> DataFrame:
    """Return each critical event in the broker log with telemetry aggregates for the preceding minute."""
    return EventContextJob.result_for(spark, tables)
