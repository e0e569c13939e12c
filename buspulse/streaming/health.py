"""The core job that aggregates telemetry into one-minute health metrics and alarms, and the window archive job."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    date_trunc,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
    to_json,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from buspulse.fleet import DASHBOARD_TOPIC, PROCESSING_TOPICS, STORAGE_TOPIC
from buspulse.functions.topics import empty_headers, matches_topics
from buspulse.operators.health import (
    HEALTH_METRICS,
    WINDOW_KEY,
    extract_event_stats,
    stat_aggregates,
    explode_alarms,
    extract_record_stats,
    build_summaries,
    with_means,
    with_measures,
)
from buspulse.operators.payloads import (
    decode_events,
    event_reject_reason,
    metric_paths,
    get_rejected_records,
)
from buspulse.operators.rows import cached, alias_columns
from buspulse.operators.windows import HEALTH_WINDOWS
from buspulse.schemas import SUMMARY_PAYLOAD
from buspulse.sources.outputs import AppendTable, UpsertTable
from buspulse.sources.topics import FOLDER_PARTITIONS, FolderTopics, Topics
from buspulse.streaming.job import (
    FINAL_BATCH_ID,
    EventClock,
    StreamJob,
    Workspace,
    run_writes_concurrently,
)
from buspulse.streaming.open_windows import OpenWindowState
from buspulse.thresholds import DEFAULT_THRESHOLDS, Thresholds

# Size of the offset range reserved for each batch's summaries. Each range follows the previous batch's.
_OFFSETS_PER_BATCH = 2**36
# Size of the ID range that ``monotonically_increasing_id`` reserves for each partition.
_IDS_PER_PARTITION = 2**33


class WindowAlarmJob(StreamJob):
    """Publish each bus's metrics and alarms over sliding one-minute windows, and update them on late records.

    ``windows`` always holds the current metrics. The dashboard topic and the alarm feeds receive a window when it
    is due and on every later update; the storage topic receives it once, when it closes. Records are decoded
    once and pre-aggregated in five-second panes, so a window's state is only a few sums. The dashboard shows
    the whole fleet on one board, unless ``num_boards`` hash-partitions the buses across several.
    """

    subscription = (PROCESSING_TOPICS,)

    def __init__(
        self,
        workspace: Workspace,
        topics: Topics | None = None,
        thresholds: Thresholds = DEFAULT_THRESHOLDS,
        num_boards: int = 1,
    ) -> None:
        super().__init__(workspace)
        self.topics = topics or FolderTopics(workspace.output / "topics")
        self.windows = UpsertTable(workspace.output / "windows", WINDOW_KEY)
        self.alarm_feeds = AppendTable(
            workspace.output / "alarms", partition_by=["alarm"]
        )
        self.quarantine = AppendTable(workspace.output / "quarantine")
        self._thresholds = thresholds
        self._boards = num_boards
        self._clock = EventClock(workspace)
        self._open_windows = OpenWindowState(workspace, HEALTH_WINDOWS)

    def start(self, stream: DataFrame) -> list[StreamingQuery]:
        decoded = decode_events(
            stream.filter(matches_topics(*self.subscription)),
            *metric_paths(*HEALTH_METRICS),
        )
        reject_columns = alias_columns(
            fault=event_reject_reason(),
            payload=when(event_reject_reason().isNotNull(), col("payload")),
        )
        records = extract_event_stats(
            decoded, "topic", "partition_no", "log_offset", *reject_columns
        )
        return [self.workspace.start("windows", records, self._take)]

    def result(self) -> DataFrame:
        return self.windows.read()

    def finish(self) -> None:
        if (remaining_windows := self._open_windows.close_all()) is not None:
            run_writes_concurrently(
                remaining_windows.sparkSession,
                *[
                    partial(sink, remaining_windows, FINAL_BATCH_ID)
                    for sink in (self._publish, self._feed)
                ],
            )

    def _take(self, records: DataFrame, batch_id: int) -> None:
        with cached(records):
            clock_before_ms, clock_after_ms = self._clock.advance(
                records.filter("fault is null"), batch_id
            )
            run_writes_concurrently(
                records.sparkSession,
                lambda: self._update(
                    records, clock_before_ms, clock_after_ms, batch_id
                ),
                lambda: self.quarantine.append(
                    get_rejected_records(records, col("fault")), batch_id
                ),
            )

    def _update(
        self,
        records: DataFrame,
        clock_before_ms: int,
        clock_after_ms: int,
        batch_id: int,
    ) -> None:
        window_stats = self._accepted(records.filter("fault is null"), clock_before_ms)
        sinks = self._keep, self._publish, self._feed
        self._open_windows.update(
            window_stats, stat_aggregates(), clock_after_ms, batch_id, *sinks
        )

    def _accepted(self, record_stats: DataFrame, clock_ms: int) -> DataFrame:
        """Aggregate a batch's statistics by window, keeping only windows that were open at the start of the batch."""
        windows = HEALTH_WINDOWS.aggregate(
            record_stats, "license_plate", "event_ms", stat_aggregates()
        )
        return windows.filter(HEALTH_WINDOWS.is_open(lit(clock_ms)))

    def _results(self, windows: DataFrame) -> DataFrame:
        return build_summaries(
            with_measures(windows), self._thresholds, "changed", "fires", "closes"
        )

    def _keep(self, windows: DataFrame, batch_id: int) -> None:
        self.windows.upsert(
            self._results(windows).filter("changed").select(*SUMMARY_PAYLOAD.names),
            batch_id,
        )

    def _publish(self, windows: DataFrame, batch_id: int) -> None:
        summaries = self._results(windows).filter("fires or closes")
        self.topics.publish(
            _to_summary_records(summaries, self._boards, batch_id), batch_id
        )

    def _feed(self, windows: DataFrame, batch_id: int) -> None:
        alarms = explode_alarms(
            self._results(windows).filter("fires"), keep=SUMMARY_PAYLOAD.names
        )
        self.alarm_feeds.append(alarms, batch_id)


def edge_window_alarms(spark: SparkSession, tables: str) -> DataFrame:
    """Return the final metrics and alarms for every bus and one-minute window in the broker log."""
    return WindowAlarmJob.result_for(spark, tables)


class ClosedWindowJob(StreamJob):
    """Write each window once, after it has closed and late records can no longer update it."""

    subscription = (PROCESSING_TOPICS,)

    def __init__(self, workspace: Workspace) -> None:
        super().__init__(workspace)
        self.archive = AppendTable(workspace.output / "windows")

    def start(self, stream: DataFrame) -> list[StreamingQuery]:
        metric_columns = [
            "records",
            "avg_tyre_press",
            "avg_battery_temp",
            "count_engine_stat",
            "count_brake_stat",
        ]
        closed_windows = HEALTH_WINDOWS.aggregate_stream(
            extract_record_stats(stream), "license_plate", "event_ms", stat_aggregates()
        )
        window_metrics = with_means(closed_windows).select(
            *WINDOW_KEY, "window_end", *metric_columns
        )
        return [self.workspace.start("windows", window_metrics, self.archive.append)]

    def result(self) -> DataFrame:
        return self.archive.read()


def closed_window_archive(spark: SparkSession, tables: str) -> DataFrame:
    """Return the metrics of all windows that have closed by the end of the broker log."""
    return ClosedWindowJob.result_for(spark, tables)


def _to_summary_records(
    summaries: DataFrame, num_boards: int, batch_id: int
) -> DataFrame:
    """Serialize summaries as JSON, routing fired windows to the dashboard topic and closed ones to the storage topic.

    Null fields, such as a termic bus's battery metrics, are omitted. Range partitioning and sorting order a batch's
    offsets by window, as the dashboard expects, while spreading the work across all tasks.
    """
    num_tasks = int(summaries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    first_offset = (
        spark_partition_id().cast("bigint") * (_OFFSETS_PER_BATCH // num_tasks)
        + batch_id * _OFFSETS_PER_BATCH
    )
    record_columns = alias_columns(
        log_offset=first_offset + monotonically_increasing_id() % _IDS_PER_PARTITION,
        payload=to_json(struct(*SUMMARY_PAYLOAD.names), {"ignoreNullFields": "true"}),
    )

    def build_route(flag_column: str, topic: str, num_partitions: int) -> Column:
        partition_no = pmod(F.hash("license_plate"), lit(num_partitions))
        return when(
            col(flag_column),
            struct(*alias_columns(topic=lit(topic), partition_no=partition_no)),
        )

    routes = build_route("fires", DASHBOARD_TOPIC, num_boards), build_route(
        "closes", STORAGE_TOPIC, FOLDER_PARTITIONS
    )
    metadata_columns = alias_columns(
        record_id=col("log_offset"),
        broker_time=date_trunc("millisecond", current_timestamp()),
        headers=empty_headers(),
    )
    sort_columns = ["window_start", "license_plate"]
    sorted_records = (
        summaries.repartitionByRange(num_tasks, *sort_columns)
        .sortWithinPartitions(*sort_columns)
        .select("*", *record_columns)
    )
    return sorted_records.select(
        inline(array(*routes)), "log_offset", "payload", *metadata_columns
    ).filter("topic is not null")
