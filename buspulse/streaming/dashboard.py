"""Jobs that consume published window summaries: the dashboard, alarm feeds and alarm notifications."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, greatest, lit, when
from pyspark.sql.streaming import StreamingQuery

from buspulse.fleet import DASHBOARD_TOPIC
from buspulse.functions.times import HOUR_US
from buspulse.functions.topics import matches_topics
from buspulse.operators.frames import (
    format_summary_cells,
    decode_dashboard_summaries,
    with_frame_numbers,
)
from buspulse.operators.health import explode_alarms
from buspulse.operators.ordered import SlicedOrder
from buspulse.operators.payloads import decode_summaries, is_complete
from buspulse.operators.rows import (
    cached,
    last_per_key,
    alias_columns,
    precomputed,
    unpivot_cases,
)
from buspulse.operators.scans import LastBefore, MaxBefore
from buspulse.sources.outputs import AppendTable, SnapshotTable
from buspulse.streaming.job import (
    MIN_LONG,
    BatchStateStore,
    StreamJob,
    Workspace,
    run_writes_concurrently,
)
from buspulse.thresholds import ALARMS


class DashboardJob(StreamJob):
    """Group consecutive summaries of a window into a frame, displayed once a different window's summary arrives.

    ``frames`` logs every displayed row. ``board`` holds each partition's last displayed frame, or one empty
    row if there is none yet. That frame and the open frame are kept as state between batches.
    """

    subscription = (DASHBOARD_TOPIC,)

    def __init__(self, workspace: Workspace) -> None:
        super().__init__(workspace)
        self.frames = AppendTable(workspace.output / "frames")
        self.board = SnapshotTable(workspace.output / "board")
        self._last_frames = BatchStateStore(workspace, "last_frames")

    def start(self, stream: DataFrame) -> list[StreamingQuery]:
        return [
            self.workspace.start(
                "frames", decode_dashboard_summaries(stream), self._show
            )
        ]

    def result(self) -> DataFrame:
        return self.frames.read()

    def _show(self, summaries: DataFrame, batch_id: int) -> None:
        new_summaries = summaries.withColumns(
            {"forgotten_frames": lit(0).cast("bigint"), "shown": lit(False)}
        )
        frame_rows = with_frame_numbers(
            self._last_frames.plus(new_summaries, batch_id),
            forgotten=MaxBefore("forgotten_frames"),
        )
        frame_no = col("frame_no")
        last_frame_no = col("last_frame_no")
        evicted_count = greatest("forgotten", "forgotten_frames")
        is_finished = frame_no < last_frame_no
        output_columns = [
            "record_id",
            "partition_no",
            (evicted_count + frame_no).alias("frame_no"),
            *alias_columns(**format_summary_cells()),
        ]

        with precomputed(frame_rows):
            newly_finished = frame_rows.filter(is_finished & ~col("shown")).select(
                *output_columns
            )
            current_frames = frame_rows.filter(frame_no == last_frame_no - 1).select(
                *output_columns
            )
            pending_partitions = (
                frame_rows.filter(last_frame_no == 1).select("partition_no").distinct()
            )
            board = current_frames.unionByName(
                pending_partitions, allowMissingColumns=True
            ).fillna("")
            state_columns = {
                "forgotten_frames": evicted_count + greatest(last_frame_no - 2, lit(0)),
                "shown": is_finished,
            }
            last_two_frames = frame_rows.filter(
                frame_no >= last_frame_no - 1
            ).withColumns(state_columns)
            run_writes_concurrently(
                frame_rows.sparkSession,
                lambda: self.frames.append(newly_finished, batch_id),
                lambda: self.board.replace(board, batch_id),
                lambda: self._last_frames.save(
                    last_two_frames.select(*new_summaries.columns), batch_id
                ),
            )


def live_dashboard(spark: SparkSession, tables: str) -> DataFrame:
    """Return every row displayed on the dashboard, as eleven formatted cells."""
    return DashboardJob.result_for(spark, tables)


class AlarmFeedJob(StreamJob):
    """Split published summaries into one feed per alarm. Alarm flags are used as published, not recomputed."""

    subscription = (DASHBOARD_TOPIC,)

    def __init__(self, workspace: Workspace) -> None:
        super().__init__(workspace)
        self.feeds = AppendTable(workspace.output / "feeds", partition_by=["alarm"])

    def start(self, stream: DataFrame) -> list[StreamingQuery]:
        window_columns = ["license_plate", "window_start", "window_end"]
        alarms = explode_alarms(
            decode_dashboard_summaries(stream), keep=["record_id", *window_columns]
        )
        feeds = alarms.select("record_id", "alarm", *window_columns, "measure")
        return [self.workspace.start("feeds", feeds, self.feeds.append)]

    def result(self) -> DataFrame:
        return self.feeds.read()


def alarm_feeds(spark: SparkSession, tables: str) -> DataFrame:
    """Return one row per raised alarm in each published summary."""
    return AlarmFeedJob.result_for(spark, tables)


class AlarmTransitionJob(StreamJob):
    """Notify when a bus's alarm is raised or cleared. Duplicates and updates to older windows are ignored."""

    subscription = (DASHBOARD_TOPIC,)
    _ARRIVALS = SlicedOrder(
        keys=("license_plate",), order=("arrival_us", "record_id"), slice_width=HOUR_US
    )

    def __init__(self, workspace: Workspace) -> None:
        super().__init__(workspace)
        self.transitions = AppendTable(workspace.output / "transitions")
        self._latest = BatchStateStore(workspace, "latest")

    def start(self, stream: DataFrame) -> list[StreamingQuery]:
        complete_summaries = decode_summaries(
            stream.filter(matches_topics(*self.subscription))
        ).filter(is_complete())
        alarm_states = complete_summaries.selectExpr(
            "record_id",
            "license_plate",
            "window_end",
            "unix_micros(broker_time) as arrival_us",
            *[f"{alarm.flag} is true as {alarm.name}" for alarm in ALARMS],
        )
        return [self.workspace.start("transitions", alarm_states, self._notify)]

    def result(self) -> DataFrame:
        return self.transitions.read().select(
            "record_id", "alarm", "license_plate", "window_end", "transition"
        )

    def _notify(self, alarm_states: DataFrame, batch_id: int) -> None:
        alarm_names = [alarm.name for alarm in ALARMS]
        arrivals = self._ARRIVALS.scan(
            self._latest.plus(alarm_states, batch_id),
            newest_end=MaxBefore("window_end"),
        )
        in_order_states = arrivals.filter(
            "newest_end is null or window_end > newest_end"
        )
        transition_cases = {
            name: {
                "transition": when(col(name), "raised").otherwise("cleared"),
                "where": col(name) != coalesce(f"{name}_before", lit(False)),
            }
            for name in alarm_names
        }
        with cached(
            self._ARRIVALS.scan(
                in_order_states,
                **{f"{name}_before": LastBefore(name) for name in alarm_names},
            )
        ) as lagged_states:
            id_columns = ["record_id", "license_plate", "window_end"]
            self.transitions.append(
                unpivot_cases(
                    lagged_states.filter("not carried"),
                    "alarm",
                    transition_cases,
                    id_columns,
                ),
                batch_id,
            )
            latest_states = last_per_key(
                lagged_states.select(*alarm_states.columns),
                ["license_plate"],
                ["window_end"],
            )
            self._latest.save(
                latest_states.withColumn("arrival_us", lit(MIN_LONG)), batch_id
            )


def alarm_transitions(spark: SparkSession, tables: str) -> DataFrame:
    """Return one row for each time a bus's alarm was raised or cleared."""
    return AlarmTransitionJob.result_for(spark, tables)
