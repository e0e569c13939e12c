"""A fleet-wide dashboard that combines window summaries from all topic partitions."""

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct
from pyspark.sql.streaming import StreamingQuery

from buspulse.fleet import DASHBOARD_TOPIC
from buspulse.functions.times import hour_slot
from buspulse.functions.topics import matches_topics
from buspulse.operators.frames import format_summary_cells
from buspulse.operators.payloads import decode_summaries, is_complete
from buspulse.operators.rows import (
    any_of,
    cached,
    join_group_aggregates,
    last_per_key,
    alias_columns,
)
from buspulse.operators.windows import arrival_rank
from buspulse.schemas import SUMMARY_PAYLOAD
from buspulse.sources.outputs import UpsertTable, SnapshotTable
from buspulse.streaming.job import (
    BatchStateStore,
    StreamJob,
    Workspace,
    run_writes_concurrently,
)
from buspulse.thresholds import ALARMS

# The columns that identify a frame, in sort order.
_FRAME_KEY = ("window_end", "window_start")
_FRAME_BUS_KEY = (*_FRAME_KEY, "license_plate")


class FleetBoardJob(StreamJob):
    """Display each window as one frame with the latest summary per bus, once a later window has been received.

    ``frames`` holds the summaries of all displayed frames and accepts arbitrarily late updates. ``board`` holds the
    latest displayed frame as formatted cells, or one empty row if there is none yet. Only that frame and the pending
    frames are kept as state between batches. No stage shuffles an entire frame to a single task.
    """

    subscription = (DASHBOARD_TOPIC,)

    def __init__(self, workspace: Workspace) -> None:
        super().__init__(workspace)
        self.frames = UpsertTable(
            workspace.output / "frames", _FRAME_BUS_KEY, partition_by=["hour_slot"]
        )
        self.board = SnapshotTable(workspace.output / "board")
        self._newest_frames = BatchStateStore(workspace, "newest_frames")

    def start(self, stream: DataFrame) -> list[StreamingQuery]:
        complete_summaries = decode_summaries(
            stream.filter(matches_topics(*self.subscription))
        ).filter(is_complete())
        summaries = complete_summaries.select(
            "record_id", arrival_rank().alias("arrival"), *SUMMARY_PAYLOAD.names
        ).drop("type")
        return [self.workspace.start("frames", summaries, self._show)]

    def result(self) -> DataFrame:
        current_frame = self.board.read().select(*_FRAME_KEY).first()
        return _format_for_display(self.frames.read()).withColumn(
            "is_current", _matches_frame(current_frame)
        )

    def _show(self, summaries: DataFrame, batch_id: int) -> None:
        summaries_with_state = self._newest_frames.plus(
            summaries.withColumn("shown", lit(False)), batch_id
        )
        with cached(_latest(summaries_with_state)) as latest:
            is_finished = col("window_end") < lit(
                latest.agg(F.max("window_end")).first()[0]
            )
            current_frame = (
                latest.filter(is_finished).agg(F.max(struct(*_FRAME_KEY))).first()[0]
            )
            newly_finished = latest.filter(is_finished & ~col("shown"))
            frame_updates = newly_finished.select(
                *summaries.columns, hour_slot(col("window_end"))
            )
            board = _format_for_display(latest.filter(_matches_frame(current_frame)))
            if current_frame is None:
                board = board.unionByName(
                    latest.sparkSession.range(1).drop("id"), allowMissingColumns=True
                ).fillna("")
            next_state = latest.filter(
                ~is_finished | _matches_frame(current_frame)
            ).withColumn("shown", is_finished)
            run_writes_concurrently(
                latest.sparkSession,
                lambda: self.frames.merge(frame_updates, batch_id, _latest),
                lambda: self.board.replace(board, batch_id),
                lambda: self._newest_frames.save(next_state, batch_id),
            )


def fleet_wide_dashboard(spark: SparkSession, tables: str) -> DataFrame:
    """Return one row per bus and frame displayed on the fleet dashboard, with the frame's totals."""
    return FleetBoardJob.result_for(spark, tables)


def _latest(summaries: DataFrame) -> DataFrame:
    return last_per_key(summaries, _FRAME_BUS_KEY, ["arrival"])


def _matches_frame(frame: Row | None) -> Column:
    if frame is None:
        return lit(False)
    return (col("window_end") == frame.window_end) & (
        col("window_start") == frame.window_start
    )


def _format_for_display(summaries: DataFrame) -> DataFrame:
    """Format each summary as cells and add its frame's counts of all buses and of buses with an alarm."""
    has_alarm = any_of(col(alarm.flag) for alarm in ALARMS)
    frame_rows = summaries.withColumn("frame", struct(*_FRAME_KEY))
    frame_totals = frame_rows.groupBy("frame").agg(
        *alias_columns(frame_buses=count("*"), frame_alarmed=count_if(has_alarm))
    )
    return join_group_aggregates(frame_rows, frame_totals, "frame").select(
        "record_id",
        "window_start",
        "window_end",
        *alias_columns(**format_summary_cells()),
        "frame_buses",
        "frame_alarmed"
    )
