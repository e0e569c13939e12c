"""End-to-end pipeline that chains the ingest, window alarm and storage jobs through their topics."""

from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, count_if
from pyspark.sql.streaming import StreamingQuery

from buspulse.operators.rows import any_of, alias_columns
from buspulse.sources.topics import Topics
from buspulse.streaming.health import WindowAlarmJob
from buspulse.streaming.ingest import IngestJob
from buspulse.streaming.job import StreamJob, Workspace, await_all
from buspulse.streaming.lateness import DueWindowAlarmJob
from buspulse.streaming.storage import StorageJob
from buspulse.thresholds import DEFAULT_THRESHOLDS, Thresholds

_ALARM_SECTIONS = (
    "tyre_pressure",
    "engine_status",
    "brake_status",
    "battery_temperature",
)


class FleetSystem(StreamJob):
    """Ingest raw bus messages, compute window alarms and write the results to the document collections.

    Each stage has its own output, quarantine and checkpoint, and consumes the topics of its upstream stages.
    Stages use the shared ``topics`` if given, and separate topic directories otherwise. Each window is stored
    once, when it closes or the input ends.
    """

    source = "inbound_messages"
    alarm_job: ClassVar[type[WindowAlarmJob]] = WindowAlarmJob

    def __init__(
        self,
        workspace: Workspace,
        topics: Topics | None = None,
        thresholds: Thresholds = DEFAULT_THRESHOLDS,
    ) -> None:
        super().__init__(workspace)
        self.ingest = IngestJob(workspace.stage("ingest"), topics)
        self.alarms = self.alarm_job(workspace.stage("alarms"), topics, thresholds)
        self.storage = StorageJob(workspace.stage("storage"))

    def start(self, stream: DataFrame) -> list[StreamingQuery]:
        """Start all stages. When processing a backlog, each stage waits for its upstream stage to finish."""
        return self._start_producers(stream) + self._start_storage()

    def finish(self) -> None:
        self.alarms.finish()
        await_all(self._start_storage())

    def run_to_end(self, stream: DataFrame) -> None:
        """Process all input as ``run`` followed by ``finish`` would, but run the storage stage only once."""
        await_all(self._start_producers(stream))
        self.finish()

    def result(self) -> DataFrame:
        aggregations = alias_columns(
            documents=count("*"),
            plates=count_distinct(coalesce("metadata.license_plate", "license_plate")),
            alarmed=count_if(
                any_of(col(f"{section}.alarm") for section in _ALARM_SECTIONS)
            ),
            first_time=F.min("timestamp"),
            last_time=F.max("timestamp"),
        )
        return (
            self.storage.collections.read()
            .groupBy("collection", "doc_date")
            .agg(*aggregations)
        )

    def _start_producers(self, stream: DataFrame) -> list[StreamingQuery]:
        queries = self._hand_over(self.ingest.start(stream))
        return queries + self._hand_over(
            self.alarms.start(self.ingest.topics.subscribe(self.alarms.subscription))
        )

    def _start_storage(self) -> list[StreamingQuery]:
        records_df = self.ingest.topics.subscribe(self.storage.subscription)
        if self.alarms.topics is not self.ingest.topics:
            records_df = records_df.unionByName(
                self.alarms.topics.subscribe(self.storage.subscription)
            )
        return self.storage.start(records_df)

    def _hand_over(self, queries: list[StreamingQuery]) -> list[StreamingQuery]:
        if self.workspace.interval is None:
            await_all(queries)
        return queries


def fleet_end_to_end(spark: SparkSession, tables: str) -> DataFrame:
    """Run the inbound messages through the full pipeline and return daily statistics for each collection."""
    return FleetSystem.result_for(spark, tables)


class LiveFleetSystem(FleetSystem):
    """Run the full pipeline with per-record lateness checks, storing each window when due and on each revision."""

    alarm_job = DueWindowAlarmJob
