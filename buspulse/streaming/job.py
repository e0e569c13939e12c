"""Shared infrastructure for streaming jobs: workspaces, query lifecycle and cross-batch state."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import ClassVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from buspulse.sources.folders import (
    Location,
    OwnFolder,
    validate_locations,
    create_work_folder,
)
from buspulse.sources.outputs import BATCH_COLUMN, SnapshotTable
from buspulse.sources.tables import stream_table

# Sentinel sort key that orders state rows before all new rows.
MIN_LONG = -(2**63)

# Batch ID used to flush a job's remaining state at the end of the input.
FINAL_BATCH_ID = 2**26

_POLL_SECONDS = 1
_LOCAL_CHECKPOINT_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


@dataclass(frozen=True)
class Workspace:
    """The output location, checkpoint location and trigger interval of a job.

    Results are written under ``output``; ``checkpoint`` holds everything needed to restart. With an
    ``interval`` such as ``"5 seconds"`` the job runs until it is stopped. Without one it processes the
    available records and terminates.
    """

    output: Location
    checkpoint: Location
    interval: str | None = None

    def __post_init__(self) -> None:
        validate_locations(None, self.output, self.checkpoint)
        # A new checkpoint restarts batch IDs at 0, so existing tables would treat new batches as replays.
        if not self.checkpoint.exists() and self.output.matches("*"):
            raise ValueError(
                f"{self.output} is not empty; resume from the checkpoint that wrote it, or choose another"
            )

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Workspace":
        work_dir = create_work_folder(spark)
        return cls(work_dir / "output", work_dir / "checkpoint")

    def stage(self, name: str) -> "Workspace":
        """Return the workspace for one stage of a multi-stage job."""
        return replace(
            self, output=self.output / name, checkpoint=self.checkpoint / name
        )

    def start(
        self,
        name: str,
        stream: DataFrame,
        batch_handler: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch and its ID to ``batch_handler``, which must be idempotent."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode(mode)
            .option("checkpointLocation", (self.checkpoint / name).path)
            .foreachBatch(batch_handler)
            .trigger(**trigger)
        )
        with _apply_session_defaults(stream.sparkSession, self._query_settings(mode)):
            return writer.start()

    def _query_settings(self, mode: str) -> dict[str, str]:
        settings = {}
        if mode == "update":
            # Update-mode queries emit nothing when only the watermark advances, so skip no-data batches.
            # With a single stateful operator, late records can be filtered by the current watermark.
            settings["spark.sql.streaming.noDataMicroBatches.enabled"] = "false"
            settings["spark.sql.streaming.statefulOperator.allowMultiple"] = "false"
        spark_context = self.checkpoint.spark.sparkContext
        if spark_context.master.startswith(
            "local"
        ) and self.checkpoint.uri().startswith("file:"):
            # On a local disk, the default checkpoint file manager spawns a shell process for every rename.
            settings["spark.sql.streaming.checkpointFileManagerClass"] = (
                _LOCAL_CHECKPOINT_MANAGER
            )
            settings["spark.sql.shuffle.partitions"] = str(
                spark_context.defaultParallelism
            )
        return settings


class StreamJob(ABC):
    """Base class for jobs with one input stream. Restarting with the same workspace resumes the job."""

    # The input table that defines the stream's schema, and the broker topics that the job subscribes to.
    source: ClassVar[str] = "topic_records"
    subscription: ClassVar[tuple[str, ...]] = ()

    def __init__(self, workspace: Workspace) -> None:
        self.workspace = workspace

    @abstractmethod
    def start(self, stream: DataFrame) -> list[StreamingQuery]:
        """Start the job's queries without blocking."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current main result from its output."""

    def run(self, stream: DataFrame) -> None:
        """Start the job and block until it terminates."""
        await_all(self.start(stream))

    def finish(self) -> None:
        """Signal the end of the input after a run, so that the job flushes any buffered results."""

    def run_to_end(self, stream: DataFrame) -> None:
        """Process the remaining backlog, then signal the end of the input."""
        self.run(stream)
        self.finish()

    @classmethod
    def result_for(cls, spark: SparkSession, tables: str, **options) -> DataFrame:
        """Run the job in a temporary workspace, processing its stored input table as a single backlog."""
        job = cls(Workspace.temporary(spark), **options)
        job.run_to_end(stream_table(spark, tables, cls.source))
        return job.result()


class BatchStateStore:
    """State rows persisted between micro-batches, stored alongside the checkpoint.

    Spark's keyed state would send all rows of a key through one task, in no particular order.
    Order-dependent jobs store their state as a table instead, and use it with the sliced batch operators.
    A replayed batch reads the same state version as its first attempt.
    """

    def __init__(self, workspace: Workspace, name: str) -> None:
        self._table = SnapshotTable(workspace.checkpoint / "carried" / name)

    def latest(self) -> DataFrame | None:
        """Return the most recently saved state, or None if there is none yet."""
        return self._table.read() if self._table.exists() else None

    def size(self, batch_id: int) -> int:
        """Return the size in bytes of the state saved by a batch."""
        return (self._table.folder / f"{BATCH_COLUMN}={batch_id}").size()

    def load(self, batch_id: int, initial_df: DataFrame) -> DataFrame:
        """Return the state saved by the previous batch, or ``initial_df`` for the first batch."""
        return self._table.read(before=batch_id) if batch_id else initial_df

    def plus(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Union ``rows`` with the saved state, which has the same columns, flagging state rows as ``carried``."""
        state_df = self.load(batch_id, rows.limit(0)).select(*rows.columns)
        return rows.withColumn("carried", lit(False)).unionByName(
            state_df.withColumn("carried", lit(True))
        )

    def save(self, rows: DataFrame, batch_id: int) -> None:
        self._table.replace(rows.drop("carried"), batch_id)


class EventClock:
    """The maximum event time that a job has seen across all buses and partitions, starting at 0.

    Each batch records it in the name of an empty marker folder, which is created atomically without a Spark job.
    """

    def __init__(self, workspace: Workspace) -> None:
        self._folder = workspace.checkpoint / "carried" / "clock"
        self._notes: list[OwnFolder] = []

    def advance(self, events_df: DataFrame, batch_id: int) -> tuple[int, int]:
        """Advance the clock to the batch's maximum ``event_ms``, if later; return its previous and new values."""
        prev_clock_ms = (
            int(self._folder.matches(f"{batch_id - 1}-*")[0].split("-")[1])
            if batch_id
            else 0
        )
        clock_ms = max(prev_clock_ms, events_df.agg(F.max("event_ms")).first()[0] or 0)
        self._notes.append(self._folder.new_subfolder(f"{batch_id}-{clock_ms}"))
        if len(self._notes) > 2:
            self._notes.pop(0).remove()
        return prev_clock_ms, clock_ms


def run_writes_concurrently(spark: SparkSession, *writes: Callable[[], None]) -> None:
    """Run independent writes concurrently and wait for all, so a batch takes only as long as its slowest write."""
    with ThreadPoolExecutor(len(writes)) as executor:
        for future in [
            executor.submit(inheritable_thread_target(spark)(write)) for write in writes
        ]:
            future.result()


def await_all(
    queries: Sequence[StreamingQuery], on_poll: Callable[[], None] = lambda: None
) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]
            on_poll()
    finally:
        for query in active_queries:
            query.stop()


@contextmanager
def _apply_session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that the user has not set. A query copies them when it starts."""
    defaults = {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in defaults.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in defaults:
            spark.conf.unset(key)
