"""Jobs that track broker log metadata without parsing payloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, get, octet_length, unix_millis
from pyspark.sql.streaming import StreamingQuery

from buspulse.fleet import FLEET_TOPICS, TELEMETRY_TOPICS
from buspulse.functions.topics import header_text, matches_topics
from buspulse.operators.payloads import RECORD_ORIGIN
from buspulse.operators.rows import alias_columns
from buspulse.sources.outputs import AppendTable, SnapshotTable
from buspulse.streaming.job import StreamJob, Workspace


class RecordLogJob(StreamJob):
    """Log the topic, partition, offset, broker timestamp, first header and size of each telemetry record."""

    subscription = (TELEMETRY_TOPICS,)

    def __init__(self, workspace: Workspace) -> None:
        super().__init__(workspace)
        self.log = AppendTable(workspace.output / "log")

    def start(self, stream: DataFrame) -> list[StreamingQuery]:
        first_header = get("headers", 0)
        metadata_columns = alias_columns(
            broker_seconds=unix_millis("broker_time") / 1000,
            header_key=first_header["key"],
            header_value=header_text(first_header),
            payload_bytes=octet_length("payload").cast("bigint"),
        )
        log_entries = stream.filter(matches_topics(*self.subscription)).select(
            *RECORD_ORIGIN, *metadata_columns
        )
        return [self.workspace.start("log", log_entries, self.log.append)]

    def result(self) -> DataFrame:
        return self.log.read()


def record_metadata_log(spark: SparkSession, tables: str) -> DataFrame:
    """Return the topic, partition, offset, broker time, first header and size of every telemetry record."""
    return RecordLogJob.result_for(spark, tables)


class OffsetJob(StreamJob):
    """Store the consumer offset of every partition after each batch, and count missing offsets."""

    subscription = (FLEET_TOPICS,)

    def __init__(self, workspace: Workspace) -> None:
        super().__init__(workspace)
        self.positions = SnapshotTable(workspace.output / "positions")

    def start(self, stream: DataFrame) -> list[StreamingQuery]:
        first_offset = F.min("log_offset")
        next_offset = F.max("log_offset") + 1
        record_count = count("*")
        offset_aggregates = alias_columns(
            first_offset=first_offset,
            next_offset=next_offset,
            records=record_count,
            missing_offsets=next_offset - first_offset - record_count,
            last_broker_time=F.max("broker_time"),
        )
        positions = stream.groupBy("topic", "partition_no").agg(*offset_aggregates)
        return [
            self.workspace.start(
                "positions", positions, self.positions.replace, mode="complete"
            )
        ]

    def result(self) -> DataFrame:
        return self.positions.read()
