"""Topics that connect jobs, backed by either Kafka or the file system.

Both backends read and write records with the ``topic_records`` schema, so jobs can use them
interchangeably. The Kafka backend requires the ``spark-sql-kafka`` package on the classpath.
"""

import re
from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit, pmod

from buspulse.fleet import BROKER_TOPICS
from buspulse.functions.text import folder_name
from buspulse.functions.topics import matches_topics
from buspulse.schemas import TABLE_SCHEMAS
from buspulse.sources.folders import Location
from buspulse.sources.outputs import AppendTable
from buspulse.sources.tables import stream_files

START_POSITIONS = ("earliest", "latest")
# Exclusive upper bound for the partition numbers that producers assign to records.
FOLDER_PARTITIONS = 1024

_BROKER_ADDRESS_PATTERN = re.compile(r"[^\s,]+:(\d{1,5})")
# A Kafka record's ID encodes its offset, its topic's position in BROKER_TOPICS and its partition.
_MAX_TOPICS = 2**6
_MAX_PARTITIONS = 2**14


class Topics(Protocol):
    def publish(self, records: DataFrame, batch_id: int | None = None) -> None:
        """Publish each record to the topic in its ``topic`` column."""

    def subscribe(self, topics: Sequence[str]) -> DataFrame:
        """Return the records of ``topics`` as a single streaming DataFrame."""


class FolderTopics:
    """Topics stored as folders of Parquet files, created on first use, with exactly-once delivery."""

    def __init__(self, folder: Location) -> None:
        self._log = AppendTable(folder, partition_by=["folder"])

    def publish(self, records: DataFrame, batch_id: int | None = None) -> None:
        """Publish idempotently, deduplicating by ``batch_id`` if given, otherwise by topic and record ID."""
        records_with_folder = records.withColumn("folder", folder_name(col("topic")))
        if batch_id is None:
            self._log.insert_missing(records_with_folder, ["topic", "record_id"])
        else:
            self._log.append(records_with_folder, batch_id)

    def subscribe(self, topics: Sequence[str]) -> DataFrame:
        return stream_files(self._log.folder, TABLE_SCHEMAS["topic_records"]).filter(
            matches_topics(*topics)
        )

    def read(self) -> DataFrame:
        """Return all records published so far, including any extra columns."""
        return self._log.read().drop("folder")


class KafkaTopics:
    """Topics in a Kafka cluster, with at-least-once delivery. Offsets are stored in the job's checkpoint.

    Records are written to the first ``partitions`` partitions of their topic.
    """

    def __init__(
        self,
        spark: SparkSession,
        brokers: Sequence[str],
        start_at: str = "earliest",
        max_records_per_batch: int | None = None,
        partitions: int = 1,
    ) -> None:
        if not 0 < partitions <= FOLDER_PARTITIONS:
            raise ValueError(
                f"partitions must be from 1 to {FOLDER_PARTITIONS}, got {partitions}"
            )
        address_matches = [
            _BROKER_ADDRESS_PATTERN.fullmatch(broker) for broker in brokers
        ]
        if not address_matches or not all(
            match and 0 < int(match[1]) < 2**16 for match in address_matches
        ):
            raise ValueError(f"brokers must be given as host:port, got {list(brokers)}")
        if start_at not in START_POSITIONS:
            raise ValueError(
                f"a subscription starts at one of {START_POSITIONS}, got {start_at!r}"
            )
        self._spark = spark
        self._connection = {"kafka.bootstrap.servers": ",".join(brokers)}
        self._start_at = start_at
        self._partitions = partitions
        self._max_records_per_batch = max_records_per_batch

    def publish(self, records: DataFrame, batch_id: int | None = None) -> None:
        to_kafka(records, self._partitions).write.format("kafka").options(
            **self.sink_options()
        ).save()

    def subscribe(self, topics: Sequence[str]) -> DataFrame:
        return from_kafka(
            self._spark.readStream.format("kafka")
            .options(**self.source_options(topics))
            .load()
        )

    def source_options(self, topics: Sequence[str]) -> dict[str, str]:
        """Build the Kafka source options. A name ending in a dot expands to all fleet topics with that prefix."""
        topic_names = [name for name in BROKER_TOPICS if name.startswith(tuple(topics))]
        topic_names += [
            name
            for name in topics
            if name not in topic_names and not name.endswith(".")
        ]
        options = {
            "subscribe": ",".join(topic_names),
            "startingOffsets": self._start_at,
            "includeHeaders": "true",
        }
        # Split high-volume Kafka partitions across multiple tasks.
        options["minPartitions"] = str(self._spark.sparkContext.defaultParallelism)
        if self._max_records_per_batch:
            options["maxOffsetsPerTrigger"] = str(self._max_records_per_batch)
        return self._connection | options

    def sink_options(self) -> dict[str, str]:
        return self._connection | {
            "kafka.acks": "all",
            "kafka.delivery.timeout.ms": "60000",
        }


def from_kafka(messages: DataFrame) -> DataFrame:
    """Convert Kafka source rows to topic records, with IDs that increase monotonically within each partition."""
    topic_index = array_position(lit(list(BROKER_TOPICS)), col("topic"))
    return messages.select(
        (
            (col("offset") * _MAX_TOPICS + topic_index) * _MAX_PARTITIONS
            + col("partition")
        ).alias("record_id"),
        "topic",
        col("partition").alias("partition_no"),
        col("offset").alias("log_offset"),
        col("timestamp").alias("broker_time"),
        col("value").cast("string").alias("payload"),
        "headers",
    )


def to_kafka(records: DataFrame, partitions: int) -> DataFrame:
    """Convert topic records to Kafka sink rows. Each Kafka partition is written by one task, in offset order."""
    records_with_partition = records.withColumn(
        "partition", pmod("partition_no", lit(partitions))
    )
    sorted_records = records_with_partition.repartition(
        "topic", "partition"
    ).sortWithinPartitions("log_offset")
    return sorted_records.select(
        "topic", "partition", col("payload").alias("value"), "headers"
    )
