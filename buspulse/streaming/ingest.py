"""Streaming jobs that process inbound bus messages."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sha2,
    unhex,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from buspulse.fleet import INBOUND_TELEMETRY_TOPICS
from buspulse.functions.topics import (
    content_encoding,
    json_headers,
    matches_topics,
    target_topics,
)
from buspulse.operators.frequent import (
    SUMMARY_SCHEMA,
    add_to_summary,
    get_frequent_items,
)
from buspulse.operators.payloads import (
    MESSAGE_ORIGIN,
    decode,
    decode_events,
    event_reject_reason,
    is_usable,
    get_rejected_records,
)
from buspulse.operators.redelivery import SESSION_CACHE_SCHEMA, detect_redeliveries
from buspulse.operators.rows import cached, first_per_key, alias_columns
from buspulse.operators.windows import HEALTH_WINDOWS
from buspulse.sources.outputs import AppendTable, SnapshotTable
from buspulse.sources.tables import create_local_dataframe
from buspulse.sources.topics import FOLDER_PARTITIONS, FolderTopics, Topics
from buspulse.streaming.job import (
    BatchStateStore,
    EventClock,
    StreamJob,
    Workspace,
    run_writes_concurrently,
)


class _SessionCacheStore:
    """Per-session caches of packet IDs, persisted across micro-batches."""

    def __init__(self, workspace: Workspace, capacity: int) -> None:
        self._state = BatchStateStore(workspace, "memories")
        self._folder = workspace.checkpoint
        self._capacity = capacity

    @contextmanager
    def screened(self, decoded_df: DataFrame, batch_id: int) -> Iterator[DataFrame]:
        """Yield the batch with a ``dropped`` flag. Messages without a ``timestamp`` do not update the caches."""
        timestamped_df = decoded_df.filter("timestamp is not null").withColumnRenamed(
            "timestamp", "stamp"
        )
        cache_df = self._state.load(
            batch_id,
            create_local_dataframe(decoded_df.sparkSession, [], SESSION_CACHE_SCHEMA),
        )
        with cached(decoded_df), self._folder.scratch() as scratch_dir:
            dedup_result = detect_redeliveries(
                timestamped_df, cache_df, self._capacity, scratch_dir
            )
            self._state.save(dedup_result.memories, batch_id)
            # Only messages with the dup flag can be dropped, so join just those to avoid shuffling most payloads.
            dropped_df = dedup_result.dropped.withColumn("dropped", lit(True))
            dup_df = decoded_df.filter("dup").join(dropped_df, "message_id", "left")
            yield decoded_df.filter("not dup").unionByName(
                dup_df, allowMissingColumns=True
            ).fillna({"dropped": False})


class IngestJob(StreamJob):
    """Drop redeliveries and route the remaining messages to their storage and processing topics."""

    source = "inbound_messages"

    def __init__(
        self, workspace: Workspace, topics: Topics | None = None, cache_size: int = 120
    ) -> None:
        super().__init__(workspace)
        self.topics = topics or FolderTopics(workspace.output / "topics")
        self.quarantine = AppendTable(workspace.output / "quarantine")
        self._memories = _SessionCacheStore(workspace, cache_size)

    def start(self, stream: DataFrame) -> list[StreamingQuery]:
        return [
            self.workspace.start("ingest", decode(stream, "timestamp"), self._forward)
        ]

    def result(self) -> DataFrame:
        """Return the records forwarded to the job's own topic folders. Records sent to Kafka are not read back."""
        forwarded_df = FolderTopics(self.workspace.output / "topics").read()
        return forwarded_df.select(
            *alias_columns(message_id=col("record_id"), target_topic=col("topic")),
            "session_id",
            "payload",
            content_encoding(col("headers")).alias("content_encoding"),
        )

    def _forward(self, decoded_df: DataFrame, batch_id: int) -> None:
        reject_reason = when(~col("is_object"), "corrupt").when(
            col("timestamp").isNull(), "no_time"
        )
        with self._memories.screened(decoded_df, batch_id) as flagged_df:
            valid_df = flagged_df.filter(reject_reason.isNull() & ~col("dropped"))
            record_cols = alias_columns(
                record_id=col("message_id"),
                topic=explode(target_topics(col("topic"))),
                partition_no=pmod("session_id", lit(FOLDER_PARTITIONS)).cast("int"),
                log_offset=col("message_id"),
                broker_time=col("received_at"),
                headers=json_headers(),
            )
            run_writes_concurrently(
                decoded_df.sparkSession,
                lambda: self.topics.publish(
                    valid_df.select(*record_cols, "payload", "session_id"), batch_id
                ),
                lambda: self.quarantine.append(
                    get_rejected_records(decoded_df, reject_reason, MESSAGE_ORIGIN),
                    batch_id,
                ),
            )


def ingest_bridge(spark: SparkSession, tables: str) -> DataFrame:
    """Return one row per forwarded message and target topic."""
    return IngestJob.result_for(spark, tables)


class RedeliveryMonitor(StreamJob):
    """Classify telemetry as a subscriber with a small deduplication cache would, to expose misclassifications.

    The verdicts are ``originale``, ``duplicato`` (flagged ``dup`` but not in the cache), ``dropped`` and ``bad``.
    """

    source = "inbound_messages"

    def __init__(self, workspace: Workspace, cache_size: int = 30) -> None:
        super().__init__(workspace)
        self.verdicts = AppendTable(workspace.output / "verdicts")
        self._memories = _SessionCacheStore(workspace, cache_size)

    def start(self, stream: DataFrame) -> list[StreamingQuery]:
        decoded_df = decode(
            stream.filter(matches_topics(INBOUND_TELEMETRY_TOPICS)), "timestamp"
        )
        digest = unhex(sha2("payload", 256)).alias("digest")
        messages_df = decoded_df.select(
            "message_id", "session_id", "mid", "dup", "timestamp", digest
        )
        return [self.workspace.start("verdicts", messages_df, self._label)]

    def result(self) -> DataFrame:
        """Return the verdicts with ``seen_before``, which requires the full log rather than a bounded cache."""
        verdicts_df = self.verdicts.read()
        first_seen_df = verdicts_df.groupBy("session_id", "digest").agg(
            F.min("message_id").alias("message_id")
        )
        joined_df = verdicts_df.join(
            first_seen_df.select("message_id", lit(True).alias("is_first")),
            "message_id",
            "left",
        )
        seen_before = col("digest").isNotNull() & col("is_first").isNull()
        return joined_df.select(
            "message_id", "session_id", "verdict", seen_before.alias("seen_before")
        )

    def _label(self, messages_df: DataFrame, batch_id: int) -> None:
        verdict = (
            when(col("timestamp").isNull(), "bad")
            .when(~col("dup"), "originale")
            .when(col("dropped"), "dropped")
            .otherwise("duplicato")
        )
        with self._memories.screened(messages_df, batch_id) as flagged_df:
            labelled_df = flagged_df.select(
                "message_id", "session_id", verdict.alias("verdict"), "digest"
            )
            self.verdicts.append(labelled_df, batch_id)


def redelivery_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Return the verdict for each telemetry message and whether it is a true duplicate within its session."""
    return RedeliveryMonitor.result_for(spark, tables)


class EventDedupJob(StreamJob):
    """Deduplicate events by license plate, event time and type, keeping the first message.

    Event keys are retained for ``retention_ms`` of event time. An older message could be an undetected
    duplicate, so it is quarantined as ``too_late``.
    """

    source = "inbound_messages"
    _EVENT = ["license_plate", "event_ms", "event_type"]

    def __init__(
        self, workspace: Workspace, retention_ms: int = HEALTH_WINDOWS.grace_ms
    ) -> None:
        super().__init__(workspace)
        self.events = AppendTable(workspace.output / "events")
        self.quarantine = AppendTable(workspace.output / "quarantine")
        self._memory_ms = retention_ms
        self._clock = EventClock(workspace)
        self._remembered = BatchStateStore(workspace, "events")

    def start(self, stream: DataFrame) -> list[StreamingQuery]:
        decoded_df = decode_events(stream, "type").withColumn(
            "event_type", coalesce("type", lit("telemetry"))
        )
        return [self.workspace.start("events", decoded_df, self._pass_on)]

    def result(self) -> DataFrame:
        return self.events.read()

    def _pass_on(self, decoded_df: DataFrame, batch_id: int) -> None:
        event_ms = col("event_ms")
        with cached(decoded_df):
            prev_clock_ms, clock_ms = self._clock.advance(
                decoded_df.filter(is_usable()), batch_id
            )
            reject_reason = event_reject_reason().when(
                event_ms < prev_clock_ms - self._memory_ms, "too_late"
            )
            self.quarantine.append(
                get_rejected_records(decoded_df, reject_reason, MESSAGE_ORIGIN),
                batch_id,
            )

            valid_df = decoded_df.filter(reject_reason.isNull()).select(
                *self._EVENT, "received_at", "message_id", "topic", "payload"
            )
            seen_keys_df = self._remembered.load(
                batch_id, valid_df.select(*self._EVENT).limit(0)
            )
            deduped_df = first_per_key(
                valid_df, self._EVENT, ["received_at", "message_id"]
            )
            self.events.append(
                deduped_df.join(seen_keys_df, self._EVENT, "left_anti").drop(
                    "received_at"
                ),
                batch_id,
            )
            all_keys_df = valid_df.select(*self._EVENT).unionByName(seen_keys_df)
            self._remembered.save(
                all_keys_df.filter(event_ms >= clock_ms - self._memory_ms).distinct(),
                batch_id,
            )


def message_dedup_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Return the first message for each distinct bus event."""
    return EventDedupJob.result_for(spark, tables)


class ChattyPlatesJob(StreamJob):
    """Find the buses that send at least ``share`` of all messages, using a fixed number of counters."""

    source = "inbound_messages"

    def __init__(
        self, workspace: Workspace, share: float = 0.01, num_counters: int = 1000
    ) -> None:
        super().__init__(workspace)
        self.summary = SnapshotTable(workspace.output / "summary")
        self._share = share
        self._counters = num_counters

    def start(self, stream: DataFrame) -> list[StreamingQuery]:
        plates_df = decode(stream, "license_plate").select(
            col("license_plate").alias("item")
        )
        return [
            self.workspace.start(
                "summary", plates_df.filter("item is not null"), self._count
            )
        ]

    def result(self) -> DataFrame:
        heavy_hitters_df = get_frequent_items(
            self.summary.read(), self._counters, self._share
        )
        return heavy_hitters_df.toDF("license_plate", "messages", "total")

    def _count(self, plates_df: DataFrame, batch_id: int) -> None:
        summary_df = (
            self.summary.read(before=batch_id)
            if batch_id
            else create_local_dataframe(plates_df.sparkSession, [], SUMMARY_SCHEMA)
        )
        with cached(
            plates_df.groupBy("item").agg(count("*").alias("weight"))
        ) as counts_df:
            self.summary.replace(
                add_to_summary(summary_df, counts_df, self._counters), batch_id
            )


def chatty_plates(spark: SparkSession, tables: str) -> DataFrame:
    """Return the heavy-hitter buses in the ingest stream, with message counts accurate to 0.1% of the total."""
    return ChattyPlatesJob.result_for(spark, tables)
