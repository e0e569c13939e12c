"""Streaming jobs that persist broker records."""

from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from buspulse.fleet import ALARM_TOPICS, STORAGE_TOPIC, TELEMETRY_TOPICS
from buspulse.functions.times import hour_slot
from buspulse.functions.topics import matches_topics
from buspulse.operators.documents import (
    ALARM,
    KINDS,
    PROCESSING,
    TELEMETRY,
    classify_records,
    to_documents,
)
from buspulse.operators.health import WINDOW_KEY
from buspulse.operators.payloads import (
    ARRIVAL_ORDER,
    decode_summaries,
    is_complete,
    get_rejected_records,
    summary_reject_reason,
)
from buspulse.operators.rows import cached, last_per_key, precomputed
from buspulse.schemas import SUMMARY_PAYLOAD
from buspulse.sources.collections import DocumentStore
from buspulse.sources.outputs import AppendTable, UpsertTable
from buspulse.streaming.job import StreamJob, Workspace, run_writes_concurrently


class StorageJob(StreamJob):
    """Append telemetry, alarms and window results to their collections, and quarantine rejected records."""

    subscription = (TELEMETRY_TOPICS, ALARM_TOPICS, STORAGE_TOPIC)
    kinds: ClassVar[tuple[str, ...]] = KINDS

    def __init__(self, workspace: Workspace) -> None:
        super().__init__(workspace)
        self.collections = DocumentStore(workspace.output / "collections")
        self.quarantine = AppendTable(workspace.output / "quarantine")

    def start(self, stream: DataFrame) -> list[StreamingQuery]:
        classified_df = classify_records(
            stream.filter(matches_topics(*self.subscription)), self.kinds
        )
        self.collections.create(to_documents(classified_df))
        return [self.workspace.start("documents", classified_df, self._store)]

    def result(self) -> DataFrame:
        return self.collections.read().selectExpr(
            "record_id",
            "collection",
            "kind",
            "timestamp as doc_time",
            "doc_date",
            "coalesce(metadata.type, metadata.license_plate) as meta_value",
        )

    def _store(self, classified_df: DataFrame, batch_id: int) -> None:
        with precomputed(classified_df):
            run_writes_concurrently(
                classified_df.sparkSession,
                lambda: self.collections.insert(to_documents(classified_df), batch_id),
                lambda: self.quarantine.append(
                    get_rejected_records(classified_df, col("fault")), batch_id
                ),
            )

    def _documents(self, meta_field: str, *columns: str) -> DataFrame:
        metadata = struct(f"metadata.{meta_field}").alias("metadata")
        return self.collections.read().select(
            "record_id", "collection", "timestamp", metadata, *columns
        )


def storage_bridge(spark: SparkSession, tables: str) -> DataFrame:
    """Return the collection, timestamp and metadata of each record stored from the six subscribed topics."""
    return StorageJob.result_for(spark, tables)


class TelemetryStorageJob(StorageJob):
    """Store only telemetry readings, with the license plate as metadata."""

    subscription = (TELEMETRY_TOPICS,)
    kinds = (TELEMETRY,)

    def result(self) -> DataFrame:
        return self._documents("license_plate", "collected_metrics")


def store_telemetry_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Return the documents stored from the telemetry topics."""
    return TelemetryStorageJob.result_for(spark, tables)


class AlarmStorageJob(StorageJob):
    """Store only critical events, with the event type as metadata."""

    subscription = (ALARM_TOPICS,)
    kinds = (ALARM,)

    def result(self) -> DataFrame:
        return self._documents("type", "license_plate", "info_autobus", "created_at")


def store_alarm_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Return the documents stored from the engine-light and panic-button topics."""
    return AlarmStorageJob.result_for(spark, tables)


class WindowStorageJob(StorageJob):
    """Store only window results, including revisions, in one collection per powertrain."""

    subscription = (STORAGE_TOPIC,)
    kinds = (PROCESSING,)

    def result(self) -> DataFrame:
        columns = (
            "window",
            "tyre_pressure",
            "engine_status",
            "brake_status",
            "battery_temperature",
        )
        return self._documents("license_plate", *columns)


def store_window_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Return the documents stored for the published window results."""
    return WindowStorageJob.result_for(spark, tables)


class WindowUpsertJob(StreamJob):
    """Upsert the latest summary for each bus and window, no matter how late a revision arrives.

    The table is partitioned by window start hour, and each micro-batch writes only the windows it updates.
    """

    subscription = (STORAGE_TOPIC,)

    def __init__(self, workspace: Workspace) -> None:
        super().__init__(workspace)
        self.windows = UpsertTable(
            workspace.output / "windows", WINDOW_KEY, partition_by=["hour_slot"]
        )
        self.quarantine = AppendTable(workspace.output / "quarantine")

    def start(self, stream: DataFrame) -> list[StreamingQuery]:
        decoded_df = decode_summaries(
            stream.filter(matches_topics(*self.subscription))
        ).drop("headers")
        return [self.workspace.start("windows", decoded_df, self._upsert)]

    def result(self) -> DataFrame:
        return self.windows.read().select(
            *SUMMARY_PAYLOAD.names, "record_id", "versions"
        )

    def _upsert(self, decoded_df: DataFrame, batch_id: int) -> None:
        with cached(decoded_df):
            self.quarantine.append(
                get_rejected_records(decoded_df, summary_reject_reason()), batch_id
            )
            versions_df = decoded_df.filter(is_complete()).select(
                *SUMMARY_PAYLOAD.names,
                *ARRIVAL_ORDER,
                lit(1).alias("versions"),
                hour_slot(col("window_start")),
            )
            self.windows.merge(versions_df, batch_id, self._winners)

    @staticmethod
    def _winners(versions_df: DataFrame) -> DataFrame:
        return last_per_key(
            versions_df, WINDOW_KEY, ARRIVAL_ORDER, versions=F.sum("versions")
        )


def window_result_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Return the latest summary for each bus and window, with the number of versions received."""
    return WindowUpsertJob.result_for(spark, tables)
