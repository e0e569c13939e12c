"""Archive maintenance jobs: merge new telemetry, refresh the minute rollup and replay readings to the broker."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    expr,
    lit,
    pmod,
    struct,
    timestamp_millis,
    to_json,
    unix_millis,
    when,
    zeroifnull,
)

from buspulse.fleet import PROCESSING_TOPICS, TELEMETRY_TOPICS
from buspulse.functions.metrics import metric, metric_columns, powertrain
from buspulse.functions.times import (
    MINUTE_US,
    epoch_instant,
    truncate_timestamp,
    utc_date,
)
from buspulse.functions.topics import content_encoding, json_headers, matches_topics
from buspulse.operators.history import filter_with_plate
from buspulse.operators.payloads import (
    decode_events,
    event_reject_reason,
    is_usable,
    get_rejected_records,
)
from buspulse.operators.rows import cached, first_per_key, alias_columns
from buspulse.sources.folders import Location, resolve_output_folder
from buspulse.sources.outputs import AppendTable, UpsertTable
from buspulse.sources.tables import read_table
from buspulse.sources.topics import FOLDER_PARTITIONS, FolderTopics, Topics


class ReadingArchive:
    """Archive of all readings, partitioned by UTC date and deduplicated on license plate and reading time.

    The archive is append-only. A merge inserts only the keys missing from the affected partitions, so it is
    idempotent and safe to resume.
    """

    # The date is derived from the time. Putting it first avoids a second sort for the partitioned write.
    _KEY = ["reading_date", "license_plate", "reading_time"]

    def __init__(self, folder: Location) -> None:
        self.readings = AppendTable(folder / "readings", partition_by=["reading_date"])
        self.quarantine = AppendTable(folder / "quarantine")

    def load_stored(self, readings: DataFrame) -> None:
        """Load historical readings, keeping the first one stored when there are duplicates."""
        stored = filter_with_plate(readings).withColumnRenamed(
            "reading_id", "source_id"
        )
        self._insert(stored, ["source_id"], origin="archive")

    def merge_log(self, records: DataFrame) -> None:
        """Merge new telemetry from a broker log, keeping the first arrival when there are duplicates."""
        decoded = decode_events(
            records.filter(matches_topics(TELEMETRY_TOPICS)).drop("headers"),
            "collected_metrics",
        )
        with cached(decoded):
            self.quarantine.insert_missing(
                get_rejected_records(decoded, event_reject_reason()), ["record_id"]
            )
            source_cols = alias_columns(
                reading_time=epoch_instant(col("timestamp")), source_id=col("record_id")
            )
            valid_readings = decoded.filter(is_usable()).select(
                "license_plate", *source_cols, "broker_time", "collected_metrics"
            )
            self._insert(valid_readings, ["broker_time", "source_id"], origin="log")

    def _insert(self, readings: DataFrame, order_by: list[str], origin: str) -> None:
        """Insert the first reading, by ``order_by``, for each key that is not already in the archive."""
        with_date = readings.withColumn("reading_date", utc_date(col("reading_time")))
        deduplicated = first_per_key(with_date, self._KEY, order_by).withColumn(
            "origin", lit(origin)
        )
        columns = (
            "license_plate",
            "reading_time",
            "source_id",
            "collected_metrics",
            "origin",
            "reading_date",
        )
        self.readings.insert_missing(deduplicated.select(*columns), self._KEY)


def archive_merge(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Merge historical readings and broker log telemetry into the archive, and return its contents."""
    archive = ReadingArchive(resolve_output_folder(spark, output))
    archive.load_stored(read_table(spark, tables, "readings"))
    archive.merge_log(read_table(spark, tables, "topic_records"))
    metric_cols = alias_columns(
        **metric_columns("speed", "tyre_pressure", "engine_status")
    )
    return archive.readings.read().select(
        "license_plate", "reading_time", "origin", "source_id", *metric_cols
    )


class MinuteRollup:
    """Aggregates per bus and minute, loaded incrementally in ascending ``reading_id`` order.

    It stores partial aggregates (sums, minima and maxima), so an increment upserts only the affected minutes
    without rescanning the history. Ids at or below a date partition's high-water mark are skipped.
    """

    _KEY = ["reading_date", "license_plate", "minute_start"]

    def __init__(self, folder: Location) -> None:
        self._table = UpsertTable(folder, self._KEY, partition_by=["reading_date"])

    def load(self, increment: DataFrame) -> None:
        passenger_count = metric("num_psg")
        rollup_cols = alias_columns(
            reading_date=utc_date(col("reading_time")),
            minute_start=truncate_timestamp(col("reading_time"), MINUTE_US),
            records=lit(1),
            speed_sum=metric("speed"),
            speed_count=metric("speed").isNotNull().cast("int"),
            max_speed=metric("speed"),
            min_tyre_pressure=metric("tyre_pressure"),
            last_count=when(
                passenger_count.isNotNull(),
                struct("reading_time", "reading_id", passenger_count),
            ),
            last_reading_id=col("reading_id"),
        )
        updates = filter_with_plate(increment).select("license_plate", *rollup_cols)
        if self._table.exists():
            high_water_marks = (
                self._table.touched_by(updates)
                .groupBy("reading_date")
                .agg(F.max("last_reading_id").alias("seen"))
            )
            # Safe to broadcast: one row per date, regardless of fleet size.
            joined = updates.join(broadcast(high_water_marks), "reading_date", "left")
            updates = joined.filter("seen is null or last_reading_id > seen").drop(
                "seen"
            )
        self._table.merge(updates, self._table.next_batch_id(), self._merged)

    def read(self) -> DataFrame:
        return self._table.read().selectExpr(
            "license_plate",
            "minute_start",
            "records",
            "try_divide(speed_sum, speed_count) as avg_speed",
            "max_speed",
            "min_tyre_pressure",
            "last_count.num_psg as last_num_psg",
        )

    def _merged(self, partial_aggregates: DataFrame) -> DataFrame:
        return partial_aggregates.groupBy(*self._KEY).agg(
            *[
                F.sum(name).alias(name)
                for name in ("records", "speed_sum", "speed_count")
            ],
            *[
                F.max(name).alias(name)
                for name in ("max_speed", "last_count", "last_reading_id")
            ],
            F.min("min_tyre_pressure").alias("min_tyre_pressure"),
        )


def minute_rollup_refresh(
    spark: SparkSession, tables: str, output: str | None = None, increments: int = 2
) -> DataFrame:
    """Refresh the minute rollup from the stored readings, loading them in ``increments`` equal id ranges."""
    readings = read_table(spark, tables, "readings")
    reading_id = col("reading_id")
    min_id, max_id = readings.agg(
        zeroifnull(F.min(reading_id)), zeroifnull(F.max(reading_id))
    ).first()
    rollup = MinuteRollup(resolve_output_folder(spark, output) / "minutes")
    for low, high in pairwise(
        min_id + (max_id + 1 - min_id) * step // increments
        for step in range(increments + 1)
    ):
        rollup.load(readings.filter(reading_id.between(low, high - 1)))
    return rollup.read()


def to_telemetry_records(readings: DataFrame) -> DataFrame:
    """Serialize stored readings as records for the processing topics, in the payload format the buses send."""
    epoch_seconds = expr(
        "cast(unix_micros(reading_time) as decimal(19)) * 0.000001"
    ).alias("timestamp")
    record_cols = alias_columns(
        record_id=col("reading_id"),
        topic=concat(lit(PROCESSING_TOPICS), powertrain()),
        partition_no=pmod(F.hash("license_plate"), lit(FOLDER_PARTITIONS)),
        log_offset=col("reading_id"),
        broker_time=timestamp_millis(unix_millis("reading_time")),
        payload=to_json(struct("license_plate", epoch_seconds, "collected_metrics")),
        headers=json_headers(),
    )
    return filter_with_plate(readings).select(*record_cols)


def telemetry_republish(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    topics: Topics | None = None,
) -> DataFrame:
    """Publish the stored readings to the processing topics, so that jobs can be replayed.

    By default the topics are folders under ``output``, and a rerun appends only new readings to them.
    """
    records = to_telemetry_records(read_table(spark, tables, "readings"))
    topics = topics or FolderTopics(resolve_output_folder(spark, output) / "topics")
    topics.publish(records)
    published = topics.read() if isinstance(topics, FolderTopics) else records
    encoding = content_encoding(col("headers")).alias("content_encoding")
    return published.select(
        col("record_id").alias("reading_id"), "topic", "payload", encoding
    )
