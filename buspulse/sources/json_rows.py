"""JSON serialization of typed rows. The ``value`` column works with both text files and Spark's Kafka connector."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    date_trunc,
    from_json,
    inline,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from buspulse.functions.topics import empty_headers
from buspulse.operators.rows import alias_columns
from buspulse.sources.folders import Location
from buspulse.sources.topics import FOLDER_PARTITIONS, Topics


def to_messages(df: DataFrame) -> DataFrame:
    return df.select(to_json(struct("*"), {"ignoreNullFields": "false"}).alias("value"))


def from_messages(messages_df: DataFrame, schema: StructType) -> DataFrame:
    return messages_df.select(
        inline(array(from_json(col("value").cast("string"), schema)))
    )


def write_json_rows(df: DataFrame, topic_folder: Location) -> None:
    """Append the rows of ``df`` to ``topic_folder`` as JSON lines."""
    to_messages(df).write.mode("append").text(topic_folder.path)


def stream_json_rows(topic_folder: Location, schema: StructType) -> DataFrame:
    """Stream the JSON lines in ``topic_folder`` as typed rows, starting from the earliest."""
    return from_messages(topic_folder.spark.readStream.text(topic_folder.path), schema)


def publish_rows(df: DataFrame, topics: Topics, topic: str, batch_id: int) -> None:
    """Publish each row as a JSON message to a Kafka or file-based ``topic``."""
    envelope_cols = alias_columns(
        record_id=monotonically_increasing_id(),
        topic=lit(topic),
        partition_no=spark_partition_id() % FOLDER_PARTITIONS,
        log_offset=monotonically_increasing_id(),
        broker_time=date_trunc("millisecond", current_timestamp()),
        payload=col("value"),
        headers=empty_headers(),
    )
    topics.publish(to_messages(df).select(*envelope_cols), batch_id)


def subscribe_rows(topics: Topics, topic: str, schema: StructType) -> DataFrame:
    """Subscribe to ``topic`` and parse its JSON messages into a stream of typed rows."""
    return from_messages(
        topics.subscribe([topic]).select(col("payload").alias("value")), schema
    )
