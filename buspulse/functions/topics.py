"""Column expressions for topic routing, collection names and record headers."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_insert,
    array_join,
    col,
    concat_ws,
    get,
    lit,
    replace,
    size,
    split,
    struct,
    translate,
    try_validate_utf8,
    when,
)

from buspulse.schemas import HEADERS

# Header key and value that mark a record's payload as JSON.
ENCODING_HEADER = "content-encoding"
JSON_ENCODING = "JSON"


def matches_topics(*topics: str) -> Column:
    """Return whether the ``topic`` column matches any of ``topics``. Names ending in a separator match as prefixes."""
    topic = col("topic")
    return reduce(
        or_,
        [
            topic.startswith(name) if name.endswith((".", "/")) else topic == name
            for name in topics
        ],
    )


def target_topics(inbound_topic: Column) -> Column:
    """Return the broker topics that an inbound message is routed to.

    Every message goes to its inbound topic with slashes replaced by dots. Non-alarm messages also go to the
    matching processing topic: ``fleet/telemetry/autobus/K`` maps to ``fleet.processing.autobus.data.K``.
    """
    storage = translate(inbound_topic, "/", ".")
    levels = split(replace(storage, lit("telemetry"), lit("processing")), r"\.")
    processing = array_join(array_insert(levels, size(levels), lit("data")), ".")
    return when(storage.contains("alarm"), array(storage)).otherwise(
        array(storage, processing)
    )


def collection_name(topic: Column, payload_type: Column) -> Column:
    """Return the storage collection name for a topic. Processing topics have one collection per payload type."""
    suffix = when(topic.contains("processing") & (payload_type != ""), payload_type)
    return concat_ws("_", translate(topic, ".", "_"), suffix)


def json_headers() -> Column:
    header = struct(
        lit(ENCODING_HEADER).alias("key"),
        lit(JSON_ENCODING).cast("binary").alias("value"),
    )
    return array(header)


def empty_headers() -> Column:
    return array().cast(HEADERS)


def header_text(header: Column) -> Column:
    """Decode a header value as a string, or null if it is not valid UTF-8."""
    return try_validate_utf8(header["value"].cast("string"))


def content_encoding(headers: Column) -> Column:
    return header_text(
        get(F.filter(headers, lambda header: header["key"] == ENCODING_HEADER), 0)
    )
