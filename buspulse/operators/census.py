"""Field profiling for schemaless JSON payloads.

No built-in function traverses arbitrarily nested objects, so this runs in Python. Payloads with the same
shape are pre-aggregated within each Arrow batch, so a task emits only a few rows per batch.
"""

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import inline
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType

from buspulse.operators.rows import alias_columns
from buspulse.schemas import TIMESTAMP, LONG, STRING, struct_of

_JSON_TYPES = {
    list: "array",
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    type(None): "null",
}
_FIELDS_TYPE = ArrayType(struct_of(path=STRING, json_type=STRING))
_SHAPE_COUNTS_SCHEMA = struct_of(
    topic=STRING,
    members=_FIELDS_TYPE,
    time_count=LONG,
    time_min=TIMESTAMP,
    time_max=TIMESTAMP,
)

# Pairs of field name and JSON type name. A nested object has its own shape in place of the type name.
Shape = tuple[tuple[str, "str | Shape"], ...]


def profile_json_fields(records: DataFrame) -> DataFrame:
    """Return the record count and first and last seen times per ``topic``, dotted ``path`` and ``json_type``."""
    return (
        records.where("payload is not null")
        .select("topic", "broker_time", "payload")
        .mapInArrow(_count_shapes, _SHAPE_COUNTS_SCHEMA)
        .select("*", inline("members"))
        .groupBy("topic", "path", "json_type")
        .agg(
            *alias_columns(
                records=F.sum("time_count"),
                first_seen=F.min("time_min"),
                last_seen=F.max("time_max"),
            )
        )
    )


def _count_shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # Python accepts NaN and Infinity by default, but they are not valid JSON; ``int`` rejects them.
    decoder = json.JSONDecoder(object_pairs_hook=_object_shape, parse_constant=int)
    for batch in batches:
        shapes = {}
        shape_ids = [
            shapes.setdefault(_parse_shape(decoder, text), len(shapes))
            for text in batch["payload"].to_pylist()
        ]
        records = pa.table(
            {
                "topic": batch["topic"],
                "shape_no": shape_ids,
                "time": batch["broker_time"],
            }
        )
        counts = records.group_by(["topic", "shape_no"]).aggregate(
            [("time", agg) for agg in ("count", "min", "max")]
        )
        fields = pa.array(
            [list(set(_flatten_shape(shape))) for shape in shapes],
            to_arrow_type(_FIELDS_TYPE),
        )
        counts = counts.append_column("members", fields.take(counts["shape_no"]))
        yield from counts.select(_SHAPE_COUNTS_SCHEMA.names).to_batches()


def _object_shape(members: list[tuple]) -> Shape:
    return tuple(
        [(name, _JSON_TYPES.get(type(value), value)) for name, value in members]
    )


def _parse_shape(decoder: json.JSONDecoder, text: str) -> Shape:
    """Return the shape of ``text``, or an empty shape if it is not a single JSON object."""
    try:
        shape = decoder.decode(text)
    except (ValueError, RecursionError):
        return ()
    return shape if isinstance(shape, tuple) else ()


def _flatten_shape(shape: Shape) -> Iterator[tuple[bytes, str]]:
    stack = list(shape)
    while stack:
        path, field_type = stack.pop()
        if isinstance(field_type, tuple):
            stack += [(f"{path}.{name}", child_type) for name, child_type in field_type]
        yield path.encode(errors="replace"), (
            "object" if isinstance(field_type, tuple) else field_type
        )
