"""Helpers to embed small lookup tables as literals and search them."""

import json

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, from_json, get, lit, when
from pyspark.sql.types import ArrayType, DataType

from buspulse.schemas import LONG


def json_literal(value: list | dict, data_type: DataType | str) -> Column:
    """Build a large or nested literal, sent to the JVM as a single JSON string that Catalyst parses once."""
    return from_json(lit(json.dumps(value)), data_type)


def search_sorted(
    boundaries: list, value: Column, value_type: DataType = LONG
) -> Column:
    """Count the ascending ``boundaries`` that are <= ``value`` using binary search. Pass structs as dicts."""
    sorted_array = json_literal(boundaries, ArrayType(value_type))
    steps = json_literal(
        [2**power for power in reversed(range(len(boundaries).bit_length()))],
        "array<int>",
    )
    return aggregate(
        steps,
        lit(0),
        lambda count, step: when(
            get(sorted_array, count + step - 1) <= value, count + step
        ).otherwise(count),
    )
