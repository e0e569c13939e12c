"""Strict decoding and lossless editing of JSON strings, evaluated entirely in the JVM."""

import re
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    concat,
    expr,
    lit,
    regexp_extract_all,
    regexp_replace,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType, StringType, StructField, StructType

from buspulse.schemas import flatten_field_types

_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'flawed')"
_DECIMAL_NUMBER = r"\A-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
_MARKER = "_frame_mark"
# A token is a string (plus its value, if it is a key with an integer value), a brace, or the text in between.
_JSON_TOKEN_PATTERN = r""""(?:[^"\\]++|\\.)*+"(?:\s*:\s*-?[0-9]+)?|[{}]|[^"{}]+"""


def decode_json(
    df: DataFrame, text_column: str, schema: StructType, coercible: Collection[str] = ()
) -> DataFrame:
    """Parse ``text_column`` and add the top-level fields of ``schema`` plus an ``is_object`` flag.

    Unless the text is exactly one JSON object, ``is_object`` is false and every field is null. A missing
    field or one with the wrong JSON type becomes null without affecting the others. Numeric fields listed
    in ``coercible`` also accept quoted numbers.
    """
    # The parser stops after the first value, so wrap the text in an envelope that only closes if the text is not
    # truncated. Sentinels holding the text's hash on both sides stop it from closing the envelope or opening another.
    sentinel = f"""'{{"{_MARKER}":', {_MARKER}, '}}'"""
    envelope = f"""concat('{{"values":[', {sentinel}, ',', `{text_column}`, ',', {sentinel}, '],"closed":true}}')"""
    item_schema = StructType([*schema, StructField(_MARKER, LongType())])
    envelope_ddl = f"values array<{_build_lenient_schema(item_schema, coercible)}>, closed boolean, flawed string"
    # The parser tolerates syntax errors and type mismatches alike. In the rare case that either occurs,
    # a second parse with no type conversion distinguishes them.
    is_closed = f"if(_frame.flawed is null, _frame.closed, from_json({envelope}, 'closed boolean', {_OPTIONS}).closed)"
    has_sentinels = " and ".join(
        f"get(_frame.values, {index}).{_MARKER} = {_MARKER}" for index in (0, 2)
    )
    body = "get(_frame.values, 1)"
    is_object = f"size(_frame.values) = 3 and {has_sentinels} and {body} is not null and {is_closed}"
    fields = ", ".join(
        f"'{field.name}', {_checked_cast_sql(body, field, coercible)}"
        for field in schema
    )
    # Single-row generators stop Catalyst from inlining the parse into every filter on a decoded field.
    return (
        df.withColumn(_MARKER, xxhash64(text_column))
        .selectExpr(
            "*",
            f"explode(array(from_json({envelope}, '{envelope_ddl}', {_OPTIONS}))) as _frame",
        )
        .selectExpr(
            "*",
            f"if({is_object}, named_struct({fields}, '_found', true), null) as _fields",
        )
        .selectExpr(f"* except ({_MARKER}, _frame, _fields)", "inline(array(_fields))")
        .selectExpr("* except (_found)", "_found is not null as is_object")
    )


def is_fully_decoded(text_column: str, schema: StructType) -> Column:
    """Return true only if ``decode_json`` produced a non-null value for every JSON member, at any depth.

    Each member has one colon, so this compares the colon count with the number of non-null fields.
    A null value or a colon inside a string yields false.
    """
    colon_count = (
        f"octet_length(`{text_column}`) - octet_length(replace(`{text_column}`, ':'))"
    )
    return expr(
        f"{colon_count} = "
        + " + ".join(f"int({path} is not null)" for path in flatten_field_types(schema))
    )


def set_json_field(json_object: Column, name: str, value: Column) -> Column:
    """Set the top-level integer field ``name`` of a JSON object string to ``value``, preserving all other text.

    If the key is duplicated, the last occurrence is updated, since that is the one used in decoding.
    """
    key_pattern = "".join(
        rf"(?:{re.escape(char)}|\\u(?i:{ord(char):04x}))" for char in name
    )

    def scan_token(state: Column, token: Column) -> Column:
        depth = state[0]
        index = state[1]
        match_index = state[2]
        is_match = (depth == 1) & token.rlike(rf'\A"{key_pattern}"\s*:')
        depth_delta = when(token == "{", 1).when(token == "}", -1).otherwise(0)
        return array(
            depth + depth_delta, index + 1, when(is_match, index).otherwise(match_index)
        )

    def rewrite_tokens(tokens: Column) -> Column:
        def rebuild_json(state: Column) -> Column:
            def replace_value(token: Column, index: Column) -> Column:
                updated_token = concat(
                    regexp_replace(token, r"-?[0-9]+\z", ""), value.cast("string")
                )
                return when(index == state[2], updated_token).otherwise(token)

            return array_join(transform(tokens, replace_value), "")

        return aggregate(tokens, lit([0, 0, -1]), scan_token, rebuild_json)

    return transform(
        array(regexp_extract_all(json_object, lit(_JSON_TOKEN_PATTERN), 0)),
        rewrite_tokens,
    )[0]


def _needs_type_check(field: StructField, coercible: Collection[str]) -> bool:
    """Return whether the field is, or contains, a string or coercible field.

    ``from_json`` is strict about numbers and booleans, but coerces any value to a string.
    """
    if isinstance(field.dataType, StructType):
        return any(_needs_type_check(child, coercible) for child in field.dataType)
    return isinstance(field.dataType, StringType) or field.name in coercible


def _build_lenient_schema(schema: StructType, coercible: Collection[str]) -> str:
    """Build the DDL type for parsing, using ``variant`` for fields whose JSON type must be checked."""

    def field_ddl(field: StructField) -> str:
        if isinstance(field.dataType, StructType):
            return _build_lenient_schema(field.dataType, coercible)
        return (
            "variant"
            if _needs_type_check(field, coercible)
            else field.dataType.simpleString()
        )

    return (
        "struct<"
        + ", ".join(f"`{field.name}`: {field_ddl(field)}" for field in schema)
        + ">"
    )


def _checked_cast_sql(
    parent: str, field: StructField, coercible: Collection[str]
) -> str:
    """Build the SQL that casts a leniently parsed field of ``parent`` to its declared type."""
    value = f"{parent}.`{field.name}`"
    if not _needs_type_check(field, coercible):
        return value
    if isinstance(field.dataType, StructType):
        members = ", ".join(
            f"'{child.name}', {_checked_cast_sql(value, child, coercible)}"
            for child in field.dataType
        )
        return f"if({value} is null, null, named_struct({members}))"
    text = f"try_cast({value} as string)"
    if isinstance(field.dataType, StringType):
        return f"if(schema_of_variant({value}) = 'STRING', {text}, null)"
    return f"""case schema_of_variant({value})
        when 'STRING' then try_cast(regexp_extract({text}, r'{_DECIMAL_NUMBER}', 0) as double)
        when 'BOOLEAN' then null
        else try_cast({value} as double) end"""
