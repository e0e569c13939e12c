"""Corpus table readers and helpers that isolate an operator's intermediate columns from its input columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct

from buspulse.operators.rows import alias_columns

# Prefix reserved for input columns while an operator runs.
_INPUT_PREFIX = "input_"


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def read_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the embeddings table: ``vec_id``, ``embedding`` and ``label``."""
    return spark.read.parquet(f"{tables_dir}/embeddings.parquet")


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def pack_inputs(rows: DataFrame, **intermediates: Column) -> DataFrame:
    """Prefix all input columns to avoid name collisions, then append the intermediate columns."""
    return rows.select(
        *[_quoted_column(name).alias(_INPUT_PREFIX + name) for name in rows.columns],
        *alias_columns(**intermediates),
    )


def input_columns(rows: DataFrame) -> list[Column]:
    """Return the input columns prefixed by ``pack_inputs``."""
    return [
        _quoted_column(name) for name in rows.columns if name.startswith(_INPUT_PREFIX)
    ]


def unpack_inputs(rows: DataFrame, *columns: str, **computed: Column) -> DataFrame:
    """Restore the columns prefixed by ``pack_inputs`` and append the outputs, replacing inputs of the same name.

    ``computed`` outputs are wrapped in a single-row generator so that downstream filters do not re-evaluate them.
    """
    output_names = [*columns, *computed]
    if computed:
        rows = rows.select(
            *input_columns(rows),
            *columns,
            inline(array(struct(*alias_columns(**computed)))),
        )
    input_names = [
        name.removeprefix(_INPUT_PREFIX)
        for name in rows.columns
        if name.startswith(_INPUT_PREFIX)
    ]
    return rows.select(
        *[
            _quoted_column(_INPUT_PREFIX + name).alias(name)
            for name in input_names
            if name.lower() not in output_names
        ],
        *output_names,
    )


def _quoted_column(name: str) -> Column:
    return col(f"`{name.replace('`', '``')}`")
