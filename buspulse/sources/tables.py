"""Batch and streaming readers for the input tables, always using their declared schemas."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_millis
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from buspulse.schemas import TABLE_SCHEMAS
from buspulse.sources.folders import Location, validate_locations


def read_table(spark: SparkSession, tables_dir: str, table_name: str) -> DataFrame:
    """Read ``<tables_dir>/<table_name>.parquet``, which may be a single file or a folder."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{tables_dir}/{table_name}.parquet"
    )


def stream_table(spark: SparkSession, tables_dir: str, table_name: str) -> DataFrame:
    """Read an input table as a stream. All data present at startup arrives in the first micro-batch."""
    source = Location(spark, tables_dir) / f"{table_name}.parquet"
    validate_locations(source)
    return stream_files(source, TABLE_SCHEMAS[table_name])


def stream_files(
    source: Location, schema: StructType, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream a single Parquet file, or all files arriving under a folder (recursively), oldest first.

    Order-sensitive jobs sort within each micro-batch but not across batches. Set
    ``max_files_per_batch`` only if older files contain earlier records.
    """
    reader = source.spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    # The file source treats a plain path as a folder; a glob also allows a single file or a missing path.
    parent, _, name = source.uri().rpartition("/")
    return reader.parquet(f"{parent}/{{{name}}}")


def skip_existing_files(stream_df: DataFrame, checkpoint: Location) -> DataFrame:
    """Skip the files that already existed when the job with this checkpoint first started."""
    marker = checkpoint / "first_start"
    if not marker.exists():
        marker.write_text("Input files older than this one are skipped.\n")
    first_start_time = timestamp_millis(lit(marker.modified_ms()))
    return stream_df.where(col("_metadata.file_modification_time") >= first_start_time)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from Python rows as a local relation, which Catalyst can inline into the plan."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def stream_random_draws(
    spark: SparkSession, word_ids: int, per_second: int = 5
) -> DataFrame:
    """Generate an unbounded ``word_draws`` stream with IDs uniform in ``[0, word_ids)`` and deterministic on replay."""
    rate_df = spark.readStream.format("rate").option("rowsPerSecond", per_second).load()
    return rate_df.selectExpr(
        "value as draw_id",
        f"pmod(xxhash64(value), {word_ids}) as word_id",
        "unix_millis(timestamp) as ts_ms",
    )
