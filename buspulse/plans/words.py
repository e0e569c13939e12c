"""Batch word count job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count, explode

from buspulse.functions.text import words
from buspulse.sources.folders import Location, validate_locations


def count_words(lines_df: DataFrame) -> DataFrame:
    """Count the occurrences of each word in the ``value`` column, preserving case and punctuation."""
    words_df = lines_df.select(explode(words(col("value"))).alias("word"))
    return words_df.groupBy("word").agg(count("*").alias("occurrences"))


def count_words_in_files(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Count the words in the text files in ``source``, write the counts to ``output`` and return them.

    The ``output`` folder must not exist yet. Each output line holds a word and its count, separated by a tab.
    """
    validate_locations(Location(spark, source), Location(spark, output))
    count_words(spark.read.text(source)).select(
        concat_ws("\t", "word", "occurrences")
    ).write.text(output)
    return spark.read.text(output).selectExpr(
        r"split_part(value, '\t', 1) as word",
        r"cast(split_part(value, '\t', 2) as bigint) as occurrences",
    )
