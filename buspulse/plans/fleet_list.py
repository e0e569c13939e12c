"""Data quality checks on the manually maintained fleet list."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    min_by,
    size,
    sort_array,
    struct,
    when,
)

from buspulse.functions.metrics import powertrain
from buspulse.operators.history import filter_with_plate
from buspulse.operators.rows import alias_columns
from buspulse.sources.tables import read_table


def duplicate_plates(spark: SparkSession, tables: str) -> DataFrame:
    """Find duplicate license plates and flag those with conflicting powertrains."""
    return (
        filter_with_plate(read_table(spark, tables, "vehicles"))
        .groupBy("license_plate")
        .agg(
            *alias_columns(
                entries=count("*"), powertrains=sort_array(collect_set("powertrain"))
            )
        )
        .filter("entries > 1")
        .withColumn("conflicting", size("powertrains") > 1)
    )


def powertrain_agreement(spark: SparkSession, tables: str) -> DataFrame:
    """Reconcile each plate's listed powertrain with its most frequently reported one.

    The verdict is ``unlisted`` (not in the fleet list), ``silent`` (no readings), ``agrees`` or ``differs``.
    """
    reported_df = (
        filter_with_plate(read_table(spark, tables, "readings"))
        .groupBy("license_plate", powertrain().alias("powertrain"))
        .count()
        .groupBy("license_plate")
        .agg(
            F.sum("count").alias("records"),
            min_by("powertrain", struct(-col("count"), "powertrain")).alias("reported"),
            (F.sum("count") - F.max("count")).alias("dissenting"),
        )
    )
    is_consistent = (count("powertrain") == count("*")) & (
        F.min("powertrain") == F.max("powertrain")
    )
    listed_df = (
        filter_with_plate(read_table(spark, tables, "vehicles"))
        .groupBy("license_plate")
        .agg(
            *alias_columns(
                entries=count("*"), listed_as=when(is_consistent, F.min("powertrain"))
            )
        )
    )
    verdict = (
        when(col("entries").isNull(), "unlisted")
        .when(col("records").isNull(), "silent")
        .when(col("listed_as") == col("reported"), "agrees")
        .otherwise("differs")
    )
    return (
        reported_df.join(listed_df, "license_plate", "full")
        .select(
            "license_plate",
            "records",
            "reported",
            "dissenting",
            verdict.alias("verdict"),
        )
        .fillna(0, ["records", "dissenting"])
    )
