"""Fuel and battery: refills, consumption and efficiency."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide

from buspulse.functions.geo import distance_m, has_gps_fix, position
from buspulse.functions.metrics import (
    energy_level,
    full_level,
    metric,
    metric_columns,
    powertrain,
    powertrain_code,
    powertrain_name,
)
from buspulse.operators.history import (
    BUS_HISTORY,
    MAX_PAUSE_US,
    deduplicate_readings,
    reading_time,
)
from buspulse.operators.rows import alias_columns
from buspulse.operators.scans import LastBefore
from buspulse.sources.tables import read_table

# Half of the 0.01 litre reporting precision.
_FUEL_TOLERANCE_LITRES = 0.005

# Litres and battery percentages are not comparable, so each bus's history is also partitioned by powertrain.
_LEVEL_HISTORY_ORDER = BUS_HISTORY.per("powertrain")


def refill_detection(spark: SparkSession, tables: str) -> DataFrame:
    """Detect readings where the tank or battery is full and the previous level was lower."""
    levels_df = _LEVEL_HISTORY_ORDER.scan(
        _get_valid_energy_levels(read_table(spark, tables, "readings")),
        level_before=LastBefore("level"),
    )
    return levels_df.filter("level = full_level and level_before < full_level").select(
        "reading_id",
        "license_plate",
        reading_time().alias("reading_time"),
        "powertrain",
        "level_before",
        (col("full_level") - col("level_before")).alias("amount"),
    )


def fuel_consumption_check(spark: SparkSession, tables: str) -> DataFrame:
    """Reconcile each reading's reported fuel consumption with tank capacity minus fuel level."""
    derived_litres = F.round(full_level(powertrain_code()) - metric("fuel_level"), 2)
    fuel_cols = alias_columns(
        powertrain=powertrain(),
        derived_litres=derived_litres,
        reported_litres=metric("fuel_consumption"),
    )
    return (
        read_table(spark, tables, "readings")
        .filter(metric("fuel_level").isNotNull())
        .select("reading_id", "license_plate", *fuel_cols)
        .withColumn(
            "agrees",
            F.abs(col("derived_litres") - col("reported_litres"))
            < _FUEL_TOLERANCE_LITRES,
        )
    )


def energy_efficiency(spark: SparkSession, tables: str) -> DataFrame:
    """Compute litres or battery percentage points used per 100 km, excluding intervals with a pause or refill."""
    levels_df = _get_valid_energy_levels(
        read_table(spark, tables, "readings"),
        **metric_columns("gps.latitude", "gps.longitude")
    )
    fixes_df = levels_df.filter(has_gps_fix(position())).withColumn("place", position())
    usage_aggs = alias_columns(
        used=F.sum(col("previous_level") - col("level")),
        distance_km=F.sum(distance_m(col("previous_place"), col("place"))) / 1000,
    )
    return (
        _LEVEL_HISTORY_ORDER.with_previous(
            fixes_df, "level", "place", within=MAX_PAUSE_US
        )
        .filter("level <= previous_level")
        .groupBy("license_plate", "powertrain")
        .agg(*usage_aggs)
        .withColumn("used_per_100km", try_divide(100 * col("used"), "distance_km"))
    )


def _get_valid_energy_levels(readings: DataFrame, **extra_cols: Column) -> DataFrame:
    """Return deduplicated readings with an in-range ``level``, along with ``powertrain`` and ``full_level``."""
    code = col("powertrain")
    return (
        deduplicate_readings(
            readings, powertrain=powertrain_code(), level=energy_level(), **extra_cols
        )
        .withColumns(
            {"full_level": full_level(code), "powertrain": powertrain_name(code)}
        )
        .filter("level between 0 and full_level")
    )
