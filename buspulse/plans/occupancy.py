"""Bus occupancy statistics and forecasting."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, weekday, when

from buspulse.functions.metrics import in_range, metric
from buspulse.functions.times import (
    HOUR_US,
    MINUTE_US,
    local_date,
    local_hour,
    truncate_timestamp,
    utc_hour,
)
from buspulse.operators.history import filter_with_plate
from buspulse.operators.rows import alias_columns
from buspulse.plans.models import TRAINING_CUTOFF, report_model_metrics
from buspulse.sources.folders import resolve_output_folder
from buspulse.sources.outputs import save
from buspulse.sources.tables import read_table

CROWDED_LOAD = 60


def occupancy_by_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate passenger load by local weekday and hour, counting each bus once per minute to avoid reporting-rate bias."""
    minute = col("period")
    load = col("load")
    bus_minutes = col("count")
    slot_cols = alias_columns(
        weekday=weekday(local_date(minute)) + 1, local_hour=local_hour(minute)
    )
    # A time slot has at most 76 distinct loads, so the exact percentile can be computed from a histogram.
    histogram = (
        _load_bus_occupancy(spark, tables, MINUTE_US, F.max)
        .groupBy(*slot_cols, "load")
        .count()
    )
    slot_window = Window.partitionBy("weekday", "local_hour")
    reaches_p90 = (
        F.sum(bus_minutes).over(slot_window.orderBy("load")) * 10
        >= F.sum(bus_minutes).over(slot_window) * 9
    )
    aggregates = alias_columns(
        bus_minutes=F.sum(bus_minutes),
        avg_load=F.sum(load * bus_minutes) / F.sum(bus_minutes),
        p90_load=F.min(when(col("covers_most"), load)),
        crowded_share=F.sum(when(load >= CROWDED_LOAD, bus_minutes).otherwise(0))
        / F.sum(bus_minutes),
    )
    return (
        histogram.withColumn("covers_most", reaches_p90)
        .groupBy("weekday", "local_hour")
        .agg(*aggregates)
    )


def occupancy_forecast(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Return the fleet's actual and forecast mean load for each hour from ``cutoff`` on, training on earlier hours.

    The model is a weighted mean per hour of day that down-weights hours with few buses, as they are noisier.
    The baseline is the unweighted mean. The mean absolute error of each is written to the ``quality`` table.
    """
    folder = resolve_output_folder(spark, output)
    grouped_by_hour = _load_bus_occupancy(spark, tables, HOUR_US, avg).groupBy(
        col("period").alias("hour_start")
    )
    hourly_loads = save(
        grouped_by_hour.agg(*alias_columns(actual_load=avg("load"), buses=count("*"))),
        folder / "hours",
    )

    actual = col("actual_load")
    weight = col("buses") / (col("buses") + 1)
    profile_aggregates = alias_columns(
        forecast_load=F.sum(actual * weight) / F.sum(weight), baseline_load=avg(actual)
    )
    training_df = hourly_loads.filter(col("hour_start") < cutoff).withColumn(
        "hour_of_day", utc_hour(col("hour_start"))
    )
    profile = save(
        training_df.rollup("hour_of_day").agg(*profile_aggregates), folder / "model"
    ).collect()

    forecasts = hourly_loads.filter(col("hour_start") >= cutoff).withColumns(
        {
            name: _lookup_profile_value(profile, name)
            for name in ("forecast_load", "baseline_load")
        }
    )
    error_metrics = {
        f"{name}_mae": avg(F.abs(col(f"{name}_load") - actual))
        for name in ("forecast", "baseline")
    }
    report_model_metrics(
        folder, **forecasts.agg(*alias_columns(**error_metrics)).first().asDict()
    )
    return forecasts.select("hour_start", "actual_load", "forecast_load")


def _load_bus_occupancy(
    spark: SparkSession,
    tables: str,
    period_us: int,
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    """Aggregate in-range passenger counts into one ``load`` per bus and ``period``."""
    return (
        filter_with_plate(read_table(spark, tables, "readings"))
        .filter(in_range("num_psg"))
        .groupBy(
            "license_plate",
            truncate_timestamp(col("reading_time"), period_us).alias("period"),
        )
        .agg(agg_func(metric("num_psg")).alias("load"))
    )


def _lookup_profile_value(profile: list[Row], column_name: str) -> Column:
    """Look up the profile value for ``hour_start``. Unseen hours fall back to the rollup's grand total row."""
    load_by_hour = {row.hour_of_day: row[column_name] for row in profile}
    lookup_array = lit(
        [load_by_hour.get(hour, load_by_hour.get(None)) for hour in range(24)]
    ).cast("array<double>")
    return lookup_array[utc_hour(col("hour_start"))]
