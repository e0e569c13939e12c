"""Engine, brake and tyre condition: fleet rollups, status history and failure forecasts."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    expr,
    greatest,
    lit,
    regr_intercept,
    regr_slope,
    timestamp_micros,
    try_divide,
)

from buspulse.fleet import COMPONENTS, FAILING_STATUSES, STATUS_SCALE
from buspulse.functions.metrics import (
    is_failing,
    metric,
    powertrain,
    powertrain_code,
    powertrain_name,
    status_level,
    status_name,
    valid_metric,
)
from buspulse.functions.times import HOUR_US, MINUTE_US, local_date
from buspulse.operators.history import (
    BUS_HISTORY,
    deduplicate_readings,
    reading_time,
    get_status_transitions,
    with_trips,
)
from buspulse.operators.rows import alias_columns, approx_quantiles, unpivot_cases
from buspulse.operators.scans import break_on_change
from buspulse.schemas import DOUBLE, LONG, STRING, struct_of
from buspulse.sources.tables import create_local_dataframe, read_table
from buspulse.thresholds import DEFAULT_THRESHOLDS

FORECAST_HORIZON_REPORTS = 120

# Pressure loss, in bar per hour, above which a tyre is leaking. Trips too short for a reliable trend are ignored.
LEAK_RATE = 0.5
LEAK_MIN_RECORDS = 12
LEAK_MIN_SPAN_US = 5 * MINUTE_US

_FORECAST_SCHEMA = struct_of(
    component=STRING, status=STRING, transitions=LONG, failure_chance=DOUBLE
)


def fleet_health_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate fleet health by powertrain and local date, with subtotals and a grand total labelled ``all``."""
    history_df = deduplicate_readings(
        read_table(spark, tables, "readings"),
        code=powertrain_code(),
        tyre=metric("tyre_pressure"),
        **{component: is_failing(component) for component in COMPONENTS},
    )
    # Pre-aggregate per bus and day, because the cube expands each input row into four.
    bus_daily_df = history_df.groupBy(
        "code", local_date(reading_time()).alias("day"), "license_plate"
    ).agg(
        *alias_columns(
            records=F.count("*"), tyre_sum=F.sum("tyre"), tyre_count=F.count("tyre")
        ),
        *[count_if(component).alias(component) for component in COMPONENTS],
    )
    dimensions = {
        "powertrain": powertrain_name(col("code")),
        "service_date": col("day").cast("string"),
    }
    health_aggs = alias_columns(
        records=F.sum("records"),
        buses=count_distinct("license_plate"),
        avg_tyre_pressure=try_divide(F.sum("tyre_sum"), F.sum("tyre_count")),
        failing_engine=F.sum("engine"),
        failing_brake=F.sum("brake"),
        failing_buses=count_distinct(
            expr("if(engine + brake > 0, license_plate, null)")
        ),
    )
    return (
        bus_daily_df.withColumns(dimensions)
        .cube(*dimensions)
        .agg(*health_aggs)
        .fillna("all", list(dimensions))
    )


def metric_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Compute approximate quantiles of the alarm metrics per powertrain, for tuning thresholds."""
    cases = {
        name: {"value": metric(name)}
        for name in ("speed", "tyre_pressure", "battery_temperature")
    }
    readings_df = read_table(spark, tables, "readings").withColumn(
        "powertrain", powertrain()
    )
    return (
        unpivot_cases(readings_df, "metric", cases, keep=["powertrain"])
        .filter("value is not null")
        .groupBy("powertrain", "metric")
        .agg(
            F.count("*").alias("value_count"),
            *approx_quantiles(col("value"), p01=0.01, p50=0.5, p95=0.95, p99=0.99),
        )
    )


def status_history(spark: SparkSession, tables: str) -> DataFrame:
    """Build the SCD Type 2 history of each bus's engine and brake status. Current rows have a null ``valid_to``."""
    level_cols = {component: status_level(component) for component in COMPONENTS}
    history_df = deduplicate_readings(
        read_table(spark, tables, "readings"), **level_cols
    )
    cases = {
        name: {"level": col(name), "where": col(name).isNotNull()}
        for name in COMPONENTS
    }
    statuses_df = unpivot_cases(
        history_df, "component", cases, keep=["license_plate", "time_us"]
    )
    interval_cols = alias_columns(
        valid_from=timestamp_micros("first"),
        valid_to=timestamp_micros("next"),
        status=status_name(col("level")),
        records=col("length"),
    )
    runs_df = BUS_HISTORY.per("component").runs(statuses_df, break_on_change("level"))
    return runs_df.select("license_plate", "component", *interval_cols)


def status_failure_outlook(
    spark: SparkSession, tables: str, reports: int = FORECAST_HORIZON_REPORTS
) -> DataFrame:
    """Estimate the probability that an engine or brake in each status fails within ``reports`` reports.

    Each component is modelled as a Markov chain of the fleet's observed status transitions. Spark counts
    the transitions, and the two resulting 7x7 matrices are raised to a power on the driver.
    """
    transition_counts = {
        component: np.zeros((len(STATUS_SCALE),) * 2, dtype=np.int64)
        for component in COMPONENTS
    }
    grouped = get_status_transitions(read_table(spark, tables, "readings")).groupBy(
        "component", "level_before", "level_after"
    )
    for component, from_level, to_level, count in grouped.count().collect():
        transition_counts[component][from_level, to_level] = count
    forecast_rows = [
        (component, status, int(total), float(probability))
        for component, matrix in transition_counts.items()
        for status, total, probability in zip(
            STATUS_SCALE,
            matrix.sum(axis=1),
            _compute_failure_probabilities(matrix, reports),
        )
    ]
    return create_local_dataframe(spark, forecast_rows, _FORECAST_SCHEMA)


def tyre_leak_trend(
    spark: SparkSession, tables: str, alarm_bar: float = DEFAULT_THRESHOLDS.tyre
) -> DataFrame:
    """Detect trips with falling tyre pressure by linear regression and extrapolate the hours until ``alarm_bar``."""
    history_df = deduplicate_readings(
        read_table(spark, tables, "readings"), pressure=valid_metric("tyre_pressure")
    )
    elapsed_us = col("time_us") - col("trip_start_us")
    regression_aggs = alias_columns(
        records=F.count("*"),
        span_us=F.max(elapsed_us),
        bar_per_hour=regr_slope("pressure", elapsed_us / HOUR_US),
        start_pressure=regr_intercept("pressure", elapsed_us / HOUR_US),
    )
    slope = col("bar_per_hour")
    end_pressure = col("start_pressure") + slope * col("span_us") / HOUR_US
    margin_bar = greatest(end_pressure - alarm_bar, lit(0.0))
    forecast_cols = alias_columns(
        end_pressure=end_pressure, hours_to_alarm=margin_bar / -slope
    )
    return (
        with_trips(history_df.filter("pressure is not null").drop("reading_id"))
        .groupBy("license_plate", timestamp_micros("trip_start_us").alias("trip_start"))
        .agg(*regression_aggs)
        .filter(
            (col("records") >= LEAK_MIN_RECORDS)
            & (col("span_us") >= LEAK_MIN_SPAN_US)
            & (slope < -LEAK_RATE)
        )
        .select(
            "license_plate", "trip_start", "records", "bar_per_hour", *forecast_cols
        )
    )


def _compute_failure_probabilities(counts: np.ndarray, reports: int) -> np.ndarray:
    """Return the probability of reaching a failing status within ``reports`` steps from each status.

    Failing statuses and statuses with no observed outgoing transitions are treated as absorbing states.
    """
    failing_mask = np.isin(STATUS_SCALE, FAILING_STATUSES)
    update_mask = (counts.sum(axis=1) > 0) & ~failing_mask
    transition_matrix = np.eye(len(STATUS_SCALE))
    transition_matrix[update_mask] = counts[update_mask] / counts[update_mask].sum(
        axis=1, keepdims=True
    )
    return (
        np.linalg.matrix_power(transition_matrix, reports)[:, failing_mask]
        .sum(axis=1)
        .clip(0, 1)
    )
