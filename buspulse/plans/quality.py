"""Data quality checks for the validity and completeness of stored readings."""

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    timestamp_micros,
    when,
)

from buspulse.fleet import COMPONENTS, STATUS_SCALE
from buspulse.functions.geo import has_gps_fix
from buspulse.functions.metrics import (
    NUMERIC_METRICS,
    metric,
    metric_columns,
    status_name,
)
from buspulse.functions.times import MINUTE_US, utc_date
from buspulse.operators.history import (
    BUS_HISTORY,
    PAUSE,
    deduplicate_readings,
    reading_time,
    get_status_transitions,
    filter_with_plate,
    with_previous_report,
)
from buspulse.operators.ordered import SlicedOrder
from buspulse.operators.rows import any_of, alias_columns, unpivot_cases
from buspulse.operators.scans import MaxBefore, break_on_change
from buspulse.sources.folders import resolve_output_folder
from buspulse.sources.outputs import save
from buspulse.sources.tables import read_table
from buspulse.thresholds import TOLERANCE

# A sensor counts as stuck once it has reported the same value for a full alarm window.
STUCK_MIN_RECORDS = 12
STUCK_MIN_SPAN_US = MINUTE_US
STUCK_METRICS = (
    "tyre_pressure",
    "environmental.temperature",
    "environmental.humidity",
    "battery_temperature",
)

_STORAGE_ORDER = SlicedOrder(
    keys=("license_plate",), order=("reading_id",), slice_width=2**18
)


def with_validation_errors(readings: DataFrame, metric_limits: DataFrame) -> DataFrame:
    """Add a ``faults`` array with an entry for each out-of-range metric and each status not in ``STATUS_SCALE``."""
    errors = []
    for limit in _collect_metric_limits(metric_limits):
        value = metric(limit.metric).cast("double")
        error_type = when(value < limit.low_limit, "low").when(
            value > limit.high_limit, "high"
        )
        errors.append(_build_validation_error(limit.metric, error_type, number=value))
    for component in COMPONENTS:
        status = metric(f"{component}_status")
        errors.append(
            _build_validation_error(
                f"{component}_status",
                when(~status.isin(*STATUS_SCALE), "unknown"),
                text=status,
            )
        )
    return readings.withColumn("faults", array_compact(array(*errors)))


def range_check(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Split the readings into the ``valid`` and ``faulty`` tables and return one row per validation error."""
    folder = resolve_output_folder(spark, output)
    checked_df = with_validation_errors(
        read_table(spark, tables, "readings"),
        read_table(spark, tables, "metric_limits"),
    )
    save(checked_df.filter("size(faults) = 0").drop("faults"), folder / "valid")
    invalid_df = save(checked_df.filter("size(faults) > 0"), folder / "faulty")
    return invalid_df.select("reading_id", "license_plate", inline("faults")).select(
        "reading_id", "metric", "license_plate", "problem", "bad_number", "bad_text"
    )


def drift_check(spark: SparkSession, tables: str) -> DataFrame:
    """Find sensor values that change by more than their metric's ``max_step`` between consecutive readings."""
    limits = _collect_metric_limits(
        read_table(spark, tables, "metric_limits").filter("max_step is not null")
    )
    # If no limits are configured, use an infinite one so the empty result still has the expected schema.
    max_steps = {limit.metric: limit.max_step for limit in limits} or {
        "speed": float("inf")
    }
    column_names = {path: path.replace(".", "_") for path in max_steps}
    metric_cols = {
        name: metric(path).cast("double") for path, name in column_names.items()
    }
    reading_pairs = with_previous_report(
        deduplicate_readings(read_table(spark, tables, "readings"), **metric_cols),
        *metric_cols,
    )

    cases = {}
    for path, name in column_names.items():
        before = col(f"previous_{name}")
        after = col(name)
        exceeds_max_step = F.abs(after - before) > max_steps[path] + TOLERANCE
        cases[path] = {
            "value_before": before,
            "value_after": after,
            "where": exceeds_max_step,
        }
    violations = reading_pairs.filter(
        any_of(case["where"] for case in cases.values())
    ).withColumn("reading_time", reading_time())
    return unpivot_cases(
        violations,
        "metric",
        cases,
        keep=["reading_id", "license_plate", "reading_time"],
    ).select(
        "reading_id",
        "metric",
        "license_plate",
        "reading_time",
        "value_before",
        "value_after",
    )


def status_step_check(spark: SparkSession, tables: str) -> DataFrame:
    """Find engine and brake status transitions that skip a level between consecutive readings."""
    before = col("level_before")
    after = col("level_after")
    transition_cols = alias_columns(
        status_before=status_name(before),
        status_after=status_name(after),
        level_change=after - before,
    )
    transitions = get_status_transitions(read_table(spark, tables, "readings"))
    return transitions.filter(F.abs(after - before) > 1).select(
        "reading_id", "component", "license_plate", *transition_cols
    )


def stuck_sensors(spark: SparkSession, tables: str) -> DataFrame:
    """Find intervals in which a sensor reported a constant value long enough to mask an alarm or trigger a false one."""
    sensor_cols = metric_columns(*STUCK_METRICS)
    history = deduplicate_readings(read_table(spark, tables, "readings"), **sensor_cols)
    cases = {
        name: {"stuck_value": col(name), "where": col(name).isNotNull()}
        for name in sensor_cols
    }
    sensor_values = unpivot_cases(
        history, "metric", cases, keep=["license_plate", "time_us"]
    )
    runs = BUS_HISTORY.per("metric").runs(
        sensor_values,
        PAUSE | break_on_change("stuck_value"),
        min_length=STUCK_MIN_RECORDS,
    )
    interval_cols = alias_columns(
        stuck_from=timestamp_micros("first"), stuck_until=timestamp_micros("last")
    )
    stuck_runs = runs.filter(col("last") - col("first") >= STUCK_MIN_SPAN_US)
    return stuck_runs.select(
        "license_plate",
        "metric",
        *interval_cols,
        col("length").alias("records"),
        "stuck_value",
    )


def sensor_completeness(spark: SparkSession, tables: str) -> DataFrame:
    """Count duplicate, out-of-order and incomplete readings per bus and UTC day."""
    missing_flags = {
        "no_fix": ~has_gps_fix(metric("gps")),
        "no_speed": metric("speed").isNull(),
        "no_tyre_pressure": metric("tyre_pressure").isNull(),
        "no_status": metric("engine_status").isNull() | metric("brake_status").isNull(),
    }
    readings = filter_with_plate(read_table(spark, tables, "readings"))
    flagged_df = readings.select(
        "license_plate", "reading_id", "reading_time", *alias_columns(**missing_flags)
    )
    counts = alias_columns(
        records=count("*"),
        repeats=count("*") - count_distinct("reading_time"),
        out_of_order=count_if(col("reading_time") < col("newest_stored")),
        **{name: count_if(name) for name in missing_flags},
    )
    return (
        _STORAGE_ORDER.scan(flagged_df, newest_stored=MaxBefore("reading_time"))
        .groupBy("license_plate", utc_date(col("reading_time")).alias("reading_date"))
        .agg(*counts)
    )


def _collect_metric_limits(metric_limits: DataFrame) -> list[Row]:
    """Collect the limits of known metrics to the driver: at most one row per numeric field in the schema."""
    return metric_limits.filter(col("metric").isin(NUMERIC_METRICS)).collect()


def _build_validation_error(
    path: str,
    error_type: Column,
    number: Column | None = None,
    text: Column | None = None,
) -> Column:
    invalid_value_cols = alias_columns(
        bad_number=lit(number).cast("double"), bad_text=lit(text).cast("string")
    )
    return when(
        error_type.isNotNull(),
        struct(
            *alias_columns(metric=lit(path), problem=error_type), *invalid_value_cols
        ),
    )
