"""Per-bus GPS track analysis: direction reversals, service area exits and track simplification for maps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, timestamp_micros, when

from buspulse.fleet import VALID_RANGES
from buspulse.operators.history import (
    BUS_HISTORY,
    get_distinct_gps_fixes,
    reading_time,
    with_previous_report,
)
from buspulse.operators.rows import all_of, alias_columns, unpivot_cases
from buspulse.operators.scans import LastBefore, break_on_change
from buspulse.operators.simplify import simplify_tracks
from buspulse.sources.tables import read_table

# Direction labels for each coordinate, as (increasing, decreasing).
DIRECTIONS = {"latitude": ("NORD", "SUD"), "longitude": ("EST", "OVEST")}
TRACK_TOLERANCE_M = 25.0


def direction_reversals(spark: SparkSession, tables: str) -> DataFrame:
    """Detect each bus's direction reversals, separately for north-south and east-west. Stationary readings are ignored."""
    fix_pairs = with_previous_report(
        get_distinct_gps_fixes(read_table(spark, tables, "readings")), *DIRECTIONS
    )
    increasing_flags = [
        expr(f"if({axis} = previous_{axis}, null, {axis} > previous_{axis}) as {axis}")
        for axis in DIRECTIONS
    ]
    headings = BUS_HISTORY.scan(
        fix_pairs.select("license_plate", "time_us", "reading_id", *increasing_flags),
        **{f"last_{axis}": LastBefore(axis) for axis in DIRECTIONS},
    )
    reversal_cases = {
        axis: {
            "direction": when(col(axis), increasing_label).otherwise(decreasing_label),
            "where": col(axis) != col(f"last_{axis}"),
        }
        for axis, (increasing_label, decreasing_label) in DIRECTIONS.items()
    }
    return unpivot_cases(
        headings,
        "axis",
        reversal_cases,
        keep=["reading_id", "license_plate", "time_us"],
    ).select(
        "reading_id",
        "axis",
        "license_plate",
        reading_time().alias("reading_time"),
        "direction",
    )


def service_area_exits(spark: SparkSession, tables: str) -> DataFrame:
    """Return each interval a bus spent outside the service area, with the time of its next GPS fix inside it."""
    in_service_area = all_of(
        col(axis).between(*VALID_RANGES[f"gps.{axis}"]) for axis in DIRECTIONS
    )
    fixes = get_distinct_gps_fixes(read_table(spark, tables, "readings")).withColumn(
        "inside", in_service_area
    )
    interval_cols = alias_columns(
        left_at=timestamp_micros("first"),
        last_outside_at=timestamp_micros("last"),
        returned_at=timestamp_micros("next"),
        fixes=col("length"),
    )
    return (
        BUS_HISTORY.runs(fixes, break_on_change("inside"))
        .filter("not inside")
        .select("license_plate", *interval_cols)
    )


def track_simplification(
    spark: SparkSession, tables: str, tolerance_m: float = TRACK_TOLERANCE_M
) -> DataFrame:
    """Return the GPS fixes needed to reconstruct each track's position over time to within ``tolerance_m``."""
    simplified_df = simplify_tracks(
        get_distinct_gps_fixes(read_table(spark, tables, "readings")), tolerance_m
    )
    return simplified_df.select(
        "reading_id",
        "license_plate",
        reading_time().alias("reading_time"),
        "latitude",
        "longitude",
    )
