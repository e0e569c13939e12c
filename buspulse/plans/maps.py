"""Geospatial aggregations of fleet telemetry: conditions, coverage, congestion and travel times by grid cell."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_add,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    struct,
    when,
    xxhash64,
)

from buspulse.functions.geo import has_gps_fix, to_grid_cell, position
from buspulse.functions.metrics import in_range, metric, valid_metric
from buspulse.functions.times import HOUR_US, SECOND_US, truncate_timestamp, utc_date
from buspulse.operators.graph import CELL_KEY, grid_shortest_paths, with_regions
from buspulse.operators.history import (
    BUS_HISTORY,
    MAX_PAUSE_US,
    PAUSE,
    get_distinct_gps_fixes,
    reading_time,
    filter_with_plate,
)
from buspulse.operators.rows import alias_columns, with_group_aggregates
from buspulse.operators.scans import FirstAfter, RunStart, break_on_change
from buspulse.sources.folders import materialize, resolve_output_folder
from buspulse.sources.outputs import save
from buspulse.sources.tables import read_table
from buspulse.thresholds import TOLERANCE

# Grid resolution in cells per degree: districts are about 1 km across and blocks about 100 m.
DISTRICT_GRID = 100
BLOCK_GRID = 1000
SLOW_SPEED = 15.0

# 2**14 registers: at most 16 kB per sketch, and a standard error below 1%.
_HLL_LG_CONFIG_K = 14
_DAYS_PER_WEEK = 7


def area_conditions_map(spark: SparkSession, tables: str) -> DataFrame:
    """Average speed, temperature and humidity per district and UTC hour, weighting each bus equally."""
    metric_paths = {
        "speed": "speed",
        "temperature": "environmental.temperature",
        "humidity": "environmental.humidity",
    }
    metric_cols = {
        f"avg_{name}": valid_metric(path) for name, path in metric_paths.items()
    }
    avg_aggs = [avg(name).alias(name) for name in metric_cols]
    group_cols = alias_columns(
        **to_grid_cell(position(), DISTRICT_GRID),
        hour_start=truncate_timestamp(reading_time(), HOUR_US),
    )
    return (
        get_distinct_gps_fixes(read_table(spark, tables, "readings"), **metric_cols)
        .groupBy(*group_cols, "license_plate")
        .agg(*avg_aggs)
        .groupBy(*CELL_KEY, "hour_start")
        .agg(count("*").alias("buses"), *avg_aggs)
    )


def build_daily_plate_sketches(readings: DataFrame) -> DataFrame:
    """Return the count of GPS ``fixes`` and a HyperLogLog sketch of ``plates`` per district and UTC date.

    Merge the sketches with ``hll_union_agg`` to estimate distinct buses over any date range.
    """
    group_cols = alias_columns(
        **to_grid_cell(metric("gps"), DISTRICT_GRID),
        reading_date=utc_date(col("reading_time")),
    )
    # Hash the plate first: HLL sketches ignore empty strings, but an empty plate must still be counted.
    sketch = hll_sketch_agg(xxhash64("license_plate"), _HLL_LG_CONFIG_K)
    fixes_df = filter_with_plate(readings).filter(has_gps_fix(metric("gps")))
    return fixes_df.groupBy(*group_cols).agg(
        *alias_columns(fixes=count("*"), plates=sketch)
    )


def distinct_vehicles_per_cell(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Save daily HLL sketches and use them to estimate daily and trailing 7-day distinct buses per district."""
    sketches_df = save(
        build_daily_plate_sketches(read_table(spark, tables, "readings")),
        resolve_output_folder(spark, output) / "sketches",
    )
    is_same_day = col("days_later") == 0
    estimate_aggs = alias_columns(
        fixes=F.max(when(is_same_day, col("fixes"))),
        buses_day=F.max(when(is_same_day, hll_sketch_estimate("plates"))),
        buses_week=hll_sketch_estimate(hll_union_agg("plates")),
    )
    return (
        sketches_df.withColumn("days_later", explode(lit(list(range(_DAYS_PER_WEEK)))))
        .groupBy(
            *CELL_KEY, date_add("reading_date", "days_later").alias("reading_date")
        )
        .agg(*estimate_aggs)
        .filter("fixes is not null")
    )


def slow_zones(spark: SparkSession, tables: str) -> DataFrame:
    """Group adjacent blocks with low average speed into zones, each identified by its minimum cell key."""
    slow_cells_df = (
        read_table(spark, tables, "readings")
        .filter(has_gps_fix(metric("gps")) & in_range("speed"))
        .groupBy(*alias_columns(**to_grid_cell(metric("gps"), BLOCK_GRID)))
        .agg(avg(metric("speed")).alias("avg_speed"))
        .filter(col("avg_speed") < SLOW_SPEED - TOLERANCE)
    )
    zone_aggs = {"least": F.min(struct(*CELL_KEY)), "zone_cells": count("*")}
    zones_df = with_group_aggregates(
        with_regions(slow_cells_df), "region", "node", **zone_aggs
    )
    return zones_df.selectExpr(
        *CELL_KEY,
        "avg_speed",
        "least.cell_y as zone_y",
        "least.cell_x as zone_x",
        "zone_cells",
    )


def travel_times_from_hub(spark: SparkSession, tables: str) -> DataFrame:
    """Compute shortest travel times from the busiest district, using observed bus movements as graph edges.

    Each edge is weighted by the average time from the first GPS fix in one district to the first fix in the next.
    """
    fixes_df = get_distinct_gps_fixes(read_table(spark, tables, "readings"))
    visits_df = BUS_HISTORY.scan(
        fixes_df.select(
            "license_plate",
            "time_us",
            *alias_columns(**to_grid_cell(position(), DISTRICT_GRID)),
        ),
        entered_us=RunStart("time_us", PAUSE | break_on_change(*CELL_KEY)),
        following=FirstAfter(struct("time_us", *CELL_KEY)),
    )
    is_same_trip = col("following.time_us") - col("time_us") <= MAX_PAUSE_US
    target_cols = alias_columns(
        to_y=when(is_same_trip, col("following.cell_y")),
        to_x=when(is_same_trip, col("following.cell_x")),
    )
    avg_seconds = avg(col("following.time_us") - col("entered_us")) / SECOND_US
    traffic_df = materialize(
        visits_df.groupBy(*CELL_KEY, *target_cols).agg(
            *alias_columns(fixes=count("*"), cost=avg_seconds)
        )
    )

    hub_df = (
        traffic_df.groupBy(*CELL_KEY)
        .agg(F.sum("fixes").alias("fixes"))
        .orderBy(desc("fixes"), *CELL_KEY)
        .limit(1)
    )
    edges_df = traffic_df.filter("to_y != cell_y or to_x != cell_x").drop("fixes")
    return grid_shortest_paths(edges_df, materialize(hub_df)).withColumnRenamed(
        "cost", "travel_seconds"
    )
