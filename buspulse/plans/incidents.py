"""Correlate critical events with telemetry: preceding alarms, subsequent activity and nearby vehicles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    max_by,
    struct,
    timestamp_micros,
    unix_micros,
    unix_millis,
    when,
    zeroifnull,
)

from buspulse.functions.geo import distance_m, has_gps_fix
from buspulse.functions.metrics import metric
from buspulse.functions.times import (
    HOUR_US,
    MINUTE_MS,
    MINUTE_US,
    SECOND_US,
    floor_to,
    truncate_timestamp,
)
from buspulse.operators.health import (
    has_alarm,
    extract_reading_stats,
    compute_window_measures,
    with_alarms,
)
from buspulse.operators.history import BUS_HISTORY, filter_with_plate
from buspulse.operators.ordered import SlicedOrder
from buspulse.operators.proximity import (
    ProximityThreshold,
    cluster_by_proximity,
    proximity_join,
    site,
)
from buspulse.operators.rows import alias_columns, with_group_aggregates
from buspulse.operators.scans import LastBefore
from buspulse.operators.windows import HEALTH_WINDOWS
from buspulse.sources.folders import materialize
from buspulse.sources.tables import read_table
from buspulse.thresholds import ALARMS, DEFAULT_THRESHOLDS, Thresholds

WARNING_LOOKBACK_MS = 10 * MINUTE_MS
RELIEF_PROXIMITY = ProximityThreshold(metres=1000.0, micros=MINUTE_US)
INCIDENT_PROXIMITY = ProximityThreshold(metres=1000.0, micros=30 * MINUTE_US)

_AS_OF_JOIN_ORDER = SlicedOrder(
    BUS_HISTORY.keys, ("time_us", "is_event"), BUS_HISTORY.slice_width
)
_MOMENT = ["license_plate", "time_us"]


def get_last_known_state(events_df: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the latest ``fix`` and ``num_psg`` as of each distinct ``license_plate`` and ``time_us``.

    The as-of join unions events and readings into one ordered sequence per bus, avoiding a range join.
    Readings in a 15-minute bucket with no event are pre-aggregated to a single row before the shuffle.
    """
    probes_df = materialize(
        filter_with_plate(events_df).select(*_MOMENT).distinct()
    ).withColumn("is_event", lit(True))
    bucket = floor_to(col("time_us"), BUS_HISTORY.slice_width).alias("bucket")
    probed_buckets_df = probes_df.select(
        "license_plate", bucket, lit(True).alias("is_probed")
    ).distinct()

    # Use a numeric sort key, because a struct would prevent hash aggregation.
    sort_key = expr(f"cast(time_us as decimal(18)) * {2**64} + reading_id")
    fix_sort_key = when(has_gps_fix(metric("gps")), sort_key)
    passenger_sort_key = when(metric("num_psg").isNotNull(), sort_key)
    fix_cols = {
        "latitude": metric("gps.latitude"),
        "longitude": metric("gps.longitude"),
        "time_us": col("time_us"),
    }
    fix_cols = {name: max_by(value, fix_sort_key) for name, value in fix_cols.items()}
    latest_aggs = alias_columns(
        own_fix=when(
            fix_cols["time_us"].isNotNull(), struct(*alias_columns(**fix_cols))
        ),
        own_num_psg=max_by(metric("num_psg"), passenger_sort_key),
        time_us=F.max("time_us"),
    )
    aggregated_df = (
        filter_with_plate(readings)
        .withColumn("time_us", unix_micros("reading_time"))
        .select("*", bucket)
        .join(probed_buckets_df, ["license_plate", "bucket"], "left")
        .groupBy("license_plate", "bucket", when(col("is_probed"), col("time_us")))
        .agg(*latest_aggs)
        .select(*_MOMENT, "own_fix", "own_num_psg", lit(False).alias("is_event"))
    )
    combined_df = aggregated_df.unionByName(probes_df, allowMissingColumns=True)
    states_df = _AS_OF_JOIN_ORDER.scan(
        combined_df, fix=LastBefore("own_fix"), num_psg=LastBefore("own_num_psg")
    )
    return states_df.filter("is_event").select(*_MOMENT, "fix", "num_psg")


def critical_event_enrichment(spark: SparkSession, tables: str) -> DataFrame:
    """Enrich each critical event with the bus's last reported position and passenger count.

    ``snapshot_offset_m`` is the distance between that position and the event's own GPS snapshot.
    """
    events_df = _load_critical_events(spark, tables)
    snapshot_gps = col("info_autobus.gps")
    return events_df.join(
        get_last_known_state(events_df, read_table(spark, tables, "readings")),
        _MOMENT,
        "left",
    ).select(
        "event_id",
        "event_type",
        "license_plate",
        "fix.latitude",
        "fix.longitude",
        timestamp_micros("fix.time_us").alias("position_time"),
        "num_psg",
        when(has_gps_fix(snapshot_gps), distance_m(col("fix"), snapshot_gps)).alias(
            "snapshot_offset_m"
        ),
    )


def post_critical_activity(spark: SparkSession, tables: str) -> DataFrame:
    """Classify each bus by its activity after its first critical event.

    The verdict is ``clean`` (no event), ``withdrawn`` (no later readings) or ``still_active``. Readings are
    pre-aggregated by hour before the join, and compared individually only within the hour of the event.
    """
    events_df = filter_with_plate(_load_critical_events(spark, tables))
    first_events_df = events_df.groupBy("license_plate").agg(
        F.min("event_time").alias("first_event_time")
    )
    reading_times_df = filter_with_plate(read_table(spark, tables, "readings")).select(
        "license_plate",
        "reading_time",
        truncate_timestamp(col("reading_time"), HOUR_US).alias("hour"),
    )
    event_hour = truncate_timestamp(col("first_event_time"), HOUR_US)
    event_hour_counts_df = (
        reading_times_df.join(
            first_events_df.withColumn("hour", event_hour), ["license_plate", "hour"]
        )
        .filter("reading_time > first_event_time")
        .groupBy("license_plate")
        .agg(count_distinct("reading_time").alias("in_event_hour"))
    )
    hourly_df = reading_times_df.groupBy("license_plate", "hour").agg(
        *alias_columns(
            readings=count_distinct("reading_time"), latest=F.max("reading_time")
        )
    )
    later_hours_count = F.sum(when(col("hour") > event_hour, col("readings")))
    verdict = (
        when(col("first_event_time").isNull(), "clean")
        .when(col("readings_after") == 0, "withdrawn")
        .otherwise("still_active")
    )
    return (
        hourly_df.join(
            first_events_df.join(event_hour_counts_df, "license_plate", "left"),
            "license_plate",
            "full",
        )
        .groupBy("license_plate", "first_event_time")
        .agg(
            (zeroifnull(F.max("in_event_hour")) + zeroifnull(later_hours_count)).alias(
                "readings_after"
            ),
            F.max("latest").alias("last_reading_time"),
        )
        .withColumn("verdict", verdict)
    )


def alarms_before_critical(
    spark: SparkSession, tables: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Count alarm windows in the ten minutes before each critical event, with the lead time from the first one's end.

    Time is bucketed so that an event's period and the preceding one cover all relevant readings.
    Only those readings are windowed, and each event joins against only a few hundred windows.
    """
    period_ms = WARNING_LOOKBACK_MS + HEALTH_WINDOWS.size_ms
    event_period = floor_to(unix_millis("event_time"), period_ms)
    events_df = _load_critical_events(spark, tables).withColumn(
        "period", explode(array(event_period - period_ms, event_period))
    )
    stats_df = extract_reading_stats(read_table(spark, tables, "readings"))
    relevant_stats_df = stats_df.withColumn(
        "period", floor_to(col("event_ms"), period_ms)
    ).join(events_df, ["license_plate", "period"], "left_semi")
    alarm_windows_df = with_alarms(
        compute_window_measures(relevant_stats_df), thresholds
    ).filter(has_alarm())
    lead_us = col("time_us") - col("window_end") * 1000
    join_condition = (
        (col("license_plate") == col("alarmed_plate"))
        & (col("period") == floor_to(col("window_end"), period_ms))
        & (lead_us >= 0)
        & (lead_us < WARNING_LOOKBACK_MS * 1000)
    )
    alarm_counts = [
        count_if(alarm.flag).alias(f"{alarm.name}_windows") for alarm in ALARMS
    ]
    return (
        events_df.join(
            alarm_windows_df.withColumnRenamed("license_plate", "alarmed_plate"),
            join_condition,
            "left",
        )
        .groupBy("event_id", "event_type")
        .agg(*alarm_counts, (F.max(lead_us) / SECOND_US).alias("warning_seconds"))
    )


def vehicles_near_incident(
    spark: SparkSession, tables: str, reach: ProximityThreshold = RELIEF_PROXIMITY
) -> DataFrame:
    """Find other buses within ``reach`` of each critical event in space and time, with their minimum distance."""
    snapshot_gps = col("info_autobus.gps")
    events_df = _load_critical_events(spark, tables).filter(has_gps_fix(snapshot_gps))
    events_df = events_df.select(
        "event_id",
        *alias_columns(
            own_plate=col("license_plate"), centre=site(snapshot_gps, "event_time")
        ),
    )
    fixes_df = filter_with_plate(read_table(spark, tables, "readings")).filter(
        has_gps_fix(metric("gps"))
    )
    points_df = fixes_df.select(
        "license_plate", site(metric("gps"), "reading_time").alias("site")
    )
    return (
        proximity_join(events_df.select("centre").distinct(), points_df, reach)
        .groupBy("centre", "license_plate")
        .agg(F.min(distance_m(col("centre"), col("site"))).alias("distance_m"))
        .join(events_df, "centre")
        .filter("license_plate is distinct from own_plate")
        .select("event_id", "license_plate", "distance_m")
    )


def incident_clusters(
    spark: SparkSession, tables: str, reach: ProximityThreshold = INCIDENT_PROXIMITY
) -> DataFrame:
    """Cluster critical events into incidents by transitive proximity. ``cluster_id`` is the minimum event id."""
    events_df = _load_critical_events(spark, tables)
    snapshot_gps = col("info_autobus.gps")
    point_cols = alias_columns(
        point_id=col("event_id"), site=site(snapshot_gps, "event_time")
    )
    points_df = events_df.filter(has_gps_fix(snapshot_gps)).select(*point_cols)
    clusters_df = cluster_by_proximity(points_df, reach).withColumnRenamed(
        "point_id", "event_id"
    )
    members_df = events_df.join(clusters_df, "event_id", "left").select(
        "event_id", "license_plate", coalesce("cluster", "event_id").alias("cluster")
    )
    cluster_aggs = {
        "cluster_id": F.min("event_id"),
        "cluster_size": count("*"),
        "cluster_plates": count_distinct("license_plate"),
    }
    return with_group_aggregates(
        members_df, "cluster", "event_id", **cluster_aggs
    ).select("event_id", *cluster_aggs)


def _load_critical_events(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "critical_events").withColumn(
        "time_us", unix_micros("event_time")
    )
