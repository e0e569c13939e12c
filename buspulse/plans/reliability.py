"""Fleet reliability: engine light survival analysis and fault code reporting."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    product,
    schema_of_variant,
    transform,
    unix_micros,
    when,
)
from pyspark.sql.types import ArrayType, VariantType

from buspulse.functions.json_text import decode_json
from buspulse.functions.metrics import powertrain
from buspulse.functions.times import MINUTE_US, floor_to
from buspulse.operators.history import BUS_HISTORY, MAX_PAUSE_US, filter_with_plate
from buspulse.operators.rows import first_per_key, join_group_aggregates, alias_columns
from buspulse.schemas import STRING, struct_of
from buspulse.sources.folders import materialize
from buspulse.sources.tables import read_table, stream_table
from buspulse.streaming.job import Workspace
from buspulse.streaming.storage import TelemetryStorageJob

UNKNOWN_FIRMWARE = "unknown"

_DIAGNOSTICS_SCHEMA = struct_of(
    firmware=STRING, diagnostics=struct_of(codes=ArrayType(VariantType()))
)


def engine_light_survival(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate, per powertrain, the fraction of buses with no engine light after a given number of service minutes.

    ``survival`` is the Kaplan-Meier estimate: a bus with no engine light event is ``censored`` and counts as
    ``at_risk`` for its whole service time. Each bus is assigned its most frequently reported powertrain. A curve
    has at most one row per minute, so its size scales with elapsed time rather than fleet size.
    """
    survival_times = compute_survival_times(
        read_table(spark, tables, "readings"),
        read_table(spark, tables, "critical_events"),
    )
    outcome_counts = alias_columns(
        failed=count_if("fails"), censored=count_if(~col("fails"))
    )
    powertrain_window = Window.partitionBy("powertrain")
    at_risk = F.sum(col("failed") + col("censored")).over(
        powertrain_window.orderBy(desc("service_minutes"))
    )
    survival = product(1 - col("failed") / col("at_risk")).over(
        powertrain_window.orderBy("service_minutes")
    )
    return (
        survival_times.groupBy("powertrain", "service_minutes")
        .agg(*outcome_counts)
        .select(
            "powertrain",
            "service_minutes",
            at_risk.alias("at_risk"),
            "failed",
            "censored",
        )
        .withColumn("survival", survival)
    )


def compute_survival_times(readings: DataFrame, events: DataFrame) -> DataFrame:
    """Return each bus's ``powertrain``, ``fails`` flag and whole ``service_minutes`` until first failure or censoring."""
    readings = filter_with_plate(readings)
    engine_lights_by_bus = events.filter("event_type = 'enginelight'").groupBy(
        "license_plate"
    )
    # Materialize this side so adaptive query execution can broadcast it or split the readings of a skewed bus.
    failures = materialize(
        engine_lights_by_bus.agg(F.min("event_time").alias("failed_at"))
    )
    pre_failure_readings = readings.join(failures, "license_plate", "left").filter(
        "failed_at is null or reading_time <= failed_at"
    )

    powertrain_counts = readings.groupBy(
        "license_plate", powertrain().alias("powertrain")
    ).agg((-count("*")).alias("rarity"))
    return (
        first_per_key(powertrain_counts, ["license_plate"], ["rarity", "powertrain"])
        .join(_compute_service_time(pre_failure_readings), "license_plate", "left")
        .join(failures, "license_plate", "left")
        .selectExpr(
            "license_plate",
            "powertrain",
            "failed_at is not null as fails",
            f"zeroifnull(service_us) div {MINUTE_US} as service_minutes",
        )
    )


def fault_code_report(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest telemetry from the broker log and count the fault codes in the stored documents by firmware version."""
    storage_job = TelemetryStorageJob(Workspace.temporary(spark))
    storage_job.run_to_end(stream_table(spark, tables, storage_job.source))
    return fault_codes(storage_job.collections.read())


def fault_codes(documents: DataFrame) -> DataFrame:
    """Aggregate occurrence, document and bus counts and first/last seen times per ``firmware`` and ``code``.

    Neither field is in the telemetry schema. Codes are the string elements of ``diagnostics.codes``, and a missing or
    non-string ``firmware`` counts as unknown. Documents are deduplicated by plate and timestamp, keeping the first stored.
    ``firmware_buses`` is the number of buses that ran the firmware, with or without codes.
    """
    raw_df = documents.select(
        "metadata.license_plate", "timestamp", "record_id", "original"
    )
    string_codes = F.filter(
        "diagnostics.codes", lambda code: schema_of_variant(code) == "STRING"
    )
    diagnostic_cols = alias_columns(
        firmware=coalesce("firmware", lit(UNKNOWN_FIRMWARE)),
        codes=transform(string_codes, lambda code: code.cast("string")),
    )
    decoded_df = decode_json(raw_df, "original", _DIAGNOSTICS_SCHEMA).select(
        "license_plate", "timestamp", "record_id", *diagnostic_cols
    )
    deduplicated_df = materialize(
        first_per_key(decoded_df, ["license_plate", "timestamp"], ["record_id"])
    )

    aggregates = alias_columns(
        occurrences=F.sum("count"),
        documents=count("*"),
        buses=count_distinct("license_plate"),
        first_seen=F.min("timestamp"),
        last_seen=F.max("timestamp"),
    )
    codes_by_document = deduplicated_df.withColumn("code", explode("codes")).groupBy(
        "firmware", "code", "license_plate", "timestamp"
    )
    firmware_bus_counts = deduplicated_df.groupBy("firmware").agg(
        count_distinct("license_plate").alias("firmware_buses")
    )
    return join_group_aggregates(
        codes_by_document.count().groupBy("firmware", "code").agg(*aggregates),
        firmware_bus_counts,
        "firmware",
    )


def _compute_service_time(readings: DataFrame) -> DataFrame:
    """Compute ``service_us`` per bus: the sum of the gaps between readings, excluding gaps over ``MAX_PAUSE_US``.

    No such gap fits in a bucket of that width, so each bucket is reduced to its min and max time before the shuffle.
    """
    time_us = unix_micros("reading_time")
    bucket_bounds = alias_columns(time_us=F.min(time_us), last_us=F.max(time_us))
    buckets = readings.groupBy(
        "license_plate", floor_to(time_us, MAX_PAUSE_US).alias("period")
    ).agg(*bucket_bounds)
    gap_us = col("time_us") - col("previous_last_us")
    service_us = (
        col("last_us")
        - col("time_us")
        + when(gap_us <= MAX_PAUSE_US, gap_us).otherwise(0)
    )
    buckets_with_previous = BUS_HISTORY.with_previous(
        buckets, "last_us", within=2 * MAX_PAUSE_US
    )
    return buckets_with_previous.groupBy("license_plate").agg(
        F.sum(service_us).alias("service_us")
    )
