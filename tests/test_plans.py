"""Physical plan tests that catch performance regressions which would otherwise show up only at scale."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, every, expr, spark_partition_id

from buspulse.operators.history import BUS_HISTORY, with_trips
from buspulse.operators.ordered import SLICE_DIVISOR_SETTING
from buspulse.operators.windows import with_event_clock
from buspulse.plans import alarms, contacts, delays, incidents, quality


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_scan_details(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return "\n".join(
        re.findall(
            r"^(?:PushedFilters|ReadSchema): .*", capsys.readouterr().out, re.MULTILINE
        )
    )


@pytest.fixture(params=[1, 1000], ids=["over_days", "within_minutes"])
def slice_divisor(spark, request):
    spark.conf.set(SLICE_DIVISOR_SETTING, request.param)
    yield request.param
    spark.conf.unset(SLICE_DIVISOR_SETTING)


def test_hot_key_is_distributed_across_tasks(spark, slice_divisor):
    num_readings = 800_000
    step_us = BUS_HISTORY.slice_width // (2000 * slice_divisor)
    # The `ballast` column pads the rows so that AQE does not coalesce the otherwise tiny partitions.
    columns = (
        "'HOT' as license_plate",
        f"id * {step_us} as time_us",
        "xxhash64(id) as ballast",
    )
    history_df = spark.range(num_readings).selectExpr(*columns)

    task_stats = (
        with_trips(history_df)
        .groupBy(spark_partition_id(), "trip_start_us")
        .count()
        .collect()
    )
    assert max(task["count"] for task in task_stats) <= 0.3 * num_readings
    assert {task.trip_start_us for task in task_stats} == {0}


@pytest.mark.parametrize(
    "millis", ["id div 80", "0"], ids=["five_seconds", "one_instant"]
)
def test_event_clock_distributes_micro_batch_across_tasks(spark, millis):
    num_records = 400_000
    columns = (
        f"timestamp_millis({millis}) as broker_time",
        "id as record_id",
        "id as event_ms",
    )
    # The `ballast` column pads the rows so that AQE does not coalesce the otherwise tiny partitions.
    events_df = spark.range(num_records).selectExpr(
        *columns, "md5(string(id)) as ballast"
    )

    clock_matches = every(expr("clock_ms <=> nullif(event_ms - 1, -1)"))
    task_stats = (
        with_event_clock(events_df)
        .groupBy(spark_partition_id())
        .agg(count("ballast"), clock_matches)
        .collect()
    )
    assert all(
        row_count <= 0.3 * num_records and is_correct
        for _, row_count, is_correct in task_stats
    )


def test_enrichment_hash_aggregates_readings_before_shuffle(spark, tables):
    plan = get_executed_plan(incidents.critical_event_enrichment(spark, tables))
    first_stage = plan[: plan.index("FileScan parquet [reading_id")].rpartition(
        "Exchange"
    )[2]
    assert "HashAggregate" in first_stage and "Sort" not in first_stage


def test_threshold_sweep_aggregates_windows_to_histogram_before_shuffle(spark, tables):
    plan = get_executed_plan(alarms.threshold_sweep(spark, tables))
    assert "partial_count" in plan[: plan.index("CEIL(")].rpartition("Exchange")[2]


def test_scan_prunes_unused_metric_fields(spark, tables, capsys):
    scan_details = get_scan_details(quality.status_step_check(spark, tables), capsys)
    assert (
        "collected_metrics:struct<brake_status:string,engine_status:string>"
        in scan_details
    )
    assert "IsNotNull(license_plate)" in scan_details


def test_topic_and_id_filters_are_pushed_down(spark, tables, capsys):
    lags_df = delays.ingest_lag_quantiles(spark, tables)
    assert "StringStartsWith(topic,fleet.processing.autobus.data.)" in get_scan_details(
        lags_df, capsys
    )
    assert "EqualTo(contact_id,1)" in get_scan_details(
        contacts.contact_update_by_id(spark, tables), capsys
    )


def test_worst_vehicles_applies_partial_limit_before_final_shuffle(spark, tables):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial",
        get_executed_plan(alarms.worst_vehicles(spark, tables)),
    )
