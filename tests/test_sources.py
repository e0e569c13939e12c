"""Tests for output tables, storage locations, topics, and batch jobs that maintain a table across runs."""

from datetime import timedelta
from unittest import mock

import pytest
from pyspark.sql.functions import col, lit, raise_error, spark_partition_id

from buspulse.fleet import ALARM_TOPICS, STORAGE_TOPIC, TELEMETRY_TOPICS
from buspulse.plans import (
    alarms,
    archive,
    archive_sql,
    broker_log,
    broker_log_sql,
    quality,
)
from buspulse.sources.folders import Location, validate_locations, create_work_folder
from buspulse.sources.json_rows import publish_rows, subscribe_rows
from buspulse.sources.outputs import AppendTable, UpsertTable, SnapshotTable
from buspulse.sources.tables import read_table
from buspulse.sources.topics import FolderTopics, KafkaTopics, from_kafka, to_kafka
from buspulse.streaming.job import Workspace, await_all
from buspulse.streaming.storage import WindowUpsertJob
from tests.awkward import write_table
from tests.comparing import assert_matches_sql, read_table_rows
from tests.records import BASE_TIME, summary, make_telemetry_record
from tests.restarting import append_and_process
from tests.test_plans import get_executed_plan


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(values, "part string, n int")


def collect_sorted_rows(df) -> list[tuple]:
    return sorted(tuple(row) for row in df.collect())


def test_replayed_batch_writes_missing_rows_without_duplicates(workspace, rows):
    table = AppendTable(workspace.output, partition_by=["part"])
    table.append(rows(("a", 1)), batch_id=0)
    table.append(rows(("a", 1), ("007", 2)), batch_id=0)
    table.append(rows(), batch_id=1)
    table.insert_missing(rows(("a", 1), ("a", 3)), keys=["n"])

    assert collect_sorted_rows(table.read()) == [("007", 2), ("a", 1), ("a", 3)]
    assert workspace.output.matches("_scratch*") == []


def test_failed_write_leaves_table_unchanged(workspace, rows):
    table = SnapshotTable(workspace.output)
    table.replace(rows(("a", 1)))
    with pytest.raises(Exception, match="staged by the test"):
        table.replace(
            rows(("a", 2)).withColumn(
                "n", raise_error("failure staged by the test").cast("int")
            )
        )
    assert collect_sorted_rows(table.read()) == [("a", 1)]


def test_upsert_keeps_latest_revision_per_key(workspace, rows):
    table = UpsertTable(workspace.output, ["part"])
    table.upsert(rows(("a", 1), ("b", 1)), batch_id=9)
    table.upsert(rows(("a", None)), batch_id=10)
    assert collect_sorted_rows(table.read()) == [("a", None), ("b", 1)]


def test_compaction_preserves_data_and_deletes_only_revisions_from_same_writer(
    workspace, rows
):
    UpsertTable(workspace.output, ["part"]).upsert(rows(("a", 0), ("b", 0)), batch_id=0)
    table = UpsertTable(workspace.output, ["part"])
    for batch_id in (1, 16, 17, 32):
        table.upsert(rows(("a", batch_id)), batch_id)

    assert collect_sorted_rows(table.read()) == [("a", 32), ("b", 0)]
    assert collect_sorted_rows(table.read(before=32)) == [("a", 17), ("b", 0)]
    assert {file.split("/")[-2] for file in table.read().inputFiles()} == {
        "batch=31",
        "batch=32",
    }
    assert sorted(workspace.output.matches("batch=*")) == [
        "batch=0",
        "batch=16",
        "batch=17",
        "batch=32",
    ]


def test_late_reading_or_summary_rewrites_only_one_row(spark, tables, workspace):
    readings_df = read_table(spark, tables, "readings").dropna(subset=["license_plate"])
    rollup = archive.MinuteRollup(workspace.checkpoint / "minutes")
    rollup.load(readings_df)
    rollup.load(readings_df.limit(1).withColumn("reading_id", lit(2**60)))
    assert (
        spark.read.parquet(f"{workspace.checkpoint}/minutes")
        .filter("batch = 1")
        .count()
        == 1
    )

    summaries = [summary(5 * (i % 20)) | {"topic": STORAGE_TOPIC} for i in range(21)]
    append_and_process(WindowUpsertJob(workspace), summaries[:20])
    job = append_and_process(WindowUpsertJob(workspace), summaries[20:])
    assert spark.read.parquet(job.windows.folder.path).filter("batch = 1").select(
        "versions"
    ).collect() == [(2,)]


def test_snapshot_overwrites_partitions_and_deletes_only_old_versions_from_same_writer(
    workspace, rows
):
    SnapshotTable(workspace.output, ["part"]).replace(rows(("a", 0), ("b", 0)))
    table = SnapshotTable(workspace.output, ["part"])
    for batch_id in (1, 2, 3):
        table.replace(rows(("a", batch_id)), batch_id)

    assert collect_sorted_rows(table.read()) == [("a", 3), ("b", 0)]
    assert collect_sorted_rows(table.read(before=3)) == [("a", 2), ("b", 0)]
    assert sorted(workspace.output.matches("part=a/*")) == [
        "part=a/batch=0",
        "part=a/batch=2",
        "part=a/batch=3",
    ]


def test_rejects_missing_non_directory_and_overlapping_locations(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "file").touch()
    root = Location(spark, tmp_path)
    validate_locations(root / "in", root / "in-2", root / "out")
    with pytest.raises(FileNotFoundError):
        validate_locations(root / "absent", root / "out")
    with pytest.raises(NotADirectoryError):
        validate_locations(root / "in", root / "file")
    with pytest.raises(ValueError, match="overlap"):
        validate_locations(root / "in", root / "out", root / "in" / "checkpoint")


def test_rejects_non_empty_output_with_new_checkpoint(workspace, rows):
    AppendTable(workspace.output / "log").append(rows(("a", 1)), batch_id=0)
    with pytest.raises(ValueError, match="not empty"):
        Workspace(workspace.output, workspace.checkpoint)


def test_work_folder_is_created_under_checkpoint_dir(spark):
    folder = create_work_folder(spark)
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert folder.exists() and folder.uri().startswith(
        Location(spark, checkpoint_dir).uri()
    )


def test_kafka_source_options_expand_topic_prefixes(spark):
    kafka = KafkaTopics(
        spark, ["one:9092", "two:9093"], start_at="latest", max_records_per_batch=500
    )
    assert kafka.source_options([ALARM_TOPICS, STORAGE_TOPIC]) == {
        "kafka.bootstrap.servers": "one:9092,two:9093",
        "subscribe": f"fleet.alarm.autobus.enginelight,fleet.alarm.autobus.panicbutton,{STORAGE_TOPIC}",
        "startingOffsets": "latest",
        "includeHeaders": "true",
        "minPartitions": str(spark.sparkContext.defaultParallelism),
        "maxOffsetsPerTrigger": "500",
    }


@pytest.mark.parametrize(
    "brokers", [[], ["host"], ["host:0"], ["host:70000"], ["a:1,b:2"]]
)
def test_rejects_invalid_broker_addresses(spark, brokers):
    with pytest.raises(ValueError):
        KafkaTopics(spark, brokers)


def test_kafka_messages_round_trip_through_records(spark):
    topics = (STORAGE_TOPIC, ALARM_TOPICS + "panicbutton")
    positions = [
        (topic, partition, offset)
        for offset in (0, 1)
        for topic in topics
        for partition in (0, 1)
    ]
    messages_df = spark.createDataFrame(
        [
            (*position, BASE_TIME, '{"è": 1}'.encode(), [("content-encoding", b"JSON")])
            for position in positions
        ],
        "topic string, partition int, offset long, timestamp timestamp, value binary, "
        "headers array<struct<key: string, value: binary>>",
    )
    records_df = from_kafka(messages_df)

    record_ids = [row.record_id for row in records_df.collect()]
    assert len(set(record_ids)) == len(positions) and max(record_ids[:4]) < min(
        record_ids[4:]
    )
    message = to_kafka(records_df.limit(1), partitions=2).first()
    assert tuple(message) == (
        STORAGE_TOPIC,
        0,
        '{"è": 1}',
        [("content-encoding", b"JSON")],
    )


def test_each_kafka_partition_is_written_in_order_by_one_task(spark):
    records_df = spark.range(999, -1, -1, 8).selectExpr(
        "'t' as topic",
        "int(id % 7) as partition_no",
        "id as log_offset",
        "id as payload",
        "array() as headers",
    )
    messages = (
        to_kafka(records_df, partitions=3)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    for partition in range(3):
        partition_rows = [row for row in messages if row.partition == partition]
        assert [row.value for row in partition_rows] == [
            offset for offset in range(1_000) if offset % 7 % 3 == partition
        ]
        assert len({row.task for row in partition_rows}) == 1


def test_typed_rows_round_trip_through_topic(workspace, rows):
    topics = FolderTopics(workspace.output / "topics")
    sink = AppendTable(workspace.output / "received")
    source_df = rows(("è", 1), (None, None))
    publish_rows(source_df, topics, "pairs", batch_id=0)
    await_all(
        [
            workspace.start(
                "received",
                subscribe_rows(topics, "pairs", source_df.schema),
                sink.append,
            )
        ]
    )
    assert set(sink.read().collect()) == {("è", 1), (None, None)}


def test_telemetry_republish_is_idempotent(spark, tables, workspace):
    counts = [
        archive.telemetry_republish(spark, tables, workspace.output.path).count()
        for _ in range(2)
    ]
    assert (
        counts
        == [
            sum(
                row["license_plate"] is not None
                for row in read_table_rows(tables, "readings")
            )
        ]
        * 2
    )


def test_payload_quarantine_is_idempotent(spark, tables, workspace):
    broker_log.payload_quarantine(spark, tables, workspace.output.path)
    rerun_df = broker_log.payload_quarantine(spark, tables, workspace.output.path)
    assert_matches_sql(rerun_df, tables, broker_log_sql.PAYLOAD_QUARANTINE_SQL)


def test_archive_merge_resumes_without_modifying_other_date_partitions(
    spark, tables, workspace
):
    readings_df = read_table(spark, tables, "readings")
    records_df = read_table(spark, tables, "topic_records")
    partial_archive = archive.ReadingArchive(workspace.output)
    partial_archive.load_stored(readings_df)
    partial_archive.merge_log(records_df.filter(col("broker_time") < BASE_TIME))
    files_before = set(partial_archive.readings.read().inputFiles())

    merged_df = archive.archive_merge(spark, tables, workspace.output.path)
    assert_matches_sql(merged_df, tables, archive_sql.ARCHIVE_MERGE_SQL)
    files_after = set(partial_archive.readings.read().inputFiles())
    assert files_before < files_after
    assert not any(
        "reading_date=2025-10-1" in file for file in files_after - files_before
    )


def test_partitioning_readings_by_date_adds_no_extra_sort(spark, tables, workspace):
    reading_archive = archive.ReadingArchive(workspace.output)
    with mock.patch.object(reading_archive.readings, "append") as mock_append:
        reading_archive.load_stored(read_table(spark, tables, "readings"))

    (deduped_df,) = mock_append.call_args.args
    assert get_executed_plan(deduped_df.sortWithinPartitions("reading_date")).count(
        "Sort ["
    ) == get_executed_plan(deduped_df).count("Sort [")


def test_archive_deduplicates_around_midnight_and_quarantines_missing_plates(
    spark, tmp_path, workspace
):
    # Synthetic readings and records; each is written twice to exercise deduplication.
    stored_keys = enumerate([("A", -1), ("A", 0), ("A", 0), (None, 0)])
    readings = [
        dict(
            reading_id=i,
            license_plate=plate,
            reading_time=BASE_TIME + timedelta(seconds=second),
        )
        for i, (plate, second) in stored_keys
    ]
    log_keys = [("A", -1), ("A", 0), ("A", 1), ("A", 1), ("", -1), (None, 2)]
    records = [
        make_telemetry_record(second, plate) | {"topic": TELEMETRY_TOPICS + "termic"}
        for plate, second in log_keys
    ]
    write_table(tmp_path / "tables", "readings", readings * 2)
    write_table(tmp_path / "tables", "topic_records", records * 2)

    merged_df = archive.archive_merge(
        spark, str(tmp_path / "tables"), workspace.output.path
    )
    new_rows = [("log", records[i]["record_id"]) for i in (2, 4)]
    assert collect_sorted_rows(merged_df.select("origin", "source_id")) == [
        ("archive", 0),
        ("archive", 1),
        *new_rows,
    ]
    assert (
        collect_sorted_rows(
            archive.ReadingArchive(workspace.output).quarantine.read().select("reason")
        )
        == [("no_plate",)] * 2
    )


def test_incremental_load_is_idempotent_across_different_batch_boundaries(
    spark, tables, workspace
):
    first_increment_df = read_table(spark, tables, "readings").filter(
        "reading_id < 1400000"
    )
    archive.MinuteRollup(workspace.output / "minutes").load(first_increment_df)
    refreshed_df = archive.minute_rollup_refresh(
        spark, tables, workspace.output.path, increments=3
    )
    assert_matches_sql(refreshed_df, tables, archive_sql.MINUTE_ROLLUP_SQL)


def test_backfill_overwrites_only_affected_date_partitions(spark, tmp_path, workspace):
    def run_backfill(name: str, pressure_by_day: dict[int, float]):
        readings = [
            {
                "reading_id": day,
                "license_plate": "A",
                "reading_time": BASE_TIME + timedelta(days=day, hours=1),
            }
            | {"collected_metrics": {"tyre_pressure": pressure}}
            for day, pressure in pressure_by_day.items()
        ]
        write_table(tmp_path / name, "readings", readings)
        return alarms.window_alarms_backfill(
            spark, str(tmp_path / name), workspace.output.path
        )

    run_backfill("first", {0: 3.0, 1: 3.5})
    assert collect_sorted_rows(
        run_backfill("corrected", {1: 1.5}).groupBy("avg_tyre_press").count()
    ) == [(1.5, 12), (3.0, 12)]


def test_every_reading_is_either_valid_or_faulty(spark, tables, workspace):
    faults_df = quality.range_check(spark, tables, workspace.output.path)
    output_dfs = [
        SnapshotTable(workspace.output / name).read() for name in ("valid", "faulty")
    ]
    valid_ids, faulty_ids = (
        collect_sorted_rows(df.select("reading_id")) for df in output_dfs
    )
    assert sorted(valid_ids + faulty_ids) == sorted(
        (row["reading_id"],) for row in read_table_rows(tables, "readings")
    )
    assert faulty_ids == collect_sorted_rows(faults_df.select("reading_id").distinct())


def test_invalid_thresholds_are_reported_with_reason(spark):
    thresholds_df = spark.createDataFrame(
        [
            (1, "2.0", "9" * 30, "15", "45.0"),
            (2, "2", "0", None, "55.0"),
            (3, "2.0\n", "12", "١٥", "45.0"),
        ],
        "set_id long, tyre_limit string, engine_limit string, brake_limit string, battery_limit string",
    )
    assert collect_sorted_rows(
        alarms.find_invalid_thresholds(thresholds_df).drop("typed")
    ) == [
        (2, "battery", "out_of_range"),
        (2, "brake", "wrong_type"),
        (2, "engine", "out_of_range"),
        (2, "tyre", "wrong_type"),
        (3, "brake", "wrong_type"),
        (3, "tyre", "wrong_type"),
    ]
