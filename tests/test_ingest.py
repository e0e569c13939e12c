"""Tests for the inbound message jobs, compared with sequential reference implementations."""

import json
import random
from collections import Counter
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from buspulse.operators import redelivery
from buspulse.operators.frequent import (
    SUMMARY_SCHEMA,
    add_to_summary,
    get_frequent_items,
)
from buspulse.operators.redelivery import SESSION_CACHE_SCHEMA, detect_redeliveries
from buspulse.sources.tables import create_local_dataframe
from buspulse.sources.topics import FolderTopics
from buspulse.streaming.health_sql import WINDOW_ALARMS_SQL
from buspulse.streaming.ingest import (
    ChattyPlatesJob,
    EventDedupJob,
    IngestJob,
    RedeliveryMonitor,
    chatty_plates,
    ingest_bridge,
    redelivery_verdicts,
)
from buspulse.streaming.storage_sql import STORED_DOCUMENTS_SQL
from buspulse.streaming.system import FleetSystem
from tests import brute_force
from tests.awkward import write_table
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    read_table_rows,
)
from tests.records import BASE_TIME, make_telemetry_record
from tests.restarting import CrashingWorkspace, append_and_process, run_with_crash
from tests.test_plans import get_executed_plan


def test_ingest_forwards_messages_that_pass_deduplication(spark, workspace, tables):
    job = run_with_crash(IngestJob, workspace, tables, order=["message_id"])

    messages = read_table_rows(tables, "inbound_messages")
    forwarded_columns = ("message_id", "session_id", "payload")
    expected = [
        {
            "target_topic": topic,
            "content_encoding": "JSON",
            **{name: message[name] for name in forwarded_columns},
        }
        for message, topic in brute_force.route_messages(messages)
    ]
    assert_same_rows(job.result(), expected)
    assert_same_rows(ingest_bridge(spark, tables), expected)
    invalid_ids = [
        message_id
        for message_id, verdict in brute_force.verdicts(messages, 120).items()
        if verdict == "bad"
    ]
    assert (
        sorted(row["message_id"] for row in collect_rows(job.quarantine.read()))
        == invalid_ids
    )


def test_monitor_labels_every_telemetry_message(spark, workspace, tables):
    job = run_with_crash(RedeliveryMonitor, workspace, tables, order=["message_id"])

    messages = [
        message
        for message in read_table_rows(tables, "inbound_messages")
        if "/telemetry/" in message["topic"]
    ]
    verdicts = brute_force.verdicts(messages, 30)
    seen = set()
    expected = []
    for message in sorted(messages, key=lambda message: message["message_id"]):
        message_id = message["message_id"]
        dedup_key = (message["session_id"], message["payload"])
        seen_before = message["payload"] is not None and dedup_key in seen
        expected.append(
            dict(
                message_id=message_id,
                session_id=dedup_key[0],
                verdict=verdicts[message_id],
                seen_before=seen_before,
            )
        )
        seen.add(dedup_key)
    assert set(verdicts.values()) == {"bad", "originale", "duplicato", "dropped"}
    assert_same_rows(job.result(), expected)
    assert_same_rows(redelivery_verdicts(spark, tables), expected)


@pytest.mark.parametrize(
    "packet_numbers", [4, 30], ids=["never_forgets", "soon_forgets"]
)
def test_chunked_redelivery_detection_matches_single_pass(
    spark, workspace, packet_numbers
):
    rng = random.Random(packet_numbers)
    rows = [
        (1, 3 * n, rng.randint(1, packet_numbers), rng.random() < 0.4, float(n // 3))
        for n in range(1, 150)
    ]
    # Add a packet ID that is used once at the start and then redelivered at the very end.
    rows += [(1, 0, 999, False, 0.0), (1, 460, 999, True, 0.0), (2, 1, 999, True, 5.0)]
    messages = spark.createDataFrame(
        rows, "session_id long, message_id long, mid int, dup boolean, stamp double"
    )

    chunked = detect_redeliveries(
        messages,
        create_local_dataframe(spark, [], SESSION_CACHE_SCHEMA),
        8,
        workspace.checkpoint,
        chunk_rows=40,
    )

    raw_messages = [
        {**row, "payload": json.dumps({"timestamp": row["stamp"]})}
        for row in collect_rows(messages)
    ]
    expected = [
        message_id
        for message_id, verdict in brute_force.verdicts(raw_messages, 8).items()
        if verdict == "dropped"
    ]
    assert sorted(row.message_id for row in chunked.dropped.collect()) == expected
    assert (460 in expected) == (packet_numbers == 4)
    single_pass = detect_redeliveries(
        messages,
        create_local_dataframe(spark, [], SESSION_CACHE_SCHEMA),
        8,
        workspace.checkpoint,
    )
    assert_same_rows(chunked.memories, single_pass.memories)


def test_millisecond_timestamp_stays_cached_across_chunks_in_few_passes(
    spark, workspace
):
    rows = [
        (1, message_id, message_id, False, float(message_id))
        for message_id in range(1, 2_000)
    ]
    rows += [
        (1, 0, 9_999, False, 1e12),
        (1, 2_000, 9_999, True, 1e12),
        (1, 2_001, 1_992, True, 1_992.0),
    ]
    messages = spark.createDataFrame(
        rows, "session_id long, message_id long, mid int, dup boolean, stamp double"
    )
    with mock.patch.object(
        redelivery, "_run_chunks", wraps=redelivery._run_chunks
    ) as run_chunks:
        result = detect_redeliveries(
            messages,
            create_local_dataframe(spark, [], SESSION_CACHE_SCHEMA),
            8,
            workspace.checkpoint,
            40,
        )
    assert result.dropped.collect() == [(2_000,)]
    assert run_chunks.call_count <= 3


def test_chunking_scans_input_once(spark, workspace):
    columns = (
        "id % 3 as session_id",
        "id as message_id",
        "int(id % 7) as mid",
        "false as dup",
        "double(id) as stamp",
    )
    messages = spark.range(300).selectExpr(*columns)
    with mock.patch.object(
        redelivery, "_run_chunks", wraps=redelivery._run_chunks
    ) as run_chunks:
        detect_redeliveries(
            messages,
            create_local_dataframe(spark, [], SESSION_CACHE_SCHEMA),
            8,
            workspace.checkpoint,
        )

    assert get_executed_plan(run_chunks.call_args.args[0]).count("Range (") == 1


def test_redelivery_detection_handles_duplicate_ids_and_skips_null_sessions(
    spark, workspace
):
    rows = [
        (1, 1, 5, False, 1.0),
        (1, 2, 5, True, 1.0),
        (1, 3, 6, True, 2.0),
        (None, 4, 5, True, 1.0),
    ]
    messages = spark.createDataFrame(
        rows * 2, "session_id long, message_id long, mid int, dup boolean, stamp double"
    )
    result = detect_redeliveries(
        messages,
        create_local_dataframe(spark, [], SESSION_CACHE_SCHEMA),
        8,
        workspace.checkpoint,
    )

    assert sorted(row.message_id for row in result.dropped.collect()) == [2, 2, 3]
    assert [row.session_id for row in result.memories.collect()] == [1]


def test_duplicate_older_than_dedup_window_is_quarantined(workspace):
    def make_message(message_id: int, second: int) -> dict:
        payload = json.dumps(
            {"license_plate": "AA111AA", "timestamp": BASE_TIME.timestamp() + second}
        )
        return dict(
            message_id=message_id,
            session_id=1,
            received_at=BASE_TIME,
            topic="t",
            mid=1,
            dup=False,
            payload=payload,
        )

    append_and_process(
        EventDedupJob(workspace),
        [make_message(1, 0), make_message(2, 1), make_message(3, 106)],
    )
    job = append_and_process(
        EventDedupJob(workspace),
        [make_message(4, 0), make_message(5, 1), make_message(6, 2)],
    )

    assert sorted(row.message_id for row in job.result().collect()) == [1, 2, 3, 6]
    assert [
        (row.message_id, row.reason) for row in job.quarantine.read().collect()
    ] == [(4, "too_late")]


def test_heavy_hitter_summary_survives_restart(spark, workspace, tables):
    reported = collect_rows(run_with_crash(ChattyPlatesJob, workspace, tables).result())

    payloads = [
        brute_force.parse_json_object(message["payload"]) or {}
        for message in read_table_rows(tables, "inbound_messages")
    ]
    counts = Counter(
        fields["license_plate"]
        for fields in payloads
        if isinstance(fields.get("license_plate"), str)
    )
    heavy_hitters = {
        plate: count
        for plate, count in counts.items()
        if count >= 0.009 * counts.total()
    }
    assert {row["license_plate"]: row["messages"] for row in reported} == heavy_hitters
    assert {row["total"] for row in reported} == {counts.total()}
    assert_same_rows(chatty_plates(spark, tables), reported)


def test_summary_respects_size_and_error_bounds_with_more_items_than_counters(spark):
    rng, num_counters = random.Random(3), 19
    summary, exact_counts = create_local_dataframe(spark, [], SUMMARY_SCHEMA), Counter()
    for _ in range(4):
        batch = Counter(f"P{int(rng.paretovariate(0.6))}" for _ in range(500))
        summary = add_to_summary(
            summary,
            spark.createDataFrame(batch.items(), "item string, weight long"),
            num_counters,
        )
        exact_counts += batch

    assert summary.count() <= num_counters + 1 < len(exact_counts)
    max_error = exact_counts.total() / (num_counters + 1)
    reported = {
        row.item: row.weight
        for row in get_frequent_items(summary, num_counters, share=0.1).collect()
    }
    assert {
        item
        for item, count in exact_counts.items()
        if count >= 0.1 * exact_counts.total()
    } <= reported.keys()
    assert all(
        exact_counts[item] - max_error <= weight <= exact_counts[item]
        for item, weight in reported.items()
    )


def test_pipeline_output_matches_stage_by_stage_reference(workspace, tables, tmp_path):
    messages = read_table_rows(tables, "inbound_messages")
    pipeline = append_and_process(FleetSystem(workspace), messages)
    pipeline.finish()

    topic_records = [
        message
        | {
            "record_id": message["message_id"],
            "topic": topic,
            "broker_time": message["received_at"],
        }
        for message, topic in brute_force.route_messages(messages)
    ]
    write_table(tmp_path / "by_hand", "topic_records", topic_records)
    expected_sql = f"""
        SELECT collection, doc_time::DATE AS doc_date, count(*) AS documents, count(DISTINCT plate) AS plates,
            count(*) FILTER (alarmed) AS alarmed, min(doc_time) AS first_time, max(doc_time) AS last_time
        FROM (SELECT collection, doc_time, false AS alarmed,
                  if(json_type(payload, '$.license_plate') = 'VARCHAR', payload ->> 'license_plate', NULL) AS plate
              FROM ({STORED_DOCUMENTS_SQL})
              JOIN (SELECT DISTINCT record_id, payload FROM topic_records) USING (record_id)
              UNION ALL
              SELECT 'fleet_processing_autobus_storage_' || type, epoch_ms(window_end),
                  alarm_tyre_press OR alarm_engine_stat OR alarm_brake_stat OR alarm_battery_temp, license_plate
              FROM ({WINDOW_ALARMS_SQL}) WHERE avg_tyre_press IS NOT NULL)
        GROUP BY ALL"""
    assert_matches_sql(pipeline.result(), tmp_path / "by_hand", expected_sql)
    assert all(
        stage.quarantine.read().count() > 0
        for stage in (pipeline.ingest, pipeline.alarms, pipeline.storage)
    )

    assert_matches_sql(
        append_and_process(FleetSystem(workspace), []).result(),
        tmp_path / "by_hand",
        expected_sql,
    )


def test_windows_are_stored_exactly_once_when_each_stage_crashes_with_pending_input(
    workspace,
):
    def create_pipeline() -> FleetSystem:
        return FleetSystem(
            workspace, topics=FolderTopics(workspace.output / "shared_topics")
        )

    def make_message(second: int, pressure: float) -> dict:
        envelope = {
            "session_id": 1,
            "received_at": BASE_TIME,
            "topic": "fleet/telemetry/autobus/termic",
            "dup": False,
        }
        payload = make_telemetry_record(second, tyre_pressure=pressure)["payload"]
        return envelope | {"message_id": second, "mid": second, "payload": payload}

    # On its own, the first reading would trigger the tyre alarm.
    for second, (stage_name, pressure) in enumerate(
        [("storage", 1.5), ("alarms", 4.0), ("ingest", 2.75)]
    ):
        failing_pipeline = create_pipeline()
        stage = getattr(failing_pipeline, stage_name)
        stage.workspace = CrashingWorkspace(
            stage.workspace.output, stage.workspace.checkpoint
        )
        with pytest.raises(StreamingQueryException, match="crash staged by the test"):
            append_and_process(failing_pipeline, [make_message(second, pressure)])
    append_and_process(create_pipeline(), []).finish()
    create_pipeline().finish()

    stored = sorted(
        create_pipeline()
        .result()
        .select("collection", "documents", "alarmed")
        .collect()
    )
    assert stored == [
        ("fleet_processing_autobus_storage_termic", 12, 0),
        ("fleet_telemetry_autobus_termic", 3, 0),
    ]
