"""Tests that small-file compaction preserves all rows, even when interrupted."""

import math
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from buspulse import cli
from buspulse.fleet import TELEMETRY_TOPICS
from buspulse.sources.compaction import RETIRED_FOLDER, CompactableTable
from buspulse.sources.folders import Location
from buspulse.streaming.storage import StorageJob
from tests.records import BASE_TIME_MS, make_record
from tests.restarting import CrashingWorkspace, append_and_process


def create_batch_df(spark, batch_id: int):
    df = spark.range(1000 * batch_id, 1000 * (batch_id + 1), numPartitions=3)
    return df.selectExpr(
        "id", "sha2(string(id), 256) as text", "if(id % 2 = 0, 'even', 'odd') as side"
    )


def collect_sorted_ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


@pytest.fixture
def table(spark, tmp_path) -> CompactableTable:
    table = CompactableTable(Location(spark, tmp_path / "table"), partition_by=["side"])
    for batch_id in range(2):
        table.append(create_batch_df(spark, batch_id))
    return table


def test_only_partitions_with_small_files_are_rewritten(spark, table):
    assert table.compact(["id"]) == ["side=even", "side=odd"]
    assert table.compact(["id"]) == []
    table.append(create_batch_df(spark, 2).filter("id = 2000"))
    assert table.compact(["id"]) == ["side=even"]

    assert sorted(table.folder.matches("side=*/*")) == [
        "side=even/batch=-3",
        "side=odd/batch=-2",
    ]
    assert [len(sizes) for sizes in table.file_sizes().values()] == [1, 1]
    assert (
        collect_sorted_ids(table.read())
        == collect_sorted_ids(spark.read.parquet(table.folder.path))
        == list(range(2001))
    )
    assert len((table.folder / RETIRED_FOLDER).matches("side=*/*")) == 6


def test_large_partition_is_split_into_multiple_files(table):
    table.compact(["id"], file_bytes=30_000)
    for sizes in table.file_sizes().values():
        assert 1 < len(sizes) <= math.ceil(sum(sizes) / 15_000) and max(sizes) < 33_000
    assert collect_sorted_ids(table.read()) == list(range(2000))


def test_files_that_shrink_after_compaction_are_compacted_again(spark, tmp_path):
    table = CompactableTable(Location(spark, tmp_path), partition_by=["side"])
    table.append(spark.range(40, numPartitions=40).selectExpr("id", "'all' as side"))
    table.compact(["id"], file_bytes=4_000)
    assert len(table.file_sizes()["side=all"]) == 1
    assert collect_sorted_ids(table.read()) == list(range(40))


@pytest.mark.parametrize("renames", [0, 1, 3])
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, table, monkeypatch, renames
):
    original_move_to = Location.move_to
    allowed_renames = iter(range(renames))

    def move_or_crash(source, target):
        if next(allowed_renames, None) is None:
            raise OSError("crash staged by the test")
        original_move_to(source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="staged"):
        patch.setattr(Location, "move_to", move_or_crash)
        table.compact(["id"])
    assert collect_sorted_ids(table.read()) == list(range(2000))

    table.compact(["id"])
    assert sorted(table.folder.matches("side=*/*")) == [
        "side=even/batch=-2",
        "side=odd/batch=-2",
    ]
    assert collect_sorted_ids(table.read()) == list(range(2000))


def test_compaction_aborts_when_rewritten_data_differs_from_source(table, monkeypatch):
    def corrupt_ids(df, files, order):
        return df.withColumn("id", df.id + 2)

    monkeypatch.setattr(table, "_one_task_per_file", corrupt_ids)
    with pytest.raises(OSError, match="differ"):
        table.compact(["id"])
    assert collect_sorted_ids(table.read()) == list(range(2000))
    assert not Path(table.folder.path, RETIRED_FOLDER).exists()


def test_batch_replay_after_compaction_is_idempotent(
    spark, workspace, monkeypatch, capsys
):
    payload = {"license_plate": "A", "timestamp": BASE_TIME_MS, "firmware": "2.1"}
    records = [make_record(TELEMETRY_TOPICS + "termic", payload) for _ in range(3)]
    append_and_process(StorageJob(workspace), records[:1])
    with pytest.raises(StreamingQueryException, match="crash staged by the test"):
        append_and_process(
            StorageJob(CrashingWorkspace(workspace.output, workspace.checkpoint)),
            records[1:2],
        )
    monkeypatch.setattr(cli, "cluster_session", lambda: spark)
    cli.main(["compact", "--collections", (workspace.output / "collections").path])
    assert "compacted 1 dates" in capsys.readouterr().out

    collections = append_and_process(StorageJob(workspace), records[2:]).collections
    stored_rows = sorted(collections.read().select("record_id", "original").collect())
    assert stored_rows == [
        (record["record_id"], record["payload"]) for record in records
    ]
    assert collections.inventory().select(
        "documents", "meta_values", "files"
    ).collect() == [(3, 1, 2)]
