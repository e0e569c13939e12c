import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pyarrow.parquet as pq
import pytest

from buspulse.llm.ranges import compute_balanced_ranges, with_position
from buspulse.llm.sharding import assign_shards, shard_assignment, write_shards
from tests.comparing import read_table_rows
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    create_documents_from_texts,
    generate_text,
    add_conflicting_columns,
)


def assert_contiguous_slots(rows) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows share one key and have size 0."""
    return spark.range(6_000).selectExpr(
        "if(id % 3 = 0, 7, id * 7919 % 1000) as k", "id", "id % 3 * 50 as size"
    )


def test_positions_match_global_sort(skewed):
    rows = sorted(with_position(skewed, ["k", "id"], "size").collect())
    assert [row.rows_before for row in rows] == list(range(6_000))
    assert [row.size_before for row in rows] == list(
        accumulate((row.size for row in rows[:-1]), initial=0)
    )


def test_oversized_ranges_from_small_sample_are_split(skewed):
    _, summaries = compute_balanced_ranges(skewed, ["k", "id"], "size", samples=2)
    assert sum(summary.rows for summary in summaries.values()) == 6_000
    assert max(summary.load for summary in summaries.values()) <= 2
    assert max(summary.rows for summary in summaries.values()) < 400


def test_duplicates_are_colocated_unless_shard_would_overflow(spark):
    hot_text = generate_text(0, 20)
    texts = [hot_text] * 1_000 + [generate_text(1 + i // 2, 20) for i in range(2_000)]
    rows = assign_shards(create_documents_from_texts(spark, texts)).collect()
    shard_sizes = Counter()
    shards_by_text = defaultdict(set)
    for row in rows:
        shard_sizes[row.shard] += len(row.text) + 1
        shards_by_text[row.text].add(row.shard)
    assert sorted(shard_sizes) == list(range(8)) and max(
        shard_sizes.values()
    ) < 1.03 * min(shard_sizes.values())
    assert len(shards_by_text.pop(hot_text)) >= 3 and all(
        len(shards) == 1 for shards in shards_by_text.values()
    )
    assert_contiguous_slots(rows)


def test_edge_case_rows_are_assigned_slots_and_written_in_slot_order(spark, tmp_path):
    edge_cases = [
        (1, None),
        (2, ""),
        (None, "é"),
        (None, None),
        (3, "twice"),
        (3, "twice"),
        (4, generate_text(0, 100_000)),
    ]
    assigned_df = assign_shards(
        add_conflicting_columns(documents(spark, edge_cases), "shard", "slot"), shards=3
    )
    rows = assigned_df.collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(edge_cases)
    assert_contiguous_slots(rows)
    assert_conflicting_columns_preserved(rows)

    write_shards(assigned_df, str(tmp_path / "shards"))
    for shard, count in Counter(row.shard for row in rows).items():
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ]
        assert slots == list(range(count))


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(create_documents_from_texts(spark, [])).collect() == []


def test_shard_assignment_is_complete_and_balanced_on_sample_data(spark, corpus):
    encoded_texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_table_rows(corpus, "documents")
    }
    rows = shard_assignment(spark, corpus).collect()
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes")
        for doc_id, text in encoded_texts.items()
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)
    assert_contiguous_slots(rows)
    mean_shard_size = sum(row.size for row in rows) / 8
    max_doc_size = max(row.size for row in rows)
    assert all(
        abs(sum(row.size for row in rows if row.shard == shard) - mean_shard_size)
        <= max_doc_size
        for shard in range(8)
    )
