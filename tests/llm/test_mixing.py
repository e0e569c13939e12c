from collections import Counter

import pytest

from buspulse.llm.mixing import assign_round_robin_weights, fair_mix, source_mix
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    add_conflicting_columns,
)


def weights(spark, rows):
    return spark.createDataFrame(rows, "source string, weight double")


@pytest.fixture(scope="module")
def mix(spark):
    """Mix 3,000 words of 10-word documents. The small source is capped at 300 words; the others split the rest 1:2."""
    sources = ["hot"] * 200 + ["middle"] * 90 + ["small"] * 10
    docs_df = documents(
        spark,
        [
            (doc_id, generate_text(doc_id, 10), None, source)
            for doc_id, source in enumerate(sources)
        ],
    )
    return fair_mix(
        docs_df, weights(spark, [("hot", 1.0), ("middle", 2.0), ("small", 3.0)])
    )


def test_sources_reach_targets_within_three_epochs(mix):
    rows = mix.usage().collect()
    assert {row.source: row.target for row in rows} == {
        "hot": 900,
        "middle": 1_800,
        "small": 300,
    }
    assert Counter((row.source, row.taken) for row in rows) == {
        ("hot", 0): 110,
        ("hot", 10): 90,
        ("middle", 20): 90,
        ("small", 30): 10,
    }


def test_sequence_is_shuffled_and_prefixes_match_source_weights(mix):
    rows = sorted(mix.sequence().collect(), key=lambda row: row.position)
    assert [row.position for row in rows] == list(range(300))
    for n in range(1, 11):
        assert Counter(row.source for row in rows[: 6 * n]) == {
            "hot": n,
            "middle": 2 * n,
            "small": 3 * n,
        }
    middle_rows = [row for row in rows if row.source == "middle"]
    assert [row.epoch for row in middle_rows] == [0] * 90 + [1] * 90
    assert [row.doc_id for row in middle_rows[:90]] != list(range(200, 290))


def test_handles_edge_case_rows(spark):
    edge_case_rows = [
        (1, None, None, "a"),
        (2, " \n", None, "a"),
        (3, "one two", None, "a"),
        (3, "one two", None, "a"),
        (None, "one", None, None),
        (4, "no weight", None, ""),
        (5, generate_text(0, 100_000), None, "long"),
    ]
    weights_df = weights(
        spark,
        [
            ("a", 0.5),
            ("a", 0.5),
            (None, 1.0),
            ("long", 1.0),
            ("", None),
            ("absent", 9.0),
        ],
    )
    rows = (
        fair_mix(
            add_conflicting_columns(documents(spark, edge_case_rows), "taken"),
            weights_df,
            budget=100,
        )
        .usage()
        .collect()
    )
    assert Counter(
        (row.doc_id, row.size, row.target, row.taken) for row in rows
    ) == Counter(
        [
            (1, 0, 12, 0),
            (2, 0, 12, 0),
            (3, 2, 12, 6),
            (3, 2, 12, 6),
            (None, 1, 3, 3),
            (4, 2, 0, 0),
            (5, 100_000, 85, 0),
        ]
    )
    assert_conflicting_columns_preserved(rows, "size")


def test_assigns_round_robin_weights_in_code_point_order_with_nulls_last(spark):
    sources = ["", "B", "a", "src10", "src2", "￿", "😀", None]
    weight_by_source = dict(
        assign_round_robin_weights(
            documents(spark, [(1, "", None, source) for source in sources * 2])
        ).collect()
    )
    assert [weight_by_source[source] for source in sources] == [1, 2, 3, 1, 2, 3, 1, 2]


def test_handles_empty_input(spark):
    docs_df = documents(spark, [])
    assert (
        fair_mix(docs_df, assign_round_robin_weights(docs_df)).usage().collect() == []
    )


def test_source_mix_on_sample_corpus_is_deterministic_and_close_to_targets(
    spark, corpus
):
    rows = sorted(source_mix(spark, corpus).collect())
    assert rows == sorted(source_mix(spark, corpus).collect())
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in rows))
    assert all(row.taken in (0, row.size, 2 * row.size, 3 * row.size) for row in rows)
    for source, target in targets.items():
        assert abs(
            sum(row.taken for row in rows if row.source == source) - target
        ) <= max(row.size for row in rows)
