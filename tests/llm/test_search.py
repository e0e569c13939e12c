import math

import numpy as np
import pytest

from buspulse.llm.search import PivotIndex, nearest_vectors, quantize_embeddings
from buspulse.llm.search_sql import NEAREST_VECTORS_SQL
from tests.comparing import assert_matches_sql
from tests.llm.corpora import add_conflicting_columns


def create_quantized_vectors(spark, rows):
    embeddings_df = spark.createDataFrame(
        rows, "vec_id long, embedding array<double>"
    ).coalesce(2)
    return quantize_embeddings(
        add_conflicting_columns(embeddings_df, "vector", "pivot", "score", "rank")
    )


def find_top_k_by_brute_force(vectors: list, queries: list, k: int) -> list[tuple]:
    hits = []
    for query_id, query in queries:
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        )
        hits += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], start=1)
        ]
    return sorted(hits)


@pytest.fixture(scope="module")
def clustered(spark):
    """Return tight clusters with different norms, skewed by one duplicated vector that makes up a third of all rows."""
    rng = np.random.default_rng(0)
    points = np.repeat(np.eye(8) * np.linspace(1, 1.5, 8), 100, axis=0) + rng.normal(
        0, 0.03, (800, 8)
    )
    return create_quantized_vectors(
        spark, list(enumerate([*points.tolist(), *[points[0].tolist()] * 400]))
    )


@pytest.fixture(scope="module")
def index(clustered):
    return PivotIndex.build(clustered, segment_values=8 * 70)


def test_search_across_segments_matches_brute_force(clustered, index):
    queries_df = clustered.filter("vec_id % 20 = 0")
    assert max(len(row.entries) for row in index.segments.collect()) == 70
    hits = index.search(queries_df, 20, block_rows=16).collect()
    assert sorted(hits) == find_top_k_by_brute_force(
        clustered.collect(), queries_df.collect(), 20
    )


def test_search_plan_has_no_broadcast(clustered, index, capsys):
    index.search(clustered.filter("vec_id % 20 = 0")).explain()
    plan = capsys.readouterr().out
    assert "MapInArrow" in plan and "Broadcast" not in plan


def test_search_across_arrow_batches_matches_brute_force(clustered, index, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    queries_df = clustered.filter("vec_id % 20 = 0")
    hits = index.search(queries_df, 20, block_rows=1).collect()
    assert sorted(hits) == find_top_k_by_brute_force(
        clustered.collect(), queries_df.collect(), 20
    )


def test_score_upper_bounds_hold_and_prune_other_clusters(clustered, index):
    points = np.array([row.vector for row in clustered.collect()])
    scores = points @ points.T
    upper_bounds = index.shells.best_possible(points)
    assert (upper_bounds.max(axis=1) >= scores.max(axis=1)).all()
    assert (upper_bounds < np.sort(scores)[:, [-21]]).mean() > 0.7


def test_drops_invalid_vectors_and_searches_edge_cases(spark):
    valid_rows = [
        (1, [1.0, -0.01]),
        (1, [1.0, -0.01]),
        (2, [0.5]),
        (3, []),
        (4, [0.0, 0.0, 2.0]),
        (5, [3e7, 1 / 64]),
    ]
    valid_rows.append((6, [3e7 + 1 / 64, 1 / 64]))
    invalid_rows = [
        (None, [1.0]),
        (7, None),
        (8, [None, 1.0]),
        (9, [math.nan]),
        (10, [-math.inf]),
        (11, [1e300]),
    ]
    vectors_df = create_quantized_vectors(spark, valid_rows + invalid_rows)
    expected = [
        (vec_id, [math.floor(64 * x) for x in vector]) for vec_id, vector in valid_rows
    ]
    assert vectors_df.collect() == expected
    assert sorted(
        PivotIndex.build(vectors_df).search(vectors_df).collect()
    ) == find_top_k_by_brute_force(expected, expected, 20)


def test_empty_input_returns_no_rows(spark, clustered, index):
    empty_df = create_quantized_vectors(spark, [])
    assert PivotIndex.build(empty_df).search(clustered).collect() == []
    assert index.search(empty_df).collect() == []


def test_nearest_vectors_matches_sql_on_sample_data(spark, corpus):
    assert_matches_sql(nearest_vectors(spark, corpus), corpus, NEAREST_VECTORS_SQL)
