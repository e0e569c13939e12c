import random
from collections import Counter
from itertools import combinations

import numpy as np

from buspulse.llm.near_duplicates import (
    drop_near_duplicates,
    find_duplicate_groups,
    near_duplicate_groups,
)
from buspulse.llm.near_duplicates_sql import NEAR_DUPLICATE_GROUPS_SQL
from buspulse.llm.set_join import find_cross_component_links
from buspulse.llm.signatures import super_min_hash
from buspulse.sources.folders import create_work_folder
from tests.comparing import assert_matches_sql
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    create_documents_from_texts,
    generate_text,
    add_conflicting_columns,
)


def shingles(text: str) -> set:
    words = text.split()
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def label_connected_components(num_nodes: int, edges) -> list[int]:
    labels = list(range(num_nodes))
    for edge in edges:
        min_label, max_label = sorted(labels[node] for node in edge)
        labels = (
            [min_label if label == max_label else label for label in labels]
            if min_label != max_label
            else labels
        )
    return labels


def cluster_by_brute_force(sets: list[set]) -> list[int]:
    pairs = combinations(range(len(sets)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
    ]
    return label_connected_components(len(sets), edges)


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def test_super_min_hash_is_unbiased_with_lower_variance_than_min_hash():
    elements = (
        np.random.default_rng(0).integers(2**63, size=(1_000, 60)).astype(np.uint64)
    )
    left_signatures, right_signatures = (
        super_min_hash(list(sets), 128) for sets in (elements[:, :45], elements[:, 15:])
    )
    jaccard_estimates = (left_signatures == right_signatures).mean(axis=1)
    assert abs(jaccard_estimates.mean() - 0.5) < 0.005
    assert jaccard_estimates.var() < 0.65 * 0.5 * 0.5 / 128


def test_early_stopping_does_not_change_signatures():
    elements = np.random.default_rng(0).integers(2**63, size=70_000).astype(np.uint64)
    singleton_signatures = super_min_hash(list(elements[:, None]), 16)
    assert (np.sort(singleton_signatures >> 48, axis=1) == np.arange(16)).all()
    assert (
        super_min_hash([elements[:9], elements[9:]], 16)
        == np.minimum.reduceat(singleton_signatures, [0, 9])
    ).all()


def test_groups_match_brute_force_with_skewed_buckets_chains_and_threshold_cases(spark):
    base_text = generate_text(0, 120)
    shared_prefix = generate_text(1, 60)
    unique_words = [f"w{i}" for i in range(400)]
    texts = [apply_random_edits(base_text, 1 + i % 4, i) for i in range(150)]
    texts += [
        f"{shared_prefix} {generate_text(100 + i, 4 + i % 20)}" for i in range(100)
    ]
    texts += [" ".join(unique_words[start : start + 94]) for start in range(0, 200, 10)]
    texts += [" ".join(unique_words[300 : 300 + length]) for length in (54, 44, 35)]
    texts += [generate_text(2, 30)] * 140
    random.Random(0).shuffle(texts)
    rows = sorted(
        find_duplicate_groups(create_documents_from_texts(spark, texts)).collect()
    )
    assert [row.n_shingles for row in rows] == [len(shingles(text)) for text in texts]
    assert [row.component_id for row in rows] == cluster_by_brute_force(
        [shingles(text) for text in texts]
    )


def test_exact_similarity_join_across_many_blocks_matches_brute_force(spark):
    rng = random.Random(0)
    sets = [set(rng.sample(range(20), rng.randint(11, 15))) for _ in range(120)]
    rows = [(row_id, row_id, 1, list(members)) for row_id, members in enumerate(sets)]
    shingles_df = spark.createDataFrame(
        rows, "row_id long, component long, component_size long, shingles array<long>"
    )
    edges = find_cross_component_links(
        shingles_df.coalesce(2), 80, create_work_folder(spark), block_shingles=4_000
    ).collect()
    assert 1 < len(set(cluster_by_brute_force(sets))) < 115
    assert label_connected_components(len(sets), edges) == cluster_by_brute_force(sets)


LONG_TEXT = generate_text(3, 80_000)
EDGE_CASE_ROWS = [
    *[(1, None), (2, None), (3, ""), (4, " \n")],
    *[
        (5, "Two  WORDS"),
        (5, "Two  WORDS"),
        (6, "two\twords"),
        (None, "two words"),
        (7, "É"),
        (8, "é"),
    ],
    *[
        (9, LONG_TEXT),
        (10, generate_text(4, 900) + LONG_TEXT),
        (11, LONG_TEXT[:20_000]),
    ],
    *[(12, "first text"), (12, "second text"), (13, "second text")],
]


def test_handles_edge_case_rows(spark):
    rows = find_duplicate_groups(
        add_conflicting_columns(
            documents(spark, EDGE_CASE_ROWS), "component_id", "kept"
        )
    ).collect()
    canonical_ids = {6: 5, 10: 9, 13: 12}
    assert Counter((row.doc_id, row.component_id, row.kept) for row in rows) == Counter(
        (doc_id, canonical_ids.get(doc_id, doc_id), doc_id not in canonical_ids)
        for doc_id, _ in EDGE_CASE_ROWS
    )


def test_deduplication_keeps_one_complete_row_per_group(spark):
    rows = drop_near_duplicates(
        add_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    ).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        [1, 2, 3, 4, 5, None, 7, 8, 9, 11, 12]
    )
    assert_conflicting_columns_preserved(rows)


def test_handles_empty_input(spark):
    assert find_duplicate_groups(create_documents_from_texts(spark, [])).collect() == []


def test_near_duplicate_groups_match_sql_on_sample_corpus(spark, corpus):
    assert_matches_sql(
        near_duplicate_groups(spark, corpus), corpus, NEAR_DUPLICATE_GROUPS_SQL
    )
