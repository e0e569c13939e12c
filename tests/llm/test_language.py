import tracemalloc
import zlib
from itertools import pairwise, product

import numpy as np
import pytest

from buspulse.llm.crf import ChainModel, Sequences, forward_backward
from buspulse.llm.language import (
    LanguageTagger,
    filter_by_language_score,
    language_predictions,
)
from tests.comparing import read_table_rows
from tests.llm.corpora import (
    SYLLABLES,
    assert_conflicting_columns_preserved,
    documents,
    create_documents_from_texts,
    generate_text,
    add_conflicting_columns,
)

MIXED_LANGUAGE_TEXT = " ".join(
    [
        generate_text(901, 30, "aa"),
        generate_text(902, 10, "bb"),
        "42",
        generate_text(903, 20, "cc"),
    ]
)


@pytest.fixture(scope="module")
def tagger(spark):
    labelled_rows = [
        (doc_id, generate_text(doc_id, 100, lang), lang)
        for doc_id in range(20)
        for lang in SYLLABLES
    ]
    invalid_rows = [(1, None, "dd"), (2, "123", "ee"), (None, "no label", None)]
    return LanguageTagger.fit(documents(spark, labelled_rows + invalid_rows))


def test_scoring_many_distinct_words_uses_bounded_memory():
    words = ["".join(syllables) for syllables in product(SYLLABLES["bb"], repeat=5)]
    weights = np.random.default_rng(0).normal(0, 0.1, (2**17, 2)).astype(np.float32)
    model = ChainModel(weights, np.zeros((2, 2), np.float32), {})

    def compute_single_word_marginals(batch: list[str]) -> np.ndarray:
        return model.marginals(
            Sequences(batch, np.arange(len(batch)), np.ones(len(batch), int))
        )

    tracemalloc.start()
    try:
        marginals = compute_single_word_marginals(words)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 32 * 2**20
    np.testing.assert_allclose(
        marginals[::97], compute_single_word_marginals(words[::97]), rtol=1e-6
    )


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(4, 3)).astype(np.float32)
    transitions = rng.normal(size=(3, 3)).astype(np.float32)
    chains = [[2], [0, 1, 3, 1], [3, 2]]
    marginals = []
    transition_counts = np.zeros((3, 3))
    for chain in chains:
        paths = np.array(list(product(range(3), repeat=len(chain))))
        weights = np.exp(
            scores[chain, paths].sum(axis=1)
            + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        weights /= weights.sum()
        marginals += [np.bincount(labels, weights) for labels in paths.T]
        for label_pairs in pairwise(paths.T):
            np.add.at(transition_counts, label_pairs, weights)
    actual = forward_backward(
        scores, Sequences([], np.concatenate(chains), np.array([1, 4, 2])), transitions
    )
    assert np.allclose(actual[0], marginals, atol=1e-5) and np.allclose(
        actual[1], transition_counts, atol=1e-5
    )


def test_segments_code_switched_text_at_language_boundaries(spark, tagger):
    row = tagger.tag(create_documents_from_texts(spark, [MIXED_LANGUAGE_TEXT])).first()
    assert tagger.languages == ["aa", "bb", "cc"]
    assert row.segments == [("aa", 0, 30), ("bb", 30, 10), ("cc", 40, 20)]
    assert (row.lang_pred, row.score) == ("aa", pytest.approx(0.5, abs=0.02))
    assert (tagger.model.transitions.argmax(axis=1) == [0, 1, 2]).all()


def test_learns_rare_language_despite_class_imbalance(spark):
    rows = [(doc_id, generate_text(doc_id, 20), "aa") for doc_id in range(2_000)] + [
        (-1, generate_text(0, 200, "bb"), "bb")
    ]
    assert LanguageTagger.fit(documents(spark, rows), per_language=10).languages == [
        "aa",
        "bb",
    ]


def test_handles_edge_case_rows(spark, tagger):
    long_mixed_text = (
        generate_text(904, 2_000, "aa") + " " + generate_text(905, 30_000, "bb")
    )
    duplicate_row = (5, generate_text(906, 9, "cc").upper(), "aa")
    edge_case_rows = [
        (1, None),
        (2, ""),
        (3, "12 ?! 😀"),
        (4, long_mixed_text),
        duplicate_row,
        duplicate_row,
        (None, "karito"),
    ]
    rows = tagger.tag(
        add_conflicting_columns(documents(spark, edge_case_rows), "score", "lang_pred")
    ).collect()
    assert [row.lang_pred for row in rows] == [
        "und",
        "und",
        "und",
        "bb",
        "cc",
        "cc",
        "aa",
    ]
    assert [row.score for row in rows[:4]] == [
        0,
        0,
        0,
        pytest.approx(30 / 32, abs=0.01),
    ]
    assert_conflicting_columns_preserved(rows)


def test_filter_drops_mixed_language_and_non_alphabetic_texts(spark, tagger):
    docs_df = create_documents_from_texts(
        spark, [MIXED_LANGUAGE_TEXT, None, "...", generate_text(907, 12, "bb")]
    )
    assert filter_by_language_score(docs_df, tagger).collect() == docs_df.collect()[3:]


def test_handles_empty_training_set_and_empty_input(spark):
    untrained_tagger = LanguageTagger.fit(create_documents_from_texts(spark, []))
    assert (
        untrained_tagger.tag(create_documents_from_texts(spark, ["some words"]))
        .first()
        .lang_pred
        == "und"
    )
    assert untrained_tagger.tag(create_documents_from_texts(spark, [])).collect() == []


def test_held_out_accuracy_on_sample_corpus(spark, corpus):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(corpus, "documents")
    }
    rows = language_predictions(spark, corpus).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in true_labels
    }
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.95
    )
    assert all(0 <= row.score <= 1 for row in rows)
