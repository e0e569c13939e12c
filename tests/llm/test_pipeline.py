from collections import Counter

import pytest

import corpus_pipeline
from buspulse.llm.bpe import Tokenizer
from buspulse.sources.folders import materialize
from tests.llm.corpora import documents, generate_text, add_conflicting_columns

# This address is synthetic test data.
EMAIL_ADDRESS = "nobody@mail.example.org"


def test_applies_each_stage_to_edge_case_rows(spark):
    clean_rows = [
        (doc_id, generate_text(doc_id, 50, lang), lang, lang[0])
        for doc_id, lang in enumerate(["aa", "bb"] * 20)
    ]
    rejected_rows = [
        (50, None),
        (51, ""),
        (52, "1 2 3"),
        (53, generate_text(53, 30, "aa") + " " + generate_text(53, 30, "bb")),
    ]
    duplicate_rows = [
        clean_rows[0],
        (60, clean_rows[1][1]),
        (61, clean_rows[2][1] + " ka"),
    ]
    edge_case_rows = [
        (None, generate_text(70, 20)),
        (71, f"{generate_text(71, 20)} {EMAIL_ADDRESS}"),
        (72, generate_text(72, 20_000), "aa", "a"),
    ]
    docs_df, results = (
        add_conflicting_columns(
            documents(
                spark, clean_rows + rejected_rows + duplicate_rows + edge_case_rows
            )
        ),
        {},
    )
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, ""))
        results[name] = docs_df.collect()
        assert name == "bpe" or docs_df.columns == corpus_pipeline.DOCUMENT_COLUMNS
    id_counts = {
        name: Counter(row.doc_id for row in rows) for name, rows in results.items()
    }

    assert id_counts["language_id"] == Counter(
        row[0] for row in clean_rows + duplicate_rows + edge_case_rows
    )
    assert (
        id_counts["near_dedup"]
        == id_counts["pii"]
        == Counter(row[0] for row in clean_rows + edge_case_rows)
    )
    assert [row.doc_id for row in set(results["pii"]) - set(results["near_dedup"])] == [
        71
    ]
    assert (
        max(id_counts["mixing"].values()) == 3
        and id_counts["mixing"] == id_counts["bpe"]
    )
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids) for row in results["bpe"]
    )
    decoded_texts = [
        row.decoded.decode()
        for row in Tokenizer.load(spark).decode(docs_df.filter("doc_id = 71")).collect()
    ]
    assert decoded_texts and all(
        "@" in text and EMAIL_ADDRESS not in text for text in decoded_texts
    )


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", [3, 3, 4, 5, None]),
        ("near_dedup", [0, 1, 2, 3, 5, None, None]),
        ("pii", [0, 1, 2, 3, 3, 4, 5, None, None]),
        ("mixing", [3, 3, 4, 5, None]),
        ("bpe", [0, 1, 2, 3, 3, 4, 5, None, None]),
    ],
)
def test_each_stage_handles_uncleaned_input_independently(spark, name, kept):
    blank_rows = [(0, None), (1, ""), (2, " \n"), (None, None)]
    duplicate_rows = [(doc_id, generate_text(3, 30), "aa") for doc_id in (3, 3, 4)]
    docs_df = add_conflicting_columns(
        documents(
            spark,
            [
                *blank_rows,
                *duplicate_rows,
                (5, generate_text(5, 20_000), "aa"),
                (None, generate_text(6, 30)),
            ],
        )
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, "")
    assert Counter(row.doc_id for row in result_df.collect()) == Counter(kept)


def test_language_id_keeps_valid_texts_in_unlabelled_corpus(spark):
    docs_df = documents(
        spark,
        [
            (1, generate_text(1, 30)),
            (2, generate_text(2, 30, "cc")),
            (3, "1 2 3"),
            (4, None),
        ],
    )
    assert sorted(
        row.doc_id
        for row in corpus_pipeline.identify_languages(spark, docs_df, "").collect()
    ) == [1, 2]


def test_handles_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
