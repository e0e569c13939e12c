import base64
import hashlib
import random
import tracemalloc

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from buspulse.llm.bpe import SPLIT_PATTERN, Tokenizer, _Encoder, token_round_trip
from buspulse.llm.vocabulary import PrefixTable, Vocabulary
from tests.comparing import read_table_rows
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    create_documents_from_texts,
    generate_text,
    add_conflicting_columns,
)


@pytest.fixture(scope="module")
def tokenizer(spark):
    return Tokenizer.load(spark)


@pytest.fixture(scope="module")
def greedy(tokenizer):
    """Return a reference encode function that applies greedy BPE merges using tiktoken."""
    ranks = {token: rank for rank, token in enumerate(tokenizer.vocabulary.tokens)}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@settings(deadline=None, database=None, max_examples=300)
@given(
    word=st.text("aaaehlnst", min_size=1, max_size=40)
    | st.text("оаéü漢字の", min_size=1, max_size=12)
)
def test_last_token_of_each_prefix_matches_greedy_bpe(tokenizer, greedy, word):
    last_tokens = PrefixTable(tokenizer.vocabulary).last_tokens(word.encode())
    for length in range(1, len(word) + 1):
        assert last_tokens[len(word[:length].encode())] == greedy(word[:length])[-1]


def test_cache_eviction_does_not_change_encoding(tokenizer, greedy, monkeypatch):
    monkeypatch.setattr("buspulse.llm.vocabulary._REMEMBERED_STEPS", 7)
    piece = generate_text(0, 200).replace(" ", "")
    assert PrefixTable(tokenizer.vocabulary).encode(piece.encode()) == greedy(piece)


def generate_random_words(alphabet: str, num_words: int, max_length: int) -> str:
    rng = random.Random(0)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(1, max_length)))
        for _ in range(num_words)
    )


@pytest.mark.parametrize("letters", ["aaaehlnst", "ab", "оаéü漢字の", "=-.*😀", "0012"])
def test_batch_encoding_matches_greedy_bpe(tokenizer, greedy, letters):
    texts = [
        "",
        generate_random_words(letters, 3_000, 12),
        "",
        generate_random_words(letters, 600, 90),
        letters * 300,
        "",
    ]
    assert [
        ids.tolist() for ids in _Encoder(tokenizer.vocabulary).encode(texts)
    ] == list(map(greedy, texts))


def test_unseen_words_skip_per_byte_python_loop_and_are_not_cached(
    tokenizer, monkeypatch
):
    encoder = _Encoder(tokenizer.vocabulary)
    texts = [generate_random_words("aehilnorstué", 20_000, 12)]
    encoder.encode(["warm"])
    monkeypatch.delattr(PrefixTable, "last_tokens")
    tracemalloc.start()
    try:
        encoder.encode(texts)
        retained_bytes, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert retained_bytes < 2**19


@pytest.mark.parametrize("at_once", [False, True], ids=["two_steps", "round_trip"])
def test_edge_case_rows_match_greedy_bpe_and_decode_losslessly(
    spark, tokenizer, greedy, at_once
):
    texts = [
        None,
        "",
        " ",
        "it's  they'll\r\n\n\t x\x1c\xa0\x00",
        "<|endoftext|> 😀 ２３ 漢字",
        "a" * 20_001,
        "=" * 999,
    ]
    rows = [
        *enumerate([*texts, generate_text(0, 400) * 500 + "  \n"]),
        (3, texts[3]),
        (None, "no id"),
    ]
    docs_df = add_conflicting_columns(documents(spark, rows), "token_ids", "decoded")
    result_rows = (
        tokenizer.round_trip(docs_df)
        if at_once
        else tokenizer.decode(tokenizer.encode(docs_df))
    ).collect()
    assert len(result_rows) == len(rows)
    assert_conflicting_columns_preserved(result_rows)
    for row in result_rows:
        assert (
            row.token_ids == greedy(row.text or "")
            and row.decoded == (row.text or "").encode()
        )


def test_invalid_token_ids_decode_to_null(spark, tokenizer):
    token_ids_df = spark.createDataFrame(
        [(None,), ([1, None],), ([-1],), ([10**6],), ([],)], "token_ids array<int>"
    )
    assert [
        row.decoded for row in tokenizer.decode(token_ids_df.coalesce(1)).collect()
    ] == [None, None, None, None, b""]


def test_incremental_edits_and_appends_match_full_reencoding(spark, tokenizer, greedy):
    rng = random.Random(0)

    def generate_fragment(max_parts: int) -> str:
        return "".join(
            rng.choices(
                ["th", "e", " ", " ", "\n", "'", "s", "é", "1", "."],
                k=rng.randint(0, max_parts),
            )
        )

    edits = [
        (
            generate_fragment(20),
            *sorted(rng.choices(range(24), k=2)),
            generate_fragment(3),
        )
        for _ in range(2_000)
    ]
    expected = [
        text[:start] + replacement + text[end:]
        for text, start, end, replacement in edits
    ]
    edits += [
        ("to be", None, None, "ar"),
        (None, 0, 0, "new"),
        ("a b c", -4, 2, None),
        ("ac", 1, None, "b"),
    ]
    expected += ["to bear", "new", "b c", "abc"]
    docs_df = spark.createDataFrame(
        edits, "text string, start int, end int, new string"
    ).coalesce(1)
    edited_df = tokenizer.edit(
        tokenizer.encode(docs_df), col("start"), col("end"), col("new")
    )
    assert [row.token_ids for row in edited_df.collect()] == [
        greedy(text) for text in expected
    ]


def test_rejects_vocabulary_with_invalid_merge_ranks():
    tokens = [*(bytes([byte]) for byte in range(256)), b"abc", b"ab"]
    with pytest.raises(ValueError, match="lower rank"):
        Vocabulary.parse(
            "\n".join(
                f"{base64.b64encode(token).decode()} {rank}"
                for rank, token in enumerate(tokens)
            )
        )


def test_handles_empty_input(spark, tokenizer):
    assert (
        tokenizer.decode(
            tokenizer.encode(create_documents_from_texts(spark, []))
        ).collect()
        == []
    )


def test_token_round_trip_on_sample_corpus(spark, corpus, greedy):
    def build_expected_row(doc: dict) -> tuple:
        ids = np.array(greedy(doc["text"]), "<u4")
        return (
            doc["doc_id"],
            len(ids),
            *(hashlib.sha256(data).hexdigest() for data in (ids, doc["text"].encode())),
        )

    assert sorted(token_round_trip(spark, corpus).collect()) == sorted(
        map(build_expected_row, read_table_rows(corpus, "documents"))
    )
