import hashlib
import random
import re
import string

import numpy as np
import pytest
from pyspark.sql.functions import col

from buspulse.llm.randomness import combined_p_value, detect_encoding, p_values
from buspulse.llm.secret_scan import compute_fdr_cutoffs, secret_spans, with_secrets
from tests.comparing import read_table_rows
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    create_documents_from_texts,
    generate_text,
    add_conflicting_columns,
)

BASE62 = string.digits + string.ascii_letters


def generate_random_tokens(alphabet: str, length: int, count: int) -> list[str]:
    rng = random.Random(length)
    return ["".join(rng.choices(alphabet, k=length)) for _ in range(count)]


def find_expected_spans(text: str | None) -> list[tuple]:
    rules = [
        (
            "assign",
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            12,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


# All credentials in this file are fake test data.
RANDOM_TOKENS = (
    generate_random_tokens(BASE62, 40, 5)
    + generate_random_tokens(BASE62 + "+/", 64, 5)
    + generate_random_tokens(string.ascii_uppercase + "234567", 32, 5)
)
STRUCTURED_TOKENS = [
    "0" * 20 + "a" * 20,
    "0123456789abcdef" * 4,
    "a1" * 30,
    "internationalisationandlocalisationsettings",
    "usr/local/lib/python3/site-packages/some_module",
    "12345678901234567890123",
]
TEXTS = [
    None,
    "",
    '😀😀 PassWord\' :  "made.up-value_1" é AKIAMADEUP01234567 AKIASHORT',
    "token=token: abcdefghijklmno secret=elevenchars apikey=twelve_chars paſſword=abcdefghijklmno",
    "0123456789abcde 0123456789abcdef api_key=00112233445566778899aabb",
    generate_text(1, 50_000) + " feedfacecafebeef0" * 3_000,
    *(f"see {token}." for token in RANDOM_TOKENS + STRUCTURED_TOKENS),
]


@pytest.fixture(scope="module")
def scanned(spark):
    rows = [*enumerate(TEXTS), (2, TEXTS[2]), (None, TEXTS[4])]
    return with_secrets(
        add_conflicting_columns(documents(spark, rows), "secrets")
    ).collect()


def test_known_patterns_match_python_regex_on_edge_cases(scanned):
    assert len(scanned) == len(TEXTS) + 2
    assert_conflicting_columns_preserved(scanned)
    for row in scanned:
        assert [
            tuple(span) for span in row.secrets if span.kind != "random"
        ] == find_expected_spans(row.text)


def test_detects_random_tokens_and_ignores_structured_tokens(scanned):
    detected = {
        row.text[span.start : span.end]
        for row in scanned[6:]
        for span in row.secrets
        if span.kind == "random"
    }
    assert set(RANDOM_TOKENS) <= detected
    assert not detected & set(STRUCTURED_TOKENS)


def test_randomness_tests_detect_bias_and_are_calibrated_on_random_tokens(spark):
    biased_tokens = {
        "symbols": generate_random_tokens("07c", 64, 1)[0],
        "classes": generate_random_tokens("abcdef", 64, 1)[0],
        "runs": "78" * 32,
    }
    biased_tokens["serial"] = "0123456789abcdeffedcba9876543210" * 2
    tokens = [
        *biased_tokens.values(),
        *generate_random_tokens("0123456789abcdef", 32, 500),
        *generate_random_tokens(BASE62, 40, 500),
    ]
    tokens_df = create_documents_from_texts(spark, tokens).withColumn(
        "encoding", detect_encoding(col("text"))
    )
    tokens_df = tokens_df.withColumn("p", p_values(col("text"), col("encoding")))
    rows = tokens_df.withColumn("combined", combined_p_value(col("p"))).collect()
    assert all(row.p[test_name] < 1e-6 for row, test_name in zip(rows, biased_tokens))
    assert {row.encoding for row in rows} == {"hex", "base62"}
    combined = np.array([row.combined for row in rows[len(biased_tokens) :]])
    assert (combined < 0.01).mean() < 0.03 and 0.4 < (combined < 0.5).mean() < 0.6


def test_false_discovery_rate_is_controlled_per_token_length(spark):
    short_structured_tokens = [
        f"{'a' * (17 + extra_length)}1" for extra_length in range(10)
    ]
    cutoffs = compute_fdr_cutoffs(
        create_documents_from_texts(
            spark,
            short_structured_tokens
            + generate_random_tokens("0123456789abcdef", 64, 50),
        ),
        0.01,
    )
    assert list(cutoffs) == ["hex:5"]


def test_empty_input_returns_no_rows(spark):
    assert with_secrets(create_documents_from_texts(spark, [])).collect() == []


def test_secret_spans_match_python_regex_on_sample_data(spark, samples):
    corpus = str(samples / "sf0.01")
    texts = {row["doc_id"]: row["text"] for row in read_table_rows(corpus, "documents")}
    rows = secret_spans(spark, corpus).collect()
    assert len(rows) == len(texts) and any(row.n_random for row in rows)
    for row in rows:
        spans = find_expected_spans(texts[row.doc_id])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row.n_assign + row.n_access + row.n_hex == len(spans)
        assert bool(row.spans) == bool(spans)
