import random
import re
from collections import Counter

import pytest

from buspulse.llm.quality import (
    BASE_POLICY,
    RULES,
    STANDARD_POLICY,
    STRICT_POLICY,
    QualityPolicy,
    compute_rule_ablations,
    apply_policy,
    quality_verdicts,
    with_quality_metrics,
)
from buspulse.sources.folders import materialize
from tests.comparing import read_table_rows
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    create_documents_from_texts,
    generate_text,
    add_conflicting_columns,
)

CLEAN_TEXT = generate_text(1, 80) + "."
# Maps each rule name to a text that fails that rule.
LOW_QUALITY_TEXTS = {
    "few_words": "too few words.",
    "repeated_passages": f"{CLEAN_TEXT} {CLEAN_TEXT}",
    "short_words": " ".join("abcdefghijklmnop"),
    "long_words": " ".join(word * 9 for word in CLEAN_TEXT.split()),
    "symbols": CLEAN_TEXT.replace(" ", "# "),
    "repeated_lines": CLEAN_TEXT + "\nmenu." * 3,
    "few_letters": " ".join(str(number) for number in range(1_000, 1_060)),
    "shouting": CLEAN_TEXT.upper(),
    "bullet_list": "\n".join(f"- {generate_text(seed, 9)}." for seed in range(9)),
    "teasers": "\n".join(f"{generate_text(seed, 9)}...\r" for seed in range(9)),
    "broken_encoding": CLEAN_TEXT.replace("k", "�"),
    "brief": generate_text(2, 20) + ".",
    "unfinished_lines": CLEAN_TEXT[:-1],
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "a a a a a",
    "a a a a a a",
    "😀\xa0x\x1cy\n \n \nz\nz\nz ",
    generate_text(3, 60_000),
]
REPETITIVE_TEXTS = [
    " ".join(random.Random(length).choices("abc", k=length)) for length in range(60)
]


def compute_expected_metrics(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = sum(text.count(symbol) for symbol in "#*$%&|<>")
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def extract_metrics(row) -> tuple:
    return (
        row.n_words,
        row.word_chars,
        row.n_symbols,
        row.n_dup_lines,
        row.n_repeat_words,
    )


@pytest.fixture(scope="module")
def ledger(spark):
    rows = [
        *enumerate(
            [
                CLEAN_TEXT,
                *LOW_QUALITY_TEXTS.values(),
                *EDGE_CASE_TEXTS,
                *REPETITIVE_TEXTS,
            ]
        ),
        (0, CLEAN_TEXT),
        (None, CLEAN_TEXT),
    ]
    return materialize(
        with_quality_metrics(
            add_conflicting_columns(
                documents(spark, rows), "n_words", "failure_bits", "kept"
            )
        )
    )


def test_metrics_match_brute_force_on_edge_case_rows(ledger):
    rows = ledger.collect()
    assert len(rows) == 3 + len(LOW_QUALITY_TEXTS) + len(EDGE_CASE_TEXTS) + len(
        REPETITIVE_TEXTS
    )
    assert_conflicting_columns_preserved(rows)
    assert [extract_metrics(row) for row in rows] == [
        compute_expected_metrics(row.text) for row in rows
    ]


def test_each_rule_flags_its_low_quality_text(ledger):
    failed_rules_by_text = {
        row.text: row.failed_rules
        for row in apply_policy(ledger, STRICT_POLICY).collect()
    }
    assert list(LOW_QUALITY_TEXTS) == list(RULES)
    assert failed_rules_by_text[CLEAN_TEXT] == [] and failed_rules_by_text[None] == [
        "few_words",
        "brief",
    ]
    assert all(
        rule in failed_rules_by_text[text] for rule, text in LOW_QUALITY_TEXTS.items()
    )


def test_stricter_policies_keep_fewer_documents_using_only_failure_bits(ledger):
    failure_bits_df = ledger.select("doc_id", "failure_bits")
    base_ids, standard_ids, strict_ids = (
        {
            row.doc_id
            for row in apply_policy(failure_bits_df, policy).filter("kept").collect()
        }
        for policy in (BASE_POLICY, STANDARD_POLICY, STRICT_POLICY)
    )
    assert {0, None} == strict_ids < standard_ids < base_ids
    with pytest.raises(ValueError, match="unknown rules"):
        QualityPolicy(9, ("no_such_rule",))


def test_ablations_match_toggling_each_rule(ledger):
    metric_rows = ledger.select("failure_bits", "n_words").collect()
    for row in compute_rule_ablations(ledger).collect():
        rule_mask = 1 << row.bit
        affected_word_counts = [
            n_words
            for failure_bits, n_words in metric_rows
            if failure_bits & (STANDARD_POLICY.mask | rule_mask) == rule_mask
        ]
        assert (row.decided_docs, row.decided_words) == (
            len(affected_word_counts),
            sum(affected_word_counts),
        )
        assert row.failed_docs == sum(
            1 for failure_bits, _ in metric_rows if failure_bits & rule_mask
        )
        if row.rule == "few_words":
            assert row.implied_bits == QualityPolicy(0, ("brief",)).mask


def test_handles_empty_input(spark):
    assert (
        compute_rule_ablations(
            with_quality_metrics(create_documents_from_texts(spark, []))
        ).collect()
        == []
    )


def test_quality_verdicts_on_sample_corpus(spark, corpus):
    texts = {row["doc_id"]: row["text"] for row in read_table_rows(corpus, "documents")}
    rows_by_id = {row.doc_id: row for row in quality_verdicts(spark, corpus).collect()}
    assert rows_by_id.keys() == texts.keys()
    for row in rows_by_id.values():
        assert extract_metrics(row) == compute_expected_metrics(texts[row.doc_id])
        assert row.base_failed == (
            row.n_words < 10 or 100 * row.n_repeat_words > 20 * row.n_words
        )
        assert not (row.base_failed and row.kept)
    labels = read_table_rows(corpus, "labels")
    assert sum(
        rows_by_id[label["doc_id"]].kept == label["quality"] for label in labels
    ) > 0.9 * len(labels)
