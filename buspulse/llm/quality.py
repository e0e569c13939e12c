"""Rule-based quality filtering. Metrics are computed once; policies and ablations reuse the failure bitmask."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bit_and,
    bitwise_not,
    col,
    concat_ws,
    count,
    expr,
    get,
    getbit,
    greatest,
    inline,
    least,
    length,
    lit,
    posexplode,
    regexp_count,
    regexp_replace,
    right,
    rtrim,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from buspulse.llm.corpus import (
    input_columns,
    pack_inputs,
    read_documents,
    text_or_empty,
    unpack_inputs,
)
from buspulse.llm.expressions import (
    WORD_PATTERN,
    let,
    map_adjacent_pairs,
    named_struct,
    total,
    words,
)
from buspulse.operators.rows import with_optimizer_barrier, alias_columns

_WINDOW_WORDS = 5
_START_BITS = 31

# Failure condition of each rule. A rule's index is its bit in persisted ``failure_bits``, so append new rules at the end.
RULES = {
    "few_words": "n_words < 10",
    "repeated_passages": "100 * n_repeat_words > 20 * n_words",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 12 * n_words",
    "symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "few_letters": "100 * n_letters < 60 * word_chars",
    "shouting": "100 * n_capitals > 50 * n_letters",
    "bullet_list": "100 * n_bullet_lines > 90 * n_lines",
    "teasers": "100 * n_ellipsis_lines > 30 * n_lines",
    "broken_encoding": "100 * n_broken_chars > word_chars",
    "brief": "n_words < 50",
    "unfinished_lines": "100 * n_finished_lines < 50 * n_lines",
}


@dataclass(frozen=True)
class QualityPolicy:
    """The rules that a document must pass. Published versions must not be modified."""

    version: int
    rules: tuple[str, ...]

    def __post_init__(self) -> None:
        if unknown := set(self.rules) - RULES.keys():
            raise ValueError(f"unknown rules: {sorted(unknown)}")

    @property
    def mask(self) -> int:
        return sum(1 << bit for bit, rule in enumerate(RULES) if rule in self.rules)

    def failures(self) -> Column:
        """Return ``failure_bits`` masked to this policy's rules."""
        return col("failure_bits").bitwiseAND(self.mask)


BASE_POLICY = QualityPolicy(1, ("few_words", "repeated_passages"))
STANDARD_POLICY = QualityPolicy(
    2,
    BASE_POLICY.rules
    + ("short_words", "long_words", "symbols", "repeated_lines", "few_letters")
    + ("shouting", "bullet_list", "teasers", "broken_encoding"),
)
STRICT_POLICY = QualityPolicy(3, STANDARD_POLICY.rules + ("brief", "unfinished_lines"))


def with_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add quality metrics computed over each full text, and a ``failure_bits`` mask with one bit per rule in ``RULES``.

    Each row is processed independently without a shuffle, in O(n log n) for n words, so duplicate rows get
    identical metrics. Null and empty texts score 0 on every metric and fail ``few_words``. Only ``text`` is read.
    Empty input yields empty output. Output columns overwrite input columns of the same name.
    """
    lines = F.filter(split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    tokenized = (
        pack_inputs(docs, text=text_or_empty())
        .select("*", inline(array(named_struct(words=words(col("text")), lines=lines))))
        .select(
            "*", with_optimizer_barrier(_window_hashes(col("words"))).alias("marks")
        )
    )
    metrics = _quality_metrics(*map(col, ("text", "words", "lines", "marks")))
    metrics_df = tokenized.select(
        *input_columns(tokenized),
        *[metric.cast("bigint").alias(name) for name, metric in metrics.items()],
    )
    failure_bits = sum(
        shiftleft(expr(condition).cast("bigint"), bit)
        for bit, condition in enumerate(RULES.values())
    )
    return unpack_inputs(metrics_df, *metrics, failure_bits=failure_bits)


def apply_policy(
    metrics_df: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add the ``kept`` flag, the ``policy_version`` applied, and the names of the policy's ``failed_rules``."""
    failed_rules = [
        when(getbit(policy.failures(), lit(bit)) == 1, rule)
        for bit, rule in enumerate(RULES)
    ]
    return metrics_df.withColumns(
        {
            "kept": policy.failures() == 0,
            "policy_version": lit(policy.version),
            "failed_rules": array_compact(array(*failed_rules)),
        }
    )


def compute_rule_ablations(
    metrics_df: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return one row per rule with its failure count and the effect of toggling only that rule.

    ``decided_docs`` and ``decided_words`` count the documents, and their words, that fail this rule and no other
    rule in the policy. ``implied_bits`` is the bitmask of other rules that every document failing this rule also
    fails, or null if no document fails it. Empty input yields empty output.
    """
    counts_by_mask = metrics_df.groupBy("failure_bits").agg(
        *alias_columns(docs=count("*"), words=F.sum("n_words"))
    )
    rule_mask = expr("shiftleft(1L, bit)")
    fails_rule = col("failure_bits").bitwiseAND(rule_mask) != 0
    is_only_failure = fails_rule & (
        policy.failures().bitwiseAND(bitwise_not(rule_mask)) == 0
    )
    aggregations = alias_columns(
        failed_docs=F.sum(when(fails_rule, col("docs")).otherwise(0)),
        decided_docs=F.sum(when(is_only_failure, col("docs")).otherwise(0)),
        decided_words=F.sum(when(is_only_failure, col("words")).otherwise(0)),
        implied_bits=bit_and(
            when(fails_rule, col("failure_bits").bitwiseXOR(rule_mask))
        ),
    )
    by_rule = counts_by_mask.select(
        "*", posexplode(lit(list(RULES))).alias("bit", "rule")
    )
    return by_rule.groupBy(
        "bit", "rule", col("rule").isin(*policy.rules).alias("in_policy")
    ).agg(*aggregations)


def quality_verdicts(spark: SparkSession, tables_path: str) -> DataFrame:
    """Return each document's main metrics, whether it fails the base policy, and the standard policy's result."""
    evaluated = apply_policy(
        with_quality_metrics(
            read_documents(spark, tables_path).select("doc_id", "text")
        )
    )
    return evaluated.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        (BASE_POLICY.failures() != 0).alias("base_failed"),
        *("kept", "failure_bits", "policy_version"),
    )


def _quality_metrics(
    text: Column, text_words: Column, lines: Column, window_hashes: Column
) -> dict[str, Column]:
    def count_chars(character_class: str) -> Column:
        return regexp_count(text, lit(character_class))

    def count_lines_matching(pattern: str) -> Column:
        return size(F.filter(lines, lambda line: line.rlike(pattern)))

    def count_lines_ending_with(pattern: str) -> Column:
        return size(
            F.filter(
                lines,
                lambda line: right(rtrim(line, lit(" \t\r")), lit(3)).rlike(pattern),
            )
        )

    return {
        "n_words": size(text_words),
        "word_chars": length(concat_ws("", text_words)),
        "n_symbols": count_chars("[#*$%&|<>]"),
        "n_letters": length(regexp_replace(text, r"[^\p{L}\p{M}]+", "")),
        "n_capitals": count_chars(r"\p{Lu}"),
        "n_broken_chars": count_chars(r"[\x00-\x08\x{FFFD}]"),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_bullet_lines": count_lines_matching(r"^\s*[-*•‣◦]\s"),
        "n_ellipsis_lines": count_lines_ending_with(r"(\.\.\.|…)$"),
        "n_finished_lines": count_lines_ending_with("[.!?\"'”»。！？]$"),
        "n_repeat_words": _count_words_in_repeated_windows(text_words, window_hashes),
    }


def _window_hashes(text_words: Column) -> Column:
    """Return a sorted array with one long per word window: its hash in the high bits, its start in the low bits."""

    def hash_window(start: Column) -> Column:
        return shiftleft(
            xxhash64(F.slice(text_words, start, _WINDOW_WORDS)), _START_BITS
        ).bitwiseOR(start)

    last_start = greatest(size(text_words) - _WINDOW_WORDS + 1, lit(1))
    return sort_array(transform(sequence(lit(1), last_start), hash_window))


def _count_words_in_repeated_windows(
    text_words: Column, window_hashes: Column
) -> Column:
    """Count the words covered by repeated windows. Only the few windows with matching hashes are compared exactly."""

    def get_window(packed_hash: Column) -> Column:
        start = packed_hash.bitwiseAND(2**_START_BITS - 1).cast("int")
        return named_struct(
            words=concat_ws(" ", F.slice(text_words, start, _WINDOW_WORDS)), start=start
        )

    def count_covered_words(starts: Column) -> Column:
        increments = map_adjacent_pairs(
            starts,
            lambda start, next_start: least(next_start - start, lit(_WINDOW_WORDS)),
        )
        return when(size(starts) > 0, total(increments) + _WINDOW_WORDS).otherwise(0)

    candidates = _keep_adjacent_duplicates(
        window_hashes, lambda packed_hash: shiftright(packed_hash, _START_BITS)
    )
    repeated = _keep_adjacent_duplicates(
        sort_array(transform(candidates, get_window)), lambda window: window.words
    )
    return let(sort_array(repeated.start), count_covered_words)


def _keep_adjacent_duplicates(
    sorted_array: Column, key: Callable[[Column], Column]
) -> Column:
    def has_adjacent_duplicate(values: Column, value: Column, index: Column) -> Column:
        return (key(value) == key(get(values, index - 1))) | (
            key(value) == key(get(values, index + 1))
        )

    return let(
        sorted_array,
        lambda values: F.filter(
            values, lambda value, index: has_adjacent_duplicate(values, value, index)
        ),
    )
