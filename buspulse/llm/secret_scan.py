"""Secret detection in text, using known regex patterns and statistical randomness tests on tokens."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    explode,
    floor,
    inline,
    least,
    length,
    lit,
    log2,
    regexp_extract,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    transform,
    try_element_at,
    when,
)

from buspulse.functions.lookup import json_literal
from buspulse.llm.corpus import (
    pack_inputs,
    read_documents,
    text_or_empty,
    unpack_inputs,
)
from buspulse.llm.expressions import let, matches, named_struct
from buspulse.llm.randomness import combined_p_value, detect_encoding, p_values
from buspulse.operators.rows import alias_columns

# Maps each kind to (regex, capture group holding the secret, minimum length of that group).
SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": ("[0-9a-f]{16,}", 0, 16),
}
RANDOM_KIND = "random"

_TOKEN_PATTERN = "[A-Za-z0-9+/_-]{16,}"
# Without a digit, the tests need this many characters to distinguish a token from a long word or identifier.
_MIN_LENGTH_WITHOUT_DIGIT = 32
# P-values are binned on a logarithmic grid, which bounds the histogram size regardless of corpus size.
_STEPS_PER_HALVING = 4
_MAX_GRID_STEP = 240


def with_secrets(docs: DataFrame, false_discovery_rate: float = 0.01) -> DataFrame:
    """Add ``secrets``: the ``kind``, ``start`` and exclusive ``end`` (in code points) of each match, sorted by start.

    The kinds are the keys of ``SECRET_PATTERNS`` followed by ``random``. Matches of different kinds may overlap,
    and ties are broken in that order. Every long token is tested for randomness in its encoding, and is flagged
    as a secret unless the tests reject randomness. Statistical power grows with length, so the Benjamini-Hochberg
    procedure is applied separately per encoding and power-of-two length bucket, over the distinct tokens of the
    whole corpus. At most ``false_discovery_rate`` of the rejected tokens are expected to actually be random.

    Texts are scanned in full and never shuffled. Null and empty texts have no secrets, duplicate rows get the
    same result, and no other column is read. Empty input yields empty output. An existing ``secrets`` column is
    overwritten.
    """
    text = col("text")
    cutoffs = json_literal(
        compute_fdr_cutoffs(docs, false_discovery_rate), "map<string,int>"
    )

    def find_matches(pattern: str, group: int, min_length: int) -> Column:
        return F.filter(
            matches(text, pattern),
            lambda match: length(regexp_extract(match.value, pattern, group))
            >= min_length,
        )

    def is_random(match: Column) -> Column:
        return let(
            _score_token(match.value),
            lambda score: score.step
            < coalesce(try_element_at(cutoffs, score.stratum), lit(_MAX_GRID_STEP + 1)),
        )

    def to_spans(hits: Column, kind: str, rank: int) -> Column:
        return transform(
            hits,
            lambda hit: named_struct(
                start=hit.start, rank=lit(rank), end=hit.end, kind=lit(kind)
            ),
        )

    hits_by_kind = {kind: find_matches(*spec) for kind, spec in SECRET_PATTERNS.items()}
    hits_by_kind[RANDOM_KIND] = F.filter(matches(text, _TOKEN_PATTERN), is_random)
    spans = sort_array(
        concat(
            *[
                to_spans(hits, kind, rank)
                for rank, (kind, hits) in enumerate(hits_by_kind.items())
            ]
        )
    )
    secrets = transform(
        spans, lambda span: named_struct(kind=span.kind, start=span.start, end=span.end)
    )
    return unpack_inputs(pack_inputs(docs, text=text_or_empty()), secrets=secrets)


def compute_fdr_cutoffs(docs: DataFrame, false_discovery_rate: float) -> dict[str, int]:
    """Return the lowest significant p-value grid step for each stratum that has one (at most 8 x 27 strata)."""
    if not 0 < false_discovery_rate < 1:
        raise ValueError(
            f"false_discovery_rate must lie between 0 and 1, got {false_discovery_rate}"
        )
    tokens = docs.select(
        explode(regexp_extract_all(text_or_empty(), lit(_TOKEN_PATTERN), 0)).alias(
            "token"
        )
    )
    scores = (
        tokens.filter(_is_testable(col("token")))
        .distinct()
        .select(inline(array(_score_token(col("token")))))
    )
    histogram = scores.filter("step is not null").groupBy("stratum", "step").count()
    window = Window.partitionBy("stratum")
    cumulative_share = F.sum("count").over(window.orderBy(desc("step"))) / F.sum(
        "count"
    ).over(window)
    is_significant = (
        F.pow(lit(0.5), col("step") / _STEPS_PER_HALVING)
        <= false_discovery_rate * cumulative_share
    )
    return dict(
        histogram.withColumn("passes", is_significant)
        .filter("passes")
        .groupBy("stratum")
        .min("step")
        .collect()
    )


def secret_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's secret counts by kind, a digest of its known-pattern spans, and all of its spans."""
    secrets = col("secrets")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(secrets, lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_kind(kind: str) -> Column:
        return size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")

    summary = alias_columns(
        base_sha256=sha2(format_spans(filter_by_kind(*SECRET_PATTERNS)), 256),
        spans=format_spans(secrets),
    )
    scanned = with_secrets(read_documents(spark, tables).select("doc_id", "text"))
    return scanned.select(
        "doc_id", *map(count_kind, SECRET_PATTERNS), *summary, count_kind(RANDOM_KIND)
    )


def _is_testable(token: Column) -> Column:
    return token.rlike("[A-Za-z]") & (
        token.rlike("[0-9]") | (length(token) >= _MIN_LENGTH_WITHOUT_DIGIT)
    )


def _score_token(token: Column) -> Column:
    """Return a token's ``stratum`` and the grid ``step`` of its p-value, or null if it cannot be tested."""

    def compute_score(encoding: Column) -> Column:
        neg_log2_p = -log2(combined_p_value(p_values(token, encoding)))
        step = least(floor(neg_log2_p * _STEPS_PER_HALVING), lit(_MAX_GRID_STEP)).cast(
            "int"
        )
        stratum = concat_ws(":", encoding, length(F.bin(length(token))))
        return when(encoding.isNotNull(), named_struct(stratum=stratum, step=step))

    return let(when(_is_testable(token), detect_encoding(token)), compute_score)
