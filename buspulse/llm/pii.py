"""Replace PII with surrogates that are unique and consistent across a corpus."""

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    inline,
    length,
    lit,
    map_from_entries,
    row_number,
    size,
    struct,
    substr,
    transform,
    try_element_at,
    xxhash64,
    zeroifnull,
    zip_with,
)

from buspulse.llm.corpus import (
    input_columns,
    pack_inputs,
    read_documents,
    text_or_empty,
    unpack_inputs,
)
from buspulse.llm.entities import extract_mentions
from buspulse.llm.expressions import let, named_struct, prefix_sums
from buspulse.llm.surrogates import SurrogateGenerator, apply_mention_format
from buspulse.operators.rows import with_optimizer_barrier, alias_columns
from buspulse.sources.folders import Location, materialize, create_work_folder

KEY_ENV_VAR = "BUSPULSE_SURROGATE_KEY"
# For demos only: anyone can reproduce this key's surrogates. Set the environment variable for text that will be shared.
_DEMO_KEY = "trial key"
_MAX_ATTEMPTS = 64


def get_surrogate_key() -> str:
    return os.environ.get(KEY_ENV_VAR, _DEMO_KEY)


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """Replace PII in ``text``, and add ``replacements`` with the ``kind``, ``start`` and ``end`` of each surrogate.

    Covers email and IPv4 addresses, phone, card, account and social security numbers, names and credential
    assignments. All mentions of an entity map to the same surrogate, regardless of format or document. Surrogates
    are unique per entity and never equal a real value elsewhere in the corpus. The exception is given names, which
    are permuted among themselves.

    Texts are scanned in full. Texts without PII, including null and empty ones, are unchanged. Duplicate rows are
    rewritten identically, and ``doc_id`` may be null or non-unique. If two entities collide on a surrogate, the one
    with the smaller canonical value keeps it. Empty input yields empty output, and an existing ``replacements``
    column is overwritten.
    """
    generator = SurrogateGenerator(key)
    rows = pack_inputs(docs, text=col("text"), doc_key=xxhash64("doc_id", "text"))
    mentions = extract_mentions(text_or_empty())
    with create_work_folder(docs.sparkSession).scratch() as scratch:
        doc_entities = rows.select("doc_key", inline(mentions)).select(
            "doc_key", "kind", "canonical"
        )
        retries = materialize(
            _get_retries_by_document(
                materialize(doc_entities.distinct(), scratch), generator, scratch
            )
        )

    def replace_mention(mention: Column) -> Column:
        attempt = zeroifnull(
            try_element_at(
                "redraws", generator.entity_id(mention.kind, mention.canonical)
            )
        )
        raw_surrogate = let(
            attempt,
            lambda attempt_no: generator.draw(
                mention.kind, mention.canonical, attempt_no
            ),
        )
        return mention.withField(
            "value",
            let(
                raw_surrogate,
                lambda surrogate: apply_mention_format(mention, surrogate),
            ),
        )

    def build_span(mention: Column, end: Column) -> Column:
        return named_struct(
            kind=mention.kind, start=end - length(mention.value), end=end
        )

    replaced_mentions = with_optimizer_barrier(
        transform(mentions, replace_mention)
    ).alias("pieces")
    segments = transform("pieces", lambda mention: concat(mention.gap, mention.value))
    trailing_text = substr(
        "text", zeroifnull(try_element_at("pieces", lit(-1)).end) + 1
    )
    return unpack_inputs(
        rows.join(retries, "doc_key", "left").select(
            *input_columns(rows), "text", replaced_mentions
        ),
        text=concat(array_join(segments, ""), trailing_text),
        replacements=zip_with(
            "pieces",
            prefix_sums(transform(segments, lambda segment: length(segment))),
            build_span,
        ),
    )


def surrogate_texts(spark: SparkSession, tables_path: str) -> DataFrame:
    """Return each pseudonymized text with its replacement count and its spans formatted as ``kind:start:end``."""
    pseudonymized = pseudonymize(
        read_documents(spark, tables_path).select("doc_id", "text"), get_surrogate_key()
    )
    spans = transform(
        "replacements", lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    summary_cols = alias_columns(
        n_replaced=size("replacements").cast("bigint"), spans=array_join(spans, ",")
    )
    return pseudonymized.select("doc_id", "text", *summary_cols)


def _get_retries_by_document(
    doc_entities: DataFrame, generator: SurrogateGenerator, scratch: Location
) -> DataFrame:
    """Map entity id to successful attempt, for the few documents with an entity whose first surrogate collided."""
    entities = (
        doc_entities.filter("kind != 'given_name'")
        .select("kind", "canonical")
        .distinct()
    )
    retried_entities = _resolve_collisions(entities, generator, scratch).filter(
        "attempt > 0"
    )
    entry = struct(generator.entity_id(col("kind"), col("canonical")), "attempt")
    by_document = doc_entities.join(retried_entities, ["kind", "canonical"]).groupBy(
        "doc_key"
    )
    return by_document.agg(map_from_entries(collect_list(entry)).alias("redraws"))


def _resolve_collisions(
    entities: DataFrame, generator: SurrogateGenerator, scratch: Location
) -> DataFrame:
    """Return each entity's first ``attempt`` whose ``value`` is unused. Real values are reserved as attempt -1."""
    assigned = entities.withColumns({"attempt": lit(-1), "value": col("canonical")})
    surrogate = generator.draw(col("kind"), col("canonical"), col("attempt"))
    is_winner = (
        row_number().over(
            Window.partitionBy("kind", "value").orderBy("attempt", "canonical")
        )
        == 1
    )
    for attempt in range(_MAX_ATTEMPTS):
        candidates = (
            entities.withColumn("attempt", lit(attempt))
            .withColumn("value", surrogate)
            .unionByName(assigned)
        )
        results = materialize(
            candidates.withColumn("wins", is_winner).filter(col("attempt") == attempt),
            scratch,
        )
        assigned = assigned.unionByName(results.filter("wins").drop("wins"))
        entities = results.filter("not wins").select("kind", "canonical")
        if entities.isEmpty():
            return assigned
    raise RuntimeError(
        f"no free surrogate after {_MAX_ATTEMPTS} draws: the corpus holds most values of some format"
    )
