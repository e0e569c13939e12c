"""From raw documents to token ids: identify languages, drop near duplicates, replace personal data, mix, encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the tables directory. Its output is materialized
as Parquet and read back by the next stage, so losing an executor recomputes at most part of one stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from buspulse.llm.bpe import Tokenizer
from buspulse.llm.corpus import read_documents
from buspulse.llm.language import LanguageTagger, is_held_out, filter_by_language_score
from buspulse.llm.mixing import assign_round_robin_weights, fair_mix
from buspulse.llm.near_duplicates import drop_near_duplicates
from buspulse.llm.pii import get_surrogate_key, pseudonymize
from buspulse.session import cluster_session
from buspulse.sources.folders import materialize

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written mostly in one trained language, dropping null, empty and letterless texts.

    A null ``lang`` only excludes a row from training. If no language is trained, all texts with a letter are kept.
    Like every stage, this does not truncate long texts, drops extra columns, and returns no rows for empty input.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    return filter_by_language_score(
        docs, LanguageTagger.fit(docs.filter(~is_held_out()))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts that share 80% of their five-word shingles. Rows with no words or no id are kept."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values, keeping every row and recomputing ``n_chars`` for modified texts."""
    pseudonymized_df = pseudonymize(docs.select(DOCUMENT_COLUMNS), get_surrogate_key())
    n_chars = when(size("replacements") > 0, length("text")).otherwise(col("n_chars"))
    return pseudonymized_df.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and interleave the sources, using the input word count as the budget.

    A document appears at most three times, and documents with no words are dropped.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    return (
        fair_mix(docs, assign_round_robin_weights(docs))
        .sequence()
        .orderBy("position")
        .select(DOCUMENT_COLUMNS)
    )


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``token_ids``, token count and round-trip check result. A null text has no tokens."""
    encoded_df = Tokenizer.load(spark).round_trip(docs.select(DOCUMENT_COLUMNS))
    return encoded_df.selectExpr(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        "cast(size(token_ids) as bigint) as n_tokens",
        "decoded = cast(coalesce(text, '') as binary) as round_trips",
    )


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", remove_near_duplicates),
    ("pii", replace_personal_data),
    ("mixing", mix_sources),
    ("bpe", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--tables", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument("--output", required=True, help="new folder for the token ids")
    args = parser.parse_args()
    run(cluster_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
