"""Word-level language identification with a conditional random field that handles code-switching."""

from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    crc32,
    desc,
    greatest,
    length,
    lit,
    pmod,
    row_number,
    size,
    substring,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from buspulse.functions.lookup import json_literal
from buspulse.llm.batches import map_texts
from buspulse.llm.corpus import pack_inputs, read_documents, unpack_inputs
from buspulse.llm.crf import ChainModel, Sequences
from buspulse.operators.rows import alias_columns
from buspulse.schemas import DOUBLE, INT, STRING, struct_of

UNDETERMINED = "und"

_SEGMENT_SCHEMA = struct_of(lang=STRING, first_word=INT, n_words=INT)
_PREDICTION_SCHEMA = struct_of(
    lang_pred=STRING, score=DOUBLE, segments=ArrayType(_SEGMENT_SCHEMA)
)
# Limit on what a task processes at once, measured as text bytes times the number of languages.
_WORKING_SET = 16 * 2**20

_SAMPLE_BUCKETS_PER_EXAMPLE = 2
_TRAINING_BATCHES = 60
_SEQUENCES_PER_BATCH = 128
_SPANS_PER_SEQUENCE = 3
_MAX_SPAN_WORDS = 24
_LEXICON_MIN_COUNT = 3


@dataclass(frozen=True)
class LanguageTagger:
    """Tags texts with the ``languages`` seen in training. ``model`` is None if there was no training data."""

    languages: list[str]
    model: ChainModel | None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        per_language: int = 500,
        max_examples: int = 10_000,
        excerpt_chars: int = 1_500,
    ) -> "LanguageTagger":
        """Train on rows that have a ``lang`` label and at least one letter in ``text``.

        The sample is capped at ``per_language`` rows per language and ``max_examples`` in total. Each row
        contributes an excerpt of ``excerpt_chars`` from a random offset. Spans of the excerpts are concatenated
        into code-switched sequences, which provide word-level labels and transitions. Training is deterministic.
        """
        row_hash = xxhash64("doc_id", "text")
        start = 1 + pmod(
            row_hash, greatest(length("text") - excerpt_chars, lit(0)) + 1
        ).cast("int")
        labelled_df = docs.filter("lang is not null")
        lang_counts = (
            labelled_df.groupBy("lang")
            .count()
            .orderBy(desc("count"), "lang")
            .limit(max_examples)
            .collect()
        )
        # Only a language's lowest hashes can be sampled, so pre-filter to about twice its quota before the shuffle.
        sample_fraction = (
            _SAMPLE_BUCKETS_PER_EXAMPLE
            * per_language
            / json_literal(dict(lang_counts), "map<string,bigint>")[col("lang")]
        )
        sample = (
            labelled_df.filter(
                (row_hash / 2.0**64 + 0.5 <= sample_fraction) & _has_letter()
            )
            .select(
                "lang",
                *alias_columns(
                    lot=row_hash, excerpt=substring("text", start, excerpt_chars)
                ),
            )
            .withColumn(
                "turn", row_number().over(Window.partitionBy("lang").orderBy("lot"))
            )
            .filter(col("turn") <= per_language)
            .orderBy("turn", "lang")
            .limit(max_examples)
            .collect()
        )
        examples = defaultdict(list)
        sequences, text_indices = split_words([row.excerpt for row in sample])
        for text_idx, word_ids in zip(
            text_indices, np.split(sequences.word_no, np.cumsum(sequences.lengths))
        ):
            examples[sample[text_idx].lang].append(word_ids)
        languages = sorted(examples)
        return cls(
            languages,
            (
                _train_crf([examples[lang] for lang in languages], sequences.words)
                if languages
                else None
            ),
        )

    def tag(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, its ``score`` and the monolingual word ``segments``, using only ``text``.

        Words are whitespace-separated tokens reduced to their letters, and texts are never truncated. The score
        is the expected fraction of words in the predicted language; ties go to the first language in code point
        order. Null, empty and letterless texts get ``und`` with score 0, as do all texts if there is no model.
        Duplicate rows get identical results, and empty input yields empty output. Output columns overwrite
        input columns of the same name.
        """
        prediction = map_texts(
            self._verdicts,
            _PREDICTION_SCHEMA,
            _WORKING_SET // max(len(self.languages), 4),
        )
        return unpack_inputs(
            pack_inputs(docs, verdict=prediction),
            **{name: col("verdict")[name] for name in _PREDICTION_SCHEMA.names},
        )

    def _verdicts(self, texts: list[str]) -> list[tuple]:
        predictions = [(UNDETERMINED, 0.0, [])] * len(texts)
        sequences, text_indices = split_words(texts)
        if self.model and len(text_indices):
            marginals_by_text = np.split(
                self.model.marginals(sequences), np.cumsum(sequences.lengths)
            )
            for text_idx, marginals in zip(text_indices, marginals_by_text):
                predictions[text_idx] = self._verdict(marginals)
        return predictions

    def _verdict(self, marginals: np.ndarray) -> tuple:
        mean_probs = marginals.mean(axis=0, dtype=np.float64)
        labels = marginals.argmax(axis=1)
        bounds = [
            0,
            *(np.flatnonzero(labels[1:] != labels[:-1]) + 1).tolist(),
            len(labels),
        ]
        segments = [
            (self.languages[labels[start]], start, end - start)
            for start, end in zip(bounds, bounds[1:])
        ]
        return (
            self.languages[mean_probs.argmax()],
            round(mean_probs.max() / mean_probs.sum(), 4),
            segments,
        )


def is_held_out() -> Column:
    """Flag a deterministic 20% of documents, plus those with a null id, as the holdout set."""
    return zeroifnull(crc32(col("doc_id").cast("string").cast("binary"))) % 5 == 0


def filter_by_language_score(
    docs: DataFrame, tagger: LanguageTagger, min_score: float = 0.65
) -> DataFrame:
    """Return the rows, unchanged, in which at least ``min_score`` of the words are in a single language.

    A tagger without a model cannot score texts, so in that case all rows containing a letter are kept.
    """
    if tagger.model is None:
        return docs.filter(_has_letter())
    tagged_df = tagger.tag(pack_inputs(docs, text=col("text")))
    return unpack_inputs(
        tagged_df.filter(
            (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
        )
    )


def language_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every document using a tagger trained without the holdout set."""
    docs = read_documents(spark, tables_dir)
    tagged_df = LanguageTagger.fit(docs.filter(~is_held_out())).tag(
        docs.select("doc_id", "text")
    )
    return tagged_df.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "lang_pred",
        "score",
        size("segments").alias("n_segments"),
    )


def split_words(texts: list[str]) -> tuple[Sequences, np.ndarray]:
    """Return lowercase word sequences for the texts that contain words, along with the indices of those texts."""
    tokens = pc.utf8_split_whitespace(pa.array(texts, pa.string()))
    dict_encoded = tokens.flatten().dictionary_encode()
    words = pc.utf8_lower(
        pc.replace_substring_regex(dict_encoded.dictionary, r"[^\pL\pM]+", "")
    )
    word_ids = dict_encoded.indices.to_numpy()
    is_word = pc.match_substring_regex(words, r"\pL").to_numpy(zero_copy_only=False)[
        word_ids
    ]
    lengths = np.bincount(pc.list_parent_indices(tokens).to_numpy()[is_word])
    return Sequences(
        words.to_pylist(), word_ids[is_word], lengths[lengths > 0]
    ), np.flatnonzero(lengths)


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _train_crf(examples: list[list[np.ndarray]], words: list[str]) -> ChainModel:
    """Train the CRF on ``examples``, which holds each language's excerpts as arrays of indices into ``words``."""
    labels_by_word = defaultdict(list)
    for label, excerpts in enumerate(examples):
        for word, count in Counter(
            words[i] for i in np.concatenate(excerpts).tolist()
        ).items():
            if count >= _LEXICON_MIN_COUNT:
                labels_by_word[word].append(label)
    rng = np.random.default_rng(0)
    batches = [
        _build_training_batch(examples, words, rng)
        for _ in range(_TRAINING_BATCHES + len(examples))
    ]
    return ChainModel.fit(
        batches,
        len(examples),
        {word: str(labels) for word, labels in labels_by_word.items()},
    )


def _build_training_batch(
    examples: list[list[np.ndarray]], words: list[str], rng: np.random.Generator
) -> tuple[Sequences, np.ndarray]:
    labels = rng.integers(
        len(examples), size=_SEQUENCES_PER_BATCH * _SPANS_PER_SEQUENCE
    )
    spans = []
    for label, (excerpt_frac, start_frac, length_frac) in zip(
        labels, rng.random((len(labels), 3)).tolist()
    ):
        excerpt = examples[label][int(excerpt_frac * len(examples[label]))]
        spans.append(
            excerpt[int(start_frac * len(excerpt)) :][
                : 1 + int(length_frac * _MAX_SPAN_WORDS)
            ]
        )
    span_lengths = np.array([len(span) for span in spans])
    unique_ids, word_ids = np.unique(np.concatenate(spans), return_inverse=True)
    lengths = span_lengths.reshape(_SEQUENCES_PER_BATCH, -1).sum(axis=1)
    return Sequences([words[i] for i in unique_ids], word_ids, lengths), np.repeat(
        labels, span_lengths
    )
