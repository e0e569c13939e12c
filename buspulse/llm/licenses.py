"""Licence notice detection using a paragraph classifier whose predictions are verified against licence templates."""

import math
import random
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import chain, pairwise

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    coalesce,
    col,
    greatest,
    length,
    lit,
    pmod,
    size,
    sort_array,
    substring,
    to_json,
    transform,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from buspulse.functions.lookup import json_literal
from buspulse.llm.batches import map_texts
from buspulse.llm.corpus import pack_inputs, read_documents, unpack_inputs
from buspulse.llm.expressions import named_struct
from buspulse.llm.license_texts import HARD_NEGATIVES, TEMPLATES
from buspulse.operators.rows import bounded_sample, alias_columns
from buspulse.schemas import DOUBLE, INT, STRING, struct_of

UNKNOWN = "unknown"

_PREDICTION_SCHEMA = struct_of(
    start=INT, end=INT, family=STRING, probability=DOUBLE, features=ArrayType(INT)
)
# A paragraph ends at a line without words, or at a line break after the end of a sentence.
_PARAGRAPH_BREAK = re.compile(r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|[^\w\n]*\n)")
# Lowercases ASCII and replaces its punctuation with spaces, so that markup and comment markers are ignored.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()
_EXAMPLES_PER_FAMILY = 160
_EXCERPT_CHARS = 400


@dataclass(frozen=True)
class LicenseScanner:
    """Multinomial logistic regression on the unigrams and bigrams of the ``templates``. Class 0 is unknown."""

    templates: Mapping[str, Sequence[str]]
    feature_no: dict[bytes | tuple[bytes, bytes], int]
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        templates: Mapping[str, Sequence[str]] = TEMPLATES,
        max_excerpts: int = 1_000,
    ) -> "LicenseScanner":
        """Train the families on augmented templates and the unknown class on ordinary text.

        Templates are augmented with word dropout and random context. The ordinary text is at most
        ``max_excerpts`` excerpts of ``docs``, which may be empty. A quarter of the examples is held out
        to calibrate the probabilities by temperature scaling. Training is deterministic.
        """
        ngrams = sorted(
            {
                ngram
                for texts in templates.values()
                for text in texts
                for ngram in _extract_ngrams(text)
            },
            key=repr,
        )
        feature_index = {ngram: i for i, ngram in enumerate(ngrams)}
        untrained = cls(
            templates,
            feature_index,
            np.zeros((len(ngrams), len(templates) + 1)),
            np.zeros(len(templates) + 1),
        )
        paragraphs = _generate_training_examples(
            templates, _sample_excerpts(docs, max_excerpts)
        )
        examples = [
            (label, untrained._features(paragraph)) for label, paragraph in paragraphs
        ]

        train_rows = [
            (float(label), Vectors.sparse(len(ngrams), features, [1.0] * len(features)))
            for i, (label, features) in enumerate(examples)
            if i % 4
        ]
        estimator = LogisticRegression(
            family="multinomial", regParam=1e-4, standardization=False, maxIter=40
        )
        model = estimator.fit(
            docs.sparkSession.createDataFrame(
                train_rows, ["label", "features"]
            ).coalesce(1)
        )
        fitted = replace(
            untrained,
            weights=model.coefficientMatrix.toArray().T,
            bias=model.interceptVector.toArray(),
        )
        return fitted._calibrated(examples[::4])

    def scan(
        self, docs: DataFrame, min_probability: float = 0.5, min_overlap: float = 0.75
    ) -> DataFrame:
        """Add ``notices``, one per paragraph classified as a notice, and the sorted confirmed families in ``licenses``.

        A notice has ``start`` and exclusive ``end`` in code points, ``family``, ``probability`` and ``overlap``,
        the highest n-gram containment among the family's templates. It is ``confirmed`` if the overlap is at least
        ``min_overlap``. Every paragraph is classified without a shuffle, and duplicate rows get identical results;
        ties go to unknown. Only ``text`` is read, null and empty texts have no notices, and empty input yields
        empty output. Output columns overwrite input columns of the same name.
        """
        template_features = {
            family: [self._features(text) for text in texts]
            for family, texts in self.templates.items()
        }
        template_features = json_literal(
            template_features, "map<string,array<array<int>>>"
        )

        def verify_prediction(prediction: Column) -> Column:
            def compute_containment(template: Column) -> Column:
                return size(array_intersect(template, prediction.features)) / size(
                    template
                )

            overlap = array_max(
                transform(template_features[prediction.family], compute_containment)
            )
            notice = prediction.dropFields("features").withField("overlap", overlap)
            return notice.withField("confirmed", overlap >= min_overlap)

        predictions = map_texts(
            lambda texts: [
                list(self._predictions(text, min_probability)) for text in texts
            ],
            ArrayType(_PREDICTION_SCHEMA),
        )
        notices = transform("predicted", verify_prediction)
        licenses = sort_array(
            array_distinct(F.filter("notices", lambda notice: notice.confirmed).family)
        )
        return unpack_inputs(
            pack_inputs(docs, predicted=predictions).withColumn("notices", notices),
            "notices",
            licenses=licenses,
        )

    def _predictions(self, text: str, min_probability: float) -> Iterator[tuple]:
        bounds = [
            0,
            *(
                offset
                for match in _PARAGRAPH_BREAK.finditer(text)
                for offset in match.span()
            ),
            len(text),
        ]
        for start, end in zip(bounds[::2], bounds[1::2]):
            features = self._features(text[start:end])
            scores = self._scores(features)
            best_class = scores.argmax()
            if (
                best_class
                and (probability := 1 / np.exp(scores - scores[best_class]).sum())
                >= min_probability
            ):
                yield start, end, self._classes[best_class], probability, features

    def _features(self, paragraph: str) -> list[int]:
        return sorted(
            map(
                self.feature_no.get, self.feature_no.keys() & _extract_ngrams(paragraph)
            )
        )

    def _scores(self, features: list[int]) -> np.ndarray:
        return self.bias + self.weights.take(features, axis=0).sum(axis=0)

    def _calibrated(self, held_out: list[tuple[int, list[int]]]) -> "LicenseScanner":
        scores = np.array([self._scores(features) for _, features in held_out])
        margins = (
            scores
            - scores[np.arange(len(scores)), [label for label, _ in held_out]][:, None]
        )
        temperature = min(
            np.geomspace(0.25, 4, 41),
            key=lambda t: np.logaddexp.reduce(margins / t, axis=1).sum(),
        )
        return replace(
            self,
            weights=np.ascontiguousarray(self.weights / temperature),
            bias=self.bias / temperature,
        )

    @cached_property
    def _classes(self) -> list[str]:
        return [UNKNOWN, *self.templates]


def license_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's most probable confirmed ``license`` (or unknown), all confirmed ones, and its notices."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    confirmed = F.filter("notices", lambda notice: notice.confirmed)
    best = array_max(
        transform(
            confirmed,
            lambda notice: named_struct(p=notice.probability, family=notice.family),
        )
    )
    summary_cols = alias_columns(
        license=coalesce(best.family, lit(UNKNOWN)),
        licenses=array_join("licenses", ","),
    )
    return (
        LicenseScanner.fit(docs)
        .scan(docs)
        .select("doc_id", *summary_cols, to_json("notices").alias("notices"))
    )


def _extract_ngrams(text: str) -> list[bytes | tuple[bytes, bytes]]:
    words = (
        text.encode()
        .translate(_NORMALIZATION_TABLE)
        .replace(b"licenc", b"licens")
        .split()
    )
    return [*words, *pairwise(words)]


def _sample_excerpts(docs: DataFrame, limit: int) -> list[str]:
    row_hash = xxhash64("doc_id", "text")
    excerpt = substring(
        "text",
        1 + pmod(row_hash, greatest(length("text"), lit(1))).cast("int"),
        _EXCERPT_CHARS,
    )
    sample_df = bounded_sample(
        docs.select(*alias_columns(lot=row_hash, excerpt=excerpt)), col("lot"), limit
    )
    return [row.excerpt for row in sample_df.collect() if row.excerpt]


def _generate_training_examples(
    templates: Mapping[str, Sequence[str]], excerpts: list[str]
) -> Iterator[tuple[int, str]]:
    """Yield labelled paragraphs. Excerpts with over half of a template's bigrams may be notices and are excluded."""
    rng = random.Random(0)
    template_bigrams = [
        {ngram for ngram in _extract_ngrams(text) if isinstance(ngram, tuple)}
        for text in chain(*templates.values())
    ]

    def has_low_overlap(excerpt: str) -> bool:
        ngrams = set(_extract_ngrams(excerpt))
        return all(
            len(bigrams & ngrams) <= len(bigrams) / 2 for bigrams in template_bigrams
        )

    negatives = [*filter(has_low_overlap, excerpts), ""]
    hard_negatives = list(HARD_NEGATIVES) * math.ceil(
        len(negatives) / len(HARD_NEGATIVES) / 4
    )

    def augment(text: str) -> str:
        words = text.split()
        retained_words = [
            word for word in words if len(words) < 12 or rng.random() > 0.05
        ]
        return " ".join(
            [
                rng.choice(negatives + hard_negatives) if rng.random() < 0.5 else "",
                *retained_words,
            ]
        )

    yield from ((0, text) for text in negatives)
    yield from (
        (0, augment(rng.choice([*HARD_NEGATIVES, ""])))
        for _ in range(3 * _EXAMPLES_PER_FAMILY)
    )
    for label, texts in enumerate(templates.values(), start=1):
        yield from (
            (label, augment(rng.choice(texts))) for _ in range(_EXAMPLES_PER_FAMILY)
        )
