"""A linear-chain conditional random field over words, vectorised across many sequences."""

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

from buspulse.llm.batches import mix64

_NUM_FEATURES = 2**17
# Words are padded with a space on each side, so this covers prefixes and suffixes of up to three letters.
_MAX_NGRAM_LENGTH = 4
_LEARNING_RATE = 0.2
# Features take about a kilobyte per word, so words are scored in batches to bound memory use.
_WORDS_PER_BATCH = 2**13


@dataclass(frozen=True)
class Sequences:
    """Concatenated non-empty sequences: distinct ``words``, each position's index in ``word_no``, and ``lengths``."""

    words: list[str]
    word_no: np.ndarray
    lengths: np.ndarray


@dataclass(frozen=True)
class ChainModel:
    """CRF parameters: feature-by-label ``weights``, label ``transitions``, and a lexicon feature per known word."""

    weights: np.ndarray
    transitions: np.ndarray
    lexicon: dict[str, int]

    @classmethod
    def fit(
        cls,
        batches: list[tuple[Sequences, np.ndarray]],
        num_labels: int,
        lexicon: dict[str, str],
    ) -> "ChainModel":
        """Take one AdaGrad step on the log-likelihood per batch. Words with equal lexicon entries share a feature."""
        lexicon_features = {
            word: zlib.crc32(entry.encode()) % _NUM_FEATURES
            for word, entry in lexicon.items()
        }
        model = cls(
            np.zeros((_NUM_FEATURES, num_labels), np.float32),
            np.zeros((num_labels, num_labels), np.float32),
            lexicon_features,
        )
        parameters = model.weights, model.transitions
        accumulators = [np.ones_like(param) for param in parameters]
        for sequences, labels in batches:
            for param, accumulator, gradient in zip(
                parameters, accumulators, model._gradients(sequences, labels)
            ):
                accumulator += gradient**2
                param += _LEARNING_RATE * gradient / np.sqrt(accumulator)
        return model

    def marginals(self, sequences: Sequences) -> np.ndarray:
        """Return the probability of each label at each position, given the whole sequence."""
        batches = (
            sequences.words[i : i + _WORDS_PER_BATCH]
            for i in range(0, len(sequences.words), _WORDS_PER_BATCH)
        )
        scores = np.concatenate(
            [self._word_scores(*self._features(words)) for words in batches]
        )
        return forward_backward(scores, sequences, self.transitions)[0]

    def _gradients(
        self, sequences: Sequences, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the feature and transition gradients as observed minus expected counts."""
        word_ids, features = self._features(sequences.words)
        expected, expected_transitions = forward_backward(
            self._word_scores(word_ids, features), sequences, self.transitions
        )
        observed = np.eye(len(self.transitions), dtype=np.float32)[labels]
        non_final_idx = np.delete(
            np.arange(len(labels)), np.cumsum(sequences.lengths) - 1
        )
        word_gradients = _sum_by_group(
            (observed - expected).T, sequences.word_no, len(sequences.words)
        )
        feature_gradients = _sum_by_group(
            (column[word_ids] for column in word_gradients.T), features, _NUM_FEATURES
        )
        return (
            feature_gradients,
            observed[non_final_idx].T @ observed[non_final_idx + 1]
            - expected_transitions,
        )

    def _features(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of word indices and hashed features (lexicon entry, affixes and inner n-grams)."""
        word_ids = [np.arange(len(words))]
        features = [np.array([self.lexicon.get(word, 0) for word in words])]
        code_points = np.frombuffer(f" {'  '.join(words)} ".encode("utf-32-le"), "<u4")
        char_to_word = np.repeat(word_ids[0], [len(word) + 2 for word in words])
        ngram_hashes = np.zeros(len(code_points) + 1, np.uint64)
        for offset in range(_MAX_NGRAM_LENGTH):
            ngram_hashes = mix64(ngram_hashes[:-1] + code_points[offset:])
            within_word = char_to_word[: len(ngram_hashes)] == char_to_word[offset:]
            word_ids.append(char_to_word[offset:][within_word])
            features.append(
                (ngram_hashes[within_word] % _NUM_FEATURES).astype(np.int64)
            )
        return np.concatenate(word_ids), np.concatenate(features)

    def _word_scores(self, word_ids: np.ndarray, features: np.ndarray) -> np.ndarray:
        return _sum_by_group(
            (column[features] for column in self.weights.T), word_ids, 0
        )


def forward_backward(
    scores: np.ndarray, sequences: Sequences, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-position label marginals and expected transition counts from per-word label ``scores``.

    Positions are packed in time-major order, longest sequence first, so that a single matrix product
    advances all sequences by one step.
    """
    lengths = sequences.lengths
    batch_sizes = np.cumsum(np.bincount(lengths)[::-1])[::-1][1:]
    step_starts = np.cumsum(batch_sizes) - batch_sizes
    time_steps = np.arange(lengths.sum()) - np.repeat(
        np.cumsum(lengths) - lengths, lengths
    )
    packed_idx = step_starts[time_steps] + np.repeat(
        np.argsort(np.argsort(-lengths, kind="stable")), lengths
    )

    def iter_step_slices(steps: Iterable[int]) -> Iterator[tuple[slice, slice]]:
        for step in steps:
            prev_start = step_starts.item(step - 1)
            curr_start = step_starts.item(step)
            count = batch_sizes.item(step)
            yield slice(prev_start, prev_start + count), slice(
                curr_start, curr_start + count
            )

    exp_transitions = np.exp(transitions)
    ones = np.ones_like(transitions)
    emissions = np.empty((len(packed_idx), len(exp_transitions)), np.float32)
    emissions[packed_idx] = np.exp(scores - scores.max(axis=1, keepdims=True))[
        sequences.word_no
    ]
    forward = emissions.copy()
    backward = np.ones_like(emissions)
    transition_sums = np.zeros_like(exp_transitions)
    forward[: batch_sizes[0]] /= forward[: batch_sizes[0]] @ ones
    for prev, curr in iter_step_slices(range(1, len(batch_sizes))):
        unscaled = (forward[prev] @ exp_transitions) * emissions[curr]
        scale = unscaled @ ones
        forward[curr] = unscaled / scale
        emissions[curr] /= scale
    for prev, curr in iter_step_slices(range(len(batch_sizes) - 1, 0, -1)):
        weighted_backward = emissions[curr] * backward[curr]
        backward[prev] = weighted_backward @ exp_transitions.T
        transition_sums += forward[prev].T @ weighted_backward
    return (forward * backward)[packed_idx], transition_sums * exp_transitions


def _sum_by_group(
    columns: Iterable[np.ndarray], group_ids: np.ndarray, min_groups: int
) -> np.ndarray:
    return np.stack(
        [
            np.bincount(group_ids, column, min_groups).astype(np.float32)
            for column in columns
        ],
        axis=1,
    )
