"""Vectorized version of the BPE dynamic program in ``vocabulary``: each step extends every piece's prefix by a byte."""

import numpy as np
import pyarrow as pa

from buspulse.llm.vocabulary import PrefixTable, Vocabulary

_NOT_FOUND = np.iinfo(np.int64).max
# Each vectorized step has a fixed overhead, so pieces are encoded individually if fewer than this many would share it.
_MIN_VECTORIZED_BATCH_SIZE = 256
# Pieces up to this many bytes stay in the vectorized batch even if they are among its longest.
_MAX_SHORT_PIECE_LENGTH = 48


class VectorizedBpeTable:
    """Array-backed BPE vocabulary. The array sizes are fixed, regardless of how many distinct words are encoded."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        tokens = vocabulary.tokens
        ranks = vocabulary.ranks
        self._prefixes = PrefixTable(vocabulary)
        self._sizes = np.array([len(token) for token in tokens])
        self._first, self._second = np.array(
            [vocabulary.halves.get(rank, (-1, -1)) for rank in ranks.values()]
        ).T

        # For each token, record its longest proper suffix that is a token, and every token pair that concatenates to it.
        self._shorter = np.full(len(tokens), -1)
        pair_ranks = {}
        for token, rank in ranks.items():
            for split_at in range(len(token) - 1, 0, -1):
                if (suffix_rank := ranks.get(token[split_at:])) is not None:
                    self._shorter[rank] = suffix_rank
                    if token[:split_at] in ranks:
                        pair_ranks[_pack_pair(ranks[token[:split_at]], suffix_rank)] = (
                            rank
                        )
        self._joined = _PairMap(pair_ranks)

        # Build a trie of the tokens. A node that is a complete token uses its rank as its node id.
        nodes = dict(ranks)
        for prefix in vocabulary.beginnings:
            nodes.setdefault(prefix, len(nodes))
        self._of_byte = np.array([ranks[bytes([byte])] for byte in range(256)])
        self._child = _PairMap(
            {
                _pack_pair(nodes[path[:-1]], path[-1]): node
                for path, node in nodes.items()
                if path
            }
        )

    def encode(self, pieces: pa.LargeStringArray) -> pa.LargeListArray:
        """Return the token ids of each piece. All ``pieces`` must be non-empty."""
        offsets = np.frombuffer(pieces.buffers()[1], np.int64)[pieces.offset :][
            : len(pieces) + 1
        ]
        data = np.frombuffer(pieces.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        starts, lengths = offsets[:-1], np.diff(offsets)
        max_length = (
            max(np.sort(lengths)[-_MIN_VECTORIZED_BATCH_SIZE], _MAX_SHORT_PIECE_LENGTH)
            if len(pieces) >= _MIN_VECTORIZED_BATCH_SIZE
            else 0
        )
        is_vectorized = lengths <= max_length

        last_tokens = self._longest_tokens(
            data, np.repeat(np.where(is_vectorized, offsets[1:], 0), lengths)
        )
        self._settle(last_tokens, starts[is_vectorized], lengths[is_vectorized])
        is_token_end = np.zeros(len(data), bool)
        active_starts = starts[is_vectorized]
        positions = offsets[1:][is_vectorized] - 1
        while positions.size:
            is_token_end[positions] = True
            positions = positions - self._sizes[last_tokens[positions]]
            active_starts, positions = (
                active_starts[positions >= active_starts],
                positions[positions >= active_starts],
            )

        for start, length in zip(starts[~is_vectorized], lengths[~is_vectorized]):
            token_ids = self._prefixes.encode(data[start : start + length].tobytes())
            positions = start + np.cumsum(self._sizes[token_ids]) - 1
            last_tokens[positions], is_token_end[positions] = token_ids, True
        positions = np.flatnonzero(is_token_end)
        return pa.LargeListArray.from_arrays(
            np.searchsorted(positions, offsets), last_tokens[positions].astype(np.int32)
        )

    def _longest_tokens(self, data: np.ndarray, limits: np.ndarray) -> np.ndarray:
        """Return the longest token ending at each byte. A token starting at ``i`` must end before ``limits[i]``."""
        longest = self._of_byte[data]
        positions, nodes = np.arange(len(data)), longest
        while (
            active := np.flatnonzero(
                (nodes != _NOT_FOUND) & (positions + 1 < limits[positions])
            )
        ).size:
            positions = positions[active] + 1
            nodes = self._child.get(nodes[active], data[positions])
            matches = np.flatnonzero(nodes < len(self._sizes))
            longest[positions[matches]] = nodes[matches]
        return longest

    def _settle(
        self, last_tokens: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Shorten each prefix's last token in place until BPE would not merge across its left boundary."""
        for length in range(2, lengths.max(initial=0) + 1):
            starts = starts[lengths >= length]
            lengths = lengths[lengths >= length]
            positions = starts + length - 1
            while positions.size:
                sizes = self._sizes[last_tokens[positions]]
                # Skip tokens that span the whole prefix (no predecessor) and single bytes (no shorter candidate).
                to_check = np.flatnonzero((sizes < length) & (sizes > 1))
                positions = positions[to_check]
                positions = positions[
                    self._merge_across(
                        last_tokens[positions - sizes[to_check]], last_tokens[positions]
                    )
                ]
                last_tokens[positions] = self._shorter[last_tokens[positions]]

    def _merge_across(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the adjacent token pairs that fail ``Vocabulary.stay_apart``."""
        merges = np.zeros(len(left), bool)
        active = np.arange(len(left))
        rank_limit = _NOT_FOUND
        while active.size:
            merges[active] = merges_earlier = self._joined.get(left, right) < rank_limit
            inner_left = self._second[left]
            inner_right = self._first[right]
            split_left = (inner_left >= 0) & ((left > right) | (inner_right < 0))
            pending = np.flatnonzero(
                ~merges_earlier & (split_left | (inner_right >= 0))
            )
            active = active[pending]
            rank_limit = np.where(split_left, left, right + 1)[pending]
            left = np.where(split_left, inner_left, left)[pending]
            right = np.where(split_left, right, inner_right)[pending]
        return merges


class _PairMap:
    """Linear-probing hash table from ``_pack_pair`` keys to integers, with vectorized lookups."""

    def __init__(self, mapping: dict[int, int]) -> None:
        self._bits = (4 * len(mapping) + 1).bit_length()
        keys = np.fromiter(mapping, np.int64)
        order = np.argsort(self._home(keys))
        indices = np.arange(len(keys))
        slots = np.maximum.accumulate(self._home(keys[order]) - indices) + indices
        self._keys, self._values = np.full((2, 2**self._bits + len(keys)), _NOT_FOUND)
        self._keys[slots], self._values[slots] = (
            keys[order],
            np.fromiter(mapping.values(), np.int64)[order],
        )

    def get(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = _pack_pair(left, right)
        slots = self._home(keys)
        stored_keys = self._keys[slots]
        pending = np.flatnonzero((stored_keys != keys) & (stored_keys != _NOT_FOUND))
        while pending.size:
            slots[pending] += 1
            stored_keys = self._keys[slots[pending]]
            pending = pending[
                (stored_keys != keys[pending]) & (stored_keys != _NOT_FOUND)
            ]
        return self._values[slots]

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (
            keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> (64 - self._bits)
        ).view(np.int64)


def _pack_pair(left: int | np.ndarray, right: int | np.ndarray) -> int | np.ndarray:
    return left << 32 | right
