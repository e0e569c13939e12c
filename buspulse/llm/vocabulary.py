"""A byte-level BPE vocabulary and a dynamic programming encoder for a single piece of text.

A token sequence matches the greedy BPE encoding if and only if every adjacent pair is compatible, meaning the
pair stays unmerged when encoded on its own. Each prefix of a piece therefore has exactly one valid last token:
the one compatible with the last token of the prefix before it. Appending bytes never changes existing entries.
"""

import base64
import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from operator import getitem

_REMEMBERED_STEPS = 600_000


@dataclass
class Vocabulary:
    """Token bytes indexed by rank, and the merge pair (``halves``) that forms each multi-byte token."""

    tokens: list[bytes]
    halves: dict[int, tuple[int, int]]

    @classmethod
    def parse(cls, rank_file: str) -> "Vocabulary":
        """Parse one Base64 token and its rank per line. Reject ranks that BPE training could not have produced."""
        lines = [line.split() for line in rank_file.splitlines() if line]
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        if sorted(ranks.values()) != list(range(len(lines))) or any(
            bytes([b]) not in ranks for b in range(256)
        ):
            raise ValueError(
                "the ranks must count up from 0 and include every single byte"
            )
        merges = {
            rank: _find_last_merge(token, ranks)
            for token, rank in ranks.items()
            if len(token) > 1
        }
        return cls(sorted(ranks, key=ranks.get), merges)

    def stay_apart(self, left: int, right: int) -> bool:
        """Return whether two adjacent tokens stay unmerged.

        Undoes the merges at their boundary in reverse order, checking whether a merge across it takes priority.
        """
        tokens = self.tokens
        merges = self.halves
        ranks = self.ranks
        rank_limit = math.inf
        while ranks.get(tokens[left] + tokens[right], math.inf) >= rank_limit:
            if left in merges and (left > right or right not in merges):
                rank_limit, left = left, merges[left][1]
            elif right in merges:
                # Among merges of equal rank, the leftmost is applied first.
                rank_limit, right = right + 1, merges[right][0]
            else:
                return True
        return False

    @cached_property
    def ranks(self) -> dict[bytes, int]:
        return {token: rank for rank, token in enumerate(self.tokens)}

    @cached_property
    def beginnings(self) -> set[bytes]:
        """The proper prefixes of all tokens."""
        return {token[:length] for token in self.tokens for length in range(len(token))}


class PrefixTable:
    """The memoized DP table. Prefixes with the same suffix state share an entry, so most appends are one lookup."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._entries: dict[tuple, _Entry] = {}
        self._steps = 0

    def last_tokens(self, piece: bytes) -> list[int | None]:
        """Return the last token of each prefix of ``piece``, starting with the empty prefix. Runs in linear time."""
        return [
            entry.last[-1]
            for entry in accumulate(piece, getitem, initial=self._entry(b"", (None,)))
        ]

    def encode(self, piece: bytes) -> list[int]:
        last_ids = self.last_tokens(piece)
        tokens = self._vocabulary.tokens
        ids = []
        end = len(piece)
        while end:
            ids.append(last_ids[end])
            end -= len(tokens[last_ids[end]])
        return ids[::-1]

    def append(self, entry: "_Entry", byte: int) -> "_Entry":
        """Return the entry for the prefix extended by ``byte``."""
        self._steps += 1
        if self._steps % _REMEMBERED_STEPS == 0:
            while self._entries:
                self._entries.popitem()[1].clear()
        vocabulary = self._vocabulary
        tail = entry.tail + byte.to_bytes()
        for start, prev_token in enumerate(entry.last):
            token = vocabulary.ranks.get(tail[start:])
            if token is not None and (
                prev_token is None or vocabulary.stay_apart(prev_token, token)
            ):
                break
        tail_start = 0
        while tail[tail_start:] not in vocabulary.beginnings:
            tail_start += 1
        return self._entry(tail[tail_start:], (*entry.last, token)[tail_start:])

    def _entry(self, tail: bytes, last: tuple) -> "_Entry":
        if (entry := self._entries.get((tail, last))) is None:
            entry = self._entries[tail, last] = _Entry(self, tail, last)
        return entry


class _Entry(dict):
    """The state needed to extend a prefix. Maps each next byte to the entry for the extended prefix.

    ``tail`` is the longest suffix of the prefix that a later token could cover. ``last`` holds the last token
    of the prefix that ends before the tail, and of each longer prefix.
    """

    __slots__ = ("table", "tail", "last")

    def __init__(self, table: PrefixTable, tail: bytes, last: tuple) -> None:
        self.table = table
        self.tail = tail
        self.last = last

    def __missing__(self, byte: int) -> "_Entry":
        next_entry = self[byte] = self.table.append(self, byte)
        return next_entry


def _find_last_merge(token: bytes, ranks: dict[bytes, int]) -> tuple[int, int]:
    parts = [bytes([byte]) for byte in token]
    while len(parts) > 2:
        rank, index = min(
            (ranks.get(parts[i] + parts[i + 1], math.inf), i)
            for i in range(len(parts) - 1)
        )
        if rank > ranks[token]:
            raise ValueError(
                f"the token {token!r} cannot be merged from tokens of lower rank"
            )
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return ranks[parts[0]], ranks[parts[1]]
