"""Shingle sets and their SuperMinHash signatures (Ertl, 2017), computed for one chunk of a task's texts."""

from itertools import count

import numpy as np
from xxhash import xxh3_64_intdigest

from buspulse.llm.batches import mix64

_UNSET = np.iinfo(np.uint64).max
# A signature value stores a rank in the high bits and a random fraction in this many low bits.
_FRACTION_BITS = 48
# Each element needs its own permutation of the slots, so elements are batched to bound memory.
_ELEMENTS_PER_BATCH = 2**16


def shingle_set(text: str, width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of all ``width``-word shingles. A shorter text is one shingle."""
    words = text.encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    shingles = hashes
    for offset in range(1, min(width, len(words))):
        shingles = mix64(shingles[:-1]) + hashes[offset:]
    shingles = np.sort(shingles)
    return shingles[np.append(True, shingles[1:] != shingles[:-1])]


def super_min_hash(sets: list[np.ndarray], num_slots: int) -> np.ndarray:
    """Return one signature per set. Two signatures match in a slot with probability equal to the Jaccard similarity.

    Each element assigns the ranks 0, 1, 2, ... to the slots using its own permutation, and each slot keeps the
    minimum of rank plus a random fraction. One element can be the minimum in only a few slots, which reduces
    the variance.
    """
    signatures = np.full((len(sets), num_slots), _UNSET)
    elements = np.concatenate(sets)
    set_ids = np.repeat(np.arange(len(sets)), [len(members) for members in sets])
    for start in range(0, len(elements), _ELEMENTS_PER_BATCH):
        batch = slice(start, start + _ELEMENTS_PER_BATCH)
        first, last = set_ids[batch][[0, -1]]
        _update_signatures(
            elements[batch], set_ids[batch] - first, signatures[first : last + 1]
        )
    return signatures


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one hash per LSH band of each signature. Different bands produce different keys."""
    keys = np.arange(num_bands, dtype=np.uint64)
    for values in signatures.reshape(len(signatures), num_bands, -1).transpose(2, 0, 1):
        keys = mix64(keys) + values
    return keys.view(np.int64)


def _update_signatures(
    elements: np.ndarray, set_ids: np.ndarray, signatures: np.ndarray
) -> None:
    """Update ``signatures`` in place with a vectorized Fisher-Yates shuffle per element.

    A set stops early once no higher rank can lower any of its slots.
    """
    num_slots = signatures.shape[1]
    permutations = np.tile(
        np.arange(num_slots, dtype=np.min_scalar_type(num_slots)), len(elements)
    )
    offsets = np.arange(len(elements)) * num_slots
    for rank in count():
        elements = mix64(elements + np.uint64(1))
        swap_idx = (
            offsets + rank + (elements % np.uint64(num_slots - rank)).astype(np.int64)
        )
        values = (elements >> (64 - _FRACTION_BITS)) | np.uint64(rank << _FRACTION_BITS)
        np.minimum.at(
            signatures.reshape(-1), set_ids * num_slots + permutations[swap_idx], values
        )
        permutations[swap_idx] = permutations[offsets + rank]
        is_active = (signatures.max(axis=1) >> _FRACTION_BITS > rank)[set_ids]
        if not is_active.any():
            return
        elements = elements[is_active]
        set_ids = set_ids[is_active]
        offsets = offsets[is_active]
