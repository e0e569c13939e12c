"""Top-k inner product search over one segment of a pivot index for one block of queries."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

NO_SCORE = np.iinfo(np.int64).min + 1

_ANNULUS_ROWS = 512
# Bounds are computed in doubles and padded by this fraction of the squared norms, so rounding never prunes a match.
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Annuli:
    """Groups of vectors between radii ``inner`` and ``outer`` of their ``centres``, with maximum norm ``longest``."""

    centres: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    longest: np.ndarray

    def best_possible(self, queries: np.ndarray) -> np.ndarray:
        """Return an upper bound on the inner product of each query with the vectors in each annulus.

        Takes the tighter of two bounds. The first evaluates 2 q.x = |q|^2 + |x|^2 - |q - x|^2 at the maximum norm
        and the minimum distance given by the triangle inequality. The second is q.centre + |q| * outer radius.
        """
        queries = queries.astype(np.float64)
        norms = np.linalg.norm(queries, axis=1, keepdims=True)
        centre_dist = pairwise_distances(queries, self.centres)
        min_dist = np.maximum(
            0, np.maximum(centre_dist - self.outer, self.inner - centre_dist)
        )
        bound = np.minimum(
            (norms**2 + self.longest**2 - min_dist**2) / 2,
            queries @ self.centres.T + norms * self.outer,
        )
        return bound + _TOLERANCE * (norms + self.longest + self.outer + 1) ** 2


def as_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert integer vectors to a matrix, truncating or zero-padding each row to ``width``."""
    vectors = pc.list_slice(vectors, 0, width)
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten()
    )
    return matrix


def pairwise_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    points = points.astype(np.float64, copy=False)
    squared_dists = (
        (points**2).sum(axis=1, keepdims=True)
        + (centres**2).sum(axis=1)
        - 2 * points @ centres.T
    )
    return np.sqrt(np.maximum(squared_dists, 0))


def search_segment(
    entries: pa.StructArray, queries: pa.StructArray, pivots: np.ndarray, k: int
) -> pa.RecordBatch:
    """Return each query's top ``k`` entries that score at least its ``floor``.

    ``entries`` must be sorted by pivot and distance. Annuli are scanned in descending order of upper bound.
    A query skips annuli whose bound is below its current k-th best score, and the search stops early once
    no remaining annulus can reach that score for any query.
    """
    vectors, query_vectors = (
        as_matrix(side.field("vector"), pivots.shape[1]) for side in (entries, queries)
    )
    ids = entries.field("vec_id").to_numpy()
    query_ids = queries.field("query_id").to_numpy()
    offsets, annuli = _build_annuli(entries, vectors, pivots)
    bounds = annuli.best_possible(query_vectors)
    if (
        np.abs(query_vectors).max()
        * np.abs(vectors).sum(axis=1, dtype=np.float64).max()
        < 2**53
    ):
        # Doubles represent these sums exactly and make the matrix multiplication much faster.
        vectors = vectors.astype(np.float64)
        query_vectors = query_vectors.astype(np.float64)

    min_scores = queries.field("floor").to_numpy().copy()
    best_scores = np.full((len(query_vectors), k), NO_SCORE)
    best_ids = np.zeros((len(query_vectors), k), np.int64)
    for annulus in np.argsort(-bounds.max(axis=0)):
        if bounds[:, annulus].max() < min_scores.min():
            break
        active = np.flatnonzero(bounds[:, annulus] >= min_scores)
        span = slice(offsets[annulus], offsets[annulus + 1])
        scores = (query_vectors[active] @ vectors[span].T).astype(np.int64)
        rows, columns = np.nonzero(
            (scores >= min_scores[active, None])
            & (ids[span] != query_ids[active, None])
        )
        _merge(
            best_scores,
            best_ids,
            active[rows],
            scores[rows, columns],
            ids[span][columns],
        )
        min_scores = np.maximum(min_scores, best_scores[:, -1])

    has_match = best_scores > NO_SCORE
    matched_queries = queries.take(np.nonzero(has_match)[0])
    query_columns = {
        name: matched_queries.field(name) for name in ("query_no", "query_id")
    }
    return pa.record_batch(
        query_columns | {"vec_id": best_ids[has_match], "score": best_scores[has_match]}
    )


def _build_annuli(
    entries: pa.StructArray, vectors: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, Annuli]:
    pivot = entries.field("pivot").to_numpy()
    distance = entries.field("distance").to_numpy()
    starts = np.flatnonzero(
        (np.arange(len(pivot)) - np.searchsorted(pivot, pivot)) % _ANNULUS_ROWS == 0
    )
    offsets = np.append(starts, len(pivot))
    max_norms = np.maximum.reduceat(np.linalg.norm(vectors, axis=1), starts)
    return offsets, Annuli(
        pivots[pivot[starts]], distance[starts], distance[offsets[1:] - 1], max_norms
    )


def _merge(
    best_scores: np.ndarray,
    best_ids: np.ndarray,
    query_idx: np.ndarray,
    scores: np.ndarray,
    ids: np.ndarray,
) -> None:
    """Merge new candidates, in place, into the sorted top-k results of the queries at ``query_idx``."""
    affected_idx = np.unique(query_idx)
    k = best_scores.shape[1]
    query_idx = np.concatenate([np.repeat(affected_idx, k), query_idx])
    scores = np.append(best_scores[affected_idx], scores)
    ids = np.append(best_ids[affected_idx], ids)
    order = np.lexsort((ids, -scores, query_idx))
    top_k = order[
        np.searchsorted(query_idx[order], affected_idx)[:, None] + np.arange(k)
    ]
    best_scores[affected_idx], best_ids[affected_idx] = scores[top_k], ids[top_k]
