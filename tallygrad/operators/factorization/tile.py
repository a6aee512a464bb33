"""Top-k search within a single task, over a bounded number of queries and candidates `(id, vec)`."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallygrad.functions.arrays import vectors_to_matrix

MATCH_SCHEMA = "id bigint, place int, match_id bigint, score double"

# Small enough for a batch of scores to fit in the CPU cache.
_SCORE_BATCH_SIZE = 1 << 16
# Matrix multiplication may round the scores of identical vectors differently, by this fraction of the product of the norms.
_ROUNDING_TOLERANCE = 1e-15


def rank_top_k(
    ids: np.ndarray,
    match_ids: np.ndarray,
    scores: np.ndarray,
    k: int,
    tolerance: float = 0.0,
) -> pa.Table:
    """Deduplicate the scored pairs and return the top `k` for each id."""
    order = np.lexsort((match_ids, -scores, ids))
    if tolerance:
        tiers = np.cumsum(np.abs(np.diff(scores[order], prepend=0)) > tolerance)
        order = order[np.lexsort((match_ids[order], tiers, ids[order]))]
    duplicates = np.flatnonzero(
        (np.diff(ids[order]) == 0) & (np.diff(match_ids[order]) == 0)
    )
    order = np.delete(order, duplicates)
    ranks = (
        np.arange(len(order)) - np.searchsorted(ids[order], ids[order]) + 1
    ).astype(np.int32)
    top_idx = order[ranks <= k]
    return pa.table(
        {
            "id": ids[top_idx],
            "place": ranks[ranks <= k],
            "match_id": match_ids[top_idx],
            "score": scores[top_idx],
        }
    )


def search_tile(
    queries: pa.Table,
    candidates: pa.Table,
    exclusions: pa.Table,
    k: int,
    tolerance: float = 0.0,
) -> pa.Table:
    """Return each query's top `k` candidates by dot product, skipping the `(id, match_id)` pairs in `exclusions`."""
    query_ids = queries["id"].to_numpy()
    match_ids = candidates["id"].to_numpy()
    if not (len(query_ids) and len(match_ids)):
        return rank_top_k(query_ids[:0], match_ids[:0], np.zeros(0), k)
    query_vecs, match_vecs = vectors_to_matrix(queries["vec"]), vectors_to_matrix(
        candidates["vec"]
    )
    by_norm_desc = np.argsort(-np.linalg.norm(match_vecs, axis=1))
    match_ids, match_vecs = match_ids[by_norm_desc], match_vecs[by_norm_desc]
    excluded = np.array(
        [
            _find_positions(query_ids, exclusions["id"]),
            _find_positions(match_ids, exclusions["match_id"]),
        ]
    )
    excluded = excluded[:, excluded.min(axis=0) >= 0]

    rows, columns = np.hstack(
        list(
            _find_top_k_candidates(
                query_vecs, match_vecs, match_ids, excluded, k, tolerance
            )
        )
    )
    # Sum in a fixed factor order, so that a pair gets exactly the same score in any tile.
    scores = sum(
        left[rows] * right[columns] for left, right in zip(query_vecs.T, match_vecs.T)
    )
    return rank_top_k(query_ids[rows], match_ids[columns], scores, k, tolerance)


def _find_positions(ids: np.ndarray, lookup_ids: pa.ChunkedArray) -> np.ndarray:
    """Return the index in `ids` of each of `lookup_ids`, or -1 if it is missing."""
    return pc.index_in(lookup_ids, pa.array(ids)).fill_null(-1).to_numpy()


def _iter_score_chunks(
    queries: np.ndarray,
    candidates: np.ndarray,
    excluded: np.ndarray,
    limits: np.ndarray,
) -> Iterator[tuple]:
    """Yield `(query rows, scores)` chunks, scoring query `i` against at least the first `limits[i]` candidates."""
    order = np.argsort(-limits)
    excluded_rows = np.argsort(order)[excluded[0]]
    excluded_rows, excluded_columns = np.array([excluded_rows, excluded[1]])[
        :, np.argsort(excluded_rows)
    ]
    start = 0
    while start < len(order):
        width = limits[order[start]]
        rows = order[start : start + max(4, _SCORE_BATCH_SIZE // width)]
        scores = queries[rows] @ candidates[:width].T
        in_chunk = np.arange(
            *np.searchsorted(excluded_rows, [start, start + len(rows)])
        )
        in_chunk = in_chunk[excluded_columns[in_chunk] < width]
        scores[excluded_rows[in_chunk] - start, excluded_columns[in_chunk]] = -np.inf
        yield rows, scores
        start += len(rows)


def _kth_best_score(scores: np.ndarray, k: int) -> np.ndarray:
    """Return each row's k-th highest score, clamped to stay above the -inf given to excluded pairs."""
    kth = max(scores.shape[1] - k, 0)
    return np.maximum(
        np.partition(scores, kth, axis=1)[:, kth], np.finfo(float).min / 2
    )


def _find_top_k_candidates(
    queries: np.ndarray,
    candidates: np.ndarray,
    match_ids: np.ndarray,
    excluded: np.ndarray,
    k: int,
    tolerance: float,
) -> Iterator[np.ndarray]:
    """Yield the row and column indices of each query's top `k`, plus a few candidates tied with the k-th.

    The candidates with the largest norms are scored first to set a threshold for each query. A score is at
    most the product of the two norms, so candidates whose norm is too small to reach it are pruned unscored.
    """
    query_norms = np.linalg.norm(queries, axis=1)
    candidate_norms = np.linalg.norm(candidates, axis=1)
    margin = tolerance + _ROUNDING_TOLERANCE * query_norms * candidate_norms[0]
    limits = np.full(len(queries), len(candidates))
    n_initial = max(10 * k, len(candidates) // 50)
    if n_initial < len(candidates) / 2 and not np.isclose(
        candidate_norms[0], candidate_norms[-1]
    ):
        for rows, scores in _iter_score_chunks(
            queries, candidates, excluded, np.full(len(queries), n_initial)
        ):
            threshold = np.maximum(_kth_best_score(scores, k) - 4 * margin[rows], 0)
            min_norm = np.divide(
                threshold, query_norms[rows], out=threshold, where=threshold > 0
            )
            limits[rows] = np.searchsorted(-candidate_norms, -min_norm, side="right")

    for rows, scores in _iter_score_chunks(queries, candidates, excluded, limits):
        threshold = _kth_best_score(scores, k)
        mask = scores >= (threshold - margin[rows])[:, None]
        if np.count_nonzero(mask) > 2 * k * len(rows):
            for row in np.flatnonzero(np.count_nonzero(mask, axis=1) > 2 * k):
                tied = np.flatnonzero(
                    mask[row] & (scores[row] <= threshold[row] + margin[rows[row]])
                )
                mask[row, tied[np.argpartition(match_ids[tied], k)[k:]]] = False
        selected_rows, columns = np.divmod(np.flatnonzero(mask), mask.shape[1])
        yield np.array([rows[selected_rows], columns])
