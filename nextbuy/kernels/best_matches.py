"""The exact best matches of a batch of query vectors within one block of item vectors.

Items are screened in single precision against a rising floor, and the few that pass are scored again in double
precision. So a score depends on its two vectors alone, not on the batch or block in which they met.
"""

import numpy as np
import pyarrow as pa

from nextbuy.kernels.arrays import to_matrix

# Ids, vectors and the vectors' lengths, longest first.
ItemBlock = tuple[np.ndarray, np.ndarray, np.ndarray]

_QUERIES_AT_ONCE = 256
_ITEMS_AT_ONCE = 4096
_CANDIDATES_AT_ONCE = 1 << 15


def item_block(items: pa.Table, k: int) -> ItemBlock:
    """Arrange items for ``best_matches``. Of items with the same vector, only the ``k`` smallest ids can ever win."""
    ids = items["item_id"].to_numpy()
    vectors = to_matrix(items["vector"])
    lengths = np.sqrt(np.einsum("ij,ij->i", vectors, vectors, dtype=np.float64))
    order = np.lexsort((ids, vectors[:, 0], -lengths))
    differs = np.append(True, (vectors[order[1:]] != vectors[order[:-1]]).any(axis=1))
    order = order[_places_in_runs(differs) < k]
    return ids[order], vectors[order], lengths[order]


def _places_in_runs(starts_run: np.ndarray) -> np.ndarray:
    index = np.arange(len(starts_run))
    return index - np.maximum.accumulate(np.where(starts_run, index, 0))


def leaders(
    owners: np.ndarray,
    ids: np.ndarray,
    scores: np.ndarray,
    k: int,
    decimals: int | None,
) -> tuple:
    """Which of the scored items are among their owner's ``k`` best, and their places from 0."""
    order = np.lexsort(
        (ids, -(scores if decimals is None else scores.round(decimals)), owners)
    )
    places = _places_in_runs(np.diff(owners[order], prepend=-1) != 0)
    return order[places < k], places[places < k]


def _settle(
    queries: np.ndarray,
    block: ItemBlock,
    pairs: np.ndarray,
    k: int,
    decimals: int | None,
) -> tuple:
    """Score (query, item) pairs precisely. Returns each query's ``k`` best pairs, their scores and places."""
    ids, vectors, _ = block
    pieces = np.split(
        pairs, range(_CANDIDATES_AT_ONCE, len(pairs), _CANDIDATES_AT_ONCE)
    )
    scores = np.concatenate(
        [(queries[piece[:, 0]] * vectors[piece[:, 1]]).sum(axis=1) for piece in pieces]
    )
    best, places = leaders(pairs[:, 0], ids[pairs[:, 1]], scores, k, decimals)
    return pairs[best], scores[best], places


def _search(
    queries: np.ndarray, block: ItemBlock, k: int, decimals: int | None
) -> tuple:
    _, vectors, lengths = block
    coarse = queries.astype(np.float32)
    sizes = np.linalg.norm(queries, axis=1)
    error = (
        sizes * lengths[0] * (queries.shape[1] + 2) * np.finfo(np.float32).eps
        + np.finfo(np.float32).tiny
    )
    slack = error + (0 if decimals is None else 10.0**-decimals)
    # Items are dealt into lanes. The k-th highest of the lanes' peaks is a cheap floor under the k-th best score.
    lanes = max(64, 2 * k)
    peaks = np.full((len(queries), lanes), -np.inf, dtype=np.float32)
    floor = np.full(len(queries), -np.inf)
    pairs = np.empty((0, 2), dtype=np.int64)
    rough = np.empty(0)
    step = max(1, _ITEMS_AT_ONCE // lanes) * lanes
    for first in range(0, len(vectors), step):
        # No product exceeds the product of the two lengths, and the items only get shorter.
        open_queries = np.flatnonzero(sizes * lengths[first] >= floor)
        if not len(open_queries):
            break
        scores = (
            coarse[open_queries]
            @ vectors[first : first + step].astype(np.float32, copy=False).T
        )
        if dealt := scores.shape[1] // lanes * lanes:
            lane_peaks = scores[:, :dealt].reshape(len(scores), -1, lanes).max(axis=1)
            peaks[open_queries] = np.maximum(peaks[open_queries], lane_peaks)
            floor = np.partition(peaks, -k, axis=1)[:, -k] - slack
        passed = np.flatnonzero(scores >= floor[open_queries, None].astype(np.float32))
        rows, columns = np.divmod(passed, scores.shape[1])
        alive = rough >= floor[pairs[:, 0]]
        pairs = np.concatenate(
            [pairs[alive], np.column_stack([open_queries[rows], first + columns])]
        )
        rough = np.concatenate([rough[alive], scores.ravel()[passed]])
        if len(pairs) > _CANDIDATES_AT_ONCE:
            pairs, rough, _ = _settle(queries, block, pairs, k, decimals)
    return _settle(queries, block, pairs, k, decimals)


def best_matches(
    queries: pa.Table, block: ItemBlock, k: int, decimals: int | None
) -> pa.Table:
    """Replace each query's ``vector`` by ``k`` rows of ``rank``, ``item_id`` and ``score``.

    Items are ordered by score, rounded to ``decimals`` if given, and then by id.
    """
    vectors = to_matrix(queries["vector"]).astype(np.float64, copy=False)
    found = []
    for first in range(0, len(vectors), _QUERIES_AT_ONCE):
        pairs, scores, places = _search(
            vectors[first : first + _QUERIES_AT_ONCE], block, k, decimals
        )
        found.append((first + pairs[:, 0], places + 1, block[0][pairs[:, 1]], scores))
    rows, ranks, item_ids, scores = map(np.concatenate, zip(*found))
    carried = {
        name: queries[name].take(rows)
        for name in queries.column_names
        if name != "vector"
    }
    return pa.table(
        {
            **carried,
            "rank": ranks.astype(np.int32),
            "item_id": item_ids,
            "score": scores,
        }
    )
