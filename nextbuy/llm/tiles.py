"""Verify a bounded tile of MinHash candidates against their full n-gram sets, without materializing a pair list."""

import numpy as np
import pyarrow as pa

from nextbuy.kernels.arrays import flatten_list_column, to_matrix

# N-grams in more than this many sets of a tile are counted by matrix multiplication; rarer ones are counted pairwise.
_RARE_NGRAM_THRESHOLD = 32
_COLUMN_BATCH_SIZE = 2048


def count_shared_ngrams(
    sizes: np.ndarray, ngrams: np.ndarray, left: slice, right: slice
) -> np.ndarray:
    """Count the n-grams each ``left`` set shares with each later ``right`` set. ``ngrams`` holds the concatenated sets."""
    num_sets = len(sizes)
    order = np.argsort(ngrams, kind="stable")
    ngrams = ngrams[order]
    set_ids = np.repeat(np.arange(num_sets, dtype=np.int32), sizes)[order]
    freqs = np.diff(
        np.flatnonzero(np.concatenate([[True], ngrams[1:] != ngrams[:-1], [True]]))
    )
    shared_counts = np.zeros((num_sets, num_sets), np.int32)

    is_rare = np.repeat((freqs > 1) & (freqs <= _RARE_NGRAM_THRESHOLD), freqs)
    rare_ngrams = ngrams[is_rare]
    rare_set_ids = set_ids[is_rare]
    for lag in range(1, min(_RARE_NGRAM_THRESHOLD, num_sets)):
        is_match = rare_ngrams[lag:] == rare_ngrams[:-lag]
        np.add.at(
            shared_counts.ravel(),
            rare_set_ids[:-lag][is_match] * np.int64(num_sets)
            + rare_set_ids[lag:][is_match],
            np.int32(1),
        )

    common_set_ids = set_ids[np.repeat(freqs > _RARE_NGRAM_THRESHOLD, freqs)]
    common_freqs = freqs[freqs > _RARE_NGRAM_THRESHOLD]
    offsets = np.concatenate([[0], np.cumsum(common_freqs)])
    for start in range(0, len(common_freqs), _COLUMN_BATCH_SIZE):
        batch_freqs = common_freqs[start : start + _COLUMN_BATCH_SIZE]
        incidence = np.zeros((num_sets, len(batch_freqs)), np.float32)
        incidence[
            common_set_ids[offsets[start] : offsets[start + len(batch_freqs)]],
            np.repeat(np.arange(len(batch_freqs)), batch_freqs),
        ] = 1
        shared_counts[left, right] += (incidence[left] @ incidence[right].T).astype(
            np.int32
        )
    return shared_counts[left, right]


def _find_component_roots(adjacency: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return the index of the lowest-ranked node in each node's component, given a symmetric adjacency matrix."""
    index_by_rank = np.argsort(ranks)
    while True:
        min_ranks = np.where(adjacency, ranks, ranks[:, None]).min(
            axis=1, initial=len(ranks)
        )
        min_ranks = min_ranks[index_by_rank[min_ranks]]
        if np.array_equal(min_ranks, ranks):
            return index_by_rank[ranks]
        ranks = min_ranks


def verify_tile(tile: pa.Table, is_cross_block: bool, threshold: float) -> pa.Table:
    """Return each matched ``node`` in a tile, the ``root`` of its component within the tile, and its ``links`` count.

    Input columns are ``node``, ``copies``, ``grams``, ``buckets``, ``seated`` (a bitmask of the LSH bands that routed
    the set to this tile), ``in_second`` (whether the row is in the second block) and ``core``. If ``is_cross_block``
    is true, the two blocks are compared with each other; otherwise the single block is compared with itself. A pair
    can appear in several tiles and is counted only in the tile of its first matching band. Pairs within the same
    ``core`` are already known and are not counted.
    """
    tile = tile.sort_by("in_second")
    num_rows = len(tile)
    split = int(np.searchsorted(tile["in_second"].to_numpy(), True))
    left, right = (
        (slice(0, split), slice(split, num_rows))
        if is_cross_block
        else (slice(0, num_rows),) * 2
    )

    sizes, ngrams = flatten_list_column(tile["grams"])
    shared_counts = count_shared_ngrams(sizes, ngrams, left, right)
    buckets = to_matrix(tile["buckets"])
    band_matches = buckets[left, None] == buckets[None, right]
    adjacency, count_mask = np.zeros((2, num_rows, num_rows), bool)
    adjacency[left, right] = (
        shared_counts / (sizes[left, None] + sizes[None, right] - shared_counts)
        >= threshold
    ) & band_matches.any(axis=2)
    adjacency = np.triu(adjacency, 1)
    count_mask[left, right] = (
        tile["seated"].to_numpy()[left, None] >> band_matches.argmax(axis=2)
    ) & 1
    in_core = tile["core"].is_valid().to_numpy()
    cores = tile["core"].fill_null(0).to_numpy()
    count_mask &= adjacency & ~((cores[:, None] == cores) & in_core[:, None] & in_core)
    adjacency |= adjacency.T

    nodes = tile["node"].combine_chunks()
    copies = tile["copies"].to_numpy()
    ranks = np.argsort(
        np.lexsort([field.to_numpy() for field in reversed(nodes.flatten())])
    ).astype(np.int32)
    roots = nodes.take(_find_component_roots(adjacency, ranks))
    result = pa.table(
        {
            "node": nodes,
            "root": roots,
            "links": count_mask @ copies + copies @ count_mask,
        }
    )
    return result.filter(adjacency.any(axis=1))
