"""Word n-gram hashing and MinHash signatures with locality-sensitive hashing (LSH) banding."""

import math
from dataclasses import dataclass

import numpy as np
import xxhash

from nextbuy.llm.measures import window_hashes

# A set's bands are tracked as a bitmask in a signed 64-bit integer.
MAX_BANDS = 63

_NGRAM_BATCH_SIZE = 512


@dataclass(frozen=True)
class Banding:
    """LSH parameters. Two sets are a candidate pair if all ``rows`` hashes match in at least one of the ``bands``."""

    bands: int
    rows: int

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity become a candidate pair."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> "Banding":
        """Return the banding with the most rows (fewest false positives) that reaches ``recall`` at ``threshold``."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                "The threshold must be above 0 and at most 1, and the recall between 0 and 1."
            )
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, min(MAX_BANDS, max_hashes // rows) + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"No banding of {max_hashes} hashes has a recall of {recall} at a similarity of {threshold}."
        )


def hash_ngrams(text: bytes, ngram_size: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of word n-grams. Text shorter than ``ngram_size`` is one n-gram.

    Words are split on ASCII whitespace and are not normalized.
    """
    words = text.split()
    hashes = np.sort(window_hashes(words, min(ngram_size, len(words))))
    return hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])]


def _generate_hash_multipliers(label: str, *shape: int) -> np.ndarray:
    """Generate deterministic pseudo-random multipliers that are stable across NumPy versions."""
    multipliers = [
        xxhash.xxh3_64_intdigest(label.encode(), seed) | 1
        for seed in range(math.prod(shape))
    ]
    return np.array(multipliers, np.uint64).reshape(shape)


class MinHasher:
    """Computes a set's LSH bucket for each band."""

    def __init__(self, banding: Banding):
        self._scales = _generate_hash_multipliers(
            "scales", banding.bands * banding.rows
        ).astype(np.uint32)
        self._shifts = _generate_hash_multipliers(
            "shifts", banding.bands * banding.rows
        ).astype(np.uint32)
        self._mixers = _generate_hash_multipliers("mixers", banding.bands, banding.rows)

    def buckets(self, ngram_hashes: np.ndarray) -> np.ndarray:
        """Return one 64-bit bucket id per band. Each band has its own hash function, so bands don't share buckets."""
        hashes_32 = ngram_hashes.astype(np.uint32)[:, None]
        signature = np.full(len(self._scales), np.iinfo(np.uint32).max, np.uint32)
        for start in range(0, len(hashes_32), _NGRAM_BATCH_SIZE):
            permuted = hashes_32[start : start + _NGRAM_BATCH_SIZE] * self._scales
            permuted += self._shifts
            np.minimum(signature, permuted.min(axis=0), out=signature)
        return (
            (signature.reshape(self._mixers.shape) * self._mixers)
            .sum(axis=1)
            .view(np.int64)
        )
