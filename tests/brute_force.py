"""Brute-force reference implementations used to verify the numerical results of the Spark jobs."""

import math
from fractions import Fraction

import numpy as np


def solve_factor(
    fixed_factors: dict[int, np.ndarray],
    confidence: dict[int, float],
    regularization: float,
) -> np.ndarray:
    """Return the factor that minimizes one row's loss over all fixed factors, observed or not."""
    matrix = np.array(list(fixed_factors.values()), dtype=np.float64)
    weights = np.array([confidence.get(factor_id, 1.0) for factor_id in fixed_factors])
    preferences = np.array(
        [factor_id in confidence for factor_id in fixed_factors], dtype=np.float64
    )
    normal_matrix = (matrix.T * weights) @ matrix + regularization * np.eye(
        matrix.shape[1]
    )
    return np.linalg.solve(normal_matrix, matrix.T @ (weights * preferences))


def solve_factor_exact(
    fixed_factors: dict[int, list], confidence: dict[int, float], regularization: float
) -> np.ndarray:
    """Compute ``solve_factor`` in rational arithmetic, which stays exact for arbitrarily large confidence values."""
    matrix = np.array(
        [
            [Fraction(float(value)) for value in vector]
            for vector in fixed_factors.values()
        ]
    )
    weights = np.array(
        [Fraction(confidence.get(factor_id, 1)) for factor_id in fixed_factors]
    )
    preferences = np.array(
        [Fraction(factor_id in confidence) for factor_id in fixed_factors]
    )
    normal_matrix = (matrix.T * weights) @ matrix + np.diag(
        [Fraction(regularization)] * matrix.shape[1]
    )
    augmented = np.column_stack([normal_matrix, matrix.T @ (weights * preferences)])
    for i in range(len(augmented)):
        pivot_row = augmented[i] / augmented[i, i]
        augmented -= np.outer(augmented[:, i], pivot_row)
        augmented[i] = pivot_row
    return augmented[:, -1].astype(float)


def solve_side(
    confidence: dict[tuple, float],
    side: int,
    fixed_factors: dict,
    regularization: float,
) -> dict:
    """Solve for all session (side 0) or item (side 1) factors, holding the other side's factors fixed."""
    confidence_by_row: dict[int, dict] = {}
    for pair, value in confidence.items():
        if pair[1 - side] in fixed_factors:
            confidence_by_row.setdefault(pair[side], {})[pair[1 - side]] = value
    return {
        row_id: solve_factor(fixed_factors, observed, regularization)
        for row_id, observed in confidence_by_row.items()
    }


def loss(
    confidence: dict[tuple, float],
    session_factors: dict,
    item_factors: dict,
    regularization: float,
) -> float:
    """Return the regularized implicit ALS loss over all session-item pairs."""
    squared_error = sum(
        confidence.get((seq, item_id), 1.0)
        * (((seq, item_id) in confidence) - np.dot(session_factor, item_factor)) ** 2
        for seq, session_factor in session_factors.items()
        for item_id, item_factor in item_factors.items()
    )
    return squared_error + regularization * sum(
        np.dot(vector, vector)
        for vector in [*session_factors.values(), *item_factors.values()]
    )


def top_k_items(
    query, item_factors: dict, k: int = 10, decimals: int = 12
) -> list[int]:
    """Return the ``k`` item IDs with the highest dot product with ``query``, breaking ties by ascending ID."""
    scores = {
        item_id: math.fsum(float(x) * float(y) for x, y in zip(query, vector))
        for item_id, vector in item_factors.items()
    }
    return sorted(
        item_factors, key=lambda item_id: (-round(scores[item_id], decimals), item_id)
    )[:k]


def ndcg(
    item_ids: list[int], purchased_id: int | None, domains: dict[int, str | None]
) -> float:
    """Return the graded NDCG of a ranking, normalized by the ideal ordering of the same items."""
    domain = domains.get(purchased_id)
    relevances = [
        12 * (item_id == purchased_id)
        + (domain is not None and domains.get(item_id) == domain)
        for item_id in item_ids
    ]

    def dcg(values: list[int]) -> float:
        return sum(value / math.log2(rank + 2) for rank, value in enumerate(values))

    return (
        dcg(relevances) / dcg(sorted(relevances, reverse=True))
        if any(relevances)
        else 0.0
    )
