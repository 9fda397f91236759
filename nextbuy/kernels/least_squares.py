"""Per-row weighted least-squares solvers for implicit-feedback ALS.

Given the factors ``Y`` of a row's neighbors (the entities it interacted with) and their confidences ``c``, the row's
optimal vector solves ``(base_gram + Y' diag(c - 1) Y) x = Y' c``. ``base_gram`` is the Gram matrix of all fixed factors
plus the regularization term (Hu, Koren and Volinsky, "Collaborative Filtering for Implicit Feedback Datasets", 2008).

A very large confidence would cause the other terms of that sum to be lost to rounding. Such pairs are therefore summed
separately, in tiers by order of magnitude, and each equation is divided by its largest confidence. This allows any
confidence to be used without clipping.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from nextbuy.kernels.arrays import from_matrix, pack, flatten_list_column

_MAX_BATCH_VALUES = 1 << 16
_HIGH_CONFIDENCE_THRESHOLD = 1e8
_DIGITS_PER_TIER = 4
_ROUNDING_TOLERANCE = 1e-14


def _solve_batch(
    factors: np.ndarray,
    confidence: np.ndarray,
    base_gram: np.ndarray,
    base_inverse: np.ndarray,
) -> np.ndarray:
    """Solve a batch of rows with the same neighbor count, given a factor matrix and a confidence column per row."""
    _, num_neighbors, dim = factors.shape
    factors_t = factors.transpose(0, 2, 1)
    if num_neighbors >= dim:
        return np.linalg.solve(
            base_gram + factors_t @ ((confidence - 1) * factors), factors_t @ confidence
        )
    # Most rows have far fewer neighbors than dimensions. The Woodbury identity reduces their system to that size.
    transformed = (factors.reshape(-1, dim) @ base_inverse).reshape(factors.shape)
    coefficients = np.linalg.solve(
        np.eye(num_neighbors) + (confidence - 1) * (transformed @ factors_t), confidence
    )
    return transformed.transpose(0, 2, 1) @ coefficients


def _compute_tier_sums(
    factors: np.ndarray, confidences: np.ndarray
) -> Iterator[tuple[float, np.ndarray]]:
    """Yield (scale, sums) for each confidence tier.

    ``sums`` concatenates the matrix, right-hand side and total confidence, each divided by the scale, followed by the
    neighbor count.
    """
    magnitudes = 10.0 ** (
        _DIGITS_PER_TIER * np.floor(np.log10(confidences) / _DIGITS_PER_TIER)
    )
    scales = np.where(confidences < _HIGH_CONFIDENCE_THRESHOLD, 1.0, magnitudes)
    for scale in np.unique(scales).tolist():
        vectors = factors[scales == scale].astype(np.float64)
        confidence = (
            confidences[scales == scale] / scale
            if np.isfinite(scale)
            else np.ones(len(vectors))
        )
        matrix = (vectors.T * (confidence - 1 / scale)) @ vectors
        yield scale, np.concatenate(
            [matrix.ravel(), confidence @ vectors, [confidence.sum(), len(confidence)]]
        )


def _solve_tiers(
    tiers: dict[float, np.ndarray], base_gram: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return a row's optimal vector and loss, given the output of ``_compute_tier_sums``.

    In descending order of scale, each high-confidence tier is assigned the basis directions that its neighbors span
    and that no higher tier has been assigned. In this basis a tier contributes only to the directions assigned so far,
    so its rounding errors can't dominate a lower tier.
    """
    dim = len(base_gram)
    basis = np.eye(dim)
    direction_scales = np.ones(dim)
    num_assigned = 0
    terms = []
    for scale in sorted(tiers, reverse=True):
        flat_matrix, tier_rhs, (confidence_sum, count) = np.split(
            tiers[scale], [dim * dim, -2]
        )
        matrix = flat_matrix.reshape(dim, dim)
        unassigned_basis = basis[:, num_assigned:]
        if scale > 1:
            eigenvalues, eigenvectors = np.linalg.eigh(
                unassigned_basis.T @ matrix @ unassigned_basis
            )
            basis[:, num_assigned:] = unassigned_basis @ eigenvectors[:, ::-1]
            tier_rank = np.count_nonzero(
                eigenvalues > _ROUNDING_TOLERANCE * np.trace(matrix)
            )
            direction_scales[num_assigned : num_assigned + tier_rank] = scale
            num_assigned += tier_rank
        terms.append(
            (
                scale,
                num_assigned if scale > 1 else dim,
                matrix,
                tier_rhs,
                confidence_sum,
                count,
            )
        )

    lhs = basis.T @ base_gram @ basis / direction_scales[:, None]
    rhs = np.zeros(dim)
    for scale, tier_dim, matrix, tier_rhs, _, _ in terms:
        tier_basis = basis[:, :tier_dim]
        weights = np.divide(
            scale,
            direction_scales[:tier_dim],
            out=np.ones(tier_dim),
            where=direction_scales[:tier_dim] != scale,
        )
        lhs[:tier_dim, :tier_dim] += weights[:, None] * (
            tier_basis.T @ matrix @ tier_basis
        )
        rhs[:tier_dim] += weights * (tier_rhs @ tier_basis)
    vector = basis @ np.linalg.solve(lhs, rhs)

    loss = float(vector @ base_gram @ vector)
    for scale, _, matrix, tier_rhs, confidence_sum, count in terms:
        tier_loss = float(
            confidence_sum - 2 * tier_rhs @ vector + vector @ matrix @ vector
        )
        # An exactly fitted pair contributes -1, cancelling the 1 that the ``base_gram`` term added for it.
        loss += (
            scale * tier_loss
            if scale == 1 or abs(tier_loss) > 100 * _ROUNDING_TOLERANCE * confidence_sum
            else -count
        )
    return vector, loss


def _build_solution_table(
    rows: pa.Table, vectors: np.ndarray, losses: np.ndarray, counts: np.ndarray
) -> pa.Table:
    passthrough_cols = {
        "lang": rows["lang"],
        "id": rows["id"],
        "needed_by": rows["needed_by"].cast(pa.list_(pa.int32())),
    }
    return with_vectors(
        pa.table(
            passthrough_cols | {"n_pairs": counts.astype(np.int64), "loss": losses}
        ),
        vectors,
    )


def solve_rows(
    rows: pa.Table, ids: np.ndarray, fixed_factors: np.ndarray, base_gram: np.ndarray
) -> pa.Table:
    """Compute each row's optimal vector, in the dtype of ``fixed_factors``, and its contribution to the loss."""
    counts, neighbor_ids = flatten_list_column(rows["partners"])
    positions = np.searchsorted(ids, neighbor_ids)
    confidences = flatten_list_column(rows["confidences"])[1]
    offsets = np.cumsum(counts) - counts
    base_inverse = np.linalg.inv(base_gram)
    vectors = np.empty((len(counts), len(base_gram)), fixed_factors.dtype)
    losses = np.empty(len(counts))
    below_threshold = (
        np.maximum.reduceat(confidences, offsets) < _HIGH_CONFIDENCE_THRESHOLD
    )
    for count in np.unique(counts).tolist():
        same_count_rows = np.flatnonzero(below_threshold & (counts == count))
        batch_size = max(1, _MAX_BATCH_VALUES // (count * len(base_gram)))
        for start in range(0, len(same_count_rows), batch_size):
            batch_rows = same_count_rows[start : start + batch_size]
            pair_indices = offsets[batch_rows, None] + np.arange(count)
            factors = fixed_factors[positions[pair_indices]].astype(np.float64)
            confidence = confidences[pair_indices, None]
            solution = _solve_batch(factors, confidence, base_gram, base_inverse)
            vectors[batch_rows] = solution[:, :, 0]
            losses[batch_rows] = (confidence * (1 - factors @ solution)).sum(
                axis=(1, 2)
            )
    for row in np.flatnonzero(~below_threshold):
        pair_indices = slice(offsets[row], offsets[row] + counts[row])
        vectors[row], losses[row] = _solve_tiers(
            dict(
                _compute_tier_sums(
                    fixed_factors[positions[pair_indices]], confidences[pair_indices]
                )
            ),
            base_gram,
        )
    return _build_solution_table(rows, vectors, losses, counts)


def compute_slice_sums(
    rows: pa.Table, ids: np.ndarray, fixed_factors: np.ndarray
) -> pa.Table:
    """Compute partial normal equations for each slice of a long row, as ``scale`` and ``sums`` per tier."""
    counts, neighbor_ids = flatten_list_column(rows["partners"])
    split_points = np.cumsum(counts)[:-1]
    positions = np.split(np.searchsorted(ids, neighbor_ids), split_points)
    confidences = np.split(flatten_list_column(rows["confidences"])[1], split_points)
    tiers = [
        (row, *tier)
        for row in range(len(rows))
        for tier in _compute_tier_sums(fixed_factors[positions[row]], confidences[row])
    ]
    row_indices, scales, sums = map(np.array, zip(*tiers))
    keys = {name: rows[name].take(row_indices) for name in ("lang", "id")}
    return pa.table({**keys, "scale": scales, "sums": from_matrix(sums)})


def solve_from_sums(rows: pa.Table, base_gram: np.ndarray, dtype: np.dtype) -> pa.Table:
    """Like ``solve_rows``, for long rows whose ``compute_slice_sums`` output is aggregated into a ``tiers`` list."""
    solutions = []
    for row_tiers in rows["tiers"]:
        tiers = {
            tier["scale"].as_py(): tier["sums"].values.to_numpy() for tier in row_tiers
        }
        solutions.append(
            (*_solve_tiers(tiers, base_gram), sum(sums[-1] for sums in tiers.values()))
        )
    vectors, losses, counts = map(np.array, zip(*solutions))
    return _build_solution_table(rows, vectors.astype(dtype), losses, counts)


def gram(vectors: np.ndarray) -> np.ndarray:
    """Compute the Gram matrix (the sum of the vectors' outer products) in double precision."""
    vectors_f64 = vectors.astype(np.float64, copy=False)
    return vectors_f64.T @ vectors_f64


def with_vectors(rows: pa.Table, vectors: np.ndarray) -> pa.Table:
    """Append a packed ``vector`` column and a ``gram`` column with the serialized Gram matrix in the first row only.

    The Gram matrix is computed here because the vectors are already in memory.
    """
    gram_column = pa.array(
        [gram(vectors).tobytes()] + [None] * (len(rows) - 1), pa.binary()
    )
    return rows.append_column("vector", pack(vectors)).append_column(
        "gram", gram_column
    )


def sum_gram_matrices(partials: pa.Table) -> np.ndarray:
    """Sum partial Gram matrices in ``id`` order, so that floating-point rounding is deterministic."""
    total = sum(
        np.frombuffer(partial.as_buffer()) for partial in partials.sort_by("id")["gram"]
    )
    return total.reshape(round(len(total) ** 0.5), -1)
