"""Rank-one update of an eigendecomposition, following Bunch, Nielsen and Sorensen (1978).

In the old eigenbasis the new matrix is diagonal plus z z'. Its eigenvalues are the roots of the secular equation
1 + sum(z[j]^2 / (old[j] - x)) = 0, one above each old eigenvalue, and its eigenvectors are derived from them.
"""

import numpy as np

EPSILON = np.finfo(np.float64).eps
MAX_ITERATIONS = 100
# Roots are solved in groups of about this many root-to-pole distances, so each group fits in the CPU cache.
GROUP_CELLS = 1 << 15


def add_outer_product(
    values: np.ndarray, vectors: np.ndarray, update: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues (ascending) and eigenvectors (as columns) after adding `outer(update, update)`."""
    scale = max(values[-1], update @ update)
    if not scale:
        return values, vectors
    # Column-major order keeps each eigenvector contiguous in memory for fast selection and reordering.
    poles = values / scale
    vectors = vectors.copy(order="F")
    z = update @ vectors / np.sqrt(scale)
    if len(active := _deflate(poles, vectors, z)):
        roots, distances = solve_secular_equation(poles[active], z[active] ** 2)
        vectors.T[active] = (
            _compute_eigenvectors(poles[active], z[active], distances).T
            @ vectors.T[active]
        )
        poles[active] = roots
    order = np.argsort(poles)
    return poles[order] * scale, vectors[:, order]


def solve_secular_equation(
    poles: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all roots and a row of `poles - root` for each. Requires strictly ascending poles and positive weights."""
    size = len(poles)
    # The last root is within sum(weights) of the last pole, so a zero-weight pole can bound its interval.
    gaps = np.append(np.diff(poles), 4 * weights.sum())
    roots = np.empty(size)
    distances = np.empty((size, size))
    for group in np.array_split(np.arange(size), 1 + size * size // GROUP_CELLS):
        roots[group], distances[group] = _find_roots_above(
            group, gaps[group], poles, weights
        )
    return roots, distances


def _find_roots_above(
    group: np.ndarray, gaps: np.ndarray, poles: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the root in the interval above each pole in `group`, and a row of `poles - root` for each.

    Each root is computed as a shift from its nearest pole, which keeps small distances accurate. Each iteration solves
    an approximation with the two adjacent poles (Li, LAPACK Working Note 89), or bisects if that leaves the bracket.
    """
    closer_to_next = (
        np.reciprocal(poles - poles[group, None] - gaps[:, None] / 2) @ weights < -1
    )
    origins = poles[group + closer_to_next]
    shifted_poles = poles - origins[:, None]
    left = np.where(closer_to_next, -gaps, 0)
    right = np.where(closer_to_next, 0, gaps)
    low, high = left / 2, right / 2
    # Reciprocal distances to the poles below and above each root; each array is zero where the other is nonzero.
    inv_below = np.empty_like(shifted_poles)
    inv_above = np.empty_like(shifted_poles)

    shifts = (low + high) / 2
    for _ in range(MAX_ITERATIONS):
        np.reciprocal(
            np.subtract(shifted_poles, shifts[:, None], out=inv_above), out=inv_above
        )
        inv_above -= np.minimum(inv_above, 0, out=inv_below)
        negative_sum = inv_below @ weights
        positive_sum = inv_above @ weights
        residual = 1 + negative_sum + positive_sum
        converged = np.abs(residual) <= 8 * EPSILON * (1 - negative_sum + positive_sum)
        if converged.all():
            break
        low = np.where(residual < 0, shifts, low)
        high = np.where(residual > 0, shifts, high)

        left_weight = (
            np.square(inv_below, out=inv_below) @ weights * (left - shifts) ** 2
        )
        right_weight = (
            np.square(inv_above, out=inv_above) @ weights * (right - shifts) ** 2
        )
        quadratic = (
            residual - left_weight / (left - shifts) - right_weight / (right - shifts)
        )
        linear = quadratic * (left + right) + left_weight + right_weight
        constant = left_weight * right + right_weight * left
        radical = np.sqrt(np.abs(linear**2 - 4 * quadratic * constant))
        with np.errstate(divide="ignore", invalid="ignore"):
            next_shifts = np.where(
                linear > 0,
                2 * constant / (linear + radical),
                (linear - radical) / (2 * quadratic),
            )
        next_shifts = np.where(
            (low < next_shifts) & (next_shifts < high), next_shifts, (low + high) / 2
        )
        shifts = np.where(converged, shifts, next_shifts)
    return origins + shifts, shifted_poles - shifts[:, None]


def _deflate(poles: np.ndarray, vectors: np.ndarray, z: np.ndarray) -> np.ndarray:
    """Return the indices of the eigenpairs that the update changes, skipping those with a negligible z component.

    For repeated eigenvalues, an in-place Householder reflection confines the update to a single eigenvector.
    """
    tolerance = 8 * EPSILON
    active = np.flatnonzero(np.abs(z) * np.linalg.norm(z) > tolerance)
    cluster_starts = np.flatnonzero(np.diff(poles[active], prepend=-np.inf) > tolerance)
    cluster_sizes = np.diff(cluster_starts, append=len(active))
    for start, size in zip(
        cluster_starts[cluster_sizes > 1], cluster_sizes[cluster_sizes > 1], strict=True
    ):
        cluster = active[start : start + size]
        reflector = z[cluster]
        signed_norm = np.copysign(np.linalg.norm(reflector), reflector[0])
        reflector[0] += signed_norm
        vectors[:, cluster] -= np.outer(
            vectors[:, cluster] @ reflector, 2 * reflector / (reflector @ reflector)
        )
        z[cluster[0]] = -signed_norm
    return active[cluster_starts]


def _compute_eigenvectors(
    poles: np.ndarray, z: np.ndarray, distances: np.ndarray
) -> np.ndarray:
    """Build eigenvectors from the z for which the computed roots are exact, ensuring orthogonality (Gu and Eisenstat)."""
    ratios = distances / (poles - poles[:, None] - np.eye(len(poles)))
    vectors = (np.copysign(np.sqrt(ratios.prod(axis=0)), z) / distances).T
    return vectors / np.linalg.norm(vectors, axis=0)
