"""Compute the singular values and right singular vectors of a small square matrix via bidiagonalisation.

Householder reflections reduce the matrix to bidiagonal form. The differential qd algorithm with shifts (dqds:
Fernando and Parlett, 1994) then computes even its smallest singular values to nearly full relative precision,
because it never forms the Gram matrix and only ever subtracts shifts. A twisted factorisation (Dhillon and
Parlett, 2004) gives each singular vector in a single sweep from both ends.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

EPSILON = float(np.finfo(float).eps)
# A squared off-diagonal entry is treated as zero when it is this small relative to the eigenvalues it couples.
DEFLATION_TOLERANCE = (4 * EPSILON) ** 2
# Values with a relative gap below this form a cluster, whose vectors need explicit reorthogonalisation.
CLUSTER_GAP = 1e-3
INVERSE_ITERATIONS = 3
# Number of reflectors per panel. Each panel is applied as a single matrix product.
PANEL_SIZE = 32


def right_singular_pairs(
    matrix: np.ndarray, count: int, threshold: float = 0.0
) -> tuple[np.ndarray, np.ndarray]:
    """Return all singular values, descending, and column vectors for the top ``count`` above ``threshold``."""
    scale = np.abs(matrix).max(initial=0.0) or 1.0
    diagonal, superdiagonal, reflectors = bidiagonalise(matrix / scale)
    eigenvalues = dqds(diagonal, superdiagonal)
    values = scale * np.sqrt(eigenvalues)
    return values, apply_reflectors(
        compute_singular_vectors(
            diagonal, superdiagonal, eigenvalues[values > threshold][:count]
        ),
        reflectors,
    )


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the diagonal and superdiagonal of B, where the square ``matrix`` is U B V' for orthogonal U and V.

    V is not formed explicitly. The third result holds its reflectors, one per row, for :func:`apply_reflectors`.
    """
    trailing = np.array(matrix, float)
    size = len(matrix)
    diagonal = np.zeros(size)
    superdiagonal = np.zeros(size)
    reflectors = np.zeros((size, size))
    for start in range(0, size, PANEL_SIZE):
        # Within a panel the matrix is `trailing - left.T @ right`; only its next column and row are computed.
        left, right = np.zeros((2, 2 * PANEL_SIZE, len(trailing)))
        for step in range(min(PANEL_SIZE, len(trailing))):
            rows = slice(step, None)
            cols = slice(step + 1, None)
            reflector, diagonal[start + step] = _householder_reflector(
                trailing[rows, step] - right[:, step] @ left[:, rows]
            )
            right[2 * step] = 2 * (
                reflector @ trailing[rows] - left[:, rows] @ reflector @ right
            )
            left[2 * step, rows] = reflector
            if step + 1 < len(trailing):
                reflector, superdiagonal[start + step] = _householder_reflector(
                    trailing[step, cols] - left[:, step] @ right[:, cols]
                )
                left[2 * step + 1] = 2 * (
                    trailing[:, cols] @ reflector - right[:, cols] @ reflector @ left
                )
                right[2 * step + 1, cols] = reflectors[
                    start + step, start + step + 1 :
                ] = reflector
        trailing = (
            trailing[PANEL_SIZE:, PANEL_SIZE:]
            - left[:, PANEL_SIZE:].T @ right[:, PANEL_SIZE:]
        )
    return diagonal, superdiagonal[:-1], reflectors


def apply_reflectors(vectors: np.ndarray, reflectors: np.ndarray) -> np.ndarray:
    """Apply Householder ``reflectors`` (one unit vector per row) to the columns of ``vectors`` in reverse order."""
    for start in reversed(range(0, len(reflectors), PANEL_SIZE)):
        panel = reflectors[start : start + PANEL_SIZE]
        triangular_factor = np.triu(panel @ panel.T, 1) + np.eye(len(panel)) / 2
        vectors = vectors - panel.T @ np.linalg.solve(
            triangular_factor, panel @ vectors
        )
    return vectors


def dqds(diagonal: np.ndarray, superdiagonal: np.ndarray) -> np.ndarray:
    """Return the squared singular values of a bidiagonal matrix in descending order."""
    blocks = (
        [((diagonal**2).tolist(), (superdiagonal**2).tolist(), 0.0)]
        if len(diagonal)
        else []
    )
    eigenvalues = []
    while blocks:
        q, e, total_shift = blocks.pop()
        if not e:
            eigenvalues.append(q[0] + total_shift)
            continue
        split, shift = _find_split_or_shift(q, e, total_shift)
        if split:
            blocks += [
                (q[:split], e[: split - 1], total_shift),
                (q[split:], e[split:], total_shift),
            ]
            continue
        while not (transformed := _transform(q, e, shift)):
            shift /= 2
        blocks.append((*transformed, total_shift + shift))
    return np.sort(eigenvalues)[::-1]


def compute_singular_vectors(
    diagonal: np.ndarray, superdiagonal: np.ndarray, eigenvalues: np.ndarray
) -> np.ndarray:
    """Return the unit right singular vectors of a bidiagonal matrix as columns.

    ``eigenvalues`` are the squared singular values, which must be positive and in descending order.
    """
    vectors = np.zeros((len(diagonal), len(eigenvalues)), order="F")
    rng = np.random.default_rng(0)
    for index, eigenvalue in enumerate(eigenvalues):
        cluster = vectors[
            :, np.count_nonzero(eigenvalues >= eigenvalue * (1 + CLUSTER_GAP)) : index
        ]
        twisted = TwistedFactorization.of(diagonal, superdiagonal, eigenvalue)
        tolerance = 16 * len(diagonal) * EPSILON * eigenvalue
        vector = _normalise(twisted.null_vector())
        residual = abs(twisted.pivots[twisted.twist] * vector[twisted.twist])
        if residual > tolerance or np.linalg.norm(cluster.T @ vector) > math.sqrt(
            EPSILON
        ):
            # The eigenvalue is numerically repeated: either the shift fell midway between near-equal eigenvalues,
            # whose effects on the pivots cancel, or the vector is not orthogonal to earlier ones in the cluster.
            # Fall back to inverse iteration from a random start to find a vector in the eigenspace.
            perturbed = TwistedFactorization.of(
                diagonal, superdiagonal, eigenvalue + tolerance
            )
            vector = rng.standard_normal(len(diagonal))
            for _ in range(INVERSE_ITERATIONS):
                vector = _normalise(perturbed.solve(_orthogonalise(cluster, vector)))
        vectors[:, index] = _normalise(
            _orthogonalise(cluster, _orthogonalise(cluster, vector))
        )
    return vectors


@dataclass(frozen=True)
class TwistedFactorization:
    """Factorisation N D N' of B'B - shift * I, where N eliminates from the top and bottom toward row ``twist``.

    The twist index is the row with the smallest pivot, where the eigenvector nearest the shift has its
    largest component.
    """

    multipliers: list[float]
    pivots: list[float]
    twist: int

    @classmethod
    def of(
        cls, diagonal: np.ndarray, superdiagonal: np.ndarray, shift: float
    ) -> TwistedFactorization:
        q = (diagonal**2).tolist()
        e = (superdiagonal**2).tolist()
        tiny = EPSILON**2 * shift
        stationary = [-shift]
        progressive = [q[-1] - shift]
        forward_pivots = []
        backward_pivots = []
        # Replace zeros with `tiny` in numerators as well as denominators, so they cancel where the matrix splits.
        for row in range(len(e)):
            previous = stationary[-1] or tiny
            forward_pivots.append(q[row] + previous or tiny)
            stationary.append(previous / forward_pivots[-1] * e[row] - shift)
        for row in reversed(range(len(e))):
            previous = progressive[-1] or tiny
            backward_pivots.append(e[row] + previous or tiny)
            progressive.append(previous / backward_pivots[-1] * q[row] - shift)
        twist_pivots = np.add(stationary, progressive[::-1]) + shift
        twist = int(np.abs(twist_pivots).argmin())
        pivots_above = forward_pivots[:twist]
        pivots_below = backward_pivots[::-1][twist:]
        multipliers = (
            diagonal[:-1] * superdiagonal / np.array(pivots_above + pivots_below)
        )
        return cls(
            multipliers.tolist(),
            [*pivots_above, float(twist_pivots[twist]) or tiny, *pivots_below],
            twist,
        )

    def null_vector(self) -> np.ndarray:
        """Return the vector that the shifted matrix maps to zero in every row except the twist index."""
        return self._outward(
            [float(row == self.twist) for row in range(len(self.pivots))]
        )

    def solve(self, rhs: np.ndarray) -> np.ndarray:
        values = rhs.tolist()
        for row in range(self.twist):
            values[row + 1] -= self.multipliers[row] * values[row]
        for row in reversed(range(self.twist, len(self.multipliers))):
            values[row] -= self.multipliers[row] * values[row + 1]
        return self._outward(np.divide(values, self.pivots).tolist())

    def _outward(self, values: list[float]) -> np.ndarray:
        for row in reversed(range(self.twist)):
            values[row] -= self.multipliers[row] * values[row + 1]
        for row in range(self.twist, len(self.multipliers)):
            values[row + 1] -= self.multipliers[row] * values[row]
        return np.array(values)


def _find_split_or_shift(
    q: list[float], e: list[float], total_shift: float
) -> tuple[int, float]:
    """Return ``(row, 0.0)`` if the block splits, otherwise ``(0, shift)`` with a shift below its smallest eigenvalue.

    Uses the Laguerre shift, which converges quickly even on clusters. It needs the traces of the inverse and of
    its square, both obtained from one unshifted sweep. For a column c of the bidiagonal matrix's inverse, the
    pivot is 1 / c'c and the cross term is the sum of (b'c / c'c) squared over the preceding columns b.
    """
    pivot, cross_term = q[0], 0.0
    pivots, cross_terms = [pivot], [cross_term]
    for e_i, q_next in zip(e, q[1:]):
        if e_i <= DEFLATION_TOLERANCE * (pivot + total_shift) and _is_negligible(
            e_i, pivot, q_next, total_shift
        ):
            return len(pivots), 0.0
        q_hat = pivot + e_i
        cross_term = (e_i / q_hat) * (q_next / q_hat) * (cross_term + 1)
        pivot = q_next * (pivot / q_hat)
        pivots.append(pivot)
        cross_terms.append(cross_term)
    return 0, _laguerre_shift(np.array(pivots), np.array(cross_terms))


def _is_negligible(e_i: float, pivot: float, q_next: float, total_shift: float) -> bool:
    return e_i <= DEFLATION_TOLERANCE * max(
        pivot, total_shift * total_shift / (total_shift + q_next or 1.0)
    )


def _laguerre_shift(pivots: np.ndarray, cross_terms: np.ndarray) -> float:
    """Return the Laguerre shift, rounded conservatively. Traces are scaled by the smallest pivot to avoid overflow."""
    size, min_pivot = len(pivots), float(pivots.min())
    if not min_pivot:
        return 0.0
    squared_norms = min_pivot / pivots
    margin = 4 * size * EPSILON
    trace = float(squared_norms.sum())
    trace_of_square = float((squared_norms**2 * (1 + 2 * cross_terms)).sum())
    discriminant = max(
        size * (1 + margin) * min(trace**2, trace_of_square) - trace**2, 0.0
    )
    return (
        (1 - margin) * min_pivot * size / (trace + math.sqrt((size - 1) * discriminant))
    )


def _transform(
    q: list[float], e: list[float], shift: float
) -> tuple[list[float], list[float]] | None:
    """Run one dqds sweep, lowering all eigenvalues by ``shift``. Return ``None`` if any would become negative."""
    new_q, new_e, pivot = [], [], q[0] - shift
    for e_i, q_next in zip(e, q[1:]):
        if pivot < 0:
            return None
        new_q.append(pivot + e_i)
        new_e.append(q_next * (e_i / new_q[-1]))
        pivot = q_next * (pivot / new_q[-1]) - shift
    return None if pivot < 0 else ([*new_q, pivot], new_e)


def _householder_reflector(vector: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the unit Householder vector that maps ``vector`` onto the first axis, and the resulting first entry.

    The Householder vector is all zeros if ``vector`` already lies on that axis.
    """
    if not vector[1:].any():
        return np.zeros(len(vector)), vector[0]
    reflector = _normalise(vector)
    reflector[0] += math.copysign(1.0, reflector[0])
    reflector = _normalise(reflector)
    return reflector, vector[0] - 2 * reflector[0] * (reflector @ vector)


def _normalise(vector: np.ndarray) -> np.ndarray:
    scaled = vector / np.abs(vector).max()
    return scaled / np.linalg.norm(scaled)


def _orthogonalise(basis: np.ndarray, vector: np.ndarray) -> np.ndarray:
    return vector - basis @ (basis.T @ vector)
