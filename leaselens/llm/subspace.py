"""Matrix-free computation of a covariance matrix's top eigenpairs by Chebyshev-filtered subspace iteration.

Each iteration applies a Chebyshev polynomial of the matrix to a block of vectors. The polynomial is bounded
by [-1, 1] on the unwanted part of the spectrum and has the fastest possible growth above it. The block is then
reorthonormalized with QR, and Rayleigh-Ritz extracts the best eigenvector approximations in its span. A pair is
locked once its residual shows that it has converged. See Zhou and Saad, "A Chebyshev-Davidson Algorithm for
Large Symmetric Eigenproblems" (2007).
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np

MatMulFn = Callable[[np.ndarray], np.ndarray]

# An eigenpair has converged once its residual norm is at most this fraction of the largest eigenvalue.
TOLERANCE = 2e-14

# A pass costs the same regardless of block width, and oversampling widens the gap to the damped interval.
_VECTORS_PER_PAIR = 3

_MAX_DEGREE = 8

# Maximum amplification of the first unconverged pair relative to the last in one iteration.
# Beyond this, the last pair would be lost to rounding error.
_MAX_GAIN = 1e8

# Minimum relative gap between the damped interval and the smallest wanted eigenvalue, even if that value is repeated.
_MIN_GAP = 0.02


class Eigenpairs(NamedTuple):
    """Descending ``values``, unit column ``vectors``, their ``residuals``, and the number of ``passes`` used."""

    values: np.ndarray
    vectors: np.ndarray
    residuals: np.ndarray
    passes: int


def compute_top_eigenpairs(
    matmul: MatMulFn, dimensions: int, num_pairs: int, max_passes: int = 1000
) -> Eigenpairs:
    """Compute the ``num_pairs`` largest eigenpairs of a symmetric positive semidefinite matrix to double precision.

    Signs are normalized so that each vector's largest-magnitude entry is positive. Raises RuntimeError
    if any pair has not converged after ``max_passes`` multiplications.
    """
    rng = np.random.default_rng(0)
    operator = _LanczosOperator(matmul, rng.standard_normal(dimensions))
    block = rng.standard_normal(
        (dimensions, min(dimensions, _VECTORS_PER_PAIR * num_pairs))
    )
    values = np.empty(0)
    locked = np.empty((dimensions, 0))
    residuals = np.empty(0)
    while True:
        basis = np.linalg.qr(np.hstack([locked, block])).Q[:, len(values) :]
        ritz_values, block, image = _rayleigh_ritz(basis, operator.times(locked, basis))
        residual_norms = np.linalg.norm(image - block * ritz_values, axis=0)
        max_value = max([*values, *ritz_values])
        num_converged = int(
            np.cumprod(
                residual_norms[: num_pairs - len(values)] <= TOLERANCE * max_value
            ).sum()
        )
        values = np.append(values, ritz_values[:num_converged])
        residuals = np.append(residuals, residual_norms[:num_converged])
        locked = np.hstack([locked, block[:, :num_converged]])
        if len(values) == num_pairs:
            order = np.argsort(-values, kind="stable")
            signs = np.sign(locked[np.abs(locked).argmax(axis=0), np.arange(num_pairs)])
            return Eigenpairs(
                values[order],
                (locked * signs)[:, order],
                residuals[order],
                operator.passes,
            )
        if operator.passes >= max_passes:
            raise RuntimeError(
                f"only {len(values)} of {num_pairs} eigenpairs were certified in {operator.passes} passes"
            )

        wanted = slice(num_converged, num_converged + num_pairs - len(values))
        damping = _Damping.below(
            ritz_values[wanted],
            ritz_values[-1],
            operator.floor(),
            TOLERANCE * max_value,
        )
        degree = damping.degree(
            ritz_values[wanted], residual_norms[wanted].max() / (TOLERANCE * max_value)
        )
        block = damping.apply(
            partial(operator.times, locked),
            block[:, num_converged:],
            image[:, num_converged:],
            degree,
        )


def _rayleigh_ritz(
    basis: np.ndarray, image: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the descending Ritz values for an orthonormal basis, the Ritz vectors, and the vectors' image."""
    projected = basis.T @ image
    values, rotation = np.linalg.eigh((projected + projected.T) / 2)
    return values[::-1], basis @ rotation[:, ::-1], image @ rotation[:, ::-1]


class _Damping(NamedTuple):
    """The interval of the spectrum that the Chebyshev filter damps."""

    centre: float
    radius: float

    @classmethod
    def below(
        cls,
        wanted_values: np.ndarray,
        min_ritz_value: float,
        lower_bound: float,
        abs_tol: float,
    ) -> "_Damping":
        low = lower_bound if lower_bound < min_ritz_value else 0.0
        high = min(
            min_ritz_value, wanted_values[-1] - _MIN_GAP * (wanted_values[-1] - low)
        )
        radius = max((high - low) / 2, abs_tol / 100)
        return cls(low + radius, radius)

    def degree(self, wanted_values: np.ndarray, reduction_factor: float) -> int:
        """Choose the degree that shrinks the residuals by ``reduction_factor``, capped for numerical stability."""
        max_rate, min_rate = np.arccosh(
            np.maximum(
                (wanted_values[[0, -1]] - self.centre) / self.radius, 1 + _MIN_GAP
            )
        )
        required_degree = np.ceil(np.log(4 * reduction_factor) / min_rate)
        max_stable_degree = np.log(_MAX_GAIN) / max(max_rate - min_rate, _MIN_GAP)
        return max(int(min(required_degree, max_stable_degree, _MAX_DEGREE)), 1)

    def apply(
        self, matmul: MatMulFn, block: np.ndarray, image: np.ndarray, degree: int
    ) -> np.ndarray:
        """Apply the three-term Chebyshev recurrence. The first step reuses ``image``; each later step costs a pass."""
        previous = block
        current = (image - self.centre * block) / self.radius
        for _ in range(degree - 1):
            norms = np.maximum(np.linalg.norm(current, axis=0), 1)
            previous = previous / norms
            current = current / norms
            previous, current = (
                current,
                2 * (matmul(current) - self.centre * current) / self.radius - previous,
            )
        return current


class _LanczosOperator:
    """Matrix operator that counts passes and adds a Lanczos vector to each one to estimate the smallest eigenvalue.

    Embeddings are roughly isotropic, so the smallest eigenvalue is well above zero, and a polynomial that
    need not be bounded below it grows several times faster. A poor estimate only costs extra passes.
    """

    def __init__(self, matmul: MatMulFn, start: np.ndarray) -> None:
        self.passes = 0
        self._multiply = matmul
        self._probes = start[:, None] / np.linalg.norm(start)
        self._images = np.empty((len(start), 0))

    def times(self, locked: np.ndarray, block: np.ndarray) -> np.ndarray:
        """Multiply the matrix by ``block`` and project out the locked vectors."""
        self.passes += 1
        product = self._multiply(
            np.hstack([block, self._probes[:, self._images.shape[1] :]])
        )
        image, probe_image = np.hsplit(product, [block.shape[1]])
        next_probe = np.linalg.qr(np.hstack([self._probes, probe_image])).Q[
            :, self._probes.shape[1] :
        ]
        self._probes, self._images = np.hstack([self._probes, next_probe]), np.hstack(
            [self._images, probe_image]
        )
        return image - locked @ (locked.T @ image)

    def floor(self) -> float:
        """Estimate the smallest eigenvalue, erring low. Returns zero until two passes have provided enough data."""
        if self.passes < 2:
            return 0.0
        values, vectors, image = _rayleigh_ritz(
            self._probes[:, : self._images.shape[1]], self._images
        )
        return max(
            values[-1] - np.linalg.norm(image[:, -1] - values[-1] * vectors[:, -1]), 0.0
        )
