"""Principal component analysis (PCA) of precinct vote shares, with two components per election."""

import numpy as np
from pyspark.sql import DataFrame

from tallyward.operators.models.fitting import fit_and_score
from tallyward.operators.models.profiles import MIN_PRECINCTS, Shard

# Components with an explained variance ratio below this threshold are reported as zero.
MIN_EXPLAINED_VARIANCE = 1e-6

# Solve exactly for up to this many options. Above that, iterate with a few probe vectors and a truncated basis.
_MAX_EXACT_DIMENSIONS = 128
_NUM_PROBES = 8
_MAX_RETAINED_DIRECTIONS = 56


def axes(results: DataFrame) -> DataFrame:
    """Return precinct scores and explained variance ratios for each election's first two principal components."""
    return fit_and_score(results, _PrincipalAxes)


class _PrincipalAxes:
    """PCA solver. Each iteration multiplies the probe vectors by the covariance matrix to get their `images`.

    Typical ballots use the identity matrix as probes, so one iteration gives the exact solution. Very long
    ballots use restarted block Lanczos, which never materializes the covariance matrix.
    """

    output_schema = (
        "score_1 double, score_2 double, explained_1 double, explained_2 double"
    )

    def __init__(self, width: int) -> None:
        if width <= _MAX_EXACT_DIMENSIONS:
            self.probes = np.eye(width)
        else:
            self.probes = _orthonormalize(
                np.random.default_rng(0).normal(size=(_NUM_PROBES, width))
            )
        self.basis = self.images = np.zeros((0, width))
        self.settled = False

    @staticmethod
    def summarize(shard: Shard, probes: np.ndarray) -> np.ndarray:
        images = shard.combine(shard.project(probes))
        return np.concatenate(
            [[shard.height, shard.squared_lengths.sum()], images.ravel()]
        )

    def update(self, stats: np.ndarray) -> None:
        self.precincts, self.variance = stats[:2]
        basis = np.vstack([self.basis, self.probes])
        images = np.vstack([self.images, stats[2:].reshape(self.probes.shape)])
        eigenvalues, eigenvectors = np.linalg.eigh(basis @ images.T)
        top_vectors = eigenvectors.T[::-1][:_MAX_RETAINED_DIRECTIONS]
        self.basis, self.images, self.variances = (
            top_vectors @ basis,
            top_vectors @ images,
            eigenvalues[::-1],
        )
        residuals = (
            self.images[:_NUM_PROBES]
            - self.variances[:_NUM_PROBES, None] * self.basis[:_NUM_PROBES]
        )
        self.settled = bool(np.linalg.norm(residuals[:2]) <= 1e-10 * self.variance)
        if self.settled:
            self.basis, self.images = self.basis[:2], self.images[:2]
        else:
            self.probes = _orthonormalize(np.vstack([self.basis, residuals]))[
                len(self.basis) :
            ]

    def score(self, shard: Shard) -> dict[str, np.ndarray] | None:
        if self.variance == 0 or self.precincts < MIN_PRECINCTS:
            return None
        scores, explained = np.zeros((2, 2, shard.height))
        for axis, (component, variance) in enumerate(zip(self.basis, self.variances)):
            if variance >= MIN_EXPLAINED_VARIANCE * self.variance:
                # A component's sign is arbitrary, so make its largest-magnitude loading positive.
                sign = np.sign(component[np.abs(component).round(9).argmax()])
                scores[axis] = shard.project([sign * component])[0]
                explained[axis] = min(variance / self.variance, 1)
        return dict(
            zip(
                ("score_1", "score_2", "explained_1", "explained_2"),
                (*scores, *explained),
            )
        )


def _orthonormalize(vectors: np.ndarray) -> np.ndarray:
    return np.linalg.qr(vectors.T)[0].T
