"""PCA whitening of embeddings using Golub-Kahan-Lanczos bidiagonalisation (Golub and Kahan, 1965).

Let X be the centred data matrix divided by sqrt(n). Alternating products Xv and X^T u build orthonormal bases V and U
in which X is a small bidiagonal matrix. Its singular values are the standard deviations along the principal
components, and its right singular vectors give those components. The covariance matrix is never formed.

A left vector u has one entry per row, so it exists only inside tasks; the driver stores the coefficients w with u = Xw.
As a result, one scan computes both products of a step, only partial sums are shuffled, and executors keep no state.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from whistlebook.llm.batches import sizes_to_offsets
from whistlebook.llm.vectors import RowBlocks, VectorSpace, has_entries_below

# Tolerances relative to the whole matrix: the residual for convergence, and the variance treated as rounding error.
_CONVERGENCE_TOLERANCE = 1e-14
_ZERO_VARIANCE_TOLERANCE = 1e-11
_MEAN_ROUNDING_TOLERANCE = 1e-13

# Maps a vector w to X^T u and the squared norm of u, where u = Xw.
MatrixProductFn = Callable[[np.ndarray], tuple[np.ndarray, float]]


@dataclass(frozen=True)
class Whitening:
    """A whitening model: the `mean` of `n` vectors and their principal `components`, one per row.

    Components are sorted by descending standard `deviations`, and `explained` holds their explained variance ratios.
    `identity_error` is the maximum absolute difference between the whitened vectors' covariance matrix and the
    identity, measured over all `n` vectors.
    """

    n: int
    mean: np.ndarray
    components: np.ndarray
    deviations: np.ndarray
    explained: np.ndarray
    identity_error: float

    @property
    def space(self) -> VectorSpace:
        """The space of valid input vectors."""
        return VectorSpace(len(self.mean))

    def whiten(self, vector: Column | str) -> Column:
        """Centre a vector and project it onto the components, scaled to unit variance. Null if outside `space`."""
        space = self.space
        mean = self.mean
        projection = self.components.T / self.deviations

        @F.arrow_udf("array<double>")
        def whiten_vectors(vectors: pa.Array) -> pa.Array:
            is_valid, rows = space.members(vectors)
            offsets = sizes_to_offsets(is_valid * projection.shape[1]).astype(np.int32)
            return pa.ListArray.from_arrays(
                offsets, ((rows - mean) @ projection).ravel(), mask=pa.array(~is_valid)
            )

        return whiten_vectors(vector)


def fit_whitening(df: DataFrame, vector: Column | str, n_components: int) -> Whitening:
    """Fit the top `n_components` principal components of the vectors in `df`, using population variance (divisor n).

    Vectors that are null, empty, or contain a null or non-finite entry are ignored, as are those whose length is not
    the most common one (ties go to the greater length). Duplicate rows all count, and other columns are not read.

    A zero-variance direction cannot be whitened, so the result may have fewer components than requested, and has none
    for empty input or identical rows. Components with equal variance have arbitrary but orthogonal directions. Signs
    are chosen so that each component's largest-magnitude entry is positive.
    """
    length_counts = (
        df.filter(has_entries_below(vector))
        .groupBy(F.array_size(vector).alias("length"))
        .count()
    )
    dimension = length_counts.agg(F.max(F.struct("count", "length")).length).first()[0]
    if dimension is None:
        return Whitening(
            0, np.empty(0), np.empty((0, 0)), np.empty(0), np.empty(0), 0.0
        )

    matrix = RowBlocks.write(df, vector, VectorSpace(dimension))
    *sums, n = matrix.total(lambda rows: np.append(rows.sum(axis=0), len(rows)))
    mean = np.array(sums) / n
    total_var = matrix.total(lambda rows: np.square(rows - mean).sum(axis=0)).sum() / n

    def compute_products(coefficients: np.ndarray) -> tuple[np.ndarray, float]:
        def sum_products(rows: np.ndarray) -> np.ndarray:
            centred = rows - mean
            u = centred @ coefficients
            return np.append(u @ centred, u @ u)

        totals = matrix.total(sum_products) / n
        return totals[:-1], totals[-1]

    min_var = max(
        _ZERO_VARIANCE_TOLERANCE * total_var,
        _MEAN_ROUNDING_TOLERANCE**2 * (mean @ mean),
    )
    variances, components = leading_components(
        compute_products, dimension, total_var, n_components, min_var
    )
    deviations = np.sqrt(variances)
    error = _identity_error(matrix, mean, components.T / deviations)
    return Whitening(
        int(n), mean, components, deviations, variances / (total_var or 1.0), error
    )


def leading_components(
    product_fn: MatrixProductFn,
    dimension: int,
    total_var: float,
    n_components: int,
    min_var: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top `n_components` variances above `min_var` and their directions, given total variance `total_var`.

    A single bidiagonalisation finds only one direction per repeated eigenvalue. It is therefore restarted, orthogonal
    to all converged directions, until a run finds no qualifying component or too little variance remains for one.
    """

    def get_cutoff(values: np.ndarray) -> float:
        return (
            max(np.sort(values)[-n_components], min_var)
            if len(values) >= n_components
            else min_var
        )

    variances = np.empty(0)
    directions = np.empty((0, dimension))
    rng = np.random.default_rng(0)
    while len(variances) < dimension and total_var - variances.sum() > get_cutoff(
        variances
    ):
        for eigvals, eigvecs, converged in _bidiagonalise(
            product_fn, total_var, directions, rng.normal(size=dimension)
        ):
            is_candidate = eigvals >= min(
                get_cutoff(np.append(variances, eigvals)), eigvals[0]
            )
            # When few dimensions remain, running to completion takes fewer scans than a restart.
            if (
                converged[is_candidate].all()
                and dimension - len(variances) - len(eigvals) > n_components
            ):
                break
        if eigvals[0] <= get_cutoff(variances):
            break
        variances = np.append(variances, eigvals[converged])
        directions = np.vstack([directions, eigvecs[converged]])

    top_indices = np.argsort(-variances, kind="stable")[
        : min(n_components, np.count_nonzero(variances > min_var))
    ]
    signs = np.sign(
        directions[top_indices, np.abs(directions[top_indices]).argmax(axis=1)]
    )
    return variances[top_indices], directions[top_indices] * signs[:, None]


def _bidiagonalise(
    product_fn: MatrixProductFn,
    total_var: float,
    deflation_basis: np.ndarray,
    initial_vector: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the estimated variances, their directions and a convergence mask after each step, until all converge.

    X is augmented with the rows of a scaled identity matrix, as in damped least squares. This shifts every variance
    equally without changing the directions, and keeps the norm of the vectors w small when X is rank-deficient.
    """
    damping = total_var / len(initial_vector)
    right_basis, left_coeffs, images = (
        np.empty((0, len(initial_vector))) for _ in range(3)
    )
    alphas = []
    betas = []
    residual = _orthogonalise(initial_vector, deflation_basis)
    while True:
        v = residual / np.linalg.norm(residual)
        right_basis = np.vstack([right_basis, v])

        # alpha u = Xv - beta u', reorthogonalised against all previous u. The inner products come from its image X^T u.
        w = v - betas[-1] * left_coeffs[-1] if betas else v
        image, squared_norm = product_fn(w)
        image = image + damping * w
        squared_norm = squared_norm + damping * (w @ w)
        inner_products = left_coeffs @ image
        alphas.append(np.sqrt(squared_norm - inner_products @ inner_products))
        left_coeffs = np.vstack(
            [left_coeffs, (w - inner_products @ left_coeffs) / alphas[-1]]
        )
        images = np.vstack([images, (image - inner_products @ images) / alphas[-1]])

        # beta v = X^T u - alpha v', reorthogonalised against all previous v.
        residual = _orthogonalise(
            images[-1] - alphas[-1] * v, np.vstack([deflation_basis, right_basis])
        )
        svd_u, singular_values, svd_vt = np.linalg.svd(
            np.diag(alphas) + np.diag(betas, 1)
        )
        betas.append(np.linalg.norm(residual))
        converged = betas[-1] * np.abs(svd_u[-1]) <= _CONVERGENCE_TOLERANCE * np.sqrt(
            total_var
        )
        yield singular_values**2 - damping, svd_vt @ right_basis, converged
        if converged.all():
            return


def _orthogonalise(vector: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Orthogonalise a vector against orthonormal `basis` rows. A second Gram-Schmidt pass corrects rounding error."""
    for _ in range(2):
        vector = vector - (basis @ vector) @ basis
    return vector


def _identity_error(
    matrix: RowBlocks, mean: np.ndarray, projection: np.ndarray
) -> float:
    def sum_moments(rows: np.ndarray) -> np.ndarray:
        whitened = np.column_stack([np.ones(len(rows)), (rows - mean) @ projection])
        return whitened.T @ whitened

    sums = matrix.total(sum_moments)
    means = sums[0, 1:] / sums[0, 0]
    second_moments = sums[1:, 1:] / sums[0, 0]
    return float(
        np.abs(second_moments - np.outer(means, means) - np.eye(len(means))).max(
            initial=0.0
        )
    )
