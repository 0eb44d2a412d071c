"""Embedding whitening using shifted CholeskyQR (Fukaya et al., SIAM J. Sci. Comput. 2020).

The centred matrix X is factored as QR without materializing Q. Each pass applies the triangular
factors found so far to the rows, aggregates the Gram matrix of the result and computes its Cholesky
factor. A small diagonal shift keeps that factor defined when the Gram matrix is nearly singular.
Once the columns are orthonormal, the product of the factors is R, whose singular vectors are the
principal components.

This avoids relying on the covariance matrix, which squares the condition number of X and loses the
low-variance directions. Only d x d matrices are shuffled or collected, where d is the dimension.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.llm.batches import map_to_columns
from dugout.llm.vectors import as_lists, as_matrix, is_finite
from dugout.shipping import ship_package

_EPSILON = np.finfo(np.float64).eps

# Each shifted pass amplifies a low-variance direction at least 10,000 times. Any direction that is
# not orthonormal after five passes is below the rounding error of the dominant direction.
_MAX_PASSES = 5

# Below this Gram matrix condition number, one unshifted Cholesky step is exact up to rounding.
_MAX_CONDITION_NUMBER = 4.0

_MODEL_SCHEMA = """count long, mean array<double>, components array<double>, variances array<double>,
    total_variance double"""


@dataclass(frozen=True)
class Whitening:
    """A PCA whitening model fitted on ``count`` vectors.

    ``components`` holds unit-length rows in descending order of ``variances``, which are population
    variances (divided by ``count``). Zero-variance directions are dropped, so there may be fewer
    components than dimensions, or none. Each component's largest-magnitude entry is positive.
    Components with equal variances form an arbitrary orthonormal basis of their subspace.
    """

    count: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / (self.total_variance or 1)

    def leading(self, max_components: int) -> "Whitening":
        """Return a model truncated to at most ``max_components`` components."""
        truncated = self.components[:max_components], self.variances[:max_components]
        return Whitening(self.count, self.mean, *truncated, self.total_variance)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a new Parquet table so the same transform can be applied later."""
        arrays = (
            array.ravel().tolist()
            for array in (self.mean, self.components, self.variances)
        )
        row = (self.count, *arrays, self.total_variance)
        spark.createDataFrame([row], _MODEL_SCHEMA).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Whitening":
        """Load a model written by ``save``."""
        count, *arrays, total_variance = (
            spark.read.schema(_MODEL_SCHEMA).parquet(path).first()
        )
        mean, components, variances = map(np.array, arrays)
        components = components.reshape(len(variances), len(mean))
        return cls(count, mean, components, variances, total_variance)

    def project(self, rows: np.ndarray) -> np.ndarray:
        """Project a matrix of row vectors into the whitened space."""
        return (
            (rows[:, : len(self.mean)] - self.mean)
            @ self.components.T
            / np.sqrt(self.variances)
        )

    def whiten(self, vector_col: str | Column) -> Column:
        """Whiten a vector column, returning null for null or non-finite vectors.

        Vectors are zero-padded or truncated to the fitted dimension.
        """
        ship_package(SparkSession.active())

        def project_batch(vectors: pa.Array) -> pa.Array:
            return as_lists(self.project(as_matrix(vectors, len(self.mean))))

        vector_col = F.col(vector_col) if isinstance(vector_col, str) else vector_col
        sanitized = F.when(is_finite(vector_col), vector_col).otherwise(F.array())
        return F.when(
            is_finite(vector_col),
            F.arrow_udf(project_batch, "array<double>")(sanitized),
        )

    def identity_error(self, rows: DataFrame, vector_col: str = "embedding") -> float:
        """Return the maximum absolute difference between the whitened covariance and identity."""
        rank = len(self.variances)

        def project_with_ones(matrix: np.ndarray) -> np.ndarray:
            return np.column_stack([self.project(matrix), np.ones(len(matrix))])

        moments = _gram_matrix(
            _select_finite_vectors(rows, vector_col),
            len(self.mean),
            project_with_ones,
            rank + 1,
        )
        moments /= moments[rank, rank] or 1
        covariance = moments[:rank, :rank] - np.outer(
            moments[rank, :rank], moments[rank, :rank]
        )
        return float(np.abs(covariance - np.eye(rank)).max(initial=0))


def fit_whitening(rows: DataFrame, vector_col: str = "embedding") -> Whitening:
    """Fit a whitening model on the finite vectors in ``vector_col``.

    The input is scanned once per pass, so it should be materialized. Null vectors, vectors with
    null, NaN or infinite entries, and all other columns are ignored. Shorter vectors, including
    empty ones, are zero-padded to the longest. Duplicates count once per occurrence. With fewer
    than two distinct vectors, the model has no components.
    """
    vectors_df = _select_finite_vectors(rows, vector_col)
    count, dim = vectors_df.selectExpr(
        "count(*)", "zeroifnull(max(size(vector)))"
    ).first()
    if not dim:
        return Whitening(count, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    mean = (
        _sum_over_batches(vectors_df, dim, lambda matrix: matrix.sum(axis=0), dim)
        / count
    )

    factors = []
    for _ in range(_MAX_PASSES):
        gram = _gram_matrix(
            vectors_df, dim, partial(_orthogonalise, mean, tuple(factors)), dim
        )
        min_eigval, max_eigval = np.linalg.eigvalsh(gram)[[0, -1]]
        if not max_eigval:
            return Whitening(count, mean, np.zeros((0, dim)), np.zeros(0), 0.0)
        converged = bool(factors) and max_eigval < _MAX_CONDITION_NUMBER * min_eigval
        shift = (
            0
            if converged
            else 11 * (dim + 1) * _EPSILON * max_eigval - 2 * min(min_eigval, 0)
        )
        factors.append(np.linalg.cholesky(gram + shift * np.eye(dim), upper=True))
        if converged:
            break

    _, singular_values, components = np.linalg.svd(reduce(np.matmul, reversed(factors)))
    # Centring adds rounding error proportional to the mean, which appears as spurious variance.
    cutoff = (
        dim * _EPSILON * max(singular_values[0], np.sqrt(count) * np.abs(mean).max())
    )
    components = components[singular_values > cutoff]
    variances = singular_values[singular_values > cutoff] ** 2 / count
    largest_entries = np.take_along_axis(
        components, np.abs(components).argmax(axis=1)[:, None], axis=1
    )
    return Whitening(
        count,
        mean,
        components * np.sign(largest_entries),
        variances,
        float(variances.sum()),
    )


def _select_finite_vectors(rows: DataFrame, vector_col: str) -> DataFrame:
    return rows.select(F.col(vector_col).alias("vector")).filter(is_finite("vector"))


def _orthogonalise(
    mean: np.ndarray, factors: Sequence[np.ndarray], rows: np.ndarray
) -> np.ndarray:
    columns = np.ascontiguousarray((rows - mean).T)
    for factor in factors:
        _solve_lower(factor.T, columns)
    return columns.T


def _solve_lower(lower: np.ndarray, rhs: np.ndarray) -> None:
    """Solve in place by recursive block forward substitution, so most of the work is matmul."""
    if mid := len(lower) // 2:
        _solve_lower(lower[:mid, :mid], rhs[:mid])
        rhs[mid:] -= lower[mid:, :mid] @ rhs[:mid]
        _solve_lower(lower[mid:, mid:], rhs[mid:])
    else:
        rhs /= lower[0, 0]


def _gram_matrix(
    vectors_df: DataFrame,
    dim: int,
    transform: Callable[[np.ndarray], np.ndarray],
    output_dim: int,
) -> np.ndarray:
    """Compute the Gram matrix of the ``output_dim`` columns produced by ``transform``."""

    def compute_upper_triangle(matrix: np.ndarray) -> np.ndarray:
        transformed = transform(matrix)
        return (transformed.T @ transformed)[np.triu_indices(output_dim)]

    gram = np.zeros((output_dim, output_dim))
    gram[np.triu_indices(output_dim)] = _sum_over_batches(
        vectors_df, dim, compute_upper_triangle, output_dim * (output_dim + 1) // 2
    )
    return gram + np.triu(gram, 1).T


def _sum_over_batches(
    vectors_df: DataFrame,
    dim: int,
    batch_fn: Callable[[np.ndarray], np.ndarray],
    num_cells: int,
) -> np.ndarray:
    """Sum ``batch_fn`` over all batches, aggregating in Spark so only the total is collected."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
        batch_results = (batch_fn(as_matrix(batch["vector"], dim)) for batch in batches)
        yield [np.arange(num_cells), sum(batch_results, np.zeros(num_cells))]

    sums_df = (
        map_to_columns(vectors_df, sum_partition, "cell long, value double")
        .groupBy("cell")
        .sum("value")
    )
    total = np.zeros(num_cells)
    indices, values = (column.to_numpy() for column in sums_df.toArrow().columns)
    total[indices] = values
    return total
