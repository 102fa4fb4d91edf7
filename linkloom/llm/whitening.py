"""PCA whitening of embeddings: centre them, project onto the principal axes and scale to unit variance.

The mean and the covariance of the centred vectors are computed in two passes, so a large offset loses no precision.
Only matrices sized by the embedding dimension are shuffled or collected to the driver, where `eigen` decomposes them.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.arrays import lengths_to_offsets
from linkloom.llm.batches import Batches, broadcast, sum_over_partitions
from linkloom.llm.eigen import compute_eigenpairs

# Above this magnitude, summing squared entries over a table could overflow.
_MAX_ABS_VALUE = 1e140


@dataclass(frozen=True)
class Moments:
    """The `count` of valid vectors, their sum (`total`), and their population `covariance`."""

    count: int
    total: np.ndarray
    covariance: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return self.total / max(self.count, 1)


@dataclass(frozen=True)
class WhiteningModel:
    """The principal `axes` as unit column vectors, in descending order of their `variances`."""

    moments: Moments
    variances: np.ndarray
    axes: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each axis, relative to the total variance in all dimensions."""
        return self.variances / np.trace(self.moments.covariance)


def compute_moments(
    df: DataFrame, column: str = "embedding", dimension: int | None = None
) -> Moments:
    """Compute the moments of all valid vectors, including duplicates.

    A vector is valid if it has `dimension` entries, none of them null, NaN or above 1e140 in magnitude. `dimension`
    defaults to the most common length among non-empty vectors with no such entry, taking the smallest on a tie.
    """
    vectors = df.select(_as_double_array(column).alias("vector"))
    if dimension is None:
        # Spark sorts NaN above all numbers, so checking the maximum also catches NaN.
        in_range = (
            F.greatest(F.array_max("vector"), -F.array_min("vector")) <= _MAX_ABS_VALUE
        )
        valid_vectors = vectors.filter(
            in_range & F.array_contains("vector", float("inf")).isNotNull()
        )
        most_common = (
            valid_vectors.groupBy(F.size("vector").alias("size"))
            .count()
            .orderBy(F.desc("count"), "size")
            .first()
        )
        dimension = most_common.size if most_common else 0
    if not dimension:
        return Moments(0, np.zeros(0), np.zeros((0, 0)))

    def sum_vectors(batches: Batches) -> np.ndarray:
        sums = np.zeros(dimension + 1)
        for batch in batches:
            _, matrix = _filter_valid_vectors(batch["vector"], dimension)
            sums += np.append(matrix.sum(axis=0), len(matrix))
        return sums

    sums = sum_over_partitions(vectors, sum_vectors, dimension + 1, np.float64)
    total, count = sums[:-1], int(sums[-1])
    mean = total / max(count, 1)

    def sum_outer_products(batches: Batches) -> np.ndarray:
        sums = np.zeros((dimension + 1, dimension))
        for batch in batches:
            centred = _filter_valid_vectors(batch["vector"], dimension)[1] - mean
            sums += np.vstack([centred.T @ centred, centred.sum(axis=0)])
        return sums.ravel()

    sums = sum_over_partitions(
        vectors, sum_outer_products, (dimension + 1) * dimension, np.float64
    ) / max(count, 1)
    # The centred vectors average to the mean's rounding error. Correct for it so it is not counted as variance.
    products = sums[:-dimension].reshape(dimension, dimension)
    mean_error = sums[-dimension:]
    return Moments(count, total, products - np.outer(mean_error, mean_error))


def fit_whitening(
    df: DataFrame, column: str = "embedding", components: int | None = None
) -> WhiteningModel:
    """Fit on all valid vectors (see `compute_moments`) and keep the top `components` axes, or all by default.

    Axes whose variance is within rounding error cannot be scaled and are dropped, so fewer than two distinct
    vectors yield no axes. Axes with equal variance form an arbitrary orthonormal basis of their subspace.
    """
    moments = compute_moments(df, column)
    if not moments.count:
        return WhiteningModel(moments, np.zeros(0), np.zeros((0, 0)))
    variances, axes = compute_eigenpairs(moments.covariance)
    epsilon = len(variances) * np.finfo(np.float64).eps
    noise_floor = max(
        epsilon * variances[0], (epsilon * np.abs(moments.mean).max()) ** 2
    )
    selected = np.flatnonzero(variances > noise_floor)[:components]
    return WhiteningModel(moments, variances[selected], axes[:, selected])


def whiten(
    df: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> DataFrame:
    """Add `whitened`, each vector's scaled projection onto the model's axes, or null if the vector is invalid."""
    broadcast_params = broadcast(
        df.sparkSession, (model.moments.mean, model.axes / np.sqrt(model.variances))
    )

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        mean, projection = broadcast_params.value
        is_valid, matrix = _filter_valid_vectors(vectors, len(mean))
        offsets = pa.array(
            lengths_to_offsets(is_valid * projection.shape[1]), pa.int32()
        )
        return pa.ListArray.from_arrays(
            offsets, ((matrix - mean) @ projection).ravel(), mask=pa.array(~is_valid)
        )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for every filter on its result.
    return df.withColumn(
        "whitened", project.asNondeterministic()(_as_double_array(column))
    )


def identity_error(whitened: DataFrame, model: WhiteningModel) -> float:
    """Return the maximum absolute difference between the covariance of all `whitened` vectors and the identity."""
    covariance = compute_moments(whitened, "whitened", len(model.variances)).covariance
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def _as_double_array(column: str) -> Column:
    return F.col(column).cast("array<double>")


def _filter_valid_vectors(
    vectors: pa.Array, dimension: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a validity mask and a matrix with one row per valid vector."""
    is_valid = pc.list_value_length(vectors).fill_null(0).to_numpy() == (
        dimension or -1
    )
    matrix = (
        vectors.filter(is_valid)
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(is_valid.sum(), dimension)
    )
    in_range = (np.abs(matrix) <= _MAX_ABS_VALUE).all(axis=1)
    is_valid[is_valid] = in_range
    return is_valid, matrix[in_range]
