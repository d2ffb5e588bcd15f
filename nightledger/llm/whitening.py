"""PCA whitening: project embeddings onto their top principal components at unit variance.

Values are first quantized to integers. This makes corpus-wide sums exact, so the model does not
depend on row order or partitioning, and its components are derived from the exact characteristic
polynomial of the scatter matrix (see ``exact_eigen``). Vectors are deduplicated for fitting, with
map-side deduplication before the shuffle.

A vector is *valid* unless it is null or contains a null, NaN or infinite value; rows with invalid
vectors are dropped. Shorter vectors are zero-padded to the length of the longest.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.llm import exact_eigen
from nightledger.llm.arrays import concat_ranges
from nightledger.llm.frames import stored, with_fields

GRID_STEPS = 256

_LIMB_BITS = 16
_DEVIATION_DIGITS = 38


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted whitening transform, in quantized units.

    Attributes:
        grid_steps: Quantization scale: ``c`` becomes ``floor(grid_steps * c)``, clamped to 64 bits.
        n: The number of distinct quantized vectors.
        sums: The per-dimension sums of those vectors.
        components: Unit eigenvectors of their covariance, one per row, by descending eigenvalue.
        variances: The corresponding eigenvalues.
        explained: The explained variance ratio of each component.
        identity_error: The maximum absolute difference between the measured covariance of the
            whitened vectors and the identity matrix.
    """

    grid_steps: int
    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def project(self, points: np.ndarray) -> np.ndarray:
        """Return the whitened coordinates of quantized points."""
        mean_floor = np.array([total // self.n for total in self.sums], np.int64)
        mean_fraction = np.array([total % self.n / self.n for total in self.sums])
        # Subtract the high and low 32 bits separately to avoid overflow and loss of precision.
        centred = ((points >> 32) - (mean_floor >> 32)) * 2.0**32
        centred += (points & 0xFFFFFFFF) - (mean_floor & 0xFFFFFFFF)
        return (centred - mean_fraction) @ self.components.T / np.sqrt(self.variances)

    def deviations(self, points: np.ndarray) -> np.ndarray:
        """Return each point's squared distance from the mean times ``n**2``, as an exact int."""
        sums = np.array(self.sums, object)
        sq_norms = _exact_product(
            lambda a, b: np.einsum("ij,ij->i", a, b), points, points
        )
        return (
            self.n**2 * sq_norms
            - 2 * self.n * _exact_product(np.dot, points, sums)
            + sum(sums**2)
        )


def fit_whitening(
    df: DataFrame,
    n_components: int,
    column: str = "embedding",
    grid_steps: int = GRID_STEPS,
) -> WhiteningModel:
    """Fit a whitening model with up to ``n_components`` components on the distinct valid vectors.

    Zero-variance directions cannot be whitened and are omitted, so empty input or a single vector
    yields no components. Repeated eigenvalues get an arbitrary orthonormal eigenspace basis.
    """
    spark = df.sparkSession
    quantized_df = _filter_finite_vectors(df, column).select(
        _quantize(column, grid_steps).alias("point")
    )
    distinct_df = stored(quantized_df.distinct())
    moments = _compute_moments(distinct_df)
    n, sums = moments[0, 0], moments[0, 1:]
    scatter = n * moments[1:, 1:] - np.outer(sums, sums)
    eigenvalues, components = _leading_eigenpairs(spark, scatter, n_components)
    fields = {
        "grid_steps": grid_steps,
        "n": n,
        "sums": sums.tolist(),
        "components": np.array(components, float).reshape(len(eigenvalues), len(sums)),
        "variances": np.array([value / n**2 for value in eigenvalues], float),
        "explained": np.array(
            [value / scatter.trace() for value in eigenvalues], float
        ),
    }
    return WhiteningModel(
        **fields, identity_error=_identity_error(distinct_df, WhiteningModel(**fields))
    )


def whiten(
    df: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> DataFrame:
    """Drop rows with invalid vectors and add the ``whitened`` and ``deviation`` columns.

    The deviation comes from ``WhiteningModel.deviations`` and is null beyond 38 digits. Dimensions
    not seen during fitting are ignored. Duplicate rows are kept, and empty input returns no rows.
    """

    def transform(vectors: pa.Array) -> pa.Array:
        points = _as_matrix(vectors, len(model.sums))
        n_components = len(model.variances)
        offsets = np.arange(len(points) + 1, dtype=np.int32) * n_components
        whitened = pa.ListArray.from_arrays(offsets, model.project(points).ravel())
        exact_values = [
            d if d < 10**_DEVIATION_DIGITS else None for d in model.deviations(points)
        ]
        deviation = pa.array(exact_values, pa.decimal128(_DEVIATION_DIGITS))
        return pa.StructArray.from_arrays(
            [whitened, deviation], ["whitened", "deviation"]
        )

    schema = f"whitened array<double>, deviation decimal({_DEVIATION_DIGITS}, 0)"
    # Mark the UDF nondeterministic so Spark does not copy it into every filter on its fields.
    result = F.arrow_udf(transform, schema).asNondeterministic()(
        _quantize(column, model.grid_steps)
    )
    return with_fields(_filter_finite_vectors(df, column), result)


def _filter_finite_vectors(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.forall(column, lambda x: F.abs(x) < np.inf))


def _quantize(column: str, grid_steps: int) -> Column:
    return F.transform(column, lambda x: F.floor(x.cast("double") * grid_steps))


def _as_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert integer lists to matrix rows, truncated or zero-padded to ``width``."""
    sizes = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    if (sizes == width).all():
        return values.reshape(len(sizes), width)
    matrix = np.zeros((len(sizes), width), np.int64)
    matrix[np.arange(width) < sizes[:, None]] = values[concat_ranges(0, sizes) < width]
    return matrix


def _split_limbs(integers: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield bit shifts and signed limbs of ``integers``, as many as the largest value needs."""
    shift = 0
    while not shift or integers.any():
        limbs = integers & ((1 << _LIMB_BITS) - 1)
        carry = limbs >> (_LIMB_BITS - 1)
        yield shift, (limbs - (carry << _LIMB_BITS)).astype(float)
        integers = (integers >> _LIMB_BITS) + carry
        shift = shift + _LIMB_BITS


def _exact_product(
    product_fn: Callable, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Apply ``product_fn`` to integer arrays exactly, returning Python integers.

    Sums are limited to 2**23 terms so limb products add up exactly in float64, where NumPy is fast.
    """
    right_limbs = list(_split_limbs(right))
    return sum(
        product_fn(a, b).astype(np.int64).astype(object) << (a_shift + b_shift)
        for a_shift, a in _split_limbs(left)
        for b_shift, b in right_limbs
    )


def _partial_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    moments = np.zeros((1, 1), object)
    for batch in batches:
        width = batch["point"].value_lengths().to_numpy().max(initial=len(moments) - 1)
        if width > exact_eigen.MAX_SIZE:
            raise ValueError(
                f"A vector has {width} entries; at most {exact_eigen.MAX_SIZE} work."
            )
        points = np.insert(_as_matrix(batch["point"], width), 0, 1, axis=1)
        updated_moments = _exact_product(np.dot, points.T, points)
        updated_moments[: len(moments), : len(moments)] += moments
        moments = updated_moments
    rows, columns = np.triu_indices(len(moments))
    for shift, limbs in _split_limbs(moments[rows, columns]):
        keys = {"row": rows, "column": columns, "shift": np.full_like(rows, shift)}
        yield pa.record_batch({**keys, "digit": limbs.astype(np.int64)})


def _compute_moments(df: DataFrame) -> np.ndarray:
    """Return the exact sum of the outer products of all points, each with a 1 prepended."""
    partial_df = df.mapInArrow(
        _partial_moments, "row long, column long, shift long, digit long"
    )
    totals = partial_df.groupBy("row", "column", "shift").sum("digit").toArrow()
    rows, columns, shifts, limbs = (values.to_numpy() for values in totals.columns)
    upper = np.zeros((columns.max(initial=0) + 1,) * 2, object)
    np.add.at(upper, (rows, columns), limbs.astype(object) << shifts.astype(object))
    return upper + np.triu(upper, 1).T


def _map_on_executors(
    spark: SparkSession, func: Callable, shared: Any, items: Sequence
) -> list:
    """Broadcast ``shared``, run ``func(shared, item)`` on executors and collect the results."""
    sc = spark.sparkContext
    broadcast = sc.broadcast(shared)
    try:
        rdd = sc.parallelize(items, min(len(items), sc.defaultParallelism))
        return rdd.map(lambda item: func(broadcast.value, item)).collect()
    finally:
        broadcast.unpersist()


def _leading_eigenpairs(
    spark: SparkSession, scatter: np.ndarray, k: int
) -> tuple[list[Fraction], list[list[float]]]:
    """Return up to ``k`` positive eigenvalues and their vectors; sizes depend only on dimension."""
    if not scatter.trace() or k < 1:
        return [], []
    primes = exact_eigen.select_primes(scatter)
    residues = _map_on_executors(spark, exact_eigen.polynomial_modulo, scatter, primes)
    polynomial = exact_eigen.chinese_remainder(residues, primes)
    k = min(k, exact_eigen.count_roots_above(polynomial, Fraction(0)))
    roots = _map_on_executors(
        spark, exact_eigen.isolate_root, polynomial, range(1, k + 1)
    )
    bases = _map_on_executors(
        spark, exact_eigen.null_vectors, scatter, exact_eigen.group_roots(roots)
    )
    return roots, [vector for basis in bases for vector in basis]


def _identity_error(df: DataFrame, model: WhiteningModel) -> float:
    """Whiten the training points and return their covariance's maximum deviation from identity."""
    if not (n_components := len(model.variances)):
        return 0.0

    def sum_outer_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_components + 1, n_components + 1))
        for batch in batches:
            whitened = model.project(_as_matrix(batch["point"], len(model.sums)))
            augmented = np.insert(whitened, 0, 1, axis=1)
            total += augmented.T @ augmented
        yield pa.record_batch({"cell": np.arange(total.size), "total": total.ravel()})

    partial_df = df.mapInArrow(sum_outer_products, "cell long, total double")
    totals = (
        partial_df.groupBy("cell")
        .agg(F.sum("total").alias("total"))
        .toArrow()
        .sort_by("cell")
    )
    means = totals["total"].to_numpy().reshape(n_components + 1, -1) / model.n
    covariance = means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:])
    return float(np.abs(covariance - np.identity(n_components)).max())
