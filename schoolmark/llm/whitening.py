"""Whiten embeddings using an incremental eigendecomposition of their covariance matrix.

1. Each partition maintains the eigendecomposition (spectrum) of its centred scatter matrix using rank-one updates.
   QR decomposition first reduces each block to at most d rows with the same scatter, where d is the vector dimension.
   Block size grows with d squared, so the per-row update cost stays within a constant factor of the QR cost.
2. Spectra are merged by tree reduction, also using rank-one updates: one per eigenpair and one for the mean shift.
3. A Rayleigh-Ritz pass over all rows computes and diagonalises the covariance in the subspace of the leading
   eigenvectors, removing the rounding errors accumulated by the updates.

Vectors are never shuffled. Tasks and the driver hold a few matrices whose size depends only on the vector dimension.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolmark.llm.batches import sizes_to_offsets
from schoolmark.llm.frames import with_struct_fields
from schoolmark.llm.rank_one import EPSILON, add_outer_product
from schoolmark.session import cut_lineage

# Each task merges its spectra sequentially, so a small fan-in finishes sooner than a flat reduction.
FAN_IN = 4
# Extra eigenvectors included in the refinement, in case nearly equal eigenvalues have swapped order.
OVERSAMPLING_VECTORS = 8
# Sums of squares of larger entries could overflow.
MAX_ABS_ENTRY = 1e100

_SPECTRUM_SCHEMA = (
    "part long, n long, mean array<double>, values array<double>, vectors array<double>"
)


class Scatter(NamedTuple):
    """Count, mean and scatter factors of a set of vectors. The centred scatter matrix is `factors.T @ factors`."""

    n: int
    mean: np.ndarray
    factors: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray) -> "Scatter":
        mean = rows[0] + (rows - rows[0]).mean(axis=0)
        return cls(len(rows), mean, np.linalg.qr(rows - mean, mode="r"))

    def added_to(self, n: int, mean: np.ndarray) -> "Scatter":
        """Return the count and mean after merging with `n` other vectors, and the factors of the scatter increment."""
        total, mean_shift = n + self.n, self.mean - mean
        factors = np.vstack([self.factors, mean_shift * np.sqrt(n * self.n / total)])
        return Scatter(total, mean + mean_shift * (self.n / total), factors)

    def combined(self, other: "Scatter") -> "Scatter":
        increment = other.added_to(self.n, self.mean)
        return increment._replace(
            factors=np.linalg.qr(np.vstack([self.factors, increment.factors]), mode="r")
        )


class Spectrum(NamedTuple):
    """Count and mean of a set of vectors, with the eigenpairs of their centred scatter matrix in ascending order."""

    n: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    def updated(self, scatter: Scatter) -> "Spectrum":
        increment = scatter.added_to(self.n, self.mean)
        eigenvalues = self.values
        eigenvectors = self.vectors
        for factor in increment.factors:
            eigenvalues, eigenvectors = add_outer_product(
                eigenvalues, eigenvectors, factor
            )
        return Spectrum(increment.n, increment.mean, eigenvalues, eigenvectors)

    def combined(self, other: "Spectrum") -> "Spectrum":
        return self.updated(
            Scatter(other.n, other.mean, (other.vectors * np.sqrt(other.values)).T)
        )


class Whitening(NamedTuple):
    """PCA whitening model for `n` vectors: components (as columns), their descending variances and the total variance.

    The vectors sum to `n * origin + excess`. For integer vectors, both terms are integers and therefore exact.
    """

    n: int
    origin: np.ndarray
    excess: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        return self.variances / self.total_variance

    def apply(self, rows: np.ndarray) -> np.ndarray:
        return (
            (rows - self.origin - self.excess / self.n)
            @ self.components
            / np.sqrt(self.variances)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory so that the same transform can be applied to future vectors."""
        fields = self._replace(components=self.components.ravel())._asdict()
        spark.createDataFrame(
            pa.table({name: [value] for name, value in fields.items()})
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Whitening":
        n, *arrays, total_variance = (
            spark.read.parquet(path).select(*cls._fields).first()
        )
        origin, excess, components, variances = map(np.array, arrays)
        return cls(
            n,
            origin,
            excess,
            components.reshape(len(origin), len(variances)),
            variances,
            total_variance,
        )


def fit_whitening(
    rows: DataFrame, n_components: int = 32, column: str = "embedding"
) -> Whitening:
    """Fit the leading principal components of all valid vectors in a numeric array column, using population variance.

    A vector is invalid if it is null or empty, has an entry that is null, non-finite or above `MAX_ABS_ENTRY` in
    magnitude, or does not have the most common length among the remaining vectors (ties go to the longest). Rows are
    not deduplicated. Zero-variance directions cannot be whitened and are dropped, so an empty table or identical
    vectors yield no components. Each component's largest-magnitude entry is positive; components with equal variance
    form an arbitrary basis of their eigenspace.
    """
    if n_components < 1:
        raise ValueError("n_components must be positive")
    vectors = rows.select(_as_double_vector(column))
    if not (dimensions := _most_common_length(vectors)):
        return Whitening(
            0, np.empty(0), np.empty(0), np.empty((0, 0)), np.empty(0), 0.0
        )
    spectrum = _merge_spectra(
        vectors.mapInArrow(partial(_partition_spectrum, dimensions), _SPECTRUM_SCHEMA)
    )
    is_integral = rows.schema[column].dataType.simpleString().endswith("int>")
    return _refine_components(
        vectors,
        spectrum,
        np.rint(spectrum.mean) if is_integral else spectrum.mean,
        n_components,
    )


def whiten(
    rows: DataFrame, whitening: Whitening, column: str = "embedding"
) -> DataFrame:
    """Add `whitened`: the centred vector projected onto each component and scaled to unit variance.

    The result is null for invalid vectors, as defined by `fit_whitening`. All rows are retained regardless of their
    ids, and an existing `whitened` column is replaced.
    """

    def project(vectors: pa.Array) -> pa.Array:
        is_valid, matrix = _filter_usable_vectors(vectors, len(whitening.origin))
        offsets = sizes_to_offsets(is_valid * len(whitening.variances)).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, whitening.apply(matrix).ravel(), mask=pa.array(~is_valid)
        )

    return with_struct_fields(
        rows,
        F.struct(
            F.arrow_udf(project, "array<double>")(_as_double_vector(column)).alias(
                "whitened"
            )
        ),
    )


def identity_error(
    rows: DataFrame, whitening: Whitening, column: str = "embedding"
) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity matrix.

    This validates the fit on training data and measures distribution drift on new data. Returns 0 if there are no
    components or no valid vectors.
    """

    def compute_moments(matrix: np.ndarray) -> np.ndarray:
        augmented = np.column_stack([np.ones(len(matrix)), whitening.apply(matrix)])
        return augmented.T @ augmented

    if not (size := len(whitening.variances)):
        return 0.0
    sums = _sum_over_blocks(
        rows.select(_as_double_vector(column)),
        len(whitening.origin),
        compute_moments,
        (size + 1, size + 1),
    )
    if not sums[0, 0]:
        return 0.0
    means = sums / sums[0, 0]
    return float(
        np.abs(
            means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:]) - np.eye(size)
        ).max()
    )


def _as_double_vector(column: str) -> Column:
    return F.col(column).cast("array<double>").alias("vector")


def _most_common_length(vectors: DataFrame) -> int:
    is_valid = F.forall("vector", lambda entry: F.abs(entry) <= MAX_ABS_ENTRY) & (
        F.size("vector") > 0
    )
    lengths = (
        vectors.select(F.when(is_valid, F.size("vector")).alias("length"))
        .groupBy("length")
        .agg(F.count("length"))
    )
    most_common = lengths.toDF("length", "n").agg(
        F.max_by("length", F.struct("n", "length"))
    )
    return most_common.first()[0] or 0


def _filter_usable_vectors(
    vectors: pa.Array, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a validity mask and a matrix of the valid vectors."""
    is_valid = (pc.list_value_length(vectors).fill_null(0).to_numpy() == dimensions) & (
        dimensions > 0
    )
    matrix = (
        vectors.filter(is_valid)
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(is_valid.sum(), dimensions)
    )
    in_range = (np.abs(matrix) <= MAX_ABS_ENTRY).all(axis=1)
    is_valid[is_valid] = in_range
    return is_valid, matrix[in_range]


def _partition_spectrum(
    dimensions: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    empty = Spectrum(0, np.zeros(dimensions), np.zeros(dimensions), np.eye(dimensions))
    spectrum = reduce(Spectrum.updated, _iter_blocks(dimensions, batches), empty)
    if spectrum.n:
        yield _spectrum_to_batch(TaskContext.get().partitionId(), spectrum)


def _iter_blocks(
    dimensions: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Scatter]:
    """Yield a `Scatter` for each block of at least `dimensions**2` valid vectors.

    The last block may be smaller. Only one batch is held in memory at a time.
    """
    block = None
    for batch in batches:
        if len(matrix := _filter_usable_vectors(batch["vector"], dimensions)[1]):
            block = block.combined(Scatter.of(matrix)) if block else Scatter.of(matrix)
            if block.n >= dimensions**2:
                yield block
                block = None
    if block:
        yield block


def _merge_spectra(spectra: DataFrame) -> Spectrum:
    """Tree-reduce the spectra, merging `FAN_IN` adjacent partitions at a time in a deterministic order."""

    def merge_group(group: pa.Table) -> pa.Table:
        merged = reduce(Spectrum.combined, _spectra_from_rows(group.sort_by("part")))
        return pa.table(_spectrum_to_batch(group["part"][0].as_py() // FAN_IN, merged))

    spectra = cut_lineage(spectra)
    max_part = spectra.agg(F.max("part")).first()[0]
    while max_part:
        max_part //= FAN_IN
        # Spectra are small but expensive to merge, so set the partition count explicitly rather than by data size.
        groups = spectra.withColumn(
            "parent", F.floor(F.col("part") / FAN_IN)
        ).repartition(max_part + 1, "parent")
        spectra = groups.groupBy("parent").applyInArrow(merge_group, _SPECTRUM_SCHEMA)
    (spectrum,) = _spectra_from_rows(spectra.toArrow())
    return spectrum


def _refine_components(
    vectors: DataFrame, spectrum: Spectrum, origin: np.ndarray, n_components: int
) -> Whitening:
    basis = spectrum.vectors[:, -(n_components + OVERSAMPLING_VECTORS) :]
    mean = spectrum.mean
    dimensions, basis_size = basis.shape

    def compute_moments(matrix: np.ndarray) -> np.ndarray:
        centred = matrix - mean
        projected = centred @ basis
        return np.concatenate(
            [
                [np.square(centred).sum()],
                (matrix - origin).sum(axis=0),
                (projected.T @ projected).ravel(),
            ]
        )

    sums = _sum_over_blocks(
        vectors,
        dimensions,
        compute_moments,
        (1 + dimensions + basis_size * basis_size,),
    )
    (sum_sq,), excess, products = np.split(sums, [1, 1 + dimensions])
    mean_error = origin - mean + excess / spectrum.n
    covariance = products.reshape(basis_size, basis_size) / spectrum.n - np.outer(
        mean_error @ basis, mean_error @ basis
    )
    variances, rotation = np.linalg.eigh(covariance)
    leading = np.flatnonzero(variances > 8 * EPSILON * sum_sq / spectrum.n)[::-1][
        :n_components
    ]
    components = basis @ rotation[:, leading]
    components *= np.sign(
        components[np.abs(components).argmax(axis=0), np.arange(len(leading))]
    )
    return Whitening(
        spectrum.n,
        origin,
        excess,
        components,
        variances[leading],
        sum_sq / spectrum.n - mean_error @ mean_error,
    )


def _sum_over_blocks(
    vectors: DataFrame,
    dimensions: int,
    measure: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply `measure` to each block of valid vectors and sum the resulting arrays of the given shape."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = sum(
            (
                measure(_filter_usable_vectors(batch["vector"], dimensions)[1])
                for batch in batches
            ),
            np.zeros(shape),
        )
        yield pa.record_batch({"place": np.arange(sums.size), "amount": sums.ravel()})

    totals = (
        vectors.mapInArrow(sum_partition, "place long, amount double")
        .groupBy("place")
        .sum("amount")
        .toArrow()
    )
    sums = np.zeros(shape)
    sums.flat[totals[0].to_numpy()] = totals[1].to_numpy()
    return sums


def _spectrum_to_batch(part: int, spectrum: Spectrum) -> pa.RecordBatch:
    fields = {"part": part} | spectrum._replace(
        vectors=spectrum.vectors.ravel()
    )._asdict()
    return pa.record_batch({name: [value] for name, value in fields.items()})


def _spectra_from_rows(spectra: pa.Table) -> Iterator[Spectrum]:
    for row in range(spectra.num_rows):
        mean, values, vectors = (
            spectra[name][row].values.to_numpy()
            for name in ("mean", "values", "vectors")
        )
        yield Spectrum(
            spectra["n"][row].as_py(),
            mean,
            values,
            vectors.reshape(len(mean), len(mean)),
        )
