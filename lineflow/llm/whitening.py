"""PCA whitening of embeddings, using a covariance matrix computed across the cluster.

Embeddings are first quantised to integers, so that duplicates can be detected and sums are exact.
Only the sums and the covariance are collected to the driver; their size depends only on the dimension.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineflow.llm.arrays import to_list_array
from lineflow.llm.eigen import compute_refined_eigenpairs
from lineflow.llm.frames import scratch_tables


@dataclass(frozen=True)
class WhiteningModel:
    """A whitening transform fitted on ``count`` distinct quantised vectors with per-dimension ``sums``.

    ``components`` has one unit eigenvector column for each of the leading ``variances``. Variances
    within rounding error are set to 0. ``identity_error`` is the maximum absolute difference between
    the identity matrix and the covariance of the whitened vectors, measured on all of them.
    """

    count: int
    sums: tuple[int, ...]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    @property
    def explained(self) -> list[float]:
        """The explained variance ratio of each component."""
        return (self.variances / (self.total_variance or 1)).tolist()

    def apply(self, vectors: pa.Array) -> np.ndarray:
        """Whiten each quantised vector, returning 0 along zero-variance components."""
        scales = np.sqrt(np.where(self.variances > 0, self.variances, np.inf))
        return (
            _centre_vectors(vectors, self.count, self.sums) @ self.components / scales
            + 0.0
        )


def quantise_embeddings(
    embeddings: DataFrame, steps: int = 256, column: str = "embedding"
) -> DataFrame:
    """Add a ``grid`` column: each element multiplied by ``steps`` and floored to a 64-bit integer.

    Rows whose vector is null or has a null or non-finite element are dropped. Duplicate rows are
    kept, and an existing ``grid`` column is overwritten.
    """
    is_finite = F.forall(column, lambda x: F.abs(x) < float("inf"))
    quantised = F.transform(column, lambda x: F.floor(steps * x.cast("double")))
    return embeddings.filter(is_finite).withColumn("grid", quantised)


def fit_whitening(df: DataFrame, components: int | None = None) -> WhiteningModel:
    """Fit the leading ``components`` (all by default) on the distinct ``grid`` vectors of ``df``.

    Shorter vectors, including empty ones, are zero-padded. Empty input yields no components.
    """
    dim = df.select(F.max(F.size("grid"))).first()[0] or 0
    padded = F.concat(
        "grid", F.array_repeat(F.lit(0).cast("long"), dim - F.size("grid"))
    )
    with scratch_tables(df.sparkSession, "whitening") as store:
        distinct_df = store(df.select(padded.alias("grid")).distinct())
        by_position = distinct_df.select(F.posexplode("grid")).groupBy("pos")
        totals = by_position.agg(F.sum(F.col("col").cast("decimal(28)"))).collect()
        count = distinct_df.count()
        sums = tuple(int(total) for _, total in sorted(totals))

        covariance = _mean_outer_product(
            distinct_df, lambda vectors: _centre_vectors(vectors, count, sums), count
        )
        variances, eigenvectors = compute_refined_eigenpairs(covariance)
        tolerance = dim * np.finfo(float).eps * variances.max(initial=0)
        variances = np.where(variances > tolerance, variances, 0)[:components]
        model = WhiteningModel(
            count, sums, eigenvectors[:, :components], variances, covariance.trace()
        )
        return replace(
            model, identity_error=_compute_identity_error(distinct_df, model)
        )


def whiten(df: DataFrame, model: WhiteningModel) -> DataFrame:
    """Add a ``whitened`` column: ``grid`` centred, projected and scaled to unit variance.

    Elements beyond the model's dimension are ignored. An existing ``whitened`` column is overwritten.
    """

    def whiten_batch(vectors: pa.Array) -> pa.Array:
        return _matrix_to_list_array(model.apply(vectors))

    return df.withColumn("whitened", F.arrow_udf(whiten_batch, "array<double>")("grid"))


def scaled_squared_deviation(model: WhiteningModel) -> Column:
    """Return the exact squared distance between ``model.count * grid`` and ``model.sums``.

    The result is null on 64-bit overflow.
    """

    def squared_diff(total: Column, index: Column) -> Column:
        element = F.zeroifnull(F.get("grid", index))
        diff = F.try_subtract(F.try_multiply(element, F.lit(model.count)), total)
        return F.try_multiply(diff, diff)

    sums = F.lit([str(total) for total in model.sums]).try_cast("array<long>")
    return F.aggregate(
        F.transform(sums, squared_diff), F.lit(0).cast("long"), F.try_add
    )


def _compute_identity_error(distinct_df: DataFrame, model: WhiteningModel) -> float:
    def whiten_and_append_ones(vectors: pa.Array) -> np.ndarray:
        return np.column_stack([model.apply(vectors), np.ones(len(vectors))])

    if not model.variances.any():
        return 0.0
    moments = _mean_outer_product(distinct_df, whiten_and_append_ones, model.count)
    covariance = moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1])
    return float(np.abs(covariance - np.diag(model.variances > 0)).max())


def _mean_outer_product(
    vectors_df: DataFrame, to_matrix: Callable[[pa.Array], np.ndarray], count: int
) -> np.ndarray:
    """Average the outer products of the rows of ``to_matrix``, summing per partition, then per matrix row."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matrices = (to_matrix(batch["grid"]) for batch in batches)
        if np.ndim(total := sum(matrix.T @ matrix for matrix in matrices)):
            yield pa.record_batch(
                {"line": np.arange(len(total)), "sums": _matrix_to_list_array(total)}
            )

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(float)
        for batch in batches:
            for row_index, sums in zip(batch["line"].to_pylist(), batch["sums"]):
                totals[row_index] += sums.values.to_numpy()
        if totals:
            yield pa.record_batch({"line": list(totals), "sums": list(totals.values())})

    schema = "line long, sums array<double>"
    sums_df = (
        vectors_df.mapInArrow(compute_partial_sums, schema)
        .repartition("line")
        .mapInArrow(merge_partial_sums, schema)
    )
    sums = sums_df.toArrow().sort_by("line")["sums"].combine_chunks()
    return sums.flatten().to_numpy().reshape(len(sums), len(sums)) / max(count, 1)


def _centre_vectors(vectors: pa.Array, count: int, sums: tuple[int, ...]) -> np.ndarray:
    """Subtract the mean from each vector, integer part first so that large offsets lose no precision."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=len(sums))), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    mean_floor = np.array([total // count for total in sums], np.int64)
    # Subtract the high and low 32 bits separately to avoid overflow.
    halves = np.divmod(matrix[:, : len(sums)], 2**32), np.divmod(mean_floor, 2**32)
    high, low = (value - mean for value, mean in zip(*halves))
    return high * 2.0**32 + low - np.array([total % count / count for total in sums])


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
