"""PCA whitening of embeddings without materializing the covariance matrix.

Vectors are stored once as packed blocks. Multiplying a matrix by the covariance then takes one Spark job: each task
centres its vectors, does two multiplications and returns a partial sum the size of that matrix. :mod:`jacobi_davidson`
finds the components from these products. Memory scales with dimensions times components, regardless of row count.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from tallyhouse.errors import DataQualityError
from tallyhouse.llm import _arrays as arrays
from tallyhouse.llm._tasks import annotate, map_groups, map_slices
from tallyhouse.llm._vectors import as_matrix, is_finite
from tallyhouse.llm.jacobi_davidson import (
    SolverSettings,
    find_largest_eigenpairs,
    tolerance,
)
from tallyhouse.operators.materialize import store
from tallyhouse.sources import files

# Maximum number of partial sums merged by a single task or by the driver.
FAN_IN = 64

_BLOCK_BYTES = 1 << 14


@dataclass(frozen=True)
class Whitening:
    """The ``mean`` of ``rows`` vectors and their principal ``components`` (unit columns, by descending variance)."""

    rows: int
    mean: np.ndarray
    total_variance: float
    variances: np.ndarray
    components: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def save(self, spark: SparkSession, path: str) -> None:
        """Save to a new JSON file at full precision. Vectors are only comparable if whitened by the same model."""
        files.write_text(
            spark,
            path,
            json.dumps(vars(self), default=np.ndarray.tolist),
            overwrite=False,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Whitening:
        """Load a model written by :meth:`save`."""
        if (text := files.read_text(spark, path)) is None:
            raise FileNotFoundError(path)
        saved = json.loads(text)
        mean = np.array(saved["mean"])
        variances = np.array(saved["variances"])
        components = np.reshape(saved["components"], (len(mean), len(variances)))
        return cls(saved["rows"], mean, saved["total_variance"], variances, components)


class Covariance:
    """Matrix-free population covariance of a column's finite vectors with the given dimensions."""

    def __init__(self, rows: DataFrame, vector_col: str, dimensions: int):
        vectors = rows.select(
            _valid_vector_or_null(vector_col, dimensions).alias("vector")
        ).dropna()
        stored_as = np.dtype(
            (
                np.float32
                if vectors.schema[0].dataType.elementType == FloatType()
                else np.float64
            )
        )
        blocks = map_slices(
            vectors, "count int, block binary", partial(_pack_vector_blocks, stored_as)
        )
        self._blocks = store(blocks, vectors=F.sum("count"))
        self._tasks = self._blocks.frame.rdd.getNumPartitions()
        self._row_type = np.dtype((stored_as, (dimensions,)))
        self.rows = self._blocks.metrics["vectors"] or 0
        self.mean = np.zeros(dimensions)
        self.trace = 0.0
        if self.rows:
            # Centre on an approximate mean first, so a large offset does not cost precision in the second pass.
            self.mean = self._average(lambda centred: centred.sum(axis=0))
            *shift, mean_sq_norm = self._average(
                lambda centred: np.append(
                    centred.sum(axis=0), np.vdot(centred, centred)
                )
            )
            self.mean = self.mean + shift
            self.trace = float(mean_sq_norm - np.vdot(shift, shift))

    def __enter__(self) -> Covariance:
        return self

    def __exit__(self, *_: object) -> None:
        self._blocks.release()

    def times(self, columns: np.ndarray) -> np.ndarray:
        """Multiply ``columns`` by the covariance in one pass over the vectors."""
        return self._average(lambda centred: centred.T @ (centred @ columns)).reshape(
            columns.shape
        )

    def _average(self, sum_of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Sum ``sum_of`` over batches of centred vectors in a deterministic order, then divide by the row count."""
        kernel = partial(_sum_blocks, sum_of, self.mean, self._row_type)
        sums = map_slices(self._blocks.frame.select("block"), "total binary", kernel)
        sums = sums.withColumn("part", F.spark_partition_id())
        num_tasks = self._tasks
        while num_tasks > FAN_IN:
            merged = sums.withColumn("merged", F.expr(f"int(part div {FAN_IN})"))
            sums = map_groups(
                merged, ["merged"], "total binary, part int", _merge_partial_sums
            )
            num_tasks = -(-num_tasks // FAN_IN)
        return _total(sums.toArrow()) / self.rows


def fit_whitening(
    rows: DataFrame,
    components: int = 8,
    vector_col: str = "embedding",
    dimensions: int | None = None,
    solver_settings: SolverSettings = SolverSettings(),
) -> Whitening:
    """Fit the top ``components`` principal components on all valid vectors, to double precision.

    Vectors are skipped if they are null or empty, contain a null or non-finite element, or do not match
    ``dimensions`` (by default the most common length, preferring the longer on ties). Rows are not deduplicated.
    Zero-variance directions cannot be whitened, so the model may have fewer components than requested, and has none
    for fewer than two distinct vectors. Components with equal variance get an arbitrary orthogonal basis. Signs are
    chosen so that each component's largest-magnitude entry is positive.
    """
    dimensions = (
        most_common_length(rows, vector_col) if dimensions is None else dimensions
    )
    with Covariance(rows, vector_col, dimensions) as covariance:
        if not np.isfinite(covariance.trace):
            raise DataQualityError(
                f"The variance of {vector_col} is too large for double precision"
            )
        count = components if covariance.trace > 0 else 0
        eigenpairs = find_largest_eigenpairs(
            lambda block: covariance.times(block) / covariance.trace,
            dimensions,
            count,
            solver_settings,
        )
    has_variance = eigenpairs.values > tolerance(dimensions) * eigenpairs.values[:1]
    eigenvectors = eigenpairs.vectors[:, has_variance]
    signs = np.where(
        eigenvectors.max(axis=0, initial=0) >= -eigenvectors.min(axis=0, initial=0),
        1,
        -1,
    )
    variances = eigenpairs.values[has_variance] * covariance.trace
    return Whitening(
        covariance.rows,
        covariance.mean,
        covariance.trace,
        variances,
        eigenvectors * signs,
    )


def whiten(
    rows: DataFrame, model: Whitening, vector_col: str = "embedding"
) -> DataFrame:
    """Add ``whitened``: the centred vector projected onto each component and scaled to unit variance.

    The result is null for vectors that :func:`fit_whitening` would skip. Empty input gives empty output, and an
    existing ``whitened`` column is replaced.
    """
    projection = rows.sparkSession.sparkContext.broadcast(
        model.components / np.sqrt(model.variances)
    )
    mean = model.mean

    def project(vectors: pa.Array) -> list:
        is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
        values = (
            (as_matrix(vectors.drop_null()) - mean) @ projection.value
            if is_valid.any()
            else np.zeros(0)
        )
        offsets = arrays.lengths_to_offsets(
            is_valid * projection.value.shape[1]
        ).astype(np.int32)
        return [
            pa.ListArray.from_arrays(offsets, values.ravel(), mask=vectors.is_null())
        ]

    return annotate(
        rows,
        _valid_vector_or_null(vector_col, len(mean)),
        "whitened array<double>",
        project,
    )


def identity_error(
    whitened: DataFrame, components: int, vector_col: str = "whitened"
) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity, or 0 with no vectors."""
    identity = np.eye(components)
    with Covariance(whitened, vector_col, components) as covariance:
        return (
            float(np.abs(covariance.times(identity) - identity).max())
            if covariance.rows
            else 0.0
        )


def with_deviations(
    rows: DataFrame, dimensions: int, vector_col: str = "embedding"
) -> DataFrame:
    """Add ``n``, the count of valid integer vectors, and ``deviation``, each one's squared distance from the mean.

    The squared distance is scaled by ``n ** 2`` to make it an exact integer. It is null if it overflows a long, and
    for vectors that :func:`fit_whitening` would skip. Existing columns with either name are replaced.
    """
    vector = _valid_vector_or_null(vector_col, dimensions)
    by_dimension = (
        rows.select(F.posexplode(vector))
        .groupBy("pos")
        .agg(F.try_sum("col"), F.count("*"))
    )
    _, sums, counts = zip(*sorted(by_dimension.collect()) or [(0, 0, 0)])
    n = F.lit(counts[0]).cast("long")
    offsets = F.zip_with(
        vector,
        F.lit(list(sums)),
        lambda x, total: F.try_subtract(F.try_multiply(n, x), total),
    )
    deviation = F.aggregate(
        offsets, F.expr("0L"), lambda acc, x: F.try_add(acc, F.try_multiply(x, x))
    )
    return rows.withColumns({"n": n, "deviation": deviation})


def filter_valid_vectors(
    rows: DataFrame, dimensions: int, vector_col: str = "embedding"
) -> DataFrame:
    """Keep rows whose vector is finite and has the given ``dimensions``, as required for fitting."""
    return rows.filter(_is_valid_vector(vector_col, dimensions))


def most_common_length(rows: DataFrame, vector_col: str = "embedding") -> int:
    """Return the most common length among finite vectors, preferring the longer on ties, or 0 if there are none."""
    length_counts = (
        rows.filter(is_finite(F.col(vector_col)))
        .groupBy(F.size(vector_col).alias("length"))
        .count()
    )
    return (
        length_counts.agg(F.max(F.struct("count", "length"))["length"]).first()[0] or 0
    )


def _is_valid_vector(vector_col: str, dimensions: int) -> Column:
    return (F.size(vector_col) == dimensions) & is_finite(F.col(vector_col))


def _valid_vector_or_null(vector_col: str, dimensions: int) -> Column:
    return F.when(_is_valid_vector(vector_col, dimensions), F.col(vector_col))


def _pack_vector_blocks(
    stored_as: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    for batch in batches:
        vectors = as_matrix(batch["vector"]).astype(stored_as)
        offsets = np.append(
            np.arange(0, len(vectors), _BLOCK_BYTES // vectors[0].nbytes + 1),
            len(vectors),
        )
        yield [
            np.diff(offsets),
            arrays.to_binary_array(vectors.ravel(), offsets * vectors.shape[1]),
        ]


def _sum_blocks(
    sum_of: Callable,
    mean: np.ndarray,
    row_type: np.dtype,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list]:
    sums = (
        sum_of(np.frombuffer(arrays.flatten_bytes(batch["block"])[0], row_type) - mean)
        for batch in batches
    )
    if (first := next(sums, None)) is not None:
        yield [[sum(sums, first).tobytes()]]


def _merge_partial_sums(sums: pa.Table) -> list:
    return [[_total(sums).tobytes()], [sums["merged"][0].as_py()]]


def _total(sums: pa.Table) -> np.ndarray:
    return (
        arrays.flatten_bytes(sums.sort_by("part")["total"])[0]
        .view(np.float64)
        .reshape(len(sums), -1)
        .sum(axis=0)
    )
