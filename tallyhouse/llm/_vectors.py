"""Shared vector utilities for embedding operators."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Tolerance well above the rounding error of cosine similarity in double precision.
COSINE_MARGIN = 1e-9


def is_finite(vector: Column) -> Column:
    """Check that a vector is non-empty and has no null, NaN or infinite components. Never returns null."""
    # array_contains returns null if the value is absent and any component is null. NaN sorts above every number.
    has_no_nulls = F.isnotnull(F.array_contains(vector, math.inf))
    return F.coalesce(
        has_no_nulls & (_max_abs_component(vector) < math.inf), F.lit(False)
    )


def is_finite_nonzero(vector: Column) -> Column:
    """Check that a vector passes :func:`is_finite` and is not the zero vector."""
    return is_finite(vector) & (_max_abs_component(vector) > 0)


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length vectors to a float64 matrix with one row per vector."""
    return (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )


def rescale_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to roughly unit norm to prevent overflow, using a power of two to preserve precision."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise each row, avoiding overflow and underflow for very large or small components."""
    scaled = rescale_rows(vectors)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _max_abs_component(vector: Column) -> Column:
    return F.greatest(
        *(F.abs(agg_fn(vector).cast("double")) for agg_fn in (F.array_min, F.array_max))
    )
