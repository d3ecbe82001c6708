"""Detect dense clusters of near-duplicate embeddings to avoid pairwise comparisons within them.

Vectors within half the threshold angle of a centroid all match each other and form its *core*. Centroids come from
a sample that scales with the table, so detection depends on a cluster's absolute size, not its fraction of the rows.
Random hyperplanes split the sample into *regions*, which are searched in parallel. Only the largest clusters are
collected to the driver.

The choice of centroids affects performance only, not which vectors match.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import _arrays as arrays
from tallyhouse.llm._tasks import map_small_groups
from tallyhouse.llm._vectors import COSINE_MARGIN, as_matrix, normalize_rows
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.materialize import materialize

NO_CORE = -1
MAX_CORES = 2048
# Target size when downsampling a region, and the minimum target size of the overall sample.
REGION_VECTORS = 2048

_SAMPLED_PER_CROWD = 8
_MIN_SAMPLED_MEMBERS = 3
_UNIFORM_DRAW = f"pmod(draw, {1 << 52}) / {1 << 52}"


@dataclass(frozen=True)
class DenseCores:
    """``centres`` maps each group to its first core ID and unit centroids. ``cosine`` is the membership threshold."""

    centres: dict[int, tuple[int, np.ndarray]]
    cosine: float

    def of(self, unit_vectors: np.ndarray, groups: np.ndarray) -> np.ndarray:
        """Assign each unit vector to the largest core in its group that contains it, or ``NO_CORE`` if none does."""
        core_ids = np.full(len(unit_vectors), NO_CORE)
        for group in self.centres.keys() & set(groups.tolist()):
            (first_id, centroids), members = self.centres[group], np.flatnonzero(
                groups == group
            )
            for chunk in np.array_split(members, len(members) // REGION_VECTORS + 1):
                is_inside = unit_vectors[chunk] @ centroids.T >= self.cosine
                core_ids[chunk] = np.where(
                    is_inside.any(axis=1), first_id + is_inside.argmax(axis=1), NO_CORE
                )
        return core_ids


def find_dense_cores(
    vectors: DataFrame, count: int, threshold: float, crowd: int, seed: int = 0
) -> DenseCores:
    """Find the ``MAX_CORES`` largest cores with roughly ``crowd`` or more members among ``count`` distinct ``vectors``.

    Expects the columns ``vector``, ``group``, ``members`` (the group size) and ``draw`` (a hash of the vector).
    """
    fraction = min(1, max(REGION_VECTORS / max(count, 1), _SAMPLED_PER_CROWD / crowd))
    sample = _sample_by_region(
        vectors.filter(F.col("members") >= crowd), fraction, seed
    )
    schema = "group long, vector array<double>, weight double"
    candidates = map_small_groups(
        sample, "region", schema, partial(_search_regions, threshold, crowd)
    )
    largest = (
        candidates.orderBy(F.desc("weight"), "group", "vector")
        .limit(MAX_CORES)
        .toArrow()
        .sort_by("group")
    )
    min_cosine = math.sqrt((1 + threshold) / 2) + COSINE_MARGIN
    centroids = {}
    for start, size in zip(*arrays.find_runs(largest["group"].to_numpy())):
        # A cluster split by a hyperplane is detected on both sides, so merge the duplicates.
        merged = [
            centroid
            for centroid, _ in _extract_dense_neighbourhoods(
                largest.slice(start, size), min_cosine, least=0.5
            )
        ]
        centroids[largest["group"][start].as_py()] = start, np.array(merged)
    return DenseCores(centroids, min_cosine)


def _sample_by_region(vectors: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample vectors, adding each one's ``region`` and ``weight`` (its inverse sampling probability)."""
    num_planes = (
        f"greatest(int(ceil(log2(members * double({fraction}) / {REGION_VECTORS}))), 0)"
    )
    signed = f"transform(vector, (entry, place) -> double(entry) * sign(xxhash64({seed}, plane, place)))"
    signature = f"transform(array_repeat(0D, {num_planes}), (zero, plane) -> aggregate({signed}, zero, (a, b) -> a + b) > 0)"
    sample = vectors.filter(F.expr(_UNIFORM_DRAW) < fraction).withColumn(
        "region", F.xxhash64("group", F.expr(signature))
    )
    oversized_regions = materialize(
        sample.groupBy("region").count().filter(F.col("count") > REGION_VECTORS)
    )
    region_fraction = fraction * F.coalesce(REGION_VECTORS / F.col("count"), F.lit(1.0))
    downsampled = lookup(sample, oversized_regions, ["region"], "left").filter(
        F.expr(_UNIFORM_DRAW) < region_fraction
    )
    return downsampled.select(
        "region", "group", "draw", "vector", (1 / region_fraction).alias("weight")
    )


def _search_regions(threshold: float, crowd: int, sample: pa.Table) -> list:
    sample = sample.sort_by(
        [(name, "ascending") for name in ("region", "group", "draw")]
    )
    groups, centroids, weights = [], [], []
    for start, size in zip(
        *arrays.find_runs(sample["region"].to_numpy(), sample["group"].to_numpy())
    ):
        min_weight = max(
            crowd, (_MIN_SAMPLED_MEMBERS - 0.5) * sample["weight"][start].as_py()
        )
        for centroid, weight in _extract_dense_neighbourhoods(
            sample.slice(start, size), threshold, min_weight
        ):
            groups.append(sample["group"][start].as_py())
            centroids.append(centroid)
            weights.append(weight)
    return [groups, centroids, weights]


def _extract_dense_neighbourhoods(
    rows: pa.Table, min_cosine: float, least: float
) -> Iterator[tuple[np.ndarray, float]]:
    """Greedily extract neighbourhoods with weight >= ``least``, largest first, yielding each centroid and weight."""
    unit_vectors = normalize_rows(as_matrix(rows["vector"]))
    weights = rows["weight"].to_numpy()
    adjacency = (unit_vectors @ unit_vectors.T >= min_cosine) | np.eye(
        len(unit_vectors), dtype=bool
    )
    neighbourhood_weights = adjacency @ weights
    while neighbourhood_weights[best := neighbourhood_weights.argmax()] >= least:
        members = np.flatnonzero(adjacency[best])
        yield normalize_rows(weights[None, members] @ unit_vectors[members])[0], float(
            neighbourhood_weights[best]
        )
        neighbourhood_weights -= adjacency[:, members] @ weights[members]
        neighbourhood_weights[members], adjacency[:, members] = 0, False
