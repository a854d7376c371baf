"""Exact k-means on integer vectors, with results that are independent of partitioning.

Vectors are packed into blocks that stay in their partition along with their distance bounds (see
``shallot``). In each iteration, a task updates its blocks' bounds and emits only the per-cluster deltas
from reassigned vectors. The data shuffled, collected or sent to executors therefore scales with the size
of the centroids, regardless of cluster skew.
"""

import hashlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, fields
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.arrays import from_list_array
from marketlens.llm.shallot import (
    Bounds,
    Centroids,
    to_exact_integers,
    reassign_clusters,
    squared_distances,
)
from marketlens.llm.tables import stored, successive_tables

VECTORS_PER_BLOCK = 4096
# Iterations between snapshots are cached with their lineage, so losing an executor recomputes at most this many.
ROUNDS_PER_SNAPSHOT = 6
# Deltas are split into digits in this base so that Spark can sum them exactly.
_BASE = 10**18
_LARGEST_LONG = 2**63 - 1
_LARGEST_DOUBLE = float(np.finfo(np.float64).max)
_BOUNDS = [bound.name for bound in fields(Bounds)]
_CHANGE = pa.struct(
    {
        "cluster": pa.int32(),
        "component": pa.int32(),
        "power": pa.int32(),
        "digit": pa.int64(),
    }
)
_BLOCK = """ids array<long>, kind string, vectors binary, nearest array<int>, second array<int>, upper array<double>,
    lower array<double>, changes array<struct<cluster: int, component: int, power: int, digit: long>>"""
_ASSIGNMENT = "vec_id long, cluster int, distance long"


@dataclass(frozen=True)
class Clustering:
    """Final ``centroids`` and ``(vec_id, cluster, distance)`` assignments, with squared distances to the centroid."""

    centroids: list[list[int]]
    assignments: DataFrame

    def report(self) -> DataFrame:
        """Return the assignments with per-cluster inertia, total inertia and the centroid's SHA-256 digest."""
        distance = F.col("distance")
        inertia = F.when(
            F.count("*") == F.count(distance), F.sum(distance.cast("decimal(38, 0)"))
        )
        inertias = dict(self.assignments.groupBy("cluster").agg(inertia).collect())

        def lookup_by_cluster(values: list, data_type: str) -> Column:
            return F.lit(values).cast(f"array<{data_type}>")[F.col("cluster")]

        def try_sum(*values) -> int | None:
            return (
                None
                if None in values or sum(map(int, values)) > _LARGEST_LONG
                else sum(map(int, values))
            )

        digests = [
            hashlib.sha256(",".join(map(str, center)).encode()).hexdigest()
            for center in self.centroids
        ]
        return self.assignments.withColumns(
            {
                "cluster_inertia": lookup_by_cluster(
                    [try_sum(inertias.get(i, 0)) for i in range(len(digests))], "long"
                ),
                "inertia": F.lit(try_sum(*inertias.values())).cast("long"),
                "centroid_sha256": lookup_by_cluster(digests, "string"),
            }
        )


def cluster(
    embeddings: DataFrame,
    dimensions: int,
    clusters: int = 8,
    rounds: int = 10,
    scale: int = 1024,
    seed: int = 0,
) -> Clustering:
    """Run k-means on ``(vec_id, embedding)``, quantizing each component ``x`` to ``floor(scale * x)``.

    Centroids are initialized to the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``. Each iteration
    assigns every vector to its nearest centroid, breaking ties by lowest cluster id, and updates the centroid
    of each non-empty cluster to the floor of its mean. A final assignment pass follows the last iteration.

    Vectors are dropped if they are null, do not have exactly ``dimensions`` components, or contain a null or
    non-finite value. All others are included regardless of magnitude, but a distance or inertia that
    overflows 64 bits is reported as null. Duplicate rows count separately, and rows with a null id are
    picked last for initialization. With fewer vectors than ``clusters`` there is one centroid per vector,
    and with none the result is empty. Other columns are ignored.
    """
    if clusters < 1 or dimensions < 1 or rounds < 0:
        raise ValueError(
            "Clustering takes at least one cluster and one dimension, and no negative number of rounds."
        )
    spark = embeddings.sparkSession
    # Null, NaN and infinity all fail this comparison.
    is_finite = F.forall(
        "embedding", lambda x: F.abs(x.cast("double") * scale) <= _LARGEST_DOUBLE
    )
    valid_df = embeddings.filter((F.size("embedding") == dimensions) & is_finite)
    vectors_df = valid_df.select(F.col("vec_id").cast("long"), "embedding")
    sample_key = F.sha2(
        F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256
    )
    initial_rows = vectors_df.orderBy(F.asc_nulls_last(sample_key), "embedding").take(
        clusters
    )
    centers, prev_centers = [
        [int(np.floor(float(x) * scale)) for x in row.embedding] for row in initial_rows
    ], None
    if not centers:
        return Clustering([], spark.createDataFrame([], _ASSIGNMENT))

    # Running sums keyed by (cluster, component). An extra component of ones tracks the cluster size.
    sums: Counter[tuple[int, int]] = Counter()
    blocks = vectors_df.mapInArrow(
        partial(_pack_vector_blocks, dimensions, scale), _BLOCK
    )
    with successive_tables(spark, "clustering") as snapshot:
        try:
            for iteration in range(1, rounds + 1):
                prev_blocks, new_blocks = blocks, blocks.mapInArrow(
                    partial(_run_kmeans_step, Centroids.at(centers, prev_centers)),
                    _BLOCK,
                )
                blocks = (
                    new_blocks.persist()
                    if iteration % ROUNDS_PER_SNAPSHOT
                    else snapshot(new_blocks)
                )
                sums.update(_summed_changes(blocks))
                prev_blocks.unpersist()
                prev_centers, centers = centers, [
                    _compute_centroid(sums, i, dimensions) or center
                    for i, center in enumerate(centers)
                ]
                if centers == prev_centers:
                    break
            assignments_df = blocks.mapInArrow(
                partial(_assign_clusters, Centroids.at(centers, prev_centers)),
                _ASSIGNMENT,
            )
            return Clustering(centers, stored(assignments_df, "clusters"))
        finally:
            blocks.unpersist()


def _summed_changes(blocks: DataFrame) -> Counter:
    grouped = blocks.select(F.inline("changes")).groupBy(
        "cluster", "component", "power"
    )
    changes = Counter()
    for cluster_id, component, power, total in grouped.agg(
        F.sum(F.col("digit").cast("decimal(38, 0)"))
    ).collect():
        changes[cluster_id, component] += int(total) * _BASE**power
    return changes


def _compute_centroid(sums: Counter, number: int, dimensions: int) -> list[int] | None:
    count = sums[number, dimensions]
    return (
        [sums[number, component] // count for component in range(dimensions)]
        if count
        else None
    )


def _pack_vector_blocks(
    dimensions: int, scale: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Quantize vectors and pack them into unassigned blocks, each using the narrowest lossless dtype."""
    for batch in batches:
        for start in range(0, len(batch), VECTORS_PER_BLOCK):
            rows = batch[start : start + VECTORS_PER_BLOCK]
            quantized = np.floor(
                from_list_array(rows["embedding"])[0].astype(np.float64) * scale
            )
            safe_dtypes = (
                dtype
                for dtype in (np.int16, np.int32)
                if np.abs(quantized).max() <= np.iinfo(dtype).max
            )
            matrix = quantized.astype(next(safe_dtypes, np.float64)).reshape(
                -1, dimensions
            )
            yield _block(rows["vec_id"], matrix, Bounds.unknown(0, 1), [])


def _run_kmeans_step(
    centroids: Centroids, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for ids, matrix, prev_bounds in _unpack_vector_blocks(batches, centroids):
        vectors = to_exact_integers(matrix)
        bounds, _ = reassign_clusters(
            vectors,
            prev_bounds or Bounds.unknown(len(ids), len(centroids.points)),
            centroids,
        )
        reassigned = (
            np.flatnonzero(bounds.nearest != prev_bounds.nearest)
            if prev_bounds
            else np.arange(len(ids))
        )
        augmented = np.pad(vectors[reassigned], ((0, 0), (0, 1)), constant_values=1)
        changes = np.zeros((len(centroids.points), augmented.shape[1]), vectors.dtype)
        np.add.at(changes, bounds.nearest[reassigned], augmented)
        if prev_bounds:
            np.subtract.at(changes, prev_bounds.nearest[reassigned], augmented)
        yield _block(ids, matrix, bounds, list(_split_into_digits(changes)))


def _assign_clusters(
    centroids: Centroids, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for ids, matrix, prev_bounds in _unpack_vector_blocks(batches, centroids):
        vectors = to_exact_integers(matrix)
        bounds, _ = reassign_clusters(
            vectors,
            prev_bounds or Bounds.unknown(len(ids), len(centroids.points)),
            centroids,
        )
        squared = squared_distances(vectors, centroids.points[bounds.nearest])
        distances = pa.array(
            np.minimum(squared, _LARGEST_LONG).astype(np.int64),
            mask=squared > _LARGEST_LONG,
        )
        yield pa.record_batch(
            {"vec_id": ids, "cluster": bounds.nearest, "distance": distances}
        )


def _split_into_digits(changes: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    for cluster_id, component in np.argwhere(changes).tolist():
        remaining = int(changes[cluster_id, component])
        power = 0
        while abs(remaining) >= _BASE:
            remaining, digit = divmod(remaining, _BASE)
            yield cluster_id, component, power, digit
            power += 1
        yield cluster_id, component, power, remaining


def _block(
    ids: pa.Array, matrix: np.ndarray, bounds: Bounds, changes: list[tuple]
) -> pa.RecordBatch:
    def to_single_row(values: pa.Array | np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays([0, len(values)], values)

    vector_columns = {
        "ids": to_single_row(ids),
        "kind": [matrix.dtype.str],
        "vectors": [matrix.tobytes()],
    }
    bounds_columns = {name: to_single_row(getattr(bounds, name)) for name in _BOUNDS}
    return pa.record_batch(
        vector_columns
        | bounds_columns
        | {"changes": to_single_row(pa.array(changes, _CHANGE))}
    )


def _unpack_vector_blocks(
    batches: Iterator[pa.RecordBatch], centroids: Centroids
) -> Iterator[tuple[pa.Array, np.ndarray, Bounds | None]]:
    for batch in batches:
        for row in range(len(batch)):
            matrix = np.frombuffer(
                batch["vectors"][row].as_py(), batch["kind"][row].as_py()
            )
            bounds = Bounds(*(np.asarray(batch[name][row].values) for name in _BOUNDS))
            prev_bounds = bounds if len(bounds.nearest) else None
            yield batch["ids"][row].values, matrix.reshape(
                -1, centroids.points.shape[1]
            ), prev_bounds
