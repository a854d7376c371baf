"""Test Shallot nearest-centroid search and the clustering built on it against brute-force k-means."""

import hashlib
import math
import random

import numpy as np
import pytest

from marketlens.llm import clustering, queries
from marketlens.llm.shallot import (
    Bounds,
    Centroids,
    to_exact_integers,
    reassign_clusters,
)
from tests.llm.support import collect_sorted_tuples, with_conflicting_columns
from tests.llm.test_recovery import simulate_executor_loss


def nearest(vector, centroids):
    return min(
        (sum((x - y) ** 2 for x, y in zip(vector, centroid)), i)
        for i, centroid in enumerate(centroids)
    )


def moved(vectors, centroids):
    labels = [nearest(vector, centroids)[1] for vector in vectors]
    members = [
        [vector for vector, label in zip(vectors, labels) if label == i]
        for i in range(len(centroids))
    ]
    return [
        [sum(column) // len(rows) for column in zip(*rows)] or centroid
        for rows, centroid in zip(members, centroids)
    ]


def reference_k_means_report(
    rows, dimensions, clusters=8, rounds=10, scale=1024, seed=0
):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    def null_on_overflow(total):
        return total if total < 2**63 else None

    valid_vectors = [
        (vec_id, [math.floor(scale * x) for x in embedding])
        for vec_id, embedding in rows
        if embedding
        and len(embedding) == dimensions
        and all(x is not None and math.isfinite(x) for x in embedding)
    ]
    shuffled = sorted(
        (vec_id is None, digest(f"{seed}:{vec_id}"), vector)
        for vec_id, vector in valid_vectors
    )
    centroids = [vector for *_, vector in shuffled[:clusters]]
    for _ in range(rounds):
        centroids = moved([vector for _, vector in valid_vectors], centroids)
    assignments = [
        (vec_id, *nearest(vector, centroids)) for vec_id, vector in valid_vectors
    ]
    inertias = [
        sum(distance for _, distance, label in assignments if label == i)
        for i in range(len(centroids))
    ]
    report = [
        (
            vec_id,
            label,
            *map(null_on_overflow, (distance, inertias[label], sum(inertias))),
            digest(",".join(map(str, centroids[label]))),
        )
        for vec_id, distance, label in assignments
    ]
    return sorted(report, key=lambda row: [(value is not None, value) for value in row])


def assert_matches_reference_k_means(spark, rows, **settings):
    df = spark.createDataFrame(
        rows, "vec_id long, embedding array<double>"
    ).repartition(2)
    report = clustering.cluster(
        with_conflicting_columns(df).withColumnRenamed("key", "cluster"), **settings
    ).report()
    assert collect_sorted_tuples(report) == reference_k_means_report(rows, **settings)


@pytest.mark.parametrize(
    ("reach", "dimensions"), [(2, 1), (3, 2), (1_000, 5), (2**31, 3), (10**30, 2)]
)
def test_each_iteration_assigns_nearest_centroid_with_ties_to_lowest_index(
    reach, dimensions
):
    rng = random.Random(reach)
    for clusters in (1, 2, 3, 12):
        vectors = [
            [rng.randint(-reach, reach) for _ in range(dimensions)] for _ in range(150)
        ]
        centroids, prev_centroids, bounds = (
            vectors[:clusters],
            None,
            Bounds.unknown(len(vectors), clusters),
        )
        for _ in range(8):
            bounds, _ = reassign_clusters(
                to_exact_integers(np.array(vectors, object)),
                bounds,
                Centroids.at(centroids, prev_centroids),
            )
            assert bounds.nearest.tolist() == [
                nearest(vector, centroids)[1] for vector in vectors
            ]
            centroids, prev_centroids = moved(vectors, centroids), centroids


def test_distances_are_compared_exactly_beyond_double_precision():
    centroids = [[2**28, 1], [2**28, 0], [-(2**28), 0]]

    bounds, _ = reassign_clusters(
        np.zeros((1, 2), np.int64), Bounds.unknown(1, 3), Centroids.at(centroids)
    )

    assert (bounds.nearest[0], bounds.second[0]) == (1, 2)


def test_bounds_and_shrinking_search_radius_prune_most_distance_computations():
    rng = np.random.default_rng(0)
    vectors = rng.integers(-5_000, 5_000, (40, 3)).repeat(25, axis=0) + rng.integers(
        -200, 200, (1_000, 3)
    )
    centroids = rng.permutation(vectors)[:40].tolist()
    prev_centroids = None
    bounds = Bounds.unknown(1_000, 40)
    computed_fractions = []

    for _ in range(6):
        bounds, num_distances = reassign_clusters(
            vectors, bounds, Centroids.at(centroids, prev_centroids)
        )
        centroids, prev_centroids = moved(vectors.tolist(), centroids), centroids
        computed_fractions.append(num_distances / (1_000 * 40))

    assert max(computed_fractions[1:]) < 0.15 and computed_fractions[-1] < 0.03


def test_excludes_invalid_vectors_and_counts_duplicates(spark):
    rng = random.Random(1)
    valid_rows = [
        (vec_id, [rng.randint(-3, 3) / 1024, rng.uniform(-0.01, 0.01)])
        for vec_id in range(60)
    ]
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [None, 1.0],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [0.0] * 100_000,
    ]
    zero_vector_rows = [(vec_id, [0.0, -0.0]) for vec_id in range(200, 260)]
    rows = [
        *valid_rows,
        *valid_rows[:9],
        *enumerate(invalid_vectors, 100),
        *zero_vector_rows,
        (None, [0.5, 0.5]),
    ]

    assert_matches_reference_k_means(spark, rows, dimensions=2)


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(None, [2.0]), (5, [1.0]), (5, [-1.0])]]
)
def test_handles_fewer_vectors_than_clusters(spark, rows):
    assert_matches_reference_k_means(spark, rows, dimensions=1)


@pytest.mark.parametrize("clusters", [2, 8])
def test_clusters_large_magnitude_vectors_and_nulls_only_overflowing_values(
    spark, clusters
):
    values = [0.1, 0.2, 40.0, 3e6, 3e6 + 1, -3e38, 3e38, 2e38]

    assert_matches_reference_k_means(
        spark,
        [(n, [x, 1.0]) for n, x in enumerate(values)],
        dimensions=2,
        clusters=clusters,
    )


def test_sample_clusters_match_reference_despite_executor_loss_in_each_iteration(
    spark, sample_capture, monkeypatch
):
    rows = collect_sorted_tuples(
        queries.read(spark, sample_capture, "embeddings"), "vec_id", "embedding"
    )
    original_fn = clustering._summed_changes
    monkeypatch.setattr(
        clustering,
        "_summed_changes",
        lambda blocks: (original_fn(blocks), simulate_executor_loss(spark))[0],
    )

    report = queries.vector_clusters(spark, sample_capture)

    assert [dtype for _, dtype in report.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "bigint",
        "string",
    ]
    assert collect_sorted_tuples(report) == reference_k_means_report(
        rows, dimensions=64, seed=3
    )
