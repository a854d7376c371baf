"""Liquidity tiers: k-means over each symbol's typical spread and quote activity.

Centroids are initialized by splitting the highest-inertia cluster along its principal axis until
there are enough clusters. This needs no seed, is independent of partitioning, and leaves no cluster
empty. Each iteration is one aggregation that returns a row per cluster.
"""

import warnings

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from marketlens.functions.market import bid_ask_spread
from marketlens.operators.quotes import named
from marketlens.session import materialize

LIQUIDITY_FEATURES = ("log_spread", "log_quotes")
_EPSILON = 1e-12


def compute_liquidity_features(quotes: DataFrame) -> DataFrame:
    """Compute each symbol's mean log spread and log quote count over quotes with ask > bid > 0."""
    return (
        named(quotes)
        .filter((F.col("ask_price") > F.col("bid_price")) & (F.col("bid_price") > 0))
        .groupBy("symbol")
        .agg(
            F.avg(F.ln(bid_ask_spread())).alias("log_spread"),
            F.ln(F.count("*")).alias("log_quotes"),
        )
    )


def assign_liquidity_tiers(quotes: DataFrame, num_tiers: int = 4) -> DataFrame:
    """Return each symbol's features and ``cluster``, numbered from 0 for the tightest spreads.

    Produces fewer than ``num_tiers`` only if there are fewer distinct points. Warns if more than half
    of the variance is unexplained, which indicates that so few clusters fit the symbols poorly.
    """
    points = _standardize_features(materialize(compute_liquidity_features(quotes)))
    centroids = [(0.0, 0.0)]
    centroid_history = []
    inertias = []
    while True:
        centroid_history.append(centroids)
        clusters = sorted(
            _compute_cluster_stats(points, centroids), key=lambda group: group.centre
        )
        new_centroids = [tuple(group.centre) for group in clusters]
        inertias.append(sum(map(_cluster_inertia, clusters)))
        if len(clusters) < num_tiers and inertias[-1] > _EPSILON:
            cluster_to_split = max(clusters, key=_cluster_inertia)
            new_centroids = sorted(
                [c for c in new_centroids if c != tuple(cluster_to_split.centre)]
                + _halves(cluster_to_split)
            )
        # Stop on convergence, or when rounding makes the centroids cycle among equally good clusterings.
        if new_centroids in centroid_history or not new_centroids:
            break
        centroids = new_centroids
    if num_tiers > 1 and inertias[-1] > inertias[0] / 2 + _EPSILON:
        warnings.warn(
            f"{num_tiers} tiers leave {inertias[-1] / inertias[0]:.0%} of the variance.",
            stacklevel=2,
        )
    return points.select(
        "symbol", *LIQUIDITY_FEATURES, _nearest_centroid(centroids).alias("cluster")
    )


def _nearest_centroid(centroids: list[tuple[float, float]]) -> Column:
    distances = [(F.col("x") - x) ** 2 + (F.col("y") - y) ** 2 for x, y in centroids]
    return F.array_min(
        F.array(
            *(
                F.struct(d.alias("d"), F.lit(n).alias("n"))
                for n, d in enumerate(distances)
            )
        )
    )["n"]


def _compute_cluster_stats(
    points: DataFrame, centroids: list[tuple[float, float]]
) -> list[Row]:
    """Collect each cluster's size, centroid and covariance, rounded for reproducibility."""
    covariance = [F.round(F.covar_pop(a, b), 15) for a in "xy" for b in "xy"]
    centroid = F.array(*(F.round(F.avg(axis), 10) for axis in "xy"))
    clusters = points.groupBy(_nearest_centroid(centroids))
    return clusters.agg(
        F.count("*").alias("size"),
        centroid.alias("centre"),
        F.array(*covariance).alias("cov"),
    ).collect()


def _cluster_inertia(group: Row) -> float:
    return group.size * (group.cov[0] + group.cov[3])


def _halves(group: Row) -> list[tuple[float, float]]:
    """Split a cluster's centroid into two, offset in opposite directions along its principal axis."""
    eigenvalues, eigenvectors = np.linalg.eigh(np.reshape(group.cov, (2, 2)))
    offset = 0.8 * np.sqrt(eigenvalues[-1]) * eigenvectors[:, -1]
    return [
        tuple((group.centre + sign * offset).round(10).tolist()) for sign in (-1, 1)
    ]


def _standardize_features(features: DataFrame) -> DataFrame:
    """Add ``x`` and ``y``: the features scaled to zero mean and unit variance, or 0 if constant."""
    summary = features.agg(
        *(F.struct(F.avg(name), F.stddev_pop(name)) for name in LIQUIDITY_FEATURES)
    ).first()

    def standardize(name: str, mean: float | None, stddev: float | None) -> Column:
        is_constant = not stddev or stddev < _EPSILON
        return F.lit(0.0) if is_constant else F.round((F.col(name) - mean) / stddev, 9)

    return features.withColumns(
        {
            axis: standardize(name, *stats)
            for axis, name, stats in zip("xy", LIQUIDITY_FEATURES, summary)
        }
    )
