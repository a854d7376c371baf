"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of steps grows with the logarithm of a component's size, not with its diameter, and no
step adds edges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` rows for a two-column edge list.

    The root is the smallest node in its component and has no row of its own.
    """
    src, dst = edges.columns
    oriented_edges = edges.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    current_edges = materialize(
        oriented_edges.filter(F.col("node") != F.col("root")).distinct()
    )
    while not _is_star_forest(current_edges):
        current_edges = materialize(_small_star(_large_star(current_edges)))
    return current_edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("lowest")
    )
    # One hub may be the root of most edges. Salt the join key and replicate lookup rows to avoid skew.
    num_salts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_edges = edges.withColumn(
        "salt", F.pmod(F.xxhash64("node"), F.lit(num_salts))
    )
    salted_lookup = (
        salted_edges.select("root", "salt").distinct().join(min_neighbours, "root")
    )
    return salted_edges.join(salted_lookup, ["root", "salt"], "left").select(
        "node", F.coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    new_src = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        edges.join(min_neighbours, "node")
        .select(new_src.alias("node"), F.col("lowest").alias("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = F.array(
        F.struct(F.col("node").alias("end"), F.lit(True).alias("points")),
        F.struct(F.col("root").alias("end"), F.lit(False).alias("points")),
    )
    by_node = edges.select(F.inline(endpoints)).groupBy("end")
    violation_flags = by_node.agg(
        (F.bool_or("points") & (F.count("*") > 1)).alias("tangled")
    )
    return violation_flags.filter(F.col("tangled")).isEmpty()
