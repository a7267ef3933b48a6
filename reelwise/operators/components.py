"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each iteration halves long paths, so the iteration count grows with the logarithm of a
component's size rather than with its diameter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.operators.skew import enable_skew_split
from reelwise.session import compute_partition_count
from reelwise.sources.sinks import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for every node in the undirected edge list ``a, b``.

    Each component is identified by its smallest node id.
    """
    oriented_edges = saved(_orient_edges(edges, "a", "b").distinct())
    # The edge count never grows, so the partition count only needs computing once.
    num_partitions = compute_partition_count(oriented_edges.count())
    while not _is_star_forest(
        oriented_edges := oriented_edges.coalesce(num_partitions)
    ):
        oriented_edges = saved(
            _small_star(_large_star(oriented_edges).coalesce(num_partitions)).coalesce(
                num_partitions
            )
        )
    leaves = oriented_edges.selectExpr("high AS node", "low AS component")
    roots = oriented_edges.selectExpr("low AS node", "low AS component").distinct()
    return leaves.unionByName(roots)


def _orient_edges(edges: DataFrame, src: str, dst: str) -> DataFrame:
    without_self_loops = edges.filter(f"{src} != {dst}")
    return without_self_loops.selectExpr(
        f"greatest({src}, {dst}) AS high", f"least({src}, {dst}) AS low"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbors = edges.groupBy(F.col("high").alias("low")).agg(
        F.min("low").alias("least")
    )
    # The root of a large component becomes a hot key.
    joined = edges.join(enable_skew_split(min_neighbors), "low", "left")
    return joined.selectExpr("high", "coalesce(least, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbors = edges.groupBy("high").agg(F.min("low").alias("least"))
    rewired_edges = edges.join(min_neighbors, "high").selectExpr(
        "IF(low = least, high, low) AS node", "least"
    )
    return _orient_edges(rewired_edges, "node", "least").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node is either a root or a leaf attached to exactly one root."""
    endpoints = edges.selectExpr("stack(2, high, 1, low, 0) AS (node, points)")
    degrees = endpoints.groupBy("node").agg(
        F.sum("points").alias("out"), F.count("*").alias("degree")
    )
    return degrees.filter("out > 0 AND degree > 1").isEmpty()
