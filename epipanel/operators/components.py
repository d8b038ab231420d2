"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations is logarithmic in the length of the longest path, and the edge count never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epipanel.operators.joins import measure_keys
from epipanel.sources.scratch import stage


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Return each ``node`` linked to another node, with the minimum node of its component as ``root``."""
    stars = component_stars(links, left, right)
    return stars.union(stars.select("root").distinct().select("root", "root"))


def component_stars(links: DataFrame, left: str, right: str) -> DataFrame:
    """Like ``connected_components``, but omit the rows for root nodes. The result is materialised."""
    oriented_edges = links.filter(F.col(left) != F.col(right)).select(
        F.greatest(left, right).alias("high"), F.least(left, right).alias("low")
    )
    edges = stage(oriented_edges.distinct(), "edges")
    while not _is_star_forest(edges):
        edges = stage(_contract_stars(edges), "edges")
    return edges.toDF("node", "root")


def _contract_stars(edges: DataFrame) -> DataFrame:
    low_key, high_key = measure_keys(edges, ["low"], ["high"])

    def get_min_neighbours(df: DataFrame) -> DataFrame:
        return df.groupBy("high").agg(F.min("low").alias("least"))

    # Large-star: connect each node's larger neighbours to its minimum neighbour.
    edges_with_min = low_key.join(
        edges,
        get_min_neighbours(edges).withColumnRenamed("high", "low"),
        ["high"],
        "left",
    )
    large_star = edges_with_min.select(
        "high", F.coalesce("least", "low").alias("low"), F.col("low").alias("was")
    )

    # Small-star: connect each node and its smaller neighbours to its minimum neighbour.
    large_star_with_min = high_key.join(
        large_star, get_min_neighbours(large_star), ["was"]
    )
    node = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
    return large_star_with_min.select(
        node.alias("high"), F.col("least").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node is either a root or a leaf connected to exactly one root."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    role_count = F.count_if(F.col("end") == "high") + F.bool_or(
        F.col("end") == "low"
    ).cast("int")
    return (
        endpoints.groupBy("node")
        .agg(role_count.alias("roles"))
        .filter(F.col("roles") > 1)
        .isEmpty()
    )
