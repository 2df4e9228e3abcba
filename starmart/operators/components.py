"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.storage import shuffles_removed, stored
from starmart.session import estimated_bytes

#: Stored size of links, in bytes, up to which the minima of their nodes are sent to every task.
SMALL = 4 * 1024 * 1024


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` holds undirected links between nodes of one orderable type; nulls
    and self-links are ignored. Returns ``(node, component)``, one row per node
    that has a link to another node.

    Large-star and small-star steps alternate until the links form stars, which
    takes a number of rounds that grows with the logarithm of the longest path.
    Each step takes a minimum per node (combined before the shuffle) and joins
    it back, so a node with very many links is never gathered in one place. The
    links are stored after every round, and the round's shuffle files removed.
    """
    edges = stored(
        links.where(F.col(left) != F.col(right))
        .select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
        .distinct()
    )
    while not _are_stars(edges):
        small = estimated_bytes(edges) <= SMALL
        edges = stored(_small_star(_large_star(edges, small), small))
    return _labels(edges).distinct()


def _labels(edges: DataFrame) -> DataFrame:
    """Both ends of every link with its smaller end."""
    smaller = edges.select(F.col("v").alias("node"), F.col("v").alias("component"))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(smaller)


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node has one label only, so that no round would change the links."""
    labels = _labels(edges).groupBy("node").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    with shuffles_removed(edges.sparkSession):
        return labels.where("low < high").isEmpty()


def _large_star(edges: DataFrame, small: bool) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    near = both.where("v > u").join(F.broadcast(least) if small else least, "u")
    return near.select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame, small: bool) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(F.broadcast(least) if small else least, "u").where("v != m")
    moved = moved.select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.withColumnRenamed("m", "v")).distinct()
