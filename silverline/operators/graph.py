"""Connected components of linked ids.

Alternating *large-star* and *small-star* steps rewrite the links until every
component is a star around its smallest id.  The number of rounds grows with
the logarithm of the longest chain, not with its length.  Each step is a
combined ``min`` aggregation and a join that adaptive execution can split, and
each round is checkpointed to shared storage, so the lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpointed
from .joins import aggregate_for_join


def _fingerprint(edges: DataFrame) -> tuple:
    """The size and an order-free checksum of a set of edges."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour (or itself)."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = aggregate_for_join(both, "u", F.min(F.least("u", "v")).alias("m"))
    return both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them; every edge has u > v."""
    smallest = aggregate_for_join(edges, "u", F.min("v").alias("m"))
    moved = edges.join(smallest, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(smallest.select("u", F.col("m").alias("v"))).distinct()


def linked_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """The smallest reachable id of every id that some link joins to another one.

    Output: ``node``, ``component_id``; only nodes that are not themselves the
    smallest of their component appear.  Self-links and NULLs are ignored.
    """
    a, b = F.col(left), F.col(right)
    edges = links.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    edges = checkpointed(edges)
    before, now = None, _fingerprint(edges)
    while now != before:
        edges = checkpointed(_small_star(_large_star(edges)))
        before, now = now, _fingerprint(edges)
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component_id"))


def components(edges: DataFrame, node: str, link: str) -> DataFrame:
    """Label every node with the smallest node of its component and the component's size.

    ``edges`` holds one row per (node, link) pair; nodes sharing a link value
    are joined, and links chain.  Output: ``node``, ``component_id``,
    ``component_size``, one row per distinct node.
    """
    pairs = checkpointed(edges.select(F.col(node).alias("n"), F.col(link).alias("k")).distinct())
    centres = aggregate_for_join(pairs, "k", F.min("n").alias("m"))
    labels = linked_components(pairs.join(centres, "k"), "n", "m")
    nodes = pairs.select("n").distinct()
    labelled = checkpointed(
        nodes.join(labels, F.col("n") == F.col("node"), "left").select(
            "n", F.coalesce("component_id", "n").alias("component_id")
        )
    )
    sizes = aggregate_for_join(labelled, "component_id", F.count(F.lit(1)).alias("component_size"))
    return labelled.join(sizes, "component_id").select(F.col("n").alias(node), "component_id", "component_size")
