"""Connected components by alternating large-star and small-star steps.

Every link is kept as a pair (larger node, smaller node). A large-star step moves the larger
neighbours of each node to the smallest node it knows; a small-star step does the same for the
smaller ones. Components become stars around their smallest node after a number of rounds that
grows with the logarithm of their size, not with their diameter. Each step is a grouped minimum,
which combines map-side, and a join back, whose hot nodes adaptive execution can split. Links are
checkpointed each round to keep the lineage short.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpoint_root

log = logging.getLogger(__name__)


def linked_components(links: DataFrame, left: str = "left", right: str = "right") -> DataFrame:
    """The smallest reachable node of every node that has a link: columns ``node``, ``component``.

    Links with a null end or with two equal ends are ignored; nodes without other links are
    left out.
    """
    checkpoint_root(links.sparkSession)
    pairs = (links.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
             .filter(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("u") != F.col("v")))
             .distinct().checkpoint(eager=True))
    seen, rounds = _digest(pairs), 0
    while seen[0]:
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.filter("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        pairs = small.unionByName(lowest.withColumnRenamed("m", "v")).distinct().checkpoint(eager=True)
        rounds += 1
        now = _digest(pairs)
        log.info("connected components: round %d, %d links", rounds, now[0])
        if now == seen:
            break
        seen = now
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        pairs.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())


def _digest(pairs: DataFrame) -> tuple:
    """Number of links and two order-free checksums of them."""
    code = F.xxhash64("u", "v")
    return tuple(pairs.agg(F.count("*"), F.bit_xor(code), F.sum(code % 1_000_003)).first())


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "node", ident: str = "ident",
                         label: str = "component") -> DataFrame:
    """Label every node with the smallest node value among all that share identifiers with it.

    ``nodes`` holds one row per node (column ``node``); ``edges`` holds (node, ident) pairs.
    Each identifier links its nodes to the smallest of them, so an identifier shared by many
    nodes gives one link per node. Nodes without edges are their own component.
    """
    pairs = edges.select(node, ident).filter(F.col(node).isNotNull() & F.col(ident).isNotNull()).distinct()
    first = pairs.groupBy(ident).agg(F.min(node).alias("__first"))
    found = linked_components(pairs.join(first, ident), node, "__first")
    known = found.select(F.col("node").alias(node), F.col("component").alias("__label"))
    return (nodes.select(node).distinct().join(known, node, "left")
            .select(node, F.coalesce("__label", node).alias(label)))
