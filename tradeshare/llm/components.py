"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeshare.session import materialize


def _towards_smallest(links: DataFrame) -> DataFrame:
    """Link every neighbour ``v`` of a node ``u`` to the smallest of ``u`` and its neighbours."""
    least = links.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return links.join(least, "u")


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``node, root`` for every node with a link; ``root`` is the smallest node reachable.

    ``links`` has two columns ``u, v`` of one orderable type. Larger neighbours
    and smaller neighbours are linked to the local minimum in turn until
    nothing changes, which takes about log^2 n rounds. Every round is written
    to the shared folder; minima are partial aggregates, so a node may have any
    number of neighbours. Links of a node with itself are dropped.
    """
    links = materialize(links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "component-links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = _towards_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        smaller = _towards_smallest(larger)
        links = smaller.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = materialize(links.unionByName(smaller.select("u", F.col("m").alias("v"))).distinct(), "component-links")
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.bit_xor(F.xxhash64("v", "u"))).first()
        if state == before:
            break
        before = state
    leaves = links.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return leaves.unionByName(leaves.select(F.col("root").alias("node"), "root").distinct())
