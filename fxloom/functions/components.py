"""Connected components of an edge list of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """Each node that has a link, with the smallest node it can reach.

    ``edges`` has the columns ``a`` and ``b``; direction, repeats, self-links and links
    with a null end do not matter.  Returns ``node`` and ``component``.

    Alternating star contractions: a round first points every node's larger neighbours,
    then its smaller ones, at its smallest neighbour.  The rounds grow with the logarithm
    of the longest chain.  Only minima are aggregated, so a node with many links never
    gathers them in one task.  Every round is checkpointed, so a lost executor costs no
    earlier round.
    """
    links = edges.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = _fingerprint(links)
    while state[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        larger = (
            both.join(lowest, "a").where(F.col("b") > F.col("a"))
            .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()
        )
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        links = (
            larger.join(lowest, "a").where(F.col("b") != F.col("low"))
            .select(F.col("b").alias("a"), F.col("low").alias("b"))
            .unionByName(lowest.select("a", F.col("low").alias("b")))
            .distinct().checkpoint()
        )
        previous, state = state, _fingerprint(links)
        if state == previous:
            break
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component")))


def _fingerprint(links: DataFrame) -> tuple:
    """Row count and two order-free checksums, to see whether a round changed anything."""
    digest = F.xxhash64("a", "b")
    return tuple(links.agg(
        F.count(F.lit(1)), F.bit_xor(digest), F.sum(digest.cast("decimal(20,0)"))).first())
