"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from rentlens.llm.common import stored


def _towards_minimum(links: DataFrame, larger_only: bool) -> DataFrame:
    """Hang the neighbours of every node on the smallest of them.

    The minimum is aggregated before it is joined back, so a node with very
    many links moves one row per task.
    """
    low = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    moved = links.join(low, "a")
    if larger_only:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    own = low.select("a", F.col("low").alias("b"))
    return moved.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(own)


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """(node, component): every linked node with the smallest node it can reach.

    Links are undirected; repeated links, self links and links with a NULL end
    add nothing. Nodes without a link to another node are not listed. Each
    round writes its links to the shared work folder; the number of rounds grows
    with the logarithm of the longest chain.
    """
    a, b = F.col(left).cast("long"), F.col(right).cast("long")
    links = stored(
        links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "components"
    )
    seen = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _towards_minimum(both, larger_only=True).where("a != b").distinct()
        links = stored(_towards_minimum(large, larger_only=False).where("a != b").distinct(), "components")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
