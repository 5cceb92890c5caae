"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlint.llm.shared import checkpointed, join_hot


def _toward_least(links: DataFrame, larger_only: bool) -> DataFrame:
    """One contraction step: neighbours of each node ``a`` are tied to the least node among them and ``a``.

    With ``larger_only``, the neighbours above ``a``, else ``a`` itself and those below it.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    seen = both if larger_only else both.where("b < a")
    least = seen.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    tied = join_hot(seen.where("b > a") if larger_only else seen, least, ["a"]).select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not larger_only:
        tied = tied.union(least.select("a", F.col("least").alias("b")))
    return tied.where("a <> b").distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the least node it is linked with) for every node of ``links`` (``a``, ``b``).

    The links are contracted until each node is tied to its root, in a number
    of rounds that grows with the logarithm of the longest chain. Links and
    labels stay in distributed tables; a hot node's links are dealt to many
    tasks. Nodes that are their own root only are not listed.
    """
    links = checkpointed(links.where("a <> b").distinct())
    before = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        links = checkpointed(_toward_least(checkpointed(_toward_least(links, True)), False))
