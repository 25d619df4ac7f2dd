"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapforge.llm.common import stored


def _linked_to_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Links of every node's neighbours to the least node of its neighbourhood.

    With ``larger_only`` (a "large star") only neighbours above the node move;
    otherwise ("small star") the node and its smaller neighbours do.
    """
    if larger_only:
        edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
    least = least.withColumn("least", F.least("node", "least"))
    around = edges.join(least, F.col("a") == F.col("node"))
    if larger_only:
        moved = around.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = around.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select(F.col("node").alias("a"), F.col("least").alias("b"))
        )
    return moved.where(F.col("a") != F.col("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its least node) for every node of ``links`` (``a``, ``b``).

    Alternates large and small stars, which needs few rounds even for long
    chains; each round is written out, so a lost executor repeats one round.
    """
    edges = stored(
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct(),
        "links",
    )
    state = None
    while True:
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 31))).first()
        if found == state or not found[0]:
            break
        state = found
        edges = stored(_linked_to_least(_linked_to_least(edges, True), False), "links")
    linked = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return linked.unionByName(roots)
