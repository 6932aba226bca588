"""Connected components of an undirected graph, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.llm.shared import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node in ``edges`` (columns a and b, same orderable type).

    The root is the smallest node of the component. Each round hangs a node's
    larger neighbours, then its smaller ones, below the smallest of them, until only
    stars are left; the number of rounds grows with the logarithm of the path lengths.
    Minimum per node is a plain aggregate and the join back can be split by Spark, so
    a node with very many neighbours doesn't land in one task. Loops and nulls are
    ignored; an empty table gives an empty table.
    """
    down = checkpointed(edges.where("a <> b")
                        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
                        .distinct())
    state = _state(down)
    while True:
        both = down.union(down.select("root", "node"))
        least = both.groupBy("node").agg(F.min("root").alias("least"))
        down = (both.where("root > node").join(least, "node")
                .select(F.col("root").alias("node"), F.least("node", "least").alias("root"))
                .distinct())
        least = down.groupBy("node").agg(F.min("root").alias("least"))
        down = checkpointed(
            down.join(least, "node").where("root <> least").select(F.col("root").alias("node"), F.col("least").alias("root"))
            .union(least).distinct())
        before, state = state, _state(down)
        if state == before:
            return down


def _state(edges: DataFrame) -> tuple:
    """Equal for two edge tables with the same rows."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())
