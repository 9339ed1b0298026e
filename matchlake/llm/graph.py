"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.llm.staging import stage


def _hang_on_smallest(edges: DataFrame, smaller_only: bool) -> DataFrame:
    """Hang the neighbours of every node on its smallest neighbour (or itself, if smaller).

    ``edges`` has a > b. With ``smaller_only`` a node moves its smaller neighbours and itself,
    otherwise its larger neighbours. The minimum is combined before the shuffle and joined back,
    so a node with very many neighbours is split like any skewed join key.
    """
    if smaller_only:
        lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
        moved = edges.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        return moved.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct()
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    larger = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
    return larger.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node, component_id`` for every linked node; the component is its smallest node.

    Alternates two steps that shorten all paths to the smallest node, which needs a number of
    rounds about logarithmic in the longest path. Each round is written to the checkpoint folder.
    Links with a NULL end and links of a node with itself are ignored.
    """
    edges = stage(
        links.where(F.col(left) != F.col(right))
        .select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b")).distinct()
    )
    while not _is_settled(edges):
        edges = stage(_hang_on_smallest(_hang_on_smallest(edges, smaller_only=False), smaller_only=True))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component_id")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component_id")).distinct()
    )


def _is_settled(edges: DataFrame) -> bool:
    """Whether every node hangs on one other node, which hangs on none."""
    hung = edges.groupBy("a").agg(F.count("*").alias("n"))
    chained = edges.select(F.col("b").alias("a")).distinct().join(hung, "a", "left_semi")
    return hung.where("n > 1").select("a").unionByName(chained).isEmpty()
