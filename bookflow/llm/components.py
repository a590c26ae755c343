"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookflow.session import cut_lineage


def _to_smallest(edges: DataFrame, only_larger: bool) -> DataFrame:
    """Link the neighbours of each node, or only the larger ones, to the smallest of them all."""
    best = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    moved = edges.join(best, "a")
    if only_larger:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("m").alias("b")).union(best.select("a", F.col("m").alias("b")))
    return moved.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it can reach: (node, component).

    ``edges`` has the columns a and b of one ordered type; direction, repeats and
    self-links don't matter. Alternates between linking larger neighbours to the
    smallest (on all edges) and smaller neighbours to the smallest, until every tree
    is a star; this takes about log2(longest path) steps. Each step is written to the
    checkpoint folder.
    """
    links = cut_lineage(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    state = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both, only_larger=True)
        links = cut_lineage(_to_smallest(large, only_larger=False))
        # The sum of hashes tells whether the set of links has changed.
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = now
