"""Connected components of a graph of links, with joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.corpus import stored


def _two_links(*ends: Column) -> Column:
    """Two rows (a, b) from one, so that what made that row is computed once."""
    one, other = ends[:2], ends[2:]
    return F.inline(F.array(*[F.struct(a.alias("a"), b.alias("b")) for a, b in (one, other)]))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the smallest node reachable.

    Each round ties the larger neighbours of a node to its smallest neighbour,
    then the smaller ones.  This halves distances, so the rounds grow with the
    logarithm of the longest path, and it adds no links.  Rounds are stored, as
    their few rows then take few tasks to read.
    """
    a, b, m = F.col("a"), F.col("b"), F.col("m")
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links, before = stored(links.distinct(), "components"), None
    while True:
        both = links.select(_two_links(a, b, b, a))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(lowest, "a").where("b > a").select(b.alias("a"), m.alias("b"))
        lowest = larger.groupBy("a").agg(F.min("b").alias("m"))
        links = stored(
            larger.join(lowest, "a").select(_two_links(a, m, b, m)).where("a != b").distinct(), "components"
        )
        after = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select(F.col("b"), F.col("b")).distinct()
    )
