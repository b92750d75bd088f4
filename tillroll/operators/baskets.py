"""Which items share a basket, counted without joining the lines with themselves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pairs(first: Column, second: Column) -> Column:
    """All pairs of an item of ``first`` and a larger one of ``second``."""
    return F.flatten(
        F.transform(first, lambda a: F.transform(F.filter(second, lambda b: b > a), lambda b: F.struct(a.alias("a"), b.alias("b"))))
    )


def pair_counts(baskets: DataFrame, items: str = "items", block: int = 64) -> DataFrame:
    """(a, b, baskets) for every pair of items, a < b, that shares a basket.

    ``items`` is a sorted array without repeats.  A basket of more than ``block`` items
    is cut into blocks, and each pair of blocks is dealt to the tasks on its own, so
    one huge basket is not one task's work.
    """
    small = baskets.where(F.size(items) <= block).select(F.col(items).alias("first"), F.col(items).alias("second"))
    starts = F.sequence(F.lit(1), F.size("second"), F.lit(block))
    cut = (
        baskets.where(F.size(items) > block)
        .select(F.col(items).alias("second"))
        .select("second", F.explode(starts).alias("from"))
        .select(F.slice("second", F.col("from"), F.lit(block)).alias("first"), "second", "from")
        .select("first", "second", F.explode(F.filter(starts, lambda s: s >= F.col("from"))).alias("to"))
        .select("first", F.slice("second", F.col("to"), F.lit(block)).alias("second"))
        .repartition("first", "second")
    )
    pairs = small.unionByName(cut).select(F.inline(_pairs(F.col("first"), F.col("second"))))
    return pairs.groupBy("a", "b").agg(F.count("*").alias("baskets"))
