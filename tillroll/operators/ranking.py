"""Numbering rows within a key without sending a whole key to one task.

``row_number() over (partition by key order by ...)`` puts every row of a key
into one task.  A single reseller account can hold a large share of all
orders, so that task would carry a large share of the data.  Here each key is
split by a coarse part of its order, such as the day: the rows of one (key,
day) are numbered on their own, and the counts of the key's earlier days are
added.  Both steps depend on the rows' values alone, so the result is the
same whatever plan Spark chooses and whichever tasks are run again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_within(
    df: DataFrame, keys: list[str], split: Column, order: list[str], rank_col: str
) -> DataFrame:
    """Add ``rank_col`` = 1, 2, ... within each key, sorted by ``order`` with NULLs last.

    ``split`` must never fall while ``order`` rises, NULL being last in both.
    ``order`` must be total within a key (add a unique tie-breaker), so that the
    numbering is deterministic.  NULL keys are numbered as one key.
    """
    parts = df.withColumn("_split", split)
    within = Window.partitionBy(*keys, "_split").orderBy(*[F.col(c).asc_nulls_last() for c in order])
    local = parts.withColumn("_local", F.row_number().over(within))
    earlier = Window.partitionBy(*keys).orderBy(F.col("_split").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    # One row per key and split value that occurs, most of them without earlier rows.
    offsets = (
        parts.groupBy(*keys, "_split")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_offset", F.sum("_n").over(earlier))
        .where(F.col("_offset").isNotNull())
        .select(*[F.col(c).alias(f"_o_{c}") for c in [*keys, "_split"]], "_offset")
    )
    match = F.lit(True)
    for c in [*keys, "_split"]:
        match = match & local[c].eqNullSafe(offsets[f"_o_{c}"])
    return (
        local.join(offsets, match, "left")
        .withColumn(rank_col, (F.col("_local") + F.coalesce("_offset", F.lit(0))).cast("int"))
        .drop("_split", "_local", "_offset", "_o__split", *[f"_o_{k}" for k in keys])
    )
