"""Matching misspelt names against a list, one typing error apart at most."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Unicode white space at either end.
EDGE_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$"


def trimmed(name: Column) -> Column:
    return F.regexp_replace(name, EDGE_SPACE, "")


def one_shorter(name: Column) -> Column:
    """The name and what is left of it without any one of its characters.

    Two names that one inserted, deleted or replaced character turns into each other
    have one of these in common.
    """
    shorter = F.transform(
        F.sequence(F.lit(1), F.length(name)),
        lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name))),
    )
    return F.when(F.length(name) == 0, F.array(name)).otherwise(F.array_distinct(F.concat(F.array(name), shorter)))


def match_names(names: DataFrame, listed: DataFrame, name: str, entry: str) -> DataFrame:
    """The listed names nearest to each of ``names``, at most one character apart.

    ``names`` has distinct non-null ``name`` values.  Returns (name, distance, candidates,
    matched): ``candidates`` counts the different entries at the smallest distance, and
    ``matched`` is the entry if there is just one.  Names further off get no row.  White
    space at the ends is ignored, case is not.
    """
    def keyed(df: DataFrame, column: str, plain: str) -> DataFrame:
        read = df.where(F.col(column).isNotNull()).select(column).distinct().withColumn(plain, trimmed(F.col(column)))
        return read.withColumn("_key", F.explode(one_shorter(F.col(plain))))

    met = keyed(names, name, "_name").join(keyed(listed, entry, "_entry"), "_key").select(name, entry, "_name", "_entry")
    near = met.distinct().withColumn("distance", F.levenshtein("_name", "_entry")).where(F.col("distance") <= 1)
    nearest = near.groupBy(name, "distance").agg(F.count("*").alias("candidates"), F.min(entry).alias("first"))
    return (
        nearest.groupBy(name)
        .agg(F.min(F.struct("distance", "candidates", "first")).alias("best"))
        .select(
            name, "best.distance", "best.candidates",
            F.when(F.col("best.candidates") == 1, F.col("best.first")).alias("matched"),
        )
    )
