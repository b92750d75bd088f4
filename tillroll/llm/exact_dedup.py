"""Exact duplicates by progressive refinement: length, then prefix hash, then full hash."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.corpus import read_corpus, settled, with_member_flag

# Code points of the normalised text that the second round hashes.
PREFIX_CHARS = 256
# A group is common if it holds at least one row in so many; there are never more such groups.
COMMON_GROUPS = 1000


def without_blanks(text: Column) -> Column:
    """The text without spaces, tabs and line breaks; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+", "")


def find_exact_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", hash_singles: bool = False
) -> DataFrame:
    """Group documents whose texts are equal once blanks are removed.

    Round one groups by normalised length, round two by a hash of the first
    characters, and only documents of groups that survive both are hashed in
    full.  The second read of the texts tells survivors by a bitmap of fixed
    size; a false hit there costs one needless hash and changes no result.

    Returns one row per input row: the key, ``keep_id``, ``group_size``, ``kept``
    and ``text_sha256`` of the normalised text, null for texts without a partner
    unless ``hash_singles``.  The longest original text stays, then the smallest
    key.  Null and blank texts are equal to each other.  A row with a null key
    stays only if its group has no other key.  Rows that share key and text are
    told apart by nothing and stay or go together.
    """
    squeezed = without_blanks(F.col(text))
    sized = docs.select(
        F.col(key).alias("key"),
        F.length(F.coalesce(F.col(text), F.lit(""))).alias("size"),
        squeezed.alias("squeezed"),
    ).withColumns(
        {
            "n": F.length("squeezed"),
            "head": F.xxhash64(F.substring("squeezed", 1, PREFIX_CHARS)),
        }
    )
    keys = settled(sized.groupBy("n", "head").agg(F.count("*").alias("rows")))
    lengths = keys.groupBy("n").agg(F.sum("rows").alias("of_length")).where("of_length > 1")
    survivors = keys.join(lengths, "n", "left_semi").where("rows > 1")

    marked = with_member_flag(sized, ["n", "head"], survivors, "survives")
    wanted = F.lit(True) if hash_singles else F.col("survives")
    hashed = settled(
        marked.select(
            "key",
            "size",
            "survives",
            F.when(wanted, F.sha2("squeezed", 256)).alias("text_sha256"),
        )
    )
    groups = (
        hashed.where("survives")
        .groupBy("text_sha256")
        .agg(
            F.min(F.struct(-F.col("size"), F.col("key").isNull(), F.col("key"))).alias("best"),
            F.count("*").alias("group_size"),
        )
        .where("group_size > 1")
        .select("text_sha256", F.col("best.key").alias("keep_id"), "group_size")
    )
    # Copies of a common text stay where they are, and rows without a partner aren't joined.
    copies = hashed.where("survives")
    common = F.broadcast(groups.where(F.col("group_size") * COMMON_GROUPS >= hashed.count()))
    others = copies.join(common, "text_sha256", "left_anti").join(groups, "text_sha256", "left")
    placed = (
        copies.join(common, "text_sha256")
        .unionByName(others)
        .unionByName(hashed.where("not survives"), allowMissingColumns=True)
    )
    return placed.select(
        F.col("key").alias(key),
        F.when(F.col("group_size").isNull(), F.col("key")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("group_size").isNull() | F.col("key").eqNullSafe(F.col("keep_id"))).alias("kept"),
        "text_sha256",
    )


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the equal document that stays, and its text's digest."""
    return find_exact_duplicates(read_corpus(spark, data_dir, "documents"), hash_singles=True)
