"""Contiguous shards of nearly equal byte size, from global prefix sums."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.corpus import read_corpus, with_running_totals


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut the documents, in key order, into ``shards`` runs of nearly equal bytes.

    A document's size is the UTF-8 length of its text plus 1 for its end; a null
    text has no bytes.  The corpus is cut at equal targets of the running total,
    and a document goes to the shard in which its middle byte lies.  No document
    is split, so a shard misses its target by at most one document's size.

    Returns one row per input row: the key, ``size``, ``text_crc32``, ``shard``
    (from 0) and ``slot``, its gapless place in the shard.  Null keys come first;
    rows with the same key stand side by side.  With very few or very large
    documents some shards may stay empty.  An empty input gives an empty result.
    """
    sized = docs.select(
        F.col(key).alias("key"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col(text), F.lit("")).cast("binary")).alias("text_crc32"),
    )
    placed = with_running_totals(
        sized, ["key", "text_crc32", "size"], {"bytes": F.col("size"), "rows": F.lit(1)}
    ).withColumn(
        "shard",
        F.least(
            F.lit(shards - 1),
            F.expr(f"((2 * bytes_before + size) * {int(shards)}) div (2 * bytes_total)"),
        ).cast("int"),
    )
    # One row per shard.
    firsts = placed.groupBy("shard").agg(F.min("rows_before").alias("first_row"))
    return placed.join(F.broadcast(firsts), "shard").select(
        F.col("key").alias(key),
        "size",
        "text_crc32",
        "shard",
        (F.col("rows_before") - F.col("first_row")).alias("slot"),
    )


def write_shards(docs: DataFrame, shards: int, folder: str, key: str = "doc_id", text: str = "text") -> None:
    """Write the documents as Parquet under ``folder``, one subfolder ``shard=N`` per shard.

    Keys must be unique.  Large shards are written by several tasks.
    """
    placed = assign_shards(docs, shards, key, text).select(key, "shard", "slot")
    (
        docs.drop("shard", "slot")
        .join(placed, key)
        .hint("rebalance", "shard")
        .write.partitionBy("shard")
        .parquet(folder)
    )


def documents_in_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 contiguous shards of nearly equal bytes."""
    return assign_shards(read_corpus(spark, data_dir, "documents"), 16).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
