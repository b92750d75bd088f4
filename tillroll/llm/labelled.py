"""A bounded sample of labelled documents, to fit a classifier on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.corpus import stored

# Labelled documents that a classifier is fitted on, at most.
SAMPLE_ROWS = 20_000


def fold(key: Column, folds: int) -> Column:
    """The part, from 0 to ``folds`` - 1, into which a document's key falls."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % folds


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, usable: Column, most: int = SAMPLE_ROWS
) -> DataFrame:
    """(text, label) of at most ``most`` documents with a label, chosen by a hash of their id.

    ``labels`` has doc_id and the label, 0 or 1; rows without either are skipped,
    and of several labels of a document the highest counts.
    """
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & usable)
        .groupBy("doc_id")
        .agg(F.max(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(most)
    )
    # The ids and labels take 16 bytes a row, and there are at most ``most`` rows.
    joined = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return stored(joined.select("text", "label"), "labelled")
