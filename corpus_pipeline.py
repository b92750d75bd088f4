"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, and returns documents
with the same columns; the last one returns the pieces of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.corpus import read_corpus, scratch_folder, told_apart
from tillroll.llm.exact_dedup import find_exact_duplicates
from tillroll.llm.mixing import mixed_documents
from tillroll.llm.ngram_join import similar_groups
from tillroll.llm.packing import pack_documents, vocabulary_path
from tillroll.llm.quality import keep_good_documents


def _kept(docs: DataFrame, row: str, chosen: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose value of ``row`` is among the chosen."""
    return docs.join(chosen.select(row), row, "left_semi")


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    return keep_good_documents(docs, read_corpus(spark, sf_dir, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of equal texts, whatever the ids."""
    rows, row = told_apart(docs, "doc_id")
    return _kept(rows, row, find_exact_duplicates(rows, key=row).where("kept")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first row of each group whose five-word shingles agree to 80 % or more."""
    rows, row = told_apart(docs, "doc_id")
    groups = similar_groups(rows, n=5, percent=80, key=row)
    return _kept(rows, row, groups.where(F.col(row) == F.col("component_id"))).select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' words as the target weights of their sources draw them."""
    return mixed_documents(docs)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of training sequences of 1024 tokens."""
    return pack_documents(docs, vocabulary_path())


STAGES = [
    ("drop poor documents", drop_poor_documents),
    ("drop exact copies", drop_exact_copies),
    ("drop near copies", drop_near_copies),
    ("mix to weights", mix_to_weights),
    ("pack into sequences", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the documents of ``sf_dir``.

    Every stage's result is written as Parquet under the shared checkpoint folder, so a
    lost executor never costs more than the current stage.
    """
    folder = scratch_folder(spark, "corpus_pipeline")
    docs = read_corpus(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{folder}/{number}")
        docs = spark.read.schema(result.schema).parquet(f"{folder}/{number}")
    return docs
