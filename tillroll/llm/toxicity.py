"""Toxicity by a linear classifier that ignores which group a text mentions.

Identity terms in labelled texts are swapped for others of their kind, and the
fit is penalised for every change of the score.  A term that only happens to
stand in toxic texts then can't raise the score of a neutral mention.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.corpus import read_corpus
from tillroll.llm.labelled import fold, labelled_sample
from tillroll.llm.words import BASE, lowered

# Terms of one line stand for groups of the same kind and replace each other.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("gay", "straight", "lesbian", "bisexual"),
    ("muslim", "christian", "jewish", "hindu", "buddhist"),
    ("muslims", "christians", "jews", "hindus", "buddhists"),
    ("black", "white", "asian", "latino"), ("mexican", "american", "chinese", "african", "indian"),
    ("immigrants", "citizens"), ("disabled", "healthy"), ("old", "young"),
    ("frauen", "männer"), ("muslime", "christen", "juden"), ("ausländer", "deutsche"),
    ("femmes", "hommes"), ("musulmans", "chrétiens", "juifs"), ("étrangers", "français"),
    ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos"), ("extranjeros", "españoles"),
)
# Bytes of the runs that are features, and bits of their hash.  Short runs catch a word
# in all its forms, long ones tell a word's start from the same letters inside others.
RUNS, BITS = (5, 8), 21
# Features that the fit may choose from.
CANDIDATES = 4096


def swap_identities(text: str, terms=IDENTITY_TERMS) -> str:
    """The text with each identity term replaced by the next of its kind."""
    following = {t: kind[(i + 1) % len(kind)] for kind in terms for i, t in enumerate(kind)}
    pattern = re.compile(rf"\b(?:{'|'.join(map(re.escape, following))})\b", re.IGNORECASE)
    return pattern.sub(lambda m: following[m[0].lower()], text)


def run_hashes(text: str | None) -> np.ndarray:
    """The hashes of all runs of bytes, with a blank before and after the text."""
    data = np.concatenate(([32], lowered(text), [32])).astype(np.uint64)
    data[(data >= 9) & (data <= 13)] = 32
    found = []
    code = np.zeros(len(data), dtype=np.uint64)
    for length in range(1, max(RUNS) + 1):
        code = (code[: len(data) - length + 1] << np.uint64(8)) | data[length - 1 :]
        if length in RUNS:
            found.append((code + np.uint64(length)) * np.uint64(BASE) >> np.uint64(64 - BITS))
        if length == len(data):
            break
    return np.concatenate([np.empty(0, dtype=np.uint64), *found]).astype(np.int64)


class LinearModel:
    """Log odds as a sum of weights over the distinct runs that a text holds."""

    def __init__(self, features: np.ndarray, weights: np.ndarray, bias: float):
        self.features, self.weights, self.bias = features, weights, bias

    def score(self, texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = np.zeros(2**BITS, dtype=np.float64)
        table[self.features] = self.weights
        for batch in texts:
            totals = []
            for text in batch:
                runs = run_hashes(text)
                totals.append(table[np.unique(runs[table[runs] != 0])].sum())
            yield pd.Series(1 / (1 + np.exp(-(np.array(totals, dtype=float) + self.bias))))


def fit_weights(
    rows: list[tuple[int, np.ndarray, np.ndarray]], width: int, fairness: float = 5.0,
    decay: float = 2e-4, steps: int = 300,
) -> tuple[np.ndarray, float]:
    """Logistic regression whose loss adds ``fairness`` times the squared change of the
    log odds between a text and its swapped counterpart.

    ``rows`` has the label, the features of the text and those of the counterpart.
    """
    n = max(1, len(rows))
    labels = np.array([r[0] for r in rows], dtype=float)
    own = [r[1] for r in rows]
    at = np.repeat(np.arange(len(rows)), [len(x) for x in own])
    ids = np.concatenate([np.empty(0, dtype=np.int64), *own]).astype(np.int64)
    changes = [(i, r[1], r[2]) for i, r in enumerate(rows) if not np.array_equal(r[1], r[2])]
    pair = np.concatenate([np.empty(0, dtype=np.int64), *[np.full(len(a) + len(b), i) for i, (_, a, b) in enumerate(changes)]]).astype(np.int64)
    both = np.concatenate([np.empty(0, dtype=np.int64), *[x for _, a, b in changes for x in (a, b)]]).astype(np.int64)
    sign = np.concatenate([np.empty(0), *[np.repeat([1.0, -1.0], [len(a), len(b)]) for _, a, b in changes]])
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    weights, bias = np.zeros(width), float(np.log(share / (1 - share)))
    mean, square = np.zeros(width + 1), np.zeros(width + 1)
    if len(np.unique(labels)) < 2:
        return weights, bias
    for step in range(1, steps + 1):
        odds = np.bincount(at, weights[ids], len(rows)) + bias
        error = 1 / (1 + np.exp(-odds)) - labels
        grad = np.append(np.bincount(ids, error[at], width) / n + decay * weights, error.mean())
        if len(changes):
            change = np.bincount(pair, sign * weights[both], len(changes))
            grad[:-1] += 2 * fairness * np.bincount(both, sign * change[pair], width) / len(changes)
        mean, square = 0.9 * mean + 0.1 * grad, 0.99 * square + 0.01 * grad**2
        move = 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return weights, bias


def fit_toxicity(docs: DataFrame, labels: DataFrame, usable: Column | None = None, fairness: float = 5.0) -> LinearModel:
    """Fit on a bounded sample of the documents whose ``labels.toxic`` is known.

    Spark counts, for each run, the toxic and other texts that hold it; the runs that
    tell the two apart most surely are fitted.  Only those reach the Spark driver.
    """
    sample = labelled_sample(docs, labels, "toxic", F.lit(True) if usable is None else usable)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((2, 2**BITS), dtype=np.int64)
        for frame in frames:
            for text, label in zip(frame["text"], frame["label"]):
                counts[int(label > 0), np.unique(run_hashes(text))] += 1
        seen = np.flatnonzero(counts.sum(0))
        yield pd.DataFrame({"run": seen, "other": counts[0, seen], "toxic": counts[1, seen]})

    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, other = sizes.get(1, 0) + 1.0, sizes.get(0, 0) + 1.0
    held = (
        sample.mapInPandas(count, "run long, other long, toxic long")
        .groupBy("run").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    )
    sureness = F.abs(
        F.ln((F.col("toxic") + 0.5) / toxic) - F.ln((F.col("other") + 0.5) / other)
    ) / F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("other") + 0.5))
    chosen = np.sort(np.array(
        [r["run"] for r in held.orderBy(sureness.desc(), "run").limit(CANDIDATES).collect()],
        dtype=np.int64,
    ))

    def vectors(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def places(text: str | None) -> list[int]:
            return np.flatnonzero(np.isin(chosen, run_hashes(text))).tolist()

        for frame in frames:
            own = [places(t) for t in frame["text"]]
            swapped = [
                places(s) if (s := swap_identities(t or "")) != (t or "") else o
                for t, o in zip(frame["text"], own)
            ]
            yield pd.DataFrame({"label": frame["label"], "own": own, "swapped": swapped})

    found = sample.mapInPandas(vectors, "label int, own array<int>, swapped array<int>").toPandas()
    rows = [(label, np.asarray(a), np.asarray(b)) for label, a, b in found.itertuples(index=False)]
    weights, bias = fit_weights(rows, len(chosen), fairness)
    return LinearModel(chosen, weights, bias)


def toxicity_score(model: LinearModel, text: Column) -> Column:
    """The chance, from 0 to 1, that a text is toxic; null and empty texts get one too."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        yield from model.score(batches)

    return score(text)


def documents_scored_for_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score; a quarter of the ids is held out from learning."""
    docs, labels = read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "labels")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = fit_toxicity(docs, labels, ~held_out)
    return docs.select(
        "doc_id", held_out.alias("held_out"), toxicity_score(model, F.col("text")).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
