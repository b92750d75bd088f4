"""Text quality by a generalised additive model with pairwise interactions."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.corpus import free_name, read_corpus
from tillroll.llm.labelled import fold, labelled_sample
from tillroll.llm.words import word_bounds, word_hashes

FEATURES = (
    "words", "word length", "upper case", "symbols", "punctuation", "digits", "exclamations",
    "distinct words", "repeated words", "commonest word", "repeated lines", "line length",
    "most upper case", "most symbols", "most repeated words", "other bytes",
)
SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#$%&*+/<=>@\\^_`{|}~", dtype=np.uint8))
MARKS = np.isin(np.arange(256), np.frombuffer(b"!\"'(),-.:;?[]", dtype=np.uint8))
# Words of the windows in which the worst passage is looked for.
WINDOW = 64
BINS, PAIR_BINS = 32, 8


def text_features(text: str | None) -> list[float]:
    """Shares and means that describe a text's surface; all 0 for a text without words."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
    starts, ends = word_bounds(data)
    count = len(starts)
    if not count:
        return [0.0] * len(FEATURES)
    hashes = word_hashes(data)
    kinds, occurrences = np.unique(hashes, return_counts=True)
    again = np.zeros(count)
    again[1:] = hashes[1:] == hashes[:-1]
    upper, symbol = (data >= 65) & (data <= 90), SYMBOLS[data]
    letters = max(1, int((upper | ((data >= 97) & (data <= 122))).sum()))
    size = int((ends - starts).sum())
    firsts = np.arange(0, count, WINDOW)
    per_window = np.diff(np.append(firsts, count))
    spans = np.append(starts[firsts], len(data)).astype(np.int64)
    widths = np.maximum(np.diff(spans), 1)

    def most(values: np.ndarray) -> float:
        sums = np.add.reduceat(values.astype(np.int32), spans[:-1])
        return float((sums / widths).max())

    lines = [line for line in (text or "").split("\n") if line.strip()]
    return [
        float(np.log1p(count)),
        size / count,
        float(upper.sum()) / letters,
        float(symbol.sum()) / size,
        float(MARKS[data].sum()) / size,
        float(((data >= 48) & (data <= 57)).sum()) / size,
        float((data == 33).sum()) / size,
        len(kinds) / count,
        float(again.mean()),
        float(occurrences.max()) / count,
        1 - len(set(lines)) / max(1, len(lines)),
        float(np.log1p(size / max(1, len(lines)))),
        most(upper),
        most(symbol),
        float((np.add.reduceat(again, firsts) / per_window).max()),
        float((data >= 128).sum()) / size,
    ]


def _best_split(grad: np.ndarray, hess: np.ndarray) -> tuple[float, int]:
    """Gain and place of the best cut of ordered bins in two."""
    g, h = np.cumsum(grad), np.cumsum(hess)
    if len(g) < 2:
        return 0.0, 0
    gain = g[:-1] ** 2 / (h[:-1] + 1) + (g[-1] - g[:-1]) ** 2 / (h[-1] - h[:-1] + 1)
    at = int(np.argmax(gain))
    return float(gain[at] - g[-1] ** 2 / (h[-1] + 1)), at + 1


def _tree(grad: np.ndarray, hess: np.ndarray, depth: int) -> np.ndarray:
    """The values, by bin, of a shallow regression tree on one feature."""
    gain, at = _best_split(grad, hess)
    if not depth or gain <= 1e-6:
        return np.full(len(grad), grad.sum() / (hess.sum() + 1))
    return np.concatenate(
        [_tree(grad[:at], hess[:at], depth - 1), _tree(grad[at:], hess[at:], depth - 1)]
    )


def _pair_tree(grad: np.ndarray, hess: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and values of a tree that cuts the rows once and each side's columns once."""
    _, at = _best_split(grad.sum(1), hess.sum(1))
    values, gain = np.zeros_like(grad), 0.0
    for side in (slice(0, at), slice(at, None)):
        g, h = grad[side].sum(0), hess[side].sum(0)
        part, _ = _best_split(g, h)
        gain += part
        values[side] = _tree(g, h, 1)
    return gain, values


class AdditiveModel:
    """Log odds as a sum of one lookup table per feature and one per chosen pair."""

    def __init__(self, values: np.ndarray, labels: np.ndarray, rounds: int = 120, pairs: int = 6, rate: float = 0.15):
        """Fit by boosting the features in turn, then the pairs with the most to add.

        Without rows, or with one label only, every text gets the share of label 1.
        """
        share = (labels.sum() + 0.5) / (len(labels) + 1)
        self.bias = float(np.log(share / (1 - share)))
        width = len(FEATURES)
        quantiles = np.linspace(0, 1, BINS + 1)[1:-1]
        self.edges = [
            np.unique(np.quantile(values[:, f], quantiles)) if len(values) else np.empty(0)
            for f in range(width)
        ]
        self.tables = [np.zeros(BINS) for _ in range(width)]
        self.pairs: dict[tuple[int, int], np.ndarray] = {}
        if len(np.unique(labels)) < 2:
            return
        bins = self._bins(values)
        score = np.full(len(labels), self.bias)

        def slopes() -> tuple[np.ndarray, np.ndarray]:
            chance = 1 / (1 + np.exp(-score))
            return labels - chance, chance * (1 - chance)

        for _ in range(rounds):
            for f in range(width):
                grad, hess = slopes()
                step = rate * _tree(
                    np.bincount(bins[f], grad, BINS), np.bincount(bins[f], hess, BINS), 2
                )
                self.tables[f] += step
                score += step[bins[f]]

        def grid(i: int, j: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            cell = self._cells(bins, i, j)
            return cell, *(
                np.bincount(cell, s, PAIR_BINS**2).reshape(PAIR_BINS, -1) for s in slopes()
            )

        gains = {(i, j): _pair_tree(*grid(i, j)[1:])[0] for i, j in combinations(range(width), 2)}
        chosen = sorted(gains, key=gains.get, reverse=True)[:pairs]
        self.pairs = {pair: np.zeros(PAIR_BINS**2) for pair in chosen}
        for _ in range(rounds // 2):
            for pair, table in self.pairs.items():
                cell, grad, hess = grid(*pair)
                step = rate * _pair_tree(grad, hess)[1].ravel()
                table += step
                score += step[cell]

    def _bins(self, values: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(e, values[:, f], "right") for f, e in enumerate(self.edges)]

    @staticmethod
    def _cells(bins: list[np.ndarray], i: int, j: int) -> np.ndarray:
        shrink = BINS // PAIR_BINS
        return bins[i] // shrink * PAIR_BINS + bins[j] // shrink

    def score(self, values: np.ndarray) -> np.ndarray:
        """The chance of label 1 for rows of features: look up bins and add."""
        bins = self._bins(values)
        total = self.bias + sum(table[b] for table, b in zip(self.tables, bins))
        for (i, j), table in self.pairs.items():
            total = total + table[self._cells(bins, i, j)]
        return 1 / (1 + np.exp(-total))


def fit_quality(docs: DataFrame, labels: DataFrame, usable: Column | None = None) -> AdditiveModel:
    """Fit on a bounded sample of the documents whose ``labels.quality`` is known.

    ``usable`` restricts the labels to learn from.
    """

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([text_features(t) for t in texts], dtype=object)

    sample = labelled_sample(docs, labels, "quality", F.lit(True) if usable is None else usable)
    rows = sample.select(features("text").alias("features"), "label").toPandas()
    values = np.array(rows["features"].tolist(), dtype=float).reshape(-1, len(FEATURES))
    return AdditiveModel(values, rows["label"].to_numpy(dtype=float))


def quality_score(model: AdditiveModel, text: Column) -> Column:
    """The chance, from 0 to 1, that a text is of good quality; empty texts get one too."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            values = np.array([text_features(t) for t in texts], dtype=float)
            yield pd.Series(model.score(values.reshape(-1, len(FEATURES))))

    return score(text)


def keep_good_documents(docs: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """The documents that score at least ``least``, with their columns as they are."""
    name = free_name(docs, "quality_score")
    scored = docs.withColumn(name, quality_score(fit_quality(docs, labels), F.col("text")))
    return scored.where(F.col(name) >= least).drop(name)


def documents_scored_for_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score; a fifth of the ids is held out from learning."""
    docs, labels = read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "labels")
    held_out = fold(F.col("doc_id"), 5) == 0
    model = fit_quality(docs, labels, ~held_out)
    return docs.select(
        "doc_id", held_out.alias("held_out"), quality_score(model, F.col("text")).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
