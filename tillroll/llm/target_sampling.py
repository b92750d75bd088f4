"""Importance resampling: draw the documents that look most like a target corpus.

Every run of up to three words falls into a bucket by the CRC-32 of its bytes.  A
text is scanned once, keeping the running CRC at the start and end of each word.
CRCs are linear over GF(2), so the CRC of any run follows from two of them: the one
at its start, shifted by the run's length, cancels out of the one at its end.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.corpus import read_corpus, stored, with_running_totals

# Capitals become small letters, and ASCII characters other than letters and digits blanks.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)
)
# Bytes of text that a block of running CRCs covers, which bounds the memory for very long texts.
BLOCK_BYTES = 2**20


def _one_byte(crc: np.ndarray) -> np.ndarray:
    """The CRC register after one more zero byte."""
    for _ in range(8):
        crc = (crc >> np.uint32(1)) ^ np.where(crc & np.uint32(1), np.uint32(0xEDB88320), np.uint32(0))
    return crc


def _apply(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    """The image of each CRC under a linear map, given for each of its four bytes."""
    return (
        table[..., 0, :].reshape(-1)[crc & 255]
        ^ table[..., 1, :].reshape(-1)[crc >> 8 & 255]
        ^ table[..., 2, :].reshape(-1)[crc >> 16 & 255]
        ^ table[..., 3, :].reshape(-1)[crc >> 24]
    )


def _shift_tables() -> tuple[np.ndarray, list[np.ndarray]]:
    """Shifts by 0 to 255 bytes, then by 256, 512, 1024 ... bytes."""
    values = np.arange(256, dtype=np.uint32)
    short = np.empty((256, 4, 256), dtype=np.uint32)
    short[0] = [values << np.uint32(8 * i) for i in range(4)]
    for length in range(1, 256):
        short[length] = _one_byte(short[length - 1])
    doubled = [_one_byte(short[255])]
    while len(doubled) < 32:
        doubled.append(_apply(doubled[-1], doubled[-1]))
    return short, doubled


SHORT, DOUBLED = _shift_tables()
# What each value of a byte adds to the register.
BYTES = _one_byte(np.arange(256, dtype=np.uint32)).astype(np.int64)


def shifted(crc: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each CRC as it stands after so many zero bytes."""
    low = (lengths & 255) * 1024
    flat = SHORT.reshape(-1)
    out = (
        flat[low + (crc & 255)] ^ flat[low + 256 + (crc >> 8 & 255)]
        ^ flat[low + 512 + (crc >> 16 & 255)] ^ flat[low + 768 + (crc >> 24)]
    )
    rest, power = lengths >> 8, 0
    while rest.any():
        odd = (rest & 1).astype(bool)
        out[odd] = _apply(DOUBLED[power], out[odd])
        rest, power = rest >> 1, power + 1
    return out


def after_blank(crc: np.ndarray) -> np.ndarray:
    """The CRC-32 of the same bytes and a blank."""
    turned = crc ^ 0xFFFFFFFF
    return BYTES[(turned ^ 32) & 255] ^ (turned >> 8) ^ 0xFFFFFFFF


def last_rows(rows: list[tuple[int, int]], count: int) -> list[tuple[int, int]]:
    """The (row, words) pairs of the last ``count`` words."""
    kept = []
    for row, words in reversed(rows):
        kept.insert(0, (row, min(words, count)))
        count -= min(words, count)
        if not count:
            break
    return kept


def run_crcs(texts: Iterable[str | None], longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(n, row, CRC-32) of all runs of n words, for n from 1 to ``longest``, in blocks.

    ``row`` is the position of the run's text.
    """
    words, rows, old, held = [], [], 0, 0  # every word with a blank before it

    def block() -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """The runs that end in a word not seen by the block before."""
        crc = 0
        ends = np.array([0] + [crc := crc32(word, crc) for word in words])
        starts, ends, row = after_blank(ends[:-1]), ends[1:], np.repeat(*np.array(rows).reshape(-1, 2).T)
        reach = np.zeros(len(words) + 1, dtype=np.int64)
        np.cumsum(np.fromiter(map(len, words), np.int64, len(words)), out=reach[1:])
        for n in range(1, longest + 1):
            first, last = max(old - n + 1, 0), len(words) - n + 1
            if first < last:
                at = first + np.flatnonzero(row[first:last] == row[first + n - 1 :])
                yield n, row[at], ends[at + n - 1] ^ shifted(starts[at], reach[at + n] - reach[at] - 1)

    for number, text in enumerate(texts):
        rest, at = b" " + (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES) + b" ", 0
        while at < len(rest) - 1:
            end = rest.find(b" ", at + BLOCK_BYTES) if at + BLOCK_BYTES < len(rest) else len(rest) - 1
            new = re.findall(b" [^ ]+", rest[at:end])
            words += new
            rows.append((number, len(new)))
            held, at = held + end - at, end
            if held >= BLOCK_BYTES:
                yield from block()
                old, held = min(longest - 1, len(words)), 0
                words, rows = words[len(words) - old :], last_rows(rows, old)
    yield from block()


def bucket_counts(docs: DataFrame, text: str, longest: int, buckets: int) -> np.ndarray:
    """How many runs of all texts fall into each bucket."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, dtype=np.int64)
        for frame in frames:
            for _, _, crcs in run_crcs(frame["text"], longest):
                total += np.bincount(crcs % buckets, minlength=buckets)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "runs": total[used]})

    counted = docs.select(F.col(text).alias("text")).mapInPandas(count, "bucket long, runs long")
    total = np.zeros(buckets, dtype=np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("runs").alias("runs")).collect():  # a row a bucket
        total[row["bucket"]] = row["runs"]
    return total


def bucket_gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Thousandths by which the logarithm of a bucket's share is higher in the target."""
    buckets, t_all, s_all = len(target), int(target.sum()), int(corpus.sum())
    return np.array([
        math.floor(1000 * math.log((t + 1) * (s_all + buckets) / ((s + 1) * (t_all + buckets))))
        for t, s in zip(target.tolist(), corpus.tolist())
    ], dtype=np.int64)


def gumbel_noise(key: str | None, seed: int) -> int:
    """Thousandths of a Gumbel variate that the key and the seed decide."""
    drawn = int(hashlib.sha256(f"{seed}:{key or ''}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32)))


def resample_towards(
    docs: DataFrame, target: DataFrame, percent: int = 5, longest: int = 3, buckets: int = 10_000,
    least_words: int = 20, seed: int = 42, key: str = "doc_id", text: str = "text", target_text: str = "text",
) -> DataFrame:
    """Draw ``percent`` of the documents, likelier the more they resemble the target.

    A document's weight is the logarithm of how much likelier its word runs are in the
    target than in ``docs``.  The highest weights after adding Gumbel noise are a
    draw without replacement in proportion to the likelihood ratios.

    Returns one row per input row: the key, ``n_features`` (word runs, repeats counted),
    ``weight``, ``score`` (with the noise) and ``rank``, from 1 by falling score, ties
    to the smaller key, null if not drawn.  Only documents with ``least_words`` words
    or more are drawn, and the percentage is of those, rounded down.  Null and empty
    texts have no runs and weight 0.  Rows that share a key share its noise; null keys
    share theirs and come first among ties.
    """
    gains = bucket_gains(
        bucket_counts(target, target_text, longest, buckets), bucket_counts(docs, text, longest, buckets)
    )

    @F.pandas_udf("n_words long, n_features long, weight long, noise long")
    def weigh(keys: pd.Series, texts: pd.Series) -> pd.DataFrame:
        words, runs, weight = np.zeros((3, len(texts)), dtype=np.int64)
        for n, row, crcs in run_crcs(texts, longest):
            found = np.bincount(row, minlength=len(texts))
            words += found if n == 1 else 0
            runs += found
            # Sums of whole numbers below 2**53 are exact in doubles.
            weight += np.bincount(row, gains[crcs % buckets], len(texts)).astype(np.int64)
        noise = [gumbel_noise(name, seed) for name in keys]
        return pd.DataFrame({"n_words": words, "n_features": runs, "weight": weight, "noise": noise})

    weighed = docs.select(F.col(key).alias("key"), weigh(F.col(key).cast("string"), F.col(text)).alias("w"))
    scored = stored(
        weighed.select("key", "w.*").withColumn("minus_score", -F.col("weight") - F.col("noise")), "target_sampling"
    )
    allowed = F.col("n_words") >= least_words
    placed = with_running_totals(scored.where(allowed), ["minus_score", "key"], {"docs": F.lit(1)})
    drawn = F.col("docs_before") < F.floor(F.col("docs_total") * percent / 100)
    ranked = placed.withColumn("rank", F.when(drawn, F.col("docs_before") + 1).cast("long"))
    return ranked.unionByName(scored.where(~allowed), allowMissingColumns=True).select(
        F.col("key").alias(key), "n_features", "weight", (-F.col("minus_score")).alias("score"), "rank"
    )


def documents_like_the_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document, and the rank of the twentieth that most resembles the benchmark."""
    return resample_towards(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "benchmark"))
