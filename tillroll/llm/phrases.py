"""Phrases whose words occur together far more often than apart, mined from a sample first.

A sample of the documents proposes phrases.  A pass over all documents then counts them
exactly, together with their negative border: the phrases that the sample did not
propose although it proposed both of their parts.  Where a phrase of the border turns
out to be frequent, longer ones may have been missed, so further passes count those
that it brings up, until none is left.  The sample so decides the work, never the result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.corpus import FILTER_BITS, read_corpus, stored, temporary_tables
from tillroll.llm.words import STEP, mix, word_hashes

SAMPLE_SHARE = 0.1
# Bytes of text worked on at a time.
BLOCK_BYTES = 2**18
# Different phrases of a length that a task counts up before it passes them on.
HELD_PHRASES = 2**18
# Sets the bits of phrases apart by the labels of their texts.
LABEL_STEP = 1_000_003
# What each byte is: 0 part of a word, 1 a blank between words, 2 the end of a piece.
KINDS = np.zeros(256, dtype=np.uint8)
KINDS[list(b" \t")] = 1
KINDS[list(b".,;:!?\n\x0b\x0c\r")] = 2
LOWERED = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)
# Parts into which a language's phrases are dealt before its best are put together.
DEALT = 16


class Block(NamedTuple):
    """The phrases of some texts, told apart by 64-bit hashes that include the language."""

    grams: list[np.ndarray]  # by number of words, from 1: the phrase that starts at each word
    whole: list[np.ndarray]  # whether it lies within a piece
    languages: np.ndarray  # of each word, an index of ``names``
    labels: np.ndarray  # of each word, the label of its text
    names: list[str]
    text: bytes  # the words with one blank after each
    starts: np.ndarray  # of each word in ``text``

    def phrase(self, at: int, words: int) -> str:
        end = self.starts[at + words] - 1
        return self.text[self.starts[at] : end].decode("utf-8", "surrogatepass")


def language_hash(names: list[str]) -> np.ndarray:
    digests = [blake2b(name.encode(), digest_size=8).digest() for name in names]
    return np.frombuffer(b"".join(digests), dtype=np.uint64)


def blocks(batches: Iterator[pa.RecordBatch], longest: int) -> Iterator[Block]:
    """Blocks of the texts of batches with the columns ``language`` and ``text`` (as bytes)."""

    def block(texts: list[bytes], spoken: list[str]) -> Block:
        data = LOWERED[np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)]
        kinds = KINDS[data]
        edges = np.flatnonzero(np.diff(kinds == 0, prepend=False))
        starts, ends = edges[0::2], edges[1::2]
        names = sorted(set(spoken))
        limits = np.cumsum([len(t) + 1 for t in texts])
        codes = np.array([names.index(name) for name in spoken], dtype=np.int64)
        row = np.searchsorted(limits, starts, "right")
        languages = codes[row]
        labels = np.array([zlib.crc32(t) & 63 for t in texts], dtype=np.int32)[row]
        hashes = word_hashes(data, (starts, ends))
        piece = np.cumsum(kinds == 2)[starts]
        salt, grams, whole = language_hash(names)[languages], [], []
        for n in range(1, longest + 1):
            count = max(len(hashes) - n + 1, 0)
            value = np.full(count, n, dtype=np.uint64)
            for i in range(n):
                value = value * STEP + hashes[i : count + i]
            grams.append(mix(value + salt[:count]))
            whole.append(piece[:count] == piece[n - 1 : n - 1 + count])
        data[ends] = 32
        inside = kinds == 0
        inside[ends] = True
        places = np.zeros(len(starts) + 1, dtype=np.int64)
        np.cumsum(ends - starts + 1, out=places[1:])
        return Block(grams, whole, languages, labels, names, data[inside].tobytes(), places)

    texts, spoken, held = [], [], 0
    for batch in batches:
        for language, text in zip(batch.column("language"), batch.column("text")):
            texts.append(text.as_py() or b"")
            spoken.append(language.as_py())
            held += len(texts[-1])
            if held > BLOCK_BYTES:
                yield block(texts, spoken)
                texts, spoken, held = [], [], 0
    if texts:
        yield block(texts, spoken)


def marked(bits: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """Whether each phrase's bit is set; ``bits`` is a bitmap of FILTER_BITS bits."""
    at = grams & np.uint64(FILTER_BITS - 1)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & np.uint8(1) == 1


def bitmap(phrases: DataFrame) -> np.ndarray:
    """One bit for each value of ``gram``: 16 MB, however many there are."""
    bit = F.pmod("gram", F.lit(FILTER_BITS)) + 1
    pieces = (
        phrases.select(bit.alias("bit"))
        .groupBy(F.bitmap_bucket_number("bit").alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    )
    out = np.zeros((FILTER_BITS // 32_768, 4096), dtype=np.uint8)
    for row in pieces.toLocalIterator():
        out[row["bucket"] - 1] = np.frombuffer(row["bits"], dtype=np.uint8)
    return out.reshape(-1)


def merged(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """(values, counts, labels) of several such triples: counts added up, and one label, by value."""
    values, counts, labels = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(values)
    values = values[order]
    first = np.flatnonzero(np.diff(values, prepend=~values[:1]) != 0)
    return values[first], np.add.reduceat(counts[order], first) if len(first) else counts, labels[order][first]


def sent(docs: DataFrame, bits: np.ndarray) -> Broadcast:
    """A bitmap for all tasks, packed: it has few bits set while there are few phrases."""
    return docs.sparkSession.sparkContext.broadcast(zlib.compress(bits, 1))


def received(bits: Broadcast) -> np.ndarray:
    return np.frombuffer(zlib.decompress(bits.value), dtype=np.uint8)


def counted(docs: DataFrame, longest: int, known: np.ndarray | None, before: np.ndarray | None) -> DataFrame:
    """(words, gram, count, label) of the phrases whose parts are all marked in ``known``.

    The label is that of a text that holds the phrase.

    The parts of a phrase are what is left without its first or last word; a single word
    has none.  Phrases whose parts are marked in ``before`` too have been counted already.
    Rows with 0 words count all words of a language.
    """
    bitmaps = [None if bits is None else sent(docs, bits) for bits in (known, before)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, earlier = [None if bits is None else received(bits) for bits in bitmaps]
        first = 0 if earlier is None else 2
        held = {n: [] for n in range(first, longest + 1)}

        def add(n: int, values: np.ndarray, counts: np.ndarray, labels: np.ndarray) -> Iterator[pa.RecordBatch]:
            held[n].append((values, counts, labels))
            if sum(len(part[0]) for part in held[n]) > HELD_PHRASES:
                held[n] = [merged(held[n])]
                if len(held[n][0][0]) > HELD_PHRASES // 2:
                    yield from rows(n)

        def rows(n: int) -> Iterator[pa.RecordBatch]:
            if held[n]:
                values, counts, labels = merged(held[n])
                held[n] = []
                words = np.full(len(values), n, dtype=np.int32)
                yield pa.RecordBatch.from_pydict(
                    {"words": words, "gram": values.view(np.int64), "count": counts, "label": labels}
                )

        for block in blocks(batches, longest):
            if first == 0:
                totals = np.bincount(block.languages, minlength=len(block.names))
                yield from add(0, language_hash(block.names), totals, np.zeros(len(totals), dtype=np.int32))
            for n in range(max(first, 1), longest + 1):
                grams, wanted = block.grams[n - 1], block.whole[n - 1]
                if n > 1 and now is not None:
                    parts = block.grams[n - 2]
                    has = marked(now, parts)
                    wanted = wanted & has[:-1] & has[1:]
                    if earlier is not None:
                        had = marked(earlier, parts)
                        wanted &= ~(had[:-1] & had[1:])
                at = np.flatnonzero(wanted)
                values, places, counts = np.unique(grams[at], return_index=True, return_counts=True)
                yield from add(n, values, counts, block.labels[at[places]])
        for n in held:
            yield from rows(n)

    found = docs.mapInArrow(count, "words int, gram long, count long, label int")
    return found.groupBy("words", "gram").agg(F.sum("count").alias("count"), F.min("label").alias("label"))


def frequent_phrases(docs: DataFrame, longest: int, least: int) -> DataFrame:
    """(words, gram, count, label) of all phrases of up to ``longest`` words with ``least`` places or more."""
    shorter = F.col("words").between(1, longest - 1)
    lowered = max(2, int(least * SAMPLE_SHARE / 2))
    proposed = counted(docs.sample(SAMPLE_SHARE, seed=1), longest - 1, None, None).where(F.col("count") >= lowered)
    known, before, found = bitmap(proposed.where(shorter)), None, []
    while True:
        counts = counted(docs, longest, known, before).where((F.col("count") >= least) | (F.col("words") == 0))
        found.append(stored(counts, "phrases"))
        grown = known | bitmap(found[-1].where(shorter))
        if (grown == known).all():  # nothing frequent was unknown, so nothing was missed
            return reduce(DataFrame.union, found)
        known, before = grown, known


def named(docs: DataFrame, longest: int, frequent: DataFrame) -> DataFrame:
    """(language, total, phrase, words, gram, cuts) of the frequent phrases of two words or more.

    A cut after the first ``k`` words has the hashes of the parts, ``head`` and ``tail``.
    A phrase is named by the texts with the label that was noted when it was counted, so
    the rows to be sorted out here are about as many as the phrases, not their places.
    """
    # Multiplying by an odd number and adding is the same in Spark and numpy, modulo 2**27.
    place = F.pmod("gram", F.lit(FILTER_BITS)) + F.col("label").cast("long") * LABEL_STEP
    bits = sent(docs, bitmap(frequent.where("words > 1").select(place.alias("gram"))))

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, seen = received(bits), np.empty(0, dtype=np.uint64)
        for block in blocks(batches, longest):
            languages = language_hash(block.names).view(np.int64)
            for n in range(2, longest + 1):
                grams = block.grams[n - 1]
                place = grams + block.labels[: len(grams)].astype(np.uint64) * np.uint64(LABEL_STEP)
                places = np.flatnonzero(block.whole[n - 1] & marked(wanted, place))
                fresh, first = np.unique(grams[places], return_index=True)
                new = ~np.isin(fresh, seen, assume_unique=True)
                fresh, at = fresh[new], places[first[new]]
                if not len(at):
                    continue
                seen = np.concatenate([seen, fresh])[-HELD_PHRASES:]
                parts = {}
                for k in range(1, longest):
                    none = np.zeros(len(at), dtype=np.int64)
                    parts[f"head{k}"] = block.grams[k - 1][at].view(np.int64) if k < n else none
                    parts[f"tail{k}"] = block.grams[n - k - 1][at + k].view(np.int64) if k < n else none
                yield pa.RecordBatch.from_pydict({
                    "language": [block.names[i] for i in block.languages[at]],
                    "total": languages[block.languages[at]],
                    "phrase": [block.phrase(i, n) for i in at],
                    "words": np.full(len(at), n, dtype=np.int32),
                    "gram": fresh.view(np.int64),
                } | parts)

    columns = "language string, total long, phrase string, words int, gram long"
    columns += "".join(f", head{k} long, tail{k} long" for k in range(1, longest))
    cuts = [F.struct(F.lit(k).alias("k"), F.col(f"head{k}").alias("head"), F.col(f"tail{k}").alias("tail")) for k in range(1, longest)]
    return (
        docs.mapInArrow(name, columns)
        .dropDuplicates(["gram"])
        .select("language", "total", "phrase", "words", "gram", F.slice(F.array(*cuts), F.lit(1), F.col("words") - 1).alias("cuts"))
    )


def cut_score(whole: Column, left: Column, right: Column) -> Column:
    """floor(1000000 * whole * whole / (left * right)), exact for counts below 10**15."""
    a, l, r = (c.cast("decimal(18,0)") for c in (whole, left, right))
    return F.call_function("div", (a * a * F.lit(1_000_000)).cast("decimal(38,0)"), l * r)


def collocations(
    docs: DataFrame, longest: int = 3, least: int = 10, absorbed_percent: int = 50, best: int = 2000,
    text: str = "text", language: str = "lang",
) -> DataFrame:
    """The ``best`` phrases of two to ``longest`` words of each language.

    Words are what blanks separate, A-Z in lower case; phrases don't reach over
    punctuation or line breaks.  With ``a`` places of a phrase, and ``l`` and ``r`` of the
    parts that a cut leaves, the cut scores floor(1000000 * a * a / (l * r)); the lowest
    counts, then the earliest.  A phrase goes if a longer one around it has at least
    ``absorbed_percent`` of its places.

    Returns (lang, rank, phrase, a, l, r, n, score), n being all words of the language.
    Ties go to more places, then to the phrase that is first by its bytes.  Null texts
    are empty, and a null language is ``und``.  Repeated rows count each time.
    """
    with temporary_tables(docs.sparkSession):
        found = _collocations(docs, longest, least, absorbed_percent, best, text, language)
        return stored(found, "phrases", keep=True)


def _collocations(
    docs: DataFrame, longest: int, least: int, absorbed_percent: int, best: int, text: str, language: str
) -> DataFrame:
    docs = docs.select(
        F.coalesce(F.col(language).cast("string"), F.lit("und")).alias("language"),
        F.col(text).cast("binary").alias("text"),
    )
    frequent = frequent_phrases(docs, longest, least)
    counts = frequent.where("words > 0").select("gram", "count")
    phrases = stored(named(docs, longest, frequent).join(counts.withColumnRenamed("count", "a"), "gram"), "phrases")

    cuts = phrases.select("gram", "a", F.inline("cuts"))
    scored = (
        cuts.join(counts.toDF("head", "l"), "head")
        .join(counts.toDF("tail", "r"), "tail")
        .withColumn("score", cut_score(F.col("a"), F.col("l"), F.col("r")))
        .groupBy("gram")
        .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    )
    # What a longer phrase takes from the next shorter ones, it takes from all within them.
    around = phrases.where("words > 2").select(
        F.explode(F.array(F.element_at("cuts", -1)["head"], F.element_at("cuts", 1)["tail"])).alias("gram"), F.col("a").alias("longer")
    ).groupBy("gram").agg(F.max("longer").alias("longer"))
    left = (
        phrases.join(around, "gram", "left")
        .where(F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * absorbed_percent))
        .join(scored, "gram")
        .select("language", "total", "phrase", "a", "cut.l", "cut.r", "cut.score")
    )
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(DEALT))
    # Each part's best first, so that no task ranks all phrases of a language.
    ahead = left.withColumn("rank", F.row_number().over(Window.partitionBy("language", part).orderBy(*order))).where(
        F.col("rank") <= best
    )
    ranked = ahead.withColumn("rank", F.row_number().over(Window.partitionBy("language").orderBy(*order)))
    totals = frequent.where("words = 0").select(F.col("gram").alias("total"), F.col("count").alias("n"))
    return ranked.where(F.col("rank") <= best).join(totals, "total").select(
        F.col("language").alias("lang"), F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )


def best_phrases_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in each language."""
    return collocations(read_corpus(spark, data_dir, "documents"))
