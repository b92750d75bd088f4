"""Mixing sources to target weights by drawing fixed-length blocks."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.corpus import free_name, read_corpus, settled, stored, with_running_totals

WORD = "[^\\x20\\x09-\\x0D]+"
# Slots that one row stands for before it is unrolled.
SLOTS_PER_ROW = 4096


def share_targets(sizes: Sequence[int], weights: Sequence[float], most: float = 3.0) -> list[float]:
    """Share the sum of ``sizes`` by weight; no share exceeds ``most`` times its size.

    What a full source can't take is shared again among the others by weight.
    """
    total, targets = float(sum(sizes)), [0.0] * len(sizes)
    left = [i for i, s in enumerate(sizes) if s > 0]
    while left:
        unit = total / sum(weights[i] for i in left)
        full = [i for i in left if unit * weights[i] > most * sizes[i]]
        if not full:
            for i in left:
                targets[i] = unit * weights[i]
            break
        for i in full:
            targets[i] = most * sizes[i]
            total -= targets[i]
        left = [i for i in left if i not in full]
    return targets


def permute(index: np.ndarray, count: np.ndarray, key: np.ndarray) -> np.ndarray:
    """A pseudorandom permutation of 0 to count - 1 for each key, as a Feistel network.

    Values that leave the range are sent through again until they come back.
    """
    half = np.ceil(np.log2(np.maximum(count, 2).astype(float)) / 2).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)

    def once(x: np.ndarray, at: np.ndarray) -> np.ndarray:
        left, right = x >> half[at], x & mask[at]
        for turn in range(4):
            h = (right + key[at] * np.uint64(31) + np.uint64(turn + 1)) * np.uint64(0x9E3779B97F4A7C15)
            h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((h ^ (h >> np.uint64(32))) & mask[at])
        return (left << half[at]) | right

    out = once(index.astype(np.uint64), np.arange(len(index)))
    while len(outside := np.flatnonzero(out >= count.astype(np.uint64))):
        out[outside] = once(out[outside], outside)
    return out.astype(np.int64)


def draw_runs(slots: Sequence[int], shards: int, seed: int) -> list[tuple[int, int, int, int]]:
    """(shard, source, first slot, slots): how many slots of each source a shard gets.

    Each shard draws its counts from a multinomial distribution over what the
    sources still have to give, and the last one takes the rest.
    """
    rng = np.random.default_rng(seed)
    left, runs, used = np.array(slots, dtype=np.int64), [], np.zeros(len(slots), dtype=np.int64)
    for shard in range(shards):
        counts = left
        if shard < shards - 1 and left.sum():
            size = int(left.sum()) // (shards - shard)
            counts = np.minimum(rng.multinomial(size, left / left.sum()), left)
        runs += [(shard, s, int(used[s]), int(c)) for s, c in enumerate(counts) if c]
        used, left = used + counts, left - counts
    return runs


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5.0, 2.0, 1.0),
    block_words: int = 1024,
    shards: int = 64,
    seed: int = 17,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    identity: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Draw as many words as the corpus has, with each source's share set by weight.

    Sources in code point order, null last, weigh ``weights`` in turn; their sizes
    are listed on the Spark driver, one row each.  The words of a source, in
    document order, make blocks of ``block_words``.  Every output shard draws
    its counts of slots per source, a source's slots run through its blocks in a
    pseudorandom order, once round before any block comes again, and the blocks
    are joined by their index.  The last slot is cut so that a source gives its
    target to the word.

    Returns two DataFrames.  ``sizes`` has a row per document: ``row`` (its place
    in the corpus), the key, ``size`` in words, ``source_size`` and ``target``.
    ``draws`` has a row per drawn piece: ``row``, ``shard``, ``copy`` (how often its
    source had been run through) and the document's words ``first`` to ``last``,
    the latter not included.  ``identity`` names a column that tells the rows of
    ``docs`` apart, keys or not; ``sizes`` then has it too.  Null and blank texts have no words and are never
    drawn.  The same input gives the same draws.
    """
    carried = [F.col(identity).alias("identity")] if identity else []
    counted = docs.select(
        *carried,
        F.col(source).alias("source"),
        F.col(key).alias("key"),
        F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(WORD)).cast("long").alias("size"),
    )
    # Null sources sort last, as the empty flag of theirs is larger.
    counted = settled(counted.withColumn("unnamed", F.col("source").isNull()))
    listed = (
        counted.groupBy("unnamed", "source").agg(F.sum("size").alias("size"))
        .orderBy("unnamed", "source").collect()
    )
    sizes = [r["size"] for r in listed]
    targets = share_targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))])
    spark, starts, plan, slots = docs.sparkSession, 0, [], []
    for number, (row, size, target) in enumerate(zip(listed, sizes, targets)):
        full, tail = divmod(size, block_words)
        rounds, rest = divmod(round(target), size) if size else (0, 0)
        a_round = full + (tail > 0)
        slots.append(rounds * a_round + -(-rest // block_words))
        plan.append((number, row["unnamed"], row["source"], starts, size, target, full, a_round, rounds, rest))
        starts += size
    sources = spark.createDataFrame(
        plan,
        "number int, unnamed boolean, source string, source_start long, source_size long, "
        "target double, full long, a_round long, rounds long, rest long",
    )
    placed = settled(
        with_running_totals(
            counted, ["unnamed", "source", "key", "size"], {"words": F.col("size"), "rows": F.lit(1)}
        )
        .alias("d")
        .join(
            F.broadcast(sources.alias("s")),  # one row per source
            (F.col("d.unnamed") == F.col("s.unnamed")) & F.col("d.source").eqNullSafe(F.col("s.source")),
        )
        .select(
            F.col("rows_before").alias("row"),
            "key",
            "size",
            "number",
            (F.col("words_before") - F.col("source_start")).alias("start"),
            "source_size",
            "target",
            *(["identity"] if identity else []),
        )
    )
    pieces = placed.where("size > 0").select(
        "row",
        "number",
        "start",
        "size",
        F.explode(
            F.expr(f"sequence(start div {block_words}, (start + size - 1) div {block_words})")
        ).alias("block"),
    )

    def permuted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            block = f["place"].to_numpy(copy=True)
            inner = np.flatnonzero(block < f["full"].to_numpy())
            keys = (seed + f["number"] * 1_000_003 + f["copy"]).to_numpy().astype(np.uint64)
            block[inner] = permute(block[inner], f["full"].to_numpy()[inner], keys[inner])
            yield f[["shard", "number", "copy", "words"]].assign(block=block)

    slot_rows = (
        spark.createDataFrame(
            draw_runs(slots, shards, seed), "shard int, number int, first long, slots long"
        )
        .withColumn("chunk", F.explode(F.expr(f"sequence(0, (slots - 1) div {SLOTS_PER_ROW})")))
        .repartition("shard", "number", "chunk")
        .withColumn(
            "slot",
            F.explode(
                F.expr(
                    f"sequence(first + chunk * {SLOTS_PER_ROW}, "
                    f"first + least(slots, (chunk + 1) * {SLOTS_PER_ROW}) - 1)"
                )
            ),
        )
        .join(F.broadcast(sources.drop("source", "unnamed")), "number")
        .selectExpr(
            "shard",
            "number",
            "full",
            "slot div a_round as copy",
            "slot % a_round as place",
            f"case when slot div a_round < rounds then {block_words} "
            f"else least({block_words}, rest - slot % a_round * {block_words}) end as words",
        )
    )
    drawn = slot_rows.mapInPandas(
        permuted, "shard int, number int, copy long, words long, block long"
    )
    begins, ends = f"block * {block_words} - start", f"block * {block_words} + words - start"
    draws = (
        drawn.join(pieces, ["number", "block"])
        .selectExpr(
            "row", "shard", "copy", f"greatest(0, {begins}) as first", f"least(size, {ends}) as last"
        )
        .where("last > first")
    )
    sizes = placed.drop("number", "start")
    if identity:
        sizes = sizes.withColumnRenamed("identity", identity)
    return sizes.withColumnRenamed("key", key), draws


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix as documents: one row per document and copy, holding its drawn words.

    A fully drawn copy keeps its text as it is; of a partly drawn one the drawn
    runs of words stay, each with its own blanks.  All columns of ``docs`` are
    kept, and ``n_chars`` is set anew if there is one.  Rows with null or
    repeated keys are drawn like any other.
    """
    identity, text = free_name(docs, "identity"), options.get("text", "text")
    # Stored, so that the numbers stay the same when the texts are read again.
    docs = stored(docs.withColumn(identity, F.monotonically_increasing_id()), "mixing")
    sizes, draws = mix_sources(docs, **options, identity=identity)
    runs, whole = free_name(docs, "runs"), free_name(docs, "whole")
    copies = (
        draws.groupBy("row", "copy")
        .agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias(runs), F.sum(F.col("last") - F.col("first")).alias("taken"))
        .join(sizes.select("row", identity, "size"), "row")
        .select(identity, runs, (F.col("taken") == F.col("size")).alias(whole))
    )

    @F.pandas_udf("string")
    def drawn_words(texts: pd.Series, spans: pd.Series) -> pd.Series:
        import re

        word = re.compile("[^\x20\x09-\x0d]+[\x20\x09-\x0d]*")

        def cut(body: str, parts) -> str:
            starts = [m.start() for m in word.finditer(body)] + [len(body)]
            return "".join(body[starts[p["first"]] : starts[p["last"]]] for p in parts)

        return pd.Series([cut(b, p) for b, p in zip(texts, spans)], dtype=object)

    joined = docs.join(copies, identity)
    # Whole copies skip Python: their rows are split off before the function runs.
    partly = joined.where(~F.col(whole)).withColumn(text, drawn_words(text, runs))
    mixed = joined.where(whole).unionByName(partly).drop(runs, whole, identity)
    return mixed.withColumn("n_chars", F.length(text).cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else mixed


def words_taken_from_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes from each document, beside its source's target."""
    sizes, draws = mix_sources(read_corpus(spark, data_dir, "documents"))
    taken = draws.groupBy("row").agg(F.sum(F.col("last") - F.col("first")).alias("taken"))
    return sizes.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")
    )
