"""Exact similarity join of documents on word n-grams, by universe partition.

Two sets whose Jaccard similarity reaches the threshold differ in a bounded
number of members.  The universe of hashed n-grams is cut into segments; if
there are more segments than allowed differences, two similar sets agree on
all members in one of them at least.  A segment may also allow one difference,
which its one-deletion neighbourhood finds, and then counts twice.  Documents
that share the signature of a segment are candidates and are verified exactly.

Most documents resemble no other.  A fixed part of the universe shows that: a
set with a partner can't have more n-grams to itself there than it may differ
by in all.  Only the other documents get signatures.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.corpus import filter_bits, read_corpus, stored, temporary_tables, with_member_flag
from tillroll.llm.words import lowered, mix, shingles

# 64-bit words of the parity sketch that bounds how far two sets differ.
SKETCH_WORDS = 8
# Share of a document's n-grams that an unrelated document may hold too (licence
# lines and the like).  It only steers the choice of segments, never the result.
SHARED = 0.002
# The part of the universe in which partners are looked for first, as a multiple of the
# share of its n-grams that a set may have to itself.
LOOKED_AT = 1.5

# Rounds in which the nodes of a signature meet in tables of about this size.
ROUNDS = 2
TABLE = 16


class Band(NamedTuple):
    """Set sizes ``low`` to ``high``, and the segments that index them."""

    low: int
    high: int
    segments: int
    relaxed: int  # the first so many segments allow one difference
    spare: int  # how much weight of empty segments a set may leave out


def _plan(high: int, low: int, percent: int, documents: float) -> Band:
    """The cheapest segments for a band with so many documents.

    The weights of the segments (2 if relaxed, else 1) must add up to more than
    the allowed differences plus the spare weight.  The cost is the number of
    signatures and of chance partners that a document gets.
    """
    limit = (100 - percent) * high // percent
    best = None
    for relaxed in {0, (limit + 2) // 2, (limit + 2) // 4}:
        spare = 0
        while True:
            segments = max(relaxed, limit + 1 + spare - relaxed, 1)
            mean = low / segments
            empty = segments * math.exp(-mean) * (1 + relaxed / segments)
            if spare >= min(empty + 4 * math.sqrt(empty), limit + 2) or segments == 1:
                break
            spare += 1
        # Both must hold shared n-grams in the segment and nothing else there.
        chance = (math.exp(-mean * (1 - SHARED)) - math.exp(-mean)) * math.exp(-mean)
        partners = documents * chance * (segments + relaxed * mean)
        cost = segments + relaxed * mean + partners
        if best is None or cost < best[0]:
            best = cost, Band(low, high, segments, relaxed, spare)
    return best[1]


def size_bands(percent: int, documents: dict[int, int], largest: int) -> list[Band]:
    """Bands so wide that a set's partners lie in its own band or a neighbouring one.

    ``documents`` has the number of documents by band number.
    """
    bands, low = [], 1
    while low <= largest:
        high = low * 100 // percent
        bands.append(_plan(high, low, percent, documents.get(len(bands), 0)))
        low = high + 1
    return bands


def band_starts(percent: int, largest: int) -> list[int]:
    starts = [1]
    while starts[-1] <= largest:
        starts.append(starts[-1] * 100 // percent + 1)
    return starts


def signatures(members: np.ndarray, number: int, band: Band) -> np.ndarray:
    """The signatures of a set of sorted hashes under one band's segments."""
    segment = ((members >> np.uint64(32)) * np.uint64(band.segments)) >> np.uint64(32)
    values = mix(members + np.uint64(number))
    edges = np.searchsorted(segment, np.arange(band.segments + 1, dtype=np.uint64))
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values, out=sums[1:])
    totals = sums[edges[1:]] - sums[edges[:-1]]
    names = mix(np.arange(band.segments, dtype=np.uint64) * np.uint64(1_000_003) + np.uint64(number))
    empty = edges[1:] == edges[:-1]
    weight = int(empty.sum()) + int(empty[: band.relaxed].sum())
    # Many sets share an empty segment, so it is listed only by the rare sets that have
    # more empty weight than the band can spare.  A pair of sets where each leaves out
    # some loses at most the weight of one and half of the other.
    left_out = weight <= (band.spare if not band.relaxed else band.spare * 2 // 3)
    out = [mix(totals + names)[~empty if left_out else slice(None)]]
    if band.relaxed:
        inner = slice(0, edges[band.relaxed])
        at = segment[inner].astype(np.int64)
        out.append(mix(totals[at] - values[inner] + names[at]))
    return np.unique(np.concatenate(out))


def parity_sketch(members: np.ndarray) -> np.ndarray:
    """Bit i is the parity of the members that hash to i.

    Two sketches differ in at most as many bits as the sets have differences.
    """
    bits = np.bincount(
        (mix(members ^ np.uint64(0x5DEECE66D)) % np.uint64(64 * SKETCH_WORDS)).astype(np.int64),
        minlength=64 * SKETCH_WORDS,
    )
    return np.packbits((bits & 1).astype(np.uint8)).view("<i8")


def first_members(members: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """The members in the part of the universe that is looked at first, and how many of
    them, at least, a similar set has too."""
    part = min(LOOKED_AT * (100 - percent) / 100, 1.0)
    first = members[: np.searchsorted(members, np.uint64(int(part * (2**64 - 2**11))))]
    return first, len(first) - (100 - percent) * len(members) // 100


def set_name(members: np.ndarray) -> int:
    """A 64-bit hash of a whole set; equal sets have the same."""
    return int(mix(np.array([mix(members).sum() + np.uint64(len(members))]))[0].astype(np.int64))


class NgramJoin:
    """Links documents whose sets of ``n``-word shingles have a Jaccard similarity of at
    least ``percent`` / 100.

    Words are what blanks separate, A-Z in lower case.  Documents with equal sets
    are one node, named by a 64-bit hash, so groups of copies are compared once.
    """

    def __init__(self, docs: DataFrame, n: int, percent: int, key: str, text: str):
        # Texts are looked up by their hash, so keys may be null or repeated.
        self.docs = docs.select(
            F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(F.col(text)).alias("body")
        )
        self.n, self.percent = n, percent
        self.starts = band_starts(percent, 2**40)
        self.kind = docs.schema[key].dataType.simpleString()

    def profiles(self) -> DataFrame:
        """(key, body, size, band, needed, node, sketch) per document; size 0 for texts without words.

        ``needed`` is how many of its first members a set must share to have a partner.
        """
        n, percent, starts = self.n, self.percent, np.array(self.starts)

        @F.pandas_udf("size long, band int, needed long, node long, sketch array<long>")
        def profile(texts: pd.Series) -> pd.DataFrame:
            rows = []
            for body in texts:
                members = shingles(lowered(body), n)
                band = int(np.searchsorted(starts, len(members), "right")) - 1
                needed = first_members(members, percent)[1]
                rows.append((len(members), band, needed, set_name(members), parity_sketch(members)))
            return pd.DataFrame(rows, columns=["size", "band", "needed", "node", "sketch"])

        return self.docs.select("key", "body", profile("text").alias("p")).select("key", "body", "p.*")

    def hash_rows(self, docs: DataFrame, name: str, hashes: Callable[[np.ndarray], list[np.ndarray]]) -> DataFrame:
        """(``name``, node) for all hashes that ``hashes`` makes of a document's set."""
        n = self.n

        def rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                found, nodes, held = [], [], 0
                for body in frame["text"]:
                    members = shingles(lowered(body), n)
                    if not len(members):
                        continue
                    for values in hashes(members):
                        found.append(values.view(np.int64))
                        nodes.append(np.full(len(values), set_name(members)))
                        held += len(values)
                    if held > 2**18:
                        yield pd.DataFrame({name: np.concatenate(found), "node": np.concatenate(nodes)})
                        found, nodes, held = [], [], 0
                if found:
                    yield pd.DataFrame({name: np.concatenate(found), "node": np.concatenate(nodes)})

        return docs.select("text").mapInPandas(rows, f"{name} long, node long")

    def with_possible_partner(self, nodes: DataFrame) -> DataFrame:
        """The nodes that share as many of their first members as any partner of theirs would."""
        percent = self.percent
        first = self.hash_rows(self.docs, "member", lambda members: [first_members(members, percent)[0]])
        repeated = stored(
            first.groupBy("member").agg(F.count("*").alias("sets")).where("sets > 1").select("member"), "ngram_join"
        )
        bits = filter_bits(repeated.count())
        met = with_member_flag(first, ["member"], repeated, "repeated", bits).where("repeated")
        counts = met.groupBy("node").agg(F.count("*").alias("met"))
        return nodes.join(counts, "node", "left").where("coalesce(met, 0) >= needed").drop("met", "needed")

    def signature_rows(self, docs: DataFrame, documents: dict[int, int]) -> DataFrame:
        """(signature, node) under the document's own band and the next smaller one."""
        percent = self.percent
        largest = self.starts[max(documents, default=0) + 1] - 1
        bands, starts = size_bands(percent, documents, largest), np.array(self.starts)

        def of_bands(members: np.ndarray) -> list[np.ndarray]:
            own = int(np.searchsorted(starts, len(members), "right")) - 1
            if own >= len(bands):  # larger than all sets that may have a partner
                return []
            numbers = [own]
            if own and -(-percent * len(members) // 100) <= bands[own - 1].high:
                numbers.append(own - 1)
            return [signatures(members, number, bands[number]) for number in numbers]

        return self.hash_rows(docs, "signature", of_bands)

    def may_link(self, a: str, b: str) -> Column:
        """False only for pairs whose sizes or sketches rule the threshold out."""
        p, size_a, size_b = self.percent, F.col(f"{a}.size"), F.col(f"{b}.size")
        differing = F.lit(0)
        for i in range(SKETCH_WORDS):
            differing = differing + F.bit_count(
                F.get(f"{a}.sketch", F.lit(i)).bitwiseXOR(F.get(f"{b}.sketch", F.lit(i)))
            )
        return (F.least(size_a, size_b) * 100 >= F.greatest(size_a, size_b) * p) & (
            differing * (100 + p) <= (size_a + size_b) * (100 - p)
        )

    def with_bodies(self, bodies: DataFrame, count: int) -> DataFrame:
        """(body, text) of the documents whose text is among the ``count`` bodies, and a few others."""
        docs = self.docs.select("body", "text")
        return with_member_flag(docs, ["body"], bodies, "wanted", filter_bits(count)).where("wanted").drop("wanted")

    def verified(self, pairs: DataFrame) -> DataFrame:
        """The pairs (a, b, body_a, body_b) whose texts reach the threshold, as (a, b)."""
        n, percent = self.n, self.percent

        @F.pandas_udf("boolean")
        def reaches(a: pd.Series, b: pd.Series, one: pd.Series, other: pd.Series) -> pd.Series:
            out, known, last = [], None, None
            for node_a, node_b, text_a, text_b in zip(a, b, one, other):
                if node_b != known:
                    known, last = node_b, shingles(lowered(text_b), n)
                    if set_name(last) != node_b:  # another text with the same hash
                        known = None
                mine = shingles(lowered(text_a), n)
                both = len(np.intersect1d(mine, last, assume_unique=True))
                union = len(mine) + len(last) - both
                out.append(known is not None and set_name(mine) == node_a and both * 100 >= percent * union)
            return pd.Series(out, dtype=bool)

        pairs = stored(pairs, "ngram_join")
        # Only the texts of documents that are in a pair are shuffled.
        bodies = pairs.select(F.col("body_a").alias("body")).union(pairs.select("body_b"))
        docs = self.with_bodies(bodies, 2 * pairs.count()).dropDuplicates(["body"])
        return (
            pairs.join(docs.toDF("body_a", "text_a"), "body_a")
            .join(docs.toDF("body_b", "text_b"), "body_b")
            .where(reaches("a", "b", "text_a", "text_b"))
            .select("a", "b")
        )

    def links_between_components(self, met: DataFrame) -> DataFrame | None:
        """Links (a, b) that join all components of ``met`` that a link joins, or None.

        ``met`` has (signature, node, component, body, size, sketch).  In the first rounds
        every node meets a few others of its signature, dealt anew each round.  Parts of
        a group so grow together after a number of pairs that grows with the number of
        nodes.  The last round compares what is still apart in full, so no link is missed.
        """
        links = None
        met = stored(met, "ngram_join")
        for number in range(ROUNDS + 1):
            sizes = met.groupBy("signature").agg(
                F.count("*").alias("members"), F.min("component").alias("low"), F.max("component").alias("high")
            )
            divided = stored(sizes.where("low < high").select("signature", "members"), "ngram_join")
            if divided.isEmpty():
                break
            met = met.join(divided, "signature")
            if number < ROUNDS:
                tables = F.ceil(F.col("members") / TABLE)
                met = met.withColumn("table", F.pmod(F.xxhash64("node", F.lit(number)), tables))
            else:
                met = met.withColumn("table", F.lit(0))
            pairs = (
                met.alias("x")
                .join(
                    met.alias("y"),
                    (F.col("x.signature") == F.col("y.signature"))
                    & (F.col("x.table") == F.col("y.table"))
                    & (F.col("x.component") < F.col("y.component"))
                    & self.may_link("x", "y"),
                )
                .select(
                    F.col("x.node").alias("a"), F.col("y.node").alias("b"),
                    F.col("x.body").alias("body_a"), F.col("y.body").alias("body_b"),
                )
                .distinct()
            )
            found = stored(self.verified(pairs), "ngram_join")
            met = met.drop("members", "table")
            if found.isEmpty():
                continue
            links = found if links is None else links.union(found)
            # Only the components that now grow together are renamed.
            belongs = met.select("node", "component").distinct()
            joined = connected_components(
                found.join(belongs.toDF("a", "one"), "a").join(belongs.toDF("b", "other"), "b")
                .select(F.col("one").alias("a"), F.col("other").alias("b"))
            )
            met = stored(
                met.join(joined.toDF("component", "grown"), "component", "left")
                .withColumn("component", F.coalesce("grown", "component"))
                .drop("grown"),
                "ngram_join",
            )
        return links

    def components(self) -> DataFrame:
        """(key, size, component): the smallest key that links lead to."""
        profiles = stored(self.profiles(), "ngram_join")
        nodes = profiles.where("size > 0").groupBy("node").agg(
            F.min("body").alias("body"),
            *[F.first(c).alias(c) for c in ("size", "band", "needed", "sketch")],
        )
        nodes = stored(self.with_possible_partner(nodes), "ngram_join")
        # One row per band; their number grows with the logarithm of the largest set.
        documents = {r["band"]: r["rows"] for r in nodes.groupBy("band").agg(F.count("*").alias("rows")).collect()}
        nodes = nodes.drop("band")
        rows = self.signature_rows(self.with_bodies(nodes.select("body"), sum(documents.values())), documents)
        shared = stored(
            rows.groupBy("signature")
            .agg(F.min("node").alias("lead"), F.max("node").alias("top"))
            .where("lead < top")
            .drop("top"),
            "ngram_join",
        )
        # Most signatures belong to one set alone.  Making them anew and leaving those
        # out before the join takes less room than keeping and shuffling all of them.
        likely = with_member_flag(rows, ["signature"], shared, "shared", filter_bits(shared.count())).where("shared").drop("shared")
        crowded = stored(likely.join(shared, "signature").distinct(), "ngram_join")

        # First every node is compared with the leading node of its signatures.
        led = crowded.where("node != lead").select("node", "lead").distinct()
        pairs = (
            led.join(nodes.alias("x"), F.col("x.node") == led["node"])
            .join(nodes.alias("y"), F.col("y.node") == F.col("lead"))
            .where(self.may_link("x", "y"))
            .select(led["node"].alias("a"), F.col("lead").alias("b"), F.col("x.body").alias("body_a"), F.col("y.body").alias("body_b"))
        )
        links = stored(self.verified(pairs), "ngram_join")
        found = connected_components(links)

        # Then those that this left apart from their leader meet the others of the signature.
        placed = (
            crowded.join(found, "node", "left")
            .withColumn("component", F.coalesce("component", "node"))
            .join(found.toDF("lead", "main"), "lead", "left")
            .withColumn("main", F.coalesce("main", "lead"))
        )
        apart = placed.where("component != main").select("signature").distinct()
        met = placed.join(apart, "signature", "left_semi").select("signature", "node", "component")
        more = self.links_between_components(met.join(nodes, "node"))
        if more is not None:
            found = connected_components(links.union(more))
        placed = profiles.join(found, "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        )
        smallest = placed.where("size > 0").groupBy("component").agg(F.min("key").alias("first"))
        return placed.join(smallest, "component", "left").select(
            "key", "size", F.when(F.col("size") > 0, F.col("first")).otherwise(F.col("key")).alias("component")
        )


def similar_groups(
    docs: DataFrame, n: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Group documents that a chain of similar documents connects.

    Returns one row per input row: the key, ``n_shingles`` and ``component_id``, the
    smallest key in the group.  Texts of fewer than ``n`` words are one shingle.
    Null, empty and blank texts have none and stay alone.  Rows that repeat a text
    share its group; rows that share only a key are compared like any others.  A null
    key is never the smallest unless its group has no other.
    Nodes are told apart by 64-bit hashes, as are shingles.
    """
    with temporary_tables(docs.sparkSession):
        groups = stored(NgramJoin(docs, n, percent, key, text).components(), "ngram_join", keep=True)
    return groups.select(
        F.col("key").alias(key), F.col("size").alias("n_shingles"), F.col("component").alias("component_id")
    )


def documents_in_similar_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents grouped by links of 90 % similarity or more on three-word shingles."""
    return similar_groups(read_corpus(spark, data_dir, "documents"), n=3, percent=90)
