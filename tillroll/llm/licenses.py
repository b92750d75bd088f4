"""Licence detection by ordered signature rules, with Spark expressions only."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.corpus import read_corpus
from tillroll.llm.license_rules import RULES

# Names whose places are counted, with the label that each gives.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
# How far a rule of each rank is to be trusted.
TRUST = {1: 0.95, 2: 0.85, 3: 0.6}
CAPITALS = "".join(map(chr, range(65, 91)))
# ASCII characters that are in no word.
BETWEEN = "".join(c for c in map(chr, range(128)) if not c.isalnum())


def word_text(text: Column) -> Column:
    """The words in lower case (A-Z only), with one blank before, between and after them.

    A word is a run of digits, Latin letters and characters beyond ASCII.
    """
    plain = F.translate(text, CAPITALS + BETWEEN, CAPITALS.lower() + " " * len(BETWEEN))
    return F.regexp_replace(F.concat(F.lit(" "), plain, F.lit(" ")), "  +", " ")


def places(words: Column, pattern: Column) -> Column:
    """array<struct<first, last>>: the words, from 0, at which each match begins and ends.

    The matches are marked in the text, so the marked words tell their own positions
    and the work grows with the length of the text, however many matches it has.
    """
    marked = F.split(
        F.trim(F.regexp_replace(words, F.concat(F.lit("(?<= )("), pattern, F.lit(")(?= )")), F.lit("\x01$1\x02"))), " "
    )

    def at(found) -> Column:
        return F.filter(F.transform(marked, lambda word, i: F.when(found(word), i)), lambda i: i.isNotNull())

    return F.arrays_zip(
        at(lambda word: word.startswith("\x01")).alias("first"), at(lambda word: word.endswith("\x02")).alias("last")
    )


def parsed_rules(rules: str) -> list[tuple[str, int, str, str]]:
    """(label, rank, keyword, pattern) of each line."""
    lines = [[part.strip() for part in line.split(" | ")] for line in rules.strip().splitlines()]
    return [(label, int(rank), keyword, pattern) for label, rank, keyword, pattern in lines]


def stems(rules: list[tuple[str, int, str, str]]) -> list[str]:
    """The fewest strings of which every text that any rule can match holds one."""
    found = set()
    for _, _, keyword, pattern in rules:
        while "(" in pattern:  # what a group holds may be left out
            pattern = re.sub(r"\([^()]*\)", "", pattern)
        found.add("licen" if "licen" in pattern else keyword)
    return sorted(s for s in found if not any(other in s for other in found - {s}))


def detections(words: Column, rules: list[tuple[str, int, str, str]]) -> Column:
    """All matches of all rules, outermost first; of equal ones, the best rule first."""
    known = F.array(*[
        F.struct(F.lit(rank).alias("rank"), F.lit(i).alias("rule"), F.lit(label).alias("label"),
                 F.lit(keyword).alias("keyword"), F.lit(pattern).alias("pattern"))
        for i, (label, rank, keyword, pattern) in enumerate(rules)
    ])
    tried = F.filter(known, lambda r: words.contains(r["keyword"]))
    found = F.flatten(F.transform(tried, lambda r: F.transform(
        places(words, r["pattern"]),
        lambda p: F.struct(p["first"].alias("first"), (-p["last"]).alias("minus_last"), r["rank"].alias("rank"),
                           r["rule"].alias("rule"), r["label"].alias("label")),
    )))
    return F.sort_array(found)


def outermost(found: Column) -> Column:
    """array<struct<label, rank, places, first, last>>: what is left of ``detections``, by label.

    A match falls if it lies inside another of the same or a better rank.  Matches come
    sorted by their start, so it does if an earlier one of such a rank ends no sooner.
    """
    ends = "array<int>"
    kept = "array<struct<label:string,rank:int,places:bigint,first:int,last:int>>"
    start = F.struct(F.lit([-1] * len(TRUST)).cast(ends).alias("ends"), F.array().cast(kept).alias("kept"))

    def step(state: Column, match: Column) -> Column:
        last = -match["minus_last"]
        mine = F.filter(state["kept"], lambda k: k["label"] == match["label"])
        old = F.get(mine, F.lit(0))
        new = F.struct(
            match["label"].alias("label"),
            F.least(old["rank"], match["rank"]).alias("rank"),
            (F.coalesce(old["places"], F.lit(0)) + 1).cast("bigint").alias("places"),
            F.coalesce(old["first"], match["first"]).alias("first"),
            F.greatest(old["last"], last).alias("last"),
        )
        others = F.filter(state["kept"], lambda k: k["label"] != match["label"])
        return F.struct(
            F.transform(state["ends"], lambda end, i: F.when(i + 1 >= match["rank"], F.greatest(end, last)).otherwise(end))
            .cast(ends).alias("ends"),
            F.when(F.get(state["ends"], match["rank"] - 1) >= last, state["kept"])
            .otherwise(F.concat(others, F.array(new))).cast(kept).alias("kept"),
        )

    return F.aggregate(found, start, step, lambda state: F.sort_array(state["kept"]))


def scan_licenses(
    docs: DataFrame, rules: str = RULES, phrases: dict[str, str] = PHRASES, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The licences that each text names, quotes or grants.

    Returns one row per input row: the key, ``n_words``; ``n_base``, ``first_word``,
    ``last_word`` and ``base_labels`` of the ``phrases``, each counted at every place;
    ``licenses``, an array of (label, rank, places, first, last) with word positions of
    the rules' matches that lie inside no match of the same or a better rank; ``labels``,
    of both, sorted; and ``score``, from 0 to 1, how sure it is that the text is about a
    licence.  Null, empty and blank texts have no words and no labels; null keys and
    repeated rows are kept as they are.
    """
    parsed = parsed_rules(rules)
    read = docs.select(F.col(key).alias("key"), word_text(F.coalesce(F.col(text), F.lit(""))).alias("words"))
    words = F.col("words")
    is_base = reduce(lambda a, b: a | b, [words.contains(f" {phrase} ") for phrase in phrases])
    may_match = reduce(lambda a, b: a | b, [words.contains(stem) for stem in stems(parsed)])
    none = "array<struct<first:int,last:int,label:string>>"
    base = F.flatten(F.array(*[
        F.transform(places(words, F.lit(phrase)), lambda p: F.struct(p["first"], p["last"], F.lit(label).alias("label")))
        for phrase, label in phrases.items()
    ])).cast(none)
    scanned = read.select(
        "key",
        (F.length(words) - F.length(F.replace(words, F.lit(" "), F.lit(""))) - 1).cast("long").alias("n_words"),
        F.when(is_base, base).otherwise(F.array().cast(none)).alias("base"),
        F.when(may_match, outermost(detections(words, parsed))).alias("licenses"),
    )
    licenses = F.coalesce("licenses", F.array())
    doubt = F.aggregate(
        licenses, F.lit(1.0),
        lambda left, found: left * (1 - F.element_at(F.lit(list(TRUST.values())), found["rank"])),
    )
    starts = F.transform("base", lambda b: b["first"].cast("long"))
    names = F.array_sort(F.array_distinct(F.transform("base", lambda b: b["label"])))
    return scanned.select(
        F.col("key").alias(key),
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        F.array_join(names, ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(names, F.transform(licenses, lambda found: found["label"]))), ",").alias("labels"),
        F.greatest(1 - doubt, F.when(F.size("base") > 0, F.lit(TRUST[3])).otherwise(F.lit(0.0))).alias("score"),
        licenses.alias("licenses"),
    )


def documents_with_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences found in every document."""
    return scan_licenses(read_corpus(spark, data_dir, "documents"))
