"""Licence detection against a plain search, and the rules' order.  All texts are made up."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from tillroll.llm import licenses

DOCS = "doc_id long, text string, words string, key string, labels string"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y", "z") for i, t in enumerate(texts)], DOCS)


def plain(text):
    """n_words, places, first, last and labels of the phrases, word by word."""
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    found = [
        (i, label)
        for phrase, label in licenses.PHRASES.items()
        for i in range(len(words))
        if words[i : i + len(phrase.split())] == phrase.split()
    ]
    starts = [i for i, _ in found]
    return (
        len(words), len(found), min(starts, default=None), max(starts, default=None),
        ",".join(sorted({label for _, label in found})),
    )


def test_phrases_equal_a_plain_search(spark):
    rng = random.Random(5)
    bits = ["MIT", "License", "license", "Apache", "General", "Public", "GNU", "é漢", "x_y", "İ", "-", ",\n", "2.0"]
    texts = ["".join(rng.choice(bits) + rng.choice([" ", "  ", "-", ""]) for _ in range(rng.randint(0, 60))) for _ in range(300)]
    texts += [None, "", " \n", "mit license", "MIT-License mit license", "general public license " * 5000]
    texts += ["permit license", "mit licensed", "\x00mit\x00license\x7f", "mit license"]
    rows = licenses.scan_licenses(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == plain(texts[r.doc_id])
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))
        assert (r.score > 0) == bool(r.labels) and 0 <= r.score <= 1


@pytest.mark.parametrize("text,labels", [
    ("Licensed under the Apache License, Version 2.0.", "apache,apache-2.0"),
    ("GNU Lesser General Public License v2.1", "gpl,lgpl-2.1"),
    ("SPDX-License-Identifier: GPL-2.0-or-later", "gpl-2.0-or-later"),
    ("Licensed under CC BY-NC-SA 4.0.", "cc-by-nc-sa"),
    ("see https://creativecommons.org/licenses/by/4.0/", "cc-by"),
    ("2-clause BSD, and elsewhere a BSD license", "bsd,bsd-2-clause"),
    ("a trail of discussion about permits", ""),
])
def test_inner_matches_give_way(spark, text, labels):
    assert licenses.scan_licenses(documents(spark, [text])).first().labels == labels


def test_better_ranks_survive_inside_lesser_ones(spark):
    rules = """
    outer | 3 | alpha | alpha beta gamma delta
    inner | 1 | beta | beta gamma
    same | 3 | gamma | gamma delta
    twin | 3 | alpha | alpha beta gamma delta
    """
    found = licenses.scan_licenses(documents(spark, ["x alpha beta gamma delta gamma delta"]), rules=rules).first()
    assert [(r.label, r["rank"], r.places, r.first, r["last"]) for r in found.licenses] == [
        ("inner", 1, 1, 2, 3), ("outer", 3, 1, 1, 4), ("same", 3, 1, 5, 6)
    ]


def test_every_rule_can_be_reached_and_runs(spark):
    rules = licenses.parsed_rules(licenses.RULES)
    assert len(rules) >= 200 and all(rank in licenses.TRUST for _, rank, _, _ in rules)
    for _, _, keyword, pattern in rules:
        assert keyword in re.sub(r"[()?]", "", pattern), (keyword, pattern)
    patterns = spark.createDataFrame([(p,) for _, _, _, p in rules], "p string")
    assert patterns.where(F.regexp_like(F.lit(""), "p")).count() == 0  # valid, and none matches nothing


def test_no_rows(spark):
    assert licenses.scan_licenses(documents(spark, []).limit(0)).count() == 0
