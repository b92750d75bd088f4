"""Importance resampling against a plain computation.  All texts are made up."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from tillroll.llm import target_sampling

DOCS = "doc_id long, text string, weight string, key string, rank string, n_words string"


def runs(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    return len(words), [crc32(" ".join(words[i : i + n]).encode()) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def texts(rng, count, vocabulary):
    return [
        "".join(rng.choice(vocabulary) + rng.choice([" ", " ", "-", ".\n", "  "]) for _ in range(rng.randint(0, 60)))
        for _ in range(count)
    ]


@pytest.mark.parametrize("block", [1, 40, 2**20])
def test_crcs_from_two_prefixes_equal_direct_ones(monkeypatch, block):
    monkeypatch.setattr(target_sampling, "BLOCK_BYTES", block)
    rng = random.Random(2)
    given = texts(rng, 40, ["The", "é漢", "a", "B2"]) + [None, "", "...", "x" * 1000 + " y " + "z" * 70_000, "one"]
    found = {}
    for n, rows, crcs in target_sampling.run_crcs(given, 3):
        for row, crc in zip(rows.tolist(), crcs.tolist()):
            found.setdefault(row, []).append(crc)
    for row, text in enumerate(given):
        assert sorted(found.get(row, [])) == sorted(runs(text)[1])


def test_equals_a_plain_computation(spark):
    rng = random.Random(3)
    docs = list(enumerate(texts(rng, 400, [f"w{i}" for i in range(60)] + ["Paris", "é"])))
    docs += [(1000 + i, docs[i % 7][1]) for i in range(60)] + [(2000, None), (2001, ""), (2002, "word " * 30_000)]
    target = texts(rng, 30, [f"w{i}" for i in range(8)]) + [None]
    frame = spark.createDataFrame([(i, t, "a", "b", "c", "d") for i, t in docs], DOCS)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    found = target_sampling.resample_towards(frame, wanted).collect()

    corpus, aim = Counter(), Counter()
    for counter, some in ((corpus, [t for _, t in docs]), (aim, target)):
        for text in some:
            counter.update(c % 10_000 for c in runs(text)[1])
    s_all, t_all = sum(corpus.values()), sum(aim.values())
    rows = []
    for key, text in docs:
        words, crcs = runs(text)
        weight = sum(
            math.floor(1000 * math.log((aim[b] + 1) * (s_all + 10_000) / ((corpus[b] + 1) * (t_all + 10_000))))
            for b in (c % 10_000 for c in crcs)
        )
        h = int(hashlib.sha256(f"42:{key}".encode()).hexdigest()[:8], 16)
        rows.append((words, key, len(crcs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    eligible = sorted((-r[4], r[1]) for r in rows if r[0] >= 20)
    rank = {key: i + 1 for i, (_, key) in enumerate(eligible[: 5 * len(eligible) // 100])}
    assert len(rank) > 5
    assert sorted(map(tuple, found), key=lambda r: r[0]) == sorted((k, n, w, s, rank.get(k)) for _, k, n, w, s in rows)


def test_odd_rows(spark):
    long = "some words that go on and on until there are at least twenty of them in this made up text so here"
    frame = spark.createDataFrame([(None, long, *"abcd"), (None, long, *"abcd"), (5, long, *"abcd"), (5, long, *"abcd")], DOCS)
    none = spark.createDataFrame([], "text string")
    found = target_sampling.resample_towards(frame, none, percent=75).collect()
    assert sorted(r["rank"] for r in found if r["rank"]) == [1, 2, 3]
    assert target_sampling.resample_towards(frame.limit(0), none).count() == 0
