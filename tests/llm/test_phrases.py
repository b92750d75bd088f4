"""Collocations against a count of all phrases.  All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tillroll.llm import phrases

DOCS = "doc_id long, text string, lang string, phrase string, total long, gram long"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, lang, "x", 1, 2) for i, (lang, t) in enumerate(rows)], DOCS)


def plain(rows, longest, least, best):
    places, total = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(words)
            for n in range(1, longest + 1):
                places.update((lang, tuple(words[i : i + n])) for i in range(len(words) - n + 1))
    frequent = {k: a for k, a in places.items() if len(k[1]) > 1 and a >= least}
    absorbed = {
        (lang, p[i:j])
        for (lang, p), longer in frequent.items()
        for i in range(len(p)) for j in range(i + 2, len(p) + 1)
        if j - i < len(p) and 100 * longer >= 50 * places[lang, p[i:j]]
    }
    found = []
    for (lang, p), a in frequent.items():
        if (lang, p) not in absorbed:
            score, k = min((1_000_000 * a * a // (places[lang, p[:k]] * places[lang, p[k:]]), k) for k in range(1, len(p)))
            found.append((lang, -score, -a, " ".join(p).encode(), places[lang, p[:k]], places[lang, p[k:]], total[lang]))
    rank, rows = Counter(), []
    for lang, score, a, p, left, right, n in sorted(found):
        rank[lang] += 1
        if rank[lang] <= best:
            rows.append((lang, rank[lang], p.decode(), -a, left, right, n, -score))
    return rows


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    vocabulary = ["the", "The", "of", "é漢", "new", "york", "city", "x" * 50] + [f"w{i}" for i in range(40)]

    def text():
        return "".join(rng.choice(vocabulary) + rng.choice([" ", " ", " ", "\t ", ", ", ".\n"]) for _ in range(rng.randint(0, 80)))

    rows = [(rng.choice(["en", "en", "en", "de", None, "und", ""]), text()) for _ in range(400)]
    rows += [("en", "New York City hall")] * 30 + [("en", None), ("de", ""), (None, " .,\n"), ("en", "the of " * 20_000)]
    return rows


@pytest.mark.parametrize("longest,least,best", [(3, 10, 2000), (3, 3, 7), (2, 5, 50), (4, 4, 300)])
def test_equals_a_full_count(spark, rows, longest, least, best):
    found = phrases.collocations(documents(spark, rows), longest=longest, least=least, best=best).collect()
    assert sorted(map(tuple, found)) == sorted(plain(rows, longest, least, best))


def test_the_sample_never_changes_the_result(spark, rows, monkeypatch):
    wanted = sorted(plain(rows, 3, 10, 2000))
    for share in (1e-9, 1.0):
        monkeypatch.setattr(phrases, "SAMPLE_SHARE", share)
        assert sorted(map(tuple, phrases.collocations(documents(spark, rows)).collect())) == wanted


def test_small_blocks_and_full_buffers(spark, rows, monkeypatch):
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 500)
    monkeypatch.setattr(phrases, "HELD_PHRASES", 100)
    assert sorted(map(tuple, phrases.collocations(documents(spark, rows)).collect())) == sorted(plain(rows, 3, 10, 2000))


def test_scores_of_huge_counts_are_exact(spark):
    values = [(10**15 - 1, 10**15 - 1, 10**15 - 1), (10**14 + 7, 10**15 - 3, 10**14 + 9), (10, 11, 13), (3, 3, 3)]
    df = spark.createDataFrame(values, "a long, l long, r long")
    found = [r[0] for r in df.select(phrases.cut_score(df.a, df.l, df.r)).collect()]
    assert found == [1_000_000 * a * a // (left * right) for a, left, right in values]


def test_no_rows(spark):
    assert phrases.collocations(documents(spark, [("en", "a")]).limit(0)).count() == 0
