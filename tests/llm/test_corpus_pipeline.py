"""The stages of the corpus pipeline on odd rows.  All texts are made up."""

from __future__ import annotations

import glob
import random
import time

import pytest

import corpus_pipeline
from tillroll.llm import ngram_join
from tillroll.llm.corpus import SHUFFLE_CLEANUP

DOCS = "doc_id long, text string, lang string, source string, n_chars long, row string"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", len(t or ""), "x") for i, t in rows], DOCS)


@pytest.fixture(scope="module")
def bases():
    rng = random.Random(11)
    return [" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(120)) for _ in range(5)]


def near(text, word):
    return text.rsplit(" ", 1)[0] + " " + word


def test_one_row_stays_of_each_text(spark, bases):
    a, b, c, d, _ = bases
    # A repeated row, texts that share an id, and copies with and without an id.
    rows = [(1, a), (1, a), (2, b), (2, c), (3, c), (None, d), (None, d), (None, b), (4, None), (5, ""), (6, " \n")]
    kept = corpus_pipeline.drop_exact_copies(spark, documents(spark, rows), "").collect()
    assert sorted((r.text or "").strip() for r in kept) == sorted([a, b, c, d, ""])
    assert kept[0].asDict().keys() == {"doc_id", "text", "lang", "source", "n_chars", "row"}


def test_one_row_stays_of_near_copies(spark, bases):
    a, b, c, d, e = bases
    rows = [(1, a), (1, near(a, "one")), (None, near(a, "two")), (2, b), (2, c), (None, d), (None, near(d, "x")), (None, e)]
    kept = corpus_pipeline.drop_near_copies(spark, documents(spark, rows), "").collect()
    assert sorted(r.text[:50] for r in kept) == sorted(t[:50] for t in bases)


def test_groups_without_ids_are_linked(spark, bases):
    rows = [(None, bases[0]), (7, near(bases[0], "one")), (9, near(bases[0], "two")), (None, bases[1]), (None, near(bases[1], "x"))]
    found = ngram_join.similar_groups(documents(spark, rows)).collect()
    assert sorted(str(r.component_id) for r in found) == ["7", "7", "7", "None", "None"]


def test_chains_in_crowded_signatures(spark, monkeypatch):
    """Texts that each resemble only their neighbours, beside a passage that all share."""
    monkeypatch.setattr(ngram_join, "TABLE", 4)
    rng = random.Random(4)
    passage = " ".join("".join(rng.choices("klmnop", k=5)) for _ in range(60))
    texts = []
    for _ in range(6):
        words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(90)]
        for _ in range(12):
            at = rng.randrange(80)
            words = words[:at] + ["".join(rng.choices("abcdefgh", k=6)) for _ in range(4)] + words[at + 4 :]
            texts.append(passage + " " + " ".join(words))
    rng.shuffle(texts)
    sets = [{tuple(t.split()[i : i + 5]) for i in range(len(t.split()) - 4)} for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    found = {r.doc_id: r.component_id for r in ngram_join.similar_groups(documents(spark, list(enumerate(texts)))).collect()}
    assert found == dict(enumerate(group))


def test_only_texts_with_a_possible_partner_get_signatures(spark, bases, monkeypatch):
    """Signatures of every text took more room on disk than the texts themselves."""
    rng = random.Random(12)
    alone = [" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(120)) for _ in range(200)]
    made, signature_rows = [], ngram_join.NgramJoin.signature_rows

    def counted(self, *args):
        rows = signature_rows(self, *args)
        made.append(rows.select("node").distinct().count())
        return rows

    monkeypatch.setattr(ngram_join.NgramJoin, "signature_rows", counted)
    rows = list(enumerate([*alone, bases[0], near(bases[0], "one")]))
    found = {r.doc_id: r.component_id for r in ngram_join.similar_groups(documents(spark, rows)).collect()}
    assert found == {i: min(i, 200) for i in range(202)}
    assert 2 <= made[0] < 20


def test_finished_steps_leave_no_shuffle_files(spark, bases):
    """They used to pile up until the driver collected its garbage."""
    manager = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffle_files():
        return {f for folder in manager.localDirs() for f in glob.glob(f"{folder}/*/shuffle_*")}

    setting = spark.conf.get(SHUFFLE_CLEANUP)
    before = shuffle_files()
    ngram_join.similar_groups(documents(spark, [(1, bases[0]), (2, near(bases[0], "one")), (3, bases[1])]))
    for _ in range(50):  # Spark removes them in the background
        left = shuffle_files() - before
        if not left:
            break
        time.sleep(0.1)
    assert not left
    assert spark.conf.get(SHUFFLE_CLEANUP) == setting
