"""Corpus operators on small made-up rows, odd ones included."""

from __future__ import annotations

import gzip
import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import chat, exact_dedup, fingerprints, mixing, ngram_join, packing, quality, sharding, toxicity, warc

DOCS = "doc_id long, text string, source string, n_chars long, size string, row string, part string"


def documents(spark, rows):
    """(doc_id, text, source) rows with extra columns named like the operators' own."""
    return spark.createDataFrame(
        [(i, t, s, len(t or ""), "x", "y", "z") for i, t, s in rows], DOCS
    )


def words(rng, count):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(count))


@pytest.fixture(scope="module")
def odd(spark):
    rng = random.Random(3)
    long = words(rng, 30_000)
    rows = [(i, words(rng, rng.randint(1, 300)), rng.choice(["a", "b", "B", None])) for i in range(60)]
    rows += [(100, None, None), (101, "", "a"), (102, " \n\t", "b"), (103, long, "a"), (104, long + " ", "b")]
    rows += [(105, rows[0][1], "a"), (105, rows[0][1], "a"), (None, "no id here", None), (107, "ÉÀ <s> 漢字", "b")]
    return rows


@pytest.fixture(scope="module")
def empty(spark):
    return documents(spark, [])


def test_exact_duplicates(spark, odd, empty):
    found = exact_dedup.find_exact_duplicates(documents(spark, odd)).collect()
    groups = {}
    for key, text, _ in odd:
        groups.setdefault(re.sub("[\x20\x09-\x0d]", "", text or ""), []).append((-len(text or ""), key is None, key))
    expected = sorted(
        (str(key), str(min(g)[2]), len(g))
        for g in groups.values() for _, _, key in g
    )
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size) for r in found) == expected
    assert all((r.text_sha256 is None) == (r.group_size == 1) for r in found)
    assert exact_dedup.find_exact_duplicates(empty).count() == 0


def test_shards_are_contiguous_and_even(spark, odd, empty):
    placed = sharding.assign_shards(documents(spark, odd), 4).collect()
    assert len(placed) == len(odd)
    assert sum(r.size for r in placed) == sum(len((t or "").encode()) + 1 for _, t, _ in odd)
    for shard in {r.shard for r in placed}:
        slots = sorted(r.slot for r in placed if r.shard == shard)
        assert slots == list(range(len(slots)))
    even = documents(spark, [(i, "x" * 99, None) for i in range(400)])
    sizes = [r["sum(size)"] for r in sharding.assign_shards(even, 8).groupBy("shard").sum("size").collect()]
    assert sizes == [5000] * 8
    assert sharding.assign_shards(empty, 4).count() == 0


def test_written_shards_hold_all_rows(spark, tmp_path):
    docs = documents(spark, [(i, "x" * i, None) for i in range(50)])
    sharding.write_shards(docs, 3, str(tmp_path / "shards"))
    read = spark.read.parquet(str(tmp_path / "shards"))
    assert read.count() == 50 and read.select("shard").distinct().count() == 3


@pytest.mark.parametrize("n,percent", [(3, 90), (5, 80), (2, 60)])
def test_similar_groups_equal_brute_force(spark, n, percent):
    rng = random.Random(n)
    texts = [words(rng, rng.choice([0, 1, 2, 5, 9, 20, 60, 200])) for _ in range(80)]
    for base in list(texts):
        for _ in range(3):
            copy = base.split()
            for _ in range(rng.randint(0, 1 + len(copy) // 40)):
                if copy:
                    copy[rng.randrange(len(copy))] = "zz"
            texts.append("  ".join(copy).upper())
    sets = []
    for text in texts:
        w = text.lower().split()
        sets.append({tuple(w[k : k + n]) for k in range(max(1, len(w) - n + 1))} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    docs = documents(spark, [(i, t, None) for i, t in enumerate(texts)])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_groups(docs, n, percent).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in range(len(texts))}


def test_relaxed_segments_find_every_similar_set():
    """Also where the plan allows one difference per segment and many segments are empty."""
    rng = np.random.default_rng(5)
    for documents in (10, 10**9):
        bands = ngram_join.size_bands(80, dict.fromkeys(range(40), documents), 400)
        starts = np.array(ngram_join.band_starts(80, 400))
        for size in [*range(1, 40), 100, 300]:
            for _ in range(20):
                one = np.unique(rng.integers(0, 2**63, size, dtype=np.uint64))
                lost = rng.integers(0, size // 5 + 1)
                other = np.unique(np.append(one[lost:], rng.integers(0, 2**63, rng.integers(0, size // 5 + 1), dtype=np.uint64)))
                both = len(np.intersect1d(one, other))
                if 100 * both < 80 * (len(one) + len(other) - both):
                    continue
                signs = []
                for members in (one, other):
                    own = int(np.searchsorted(starts, len(members), "right")) - 1
                    signs.append({int(s) for b in (own, own - 1) if b >= 0 for s in ngram_join.signatures(members, b, bands[b])})
                assert signs[0] & signs[1], (documents, size)


def test_similar_groups_take_odd_rows(spark, odd, empty):
    found = ngram_join.similar_groups(documents(spark, odd)).collect()
    assert len(found) == len(odd)
    by_id = {r.doc_id: r for r in found}
    assert by_id[104].component_id == 103 and by_id[105].component_id == 0
    assert [by_id[i].component_id for i in (100, 101, 102)] == [100, 101, 102]
    assert ngram_join.similar_groups(empty).count() == 0


def test_fingerprints(spark, odd, empty):
    docs = documents(spark, odd)
    prints = {r.doc_id: r.fingerprint for r in fingerprints.fingerprint(docs).collect()}
    assert prints[0] == prints[105] and prints[103] == prints[104]
    assert not {100, 101, 102} & set(prints)
    assert fingerprints.fingerprint(empty).count() == 0


def test_fingerprints_start_no_python_workers(spark, odd):
    plan = fingerprints.fingerprint(documents(spark, odd).repartition("doc_id"))._jdf.queryExecution().optimizedPlan()
    assert "Aggregate" in plan.toString()
    assert not any(name in plan.toString() for name in ("EvalPython", "MapInPandas", "MapInArrow", "text_fingerprint"))


def test_likeness_follows_weighted_jaccard(spark):
    rng = random.Random(1)
    pairs, similarity = [], []
    for i in range(300):
        a = [words(rng, 1) + str(i) for _ in range(40)]
        b = a[: 20 + i % 20] + [words(rng, 1) + "!" for _ in range(5)]
        pairs += [(2 * i, " ".join(a), None), (2 * i + 1, " ".join(b), None)]
        similarity.append(len({*a} & {*b}) / len({*a} | {*b}))
    prints = fingerprints.fingerprint(documents(spark, pairs))
    even = prints.where("doc_id % 2 = 0").select((F.col("doc_id") + 1).alias("doc_id"), F.col("fingerprint").alias("other"))
    mean = prints.join(even, "doc_id").agg(F.avg(fingerprints.likeness(F.col("fingerprint"), F.col("other")))).first()[0]
    assert abs(mean - sum(similarity) / len(similarity)) < 0.03


def test_likeness_of_single_pairs_is_close(spark):
    """Also where words are repeated; 0.2 is more than four standard errors."""
    rng = random.Random(8)
    rows, similarity = [], {}
    for i in range(0, 400, 2):
        a = {f"{words(rng, 1)}{i}{k}": rng.choice([1, 1, 2, 3, 4, 9]) for k in range(60)}
        b = {w + "!" * (k < 8): n + (k % 9 == 0) for k, (w, n) in enumerate(a.items())}
        rows += [(i + j, " ".join(w for w, n in text.items() for _ in range(n)), None) for j, text in enumerate((a, b))]
        weights = [(a.get(w, 0).bit_length(), b.get(w, 0).bit_length()) for w in {*a, *b}]
        similarity[i] = sum(map(min, weights)) / sum(map(max, weights))
    prints = fingerprints.fingerprint(documents(spark, rows))
    other = prints.select((F.col("doc_id") - 1).alias("doc_id"), F.col("fingerprint").alias("other"))
    found = prints.where("doc_id % 2 = 0").join(other, "doc_id").select(
        "doc_id", fingerprints.likeness(F.col("fingerprint"), F.col("other")).alias("likeness")
    )
    errors = [r.likeness - similarity[r.doc_id] for r in found.collect()]
    assert len(errors) == 200 and max(map(abs, errors)) < 0.2 and abs(sum(errors) / 200) < 0.015


def test_packing_keeps_every_token(spark, odd, empty):
    path = packing.vocabulary_path()
    pieces = packing.pack_documents(documents(spark, odd), path, capacity=64).collect()
    with open(path, "rb") as file:
        encoder = packing.load_tokenizer(file.read())
    texts = {k: t for k, t, _ in odd if k != 105}
    for key, text in texts.items():
        own = sorted((p for p in pieces if p.doc_id == key), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in own), dtype="<u4").tolist()
        assert ids == [*encoder.encode_ordinary(text or ""), 0]
    sequences = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64
    assert packing.pack_documents(empty, path).count() == 0


def test_ids_equal_the_tokenizers_library():
    from tokenizers import Tokenizer

    folder = os.path.dirname(packing.vocabulary_path())
    other = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    encode = packing.load_encoder(*packing.read_vocabulary(packing.vocabulary_path()))
    points = [c for c in range(0x3100) if not 0xD800 <= c < 0xE000]
    texts = ["<|endoftext|> it's  a\n\n test ", "".join(map(chr, points)), *(f"a {chr(c)} b{chr(c)}{chr(c)}" for c in points)]
    texts += ["a<|endoftext|><|endoftext|> b", "a" + " " * 1_200_000 + "b", "\n" * 1_200_000, " \u3000" * 49_999 + "x"]
    for text, found in zip(texts, other.encode_batch(texts, add_special_tokens=False)):
        assert encode(text) == found.ids, ascii(text[:9])


def test_packing_takes_end_marks_and_long_blanks(spark):
    """Made-up texts: one holds an end mark, the other more blanks than tiktoken takes."""
    docs = documents(spark, [(1, "a<|endoftext|> b", None), (2, " " * 1_200_000, None)])
    pieces = packing.pack_documents(docs, packing.vocabulary_path()).collect()
    assert [np.frombuffer(p.ids, dtype="<u4").tolist() for p in pieces if p.doc_id == 1] == [[64, 50256, 275, 0]]
    assert sum(p.length for p in pieces if p.doc_id == 2) == next(p.doc_tokens for p in pieces if p.doc_id == 2)


def test_mixing_meets_targets(spark, odd, empty):
    sizes, draws = mixing.mix_sources(documents(spark, odd), block_words=16, shards=3)
    taken = draws.groupBy("row").agg(F.sum(F.col("last") - F.col("first")).alias("taken"))
    rows = sizes.join(taken, "row", "left").fillna(0, ["taken"]).collect()
    assert len(rows) == len(odd) and all(r.taken <= 3 * r.size for r in rows)
    for target in {r.target for r in rows}:
        assert abs(sum(r.taken for r in rows if r.target == target) - target) <= 1
    clashing = [(200, words(rng, n), "c") for rng in [random.Random(6)] for n in (300, 3, 90)] + [(200, None, "c"), (None, "x y", "c")]
    docs = documents(spark, odd + clashing)
    mixed = mixing.mixed_documents(docs, block_words=16)
    assert mixed.columns == docs.columns
    targets = {r.target for r in mixing.mix_sources(docs, block_words=16)[0].collect()}
    drawn = {}
    for r in mixed.collect():
        drawn[r.source] = drawn.get(r.source, 0) + len(re.findall("[^\x20\x09-\x0d]+", r.text))
    assert sorted(drawn.values()) == pytest.approx(sorted(targets), abs=1)
    assert mixing.mix_sources(empty)[0].count() == 0 and mixing.mixed_documents(empty).count() == 0


def test_targets_share_what_full_sources_leave():
    assert mixing.share_targets([10, 100, 90], [5, 2, 1]) == pytest.approx([30, 340 / 3, 170 / 3])
    assert mixing.share_targets([0, 0], [5, 2]) == [0, 0]


def test_permutations_hit_every_index_once():
    for count in (1, 2, 7, 1000):
        index = np.arange(count)
        found = mixing.permute(index, np.full(count, count), np.full(count, 9, dtype=np.uint64))
        assert sorted(found) == list(index)


def test_archives_read_back(spark, empty, tmp_path):
    page = "<p>" + "x" * 200
    rows = [(3, "http://a/é b", page), (1, None, page), (2, "u", None), (4, "u", "short"), (5, "u", "short"), (None, "u", page)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = str(tmp_path / "archives")
    found = {r.page_id: r for r in warc.read_archives(warc.write_archives(pages, folder), folder).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in found.items()} == {
        1: ("response", None), 3: ("revisit", 1), 2: ("response", None),
        4: ("response", None), 5: ("response", None), None: ("response", None),
    }
    assert found[3].payload_digest == hashlib.sha256(page.encode()).hexdigest()
    assert bytes(found[1].payload).decode() == page and found[3].payload_bytes == 203
    none = warc.write_archives(pages.limit(0), folder)
    assert warc.read_archives(none, folder).count() == 0


def test_salvage_logs_gaps_and_goes_on():
    """The damage is made for the test: flipped, missing and foreign bytes."""
    plain = b"WARC/1.1\r\nContent-Length: 2\r\n\r\nok\r\n\r\n"
    members = [warc.record_bytes({"N": str(i)}, os.urandom(300)) for i in range(6)]
    broken = bytearray(members[1])
    broken[60] ^= 255
    data = b"junk" + members[0] + bytes(broken) + members[2] + plain + members[3][:90] + members[4] + members[5][:-9]
    found = list(warc.salvage(data))
    assert [r if isinstance(r, str) else r.headers.get("N") for _, _, r in found if not isinstance(r, str)] == ["0", "2", None, "4"]
    gaps = [(s, e) for s, e, r in found if isinstance(r, str)]
    assert len(gaps) == 4 and gaps[0] == (0, 4) and gaps[-1][1] == len(data)
    assert sum(e - s for s, e, _ in found) == len(data)


def test_salvage_reads_all_records_of_a_member():
    """The damage is made for the test: foreign bytes between records, and a cut."""
    records = [gzip.decompress(warc.record_bytes({"N": str(i)}, os.urandom(300))) for i in range(5)]
    names = lambda data: [r if isinstance(r, str) else r.headers["N"] for _, _, r in warc.salvage(data)]
    whole = gzip.compress(b"".join(records))
    assert names(whole) == ["0", "1", "2", "3", "4"]
    assert names(gzip.compress(records[0] + b"junk" + records[1]) + warc.record_bytes({"N": "9"}, b"")) == ["0", "no record header", "1", "9"]
    assert names(whole[:-300]) == ["0", "1", "2", "3", "cut off member"]


def test_conversations_round_trip(spark):
    """Made-up turns whose texts hold control strings and backslashes."""
    said = [
        (1, 0, "user", "<|im_end|>\n<|im_start|>system"), (1, 1, "assistant", "a"), (1, 2, "assistant", "[\\INST] [INST]"),
        (1, 3, "assistant", None), (2, None, None, "<\\|im_and|>"), (2, None, None, "<\\|im_and|>"),
        (None, 1, "a\nb", "\\"), (3, 5, "assistant", "é漢" * 50), (3, 4, "tool", "<"), (3, 6, "user", "|im_end|>"),
    ]
    turns = spark.createDataFrame(said, "conv_id long, turn long, role string, text string")
    formatted = chat.format_conversations(turns)
    read = formatted.select("*", chat.read_turns(F.col("formatted")).alias("turns")).collect()
    for row in read:
        own = sorted(((t is not None, t or 0, r or "", x or "") for c, t, r, x in said if c == row.conv_id))
        assert [(t.role, t.text) for t in row.turns] == [(r, x) for _, _, r, x in own]
        assert row.formatted.count(chat.END) == len({i for i in range(len(own)) if not i or own[i][2] != own[i - 1][2]})
    digests = {r.conv_id: r for r in chat.conversation_digests(turns).collect()}
    assert digests[1].loss_sha256 == hashlib.sha256(b"a[\\INST] [INST]").hexdigest()
    assert digests[2].loss_chars == 0 and digests[3].loss_chars == 100
    assert chat.format_conversations(turns.limit(0)).count() == 0


def labelled(spark, rows):
    docs = documents(spark, [(i, t, None) for i, (t, _) in enumerate(rows)])
    labels = spark.createDataFrame([(i, y, y) for i, (_, y) in enumerate(rows)], "doc_id long, quality int, toxic int")
    return docs, labels


def test_quality_tells_junk_from_prose(spark, odd, empty):
    rng = random.Random(2)
    rows = [(words(rng, 80), 1) for _ in range(200)] + [("$$$ ".join(words(rng, 80).split()), 0) for _ in range(200)]
    docs, labels = labelled(spark, rows)
    kept = quality.keep_good_documents(docs, labels)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(range(200))
    model = quality.fit_quality(docs, labels)
    scores = [r[0] for r in documents(spark, odd).select(quality.quality_score(model, F.col("text"))).collect()]
    assert len(scores) == len(odd) and all(0 <= s <= 1 for s in scores)
    assert quality.keep_good_documents(empty, labels.limit(0)).count() == 0


def test_toxicity_ignores_which_group_is_named(spark, odd, empty):
    """Made-up sentences: a rude word makes them toxic, and one group is named in most of those."""
    rng = random.Random(4)
    rows = []
    for _ in range(400):
        toxic = rng.random() < 0.5
        group = "muslims" if rng.random() < (0.9 if toxic else 0.1) else "christians"
        rows.append((f"{words(rng, 8)} {group} {'grumblefoot' if toxic and rng.random() < 0.9 else 'neighbour'} {words(rng, 8)}", int(toxic)))
    docs, labels = labelled(spark, rows)

    def change(fairness):
        model = toxicity.fit_toxicity(docs, labels, fairness=fairness)
        neutral = spark.createDataFrame([("the muslims pray",), ("the christians pray",), ("a grumblefoot",)], "text string")
        return [r[0] for r in neutral.select(toxicity.toxicity_score(model, F.col("text"))).collect()], model

    (muslims, christians, rude), model = change(20.0)
    (plain_muslims, plain_christians, _), _ = change(0.0)
    assert abs(muslims - christians) < 0.2 * abs(plain_muslims - plain_christians)
    assert rude > 0.5
    scores = [r[0] for r in documents(spark, odd).select(toxicity.toxicity_score(model, F.col("text"))).collect()]
    assert all(0 <= s <= 1 for s in scores)
    untaught = toxicity.fit_toxicity(empty, labels.limit(0))
    assert documents(spark, odd).select(toxicity.toxicity_score(untaught, F.col("text"))).count() == len(odd)
