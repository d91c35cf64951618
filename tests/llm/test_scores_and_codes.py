"""Toxicity scores, vector codes and target sampling against brute force and held-out rows.

All texts, labels and vectors are made up for the tests.
"""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from tillwise.llm import queries, target_sampling, toxicity, vector_codes

DOCS = "doc_id long, text string, lang string, score double, label string"


def prose(seed: int, n: int, letters: str = "abcdeéß") -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=rng.randint(1, 4))) for _ in range(n))


def sampled_by_hand(docs: list, target: list, percent: int) -> dict:
    def features(text):
        low = (text or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
        return len(words), [crc32(" ".join(words[i:i + n]).encode()) % 10_000
                            for n in (1, 2, 3) for i in range(len(words) - n + 1)]

    s, t = (Counter(b for text in texts for b in features(text)[1]) for texts in ([d[1] for d in docs], target))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
    out, able = {}, []
    for doc_id, text in docs:
        n, found = features(text)
        weight = sum(map(gain, found))
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[doc_id] = [len(found), weight, score, None]
        if n >= 20:
            able.append((-score, doc_id))
    for rank, (_, doc_id) in enumerate(sorted(able)[:percent * len(able) // 100], 1):
        out[doc_id][3] = rank
    return {k: tuple(v) for k, v in out.items()}


def test_sampling_equals_counting_every_feature(spark):
    shared = prose(1, 30)
    texts = [None, "", "\n\n \n", "one", "Ünë\ntwo\n\nthree four\n!\nfive", shared, shared, shared + "\n" + prose(2, 9),
             "a\nb\na\nb\na", prose(3, 5000).replace(" ", "\n", 700), "x\r\ny\x00z w 　v", "A-b_C9`d{e"]
    texts += [prose(i, 15 + i % 12, "abc") + "\n" + (shared if i % 3 == 0 else prose(i % 7, 8)) for i in range(100, 200)]
    target = [prose(i, 40, "ab") for i in range(5)] + [None, "", shared]
    docs = list(enumerate(texts))
    frame = spark.createDataFrame([(i, t, "xx", 0.5, "clash") for i, t in docs], DOCS).repartition(5)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    got = target_sampling.draw_like_target(frame, wanted, percent=20)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert {r.doc_id: tuple(r)[1:] for r in got.collect()} == sampled_by_hand(docs, target, 20)


def test_sampling_of_odd_tables(spark):
    frame = spark.createDataFrame([(1, prose(1, 30)), (1, prose(1, 30)), (None, prose(2, 30)), (None, None)], "doc_id long, text string")
    nothing = frame.limit(0)
    got = target_sampling.draw_like_target(frame, nothing, percent=100).collect()
    assert len(got) == 4 and sorted(r["rank"] for r in got if r.doc_id == 1 or r["rank"]) in ([1, 1, 3], [1, 2, 2])
    assert target_sampling.draw_like_target(nothing, frame).count() == 0


def test_nearest_entry_equals_all_distances():
    rng = np.random.default_rng(5)
    for largest in (1, 40, vector_codes.LARGEST):
        for size in (1, 7, 33, 256):
            points, entries = (rng.integers(-largest, largest + 1, (n, 5)) for n in (300, size))
            apart = ((points[:, None] - entries[None]) ** 2).sum(-1)
            best, distance = vector_codes.nearest(points, entries, vector_codes.neighbour_lists(entries))
            assert (best == apart.argmin(1)).all() and (distance == apart.min(1)).all()


def test_codes_equal_plain_averaging(spark):
    rng = np.random.default_rng(7)
    vectors = [rng.normal(size=8).round(3).tolist() for _ in range(700)]
    vectors[9] = vectors[8]
    rows = [(i, v, i % 3 or None, "clash") for i, v in enumerate(vectors)]
    odd = [(900, None, 1, ""), (901, [None] * 8, 1, ""), (902, [math.nan] * 8, None, ""), (903, [1.0] * 7 + [math.inf], 2, "")]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int, error string").repartition(4)
    points = np.floor(1024 * np.array(vectors)).astype(int).reshape(700, 4, 2)
    codes, errors, books = [], 0, []
    for part in range(4):
        own = points[:, part]
        entries = own[:256].copy()
        apart = lambda: ((own[:, None] - entries[None]) ** 2).sum(-1)
        for _ in range(4):
            at = apart().argmin(1)
            entries = np.stack([own[at == k].sum(0) // (at == k).sum() if (at == k).any() else entries[k] for k in range(256)])
        codes.append(apart().argmin(1))
        errors = errors + apart().min(1)
        books.append(entries)
    digest = hashlib.sha256(",".join(str(x) for x in np.array(books).ravel()).encode()).hexdigest()
    got = {r.vec_id: tuple(r)[1:] for r in vector_codes.compress(frame).collect()}
    assert got == {i: ("".join(f"{c[i]:02x}" for c in codes), errors[i], sum(errors[i % 3::3]), digest) for i in range(700)}


def test_codes_of_odd_tables(spark):
    frame = spark.createDataFrame([(1, [1.0, 2.0], None), (1, [1.0, 2.0], None), (2, [], 5), (3, [1e300] * 5, 5)],
                                  "vec_id long, embedding array<double>, label long")
    got = vector_codes.compress(frame).collect()
    assert len(got) == 4 and all(r.error == 0 for r in got)
    assert vector_codes.compress(frame.limit(0)).count() == 0


@pytest.fixture(scope="module")
def insults(spark):
    """Texts of which one in four holds a word that makes it toxic, or a pair of harmless words that does."""
    bad = ["zzum", "zzoron", "very zzot", "qu any zzit"]
    middle = lambda i: [f" {bad[i // 4 % 4].upper()}! ", " ", " very any ", " "][i % 4]
    texts = [(i, prose(i, 40) + middle(i) + prose(-i, 5)) for i in range(1500)]
    docs = spark.createDataFrame(texts + [(9001, None), (9002, ""), (None, "zzum")], "doc_id long, text string").cache()
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(1500)] + [(9001, None), (None, 1), (9002, 7)],
                                   "doc_id long, toxic int").cache()
    return docs, labels


def test_toxic_words_are_learned(spark, insults):
    docs, labels = insults
    model = toxicity.learn(docs, labels.where("doc_id < 1000"))
    got = toxicity.score_documents(docs.repartition(3), model).collect()
    assert len(got) == 1503 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got)
    unseen = [r for r in got if r.doc_id and 1000 <= r.doc_id < 1500]
    assert sum(r.predicted == (r.doc_id % 4 == 0) for r in unseen) >= 0.99 * len(unseen)
    assert {r.predicted for r in got if r.doc_id in (9001, 9002)} == {0}


def test_without_labels_nothing_is_toxic(spark, insults):
    docs, labels = insults
    assert toxicity.learn(docs, labels.limit(0)) is None and toxicity.learn(docs.limit(0), labels) is None
    assert {r.score for r in toxicity.score_documents(docs, None).collect()} == {0.0}
    assert toxicity.score_documents(docs.limit(0), toxicity.Model(np.array([1]), np.array([1.0]), 0.0)).count() == 0


def test_held_out_labels_change_nothing(spark, insults, tmp_path):
    docs, labels = insults
    flipped = labels.withColumn("toxic", toxicity.is_held_out(labels.doc_id).cast("int").bitwiseXOR(labels.toxic))
    found = []
    for name, known in (("as-is", labels), ("flipped", flipped)):
        docs.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        known.write.parquet(f"{tmp_path}/{name}/labels.parquet")
        found.append(sorted(map(str, queries.score_toxicity(spark, f"{tmp_path}/{name}").collect())))
    assert found[0] == found[1]
