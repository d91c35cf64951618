"""Operators on texts against brute force, exact round trips and held-out rows.

All texts are made up for the tests.
"""

import collections
import os
import random
import re
from pathlib import Path

import numpy as np
import pytest

from tillwise.llm import (bpe_codec, chunk_dedup, language_id, license_scan, near_duplicates, quality_rules,
                          repeated_passages, source_mix, token_counts)

SCHEMA = "doc_id long, text string, lang string, source string, n_words string"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdeéß", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, shared passages, ties, repeated rows, nulls, blanks, short and long texts."""
    base, shared = prose(1, 120), prose(2, 70)
    near = base.replace(base.split()[60], "changed", 1)
    texts = [base, base, near, near.upper(), prose(3, 60) + "\n" + shared, shared + "\n" + prose(4, 60), None, "", " \n\t ",
             "one two", "one two", "na " * 300, prose(5, 20_000), "a b \x1f c's  　 it'll\r\n<|endoftext|>!", "é" * 150]
    rows = [(i, t, "xx", f"s{i % 3}" if i % 5 else None, "clash") for i, t in enumerate(texts)]
    rows += [rows[4], rows[9], (None, prose(6, 50), None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("no tokenizer files")
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(encoding="utf-8")


def texts_of(docs) -> list:
    return [r.text for r in docs.collect()]


def test_statistics_match_counting(docs):
    found = quality_rules.text_statistics(docs.where("text is not null"), "text").collect()
    assert len(found) == 17
    for row in found:
        words = WORDS.findall(row.text)
        windows = collections.Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        covered = {i + k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(5)}
        lines = [x for x in row.text.split("\n") if WORDS.search(x)]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        assert row.n_symbols == sum(c in "#*$%&|<>" for c in row.text)


def test_rules_reject_what_labels_call_bad(spark):
    rows = [(i, prose(i, 40) + (" %%% ### $$$" * (1 + i % 3) if i % 4 == 0 else "")) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(0, 400, 2)] + [(1, None), (None, 1)],
                                   "doc_id long, quality int")
    judged = quality_rules.judge_documents(docs, labels).collect()
    assert all(r.kept == (r.doc_id % 4 != 0) for r in judged)
    assert quality_rules.accepted_documents(docs, labels).count() == 300
    # Without labels only the base checks reject.
    assert quality_rules.judge_documents(docs, labels.limit(0)).where("kept").count() == 400


def test_language_is_learned_from_few_texts(spark):
    def text(lang: int, seed: int) -> str:
        rng = random.Random(seed)
        return " ".join("".join(rng.choices(("aeioulmn", "kzwtrsch")[lang], k=5)) for _ in range(30))

    rows = [(i, text(i % 2, i), ("soft", "hard")[i % 2]) for i in range(200)]
    docs = spark.createDataFrame(rows + [(900, None, None), (901, "12 !", "soft")], "doc_id long, text string, lang string")
    model = language_id.learn(docs.where("doc_id < 100"))
    got = {r.doc_id: r for r in language_id.identify(docs, model).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows[100:])
    assert got[900].lang_pred == got[901].lang_pred == "und" and all(0 <= r.score <= 1 for r in got.values())
    assert language_id.learn(docs.limit(0)) is None
    assert {r.lang_pred for r in language_id.identify(docs, None).collect()} == {"und"}


def test_licences_are_found_by_paragraph(spark):
    rows = [(i, prose(i, 30) + "\n" + prose(i + 99, 20)) for i in range(60)]
    rows += [(100, prose(7, 9) + "\n\nReleased under the MIT License."), (101, "Licensed under the Apache License, Version 2.0."),
             (102, "My driving license was renewed without a word from the office."), (103, None), (104, "")]
    found = license_scan.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.paragraph_no, r.family) for r in found} == {(100, 2, "MIT"), (101, 0, "Apache-2.0")}


def test_wrapped_licence_headers_are_found(spark):
    headers = {
        "GPL": """    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version.""",
        "MPL-2.0": """ * This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
        "MIT": """# Permission is hereby granted, free of charge,
# to any person obtaining a copy
# of this software and associated documentation files""",
        "BSD": """// Redistribution and use in source and
// binary forms, with or without
// modification, are permitted provided that""",
        "CC-BY-SA": "This work is licensed under a Creative Commons\nAttribution-ShareAlike 4.0 International License.",
    }
    rows = [(i, prose(i, 30) + "\n" + prose(i + 99, 20)) for i in range(60)]
    rows += [(100 + i, f"{prose(i, 9)}\n\n{text}\n\n{prose(i, 9)}") for i, text in enumerate(headers.values())]
    found = license_scan.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.paragraph_no, r.family) for r in found) == [(100 + i, 2, f) for i, f in enumerate(headers)]


def test_notices_are_found_however_they_are_wrapped(spark):
    notice = "This program is free software: you can redistribute it under the terms of the GNU General Public License"
    wrapped = [notice.replace(" ", "\n"), "# " + notice.replace(" ", "\n# "), prose(1, 90) + " " + notice.replace(" ", " " * 300 + "\n", 8)]
    rows = [(i, prose(i, 30) + "\n" + prose(i + 99, 20)) for i in range(60)]
    rows += [(100 + i, f"{prose(i, 9)}\n\n{text}\n\n{prose(i, 9)}") for i, text in enumerate(wrapped)]
    found = license_scan.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.paragraph_no, r.family) for r in found) == [(100 + i, 2, "GPL") for i in range(3)]


def test_notices_amid_long_lines_are_found(spark):
    gpl = "This program is free software: you can redistribute it under the terms of the GNU General Public License."
    around = [0, 20, 100, 5000]
    rows = [(i, prose(i, 30) + "\n" + prose(i + 99, 20)) for i in range(60)]
    rows += [(100 + i, f"{prose(i, n)} Released under the MIT License. {prose(i + 9, n)}") for i, n in enumerate(around)]
    rows += [(200 + i, f"{prose(i, n)} {gpl} {prose(i + 9, n)}") for i, n in enumerate(around)]
    rows += [(300, f"{prose(1, 70)} Released under the MIT License. {prose(2, 50)} {gpl} {prose(3, 70)}")]
    found = license_scan.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.family) for r in found) == [
        *((100 + i, "MIT") for i in range(4)), *((200 + i, "GPL") for i in range(4)), (300, "GPL"), (300, "MIT")]


def test_other_licences_are_unknown(spark):
    texts = ["This library is free software; you can redistribute it under the terms of the GNU Lesser General Public License.",
             "This library is free software; you can redistribute it and/or\nmodify it under the terms of the GNU Lesser General Public\n"
             "License as published by the Free Software Foundation.",
             "This tool is released under the terms of the Harbour Community License.",
             "This program is free software: you can redistribute it under the terms of the GNU General Public License.",
             "Without permission, nobody may enter; a driving licence is no permission."]
    rows = [(i, prose(i, 30)) for i in range(60)] + [(100 + i, t) for i, t in enumerate(texts)]
    found = license_scan.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.paragraph_no, r.family) for r in found) == [
        (100, 0, "unknown"), (101, 0, "unknown"), (102, 0, "unknown"), (103, 0, "GPL")]


def test_chunks_survive_insertions(docs):
    a = prose(11, 400).encode()
    b = a[:500] + b"inserted" + a[500:]
    first, second = (set(chunk_dedup.chunks(x)[1]) for x in (a, b))
    assert len(first - second) <= 8
    rows = {r.doc_id: r for r in chunk_dedup.remove_repeated_chunks(docs).collect()}
    assert rows[0].n_removed == 0 and rows[1].n_removed == rows[1].n_bytes and rows[1].text == ""
    assert rows[4].n_removed == 0 and rows[5].n_removed > 200 and rows[6].text is None
    assert all(r.text is None or len(r.text.encode()) == r.n_bytes - r.n_removed for r in rows.values())


def test_every_shared_passage_of_over_50_words_is_cut():
    rng = random.Random(51)

    def text(n: int) -> str:
        return " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 9))) for _ in range(n))

    for _ in range(2000):
        passage = text(51)
        first, later = (f"{text(rng.randint(1, 60))} {passage} {text(rng.randint(1, 60))}" for _ in range(2))
        left, size, removed, *_ = chunk_dedup.without_runs(later, {*chunk_dedup.chunks(first.encode())[1]})
        assert len(passage) - 95 <= removed <= len(passage) + 2


def test_token_counts_and_codec_match_the_tokenizers_library(docs, tokenizer):
    library = pytest.importorskip("tokenizers").Tokenizer.from_str(tokenizer)
    wanted = collections.Counter()
    for text in texts_of(docs):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert library.decode(ids, skip_special_tokens=False) == (text or "")
        wanted[text or "", tuple(ids)] += 1
    encoded = bpe_codec.encode_documents(docs, tokenizer)
    decoded = bpe_codec.decode_documents(encoded, tokenizer).collect()
    assert collections.Counter((d.text, tuple(e.ids)) for d, e in zip(decoded, encoded.collect())) == wanted
    counted = token_counts.token_counts(docs, tokenizer, 1024).collect()
    assert sorted(r.n_tokens for r in counted) == sorted(len(ids) for _, ids in wanted.elements())
    assert all(r.over_limit == (r.n_tokens > 1024) == (r.bytes_within_limit < r.n_bytes) for r in counted)


def test_counts_hold_at_every_prefix(tokenizer):
    library = pytest.importorskip("tokenizers").Tokenizer.from_str(tokenizer)
    tables = token_counts.piece_tables(tokenizer)
    for text in ("It'll be  fine\n\n  now, 12345 ünïcödé!", "x   <|endoftext|>  y're", "aaaaaaaaaaa   "):
        counts = token_counts.PrefixCounts(text, tables)
        for n in range(len(text) + 1):
            assert counts.at(n) == len(library.encode(text[:n], add_special_tokens=False).ids)


def test_near_duplicates_match_all_pairs(docs, nothing):
    def shingles(text):
        words = [w.encode().lower() for w in WORDS.findall(text or "")]
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    rows = near_duplicates.near_duplicates(docs).collect()
    assert len(rows) == docs.count()
    sets = {r.doc_id: shingles(r.text) for r in docs.collect() if r.doc_id is not None}
    component = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and 100 * len(a & b) >= 85 * len(a | b):
                    component[i] = min(component[i], component[j])
    assert {r.doc_id: r.component_id for r in rows if r.doc_id is not None} == component
    assert {r.doc_id: r.n_shingles for r in rows if r.doc_id is not None} == {i: len(s) for i, s in sets.items()}
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == sorted({*component.values()})
    assert near_duplicates.near_duplicates(nothing).count() == 0


def test_large_groups_are_compared_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 300)
    # A chain of texts, each close to the next and far from the rest.
    words = prose(21, 400).split()
    rows = [(i, " ".join(words[4 * i:4 * i + 100])) for i in range(40)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in found} == {0}


@pytest.mark.parametrize("crowd", [repeated_passages.CROWD, 1])
def test_repeated_passages_match_counting(docs, nothing, crowd, monkeypatch):
    monkeypatch.setattr(repeated_passages, "CROWD", crowd)
    texts = [(t or "").encode() for t in texts_of(docs)]
    starts = collections.Counter(t[i:i + 200] for t in texts for i in range(len(t) - 199))

    def expected(t):
        covered = bytearray(len(t))
        for i in range(len(t) - 199):
            if starts[t[i:i + 200]] > 1:
                covered[i:i + 200] = b"\1" * 200
        return bytes(c for c, x in zip(t, covered) if not x), len(re.findall(b"\1+", bytes(covered)))

    rows = repeated_passages.without_repeats(docs).collect()
    assert collections.Counter((bytes(r.kept), r.n_spans) for r in rows) == collections.Counter(map(expected, texts))
    cleaned = repeated_passages.remove_repeats(docs)
    assert cleaned.columns == docs.columns and cleaned.where("text is null").count() == 1
    assert repeated_passages.without_repeats(nothing).count() == 0


def test_short_texts_leave_the_hashes_of_others_exact():
    text = prose(8, 200).encode()
    alone = [x.tolist() for x in next(repeated_passages.anchors([text]))]
    together = [np.concatenate(x).tolist() for x in zip(*repeated_passages.anchors([b"short", text]))]
    assert together == alone


def test_anchors_of_very_long_texts(monkeypatch):
    text = np.random.default_rng(4).bytes(2**26 + 50_000)
    tail = len(text) - 20_000
    (at, gram, zone), = repeated_passages.anchors([text])
    (tail_at, tail_gram, tail_zone), = repeated_passages.anchors([text[tail:]])
    ours, theirs = at >= tail + 200, tail_at >= 200
    assert (at[ours] - tail).tolist() == tail_at[theirs].tolist()
    assert gram[ours].tolist() == tail_gram[theirs].tolist() and zone[ours].tolist() == tail_zone[theirs].tolist()
    # Sections make no difference, wherever the text ends.
    texts = [text[:n] for n in (*range(990, 1010), *range(1650, 1680), 5000)] + [b"na " * 900]
    whole = [[x.tolist() for x in a] for a in repeated_passages.anchors(texts)]
    monkeypatch.setattr(repeated_passages, "BLOCK_BYTES", 1000)
    assert [[x.tolist() for x in a] for a in repeated_passages.anchors(texts)] == whole


def test_suffixes_are_in_order():
    rng = random.Random(8)
    after = ["".join(rng.choices("ab", k=rng.randint(1, 9))).encode() * 20 for _ in range(300)]
    gram = np.array([rng.randrange(4) for _ in after], np.uint64)
    rows, _ = repeated_passages.as_matrix([a[:repeated_passages.MARGIN] for a in after], False)
    order = repeated_passages.suffix_order(gram, rows, repeated_passages.prefix_hashes(rows))
    assert order.tolist() == sorted(range(len(after)), key=lambda i: (gram[i], rows[i].tobytes()))


def test_mix_meets_targets(spark, nothing):
    rng = random.Random(5)
    rows = [(i, prose(i, rng.randint(1, 60)), None if i % 7 == 0 else f"s{min(i % 9, 4)}") for i in range(600)]
    docs = spark.createDataFrame(rows + [(900, None, "s1"), rows[3]], "doc_id long, text string, source string")
    taken = source_mix.words_taken(docs).collect()
    assert len(taken) == 602 and all(r.taken <= 2 * r.size for r in taken)
    by_source = collections.defaultdict(int)
    for r in taken:
        by_source[r.source, r.target] += r.taken
    assert all(abs(n - target) <= 5 for (_, target), n in by_source.items())
    # The targets, by handing out again and again what exceeds twice a source's size.
    size = {r.source: r.source_size for r in taken}
    names = sorted(size, key=lambda s: (s is None, s))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    target, free = {}, set(names)
    while free:
        share = (1.5 * sum(size.values()) - sum(2 * size[s] for s in names if s not in free)) / sum(weight[s] for s in free)
        target |= {s: share * weight[s] for s in free}
        over = {s for s in free if target[s] > 2 * size[s]}
        target |= {s: 2 * size[s] for s in over}
        free = free - over if over else set()
    assert all(abs(r.target - target[r.source]) < 1e-6 for r in taken)
    assert sorted(map(str, source_mix.words_taken(docs.repartition(7)).collect())) == sorted(map(str, taken))
    assert source_mix.mixed_documents(docs).columns == docs.columns
    assert source_mix.words_taken(nothing).count() == 0 and source_mix.mixed_documents(nothing).count() == 0


def test_small_sources_meet_targets_in_a_large_mix(spark):
    small = {f"s{i}": n for i, n in enumerate((10, 15, 40, 100, 1000))}
    docs = spark.range(5000).selectExpr("id as doc_id", "repeat('word ', 4000) as text", "'large' as source").unionByName(
        spark.createDataFrame([(9000 + n, "word " * n, s) for s, n in small.items()], "doc_id long, text string, source string"))
    taken = source_mix.words_taken(docs).where("source != 'large'").collect()
    assert {r.source: r.target for r in taken} == {s: 2 * n for s, n in small.items()}
    assert all(abs(r.taken - r.target) <= 5 for r in taken), taken
    assert source_mix.mixed_documents(docs).where("source != 'large'").count() == 2 * len(small)


def test_other_operators_take_empty_tables(spark, nothing, tokenizer):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for out in (quality_rules.judge_documents(nothing, labels), quality_rules.accepted_documents(nothing, labels),
                license_scan.find_licenses(nothing), chunk_dedup.remove_repeated_chunks(nothing),
                token_counts.token_counts(nothing, tokenizer, 9), bpe_codec.round_trip_digests(nothing, tokenizer)):
        assert out.count() == 0
