"""Text operators against brute force and exact round trips, on odd rows too."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from kestrel.llm import chunk_bpe, license_scan, near_duplicates, packing, quality_rules, repeated_passages
from made_up import prose

BYTES, WORDS = (packing.default_tokenizer(n) for n in ("byte_bpe_50k.json", "word_bpe_49k.json"))


def ids_of(path, texts):
    return {i: Tokenizer.from_file(path).encode(t or "", add_special_tokens=False).ids for i, t in texts.items()}


def test_rules_count_like_brute_force(spark, odd_docs, odd_texts, no_docs):
    got = {r.doc_id: r for r in quality_rules.apply_rules(odd_docs, quality_rules.gram_log_ratios(odd_docs, odd_docs.filter("doc_id = 5"), 64)).collect()}
    assert got.keys() == odd_texts.keys()
    for i, text in odd_texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        covered = {k + j for k in range(len(words) - 7) if windows[tuple(words[k : k + 8])] > 1 for j in range(8)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert (r.n_symbols, r.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)))
        assert r.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words)) and not (r.kept and r.base_failed)
    assert quality_rules.apply_rules(no_docs, quality_rules.gram_log_ratios(no_docs, no_docs, 64)).count() == 0


def test_ratio_compares_whole_words_and_pairs(spark):
    """Made-up texts whose words end alike: only whole words and their order tell trusted from other text."""
    texts = {1: "b_a d_a " * 3, 2: "d_a c_a " * 3, 3: "c_a b_a " * 3, 4: "b_a", 5: ""}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    ratios = quality_rules.gram_log_ratios(docs, docs.filter("doc_id = 1"), 1 << 16)
    score = {r.doc_id: r.score for r in quality_rules.apply_rules(docs, ratios).collect()}
    grams = {i: [*w, *zip(w, [*w[1:], None])] for i, w in ((i, t.split()) for i, t in texts.items())}
    every, trusted = Counter(g for gs in grams.values() for g in gs), Counter(grams[1])
    share = lambda counts, g: (counts[g] + 1) / (sum(counts.values()) + (1 << 16))
    for i, gs in grams.items():
        wanted = np.mean([np.log(share(trusted, g) / share(every, g)) for g in gs]) if gs else 0.0
        assert score[i] == pytest.approx(wanted, abs=1e-4)


def test_chunked_encoding_equals_the_tokenizer(odd_docs, odd_texts, no_docs):
    got = chunk_bpe.decode_documents(chunk_bpe.encode_documents(odd_docs, BYTES), BYTES).collect()
    expected = ids_of(BYTES, odd_texts)
    assert {r.doc_id: np.frombuffer(r.token_ids, "<u4").tolist() for r in got} == expected
    assert {r.doc_id: r.text for r in got} == {i: t or "" for i, t in odd_texts.items()}
    assert chunk_bpe.encode_documents(no_docs, BYTES).count() == 0


@pytest.mark.parametrize("average", [64, 256, 4096])
def test_chunks_of_any_size_give_the_same_ids(odd_texts, average):
    encoder = chunk_bpe.ChunkEncoder(BYTES, average)
    texts = {i: t for i, t in odd_texts.items() if t}
    got = encoder.encode(list(texts.values()))
    assert [np.frombuffer(b, "<u4").tolist() for b in got] == list(ids_of(BYTES, texts).values())


def test_packing_places_each_token_once(odd_docs, odd_texts, no_docs):
    rows = packing.pack_documents(odd_docs, WORDS).collect()
    expected = {i: [*ids, 1] for i, ids in ids_of(WORDS, odd_texts).items()}
    rebuilt, filled = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(rebuilt.setdefault(r.doc_id, [])) and r.doc_tokens == len(expected[r.doc_id])
        rebuilt[r.doc_id] += np.frombuffer(r.token_ids, "<u4").tolist()
    assert rebuilt == expected
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= packing.CAPACITY
    assert packing.pack_documents(no_docs, WORDS).count() == 0


def test_packing_wastes_less_than_one_sequence():
    lengths = np.random.default_rng(1).integers(1, 6000, 3000)
    pieces = packing.assign(lengths)
    assert len({p[3] for p in pieces}) == -(-int(lengths.sum()) // packing.CAPACITY)


def test_near_copies_share_a_class(spark, odd_docs, no_docs):
    texts = {i: prose(i) for i in range(20, 60)}
    for i in range(60, 90):  # a few words changed: most shingles stay
        words = texts[20 + i % 5].split()
        words[i % len(words)] = f"changed{i}"
        texts[i] = " ".join(words)
    texts |= {90: texts[30], 91: None, 92: "", 93: "one two"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert got == {i: 20 + i % 5 if 60 <= i < 90 else {90: 30, 92: 91}.get(i, i) for i in texts}
    odd = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(odd_docs).collect()}
    assert odd[6] == 5 and odd[2] == 1 and odd[7] == 7 and len(odd) == odd_docs.count()
    assert near_duplicates.near_duplicate_classes(no_docs).count() == 0


def test_near_copies_within_a_template_are_found(spark):
    def page(own, pair=None):  # 430 shared words; a pair shares 28 more, in one block
        both = [f"both{pair}-{i}" for i in range(28)] if pair is not None else [f"more{own}-{i}" for i in range(28)]
        return " ".join([f"template{i}" for i in range(430)] + both + [f"own{own}-{i}" for i in range(42)])

    texts = {i: page(i, i // 2) for i in range(120)} | {i: page(i) for i in range(120, 300)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert got == {i: i - i % 2 if i < 120 else i for i in texts}


@pytest.mark.parametrize("chunk_texts, most_chunks", [(1000, 16), (40, 16), (40, 2)])
def test_near_copies_that_share_little_beside_a_template(spark, monkeypatch, chunk_texts, most_chunks):
    """Made-up pages of 488 words, 432 of them a template: only six further words in common make two pages near copies."""
    monkeypatch.setattr(near_duplicates, "CHUNK_TEXTS", chunk_texts, raising=False)
    monkeypatch.setattr(near_duplicates, "MOST_CHUNKS", most_chunks, raising=False)
    template = [f"template{i}" for i in range(432)]
    texts = {i: " ".join(template + [f"both{i // 2}-{k}" for k in range(6)] + [f"own{i}-{k}" for k in range(50)]) for i in range(300)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert got == {i: i - i % 2 for i in texts}


@pytest.mark.parametrize("chunks", [1, 2])
def test_links_within_chunks_join_what_brute_force_joins(chunks):
    """Made-up shingles: texts that grow apart step by step, so that near copies form chains."""
    rng = np.random.default_rng(5)
    base = rng.integers(0, 1 << 63, 400, dtype=np.uint64)
    found = []
    for i in range(60):
        text = base[: 100 + 3 * i].copy()
        changed = rng.choice(len(text), rng.integers(0, 30), replace=False)
        text[changed] = rng.integers(0, 1 << 63, len(changed), dtype=np.uint64)
        found.append(text)
    chunk = np.arange(60) % chunks

    def classes(links):
        label = list(range(60))
        for a, b in links:
            label = [label[a] if v == label[b] else v for v in label]
        return {frozenset(i for i in range(60) if label[i] == v) for v in label}

    pairs = [(a, b) for a in range(60) for b in range(a) if chunks == 1 or chunk[a] != chunk[b]]
    links = near_duplicates.joining_links(found, chunk, np.arange(60))
    expected = classes([p for p in pairs if near_duplicates.ordered_similarity(found[p[0]], found[p[1]])])
    assert classes(links) == expected and len(links) == 60 - len(expected) and 1 < len(expected) < 60


@pytest.mark.parametrize("template", [0, 100, 250, 320])
def test_few_sketches_find_near_copies_beside_a_centre(template):
    """Made-up shingles: two texts of 400 that differ in 44 each, and a centre with ``template`` of what they share."""
    rng = np.random.default_rng(template)
    met = 0
    for _ in range(300):
        shared, a, b = np.split(rng.integers(0, 1 << 63, 444, dtype=np.uint64), [356, 400])
        others = rng.integers(0, 1 << 63, 50, dtype=np.uint64)
        assert near_duplicates.ordered_similarity(*(np.r_[shared, own] for own in (a, b))) >= 0.8
        keys = [near_duplicates.meeting_shingles(np.r_[shared, own], np.r_[shared[:template], others]) for own in (a, b)]
        assert [len(k) for k in keys] == [81, 81]
        met += bool(set(keys[0].tolist()) & set(keys[1].tolist()))
    assert met == 300


def test_near_copies_may_repeat_a_phrase_more_often(spark):
    texts = {}
    for i in range(40):
        common = " ".join(f"w{i // 2}-{k}" for k in range(200))
        texts[i] = f"{common} " + f"again{i // 2} and again it says " * (60 if i % 2 else 10)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert got == {i: i - i % 2 for i in texts}


def brute_force_kept(texts: list[bytes], length: int, keep_first: bool) -> list[bytes]:
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    before: set[bytes] = set()
    out = []
    for t in texts:
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - length + 1):
            w = t[i : i + length]
            if w in before if keep_first else seen[w] > 1:
                gone[i : i + length] = True
            before.add(w)
        out.append(np.frombuffer(t, np.uint8)[~gone].tobytes())
    return out


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize("sorted_stretches", [2, 3000])
def test_repeated_passages_against_brute_force(spark, monkeypatch, keep_first, sorted_stretches):
    passage = prose(99, 90)
    texts = [prose(i, 80) + passage[i % 7 :] + prose(i + 50, 60) for i in range(12)] + [prose(1, 40), "", prose(5, 300), prose(5, 300), "ab" * 600, None, "one phrase, " * 90 + prose(7, 60), prose(8, 20) + "one phrase, " * 70]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    monkeypatch.setattr(repeated_passages.repeated_windows, "__defaults__", (400, False, sorted_stretches))
    rows = repeated_passages.remove_repeated_passages(docs, keep_first=keep_first).orderBy("doc_id").collect()
    assert [bytes(r.kept) for r in rows] == brute_force_kept([(t or "").encode() for t in texts], 400, keep_first)


@pytest.mark.parametrize("sorted_stretches", [2, 3000])
def test_repeated_words_against_brute_force(spark, monkeypatch, sorted_stretches):
    passage = prose(99, 54).split()
    texts = [prose(i, 70).split() + passage[i % 5 :] + prose(i + 50, 60).split() for i in range(12)] + [passage[:50], list("河水流过老房子人们每天早上沿着它走" * 4), ["a"] * 130, []]
    docs = spark.createDataFrame([(i, ("" if i == 13 else " \n"[i % 2]).join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    monkeypatch.setattr(repeated_passages.repeated_windows, "__defaults__", (400, False, sorted_stretches))
    rows = repeated_passages.remove_repeated_passages(docs, 51, in_words=True).orderBy("doc_id").collect()
    before, expected = set(), []
    for t in texts:
        gone = set()
        for i in range(len(t) - 50):
            w = tuple(t[i : i + 51])
            gone |= set(range(i, i + 51)) if w in before else set()
            before.add(w)
        expected.append([w for i, w in enumerate(t) if i not in gone])
    got = [bytes(r.kept).decode() for r in rows]
    assert [list(t) if i == 13 else t.split() for i, t in enumerate(got)] == expected


def test_repeated_words_are_searched_in_the_texts_themselves(spark):
    """Each task needs one Python worker: no step before the search turns texts into hashes."""
    texts = [prose(1, 30) + " " + prose(9, 60), prose(2, 20) + "\n" + prose(9, 60)]
    rows = spark.createDataFrame([(i, t.encode()) for i, t in enumerate(texts)], "id long, data binary")
    found = repeated_passages.repeated_windows(rows, 51, in_words=True).collect()
    assert sorted((r.id, r.first + i) for r in found for i in range(r.windows)) == [(i, 30 - 10 * i + k) for i in (0, 1) for k in range(10)]


def test_cut_texts_hold_whole_characters(spark, no_docs):
    docs = spark.createDataFrame([(1, "a" + "é" * 300), (2, "b" + "é" * 300 + "c")], "doc_id long, text string")
    kept = repeated_passages.remove_repeated_passages(docs, whole_characters=True).orderBy("doc_id").collect()
    assert all(bytes(r.kept).decode() for r in kept)
    assert repeated_passages.remove_repeated_passages(no_docs).count() == 0


def test_licences_come_from_notices_or_the_nearest_folder(spark):
    files = [
        ("LICENSE", "Released under the MIT License."), ("a/x.py", "print(1)"), ("a/b/COPYING", "Licensed under CC BY-NC 4.0."),
        ("a/b/c/y.py", None), ("a/b/z.py", "# Licensed under the Apache License, Version 2.0\ncode"), ("a/b/w.py", "a schlicense of the"), (None, "x"),
    ]
    rows = spark.createDataFrame(files, "path string, text string")
    got = {r.path: (r.license, r.found_in) for r in license_scan.scan_licenses(rows).collect()}
    assert got == {
        "LICENSE": ("MIT", "LICENSE"), "a/x.py": ("MIT", "LICENSE"), "a/b/COPYING": ("CC-BY-NC-4.0", "a/b/COPYING"),
        "a/b/c/y.py": ("CC-BY-NC-4.0", "a/b/COPYING"), "a/b/z.py": ("Apache-2.0", "a/b/z.py"), "a/b/w.py": ("CC-BY-NC-4.0", "a/b/COPYING"),
    }
    assert license_scan.scan_licenses(rows.limit(0)).count() == 0


# Standard headers as they stand in source files, wrapped by comment marks; the code below them is made up.
MPL_HEADER = """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */
int main() { return the_answer_of(40, 2); }
"""
GPL_HEADER = """#!/bin/sh
# Copyright (C) 2020 A. Person
#
# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version {} of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful,
# but WITHOUT ANY WARRANTY; without even the implied warranty of
# MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
# GNU General Public License for more details.
echo "and this is the code"
"""


def test_whole_licences_and_wrapped_headers_are_recognised(spark):
    whole = {name: text for name, text in license_scan.license_templates() if len(text) > 900 and "\n" in text}
    assert {"MIT", "Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-3.0", "MPL-2.0", "BSD-3-Clause", "CC0-1.0"} <= whole.keys()
    # Holders differ from file to file, and so do line breaks.
    files = [(f"{name}/LICENSE", "Copyright 2021 The Example Authors\n" + " ".join(text.split())) for name, text in whole.items()]
    files += [("m.c", MPL_HEADER), ("g2.sh", GPL_HEADER.format(2)), ("g3.sh", GPL_HEADER.format(3)), ("prose/LICENSE", prose(5, 3000)), ("long/notes.txt", prose(6, 30_000))]
    rows = spark.createDataFrame([*files, files[0]], "path string, text string").selectExpr("*", "1 as word", "'x' as notice")
    found = license_scan.scan_licenses(rows).collect()
    got = {r.path: r.license for r in found}
    assert len(found) == len(got) == len(files)
    assert got == {f"{name}/LICENSE": name for name in whole} | {
        "m.c": "MPL-2.0", "g2.sh": "GPL-2.0", "g3.sh": "GPL-3.0", "prose/LICENSE": None, "long/notes.txt": None,
    }
