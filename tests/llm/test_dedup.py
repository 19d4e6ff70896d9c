"""Exact and near duplicates against brute force over small made-up texts."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash

from wattlens.llm import exact_dedup, simhash_dedup
from wattlens.llm.components import connected_components

LONG = " ".join(f"word{i * 7919 % 1000}" for i in range(4000))
TEXTS = ["a  b", "a\tb", "a b ", None, "", LONG, LONG.replace(" ", "\n"), LONG + "x", "x" + LONG, " ", "a b", "a\xa0b", LONG]


def by_text(texts):
    groups = {}
    for i, text in texts:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    return {i: (min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids}


@pytest.mark.parametrize("size", [16, 1])
def test_exact_duplicates(documents, size):
    rows = exact_dedup.exact_duplicates(documents(TEXTS[:5] if size == 1 else TEXTS), identifier_bytes=size).collect()
    expected = by_text(enumerate(TEXTS[:5] if size == 1 else TEXTS))
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in rows} == expected


def test_exact_duplicates_are_dropped(documents):
    docs = documents(TEXTS)
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, v in by_text(enumerate(TEXTS)).items() if v[2]}
    assert exact_dedup.drop_exact_duplicates(documents([])).count() == 0


def brute_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots(n, linked):
    found = list(range(n))
    for _ in range(n):
        found = [min([found[i]] + [found[j] for j in range(n) if linked(i, j)]) for i in range(n)]
    return found


def test_near_duplicates_match_all_pairs(documents):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(500)]
    texts = [None, "", " ", "One", "one", "É one", "two words"]
    for _ in range(8):
        text = [rng.choice(words) for _ in range(300)]
        for _ in range(6):
            texts.append(" ".join(text))
            text[rng.randrange(300)] = rng.choice(words)
    prints = [brute_fingerprint(t) for t in texts]
    expected = roots(len(texts), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 3)
    rows = {r.doc_id: r for r in simhash_dedup.near_duplicates(documents(texts)).collect()}
    assert [rows[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [rows[i].component_id for i in range(len(texts))] == expected
    assert len(set(expected)) < len(set(prints))


def test_masks_cover_every_pair_within_the_radius():
    rng = random.Random(4)
    for free in ((1 << 64) - 1, 0x0F0F_00FF_1234_0000):
        places = [i for i in range(64) if free >> i & 1]
        masks = simhash_dedup.covering_masks(free)
        for _ in range(2000):
            flips = sum(1 << i for i in rng.sample(places, 3))
            assert any(not flips & m for m in masks)


def test_large_buckets_are_split_without_losing_links(spark):
    rng = np.random.default_rng(1)
    prints = sorted({int(np.bitwise_xor.reduce([1 << int(b) for b in rng.integers(0, 62, 4)])) for _ in range(150)})
    df = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    found = {r.node: r.root for r in connected_components(simhash_dedup.bucket_links(df, most=5)).collect()}
    expected = roots(len(prints), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 3)
    assert [found.get(p, p) for p in prints] == [prints[i] for i in expected]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(0, 40)] + [(100, 100), (60, 50)], "a long, b long")
    assert {r.node: r.root for r in connected_components(links).collect()} == {i: 0 for i in range(1, 41)} | {60: 50}
