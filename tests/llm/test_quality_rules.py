"""The quality rules against plain Python over small made-up texts."""

from __future__ import annotations

import random
import re

import pytest

from wattlens.llm import quality_rules

PROSE = "the quick brown fox jumps over a lazy dog while seven wise owls watch from their tall dark trees tonight "


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed)


TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    PROSE,
    PROSE * 2,
    "a " * 40,
    "x\nx\n x\n\n\n",
    PROSE + "<b>#1</b> \N{GRINNING FACE} é è\x0bz " + PROSE,
    " ".join(str(i) for i in range(400)) + " " + " ".join(str(i) for i in range(30, 47)),
    PROSE * 300,
]


@pytest.fixture(scope="module")
def no_trusted(spark):
    return spark.createDataFrame([], "trusted_id long")


def test_statistics_match_plain_python(documents, no_trusted):
    rows = {r.doc_id: r for r in quality_rules.judge_quality(documents(TEXTS), no_trusted).collect()}
    assert len(rows) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == expected(text), i
        assert r.score == 0 and r.kept == (not r.base_failed)


def test_text_unlike_the_trusted_documents_is_rejected(spark, documents):
    good = [PROSE + f"chapter {i}" for i in range(40)]
    junk = [" ".join(f"{w.upper()}&&&" for w in PROSE.split()) + f" {i}" for i in range(10)]
    labels = spark.createDataFrame([(i, 1, 0) for i in range(20)] + [(45, 0, 0), (None, 1, 0), (39, 1, 1)], "doc_id long, quality int, toxic int")
    trusted = quality_rules.trusted_documents(labels)
    assert trusted.count() == 20
    docs = documents(good + junk)
    kept = {r.doc_id for r in quality_rules.judge_quality(docs, trusted).filter("kept").collect()}
    assert kept == set(range(40))
    assert {r.doc_id for r in quality_rules.keep_good(docs, trusted).collect()} == kept
    assert quality_rules.keep_good(docs, trusted).columns == docs.columns


def test_ordinary_words_in_no_ordinary_order_are_rejected(spark, documents):
    """The stuttered texts are made up for the test."""
    rng = random.Random(1)
    words = [f"word{i}" for i in range(60)]
    good = [" ".join(w for _ in range(50) for w in rng.sample(words, 40)) for _ in range(320)]
    stuttered = [" ".join(w for w in rng.sample(words, 30) for _ in range(6)) for _ in range(5)]
    trusted = spark.range(300).withColumnRenamed("id", "trusted_id")
    rows = quality_rules.judge_quality(documents(good + stuttered), trusted).collect()
    assert not any(r.base_failed for r in rows) and all(r.score > -0.3 for r in rows)
    assert {r.doc_id for r in rows if r.kept} == set(range(320))


def test_no_documents(documents, no_trusted):
    assert quality_rules.judge_quality(documents([]), no_trusted).count() == 0
    assert quality_rules.keep_good(documents([]), no_trusted).count() == 0
