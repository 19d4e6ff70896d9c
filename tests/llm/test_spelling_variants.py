"""Spelling variants against comparing every pair of made-up words."""

from __future__ import annotations

import random

import pytest

from wattlens.llm import spelling_variants as sv


def distance_one(one, two):
    if len(one) == len(two):
        return sum(a != b for a, b in zip(one, two)) == 1
    short, long = sorted((one, two), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def made_up_words(seed, size):
    """Words of few letters, with shared beginnings, so that many are near each other."""
    draw = random.Random(seed)
    words = {"".join(draw.choice("abcé") for _ in range(draw.randint(1, 7))) for _ in range(size)}
    words |= {"prefix" + word for word in list(words)[: size // 2]} | {"x" * n for n in (40, 41, 5000, 5001)}
    return {word: draw.choice([1, 2, 5, 5, 30, 200, 1000]) for word in words}


@pytest.mark.parametrize("most_in_part", [1024, 7])
def test_near_words(spark, most_in_part):
    words = made_up_words(3, 250)
    found = sv.near_words(spark.createDataFrame(list(words.items()), "word string, n long"), most_in_part).collect()
    expected = {(one, two, words[two]) for one in words for two in words if distance_one(one, two)}
    assert len(found) == len(expected) > 500
    assert set(map(tuple, found)) == expected


def test_one_edit():
    words = list(made_up_words(4, 80))
    assert all(sv.one_edit(one, two) == distance_one(one, two) for one in words for two in words)


def test_forms_and_roots(spark, documents):
    texts = [
        "Colour " * 50 + "colours " * 10 + "coolours " * 2,
        "COLOURS colour, 2colour3 " * 5 + "collour " * 5,
        "ÉCLAIRS éclairs " * 3 + "naïve×ly " * 2,
        "short words stay out " * 9,
        None,
        "",
    ]
    found = {row["word"]: tuple(row)[1:] for row in sv.spelling_variants(documents(texts), least_count=2, ratio=3).collect()}
    assert found == {
        "colour": (None, "colour", 60, 2, None),
        "colours": ("colour", "colour", 15, 2, 60),
        "coolours": ("colours", "colour", 2, 1, 15),
        "collour": ("colour", "colour", 5, 1, 60),
        "Éclairs": (None, "Éclairs", 3, 1, None),
        "éclairs": (None, "éclairs", 3, 1, None),
        "naïve×ly": (None, "naïve×ly", 2, 0, None),
    }


def test_ties_repeated_rows_and_odd_tables(spark, documents):
    rows = [(1, "abcdefx " * 9 + "abcdefy " * 9 + "abcdef "), (1, "abcdefx abcdefy"), (None, "abcdef")]
    docs = documents(rows).selectExpr("*", "'clash' AS word", "1 AS n", "'clash' AS form")
    found = {row["word"]: (row["form"], row["n_near"]) for row in sv.spelling_variants(docs, least_count=1).collect()}
    assert found == {"abcdefx": (None, 2), "abcdefy": (None, 2), "abcdef": ("abcdefx", 2)}
    assert sv.spelling_variants(documents([]).limit(0)).collect() == []
    assert sv.spelling_variants(documents([None, "", "12 34"])).collect() == []


def test_last_forms_of_a_long_chain(spark):
    chain = [(str(i), str(i + 1)) for i in range(21)] + [("a", "b")]
    found = {row["word"]: row["root"] for row in sv.last_forms(spark.createDataFrame(chain, "word string, form string")).collect()}
    assert found == {str(i): "21" for i in range(21)} | {"a": "b"}
