"""Periodic runs against trying every period at every place of made-up texts."""

from __future__ import annotations

import hashlib
import random

from wattlens.llm import periodic_runs as pr


def every_run(words):
    runs = {}
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - at
            if end > at and length >= max(24, 3 * period):
                runs.setdefault((at, length), period)
            at = end + 1
    return sorted((start, length, period) for (start, length), period in runs.items())


def made_up_text(draw):
    words, letters = [], draw.choice([1, 2, 3, 5, 40])
    for _ in range(draw.randint(0, 9)):
        phrase = [b"%d" % draw.randrange(letters) for _ in range(draw.randint(1, 14))]
        words += (phrase * draw.randint(1, 20))[: draw.randint(1, 90)]
    return words


def test_runs_of_random_texts():
    draw, found = random.Random(5), 0
    for _ in range(1500):
        words = made_up_text(draw)
        assert pr.runs_of(words) == every_run(words), words
        found += len(every_run(words))
    assert found > 1000


def test_last_ends_are_those_of_every_suffix():
    draw = random.Random(6)
    for _ in range(60):
        text, automaton = "".join(draw.choice("ab") for _ in range(60)), pr.LastEnds()
        for at, letter in enumerate(text):
            expected = {}
            for length in range(1, at + 1):
                start = text.rfind(text[at + 1 - length : at + 1], 0, at)
                if start >= 0:
                    expected[start + length - 1] = length
            assert {end: length for end, length in automaton.append(letter, at) if length} == expected


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_periodic_runs(documents):
    plain = " ".join(map(str, range(500)))
    texts = ["go on " * 15 + "\n" + "a\tb  c " * 9, "x " * 24, "x " * 23, plain, None, "", " \n\x0b", "é\xa0 " * 40, "v w " * 60_000 + plain]
    rows = list(enumerate(texts)) + [(1, "x " * 24), (None, "y " * 30)]
    docs = documents(rows).selectExpr("*", "1 AS start", "2 AS length", "3 AS n_runs")
    found = sorted((tuple(row) for row in pr.periodic_runs(docs).collect()), key=lambda row: (row[0] is None, row[0]))
    none = (0, None, None, None, None, sha(""))
    assert found == [
        (0, 2, 0, 30, 2, 15000, sha("0,30,2\n30,27,3\n"), sha("go on a b c")),
        (1, 1, 0, 24, 1, 24000, sha("0,24,1\n"), sha("x")),
        (1, 1, 0, 24, 1, 24000, sha("0,24,1\n"), sha("x")),
        (2, *none, sha("x " * 22 + "x")),
        (3, *none, sha(plain)),
        (4, *none, sha("")),
        (5, *none, sha("")),
        (6, *none, sha("")),
        (7, 1, 0, 40, 1, 40000, sha("0,40,1\n"), sha("é\xa0")),
        (8, 1, 0, 120_000, 2, 60_000_000, sha("0,120000,2\n"), sha("v w " + plain)),
        (None, 1, 0, 30, 1, 30000, sha("0,30,1\n"), sha("y")),
    ]
    assert pr.periodic_runs(docs.limit(0)).collect() == []


def test_ties_go_to_the_earliest_run(documents):
    row = pr.periodic_runs(documents(["a b " * 15 + "c d " * 15])).first()
    assert (row["n_runs"], row["start"], row["length"], row["period"]) == (2, 0, 30, 2)
