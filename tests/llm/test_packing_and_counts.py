"""Token counts against the tokenizers library, and packing: every id in place, few sequences."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from wattlens.llm import packing, token_counts
from wattlens.llm.byte_bpe import PrefixCounter, read_vocabulary, vocabulary_path

TEXTS = [
    None, "", " ", "  ", "a  b", "x\n y", "x \ny", "they'll've said'll", "a<|endoftext|> b", "tab\t\tend \n ",
    "é日本 \N{GRINNING FACE}\xa0²!", "word " * 3000, "\n" * 50, "x" * 3000, "the cat sat", "the cat sat",
]

SHORT = [t for t in TEXTS if len(t or "") < 60]


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(vocabulary_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_counts_equal_the_library(documents, library):
    for r in token_counts.token_counts(documents(TEXTS)).collect():
        text = TEXTS[r.doc_id] or ""
        n = len(library(text))
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), n, n > 512)
        assert n > 512 or r.n_chars_within == len(text)
    for limit in (0, 1, 3):
        for r in token_counts.token_counts(documents(SHORT), limit=limit).collect():
            text = SHORT[r.doc_id] or ""
            assert r.n_chars_within == max(i for i in range(len(text) + 1) if len(library(text[:i])) <= limit), (text, limit)


def test_every_prefix_is_counted_exactly(documents, library):
    counts = token_counts.prefix_counts(documents(SHORT))
    for r in counts.collect():
        text = SHORT[r.doc_id] or ""
        assert r.prefix_counts == [len(library(text[:i])) for i in range(len(text) + 1)]
    column = counts["prefix_counts"]
    for r in counts.select("*", token_counts.tokens_of_prefix(column, 5).alias("of_five"), token_counts.longest_prefix_within(column, 3).alias("fits")).collect():
        assert r.of_five == r.prefix_counts[:6][-1]
        assert r.fits == max(i for i, n in enumerate(r.prefix_counts) if n <= 3)


def test_packed_sequences_hold_all_ids_without_gaps(documents, library):
    rows = packing.pack(documents(TEXTS)).collect()
    sequences, starts = {}, {}
    for r in rows:
        ids = [*library(TEXTS[r.doc_id]), 2][r.start : r.start + r.length]
        assert r.ids_crc32 == zlib.crc32(np.array(ids, dtype="<u4").tobytes())
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        starts.setdefault(r.doc_id, []).append((r.piece, r.start, r.length))
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 1024
    for doc_id, pieces in starts.items():
        pieces.sort()
        assert [p for p, _, _ in pieces] == list(range(len(pieces)))
        assert sum(n for _, _, n in pieces) == len(library(TEXTS[doc_id])) + 1
        assert all(n == 1024 for _, _, n in pieces[1:])
    assert len(sequences) == -(-sum(r.length for r in rows) // 1024)
    assert packing.pack(documents([])).count() == 0


def fewest(lengths, capacity):
    """The least number of sequences, by trying every way."""
    best = len(lengths)

    def put(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(lengths):
            best = len(rooms)
            return
        for k, room in enumerate(rooms):
            if room >= lengths[i] and room not in rooms[:k]:
                put(i + 1, rooms[:k] + [room - lengths[i]] + rooms[k + 1 :])
        put(i + 1, rooms + [capacity - lengths[i]])

    put(0, [])
    return best


def test_plans_are_complete_and_reductions_lose_nothing():
    rng = random.Random(5)
    for _ in range(150):
        lengths = sorted((rng.randint(1, 20) for _ in range(rng.randint(1, 9))), reverse=True)
        counts = {n: lengths.count(n) for n in set(lengths)}
        plan = packing.plan_sequences(counts, 20)
        assert sorted((n for s, times in plan for _ in range(times) for n in s), reverse=True) == lengths
        assert all(sum(s) <= 20 for s, _ in plan)
        left = packing.Counter(counts)
        fixed = packing._fix_dominating(left, 20)
        assert sum(t for _, t in fixed) + fewest(sorted(left.elements(), reverse=True), 20) == fewest(lengths, 20)


def test_counting_also_says_where_to_cut(library):
    counter = PrefixCounter(*read_vocabulary(vocabulary_path()))
    # Made-up texts with words, odd spaces and a special string.
    for text in ("", " one, two  three\n four's ", "plain words that recur, words that recur", "a <|endoftext|> b"):
        tokens = [len(library(text[:i])) for i in range(len(text) + 1)]
        for budget in range(tokens[-1] + 2):
            assert counter.count_and_cut(text, budget) == (tokens[-1], max(i for i, n in enumerate(tokens) if n <= budget))
