"""Exact token counts of documents and of all their prefixes.

Counts come from dynamic programming over prefixes (``byte_bpe.PrefixCounter``) and equal
those of the tokenizer itself. With the stored counts of every prefix, questions of length
and budget are array lookups: nothing is encoded again.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlens.llm.batches import map_texts
from wattlens.llm.byte_bpe import PrefixCounter, read_vocabulary, vocabulary_path

LIMIT = 512


@cache
def _counter(shared) -> PrefixCounter:
    """One counter for each broadcast vocabulary and Python worker, so that recurring words stay known."""
    return PrefixCounter(*shared.value)


def token_counts(docs: DataFrame, vocabulary: str | None = None, limit: int = LIMIT) -> DataFrame:
    """Per row: doc_id, n_bytes, n_tokens, over_limit and n_chars_within, the longest prefix of at most ``limit`` tokens.

    A null text counts as empty, with no token. Texts are not encoded again to be cut: prefixes are looked up in the
    counts that their words' prefixes left behind.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary or vocabulary_path()))

    def work(ids, texts):
        counter = _counter(shared)
        found = [counter.count_and_cut(t, limit) for t in texts]
        return {
            "doc_id": ids,
            "n_bytes": [len(t.encode()) for t in texts],
            "n_tokens": [n for n, _ in found],
            "over_limit": [n > limit for n, _ in found],
            "n_chars_within": [end for _, end in found],
        }

    return map_texts(docs, work, "doc_id long, n_bytes long, n_tokens long, over_limit boolean, n_chars_within long")


def prefix_counts(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Per row: doc_id and prefix_counts, whose element i is the token count of the first i characters."""
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary or vocabulary_path()))

    def work(ids, texts):
        return {"doc_id": ids, "prefix_counts": [_counter(shared).prefix_counts(t) for t in texts]}

    return map_texts(docs, work, "doc_id long, prefix_counts array<int>")


def tokens_of_prefix(counts: Column, n_chars: Column | int) -> Column:
    """Tokens of the first ``n_chars`` characters; of the whole text if it is shorter."""
    return F.get(counts, F.least(F.lit(n_chars), F.size(counts) - 1))


def longest_prefix_within(counts: Column, budget: int) -> Column:
    """Characters of the longest prefix of at most ``budget`` tokens."""
    return F.array_max(F.transform(counts, lambda n, i: F.when(n <= budget, i)))
