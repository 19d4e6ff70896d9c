"""The mix of sources against seat by seat apportionment and plain sums."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from wattlens.llm import source_mixing as sm

COLUMNS = "doc_id long, text string, source string, size string, target long, shard string"


@pytest.fixture(scope="module")
def mixable(spark):
    """Make documents of the given (doc_id, number of words, source), with columns whose names clash."""

    def make(rows):
        return spark.createDataFrame([(i, n if n is None else " w" * n, s, "clash", 0, "clash") for i, n, s in rows], COLUMNS)

    return make


def targets(sizes, weights=(5, 2, 1), most=3):
    """Share by weight; whoever is above the limit gets the limit and the rest is shared again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full, left = set(), sum(sizes.values())
    while True:
        open_weight = sum(weight[s] for s in order if s not in full)
        share = {s: left * weight[s] / open_weight for s in order if s not in full}
        above = {s for s in share if share[s] > most * sizes[s]}
        if not above:
            return share | {s: most * sizes[s] for s in full}
        full |= above
        left -= sum(most * sizes[s] for s in above)


@pytest.mark.parametrize("documents_in_shard", [5_000, 6])
def test_mix(mixable, documents_in_shard):
    draw = random.Random(8)
    names = ["b", "a", "é", "Z", "", None, "small", "tiny"]
    rows = [(i, draw.choice([0, 1, 3, 50, 400, None]), draw.choice(names[:6])) for i in range(300)]
    rows += [(400 + i, 30, "small") for i in range(5)] + [(500, 900, "tiny"), (500, 900, "tiny"), (None, 40, "a")]
    docs = mixable(rows)
    found = sm.mix_sources(docs, documents_in_shard=documents_in_shard).collect()
    assert sorted((r["doc_id"] or -1, r["size"], r["source"] or "-") for r in found) == sorted((i or -1, n or 0, s or "-") for i, n, s in rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for row in found:
        sizes[row["source"]] += row["size"]
        taken[row["source"]] += row["taken"]
        assert 0 <= row["taken"] <= 3 * row["size"]
    wanted = targets(sizes)
    for row in found:
        assert row["source_size"] == sizes[row["source"]]
        assert row["target"] == pytest.approx(wanted[row["source"]])
    shards = {s: len({r["shard"] for r in found if r["source"] == s}) for s in sizes}
    for source in sizes:
        # Rounding to blocks, and in small shards what a quota has above three times the shard.
        assert abs(taken[source] - wanted[source]) <= 64 * (1 + shards[source] / 2)
    again = sm.mix_sources(docs.repartition(5, F.rand(1)), documents_in_shard=documents_in_shard).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))


def test_blocks_go_to_the_highest_quotients(spark):
    draw = random.Random(9)
    wanted = {f"s{i:02}": draw.choice([0.0, 3.0, 40.0, 200.0, 7_000.0, 90_000.0]) + draw.random() for i in range(40)}
    won = dict.fromkeys(wanted, 0)
    for _ in range(round(sum(wanted.values()) / 10)):
        won[max(wanted, key=lambda s: wanted[s] / (2 * won[s] + 1))] += 1
    sources = spark.createDataFrame(list(wanted.items()), "source string, target double")
    assert {row["source"]: row["blocks"] for row in sm._apportion(sources, 10).collect()} == won


def test_odd_tables(mixable):
    assert sm.mix_sources(mixable([]).limit(0)).collect() == []
    empty = sm.mix_sources(mixable([(1, None, None), (2, 0, "a")])).collect()
    assert {(r["doc_id"], r["size"], r["source_size"], r["target"], r["taken"]) for r in empty} == {(1, 0, 0, 0.0, 0), (2, 0, 0, 0.0, 0)}
    one = sm.mix_sources(mixable([(1, 1000, "a")])).first()
    assert (one["target"], one["taken"]) == (1000.0, 1024)


def test_numbered(spark):
    rows = spark.range(1000).withColumn("key", F.xxhash64("id"))
    found = sm.numbered(rows, F.col("key")).orderBy("key").collect()
    assert [row["number"] for row in found] == list(range(1, 1001))
