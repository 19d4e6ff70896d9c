"""Near duplicates by SimHash fingerprints and covering locality-sensitive hashing.

Fingerprints link at a Hamming distance of at most RADIUS. Bits are dealt to the non-zero
vectors of RADIUS + 1 bits, and each non-zero vector v makes a mask of the bits whose vector
has an odd inner product with v. Whatever RADIUS bits two fingerprints differ in, some v is
orthogonal to all their vectors, so the pair agrees on that mask: no linked pair is missed.

Only distinct fingerprints are compared. A bucket of more than MOST_IN_BUCKET of them is
split again by masks over the bits that its own mask leaves free, under the same guarantee,
so no bucket is ever compared as a whole when it is large, and none is cut off.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlens.llm.batches import map_texts, save
from wattlens.llm.components import connected_components

SHINGLE_WORDS = 3
RADIUS = 3
SEED = 42
BITS = 64
MOST_IN_BUCKET = 2000
#: Shingle hashes counted at once.
_BLOCK = 1 << 16


def shingles(text: str, words: int = SHINGLE_WORDS) -> list[bytes]:
    """Runs of ``words`` words of the text in lower case, repeats included; a shorter text is one run."""
    found = text.encode().lower().split()
    if len(found) <= words:
        return [b" ".join(found)] if found else []
    return list(map(b" ".join, zip(*(found[i:] for i in range(words)))))


def fingerprint(text: str, words: int = SHINGLE_WORDS) -> int:
    """Bit i is set if it is set in over half the shingles' hashes; zero for a text without words."""
    hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles(text, words)], dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), _BLOCK):
        block = hashes[start : start + _BLOCK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def covering_masks(free: int = (1 << BITS) - 1, radius: int = RADIUS) -> list[int]:
    """Masks within the bits of ``free``; any ``radius`` of these bits lie outside some mask."""
    places = [i for i in range(BITS) if free >> i & 1]
    vectors = {place: 1 + n % (2 ** (radius + 1) - 1) for n, place in enumerate(places)}
    return [sum(1 << place for place, u in vectors.items() if (u & v).bit_count() % 2) for v in range(1, 2 ** (radius + 1))]


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    def work(ids, texts):
        return {"doc_id": ids, "fingerprint": np.array([fingerprint(t, words) for t in texts], dtype=np.uint64).view(np.int64).tolist()}

    return map_texts(docs, work, "doc_id long, fingerprint long")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per row of ``docs``: doc_id, fingerprint (hexadecimal) and component_id.

    component_id is the smallest doc_id reachable over links, the row's own included. A null
    text counts as empty; texts without words share the fingerprint zero.
    """
    prints = save(fingerprints(docs, words), "fingerprints")
    distinct = save(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = connected_components(bucket_links(distinct.select("fingerprint")))
    rooted = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left")
    labelled = save(rooted.select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")), "labelled-fingerprints")
    least = labelled.groupBy("root").agg(F.min("first_id").alias("component_id"))
    by_print = save(labelled.join(least, "root").select("fingerprint", "component_id"), "components")
    return prints.join(by_print, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The first document of every group, with all its columns."""
    dropped = near_duplicates(docs).filter("doc_id != component_id").select(F.col("doc_id").alias("dropped_id"))
    return docs.join(dropped, docs["doc_id"] == dropped["dropped_id"], "left_anti")


def bucket_links(distinct: DataFrame, most: int = MOST_IN_BUCKET) -> DataFrame:
    """Links (a, b) that join exactly the fingerprints which pairs within the radius join."""
    everything = (1 << BITS) - 1
    masks = covering_masks(everything)
    level = _agreed(distinct.select("fingerprint", F.explode(F.array(*(F.lit(_signed(m)).cast("long") for m in masks))).alias("mask")))
    links = None
    while True:
        sizes = save(level.groupBy("mask", "agreed").count().filter("count > 1"), "buckets")
        shared = level.join(sizes, ["mask", "agreed"])
        small = shared.filter(F.col("count") <= most).groupBy("mask", "agreed").agg(F.collect_list("fingerprint").alias("members"))
        found = small.select("members").mapInPandas(_links_within, "a long, b long")
        links = found if links is None else links.union(found)
        if sizes.filter(F.col("count") > most).isEmpty():
            return links
        finer = {mask: [mask | m for m in covering_masks(everything & ~mask)] for mask in masks}
        masks = list({m for found_masks in finer.values() for m in found_masks})
        heavy = shared.filter(F.col("count") > most).select("fingerprint", "mask")
        level = save(_spread(heavy, finer).distinct(), "split-buckets")


def _spread(rows: DataFrame, finer: dict[int, list[int]]) -> DataFrame:
    """Give every fingerprint a row for each finer mask of the bucket that it is in."""
    pairs = [(_signed(mask), _signed(m)) for mask, found in finer.items() for m in found]
    table = rows.sparkSession.createDataFrame(pairs, "mask long, finer long")
    return _agreed(rows.join(F.broadcast(table), "mask").select("fingerprint", F.col("finer").alias("mask")))


def _agreed(rows: DataFrame) -> DataFrame:
    """Add the bits under the mask: what the members of one bucket have in common."""
    return rows.withColumn("agreed", F.col("fingerprint").bitwiseAND(F.col("mask")))


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _links_within(frames):
    for frame in frames:
        pairs = [pair for members in frame["members"] for pair in _spanning_links(np.unique(np.asarray(members, dtype=np.int64)))]
        yield pd.DataFrame(pairs, columns=["a", "b"], dtype=np.int64)


def _spanning_links(members: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect the members as all pairs within the radius would: a search from each unreached one."""
    links, left = [], members
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = np.bitwise_count((left ^ at).view(np.uint64)) <= RADIUS
            links += [(int(at), int(other)) for other in left[near]]
            reached += left[near].tolist()
            left = left[~near]
    return links
