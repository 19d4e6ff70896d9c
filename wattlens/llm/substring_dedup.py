"""Passages that repeat across documents, by content-defined chunking.

Texts are cut where the rolling hash of a few bytes is the least among its neighbours, so a
repeated passage is cut at equal places wherever it stands, and no stretch stays without a cut.
From every cut a run of chunks reaches over the least length that counts as a repeat. Runs are
compared by digests of 128 bits: what is reported as repeated stands in another document as it is, and no
shared passage of ``least_bytes + 2 * (SPREAD - 1)`` bytes is missed.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlens.llm.batches import map_texts, save
from wattlens.llm.chunking import REACH, gear_hashes

#: Neighbouring hashes of which the least makes a cut; chunks are about half as long, in bytes.
SPREAD = 40
#: Bytes from which a repeated passage is reported; shared phrases are shorter.
LEAST_BYTES = 150
DIGEST = ["digest", "digest2"]


def run_bounds(data: bytes, least_bytes: int = LEAST_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """Where the runs of a text start and end; a text shorter than ``least_bytes`` has none.

    A run starts with the bytes hashed at a cut, or with the text, and ends with those of the
    first cut that makes it long enough, or with the text.
    """
    if len(data) < least_bytes:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    hashes = gear_hashes(np.frombuffer(data, dtype=np.uint8))[REACH - 1 :].astype(np.int64)
    # Places break ties, so that the first of equal hashes is the least.
    least, reach = hashes << 31 | np.arange(len(hashes)), 1
    while reach < SPREAD and len(least) > 1:
        step = min(reach, SPREAD - reach, len(least) - 1)
        least, reach = np.minimum(least[:-step], least[step:]), reach + step
    cuts = least & 0x7FFFFFFF
    cuts = cuts[np.append(True, cuts[1:] != cuts[:-1])]
    starts = np.append(0, cuts[cuts > 0])
    starts = starts[starts + least_bytes <= len(data)]
    stops = np.append(cuts[cuts + REACH < len(data)] + REACH, len(data))
    ends = stops[np.searchsorted(stops, starts + least_bytes)]
    if ends[-1] < len(data):
        starts, ends = np.append(starts, starts[-1]), np.append(ends, len(data))
    return starts, ends


def chunk_runs(docs: DataFrame, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """Per run of neighbouring chunks: doc_id, both halves of its digest, start and end (in bytes of UTF-8)."""

    def work(ids, texts):
        digests, bounds = [], []
        for data in map(str.encode, texts):
            starts, ends = run_bounds(data, least_bytes)
            bounds.append((starts, ends))
            digests += [xxhash.xxh3_128_digest(data[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
        halves = np.frombuffer(b"".join(digests), dtype=np.int64).reshape(-1, 2)
        return {
            "doc_id": ids.take(np.repeat(np.arange(len(texts)), [len(starts) for starts, _ in bounds])),
            "digest": halves[:, 0],
            "digest2": halves[:, 1],
            "start": np.concatenate([np.empty(0, np.int64), *(starts for starts, _ in bounds)]),
            "end": np.concatenate([np.empty(0, np.int64), *(ends for _, ends in bounds)]),
        }

    return map_texts(docs, work, "doc_id long, digest long, digest2 long, start int, end int")


def parts_by_first(starts: np.ndarray, ends: np.ndarray, firsts: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and first_id of the parts that runs cover; each byte has the smallest first_id of its runs."""
    points = np.unique(np.concatenate([starts, ends]))
    least = np.zeros(len(points), dtype=np.int64)
    covered = np.zeros(len(points), dtype=bool)
    order = np.argsort(-firsts, kind="stable")
    for a, b, first in zip(np.searchsorted(points, starts[order]).tolist(), np.searchsorted(points, ends[order]).tolist(), firsts[order].tolist()):
        least[a:b] = first
        covered[a:b] = True
    new = np.flatnonzero(np.append(True, (least[1:] != least[:-1]) | (covered[1:] != covered[:-1])))
    # The last point is never covered, so every covered part has a next one.
    return [(int(points[a]), int(points[b] - points[a]), int(least[a])) for a, b in zip(new[:-1], new[1:]) if covered[a]]


def repeated_passages(docs: DataFrame, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """Per part of a repeated passage: doc_id, start, length (in bytes), first_id and kept.

    A passage is split wherever the smallest doc_id that has its text changes, so parts can be
    shorter than ``least_bytes``. The text is kept in that document, first_id, and whatever is not
    kept in one document is kept in another. Documents without such passages, null and empty texts
    have no row. Repeats within one document and repeated rows of one doc_id do not count as other
    documents.
    """
    runs = chunk_runs(docs, least_bytes)
    seen = runs.groupBy(*DIGEST).agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    # Written, so that the join can split a digest that very many documents share over tasks.
    shared = save(seen.filter("first_id != last_id").select(*DIGEST, "first_id"), "shared-chunks")
    place = F.struct("start", "end", "first_id")
    found = runs.join(shared, DIGEST).groupBy("doc_id").agg(F.collect_list(place).alias("runs"))

    def split(batches):
        import pyarrow as pa

        for batch in batches:
            runs, out = batch.column(1), []
            for doc_id, places in zip(batch.column(0).to_pylist(), runs):
                starts, ends, firsts = (places.values.field(i).to_numpy().astype(np.int64) for i in range(3))
                out += [(doc_id, *part) for part in parts_by_first(starts, ends, firsts)]
            columns = zip(*out) if out else [[]] * 4
            kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["doc_id", "start", "length", "first_id"])

    parts = found.mapInArrow(split, "doc_id long, start int, length int, first_id long")
    return parts.select("*", (F.col("doc_id") == F.col("first_id")).alias("kept"))
