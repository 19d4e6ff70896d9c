"""Pack tokenised documents into as few training sequences as possible.

Only documents longer than a sequence are cut. How many pieces there are of each length is
all that packing needs to know, so the plan is made from one count per length, however many
documents there are; Spark then places the pieces by their rank among those of their length.

The plan first applies Martello and Toth's dominance reduction: sets of pieces that are
provably at least as good as any other way to use their longest piece are fixed for good.
What remains is packed best fit, longest first.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left
from collections import Counter
from functools import cache

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattlens.llm.batches import map_texts, save
from wattlens.llm.byte_bpe import encode, encoding, read_vocabulary, vocabulary_path

CAPACITY = 1024
END_ID = 2
#: Parts that the pieces of one length are ranked in, so that no task ranks a common length alone.
RANK_PARTS = 256


@cache
def _encoder(shared):
    """One encoder for each broadcast vocabulary and Python worker."""
    return encoding(*shared.value)


def token_pieces(docs: DataFrame, vocabulary: str | None = None, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Per piece of a document: doc_id, piece, start, length, ids_crc32 and the ids themselves.

    Every document ends in ``end_id``; a null text is that id alone. The first piece of a long
    document takes what full pieces leave over.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary or vocabulary_path()))

    def work(ids, texts):
        encoder, out = _encoder(shared), {name: [] for name in ("doc_id", "piece", "start", "length", "ids_crc32", "ids")}
        for doc_id, text in zip(ids.to_pylist(), texts):
            tokens = np.array([*encode(encoder, text), end_id], dtype="<u4")
            first = len(tokens) % capacity or capacity
            for piece, end in enumerate(range(first, len(tokens) + 1, capacity)):
                part = tokens[max(0, end - capacity) if piece else 0 : end]
                for name, value in zip(out, (doc_id, piece, end - len(part), len(part), zlib.crc32(part.tobytes()), part.view("<i4"))):
                    out[name].append(value)
        return out

    return map_texts(docs, work, "doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>")


def pack(docs: DataFrame, vocabulary: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece with its sequence_id and the offset there; see ``token_pieces``."""
    pieces = save(token_pieces(docs, vocabulary, capacity).drop("ids"), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    return place(pieces, plan_sequences(counts, capacity))


def place(pieces: DataFrame, plan: list[tuple[tuple[int, ...], int]]) -> DataFrame:
    """Give every piece its place in the plan by its rank among the pieces of its length."""
    used, slots, sequences = Counter(), [], 0
    for lengths, times in plan:
        offset = 0
        for length in lengths:
            slots.append((length, used[length], used[length] + times, sequences - used[length], offset))
            used[length] += times
            offset += length
        sequences += times
    table = pieces.sparkSession.createDataFrame(slots, "slot_length long, from_rank long, to_rank long, shift long, offset long")
    ranked = _ranked(pieces)
    here = (ranked["length"] == table["slot_length"]) & (ranked["rank"] >= table["from_rank"]) & (ranked["rank"] < table["to_rank"])
    # The plan has a few rows per length, and lengths are bounded by the capacity.
    placed = ranked.join(F.broadcast(table), here)
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("rank") + F.col("shift")).alias("sequence_id"), "offset")


def _ranked(pieces: DataFrame) -> DataFrame:
    """Number the pieces of each length from zero, in parts that follow one another."""
    parted = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_PARTS)))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = parted.groupBy("length", "part").count()
    begins = sizes.select("length", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("begin"))
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece")) - 1
    return parted.withColumn("within", within).join(begins, ["length", "part"]).withColumn("rank", F.col("begin") + F.col("within"))


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[tuple[int, ...], int]]:
    """Sequences as the lengths in them and how often such a sequence occurs; uses all pieces."""
    left = Counter({length: n for length, n in counts.items() if n})
    fixed = _fix_dominating(left, capacity)
    return fixed + _best_fit(left, capacity)


def _fix_dominating(left: Counter, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Take out of ``left`` all sets that dominate every other set with the same longest piece."""
    fixed, changed = [], True
    while changed:
        changed = False
        for longest in sorted(left, reverse=True):
            while left[longest] and (found := _dominating(left, longest, capacity)):
                need = Counter(found)
                times = min(left[length] // n for length, n in need.items())
                fixed.append((found, times))
                for length, n in need.items():
                    left[length] -= n * times
                changed = True
            left += Counter()
    return fixed


def _dominating(left: Counter, longest: int, capacity: int) -> tuple[int, ...] | None:
    """A set with ``longest`` that is at least as good as any other one, if that can be told.

    One set dominates another if the other's pieces, put together in some way, fit into the
    places of its own pieces.
    """
    room = capacity - longest
    rest = left - Counter([longest])
    sizes = sorted(length for length in rest if length <= room)
    if not sizes:
        return (longest,)
    partner = sizes[-1]
    smallest = [length for length in sizes[:2] for _ in range(min(2, rest[length]))][:2]
    if partner == room or len(smallest) < 2 or sum(smallest) > room:
        return (longest, partner)
    if 3 * sizes[0] > room and _best_pair(rest, sizes, room) <= partner:
        return (longest, partner)
    return None


def _best_pair(rest: Counter, sizes: list[int], room: int) -> int:
    """The largest sum of two pieces that fits."""
    best, low, high = 0, 0, len(sizes) - 1
    while low <= high:
        total = sizes[low] + sizes[high]
        if total > room or (low == high and rest[sizes[low]] < 2):
            high -= 1
        else:
            best, low = max(best, total), low + 1
    return best


def _best_fit(left: Counter, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Put the longest pieces first, each into the fullest open sequence with room for it."""
    opened: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    rooms: list[int] = []

    def add(room: int, lengths: tuple[int, ...], times: int) -> None:
        if room not in opened:
            opened[room] = []
            rooms.insert(bisect_left(rooms, room), room)
        opened[room].append((lengths, times))

    for length in sorted(left, reverse=True):
        n = left[length]
        while n:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                each = min(n, capacity // length)
                add(capacity - each * length, (length,) * each, n // each)
                n %= each
                continue
            room = rooms[at]
            lengths, times = opened[room].pop()
            if not opened[room]:
                del opened[room], rooms[at]
            each = min(n, room // length)
            filled = min(times, n // each)
            if times > filled:
                add(room, lengths, times - filled)
            add(room - each * length, lengths + (length,) * each, filled)
            n -= each * filled
    return [sequence for found in opened.values() for sequence in found]
