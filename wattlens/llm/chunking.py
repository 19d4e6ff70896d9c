"""Content-defined chunking with a gear rolling hash, vectorised over many texts.

The gear hash of a position is ``hash = 2 * hash + GEAR[byte]`` in 32 bits, so it depends on
the last 32 bytes only. A chunk ends where its top bits are zero: equal passages are cut at
equal places whatever stands before them.
"""

from __future__ import annotations

import hashlib

import numpy as np

REACH = 32
GEAR = np.array([int.from_bytes(hashlib.blake2b(bytes([b]), digest_size=4).digest(), "little") for b in range(256)], dtype=np.uint32)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The rolling hash at every byte, by doubling the reach of partial sums."""
    hashes = GEAR[data]
    for reach in (1, 2, 4, 8, 16):
        earlier = hashes[:-reach] << np.uint32(reach)
        hashes[reach:] += earlier
    return hashes


def chunk_ends(texts: list[bytes], mean_bits: int) -> list[np.ndarray]:
    """Where the chunks of each text end; their mean length is about ``2 ** mean_bits`` bytes.

    The last end is the length of the text; an empty text has no chunk. Texts are hashed in
    one run with a gap between them, so that none depends on its neighbour.
    """
    gap = bytes(REACH)
    data = np.frombuffer(gap + gap.join(texts), dtype=np.uint8)
    ends = np.flatnonzero(gear_hashes(data) >> np.uint32(32 - mean_bits) == 0) + 1
    lengths = np.array([len(t) for t in texts], dtype=np.int64)
    starts = np.cumsum(lengths + REACH) - lengths
    first = np.searchsorted(ends, starts, side="right")
    last = np.searchsorted(ends, starts + lengths, side="left")
    return [np.append(ends[a:b] - s, n) if n else ends[:0] for a, b, s, n in zip(first, last, starts, lengths)]
