"""Periodic runs of words, such as stuttered phrases and looping output, by a suffix automaton.

The automaton grows by one word at a time. Its suffix links form a tree, kept as a link-cut tree whose
preferred paths hold the states that last occurred at the same place. Appending a word recolours the path
from its state to the root; each segment met on the way tells how long a suffix ends both here and
at its earlier place. If that suffix reaches over the distance between them, it is a square; squares of one
start and period grow into a run.

A run holds two copies of a stretch of words that overlap or touch, so words outside repeated
stretches never enter the automaton.
"""

from __future__ import annotations

import hashlib
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame

from wattlens.llm.batches import map_texts

LEAST_WORDS = 24
LEAST_REPEATS = 3
#: A run shifted by its period still shares this many words with itself.
_SHARED = LEAST_WORDS - LEAST_WORDS // LEAST_REPEATS


class LastEnds:
    """A suffix automaton that knows where each of its states last occurred."""

    def __init__(self):
        # State 0 stands for none, state 1 for the empty string.
        self.next, self.link, self.length = [{}, {}], [0, 0], [0, 0]
        # The link-cut tree: children and parent of each state, and the last end of the path it is the top of.
        self.left, self.right, self.parent, self.end = [0, 0], [0, 0], [0, 0], [-1, -1]
        self.last = 1

    def _state(self, length: int, following: dict, link: int) -> int:
        for column, value in zip(
            (self.next, self.link, self.length, self.left, self.right, self.parent, self.end), (following, link, length, 0, 0, link, -1)
        ):
            column.append(value)
        return len(self.next) - 1

    def append(self, word: bytes, at: int) -> list[tuple[int, int]]:
        """Add the word at place ``at``; for each earlier end of a suffix, that end and the longest such suffix."""
        following, link, length = self.next, self.link, self.length
        state, new = self.last, self._state(length[self.last] + 1, {}, 1)
        while state and word not in following[state]:
            following[state][word] = new
            state = link[state]
        if state:
            target = following[state][word]
            if length[state] + 1 < length[target]:
                target = self._split(state, word, target)
            link[new] = self.parent[new] = target
        self.last = new
        return self._recolour(new, at)

    def _split(self, state: int, word: bytes, target: int) -> int:
        """Give the shorter strings of a state one of their own, above it in the tree."""
        following, link = self.next, self.link
        upper = self._state(self.length[state] + 1, following[target].copy(), link[target])
        self._lift(target)
        above = self.left[upper] = self.left[target]
        self.parent[above] = upper
        self.left[target], self.parent[upper] = upper, target
        link[target] = upper
        while state and following[state].get(word) == target:
            following[state][word] = upper
            state = link[state]
        return upper

    def _recolour(self, new: int, at: int) -> list[tuple[int, int]]:
        """Make the way from a new state to the root one path that ends at ``at``."""
        right, parent, end, found = self.right, self.parent, self.end, []
        below, state = new, parent[new]
        while state:
            self._lift(state)
            found.append((end[state], self.length[state]))
            end[right[state]] = end[state]
            right[state] = below
            below, state = state, parent[state]
        self._lift(new)
        end[new] = at
        return found

    def _lift(self, state: int) -> None:
        """Splay a state to the top of its path."""
        left, right, parent = self.left, self.right, self.parent
        while True:
            over = parent[state]
            is_left = left[over] == state
            if not over or not (is_left or right[over] == state):
                return
            top = parent[over]
            if top and (left[top] == over or right[top] == over):
                self._turn(over if (left[top] == over) == is_left else state)
            self._turn(state)

    def _turn(self, state: int) -> None:
        """Swap a state with the one over it in its path's tree."""
        left, right, parent = self.left, self.right, self.parent
        over = parent[state]
        top = parent[state] = parent[over]
        if left[top] == over:
            left[top] = state
        elif right[top] == over:
            right[top] = state
        else:
            self.end[state] = self.end[over]
        near, far = (left, right) if left[over] == state else (right, left)
        moved = near[over] = far[state]
        parent[moved] = over
        far[state], parent[over] = over, state


def repeated_stretches(words: list[bytes]) -> list[tuple[int, int]]:
    """Start and end of all stretches made of ``_SHARED`` words in a row that occur twice or more in the text.

    Every run lies within one of them. Equal hashes of different words could only add stretches.
    """
    grams, reach = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64), 1
    while reach < _SHARED:
        step = min(reach, _SHARED - reach)
        grams, reach = grams[:-step] * np.uint64(0x9E3779B97F4A7C15 + 2 * step) + grams[step:], reach + step
    order = np.argsort(grams)
    ranked = grams[order]
    equal = ranked[1:] == ranked[:-1]
    if not equal.any():
        return []
    places = np.unique(np.concatenate([order[1:][equal], order[:-1][equal]]))
    breaks = np.flatnonzero(np.diff(places) > _SHARED)
    starts, ends = places[np.append(0, breaks + 1)], places[np.append(breaks, -1)] + _SHARED
    return [(a, b) for a, b in zip(starts.tolist(), ends.tolist()) if b - a >= LEAST_WORDS]


def runs_of(words: list[bytes]) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run, by start and period."""
    ends = {}
    for first, last in repeated_stretches(words) if len(words) >= LEAST_WORDS else ():
        automaton = LastEnds()
        for at in range(first, last):
            for end, length in automaton.append(words[at], at):
                period = at - end
                if end >= 0 and length >= (LEAST_REPEATS - 1) * period and length + period >= LEAST_WORDS:
                    ends[at + 1 - length - period, period] = at + 1
    return sorted((start, end - start, period) for (start, period), end in ends.items())


def periodic_runs(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: its runs in number, the most repetitive one, and digests.

    A run is a stretch of at least ``LEAST_WORDS`` words and ``LEAST_REPEATS`` periods that no neighbouring
    word extends. start, length, period and exponent_milli (thousandths of length over period) describe
    the run with the most repetitions, the earliest of several; they are null without a run. runs_sha256
    covers all runs; collapsed_sha256 covers the text with each run cut down to its first period.
    Null, empty and short texts have no run.
    """

    def work(ids, texts):
        rows = [_described(text.encode().split()) for text in texts]
        return {"doc_id": ids} | dict(zip(_COLUMNS, zip(*rows)))

    return map_texts(docs, work, "doc_id long, n_runs long, start long, length long, period long, exponent_milli long, runs_sha256 string, collapsed_sha256 string")


_COLUMNS = ("n_runs", "start", "length", "period", "exponent_milli", "runs_sha256", "collapsed_sha256")


def _described(words: list[bytes]) -> tuple:
    runs = runs_of(words)
    listed = "".join("%d,%d,%d\n" % run for run in runs)
    most = min(runs, key=lambda run: (-Fraction(run[1], run[2]), run[0], run[2]), default=None)
    figures = (*most, 1000 * most[1] // most[2]) if most else (None,) * 4
    return len(runs), *figures, hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(b" ".join(collapsed(words, runs))).hexdigest()


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that repeat an earlier period of a run."""
    if not runs:
        return words
    kept = np.ones(len(words), dtype=bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return [words[i] for i in np.flatnonzero(kept).tolist()]
