"""Byte-level BPE from a tokenizer's JSON file: fast whole-text encoding and exact prefix counts."""

from __future__ import annotations

import json
import os
from bisect import bisect_right
from itertools import accumulate

import regex
import tiktoken

from wattlens.llm.merging import Prefixes

#: How the vocabulary's texts are split before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.json"


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def read_vocabulary(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """The ids of the byte strings, in merge order, and of the special strings."""
    with open(path, encoding="utf-8") as file:
        found = json.load(file)
    special = {token["content"]: token["id"] for token in found["added_tokens"]}
    letters = _byte_letters()
    return {bytes(letters[c] for c in word): i for word, i in found["model"]["vocab"].items() if word not in special}, special


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the file: printable bytes stand for themselves."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


def encoding(ranks: dict[bytes, int], special: dict[str, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def encode(encoder: tiktoken.Encoding, text: str) -> list[int]:
    """The ids of a whole text; a special string inside it is one token."""
    return encoder.encode(text, allowed_special="all")


class PrefixCounter:
    """Exact token counts of every prefix of a text, from those of its pieces' prefixes."""

    #: Distinct pieces whose counts are remembered; the memory is emptied when full.
    MOST_PIECES = 250_000

    def __init__(self, ranks: dict[bytes, int], special: dict[str, int]):
        self.prefixes = Prefixes(ranks, b"")
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.split = regex.compile(SPLIT)
        self.totals: dict[str, int] = {}
        self.longest = max(map(len, [*ranks, *special]), default=1)

    def count(self, text: str) -> int:
        """The number of tokens of a whole text."""
        if self.special and self.special.search(text):
            return len(self.special.findall(text)) + sum(map(self.count, self.special.split(text)))
        return sum(self._counted(text)[1])

    def count_and_cut(self, text: str, budget: int) -> tuple[int, int]:
        """The number of tokens of a whole text, and of characters of its longest prefix of at most ``budget`` tokens."""
        if self.special and self.special.search(text):
            n = self.count(text)
            return n, self._longest_from(text, 0, budget) if n > budget else len(text)
        pieces, counts = self._counted(text)
        n = sum(counts)
        if n <= budget:
            return n, len(text)
        if _ODD_SPACES.search(text):
            return n, self._longest_from(text, 0, budget)
        # Only the word that goes over the budget needs counts of its own prefixes. Words start at single spaces.
        last = bisect_right(list(accumulate(counts)), budget)
        while last and not pieces[last].startswith(" "):
            last -= 1
        return n, self._longest_from(text, sum(map(len, pieces[:last])), budget - sum(counts[:last]))

    def longest_within(self, text: str, budget: int) -> int:
        """The number of characters of the longest prefix of at most ``budget`` tokens."""
        return self.count_and_cut(text, budget)[1]

    def _longest_from(self, text: str, start: int, budget: int) -> int:
        # No token covers more characters than the longest one has bytes.
        end = start + (budget + 1) * self.longest
        if start:
            # A word without special strings or odd spaces: the next one can't fit if this one doesn't.
            space = text.find(" ", start + 1)
            end = min(end, space if space >= 0 else len(text))
        return start + max(i for i, n in enumerate(self.prefix_counts(text[start:end])) if n <= budget)

    def _counted(self, text: str) -> tuple[list[str], list[int]]:
        """The pieces of a text without special strings, and the number of tokens of each. Pieces recur."""
        pieces, totals = self.split.findall(text), self.totals
        counts = list(map(totals.get, pieces))
        if None in counts:
            if len(totals) >= self.MOST_PIECES:
                totals.clear()
            for i, n in enumerate(counts):
                if n is None:
                    piece = pieces[i]
                    counts[i] = totals[piece] = totals.get(piece) or self.prefixes.state(piece.encode())[1]
        return pieces, counts

    def prefix_counts(self, text: str) -> list[int]:
        """The number of tokens of ``text[:i]`` for i from 0 to its length."""
        counts, start = [0], 0
        for special in self.special.finditer(text) if self.special else ():
            # Cut short, a special string is ordinary text that follows on from what precedes it.
            begun = self._following(text[start : special.end() - 1])
            whole = counts[-1] + begun[special.start() - start] + 1
            counts += [counts[-1] + n for n in begun[1:]] + [whole]
            start = special.end()
        return counts + [counts[-1] + n for n in self._following(text[start:])[1:]]

    def _following(self, text: str) -> list[int]:
        """Counts of the prefixes of a text without special strings."""
        counts, before, run = [0], 0, 0
        for match in self.split.finditer(text):
            piece, end = match[0], 0
            by_byte = self.of_piece(piece.encode())
            for i, letter in enumerate(piece):
                at, end = match.start() + i, end + len(letter.encode())
                if _SPACE.match(letter):
                    # A prefix that ends in white space has all of that space in one piece.
                    run = run if at and _SPACE.match(text[at - 1]) else at
                    counts.append(counts[run] + self.of_piece(text[run : at + 1].encode())[-1])
                elif i == 1 and piece in _LONG_ENDINGS:
                    counts.append(before + 2)
                else:
                    counts.append(before + by_byte[end])
            before += by_byte[-1]
        return counts

    def of_piece(self, piece: bytes) -> list[int]:
        """The number of tokens of every prefix of one piece, from no byte to all."""
        self.prefixes.state(piece)
        return [self.prefixes.known[piece[:end]][1] for end in range(len(piece) + 1)]


#: Endings of three characters that are pieces of their own, though their first two characters are not.
_LONG_ENDINGS = {"'re", "'ve", "'ll"}
_SPACE = regex.compile(r"\s")
#: A space within or after other white space, where splitting at it would break a piece.
_ODD_SPACES = regex.compile(r"\s \s|\s $")
