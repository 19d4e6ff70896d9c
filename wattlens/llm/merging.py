"""The tokens of every prefix of a piece under byte-pair merging, by dynamic programming."""

from __future__ import annotations

from functools import cache, lru_cache

_NEVER = 1 << 30


class Prefixes:
    """Remembers the last token and the number of tokens of every prefix met so far.

    The tokens of a prefix are those of a shorter prefix and one last token. Of all tokens that
    end there, exactly one forms a pair with the token before it that merging would leave alone.
    Pieces share beginnings, so mostly only their last few prefixes are new.
    Works on text and on bytes; ``ranks`` says which tokens merge first.
    """

    #: Prefixes remembered; the memory is emptied when full.
    MOST = 400_000

    def __init__(self, ranks: dict, empty: str | bytes):
        self.ranks, self.empty = ranks, empty
        self.beginnings = {token[:end] for token in ranks for end in range(len(token) + 1)}
        self.known = {empty: (empty, 0, empty)}
        self.stays = lru_cache(maxsize=500_000)(self._stays)
        self.endings, self.growth = cache(self._endings), cache(self._growth)

    def state(self, piece: str | bytes) -> tuple[str | bytes, int]:
        """The last token of a piece and its number of tokens; all its prefixes are known afterwards."""
        known, beginnings, size = self.known, self.beginnings, len(piece)
        if len(known) > self.MOST:
            known.clear()
            known[self.empty] = (self.empty, 0, self.empty)
        done = size
        while piece[:done] not in known:
            done -= 1
        open_token = known[piece[:done]][2]
        for end in range(done + 1, size + 1):
            # The longest ending that begins a token: all tokens that end here are endings of it.
            open_token += piece[end - 1 : end]
            while open_token not in beginnings:
                open_token = open_token[1:]
            for token in self.endings(open_token) or (piece[end - 1 : end],):
                last, count, _ = known[piece[: end - len(token)]]
                if self.stays(last, token):
                    known[piece[:end]] = token, count + 1, open_token
                    break
        return known[piece][:2]

    def _endings(self, text: str | bytes) -> list[str | bytes]:
        """The tokens that end a text, longest first; its last letter counts as one."""
        return [text[i:] for i in range(len(text)) if text[i:] in self.ranks or i == len(text) - 1]

    def _stays(self, one: str | bytes, other: str | bytes) -> bool:
        """Whether merging leaves the two tokens as they are, side by side.

        Each grows as it would alone until the parts that meet between them are next to merge.
        """
        right = self.growth(other)
        if not (one and right):
            return bool(right)
        left, i, j = self.growth(one), 0, 0
        while True:
            (left_next, _, last), (right_next, first, _) = left[i], right[j]
            across = self.ranks.get(last + first, _NEVER)
            if across == left_next == right_next == _NEVER:
                return True
            if left_next <= across and left_next <= right_next:
                i += 1
            elif across <= right_next:
                return False
            else:
                j += 1

    def _growth(self, token: str | bytes) -> list[tuple]:
        """After each merge within a token: the rank of the next one, and the first and last part; empty if merging never makes it."""
        parts, found = [token[i : i + 1] for i in range(len(token))], []
        while True:
            ranks = [self.ranks.get(a + b, _NEVER) for a, b in zip(parts, parts[1:])]
            best = min(ranks, default=_NEVER)
            found.append((best, parts[0], parts[-1]))
            if best == _NEVER:
                return found if len(parts) == 1 else []
            i = ranks.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
