"""SentencePiece encoding and decoding with the pieces of a BPE model.

A word's pieces are a path through the lattice of all its substrings that are pieces. The
path with the best sum of scores is not what a BPE model means: its scores order merges. So
at every place of the word the fold keeps the one edge which merging would leave next to
the piece before it; this gives the pieces of the model's own encoder for every prefix.
Words recur, so each Python worker remembers those it has seen.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterable
from functools import cache

import numpy as np
import pandas as pd
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlens.llm.batches import map_texts
from wattlens.llm.merging import Prefixes

MODEL = "piece_bpe_32k.model"
SPACE = "\N{LOWER ONE EIGHTH BLOCK}"
_WORD = regex.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: Words without the punctuation and line feeds after them, of which there are far fewer.
_SHORT_WORD = regex.compile(rf"\n|{SPACE}*[^{SPACE}\p{{L}}\n]*\p{{L}}*")
#: What a piece holds if it reaches across the ends of short words.
_ACROSS = regex.compile(rf"\p{{L}}\P{{L}}|[^{SPACE}]{SPACE}|.\n|\n.", regex.DOTALL)


def model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


def read_pieces(path: str) -> tuple[dict[str, tuple[int, int]], list[int]]:
    """The id and merge rank of every text piece, and the ids of the 256 byte pieces."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    in_bytes = [i for i in ids if model.is_byte(i)]
    texts = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    ranked = sorted(texts, key=lambda i: (-model.get_score(i), i))
    ranks = dict(zip(ranked, range(len(ranked))))
    # Equal scores are merged from the left, whichever piece they make.
    for one, other in zip(ranked, ranked[1:]):
        if model.get_score(one) == model.get_score(other):
            ranks[other] = ranks[one]
    return {model.id_to_piece(i): (i, ranks[i]) for i in texts}, in_bytes


class PieceEncoder:
    #: Distinct words whose ids are remembered; the memory is emptied when full.
    MOST_WORDS = 300_000

    def __init__(self, pieces: dict[str, tuple[int, int]], in_bytes: list[int]):
        self.pieces, self.in_bytes = pieces, in_bytes
        self.prefixes = Prefixes({piece: rank for piece, (_, rank) in pieces.items()}, "")
        self.words: dict[str, bytes] = {}
        self.split = _WORD if any(map(_ACROSS.search, pieces)) else _SHORT_WORD
        self.spelt = {i: piece.replace(SPACE, " ").encode() for piece, (i, _) in pieces.items()} | {i: bytes([b]) for b, i in enumerate(in_bytes)}

    def encode(self, text: str) -> np.ndarray:
        found, words = [], self.words
        for word in self.split.findall(SPACE + text.replace(" ", SPACE)) if text else ():
            ids = words.get(word)
            if ids is None:
                if len(words) >= self.MOST_WORDS:
                    words.clear()
                ids = words[word] = array("i", [i for piece in self.path(word) for i in self._ids(piece)]).tobytes()
            found.append(ids)
        return np.frombuffer(b"".join(found), dtype=np.int32)

    def decode(self, ids: Iterable[int]) -> str:
        """The text of the ids, without the space that encoding puts before it; ids without text of their own add none."""
        return b"".join([self.spelt.get(i, b"") for i in ids]).decode(errors="replace")[1:]

    def path(self, word: str) -> list[str]:
        """The pieces of one word, read back from the last piece of every prefix."""
        self.prefixes.state(word)
        found = []
        while word:
            found.append(self.prefixes.known[word][0])
            word = word[: -len(found[-1])]
        return found[::-1]

    def _ids(self, piece: str) -> list[int]:
        """A character without a piece of its own is spelt in bytes."""
        return [self.pieces[piece][0]] if piece in self.pieces else [self.in_bytes[b] for b in piece.encode()]


@cache
def _encoder(shared) -> PieceEncoder:
    return PieceEncoder(*shared.value)


def encode_documents(docs: DataFrame, model: str | None = None) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_pieces, the ids, and whether decoding them gives the text again.

    A null or empty text has no ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_pieces(model or model_path()))

    def work(ids, texts):
        encoder = _encoder(shared)
        found = [encoder.encode(t) for t in texts]
        restored = [encoder.decode(codes.tolist()) == t for codes, t in zip(found, texts)]
        return {"doc_id": ids, "n_pieces": list(map(len, found)), "ids": found, "restored": restored}

    return map_texts(docs, work, "doc_id long, n_pieces long, ids array<int>, restored boolean")


def decode_documents(encoded: DataFrame, model: str | None = None) -> DataFrame:
    """doc_id and text for columns doc_id and ids; the inverse of ``encode_documents``. Null ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(read_pieces(model or model_path()))

    @F.pandas_udf("string")
    def text_of(ids: pd.Series) -> pd.Series:
        return ids.map(lambda codes: "" if codes is None else _encoder(shared).decode(codes.tolist()))

    return encoded.select("doc_id", text_of("ids").alias("text"))
