"""Exact duplicates by content-defined chunk recipes.

A document's recipe is the ordered list of its chunks' identifiers. Every distinct chunk
text travels once, to prove that no two different chunks share an identifier; after that
documents are compared by their recipes alone, and long texts never move again.

Texts are equal when they are identical after each run of spaces, tabs, line feeds,
vertical tabs, form feeds and carriage returns is replaced by one space. A null text is
equal to an empty one. Repeated rows of one doc_id count as rows of the same group.
"""

from __future__ import annotations

import hashlib
import re
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlens.llm.batches import map_texts, save
from wattlens.llm.chunking import chunk_ends

#: Mean chunk length is two to this power, in bytes.
MEAN_BITS = 10
IDENTIFIER_BYTES = 16

_TO_SPACE = bytes.maketrans(b"\t\n\x0b\x0c\r", b"     ")
_RUN = re.compile(b"  +")


def normalised(text: str) -> bytes:
    return _RUN.sub(b" ", text.encode().translate(_TO_SPACE))


def exact_duplicates(docs: DataFrame, identifier_bytes: int = IDENTIFIER_BYTES) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    The row with the smallest doc_id of a group stays.
    """
    recipes = save(_recipes(docs, _verified_key(docs, identifier_bytes), identifier_bytes), "recipes")
    groups = save(recipes.groupBy("recipe").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")), "recipe-groups")
    return recipes.join(groups, "recipe").select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows that stay, with all their columns."""
    dropped = exact_duplicates(docs).filter(~F.col("kept")).select(F.col("doc_id").alias("dropped_id"))
    return docs.join(dropped, docs["doc_id"] == dropped["dropped_id"], "left_anti")


def _identifiers(texts: list[str], key: int, size: int):
    """For each text its normalised bytes and its chunks as pairs of identifier and bytes."""
    salt = key.to_bytes(8, "little")
    whole = [normalised(t) for t in texts]
    for data, ends in zip(whole, chunk_ends(whole, MEAN_BITS)):
        chunks, start = [], 0
        for end in ends.tolist():
            chunk = data[start:end]
            chunks.append((hashlib.blake2b(chunk, digest_size=size, key=salt).digest(), chunk))
            start = end
        yield data, chunks


def _recipes(docs: DataFrame, key: int, size: int) -> DataFrame:
    def work(ids, texts):
        out = {"doc_id": ids, "text_sha256": [], "recipe": []}
        for data, chunks in _identifiers(texts, key, size):
            out["text_sha256"].append(hashlib.sha256(data).hexdigest())
            out["recipe"].append([identifier for identifier, _ in chunks])
        return out

    return map_texts(docs, work, "doc_id long, text_sha256 string, recipe array<binary>")


def _verified_key(docs: DataFrame, size: int) -> int:
    """The first hash key under which different chunks have different identifiers."""

    def chunks_under(key: int) -> DataFrame:
        def work(ids, texts):
            found = dict.fromkeys(pair for _, chunks in _identifiers(texts, key, size) for pair in chunks)
            return {"identifier": [i for i, _ in found], "chunk": [c for _, c in found]}

        return map_texts(docs, work, "identifier binary, chunk binary")

    for key in count(1):
        shared = chunks_under(key).distinct().groupBy("identifier").count().filter("count > 1")
        if shared.isEmpty():
            return key
    raise AssertionError("unreachable")
