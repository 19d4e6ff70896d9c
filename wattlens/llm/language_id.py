"""Language identification by a bidirectional gated recurrent network over bytes.

The network labels every byte of a text with a probability for each language; the mean over
all bytes is the document's. It is trained on windows of labelled documents, a bounded
sample per language. Texts are read in windows of WINDOW bytes, so that long and short
documents cost the same per byte and memory stays bounded.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlens.llm import recurrent
from wattlens.llm.batches import map_texts

WINDOW = 96
HIDDEN = 8
STEPS = 280
#: About so many documents of each language are learned from, with this many windows each.
LEARNED_PER_LANGUAGE = 500
WINDOWS_PER_DOCUMENT = 3
UNDETERMINED = "und"
#: Windows read at once.
_BLOCK = 2048


def is_held_out(doc_id: Column) -> Column:
    """Documents kept out of training: the checksum of the id leaves 2 when divided by 4."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def learn(docs: DataFrame) -> tuple[list[str], recurrent.Weights]:
    """The languages found in column lang and the trained weights.

    Rows without a language or text and held-out ones are not looked at. Without any row
    there is no language, and every text is then undetermined.
    """
    known = docs.filter(F.col("lang").isNotNull() & ~is_held_out(F.col("doc_id"))).select("doc_id", "lang", "text")
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return [], {}
    share = F.coalesce(*(F.when(F.col("lang") == lang, F.lit(LEARNED_PER_LANGUAGE / n)) for lang, n in counts.items()))
    chosen = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    room = F.greatest(F.length("text") - WINDOW // 2, F.lit(1))
    places = [F.pmod(F.xxhash64("doc_id", F.lit(k)), room).cast("int") + 1 for k in range(WINDOWS_PER_DOCUMENT)]
    windows = chosen.select("lang", F.explode(F.array(*(F.substring("text", p, F.lit(WINDOW)) for p in places))).alias("part"))
    rows = windows.filter("length(part) > 0").limit(2 * len(languages) * LEARNED_PER_LANGUAGE * WINDOWS_PER_DOCUMENT).collect()
    rows.sort()
    codes, _ = _windows([r["part"].encode()[:WINDOW] for r in rows])
    return languages, fit(codes, np.array([languages.index(r["lang"]) for r in rows]), len(languages))


def fit(codes: np.ndarray, labels: np.ndarray, languages: int, steps: int = STEPS) -> recurrent.Weights:
    """Train on windows of bytes, each position with the label of its window."""
    rng = np.random.default_rng(0)
    weights = recurrent.new_weights(rng, 256, HIDDEN, 3, languages)

    def loss(out: np.ndarray, chosen: np.ndarray):
        wrong = _shares(out)
        wrong[:, labels[chosen], np.arange(len(chosen))] -= 1
        return wrong * (codes[:, chosen] > 0)[:, None] / (len(chosen) * 10), {}

    return recurrent.train(weights, codes, loss, recurrent.gru, recurrent.gru_back, rng, steps)


def identify(docs: DataFrame, languages: list[str], weights: recurrent.Weights) -> DataFrame:
    """One row per row of ``docs``: doc_id, lang_pred and score, the mean probability of that language.

    A text without letters, an empty one and a null one are ``und`` with score 0.
    """

    def work(ids, texts):
        shares = document_shares([t.encode() for t in texts], weights) if languages else None
        found = [bool(languages) and any(map(str.isalpha, t)) for t in texts]
        best = shares.argmax(axis=1) if languages else [0] * len(texts)
        return {
            "doc_id": ids,
            "lang_pred": [languages[b] if ok else UNDETERMINED for b, ok in zip(best, found)],
            "score": [min(1.0, float(shares[i, b])) if ok else 0.0 for i, (b, ok) in enumerate(zip(best, found))],
        }

    return map_texts(docs, work, "doc_id long, lang_pred string, score double")


def document_shares(texts: list[bytes], weights: recurrent.Weights) -> np.ndarray:
    """The mean probability of each language over all bytes, one row per text."""
    total = np.zeros((len(texts), len(weights["bias"])))
    codes, owners = _windows(texts)
    for start in range(0, len(owners), _BLOCK):
        block = codes[:, start : start + _BLOCK]
        shares = _shares(recurrent.outputs_of(weights, block, recurrent.gru))
        pooled = np.einsum("tkb,tb->bk", shares, (block > 0).astype(np.float32), optimize=True)
        np.add.at(total, owners[start : start + _BLOCK], pooled)
    return total / np.maximum(total.sum(axis=1, keepdims=True), 1e-9)


def _windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Bytes by position and window, zero after a text's end, and the text each window is from."""
    counts = np.array([-(-len(t) // WINDOW) for t in texts], dtype=np.int64)
    padded = b"".join(t.ljust(n * WINDOW, b"\0") for t, n in zip(texts, counts.tolist()))
    codes = np.frombuffer(padded, dtype=np.uint8).reshape(-1, WINDOW)
    return np.ascontiguousarray(codes.T), np.repeat(np.arange(len(texts)), counts)


def _shares(out: np.ndarray) -> np.ndarray:
    grown = np.exp(out - out.max(axis=1, keepdims=True))
    return grown / grown.sum(axis=1, keepdims=True)
