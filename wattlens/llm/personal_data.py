"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Strict patterns find what is certain. A character-level bidirectional LSTM with a CRF on top,
trained on spans that the patterns label, adds what only looks alike. It reads windows that
overlap; each character takes its tag from the window in which it stands further from an
edge, and spans are read from the tags of the whole text, so none is cut at a window's end.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlens.llm import recurrent
from wattlens.llm.batches import map_texts

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

WINDOW = 256
OVERLAP = 32
HIDDEN = 8
STEPS = 400
#: About so many documents are read for training, and at most so many windows are learned from.
LEARNED_DOCUMENTS = 20_000
LEARNED_WINDOWS = 3_000
LEARNED_LENGTH = 80
#: Characters of an added span, its ends aside, from which it counts.
LEAST_ADDED = 8
_BLOCK = 1024

_DIGIT = re.compile("[0-9]")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
# Possessive and only at the start of a run of digits, so that long runs take linear time.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def certain_spans(text: str) -> list[Span]:
    """The spans that the patterns and their checks find, by kind and start."""
    found = [("email", *span) for span in _emails(text)] if "@" in text else []
    if _DIGIT.search(text):
        found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
        found += [("card", *m.span()) for m in _CARD.finditer(text) if _is_card(_digits(m[0]))]
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return found


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free = 0
    for domain in _DOMAIN.finditer(text):
        at = domain.start()
        before = text[max(free, text.rfind("@", free, at) + 1) : at]
        if local := len(before) - len(before.rstrip(_LOCAL)):
            free = domain.end()
            yield at - local, free


def _digits(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def _is_card(digits: str) -> bool:
    if not 16 <= len(digits) <= 19:
        return False
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def _classes() -> np.ndarray:
    """The network's symbol for each ASCII character; one more stands for all others, zero for no character."""
    table = np.arange(1, 129)
    for group in ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", "0123456789", " \t\n\r\x0b\x0c"):
        table[[ord(c) for c in group]] = ord(group[0]) + 1
    return np.append(table, 129).astype(np.uint8)


_CLASS = _classes()


def _symbols(text: str) -> np.ndarray:
    return _CLASS[np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4"), 128)]


def learn(docs: DataFrame) -> recurrent.Weights:
    """Train on windows of a bounded sample: those around certain spans and as many others."""
    share = min(1.0, LEARNED_DOCUMENTS / max(1, docs.count()))
    chosen = docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)

    def work(ids, texts):
        parts, marked = [], []
        for text in texts:
            spans = certain_spans(text)
            middles = [(start + end) // 2 for _, start, end in spans] + [len(text) * 2 // 3]
            for k, middle in enumerate(middles):
                start = max(0, middle - LEARNED_LENGTH // 4 - (middle * 37) % (LEARNED_LENGTH // 2))
                parts.append(text[start : start + LEARNED_LENGTH])
                marked.append(k < len(spans))
        return {"part": parts, "marked": marked}

    parts = map_texts(chosen, work, "part string, marked boolean").filter("part != ''").distinct()
    order = F.xxhash64("part")
    rows = [r for marked in (True, False) for r in parts.filter(F.col("marked") == marked).orderBy(order, "part").limit(LEARNED_WINDOWS // 2).collect()]
    return fit([r["part"] for r in rows])


def fit(texts: list[str], steps: int = STEPS) -> recurrent.Weights:
    """Train on short texts labelled by their certain spans."""
    length = max(map(len, texts), default=1)
    codes = np.zeros((length, len(texts)), np.uint8)
    tags = np.zeros((length, len(texts)), np.int64)
    for i, text in enumerate(texts):
        codes[: len(text), i] = _symbols(text)
        for kind, start, end in certain_spans(text):
            tags[start:end, i] = 1 + KINDS.index(kind)
    rng = np.random.default_rng(0)
    weights = recurrent.new_weights(rng, len(_CLASS) + 1, HIDDEN, 4, 1 + len(KINDS))
    weights["moves"] = np.zeros((1 + len(KINDS),) * 2, np.float32)
    if not texts:
        return weights

    def loss(out: np.ndarray, chosen: np.ndarray):
        by_out, by_moves = _crf_gradients(out, weights["moves"], tags[:, chosen])
        return by_out / (10 * len(chosen)), {"moves": by_moves / (10 * len(chosen))}

    return recurrent.train(weights, codes, loss, recurrent.lstm, recurrent.lstm_back, rng, steps, batch=64, rate=0.03)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def _crf_gradients(out: np.ndarray, moves: np.ndarray, tags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the negative log-likelihood of the tags, by the outputs and by the transitions."""
    length, _, batch = out.shape
    before, after = np.empty_like(out), np.zeros_like(out)
    before[0] = out[0]
    for t in range(1, length):
        before[t] = out[t] + _log_sum(before[t - 1][:, None] + moves[:, :, None], 0)
    for t in reversed(range(length - 1)):
        after[t] = _log_sum(moves[:, :, None] + (out[t + 1] + after[t + 1])[None], 1)
    total = _log_sum(before[-1], 0)
    by_out = np.exp(before + after - total)
    pairs = before[:-1, :, None] + moves[None, :, :, None] + (out[1:] + after[1:])[:, None] - total
    by_moves = np.exp(pairs).sum(axis=(0, 3))
    np.subtract.at(by_moves, (tags[:-1], tags[1:]), 1)
    by_out[np.arange(length)[:, None], tags, np.arange(batch)] -= 1
    return by_out, by_moves


def _best_tags(out: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """The most likely tags of every window, by the Viterbi algorithm."""
    scores = np.empty_like(out)
    scores[0] = out[0]
    for t in range(1, len(out)):
        best = scores[t - 1][0] + moves[0][:, None]
        for i in range(1, len(moves)):
            np.maximum(best, scores[t - 1][i] + moves[i][:, None], out=best)
        scores[t] = out[t] + best
    tags = np.empty((len(out), out.shape[2]), np.uint8)
    tags[-1] = scores[-1].argmax(axis=0)
    for t in reversed(range(len(out) - 1)):
        tags[t] = (scores[t] + np.take(moves, tags[t + 1], axis=1)).argmax(axis=0)
    return tags


def _tags_of(texts: list[str], weights: recurrent.Weights) -> list[np.ndarray]:
    """A tag for every character of every text, from overlapping windows."""
    step, edge = WINDOW - OVERLAP, OVERLAP // 2
    symbols = [_symbols(t) for t in texts]
    starts = [(i, s) for i, text in enumerate(symbols) for s in range(0, max(1, len(text) - OVERLAP), step)]
    tags = [np.zeros(len(text), np.uint8) for text in symbols]
    for at in range(0, len(starts), _BLOCK):
        block = starts[at : at + _BLOCK]
        codes = np.zeros((len(block), WINDOW), np.uint8)
        for row, (i, start) in zip(codes, block):
            part = symbols[i][start : start + WINDOW]
            row[: len(part)] = part
        found = _best_tags(recurrent.outputs_of(weights, np.ascontiguousarray(codes.T), recurrent.lstm), weights["moves"]).T
        for row, (i, start) in zip(found, block):
            skip = edge if start else 0
            whole = tags[i][start + skip : start + WINDOW]
            whole[:] = row[skip : skip + len(whole)]
    return tags


def all_spans(texts: list[str], weights: recurrent.Weights) -> Iterator[tuple[list[Span], list[Span]]]:
    """For each text its certain spans, and those together with the spans that the network adds.

    An added span is a whole run of non-space characters at both ends, has a digit or an at sign
    and touches no certain span.
    """
    for text, tags in zip(texts, _tags_of(texts, weights)):
        certain = certain_spans(text)
        yield certain, sorted(certain + _added(text, tags, certain), key=lambda s: (KINDS.index(s[0]), s[1]))


def _added(text: str, tags: np.ndarray, certain: list[Span]) -> list[Span]:
    changes = np.flatnonzero(np.diff(tags, prepend=0, append=0)).tolist() if tags.any() else []
    added = []
    for start, end in zip(changes, changes[1:]):
        if not tags[start]:
            continue
        kind, part = KINDS[tags[start] - 1], text[start:end]
        start, end = start + len(part) - len(part.lstrip()), end - (len(part) - len(part.rstrip()))
        apart = not (text[start - 1 : start].isalnum() or text[end : end + 1].isalnum())
        evident = "@" in part if kind == "email" else len(_digits(part)) >= (4 if kind == "ip" else LEAST_ADDED)
        if end - start >= LEAST_ADDED and apart and evident and all(end <= s or start >= e for _, s, e in certain):
            added.append((kind, start, end))
    return added


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def find_personal_data(docs: DataFrame, weights: recurrent.Weights) -> DataFrame:
    """One row per row of ``docs``: counts and checksum of the certain spans, and all spans as text.

    Positions count characters, ends exclusive. A null text is empty and has no spans.
    """

    def work(ids, texts):
        found = list(all_spans(texts, weights))
        counts = {f"n_{kind}": [sum(s[0] == kind for s in certain) for certain, _ in found] for kind in KINDS}
        sums = [hashlib.sha256(_listed(certain).encode()).hexdigest() for certain, _ in found]
        return {"doc_id": ids, **counts, "base_sha256": sums, "spans": [_listed(spans) for _, spans in found]}

    return map_texts(docs, work, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")


def redact(docs: DataFrame, weights: recurrent.Weights) -> DataFrame:
    """``docs`` with every span in column text replaced by its kind in brackets; null texts stay null."""

    def clean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            parts = []
            for start in range(0, len(batch), 512):
                texts = batch.iloc[start : start + 512].tolist()
                found = all_spans([t or "" for t in texts], weights)
                parts += [None if t is None else _redacted(t, spans) for t, (_, spans) in zip(texts, found)]
            yield pd.Series(parts, dtype=object)

    text = F.pandas_udf(clean, "string")(F.col("text"))
    return docs.withColumn("text", text)


def _redacted(text: str, spans: list[Span]) -> str:
    parts, done = [], 0
    for start, end, kind in sorted((start, end, kind) for kind, start, end in spans):
        if end > done:
            parts += [text[done:start], f"[{kind}]"] if start >= done else []
            done = end
    return "".join([*parts, text[done:]])
