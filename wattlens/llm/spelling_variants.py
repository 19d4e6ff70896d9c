"""Spelling variants of frequent words, by blocked Gram matrices of letter counts.

Words one edit apart share the first or the last half of the shorter one, so only words with an
equal half and lengths that differ by at most one meet in a bucket. There, products of matrices of
letter counts give the squared distance between all counts of a block at once. One edit changes it
to one or two; the few pairs within two are then compared letter by letter. A bucket too large for
one block is dealt to several parts, and every pair of parts makes a block of its own, on any executor.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlens.llm.batches import map_texts, save

LEAST_LETTERS = 6
LEAST_COUNT = 5
#: How many times as frequent as a word its form must be.
RATIO = 5
#: Words of a bucket in one part; a block compares at most two parts.
MOST_IN_PART = 1024
#: Rows from which whole buckets are compared together, so that small ones share a product.
_BLOCK = 256
#: Letters are counted by code point modulo this; letters that share a count only add pairs to compare.
_COUNTS = 64


def word_counts(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """Words of Latin letters with their number of occurrences n; only A to Z are lower-cased."""
    letters = re.compile("[A-Za-zÀ-ÿ]{%d,}" % least_letters)

    def work(ids, texts):
        found = Counter()
        for text in texts:
            found.update(letters.findall(text))
        return {"word": [word.encode().lower().decode() for word in found], "n": list(found.values())}

    return map_texts(docs, work, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_count)


def near_words(words: DataFrame, most_in_part: int = MOST_IN_PART) -> DataFrame:
    """Each word with each word one inserted, deleted or replaced letter away: word, near and near_n.

    ``words`` has columns word, each once, and n.
    """
    halves = words.select("word", "n", F.explode(_halves()).alias("bucket"))
    sizes = halves.groupBy("bucket").count().filter("count > 1").withColumn("parts", F.ceil(F.col("count") / most_in_part)).drop("count")
    part = F.pmod(F.xxhash64("word"), F.col("parts"))
    dealt = halves.join(sizes, "bucket").withColumn("part", part)
    others = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    met = dealt.select("word", "n", "part", "bucket", others).select(
        F.to_json(F.struct("bucket", F.least("part", "other").alias("one"), F.greatest("part", "other").alias("two"))).alias("block"),
        "bucket.first",
        "bucket.shorter",
        (F.col("part") != F.col("other")).alias("across"),
        "part",
        "word",
        "n",
    )
    return met.repartition("block").sortWithinPartitions("block").mapInArrow(_compare_blocks, "word string, near string, near_n long")


def _halves():
    """The buckets of a word: each half of it, as the shorter word of a pair and as the longer one."""
    found, length = [], F.length("word")
    for shorter in (length, length - 1):
        head = F.floor(shorter / 2).cast("int")
        tail = shorter - head
        for first, half in ((True, F.substring("word", F.lit(1), head)), (False, F.substring("word", length - tail + 1, tail))):
            found.append(F.struct(F.lit(first).alias("first"), shorter.alias("shorter"), half.alias("half")))
    return F.array(*found)


def _whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows in runs of about _BLOCK or more that never split a block, with the number of each row's block."""
    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([held, rows]) if held else rows
        blocks = rows["block"].combine_chunks()
        new = np.append(True, pc.not_equal(blocks[1:], blocks[:-1]).to_numpy(zero_copy_only=False))
        number, starts, done = np.cumsum(new), np.flatnonzero(new), 0
        for start in starts[1:].tolist():
            if start - done >= _BLOCK:
                yield rows.slice(done, start - done), number[done:start]
                done = start
        held = rows.slice(done)
        last = number[done:]
    if held:
        yield held, last


def _compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, block in _whole_blocks(batches):
        words, n = rows["word"].to_pylist(), rows["n"].to_pylist()
        lengths = np.array(list(map(len, words)))
        first, shorter, across, part = (rows[name].to_numpy() for name in ("first", "shorter", "across", "part"))
        one, two = np.nonzero(np.triu(squared_distances(words, lengths) <= 2, 1))
        meet = (block[one] == block[two]) & (np.minimum(lengths[one], lengths[two]) == shorter[one]) & (~across[one] | (part[one] != part[two]))
        found = []
        for a, b, head in zip(one[meet].tolist(), two[meet].tolist(), np.where(first, -1, shorter // 2)[one[meet]].tolist()):
            # Words that share both halves count where they share the first.
            if one_edit(words[a], words[b]) and not (head >= 0 and words[a][:head] == words[b][:head]):
                found += [(a, b), (b, a)]
        columns = [[words[a] for a, _ in found], [words[b] for _, b in found], [n[b] for _, b in found]]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.string(), pa.string(), pa.int64()))], names=["word", "near", "near_n"])


def squared_distances(words: list[str], lengths: np.ndarray) -> np.ndarray:
    """Squared distances between the letter counts of all words, by their Gram matrix."""
    letters = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32) % _COUNTS
    cells = np.repeat(np.arange(len(words)) * _COUNTS, lengths) + letters
    counts = np.bincount(cells, minlength=len(words) * _COUNTS).reshape(-1, _COUNTS)
    # Sums of squares stay exact: below 2 ** 24 for words of up to 4096 letters, else below 2 ** 53.
    counts = counts.astype(np.float32 if lengths.max(initial=0) < 4096 else np.float64)
    squares = (counts * counts).sum(axis=1)
    return squares[:, None] + squares - 2 * (counts @ counts.T)


def one_edit(one: str, two: str) -> bool:
    """Whether one inserted, deleted or replaced letter makes one word of the other."""
    if len(one) > len(two):
        one, two = two, one
    at = next((i for i, (a, b) in enumerate(zip(one, two)) if a != b), len(one))
    return one != two and two[at + 1 :] == one[at + (len(one) == len(two)) :]


def spelling_variants(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT, ratio: int = RATIO) -> DataFrame:
    """One row per word of at least ``least_letters`` letters that occurs ``least_count`` times or more.

    Columns: word, form, root, n, n_near and form_n. n_near is the number of words one edit away. The
    form is the most frequent of them, the first in code-point order of several, if it is at least
    ``ratio`` times as frequent; else form and form_n are null. The root is where forms of forms end, or
    the word itself. Null and empty texts and an empty table have no words; repeated rows count again.
    """
    words = save(word_counts(docs, least_letters, least_count), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("form"))).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    frequent = F.col("n") * ratio <= -F.col("best.rank")
    judged = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(frequent, F.col("best.form")).alias("form"), F.when(frequent, -F.col("best.rank")).alias("form_n")
    )
    judged = save(judged, "word-forms")
    roots = last_forms(judged.filter("form IS NOT NULL").select("word", "form"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def last_forms(forms: DataFrame) -> DataFrame:
    """Word and root for columns word and form: where following the forms ends. Each step doubles the reach."""
    reached = forms.select("word", F.col("form").alias("root"))
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        reached = save(reached.join(onward, "root", "left").select("word", F.coalesce("onward", "root").alias("root"), F.col("onward").isNotNull().alias("moved")), "roots")
        if reached.filter("moved").isEmpty():
            return reached.select("word", "root")
        reached = reached.drop("moved")
