"""Quality rules: plain text statistics and a likelihood ratio against trusted text.

Every document gets the statistics that reject obvious junk (too few words, mostly
repeated passages) and a score: the mean log-likelihood ratio of its hashed n-grams
between two multinomials, one counted over trusted documents and one over the whole
corpus. Text made of n-grams that trusted documents avoid scores far below zero.
Pairs of neighbouring words have a score of their own, which tells ordinary words in
an order that trusted documents never have, such as each word many times in a row.

All of it is SQL expressions over the row, so a document is judged where it is read;
the only shuffle moves one count per n-gram bucket and task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlens.llm.columns import let, words_of

#: Buckets that n-grams are hashed into.
BUCKETS = 8192
#: Buckets that pairs of words are hashed into; they follow those of the other n-grams.
PAIR_BUCKETS = 32768
#: The target distribution starts from so many n-grams spread as in the whole corpus, so that
#: n-grams which trusted text never has keep a finite ratio and few trusted texts weigh little.
PRIOR = 100.0
#: The same for pairs: ten a bucket, since most good pairs are missing from a small trusted sample.
PAIR_PRIOR = 10.0 * PAIR_BUCKETS
#: Mean log-likelihood ratio per n-gram from which a document is kept.
LEAST_RATIO = -0.3
#: Mean log-likelihood ratio per pair of words from which a document is kept.
LEAST_PAIR_RATIO = -0.1
#: At most so many trusted documents are counted for the target distribution.
MOST_TRUSTED = 20_000

LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
WINDOW = 8
SYMBOLS = r"[#*$%&|<>]"


def trusted_documents(labels: DataFrame, most: int = MOST_TRUSTED) -> DataFrame:
    """Ids of documents labelled good and not toxic, at most ``most``, the same ones each time."""
    good = labels.filter((F.col("quality") == 1) & (F.coalesce(F.col("toxic"), F.lit(0)) == 0))
    ids = good.select(F.col("doc_id").alias("trusted_id")).filter("trusted_id is not null").distinct()
    return ids.orderBy(F.xxhash64("trusted_id"), "trusted_id").limit(most)


def ngram_ratios(docs: DataFrame, trusted: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """One row, one array ``ratios``: the log-likelihood ratio of every n-gram bucket, then of every pair bucket.

    ``trusted`` has the column ``trusted_id`` and a bounded number of rows, see
    ``trusted_documents``; it is broadcast. Without any trusted text all ratios are zero.
    """
    words = (
        docs.select(F.col("doc_id").alias("id"), F.col("text").alias("body"))
        .join(F.broadcast(trusted), F.col("id") == F.col("trusted_id"), "left")
        .select(F.col("trusted_id").isNotNull().cast("long").alias("is_trusted"), F.explode(let(words_of(F.col("body")), lambda found: _with_next(found, lambda word, after: F.struct(word.alias("word"), after.alias("after"))))).alias("at"))
    )
    of_word = F.array(*_buckets(F.col("at.word"), buckets), _pair_bucket(F.col("at.word"), F.col("at.after"), buckets))
    grams = words.select(F.explode(of_word).alias("bucket"), F.lit(1).alias("n"), "is_trusted").filter("bucket is not null")
    # Every bucket has a row, so that its place in the array is its number.
    every = docs.sparkSession.range(buckets + PAIR_BUCKETS).select(F.col("id").cast("int"), F.lit(0), F.lit(0).cast("long"))
    counts = grams.union(every).groupBy("bucket").agg(F.sum("n").alias("raw"), F.sum("is_trusted").alias("target"))
    is_pair = F.col("bucket") >= buckets
    total = lambda name, which: F.coalesce(F.sum(F.when(which, F.col(name))), F.lit(0))
    listed = counts.agg(
        F.sort_array(F.collect_list(F.struct("bucket", "raw", "target"))).alias("of"),
        F.struct(total("raw", ~is_pair).alias("raw"), total("target", ~is_pair).alias("target"), F.lit(PRIOR).alias("prior")).alias("grams"),
        F.struct(total("raw", is_pair).alias("raw"), total("target", is_pair).alias("target"), F.lit(PAIR_PRIOR).alias("prior")).alias("pairs"),
    )

    def ratio(seen: Column) -> Column:
        every = F.when(seen["bucket"] < buckets, F.col("grams")).otherwise(F.col("pairs"))
        share = F.when(seen["raw"] > 0, seen["raw"] / every["raw"])
        target = (seen["target"] + every["prior"] * share) / (every["target"] + every["prior"])
        return F.coalesce(F.log(target / share), F.lit(0.0))

    return listed.select(F.transform("of", ratio).alias("ratios"))


def verdict(text: Column, ratios: Column, buckets: int = BUCKETS, least_ratio: float = LEAST_RATIO) -> Column:
    """The statistics, the score and the decision for one text, as a struct.

    A null text has no words; a text without words scores zero and fails the base rules.
    """

    def of_words(words: Column) -> Column:
        n_words = F.size(words).cast("long")
        repeated = repeated_words(words)
        score = F.aggregate(words, F.lit(0.0), lambda total, word: total + _sum(F.get(ratios, b) for b in _buckets(word, buckets)))
        pairs = _with_next(words, lambda word, after: _pair_bucket(word, after, buckets))
        pair_score = F.aggregate(pairs, F.lit(0.0), lambda total, pair: total + F.coalesce(F.get(ratios, pair), F.lit(0.0)))
        return let(
            F.struct(
                n_words.alias("n_words"),
                F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
                repeated.alias("n_repeat_words"),
                F.when(n_words > 0, score / (2 * n_words)).otherwise(0.0).alias("score"),
                F.when(n_words > 1, pair_score / (n_words - 1)).otherwise(0.0).alias("pair_score"),
            ),
            lambda s: F.struct(
                s["n_words"].alias("n_words"),
                s["word_chars"].alias("word_chars"),
                _n_symbols(text).alias("n_symbols"),
                _n_repeated_lines(text).alias("n_dup_lines"),
                s["n_repeat_words"].alias("n_repeat_words"),
                _fails(s).alias("base_failed"),
                s["score"].alias("score"),
                s["pair_score"].alias("pair_score"),
                (~_fails(s) & (s["score"] >= least_ratio) & (s["pair_score"] >= LEAST_PAIR_RATIO)).alias("kept"),
            ),
        )

    return let(words_of(text), of_words)


def judge_quality(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """One row per document, rejected ones too: doc_id, the statistics, both scores and ``kept``."""
    ratios = ngram_ratios(docs, trusted).scalar()
    judged = docs.select(F.col("doc_id"), F.col("text"), ratios.alias("ratios"))
    return judged.select("doc_id", verdict(F.col("text"), F.col("ratios")).alias("verdict")).select("doc_id", "verdict.*")


def keep_good(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns; no row is moved."""
    ratios = ngram_ratios(docs, trusted).scalar()
    judged = docs.select(F.struct("*").alias("doc"), ratios.alias("ratios"))
    return judged.filter(verdict(F.col("doc.text"), F.col("ratios"))["kept"]).select("doc.*")


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of eight that occurs twice or more in the text."""

    def pairs(parts: Column, apart: int) -> Column:
        """Hashes of two parts each: from parts of k words to parts of 2k words."""
        later = F.slice(parts, F.lit(apart + 1), F.size(parts))
        return F.zip_with(parts, later, lambda one, other: F.xxhash64(one, other))

    def windows(pieces: Column) -> Column:
        fours = let(pairs(pieces, 1), lambda twos: pairs(twos, 2))
        eights = let(fours, lambda found: pairs(found, 4))
        return F.slice(eights, F.lit(1), F.greatest(F.size(pieces) - (WINDOW - 1), F.lit(0)))

    def covered(found: Column) -> Column:
        placed = F.sort_array(F.transform(found, lambda window, i: F.struct(window.alias("window"), i.alias("at"))))
        twins = let(placed, lambda p: F.filter(p, lambda x, i: _same(x, F.get(p, i - 1)) | _same(x, F.get(p, i + 1))))
        starts = F.sort_array(F.transform(twins, lambda x: x["at"]))
        start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        add = lambda so_far, at: F.struct(
            (so_far["n"] + F.least(F.lit(WINDOW), at + WINDOW - so_far["end"])).alias("n"), (at + WINDOW).alias("end")
        )
        return F.aggregate(starts, start, add)["n"]

    count = lambda found: F.when(F.size(F.array_distinct(found)) < F.size(found), covered(found)).otherwise(0)
    return let(windows(words), count).cast("long")


def _same(one: Column, other: Column) -> Column:
    return F.coalesce(one["window"] == other["window"], F.lit(False))


def _fails(s: Column) -> Column:
    return (s["n_words"] < LEAST_WORDS) | (100 * s["n_repeat_words"] > MOST_REPEATED_PERCENT * s["n_words"])


def _buckets(word: Column, buckets: int) -> list[Column]:
    """The buckets of a word's two n-grams: the word itself and its last three characters."""
    ending = F.xxhash64(F.lit("ending"), F.substring(word, -3, 3))
    return [F.pmod(h, F.lit(buckets)).cast("int") for h in (F.xxhash64(word), ending)]


def _with_next(words: Column, body) -> Column:
    """``body(word, next word)`` of every word; the last has a null next word."""
    return F.zip_with(words, F.slice(words, F.lit(2), F.size(words)), body)


def _pair_bucket(word: Column, after: Column, buckets: int) -> Column:
    """The bucket of two neighbouring words; null without a next word."""
    return F.when(after.isNotNull(), F.pmod(F.xxhash64(word, after), F.lit(PAIR_BUCKETS)).cast("int") + buckets)


def _sum(parts) -> Column:
    first, *rest = parts
    for part in rest:
        first = first + part
    return first


def _n_symbols(text: Column) -> Column:
    whole = F.coalesce(text, F.lit(""))
    return (F.length(whole) - F.length(F.regexp_replace(whole, SYMBOLS, ""))).cast("long")


def _n_repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long")
