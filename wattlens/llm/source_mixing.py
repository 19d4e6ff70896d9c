"""Mix documents of many sources to target weights, by Sainte-Laguë apportionment.

Every source weighs something and is to fill that share of the mix, but no text is repeated more
than a few times. The mix is counted in blocks of equally many words. Blocks go to sources one by one
by the highest quotient of the source's target over the odd number of its next block. A source's documents lie in
shards, each of which gets an integer quota of blocks, and is read in seeded order, over and over,
until its quota is full. So most documents are taken whole, and each shard can be prepared by itself.

Everything is built from DataFrame functions. Sources and shards are counted in parallel, and no
task holds all documents of a source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattlens.llm.batches import save

WEIGHTS = (5, 2, 1)
#: How often a source's text may be repeated.
MOST_REPEATS = 3
BLOCK_WORDS = 64
DOCUMENTS_IN_SHARD = 5_000
SEED = 42


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    most_repeats: int = MOST_REPEATS,
    block_words: int = BLOCK_WORDS,
    documents_in_shard: int = DOCUMENTS_IN_SHARD,
    seed: int = SEED,
) -> DataFrame:
    """One row per row of ``docs``: doc_id, source, size, source_size, target, taken and shard.

    Sources take the weights in code-point order, the null source last, over and over. The mix is as large as
    all documents together; size counts words and taken the words that the mix takes of a document,
    repeats included. target is the share of the document's source. A null or empty text has size 0 and is never
    taken. The same documents and seed give the same mix; repeated rows count as documents of their own.
    """
    sized = save(docs.select("doc_id", F.col("source").cast("string").alias("source"), _words(F.col("text")).alias("size")), "sized-documents")
    sources = save(_apportion(_targets(_weighted(sized, weights), most_repeats), block_words), "source-quotas")
    # A null source meets itself in the join as the text null does, apart from all other names.
    known = sources.select(_key("source"), "source_size", "target", "blocks", F.ceil(F.col("documents") / documents_in_shard).alias("shards"))
    place = F.xxhash64(F.lit(seed), "doc_id")
    laid = sized.withColumn("place", place).withColumn("key", _key("source")).join(known, "key").withColumn("shard", F.pmod("place", "shards"))
    quotas = save(_shard_quotas(laid), "shard-quotas")
    order = Window.partitionBy("key", "shard").orderBy(F.xxhash64("place"), "doc_id", "size")
    before = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("size")
    words = F.least(F.col("quota") * block_words, F.col("shard_size") * most_repeats)
    rounds = F.expr("words div shard_size")
    rest = F.greatest(F.lit(0), F.least("size", F.expr("words % shard_size") - F.col("before")))
    taken = F.when(F.col("size") > 0, rounds * F.col("size") + rest).otherwise(0).cast("long")
    placed = laid.join(quotas, ["key", "shard"]).withColumn("before", before).withColumn("words", words)
    return placed.select("doc_id", "source", "size", "source_size", "target", taken.alias("taken"), "shard")


def _words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _key(source: str) -> Column:
    return F.struct(F.col(source).isNull().alias("unknown"), F.coalesce(source, F.lit("")).alias("name")).alias("key")


def numbered(rows: DataFrame, *order: Column) -> DataFrame:
    """Add the row's number from 1 in the given order, counted in ranges so that no task sees all rows."""
    ranges = save(rows.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "ranges")
    sizes = ranges.groupBy("range").count()
    before = sizes.select("range", (F.sum("count").over(Window.orderBy("range")) - F.col("count")).alias("before"))
    number = F.col("before") + F.row_number().over(Window.partitionBy("range").orderBy(*order))
    return ranges.join(before, "range").withColumn("number", number).drop("range", "before")


def _weighted(sized: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Per source: its size, its number of documents and its weight."""
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    turn = (F.col("number") - 1) % len(weights)
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (turn + 1).cast("int"))
    return save(numbered(sources, F.col("source").isNull(), F.col("source")).withColumn("weight", weight), "weighted-sources")


def _targets(sources: DataFrame, most_repeats: int) -> DataFrame:
    """Add the target of every source: its share by weight, or all it can give if that is less.

    What full sources leave over is shared by weight among the others, until none is above what it can give.
    """
    limit = F.col("source_size") * most_repeats
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    share, full = 0.0, -1
    while True:
        is_full = limit <= F.col("weight") * share
        given, weight, now_full = sources.agg(
            F.sum(F.when(is_full, limit).otherwise(0)), F.sum(F.when(is_full, 0.0).otherwise(F.col("weight"))), F.count_if(is_full)
        ).first()
        if now_full == full or not weight:
            return sources.withColumn("target", F.least(limit.cast("double"), F.col("weight") * share))
        share, full = (total - given) / weight, now_full


def _apportion(sources: DataFrame, block_words: int) -> DataFrame:
    """Add each source's number of blocks: those with the highest quotients of target over 1, 3, 5 and so on.

    Of n blocks, a source with the share v gets no fewer than it would if all got v * (n - half the sources) / n, rounded,
    and no more than with a plus sign there. Only the quotients between are ranked: about two for each source.
    """
    parties, total = sources.agg(F.count("*"), F.sum("target")).first()
    blocks = round((total or 0) / block_words)
    share = F.col("target") / block_words
    fewest = F.greatest(F.lit(0), F.floor(share * (1 - parties / max(1, 2 * blocks)) + 0.5) - 1)
    most = F.floor(share * (1 + parties / max(1, 2 * blocks)) + 0.5) + 1
    bounds = sources.withColumn("fewest", fewest)
    nexts = bounds.select("source", "target", F.explode(F.sequence(F.col("fewest") + 1, most)).alias("block"))
    left = blocks - (bounds.agg(F.sum("fewest")).first()[0] or 0)
    quotient = F.col("target") / (2 * F.col("block") - 1)
    won = numbered(nexts, -quotient, F.col("source").isNull(), F.col("source")).filter(F.col("number") <= left)
    counts = won.groupBy(_key("source")).agg(F.count("*").alias("won"))
    return bounds.withColumn("key", _key("source")).join(counts, "key", "left").withColumn("blocks", F.col("fewest") + F.coalesce("won", F.lit(0))).drop("key", "won")


def _shard_quotas(laid: DataFrame) -> DataFrame:
    """Per shard: its size and its quota of the source's blocks, in proportion; quotas add up to the source's blocks."""
    shards = laid.groupBy("key", "shard", "source_size", "blocks").agg(F.sum("size").alias("shard_size"))
    until = F.sum("shard_size").over(Window.partitionBy("key").orderBy("shard"))
    # Decimals keep the product exact.
    upto = lambda words: F.floor(F.col("blocks").cast("decimal(19,0)") * words / F.greatest("source_size", F.lit(1)))
    return shards.withColumn("until", until).select("key", "shard", "shard_size", (upto(F.col("until")) - upto(F.col("until") - F.col("shard_size"))).cast("long").alias("quota"))
