"""Mixing sources to target weights by fixed-length blocks of words.

The texts of a source, one after another, are cut into blocks of equal length.  The mix has as
many slots as all sources' targets need.  Each output shard draws how many of its slots go to
which source, each source's slots walk its blocks in a pseudorandom order, and the blocks are
joined to the slots by their index.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.links import settled
from ledgerlake.llm.text import count_words, let

#: Words in a block, slots in an output shard, and documents that are numbered together.
BLOCK = 1024
SHARD = 512
GROUP = 4096
#: A source's words are taken so many times at most.
MOST_REPEATS = 3
#: Factors of the pseudorandom orders: primes that no number of blocks is a multiple of.
PRIMES = (1_000_000_000_039, 1_000_000_000_061, 1_000_000_000_063, 1_000_000_000_091)


def targets(sizes: DataFrame, weights: Sequence[int]) -> DataFrame:
    """source, source_size and target of each source: as many words as there are in all.

    Sources in code point order (null last) weigh ``weights``, over and over.  No target exceeds
    ``MOST_REPEATS`` times the source's size; what is above goes to the other sources by weight.
    So targets are weight times one common level or the limit, and sources are sorted by where
    they reach their limit to find that level.  There is one row per source from here on.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "place")
    before, everything = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rest = lambda column: F.sum(column).over(everything) - F.coalesce(F.sum(column).over(before), F.lit(0))
    total = F.sum("source_size").over(everything)
    level = (total - F.coalesce(F.sum("limit").over(before), F.lit(0))) / rest("weight")
    return (
        sources.withColumn("place", F.row_number().over(by_name) - 1)
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int")))
        .withColumn("limit", MOST_REPEATS * F.col("source_size"))
        .withColumn("level", level)
        .withColumn("level", F.first(F.when(F.col("limit") >= F.col("level") * F.col("weight") * (1 - 1e-12), F.col("level")), True).over(everything))
        .select("source", "place", "source_size", F.least("limit", F.col("level") * F.col("weight")).cast("double").alias("target"))
    )


def _streams(sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Each document with its first word's place in its source's stream of words.

    Documents are summed in groups of about ``GROUP`` and the groups' sums are added up, so a
    source with a large share of all rows is spread over many tasks.
    """
    groups = max(1, sizes.count() // GROUP)
    sizes = sizes.join(sources.select("source", "place"), sizes["source"].eqNullSafe(sources["source"])).drop("source")
    sizes = sizes.withColumn("group", F.pmod(F.xxhash64("id"), F.lit(groups)))
    sums = sizes.groupBy("place", "group").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("place").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("place", "group", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset"))
    own = Window.partitionBy("place", "group").orderBy("id", "row").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.withColumn("start", F.coalesce(F.sum("size").over(own), F.lit(0))).join(sums, ["place", "group"]).select(
        "row", "size", "place", (F.col("start") + F.col("offset")).alias("start")
    )


def _slots(sources: DataFrame, seed: int) -> DataFrame:
    """shard, place, repeat, block and words of every slot: which block it holds and how much of it."""
    words = F.round("target").cast("long")
    full = F.col("words") % F.col("source_size")
    quotas = (
        sources.where("source_size > 0")
        .withColumn("words", words)
        .withColumn("blocks", F.ceil(F.col("source_size") / BLOCK))
        .withColumn("slots", F.floor(F.col("words") / F.col("source_size")) * F.col("blocks") + F.ceil(full / BLOCK))
    )
    slots = F.sum("slots").over(Window.orderBy("place"))
    quotas = settled(quotas.withColumn("to", slots).withColumn("from", slots - F.col("slots")))
    n, most = quotas.agg(F.coalesce(F.max("to"), F.lit(0)), F.count("*")).first()
    # A draw is a number below n, and the source is the one whose share of [0, n) it falls in.
    # Shares and draws meet by equal cells of that range.
    cell = max(1, n // max(1, 4 * most))
    shares = quotas.where("slots > 0").withColumn(
        "cell", F.explode(F.sequence(F.floor(F.col("from") / cell), F.floor((F.col("to") - 1) / cell)))
    )
    draws = quotas.sparkSession.range(n).select(
        "id", F.floor(F.col("id") / SHARD).alias("shard"), F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(max(1, n))).alias("draw")
    )
    drawn = draws.withColumn("cell", F.floor(F.col("draw") / cell)).join(shares.select("cell", "place", "from", "to"), "cell")
    drawn = drawn.where("draw >= from and draw < to").select("id", "shard", "place")
    counts = drawn.groupBy("shard", "place").count()
    earlier = Window.partitionBy("place").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    counts = settled(counts.withColumn("before", F.coalesce(F.sum("count").over(earlier), F.lit(0))))
    in_shard = F.row_number().over(Window.partitionBy("shard", "place").orderBy("id")) - 1
    numbered = drawn.withColumn("k", in_shard).join(counts, ["shard", "place"]).select("shard", "place", (F.col("k") + F.col("before")).alias("k"))
    # Draws beyond a source's quota fall away, and what others lack fills the last shards.
    got = counts.groupBy("place").agg(F.sum("count").alias("got"))
    short = quotas.join(got, "place", "left").withColumn("got", F.coalesce("got", F.lit(0))).where("got < slots")
    short = short.select("place", F.explode(F.sequence("got", F.col("slots") - 1)).alias("k"))
    short = short.select((F.lit(n // SHARD + 1) + F.floor(F.col("k") / SHARD)).alias("shard"), "place", "k")
    return (
        numbered.unionByName(short)
        .join(quotas.select("place", "slots", "blocks", "source_size", "words"), "place")
        .where("k < slots")
        .withColumn("repeat", F.floor(F.col("k") / F.col("blocks")))
        .withColumn("nth", F.col("k") % F.col("blocks"))
        .select("shard", "place", "repeat", _shuffled(seed).alias("block"), _length().alias("words"))
    )


def _shuffled(seed: int) -> Column:
    """The block at a slot: all full blocks in pseudorandom order, then the short one at the end."""
    full = F.floor(F.col("source_size") / BLOCK)
    drawn = F.xxhash64("place", "repeat", F.lit(seed))
    factor = F.element_at(F.array(*map(F.lit, PRIMES)), (F.pmod(drawn, F.lit(len(PRIMES))) + 1).cast("int"))
    wide = lambda c: c.cast("decimal(19,0)")
    moved = (wide(factor) * wide(F.col("nth")) + wide(F.pmod(drawn, F.greatest(full, F.lit(1))))) % wide(full)
    return F.when(F.col("nth") < full, moved.cast("long")).otherwise(F.col("nth"))


def _length() -> Column:
    """Words of the block that the slot takes: all of it, but for the end of the last repeat."""
    left = F.col("words") - F.col("repeat") * F.col("source_size") - F.col("nth") * BLOCK
    return F.least(F.lit(BLOCK).cast("long"), left)


def mix(docs: DataFrame, weights: Sequence[int], seed: int = 17, text: str = "text", source: str = "source",
        key: str = "doc_id") -> tuple[DataFrame, DataFrame]:
    """Plan a mix of all texts with the sources in proportion to ``weights``.

    Returns two tables.  Documents: row (a number for each row), id (the key), size, source_size,
    target.  Pieces: row, shard, repeat, first and last: words ``first`` to ``last - 1`` of the
    document go into that shard.  Word counts of each source meet its target to the word, and no
    word is taken more than ``MOST_REPEATS`` times.  Null sources are one source; null and empty
    texts have size 0 and no pieces; equal inputs give equal mixes.
    """
    sizes = settled(
        docs.select(
            F.col(key).alias("id"), F.col(source).cast("string").alias("source"), count_words(F.col(text)).alias("size"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    sources = settled(targets(sizes, weights))
    at = F.floor(F.col("start") / BLOCK)
    end = F.col("start") + F.col("size")
    parts = (
        _streams(sizes.where("size > 0"), sources)
        .withColumn("block", F.explode(F.sequence(at, F.floor((end - 1) / BLOCK))))
        .withColumn("skip", F.col("block") * BLOCK - F.col("start"))
    )
    first, last = F.greatest(F.lit(0), "skip"), F.least("size", F.col("skip") + F.col("words"))
    pieces = (
        parts.join(_slots(sources, seed), ["place", "block"])
        .select("row", "shard", "repeat", first.alias("first"), last.alias("last"))
        .where("last > first")
    )
    shown = sizes.join(sources, sizes["source"].eqNullSafe(sources["source"])).select("row", "id", "size", "source_size", "target")
    return shown, pieces


def words_taken(docs: DataFrame, weights: Sequence[int], key: str = "doc_id") -> DataFrame:
    """``key``, size, source_size, target and taken: how many words of each document the mix takes."""
    shown, pieces = mix(docs, weights, key=key)
    taken = pieces.groupBy("row").agg(F.sum(F.col("last") - F.col("first")).alias("taken"))
    return shown.join(taken, "row", "left").select(
        F.col("id").alias(key), "size", "source_size", "target", F.coalesce("taken", F.lit(0).cast("long")).alias("taken")
    )


def mixed_documents(docs: DataFrame, weights: Sequence[int], text: str = "text", key: str = "doc_id") -> DataFrame:
    """The mix as documents: a row for each repeat of a text, holding the words taken in it.

    All columns of ``docs`` are kept.  A text that is taken whole stays as it is; of others, the
    words taken stay in order with the white space after them.
    """
    docs = settled(docs)  # row numbers below must name the same rows in both reads
    shown, pieces = mix(docs, weights, text=text, key=key)
    ranges = pieces.groupBy("row", "repeat").agg(
        F.sort_array(F.collect_list(F.struct("first", "last"))).alias("_ranges"), F.sum(F.col("last") - F.col("first")).alias("_taken")
    )
    chosen = ranges.join(shown.select("row", "size"), "row").select(F.col("row").alias("_row"), "_ranges", (F.col("_taken") == F.col("size")).alias("_whole"))
    cut = lambda found: F.array_join(
        F.flatten(F.transform("_ranges", lambda r: F.slice(found, (r["first"] + 1).cast("int"), (r["last"] - r["first"]).cast("int")))), ""
    )
    some = let(F.regexp_extract_all(F.col(text), F.lit(r"([^\x20\x09-\x0D]+[\x20\x09-\x0D]*)")), cut)
    rows = docs.withColumn("_row", F.monotonically_increasing_id()).join(chosen, "_row")
    return rows.withColumn(text, F.when(F.col("_whole"), F.col(text)).otherwise(some)).select(docs.columns)
