"""Phrases whose words occur together more often than apart, counted exactly in quotient filters.

A phrase is packed as the 64-bit numbers of its words.  An invertible step turns the first number
into an evenly spread quotient; the others stay as the remainder, so a phrase can be read back and
no two share a counter.  Tasks count phrases in sorted filters of their own, which are cut by
quotient and merged.  Each length is counted only where its shorter parts are frequent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.bpe import in_slices
from ledgerlake.llm.links import Scratch

#: What ends a piece of text; phrases don't reach across.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
#: Bits of the table that tells which shorter phrases may be frequent, 8 MB; a full one only costs time.
TABLE_BITS = 26
#: Words in one cut of the merged filters, on average and at most, were all of them different.
CUT = 1 << 22

_PLAIN = bytes.maketrans(bytes(range(65, 91)) + PIECE_ENDS, bytes(range(97, 123)) + b"." * len(PIECE_ENDS))
_END = np.uint64(xxhash.xxh3_64_intdigest(b"."))


def _split(text: str) -> list[bytes]:
    """The words of a text with A-Z in lower case, and a full stop, which no word has, after each piece."""
    return text.encode().translate(_PLAIN).replace(b".", b" . ").split()


def _numbers(texts: list[str]) -> tuple[list[bytes], np.ndarray]:
    words = [w for t in texts for w in (*_split(t), b".")]
    return words, np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def _spread(rest: list[np.ndarray]) -> np.ndarray | np.uint64:
    """What the remainder adds to the first word's number to make the quotient."""
    added = np.uint64(0)
    for number in rest[::-1]:
        added = _mix(number + added)
    return added


class QuotientFilter:
    """Exact counts of packed phrases: rows of ``parts`` (quotient, then the remainder) in sorted order."""

    def __init__(self, parts: list[np.ndarray], counts: np.ndarray | None = None):
        order = np.argsort(parts[0])
        same = lambda p: p[1:] == p[:-1]
        if any(np.any(same(parts[0][order]) & ~same(p[order])) for p in parts[1:]):  # phrases that share a quotient
            order = np.lexsort(parts[::-1])
        parts = [p[order] for p in parts]
        new = np.flatnonzero(np.r_[True, ~np.logical_and.reduce([same(p) for p in parts])][: len(order)])
        self.parts = [p[new] for p in parts]
        self.counts = np.diff(np.r_[new, len(order)]) if counts is None else np.add.reduceat(counts[order], new) if len(new) else counts

    @classmethod
    def of(cls, words: list[np.ndarray]) -> QuotientFilter:
        return cls([words[0] + _spread(words[1:]), *words[1:]])

    def words(self) -> list[np.ndarray]:
        return [self.parts[0] - _spread(self.parts[1:]), *self.parts[1:]]

    def cuts(self, bits: int) -> Iterator[tuple[int, bytes, bytes]]:
        """The filter cut by the first ``bits`` of the quotient; counters are as wide as the largest needs."""
        place = (self.parts[0] >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(self.counts), np.int64)
        starts = np.flatnonzero(np.r_[True, place[1:] != place[:-1]][: len(place)])
        for start, end in zip(starts, [*starts[1:], len(place)]):
            counts = self.counts[start:end]
            yield int(place[start]), b"".join(p[start:end].tobytes() for p in self.parts), counts.astype(np.min_scalar_type(counts.max())).tobytes()

    @classmethod
    def merged(cls, length: int, cuts: list[tuple[bytes, bytes]]) -> QuotientFilter:
        parts = [np.frombuffer(p, np.uint64).reshape(length, -1) for p, _ in cuts]
        counts = [np.frombuffer(c, f"u{len(c) // p.shape[1]}").astype(np.int64) for p, (_, c) in zip(parts, cuts)]
        return cls(list(np.concatenate(parts, axis=1)), np.concatenate(counts))


def _table(numbers: DataFrame) -> np.ndarray:
    """One bit for each value of the first ``TABLE_BITS`` bits, set where ``numbers`` have it."""
    at = F.shiftrightunsigned("number", 64 - TABLE_BITS).alias("at")
    filled = numbers.select(at).groupBy(F.shiftright("at", 6).alias("place")).agg(F.expr("bit_or(shiftleft(1L, cast(at & 63 as int)))").alias("bits")).toArrow()
    table = np.zeros(1 << TABLE_BITS - 6, np.int64)
    table[filled["place"].to_numpy()] = filled["bits"].to_numpy()
    return table.view(np.uint64)


def _in_table(table: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    at = numbers >> np.uint64(64 - TABLE_BITS)
    return (table[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)


def _counted(docs: DataFrame, length: int, least: int, bits: int, shorter: DataFrame | None) -> DataFrame:
    """lang, w0 and so on, and n of all phrases of ``length`` words that occur ``least`` times.

    ``shorter`` has the quotients of all phrases with one word less that do.
    """
    table = docs.sparkSession.sparkContext.broadcast(_table(shorter)) if shorter is not None else None

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch.column(0).unique().to_pylist():
                texts = batch.filter(pc.equal(batch.column(0), lang)).column(1)
                for some in in_slices(t.as_py() for t in texts):
                    _, numbers = _numbers(some)
                    windows = [numbers[i : len(numbers) - length + 1 + i] for i in range(length)]
                    kept = np.logical_and.reduce([w != _END for w in windows])
                    if table is not None:
                        parts = [windows[i : i + length - 1] for i in range(2)]
                        kept &= np.logical_and.reduce([_in_table(table.value, p[0] + _spread(p[1:])) for p in parts])
                    cuts = list(QuotientFilter.of([w[kept] for w in windows]).cuts(bits))
                    columns = list(zip(*cuts)) or [[], [], []]
                    types = pa.int32(), pa.binary(), pa.binary()
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(cuts), pa.string()), *map(pa.array, columns, types)], ["lang", "cut", "parts", "counts"])

    def merge(cuts: pa.Table) -> pa.Table:
        merged = QuotientFilter.merged(length, list(zip(cuts["parts"].to_pylist(), cuts["counts"].to_pylist())))
        frequent = merged.counts >= least
        words = [pa.array(w[frequent].view(np.int64)) for w in merged.words()]
        lang = pa.array([cuts["lang"][0].as_py()] * int(frequent.sum()), pa.string())
        quotient = pa.array(merged.parts[0][frequent].view(np.int64))
        return pa.table([lang, *words, quotient, pa.array(merged.counts[frequent])], names=["lang", *[f"w{i}" for i in range(length)], "number", "n"])

    words = ", ".join(f"w{i} long" for i in range(length))
    filters = docs.mapInArrow(count, "lang string, cut int, parts binary, counts binary")
    return filters.groupBy("lang", "cut").applyInArrow(merge, f"lang string, {words}, number long, n long")


def _spelled(docs: DataFrame, numbers: DataFrame) -> DataFrame:
    """number and word for the word numbers given; two words with one number are an error."""
    table = docs.sparkSession.sparkContext.broadcast(_table(numbers))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: set[bytes] = set()
        for batch in batches:
            for some in in_slices(t.as_py() for t in batch.column(1)):
                words, found = _numbers(some)
                new = {words[i]: found[i] for i in np.flatnonzero(_in_table(table.value, found) & (found != _END))}
                new = {w: i for w, i in new.items() if w not in known}
                known = (known if len(known) < 1_000_000 else set()) | new.keys()
                yield pa.RecordBatch.from_arrays([pa.array(np.array([*new.values()], np.uint64).view(np.int64)), pa.array([w.decode() for w in new], pa.string())], ["number", "word"])

    found = docs.mapInArrow(find, "number long, word string").join(numbers.distinct(), "number", "left_semi")
    word = F.when(F.min("word") == F.max("word"), F.min("word")).otherwise(F.raise_error(F.lit("two words share a number")))
    return found.groupBy("number").agg(word.alias("word"))


def _score(a: str, left: str, right: str) -> Column:
    """floor(1,000,000 a² / (left right)), exact for counts up to 10^15."""
    return F.expr(f"(cast({a} as decimal(15,0)) * cast({a} as decimal(15,0)) * 1000000BD) div (cast({left} as decimal(18,0)) * cast({right} as decimal(18,0)))")


def collocations(docs: DataFrame, least: int = 10, limit: int = 2000, covered: int = 50, text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``limit`` best phrases of two or three words in each language.

    Returns lang, rank, phrase, a (how often it occurs), l and r (how often the parts at its
    weakest cut do), n (words of the language) and score: a million times a² / (l r).  Phrases occur
    ``least`` times or more; those found inside a longer one in ``covered`` percent of cases or more are left
    out.  Null texts are empty, a null language is ``und``; repeated rows count each; other columns are ignored.
    Words are told apart by 64-bit numbers; those of the phrases returned are checked to be of one word each.
    """
    steps = Scratch(docs.sparkSession)
    docs = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    totals = steps.keep(docs.groupBy("lang").agg(F.sum(F.regexp_count("text", F.lit(r"[^\x20\x09.,;:!?\x0A-\x0D]+"))).cast("long").alias("total")), "totals")
    bits = max(0, int((totals.agg(F.sum("total")).first()[0] or 0) // CUT)).bit_length()
    words = steps.keep(_counted(docs, 1, least, bits, None), "words")
    pairs = steps.keep(_counted(docs, 2, least, bits, words.select("number")), "pairs")
    triples = steps.keep(_counted(docs, 3, least, bits, pairs.select("number")), "triples")

    count = lambda table, name, *at: table.select("lang", *[F.col(f"w{i}").alias(f"w{j}") for i, j in enumerate(at)], F.col("n").alias(name))
    longer = triples.select("lang", F.inline(F.array(F.struct("w0", "w1"), F.struct(F.col("w1").alias("w0"), F.col("w2").alias("w1")))), "n")
    longer = longer.groupBy("lang", "w0", "w1").agg(F.max("n").alias("longer"))
    open_pairs = pairs.join(longer, ["lang", "w0", "w1"], "left").where(f"longer is null or 100 * longer < {covered} * n")
    cut = lambda k, left, right: F.struct(_score("n", left, right).alias("score"), F.lit(k).alias("k"), F.col(left).alias("l"), F.col(right).alias("r"))
    two = open_pairs.join(count(words, "l", 0), ["lang", "w0"]).join(count(words, "r", 1), ["lang", "w1"])
    two = two.select("lang", F.array("w0", "w1").alias("words"), "n", cut(1, "l", "r").alias("cut"))
    three = triples.join(count(words, "l1", 0), ["lang", "w0"]).join(count(pairs, "r1", 1, 2), ["lang", "w1", "w2"])
    three = three.join(count(pairs, "l2", 0, 1), ["lang", "w0", "w1"]).join(count(words, "r2", 2), ["lang", "w2"])
    three = three.select("lang", F.array("w0", "w1", "w2").alias("words"), "n", F.least(cut(1, "l1", "r1"), cut(2, "l2", "r2")).alias("cut"))
    scored = two.union(three).select("lang", "words", F.col("n").alias("a"), "cut.l", "cut.r", "cut.score")

    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    tied = steps.keep(scored.withColumn("rank", F.rank().over(best)).where(F.col("rank") <= limit).drop("rank"), "tied")
    places = tied.select("lang", "words", F.posexplode("words").alias("at", "number"))
    spelled = places.join(_spelled(docs, places.select("number")), "number").groupBy("lang", "words")
    phrases = spelled.agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ").alias("phrase"))
    named = tied.join(phrases, ["lang", "words"]).join(totals, "lang")
    ranked = named.withColumn("rank", F.row_number().over(best.orderBy(F.desc("score"), F.desc("a"), "phrase"))).where(F.col("rank") <= limit)
    result = steps.keep(ranked.select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score"), "result")
    steps.drop("totals", "words", "pairs", "triples", "tied")
    return result
