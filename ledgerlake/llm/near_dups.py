"""Near-duplicate documents by MinHash with tensored banding, confirmed on whole shingle sets.

Documents with similar word shingles should meet under one of many table keys.  The keys are
pairs of values from two small collections, so few hash values make many tables, and only
documents that share a value in both collections get any key at all.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.batches import slices
from ledgerlake.llm.links import Scratch, components

#: Two sets that are just similar enough share no table key at most so often.
MISS_RATE = 1e-5
#: Each value of the one collection is paired with so many of the other.
PARTNERS = 4


def miss_rate(similarity: float, values: int, minimums: int) -> float:
    """How often two sets share no table key: no value of the one collection is shared along with a partner.

    The collections are gone through in a circle.  A state is how many values ago the first
    collection last had a shared one; up to ``PARTNERS`` ago, the second must not share its value.
    """
    shared = similarity**minimums
    steps = np.zeros((PARTNERS + 1, PARTNERS + 1))
    for ago in range(PARTNERS + 1):
        further = min(ago + 1, PARTNERS)
        steps[ago, 0] = shared * (1 - shared)
        steps[ago, further] += (1 - shared) * (1 if further == PARTNERS else 1 - shared)
    return float(np.trace(np.linalg.matrix_power(steps, values)))


@lru_cache
def table_sizes(percent: int) -> tuple[int, int]:
    """Values in each collection, and minimums combined in a value, for sets as similar as ``percent``.

    More minimums keep less similar sets apart, as long as similar ones share two values in five.
    """
    if not 0 < percent <= 100:
        raise ValueError(f"percent must be from 1 to 100, not {percent}")
    minimums = max(n for n in range(1, 5) if n == 1 or (percent / 100) ** n >= 0.4)
    values = PARTNERS
    while miss_rate(percent / 100, values, minimums) > MISS_RATE:
        values += 1
    return values, minimums


@lru_cache
def _seeds(n: int) -> np.ndarray:
    return np.random.default_rng(20).integers(0, 1 << 31, n, np.uint32) * np.uint32(2) + np.uint32(1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted hashes of the distinct ``size``-word shingles of a whole text, A-Z in lower case.

    A text with fewer words is one shingle; a text without words has none.
    """
    words = (text or "").encode().lower().split()  # on bytes, both know ASCII only
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    joined = np.full(max(len(words) - size + 1, min(len(words), 1)), len(words) if len(words) < size else size, np.uint64)
    for i in range(min(size, len(words))):
        joined = _mix(joined * np.uint64(0xD6E8FEB86659FD93) + hashes[i : i + len(joined)])
    return np.unique(joined)


def band_values(found: np.ndarray, percent: int) -> np.ndarray:
    """The values of both collections for one shingle set."""
    n_values, minimums = table_sizes(percent)
    seeds = _seeds(2 * n_values * minimums)
    least = np.full(len(seeds), np.iinfo(np.uint32).max, np.uint32)
    high = (found >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(high), 4096):
        np.minimum(least, (high[i : i + 4096] * seeds[:, None]).min(axis=1), out=least)
    values = np.arange(2 * n_values, dtype=np.uint64)
    for column in least.reshape(2 * n_values, minimums).T:
        values = _mix(values * np.uint64(0xD6E8FEB86659FD93) + column)
    return values.view(np.int64)


def partners(n_values: int) -> list[tuple[int, int]]:
    """Places of the two values that make each table key."""
    return [(i, n_values + (i + step) % n_values) for i in range(n_values) for step in range(PARTNERS)]


def parities(found: np.ndarray) -> np.ndarray:
    """One bit for each remainder of the shingle hashes: whether an odd number of them has it.

    Where the bits of two sets differ, the sets differ too, so they differ in at least as many shingles.
    """
    bits = 64 << min(max(len(found) - 1, 0) // 16, 127).bit_length()
    odd = np.bincount((found & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _differing(a: Column, b: Column) -> Column:
    """In how many bits two sets' parities differ; the longer ones are folded to the length of the others."""
    size = F.least(F.size(a), F.size(b))
    xor = lambda x, y: x.bitwiseXOR(y)
    halved = lambda x: F.zip_with(F.slice(x, F.lit(1), size), F.slice(x, size + 1, size), xor)
    folded = lambda x: F.when(F.size(x) == size, x).otherwise(halved(x))
    differences = F.transform(F.zip_with(folded(a), folded(b), xor), lambda x: F.bit_count(x))
    # Four times the length or more can't be folded once; such sets are told apart by their sizes.
    return F.when(F.greatest(F.size(a), F.size(b)) > 2 * size, 0).otherwise(F.aggregate(differences, F.lit(0), lambda n, x: n + x))


def _sets(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """id, n_shingles, digest of the shingle set, and for other than empty sets band values and parities."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            sets = [shingles(t.as_py(), size) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(list(map(len, sets)), pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                    pa.array([band_values(s, percent) if len(s) else None for s in sets], pa.list_(pa.int64())),
                    pa.array([parities(s) if len(s) else None for s in sets], pa.list_(pa.int64())),
                ],
                ["id", "n_shingles", "digest", "bands", "odd"],
            )

    return docs.mapInArrow(run, "id long, n_shingles long, digest binary, bands array<long>, odd array<long>")


def _shared_values(nodes: DataFrame, first: int, n: int) -> DataFrame:
    """id and a map of place to value, for the nodes that share any of ``n`` values from place ``first`` on."""
    values = nodes.select("id", F.posexplode(F.slice("bands", first + 1, n)).alias("at", "value"))
    shared = values.groupBy("value").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    own = values.join(shared.select("value"), "value").groupBy("id")
    return own.agg(F.map_from_entries(F.collect_list(F.struct(F.col("at") + first, "value"))).alias("values"))


def _table_keys(nodes: DataFrame, percent: int, steps: Scratch) -> DataFrame:
    """key and id of all sets that share a value with another in both collections.

    The second collection is only gone through for sets that share a value of the first.
    """
    n_values = table_sizes(percent)[0]
    first = steps.keep(_shared_values(nodes, 0, n_values), "first")
    second = _shared_values(nodes.join(first.select("id"), "id", "left_semi"), n_values, n_values)
    own = first.join(second.withColumnRenamed("values", "others"), "id").select("id", F.map_concat("values", "others").alias("values"))
    met = lambda i, j: F.map_contains_key("values", F.lit(i)) & F.map_contains_key("values", F.lit(j))
    keys = F.array(*[F.when(met(i, j), F.xxhash64(F.try_element_at("values", F.lit(i)), F.try_element_at("values", F.lit(j)))) for i, j in partners(n_values)])
    return own.select(F.explode(F.array_compact(keys)).alias("key"), "id")


def _confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int, steps: Scratch) -> DataFrame:
    """The pairs (``a``, ``b``) whose whole shingle sets are similar enough."""

    def similar(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets, kept = lru_cache(maxsize=8)(lambda text: shingles(text, size)), []
        for a, b in zip(batch.column("text_a"), batch.column("text_b")):
            own, other = shingles(a.as_py(), size), sets(b.as_py())
            common = len(np.intersect1d(own, other, assume_unique=True))
            kept.append(100 * common >= percent * (len(own) + len(other) - common))
        return batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(similar, batches)  # unlike a loop, it lets go of a batch before it reads the next

    ends = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    needed = steps.keep(texts.join(ends, "id"), "texts")
    return (
        pairs.join(needed.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
        .join(needed.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
        .select("a", "b", "text_a", "text_b")
        .mapInArrow(run, "a long, b long")
    )


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Groups of documents linked by similar sets of ``size``-word shingles.

    Two documents are linked if 100 times the shingles they share is at least ``percent`` times
    the shingles of both; of pairs right at that bound, one in 100,000 may be missed.  Returns ``key``, n_shingles, component_id (the smallest key that links
    lead to) and kept (it is that one) for every row.  Texts without words are linked with
    nothing.  Keys are integers that name one text each; repeated rows get the same answer.  Rows
    without a key are linked only to an equal set that has one, and kept if there is none.

    Equal sets are one node.  Under each table key, the node with the smallest id is compared with
    all others and then leaves; keys whose nodes are all in one component are done.  Later rounds
    take eight times as many nodes at once from the keys that are left.  So a large group of copies
    costs one comparison each, and yet no two nodes that met are left untold.  Most comparisons end
    with a few bits per set, which show how many shingles differ at least; whole texts decide the rest.
    """
    steps = Scratch(docs.sparkSession)
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    sets = steps.keep(_sets(texts, size, percent), "sets")
    nodes = steps.keep(
        sets.where("n_shingles > 0 and id is not null")
        .groupBy("digest")
        .agg(F.min(F.struct("id", F.col("n_shingles").alias("n"), "bands", "odd")).alias("s"))
        .select("digest", "s.*"),
        "nodes",
    )
    keys = _table_keys(nodes, percent, steps).join(nodes.select("id", "n", "odd"), "id").withColumn("component", F.col("id"))
    members = steps.keep(keys, "members")
    steps.drop("first")
    labels, hubs = None, 1
    similar = (100 * F.least("n", "hub_n") >= percent * F.greatest("n", "hub_n")) & (
        (100 + percent) * _differing(F.col("odd"), F.col("hub_odd")) <= (100 - percent) * (F.col("n") + F.col("hub_n"))
    )
    while True:
        slot = F.pmod(F.xxhash64("id", F.lit(hubs)), F.lit(hubs)).alias("slot")
        chosen = members.groupBy("key", slot).agg(
            F.min(F.struct("id", "n", "component", "odd")).alias("hub"), F.min("component").alias("low"), F.max("component").alias("high")
        )
        still_open = chosen.groupBy("key").agg(F.min("low").alias("low"), F.max("high").alias("high")).where("low < high")
        chosen = steps.keep(
            chosen.join(still_open.select("key"), "key").select("key", *[F.col(f"hub.{c}").alias(f"hub_{c}") for c in ("id", "n", "component", "odd")]),
            "chosen",
        )
        if chosen.isEmpty():
            break
        pairs = (
            members.alias("m")
            .join(chosen.alias("c"), (F.col("m.key") == F.col("c.key")) & (F.col("component") != F.col("hub_component")) & similar)
            .select(F.greatest("id", "hub_id").alias("a"), F.least("id", "hub_id").alias("b"))
            .distinct()
        )
        pairs = steps.keep(pairs, "pairs")
        links = steps.keep(_confirmed(pairs, texts, size, percent, steps), "links")
        been_hub = chosen.select("key", F.col("hub_id").alias("id"))
        members = members.join(been_hub, ["key", "id"], "left_anti").join(chosen.select("key").distinct(), "key", "left_semi")
        if not links.isEmpty():
            if labels is not None:
                links = links.union(labels.select("node", "component"))
            labels = steps.keep(components(links), "labels")
            members = members.drop("component").join(labels, F.col("id") == labels["node"], "left").select(
                "key", "id", "n", "odd", F.coalesce("component", "id").alias("component")
            )
        members = steps.keep(members, "members")
        hubs *= 8
    found = nodes.select("digest", F.col("id").alias("node"))
    if labels is not None:
        found = found.join(labels, "node", "left").select("digest", F.coalesce("component", "node").alias("component"))
    else:
        found = found.select("digest", F.col("node").alias("component"))
    component = F.coalesce("component", "id")
    result = steps.keep(
        sets.join(found, "digest", "left").select(
            F.col("id").alias(key), "n_shingles", component.alias("component_id"),
            F.coalesce(component == F.col("id"), component.isNull()).alias("kept"),
        ),
        "result",
    )
    steps.drop("sets", "nodes", "members", "chosen", "pairs", "texts", "links", "labels")
    return result
