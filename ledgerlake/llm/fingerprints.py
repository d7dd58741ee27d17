"""Document fingerprints by context-triggered piecewise hashing.

A rolling hash of the last bytes decides where a text is cut into pieces, and each piece gives
one letter of a signature.  An edit changes the letters of the pieces it touches and no others.
Signatures are made for a block size and its double, so that texts whose lengths differ somewhat
still share a block size, and are compared by edit distance.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
#: Bytes that the rolling hash looks back on.
WINDOW = 7
#: Letters of a signature at most; the last one covers what is left of the text.
LENGTH = 64
SMALLEST_BLOCK = 3
#: Signatures with no run of so many letters in common (or a whole shorter one) count as unlike.
COMMON_RUN = 4


def _rolling(data: np.ndarray) -> np.ndarray:
    """A hash of the last ``WINDOW`` bytes at every position."""
    sums = np.zeros(len(data), np.uint32)
    for back in range(min(WINDOW, len(data))):
        sums[back:] += data[: len(data) - back] * np.uint32(pow(0x9E3779B1, back + 1, 1 << 32))
    return (sums ^ (sums >> np.uint32(15))) * np.uint32(0x85EBCA77) >> np.uint32(3)


def _signature(data: bytes, cuts: np.ndarray) -> str:
    ends = [*(cuts[: LENGTH - 1] + 1).tolist(), len(data)]
    view = memoryview(data)
    return "".join(LETTERS[zlib.crc32(view[a:b]) & 63] for a, b in zip([0, *ends], ends) if b > a)


def fingerprint(text: str) -> str:
    """``block size:signature:signature at twice the block size``; equal texts have equal ones."""
    data = text.encode()
    block = SMALLEST_BLOCK
    while block * LENGTH < len(data):
        block *= 2
    hashes = _rolling(np.frombuffer(data, np.uint8).astype(np.uint32))
    # Cuts at a block size are also cuts at half of it.
    cuts = np.flatnonzero(hashes % np.uint32(block) == block - 1)
    while block > SMALLEST_BLOCK and len(cuts) < LENGTH // 2 - 1:
        block //= 2
        cuts = np.flatnonzero(hashes % np.uint32(block) == block - 1)
    double = cuts[hashes[cuts] % np.uint32(2 * block) == 2 * block - 1]
    return f"{block}:{_signature(data, cuts)}:{_signature(data, double)}"


def edit_distance(a: str, b: str) -> int:
    """Insertions, deletions and substitutions between two signatures.

    One column of the distance table is held as two bit sets: where it rises and where it falls.
    """
    if not a or not b:
        return len(a) + len(b)
    full, top = (1 << len(a)) - 1, 1 << (len(a) - 1)
    places: dict[str, int] = {}
    for i, letter in enumerate(a):
        places[letter] = places.get(letter, 0) | 1 << i
    rise, fall, distance = full, 0, len(a)
    for letter in b:
        equal = places.get(letter, 0)
        flat = (((equal & rise) + rise) ^ rise) | equal | fall
        up, down = fall | ~(flat | rise) & full, rise & flat
        distance += bool(up & top) - bool(down & top)
        up, down = (up << 1 | 1) & full, down << 1 & full
        rise, fall = down | ~(flat | up) & full, up & flat
    return distance


def _likeness(a: str, b: str) -> float:
    run = min(COMMON_RUN, len(a), len(b))
    runs = {a[i : i + run] for i in range(len(a) - run + 1)}
    if not run or not any(b[i : i + run] in runs for i in range(len(b) - run + 1)):
        return 0.0
    return 1 - edit_distance(a, b) / max(len(a), len(b))


def compare(a: str, b: str) -> float:
    """Likeness of two fingerprints: 1 if equal, 0 if no block size fits both."""
    if a == b:
        return 1.0
    (size_a, *own), (size_b, *other) = a.split(":"), b.split(":")
    signatures = {int(size_a) << i: s for i, s in enumerate(own)}
    return max((_likeness(signatures[k], s) for i, s in enumerate(other) if (k := int(size_b) << i) in signatures), default=0.0)


def add_fingerprints(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key`` and fingerprint of every whole text; a null text counts as an empty one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = pa.array([fingerprint(t or "") for t in batch.column(1).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), made], ["key", "fingerprint"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(run, f"key {rows.schema[0].dataType.simpleString()}, fingerprint string").withColumnRenamed(
        "key", key
    )


def _range_starts(ids: DataFrame, rows: int = 2000, most: int = 10_000) -> list[int]:
    """Ids that split all into ranges of about ``rows`` rows, or ``most`` larger ranges; the first is the smallest."""
    least, n = ids.agg(F.min("id"), F.count("*")).first()
    if not n:
        return []
    ranges = min(most, n // rows)
    step = max(1, n // (20 * (ranges + 1)))
    some = sorted({r["id"] for r in ids.where(F.pmod(F.xxhash64("id"), F.lit(step)) == 0).collect()}) if ranges else []
    return [least, *(i for i in some[10::20] if i > least)]


def compare_with_edits(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """How fingerprints follow edits: each text against itself half rewritten, and against the next.

    The edited text has its last half replaced by the start of the next document's text; documents
    follow each other by their integer ``key``, the first after the last, equal keys by text.  Null
    keys come last and null texts count as empty.  Returns ``key``, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited and near_next for every row.

    Documents are dealt into ranges of keys.  The first document of each range also goes to the
    range before, so every neighbour is at hand and no task sees more than its ranges.
    """
    last_id = (1 << 63) - 1
    rows = docs.select(
        F.col(key).cast("long").alias("key"),
        F.coalesce(F.col(key).cast("long"), F.lit(last_id)).alias("id"),
        F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"),
    )
    starts = np.array(_range_starts(rows.select("id")), np.int64)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_numpy()
            part = np.searchsorted(starts, ids, "right") - 1
            made = pa.array([fingerprint(t) for t in batch.column("text").to_pylist()], pa.string())
            first = np.flatnonzero(starts[part] == ids)
            for take, to, after in ((np.arange(len(ids)), part, False), (first, (part[first] - 1) % len(starts), True)):
                some = batch.take(pa.array(take))
                yield pa.RecordBatch.from_arrays(
                    [*some.columns, made.take(pa.array(take)), pa.array(to, pa.int64()), pa.array([after] * len(take), pa.bool_())],
                    [*batch.schema.names, "fingerprint", "part", "after"],
                )

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if before and before["part"] == row["part"] and not before["after"]:
                    own, size = before["text"], len(before["text"])
                    edited = own[: size - size // 2] + row["text"][: size // 2]
                    mark = fingerprint(edited)
                    out.append({
                        "key": before["key"], "n_chars": size, "edited_sha256": sha256(edited.encode()).hexdigest(),
                        "fingerprint": before["fingerprint"], "edited_fingerprint": mark,
                        "near_edited": compare(before["fingerprint"], mark),
                        "near_next": compare(before["fingerprint"], row["fingerprint"]),
                    })
                before = row
            yield pa.RecordBatch.from_pylist(out, schema)

    strings = ("edited_sha256", "fingerprint", "edited_fingerprint")
    schema = pa.schema([("key", pa.int64()), ("n_chars", pa.int64()), *((n, pa.string()) for n in strings),
                        ("near_edited", pa.float64()), ("near_next", pa.float64())])
    dealt = rows.mapInArrow(deal, "key long, id long, text string, fingerprint string, part long, after boolean")
    ordered = dealt.repartition("part").sortWithinPartitions("part", "after", "id", "text")
    return ordered.mapInArrow(
        compared,
        "key long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double",
    ).withColumnRenamed("key", key)
