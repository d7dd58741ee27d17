"""Substring deduplication by content-defined chunks.

A gear hash rolls over the bytes of a text and cuts it after some words, wherever they stand, so
a passage falls into the same chunks in every document, whatever comes before it.  Chunks are
compared by digest, and long runs of chunks whose neighbours also stand together in an earlier
document are removed.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: One random number per byte value.
GEAR = np.random.default_rng(9).integers(0, 1 << 32, 256, np.uint32)
#: Of the hash, these bits must be 0 after a word for a cut: one word in four, seen over 16 bytes.
CUT_BITS = np.uint32(0b11 << 14)
_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True


def cuts(data: bytes) -> list[int]:
    """Where the chunks of a text end; each ends after white space or with the text."""
    codes = np.frombuffer(data, np.uint8)
    # The hash is shifted left by one for every byte: after 2 n bytes, it is the hash of the last
    # n plus that of the n before them, shifted by n.
    hashes, n = GEAR[codes], 1
    while n < 16 and n < len(hashes):
        hashes[n:] = hashes[n:] + (hashes[:-n] << np.uint32(n))
        n *= 2
    ends = (np.flatnonzero(_WHITE[codes] & ((hashes & CUT_BITS) == 0)) + 1).tolist()
    return ends if not data or ends and ends[-1] == len(data) else [*ends, len(data)]


def chunks(data: bytes) -> tuple[list[int], list[int]]:
    """End and 64-bit digest of each chunk; white space at its end doesn't count.

    A chunk that comes several times in a row is one chunk with all of them, so that a word said
    over and over is not taken for a passage of every text that has the word.
    """
    ends = cuts(data)
    digest = lambda a, b: xxhash.xxh3_64_intdigest(data[a:b].rstrip()) - (1 << 63)
    digests = [digest(a, b) for a, b in zip([0, *ends], ends)]
    last = [i for i in range(len(ends)) if i + 1 == len(ends) or digests[i] != digests[i + 1]]
    if len(last) < len(ends):
        starts = [0, *(ends[i] for i in last)]
        digests = [digests[i] if i == k + 1 else digest(a, ends[i]) for k, i, a in zip([-1, *last], last, starts)]
        ends = [ends[i] for i in last]
    return ends, digests


def links(data: bytes, min_words: int) -> list[tuple[int, int, int]]:
    """What an earlier text must have for a passage: start and end in bytes, and digest, in order.

    Each is two neighbouring chunks, so that common phrases from many texts don't add up to a
    passage.  A chunk with ``min_words`` words or more counts alone as well.
    """
    ends, digests = chunks(data)
    found, starts = [], [0, *ends]
    for i, (start, end, digest) in enumerate(zip(starts, ends, digests)):
        if end - start >= 2 * min_words - 1 and len(data[start:end].split()) >= min_words:
            found.append((start, end, digest))
        if i + 1 < len(ends):
            pair = xxhash.xxh3_64_intdigest(struct.pack("<qq", digest, digests[i + 1])) - (1 << 63)
            found.append((start, ends[i + 1], pair))
    return found


def _passages(data: bytes, first: dict[int, int], min_words: int) -> list[tuple[int, int, int]]:
    """Runs of repeated links with enough words: start and end in bytes, first document."""
    runs: list[tuple[int, int, int]] = []
    for start, end, digest in links(data, min_words):
        if digest not in first:
            continue
        if runs and start < runs[-1][1]:  # they share a chunk
            runs[-1] = (runs[-1][0], max(end, runs[-1][1]), min(first[digest], runs[-1][2]))
        else:
            runs.append((start, end, first[digest]))
    return [run for run in runs if len(data[run[0] : run[1]].split()) >= min_words]


def remove_repeats(docs: DataFrame, min_words: int = 20, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Every text without the passages that documents with a smaller key have as well.

    A passage is a run of chunks with ``min_words`` words or more, each two neighbours of which
    also stand together in an earlier document.  Up to a chunk at
    either end of a repeated passage is not seen as such, which is 4 words on average, so the
    bound is well under the length that must be caught.  Returns ``key``, text, n_removed (characters taken
    out) and passages (start and end in characters of the old text, first_doc_id: the smallest key
    with a part of it).  The first document keeps its text, as do repeats inside one document.
    Null texts stay null; rows with equal keys count as one document and each keep their row.
    """
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text"))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            found = [list({d for _, _, d in links((t or "").encode(), min_words)}) for t in batch.column(1).to_pylist()]
            for i in range(0, len(found), 500):
                some = found[i : i + 500]
                owners = np.repeat(ids[i : i + 500], list(map(len, some)))
                yield pa.RecordBatch.from_arrays([pa.array([d for ds in some for d in ds], pa.int64()), pa.array(owners, pa.int64())], ["digest", "id"])

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                data, found = (row["text"] or "").encode(), []
                if row["repeats"]:
                    found = _passages(data, {r["digest"]: r["first"] for r in row["repeats"]}, min_words)
                kept, at = [], 0
                for start, end, _ in found:
                    kept.append(data[at:start])
                    at = end
                chars = lambda end: len(data[:end].decode())
                passages = [{"start": chars(a), "end": chars(b), "first_doc_id": s} for a, b, s in found]
                out.append({
                    "id": row["id"],
                    "text": b"".join([*kept, data[at:]]).decode() if found else row["text"],
                    "n_removed": sum(p["end"] - p["start"] for p in passages),
                    "passages": passages,
                })
            yield pa.RecordBatch.from_pylist(out, schema)

    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("first_doc_id", pa.int64())])
    schema = pa.schema([("id", pa.int64()), ("text", pa.string()), ("n_removed", pa.int64()), ("passages", pa.list_(span))])
    owned = rows.where("id is not null").mapInArrow(digests, "digest long, id long")
    shared = owned.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    repeats = (
        owned.join(shared, "digest").where("id > first").groupBy("id").agg(F.collect_list(F.struct("digest", "first")).alias("repeats"))
    )
    return (
        rows.join(repeats, "id", "left")
        .select("id", "text", "repeats")
        .mapInArrow(cleaned, "id long, text string, n_removed long, passages array<struct<start:long,end:long,first_doc_id:long>>")
        .withColumnsRenamed({"id": key, "text": text})
    )
