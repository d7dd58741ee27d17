"""Encoding texts to byte-level BPE ids and back, each distinct word once."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from ledgerlake.llm.batches import slices as _slices
from ledgerlake.llm.bpe import LastTokens, tokens_of

#: How byte-level BPE cuts a text into words before merging.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteCodec:
    """Encoder and decoder for a byte-level BPE vocabulary in the tokenizers JSON format.

    Texts are cut at single spaces and runs of white space, where no token can span; the ids of
    each such chunk are remembered (up to ``max_chunks``).  New chunks are cut into words, and
    the words are encoded together by walking their trie.
    """

    def __init__(self, config: bytes, max_chunks: int = 700_000):
        import regex

        spec = json.loads(config)
        letters = _byte_letters()
        as_bytes = lambda piece: bytes(letters[c] for c in piece)
        self._ids = {as_bytes(p): i for p, i in spec["model"]["vocab"].items() if all(c in letters for c in p)}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        for content in special:
            self._ids.pop(content.encode(), None)
        self._merges = spec["model"]["merges"]
        self._pieces = {i: p for p, i in self._ids.items()} | {i: c.encode() for c, i in special.items()}
        self._special = {c: np.uint32(i).tobytes() for c, i in special.items()}
        written = "|".join(map(re.escape, sorted(special, key=len, reverse=True)))
        self._at_special = re.compile(f"({written})") if special else None
        self._chunks = regex.compile(r" ?\S+|\s+(?!\S)|\s+").findall
        self._words = regex.compile(WORDS).findall
        self._known: dict[str, bytes] = dict(self._special)
        self._max_chunks = max_chunks

    @cached_property
    def _last(self) -> LastTokens:
        """Made for the first text to encode; decoding needs neither its time nor its memory."""
        letters = _byte_letters()
        as_bytes = lambda piece: bytes(letters[c] for c in piece)
        pairs = (m if isinstance(m, list) else m.split(" ") for m in self._merges)
        merges = {(as_bytes(a), as_bytes(b)): n for n, (a, b) in enumerate(pairs)}
        return LastTokens(self._ids, lambda a, b: merges.get((a, b)))

    def _learn(self, chunks: set[str]) -> None:
        """Encode new chunks: all their distinct words in one walk over the words' trie."""
        words = {chunk: [w.encode() for w in self._words(chunk)] for chunk in chunks}
        ids = {
            word: np.array([self._ids[t] for t in tokens_of(last)], "<u4").tobytes()
            for word, last, _ in self._last.tables(w for ws in words.values() for w in ws)
        }
        self._known |= {chunk: b"".join(map(ids.__getitem__, ws)) for chunk, ws in words.items()}

    def _cut(self, text: str) -> list[str]:
        if not (self._at_special and self._at_special.search(text)):
            return self._chunks(text)
        parts = self._at_special.split(text)
        return [c for p in parts for c in ([p] if p in self._special else self._chunks(p))]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        chunks = [self._cut(t) for t in texts]
        if len(self._known) > self._max_chunks:
            self._known = dict(self._special)
        self._learn(set().union(*chunks).difference(self._known))
        return [b"".join(map(self._known.__getitem__, cs)) for cs in chunks]

    def decode(self, ids: bytes) -> str:
        """The text that ids stand for; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self._pieces.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def codec(config: bytes) -> ByteCodec:
    return ByteCodec(config)


def encode(df: DataFrame, config_path: str, text: str = "text", ids: str = "ids", decoded: str | None = None) -> DataFrame:
    """Add ``ids``: the token ids of ``text`` as little-endian unsigned 32-bit integers.

    With ``decoded``, the text that those ids stand for is added under that name, which can be
    ``text`` itself; one codec does both, so a task holds one vocabulary.
    Special tokens written out in a text become their own ids.  Null texts have null ids, empty
    texts empty ones; every row and every other column is kept, and columns that have the new
    names are replaced.
    """
    config = Path(config_path).read_bytes()
    added = [ids] if decoded is None else [ids, decoded]
    kept = [f for f in df.schema if f.name not in added]
    rows = df.select(*[F.col(f"`{f.name}`") for f in kept if f.name != text], F.col(text).cast("string").alias("__text"))
    names = [*rows.columns[:-1], *([text] if text not in added else [])]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(config)
        for part in (part for batch in batches for part in _slices(batch, "__text")):
            texts = part.column("__text").to_pylist()
            found = iter(own.encode([t for t in texts if t is not None]))
            made = [None if t is None else next(found) for t in texts]
            new = [pa.array(made, pa.binary())]
            if decoded is not None:
                new.append(pa.array([None if i is None else own.decode(i) for i in made], pa.string()))
            yield pa.RecordBatch.from_arrays([*part.columns[: len(names)], *new], [*names, *added])

    fields = {f.name: f.dataType for f in rows.schema} | {text: StringType(), ids: BinaryType()} | {decoded: StringType()}
    return rows.mapInArrow(run, StructType([StructField(n, fields[n]) for n in [*names, *added]]))


def decode(df: DataFrame, config_path: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add ``text``: the text that the token ids in ``ids`` stand for, null for null."""
    config = Path(config_path).read_bytes()
    df = df.drop(text)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(config)
        for batch in batches:
            made = pa.array([None if i is None else own.decode(i) for i in batch.column(ids).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, made], [*batch.schema.names, text])

    return df.mapInArrow(run, StructType([*df.schema, StructField(text, StringType())]))


def n_tokens(ids: str = "ids"):
    """Tokens in an encoded column."""
    return (F.octet_length(ids) / 4).cast("long")
