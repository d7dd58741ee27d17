"""Exact token counts of texts, and of every prefix of them, without encoding anything twice."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.bpe import LastTokens, in_slices

#: The mark that stands for a space inside sentencepiece vocabularies.
SPACE = "▁"


class PrefixCounter(dict):
    """Token counts under a sentencepiece BPE model with byte fallback.

    No piece joins a character to a space after it, or spans a line break, so a text falls into
    words that are encoded on their own.  The token count of a text's prefix is the count of the
    last word's prefix plus the tokens of the words before it.  The dictionary remembers words'
    whole counts, about ``max_words`` of them; forgetting them costs time, never results.
    """

    def __init__(self, model: bytes, max_words: int = 700_000):
        import sentencepiece

        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        normal = [i for i in range(len(sp)) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i))]
        scores = {sp.id_to_piece(i): -sp.get_score(i) for i in normal}
        if any(SPACE in p.lstrip(SPACE) or "\n" in p for p in scores):
            raise ValueError("this vocabulary has pieces that span words")
        # A character outside the vocabulary is written as its UTF-8 bytes.
        self._last = LastTokens(scores, lambda a, b: scores.get(a + b), lambda char: len(char.encode()))
        self._split = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n").findall
        self._max_words = max_words

    def words(self, text: str) -> list[str]:
        return self._split(SPACE + text.replace(" ", SPACE)) if text else []

    def counts(self, texts: list[str]) -> list[int]:
        """Tokens of each whole text."""
        words = [self.words(t) for t in texts]
        if len(self) > self._max_words:
            self.clear()
        new = set().union(*words).difference(self)
        self |= {w: counts[-1] for w, _, counts in self._last.tables(new)}
        return [sum(map(self.__getitem__, ws)) for ws in words]

    def fitting(self, text: str, limit: int) -> int:
        """Characters of the longest prefix of ``text`` that has at most ``limit`` tokens."""
        fits = start = before = 0
        for word in self.words(text):
            if before >= limit:
                break
            whole = self.get(word)
            if whole is not None and before + whole <= limit:
                fits = start + len(word)
            else:  # only the word that the limit falls in is looked at prefix by prefix
                _, _, counts = next(self._last.tables([word]))
                fits, whole = max(start + i for i, n in enumerate(counts) if before + n <= limit), counts[-1]
            start, before = start + len(word), before + whole
        return max(0, fits - 1)  # without the space that the model puts before a text


@lru_cache(maxsize=1)
def _counter(model: bytes) -> PrefixCounter:
    return PrefixCounter(model)


def count_tokens(docs: DataFrame, model_path: str, limit: int, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Tokens of every whole text: ``key``, n_bytes, n_tokens, over_limit and fitting_chars.

    ``fitting_chars`` is the length of the longest prefix with at most ``limit`` tokens, so a
    text can be cut to a budget without encoding it again.  A null text counts as an empty one:
    no bytes, no tokens.  Repeated rows are counted each; other columns are ignored.
    """
    model = Path(model_path).read_bytes()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(model)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            tokens, fitting = [], []
            for some in in_slices(texts):
                counts = counter.counts(some)
                tokens += counts
                # At once, while the words of these texts are remembered.
                fitting += [len(t) if n <= limit else counter.fitting(t, limit) for t, n in zip(some, counts)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([len(t.encode()) for t in texts], pa.int64()),
                    pa.array(tokens, pa.int64()),
                    pa.array([n > limit for n in tokens], pa.bool_()),
                    pa.array(fitting, pa.int64()),
                ],
                ["key", "n_bytes", "n_tokens", "over_limit", "fitting_chars"],
            )

    kind = docs.select(key).schema[0].dataType.simpleString()
    out = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text")).mapInArrow(
        count, f"key {kind}, n_bytes long, n_tokens long, over_limit boolean, fitting_chars long"
    )
    return out.withColumnRenamed("key", key)
