"""Language identification with string kernels.

Two texts are alike when they share many character n-grams of lengths 1 to 3, each counted once
(a blended spectrum of presences).  Kernel ridge regression, one class against the rest, is
fitted on Nyström landmarks: the texts of a bounded sample stand for all training texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from ledgerlake.llm.batches import slices

#: The answer for texts without letters.
UNDETERMINED = "und"
#: N-grams are told apart by hashes of so many values.
BUCKETS = 1 << 15
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


def has_letters(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


def spectrum(text: str) -> np.ndarray:
    """Buckets of the n-grams in a whole text, in lower case; an n-gram can come up repeatedly."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), "<u4")
    grams, found = np.zeros(len(codes), np.uint32), []
    for n, factor in enumerate(_FACTORS):
        grams = grams[: len(codes) - n] * factor + codes[n:] + np.uint32(n + 1)
        mixed = grams ^ (grams >> np.uint32(15))
        found.append((mixed * _FACTORS[0]) >> np.uint32(17))
        grams = grams[:-1] if n + 1 < len(codes) else grams[:0]
    return np.concatenate(found)


def presences(texts: list[str]) -> np.ndarray:
    """One row of length 1 per text over all buckets, so that products of rows are kernel values."""
    rows = np.zeros((len(texts), BUCKETS), np.float32)
    for row, text in zip(rows, texts):
        row[spectrum(text)] = 1
    return rows / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` has a column per language; a text's scores are the product of its row with them."""

    languages: list[str]
    weights: np.ndarray

    def predict(self, texts: list[str | None], batch: int = 64) -> tuple[list[str], list[float]]:
        """Language and score (0 to 1; 0.5 is as far from the language as from the rest)."""
        names, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
        told = [i for i, t in enumerate(texts) if has_letters(t)] if self.languages else []
        for some in (told[i : i + batch] for i in range(0, len(told), batch)):
            values = presences([texts[i] for i in some]) @ self.weights
            for i, k, v in zip(some, values.argmax(axis=1), values.max(axis=1)):
                names[i], scores[i] = self.languages[k], float(np.clip((v + 1) / 2, 0, 1))
        return names, scores


def fit(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
        sample: int = 300, landmarks: int = 100, ridge: float = 1e-3) -> LanguageModel:
    """Fit on at most ``sample`` texts of each language, ``landmarks`` of them as landmarks.

    Rows without a language, or whose text has no letters, are left out.  The sample is drawn by a
    hash of ``key``, so reruns agree; only the sampled texts' n-gram buckets leave the executors.
    Without usable rows the model knows no language and answers ``und``.
    """
    rows = docs.select(
        F.col(text).cast("string").alias("text"), F.col(lang).alias("lang"), F.xxhash64(F.lit("sample"), key).alias("h")
    ).where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32))
    # A little more than the sample needs passes the hash; the exact number is cut off below.
    share = F.element_at(F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, 1.5 * sample / n)]), F.col("lang"))
    chosen = rows.where(F.pmod("h", F.lit(1 << 30)) < share * (1 << 30))

    def buckets(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            found = [np.unique(spectrum(t)).astype("<u2").tobytes() for t in part["text"]]
            yield pd.DataFrame({"lang": part["lang"], "h": part["h"], "buckets": found})

    got = chosen.mapInPandas(buckets, "lang string, h long, buckets binary").toPandas().sort_values(["lang", "h"])
    got = got[got.groupby("lang").cumcount() < sample]
    languages = sorted(got["lang"].unique())
    features = np.zeros((len(got), BUCKETS), np.float32)
    for row, found in zip(features, got["buckets"]):
        row[np.frombuffer(found, "<u2")] = 1 / np.sqrt(len(found) / 2)
    marks = features[(got.groupby("lang").cumcount() < landmarks).to_numpy()]
    against_marks = (features @ marks.T).astype(np.float64)
    truth = np.where(got["lang"].to_numpy()[:, None] == np.array(languages, object)[None, :], 1.0, -1.0)
    inner = against_marks.T @ against_marks + ridge * len(got) * (marks @ marks.T) + 1e-6 * np.eye(len(marks))
    return LanguageModel(languages, marks.T @ np.linalg.solve(inner, against_marks.T @ truth).astype(np.float32))


def predict(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with lang_pred and score for every row.

    The prediction reads the whole ``text`` and nothing else.  A text that is null or has no
    letters gets ``und`` with score 0.  Columns already named lang_pred or score are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(model)  # languages x buckets: it doesn't grow with the data

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, text)):
            names, scores = shared.value.predict(batch.column(text).to_pylist())
            added = [pa.array(names, pa.string()), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, "lang_pred", "score"])

    added = [StructField("lang_pred", StringType()), StructField("score", DoubleType())]
    return docs.mapInArrow(run, StructType([*docs.schema, *added]))
