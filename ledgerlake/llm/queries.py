"""Corpus jobs over a folder of tables: each takes (spark, source_dir) and returns a DataFrame."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import (
    bpe_codec,
    chunks,
    filter_audit,
    fingerprints,
    language,
    main_text,
    mixing,
    near_dups,
    neighbours,
    phrases,
    quality,
    surrogates,
    token_counts,
)
from ledgerlake.sources.tables import table_path

#: Tokens that a training sequence holds.
TOKEN_LIMIT = 4096

#: Sources in name order weigh so much in the mix, over and over.
SOURCE_WEIGHTS = (5, 2, 1)


def surrogate_secret(spark: SparkSession) -> str:
    """The key of all surrogates, from the session; keep it as secret as the texts themselves.

    A session without one draws its own, so its surrogates can't be traced back or repeated later.
    """
    name = "spark.ledgerlake.surrogate.secret"
    if not spark.conf.get(name, None):
        spark.conf.set(name, secrets.token_hex(32))
    return spark.conf.get(name)


def _read(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed one training sequence."""
    return token_counts.count_tokens(
        _read(spark, source_dir, "documents"), _tokenizer("piece_bpe_32k.model"), TOKEN_LIMIT
    )


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, told by a model that three quarters of them may teach."""
    docs = _read(spark, source_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.fit(docs.where(~held_out))
    return language.predict(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, with their likeness."""
    return fingerprints.compare_with_edits(_read(spark, source_dir, "documents"))


def page_main_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract_pages(_read(spark, source_dir, "pages"))


def document_token_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    config = _tokenizer("byte_bpe_50k.json")
    docs = _read(spark, source_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return bpe_codec.encode(docs, config, decoded="text").select(
        "doc_id",
        bpe_codec.n_tokens().alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text measures of every document and whether it passes the quality rules."""
    return quality.judge(_read(spark, source_dir, "documents"))


def document_surrogates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's text with personal data and secrets replaced by surrogates."""
    docs = _read(spark, source_dir, "documents").select("doc_id", "text")
    return surrogates.replace_entities(docs, surrogate_secret(spark))


def document_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_dups.near_duplicates(_read(spark, source_dir, "documents"), size=3, percent=85)


def document_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mixing.words_taken(_read(spark, source_dir, "documents"), SOURCE_WEIGHTS)


def document_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document has as well."""
    return chunks.remove_repeats(_read(spark, source_dir, "documents"))


def document_filter_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each of five filters removes from every source, in every order of the filters."""
    labels = _read(spark, source_dir, "labels")
    return filter_audit.interactions(filter_audit.count_failures(spark, table_path(source_dir, "documents"), labels))


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return neighbours.nearest(_read(spark, source_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def document_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2000 strongest phrases of every language."""
    return phrases.collocations(_read(spark, source_dir, "documents"))
