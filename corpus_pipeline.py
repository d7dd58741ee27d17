"""From raw documents to token ids: one corpus run in five stages.

    run(spark, "/data/corpus")

Each stage takes (spark, docs, source_dir) and returns a DataFrame, which is written and read
again as the next stage's documents, so a stopped run loses one stage at most.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import bpe_codec, language, mixing, near_dups, surrogates
from ledgerlake.llm.links import Scratch
from ledgerlake.llm.queries import SOURCE_WEIGHTS, surrogate_secret
from ledgerlake.session import ensure_checkpoint_dir
from ledgerlake.sources.tables import table_path

#: Documents that score less are more like the rest than like any known language.  Texts in two
#: known languages score little more, so a higher bound would drop them.
LEAST_LANGUAGE_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents without letters, null texts too, or in no known language; ``lang`` becomes the language told."""
    told = language.predict(docs, language.fit(docs)).where(
        (F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE)
    )
    return told.withColumn("lang", F.col("lang_pred")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: the one with the smallest doc_id, if any has one.

    Rows are told apart by numbers written with them once, since a doc_id can be missing or
    repeated and their order depends on how the files are read.  Texts without words, null ones
    too, are near duplicates of nothing and stay.
    """
    row = "row" + "_" * max(map(len, docs.columns))  # a name that docs don't have
    rows = Scratch(spark).keep(docs.withColumn(row, F.monotonically_increasing_id()), "rows")
    groups = near_dups.near_duplicates(rows, key=row).select(row, "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", row))
    kept = rows.select(row, "doc_id").join(groups, row).groupBy("component_id").agg(first.alias("first")).select(f"first.{row}")
    return rows.join(kept, row, "left_semi").select(docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace personal data and secrets by surrogates; null and empty texts stay as they are."""
    replaced = surrogates.replace_entities(docs, surrogate_secret(spark))
    return replaced.withColumn("n_chars", F.char_length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Take words of each source by its weight; a document comes once for each time it is taken.

    Texts without words, null ones too, have nothing to take.
    """
    mixed = mixing.mixed_documents(docs, SOURCE_WEIGHTS)
    return mixed.withColumn("n_chars", F.char_length("text").cast("long"))


def encode_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of every document, and the text they decode to; both null for a null text."""
    config = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return bpe_codec.encode(docs.drop("n_chars"), config, decoded="text").withColumn("n_tokens", bpe_codec.n_tokens())


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", replace_personal_data),
    ("mix", mix_sources),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; what they write stays in a new folder beside the checkpoints."""
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
