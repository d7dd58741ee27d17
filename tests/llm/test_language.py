"""Languages told on held-out documents, and on odd rows."""

import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import language
from tests.conftest import sf_dir


@pytest.fixture(scope="module")
def docs(spark):
    return spark.read.parquet(f"{sf_dir('sf0.01')}/documents.parquet")


def test_held_out_accuracy(docs):
    held_out = F.col("doc_id") % 4 == 1
    told = language.predict(docs.where(held_out), language.fit(docs.where(~held_out), sample=100, landmarks=50))
    right, n = told.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert right >= 0.98 * n


def test_odd_rows(spark, docs):
    odd = spark.createDataFrame([(1, None, 5), (1, "", 5), (2, "12 34 !", 5), (3, "the of and " * 50_000, 5)], "doc_id long, text string, score int")
    told = {r.text and r.text[:5]: (r.lang_pred, r.score) for r in language.predict(odd, language.fit(docs, sample=50)).collect()}
    assert told[None] == told[""] == told["12 34"] == ("und", 0.0)
    assert told["the o"][0] == "en"


def test_nothing_to_learn_from(spark, docs):
    model = language.fit(docs.where("false"))
    assert {r.lang_pred for r in language.predict(docs.limit(5), model).collect()} == {"und"}
    assert language.predict(docs.where("false"), model).count() == 0
