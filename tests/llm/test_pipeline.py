"""The whole corpus pipeline on a small table, and its stages on odd rows."""

from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import sf_dir


def test_pipeline(spark):
    got = corpus_pipeline.run(spark, sf_dir("sf0.001")).collect()
    assert got and all(r.n_tokens * 4 == len(r.ids) for r in got)
    assert not any("@mail" in r.text for r in got)


def test_unlearned_languages_are_dropped(spark):
    docs = spark.read.parquet(f"{sf_dir('sf0.01')}/documents.parquet")
    others = [
        "Все люди рождаются свободными и равными в своем достоинстве и правах.",
        "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw.",
        "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan.",
        "人人生而自由,在尊严和权利上一律平等。",
    ]
    odd = spark.createDataFrame([(-1 - i, t, None, "odd", len(t)) for i, t in enumerate(others)], docs.schema)
    kept = {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs.union(odd), "").select("doc_id").collect()}
    assert min(kept) >= 0
    clean = docs.where(F.size(F.array_distinct(F.split("text", " "))) >= 20)  # fragments of a few words can't be told
    assert {r.doc_id for r in clean.select("doc_id").collect()} <= kept


def test_near_duplicates_with_missing_and_repeated_ids(spark, scratch):
    one, other, third = (" ".join(f"{c}{i}" for i in range(100)) for c in "abc")
    rows = [(None, one), (4, one), (5, f"{one} end"), (7, other), (7, other), (7, third), (None, "a text of its own"), (None, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/repeated-ids")
    docs = spark.read.parquet(f"{scratch}/repeated-ids")
    kept = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(4, one), (7, other), (7, third), (None, "a text of its own"), (None, None)], key=str)


def test_rows_stay_the_same_however_files_are_read(spark, tmp_path):
    """Between the steps that tell rows apart and keep them, files are cut into other parts."""
    texts = [f"text {i} of " + " ".join(f"w{i}x{j}" for j in range(30)) for i in range(300)]
    rows = [(i % 300 or None, texts[i % 300], f"copy {i // 300}") for i in range(600)]
    spark.createDataFrame(rows, "doc_id long, text string, _row string").repartition(7).write.parquet(f"{tmp_path}/docs")
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.read.parquet(f"{tmp_path}/docs"), "")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        first = sorted(map(str, kept.collect()))
        spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
        again = kept.select("*")
        assert sorted(map(str, again.collect())) == first and again.select("text").distinct().count() == 300 == len(first)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_stages_take_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for name, stage in corpus_pipeline.STAGES:
        if name != "language":  # nothing to learn a language from is an error there
            assert stage(spark, empty, "").collect() == []
