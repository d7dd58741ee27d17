"""What corpus filters remove alone, together and in every order, counted from a stream of files.

Whether a text repeats one with a smaller id isn't known until all files are read.  So every
distinct text keeps its smallest id as state; when a file brings a smaller one, the counts of the
former first document are taken back and given again with that failure.  Counts are kept per part
and set of failed filters, which is enough to tell what any order of the filters does.  Texts are
spread over many groups by their digests, each with one state, so Python works on whole tables.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from itertools import permutations
from math import ceil, factorial

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ledgerlake.llm.text import count_files, count_words, let, words
from ledgerlake.session import ensure_checkpoint_dir
from ledgerlake.streaming.jobs import run_until_caught_up, stream_source_path

#: Failures that a text shows on its own, by the filter's letter.
FAILURES: dict[str, Callable[[Column], Column]] = {
    "A": lambda text: count_words(text) < 50,
    "B": lambda text: let(words(text), lambda w: 100 * F.size(F.array_distinct(w)) < 65 * F.size(w)),
    "C": lambda text: 100 * F.regexp_count(text, F.lit("[A-Z]")) > 5 * F.char_length(text),
    "D": lambda text: F.rlike(text, F.lit("[#$%&*|]")),
}
#: The filter that drops texts equal to one with a smaller id.
REPEATED = "E"
#: Rows without an id come after all others.
LAST = 2**63 - 1
#: What stands for the rows of one text with the same part and failures.
COLUMNS = ["digest", "part", "failed", "id", "n_least", "n"]
#: Distinct texts that share one state, on average.  More documents make more groups, not larger ones.
GROUP_TEXTS = 4000
#: Most micro-batches of a run, as each one reads and writes the state of nearly all texts so far.
BATCHES = 16


def _combined(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per text, part and failures: rows, the smallest id, and rows that have it."""
    same = ["digest", "part", "failed"]
    for part in parts:
        by_id = part.groupby([*same, "id"], sort=True).size().reset_index(name="n_least")
        totals = by_id.groupby(same)["n_least"].transform("sum")
        yield by_id.assign(n=totals).drop_duplicates(same)[COLUMNS]


def _changes(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """What new rows of a group of texts change in the counts of its parts and failures.

    The state holds the rows with the smallest id of each text.  All other rows repeat a text.
    """
    new = pd.concat(parts)[COLUMNS]
    known = pa.ipc.open_stream(state.get[0]).read_pandas() if state.exists else new[:0]
    rows = pd.concat([known, new]) if len(known) else new
    first = rows[rows["id"] == rows.groupby("digest")["id"].transform("min")]
    first = first.groupby(["digest", "part", "failed", "id"], as_index=False)["n_least"].sum()
    table = pa.Table.from_pandas(first, preserve_index=False)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    state.update((sink.getvalue().to_pybytes(),))

    def counted(rows: pd.DataFrame, n: pd.Series, repeated: str = "") -> pd.DataFrame:
        return pd.DataFrame({"part": rows["part"], "failed": rows["failed"] + repeated, "n": n})

    changed = pd.concat([
        counted(new, new["n"], REPEATED),
        counted(known, known["n_least"], REPEATED), counted(known, -known["n_least"]),  # taken back
        counted(first, -first["n_least"], REPEATED), counted(first, first["n_least"]),
    ])
    totals = changed.groupby(["part", "failed"], as_index=False)["n"].sum()
    yield totals[totals["n"] != 0]


def count_failures(spark: SparkSession, docs_path: str, labels: DataFrame, files_per_batch: int | None = None) -> DataFrame:
    """part, failed (the letters of all filters that fail), good, toxic and n for the documents under ``docs_path``.

    All files there are read as a stream of micro-batches, ``files_per_batch`` files at a time (by default 64, or more
    where that would take over 16 batches), whose progress and state stand in the checkpoint folder.  Documents have doc_id, text and source, in any type that casts to long and
    text; a null text is an empty one, a null source the part ''.  ``labels`` tell good (quality = 1)
    and toxic documents.  Repeated rows count each and are no repeats of one another.
    """
    folder = f"{ensure_checkpoint_dir(spark)}/filter-audit-{uuid.uuid4().hex}"
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    failed = F.concat(*[F.when(fails(text), letter).otherwise("") for letter, fails in FAILURES.items()])
    stored = spark.read.parquet(docs_path)
    groups = max(64, stored.count() // GROUP_TEXTS)
    files_per_batch = files_per_batch or max(64, ceil(count_files(spark, docs_path) / BATCHES))
    stream = spark.readStream.schema(stored.schema).option("maxFilesPerTrigger", files_per_batch)
    docs = stream.parquet(stream_source_path(spark, docs_path)).select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("id"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
        failed.alias("failed"), F.unhex(F.sha2(text, 256)).alias("digest"),
    )
    # The two labels go along as lower-case letters before the failures.
    marks = F.concat(*[F.when(F.max(F.col(c)) == 1, mark).otherwise("") for c, mark in (("quality", "g"), ("toxic", "t"))])
    marked = labels.groupBy(F.col("doc_id").cast("long").alias("id")).agg(marks.alias("marks")).where("marks != ''")
    docs = docs.join(marked, "id", "left").select("id", "part", "digest", F.concat(F.coalesce("marks", F.lit("")), "failed").alias("failed"))
    changes = (
        docs.mapInPandas(_combined, "digest binary, part string, failed string, id long, n_least long, n long")
        .withColumn("texts", F.pmod(F.xxhash64("digest"), F.lit(groups)))
        .groupBy("texts")
        .applyInPandasWithState(_changes, "part string, failed string, n long", "first binary", "update", GroupStateTimeout.NoTimeout)
    )

    def add(batch: DataFrame, number: int) -> None:  # a batch that runs again replaces its own changes
        batch.groupBy("part", "failed").agg(F.sum("n").alias("n")).write.mode("overwrite").parquet(f"{folder}/changes/batch={number}")

    run_until_caught_up(changes.writeStream.outputMode("update").foreachBatch(add), f"{folder}/progress")
    counts = spark.read.schema("part string, failed string, n long, batch long").parquet(f"{folder}/changes")
    return (
        counts.groupBy("part", "failed").agg(F.sum("n").alias("n")).where("n > 0")
        .select("part", F.regexp_replace("failed", "[a-z]", "").alias("failed"), F.col("failed").contains("g").alias("good"), F.col("failed").contains("t").alias("toxic"), "n")
    )


def interactions(counts: DataFrame, filters: str = "".join(FAILURES) + REPEATED) -> DataFrame:
    """What each step of every order of ``filters`` does, per part.

    ``counts`` has part, failed, good, toxic and n.  Returns part, filter_order, step, and the
    documents that are kept after the step, removed by it, redundant (fail its filter but are gone
    already), unique_fails (fail no other filter), good_lost and toxic_lost (removed ones with that
    label), and shapley (removed by its filter, summed over all orders).
    """
    orders = " ".join(map("".join, permutations(filters)))
    steps = (
        counts.withColumn("filter_order", F.explode(F.split(F.lit(orders), " ")))
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))))
        .withColumn("filter", F.substr("filter_order", F.col("step"), F.lit(1)))
        .withColumn("before", F.substr("filter_order", F.lit(1), F.col("step") - 1))
    )
    fails = F.contains("failed", F.col("filter"))
    gone = F.length("failed") > F.length(F.expr("translate(failed, before, '')"))
    removed = fails & ~gone
    count = lambda which: F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0)).cast("long")
    # Of the filters that a document fails, each comes first in equally many orders.
    share = F.lit(factorial(len(filters))) / F.length("failed")
    return steps.groupBy("part", "filter_order", "step").agg(
        count(~gone & ~fails).alias("kept"),
        count(removed).alias("removed"),
        count(fails & gone).alias("redundant"),
        count(F.col("failed") == F.col("filter")).alias("unique_fails"),
        count(removed & F.col("good")).alias("good_lost"),
        count(removed & F.col("toxic")).alias("toxic_lost"),
        F.coalesce(F.sum(F.when(fails, F.col("n") * share.cast("long"))), F.lit(0)).cast("long").alias("shapley"),
    )
