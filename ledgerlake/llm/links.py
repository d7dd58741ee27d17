"""Connected components of links between numbered things, by Spark joins and grouped minimums."""

from __future__ import annotations

import uuid
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.session import ensure_checkpoint_dir


def settled(df: DataFrame) -> DataFrame:
    """The rows written to the shared checkpoint folder: later steps read them even if executors are lost."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


class Scratch:
    """Steps of one job, written to a folder of its own in the shared checkpoint folder.

    Later steps read them even if executors are lost.  A step written again under its name takes
    the place of the one before, whose files are removed.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = f"{ensure_checkpoint_dir(spark)}/steps-{uuid.uuid4().hex}"
        self._number = count()
        self._written: dict[str, str] = {}

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and read it back; it may read the earlier ``name``, which is gone afterwards."""
        path = f"{self._folder}/{next(self._number)}-{name}"
        df.write.parquet(path)
        self.drop(name)
        self._written[name] = path
        return self._spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Remove the files of steps that no DataFrame reads any more."""
        for path in filter(None, [self._written.pop(n, None) for n in names]):
            context = self._spark.sparkContext
            folder = context._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the links (``a``, ``b``).

    Links are replaced by links to smaller neighbours until only stars around the smallest nodes
    are left.  In turn, a node passes the smallest neighbour to its larger neighbours and to its
    smaller ones; the number of turns grows with the logarithm of the longest chain.  Links from a
    node to itself are allowed; without links the result is empty.
    """
    steps = Scratch(links.sparkSession)
    links = steps.keep(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.union(least.where("a > least").select("a", "least")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.where("a > b").join(least, "a")
        links = steps.keep(
            smaller.select(F.col("b").alias("a"), F.col("least").alias("b")).where("a > b")
            .union(least.where("a > least").select("a", F.col("least").alias("b")))
            .distinct(),
            "links",
        )
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
