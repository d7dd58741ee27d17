"""Per-key and global ordering operators.

* ``latest_per_key`` keeps the newest row of each key (top-1 per group).
* ``number_rows`` gives every row a gap-free 1..N number in a total order without
  funnelling the table through one partition.
* ``close_validity`` derives version end dates from the next version's start.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark import StorageLevel

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.session import ensure_checkpoint_dir

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def latest_per_key(
    df: DataFrame,
    keys: Sequence[ColumnLike],
    newest_first: Sequence[Column],
    tiebreak: Sequence[ColumnLike] = (),
) -> DataFrame:
    """Keep one row per key: the first by ``newest_first`` then ``tiebreak``.

    Written as ``row_number() == 1`` so that Catalyst plans a ``WindowGroupLimit``
    on both sides of the shuffle: every map task already reduces a hot key to one
    row before the exchange, so a key holding a large share of the rows does not
    send them all to one task.
    """
    order = list(newest_first) + [_col(c).asc_nulls_first() for c in tiebreak]
    w = Window.partitionBy(*[_col(k) for k in keys]).orderBy(*order)
    rn = "__latest_rank"
    return df.withColumn(rn, F.row_number().over(w)).filter(F.col(rn) == 1).drop(rn)


def number_rows(
    df: DataFrame,
    order: Sequence[Column],
    name: str,
    partitions: int | None = None,
    staging: str | None = None,
) -> DataFrame:
    """Add ``name``: 1..N without gaps, following ``order`` (give each as a sort Column).

    A global ``row_number()`` window would move every row into a single task.  Here
    the rows are range-partitioned and sorted on ``order`` and tagged with their
    partition and position, and that result is written once as a staging table in
    the session's checkpoint folder, which fixes the range bounds and positions
    (a second evaluation could sample different bounds).  The input is cached
    while the range bounds are sampled, so it is computed only once.  A tiny
    per-partition count table (one row per partition, so bounded by
    ``partitions``) gives each partition its starting offset through a broadcast
    join.

    Rows that tie on every ``order`` column get an arbitrary order among
    themselves; callers list enough columns that tied rows are interchangeable.
    ``staging`` names the staging folder (a new one under the checkpoint folder by
    default); a job that stores the result can remove it afterwards.
    """
    spark = df.sparkSession
    staging = staging or f"{ensure_checkpoint_dir(spark).rstrip('/')}/numbered-{uuid.uuid4().hex}"
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    part, pos = "__nr_part", "__nr_pos"
    # A random last key spreads runs of identical rows over several range partitions.
    salt = "__nr_salt"
    sort_keys = list(order) + [F.col(salt)]
    source = df.withColumn(salt, F.rand(17)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        (
            source.repartitionByRange(n, *sort_keys)
            .sortWithinPartitions(*sort_keys)
            .withColumn(part, F.spark_partition_id())
            .withColumn(pos, F.monotonically_increasing_id())
            .drop(salt)
            .write.parquet(staging)
        )
    finally:
        source.unpersist()
    staged = spark.read.parquet(staging)
    counts = staged.groupBy(part).agg(F.count(F.lit(1)).alias("__nr_rows"), F.min(pos).alias("__nr_first"))
    offsets = counts.select(
        part,
        "__nr_first",
        (F.sum("__nr_rows").over(Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1))).alias(
            "__nr_before"
        ),
    )
    return (
        staged.join(F.broadcast(offsets), part)
        .withColumn(name, F.coalesce(F.col("__nr_before"), F.lit(0)) + (F.col(pos) - F.col("__nr_first")) + 1)
        .drop(part, pos, "__nr_first", "__nr_before")
    )


def close_validity(
    df: DataFrame,
    key: ColumnLike,
    start: Column,
    tiebreak: Sequence[ColumnLike] = (),
) -> Column:
    """End date of each version: the next version's start date minus one day, NULL for the last.

    Returns a Column; select it alongside the other columns of ``df`` so it is
    computed from the original key, before any column is rewritten.
    """
    w = Window.partitionBy(_col(key)).orderBy(start.asc_nulls_first(), *[_col(c).asc_nulls_first() for c in tiebreak])
    return F.date_sub(F.lead(start.cast("date")).over(w), 1)
