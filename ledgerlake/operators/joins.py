"""Left joins that stay balanced when a few keys hold a large share of the rows.

A sort-merge join sends every row of a key to one task, so a key holding a third
of the fact would make one task do a third of the join, and all NULL keys (which
never match) would land in one task as well.  ``skew_aware_left_join`` handles
both in a single pass over the left side:

* rows of *hot* keys take their right-side attributes from a broadcast of just the
  right rows of those keys (at most ``1 / hot_share`` keys, a proven bound), a
  map-side join with no shuffle;
* the ordinary join then runs on one computed key: ``k`` and the key for rows that still
  need the join, ``s`` and a hash of the row's first columns for hot and NULL-key rows.  The
  latter match nothing and spread over all tasks.  (A constant flag beside the key would be
  taken out of the join condition, and the rows would pile up on the bare key again.)

Each output row takes its attributes from whichever of the two joins matched it.
Hot keys are found with ``DataFrame.stat.freqItems`` (a mergeable frequent-items
sketch over the key column); a key wrongly taken for hot only changes which join
serves it, never the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Keys holding at least this share of the left rows take the broadcast path.
DEFAULT_HOT_SHARE = 0.01


def hot_keys(df: DataFrame, key: Column, share: float = DEFAULT_HOT_SHARE) -> list:
    """Non-NULL values of ``key`` that may hold ``share`` or more of the rows (a superset of them)."""
    return hot_keys_of(df, [key], share)[0]


def hot_keys_of(df: DataFrame, keys: list[Column], share: float = DEFAULT_HOT_SHARE) -> list[list]:
    """Candidate hot values of several key columns, found together in one pass."""
    names = [f"__hot_key{i}" for i in range(len(keys))]
    row = df.select(*[k.alias(n) for k, n in zip(keys, names)]).stat.freqItems(names, support=share).first()
    return [[v for v in row[i] if v is not None] for i in range(len(keys))]


def skew_aware_left_join(
    left: DataFrame,
    right: DataFrame,
    left_key: Column,
    right_key: str,
    hot_share: float | None = DEFAULT_HOT_SHARE,
    hot: list | None = None,
) -> DataFrame:
    """``left`` LEFT JOIN ``right`` ON ``left_key = right[right_key]``, without ``right_key`` in the result.

    ``right`` holds ``right_key`` plus the columns to carry over.  Hot keys are
    ``hot`` when given, else detected with one pass over the key column;
    ``hot_share=None`` skips detection (for example on streaming input).
    """
    carried = [c for c in right.columns if c != right_key]
    keyed = left.withColumn("__join_key", left_key)
    if hot is None:
        hot = hot_keys(keyed, F.col("__join_key"), hot_share) if hot_share else []
    is_hot = F.col("__join_key").isin(hot) if hot else F.lit(False)

    if hot:
        hot_side = right.filter(F.col(right_key).isin(hot)).select(
            F.col(right_key).alias("__hot_rk"), *[F.col(c).alias(f"__hot_{c}") for c in carried]
        )
        keyed = keyed.join(F.broadcast(hot_side), F.col("__join_key") == F.col("__hot_rk"), "left")

    needs_join = F.col("__join_key").isNotNull() & ~is_hot
    routed = keyed.withColumn(
        "__route",
        F.when(needs_join, F.concat(F.lit("k"), F.col("__join_key").cast("string"))).otherwise(
            F.concat(F.lit("s"), F.xxhash64(*left.columns[:8]).cast("string"))
        ),
    )
    side = right.select(
        F.concat(F.lit("k"), F.col(right_key).cast("string")).alias("__side_route"),
        *[F.col(c).alias(f"__side_{c}") for c in carried],
    )
    joined = routed.join(side, F.col("__route") == F.col("__side_route"), "left")
    if hot:
        values = [
            F.when(F.col("__hot_rk").isNotNull(), F.col(f"__hot_{c}")).otherwise(F.col(f"__side_{c}")).alias(c)
            for c in carried
        ]
    else:
        values = [F.col(f"__side_{c}").alias(c) for c in carried]
    return joined.select(*left.columns, *values)
