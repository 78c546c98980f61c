"""Exact newest-first numbering of rows without funnelling a group into one task.

A plain ``row_number()`` over ``Window.partitionBy(city)`` sorts a whole city
in one task. Instead rows are cut into one-second time buckets: the per-bucket
counts form a table whose size is bounded by the time span (not by the row
volume), their running sums give each bucket's offset, and rows are numbered
inside their bucket. Every step is a shuffle on a key that spreads a hot
group over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_MICROS = 1_000_000


def rank_newest_first(df: DataFrame, group_cols: Sequence[str], time_col: str,
                      tiebreak_cols: Sequence[str], rank_col: str = "rank") -> DataFrame:
    """Number rows from 1 per group by ``time_col`` then ``tiebreak_cols``, all descending.

    ``time_col`` must be non-null. The numbering equals
    ``row_number() OVER (PARTITION BY group ORDER BY time DESC, tiebreaks DESC)``.
    """
    group_cols = list(group_cols)
    bucketed = df.withColumn(
        "_bucket", F.floor(F.unix_micros(F.col(time_col)) / F.lit(BUCKET_MICROS)).cast("bigint"))
    counts = bucketed.groupBy(*group_cols, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy(F.col("_bucket").desc()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group_cols, "_bucket",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    joined = bucketed.join(offsets, [*group_cols, "_bucket"])
    inside = Window.partitionBy(*group_cols, "_bucket").orderBy(
        F.col(time_col).desc(), *[F.col(c).desc() for c in tiebreak_cols])
    return (joined.withColumn(rank_col, (F.col("_offset") + F.row_number().over(inside)).cast("int"))
            .drop("_bucket", "_offset"))
