"""Gapless numbering inside groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_within(df: DataFrame, key: str, order: list[str | Column], slices: int, name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2 ... inside each value of ``key``.

    Each group is dealt over ``slices`` by a hash of the order columns. Rows are
    numbered inside their slice and start after the slices before it, so no
    task holds more than a slice of a hot group.
    """
    piece, first = f"{name} slice", f"{name} first"
    dealt = df.withColumn(piece, F.pmod(F.xxhash64(*order), F.lit(slices)))
    sizes = dealt.groupBy(key, piece).agg(F.count("*").alias(first))
    before = Window.partitionBy(key).orderBy(piece).rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.withColumn(first, F.coalesce(F.sum(first).over(before), F.lit(0)))
    inside = F.row_number().over(Window.partitionBy(key, piece).orderBy(*order))
    return (dealt.join(firsts, [key, piece]).withColumn(name, F.col(f"`{first}`") + inside - 1)
            .drop(piece, first))
