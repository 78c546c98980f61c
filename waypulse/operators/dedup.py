"""Approximate first-seen filter on message keys with a fixed memory budget.

A Bloom filter is split into slices by a hash of the key, one slice per
partition: every row of a key lands in the same partition, so the slices
together behave as one filter sized for all distinct keys, and no task holds
more than its slice. Inside a partition rows are visited in record-time
order; a row passes when its key's bits were not all set before, then its
bits are set. There are no false negatives, so a key never passes twice; a
false positive withholds a key's first row (at the configured rate).
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY_COLUMNS = ["group_name", "message_id"]
MESSAGE_COLUMNS = ["group_name", "message_id", "sent_time", "text", "is_admin", "is_reply"]


def bloom_size(distinct_keys: int, false_positive_rate: float) -> tuple[int, int]:
    """Bits and hash count for ``distinct_keys`` at ``false_positive_rate``."""
    n = max(int(distinct_keys), 1)
    bits = int(math.ceil(-n * math.log(false_positive_rate) / (math.log(2) ** 2)))
    hashes = max(1, int(round(bits / n * math.log(2))))
    return bits, hashes


def _filter_partition(bits_per_slice: int, hashes: int):
    """Pass first-seen keys; a task that holds several slices keeps a filter for each.

    A whole batch is tested at once: repeats inside it are dropped first, so
    its rows need not see each other's bits.
    """
    def run(batches):
        filters: dict[int, np.ndarray] = {}
        steps = np.arange(hashes, dtype=np.uint64)
        for pdf in batches:
            for slice_id, rows in pdf.drop_duplicates(["_h1", "_h2"]).groupby("_slice"):
                seen = filters.setdefault(slice_id, np.zeros(bits_per_slice, dtype=np.bool_))
                h1 = rows["_h1"].to_numpy(dtype=np.int64).astype(np.uint64)
                h2 = rows["_h2"].to_numpy(dtype=np.int64).astype(np.uint64) | np.uint64(1)
                bits = ((h1[:, None] + steps * h2[:, None]) % np.uint64(bits_per_slice)).astype(np.int64)
                fresh = ~seen[bits].all(axis=1)
                seen[bits[fresh]] = True
                yield rows.loc[fresh, MESSAGE_COLUMNS]
    return run


def bloom_first_seen(messages: DataFrame, distinct_keys: int, false_positive_rate: float = 0.01,
                     slices: int | None = None, order_col: str = "record_time") -> DataFrame:
    """Rows whose key was (probably) not seen before, in ``order_col`` order per key.

    ``distinct_keys`` sizes the filter (an estimate such as
    ``approx_count_distinct`` is enough); memory per task is the total size
    divided by ``slices``.
    """
    spark = messages.sparkSession
    slices = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    bits, hashes = bloom_size(distinct_keys, false_positive_rate)
    per_slice = max(bits // slices + 1, 64)
    keyed = messages.select(
        *MESSAGE_COLUMNS, order_col,
        F.xxhash64(*KEY_COLUMNS).alias("_h1"),
        F.xxhash64(F.lit("second"), *KEY_COLUMNS).alias("_h2"),
        F.pmod(F.hash(*KEY_COLUMNS), F.lit(slices)).alias("_slice"))
    ordered = keyed.repartition(slices, "_slice").sortWithinPartitions(order_col, "_h1")
    schema = messages.select(*MESSAGE_COLUMNS).schema
    return ordered.mapInPandas(_filter_partition(per_slice, hashes), schema)


def estimated_keys(messages: DataFrame, headroom: float = 1.2) -> int:
    """Distinct keys estimated by a sketch (1 % error), with headroom for its error."""
    est = messages.agg(F.approx_count_distinct(F.struct(*KEY_COLUMNS), 0.01)).first()[0] or 0
    return int(math.ceil(est * headroom))

