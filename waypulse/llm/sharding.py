"""Shards of equal row counts on a consistent-hash ring with bounded loads."""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypulse.llm.ranking import number_within

RING_CELLS = 4096
VIRTUAL_NODES = 128
ROWS_PER_SLICE = 200_000


def ring_order(shards: int, virtual_nodes: int = VIRTUAL_NODES) -> list[list[int]]:
    """For every cell of the ring, all shards in the order met clockwise.

    Each shard owns ``virtual_nodes`` points, placed by a hash of its number
    alone, so a further shard moves no existing point.
    """
    points = []
    for shard in range(shards):
        for node in range(virtual_nodes):
            spot = int.from_bytes(hashlib.blake2b(f"{shard}/{node}".encode(), digest_size=8).digest(), "big")
            points.append((spot * RING_CELLS >> 64, spot, shard))
    clockwise = [(cell, shard) for cell, _, shard in sorted(points)]
    after = {c: i for i, (c, _) in reversed(list(enumerate(clockwise)))}
    orders, start = [], 0
    for cell in reversed(range(RING_CELLS)):
        start = after.get(cell, start)
        orders.append(list(dict.fromkeys(s for _, s in clockwise[start:] + clockwise[:start])))
    return orders[::-1]


def place_cells(sizes: dict[int, int], shards: int, virtual_nodes: int = VIRTUAL_NODES) -> list[dict[str, int]]:
    """Runs of each cell's rows with the shard and first slot they get.

    Shard loads are bounded by an even split of all rows. Rows go to the first
    shard clockwise; those that find it full continue to the next one.
    """
    total = sum(sizes.values())
    free = [total // shards + (s < total % shards) for s in range(shards)]
    orders = ring_order(shards, virtual_nodes)
    used, waiting, runs = [0] * shards, {c: (0, n) for c, n in sorted(sizes.items())}, []
    for turn in range(shards):
        overflow = {}
        for cell, (first, n) in waiting.items():
            shard = orders[cell][turn]
            taken = min(n, free[shard])
            if taken:
                runs.append({"cell": cell, "first": first, "rows": taken, "shard": shard, "slot": used[shard]})
                free[shard] -= taken
                used[shard] += taken
            if taken < n:
                overflow[cell] = (first + taken, n - taken)
        waiting = overflow
    return runs


def assign_shards(rows: DataFrame, key: str, shards: int, virtual_nodes: int = VIRTUAL_NODES) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard) to ``rows``.

    Shard sizes differ by one row at most. A row's place on the ring depends on
    its ``key`` alone, so most rows stay when the number of shards changes. Rows
    with a null key share one place and overflow from there like all others;
    repeated rows are separate rows. Pass only the columns that are needed: all
    of them are shuffled. Only the row counts of the ring's cells, of which there
    is a fixed number, are planned outside the cluster.
    """
    cell = F.shiftrightunsigned(F.xxhash64(key), 52).cast("int")
    sizes = {r.cell: r["count"] for r in rows.select(cell.alias("cell")).groupBy("cell").count().collect()}
    runs = F.from_json(F.lit(json.dumps(place_cells(sizes, shards, virtual_nodes))),
                       "array<struct<cell: int, first: long, rows: long, shard: int, slot: long>>")
    table = rows.sparkSession.range(1).select(F.inline(runs)).select(
        F.col("cell").alias("ring cell"), F.col("first").alias("run first"), F.col("rows").alias("run rows"),
        "shard", F.col("slot").alias("run slot"))
    numbered = number_within(rows.drop("shard", "slot").withColumn("ring cell", cell), "ring cell", [key],
                             -(-max(sizes.values(), default=1) // ROWS_PER_SLICE), "ring number")
    inside = (F.col("ring number") >= F.col("run first")) & (F.col("ring number") < F.col("run first") + F.col("run rows"))
    return (numbered.join(table, "ring cell").where(inside)
            .withColumn("slot", F.col("run slot") + F.col("ring number") - F.col("run first"))
            .drop("ring cell", "ring number", "run first", "run rows", "run slot"))
