"""Packs token sequences of fixed capacity: dominance reduction, then best fit.

There are at most as many different piece lengths as tokens in a sequence, so
the packing is solved on the number of pieces per length, and every piece then
looks up its place by its length and its number within that length.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypulse.llm.ranking import number_within
from waypulse.llm.scratch import Scratch
from waypulse.llm.tokenize import load_encoding, token_ids

CAPACITY = 1024
END_OF_TEXT = 2
ROWS_PER_SLICE = 200_000
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PACKED = f"{PIECES}, sequence_id long, offset long"


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, end: int = END_OF_TEXT) -> DataFrame:
    """Token pieces of every text, each followed by the end token.

    A special token's string in a text is that one token, as in the vocabulary.
    Longer texts are cut into pieces of ``capacity`` tokens; the first piece
    takes the remainder.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(vocabulary)
        for batch in batches:
            rows, places = [], []
            for at, text in enumerate(batch.column("text").to_pylist()):
                ids = np.array([*token_ids(encoding, text or ""), end], dtype="<u4")
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    rows.append((piece, a, b - a, zlib.crc32(ids[a:b].tobytes())))
                    places.append(at)
            columns = np.array(rows, dtype=np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(places, pa.int64())), pa.array(columns[0], pa.int32()),
                 *[pa.array(c) for c in columns[1:]]],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")
                       ).mapInArrow(run, PIECES)


def _dominating(counts: np.ndarray, length: int, capacity: int) -> list[int] | None:
    """A filling for the rest of a sequence that is at least as good as any other, if one is known.

    ``counts`` no longer holds the piece of ``length`` itself. The largest piece
    that fits dominates if it fills the rest exactly, if no two pieces fit, or
    if no three fit and no two that fit are longer together.
    """
    room = capacity - length
    fitting = np.flatnonzero(counts[:room + 1])
    if not len(fitting):
        return []
    largest = int(fitting[-1])
    smallest = np.repeat(fitting[:3], np.minimum(counts[fitting[:3]], 3))[:3]
    if largest == room or len(smallest) < 2 or smallest[:2].sum() > room:
        return [largest]
    if len(smallest) < 3 or smallest.sum() > room:
        sums = fitting[:, None] + fitting
        same = np.eye(len(fitting), dtype=bool) & (counts[fitting] < 2)
        if sums[(sums <= room) & ~same].max(initial=0) <= largest:
            return [largest]
    return None


def plan_sequences(pieces: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, list[int]]]:
    """``(how often, piece lengths)`` of all sequences for the given number of pieces per length."""
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in pieces.items():
        counts[length] = n
    plan, changed = [], True
    while changed:
        changed = False
        for length in range(capacity, 0, -1):
            while counts[length]:
                counts[length] -= 1
                filling = _dominating(counts, length, capacity)
                counts[length] += 1
                if filling is None:
                    break
                used = Counter([length, *filling])
                times = int(min(counts[x] // n for x, n in used.items()))
                for x, n in used.items():
                    counts[x] -= n * times
                plan.append((times, [length, *filling]))
                changed = True
    open_bins: dict[int, list[tuple[int, list[int]]]] = defaultdict(list)
    for length in range(capacity, 0, -1):
        left = int(counts[length])
        while left:
            room = min((r for r in open_bins if r >= length), default=None)
            if room is None:
                each = min(capacity // length, left)
                times = left // each
                open_bins[capacity - each * length].append((times, [length] * each))
                left -= times * each
                continue
            n, filled = open_bins[room].pop()
            if not open_bins[room]:
                del open_bins[room]
            taken = min(n, left)
            if n > taken:
                open_bins[room].append((n - taken, filled))
            open_bins[room - length].append((taken, [*filled, length]))
            left -= taken
    return plan + [group for groups in open_bins.values() for group in groups]


def _places(plan: list[tuple[int, list[int]]]) -> dict[str, np.ndarray]:
    """For each length and run of piece numbers: the first sequence and the offset."""
    taken, rows, sequence = Counter(), [], 0
    for times, lengths in plan:
        offset = 0
        for length in lengths:
            rows.append((length, taken[length], sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    table = np.array(sorted(rows), dtype=np.int64).reshape(-1, 4).T
    return dict(zip(("length", "first", "sequence", "offset"), table))


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """Assign every token piece of ``docs (doc_id, text)`` to a sequence and an offset.

    ``vocabulary`` is the path of a byte-level BPE file that every executor can
    read. Null and empty texts are one end token. Repeated rows and rows without
    a doc_id are packed like any other; other columns are ignored. Offsets in a
    sequence are gapless from 0. An empty table gives no rows.
    """
    scratch = Scratch(docs.sparkSession, "packing")
    pieces = scratch.save(token_pieces(docs, vocabulary, capacity))
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = _places(plan_sequences(counts, capacity))
    numbered = number_within(pieces, "length", ["doc_id", "piece", "ids_crc32"],
                             -(-max(counts.values(), default=1) // ROWS_PER_SLICE), "number")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = 1 << 48
        keys = places["length"] * span + places["first"]
        for batch in batches:
            length, number = (batch.column(c).to_numpy() for c in ("length", "number"))
            at = np.searchsorted(keys, length * span + number, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(places["sequence"][at] + number - places["first"][at]),
                 pa.array(places["offset"][at])],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])
    return numbered.select("doc_id", "piece", "start", "length", "ids_crc32", "number").mapInArrow(place, PACKED)
