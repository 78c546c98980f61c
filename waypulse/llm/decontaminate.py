"""Benchmark passages in a corpus, found by greedy string tiling over words.

A benchmark item leaks into a document when non-overlapping runs of common
words cover enough of the item, in whatever order the document holds them.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypulse.llm.hashing import chunks, shingle_hashes, word_hashes

MIN_MATCH_WORDS = 5
MIN_COVERAGE = 0.5
BLOCK_CHARS = 16_000_000
LEAKS = """doc_id long, item_id long, coverage double, matched_words int, item_words int,
           tiles array<struct<doc_word: long, item_word: long, words: long>>"""


def greedy_tiles(seeds: np.ndarray, k: int, n_item: int) -> list[tuple[int, int, int]]:
    """Non-overlapping common runs ``(document word, item word, length)``, longest first.

    ``seeds`` holds the ``(document word, item word)`` starts of all common runs
    of k words. Neighbouring seeds form maximal matches. The longest match is
    marked; a match that meets marked words is cut back to its free parts and
    waits again, until no free run of k words is left. Ties go to the earliest
    document word, then item word.
    """
    order = np.lexsort((seeds[:, 0], seeds[:, 0] - seeds[:, 1]))
    seeds = seeds[order]
    breaks = np.flatnonzero((np.diff(seeds[:, 0]) != 1) | (np.diff(seeds[:, 1]) != 1)) + 1
    first = np.concatenate(([0], breaks))
    lengths = np.diff(np.append(first, len(seeds))) + k - 1
    queue = [(-int(n), int(d), int(i)) for n, (d, i) in zip(lengths, seeds[first])]
    heapq.heapify(queue)
    item_marks, doc_marks, tiles = np.zeros(n_item, dtype=bool), set(), []
    while queue:
        n, d, i = heapq.heappop(queue)
        n = -n
        free = [not item_marks[i + j] and d + j not in doc_marks for j in range(n)]
        if all(free):
            item_marks[i:i + n] = True
            doc_marks.update(range(d, d + n))
            tiles.append((d, i, n))
            if item_marks.all():
                break
            continue
        edges = np.flatnonzero(np.diff([False, *free, False]))
        for begin, end in edges.reshape(-1, 2):
            if end - begin >= k:
                heapq.heappush(queue, (-int(end - begin), d + int(begin), i + int(begin)))
    return tiles


@dataclass
class BenchmarkIndex:
    """All runs of k words of one block of benchmark items, sorted by hash."""

    item_ids: list
    item_words: np.ndarray
    hashes: np.ndarray
    items: np.ndarray
    places: np.ndarray
    k: int
    min_coverage: float

    @classmethod
    def build(cls, rows: list, k: int, min_coverage: float) -> BenchmarkIndex:
        words, bounds = word_hashes([r.text for r in rows])
        counts = np.diff(bounds)
        runs = [shingle_hashes(words[bounds[i]:bounds[i + 1]], k) if counts[i] >= k else words[:0]
                for i in range(len(rows))]
        hashes = np.concatenate([*runs, words[:0]])
        items = np.repeat(np.arange(len(rows)), [len(r) for r in runs])
        places = np.concatenate([*(np.arange(len(r)) for r in runs), np.zeros(0, dtype=np.int64)])
        order = np.argsort(hashes, kind="stable")
        return cls([r.item_id for r in rows], counts, hashes[order], items[order], places[order], k, min_coverage)

    def _seeds(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(document word, item word)`` pairs of common runs, and their items."""
        runs = shingle_hashes(words, self.k) if len(words) >= self.k else words[:0]
        low = np.searchsorted(self.hashes, runs)
        hit = np.flatnonzero(self.hashes[np.minimum(low, len(self.hashes) - 1)] == runs)
        count = np.searchsorted(self.hashes, runs[hit], "right") - low[hit]
        at = np.repeat(low[hit] - np.cumsum(count) + count, count) + np.arange(count.sum())
        return np.stack([np.repeat(hit, count), self.places[at]], axis=1), self.items[at]

    def leaks(self, texts: list[str | None]) -> Iterator[tuple[int, int, list[tuple[int, int, int]]]]:
        """``(text, item, tiles)`` of each item that is covered well enough."""
        if not len(self.hashes):
            return
        for begin, end in chunks(texts):
            words, bounds = word_hashes(texts[begin:end])
            for t in range(end - begin):
                seeds, items = self._seeds(words[bounds[t]:bounds[t + 1]])
                for item in np.unique(items):
                    own = seeds[items == item]
                    n = int(self.item_words[item])
                    within = np.zeros(n + 1, dtype=np.int64)
                    places = np.unique(own[:, 1])
                    within[places] += 1
                    np.subtract.at(within, places + self.k, 1)
                    if np.count_nonzero(np.cumsum(within)[:n]) < self.min_coverage * n:
                        continue
                    tiles = greedy_tiles(own, self.k, n)
                    if sum(x[2] for x in tiles) >= self.min_coverage * n:
                        yield begin + t, int(item), tiles


def _indexes(benchmark: DataFrame, k: int, min_coverage: float) -> Iterator[BenchmarkIndex]:
    """The benchmark in blocks of bounded size, each small enough to send to every executor."""
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")
                             ).where("text IS NOT NULL").distinct()
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-total // BLOCK_CHARS)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        yield BenchmarkIndex.build(sorted(rows, key=lambda r: (r.item_id is None, r.item_id or 0, r.text)),
                                   k, min_coverage)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, min_match_words: int = MIN_MATCH_WORDS,
                    min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """One row per document and benchmark item that it holds.

    ``docs`` needs ``doc_id, text`` and ``benchmark`` needs ``item_id, text``;
    other columns are ignored. ``coverage`` is the covered share of the item's
    words, ``tiles`` the common runs as word positions. Null and empty texts
    leak nothing, and items of fewer than ``min_match_words`` words cannot be
    found. Repeated document rows give repeated rows; repeated items count once.
    An empty table on either side gives no rows.
    """
    def search(index: BenchmarkIndex):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = list(index.leaks(batch.column("text").to_pylist()))
                matched = [sum(t[2] for t in tiles) for _, _, tiles in found]
                sizes = [int(index.item_words[i]) for _, i, _ in found]
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").take(pa.array([d for d, _, _ in found], pa.int64())),
                    pa.array([index.item_ids[i] for _, i, _ in found], pa.int64()),
                    pa.array([m / n for m, n in zip(matched, sizes)], pa.float64()),
                    pa.array(matched, pa.int32()), pa.array(sizes, pa.int32()),
                    pa.array([[dict(zip(("doc_word", "item_word", "words"), t)) for t in tiles]
                              for _, _, tiles in found],
                             pa.list_(pa.struct([(n, pa.int64()) for n in ("doc_word", "item_word", "words")])))],
                    names=["doc_id", "item_id", "coverage", "matched_words", "item_words", "tiles"])
        return run

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    out = docs.sparkSession.createDataFrame([], LEAKS)
    for index in _indexes(benchmark, min_match_words, min_coverage):
        out = out.union(texts.mapInArrow(search(index), LEAKS))
    return out


def drop_leaking(docs: DataFrame, benchmark: DataFrame, min_match_words: int = MIN_MATCH_WORDS,
                 min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    def clean(index: BenchmarkIndex, text: Column) -> Column:
        @F.pandas_udf("boolean")
        def check(texts: pd.Series) -> pd.Series:
            leaking = {t for t, _, _ in index.leaks(texts.tolist())}
            return pd.Series([i not in leaking for i in range(len(texts))])
        return check(text.cast("string"))

    for index in _indexes(benchmark, min_match_words, min_coverage):
        docs = docs.where(clean(index, F.col("text")))
    return docs
