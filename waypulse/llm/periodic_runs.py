"""Periodic runs of words: stretches in which a passage repeats back to back.

A run is a stretch of words with smallest period q, that is, words q apart are
equal, which no neighbouring word extends. Squares (a passage twice in a row)
are found on an enhanced suffix array: for every interval of suffixes with a
common prefix of d words, each suffix outside the interval's largest child looks
up whether the suffixes d words before and after it lie in the interval too. A
square that cannot be shifted right marks the end of a run; shifting it left
finds the start.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypulse.llm.hashing import chunks

RUNS = "array<struct<start: long, length: long, period: long>>"
_RUN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


@dataclass(frozen=True)
class RunSettings:
    """A run counts from ``min_words`` words and ``min_periods`` periods (2 or more) on."""

    min_words: int = 24
    min_periods: int = 3

    @property
    def least_root(self) -> int:
        """Every run that counts holds a square of this root length or longer.

        A period of up to a quarter of ``min_words`` has a multiple between a
        quarter and a half of it, and twice that multiple fits into the run.
        """
        return self.min_words // 4 + 1


def _number_words(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """One number per word, and where each text begins; texts share no number.

    Each text is followed by a number of its own, so no repeat crosses its end.
    """
    out, starts, used = [], [0], 0
    for words in texts:
        numbers: dict[bytes, int] = {}
        row = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
        out += [row + used, [used + len(numbers)]]
        used += len(numbers) + 1
        starts.append(starts[-1] + len(words) + 1)
    return np.concatenate(out), np.array(starts)


def _sort_suffixes(words: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes whose first ``depth`` words occur again, in suffix order, and their common prefixes.

    Prefix doubling: suffixes are ranked by their first 1, 2, 4 ... words, and
    only those whose rank is still shared are sorted again. The length at ``k``
    is that of the prefix shared by suffixes ``k - 1`` and ``k``, 0 below ``depth``.
    """
    n, rank = len(words), words
    order, width, levels = np.argsort(words, kind="stable"), 1, []
    repeated = order
    while True:
        values = rank[order] if width == 1 else keys[order]
        new = np.concatenate(([True], values[1:] != values[:-1]))
        heads = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
        shared = ~(new & np.append(new[1:], True))
        if width == 1:
            rank = np.empty(n, np.int64)
            rank[order] = heads
        else:
            old = rank[open_rows][order]
            old_heads = np.maximum.accumulate(np.where(np.concatenate(([True], old[1:] != old[:-1])), np.arange(len(order)), 0))
            order = open_rows[order]
            rank = rank.copy()
            rank[order] = old + heads - old_heads
        levels.append((width, rank.astype(np.int32)))
        open_rows = order[shared]
        if width == depth:
            repeated = open_rows
        if not len(open_rows):
            break
        wider = depth if width < depth <= 2 * width else 2 * width
        keys = rank[open_rows] * n + rank[np.minimum(open_rows + wider - width, n - 1)]
        order, width = np.argsort(keys, kind="stable"), wider
    if width < depth:
        repeated = repeated[:0]
    suffixes = repeated[np.argsort(rank[repeated], kind="stable")]
    left, right = suffixes[:-1].copy(), suffixes[1:].copy()
    for width, ranks in reversed(levels):
        equal = (ranks[np.minimum(left, n - 1)] == ranks[np.minimum(right, n - 1)]) * width
        left += equal
        right += equal
    common = np.concatenate(([0], left - suffixes[:-1])) if len(suffixes) else suffixes
    return suffixes, np.where(common >= depth, common, 0)


def _intervals(common: np.ndarray) -> np.ndarray:
    """Depth, first, last, and first and last of the largest child, of every interval of suffixes.

    An interval is a longest range of suffixes that share ``depth`` words; its
    children are the intervals and single suffixes directly inside it.
    """
    found, open_intervals = [], []
    for k, depth in enumerate([*common.tolist()[1:], 0]):
        first = k
        while open_intervals and open_intervals[-1][0] > depth:
            top = open_intervals.pop()
            if k - first > top[3] - top[2]:
                top[2], top[3] = first, k
            found.append((top[0], top[1], k, top[2], top[3]))
            first = top[1]
        if open_intervals and open_intervals[-1][0] == depth:
            top = open_intervals[-1]
            if k - first > top[3] - top[2]:
                top[2], top[3] = first, k
        elif depth:
            open_intervals.append([depth, first, first, k])
    return np.array(found, dtype=np.int64).reshape(-1, 5).T


def _squares(words: np.ndarray, settings: RunSettings) -> tuple[np.ndarray, np.ndarray]:
    """Starts and root lengths of the squares that cannot be shifted right and may lie in a run that counts."""
    suffixes, common = _sort_suffixes(words, settings.least_root)
    depth, first, last, big_first, big_last = _intervals(common)
    place = np.full(len(words), -1)
    place[suffixes] = np.arange(len(suffixes))
    before, after = big_first - first, last - big_last
    count = before + after
    row = np.repeat(np.arange(len(depth)), count)
    step = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    suffix = suffixes[np.where(step < before[row], first[row] + step, big_last[row] + 1 + step - before[row])]
    starts, roots = [], []
    for sign in (1, -1):
        other = suffix + sign * depth[row]
        inside = (other >= 0) & (other < len(words))
        at = np.where(inside, place[np.where(inside, other, 0)], -1)
        inside &= (at >= first[row]) & (at <= last[row])
        start, root = np.minimum(suffix, other)[inside], depth[row][inside]
        ends = words[start + root] != words[start + 2 * root]
        starts.append(start[ends])
        roots.append(root[ends])
    start, root = np.unique(np.stack([np.concatenate(starts), np.concatenate(roots)]), axis=1)
    # a run that counts reaches at least this far before its last square, or has a shorter square too
    reach = np.where(2 * root <= settings.min_words, settings.min_words - 2 * root, (settings.min_periods - 2) * root)
    for part in (1, 2, 4):
        back = -(-reach // part)
        likely = (back <= start) & (words[np.maximum(start - back, 0)] == words[np.maximum(start - back, 0) + root])
        start, root, reach = start[likely | (reach == 0)], root[likely | (reach == 0)], reach[likely | (reach == 0)]
    return start, root


def _shift_left(words: np.ndarray, start: int, root: int) -> int:
    """The first word of the stretch with period ``root`` that ``start`` lies in."""
    step = 64
    while start:
        low = max(0, start - step)
        differing = np.flatnonzero(words[low:start] != words[low + root:start + root])
        if len(differing):
            return low + int(differing[-1]) + 1
        start, step = low, step * 2
    return 0


def find_runs(texts: list[list[bytes]], settings: RunSettings = RunSettings()) -> list[list[tuple[int, int, int]]]:
    """Start, length and smallest period of the runs of each text, by start, then period."""
    words, begins = _number_words(texts)
    starts, roots = _squares(words, settings)
    by_end: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for k in np.argsort(roots, kind="stable").tolist():
        start, root = int(starts[k]), int(roots[k])
        end = start + 2 * root
        if any(root % period == 0 and start >= low for low, period in by_end[end]):
            continue  # the same run again, by a multiple of its period
        low = _shift_left(words, start, root)
        period = next((q for q in range(1, min(root, settings.least_root)) if root % q == 0
                       and np.array_equal(words[low:end - q], words[low + q:end])), root)
        by_end[end].append((low, period))
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for end, found in by_end.items():
        text = int(np.searchsorted(begins, end - 1, "right")) - 1
        runs[text] += [(low - int(begins[text]), end - low, period) for low, period in found
                       if end - low >= max(settings.min_words, settings.min_periods * period)]
    return [sorted(r, key=lambda run: (run[0], run[2])) for r in runs]


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by single spaces, without those that repeat an earlier period of a run."""
    if runs:
        kept = np.ones(len(words), dtype=bool)
        for start, length, period in runs:
            kept[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return b" ".join(words)


def periodic_runs(docs: DataFrame, settings: RunSettings = RunSettings()) -> DataFrame:
    """``doc_id, runs, collapsed`` for every row of ``docs (doc_id, text)``.

    Words are parted by white space (space, tab, line feed, vertical tab, form
    feed, carriage return) and compared by their exact bytes. ``runs`` lists
    start (word number from 0), length and period, in words, by start, then
    period; ``collapsed`` is the text with one period of each run left. Null,
    empty and blank texts have no runs and an empty collapsed text. Repeated
    rows get equal results, also with a null doc_id; other columns are ignored.
    """
    def detect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for begin, end in chunks(texts):
                words = [(t or b"").split() for t in texts[begin:end]]
                runs = find_runs(words, settings)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(begin, end - begin),
                     pa.array([[dict(zip(("start", "length", "period"), r)) for r in rs] for rs in runs], _RUN_TYPE),
                     pa.array([collapse(w, r) for w, r in zip(words, runs)], pa.binary()).cast(pa.string())],
                    names=["doc_id", "runs", "collapsed"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").cast("binary").alias("text"))
    return rows.mapInArrow(detect, f"doc_id long, runs {RUNS}, collapsed string")


def summarise_runs(found: DataFrame) -> DataFrame:
    """Per document the number of runs, the one that repeats most often, and digests of all runs and of the rest.

    ``found`` is what ``periodic_runs`` returns. The most repeated run has the
    greatest length per period; the first one wins ties. Digests are
    hexadecimal SHA-256 values.
    """
    most = F.expr("""aggregate(slice(runs, 2, greatest(size(runs) - 1, 0)), try_element_at(runs, 1), (best, run) ->
                     if(run.length * best.period > best.length * run.period, run, best))""")
    lines = F.expr("array_join(transform(runs, r -> concat_ws(',', r.start, r.length, r.period) || '\n'), '')")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), most.alias("most"),
        F.sha2(F.encode(lines, "UTF-8"), 256).alias("runs_sha256"),
        F.sha2(F.encode("collapsed", "UTF-8"), 256).alias("collapsed_sha256"),
    ).select("doc_id", "n_runs", "most.*", F.expr("1000 * most.length div most.period").alias("exponent_milli"),
             "runs_sha256", "collapsed_sha256")
