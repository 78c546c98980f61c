"""Winnowing fingerprints: selected k-gram hashes of a text with their positions.

Two texts that share any run of ``k + window - 1`` characters share at least one
selected hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from waypulse.llm.hashing import mix

K, WINDOW = 20, 50
_PLACE = np.uint64(28)
_LAST = np.uint64((1 << 28) - 1)


def winnow(text: str, k: int = K, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """36-bit hashes and character positions of the minimum of every window of k-gram hashes.

    Of equal minima the rightmost is selected. A text shorter than k characters
    counts as one gram; one with fewer grams than the window is one window. An
    empty text has none.
    """
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
    if not len(points):
        return points, points
    values, width = mix(points + np.uint64(k)), min(k, len(points))
    n = len(points) - width + 1
    # Horner's rule for all grams at once, by doubling: grams of 1, 2, 4 ... characters
    grams, done, result, at = values, 1, None, 0
    while width:
        if width & 1:
            part = grams[at:at + n]
            result = part if result is None else mix(result) + part
            at += done
        width >>= 1
        if width:
            grams = mix(grams[:-done]) * np.uint64(3) + grams[done:]
            done *= 2
    # the place counts down, so the smallest key is the rightmost of the smallest hashes
    keys = (mix(result) >> _PLACE << _PLACE) | (_LAST - (np.arange(n, dtype=np.uint64) & _LAST))
    span, width = 1, min(window, n)
    while span * 2 <= width:
        keys = np.minimum(keys[:-span], keys[span:])
        span *= 2
    if span < width:
        keys = np.minimum(keys[:len(keys) - (width - span)], keys[width - span:])
    keys = keys[np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))]
    return keys >> _PLACE, _LAST - (keys & _LAST)


def write_fingerprint(selected: tuple[np.ndarray, np.ndarray]) -> str:
    """``hash@position`` in hexadecimal, separated by spaces."""
    return " ".join([f"{h:x}@{p:x}" for h, p in zip(selected[0].tolist(), selected[1].tolist())])


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of common hashes among the distinct hashes of both sides (Dice); 1 for two empty texts."""
    a, b = set(a.tolist()), set(b.tolist())
    return 2 * len(a & b) / (len(a) + len(b)) if a or b else 1.0


def _pieces(batch: pa.RecordBatch, versions: list[str], limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Runs of rows with about ``limit`` bytes of text; a longer row stands alone."""
    sizes = sum(pc.fill_null(pc.binary_length(batch.column(c)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
                for c in ("text", *versions))
    begin, filled = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if i > begin and filled + size > limit:
            yield batch.slice(begin, i - begin)
            begin, filled = i, 0
        filled += size
    yield batch.slice(begin)


def compare_fingerprints(rows: DataFrame, versions: list[str], k: int = K, window: int = WINDOW,
                         derive: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] | None = None,
                         kept: str | T.StructType | None = None) -> DataFrame:
    """Fingerprint column ``text`` and compare it with other text columns of the same row.

    Adds ``fingerprint``, and for each name in ``versions`` the columns
    ``<name>_fingerprint`` and ``near_<name>`` (0 to 1). Null texts count as
    empty; all other columns stay, and repeated rows get equal results.

    ``derive`` may make the versions from the Arrow batches of ``rows``, in the
    worker that fingerprints them, so that they are never shipped or stored.
    ``kept`` is then the schema of those of its columns that the result keeps.
    """
    kept = rows.schema if kept is None else T.StructType.fromDDL(kept) if isinstance(kept, str) else kept
    added = ["fingerprint", *(c for v in versions for c in (f"{v}_fingerprint", f"near_{v}"))]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in derive(batches) if derive else batches:
            for piece in _pieces(batch, versions):
                own = [winnow(text or "", k, window) for text in piece.column("text").to_pylist()]
                columns = [pa.array(map(write_fingerprint, own), pa.string())]
                for version in versions:
                    other = [winnow(text or "", k, window) for text in piece.column(version).to_pylist()]
                    columns += [pa.array(map(write_fingerprint, other), pa.string()),
                                pa.array([likeness(a[0], b[0]) for a, b in zip(own, other)], pa.float64())]
                columns = [piece.column(name) for name in kept.names] + columns
                yield pa.RecordBatch.from_arrays(columns, names=[f"c{i}" for i in range(len(columns))])

    kinds = [f.dataType for f in kept] + [T.DoubleType() if c.startswith("near_") else T.StringType() for c in added]
    schema = T.StructType([T.StructField(f"c{i}", kind) for i, kind in enumerate(kinds)])
    return rows.mapInArrow(compare, schema).toDF(*kept.names, *added)
