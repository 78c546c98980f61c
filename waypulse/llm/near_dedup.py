"""Near-duplicate groups: MinHash bands propose links, signatures screen them, full shingle sets confirm them."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypulse.llm.components import connected_components
from waypulse.llm.hashing import chunks, mix, shingle_hashes, word_hashes
from waypulse.llm.scratch import Scratch

SIGNATURE = "doc_id long, n_shingles long, set_digest binary, bands array<long>, sketch array<long>, parity array<long>"
PARITY_BITS = 1024
SETS = "doc_id long, shingles array<long>"


@dataclass(frozen=True)
class MinHashSettings:
    """Shingle length, link threshold in percent, and the banding (bands * rows is a multiple of 64).

    With 64 bands of 8 minima a pair at similarity 0.8 shares no band with
    probability (1 - 0.8**8)**64, about 8 in a million; closer pairs less. Long
    bands keep documents apart that only share a common passage: at similarity
    0.25 one pair in a thousand meets in any band.
    """

    shingle_words: int = 5
    similarity_pct: int = 80
    bands: int = 64
    rows: int = 8
    seed: int = 11


def _shingle_sets(texts: list[str | None], k: int) -> list[np.ndarray]:
    """The sorted distinct shingles of each text."""
    out = []
    for begin, end in chunks(texts):
        words, bounds = word_hashes(texts[begin:end])
        out += [np.unique(shingle_hashes(words[bounds[i]:bounds[i + 1]], k)) for i in range(end - begin)]
    return out


def _minima(sets: list[np.ndarray], settings: MinHashSettings) -> np.ndarray:
    """The smallest value of each universal hash function (rows) over each set (columns)."""
    rng = np.random.default_rng(settings.seed)
    n = settings.bands * settings.rows
    factors = rng.integers(0, 2**31, n, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    offsets = rng.integers(0, 2**32, n, dtype=np.uint32)
    sets = [(s >> np.uint64(32)).astype(np.uint32) for s in sets]
    minima = np.full((n, len(sets)), np.iinfo(np.uint32).max, dtype=np.uint32)
    block = 1 << 15
    for column, shingles in enumerate(sets):
        if len(shingles) > block:
            for i in range(n):
                minima[i, column] = min((shingles[s:s + block] * factors[i] + offsets[i]).min()
                                        for s in range(0, len(shingles), block))
    short = [i for i, s in enumerate(sets) if 0 < len(s) <= block]
    while short:
        sizes = np.cumsum([len(sets[i]) for i in short])
        group = short[:max(1, int(np.searchsorted(sizes, block, "right")))]
        short = short[len(group):]
        joined = np.concatenate([sets[i] for i in group])
        starts = np.concatenate(([0], sizes[:len(group) - 1]))
        for i in range(n):
            minima[i, group] = np.minimum.reduceat(joined * factors[i] + offsets[i], starts)
    return minima


def _band_keys(minima: np.ndarray, settings: MinHashSettings) -> np.ndarray:
    """One key per text and band, made from the band's hash minima."""
    by_band = minima.reshape(settings.bands, settings.rows, -1)
    keys = np.arange(1, settings.bands + 1, dtype=np.uint64)[:, None] * np.ones(minima.shape[1], dtype=np.uint64)
    for row in range(settings.rows):
        keys = mix(keys * np.uint64(3) + by_band[:, row])
    return keys.T


def _sketches(minima: np.ndarray) -> np.ndarray:
    """One mixed bit of every minimum, packed into 64-bit words, per text."""
    bits = np.stack([(mix(row.astype(np.uint64)) & np.uint64(1)).astype(np.uint8) for row in minima], axis=1)
    return np.packbits(bits, axis=1).view(np.uint64)


def _parities(sets: list[np.ndarray]) -> np.ndarray:
    """Whether an odd number of shingles falls on each of ``PARITY_BITS`` places, per text."""
    odd = [np.bincount((s % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS) & 1 for s in sets]
    return np.packbits(np.array(odd, dtype=np.uint8).reshape(-1, PARITY_BITS), axis=1).view(np.uint64)


def _signatures_agree(settings: MinHashSettings) -> str:
    """SQL condition that the signatures of ``l`` and ``r`` allow a link.

    Sketch bits of texts at similarity s differ with probability (1 - s) / 2.
    Six standard deviations above the count expected at the threshold are
    allowed, so a true link fails about once in ten million. Parities differ in
    at most as many places as there are shingles in only one of the texts, which
    the threshold bounds exactly; this tells short texts apart near the threshold.
    """
    n = settings.bands * settings.rows
    p = (1 - settings.similarity_pct / 100) / 2
    def differing(column: str, bits: int) -> str:
        return " + ".join(f"bit_count(l.{column}[{i}] ^ r.{column}[{i}])" for i in range(bits // 64))
    return f"""{differing("sketch", n)} <= {int(n * p + 6 * (n * p * (1 - p)) ** 0.5)}
               AND ({differing("parity", PARITY_BITS)}) * {100 + settings.similarity_pct}
                   <= (l.n + r.n) * {100 - settings.similarity_pct}"""


def _lists(rows: list[np.ndarray]) -> pa.ListArray:
    offsets = np.concatenate(([0], np.cumsum([len(r) for r in rows]))).astype(np.int32)
    flat = np.concatenate(rows) if rows else np.zeros(0, dtype=np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.view(np.int64)))


def _batches(make: Callable[[pa.Array, list], pa.RecordBatch]):
    """Apply ``make`` to runs of rows of bounded text size."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for begin, end in chunks(texts):
                yield make(batch.column("doc_id").slice(begin, end - begin), texts[begin:end])
    return run


def signatures(docs: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Set size, digest, band keys, sketch and parities of every text; no bands for texts without words."""
    def make(ids: pa.Array, texts: list) -> pa.RecordBatch:
        sets = _shingle_sets(texts, settings.shingle_words)
        minima = _minima(sets, settings)
        keys = _band_keys(minima, settings)
        return pa.RecordBatch.from_arrays(
            [ids, pa.array([len(s) for s in sets], pa.int64()),
             pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
                      pa.binary()),
             _lists([k if len(s) else k[:0] for k, s in zip(keys, sets)]), _lists(list(_sketches(minima))),
             _lists(list(_parities(sets)))],
            names=["doc_id", "n_shingles", "set_digest", "bands", "sketch", "parity"])
    return docs.select("doc_id", "text").mapInArrow(_batches(make), SIGNATURE)


def _full_sets(docs: DataFrame, settings: MinHashSettings) -> DataFrame:
    def make(ids: pa.Array, texts: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([ids, _lists(_shingle_sets(texts, settings.shingle_words))],
                                          names=["doc_id", "shingles"])
    return docs.select("doc_id", "text").mapInArrow(_batches(make), SETS)


def _confirm(pairs: DataFrame, sets: DataFrame, pct: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    a = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a"))
    b = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b"))
    common = F.size(F.array_intersect("set_a", "set_b"))
    return (pairs.join(a, "a").join(b, "b")
            .select("a", "b", F.size("set_a").alias("n_a"), F.size("set_b").alias("n_b"), common.alias("common"))
            .where(F.col("common") * 100 >= (F.col("n_a") + F.col("n_b") - F.col("common")) * pct)
            .select("a", "b"))


def _undecided(buckets: DataFrame, components: DataFrame) -> DataFrame:
    """Members, with their component, of the buckets that still hold several components."""
    placed = (buckets.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
              .withColumn("component", F.coalesce("component", "doc_id")))
    mixed = (placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low != high").select("bucket"))
    return placed.join(mixed, "bucket")


def _extended(components: DataFrame, links: DataFrame, scratch: Scratch) -> DataFrame:
    """The components once further links are added."""
    known = components.select(F.col("node").alias("a"), F.col("component").alias("b"))
    return connected_components(links.union(known), scratch)


def near_duplicates(docs: DataFrame, settings: MinHashSettings = MinHashSettings()) -> DataFrame:
    """Group documents whose shingle sets are similar, directly or through others.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per input row: ``doc_id, n_shingles, component_id, kept``, where the
    component is named by its smallest doc_id and ``kept`` marks that document.
    Null, empty and blank texts have no shingles and stand alone, and so do
    rows without a doc_id (component null, kept). Rows that repeat a doc_id
    are judged each by its own text.

    Texts with equal sets are one node. Each is first compared with the smallest
    document that it shares a band bucket with. Buckets that then still hold
    several components compare their members with their own first document,
    and of what is still apart, the pairs across components whose signatures
    allow a link are compared. Members already joined are not paired.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "near-dedup")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = scratch.save(signatures(docs, settings))
    nodes = (signed.where("set_digest IS NOT NULL AND doc_id IS NOT NULL").groupBy("set_digest")
             .agg(F.min(F.struct("doc_id", "n_shingles", "bands", "sketch", "parity")).alias("first")))
    members = nodes.select(F.col("first.doc_id").alias("doc_id"), F.col("first.n_shingles").cast("int").alias("n"),
                           F.explode("first.bands").alias("bucket"))
    shared = (members.groupBy("bucket").agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("last"))
              .where("leader != last").select("bucket", "leader"))
    buckets = scratch.save(members.join(shared, "bucket"))
    involved = buckets.select("doc_id").distinct()
    sets = scratch.save(_full_sets(docs.join(involved, "doc_id"), settings).dropDuplicates(["doc_id"]))

    pct = settings.similarity_pct
    nearest = buckets.groupBy("doc_id").agg(F.min("leader").alias("b")).where("doc_id != b").select(F.col("doc_id").alias("a"), "b")
    components = connected_components(_confirm(nearest, sets, pct), scratch)

    open_members = _undecided(buckets, components)
    leaders = components.select(F.col("node").alias("leader"), F.col("component").alias("leads"))
    stars = (open_members.join(leaders, "leader", "left").where(F.col("component") != F.coalesce("leads", "leader"))
             .select(F.col("doc_id").alias("a"), F.col("leader").alias("b")).distinct())
    components = _extended(components, _confirm(stars, sets, pct), scratch)

    sketches = nodes.select("first.doc_id", "first.sketch", "first.parity")
    rest = scratch.save(_undecided(buckets, components).where("doc_id != leader").join(sketches, "doc_id"))
    across = (rest.alias("l").join(rest.alias("r"), F.expr(f"""
                  l.bucket = r.bucket AND l.component < r.component
                  AND l.n * 100 >= r.n * {pct} AND r.n * 100 >= l.n * {pct}
                  AND {_signatures_agree(settings)}"""))
              .select(F.col("l.doc_id").alias("a"), F.col("r.doc_id").alias("b")).distinct())
    components = _extended(components, _confirm(across, sets, pct), scratch)

    digests = nodes.select("set_digest", F.col("first.doc_id").alias("node"))
    named = (digests.join(components, "node", "left")
             .select("set_digest", F.coalesce("component", "node").alias("group_id")))
    return (signed.select("doc_id", "n_shingles", "set_digest").join(named, "set_digest", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("group_id", "doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def drop_near_duplicates(docs: DataFrame, settings: MinHashSettings = MinHashSettings()) -> DataFrame:
    """One document of each near-duplicate group, with all its columns.

    The document with the smallest doc_id stays; rows without a doc_id all stay.
    Rows that repeat both doc_id and text are one document. Rows that share a
    doc_id but not the text are documents of their own: each is named by a hash
    of both, and in their groups the smallest of these names and doc_ids stays.
    """
    scratch = Scratch(docs.sparkSession, "near-copies")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                       F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    repeated = scratch.save(rows.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    once = rows.join(repeated, "doc_id", "left_anti")
    again = (rows.join(repeated, "doc_id").withColumn("doc_id", F.xxhash64("doc_id", "text"))
             .dropDuplicates(["doc_id"]))
    named = once.unionByName(again)
    copies = scratch.save(near_duplicates(named, settings).where("NOT kept").select("doc_id"))
    return named.join(copies, "doc_id", "left_anti").select("row.*")
