"""Exact similarity join on sets of word n-grams, filtered under several global token orders.

Two sets that are similar enough share a token among the first few of either
set, whatever order all tokens are put in. Pairs must pass this prefix filter
under every one of several orders before their full sets are compared. All
orders put tokens of many documents last, so common passages pair nothing.
"""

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

#: Counters that the frequencies of all tokens are hashed into; bounds what is sent to the tasks.
COUNTERS = 1 << 18
#: Bits that stand for a prefix under each further order, and the fewest that stand for a whole set.
PREFIX_BITS, SET_BITS = 256, 1024
#: Bits of a set that go with each of its postings.
BRIEF_BITS = 256


@dataclass(frozen=True)
class JoinSettings:
    """Words per token, link threshold in percent, and the number of token orders."""

    shingle_words: int = 5
    similarity_pct: int = 80
    orders: int = 4

    def prefix_length(self, n: int) -> int:
        """Of n tokens, as many as a similar set may lack, and one more."""
        return n - -(-n * self.similarity_pct // 100) + 1 if n else 0


def _sets(texts: list[str | None], k: int) -> list[np.ndarray]:
    """The sorted distinct tokens of each text."""
    words, bounds = word_hashes(texts)
    return [np.unique(shingle_hashes(words[a:b], k)) for a, b in zip(bounds, bounds[1:])]


def _map_texts(docs: DataFrame, make: Callable[[pa.Array, list], pa.RecordBatch], schema: str) -> DataFrame:
    """Apply ``make`` to ids and texts, in runs of rows of bounded text size."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for begin, end in chunks(texts):
                yield make(batch.column("doc_id").slice(begin, end - begin), texts[begin:end])
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def _lists(rows: list[np.ndarray]) -> pa.ListArray:
    offsets = np.concatenate(([0], np.cumsum([len(r) for r in rows]))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*rows, np.zeros(0, np.uint64)]).view(np.int64)))


def _digest(tokens: np.ndarray) -> bytes | None:
    return hashlib.blake2b(tokens.tobytes(), digest_size=16).digest() if len(tokens) else None


def _parity(tokens: np.ndarray) -> np.ndarray:
    """Whether an odd number of tokens falls on each of as many places as there are tokens, or up to twice as many."""
    size = max(SET_BITS, 1 << (len(tokens) - 1).bit_length()) if len(tokens) else SET_BITS
    odd = np.bincount((tokens % np.uint64(size)).astype(np.int64), minlength=size) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.uint64)


def token_classes(docs: DataFrame, settings: JoinSettings) -> np.ndarray:
    """A frequency class for every counter, from the tokens of all documents.

    Tokens that share a counter share its class, which costs some sharpness and
    no correctness: any order that is the same for all documents will do.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(COUNTERS, dtype=np.int64)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for begin, end in chunks(texts):
                tokens = np.concatenate([*_sets(texts[begin:end], settings.shingle_words), np.zeros(0, np.uint64)])
                totals += np.bincount((tokens % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(totals[used])], names=["counter", "n"])

    found = docs.select("text").mapInArrow(count, "counter int, n long").groupBy("counter").agg(F.sum("n").alias("n")).toPandas()
    classes = np.zeros(COUNTERS, dtype=np.uint8)
    classes[found.counter.to_numpy(dtype=np.int64)] = np.minimum(np.log2(found.n.to_numpy(dtype=np.float64) + 1) * 4, 255)
    return classes


def _filters(docs: DataFrame, classes: np.ndarray, settings: JoinSettings) -> DataFrame:
    """Per text: set size and digest, its prefix under the first order, and bits for the other prefixes and the set."""
    def make(ids: pa.Array, texts: list) -> pa.RecordBatch:
        sets = _sets(texts, settings.shingle_words)
        prefixes, others, parities = [], [], []
        for tokens in sets:
            length = settings.prefix_length(len(tokens))
            rank = classes[(tokens % np.uint64(COUNTERS)).astype(np.int64)].astype(np.uint64) << np.uint64(56)
            bits = []
            for order in range(settings.orders):
                keys = rank | (mix(tokens + np.uint64(order + 1)) >> np.uint64(8))
                first = tokens[np.argpartition(keys, length - 1)[:length]] if length else tokens
                if order == 0:
                    prefixes.append(first)
                else:
                    bits.append(np.bincount((first >> np.uint64(32)).astype(np.int64) % PREFIX_BITS, minlength=PREFIX_BITS) > 0)
            others.append(np.packbits(np.concatenate([*bits, np.zeros(0, bool)])).view(np.uint64))
            parities.append(_parity(tokens))
        return pa.RecordBatch.from_arrays(
            [ids, pa.array([len(s) for s in sets], pa.int64()),
             pa.array([_digest(s) for s in sets], pa.binary()),
             _lists(prefixes), _lists(others), _lists(parities)],
            names=["doc_id", "n_shingles", "set_digest", "prefix", "others", "parity"])
    return _map_texts(docs, make, "doc_id long, n_shingles long, set_digest binary, prefix array<long>, "
                                  "others array<long>, parity array<long>")


def _sizes_fit(pct: int) -> str:
    return f"l.n * 100 >= r.n * {pct} AND r.n * 100 >= l.n * {pct}"


def _prefixes_meet(orders: int) -> str:
    """SQL condition that ``l`` and ``r`` may share a prefix token under every further order."""
    words = PREFIX_BITS // 64
    return " AND ".join(["true", *("(" + " OR ".join(f"l.others[{i}] & r.others[{i}] != 0" for i in range(k * words, (k + 1) * words)) + ")"
                                   for k in range(orders - 1))])


def _close(differing: str, pct: int) -> str:
    """SQL condition that sets may be similar whose parities differ in so many places: these never exceed the differing tokens."""
    return f"({differing}) * {100 + pct} <= (l.n + r.n) * {100 - pct}"


#: Differing places of two parities; a longer one is folded to the length of the other.
_DIFFERING = """aggregate(sequence(0, least(size(l.parity), size(r.parity)) - 1), 0, (total, i) -> total + bit_count(
    l.parity[i] ^ if(size(l.parity) > size(r.parity), l.parity[i + size(r.parity)], 0L)
    ^ r.parity[i] ^ if(size(r.parity) > size(l.parity), r.parity[i + size(l.parity)], 0L)))"""


def _screened(pairs: DataFrame, marks: DataFrame, settings: JoinSettings) -> DataFrame:
    """The pairs ``a, b`` that pass all filters, with the digests of their sets."""
    pct = settings.similarity_pct
    allowed = f"{_sizes_fit(pct)} AND {_prefixes_meet(settings.orders)} AND {_close(_DIFFERING, pct)}"
    return (pairs.join(marks.alias("l"), F.expr("l.doc_id = a")).join(marks.alias("r"), F.expr(f"r.doc_id = b AND {allowed}"))
            .select("a", "b", F.col("l.digest").alias("digest_a"), F.col("r.digest").alias("digest_b")))


def _linked(pairs: DataFrame, docs: DataFrame, settings: JoinSettings, scratch: Scratch) -> DataFrame:
    """The pairs ``a, b`` whose full sets are similar enough; only texts that occur in a pair are read into sets."""
    def tokenise(ids: pa.Array, texts: list) -> pa.RecordBatch:
        sets = _sets(texts, settings.shingle_words)
        return pa.RecordBatch.from_arrays([pa.array([_digest(s) for s in sets], pa.binary()), _lists(sets)], names=["digest", "tokens"])

    pairs = scratch.save(pairs)
    involved = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    sets = scratch.save(_map_texts(docs.join(involved, "doc_id", "left_semi"), tokenise, "digest binary, tokens array<long>")
                        .dropDuplicates(["digest"]))
    sides = [sets.select(F.col("digest").alias(f"digest_{s}"), F.col("tokens").alias(f"tokens_{s}")) for s in "ab"]
    common = F.size(F.array_intersect("tokens_a", "tokens_b"))
    union = F.size("tokens_a") + F.size("tokens_b") - F.col("common")
    return (pairs.join(sides[0], "digest_a").join(sides[1], "digest_b").withColumn("common", common)
            .where(F.col("common") * 100 >= union * settings.similarity_pct).select("a", "b"))


def similar_groups(docs: DataFrame, settings: JoinSettings = JoinSettings()) -> DataFrame:
    """Join documents with similar sets of word n-grams, and name the groups that the links form.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one
    row per input row: ``doc_id, n_shingles, component_id``, where
    ``component_id`` is the smallest doc_id that can be reached by links, itself
    included. Texts with fewer words than an n-gram count as one token; null,
    empty and blank texts have none and stand alone. So do rows without a doc_id,
    whose component is null. Where a doc_id comes with several texts, each row gets a
    group that one of these texts belongs to.

    Documents with equal sets are one node. In every group of nodes that share a
    prefix token, each is first compared with the smallest. After that, only
    pairs that are not yet connected are compared, so a large group of copies
    does not turn into all of its pairs.
    """
    scratch = Scratch(docs.sparkSession, "jaccard-join")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    filters = scratch.save(_filters(docs, token_classes(docs, settings), settings))
    nodes = (filters.where("set_digest IS NOT NULL AND doc_id IS NOT NULL").groupBy("set_digest")
             .agg(F.min(F.struct("doc_id", F.col("n_shingles").alias("n"), "prefix", "others", "parity")).alias("first")))
    postings = nodes.select("first.doc_id", F.explode("first.prefix").alias("token"))
    shared = (postings.groupBy("token").agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("last"))
              .where("leader != last").select("token", "leader"))
    postings = scratch.save(postings.join(shared, "token"))
    marks = scratch.save(nodes.select("first.doc_id", F.col("set_digest").alias("digest"), "first.n", "first.others", "first.parity")
                         .join(postings.select("doc_id").distinct(), "doc_id", "left_semi"))
    leading = postings.where("doc_id != leader").select(F.col("doc_id").alias("a"), F.col("leader").alias("b")).distinct()
    links = scratch.save(_linked(_screened(leading, marks, settings), docs, settings, scratch))
    components = connected_components(links, scratch)

    placed = (postings.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
              .select("token", "doc_id", F.coalesce("component", "doc_id").alias("component")))
    mixed = (placed.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low != high").select("token"))
    # a mark goes with every posting, so it is folded to a quarter; long sets have none and are screened once per pair
    folded = " ^ ".join(f"parity[i + {k}]" for k in range(0, SET_BITS // 64, BRIEF_BITS // 64))
    brief = marks.select("doc_id", "n", F.expr(f"if(n <= {SET_BITS}, transform(sequence(0, {BRIEF_BITS // 64 - 1}), i -> {folded}), NULL)").alias("parity"))
    rest = scratch.save(placed.join(mixed, "token").join(brief, "doc_id"))
    differing = " + ".join(f"bit_count(l.parity[{i}] ^ r.parity[{i}])" for i in range(BRIEF_BITS // 64))
    across = (rest.alias("l").join(rest.alias("r"), F.expr(f"""l.token = r.token AND l.component < r.component
                  AND {_sizes_fit(settings.similarity_pct)}
                  AND (l.parity IS NULL OR r.parity IS NULL OR {_close(differing, settings.similarity_pct)})"""))
              .select(F.col("l.doc_id").alias("a"), F.col("r.doc_id").alias("b")).distinct())
    components = connected_components(links.union(_linked(_screened(across, marks, settings), docs, settings, scratch)), scratch)

    digests = nodes.select("set_digest", F.col("first.doc_id").alias("node"))
    named = digests.join(components, "node", "left").select("set_digest", F.coalesce("component", "node").alias("group_id"))
    return (filters.select("doc_id", "n_shingles", "set_digest").join(named, "set_digest", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("group_id", "doc_id")).alias("component_id")))
