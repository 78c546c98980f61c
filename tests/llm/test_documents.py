"""Corpus operators on documents against brute force, round trips and odd rows."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_words import words
from waypulse.llm.components import connected_components
from waypulse.llm.decontaminate import benchmark_leaks, drop_leaking
from waypulse.llm.fingerprints import compare_fingerprints, winnow
from waypulse.llm.gru import Network
from waypulse.llm.licenses import KNOWN_TEXTS, canonical_lines, canonical_words, known_licenses, scan_licenses
from waypulse.llm.near_dedup import MinHashSettings, _parities, drop_near_duplicates, near_duplicates
from waypulse.llm.packing import pack_documents, plan_sequences, token_pieces
from waypulse.llm.pii import pseudonymise
from waypulse.llm.scratch import Scratch
from waypulse.llm.sharding import assign_shards
from waypulse.llm.tokenize import load_encoding
from waypulse.llm.toxicity import drop_toxic, score_toxicity


def test_near_duplicates_equal_brute_force(spark, odd_docs):
    got = {r.doc_id: r for r in near_duplicates(odd_docs, MinHashSettings(shingle_words=2)).collect()}
    assert [got[i].component_id for i in range(10)] == [0, 0, 0, 3, 4, 5, 6, 7, 8, 9]
    assert got[3].n_shingles == got[5].n_shingles == 0 and got[6].n_shingles == 1
    assert got[None].kept and got[None].component_id is None
    kept = drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert near_duplicates(odd_docs.limit(0)).count() == 0


@pytest.mark.parametrize("common, apart", [(0, 0), (1, 1), (80, 20), (4000, 900), (50_000, 3000)])
def test_parities_never_overstate_the_difference(common, apart):
    values = np.random.default_rng(common).integers(0, 2**64, common + apart, dtype=np.uint64)
    a, b = _parities([values[:common + apart // 2], np.concatenate([values[:common], values[common + apart // 2:]])])
    assert np.bitwise_count(a ^ b).sum() <= apart


def test_chain_of_links_is_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 91), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges, Scratch(spark, "test")).collect()}
    assert found == {**{i: 0 for i in range(41)}, 90: 90, 91: 90}


def test_reordered_benchmark_passage_is_found(spark, odd_docs):
    item = words(40, 9).split()
    turned = " ".join([words(30, 5), *item[20:], words(10, 6), *item[:20]])
    docs = odd_docs.select("doc_id", "text", "bucket").union(
        spark.createDataFrame([(50, turned, "x")], "doc_id long, text string, bucket string"))
    bench = spark.createDataFrame([(1, " ".join(item)), (1, " ".join(item)), (2, None), (3, "a b"), (None, "")],
                                  "item_id long, text string")
    row, = benchmark_leaks(docs, bench).collect()
    assert (row.doc_id, row.item_id, row.coverage, len(row.tiles)) == (50, 1, 1.0, 2)
    assert drop_leaking(docs, bench).count() == docs.count() - 1
    assert benchmark_leaks(docs, bench.limit(0)).count() == 0


def test_packing_keeps_every_token(spark, odd_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, texts = Tokenizer.from_file(path), {r.doc_id: r.text for r in odd_docs.collect()}
    rows = pack_documents(odd_docs, path).toPandas()
    for r in rows[rows.doc_id.notna()].itertuples():
        ids = [*tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 2]
        piece = np.array(ids[r.start:r.start + r.length], dtype="<u4")
        assert len(piece) == r.length and zlib.crc32(piece.tobytes()) == r.ids_crc32
    placed = rows.sort_values(["sequence_id", "offset"])
    assert (placed.groupby("sequence_id").length.cumsum() - placed.length == placed.offset).all()
    assert placed.groupby("sequence_id").length.sum().max() <= 1024
    assert pack_documents(odd_docs.limit(0), path).count() == 0


def test_plan_uses_every_piece_and_few_sequences():
    rng = random.Random(3)
    for _ in range(40):
        pieces = Counter(rng.randint(1, 64) for _ in range(rng.randint(0, 300)))
        plan, used = plan_sequences(pieces, 64), Counter()
        for times, lengths in plan:
            assert times > 0 and sum(lengths) <= 64
            used.update({x: n * times for x, n in Counter(lengths).items()})
        least = -(-sum(x * n for x, n in pieces.items()) // 64)
        assert used == pieces and sum(t for t, _ in plan) <= max(least * 1.25 + 1, sum(n for x, n in pieces.items() if x > 32))


def test_pseudonyms_keep_format_and_links(spark):
    # made-up personal data
    text = "a.b7@mail.example.com 4111111111111111 4111-1111-1111-1111 +1 (555) 010-9999 1984-02-29 10.1.2.3 v1.2.3"
    df = spark.createDataFrame([(1, text, None), (2, "on 29.02.1984", "x"), (3, None, "x"), (4, "", "x")],
                               "doc_id long, text string, values string")
    rows = {r.doc_id: r.text for r in pseudonymise(df, "key").collect()}
    new = rows[1]
    assert re.fullmatch(r"[a-z]\.[a-z]\d@\w{4}\.\w{7}\.com \d{16} \d{4}-\d{4}-\d{4}-\d{4} \+1 \(\d{3}\) \d{3}-\d{4} "
                        r"\d{4}-\d\d-\d\d \d+\.\d+\.\d+\.\d+ v1\.2\.3", new)
    card, grouped = new.split()[1:3]
    digits = [int(c) for c in card[::-1]]
    assert card == grouped.replace("-", "") != "4" + "1" * 15
    assert sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0
    year, month, day = re.search(r" (\d{4})-(\d\d)-(\d\d) ", new).groups()
    assert rows[2] == f"on {day}.{month}.{year}" and rows[3] is None and rows[4] == ""
    assert pseudonymise(df, "other key").first().text != new


def test_numbers_without_a_card_checksum_stay(spark):
    # made-up order numbers and a timestamp
    text = "order 4111111111111112, 1234-5678-9012-3456 at 1735689600001"
    docs = spark.createDataFrame([(text,), ("4111111111111111",)], "text string")
    kept, card = (r.text for r in pseudonymise(docs, "key").collect())
    assert kept == text and card != "4111111111111111"


def test_special_tokens_in_texts_are_one_token(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    # made-up texts with the vocabulary's special token in several places
    texts = ["one <|endoftext|> two", "<|endoftext|><|endoftext|>", "a  <|endoftext|>\n\nb <|endoftext", "<|endoftext|>"]
    tokenizer = Tokenizer.from_file(path)
    for text in texts:
        assert load_encoding(path).encode(text, allowed_special="all") == tokenizer.encode(text, add_special_tokens=False).ids
    rows = token_pieces(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path).collect()
    want = {i: np.array([*tokenizer.encode(t, add_special_tokens=False).ids, 2], dtype="<u4") for i, t in enumerate(texts)}
    assert {r.doc_id: (r.length, r.ids_crc32) for r in rows} == {i: (len(x), zlib.crc32(x.tobytes())) for i, x in want.items()}


def test_every_date_of_a_century_has_its_own_pseudonym(spark):
    days = spark.range(36525).select(F.expr("cast(date_add(date'2000-01-01', cast(id as int)) as string)").alias("text"))
    assert pseudonymise(days, "key").where("text between '2000-01-01' and '2099-12-31'").distinct().count() == 36525


def test_shards_are_even_and_mostly_stay(spark, odd_docs):
    rows = spark.range(5003).withColumn("shard", F.lit("clash"))
    eight, nine = (assign_shards(rows, "id", n).toPandas() for n in (8, 9))
    sizes = eight.groupby("shard").slot.agg(["count", "min", "max", "nunique"])
    assert sizes["count"].max() - sizes["count"].min() <= 1 and (sizes["max"] + 1 == sizes.nunique(axis=1) * 0 + sizes["nunique"]).all()
    moved = eight.merge(nine, on="id").query("shard_x != shard_y")
    assert len(moved) < 5003 * 0.25
    assert assign_shards(odd_docs.select("doc_id"), "doc_id", 3).count() == odd_docs.count()
    assert assign_shards(rows.limit(0), "id", 3).count() == 0


@pytest.mark.parametrize("text", ["abc" * 30, "a" * 40, "x", "é🙂" * 20, words(50, 8)])
@pytest.mark.parametrize("k, window", [(5, 4), (3, 7), (20, 50)])
def test_winnowing_equals_the_definition(text, k, window):
    grams = [int(winnow(text[i:i + k], k, 1)[0][0]) for i in range(max(1, len(text) - k + 1))]
    want = []
    for i in range(max(1, len(grams) - window + 1)):
        part = grams[i:i + window]
        place = i + max(j for j, g in enumerate(part) if g == min(part))
        if not want or want[-1] != (min(part), place):
            want.append((min(part), place))
    assert list(zip(*(x.tolist() for x in winnow(text, k, window)))) == want


def test_fingerprints_of_odd_texts(spark, odd_docs):
    rows = compare_fingerprints(odd_docs.withColumn("other", F.col("text")), ["other"]).collect()
    assert len(rows) == odd_docs.count() and all(r.near_other == 1 and r.fingerprint == r.other_fingerprint for r in rows)


def test_licences_match_in_other_spelling(spark, odd_docs):
    known = known_licenses(spark)
    mit = next(r.text for r in known.collect() if r.license_id == "MIT" and "Permission" in r.text)
    docs = spark.createDataFrame([
        (1, "Copyright (c) 2020 Someone\n" + mit.upper().replace("LICENSE", "LICENCE"), "x"), (2, "text\nReleased under the  MIT licence\nmore", "y"),
        (3, "Released under the MIT License, mostly", None), (4, None, None), (5, "", None)], "doc_id long, text string, digest string")
    found = {(r.doc_id, r.scope, r.license_id) for r in scan_licenses(docs, known).collect()}
    assert found == {(1, "document", "MIT"), (2, "line", "MIT")}
    assert scan_licenses(odd_docs, known.limit(0)).count() == 0


OPENINGS = [
    ("Apache-2.0", "Apache License"), ("GPL-2.0-only", "GNU GENERAL"), ("GPL-3.0-only", "GNU GENERAL"), ("LGPL-2.1-only", "GNU LESSER"),
    ("MPL-2.0", "Mozilla"), ("BSD-2-Clause", "Redistribution"), ("BSD-3-Clause", "Redistribution"), ("CC0-1.0", "Creative Commons")]


def test_full_licence_texts_are_known(spark):
    known = known_licenses(spark)
    texts = [max((r.text for r in known.collect() if r.license_id == i and r.text.strip().startswith(opening)), key=len) for i, opening in OPENINGS]
    assert min(map(len, texts)) > 1000
    found = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), known).orderBy("doc_id").collect()
    assert [tuple(r)[:4] for r in found] == [(n, "document", 0, i) for n, (i, _) in enumerate(OPENINGS)]


def test_licence_headers_tell_versions_apart(spark):
    notice = "This work is licensed under the GNU General Public License, version 2."
    header = (KNOWN_TEXTS / "GPL-2.0-or-later@header.txt").read_text()
    docs = spark.createDataFrame([(1, f"{notice}\n{header}\nmore")], "doc_id int, text string")
    assert sorted(r.license_id for r in scan_licenses(docs, known_licenses(spark)).collect()) == ["GPL-2.0-only", "GPL-2.0-or-later"]


def test_licence_scan_equals_a_comparison_of_all_runs(spark):
    # made-up licences, some inside others, in documents of a few lines with repeated rows
    licences = [("A", "free use"), ("B", "free use\nof all parts"), ("C", "of all parts"), ("D", "all parts"), ("E", "Free, use!"), ("F", "parts\nfree use")]
    rng = random.Random(5)
    texts = ["\n".join(rng.choices(["Free use", "of all", "parts", "of all parts.", "", "all parts", "other", "free use of all"], k=rng.randint(1, 9))) for _ in range(150)]
    want = []
    for doc_id, text in enumerate(texts):
        lines = [line for line in canonical_lines(text) if line]
        runs = {(i, j) for i in range(len(lines)) for j in range(i + 1, len(lines) + 1)}
        held = {(i, j, name) for i, j in runs for name, known in licences if sum(lines[i:j], []) == canonical_words(known)}
        want += [(doc_id, name) for i, j, name in held if not any(a <= i and j <= b and (a, b) != (i, j) for a, b, _ in held)]
    rows = list(enumerate(texts))
    found = scan_licenses(spark.createDataFrame(rows + rows[:40], "doc_id int, text string"), spark.createDataFrame(licences, "license_id string, text string"))
    assert sorted((r.doc_id, r.license_id) for r in found.collect()) == sorted(want + [w for w in want if w[0] < 40]) and want


def test_licence_among_other_text_is_found(spark):
    known = known_licenses(spark)
    mit = next(r.text for r in known.collect() if r.license_id == "MIT" and r.text.startswith("Permission")).strip()
    readme = f"# Tool\n\nIt works.\n\n## License\n\nCopyright (c) 2020 Someone\n\n{mit}\n\nThanks to all."
    source = "/*\n" + "".join(f" * {line}\n" for line in mit.replace(", ", ",\n").split("\n")) + " */\nint main;\n"
    notice = "a\nb\n\nThis work is licensed under the GNU General Public License, version 3.\n\nc"
    docs = spark.createDataFrame([(1, readme), (2, source), (3, notice), (4, mit + " not")], "doc_id int, text string")
    found = sorted((r.doc_id, r.scope, r.place, r.license_id) for r in scan_licenses(docs, known).collect())
    assert found == [(1, "paragraph", 4, "MIT"), (2, "line", 1, "MIT"), (3, "paragraph", 1, "GPL-3.0-only")]


def test_toxicity_learns_unseen_inflections(spark, odd_docs):
    # made-up insults: one stem with changing endings
    rng = random.Random(1)
    def text(i):
        body = words(rng.randint(20, 150), 100 + i).split()
        if i % 2:
            for place in rng.sample(range(len(body)), 5):
                body[place] = "zorgu" + words(1, 900 + i + place)
        return " ".join(body)
    rows = [(i, text(i), i % 2) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = score_toxicity(table, table.select("doc_id", "toxic")).where("held_out").join(table, "doc_id")
    assert scored.where("predicted = toxic").count() >= 0.9 * scored.count()
    none = odd_docs.sparkSession.createDataFrame([], "doc_id long, toxic int")
    assert drop_toxic(odd_docs, none).count() == odd_docs.count()
    assert Network().scores([None, "", " . "]).tolist() == [0, 0, 0]
