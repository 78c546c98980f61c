"""The similarity join against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from corpus_words import words
from waypulse.llm.jaccard_join import JoinSettings, similar_groups
from waypulse.llm.near_dedup import drop_near_duplicates


def all_pairs(texts: dict[int, str | None], k: int, pct: int) -> dict[int, tuple[int, int]]:
    """Set size and smallest reachable id of each text, by comparing every pair."""
    sets = {}
    for i, text in texts.items():
        w = (text or "").lower().split()
        sets[i] = {tuple(w[j:j + k]) for j in range(max(1, len(w) - k + 1))} if w else set()
    group = {i: i for i in texts}
    for a in sorted(sets):
        for b in sorted(sets):
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= pct * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in texts}


@pytest.mark.parametrize("k, pct", [(3, 90), (2, 60)])
def test_groups_equal_all_pairs(spark, k, pct):
    rng = random.Random(k)
    passage, texts = words(60, 1), {}
    for family in range(6):
        base = words(rng.choice([4, 12, 80, 300]), 10 + family).split()
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randint(0, 1 + len(base) // 30)):
                copy[rng.randrange(len(copy))] = f"w{rng.randrange(40)}"
            texts[len(texts) * 3 + 1] = " ".join(copy) + (f" {passage}" if rng.random() < 0.3 else "")
    texts |= {1000: None, 1001: "", 1002: " \t ", 1003: "One", 1004: "one", 1005: passage, 1006: words(9000, 2)}
    docs = spark.createDataFrame([(i, t, "clash") for i, t in texts.items()], "doc_id long, text string, token string")
    found = similar_groups(docs.repartition(3), JoinSettings(k, pct)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == all_pairs(texts, k, pct)


def test_odd_rows_keep_their_place(spark, odd_docs):
    found = similar_groups(odd_docs)
    assert found.count() == odd_docs.count()
    assert [r.component_id for r in found.where("doc_id IS NULL").collect()] == [None]
    assert {r.component_id for r in found.where("doc_id IN (0, 2)").collect()} == {0}
    assert similar_groups(odd_docs.limit(0)).count() == 0


def test_one_document_stays_for_repeated_rows_and_ids(spark):
    base, other, third = words(120, 21), words(90, 22), words(70, 23)
    near = base.replace(" ", " x ", 2)
    rows = [(1, base, "a"), (2, near, "b"), (5, other, "c"), (5, other, "c"), (5, other, "d"), (6, third, "e"), (6, base, "f"),
            (7, None, "g"), (7, None, "g"), (8, None, "h"), (None, base, "i")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string")
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    got = sorted((r.doc_id or 0, r.text or "") for r in kept.collect())
    assert [g for g in got if g[1] in (other, third, "")] == [(5, other), (6, third), (7, ""), (8, "")]
    assert len([g for g in got if g[0] and g[1] in (base, near)]) == 1 and (0, base) in got
    assert drop_near_duplicates(docs.limit(0)).count() == 0
