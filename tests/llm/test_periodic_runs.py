"""Run detection against a search over all periods."""

from __future__ import annotations

import random

import pytest

from waypulse.llm.periodic_runs import RunSettings, find_runs, periodic_runs, summarise_runs


def every_run(words: list[bytes], settings: RunSettings) -> list[tuple[int, int, int]]:
    """Runs found by trying every period from every word."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            length = end + q - start
            if end > start and length >= 2 * q:
                found.setdefault((start, length), q)
            start = end + 1
    return sorted(((s, n, q) for (s, n), q in found.items() if n >= max(settings.min_words, settings.min_periods * q)),
                  key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("settings", [RunSettings(), RunSettings(8, 2), RunSettings(12, 3), RunSettings(4, 2)])
def test_runs_equal_a_search_over_all_periods(settings):
    rng = random.Random(settings.min_words)
    for _ in range(150):
        texts = []
        for _ in range(rng.randint(1, 4)):
            text = [rng.choice("abc").encode() for _ in range(rng.randint(0, 30))]
            for _ in range(rng.randint(0, 4)):
                passage = [rng.choice("ab").encode() for _ in range(rng.randint(1, 12))]
                text += (passage * rng.randint(2, 6))[:rng.randint(1, 70)]
            texts.append(text)
        assert find_runs(texts, settings) == [every_run(t, settings) for t in texts]


def test_one_period_of_each_run_stays(spark):
    song = "la " * 30 + "di da " * 12
    docs = spark.createDataFrame(
        [(1, f"now {song}end", "x"), (1, f"now {song}end", "x"), (2, None, "x"), (3, "", "x"), (None, "a b\tc", "x"),
         (4, " ".join(str(i % 9000) for i in range(30_000)), "x")], "doc_id long, text string, runs string")
    rows = periodic_runs(docs).collect()
    assert [r.collapsed for r in rows[:5]] == ["now la di da end"] * 2 + ["", "", "a b c"]
    assert [tuple(r) for r in rows[0].runs] == [(1, 30, 1), (31, 24, 2)]
    assert [tuple(r) for r in rows[5].runs] == [(0, 30_000, 9000)]
    best = summarise_runs(periodic_runs(docs)).collect()
    assert [(r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in best] == [
        (2, 1, 30, 1, 30_000)] * 2 + [(0, None, None, None, None)] * 3 + [(1, 0, 30_000, 9000, 3333)]
    assert summarise_runs(periodic_runs(docs.limit(0))).count() == 0
