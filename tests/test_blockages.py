"""Closures, reopening estimates, source reliability and reply threads against plain Python versions."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict
from itertools import groupby
from statistics import median

import pytest

from waypulse.lexicon import load_lexicon
from waypulse.operators import blockages, reliability, threads
from waypulse.plans import catalog
from waypulse.schemas import REPORTS
from waypulse.sources.tables import read_table

SIDES = {"enter": ("in", "both"), "exit": ("out", "both")}
STATES = {"open": "open", "manned": "open", "traffic": "traffic", "closed": "closed"}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def order(r):
    return r.sent_time, r.group_name, r.message_id, r.pos, r.report_id


def by_side(spark, tables) -> dict:
    """Distinct reports with a known status per checkpoint and side, in order."""
    found = defaultdict(list)
    for r in sorted({r.report_id: r for r in read_table(spark, tables, "reports").collect()}.values(), key=order):
        for side, directions in SIDES.items():
            if r.direction in directions and r.status in STATES:
                found[r.checkpoint, side].append(r)
    return found


def test_closures_equal_a_count_at_every_moment(spark, tables):
    spells = [r for r in catalog.checkpoint_status_history(spark, tables).collect() if r.state == "closed"]
    cities = defaultdict(set)
    for r in read_table(spark, tables, "city_checkpoints").collect():
        cities[r.city].add(r.checkpoint)
    want = set()
    for city, listed in cities.items():
        for side in SIDES:
            own = [(s.started_at, s.ended_at) for s in spells if s.side == side and s.checkpoint in listed]
            moments = sorted({t for spell in own for t in spell})
            counts = [(sum(a <= t < b for a, b in own), t, after) for t, after in zip(moments, moments[1:])]
            for closed, run in groupby(counts, key=lambda c: c[0]):
                run = list(run)
                if closed:
                    want.add((city, side, run[0][1], run[-1][2], closed, len(listed)))
    got = [tuple(r) for r in catalog.city_closures(spark, tables).collect()]
    assert len(got) == len(want) > 0 and set(got) == want


@pytest.mark.parametrize("as_of", [catalog.AS_OF, "2025-03-12T08:30:00Z"])
def test_estimates_equal_a_walk_along_the_reports(spark, tables, as_of):
    end, want = dt.datetime.fromisoformat(as_of[:-1]), {}
    for key, rows in by_side(spark, tables).items():
        rows = [r for r in rows if r.sent_time < end]
        runs = [(blocked, list(run)) for blocked, run in groupby(rows, key=lambda r: STATES[r.status] != "open")]
        if not runs or not runs[-1][0] or runs[-1][1][-1].sent_time < end - dt.timedelta(hours=120):
            continue
        since = runs[-1][1][0].sent_time
        elapsed = (end - since).total_seconds()
        lengths = [(after[0].sent_time - run[0].sent_time).total_seconds() for (blocked, run), (_, after) in zip(runs, runs[1:]) if blocked]
        longer = [n for n in lengths if n > elapsed]
        want[key] = since, elapsed, len(longer), pytest.approx(median(longer) - elapsed) if longer else None
    got = {(r.checkpoint, r.side): tuple(r)[2:] for r in catalog.estimate_reopening(spark, tables, as_of).collect()}
    assert got == want and want


def test_medians_of_even_and_odd_numbers_of_values(spark):
    values = {"a": [5.0], "b": [1.0, 500.5], "c": [60.0, 60.0, 61.5, 9000.0], "d": [3.0, 1.0, 2.0]}
    rows = spark.createDataFrame([(k, v) for k, vs in values.items() for v in vs], "key string, value double")
    got = {r.key: (r.median, r.n) for r in blockages.medians(rows, ["key"], "value").collect()}
    assert got == {k: (median(v), len(v)) for k, v in values.items()}


def check_ratings(reports, got):
    want, sides = defaultdict(lambda: [set(), 0, 0]), defaultdict(list)
    for r in sorted({r.report_id: r for r in reports}.values(), key=order):
        for side, directions in SIDES.items():
            if r.direction in directions and r.status in STATES:
                sides[r.checkpoint, side].append(r)
    for rows in sides.values():
        for i, r in enumerate(rows):
            rating = want[r.group_name, r.is_admin]
            rating[0].add(r.report_id)
            check = next((o for o in rows[i:] if o.group_name != r.group_name and o.sent_time > r.sent_time), None)
            if check and check.sent_time <= r.sent_time + dt.timedelta(hours=1):
                rating[1] += 1
                rating[2] += STATES[check.status] == STATES[r.status]
    assert {(r.group_name, r.is_admin): tuple(r)[2:] for r in got} == {
        key: (len(ids), n, ok, ok / n if n else None) for key, (ids, n, ok) in want.items()}


def test_ratings_equal_a_search_for_every_report(spark, tables):
    reports = read_table(spark, tables, "reports")
    check_ratings(reports.collect(), catalog.rate_sources(spark, tables).collect())


def test_ratings_with_ties_and_turns(spark):
    start = dt.datetime(2025, 3, 1, 11, 59)
    minutes = [0, 0, 0, 1, 1, 60, 60, 61, 61, 119, 121, 121, 181, 300]
    rows = [(f"r{i}", "abbcaabacabbca"[i], i % 5, i, start + dt.timedelta(minutes=m), i % 3 == 0, "north", None,
             ["open", "closed", "traffic", "manned"][i % 4], ["both", "in", "out"][i % 3]) for i, m in enumerate(minutes)]
    reports = spark.createDataFrame(rows + rows[:4], REPORTS)
    check_ratings(reports.collect(), reliability.rate_sources(reports).collect())


def kept(tmp_path):
    """Stores each round of a thread search below a folder of the test."""
    numbers = iter(range(1000))

    def stored(df, label):
        path = f"{tmp_path}/{label}-{next(numbers)}"
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)
    return stored


def check_threads(found, got):
    messages = {(r.group_name, r.message_id): r for r in found}
    want = set()
    for key, r in messages.items():
        at, passed = r, set()
        while at and at.checkpoint is None and at.message_id not in passed:
            passed.add(at.message_id)
            at = messages.get((r.group_name, at.reply_to_id))
        if r.reply_to_id is not None and r.status and at and at.checkpoint:
            want.add((*key, r.sent_time, at.checkpoint, r.status, r.direction, len(passed)))
    got = [tuple(r) for r in got]
    assert len(got) == len(want) > 0 and set(got) == want


def test_threads_equal_a_walk_upwards(spark, tables):
    found = threads.thread_messages(read_table(spark, tables, "chat_messages"), load_lexicon(spark, tables)).collect()
    check_threads(found, catalog.resolve_reply_threads(spark, tables).collect())


def test_long_threads_circles_and_missing_messages(spark, tmp_path):
    # made-up threads: one of 40 replies, a circle of three, a reply to itself, and one whose start is missing
    at = dt.datetime(2025, 3, 1)
    above = {**{i: i - 1 for i in range(2, 42)}, 1: None, 50: 52, 51: 50, 52: 51, 53: 51, 60: 60, 71: 70, 72: 71}
    rows = [("g", i, at, up, "north" if i == 1 else None, "open", "both") for i, up in above.items()]
    found = spark.createDataFrame(rows, "group_name string, message_id long, sent_time timestamp, reply_to_id long, checkpoint string, status string, direction string")
    got = threads.resolve_reply_threads(found, kept(tmp_path)).collect()
    check_threads(found.collect(), got)
    assert max(r.levels for r in got) == 40
