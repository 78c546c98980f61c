"""Notifications to askers do not depend on how either stream is cut, nor on which runs ahead."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from waypulse.lexicon import load_lexicon
from waypulse.schemas import CHAT_MESSAGES
from waypulse.sources.tables import read_table
from waypulse.streaming import notices


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def expected(spark, tables):
    """The first report after every question, found by comparing each with all."""
    reports = defaultdict(list)
    for r in read_table(spark, tables, "reports").collect():
        reports[r.checkpoint].append(r)
    want = set()
    for q in notices.asked_questions(read_table(spark, tables, "chat_messages"), load_lexicon(spark, tables)).collect():
        later = [r for r in reports[q.checkpoint] if q.sent_time < r.sent_time <= q.sent_time + dt.timedelta(hours=2)]
        if later:
            first = min(later, key=lambda r: (r.sent_time, r.report_id))
            want.add((q.group_name, q.message_id, q.sender_id, q.sent_time, q.checkpoint, first.report_id, first.sent_time, first.status, first.direction))
    return want


def spans(rows, parts):
    """Rows cut at moments that divide their time range evenly."""
    time = F.unix_micros("sent_time")
    low, high = rows.agg(F.min(time), F.max(time)).first()
    edges = [low + (high + 1 - low) * i // parts for i in range(parts + 1)]
    return [rows.where((time >= a) & (time < b)) for a, b in zip(edges, edges[1:])]


@pytest.mark.parametrize("chat_parts, report_parts, chat_lead", [(1, 1, 0), (5, 5, 0), (4, 3, 2), (3, 4, -2)])
def test_notices_are_the_same_for_any_batches(spark, tables, expected, tmp_path, chat_parts, report_parts, chat_lead):
    lex, root = load_lexicon(spark, tables), str(tmp_path)
    chat, reports = spans(read_table(spark, tables, "chat_messages"), chat_parts), spans(read_table(spark, tables, "reports"), report_parts)
    chat[0].limit(0).write.parquet(f"{root}/chat")
    reports[0].limit(0).write.parquet(f"{root}/reports")
    for step in range(-abs(chat_lead), max(chat_parts, report_parts) + abs(chat_lead)):
        for parts, folder, at in ((chat, "chat", step + max(chat_lead, 0)), (reports, "reports", step + max(-chat_lead, 0))):
            if 0 <= at < len(parts):
                parts[at].write.mode("append").parquet(f"{root}/{folder}")
        notices.start_notices(spark, lex, f"{root}/chat", f"{root}/reports", f"{root}/notices", f"{root}/checkpoint")  # a restart
    got = [tuple(r) for r in notices.read_notices(spark, f"{root}/notices").collect()]
    assert len(got) == len(expected) > 0 and set(got) == expected


def test_a_busy_checkpoint_is_worked_on_by_day(spark, tables, tmp_path):
    """Remembered rows are packed per day of asking, and a question before midnight is answered after it."""
    lex, root = load_lexicon(spark, tables), str(tmp_path)
    name, marker = min(a for a, c in lex.alias_to_checkpoint.items() if a == c), lex.feed_questions[0]
    start = dt.datetime(2025, 3, 1, 0, 30)
    # made-up rows: a report every hour for four days and one question half an hour before midnight
    asked = start.replace(hour=23)
    spark.createDataFrame([("g", 1, 2**60 + 1, asked + dt.timedelta(minutes=30), f"{name} {marker}", None)],
                          CHAT_MESSAGES).write.parquet(f"{root}/chat")
    reports = spark.range(96).select(
        F.format_string("r%02d", "id").alias("report_id"), F.lit("g").alias("group_name"), F.col("id").alias("message_id"),
        F.lit(0).alias("pos"), F.timestamp_micros(F.unix_micros(F.lit(start)) + F.col("id") * 3_600_000_000).alias("sent_time"),
        F.lit(False).alias("is_admin"), F.lit(name).alias("checkpoint"), F.lit("c").alias("city"),
        F.lit("open").alias("status"), F.lit("both").alias("direction"))
    reports.write.parquet(f"{root}/reports")
    query = notices.start_notices(spark, lex, f"{root}/chat", f"{root}/reports", f"{root}/notices", f"{root}/checkpoint")
    got = notices.read_notices(spark, f"{root}/notices").collect()
    assert [(r.sender_id, r.report_id) for r in got] == [(2**60 + 1, "r24")]
    remembered = [p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]]
    assert 0 < max(remembered) < 20, remembered
