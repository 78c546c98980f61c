"""Timeline queries, topic audit and alias suggestions against plain Python versions."""

from __future__ import annotations

import datetime as dt
import os
import unicodedata
from collections import defaultdict
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from waypulse.lexicon import load_lexicon
from waypulse.operators import audit, extract, suggest, timeline
from waypulse.plans import catalog
from waypulse.sources import records
from waypulse.sources.tables import read_table

SIDES = {"enter": ("in", "both"), "exit": ("out", "both")}
STATES = {"open": "open", "manned": "open", "traffic": "traffic", "closed": "closed"}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def newest_first_key(r):
    return r.sent_time, r.group_name, r.message_id, r.pos, r.report_id


def test_questions_get_the_last_report_before_them(spark, tables):
    lex = load_lexicon(spark, tables)
    questions = timeline.find_questions(extract.split_sentences(catalog.messages(spark, tables)), lex).collect()
    by_checkpoint = defaultdict(list)
    for r in read_table(spark, tables, "reports").collect():
        by_checkpoint[r.checkpoint].append(r)
    found = {(r.group_name, r.message_id, r.pos): r for r in catalog.answer_questions(spark, tables).collect()}
    assert len(found) == len(questions) > 0
    for q in questions:
        got = found[q.group_name, q.message_id, q.pos]
        assert (got.asked_at, got.checkpoint) == (q.asked_at, q.checkpoint)
        for side, directions in SIDES.items():
            known = [r for r in by_checkpoint[q.checkpoint]
                     if r.direction in directions and q.asked_at - dt.timedelta(hours=120) <= r.sent_time < q.asked_at]
            last = max(known, key=newest_first_key, default=None)
            assert (got[f"{side}_status"], got[f"{side}_time"]) == ((last.status, last.sent_time) if last else (None, None))


def test_a_report_sent_with_the_question_is_no_answer(spark):
    at = dt.datetime(2025, 3, 1, 12)
    questions = spark.createDataFrame([("g", 1, 0, at, "north")], "group_name string, message_id long, pos int, asked_at timestamp, checkpoint string")
    schema = ("report_id string, group_name string, message_id long, pos int, sent_time timestamp, checkpoint string, status string, direction string")
    rows = [("a", "g", 9, 0, at, "north", "closed", "both"), ("b", "g", 2, 0, at - dt.timedelta(hours=120), "north", "open", "in"),
            ("c", "g", 3, 0, at - dt.timedelta(hours=120, microseconds=1), "north", "open", "out")]
    got = timeline.answer_questions(questions, spark.createDataFrame(rows, schema)).first()
    assert (got.enter_status, got.exit_status) == ("open", None)


def test_spells_follow_the_ordered_reports(spark, tables):
    start, end = dt.datetime(2025, 3, 3), dt.datetime(2025, 3, 10)
    reports = defaultdict(list)
    for r in {r.report_id: r for r in read_table(spark, tables, "reports").collect()}.values():
        for side, directions in SIDES.items():
            if start <= r.sent_time < end and r.direction in directions and r.status in STATES:
                reports[r.checkpoint, side].append(r)
    want = set()
    for key, rows in reports.items():
        runs = [(state, list(run)) for state, run in groupby(sorted(rows, key=newest_first_key), key=lambda r: STATES[r.status])]
        for i, (state, run) in enumerate(runs):
            until = runs[i + 1][1][0].sent_time if i + 1 < len(runs) else end
            want.add((*key, i + 1, state, run[0].sent_time, until, (until - run[0].sent_time).total_seconds(), len(run)))
    got = [tuple(r) for r in catalog.checkpoint_status_history(spark, tables).collect()]
    assert len(got) == len(want) > 0 and set(got) == want


def check_audit(facts, result):
    """Compare an audit with a walk over the records in order."""
    days, seen = defaultdict(lambda: [0, 0, 0, 0, 0.0]), set()
    for topic, rows in groupby(sorted(facts, key=lambda r: (r.topic, r.record_time, r.topic_partition, r.record_offset)), key=lambda r: r.topic):
        highest = None
        for _, same_time in groupby(rows, key=lambda r: r.record_time):
            same_time = list(same_time)
            for r in same_time:
                day = days[topic, r.record_time.date()]
                day[0] += 1
                if not r.usable:
                    day[1] += 1
                    continue
                if r.identity is not None:
                    day[2] += (topic, tuple(r.identity)) in seen
                    seen.add((topic, tuple(r.identity)))
                if highest is not None:
                    hour_end = r.sent_time.replace(minute=0, second=0, microsecond=0) + dt.timedelta(hours=1)
                    overrun = (highest - hour_end).total_seconds()
                    day[3] += overrun >= 10
                    day[4] = max(day[4], overrun)
            highest = max([t for t in (highest, *(r.sent_time for r in same_time if r.usable)) if t], default=None)
    assert {(r.topic, r.record_date): list(r)[2:] for r in result} == dict(days)


def test_audit_equals_a_walk_over_the_records(spark, tables):
    raw = read_table(spark, tables, "raw_records")
    facts = audit.record_facts(raw).collect()
    complete = records.drop_incomplete(records.decode_messages(raw)).count()
    assert sum(r.usable for r in facts if r.topic == records.MESSAGE_TOPIC) == complete > 0
    check_audit(facts, catalog.audit_topics(spark, tables).collect())


def test_records_of_the_same_time_do_not_make_each_other_late(spark):
    value = '{{"group": "g", "sentTime": "2025-03-01T{}:00:00+00:00", "checkpoint": "north", "messageId": {}, "pos": 0}}'
    at = [dt.datetime(2025, 3, 1, 20), dt.datetime(2025, 3, 1, 20), dt.datetime(2025, 3, 2, 1)]
    rows = [(None, bytearray(value.format(hour, i % 2).encode()), records.REPORT_TOPIC, 0, i, t) for i, (hour, t) in enumerate(zip(("19", "08", "09"), at))]
    rows.append((None, bytearray(b"cut off"), records.REPORT_TOPIC, 0, 9, at[2]))
    raw = spark.createDataFrame(rows, read_schema())
    facts = audit.record_facts(raw)
    result = audit.audit_topics(facts).orderBy("record_date").collect()
    assert [list(r)[2:] for r in result] == [[2, 0, 0, 0, 0.0], [2, 1, 1, 1, 9 * 3600.0]]
    check_audit(facts.collect(), result)
    assert [bytes(r.value) for r in audit.unusable_records(facts).collect()] == [b"cut off"]


def read_schema():
    from waypulse.schemas import RAW_RECORDS
    return RAW_RECORDS


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_suggestions_equal_a_comparison_with_every_alias(spark, tables):
    lex = load_lexicon(spark, tables)
    sentences = extract.drop_questions(extract.split_sentences(catalog.messages(spark, tables)), lex)
    unmatched = sentences.where(extract.status_expr(lex).isNotNull() & extract.checkpoint_expr(lex).isNull()).collect()
    keywords = {k for _, words in (*lex.status, *lex.direction) for k in words}
    messages = defaultdict(set)
    for r in unmatched:
        words = "".join(c if unicodedata.category(c)[0] in "LMN" else " " for c in r.sentence).split(" ")
        words = [w for w in words if w]
        for n in (1, 2, 3):
            for i in range(len(words) - n + 1):
                messages[" ".join(words[i:i + n])].add((r.group_name, r.message_id))
    got = {r.phrase: r for r in suggest.suggest_aliases(sentences, lex).collect()}
    assert set(got) == {p for p in messages if not any(k in p or p in k for k in keywords)} and got
    for phrase in sorted(got)[::7]:
        distance, alias = min((edit_distance(phrase, a), a) for a in lex.alias_to_checkpoint)
        assert tuple(got[phrase]) == (phrase, len(messages[phrase]), alias, lex.alias_to_checkpoint[alias], distance)


def test_later_statuses_do_not_change_predictions(spark, data_root):
    from waypulse.operators.predict import evaluate_status_model
    cutoff = catalog.TRAINING_CUTOFF
    reports = read_table(spark, os.path.join(data_root, "sf0.01"), "reports")
    result = evaluate_status_model(reports, cutoff).collect()
    later = F.col("sent_time") >= F.lit(dt.datetime(2025, 3, 19))
    swapped = F.when(later & F.col("status").isin("open", "traffic"), F.when(F.col("status") == "open", "traffic").otherwise("open"))
    turned = evaluate_status_model(reports.withColumn("status", F.coalesce(swapped, "status")), cutoff).collect()
    columns = ("checkpoint", "n_train", "n_test", "predicted_traffic")
    assert sorted(tuple(r[c] for c in columns) for r in result) == sorted(tuple(r[c] for c in columns) for r in turned)

    labelled = reports.dropDuplicates(["report_id"]).where("status != 'closed'").select("checkpoint", "status", "sent_time")
    history = labelled.where(~later).groupBy("checkpoint", (F.hour("sent_time").between(7, 9) & (F.weekday("sent_time") < 5)).alias("peak")).agg(
        F.avg((F.col("status") == "traffic").cast("int")).alias("share"), F.count("*").alias("n")).collect()
    share = {(r.checkpoint, r.peak): r.share for r in history}
    learnable = {r.checkpoint for r in result if r.n_train >= 100 and share.get((r.checkpoint, True), 0) > 0.5 > share[r.checkpoint, False]}
    tested = [r for r in result if r.checkpoint in learnable]
    assert tested and sum(r.correct for r in tested) >= 0.8 * sum(r.n_test for r in tested)
