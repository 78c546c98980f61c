"""Write jobs (idempotent archive, window upsert, rebuild) and bus codecs."""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import functions as F

from waypulse.operators import analysis, rollups
from waypulse.plans import jobs
from waypulse.sources import records
from waypulse.sources.tables import read_table

from compare import spark_rows

MSG_SCHEMA = ("group_name string, message_id long, sent_time timestamp, text string, "
              "is_admin boolean, is_reply boolean")


def _msgs(spark, rows):
    return spark.createDataFrame(rows, MSG_SCHEMA)


def test_archive_batches_are_applied_once(spark, scratch):
    archive = os.path.join(scratch, "archive")
    first = _msgs(spark, [("g1", 1, datetime(2025, 3, 1, 8), "a", False, False),
                          ("g1", 2, datetime(2025, 3, 2, 9), "b", True, False)])
    second = _msgs(spark, [("g2", 1, datetime(2025, 3, 2, 10), "c", False, True),
                           ("g1", 2, datetime(2025, 3, 2, 9), "b", True, False)])
    assert jobs.archive_batch(first, archive, 0)
    assert jobs.archive_batch(second, archive, 1)
    assert not jobs.archive_batch(second, archive, 1)
    out = spark.read.parquet(archive)
    keys = sorted((r.group_name, r.message_id, str(r.sent_date)) for r in out.collect())
    assert keys == [("g1", 1, "2025-03-01"), ("g1", 2, "2025-03-02"), ("g2", 1, "2025-03-02")]


def test_archiving_computes_a_batch_once(spark, scratch):
    archive, seen = os.path.join(scratch, "archive-once"), spark.sparkContext.accumulator(0)
    jobs.archive_batch(_msgs(spark, [("g1", 1, datetime(2025, 3, 1, 8), "a", False, False)]), archive, 0)

    def counted(frames):
        for frame in frames:
            seen.add(len(frame))
            yield frame

    batch = _msgs(spark, [("g1", i, datetime(2025, 3, 1, 8), "a", False, False) for i in (1, 2, 3)])
    assert jobs.archive_batch(batch.mapInPandas(counted, MSG_SCHEMA), archive, 1)
    assert seen.value == 3
    assert sorted(r.message_id for r in spark.read.parquet(archive).collect()) == [1, 2, 3]


def test_window_upsert_equals_current_versions(spark, scratch, small_dir):
    log = read_table(spark, small_dir, "checkpoint_windows")
    target = os.path.join(scratch, "windows")
    n = jobs.upsert_in_batches(log, target, os.path.join(scratch, "work"), batch_minutes=14 * 24 * 60)
    assert n > 1
    got = spark.read.parquet(target).select(*analysis.WINDOW_VALUE_COLUMNS)
    want = analysis.current_windows(log)
    assert spark_rows(got) == spark_rows(want)
    # replaying the whole log changes nothing
    jobs.upsert_window_batch(log, target, os.path.join(scratch, "work"))
    again = spark.read.parquet(target).select(*analysis.WINDOW_VALUE_COLUMNS)
    assert spark_rows(again) == spark_rows(want)


def test_rebuild_is_repeatable(spark, scratch, small_dir):
    reports = read_table(spark, small_dir, "reports")
    target = os.path.join(scratch, "rebuilt")
    jobs.rebuild_checkpoint_windows(reports, target)
    first = spark_rows(spark.read.parquet(target).select(*rollups.WINDOW_TABLE_COLUMNS))
    jobs.rebuild_checkpoint_windows(reports, target)
    second = spark_rows(spark.read.parquet(target).select(*rollups.WINDOW_TABLE_COLUMNS))
    assert first == second == spark_rows(rollups.checkpoint_windows(reports))


# Texts made up for the test, with every character class the codec must keep.
ODD_TEXTS = ["it's", 'say "hi"', "line1\nline2", "tab\there", "nb sp", "back\\slash \\x41",
             "emoji \U0001F697 ✅", "", "mixed ' and \" quotes", "عين السرو سالك"]


def test_message_records_round_trip(spark):
    rows = [("g1", i, datetime(2025, 3, 1, 8, 0, i), t, i % 2 == 0, i % 3 == 0)
            for i, t in enumerate(ODD_TEXTS)]
    msgs = _msgs(spark, rows)
    encoded = records.encode_messages(msgs)
    assert {r.record_key for r in encoded.collect()} == {"g1"}
    decoded = records.decode_message_frame(encoded)
    assert spark_rows(decoded.select(*records.MESSAGE_COLUMNS)) == spark_rows(msgs.select(*records.MESSAGE_COLUMNS))


def test_python_literal_and_json_decode_alike(spark):
    # payloads made up for the test
    literal = ("{'group': 'g1', 'sentTime': '2024-01-01T08:00:00+00:00', 'text': 'it\\'s \\xa0 \"q\" \\n end',"
               " 'isAdmin': True, 'isReply': False, 'messageId': 7}")
    as_json = ('{"group": "g1", "sentTime": "2024-01-01T08:00:00+00:00", "text": "it\'s \\u00a0 \\"q\\" \\n end",'
               ' "isAdmin": true, "isReply": false, "messageId": 7}')
    broken = "{'group': 'g1', 'sentTime': '2024-01-01T08:00:00+00:00', 'text': 'cut"
    df = spark.createDataFrame([(literal,), (as_json,), (broken,)], "value string")
    out = records.decode_message_frame(df).collect()
    assert out[0] == out[1]
    assert out[0].text == "it's   \"q\" \n end" and out[0].is_admin is True and out[0].message_id == 7
    assert all(v is None for v in out[2])


def test_report_records_round_trip(spark, small_dir):
    reports = read_table(spark, small_dir, "reports")
    encoded = records.encode_reports(reports)
    decoded = encoded.select(*records.decode_report_payload(F.col("value")))
    cols = ["group_name", "sent_time", "is_admin", "checkpoint", "city", "status", "direction", "message_id", "pos"]
    assert spark_rows(decoded.select(*cols)) == spark_rows(reports.select(*cols))


def test_report_fields_of_other_types_are_null(spark):
    # payloads made up for the test
    payloads = ['{"group": 5, "checkpoint": {"a": 1}, "status": "open", "pos": "3", "messageId": 7, "extra": [{"b": null}]}',
                '{"group": "g", "pos": 2.5, "messageId": true, "isAdmin": "true", "city": null}',
                '{"group": "g"} tail', '{"group": "g"}, {"group": "h"}', '{"group": ', '[]', '', None,
                ' {"group": " g\\u00e9 ", "pos": 4, "isAdmin": false, "sentTime": "2024-01-02T03:04:05+00:00"} ']
    rows = spark.createDataFrame(list(enumerate(payloads)), "n int, value string").select(
        "n", *records.decode_report_payload(F.col("value"))).orderBy("n").collect()
    found = [{k: v for k, v in r.asDict().items() if v is not None and k not in ("n", "sent_time")} for r in rows]
    assert found == [{"status": "open", "message_id": 7}, {"group_name": "g"}, {}, {}, {}, {}, {}, {},
                     {"group_name": " g\u00e9 ", "pos": 4, "is_admin": False}]
    assert [r.n for r in rows if r.sent_time] == [8]


def test_extraction_and_message_jobs_write_and_publish(spark, scratch, small_dir):
    from waypulse.lexicon import load_lexicon
    from waypulse.plans import catalog
    msgs = catalog.messages(spark, small_dir)
    jobs.write_messages(msgs, os.path.join(scratch, "messages"), os.path.join(scratch, "raw-topic"))
    stored = spark.read.parquet(os.path.join(scratch, "messages"))
    topic = spark.read.parquet(os.path.join(scratch, "raw-topic"))
    assert stored.count() == topic.count() == msgs.count()
    assert topic.where(F.col("record_key").isNull()).count() == 0
    lex = load_lexicon(spark, small_dir)
    jobs.run_extraction(stored, lex, os.path.join(scratch, "reports"), os.path.join(scratch, "report-topic"))
    reports = spark.read.parquet(os.path.join(scratch, "reports"))
    rtopic = spark.read.parquet(os.path.join(scratch, "report-topic"))
    assert reports.count() == rtopic.count() > 0
    decoded = rtopic.select(*records.decode_report_payload(F.col("value")))
    cols = ["group_name", "sent_time", "is_admin", "checkpoint", "city", "status", "direction", "message_id", "pos"]
    assert spark_rows(decoded.select(*cols)) == spark_rows(reports.select(*cols))


def test_backfill_publishes_complete_hours_first(spark, scratch, small_dir):
    from waypulse.plans import catalog
    batches = catalog.backfill_history(spark, small_dir)
    path = os.path.join(scratch, "backfill-topic")
    jobs.publish_backfill(batches, path)
    out = spark.read.parquet(path)
    assert out.count() == batches.count()
    keys = {r.record_key for r in out.collect()}
    assert all(k.endswith(":00:00+00:00") for k in keys)


def test_poll_archives_once_and_publishes(spark, scratch, small_dir):
    from waypulse.plans import catalog
    polled = catalog.poll_new_messages(spark, small_dir)
    archive, topic = os.path.join(scratch, "archive"), os.path.join(scratch, "poll-topic")
    assert jobs.run_poll(polled, archive, topic, batch_id="poll-1")
    assert not jobs.run_poll(polled, archive, topic, batch_id="poll-1")
    assert spark.read.parquet(archive).count() == polled.count()
    assert spark.read.parquet(topic).count() == polled.count()


def test_nested_values_are_decoded_like_python(spark):
    import ast
    import json
    # payloads made up for the test
    fields = "'sentTime': '2025-03-01T08:00:00+00:00', 'isAdmin': True, 'isReply': False, 'messageId': 7"
    payloads = [
        "{'group': 'g1', 'text': 'a \\'b\\' \"c\"', 'x': {'a': [1, None, {'text': 'inner'}], 'b': 'x, }'}, " + fields + "}",
        "{'group': 'g1', 'text': ['a list'], " + fields + "}",
        '{"group": "g1", "text": "t\\u00e9 \\"q\\"", "x": {"a": [true, "]"]}, "sentTime": "2025-03-01T08:00:00+00:00", '
        '"isAdmin": true, "isReply": false, "messageId": 7}',
        "{'group': 'g1', 'text': 't', 'x': {'a': [1, 2}, " + fields + "}", "{'group': 'g1', 'x': []} {'group': 'g2'}",
    ]
    rows = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "i int, value string")
    found = [list(r)[1:] for r in records.decode_message_frame(rows, keep=["i"]).orderBy("i").collect()]
    for payload, got in zip(payloads, found):
        try:
            want = json.loads(payload) if payload.startswith('{"') else ast.literal_eval(payload)
        except (ValueError, SyntaxError):
            want = {}
        text = want.get("text")
        time = datetime(2025, 3, 1, 8) if want else None
        assert got == [want.get("group"), time, text if isinstance(text, str) else None, want.get("isAdmin"), want.get("isReply"), want.get("messageId")]


def test_a_window_that_changes_its_start_leaves_no_old_row(spark, scratch, small_dir):
    log = read_table(spark, small_dir, "checkpoint_windows").limit(1)
    target, work = os.path.join(scratch, "moved"), os.path.join(scratch, "work")
    jobs.upsert_window_batch(log, target, work)
    moved = log.withColumn("start_time", F.expr("start_time + INTERVAL 3 DAYS")).withColumn("emitted_at", F.expr("emitted_at + INTERVAL 1 HOUR"))
    jobs.upsert_window_batch(moved, target, work)
    assert [r.start_time for r in spark.read.parquet(target).collect()] == [moved.first().start_time]


def test_backfill_topic_gets_complete_hours_first(spark, scratch, small_dir):
    from waypulse.plans import catalog
    batches = catalog.backfill_history(spark, small_dir)
    last_hour = batches.agg(F.max("hour")).first()[0]
    gated = batches.withColumn("is_complete", F.col("hour") < F.lit(last_hour))
    path = os.path.join(scratch, "ordered-topic")
    jobs.publish_backfill(gated, path)
    published = {r.record_key: (r.low, r.high) for r in spark.read.parquet(path).groupBy("record_key").agg(
        F.min("published_at").alias("low"), F.max("published_at").alias("high")).collect()}
    flushed = {r.record_key for r in gated.where("NOT is_complete").select("record_key").distinct().collect()}
    complete = set(published) - flushed
    assert flushed and complete and max(published[k][1] for k in complete) <= min(published[k][0] for k in flushed)


def test_a_poll_that_stopped_before_publishing_is_finished(spark, scratch):
    archive, topic = os.path.join(scratch, "archive-2"), os.path.join(scratch, "topic-2")
    polled = _msgs(spark, [("g1", 1, datetime(2025, 3, 1, 8), "a", False, False)])
    polled.write.parquet(f"{archive}/_polls/batch=5")
    jobs.archive_batch(polled, archive, 5)
    # by now the message is archived, so a new poll finds nothing
    assert jobs.run_poll(polled.limit(0), archive, topic, batch_id=5)
    assert spark.read.parquet(topic).count() == spark.read.parquet(archive).count() == 1
