"""A changed dictionary brings the stored reports up to date, once."""

from __future__ import annotations

import os
from collections import Counter
from dataclasses import replace

from lexicon_fixture import small_lexicon
from waypulse.operators.extract import REPORT_COLUMNS, extract_reports
from waypulse.plans import reprocess

ARCHIVE = "doc_id string, message_id long, group_name string, sent_time string, text string, is_admin boolean, is_reply boolean"


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_table_follows_the_dictionary(spark, tmp_path):
    lex, table, time = small_lexicon(spark), f"{tmp_path}/reports", "2025-03-01T10:00:00+00:00"
    # the earlier dictionary lacks one name, has one that is gone now and gives one alias to another checkpoint
    aliases = {a: c for a, c in lex.alias_to_checkpoint.items() if a != "ياقوت"} | {"الشارع": "مرجانة", "rvx": "سنبلة"}
    earlier = replace(lex, alias_to_checkpoint=aliases)
    archive = spark.createDataFrame([
        ("a", 1, "g1", time, "ياقوت سالك", False, False), ("b", 2, "g1", time, "الشارع مسكر", False, False),
        ("c", 3, "g1", time, "rvx ازمة", True, False), ("d", 4, "g1", time, "مرجانة سالك", False, False),
        ("e", 4, "g1", time, "مرجانة مسكر", False, False), ("z", 4, "g1", "None", "ياقوت سالك", False, False),
        ("z", 5, "g1", time, "ياقوت سالك", None, False)], ARCHIVE)
    messages = reprocess.archived_message_table(archive)
    reprocess.write_snapshot(extract_reports(messages, earlier), table)
    found = reprocess.reprocess_archive(messages, lex, table, f"{tmp_path}/first")
    assert {(r.message_id, r.old_checkpoint, r.checkpoint, r.status, r.change) for r in found.collect()} == {
        (1, None, "ياقوت", "open", "added"), (2, "مرجانة", None, "closed", "removed"),
        (3, "سنبلة", "RVX", "traffic", "changed"), (4, "مرجانة", "مرجانة", "closed", "same")}
    want = rows(extract_reports(messages, lex).select(*REPORT_COLUMNS))
    assert rows(reprocess.read_reports(spark, table)) == want

    # an update that stopped half-way leaves a snapshot without its end mark; it is neither read nor in the way
    os.makedirs(f"{table}/snapshot-3")
    again = reprocess.reprocess_archive(messages, lex, table, f"{tmp_path}/second")
    assert {r.change for r in again.collect()} == {"same"}
    assert reprocess.finished_snapshots(spark, table) == [1, 2] and rows(reprocess.read_reports(spark, table)) == want
