"""Status alerts do not depend on how the topic is cut into batches."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from waypulse.sources import records
from waypulse.sources.tables import read_table
from waypulse.streaming import alerts

STATES = {"open": "open", "manned": "open", "traffic": "traffic", "closed": "closed"}


@pytest.fixture(scope="module")
def raw(spark, data_root):
    return read_table(spark, os.path.join(data_root, "sf0.001"), "raw_records").cache()


def expected(raw) -> set[tuple]:
    """State changes found by walking through the topic once."""
    rows = raw.where(F.col("topic") == records.REPORT_TOPIC).select(
        "record_time", "topic_partition", "record_offset", *records.decode_report_payload(F.col("value"))).collect()
    last, changes = defaultdict(lambda: (None, None)), set()
    for r in sorted(rows, key=lambda r: r[:3]):
        if r.checkpoint is None or r.sent_time is None or r.status not in STATES:
            continue
        for side, directions in (("enter", ("in", "both")), ("exit", ("out", "both"))):
            newest, before = last[r.checkpoint, side]
            if r.direction in directions and (newest is None or r.sent_time > newest):
                last[r.checkpoint, side] = r.sent_time, STATES[r.status]
                if before not in (None, STATES[r.status]):
                    changes.add((r.checkpoint, side, r.sent_time, before, STATES[r.status]))
    return changes


@pytest.mark.parametrize("batches", [1, 6, 20])
def test_alerts_are_the_same_for_any_batches(spark, raw, tmp_path, batches):
    source, sink = f"{tmp_path}/topic", f"{tmp_path}/alerts"
    low, high = raw.agg(F.min(F.unix_micros("record_time")), F.max(F.unix_micros("record_time"))).first()
    edges = [low + (high + 1 - low) * i // batches for i in range(batches + 1)]
    for begin, end in zip(edges, edges[1:]):
        time = F.unix_micros("record_time")
        raw.where((time >= begin) & (time < end)).write.mode("append").parquet(source)
        alerts.start_alerts(spark, source, sink, f"{tmp_path}/checkpoint")  # a restart for every batch
    got = [tuple(r) for r in alerts.read_alerts(spark, sink).collect()]
    want = expected(raw)
    assert len(got) == len(want) > 0 and set(got) == want
