"""Alerts on status changes: a stateful stream over the report topic.

For every checkpoint and side the stream remembers the newest report that
counted and its state. A report counts if it was sent later than all before it
on the topic, so repeated and outdated reports raise nothing, and the alerts are
the same however the topic is cut into micro-batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from waypulse.functions.time import parse_iso_instant
from waypulse.operators.rollups import is_enter, is_exit
from waypulse.operators.timeline import state_of
from waypulse.sources import records
from waypulse.streaming.jobs import Trigger, run, with_state_store
from waypulse.streaming.sources import record_file_stream

ALERT_TOPIC = "status-alerts"
_CHANGES = "checkpoint string, side string, sent_micros long, previous_state string, state string"


class SideStates(StatefulProcessor):
    """Turns the reports of one checkpoint side into its state changes."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.last = handle.getValueState("last", "sent_micros long, state string")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        reports = pd.concat(rows).sort_values(["record_time", "topic_partition", "record_offset"])
        sent, states = reports.sent_micros.to_numpy(), reports.state.to_numpy(dtype=object)
        newest, state = self.last.get() if self.last.exists() else (np.iinfo(np.int64).min, None)
        counts = sent > np.maximum.accumulate(np.concatenate(([newest], sent[:-1])))
        sent, states = sent[counts], states[counts]
        if not len(sent):
            return
        self.last.update((int(sent[-1]), str(states[-1])))
        previous = np.concatenate((np.array([state], dtype=object), states[:-1]))
        changed = np.array([p is not None and p != s for p, s in zip(previous, states)], dtype=bool)
        yield pd.DataFrame({"checkpoint": key[0], "side": key[1], "sent_micros": sent[changed],
                            "previous_state": previous[changed], "state": states[changed]})

    def close(self) -> None:
        pass


def status_changes(raw: DataFrame) -> DataFrame:
    """Changes between open, traffic and closed per checkpoint and side, from a stream of report records.

    Each micro-batch must hold the records that follow those of the batch before.
    """
    place = ["record_time", "topic_partition", "record_offset"]
    sides = F.array(F.struct(F.lit("enter").alias("side"), is_enter(F.col("direction")).alias("on")),
                    F.struct(F.lit("exit").alias("side"), is_exit(F.col("direction")).alias("on")))
    decoded = raw.select(*place, *records.decode_report_payload(F.col("value")))
    reports = (decoded.select(*place, "checkpoint", F.unix_micros("sent_time").alias("sent_micros"),
                              state_of(F.col("status")).alias("state"), F.inline(sides))
               .where("on AND state IS NOT NULL AND checkpoint IS NOT NULL AND sent_micros IS NOT NULL").drop("on"))
    return (reports.groupBy("checkpoint", "side")
            .transformWithStateInPandas(SideStates(), _CHANGES, outputMode="Append", timeMode="None")
            .select("checkpoint", "side", F.timestamp_micros("sent_micros").alias("sent_time"), "previous_state", "state"))


def encode_alerts(changes: DataFrame) -> DataFrame:
    """Alerts as JSON records keyed by their checkpoint."""
    payload = F.to_json(F.struct("checkpoint", "side", records.iso_offset_text(F.col("sent_time")).alias("sentTime"),
                                 F.col("previous_state").alias("previousState"), "state"))
    return changes.select(F.col("checkpoint").alias("record_key"), payload.alias("value"), F.lit(ALERT_TOPIC).alias("topic"))


def read_alerts(spark: SparkSession, topic_path: str) -> DataFrame:
    """The alerts published so far."""
    fields = "checkpoint string, side string, sentTime string, previousState string, state string"
    alerts = spark.read.schema("record_key string, value string, topic string").parquet(topic_path).select(F.from_json("value", fields).alias("a"))
    return alerts.select("a.checkpoint", "a.side", parse_iso_instant(F.col("a.sentTime")).alias("sent_time"),
                         F.col("a.previousState").alias("previous_state"), "a.state")


def start_alerts(spark: SparkSession, source: str, topic_path: str, checkpoint: str, trigger: Trigger = Trigger(),
                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Publish an alert record for every status change, exactly once, to a file sink standing in for the alert topic."""
    raw = record_file_stream(spark, source, records.REPORT_TOPIC, max_files_per_trigger)
    writer = (encode_alerts(status_changes(raw)).writeStream.format("parquet")
              .option("checkpointLocation", checkpoint).option("path", topic_path).outputMode("append"))
    return run(with_state_store(spark, trigger.apply(writer).start), trigger)
