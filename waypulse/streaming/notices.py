"""Live notifications: whoever asks about a checkpoint is told of the next report on it.

Questions and reports are two streams that meet in keyed state, one key per
checkpoint and day of asking; a report goes to each day whose questions it may
answer. So the work on a busy checkpoint is spread over tasks by day. Each stream is
read in the order of its send times, and rows of the same moment arrive together;
the streams may run apart from each other. A report is remembered until both have
passed it, a question until it is answered or its time is up, so the notifications
do not depend on how the streams are cut.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from waypulse.functions.text import contains_any, split_sentences_expr
from waypulse.functions.time import parse_iso_instant
from waypulse.lexicon import Lexicon
from waypulse.operators.extract import checkpoint_expr
from waypulse.sources import records
from waypulse.streaming.jobs import Trigger, run, with_state_store
from waypulse.streaming.sources import chat_file_stream, report_file_stream

NOTICE_TOPIC = "question-notices"
ANSWER_MINUTES = 120
DAY = 24 * 60 * 60 * 1_000_000  # microseconds
_QUESTION = ["asked", "group_name", "message_id", "sender_id"]
_REPORT = ["reported", "report_id", "status", "direction"]
_NOTICES = ("group_name string, message_id long, sender_id long, asked long, checkpoint string, "
            "reported long, report_id string, status string, direction string")


class OpenQuestions(StatefulProcessor):
    """Matches one day's questions about one checkpoint with the first report after each."""

    def __init__(self, minutes: int):
        self.limit = minutes * 60_000_000

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.open = handle.getValueState("open", "questions binary, reports binary")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        new = pd.concat(rows)
        is_report = new.report_id.notna()
        before = self.open.get()
        questions, reports = before or (None, None)
        asked = self._with(questions, new[~is_report].rename(columns={"moment": "asked"})[_QUESTION]).drop_duplicates()
        told = self._with(reports, new[is_report].rename(columns={"moment": "reported"})[_REPORT])
        # the smallest report_id speaks for its moment; UTF-8 bytes sort by code point
        told = (told.assign(order=told.report_id.str.encode("utf-8")).sort_values(["reported", "order"])
                .drop_duplicates("reported").drop(columns="order").reset_index(drop=True))
        place = told.reported.searchsorted(asked.asked, side="right")
        answered = place < len(told)
        found = pd.concat([asked[answered].reset_index(drop=True), told.iloc[place[answered]].reset_index(drop=True)], axis=1)
        found = found[found.reported <= found.asked + self.limit]

        passed = timerValues.getCurrentWatermarkInMs() * 1000
        waiting, recent = asked[~answered & (asked.asked + self.limit >= passed).to_numpy()], told[told.reported >= passed]
        if len(waiting) or len(recent):
            self.open.update((self._packed(waiting), self._packed(recent)))
            if before is None:
                self.handle.registerTimer(((int(key[1]) + 1) * DAY + self.limit) // 1000)
        elif before is not None:
            self.open.clear()
        if len(found):
            yield found.assign(checkpoint=key[0])[[c.split()[0] for c in _NOTICES.split(", ")]]

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        """Both streams have passed the last moment that could answer a question of the day."""
        self.open.clear()
        return iter(())

    @staticmethod
    def _with(kept: bytes | None, new: pd.DataFrame) -> pd.DataFrame:
        """Remembered rows followed by new ones."""
        return new if kept is None else pd.concat([pd.read_feather(io.BytesIO(kept)).astype(new.dtypes), new])

    @staticmethod
    def _packed(rows: pd.DataFrame) -> bytes:
        """Rows as one value, as a busy day has too many to store each by itself."""
        packed = io.BytesIO()
        rows.reset_index(drop=True).to_feather(packed)
        return packed.getvalue()

    def close(self) -> None:
        pass


def asked_questions(chat: DataFrame, lex: Lexicon) -> DataFrame:
    """Sentences of messages that are no replies, hold any question marker and name a checkpoint."""
    sentence, markers = F.col("sentence"), [*lex.pipeline_questions, *lex.feed_questions]
    # a text without any marker has no such sentence and need not be split
    sentences = chat.where("reply_to_id IS NULL").where(contains_any(F.col("text"), markers)).select(
        "group_name", "message_id", "sender_id", "sent_time", F.explode(split_sentences_expr(F.col("text"))).alias("sentence"))
    return (sentences.where(contains_any(sentence, markers))
            .select("group_name", "message_id", "sender_id", "sent_time", checkpoint_expr(lex).alias("checkpoint"))
            .where("checkpoint IS NOT NULL"))


def notices(chat: DataFrame, reports: DataFrame, lex: Lexicon, minutes: int = ANSWER_MINUTES) -> DataFrame:
    """Each question with the first report on its checkpoint sent after it, if one comes in time."""
    moment, nothing = F.unix_micros("sent_time"), F.lit(None).cast("string")
    questions = asked_questions(chat.withWatermark("sent_time", "0 seconds"), lex).select(
        "checkpoint", F.floor(moment / DAY).alias("day"), "sent_time", moment.alias("moment"),
        "group_name", "message_id", "sender_id", *[nothing.alias(c) for c in _REPORT[1:]])
    days = F.sequence(F.floor((moment - minutes * 60_000_000) / DAY), F.floor((moment - 1) / DAY))
    said = reports.withWatermark("sent_time", "0 seconds").select(
        "checkpoint", F.explode(days).alias("day"), "sent_time", moment.alias("moment"),
        nothing.alias("group_name"), F.lit(0).cast("long").alias("message_id"), F.lit(0).cast("long").alias("sender_id"), *_REPORT[1:])
    return (questions.union(said).groupBy("checkpoint", "day")
            .transformWithStateInPandas(OpenQuestions(minutes), _NOTICES, outputMode="Append", timeMode="EventTime"))


def encode_notices(found: DataFrame) -> DataFrame:
    """Notifications as JSON records keyed by the group that asked."""
    def time(micros):
        return records.iso_offset_text(F.timestamp_micros(micros))

    payload = F.to_json(F.struct("group_name", "message_id", "sender_id", time("asked").alias("asked_at"), "checkpoint",
                                 "report_id", time("reported").alias("reported_at"), "status", "direction"))
    return found.select(F.col("group_name").alias("record_key"), payload.alias("value"), F.lit(NOTICE_TOPIC).alias("topic"))


def read_notices(spark: SparkSession, topic_path: str) -> DataFrame:
    """The notifications published so far."""
    fields = ("group_name string, message_id long, sender_id long, asked_at string, checkpoint string, "
              "report_id string, reported_at string, status string, direction string")
    found = spark.read.schema("record_key string, value string, topic string").parquet(topic_path).select(F.from_json("value", fields).alias("n")).select("n.*")
    return found.withColumns({c: parse_iso_instant(F.col(c)) for c in ("asked_at", "reported_at")})


def start_notices(spark: SparkSession, lex: Lexicon, chat_source: str, report_source: str, topic_path: str, checkpoint: str,
                  trigger: Trigger = Trigger()) -> StreamingQuery:
    """Publish every notification exactly once to a file sink standing in for the topic; resumes from ``checkpoint``."""
    found = notices(chat_file_stream(spark, chat_source), report_file_stream(spark, report_source), lex)
    writer = (encode_notices(found).writeStream.format("parquet").option("checkpointLocation", checkpoint)
              .option("path", topic_path).outputMode("append"))
    return run(with_state_store(spark, trigger.apply(writer).start), trigger)
