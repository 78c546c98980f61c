"""Explicit schemas of the stored tables and bus payloads."""

from __future__ import annotations

from pyspark.sql import types as T

CHAT_MESSAGES = T.StructType([
    T.StructField("group_name", T.StringType()),
    T.StructField("message_id", T.LongType()),
    T.StructField("sender_id", T.LongType()),
    T.StructField("sent_time", T.TimestampType()),
    T.StructField("text", T.StringType()),
    T.StructField("reply_to_id", T.LongType()),
])

MESSAGES = T.StructType([
    T.StructField("group_name", T.StringType()),
    T.StructField("message_id", T.LongType()),
    T.StructField("sent_time", T.TimestampType()),
    T.StructField("text", T.StringType()),
    T.StructField("is_admin", T.BooleanType()),
    T.StructField("is_reply", T.BooleanType()),
])

REPORTS = T.StructType([
    T.StructField("report_id", T.StringType()),
    T.StructField("group_name", T.StringType()),
    T.StructField("message_id", T.LongType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("sent_time", T.TimestampType()),
    T.StructField("is_admin", T.BooleanType()),
    T.StructField("checkpoint", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("direction", T.StringType()),
])

RAW_RECORDS = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("record_offset", T.LongType()),
    T.StructField("record_time", T.TimestampType()),
])

# Payload of the inbound message topic, in its wire field names.
MESSAGE_PAYLOAD = T.StructType([
    T.StructField("group", T.StringType()),
    T.StructField("sentTime", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("isAdmin", T.BooleanType()),
    T.StructField("isReply", T.BooleanType()),
    T.StructField("messageId", T.LongType()),
])

COUNTER_COLUMNS = ["open_enter", "traffic_enter", "closed_enter",
                   "open_exit", "traffic_exit", "closed_exit"]

CHECKPOINT_WINDOWS = T.StructType([
    T.StructField("window_id", T.StringType()),
    T.StructField("start_time", T.TimestampType()),
    T.StructField("unit_minutes", T.IntegerType()),
    T.StructField("checkpoint", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("total_count", T.LongType()),
    T.StructField("admin_count", T.LongType()),
    *[T.StructField(c, T.LongType()) for c in COUNTER_COLUMNS],
    T.StructField("last_enter_state", T.StringType()),
    T.StructField("last_exit_state", T.StringType()),
])

SERIES_POINT = T.StructType([
    T.StructField("start_time", T.TimestampType()),
    T.StructField("enter_state", T.StringType()),
    T.StructField("exit_state", T.StringType()),
])
