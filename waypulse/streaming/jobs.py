"""Checkpointed Structured Streaming jobs.

Every job takes its source and sink folders and one checkpoint folder per
query, so a stopped job resumes where it left off. Sinks are exactly-once:
either Spark's file sink (its commit log) or ``foreachBatch`` writers that
are idempotent per batch id.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from waypulse.functions.time import utc_date, window_id_expr
from waypulse.lexicon import Lexicon
from waypulse.operators import extract, rollups
from waypulse.plans import jobs
from waypulse.schemas import COUNTER_COLUMNS
from waypulse.session import RECOMMENDED_CONF
from waypulse.sources import records
from waypulse.streaming.sources import record_file_stream, report_file_stream

AGGREGATION_DELAY = "10 seconds"
DEDUP_HORIZON = "1 day"
WINDOW_MINUTES = 60


@dataclass
class Trigger:
    """How a query is driven: drain what is there (``available_now``) or on a timer."""
    available_now: bool = True
    processing_time: str | None = None

    def apply(self, writer):
        if self.available_now:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=self.processing_time or "5 seconds")


def run(query: StreamingQuery, trigger: Trigger) -> StreamingQuery:
    """Wait for a draining query to finish; leave a timed query running."""
    if trigger.available_now:
        query.awaitTermination()
        if query.exception():
            raise query.exception()
    return query


def with_state_store(spark: SparkSession, start: Callable[[], StreamingQuery]) -> StreamingQuery:
    """Start a query with the RocksDB store, which keyed state of our own needs, whatever the session uses."""
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name, None)
    spark.conf.set(name, RECOMMENDED_CONF[name])
    try:
        return start()
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


# ---- message decoding and dedup --------------------------------------------

def decoded_messages(raw: DataFrame) -> DataFrame:
    """Decoded, complete inbound messages with their bus position."""
    return records.drop_incomplete(records.decode_messages(raw))


def dedup_messages_stream(raw: DataFrame, horizon: str = DEDUP_HORIZON) -> DataFrame:
    """Pass each (group, message id) once, remembering keys for ``horizon`` of event time."""
    return (decoded_messages(raw)
            .withWatermark("sent_time", horizon)
            .dropDuplicatesWithinWatermark(["group_name", "message_id"])
            .select("group_name", "message_id", "sent_time", "text", "is_admin", "is_reply"))


def start_dedup_messages(spark: SparkSession, source: str, sink: str, checkpoint: str,
                         trigger: Trigger = Trigger(), max_files_per_trigger: int | None = 1,
                         horizon: str = DEDUP_HORIZON) -> StreamingQuery:
    raw = record_file_stream(spark, source, records.MESSAGE_TOPIC, max_files_per_trigger)
    q = (trigger.apply(dedup_messages_stream(raw, horizon).writeStream.format("parquet")
                       .option("checkpointLocation", checkpoint).option("path", sink)
                       .outputMode("append")).start())
    return run(q, trigger)


def start_topic_mirror(spark: SparkSession, source: str, sink: str, checkpoint: str, topic: str,
                       trigger: Trigger = Trigger(), max_files_per_trigger: int | None = 1) -> StreamingQuery:
    """Copy one topic's records, unchanged, into a table (exactly once)."""
    raw = record_file_stream(spark, source, topic, max_files_per_trigger)
    q = trigger.apply(raw.writeStream.format("parquet").option("checkpointLocation", checkpoint)
                      .option("path", sink).outputMode("append")).start()
    return run(q, trigger)


# ---- job 1: extraction -----------------------------------------------------

def extraction_stream(raw: DataFrame, lex: Lexicon) -> DataFrame:
    """Decode, validate, exact dedup on (group, message id), extract reports.

    The dedup keeps every seen key in the query's checkpointed state (no
    horizon), so a late copy is dropped however late it comes; a RocksDB
    state store keeps that state on disk.
    """
    first_seen = decoded_messages(raw).dropDuplicates(["group_name", "message_id"])
    return extract.extract_reports(first_seen.select(*records.MESSAGE_COLUMNS), lex)


def start_extraction(spark: SparkSession, lex: Lexicon, source: str, reports_path: str,
                     report_topic_path: str, checkpoint_root: str, trigger: Trigger = Trigger(),
                     max_files_per_trigger: int | None = 1) -> list[StreamingQuery]:
    """Job 1: raw topic -> reports table -> report topic, as two chained queries."""
    raw = record_file_stream(spark, source, records.MESSAGE_TOPIC, max_files_per_trigger)
    q1 = trigger.apply(extraction_stream(raw, lex).writeStream.format("parquet")
                       .option("checkpointLocation", f"{checkpoint_root}/extract")
                       .option("path", reports_path).outputMode("append")).start()
    run(q1, trigger)
    stored = report_file_stream(spark, reports_path)
    encoded = records.encode_reports(stored).select(
        "record_key", "value", F.lit(records.REPORT_TOPIC).alias("topic"))
    q2 = trigger.apply(encoded.writeStream.format("parquet")
                       .option("checkpointLocation", f"{checkpoint_root}/publish")
                       .option("path", report_topic_path).outputMode("append")).start()
    run(q2, trigger)
    return [q1, q2]


# ---- job 2: windowed aggregation ---------------------------------------------

def windowed_counts(reports: DataFrame, delay: str | None = AGGREGATION_DELAY,
                    minutes: int = WINDOW_MINUTES) -> DataFrame:
    """Per tumbling window and checkpoint: counters and last states (copies count)."""
    src = reports.withWatermark("sent_time", delay) if delay else reports
    agg = src.groupBy(F.window("sent_time", f"{minutes} minutes").alias("w"), "checkpoint").agg(
        F.min("city").alias("city"), *rollups.counter_aggs(), *rollups.last_state_aggs())
    return agg.select(
        window_id_expr(F.col("w.start"), minutes, F.col("checkpoint")).alias("window_id"),
        F.col("w.start").alias("start_time"), F.lit(minutes).cast("int").alias("unit_minutes"),
        "checkpoint", "city", "total_count", "admin_count", *COUNTER_COLUMNS,
        "last_enter_state", "last_exit_state")


def upsert_sink(target_path: str, work_dir: str):
    """A foreachBatch writer that upserts changed window rows by window id.

    Rows are stamped with the batch's wall-clock time as emission time, so
    a later batch supersedes an earlier one and a replayed batch writes the
    same values again, changing nothing.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        stamped = batch.withColumn("emitted_at", F.current_timestamp())
        jobs.upsert_window_batch(stamped, target_path, work_dir)
    return write


def report_payloads(raw: DataFrame) -> DataFrame:
    """Decoded report records usable for windows (send time and checkpoint present)."""
    decoded = records.decode_reports(raw)
    return decoded.where(F.col("sent_time").isNotNull() & F.col("checkpoint").isNotNull())


def start_window_aggregation(spark: SparkSession, reports: DataFrame, windows_path: str,
                             checkpoint: str, work_dir: str, trigger: Trigger = Trigger(),
                             delay: str | None = AGGREGATION_DELAY, wait: bool = True) -> StreamingQuery:
    """Maintain the window table from a report stream in update mode."""
    q = trigger.apply(windowed_counts(reports, delay).writeStream.outputMode("update")
                      .option("checkpointLocation", checkpoint)
                      .foreachBatch(upsert_sink(windows_path, work_dir))).start()
    return run(q, trigger) if wait else q


def wide_counts_stream(reports: DataFrame, lex: Lexicon, delay: str = AGGREGATION_DELAY,
                       minutes: int = WINDOW_MINUTES) -> DataFrame:
    """Per window: totals and one counter per declared member (wide form, stream-safe)."""
    aggs, _ = rollups.member_count_aggs(lex)
    return (reports.withWatermark("sent_time", delay)
            .groupBy(F.window("sent_time", f"{minutes} minutes").alias("w")).agg(*aggs)
            .select(window_id_expr(F.col("w.start"), minutes).alias("window_id"),
                    F.col("w.start").alias("start_time"), "*").drop("w"))


def read_wide_counts(spark: SparkSession, path: str, lex: Lexicon,
                     minutes: int = WINDOW_MINUTES) -> DataFrame:
    """The wide counter table in long form: (window_id, start, unit, dimension, value, n)."""
    _, layout = rollups.member_count_aggs(lex)
    wide = spark.read.parquet(path)
    long = rollups.unpivot_members(wide, ["window_id", "start_time"], layout)
    return long.select("window_id", "start_time", F.lit(minutes).cast("int").alias("unit_minutes"),
                       "dimension", "value", "n")


def wide_upsert_sink(target_path: str, work_dir: str):
    """foreachBatch writer for the wide counters, keyed by window id."""
    return keyed_upsert_sink(target_path, work_dir, ["window_id"])


def start_report_topic_aggregation(spark: SparkSession, lex: Lexicon, source: str, windows_path: str,
                                   wide_path: str, checkpoint_root: str, work_dir: str,
                                   trigger: Trigger = Trigger(),
                                   max_files_per_trigger: int | None = 1) -> list[StreamingQuery]:
    """Job 2: report topic -> hourly checkpoint windows and wide hourly counts.

    The two queries are independent (own checkpoints, own sinks) and run
    side by side on the same topic.
    """
    raw = record_file_stream(spark, source, records.REPORT_TOPIC, max_files_per_trigger)
    q1 = start_window_aggregation(spark, report_payloads(raw), windows_path,
                                  f"{checkpoint_root}/windows", work_dir, trigger, wait=False)
    raw2 = record_file_stream(spark, source, records.REPORT_TOPIC, max_files_per_trigger)
    q2 = trigger.apply(wide_counts_stream(report_payloads(raw2), lex).writeStream.outputMode("update")
                       .option("checkpointLocation", f"{checkpoint_root}/wide")
                       .foreachBatch(wide_upsert_sink(wide_path, work_dir))).start()
    run(q1, trigger)
    run(q2, trigger)
    return [q1, q2]


# ---- late data and two-step dedup ---------------------------------------------

def late_data_counts(reports: DataFrame, delay: str = AGGREGATION_DELAY,
                     minutes: int = WINDOW_MINUTES) -> DataFrame:
    """Per window and checkpoint: report count under the watermark (late rows dropped)."""
    return (reports.withWatermark("sent_time", delay)
            .groupBy(F.window("sent_time", f"{minutes} minutes").alias("w"), "checkpoint")
            .agg(F.count(F.lit(1)).alias("total_count"))
            .select(F.col("w.start").alias("start_time"), "checkpoint", "total_count"))


def keyed_upsert_sink(target_path: str, work_dir: str, keys: list[str]):
    """foreachBatch writer replacing rows by ``keys`` within the start dates a batch touches.

    Later batches win (rows carry their batch id); only the touched
    ``start_date`` partitions are read, merged, staged and swapped in.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stamped = (batch.withColumn("_batch", F.lit(batch_id).cast("bigint"))
                   .withColumn("start_date", utc_date(F.col("start_time"))))
        merged_input = stamped
        if jobs.path_exists(spark, target_path):
            dates = [r[0] for r in stamped.select("start_date").distinct().collect()]
            merged_input = spark.read.parquet(target_path).where(F.col("start_date").isin(dates)) \
                .unionByName(stamped)
        values = [c for c in stamped.columns if c not in keys]
        merged = (merged_input.groupBy(*keys)
                  .agg(F.max_by(F.struct(*values), F.col("_batch")).alias("v"))
                  .select(*keys, "v.*"))
        staged = f"{work_dir.rstrip('/')}/keyed-{batch_id}-{spark.sparkContext.applicationId}"
        merged.write.mode("overwrite").parquet(staged)
        jobs.overwrite_partitions(spark.read.parquet(staged), target_path, "start_date")
        jobs.delete_own_folder(spark, staged)
    return write


def start_late_data_counts(spark: SparkSession, source: str, target: str, checkpoint: str,
                           work_dir: str, trigger: Trigger = Trigger(),
                           max_files_per_trigger: int | None = 1) -> StreamingQuery:
    """Late-data window counts upserted by (start_time, checkpoint)."""
    stream = report_file_stream(spark, source, max_files_per_trigger)
    q = trigger.apply(late_data_counts(stream).writeStream.outputMode("update")
                      .option("checkpointLocation", checkpoint)
                      .foreachBatch(keyed_upsert_sink(target, work_dir, ["start_time", "checkpoint"]))).start()
    return run(q, trigger)


def dedup_reports_stream(raw: DataFrame, horizon: str = DEDUP_HORIZON) -> DataFrame:
    """Keep the first record of each (group, message id, pos) within ``horizon``.

    Records lacking message id or pos keep a key of their own bus position,
    so they pass as they come.
    """
    reports = report_payloads(raw)
    lacking = F.col("message_id").isNull() | F.col("pos").isNull()
    keyed = reports.select(
        "*",
        F.when(lacking, F.col("topic_partition")).alias("_kp"),
        F.when(lacking, F.col("record_offset")).alias("_ko"))
    return (keyed.withWatermark("sent_time", horizon)
            .dropDuplicatesWithinWatermark(["group_name", "message_id", "pos", "_kp", "_ko"])
            .drop("_kp", "_ko", "topic_partition", "record_offset"))


def start_dedup_then_window(spark: SparkSession, source: str, stored_path: str, windows_path: str,
                            checkpoint_root: str, work_dir: str, trigger: Trigger = Trigger(),
                            max_files_per_trigger: int | None = 1) -> list[StreamingQuery]:
    """Two chained queries with their own watermarks and a stored table between them."""
    raw = record_file_stream(spark, source, records.REPORT_TOPIC, max_files_per_trigger)
    q1 = trigger.apply(dedup_reports_stream(raw).writeStream.format("parquet")
                       .option("checkpointLocation", f"{checkpoint_root}/dedup")
                       .option("path", stored_path).outputMode("append")).start()
    run(q1, trigger)
    stored = spark.readStream.schema(_stored_report_schema()).format("parquet").load(stored_path)
    q2 = start_window_aggregation(spark, stored, windows_path, f"{checkpoint_root}/windows",
                                  work_dir, trigger)
    return [q1, q2]


def _stored_report_schema():
    from pyspark.sql import types as T
    return T.StructType([
        T.StructField("group_name", T.StringType()), T.StructField("sent_time", T.TimestampType()),
        T.StructField("is_admin", T.BooleanType()), T.StructField("checkpoint", T.StringType()),
        T.StructField("city", T.StringType()), T.StructField("status", T.StringType()),
        T.StructField("direction", T.StringType()), T.StructField("message_id", T.LongType()),
        T.StructField("pos", T.IntegerType())])


# ---- end to end ---------------------------------------------------------------

def start_chained(spark: SparkSession, lex: Lexicon, source: str, reports_path: str,
                  report_topic_path: str, windows_path: str, checkpoint_root: str, work_dir: str,
                  trigger: Trigger = Trigger(), max_files_per_trigger: int | None = 1) -> list[StreamingQuery]:
    """Raw topic -> reports (table and topic) -> hourly window table, all checkpointed."""
    first = start_extraction(spark, lex, source, reports_path, report_topic_path,
                             f"{checkpoint_root}/job1", trigger, max_files_per_trigger)
    stored = report_file_stream(spark, reports_path)
    second = start_window_aggregation(spark, stored, windows_path, f"{checkpoint_root}/job2/windows",
                                      work_dir, trigger)
    return [*first, second]


def start_window_updates(spark: SparkSession, source: str, windows_path: str, checkpoint: str,
                         work_dir: str, trigger: Trigger = Trigger(),
                         max_files_per_trigger: int | None = 1) -> StreamingQuery:
    """Stored reports as a stream -> window table, no watermark (nothing is dropped)."""
    stream = report_file_stream(spark, source, max_files_per_trigger)
    return start_window_aggregation(spark, stream, windows_path, checkpoint, work_dir, trigger,
                                    delay=None)


def read_window_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*rollups.WINDOW_TABLE_COLUMNS)
