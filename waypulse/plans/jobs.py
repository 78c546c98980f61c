"""Batch jobs that write tables and topic stand-ins.

Writers never overwrite a path that the same job reads: merges are staged
under a fresh folder first and only then replace the touched partitions of
the target with dynamic partition overwrite. Every job is idempotent under a
replay of the same batch.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waypulse.functions.time import instant, utc_date, utc_format, utc_hour
from waypulse.lexicon import Lexicon
from waypulse.operators import analysis, extract, ingest, rollups
from waypulse.sources import records

def _as_datetime(value) -> datetime:
    if isinstance(value, datetime):
        return value
    return datetime.fromisoformat(str(value).replace("Z", "+00:00"))


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def delete_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a staging folder this job created in the same run."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def overwrite_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))


# ---- topic stand-ins -------------------------------------------------------

def publish(records_df: DataFrame, topic_path: str, topic: str) -> None:
    """Append (record_key, value) rows to a file sink standing in for a topic."""
    (records_df.select(F.col("record_key"), F.col("value"), F.lit(topic).alias("topic"),
                       F.current_timestamp().alias("published_at"))
     .write.mode("append").parquet(topic_path))


# ---- message table, archive ------------------------------------------------

def write_messages(messages: DataFrame, path: str, records_path: str | None = None) -> None:
    """Write the message table; optionally publish each message keyed by its group."""
    messages.write.mode("overwrite").parquet(path)
    if records_path:
        stored = messages.sparkSession.read.parquet(path)
        publish(records.encode_messages(stored), records_path, records.MESSAGE_TOPIC)


def archive_batch(messages: DataFrame, archive_path: str, batch_id: int | str) -> bool:
    """Append one batch of messages to the date-partitioned archive, exactly once.

    The batch id is committed in a marker folder after the data, and rows
    whose key is already archived are skipped, so a replayed or half-replayed
    batch adds nothing. Returns False when the batch was already committed.
    """
    spark = messages.sparkSession
    marker = f"{archive_path.rstrip('/')}/_committed_batches/batch={batch_id}"
    if path_exists(spark, marker):
        return False
    rows, staged = messages.withColumn("sent_date", utc_date(F.col("sent_time"))), None
    if path_exists(spark, archive_path):
        # the batch is stored first, so that it is computed only once
        staged, schema = f"{archive_path.rstrip('/')}/_staging/{uuid.uuid4().hex}", rows.schema
        rows.write.mode("overwrite").parquet(staged)
        rows = spark.read.schema(schema).parquet(staged)
        dates = [r[0] for r in rows.select("sent_date").distinct().collect()]
        existing = (spark.read.schema(rows.schema).parquet(archive_path)
                    .where(F.col("sent_date").isin(dates))
                    .select("group_name", "message_id"))
        rows = rows.join(existing, ["group_name", "message_id"], "left_anti")
    rows.write.mode("append").partitionBy("sent_date").parquet(archive_path)
    spark.createDataFrame([(str(batch_id),)], "batch string").write.mode("overwrite").parquet(marker)
    if staged:
        delete_own_folder(spark, staged)
    return True


# ---- window table ----------------------------------------------------------

def window_date(window_id: Column) -> Column:
    """The date that a window id starts with; 1970-01-01 for ids of another form."""
    return F.coalesce(F.substring(window_id, 1, 10).try_cast("date"), F.lit("1970-01-01").cast("date"))


def upsert_window_batch(batch: DataFrame, target_path: str, work_dir: str) -> None:
    """Merge a batch of window emissions into the window table by ``window_id``.

    Only the dates that the batch touches are read, merged (the newest version
    per window id wins; values replace, never add), staged under ``work_dir`` and
    then swapped in with dynamic partition overwrite. The date is the one that
    the window id names, so all versions of a window meet in one partition, even
    if they disagree on the start time.
    """
    spark = batch.sparkSession
    batch = batch.select(*analysis.WINDOW_VALUE_COLUMNS)
    merged_input = batch
    if path_exists(spark, target_path):
        dates = [r[0] for r in batch.select(window_date(F.col("window_id"))).distinct().collect()]
        current = (spark.read.parquet(target_path).where(F.col("start_date").isin(dates))
                   .select(*analysis.WINDOW_VALUE_COLUMNS))
        merged_input = current.unionByName(batch)
    merged = analysis.current_windows(merged_input).withColumn("start_date", window_date(F.col("window_id")))
    staged = f"{work_dir.rstrip('/')}/upsert-{uuid.uuid4().hex}"
    merged.write.mode("overwrite").parquet(staged)
    overwrite_partitions(spark.read.parquet(staged), target_path, "start_date")
    delete_own_folder(spark, staged)


def upsert_in_batches(windows: DataFrame, target_path: str, work_dir: str, batch_col: str = "emitted_at",
                      batch_minutes: int = 24 * 60) -> int:
    """Apply a window emission log as update batches in emission order."""
    keyed = windows.withColumn("_batch", utc_hour(F.col(batch_col)))
    step = F.floor(F.unix_seconds(F.col("_batch")) / (batch_minutes * 60))
    keyed = keyed.withColumn("_batch", step)
    ids = [r[0] for r in keyed.select("_batch").distinct().orderBy("_batch").collect()]
    for b in ids:
        upsert_window_batch(keyed.where(F.col("_batch") == b).drop("_batch"), target_path, work_dir)
    return len(ids)


def rebuild_checkpoint_windows(reports: DataFrame, target_path: str) -> None:
    """Recompute hourly windows from all reports and replace the touched date partitions."""
    table = rollups.checkpoint_windows(reports).withColumn(
        "emitted_at", F.current_timestamp()).withColumn("start_date", utc_date(F.col("start_time")))
    overwrite_partitions(table, target_path, "start_date")


# ---- extraction ------------------------------------------------------------

def run_extraction(messages: DataFrame, lex: Lexicon, reports_path: str,
                   report_topic_path: str | None = None) -> None:
    """Extract reports, write the reports table and publish them to the report topic."""
    reports = extract.extract_reports(messages, lex)
    reports.write.mode("overwrite").parquet(reports_path)
    if report_topic_path:
        stored = messages.sparkSession.read.parquet(reports_path)
        publish(records.encode_reports(stored), report_topic_path, records.REPORT_TOPIC)


# ---- backfill --------------------------------------------------------------

def backfill_batches(messages: DataFrame, groups, as_of, days: int = 7) -> DataFrame:
    """Counted-group messages of ``[as_of - days, as_of)`` with hour, key and release flag."""
    end = _as_datetime(as_of)
    start = end - timedelta(days=days)
    window = messages.where((F.col("sent_time") >= instant(start)) & (F.col("sent_time") < instant(end)))
    counted = window.where(F.col("group_name").isin(list(groups)))
    gate = ingest.completed_hours(counted, groups).select("hour", "is_complete")
    with_hour = counted.withColumn("hour", utc_hour(F.col("sent_time")))
    return (with_hour.join(gate, "hour", "left")
            .select(*ingest.KEY, "sent_time", "text", "is_admin", "is_reply", "hour",
                    utc_format(F.col("hour"), "yyyy-MM-dd HH:00:00'+00:00'").alias("record_key"),
                    F.coalesce(F.col("is_complete"), F.lit(False)).alias("is_complete")))


def publish_backfill(batches: DataFrame, topic_path: str) -> None:
    """Publish complete hours first, then the final flush of incomplete ones."""
    for complete in (True, False):
        part = batches.where(F.col("is_complete") == complete)
        publish(records.encode_messages(part).drop("record_key")
                .join(part.select(*ingest.KEY, "record_key"), ingest.KEY),
                topic_path, records.MESSAGE_TOPIC)


# ---- scheduled poll ---------------------------------------------------------

def run_poll(polled: DataFrame, archive_path: str, topic_path: str, batch_id) -> bool:
    """Archive the polled messages (exactly once per batch id) and publish them (at least once).

    The batch is stored under its id first and marked as done after both steps.
    A poll that stopped in between is finished from the stored batch, as by then
    its messages may no longer count as new. Returns False when the batch was done before.
    """
    spark, root = polled.sparkSession, archive_path.rstrip("/")
    done, stored = f"{root}/_finished_polls/batch={batch_id}", f"{root}/_polls/batch={batch_id}"
    if path_exists(spark, done):
        return False
    if not path_exists(spark, f"{stored}/_SUCCESS"):
        polled.write.mode("overwrite").parquet(stored)
    batch = spark.read.schema(polled.schema).parquet(stored)
    archive_batch(batch, archive_path, batch_id)
    publish(records.encode_messages(batch), topic_path, records.MESSAGE_TOPIC)
    spark.createDataFrame([(str(batch_id),)], "batch string").write.parquet(done)
    return True
