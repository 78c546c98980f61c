"""Streaming sources: the message bus or a folder of record files standing in for it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypulse.schemas import CHAT_MESSAGES, RAW_RECORDS, REPORTS


def record_file_stream(spark: SparkSession, folder: str, topic: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Records (key, value, topic, partition, offset, time) from Parquet files as they land.

    Files are taken oldest first; ``max_files_per_trigger`` bounds a
    micro-batch so that arrival order is kept across batches.
    """
    reader = spark.readStream.schema(RAW_RECORDS).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.load(folder)
    return df.where(F.col("topic") == F.lit(topic)) if topic else df


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                 starting_offsets: str = "latest", extra_options: dict[str, str] | None = None) -> DataFrame:
    """The same record columns read from a Kafka topic (needs the Kafka connector on the classpath).

    A first run starts from the newest offsets; later runs resume from the
    query's checkpoint, which takes precedence over ``startingOffsets``.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    for key, value in (extra_options or {}).items():
        reader = reader.option(key, value)
    return reader.load().select(
        "key", "value", "topic", F.col("partition").alias("topic_partition"),
        F.col("offset").alias("record_offset"), F.col("timestamp").alias("record_time"))


def report_file_stream(spark: SparkSession, folder: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Stored reports read as a stream, in the order their files were written."""
    reader = spark.readStream.schema(REPORTS).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def chat_file_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Fetched chat rows read as a stream, as their files land."""
    return spark.readStream.schema(CHAT_MESSAGES).parquet(folder)
