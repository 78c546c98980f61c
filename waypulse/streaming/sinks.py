"""Publishing records to Kafka (needs the Kafka connector on the classpath).

Records are the (record_key, value) rows built by ``sources.records``
(``encode_messages``, ``encode_reports``). Without the connector use the file
stand-ins in ``plans.jobs.publish`` and the streaming file sinks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def _kafka_columns(records_df: DataFrame) -> DataFrame:
    return records_df.selectExpr("CAST(record_key AS STRING) AS key", "CAST(value AS STRING) AS value")


def publish_batch_to_kafka(records_df: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Write a batch of records to a Kafka topic."""
    (_kafka_columns(records_df).write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save())


def publish_stream_to_kafka(records_stream: DataFrame, bootstrap_servers: str, topic: str,
                            checkpoint: str, processing_time: str = "2 seconds") -> StreamingQuery:
    """Append a stream of records to a Kafka topic on a timed trigger."""
    return (_kafka_columns(records_stream).writeStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic)
            .option("checkpointLocation", checkpoint).outputMode("append")
            .trigger(processingTime=processing_time).start())
