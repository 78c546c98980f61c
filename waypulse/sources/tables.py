"""Readers for the stored tables.

Every table lives as ``<base_dir>/<name>.parquet``. Timestamp columns are
normalised to ``TIMESTAMP`` (an instant) so that watermarks and UTC hour
logic behave the same whichever writer produced the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLE_NAMES = (
    "chat_messages", "group_admins", "archived_messages", "raw_records", "reports",
    "checkpoint_windows", "prediction_requests", "checkpoint_aliases",
    "city_checkpoints", "keywords",
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def as_instants(df: DataFrame) -> DataFrame:
    """Cast any ``TIMESTAMP_NTZ`` column to ``TIMESTAMP``."""
    ntz = [f.name for f in df.schema.fields if isinstance(f.dataType, T.TimestampNTZType)]
    if not ntz:
        return df
    return df.select(*[F.col(c).cast("timestamp").alias(c) if c in ntz else F.col(c)
                       for c in df.columns])


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table by name."""
    return as_instants(spark.read.parquet(table_path(base_dir, name)))


class Tables:
    """Lazy accessors for the tables below one folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_NAMES:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)
