"""Bringing the stored reports up to date after a change of the dictionary.

The reports table is kept as numbered snapshots. An update writes the next one
whole and never touches the one it reads, so readers and a stopped update always
find a complete table: the newest snapshot that was finished.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypulse.functions.time import parse_iso_instant
from waypulse.lexicon import Lexicon
from waypulse.operators.extract import REPORT_COLUMNS, extract_reports

REPORT_FACTS = [c for c in REPORT_COLUMNS if c not in ("report_id", "checkpoint", "city")]


def archived_message_table(archive: DataFrame) -> DataFrame:
    """One row per archived message: of several documents, the one with the greatest id.

    Documents without an admin flag or with an unreadable time are left out first.
    """
    fields = ["sent_time", "text", "is_admin", "is_reply"]
    usable = archive.withColumn("sent_time", parse_iso_instant(F.col("sent_time"))).where("sent_time IS NOT NULL AND is_admin IS NOT NULL")
    return (usable.groupBy("group_name", "message_id").agg(F.max_by(F.struct(*fields), "doc_id").alias("m"))
            .select("group_name", "message_id", "m.*"))


def finished_snapshots(spark: SparkSession, table: str) -> list[int]:
    """Numbers of the snapshots that were written to their end, ascending."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table}/snapshot-*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(int(f.getPath().getParent().getName().removeprefix("snapshot-")) for f in found or [])


def write_snapshot(reports: DataFrame, table: str) -> None:
    """Store ``reports`` as the newest state of the table."""
    number = max(finished_snapshots(reports.sparkSession, table), default=0) + 1
    reports.select(*REPORT_COLUMNS).write.mode("overwrite").parquet(f"{table}/snapshot-{number}")


def read_reports(spark: SparkSession, table: str) -> DataFrame:
    """The newest state of the table."""
    return spark.read.parquet(f"{table}/snapshot-{finished_snapshots(spark, table)[-1]}")


def compare_reports(stored: DataFrame, found: DataFrame) -> DataFrame:
    """Every report of either table with its checkpoint in both, and whether the stored row is out of date."""
    old = stored.select("report_id", F.struct(*REPORT_COLUMNS).alias("old"))
    new = found.select("report_id", F.struct(*REPORT_COLUMNS).alias("new"))
    facts = [F.coalesce(F.col(f"new.{c}"), F.col(f"old.{c}")).alias(c) for c in REPORT_FACTS]
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(F.col("old.checkpoint") != F.col("new.checkpoint"), "changed").otherwise("same"))
    return old.join(new, "report_id", "full").select(
        "report_id", *facts, "new.checkpoint", "new.city", F.col("old.checkpoint").alias("old_checkpoint"), change.alias("change"),
        (~F.col("old").eqNullSafe(F.col("new"))).alias("outdated"))


def reprocess_archive(messages: DataFrame, lex: Lexicon, table: str, changes_path: str) -> DataFrame:
    """Extract all reports again, bring the stored table up to them and return what changed.

    The comparison is written to ``changes_path`` first and the next snapshot is
    made from it. If no stored row is out of date, the table stays as it is.
    """
    spark = messages.sparkSession
    compare_reports(read_reports(spark, table), extract_reports(messages, lex)).write.parquet(changes_path)
    changes = spark.read.parquet(changes_path)
    if not changes.where("outdated").isEmpty():
        write_snapshot(changes.where("change != 'removed'"), table)
    return changes.select("report_id", "group_name", "message_id", "pos", "sent_time", "is_admin", "checkpoint", "city",
                          "status", "direction", "old_checkpoint", "change")
