"""Overview widgets: report totals, per-dimension counts and hourly volume.

All of them come from one pass over the reports of a range: a distinct on
``report_id`` (partial aggregation collapses replayed copies map-side),
then small aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waypulse.functions.time import instant, utc_format, utc_hour
from waypulse.lexicon import Lexicon
from waypulse.operators.rollups import distinct_reports, member_count_aggs, unpivot_members


MEMBER_INPUT = ("sent_time", "is_admin", "checkpoint", "city", "status", "direction", "group_name")


def range_reports(reports: DataFrame, start, end, columns=MEMBER_INPUT) -> DataFrame:
    """Distinct reports with ``sent_time`` in ``[start, end)``, keeping ``columns``."""
    return distinct_reports(reports.where(
        (F.col("sent_time") >= instant(start)) & (F.col("sent_time") < instant(end))), *columns)


def report_totals(reports: DataFrame, start, end) -> DataFrame:
    """One row: all, admin and non-admin reports (zeros for an empty range)."""
    agg = range_reports(reports, start, end, ("sent_time", "is_admin")).agg(
        F.count(F.lit(1)).alias("total_reports"),
        F.count_if(F.col("is_admin")).alias("admin_reports"))
    return agg.select(
        F.col("total_reports").cast("bigint"), F.col("admin_reports").cast("bigint"),
        (F.col("total_reports") - F.col("admin_reports")).cast("bigint").alias("non_admin_reports"))


def _label(dimension, value):
    return F.when(dimension == "direction", value).otherwise(F.regexp_replace(value, "_", " "))


def dimension_totals(reports: DataFrame, lex: Lexicon, start, end) -> DataFrame:
    """Counts by declared city, checkpoint, status, direction and group; zeros kept.

    One global aggregate of conditional counts, unpivoted; an empty range
    yields no rows.
    """
    aggs, layout = member_count_aggs(lex)
    member_layout = [entry for entry in layout if entry[0] != "total"]
    wide = range_reports(reports, start, end).agg(*aggs).where(F.col("c_all") > 0)
    long = unpivot_members(wide, [], member_layout)
    return long.select("dimension", "value", _label(F.col("dimension"), F.col("value")).alias("label"), "n")


def hourly_volume(reports: DataFrame, start, end) -> DataFrame:
    """Reports per non-empty UTC hour of the range."""
    return (range_reports(reports, start, end, ("sent_time",))
            .groupBy(utc_hour(F.col("sent_time")).alias("time"))
            .agg(F.count(F.lit(1)).alias("total_reports")))


def overview(reports: DataFrame, lex: Lexicon, start, end) -> DataFrame:
    """All overview widgets as long (dimension, value, label, n) rows."""
    rng = range_reports(reports, start, end)
    aggs, layout = member_count_aggs(lex)
    wide = rng.agg(*aggs)
    totals = wide.select(F.inline(F.array(
        F.struct(F.lit("total").alias("dimension"), F.lit("all").alias("value"),
                 F.col("c_all").cast("bigint").alias("n")),
        F.struct(F.lit("total").alias("dimension"), F.lit("admin").alias("value"),
                 F.col("c_admin").cast("bigint").alias("n")),
        F.struct(F.lit("total").alias("dimension"), F.lit("non_admin").alias("value"),
                 (F.col("c_all") - F.col("c_admin")).cast("bigint").alias("n")))))
    members = unpivot_members(wide.where(F.col("c_all") > 0), [],
                              [e for e in layout if e[0] != "total"])
    hours = (rng.groupBy(utc_hour(F.col("sent_time")).alias("hour"))
             .agg(F.count(F.lit(1)).alias("n"))
             .select(F.lit("hour").alias("dimension"),
                     utc_format(F.col("hour"), "yyyy-MM-dd'T'HH:00:00'Z'").alias("value"),
                     F.col("n").cast("bigint").alias("n")))
    return (totals.unionByName(members).unionByName(hours)
            .select("dimension", "value", _label(F.col("dimension"), F.col("value")).alias("label"), "n"))


def top_checkpoints(dimension_counts: DataFrame, search: str = "", k: int = 25) -> DataFrame:
    """Top ``k`` checkpoints by count after a case-insensitive name search.

    The input holds one row per declared checkpoint, so the global ordering
    runs over a lexicon-sized set (TakeOrderedAndProject keeps ``k`` per task).
    """
    rows = dimension_counts.where(F.col("dimension") == "checkpoint").where(
        F.lower(F.col("value")).contains(search.lower()))
    w = Window.orderBy(F.col("n").desc(), F.col("value").asc())
    top = rows.orderBy(F.col("n").desc(), F.col("value").asc()).limit(k)
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      F.col("value").alias("checkpoint"), F.col("n"))
