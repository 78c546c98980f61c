"""Latest-state queries over stored reports."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waypulse.functions.time import age_parts, instant
from waypulse.operators.rollups import distinct_reports, is_enter, is_exit, newest_order_key

LOOKBACK_HOURS = 120


def _as_datetime(value) -> datetime:
    if isinstance(value, datetime):
        return value
    return datetime.fromisoformat(str(value).replace("Z", "+00:00"))


def lookback(df: DataFrame, as_of, duration: timedelta = timedelta(hours=LOOKBACK_HOURS),
             time_col: str = "sent_time") -> DataFrame:
    """Rows with time in ``[as_of - duration, as_of)``; pushed to the scan."""
    end = _as_datetime(as_of)
    return df.where((F.col(time_col) >= instant(end - duration)) & (F.col(time_col) < instant(end)))


def _side_latest(cond: Column, prefix: str) -> list[Column]:
    """Status and time of the newest report satisfying ``cond``.

    The ordering key is nulled for rows off the side, so ``max_by`` skips
    them; ``max_by`` is a partial aggregate, so a hot checkpoint is reduced
    on the map side before the shuffle.
    """
    key = F.when(cond, newest_order_key())
    return [F.max_by(F.col("status"), key).alias(f"{prefix}_status"),
            F.max_by(F.col("sent_time"), key).alias(f"{prefix}_time")]


def latest_by_direction(reports: DataFrame, keys=("checkpoint",)) -> DataFrame:
    """Per key: newest enter-side and exit-side status and time (status as stored)."""
    needed = ("sent_time", "group_name", "message_id", "pos", "status", "direction", *keys)
    return (distinct_reports(reports, *dict.fromkeys(needed)).groupBy(*keys).agg(
        *_side_latest(is_enter(F.col("direction")), "enter"),
        *_side_latest(is_exit(F.col("direction")), "exit"))
        .select(*keys, "enter_status", "enter_time", "exit_status", "exit_time"))


def current_status(reports: DataFrame, as_of, hours: int = LOOKBACK_HOURS) -> DataFrame:
    """Per (city, checkpoint): newest side states within the trailing lookback."""
    recent = lookback(reports, as_of, timedelta(hours=hours)).where(F.col("city").isNotNull())
    return latest_by_direction(recent, keys=("city", "checkpoint"))


def latest_report(reports: DataFrame, as_of, hours: int = LOOKBACK_HOURS) -> DataFrame:
    """Per (city, checkpoint): the newest report and the newest-first history.

    The history holds every report of the lookback, so its length is
    bounded by the checkpoint's report rate times the lookback period.
    """
    recent = distinct_reports(
        lookback(reports, as_of, timedelta(hours=hours)).where(F.col("city").isNotNull()),
        "sent_time", "group_name", "message_id", "pos", "status", "direction", "city", "checkpoint")
    entry = F.struct(F.col("sent_time"), F.col("group_name"), F.col("message_id"), F.col("pos"),
                     F.col("status"), F.col("direction"))
    grouped = recent.groupBy("city", "checkpoint").agg(
        F.max(entry).alias("last"),
        F.sort_array(F.collect_list(entry), asc=False).alias("_hist"))
    return grouped.select(
        "city", "checkpoint",
        F.col("last.status").alias("last_status"),
        F.col("last.direction").alias("last_direction"),
        F.col("last.sent_time").alias("update_time"),
        F.transform("_hist", lambda h: F.struct(
            h.getField("status").alias("status"), h.getField("direction").alias("direction"),
            h.getField("sent_time").alias("sent_time"))).alias("history"))


def rank_by_recency(status: DataFrame) -> DataFrame:
    """Rank a city's rows by enter time, then exit time (newest first, nulls last)."""
    w = Window.partitionBy("city").orderBy(
        F.col("enter_time").desc_nulls_last(), F.col("exit_time").desc_nulls_last(),
        F.col("checkpoint").asc())
    return status.withColumn("rank", F.row_number().over(w).cast("int"))


def report_age(status: DataFrame, as_of) -> DataFrame:
    """Long form: floored age per (city, checkpoint, side) with a non-null time."""
    ts = instant(as_of)
    sides = F.array(
        F.struct(F.lit("enter").alias("side"), F.col("enter_time").alias("t")),
        F.struct(F.lit("exit").alias("side"), F.col("exit_time").alias("t")))
    long = status.select("city", "checkpoint", F.inline(sides)).where(F.col("t").isNotNull())
    value, unit = age_parts(ts, F.col("t"))
    return long.select("city", "checkpoint", "side", value.alias("age_value"), unit.alias("age_unit"))


def status_board(reports: DataFrame, as_of, hours: int = LOOKBACK_HOURS) -> DataFrame:
    """The current-status page: latest side states, their ages, ranked by recency."""
    ranked = rank_by_recency(current_status(reports, as_of, hours))
    ts = instant(as_of)
    ev, eu = age_parts(ts, F.col("enter_time"))
    xv, xu = age_parts(ts, F.col("exit_time"))
    return ranked.select(
        "city", "checkpoint", "rank", "enter_status", "enter_time",
        ev.alias("enter_age_value"), eu.alias("enter_age_unit"),
        "exit_status", "exit_time", xv.alias("exit_age_value"), xu.alias("exit_age_unit"))
