"""Ordered computations along each checkpoint's timeline, split by time.

A busy checkpoint has too many reports to sort in one task. Its timeline is
therefore cut into slices of fixed length: window functions run inside a slice,
and what a slice needs from the ones before it (the last state, the rows so far)
comes from a small table with one row per checkpoint and slice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waypulse.functions.text import contains_any
from waypulse.functions.time import instant
from waypulse.lexicon import Lexicon
from waypulse.operators.extract import checkpoint_expr
from waypulse.operators.rollups import is_enter, is_exit

SLICE_MINUTES = 60
ANSWER_HOURS = 120
#: What makes one report newer than another.
REPORT_ORDER = ["sent_time", "group_name", "message_id", "pos", "report_id"]


def slice_of(time: Column, minutes: int = SLICE_MINUTES) -> Column:
    """Number of the time slice that holds ``time``."""
    return F.floor(F.unix_micros(time) / F.lit(minutes * 60_000_000))


def earlier_slices(*keys: str):
    """All slices of the same keys before the current one."""
    return Window.partitionBy(*keys).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)


def later_slices(*keys: str):
    """All slices of the same keys after the current one."""
    return Window.partitionBy(*keys).orderBy("slice").rowsBetween(1, Window.unboundedFollowing)


def state_of(status: Column) -> Column:
    """open (also for manned), traffic or closed; null for any other status."""
    return F.when(status.isin("open", "manned"), "open").when(status.isin("traffic", "closed"), status)


# ---- answers to questions ---------------------------------------------------

def find_questions(sentences: DataFrame, lex: Lexicon) -> DataFrame:
    """Sentences outside replies that hold any question marker and name a checkpoint."""
    markers = [*lex.pipeline_questions, *lex.feed_questions]
    asked = sentences.where(~F.col("is_reply") & contains_any(F.col("sentence"), markers))
    return (asked.select("group_name", "message_id", "pos", F.col("sent_time").alias("asked_at"), checkpoint_expr(lex).alias("checkpoint"))
            .where(F.col("checkpoint").isNotNull()))


def answer_questions(questions: DataFrame, reports: DataFrame, hours: int = ANSWER_HOURS) -> DataFrame:
    """Each question with the newest enter-side and exit-side report sent before it.

    Only reports of the last ``hours`` count. A report sent at the very time of
    the question does not; a side without a report gives nulls. Copies of a
    report change nothing.
    """
    keys = ["group_name", "message_id", "pos"]
    known = F.struct("status", F.col("sent_time").alias("time"))
    said = reports.select(
        "checkpoint", F.col("sent_time").alias("time"), F.lit(1).alias("kind"), F.struct(*REPORT_ORDER).alias("rank"),
        F.when(is_enter(F.col("direction")), known).alias("enter"), F.when(is_exit(F.col("direction")), known).alias("exit"),
        F.lit(None).alias("question"))
    asked = questions.select("checkpoint", F.col("asked_at").alias("time"), F.lit(0).alias("kind"), F.lit(None).alias("rank"),
                             F.lit(None).alias("enter"), F.lit(None).alias("exit"), F.struct(*keys).alias("question"))
    events = said.union(asked).withColumn("slice", slice_of(F.col("time")))

    latest = events.groupBy("checkpoint", "slice").agg(*[
        F.max_by(side, F.when(F.col(side).isNotNull(), F.col("rank"))).alias(side) for side in ("enter", "exit")])
    before = latest.select("checkpoint", "slice", *[
        F.last(side, ignorenulls=True).over(earlier_slices("checkpoint")).alias(f"{side}_before") for side in ("enter", "exit")])
    # questions come first among events of the same time
    inside = Window.partitionBy("checkpoint", "slice").orderBy("time", "kind", "rank").rowsBetween(Window.unboundedPreceding, 0)
    answered = events.select("checkpoint", "slice", "question", "time", *[
        F.last(side, ignorenulls=True).over(inside).alias(side) for side in ("enter", "exit")]).where("question IS NOT NULL")

    oldest = F.col("time") - F.expr(f"INTERVAL {hours} HOURS")
    found = answered.join(before, ["checkpoint", "slice"])
    for side in ("enter", "exit"):
        newest = F.coalesce(side, f"{side}_before")
        found = found.withColumn(side, F.when(newest.getField("time") >= oldest, newest))
    return found.select("question.*", F.col("time").alias("asked_at"), "checkpoint",
                        F.col("enter.status").alias("enter_status"), F.col("enter.time").alias("enter_time"),
                        F.col("exit.status").alias("exit_status"), F.col("exit.time").alias("exit_time"))


# ---- status history ---------------------------------------------------------

def side_states(reports: DataFrame, state: Callable[[Column], Column] = state_of, others: Sequence[str] = ()) -> DataFrame:
    """Each report once per side that it speaks of, with its state; ``others`` are further columns to keep.

    Copies of a report count once; reports of another status or direction are left out.
    """
    sides = F.array(F.struct(F.lit("enter").alias("side"), is_enter(F.col("direction")).alias("on")),
                    F.struct(F.lit("exit").alias("side"), is_exit(F.col("direction")).alias("on")))
    kept = [*REPORT_ORDER, "checkpoint", *others]
    return (reports.select(*dict.fromkeys([*kept, "status", "direction"])).distinct()
            .select(*kept, state(F.col("status")).alias("state"), F.inline(sides))
            .where("on AND state IS NOT NULL").drop("on").withColumn("slice", slice_of(F.col("sent_time"))))


def status_history(reports: DataFrame, start, end, state: Callable[[Column], Column] = state_of) -> DataFrame:
    """Spells of equal state per checkpoint and side in ``[start, end)``, numbered from 1.

    A spell lasts until the next one starts, the last one until ``end``. Without
    a ``start`` all reports before ``end`` count. Copies of a report count once;
    reports of another status or direction are ignored.
    """
    keys = ["checkpoint", "side"]
    period = F.col("sent_time") < instant(end)
    if start is not None:
        period &= F.col("sent_time") >= instant(start)
    rows = side_states(reports.where(period), state)

    slices = rows.groupBy(*keys, "slice").agg(F.count(F.lit(1)).alias("n"), F.max_by("state", F.struct(*REPORT_ORDER)).alias("last"))
    slices = slices.select(*keys, "slice", F.last("last").over(earlier_slices(*keys)).alias("state_before"),
                           F.coalesce(F.sum("n").over(earlier_slices(*keys)), F.lit(0)).alias("rows_before"),
                           F.sum("n").over(Window.partitionBy(*keys)).alias("total"))
    inside = Window.partitionBy(*keys, "slice").orderBy(*REPORT_ORDER)
    numbered = (rows.withColumn("place", F.row_number().over(inside)).withColumn("previous", F.lag("state").over(inside))
                .join(slices, [*keys, "slice"]))
    starts = (numbered.where(~F.coalesce("previous", "state_before").eqNullSafe(F.col("state")))
              .select(*keys, "slice", "state", "total", F.col("sent_time").alias("started_at"),
                      (F.col("rows_before") + F.col("place")).alias("number")))

    firsts = starts.groupBy(*keys, "slice").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("number", "started_at")).alias("first"))
    firsts = firsts.select(*keys, "slice", F.coalesce(F.sum("n").over(earlier_slices(*keys)), F.lit(0)).alias("spells_before"),
                           F.first("first").over(later_slices(*keys)).alias("first_after"))
    inside = Window.partitionBy(*keys, "slice").orderBy("number")
    spells = (starts.withColumn("place", F.row_number().over(inside))
              .withColumn("next", F.lead(F.struct("number", "started_at")).over(inside))
              .join(firsts, [*keys, "slice"]).withColumn("next", F.coalesce("next", "first_after")))
    ended_at = F.coalesce(F.col("next.started_at"), instant(end))
    return spells.select(
        *keys, (F.col("spells_before") + F.col("place")).cast("int").alias("seq"), "state", "started_at", ended_at.alias("ended_at"),
        ((F.unix_micros(ended_at) - F.unix_micros("started_at")) / 1e6).alias("duration_seconds"),
        (F.coalesce(F.col("next.number"), F.col("total") + 1) - F.col("number")).alias("reports"))
