"""How long checkpoints stay closed or blocked, from the spells of their status history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waypulse.functions.time import instant
from waypulse.operators.timeline import earlier_slices, later_slices, side_states, slice_of, status_history

CURRENT_HOURS = 120


def city_closures(reports: DataFrame, cities: DataFrame, start, end) -> DataFrame:
    """Periods in which the number of a city's closed checkpoints stays the same and above zero.

    A checkpoint counts for every city that lists it. Each closed spell adds one
    when it starts and takes one away when it ends; moments at which both cancel
    out do not divide a period. The running number is kept per time slice, so a
    city with many closures uses many tasks.
    """
    keys = ["city", "side"]
    listed = cities.select("city", "checkpoint").distinct()
    sizes = listed.groupBy("city").agg(F.count(F.lit(1)).alias("checkpoints"))
    closed = status_history(reports, start, end).where("state = 'closed'").join(listed, "checkpoint")
    edges = F.array(F.struct(F.col("started_at").alias("time"), F.lit(1).alias("step")),
                    F.struct(F.col("ended_at").alias("time"), F.lit(-1).alias("step")))
    moments = (closed.select(*keys, F.inline(edges)).groupBy(*keys, "time").agg(F.sum("step").alias("step"))
               .where("step != 0").withColumn("slice", slice_of(F.col("time"))))

    slices = moments.groupBy(*keys, "slice").agg(F.sum("step").alias("step"), F.min("time").alias("first"))
    slices = slices.select(*keys, "slice", F.coalesce(F.sum("step").over(earlier_slices(*keys)), F.lit(0)).alias("before"),
                           F.first("first").over(later_slices(*keys)).alias("first_after"))
    inside = Window.partitionBy(*keys, "slice").orderBy("time")
    return (moments.withColumn("inside", F.sum("step").over(inside)).withColumn("next", F.lead("time").over(inside))
            .join(slices, [*keys, "slice"]).join(sizes, "city")
            .select(*keys, F.col("time").alias("started_at"), F.coalesce("next", "first_after").alias("ended_at"),
                    (F.col("before") + F.col("inside")).alias("closed"), "checkpoints")
            .where("closed > 0"))


def blocked_or_open(status: Column) -> Column:
    """open (also for manned) or blocked (traffic, closed); null for any other status."""
    return F.when(status.isin("open", "manned"), "open").when(status.isin("traffic", "closed"), "blocked")


def medians(values: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Exact median and number of the seconds in ``value`` per key.

    The values are counted per minute first, which tells where the middle lies;
    only the minutes that hold a middle value are then sorted.
    """
    sliced = values.withColumn("slice", F.floor(F.col(value) / 60))
    slices = sliced.groupBy(*keys, "slice").agg(F.count(F.lit(1)).alias("n"))
    slices = slices.select(*keys, "slice", "n", F.coalesce(F.sum("n").over(earlier_slices(*keys)), F.lit(0)).alias("before"),
                           F.sum("n").over(Window.partitionBy(*keys)).alias("total"))
    low, high = F.floor((F.col("total") + 1) / 2), F.floor(F.col("total") / 2) + 1
    middle = slices.where((low.between(F.col("before") + 1, F.col("before") + F.col("n")))
                          | (high.between(F.col("before") + 1, F.col("before") + F.col("n"))))
    place = F.col("before") + F.row_number().over(Window.partitionBy(*keys, "slice").orderBy(value))
    return (sliced.join(middle, [*keys, "slice"]).withColumn("place", place).where((F.col("place") == low) | (F.col("place") == high))
            .groupBy(*keys).agg(F.avg(value).alias("median"), F.first("total").alias("n")))


def estimate_reopening(reports: DataFrame, as_of, hours: int = CURRENT_HOURS) -> DataFrame:
    """For each checkpoint side that is blocked at ``as_of``: how much longer such blockages usually lasted there.

    Only sides with a report in the last ``hours`` count. The estimate is the
    median length of the ended blockages that outlasted the present one so far,
    less the time already passed; it is null if there was none.
    """
    keys = ["checkpoint", "side"]
    blocked = status_history(reports, None, as_of, blocked_or_open).where("state = 'blocked'")
    # every report was sent before as_of, so only the spell that still lasts ends then
    lasting = F.col("ended_at") == instant(as_of)
    recent = reports.where((F.col("sent_time") >= instant(as_of) - F.expr(f"INTERVAL {hours} HOURS")) & (F.col("sent_time") < instant(as_of)))
    current = (blocked.where(lasting).join(side_states(recent, blocked_or_open), keys, "left_semi")
               .select(*keys, F.col("started_at").alias("blocked_since"), F.col("duration_seconds").alias("elapsed_seconds")))
    longer = (blocked.where(~lasting).join(current, keys).where("duration_seconds > elapsed_seconds")
              .select(*keys, "duration_seconds"))
    return (current.join(medians(longer, keys, "duration_seconds"), keys, "left")
            .select(*keys, "blocked_since", "elapsed_seconds", F.coalesce("n", F.lit(0)).cast("long").alias("comparable"),
                    (F.col("median") - F.col("elapsed_seconds")).alias("remaining_seconds")))
