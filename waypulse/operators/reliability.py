"""How often the reports of a source are confirmed by the next report from another group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waypulse.operators.rollups import is_enter
from waypulse.operators.timeline import REPORT_ORDER, SLICE_MINUTES, side_states


def rate_sources(reports: DataFrame) -> DataFrame:
    """Reports, checks and confirmations of each group's admins and members.

    A report is checked on a side by the first report of a different group on
    the same checkpoint and side that was sent later, but at most an hour later.
    The timeline of a checkpoint is cut into slices of that length, and each
    slice also sees the reports of the next one, so a busy checkpoint uses many
    tasks and no report is compared with more than its neighbours.
    """
    said = side_states(reports, others=["is_admin", "direction"])
    seen = said.withColumn("home", F.col("slice")).withColumn("slice", F.explode(F.array(F.col("slice"), F.col("slice") - 1)))
    keys = ["checkpoint", "side", "slice"]
    onwards = Window.partitionBy(*keys).orderBy(*REPORT_ORDER)
    # in falling order, the rows that were sent later are those already passed
    later = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in REPORT_ORDER]).rowsBetween(Window.unboundedPreceding, -1)
    report = F.struct("group_name", "sent_time", "state")
    opens_turn = ~F.lag("group_name").over(onwards).eqNullSafe(F.col("group_name"))
    opens_moment = ~F.lag("sent_time").over(onwards).eqNullSafe(F.col("sent_time"))
    marked = seen.withColumn("opens_turn", opens_turn).withColumn("opens_moment", opens_moment)
    # the next report of another group, whatever its time
    marked = marked.withColumn("other", F.last(F.when(F.col("opens_turn"), report), ignorenulls=True).over(later))
    # the next report of a later moment, with the next one after it from another group
    marked = marked.withColumn("next", F.last(
        F.when(F.col("opens_moment"), F.struct(report.alias("report"), "other")), ignorenulls=True).over(later))
    check = F.when(F.col("next.report.group_name") != F.col("group_name"), F.col("next.report")).otherwise(F.col("next.other"))
    checked = (marked.where("slice = home").withColumn("check", check)
               .withColumn("checked", F.col("check.sent_time") <= F.col("sent_time") + F.expr(f"INTERVAL {SLICE_MINUTES} MINUTES")))
    confirmed = F.count_if(F.col("checked") & (F.col("check.state") == F.col("state")))
    # a report on both sides is counted on its enter side
    counted = F.count_if((F.col("side") == "enter") | ~is_enter(F.col("direction")))
    return (checked.groupBy("group_name", "is_admin")
            .agg(counted.alias("reports"), F.count_if("checked").alias("checked"), confirmed.alias("confirmed"))
            .withColumn("confirmed_share", F.try_divide("confirmed", "checked")))
