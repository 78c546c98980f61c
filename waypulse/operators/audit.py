"""Audit of the bus topics: unusable, repeated and late records per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waypulse.functions.time import utc_date, utc_hour
from waypulse.operators.timeline import earlier_slices, slice_of
from waypulse.sources import records

SLICE_MINUTES = 10
LATE_SECONDS = 10
_PLACE = ["topic", "topic_partition", "record_offset", "record_time"]


def record_facts(raw: DataFrame) -> DataFrame:
    """Per record of either topic: place on the bus, date, identity, send time and whether it can be used.

    ``identity`` is null where a part of it is. Unusable records keep their key
    and payload, so that they can be set aside.
    """
    kept = [*_PLACE, "key", "value"]
    complete = F.lit(True)
    for column in records.MESSAGE_COLUMNS:
        complete = complete & F.col(column).isNotNull()
    messages = (records.decode_message_frame(records.topic_records(raw, records.MESSAGE_TOPIC), keep=kept)
                .select(*kept, "group_name", "message_id", F.lit(0).alias("pos"), "sent_time", complete.alias("usable")))
    reports = (records.topic_records(raw, records.REPORT_TOPIC).select(*kept, *records.decode_report_payload(F.col("value")))
               .select(*kept, "group_name", "message_id", "pos", "sent_time",
                       (F.col("sent_time").isNotNull() & F.col("checkpoint").isNotNull()).alias("usable")))
    whole = F.col("group_name").isNotNull() & F.col("message_id").isNotNull() & F.col("pos").isNotNull()
    return messages.union(reports).select(
        *_PLACE, utc_date(F.col("record_time")).alias("record_date"), "usable", "sent_time",
        F.when(whole, F.struct("group_name", "message_id", "pos")).alias("identity"),
        *[F.when(~F.col("usable"), F.col(c)).alias(c) for c in ("key", "value")])


def unusable_records(facts: DataFrame) -> DataFrame:
    """The records to set aside, as they came."""
    return facts.where("NOT usable").select("record_date", *_PLACE, "key", "value")


def _overruns(usable: DataFrame) -> DataFrame:
    """Seconds by which earlier records had passed the hour of each record's send time.

    The greatest send time so far is taken inside short slices of record time
    and from one row per slice before, so no task sees a whole topic.
    """
    sliced = usable.withColumn("slice", slice_of(F.col("record_time"), SLICE_MINUTES))
    highest = sliced.groupBy("topic", "slice").agg(F.max("sent_time").alias("highest"))
    before = highest.select("topic", "slice", F.max("highest").over(earlier_slices("topic")).alias("before"))
    earlier = (Window.partitionBy("topic", "slice").orderBy(F.unix_micros("record_time"))
               .rangeBetween(Window.unboundedPreceding, -1))
    seen = sliced.withColumn("inside", F.max("sent_time").over(earlier)).join(before, ["topic", "slice"])
    hour_end = F.unix_micros(utc_hour(F.col("sent_time"))) + 3_600_000_000
    return seen.select("topic", "record_date", ((F.unix_micros(F.greatest("inside", "before")) - hour_end) / 1e6).alias("overrun"))


def audit_topics(facts: DataFrame) -> DataFrame:
    """Per topic and day: records, unusable, repeated and late ones, and the watermark delay that loses none.

    ``facts`` is what ``record_facts`` returns. A record is repeated when its
    identity came before on any day, so all records with an identity count but
    the first of each.
    """
    day = ["topic", "record_date"]
    usable = facts.where("usable")
    totals = facts.groupBy(*day).agg(F.count(F.lit(1)).alias("records"), F.count_if(~F.col("usable")).alias("unusable"),
                                     F.count_if(F.col("usable") & F.col("identity").isNotNull()).alias("identified"))
    firsts = (usable.where("identity IS NOT NULL").groupBy("topic", "identity").agg(F.min("record_date").alias("record_date"))
              .groupBy(*day).agg(F.count(F.lit(1)).alias("first_seen")))
    late = _overruns(usable).groupBy(*day).agg(F.count_if(F.col("overrun") >= LATE_SECONDS).alias("late"),
                                               F.max("overrun").alias("longest"))
    return totals.join(firsts, day, "left").join(late, day, "left").select(
        *day, "records", "unusable", (F.col("identified") - F.coalesce("first_seen", F.lit(0))).alias("repeated"),
        F.coalesce("late", F.lit(0)).alias("late"), F.greatest(F.coalesce("longest", F.lit(0.0)), F.lit(0.0)).alias("delay_needed"))
